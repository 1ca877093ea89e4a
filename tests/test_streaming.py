"""Streaming tables on small landing files written by the test: exactly once across restarts."""

import datetime as dt

import pytest

from stepline.operators.quality import EXPECT, EXPECT_OR_DROP, EXPECT_OR_FAIL, Rule
from stepline.operators.schema import SchemaConflict
from stepline.streaming import append_stream_to_table, maintain_key_counts, stream_rule_batches, stream_rule_totals
from stepline.workspace import Workspace

SCHEMA = "k BIGINT, v BIGINT, at TIMESTAMP"
T0 = dt.datetime(2026, 1, 1)


def rows(n, start=0, nulls=()):
    return [(None if i in nulls else i % 3, i, T0 + dt.timedelta(minutes=i)) for i in range(start, start + n)]


@pytest.fixture()
def landing(spark):
    ws = Workspace.fresh(spark)
    folder = f"{ws.root}/landing"
    spark.createDataFrame(rows(6, nulls={2}), SCHEMA).write.parquet(folder)
    ws.register_base_table("main.landing.feed", folder, streamable=True)
    return ws, folder


def stream(ws):
    return ws.spark.readStream.option("maxFilesPerTrigger", 1).table(ws.base_table("main.landing.feed"))


RULES = [Rule("key present", "k IS NOT NULL", EXPECT_OR_DROP), Rule("v small", "v < 8", EXPECT)]


def test_restarts_append_each_row_once_and_pick_up_new_files(spark, landing):
    ws, folder = landing
    assert append_stream_to_table(ws, stream(ws), "main.s.feed", RULES).published
    assert ws.table("main.s.feed").count() == 5
    # a repeated row lands in a later file and is kept, as the feed delivered it twice
    spark.createDataFrame(rows(4, start=6) + rows(1, start=6), SCHEMA).write.mode("append").parquet(folder)
    assert append_stream_to_table(ws, stream(ws), "main.s.feed", RULES).published
    assert append_stream_to_table(ws, stream(ws), "main.s.feed", RULES).published
    assert ws.table("main.s.feed").count() == 10
    fed = rows(6, nulls={2}) + rows(4, start=6) + rows(1, start=6)
    key_ok = sum(1 for k, _, _ in fed if k is not None)
    v_ok = sum(1 for _, v, _ in fed if v < 8)
    totals = {r.position: (r.passed, r.failed) for r in stream_rule_totals(ws, "main.s.feed").collect()}
    assert totals == {0: (key_ok, len(fed) - key_ok), 1: (v_ok, len(fed) - v_ok)}
    assert stream_rule_batches(ws, "main.s.feed").select("batch_id").distinct().count() >= 2


def test_fail_rule_stops_the_stream_and_commits_nothing(spark, landing):
    ws, _ = landing
    rules = [Rule("drop missing", "k IS NOT NULL", EXPECT_OR_DROP), Rule("key required", "k IS NOT NULL", EXPECT_OR_FAIL)]
    result = append_stream_to_table(ws, stream(ws), "main.s.guarded", rules)
    assert not result.published and "key required" in result.error
    assert not spark.catalog.tableExists(ws.names.table("main.s.guarded"))


def test_stateful_key_counts_survive_restarts(spark, landing):
    ws, folder = landing
    maintain_key_counts(ws, stream(ws), "k", "main.s.counts")
    spark.createDataFrame(rows(3, start=6), SCHEMA).write.mode("append").parquet(folder)
    maintain_key_counts(ws, stream(ws), "k", "main.s.counts")
    maintain_key_counts(ws, stream(ws), "k", "main.s.counts")
    got = {r.k: r["count"] for r in ws.table("main.s.counts").collect()}
    expected = {}
    for k, _, _ in rows(6, nulls={2}) + rows(3, start=6):
        expected[k] = expected.get(k, 0) + 1
    assert got == expected


def test_stream_drop_rule_cannot_hide_a_failure(spark):
    ws = Workspace.fresh(spark)
    folder = f"{ws.root}/edge"
    rows5 = [(1, 5, "x"), (2, -1, "y"), (3, None, "z"), (4, 7, None), (5, -2, None)]
    spark.createDataFrame(rows5, "id INT, a INT, b STRING").write.parquet(folder)
    ws.register_base_table("main.landing.edge", folder, streamable=True)
    rules = [Rule("drop odd", "b IS NULL AND id = 4", EXPECT_OR_DROP), Rule("no id two", "id <> 2", EXPECT_OR_FAIL)]
    result = append_stream_to_table(ws, spark.readStream.table(ws.base_table("main.landing.edge")), "main.s.edge", rules)
    assert not result.published and "no id two" in result.error


def test_declared_schema_shapes_a_stream(spark, landing):
    ws, _ = landing
    declared = "at TIMESTAMP, v DECIMAL(20,0) COMMENT 'amount', k BIGINT NOT NULL"
    assert append_stream_to_table(ws, stream(ws), "main.s.shaped", RULES, declared_schema=declared).published
    table = ws.table("main.s.shaped")
    assert [(f.name, f.dataType.simpleString()) for f in table.schema] == [
        ("at", "timestamp"), ("v", "decimal(20,0)"), ("k", "bigint"),
    ]
    assert table.schema["v"].metadata["comment"] == "amount" and table.count() == 5
    # Without the drop rule, the NULL key breaks the declaration.
    broken = append_stream_to_table(ws, stream(ws), "main.s.broken", declared_schema=declared)
    assert not broken.published and "k NOT NULL" in broken.error
    with pytest.raises(SchemaConflict):
        append_stream_to_table(ws, stream(ws), "main.s.unfit", declared_schema="k BIGINT, other INT")
