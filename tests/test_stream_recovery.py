"""Streams that are stopped at bad moments, or cut into other files, end with the same tables."""

import datetime as dt
import os
import subprocess
import sys
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stepline.operators.quality import EXPECT, EXPECT_OR_DROP, Rule
from stepline.targets import commits
from stepline.streaming import append_stream_to_table, maintain_hourly_totals, maintain_key_counts, stream_rule_totals
from stepline.targets import TargetRejected, publish_stored
from stepline.workspace import Workspace

SCHEMA = "col1 BIGINT, col2 BIGINT, note STRING, event_time TIMESTAMP"
RULES = [Rule("key", "col1 IS NOT NULL", EXPECT_OR_DROP), Rule(None, "col2 <> 4", EXPECT_OR_DROP), Rule("small", "col2 < 9", EXPECT)]
T0 = dt.datetime(2026, 3, 1, 22, 30)


def feed_rows():
    """Made-up records: repeats, redeliveries a day later, NULLs, and hours on both sides of midnight."""
    rows = [(i % 5 or None, i % 13, None if i % 3 else "x", T0 + dt.timedelta(minutes=17 * (i % 20))) for i in range(60)]
    return rows + rows[:7] + [(1, None, "late", T0 - dt.timedelta(days=9)), (None, None, None, T0)]


def landed(spark, cuts):
    ws = Workspace.fresh(spark)
    folder = f"{ws.root}/landing"
    rows = feed_rows()
    bounds = [0, *cuts, len(rows)]
    for a, b in zip(bounds, bounds[1:]):
        spark.createDataFrame(rows[a:b], SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    ws.register_base_table("main.landing.feed", folder, streamable=True)
    return ws


def stream(ws):
    return ws.spark.readStream.option("maxFilesPerTrigger", 1).table(ws.base_table("main.landing.feed"))


def check_tables(ws):
    kept = [r for r in feed_rows() if r[0] is not None and r[1] is not None and r[1] != 4]
    assert Counter(map(tuple, ws.table("main.s.out").collect())) == Counter(kept)
    aside = Counter()
    for r in feed_rows():
        if r not in kept:
            aside[(*r, *(["key"] if r[0] is None else []))] += 1
    assert Counter((*r[:4], *r.broken_rules) for r in ws.table("main.q.out").collect()) == aside
    totals = {r.position: (r.passed, r.failed) for r in stream_rule_totals(ws, "main.s.out").collect()}
    checks = [lambda r: r[0] is not None, lambda r: r[1] is not None and r[1] != 4, lambda r: r[1] is not None and r[1] < 9]
    for i, check in enumerate(checks):
        good = sum(map(check, feed_rows()))
        assert totals[i] == (good, len(feed_rows()) - good)


def append(ws):
    return append_stream_to_table(ws, stream(ws), "main.s.out", RULES, quarantine="main.q.out")


def test_one_batch_reaches_both_tables(spark):
    ws = landed(spark, [20, 40])
    result = append(ws)
    assert result.published and result.rows_published == ws.table("main.s.out").count()
    check_tables(ws)


@pytest.mark.parametrize("moment", ["before the record", "after the record", "between the tables", "after both tables"])
@pytest.mark.parametrize("tables_exist", [False, True])
def test_a_stop_at_any_point_loses_and_repeats_nothing(spark, monkeypatch, moment, tables_exist):
    ws = landed(spark, [20, 40])
    if tables_exist:
        first_file = spark.read.table(ws.base_table("main.landing.feed")).inputFiles()[0]
        names = first_file.rsplit("/", 1)
        early = spark.readStream.schema(SCHEMA).option("pathGlobFilter", names[1]).parquet(names[0])
        assert append_stream_to_table(ws, early, "main.s.out", RULES, quarantine="main.q.out").published
    add, show = commits.CommitLog.add, commits.show_parts

    def stopped_add(self, commit):
        if moment == "before the record":
            raise RuntimeError("stopped")
        add(self, commit)
        if moment == "after the record":
            raise RuntimeError("stopped")

    def stopped_show(ws, tables, parts):
        show(ws, tables[:1] if moment == "between the tables" else tables, parts)
        if moment in ("between the tables", "after both tables"):
            raise RuntimeError("stopped")

    monkeypatch.setattr(commits.CommitLog, "add", stopped_add)
    monkeypatch.setattr(commits, "show_parts", stopped_show)
    assert "stopped" in append(ws).error
    monkeypatch.undo()
    assert append(ws).published
    check_tables(ws)


def test_totals_are_exact_after_the_process_is_killed(spark, tmp_path):
    ws = landed(spark, [10, 30, 50])
    folder = ws.spark.read.table(ws.base_table("main.landing.feed")).inputFiles()[0].rsplit("/", 1)[0]
    script = f"""
        import os
        from pyspark.sql import SparkSession
        from stepline.naming import NameMap
        from stepline.targets import commits
        from stepline.workspace import Workspace
        from tests import test_stream_recovery as t

        spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").config("spark.sql.session.timeZone", "UTC").getOrCreate()
        ws = Workspace(spark, {ws.root!r}, NameMap(schema_prefix={ws.names.schema_prefix!r}))
        ws.register_base_table("main.landing.feed", {folder!r}, streamable=True)
        add = commits.CommitLog.add

        def last_words(self, commit):
            add(self, commit)
            if commit.batch_id == 1:
                os._exit(7)

        commits.CommitLog.add = last_words
        t.append(ws)
    """
    there = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": os.pathsep.join([there, os.environ.get("PYTHONPATH", "")])}
    killed = subprocess.run([sys.executable, "-c", textwrap.dedent(script)], cwd=tmp_path, env=env, capture_output=True, timeout=200)
    assert killed.returncode == 7, killed.stderr.decode()[-3000:]
    # This session's catalog has never heard of the tables; they are found again by their records.
    assert not spark.catalog.tableExists(ws.names.table("main.s.out"))
    assert append(ws).published
    check_tables(ws)


@pytest.mark.parametrize("cuts", [[], [1, 2, 61], [30, 60]])
def test_hourly_totals_do_not_depend_on_the_files(spark, cuts):
    ws = landed(spark, cuts)
    for _ in range(2):
        maintain_hourly_totals(ws, stream(ws), "main.g.hours")
    hours = {}
    for col1, col2, _, at in set(feed_rows()):
        hours.setdefault(at.replace(minute=0), []).append((col1, col2))
    expected = {
        (hour, len(r), len({k for k, _ in r if k is not None}), sum(v for _, v in r if v is not None) if any(v is not None for _, v in r) else None)
        for hour, r in hours.items()
    }
    assert {tuple(r) for r in ws.table("main.g.hours").collect()} == expected


def test_a_stop_does_not_count_records_twice(spark, monkeypatch):
    ws = landed(spark, [30])
    add = commits.CommitLog.add
    monkeypatch.setattr(commits.CommitLog, "add", lambda self, c: (add(self, c), 1 / (c.batch_id - 1)))
    for maintain, name in ((maintain_hourly_totals, "main.g.hours"), (lambda w, s, n: maintain_key_counts(w, s, "col1", n), "main.g.keys")):
        with pytest.raises(Exception, match="division by zero"):
            maintain(ws, stream(ws), name)
    monkeypatch.undo()
    maintain_hourly_totals(ws, stream(ws), "main.g.hours")
    maintain_key_counts(ws, stream(ws), "col1", "main.g.keys")
    assert ws.table("main.g.hours").agg(F.sum("record_count")).first()[0] == len(set(feed_rows()))
    assert dict(map(tuple, ws.table("main.g.keys").collect())) == Counter(r[0] for r in feed_rows())


def test_a_small_batch_rewrites_only_its_own_buckets(spark):
    ws = landed(spark, [])
    maintain_key_counts(ws, stream(ws), "col1", "main.g.keys", buckets=256)
    folder = ws.spark.read.table(ws.base_table("main.landing.feed")).inputFiles()[0].rsplit("/", 1)[0]
    spark.createDataFrame([(3, 1, None, T0)], SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    maintain_key_counts(ws, stream(ws), "col1", "main.g.keys")
    log = commits.CommitLog(ws, "main.g.keys")
    assert [len(log.find(b).parts) for b in log.batch_ids()] == [5, 1]
    assert dict(map(tuple, ws.table("main.g.keys").collect())) == Counter([*(r[0] for r in feed_rows()), 3])


def test_a_stream_is_refused_for_a_materialized_view(spark):
    ws = landed(spark, [])
    with pytest.raises(TargetRejected):
        publish_stored(ws, stream(ws), "main.s.view", "materialized_view")
