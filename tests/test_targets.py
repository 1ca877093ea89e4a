"""Publishing: reruns replace, failures keep the previous contents, declared schemas are enforced."""

import pytest
from pyspark.sql import functions as F

from stepline.operators.quality import EXPECT_OR_FAIL, Rule
from stepline.operators.schema import SchemaConflict
from stepline.sources import describe_columns, table_properties
from stepline.targets import TargetRejected, publish, publish_stored
from stepline.workspace import Workspace


@pytest.fixture()
def ws(spark):
    return Workspace.fresh(spark)


@pytest.fixture()
def rows(spark):
    return spark.createDataFrame([(1, 10, "a"), (2, None, "b"), (2, 30, None)], "k BIGINT, v INT, s STRING")


def test_rerun_replaces_contents(ws, rows):
    for _ in range(2):
        assert publish_stored(ws, rows, "main.t.copy").published
    assert ws.table("main.t.copy").count() == 3


def test_failed_rerun_keeps_previous_table(ws, rows):
    assert publish_stored(ws, rows, "main.t.keep").published
    result = publish_stored(ws, rows.where("k > 1"), "main.t.keep", rules=[Rule("v present", "v IS NOT NULL", EXPECT_OR_FAIL)])
    assert not result.published
    assert ws.table("main.t.keep").count() == 3


def test_schema_change_recreates_the_table(ws, rows):
    publish_stored(ws, rows, "main.t.shape")
    publish_stored(ws, rows.select("k"), "main.t.shape")
    assert ws.table("main.t.shape").columns == ["k"]


def test_declared_schema_reorders_widens_and_comments(ws, rows):
    ddl = "s STRING COMMENT 'text', K BIGINT COMMENT 'it''s the key', v BIGINT"
    assert publish_stored(ws, rows, "main.t.typed", declared_schema=ddl).published
    t = ws.table("main.t.typed")
    assert t.columns == ["s", "K", "v"]
    assert dict(t.dtypes)["v"] == "bigint"
    comments = {c["name"]: c["comment"] for c in describe_columns(ws.spark, ws.names.table("main.t.typed"))}
    assert comments == {"s": "text", "K": "it's the key", "v": None}


@pytest.mark.parametrize("ddl", ["k BIGINT, v INT", "k BIGINT, v INT, s STRING, extra INT", "k INT, v INT, s STRING", "k BIGINT, v INT, s INT"])
def test_ill_fitting_schema_rejects_the_step(ws, rows, ddl):
    with pytest.raises(SchemaConflict):
        publish_stored(ws, rows, "main.t.bad", declared_schema=ddl)
    assert not ws.spark.catalog.tableExists(ws.names.table("main.t.bad"))


def test_not_null_is_checked_on_the_data(ws, rows):
    ok = publish_stored(ws, rows, "main.t.nn", declared_schema="k BIGINT NOT NULL, v INT, s STRING")
    assert ok.published and ok.null_counts == {"k": 0}
    assert table_properties(ws.spark, ws.names.table("main.t.nn"))["stepline.not_null_columns"] == "k"
    bad = publish_stored(ws, rows, "main.t.nn", declared_schema="k BIGINT, v INT NOT NULL, s STRING")
    assert not bad.published and bad.null_counts == {"v": 1}
    assert ws.table("main.t.nn").count() == 3


@pytest.mark.parametrize("kind,name", [("temporary_view", "a.b"), ("table", "t"), ("table", "a.b"), ("table", "main..c"),
                                       ("TABLE", "a.b.c"), ("view", "v")])
def test_bad_targets_are_rejected(ws, rows, kind, name):
    with pytest.raises(TargetRejected):
        publish(ws, rows, kind, name)


def test_temp_view_ignores_comment_and_schema(ws, rows, spark):
    result, _ = publish(ws, rows, "temporary_view", "tv_ignores", comment="c", declared_schema="x INT")
    assert result.published and spark.table("tv_ignores").columns == ["k", "v", "s"]


def test_constant_column_replaces_case_insensitively(spark):
    from stepline.operators.transforms import with_literal_column

    df = spark.createDataFrame([(1, "old")], "k INT, Label STRING")
    out = with_literal_column(df, "label", 7)
    assert len(out.columns) == 2 and out.first()[1] == 7
    assert with_literal_column(df, "n", None).schema["n"].dataType.simpleString() == "string"


def test_drop_rule_reaches_the_scan(ws, spark):
    from stepline.operators.quality import EXPECT_OR_DROP, apply_drop_rules

    path = f"{ws.root}/scan_src"
    spark.range(100).withColumn("v", F.col("id") % 7).write.parquet(path)
    plan = apply_drop_rules(spark.read.parquet(path), [Rule("v small", "v < 3", EXPECT_OR_DROP)])._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(v), LessThan(v,3)]" in plan


def test_a_step_cannot_publish_over_a_base_table(ws, rows):
    path = f"{ws.root}/base_src"
    rows.write.parquet(path)
    ws.declare_base_table("main.landing.base_src", path)
    with pytest.raises(TargetRejected):
        publish_stored(ws, rows, "main.landing.base_src")
    assert ws.table("main.landing.base_src").count() == 3


def test_workspaces_share_a_base_table_entry_and_see_new_files(spark, rows):
    first, second = Workspace.fresh(spark), Workspace.fresh(spark)
    path = f"{first.root}/shared_src"
    rows.write.parquet(path)
    first.declare_base_table("main.landing.shared", path)
    assert first.table("main.landing.shared").count() == 3
    rows.write.mode("append").parquet(path)
    second.declare_base_table("main.landing.shared", path)
    assert second.base_table("main.landing.shared") == first.base_table("main.landing.shared")
    assert second.table("main.landing.shared").count() == 6
