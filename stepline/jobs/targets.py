"""Jobs that publish feeds as views, tables and materialized views and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stepline.jobs.common import LEFT, RIGHT, open_workspace
from stepline.jobs.rulesets import LEFT_CLEANING_RULES
from stepline.operators.quality import EXPECT_OR_DROP, EXPECT_OR_FAIL, Rule
from stepline.plans.config import CONFIG_SCHEMA
from stepline.plans.runner import PipelineRunner
from stepline.sources import describe_columns, overwrite_table, table_comment
from stepline.targets import publish, publish_stored
from stepline.targets.retention import remove_old_versions as remove_replaced


def temp_view_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish source_right as temporary view right_view with drop rule col2 IS NOT NULL."""
    ws = open_workspace(spark, data_dir)
    rules = [Rule("col2 present", "col2 IS NOT NULL", EXPECT_OR_DROP)]
    # A temporary view takes no comment or schema; both are given here and ignored.
    publish(ws, ws.table(RIGHT), "temporary_view", "right_view", rules, comment="ignored", declared_schema="x INT")
    return spark.table("right_view")


def materialized_view_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish source_left as a materialized view twice with different drop rules; read run 2 back."""
    ws = open_workspace(spark, data_dir)
    name = "main.silver.left_mv"
    publish_stored(ws, ws.table(LEFT), name, "materialized_view", [Rule("col2 non-negative", "col2 >= 0", EXPECT_OR_DROP)], "left feed")
    publish_stored(ws, ws.table(LEFT), name, "materialized_view", [Rule("col2 present", "col2 IS NOT NULL", EXPECT_OR_DROP)], "left feed")
    return ws.table(name)


def table_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish source_right as a table twice (drop rules flag, then col2 > 0); read run 2 back."""
    ws = open_workspace(spark, data_dir)
    name = "main.silver.right_table"
    publish_stored(ws, ws.table(RIGHT), name, "table", [Rule("flag set", "flag", EXPECT_OR_DROP)])
    publish_stored(ws, ws.table(RIGHT), name, "table", [Rule("col2 positive", "col2 > 0", EXPECT_OR_DROP)])
    return ws.table(name)


def remove_old_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish source_left three times under stricter rules, then free the space of the first two versions."""
    ws = open_workspace(spark, data_dir)
    publish_stored(ws, ws.table(RIGHT), "main.silver.right_kept")
    for rules in ([], ["col2 IS NOT NULL"], ["col2 >= 0"]):
        publish_stored(ws, ws.table(LEFT), "main.silver.left_kept", rules=[Rule(r, r, EXPECT_OR_DROP) for r in rules])
    remove_replaced(ws)
    return ws.table("main.silver.left_kept")


def declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store source_right under a declared schema: reordered, col2 widened to BIGINT, with comments."""
    ws = open_workspace(spark, data_dir)
    name = "main.silver.right_typed"
    ddl = "note STRING COMMENT 'free text', col1 BIGINT COMMENT 'key', col2 BIGINT, flag BOOLEAN"
    result = publish_stored(ws, ws.table(RIGHT), name, "table", declared_schema=ddl)
    if not result.published:
        raise RuntimeError(result.error)
    return ws.table(name)


def declared_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store source_left with col1 declared NOT NULL; report the NULL keys and whether it was stored."""
    ws = open_workspace(spark, data_dir)
    ddl = "col1 BIGINT NOT NULL, col2 BIGINT, tag STRING, note STRING, loaded_at TIMESTAMP"
    result = publish_stored(ws, ws.table(LEFT), "main.silver.left_keyed", "table", declared_schema=ddl)
    return spark.createDataFrame([(result.null_counts["col1"], result.published)], "null_keys bigint, published boolean")


def dataset_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store source_left with a table comment and column comments; read all comments back."""
    ws = open_workspace(spark, data_dir)
    name = "main.silver.left_doc"
    ddl = (
        "col1 BIGINT COMMENT 'business key', col2 BIGINT COMMENT 'amount', tag STRING, "
        "note STRING COMMENT 'free text, may be long', loaded_at TIMESTAMP"
    )
    result = publish_stored(ws, ws.table(LEFT), name, "materialized_view", comment="cleaned left feed", declared_schema=ddl)
    if not result.published:
        raise RuntimeError(result.error)
    return comments_of(ws, name)


def comments_of(ws, name: str) -> DataFrame:
    """One row per table and column: level, name, comment (NULL where none is stored)."""
    ident = ws.names.table(name)
    rows = [("table", name, table_comment(ws.spark, ident))]
    rows += [("column", c["name"], c["comment"]) for c in describe_columns(ws.spark, ident)]
    return ws.spark.createDataFrame(rows, "level string, name string, comment string")


def seed_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load source_left, then source_right, into main.landing.seed_target; read the second load back."""
    ws = open_workspace(spark, data_dir)
    name = "main.landing.seed_target"
    overwrite_table(ws, name, ws.table(LEFT))
    return overwrite_table(ws, name, ws.table(RIGHT))


def _one_step(pipeline_id: str, source: str, target_type: str, target: str, rules: list[Rule], comment=None, schema=None):
    return {
        "pipeline_id": pipeline_id,
        "pipeline_name": pipeline_id,
        "pipeline_description": None,
        "steps": [
            {
                "sources": [{"fully_qualified_name": source, "alias": "df"}],
                "transformation": {"transformation_id": "donothing_transformation", "kwargs": None},
                "target": {
                    "target_type": target_type,
                    "fully_qualified_name": target,
                    "comment": comment,
                    "schema": schema,
                    "expectations": [
                        {"expectation_type": r.action, "name": r.name, "condition": r.condition} for r in rules
                    ],
                },
            }
        ],
    }


def rerun_is_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-step cleaning pipeline on source_left twice; the table holds each row once."""
    ws = open_workspace(spark, data_dir)
    name = "main.silver.left_clean"
    config = spark.createDataFrame([_one_step("clean_left", LEFT, "table", name, LEFT_CLEANING_RULES)], CONFIG_SCHEMA)
    runner = PipelineRunner(ws)
    for _ in range(2):
        report = runner.run_pipeline("clean_left", config)
        if report.status != "succeeded":
            raise RuntimeError(f"cleaning run {report.status}: {[s.error for s in report.steps]}")
    return ws.table(name)


def failed_step_keeps_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy source_right to a table, rerun with fail rule flag IS NOT NULL plus a second step; read the table back."""
    ws = open_workspace(spark, data_dir)
    first = "main.silver.right_copy"
    second = "main.silver.right_copy2"
    run1 = _one_step("copy_right", RIGHT, "table", first, [])
    run2 = _one_step("copy_right", RIGHT, "table", first, [Rule("flag present", "flag IS NOT NULL", EXPECT_OR_FAIL)])
    run2["steps"].append(_one_step("copy_right", first, "table", second, [])["steps"][0])
    runner = PipelineRunner(ws)
    runner.run_pipeline("copy_right", spark.createDataFrame([run1], CONFIG_SCHEMA))
    runner.run_pipeline("copy_right", spark.createDataFrame([run2], CONFIG_SCHEMA))
    return ws.table(first)
