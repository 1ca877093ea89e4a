"""Jobs that apply quality rules to a feed and publish or report the outcome."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stepline.jobs.common import ARRIVALS, LEFT, RIGHT, open_workspace
from stepline.jobs.rulesets import LEFT_CLEANING_FLAGS, LEFT_CLEANING_RULES
from stepline.operators import keys, quality, transforms
from stepline.operators.quality import EXPECT, EXPECT_OR_DROP, EXPECT_OR_FAIL, Rule, RuleViolation
from stepline.targets import publish_stored
from stepline.targets.quarantine import publish_with_quarantine, release_quarantined_rows as release_rows
from stepline.workspace import Workspace


def expect_warn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish source_left unchanged with warn rule col2 >= 0; return the rule's report row."""
    ws = open_workspace(spark, data_dir)
    rules = [Rule("col2 non-negative", "col2 >= 0", EXPECT)]
    result = publish_stored(ws, ws.table(LEFT), "main.silver.left_checked", "table", rules)
    return spark.createDataFrame(
        [(r.name, r.action, r.passed, r.failed) for r in result.rules],
        "rule_name string, action string, passed bigint, failed bigint",
    )


def expect_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish source_left with drop rule col2 >= 0; return the published rows."""
    ws = open_workspace(spark, data_dir)
    rules = [Rule("col2 non-negative", "col2 >= 0", EXPECT_OR_DROP)]
    publish_stored(ws, ws.table(LEFT), "main.silver.left_nonnegative", "table", rules)
    return ws.table("main.silver.left_nonnegative")


def expect_fail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish source_arrivals with fail rule arrival_time >= event_time; raise if any row breaks it."""
    ws = open_workspace(spark, data_dir)
    name = "main.silver.arrivals_checked"
    rules = [Rule("arrives after it happens", "arrival_time >= event_time", EXPECT_OR_FAIL)]
    result = publish_stored(ws, ws.table(ARRIVALS), name, "table", rules)
    if not result.published:
        raise RuleViolation(quality.broken_fail_rules(result.rules), name)
    return ws.table(name)


def expect_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish source_left with the four cleaning rules; return the published rows."""
    ws = open_workspace(spark, data_dir)
    publish_stored(ws, ws.table(LEFT), "main.silver.left_clean", "table", LEFT_CLEANING_RULES)
    return ws.table("main.silver.left_clean")


def rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-rule passed and failed counts of the cleaning rules on source_left."""
    ws = open_workspace(spark, data_dir)
    return quality.rule_report(ws.table(LEFT), LEFT_CLEANING_RULES, "main.silver.left_clean")


def rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source_left row with one true/false flag per cleaning rule."""
    ws = open_workspace(spark, data_dir)
    return quality.rule_flags(ws.table(LEFT), LEFT_CLEANING_RULES, LEFT_CLEANING_FLAGS)


CLEAN, CLEAN_ASIDE = "main.silver.left_clean", "main.quarantine.left_clean"


def left_with_quarantine(spark: SparkSession, data_dir: str) -> Workspace:
    """Publish the clean rows of source_left and store the dropped rows, with the rules they broke, aside."""
    ws = open_workspace(spark, data_dir)
    result = publish_with_quarantine(ws, ws.table(LEFT), CLEAN, CLEAN_ASIDE, LEFT_CLEANING_RULES)
    if not result.published:
        raise RuntimeError(result.error)
    return ws


def quarantine_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of source_left that its cleaning rules drop, with the names of the rules they broke."""
    return left_with_quarantine(spark, data_dir).table(CLEAN_ASIDE)


def release_quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean rows of source_left after rows without a tag, which were set aside by mistake, were let in."""
    ws = left_with_quarantine(spark, data_dir)
    corrected = "tag IS NULL OR lower(trim(tag)) IN ('web','store','partner','api','batch')"
    rules = [replace(r, condition=corrected) if r.name == "known tag" else r for r in LEFT_CLEANING_RULES]
    release_rows(ws, CLEAN, CLEAN_ASIDE, rules)
    return ws.table(CLEAN)


def unique_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per col1 of source_right; publish the counts only if every key is unique."""
    ws = open_workspace(spark, data_dir)
    counts = transforms.key_counts(ws.table(RIGHT), "col1")
    rule = Rule("col1 must be unique", "count <= 1", EXPECT_OR_FAIL)
    result = publish_stored(ws, counts, "main.silver.right_key_counts", "materialized_view", [rule])
    checked = result.rules[0]
    return spark.createDataFrame(
        [(checked.passed + checked.failed, checked.failed, result.published)],
        "distinct_keys bigint, repeated_keys bigint, passed boolean",
    )


def uniqueness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """distinct_keys, repeated_keys and passed for col1 of source_right, without publishing."""
    ws = open_workspace(spark, data_dir)
    return keys.uniqueness_summary(transforms.key_counts(ws.table(RIGHT), "col1"))
