"""Jobs that turn the feeds and the log of past runs into tables people read.

Hours, days and months are those of UTC, whatever the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepline.jobs.common import ARRIVALS, LEFT, open_workspace, read_parquet_table
from stepline.operators.history import value_history
from stepline.operators.quality import EXPECT, EXPECT_OR_DROP, Rule
from stepline.targets import publish_stored
from stepline.targets.quarantine import publish_with_quarantine

HOUR, DAY = 3_600_000_000, 86_400_000_000  # microseconds

CHANNEL_RULES = [
    Rule("key present", "col1 IS NOT NULL", EXPECT_OR_DROP),
    Rule("col2 present", "col2 IS NOT NULL", EXPECT_OR_DROP),
    Rule("known tag", "channel IN ('web','store','partner','api','batch')", EXPECT_OR_DROP),
    Rule("col2 non-negative", "col2 >= 0", EXPECT),
]


def utc_hour(time: str) -> Column:
    return F.expr(f"timestamp_micros(unix_micros({time}) - pmod(unix_micros({time}), {HOUR}))")


def utc_date(time: str) -> Column:
    return F.expr(f"date_from_unix_date(CAST((unix_micros({time}) - pmod(unix_micros({time}), {DAY})) DIV {DAY} AS INT))")


def arrivals_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which value and note each key of the landing feed had from when to when."""
    ws = open_workspace(spark, data_dir)
    name = "main.silver.arrivals_history"
    publish_stored(ws, value_history(ws.table(ARRIVALS), "col1", "event_time", ["col2", "note"], "arrival_time"), name)
    return ws.table(name)


def late_arrivals_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows per hour, how many came more than a day late, and the longest delay."""
    delay = F.expr("unix_micros(arrival_time) - unix_micros(event_time)")
    return read_parquet_table(spark, data_dir, "source_arrivals").groupBy(utc_hour("arrival_time").alias("arrival_hour")).agg(
        F.count("*").alias("arrived_rows"),
        F.count_if(delay > DAY).alias("late_rows"),
        (F.max(delay) / 1_000_000).alias("longest_delay_seconds"),
    )


def daily_channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of source_left per day and channel; rows that break a rule are set aside.

    Exact repeats go first.  One pass over the rest writes the good rows and the others, and
    counts every rule.
    """
    ws = open_workspace(spark, data_dir)
    rows = ws.table(LEFT).distinct().withColumn("channel", F.lower(F.trim("tag")))
    checked = publish_with_quarantine(ws, rows, "main.silver.channel_rows", "main.quarantine.channel_rows", CHANNEL_RULES)
    report = [(r.position, r.name, r.action, r.passed, r.failed) for r in checked.rules]
    schema = "position int, rule_name string, action string, passed bigint, failed bigint"
    publish_stored(ws, spark.createDataFrame(report, schema), "main.gold.daily_channel_rules")
    totals = ws.table("main.silver.channel_rows").groupBy(utc_date("loaded_at").alias("load_date"), "channel").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("col1").alias("key_count"),
        F.sum(F.col("col2").cast("decimal(38,0)")).alias("total_col2"),
    )
    name = "main.gold.daily_channel_totals"
    publish_stored(ws, totals, name, "materialized_view")
    return ws.table(name)


def failed_run_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unbroken series of failed runs of a pipeline: when it began and ended, and the rules broken.

    The log's rows are reduced to one per run before runs are put in order.
    """
    log = read_parquet_table(spark, data_dir, "rule_history")
    broken = (F.col("step_status") == "failed") & (F.col("action") == "expect_or_fail") & (F.col("failed") > 0)
    runs = log.groupBy("pipeline_id", "run_id").agg(
        F.min("started_at").alias("started_at"),
        F.max(F.col("step_status") == "failed").alias("run_failed"),
        F.collect_set(F.when(broken, F.col("rule_name"))).alias("names"),
    )
    order = Window.partitionBy("pipeline_id").orderBy("started_at", "run_id")
    placed = runs.select(
        "*",
        F.lead("started_at").over(order).alias("next_start"),
        F.count_if(~F.col("run_failed")).over(order).alias("good_runs_before"),
    )
    place = F.struct("started_at", "run_id")
    return placed.where("run_failed").groupBy("pipeline_id", "good_runs_before").agg(
        F.min_by("run_id", place).alias("first_run_id"),
        F.min("started_at").alias("failed_from"),
        F.max_by("next_start", place).alias("recovered_at"),
        F.count("*").alias("failed_runs"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("names")))).alias("broken_rules"),
    ).drop("good_runs_before")


def pipeline_rule_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule and month, the share of rows that broke the rule, over all pipelines and of the best and worst one."""
    log = read_parquet_table(spark, data_dir, "rule_history").distinct().where("passed IS NOT NULL AND failed IS NOT NULL")
    by_pipeline = log.groupBy("rule_name", F.trunc(utc_date("started_at"), "month").alias("month"), "pipeline_id").agg(
        F.sum(F.col("passed") + F.col("failed")).alias("checked"), F.sum("failed").alias("failed")
    )
    share = F.col("failed") / F.col("checked")
    return by_pipeline.where("checked > 0").groupBy("rule_name", "month").agg(
        F.count("*").alias("pipeline_count"),
        F.sum("checked").alias("checked_rows"),
        F.sum("failed").alias("failed_rows"),
        (F.sum("failed") / F.sum("checked")).alias("failed_share"),
        F.min(share).alias("lowest_share"),
        F.max(share).alias("highest_share"),
    )
