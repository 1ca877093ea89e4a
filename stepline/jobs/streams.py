"""Jobs that read the landing feed as a stream.

Each run works off what has landed since the last one and stops.  The jobs run twice, as a
schedule would; the second run finds nothing new.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stepline.jobs.common import ARRIVALS, open_workspace
from stepline.operators.quality import EXPECT, EXPECT_OR_DROP, EXPECT_OR_FAIL, Rule
from stepline.streaming import (
    append_stream_to_table,
    maintain_hourly_totals,
    maintain_key_counts,
    stream_rule_totals,
)
from stepline.workspace import Workspace

KEY_PRESENT = Rule("key present", "col1 IS NOT NULL", EXPECT_OR_DROP)
VALUE_PRESENT = Rule("value present", "col2 IS NOT NULL", EXPECT_OR_DROP)
NOT_LATE = Rule("not late", "arrival_time <= event_time + INTERVAL 1 DAY", EXPECT)
IN_ORDER = Rule("in order", "arrival_time >= event_time", EXPECT_OR_FAIL)

TYPED_ARRIVALS = (
    "event_time TIMESTAMP NOT NULL COMMENT 'when it happened', col1 BIGINT COMMENT 'business key', "
    "col2 DECIMAL(20,0), note STRING, source_file STRING, arrival_time TIMESTAMP"
)


def arrivals_stream(ws: Workspace) -> DataFrame:
    return ws.spark.readStream.table(ws.base_table(ARRIVALS))


def run_twice(spark: SparkSession, data_dir: str, run: Callable[[Workspace, DataFrame], object]) -> Workspace:
    ws = open_workspace(spark, data_dir)
    for _ in range(2):
        run(ws, arrivals_stream(ws))
    return ws


def appended(spark: SparkSession, data_dir: str, name: str, rules: list[Rule], **options: str) -> Workspace:
    """Append the landing feed to a table; raise if that fails."""

    def run(ws: Workspace, stream: DataFrame) -> None:
        result = append_stream_to_table(ws, stream, name, rules, **options)
        if not result.published:
            raise RuntimeError(result.error)

    return run_twice(spark, data_dir, run)


def stream_arrivals_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing feed in a table, without rows that lack a key; late rows are counted."""
    name = "main.silver.arrivals"
    return appended(spark, data_dir, name, [KEY_PRESENT, NOT_LATE]).table(name)


def stream_guarded_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing feed in a table, stopped by any row that arrives before it happens."""
    name = "main.silver.arrivals_guarded"
    return appended(spark, data_dir, name, [IN_ORDER, VALUE_PRESENT]).table(name)


def stream_declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing feed in a table with declared column names, order, types and comments."""
    name = "main.silver.arrivals_typed"
    return appended(spark, data_dir, name, [], declared_schema=TYPED_ARRIVALS).table(name)


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows without a key or a value, set aside with the names of the rules they broke."""
    aside = "main.quarantine.arrivals_checked"
    rules = [KEY_PRESENT, VALUE_PRESENT, NOT_LATE]
    return appended(spark, data_dir, "main.silver.arrivals_checked", rules, quarantine=aside).table(aside)


def stream_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many landed rows met and broke each rule, over all micro-batches."""
    name = "main.silver.arrivals"
    return stream_rule_totals(appended(spark, data_dir, name, [KEY_PRESENT, NOT_LATE]), name)


def stream_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows per key, kept up to date as files arrive."""
    name = "main.silver.arrival_key_counts"
    return run_twice(spark, data_dir, lambda ws, stream: maintain_key_counts(ws, stream, "col1", name)).table(name)


def stream_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per hour in which records happened, each record counted once however often it lands."""
    name = "main.gold.arrivals_hourly"
    return run_twice(spark, data_dir, lambda ws, stream: maintain_hourly_totals(ws, stream, name)).table(name)
