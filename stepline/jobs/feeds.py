"""Jobs that read and reshape the feeds: scans, bindings, unions, key counts, profiles.

Each job runs one configured-style step over whole tables and returns what a
reader of its output would see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepline.functions.registry import REGISTRY, StepContext, step_context
from stepline.jobs.common import ARRIVALS, LEFT, RIGHT, open_workspace
from stepline.operators import keys, sketches, transforms
from stepline.operators.quality import Rule, apply_drop_rules
from stepline.sources import bind_sources
from stepline.jobs import rulesets


def _call(ws, transformation_id: str, sources: list[dict], kwargs: dict | None) -> DataFrame:
    ctx = StepContext(ws.spark, ws.table, lambda name: ws.spark.readStream.table(ws.base_table(name) or ws.names.table(name)))
    with step_context(ctx):
        return REGISTRY.call(transformation_id, bind_sources(sources, ws.table), kwargs)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of main.landing.source_left, read by name, unchanged."""
    ws = open_workspace(spark, data_dir)
    return ws.table(LEFT)


def multi_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bind three sources to aliases (a NULL alias becomes df) and count each bound table."""
    ws = open_workspace(spark, data_dir)
    sources = [
        {"fully_qualified_name": LEFT, "alias": "df1"},
        {"fully_qualified_name": RIGHT, "alias": "df2"},
        {"fully_qualified_name": ARRIVALS, "alias": None},
    ]
    bound = bind_sources(sources, ws.table)
    names = {("df" if s["alias"] is None else s["alias"]): s["fully_qualified_name"] for s in sources}
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(alias).alias("alias"), F.lit(names[alias]).alias("fully_qualified_name"), "row_count"
        )
        for alias, df in bound.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def literal_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """source_right with the constant column load_label = 'batch_2026'."""
    ws = open_workspace(spark, data_dir)
    return transforms.with_literal_column(ws.table(RIGHT), "load_label", "batch_2026")


def passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """The built-in do-nothing function over source_arrivals, called with no arguments."""
    ws = open_workspace(spark, data_dir)
    return _call(ws, "donothing_transformation", [{"fully_qualified_name": ARRIVALS, "alias": "df"}], None)


def tagged_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """The built-in tagged union of source_left ('left') and source_right ('right')."""
    ws = open_workspace(spark, data_dir)
    sources = [{"fully_qualified_name": LEFT, "alias": "df1"}, {"fully_qualified_name": RIGHT, "alias": "df2"}]
    return _call(ws, "dummy_transformation", sources, {"foo": "left", "bar": "right"})


def nway_tagged_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three feeds unioned by name, each row tagged with its source's alias in origin."""
    ws = open_workspace(spark, data_dir)
    return transforms.nway_tagged_union(
        [("left", ws.table(LEFT)), ("right", ws.table(RIGHT)), ("arrivals", ws.table(ARRIVALS))], "origin"
    )


def key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per col1 of source_left, through the built-in key-count function."""
    ws = open_workspace(spark, data_dir)
    return _call(ws, "with_primary_key_counts", [{"fully_qualified_name": LEFT, "alias": "df"}], {"primary_key_column": "col1"})


def composite_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (col1, col2) of source_arrivals."""
    ws = open_workspace(spark, data_dir)
    return _call(
        ws, "with_primary_key_counts", [{"fully_qualified_name": ARRIVALS, "alias": "df"}], {"primary_key_column": ["col1", "col2"]}
    )


def global_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key count with no keys: one row with the total row count of source_arrivals."""
    ws = open_workspace(spark, data_dir)
    return _call(ws, "with_primary_key_counts", [{"fully_qualified_name": ARRIVALS, "alias": "df"}], {"primary_key_column": []})


def custom_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user function keep_matching_keys: source_left rows whose col1 occurs in source_right."""
    ws = open_workspace(spark, data_dir)
    sources = [{"fully_qualified_name": LEFT, "alias": "df1"}, {"fully_qualified_name": RIGHT, "alias": "df2"}]
    return _call(ws, "keep_matching_keys", sources, {"key": "col1"})


def add_constant_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user function add_constant over source_arrivals: batch_label = 'run 2026-07'."""
    ws = open_workspace(spark, data_dir)
    return _call(
        ws, "add_constant", [{"fully_qualified_name": ARRIVALS, "alias": "df"}], {"column_name": "batch_label", "value": "run 2026-07"}
    )


def union_drop_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged union of both feeds, drop rows without a non-negative col2, count per key and origin."""
    ws = open_workspace(spark, data_dir)
    sources = [{"fully_qualified_name": LEFT, "alias": "df1"}, {"fully_qualified_name": RIGHT, "alias": "df2"}]
    union = _call(ws, "dummy_transformation", sources, {"foo": "left", "bar": "right"})
    kept = apply_drop_rules(union, [Rule("col2 non-negative", "col2 >= 0", "expect_or_drop")])
    return transforms.key_counts(kept, ["col1", "foo_column", "bar_column"])


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """col1 values of source_left held by more than one row, with their counts."""
    ws = open_workspace(spark, data_dir)
    return keys.duplicate_keys(ws.table(LEFT), "col1")


def top_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent col1 values of source_left with their share of rows."""
    ws = open_workspace(spark, data_dir)
    return keys.top_keys(ws.table(LEFT), "col1", 20)


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct col1 values in each feed."""
    ws = open_workspace(spark, data_dir)
    tables = {"source_left": ws.table(LEFT), "source_right": ws.table(RIGHT), "source_arrivals": ws.table(ARRIVALS)}
    return sketches.approx_distinct(tables, "col1")


def approx_top_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """col1 values of source_left holding at least one percent of rows, with their counts."""
    ws = open_workspace(spark, data_dir)
    return sketches.heavy_keys(ws.table(LEFT), "col1", min_share=0.01)


def approx_key_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles 0.5, 0.9, 0.99 and 0.999 of rows per col1 value of source_left."""
    ws = open_workspace(spark, data_dir)
    return sketches.key_count_quantiles(ws.table(LEFT), "col1", [0.5, 0.9, 0.99, 0.999])


def approx_rule_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of source_left rows that break each cleaning rule, without publishing anything."""
    ws = open_workspace(spark, data_dir)
    return sketches.failure_shares(ws.table(LEFT), rulesets.LEFT_CLEANING_RULES)
