"""Estimates stay within their stated error of the exact answers."""

import os

import pytest
from pyspark.sql import functions as F

from stepline.jobs import feeds
from stepline.jobs.rulesets import LEFT_CLEANING_RULES
from stepline.operators import sketches

DATASETS = ["sf0.01", "sf0.1", "odd"]


def left(spark, dataset):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], dataset, "source_left.parquet"))


@pytest.mark.parametrize("dataset", DATASETS)
def test_distinct_estimates_within_five_percent(spark, dataset):
    d = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    got = {r.table_name: r.approx_distinct for r in feeds.approx_distinct_keys(spark, d).collect()}
    for t in ("source_left", "source_right", "source_arrivals"):
        exact = spark.read.parquet(f"{d}/{t}.parquet").select("col1").where("col1 IS NOT NULL").distinct().count()
        assert abs(got[t] - exact) <= 0.05 * exact


@pytest.mark.parametrize("dataset", DATASETS)
def test_heavy_keys_found_with_exact_counts(spark, dataset):
    df = left(spark, dataset)
    n = df.count()
    exact = {r.col1: r["count"] for r in df.where("col1 IS NOT NULL").groupBy("col1").count().collect()}
    got = {r.col1: r.approx_count for r in sketches.heavy_keys(df, "col1", 0.01).collect()}
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    for k, c in got.items():
        assert abs(c - exact[k]) <= 0.01 * exact[k]


@pytest.mark.parametrize("dataset", DATASETS)
def test_key_count_quantiles_within_one_percent_rank(spark, dataset):
    df = left(spark, dataset)
    counts = [r["count"] for r in df.where("col1 IS NOT NULL").groupBy("col1").count().collect()]
    k = len(counts)
    for r in sketches.key_count_quantiles(df, "col1", [0.5, 0.9, 0.99, 0.999]).collect():
        at_most = sum(1 for c in counts if c <= r.key_rows)
        below = sum(1 for c in counts if c < r.key_rows)
        target = r.percentile * k
        assert below - 0.01 * k <= target <= at_most + 0.01 * k


@pytest.mark.parametrize("dataset", DATASETS)
def test_failure_shares_within_tolerance(spark, dataset):
    df = left(spark, dataset)
    n = df.count()
    got = {r.position: r.failed_share for r in sketches.failure_shares(df, LEFT_CLEANING_RULES).collect()}
    for i, rule in enumerate(LEFT_CLEANING_RULES):
        exact = df.where(~F.coalesce(F.expr(rule.condition), F.lit(False))).count() / n
        assert abs(got[i] - exact) <= max(0.002, 0.1 * exact)
