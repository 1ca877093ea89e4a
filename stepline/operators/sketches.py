"""Cheap estimates that size a quality job before running it.

* distinct keys: a HyperLogLog sketch (``hll_sketch_agg``) -- one global
  aggregate of mergeable sketches, no shuffle of keys;
* heavy keys: rows are counted per hash bucket of the key, then the keys of the
  few heavy buckets; nothing proportional to the number of keys is shuffled;
* distribution of rows per key: exact key counts, then ``percentile_approx``;
* rule failure shares: one aggregate of rule flags over all rows, nothing written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepline.operators.quality import Rule, with_rule_flags, flag_names
from stepline.operators.transforms import COUNT_COLUMN, key_counts



def approx_distinct(tables: Mapping[str, DataFrame], key: str, lg_config_k: int = 16) -> DataFrame:
    """One row per table: table_name and its estimated number of distinct non-NULL keys.

    Each table is folded into one HyperLogLog sketch (``hll_sketch_agg``):
    tasks build sketches of at most ``2**lg_config_k`` registers and only those
    are merged, so no key is shuffled.  With ``lg_config_k=16`` the relative
    standard error is about 0.4 percent.
    """
    parts = [
        df.agg(
            F.hll_sketch_estimate(F.hll_sketch_agg(F.col(key), lg_config_k)).cast("double").alias("approx_distinct")
        ).select(F.lit(name).alias("table_name"), "approx_distinct")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def heavy_keys(
    df: DataFrame, key: str, min_share: float = 0.01, report_share: float | None = None, buckets: int = 65_536
) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their row counts.

    Rows are first counted per hash bucket of the key.  A heavy key makes its bucket
    heavy, so only the keys of the few heavy buckets (at most ``1 / report_share``) are
    then counted one by one.  Counts are exact and no heavy key is missed, whatever the
    size of the table.

    Keys whose share is at least ``report_share`` (by default three quarters of
    ``min_share``) are returned.
    """
    report_share = 0.75 * min_share if report_share is None else report_share
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets))
    keys = df.select(key)
    per_bucket = keys.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("rows"))
    shared = per_bucket.withColumn("total", F.sum("rows").over(Window.partitionBy()))
    found = shared.where(F.col("rows") >= report_share * F.col("total")).collect()
    total = found[0]["total"] if found else 0
    counts = key_counts(keys.where(F.col(key).isNotNull() & bucket.isin([r["bucket"] for r in found])), [key])
    return counts.where(F.col(COUNT_COLUMN) >= report_share * total).select(
        key, F.col(COUNT_COLUMN).cast("double").alias("approx_count")
    )


def key_count_quantiles(df: DataFrame, key: str, percentiles: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Quantiles of rows-per-key over the non-NULL keys: percentile, key_rows.

    The rank error of ``percentile_approx`` is at most ``1 / accuracy`` of the
    number of keys.
    """
    counts = key_counts(df.where(F.col(key).isNotNull()), [key])
    pct = F.array(*[F.lit(float(p)) for p in percentiles])
    q = counts.agg(F.percentile_approx(COUNT_COLUMN, pct, accuracy).alias("q"))
    return q.select(
        F.posexplode("q").alias("i", "key_rows")
    ).select(
        F.element_at(pct, F.col("i") + 1).cast("double").alias("percentile"),
        F.col("key_rows").cast("bigint").alias("key_rows"),
    )


def failure_shares(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Share of rows breaking each rule: position, failed_share.

    One aggregate over all rows that reads only the columns the rules name; nothing is
    published and no row is moved.
    """
    rules = list(rules)
    flags = flag_names(rules)
    agg = with_rule_flags(df, rules, flags).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(~F.col(f)).alias(f"failed_{i}") for i, f in enumerate(flags)]
    )
    entries = [
        F.struct(
            F.lit(i).cast("int").alias("position"),
            (F.col(f"failed_{i}") / F.greatest(F.col("rows"), F.lit(1))).cast("double").alias("failed_share"),
        )
        for i in range(len(rules))
    ]
    return agg.select(F.inline(F.array(*entries)))
