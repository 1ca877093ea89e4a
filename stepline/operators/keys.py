"""Key profiling: uniqueness checks, repeated keys and the heaviest keys.

Every function starts from a key count (partial aggregate, exchange, final
aggregate), so a key holding a third of all rows is collapsed map-side to one
row per task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepline.operators.transforms import COUNT_COLUMN, key_counts


def duplicate_keys(df: DataFrame, keys) -> DataFrame:
    """Key values held by more than one row, with their row counts (NULL is one group)."""
    return key_counts(df, keys).where(F.col(COUNT_COLUMN) > 1)


def uniqueness_summary(counts: DataFrame) -> DataFrame:
    """From key counts: distinct_keys, repeated_keys and whether every key is unique."""
    return counts.agg(
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col(COUNT_COLUMN) > 1).alias("repeated_keys"),
    ).select("distinct_keys", "repeated_keys", (F.col("repeated_keys") == 0).alias("passed"))


def top_keys(df: DataFrame, key: str, n: int = 20) -> DataFrame:
    """The ``n`` non-NULL key values with the most rows, ties to the smaller key.

    Columns: rank (1 = most rows), the key, count, and share of all rows of
    ``df`` (NULL keys included in the denominator).  The top-n is taken with a
    per-task bounded sort and a merge of at most ``n`` rows per task; the
    total row count is a scalar subquery over the same scan.
    """
    counts = key_counts(df.where(F.col(key).isNotNull()), [key])
    order = [F.col(COUNT_COLUMN).desc(), F.col(key).asc()]
    top = counts.orderBy(*order).limit(n)
    total = df.agg(F.count(F.lit(1))).scalar()
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(
        "rank",
        key,
        F.col(COUNT_COLUMN).cast("bigint").alias(COUNT_COLUMN),
        (F.col(COUNT_COLUMN) / total).cast("double").alias("share"),
    )
