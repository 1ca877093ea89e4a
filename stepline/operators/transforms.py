"""Dataset transformations: constant columns, tagged unions, key counts, key matches.

All are narrow DataFrame plans except :func:`key_counts` (partial aggregate,
one exchange on the keys, final aggregate) and :func:`keep_matching_keys` (a
left semi join).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNT_COLUMN = "count"


def literal(value) -> Column:
    """A literal column whose type follows the JSON value it came from.

    Strings, numbers, booleans and lists keep their types; ``None`` becomes a
    NULL string so the column can be stored.  Objects are refused.
    """
    if isinstance(value, dict):
        raise TypeError("a constant column cannot hold a JSON object")
    if value is None:
        return F.lit(None).cast("string")
    return F.lit(value)


def with_literal_column(df: DataFrame, column_name: str, value) -> DataFrame:
    """Add ``column_name`` holding ``value`` on every row.

    A column whose name matches ignoring case is replaced where it stands;
    otherwise the new column goes last.
    """
    return df.withColumn(column_name, literal(value))


def tagged_union(
    df1: DataFrame,
    df2: DataFrame,
    tag1: tuple[str, object],
    tag2: tuple[str, object],
) -> DataFrame:
    """Tag each side with its own constant column, then union by column name.

    Rows are neither removed nor merged.  Columns a side lacks are NULL; types
    are widened by Spark's union rules (for example INT with BIGINT gives
    BIGINT).  Column order: ``df1``'s columns, ``tag1``, columns only in
    ``df2``, ``tag2``.
    """
    left = with_literal_column(df1, *tag1)
    right = with_literal_column(df2, *tag2)
    return left.unionByName(right, allowMissingColumns=True)


def nway_tagged_union(sources: Mapping[str, DataFrame] | Sequence[tuple[str, DataFrame]], tag_column: str = "origin") -> DataFrame:
    """Union any number of sources by name, tagging each row with its source's alias.

    Columns come in order of first appearance, the tag column last.  The plan
    is a single Union of narrow projections: no shuffle, however many sources
    there are.
    """
    items = list(sources.items()) if isinstance(sources, Mapping) else list(sources)
    if not items:
        raise ValueError("a union needs at least one source")
    tagged = [df.withColumn(tag_column, F.lit(alias)) for alias, df in items]
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    return out.select(*[F.col(f"`{c}`") for c in out.columns if c != tag_column], tag_column)


def key_list(keys: str | Iterable[str] | None) -> list[str]:
    if keys is None:
        return []
    if isinstance(keys, str):
        return [keys]
    return list(keys)


def key_counts(df: DataFrame, keys: str | Iterable[str] | None) -> DataFrame:
    """Rows per key value: the key columns plus ``count``.

    NULL keys form one group.  An empty key list gives one row with the total
    count, also on empty input.  Spark plans this as a partial aggregate before
    the exchange, so each task ships one row per key it saw, and a hot key
    costs no more than any other.
    """
    cols = key_list(keys)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(COUNT_COLUMN))


def keep_matching_keys(df1: DataFrame, df2: DataFrame, key: str) -> DataFrame:
    """Rows of ``df1`` whose ``key`` equals the key of at least one ``df2`` row.

    A left semi join: how often a key repeats in ``df2`` does not matter, and NULL keys never
    match.  A key may be hot on either side.  Repeats in ``df2`` are removed per group of its
    partitions, which leaves a few rows of any key.  That grouping is not the join's, so both
    sides are exchanged for the join itself, and adaptive execution can split a hot key of
    ``df1`` across tasks.
    """
    part = F.pmod(F.spark_partition_id(), F.lit(8)).alias("part")
    keys = df2.where(F.col(key).isNotNull()).select(F.col(key), part).distinct().select(key)
    return df1.join(keys, on=key, how="left_semi")
