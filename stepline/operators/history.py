"""What held when: validity intervals per key, from events in any order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_of_each(df: DataFrame, keys: Sequence[str], newest: Sequence[str]) -> DataFrame:
    """One row for each combination of ``keys``: the greatest by the ``newest`` columns in turn, NULL lowest.

    A plain maximum, so a key with very many rows is reduced where they are read.
    """
    others = [c for c in df.columns if c not in {*keys, *newest}]
    best = F.max(F.struct(*newest, *others)).alias("best")
    return df.groupBy(*keys).agg(best).select(*[F.col(c) if c in keys else F.col(f"best.{c}").alias(c) for c in df.columns])


def value_history(df: DataFrame, key: str, time: str, values: Sequence[str], arrived: str, spread_over: int = 64) -> DataFrame:
    """The versions of each key's values: key, valid_from, valid_to, the values and event_count.

    Of the rows that share key and time, the one that ``arrived`` last counts, then the one
    with the greatest values.  A version begins where a value differs from the event before
    (NULL equals NULL) and ends where the next one begins; the last one has no end.  Rows
    without a key are left out.  Repeated rows and the order of the input change nothing.

    A key with very many events is worked on in spans of time, one row group each: first
    every span finds its versions, then those that only continue the span before are joined
    to it.  What one task gets of a key is thus a span's events, and afterwards its versions.
    """
    known = df.where(F.col(key).isNotNull()).select(key, time, *values, arrived)
    events = latest_of_each(known, [key, time], [arrived, *values]).drop(arrived)
    bounds = known.agg(F.min(time).alias("low"), F.max(time).alias("high")).first()
    if bounds["low"] is None:
        span = F.lit(0)
    else:
        low, high = (F.unix_micros(F.lit(bounds[b])) for b in ("low", "high"))
        span = F.floor((F.unix_micros(time) - low) * spread_over / (high - low + 1)).cast("int")

    def versions(rows: DataFrame, within: list[str], events_in: Column) -> DataFrame:
        """Reduce rows that carry on the values of the row before to one row with its first time."""
        order = Window.partitionBy(*within).orderBy(time)
        state = F.struct(*values)
        changed = ~state.eqNullSafe(F.lag(state).over(order)) | F.lag(F.lit(1)).over(order).isNull()
        numbered = rows.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(order))
        return numbered.groupBy(*within, "version", *values).agg(F.min(time).alias(time), events_in.alias("event_count"))

    in_spans = versions(events.withColumn("span", span), [key, "span"], F.count("*"))
    whole = versions(in_spans.drop("version"), [key], F.sum("event_count"))
    ends = F.lead(time).over(Window.partitionBy(key).orderBy(time)).alias("valid_to")
    return whole.select(key, F.col(time).alias("valid_from"), ends, *values, "event_count")
