"""Totals over a stream, kept up to date one micro-batch at a time.

The totals lie in buckets.  A micro-batch reads and rewrites only the buckets that it
touches, so a small batch costs little however large the table is.  What a batch starts from
is what the batch before it committed, so a batch that is run again gives the same totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stepline.operators.transforms import key_counts, key_list
from stepline.targets.commits import BATCH, Commit, PartTable, fresh_batch_folder, parts_name, run_stream
from stepline.workspace import Workspace

BUCKET = "stepline_bucket"
HOUR, WEEK = 3_600_000_000, 7 * 86_400_000_000  # microseconds


def buckets_of(changes: DataFrame) -> list[int]:
    """The buckets that a batch touches: at most as many as the table has."""
    return sorted(r[0] for r in changes.select(BUCKET).distinct().collect())


def bucket_parts(table: PartTable, folder: str, buckets: Sequence[int], **more: int) -> list[tuple[str, dict, str]]:
    return [(table.name, {BUCKET: b, **more}, f"{folder}/{BUCKET}={b}") for b in buckets]


def maintain_key_counts(
    ws: Workspace, stream: DataFrame, keys, name: str, comment: str | None = None, buckets: int | None = None
) -> str:
    """Keep table ``name`` equal to the row count per key of everything ``stream`` has delivered.

    Keys are dealt to buckets by their hash.  The first batch fixes the number of buckets, by
    default as many as a shuffle has partitions.
    """
    names = key_list(keys)
    schema = key_counts(stream, keys).schema
    by_bucket = T.StructType([T.StructField(BUCKET, T.IntegerType())])
    table = PartTable(parts_name(name), schema, by_bucket, name, comment, replaced=True)
    by = [F.col(f"`{k}`") for k in names]

    def write_batch(batch: DataFrame, batch_id: int, last: Commit | None) -> Commit:
        folder = fresh_batch_folder(ws, name, batch_id)
        dealt = last.buckets if last else buckets or int(ws.spark.conf.get("spark.sql.shuffle.partitions"))
        bucket = F.pmod(F.xxhash64(*by), F.lit(dealt)) if by else F.lit(0)
        key_counts(batch, keys).withColumn(BUCKET, bucket.cast("int")).write.parquet(f"{folder}/changes")
        changes = ws.spark.read.parquet(f"{folder}/changes")
        touched = buckets_of(changes)
        if last is not None:
            changes = changes.unionByName(table.read(ws).where(F.col(BUCKET).isin(touched)))
        counts = changes.groupBy(*by, BUCKET).agg(F.sum("count").alias("count"))
        counts.repartition(BUCKET).write.partitionBy(BUCKET).parquet(f"{folder}/counts")
        return Commit(batch_id, bucket_parts(table, f"{folder}/counts", touched), buckets=dealt)

    run_stream(ws, stream, name, [table], write_batch, [], reads_tables=True)
    return ws.names.table(name)


def start_of(step: int, time: str) -> str:
    """SQL for the microseconds since 1970 at which the step (in UTC) that ``time`` lies in starts."""
    return f"unix_micros(`{time}`) - pmod(unix_micros(`{time}`), {step})"


def maintain_hourly_totals(
    ws: Workspace,
    stream: DataFrame,
    name: str,
    time: str = "event_time",
    key: str = "col1",
    value: str = "col2",
    record: Sequence[str] = ("col1", "col2", "note", "event_time"),
    comment: str | None = None,
) -> str:
    """Keep totals per UTC hour of ``time`` in table ``name``, counting every record once.

    Rows that agree in the ``record`` columns (NULL equals NULL) are one record, however
    often and however late it is delivered.  All distinct records are kept beside the totals
    by week, so a record is recognised at any age and no watermark drops it.  A batch adds its
    new records and works out the totals anew for the weeks that have some.

    Columns: event_hour, record_count, key_count (distinct keys that are not NULL) and
    total_<value> (NULL if the hour has no value).
    """
    total = f"total_{value}"
    columns = T.StructType().add("event_hour", "timestamp").add("record_count", "long").add("key_count", "long")
    columns = columns.add(total, T.DecimalType(38, 0))
    by_week = T.StructType([T.StructField(BUCKET, T.IntegerType())])
    totals = PartTable(parts_name(name), columns, by_week, name, comment, replaced=True)
    fields = T.StructType([stream.schema[c] for c in record])
    seen = PartTable(f"{name}_records", fields, T.StructType([*by_week, T.StructField(BATCH, T.LongType())]))
    week = F.expr(f"CAST(({start_of(WEEK, time)}) DIV {WEEK} AS INT)")

    def write_batch(batch: DataFrame, batch_id: int, last: Commit | None) -> Commit:
        folder = fresh_batch_folder(ws, name, batch_id)
        found = batch.select(*record).distinct().withColumn(BUCKET, week)
        if last is not None:
            weeks = buckets_of(batch.select(week.alias(BUCKET)))
            same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in [*record, BUCKET]]
            found = found.alias("a").join(seen.read(ws).where(F.col(BUCKET).isin(weeks)).alias("b"), same, "left_anti")
        found.write.partitionBy(BUCKET).parquet(f"{folder}/records")
        fresh = ws.spark.read.schema(T.StructType([*fields, *by_week])).parquet(f"{folder}/records")
        touched = buckets_of(fresh)
        records = fresh if last is None else fresh.unionByName(seen.read(ws).where(F.col(BUCKET).isin(touched)).drop(BATCH))
        hours = records.groupBy(BUCKET, F.timestamp_micros(F.expr(start_of(HOUR, time))).alias("event_hour")).agg(
            F.count("*").alias("record_count"),
            F.count_distinct(key).alias("key_count"),
            F.sum(F.col(value).cast("decimal(38,0)")).alias(total),
        )
        hours.repartition(BUCKET).write.partitionBy(BUCKET).parquet(f"{folder}/totals")
        parts = bucket_parts(totals, f"{folder}/totals", touched) + bucket_parts(seen, f"{folder}/records", touched, **{BATCH: batch_id})
        return Commit(batch_id, parts)

    run_stream(ws, stream, name, [totals, seen], write_batch, [], reads_tables=True)
    return ws.names.table(name)
