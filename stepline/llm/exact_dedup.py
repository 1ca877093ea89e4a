"""Exact duplicates through an extendible-hash index in shared files.

A text's hash picks a slot of the directory, and slots point to buckets.  A bucket that
holds more than ``CAPACITY`` texts is split by one more hash bit, which doubles the
directory.  Every text is sent to its bucket, whose owner task orders it by hash; texts
of one hash form a chain and are told apart there by all their bytes.

A hash that very many rows share would overfill its bucket however often that is split.
Such a chain stays out of the buckets: its copies collapse in the tasks that read them.
Only DataFrame functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepline.llm.storage import stored

CAPACITY = 128
DOUBLINGS = 3
MAX_DEPTH = 18  # bounds the directory, which every task holds, to some megabytes
CROWD = 256


def normal_text(text: Column) -> Column:
    """The text with each run of white space (space, 0x09-0x0D) as one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def directory(entries: DataFrame, capacity: int = CAPACITY) -> tuple[DataFrame, int]:
    """Slots of the directory with the bucket each points to, and the directory's depth.

    The depth starts where buckets would be full on average and doubles up to
    ``DOUBLINGS`` times where some are overfull, to ``MAX_DEPTH`` bits at most.  A bucket
    that is still overfull keeps all its texts; its owner task then sorts more of them.
    """
    full = math.ceil(math.log2(max(1, entries.count()) / capacity))
    start = min(max(0, full), MAX_DEPTH - DOUBLINGS)
    depth = start + DOUBLINGS
    slots = entries.groupBy(slot_of("hash", depth).alias("slot")).agg(F.count("*").alias("entries"))
    local = F.lit(depth)
    for bits in range(depth - 1, start - 1, -1):
        together = Window.partitionBy(F.shiftright("slot", depth - bits))
        slots = slots.withColumn(f"at_{bits}", F.sum("entries").over(together))
        local = F.when(F.col(f"at_{bits}") <= capacity, bits).otherwise(local)
    slots = slots.withColumn("depth", local)
    first_slot = F.expr(f"shiftleft(shiftright(slot, {depth} - depth), {depth} - depth)")
    return slots.select("slot", "depth", first_slot.alias("bucket")), depth


def slot_of(hash_column: str, depth: int) -> Column:
    """The first ``depth`` bits of a 64-bit hash."""
    return F.shiftrightunsigned(hash_column, 64 - depth) if depth else F.lit(0).cast("long")


def settled_in_buckets(texts: DataFrame, slots: DataFrame, depth: int) -> DataFrame:
    """Send each text to its bucket and compare it there with the others of its chain."""
    routed = (
        texts.withColumn("slot", slot_of("hash", depth))
        .join(F.broadcast(slots.select("slot", "bucket")), "slot")
        .repartition("bucket")
    )
    equal = Window.partitionBy("bucket", "hash", "normal")
    return routed.select(
        "id",
        F.min("id").over(equal).alias("keep_id"),
        F.count("*").over(equal).alias("group_size"),
        F.sha2("normal", 256).alias("text_sha256"),
        "bucket",
    )


def settled_crowds(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Collapse the copies of crowded chains where they are read, then look every row up."""
    links = stored(
        texts.groupBy("hash", "normal")
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("hash", F.sha2("normal", 256).alias("text_sha256"), "keep_id", "group_size"),
        "dedup-crowds",
    )
    return keys.join(links, ["hash", "text_sha256"]).select(
        "id", "keep_id", "group_size", "text_sha256", F.lit(None).cast("long").alias("bucket")
    )


def exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = CAPACITY,
    crowd: int = CROWD,
) -> DataFrame:
    """For every row, the row that stays of those with an equal text.

    Texts are equal when they are identical after ``normal_text``.  Returns the id,
    keep_id, group_size (rows with that text), kept, text_sha256 and bucket (NULL for texts
    of a hash that more than ``crowd`` rows share).  NULL and empty texts are one group.
    Rows that repeat an id are one document: if it stays, all of them are marked kept.  A
    group whose ids are all NULL has a NULL keep_id and keeps every row.  An empty table
    gives no rows; other columns are not read.
    """
    texts = documents.select(F.col(id_column).alias("id"), normal_text(F.col(text_column)).alias("normal"))
    texts = texts.withColumn("hash", F.xxhash64("normal"))
    keys = stored(texts.select("id", "hash", F.sha2("normal", 256).alias("text_sha256")), "dedup-keys")
    # At most 65,536 hashes can each have more than this many rows, so they can be broadcast.
    most = max(crowd, keys.count() >> 16)
    crowded = F.broadcast(
        stored(keys.groupBy("hash").count().where(F.col("count") > most).select("hash"), "dedup-crowded-hashes")
    )
    slots, depth = directory(keys.join(crowded, "hash", "left_anti"), capacity)
    found = settled_in_buckets(texts.join(crowded, "hash", "left_anti"), stored(slots, "dedup-directory"), depth)
    found = found.union(
        settled_crowds(texts.join(crowded, "hash", "left_semi"), keys.join(crowded, "hash", "left_semi"))
    )
    return found.select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
        "bucket",
    )
