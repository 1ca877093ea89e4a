"""Token ids as Parquet list columns that can be read in part.

Documents lie in ascending id order, one range of ids per file.  Token ids use
dictionary encoding (16 bits each before compression), ids and positions delta
encoding.  Row groups are small and pages bounded in rows, with the page index that
Parquet writes, so a reader fetches only the documents or the columns it asks for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepline.llm.storage import partitions
from stepline.llm.subwords import SubwordEncoder
from stepline.llm.text import text_slices

END_ID = 2
LAYOUT = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#start_in_block": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.row.count.limit": "1000",
}
COLUMNS = "doc_id long, block int, start_in_block long, n_tokens long, tokens array<int>"


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = END_ID,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Encode every whole text, append the end id and write the token files.

    NULL and empty texts give just the end id.  Rows that repeat an id each keep their
    own tokens, in any order among themselves; NULL ids come first.  An empty table
    gives a folder without rows.  Other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SubwordEncoder.load(tokenizer_file)
        block, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at, to in text_slices(batch.column("text")):
                part = batch.slice(at, to - at)
                ids, bounds = encoder.encode(part.column("text"), end_id)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(np.full(to - at, block, np.int32)),
                        pa.array(start + bounds[:-1]),
                        pa.array(np.diff(bounds)),
                        pa.ListArray.from_arrays(bounds.astype(np.int32), ids.view(np.int32)),
                    ],
                    ["doc_id", "block", "start_in_block", "n_tokens", "tokens"],
                )
                start += len(ids)

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    ordered = rows.repartitionByRange(partitions(documents.sparkSession), "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, COLUMNS).write.options(**LAYOUT).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents with ``start``, the ids of all documents before each one.

    Only the files' position columns are read for the starts; a filter on doc_id reaches
    the page index, and unselected columns are not read.  The broadcast side has one row
    of two numbers per file.
    """
    files = spark.read.schema(COLUMNS).parquet(path)
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = files.groupBy("block").agg(F.sum("n_tokens").alias("ids"))
    starts = blocks.select("block", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("block_start"))
    return files.join(F.broadcast(starts), "block").select(
        "doc_id", (F.col("block_start") + F.col("start_in_block")).alias("start"), "n_tokens", "tokens"
    )


def token_checksums(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32, the checksum of each document's ids as 32-bit little-endian."""

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            ids = lists.values.to_numpy().astype("<u4", copy=False)
            ends = lists.offsets.to_numpy()
            found = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            sizes = np.diff(ends).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(sizes), pa.array(found, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    columns = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return tokens.select("doc_id", "start", "tokens").mapInArrow(checksums, columns)
