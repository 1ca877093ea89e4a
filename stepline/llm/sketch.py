"""Document fingerprints that keep every shingle hash below a fixed fraction of the hash range.

The sketch of a text is the part of its set of five-word shingle hashes that lies below
``FRACTION`` of all hashes, so its size follows the text.  Sketches of parts merge by
union, and the share of a short text inside a very long one can be estimated from the
two sketches alone.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepline.llm.storage import block_of, id_bounds, partitions
from stepline.llm.text import shingle_hashes, text_slices, utf8, word_hashes

FRACTION = 0.5
WORDS = 5
RANGES_PER_TASK = 4
TEXTS_AT_ONCE = 512


def sketches(texts: pa.Array, fraction: float = FRACTION, width: int = WORDS) -> list[np.ndarray]:
    """The sorted retained hashes of each text, shortened to 32 bits.

    A text none of whose hashes lies below the fraction keeps its smallest one, so only
    texts without words have an empty sketch.
    """
    limit = np.uint64(int(fraction * 2**64) - 1)
    out = []
    for at, to in text_slices(texts):
        hashes, bounds = shingle_hashes(*word_hashes(*utf8(texts.slice(at, to - at))), width)
        for first, last in zip(bounds[:-1], bounds[1:], strict=True):
            own = hashes[first:last]
            kept = own[own <= limit]
            if last > first and not len(kept):
                kept = own.min(keepdims=True)
            out.append(np.unique(kept.astype(np.uint32)))
    return out


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of a's shingles that b has too; 1 if a has none."""
    return len(np.intersect1d(a, b, assume_unique=True)) / len(a) if len(a) else 1.0


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity of the two shingle sets; 1 if both are empty."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) or len(b) else 1.0


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of two texts taken together, but for shingles across their border."""
    return np.union1d(a, b)


def as_string(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype("<u4").tobytes()).decode()


def from_string(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


RESULT = (
    "{id} long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, next_containment double"
)


def edit_sensitivity(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text, an edited form of it and its successor, and compare them.

    The edited form replaces the last quarter of the characters by as many from the start
    of the next text in id order (the first text follows the last one).  NULL ids come first,
    and rows that share an id follow each other by a hash of their texts; each row has its
    own result.  NULL text counts as empty; the only text of a table follows itself.

    The rows are cut into id ranges, several for each task.  The first row of each range also
    goes to the range before it, so every task has the successors of all its rows.  A task
    reads its rows in order and holds a few hundred texts at a time.
    """
    tasks = partitions(documents.sparkSession)
    bounds = id_bounds(documents, id_column, RANGES_PER_TASK * tasks)
    place = F.coalesce(F.col(id_column), F.lit(-(2**63)))
    text = F.coalesce(text_column, F.lit(""))
    rows = documents.select(
        F.col(id_column).alias("id"), text.alias("text"), place.alias("place"), F.xxhash64(text).alias("tie"),
        block_of(place, bounds).alias("block"),
    )
    # One row for each range, on the driver and broadcast.
    first = rows.groupBy("block").agg(F.min(F.struct("place", "tie")).alias("first")).orderBy("block").collect()
    befores = [first[-1].block, *(r.block for r in first[:-1])] if first else []
    heads = [(before, r.first.place, r.first.tie) for before, r in zip(befores, first, strict=True)]
    found = documents.sparkSession.createDataFrame(heads, "before int, place long, tie long")
    last = rows.join(F.broadcast(found), ["place", "tie"]).dropDuplicates(["place", "tie"])
    last = last.select("id", "text", "place", "tie", F.col("before").alias("block"), F.lit(True).alias("after_all"))
    placed = rows.withColumn("after_all", F.lit(False)).unionByName(last)
    ordered = placed.repartition(tasks, "block").sortWithinPartitions("block", "after_all", "place", "tie")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = pa.Table.from_batches([batch.slice(at, TEXTS_AT_ONCE)])
                part = part if held is None else pa.concat_tables([held, part])
                if part.num_rows > 1:
                    yield compared(part.combine_chunks(), id_column)
                held = part.slice(part.num_rows - 1)

    return ordered.select("id", "text", "after_all").mapInArrow(compare, RESULT.format(id=f"`{id_column}`"))


def compared(rows: pa.Table, id_column: str) -> pa.RecordBatch:
    """Results for all rows but the last, each with the next row as its successor.

    Rows that end a range are only successors.
    """
    texts = rows.column("text").to_pylist()
    edited = []
    for text, following in zip(texts, texts[1:], strict=False):
        n = len(text) // 4
        edited.append(text[: len(text) - n] + following[:n])
    own = sketches(pa.array(texts, pa.large_string()))
    changed = sketches(pa.array(edited, pa.large_string()))
    n = len(edited)
    found = pa.RecordBatch.from_pydict(
        {
            id_column: rows.column("id").slice(0, n).combine_chunks(),
            "n_chars": pa.array([len(t) for t in texts[:n]], pa.int64()),
            "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
            "fingerprint": [as_string(s) for s in own[:n]],
            "edited_fingerprint": [as_string(s) for s in changed],
            "near_edited": [likeness(a, b) for a, b in zip(own[:n], changed, strict=True)],
            "near_next": [likeness(a, b) for a, b in zip(own[:n], own[1:], strict=True)],
            "next_containment": [containment(a, b) for a, b in zip(own[:n], own[1:], strict=True)],
        }
    )
    return found.filter(pc.invert(rows.column("after_all").slice(0, n).combine_chunks()))
