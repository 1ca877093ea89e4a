"""Documents packed into training sequences of a fixed length by best-two-fit.

A sequence starts with the longest unpacked piece and takes the longest that still
fits, until none does.  Then its smallest piece makes way for the two unpacked pieces
that fill the widened gap most tightly, if they fill it better.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepline.llm.storage import stored
from stepline.llm.subwords import SubwordEncoder
from stepline.llm.text import text_slices

SEQUENCE_TOKENS = 1024
END_ID = 2
PIECES_PER_TASK = 100_000
PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids_crc32 long"


def two_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence number and offset of each piece (all 1..room long), and the number of sequences."""
    order = np.argsort(lengths, kind="stable")
    next_of = np.searchsorted(lengths[order], np.arange(room + 2)).tolist()
    end_of = next_of[1:]
    unpacked = sum(1 << int(n) for n in np.unique(lengths))
    returned: dict[int, list[int]] = {}
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def count(n: int) -> int:
        return end_of[n] - next_of[n] + len(returned.get(n, ()))

    def take(n: int) -> int:
        nonlocal unpacked
        back = returned.get(n)
        if back:
            row = back.pop()
        else:
            row = order[next_of[n]]
            next_of[n] += 1
        if not count(n):
            unpacked &= ~(1 << n)
        return row

    def longest(upto: int) -> int:
        return (unpacked & ((2 << upto) - 1)).bit_length() - 1

    def tightest_pair(gap: int, better_than: int) -> tuple[int, int]:
        best, pair = better_than, (0, 0)
        a = longest(gap - 1)
        while 2 * a > best and a > 0:
            b = longest(min(a, gap - a))
            if b == a and count(a) < 2:
                b = longest(a - 1)
            if b > 0 and a + b > best:
                best, pair = a + b, (a, b)
                if best == gap:
                    break
            a = longest(a - 1)
        return pair

    made = 0
    while unpacked:
        held, gap = [], room
        while gap and (n := longest(gap)) > 0:
            held.append((n, take(n)))
            gap -= n
        if gap and unpacked:
            n, row = held[-1]
            pair = tightest_pair(gap + n, n)
            if pair[0]:
                held.pop()
                held += [(m, take(m)) for m in pair]
                returned.setdefault(n, []).append(row)
                unpacked |= 1 << n
        at = 0
        for n, row in held:
            sequence[row], offset[row] = made, at
            at += n
        made += 1
    return sequence, offset, made


def token_pieces(
    documents: DataFrame, tokenizer_file: str, room: int = SEQUENCE_TOKENS, id_column: str = "doc_id"
) -> DataFrame:
    """Every document's ids, end id included, as pieces of at most ``room`` tokens.

    Only the first piece of a longer document may be shorter.  Returns positions,
    lengths and checksums; the ids themselves are not kept.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SubwordEncoder.load(tokenizer_file)
        for batch in batches:
            for at, to in text_slices(batch.column("text")):
                part = batch.slice(at, to - at)
                ids, bounds = encoder.encode(part.column("text"), END_ID)
                sizes = np.diff(bounds)
                pieces = -(-sizes // room)
                document = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                end = sizes[document] - (pieces[document] - 1 - piece) * room
                start = np.where(piece == 0, 0, end - room)
                cuts = zip((bounds[document] + start).tolist(), (bounds[document] + end).tolist(), strict=True)
                sums = np.fromiter((zlib.crc32(ids[a:b]) for a, b in cuts), np.int64, len(document))
                columns = [part.column("doc_id").take(pa.array(document)), *map(pa.array, (piece.astype(np.int32), start, end - start, sums))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(cut, PIECE_COLUMNS)


def packed_pieces(
    documents: DataFrame, tokenizer_file: str, room: int = SEQUENCE_TOKENS, id_column: str = "doc_id"
) -> DataFrame:
    """Pack all documents and return one row per piece with its sequence and offset there.

    Full pieces are sequences by themselves.  The others are dealt to groups of about
    ``PIECES_PER_TASK``, each packed by one task; a group leaves at most a few sequences
    part-filled.  NULL and empty texts are one-token pieces.  Rows that repeat an id are
    packed one by one.  An empty table gives no rows.
    """
    pieces = stored(token_pieces(documents, tokenizer_file, room, id_column), "token-pieces")
    short = pieces.where(F.col("length") < room)
    groups = max(1, round(short.count() / PIECES_PER_TASK))
    columns = f"{PIECE_COLUMNS}, sequence_id long, offset long"

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset, _ = two_fit(group["length"].to_numpy(), room)
        number = int(group["dealt"].iloc[0])
        return group.drop(columns="dealt").assign(sequence_id=number + groups * sequence, offset=offset)

    place = F.xxhash64("doc_id", "start", "ids_crc32", F.monotonically_increasing_id())
    dealt = short.withColumn("dealt", F.pmod(place, F.lit(groups)))
    full = pieces.where(F.col("length") == room).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return dealt.groupBy("dealt").applyInPandas(pack, columns).unionByName(full)
