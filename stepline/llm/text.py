"""Vectorised word and shingle hashing over Arrow string columns.

All functions work on the UTF-8 bytes of a whole column at once, so the cost is a few
numpy passes per byte and no Python object is made per word.  A word is a run of
bytes other than space and 0x09-0x0D; A-Z count as a-z.  NULL counts as empty text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MASK = (1 << 64) - 1
CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers whose output bits all depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def odd_constants(n: int, seed: int = 1) -> np.ndarray:
    """n fixed pseudo-random odd 64-bit multipliers."""
    steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(steps + np.uint64(seed * 0x632BE59BD9B4E019 & MASK)) | np.uint64(1)


SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
FOLD = np.arange(256)
FOLD[65:91] += 32
BYTE_CODE = np.where(SPACE, np.uint64(0), odd_constants(256, 7)[FOLD])
CASED_CODE = np.where(SPACE, np.uint64(0), odd_constants(256, 7))
POWER = np.uint64(0x9E3779B97F4A7C15 | 1)


class _Powers:
    """Powers of POWER modulo 2^64, extended when a longer word turns up."""

    values = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> np.ndarray:
        if len(cls.values) < n:
            steps = np.full(max(n, 4096), POWER)
            steps[0] = 1
            cls.values = np.multiply.accumulate(steps)
        return cls.values


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 offsets that bound its texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and the n + 1 bounds of each text's words.

    Without ``fold``, A-Z differ from a-z.
    """
    codes = BYTE_CODE if fold else CASED_CODE
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    solid = ~SPACE[data]
    before = np.empty(len(data), bool)
    before[0] = False
    before[1:] = solid[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.flatnonzero(solid & ~before)
    bounds = np.searchsorted(starts, offsets)
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + CHUNK_BYTES)))
        end = starts[to] if to < len(starts) else len(data)
        own = starts[at:to] - starts[at]
        part = codes[data[starts[at] : end]]
        lengths = np.diff(own, append=end - starts[at])
        place = np.arange(len(part)) - np.repeat(own, lengths)
        part *= _Powers.upto(int(lengths.max()))[place]
        out[at:to] = np.add.reduceat(part, own)
        at = to
    return mix(out), bounds


def word_spans(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of bytes not marked in ``apart`` starts and ends; none spans two texts."""
    solid = np.zeros(len(data) + 1, bool)
    np.logical_not(apart[data], out=solid[:-1])
    begins = solid[:-1].copy()
    begins[1:] &= ~solid[:-2]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = solid[heads]
    ends = solid[:-1] & ~solid[1:]
    tails = offsets[1:][offsets[1:] > 0] - 1
    ends[tails] = solid[tails]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = BYTE_CODE) -> np.ndarray:
    """64-bit hashes of the given pieces of the data (sorted, apart from each other, none empty)."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + CHUNK_BYTES)))
        lengths = ends[at:to] - starts[at:to]
        own = np.cumsum(lengths) - lengths
        place = np.arange(own[-1] + lengths[-1]) - np.repeat(own, lengths)
        part = codes[data[place + np.repeat(starts[at:to], lengths)]]
        part *= _Powers.upto(int(lengths.max()))[place]
        out[at:to] = np.add.reduceat(part, own)
        at = to
    return mix(out)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``width`` words in each text, and their n + 1 bounds.

    A text with fewer words has its whole sequence as its one shingle; one without
    words has none.
    """
    counts = np.diff(bounds)
    factors = odd_constants(width, 3)
    out = np.zeros(len(words), np.uint64)
    for j in range(width):
        out[: max(0, len(words) - j)] += words[j:] * factors[j]
    short = np.flatnonzero((counts > 0) & (counts < width))
    first = bounds[short]
    whole = np.zeros(len(short), np.uint64)
    for j in range(width - 1):
        there = counts[short] > j
        whole[there] += words[first[there] + j] * factors[j]
    out[first] = whole + counts[short].astype(np.uint64)
    n_out = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    last = np.repeat(bounds[:-1] + n_out, counts)
    kept = out[np.arange(len(words)) < last]
    return mix(kept), np.concatenate([[0], np.cumsum(n_out)])


def text_slices(column: pa.Array, most: int = 4 * CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``most`` bytes of text each, one row at least."""
    _, offsets = utf8(column)
    at = 0
    while at < len(offsets) - 1:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield at, to
        at = to


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Whole groups of equal keys from batches already sorted by ``keys``."""
    held: list[pa.RecordBatch] = []
    last: tuple | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        changed = np.zeros(batch.num_rows, bool)
        for key in keys:
            values = batch.column(key).to_numpy(zero_copy_only=False)
            changed[1:] |= values[1:] != values[:-1]
        first = tuple(batch.column(k)[0].as_py() for k in keys)
        changed[0] = first != last
        at = 0
        for cut in np.flatnonzero(changed):
            if cut > at:
                held.append(batch.slice(at, cut - at))
            if held:
                yield pa.Table.from_batches(held)
            held, at = [], int(cut)
        held.append(batch.slice(at))
        last = tuple(batch.column(k)[batch.num_rows - 1].as_py() for k in keys)
    if held:
        yield pa.Table.from_batches(held)
