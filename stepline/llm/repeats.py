"""Stretches of a text that repeat with a fixed period, and the text without the repeats.

Suffixes of a text that begin with the same words form classes, which grow as fewer common
words are asked for.  Going from the longest common beginning (LCP) down, neighbours in the
suffix order are united as in Kruskal's algorithm, and every class keeps its positions in
order.  Two positions that become neighbours in a class, no further apart than their LCP,
begin a stretch that repeats with their distance as its period.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepline.llm.text import mix, odd_constants, text_slices, utf8, word_hashes

LEAST_WORDS = 6
LEAST_PERIODS = 4
SLICE_BYTES = 1 << 22
RUN = "struct<start: long, length: long, period: long>"


def suffix_neighbours(codes: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in the suffix order of each text that share ``least`` words or more: a, b and their LCP.

    ``codes`` are the words of all texts, ``bounds`` the texts' n + 1 bounds.  Ranks by the
    first 1, 2, 4, ... words are refined for suffixes that still share theirs.
    """
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    key = mix(codes + text * odd_constants(1, 13)[0])
    rank = np.zeros(len(codes), np.int64)
    open_ = np.arange(len(codes))
    levels = []
    while len(open_):
        order = np.argsort(key, kind="stable")
        open_, key = open_[order], key[order]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        group = rank[open_]
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])) if levels else np.zeros(1, np.int64)
        starts = np.flatnonzero(new)
        base = first[np.searchsorted(first, starts, "right") - 1]
        sizes = np.diff(starts, append=len(open_))
        rank[open_] = np.repeat(group[starts] + starts - base, sizes)
        levels.append(rank.copy())
        open_ = open_[np.repeat(sizes > 1, sizes)]
        step = 1 << (len(levels) - 1)
        after = open_ + step
        follows = np.where(after < len(codes), rank[np.minimum(after, len(codes) - 1)] + 1, 0)
        key = rank[open_] * np.int64(len(codes) + 1) + follows
    enough = max(0, least.bit_length() - 1)
    if len(levels) <= enough:
        return (np.zeros(0, np.int64),) * 3
    order = np.argsort(rank)
    alike = levels[enough][order]
    at = np.flatnonzero(alike[1:] == alike[:-1])
    a, b = order[at], order[at + 1]
    common = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        x, y = a + common, b + common
        inside = np.maximum(x, y) < len(codes)
        same = inside & (levels[k][np.where(inside, x, 0)] == levels[k][np.where(inside, y, 0)])
        common += same.astype(np.int64) << k
    kept = common >= least
    return a[kept], b[kept], common[kept]


def repeated_stretches(codes: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int]]:
    """start, length and period of every run, in order; starts count through all texts.

    A run has at least LEAST_WORDS words and LEAST_PERIODS periods.  Its first word and the
    one a period later have the rest of the run as their LCP, so each run is found once,
    where the word before does not repeat.
    """
    least = LEAST_WORDS - 1
    a, b, common = suffix_neighbours(codes, bounds, least)
    falling = np.argsort(-common, kind="stable")
    before = np.empty(len(codes), np.uint64)
    before[1:] = codes[:-1]
    heads = set(bounds[:-1].tolist())
    owner: dict[int, int] = {}
    classes: dict[int, list[int]] = {}
    runs = []

    def root(x: int) -> int:
        top = x
        while (up := owner.get(top, top)) != top:
            top = up
        while x != top:
            owner[x], x = top, owner.get(x, x)
        return top

    def meet(i: int, j: int, lcp: int) -> None:
        period = j - i
        if period * (LEAST_PERIODS - 1) <= lcp and lcp + period >= LEAST_WORDS and (i in heads or before[i] != before[j]):
            runs.append((i, lcp + period, period))

    for x, y, lcp in zip(a[falling].tolist(), b[falling].tolist(), common[falling].tolist(), strict=True):
        x, y = root(x), root(y)
        large, small = classes.pop(x, None) or [x], classes.pop(y, None) or [y]
        if len(large) < len(small):
            x, y, large, small = y, x, small, large
        owner[y] = x
        places = [bisect_left(large, position) for position in small]
        for n, (position, place) in enumerate(zip(small, places, strict=True)):
            if place and (not n or places[n - 1] < place):
                meet(large[place - 1], position, lcp)
            if place < len(large) and (n + 1 == len(small) or places[n + 1] > place):
                meet(position, large[place], lcp)
        if len(small) * 8 < len(large):
            for position, place in zip(reversed(small), reversed(places), strict=True):
                large.insert(place, position)
        else:
            large = sorted(large + small)
        classes[x] = large
    return sorted(runs)


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that any run holds after its first period."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def periodic_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id, runs and collapsed text of every document.

    A run is a stretch of words with a smallest period, at least 4 periods and 6 words long,
    that no neighbouring word extends.  ``runs`` has start (the number of the first word),
    length and period, all in words, ordered by start, then period.  ``collapsed`` has the
    words that no run holds after its first period, joined by single spaces.

    Words are runs of characters other than space and 0x09-0x0D, and letters' case counts.
    NULL and empty texts have no runs and an empty collapsed text.  Repeated rows give
    repeated results, an empty table none; other columns are not read.  A text is worked on
    as a whole, which takes a few hundred bytes of memory per word.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in text_slices(batch.column("text"), SLICE_BYTES):
                part = batch.slice(at, to - at)
                data, offsets = utf8(part.column("text"))
                codes, bounds = word_hashes(data, offsets, fold=False)
                own: list[list[tuple[int, int, int]]] = [[] for _ in range(to - at)]
                runs = repeated_stretches(codes, bounds)
                texts = np.searchsorted(bounds, [r[0] for r in runs], "right") - 1
                for text, (start, length, period) in zip(texts.tolist(), runs, strict=True):
                    own[text].append((start - int(bounds[text]), length, period))
                whole = data.tobytes()
                words = (whole[a:b].split() for a, b in zip(offsets[:-1], offsets[1:], strict=True))
                left = [b" ".join(collapsed(w, r) if r else w) for w, r in zip(words, own, strict=True)]
                kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
                found = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in rs] for rs in own]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(found, kind), pa.array(left, pa.binary()).cast(pa.string())],
                    ["id", "runs", "collapsed"],
                )

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = rows.mapInArrow(find, f"id {rows.schema['id'].dataType.simpleString()}, runs array<{RUN}>, collapsed string")
    return found.withColumnRenamed("id", id_column)


def run_digests(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per document the number of runs, the one with the most periods, and checksums.

    ``runs_sha256`` covers the lines ``start,length,period`` of all runs, ``collapsed_sha256``
    the collapsed text.  Of runs with equally many periods the first one is shown.
    """
    best = F.reduce(
        "runs",
        F.get("runs", F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    shown = found.select("*", best.alias("best"))
    return shown.select(
        id_column,
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"best.{name}").alias(name) for name in ("start", "length", "period")],
        F.expr("best.length * 1000 DIV best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
