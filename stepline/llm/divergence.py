"""How far the sources of a language differ in the terms they use.

Every source gives every term of its language a share, and the audit compares these shares
term by term.  Most terms of a source share their count with many others, so the terms are
kept as bitmaps: for 64 terms at a time, one 64-bit word for each source and count says
which of them occur that often.  Two such words ANDed tell how many terms have one count
here and the other there, and the divergence is worked out once for all of them.  Terms
that a source lacks are the complement of all its words.

All arithmetic is in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepline.llm.storage import stored
from stepline.llm.text import FOLD, mix, odd_constants, span_hashes, text_slices, utf8, word_spans

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
SLICE_BYTES = 1 << 23
CELLS_AT_ONCE = 1 << 21

# A term is a run of letters A-Z and a-z and of characters beyond ASCII.
APART = np.ones(256, bool)
APART[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


def first_of_each(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts the keys, and where each distinct key begins in it."""
    order = np.argsort(keys)
    ordered = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))


def cut_out(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given pieces of the UTF-8 bytes as strings."""
    lengths = ends - starts
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    at = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - starts, lengths)
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data[at])]
    return pa.Array.from_buffers(pa.large_string(), len(starts), buffers).cast(pa.string())


def term_counts(documents: DataFrame) -> DataFrame:
    """lang, source, term, n (its occurrences there) and docs (documents with it)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in text_slices(batch.column("text"), SLICE_BYTES):
                part = batch.slice(at, to - at)
                data, offsets = utf8(part.column("text"))
                data = FOLD[data].astype(np.uint8)
                starts, ends = word_spans(data, offsets, APART)
                if not len(starts):
                    continue
                lang, source = (part.column(c).dictionary_encode() for c in ("lang", "source"))
                group = lang.indices.to_numpy() * np.int64(len(source.dictionary)) + source.indices.to_numpy()
                document = np.searchsorted(offsets, starts, "right") - 1
                hashes = span_hashes(data, starts, ends)
                salt = odd_constants(2, 9)
                order, first = first_of_each(mix(hashes + document.astype(np.uint64) * salt[0]))
                n, once = np.diff(first, append=len(order)), order[first]
                own = group[document[once]]
                order, first = first_of_each(mix(hashes[once] + own.astype(np.uint64) * salt[1]))
                shown = once[order[first]]
                named = pa.array(document[shown])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("lang").take(named),
                        part.column("source").take(named),
                        cut_out(data, starts[shown], ends[shown]),
                        pa.array(np.add.reduceat(n[order], first)),
                        pa.array(np.diff(first, append=len(order))),
                    ],
                    ["lang", "source", "term", "n", "docs"],
                )

    found = documents.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: str, total: str, terms: str) -> Column:
    """1 + floor(SCALE * (n + 2) / (total + 2 * terms)), exact for counts of any size."""
    whole = f"CAST({n} + 2 AS DECIMAL(20, 0)) * CAST({SCALE} AS DECIMAL(10, 0))"
    return F.expr(f"1 + {whole} DIV CAST({total} + 2 * {terms} AS DECIMAL(20, 0))")


def gap(p: str, q: str) -> Column:
    """floor((p - q)^2 / (p + q))"""
    return F.expr(f"(({p} - {q}) * ({p} - {q})) DIV ({p} + {q})")


def joint_gaps(members: np.ndarray, shares: np.ndarray, bits: np.ndarray, absent: np.ndarray) -> np.ndarray:
    """The summed gaps of every pair of sources over up to 64 terms.

    ``bits`` says which terms have the share ``shares`` in the source ``members`` (sorted).
    ``absent`` has each source's share of a term that it lacks.
    """
    present = np.zeros(len(absent), np.uint64)
    np.bitwise_or.at(present, members, bits)
    rest = ~present & np.bitwise_or.reduce(bits)
    lacking = np.flatnonzero(rest)
    members = np.concatenate([members, lacking])
    shares = np.concatenate([shares, absent[lacking]])
    bits = np.concatenate([bits, rest[lacking]])
    sums = np.zeros(len(absent) ** 2, np.int64)
    step = max(1, CELLS_AT_ONCE // len(bits))
    for at in range(0, len(bits), step):
        joint = np.bitwise_count(bits[at : at + step, None] & bits)
        a, b = np.nonzero(joint)
        p, q = shares[a + at], shares[b]
        np.add.at(sums, members[a + at] * len(absent) + members[b], joint[a, b] * ((p - q) ** 2 // (p + q)))
    return sums.reshape(len(absent), len(absent))


def pair_sums(bitmaps: DataFrame) -> DataFrame:
    """lang, a, b and value, the gaps of two sources summed over all terms.

    A task holds one number for each pair of sources of the languages it meets, as the
    result does.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, levels, absent in zip(*(batch.column(c) for c in ("lang", "levels", "absent")), strict=True):
                levels, absent = levels.values, absent.values.to_numpy()
                members, shares, bits = (levels.field(c).to_numpy() for c in ("member", "share", "bits"))
                found = joint_gaps(members, shares, bits.view(np.uint64), absent)
                sums[lang.as_py()] = sums.get(lang.as_py(), 0) + found
        for lang, found in sums.items():
            a, b = np.nonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(a), pa.string()), pa.array(a), pa.array(b), pa.array(found[a, b])],
                ["lang", "a", "b", "value"],
            )

    found = bitmaps.mapInArrow(compare, "lang string, a long, b long, value long")
    return found.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(
    documents: DataFrame,
    least_documents: int = LEAST_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    text_column: str = "text",
    lang_column: str = "lang",
    source_column: str = "source",
) -> DataFrame:
    """Compare the term shares of all sources of each language, and of each source with its language.

    A language keeps the terms that occur in at least ``least_documents`` of its documents.
    Returns lang, source, part, item, value and rank.  Part ``pair`` has every other source
    of the language with the gaps of all terms summed, largest first.  Part ``term`` has the
    ``top_terms`` terms that the source uses and that stand out most against the language.
    Ties go by the item's code points.

    NULL texts, languages and sources count as empty strings, repeated rows as documents of
    their own.  A source without any term is compared like the others, and one that is alone
    in its language has no pairs.  Other columns are not read.
    """
    named = [F.coalesce(F.col(c), F.lit("")).alias(to) for c, to in ((lang_column, "lang"), (source_column, "source"))]
    docs = documents.select(*named, F.col(text_column).alias("text"))
    counts = stored(term_counts(docs), "term-counts")

    # Terms that are about equally frequent share a block, as they then share counts as well.
    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    terms = terms.where(F.col("docs") >= least_documents).drop("docs")
    terms = terms.repartitionByRange("lang", F.desc("lang_n"), "term").sortWithinPartitions("lang", F.desc("lang_n"), "term")
    terms = stored(terms.withColumn("place", F.monotonically_increasing_id()), "terms")
    cells = stored(counts.join(terms, ["lang", "term"]).drop("docs"), "term-cells")

    languages = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
    member = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = stored(groups.fillna(0, ["total", "terms", "lang_total"]).withColumn("member", member.cast("long")), "term-groups")

    shares = cells.join(groups, ["lang", "source"]).withColumn("share", share("n", "total", "terms"))
    levels = shares.groupBy("lang", F.shiftright("place", 6).alias("block"), "member", "share").agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(place & 63 AS INT))")).alias("bits")
    )
    blocks = levels.groupBy("lang", "block").agg(F.sort_array(F.collect_list(F.struct("member", "share", "bits"))).alias("levels"))
    absent = groups.where("terms > 0").withColumn("share", share("0", "total", "terms"))
    absent = absent.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("member", "share"))).alias("found"))
    bitmaps = blocks.join(absent.select("lang", F.col("found.share").alias("absent")), "lang").select("lang", "levels", "absent")
    sums = pair_sums(bitmaps)

    one, other = groups.select("lang", "source", F.col("member").alias("a")), groups.select("lang", F.col("source").alias("item"), F.col("member").alias("b"))
    pairs = one.join(other, "lang").where("a <> b").join(sums, ["lang", "a", "b"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    standing_out = shares.withColumn("lang_share", share("lang_n", "lang_total", "terms")).where("share > lang_share")
    standing_out = standing_out.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), gap("share", "lang_share").alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (
        pairs.withColumn("rank", F.row_number().over(order))
        .unionByName(standing_out.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms))
    )
