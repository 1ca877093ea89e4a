"""Scores of texts under a bigram model kept as an Elias-Fano trie in shared files.

The first level holds the hashes of all training words, the second one, below each word,
all words ever seen after it.  Both are monotone sequences: high bits in unary,
low bits packed.  A successor is stored relative to its context (context number times
vocabulary plus word number), so one search answers a pair.  Probabilities are
interpolated with absolute discounting and kept as one byte each.

Levels are cut into shards by word hash, more of them the more tokens there are, and one
task builds one shard.  Spark counts and builds them; workers map the
files into memory, so executors of one machine share the pages and nothing is broadcast.
"""

from __future__ import annotations

import io
import os
import uuid
from collections.abc import Iterator
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepline.llm.storage import partitions, shared_folder, stored
from stepline.llm.text import sorted_groups, text_slices, utf8, word_hashes

END = np.uint64(0x5BD1E9955BD1E995)
DISCOUNT = 0.75
STEP = 0.05  # of log10 between probability codes: 256 codes reach down to 10 ** -12.75
HELD = 4_000_000
SHARD_TOKENS = 1 << 23  # training tokens, and so at most as many word pairs, for one task


def local_path(folder: str) -> str:
    """The mounted path of a shared folder; only such files can be mapped into memory."""
    parts = urlparse(folder)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"{folder} is not a mounted folder, so model levels cannot be mapped from it")
    return parts.path


class Monotone:
    """An increasing sequence of 64-bit numbers in Elias-Fano form."""

    names = ("shape", "unary", "zeros", "low")

    def __init__(self, shape: np.ndarray, unary: np.ndarray, zeros: np.ndarray, low: np.ndarray):
        self.size, self.bits = int(shape[0]), int(shape[1])
        self.unary, self.zeros = unary, zeros
        self.fields = np.ndarray(len(low) - 7, "<u8", low, strides=(1,))

    @staticmethod
    def arrays(values: np.ndarray) -> dict[str, np.ndarray]:
        size = len(values)
        bits = max(0, min(56, int(values[-1] if size else 0).bit_length() - max(size, 1).bit_length()))
        high = (values >> np.uint64(bits)).astype(np.int64)
        buckets = int(high[-1]) + 1 if size else 1
        ones = np.zeros(-(-(size + buckets + 1) // 64) * 64, np.uint8)
        ones[high + np.arange(size)] = 1
        unary = np.packbits(ones, bitorder="little").view("<u8")
        before = np.cumsum(64 - np.bitwise_count(unary).astype(np.int64))
        packed = [np.zeros(0, np.uint8)]
        for at in range(0, size, 1 << 16):
            part = (values[at : at + (1 << 16), None] >> np.arange(bits, dtype=np.uint64)) & np.uint64(1)
            packed.append(np.packbits(part.astype(np.uint8).ravel(), bitorder="little"))
        low = np.concatenate([*packed, np.zeros(8, np.uint8)])
        return {"shape": np.array([size, bits]), "unary": unary, "zeros": np.concatenate([[0], before]), "low": low}

    def bucket_end(self, bucket: np.ndarray) -> np.ndarray:
        """How many values have high bits up to ``bucket``: the place of that zero in the unary part."""
        word = np.searchsorted(self.zeros, bucket, "right") - 1
        left, place = ~self.unary[word], word * 64
        rest = bucket - self.zeros[word]
        for width in (32, 16, 8, 4, 2, 1):
            lower = left & np.uint64((1 << width) - 1)
            count = np.bitwise_count(lower).astype(np.int64)
            beyond = rest >= count
            rest = rest - np.where(beyond, count, 0)
            left = np.where(beyond, left >> np.uint64(width), lower)
            place = place + np.where(beyond, width, 0)
        return place - bucket

    def low_bits(self, at: np.ndarray) -> np.ndarray:
        first = at * self.bits
        return (self.fields[first >> 3] >> (first & 7).astype(np.uint64)) & np.uint64((1 << self.bits) - 1)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1."""
        out = np.full(len(values), -1)
        high = (values >> np.uint64(self.bits)).astype(np.int64)
        asked = np.flatnonzero(high < self.zeros[-1] - 1) if self.size else np.zeros(0, np.int64)
        high, low = high[asked], values[asked] & np.uint64((1 << self.bits) - 1)
        end = self.bucket_end(high)
        start = np.where(high > 0, self.bucket_end(np.maximum(high - 1, 0)), 0)
        last = end.copy()
        while (open_ := start < end).any():
            middle = (start + end) // 2
            less = open_ & (self.low_bits(np.minimum(middle, self.size - 1)) < low)
            start = np.where(less, middle + 1, start)
            end = np.where(open_ & ~less, middle, end)
        hit = start < last
        hit &= self.low_bits(np.minimum(start, self.size - 1)) == low
        out[asked[hit]] = start[hit]
        return out


def save(folder: str, **arrays: np.ndarray) -> None:
    """Write arrays under their names; a retried task replaces whole files."""
    os.makedirs(folder, exist_ok=True)
    for name, values in arrays.items():
        held = io.BytesIO()
        np.save(held, values)
        draft = f"{folder}/{name}-{uuid.uuid4().hex}"
        with open(draft, "wb") as out:
            out.write(held.getbuffer())
        os.replace(draft, f"{folder}/{name}.npy")


def mapped(folder: str, name: str) -> np.ndarray:
    return np.load(f"{folder}/{name}.npy", mmap_mode="r")


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with one end token after each text, and their bounds per text."""
    words, bounds = word_hashes(*utf8(column))
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with their summed counts."""
    joined = np.concatenate(keys)
    order = np.argsort(joined, kind="stable")
    joined, n = joined[order], np.concatenate(counts)[order]
    cuts = np.flatnonzero(np.concatenate([[True], joined[1:] != joined[:-1]])) if len(joined) else np.zeros(0, np.int64)
    return joined[cuts], np.add.reduceat(n, cuts) if len(cuts) else n


def counted(pieces: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Counts of all values, summed up as far as memory allows."""
    keys, counts, held = [], [], 0
    for piece in pieces:
        key, n = np.unique(piece, return_counts=True)
        keys, counts, held = [*keys, key], [*counts, n], held + len(key)
        if held > HELD:
            yield summed(keys, counts)
            keys, counts, held = [], [], 0
    if keys:
        yield summed(keys, counts)


def code(probability: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-np.log10(np.maximum(probability, 1e-300)) / STEP), 0, 255).astype(np.uint8)


class Trie:
    """The levels below ``folder``, opened shard by shard as they are asked for."""

    def __init__(self, folder: str, shard_bits: int, sizes: list[int], train_tokens: int, once: int):
        self.folder, self.shard_bits = folder, shard_bits
        self.first = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.words, self.train_tokens = int(self.first[-1]), train_tokens
        self.unseen = (once + 1) / (train_tokens + 2)
        self.levels: dict[tuple[str, int], tuple] = {}

    def level(self, name: str, shard: int, extra: str) -> tuple[Monotone, np.ndarray]:
        if (name, shard) not in self.levels:
            folder = f"{self.folder}/{name}/{shard}"
            parts = [mapped(folder, n) for n in Monotone.names]
            self.levels[name, shard] = Monotone(*parts), mapped(folder, extra)
        return self.levels[name, shard]

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers (-1 where unknown) and training counts of sorted hashes."""
        number, count = np.full(len(hashes), -1), np.zeros(len(hashes), np.int64)
        shards = shard_of(hashes, self.shard_bits)
        for shard in np.unique(shards):
            a, b = np.searchsorted(shards, [shard, shard + 1])
            if self.first[shard + 1] > self.first[shard]:
                keys, counts = self.level("words", int(shard), "counts")
                at = keys.find(hashes[a:b] & np.uint64((1 << (64 - self.shard_bits)) - 1))
                known = np.flatnonzero(at >= 0)
                number[a + known], count[a + known] = at[known] + self.first[shard], counts[at[known]]
        return number, count

    def successors(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of sorted (context << 32 | word) pairs, NaN where not stored, and the back-off's."""
        found, back = np.full(len(pairs), np.nan), np.zeros(len(pairs))
        context, word = pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)
        cuts = np.searchsorted(context.astype(np.int64), self.first)
        for shard in np.flatnonzero(np.diff(cuts)):
            a, b = cuts[shard], cuts[shard + 1]
            keys, codes = self.level("pairs", int(shard), "codes")
            own = context[a:b] - np.uint64(self.first[shard])
            at = keys.find(own * np.uint64(self.words) + word[a:b])
            known = np.flatnonzero(at >= 0)
            found[a + known] = codes[at[known]] * -STEP
            if ("backs", shard) not in self.levels:
                self.levels["backs", shard] = (mapped(f"{self.folder}/pairs/{shard}", "backs"),)
            back[a:b] = self.levels["backs", shard][0][own.astype(np.int64)] * -STEP
        return found, back

    def word_shares(self, count: np.ndarray) -> np.ndarray:
        """Unigram probability; all unseen words together have the share of words seen once."""
        return np.where(count > 0, count / self.train_tokens * (1 - self.unseen), self.unseen)


def shard_of(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)


def train(texts: DataFrame) -> Trie:
    """Count the words and word pairs of all texts (column text) and write the trie."""
    spark = texts.sparkSession
    folder = local_path(shared_folder(spark, "ngram-trie"))
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        streams = (
            tokens(b.column("text").slice(at, to - at))[0] for b in batches for at, to in text_slices(b.column("text"))
        )
        for key, n in counted(streams):
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], ["word", "n"])

    every = texts.select("text").mapInArrow(words, "word long, n long")
    every = stored(every.groupBy("word").agg(F.sum("n").alias("n")), "ngram-words")
    counted_tokens = every.agg(F.sum("n")).first()[0] or 0
    bits = max(partitions(spark).bit_length() - 1, (counted_tokens // SHARD_TOKENS).bit_length())
    shard = F.shiftrightunsigned("word", 64 - bits).cast("int") if bits else F.lit(0)

    def write_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["shard"]):
            shard, key = group.column("shard")[0].as_py(), group.column("word").to_numpy().view(np.uint64)
            order = np.argsort(key)
            n = group.column("n").to_numpy()[order]
            rest = key[order] & np.uint64((1 << (64 - bits)) - 1)
            save(f"{folder}/words/{shard}", counts=n.astype(np.uint32), **Monotone.arrays(rest))
            row = {"shard": shard, "words": len(n), "tokens": int(n.sum()), "once": int((n == 1).sum())}
            yield pa.RecordBatch.from_pylist([row])

    dealt = every.withColumn("shard", shard).repartitionById(1 << bits, "shard")
    written = dealt.mapInArrow(write_words, "shard long, words long, tokens long, once long").collect()
    sizes = [0] * (1 << bits)
    for r in written:
        sizes[r.shard] = r.words
    if sum(sizes) >= 1 << 32:
        raise ValueError("word pairs are packed as two 32-bit numbers, which hold no more than 4,294,967,295 words")
    facts = (folder, bits, sizes, sum(r.tokens for r in written), sum(r.once for r in written))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie(*facts)

        def streams() -> Iterator[np.ndarray]:
            for batch in batches:
                for at, to in text_slices(batch.column("text")):
                    own, place = np.unique(tokens(batch.column("text").slice(at, to - at))[0], return_inverse=True)
                    number = trie.look_up(own)[0][place].astype(np.uint64)
                    end = number[-1]  # a text begins after the end of another one
                    before = np.concatenate([[end], number[:-1]])
                    yield before << np.uint64(32) | number

        for key, n in counted(streams()):
            cuts = np.searchsorted((key >> np.uint64(32)).astype(np.int64), trie.first)
            for shard in np.flatnonzero(np.diff(cuts)):
                a, b = cuts[shard], cuts[shard + 1]
                row = {"shard": int(shard), "pairs": key[a:b].tobytes(), "n": n[a:b].astype(np.uint32).tobytes()}
                yield pa.RecordBatch.from_pylist([row], pa.schema([("shard", pa.int32()), ("pairs", pa.binary()), ("n", pa.binary())]))

    def write_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie(*facts)
        for group in sorted_groups(batches, ["shard"]):
            shard = group.column("shard")[0].as_py()
            keys = [np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("pairs")]
            key, n = summed(keys, [np.frombuffer(x.as_buffer(), np.uint32).astype(np.int64) for x in group.column("n")])
            context = (key >> np.uint64(32)).astype(np.int64) - trie.first[shard]
            word = (key & np.uint64(0xFFFFFFFF)).astype(np.int64)
            counts = mapped(f"{folder}/words/{shard}", "counts")
            kept = np.bincount(context, n - DISCOUNT, minlength=len(counts))
            back = np.clip(1 - kept / counts, 1e-6, 1)
            shares = np.zeros(len(word))
            owner = np.searchsorted(trie.first, word, "right") - 1
            for other in np.unique(owner):
                own = owner == other
                seen = mapped(f"{folder}/words/{other}", "counts")[word[own] - trie.first[other]]
                shares[own] = trie.word_shares(seen)
            chance = (n - DISCOUNT) / counts[context] + back[context] * shares
            relative = context.astype(np.uint64) * np.uint64(trie.words) + word.astype(np.uint64)
            save(f"{folder}/pairs/{shard}", codes=code(chance), backs=code(back), **Monotone.arrays(relative))
            yield pa.RecordBatch.from_pylist([{"shard": shard, "pairs": len(key)}])

    blobs = texts.select("text").mapInArrow(pairs, "shard int, pairs binary, n binary")
    dealt = blobs.repartitionById(1 << bits, "shard")
    dealt.mapInArrow(write_pairs, "shard long, pairs long").collect()  # every word has a successor, so no shard is left out
    return Trie(*facts)


def scored(documents: DataFrame, trie: Trie, id_column: str = "doc_id") -> DataFrame:
    """Every whole text's log10 probability, beside that of a plain smoothed word count.

    Returns the id, n_tokens (words and one end), n_known (those seen in training),
    train_tokens, base_score and score.  NULL and empty texts are just the end token.
    With no training text every token is unseen.  Repeated rows give repeated results.
    """
    facts = (trie.folder, trie.shard_bits, np.diff(trie.first).tolist(), trie.train_tokens, 0)
    unseen = trie.unseen

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Trie(*facts)
        own.unseen = unseen
        for batch in batches:
            for at, to in text_slices(batch.column("text")):
                part = batch.slice(at, to - at)
                stream, bounds = tokens(part.column("text"))
                words, place = np.unique(stream, return_inverse=True)
                number, count = own.look_up(words)
                base = np.log10((count + 0.5) / (own.train_tokens + 0.5 * (own.words + 1)))
                alone = np.log10(own.word_shares(count))[place]
                now = number[place]
                before = np.concatenate([now[-1:], now[:-1]])
                both, back = np.full(len(now), np.nan), np.zeros(len(now))
                follows = np.flatnonzero(before >= 0)
                if len(follows):
                    # An unseen word has the number of no word, so only its context is found.
                    word = np.where(now[follows] >= 0, now[follows], own.words).astype(np.uint64)
                    pair, where = np.unique(before[follows].astype(np.uint64) << np.uint64(32) | word, return_inverse=True)
                    found, down = own.successors(pair)
                    both[follows], back[follows] = found[where], down[where]
                    both[now < 0] = np.nan
                log = np.where(np.isnan(both), back + alone, both)
                starts = bounds[:-1]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(id_column),
                        pa.array(np.diff(bounds)),
                        pa.array(np.add.reduceat((count > 0).astype(np.int64)[place], starts)),
                        pa.array(np.full(len(starts), own.train_tokens)),
                        pa.array(np.add.reduceat(base[place], starts)),
                        pa.array(np.add.reduceat(log, starts)),
                    ],
                    [id_column, "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    columns = f"`{id_column}` long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return documents.select(id_column, "text").mapInArrow(score, columns)
