"""The best segmentations of whole texts into SentencePiece pieces, and back to text.

A forward Viterbi pass gives the best score from a word's start to each place.  A
backward search then goes from the end; those scores are exact estimates of what is left,
so segmentations come out best first.  No piece crosses the start of a word, so the forward
pass runs over all distinct words of many texts at once.  It also tells how much each word's
second-best way loses; only the words that lose least are searched backward, and their ways
combined into the best segmentations of the text.

A merge-rank model holds no probabilities.  Pieces get the share that Zipf's law gives
their rank, and characters outside the vocabulary are spelt in byte pieces.
"""

from __future__ import annotations

import heapq
import itertools
import math
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stepline.llm.text import odd_constants, text_slices

FIRST_BYTE = 3
N_BEST = 3
UNITS = 1_000_000  # scores are whole numbers of this fraction, so equal sums are equal
NO_PATH = -(1 << 60)
LONGEST_WORD = 48  # longer words are searched one by one
SLOT_BITS = 20
STEP = np.uint64(0x9E3779B97F4A7C15)


def rolling(codes: np.ndarray) -> np.ndarray:
    """Hashes of all prefixes down the first axis, the empty one first."""
    out = np.zeros((len(codes) + 1, *codes.shape[1:]), np.uint64)
    for i, code in enumerate(codes):
        out[i + 1] = out[i] * STEP + code
    return out


def letter_grid(words: list[str], sizes: np.ndarray) -> np.ndarray:
    """One column per word with its characters' codes plus one, then zeros."""
    grid = np.zeros((len(words), int(sizes.max(initial=0))), np.uint64)
    grid[np.arange(grid.shape[1]) < sizes[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    grid[np.arange(grid.shape[1]) < sizes[:, None]] += np.uint64(1)
    return np.ascontiguousarray(grid.T)


class Segmenter:
    _loaded: dict[tuple[str, int], Segmenter] = {}

    def __init__(self, model_file: str, best: int = N_BEST, remembered: int = 200_000):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.best, self.remembered = best, remembered
        surface = [model.id_to_piece(i).replace("▁", " ") for i in range(model.vocab_size())]
        first = FIRST_BYTE + 256
        total = math.log(sum(1 / (r + 2.7) for r in range(len(surface) - first)))
        self.pieces = {p: (first + r, round((-math.log(r + 2.7) - total) * UNITS)) for r, p in enumerate(surface[first:])}
        self.byte_score = round((-math.log(len(surface)) - total - 2) * UNITS)
        self.longest = max(map(len, self.pieces))
        self.spelling = [bytes([i - FIRST_BYTE]) if FIRST_BYTE <= i < first else p.encode() for i, p in enumerate(surface)]
        # A line end that is in no piece is always spelt by itself, so it ends a word.
        self.words = re.compile(r" *[^ ]+| +" if any("\n" in p for p in self.pieces) else r" *[^ \n]+| +|\n")
        self.found: dict[str, list[tuple[int, bytes]]] = {}
        self.index_pieces()

    @classmethod
    def load(cls, model_file: str, best: int = N_BEST) -> Segmenter:
        """The segmenter of this worker process for that file."""
        if (model_file, best) not in cls._loaded:
            cls._loaded[model_file, best] = cls(model_file, best)
        return cls._loaded[model_file, best]

    def index_pieces(self) -> None:
        """Hash tables from a string's hash to its piece; pieces whose slot is taken go to the next table."""
        names = list(self.pieces)
        self.sizes = np.array([len(n) for n in names])
        self.ids, self.scores = np.array(list(self.pieces.values())).T
        self.hashes = rolling(letter_grid(names, self.sizes))[self.sizes, np.arange(len(names))]
        self.powers = np.multiply.accumulate(np.append(np.uint64(1), np.full(self.longest, STEP)))
        self.factors, self.tables = odd_constants(16, 5), []
        left = np.arange(len(names))
        while len(left):
            slots = np.full(1 << SLOT_BITS, -1, np.int32)
            at = self.hashes[left] * self.factors[len(self.tables)] >> np.uint64(64 - SLOT_BITS)
            slots[at] = left
            self.tables.append(slots)
            left = left[slots[at] != left]

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each string among the pieces, -1 for strings that are none."""
        out = np.full(len(hashes), -1, np.int32)
        for factor, slots in zip(self.factors, self.tables, strict=False):
            found = slots[hashes * factor >> np.uint64(64 - SLOT_BITS)]
            np.copyto(out, found, where=self.hashes[found] == hashes)
        return out

    def search(self, word: str) -> list[tuple[int, bytes]]:
        """Up to ``best`` segmentations of one word, best first, as scores and ids."""
        if word in self.found:
            return self.found[word]
        ending: list[list[tuple[int, int, tuple[int, ...]]]] = [[] for _ in range(len(word) + 1)]
        forward = [0] * (len(word) + 1)
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                piece = self.pieces.get(word[start:end])
                if piece:
                    ending[end].append((start, piece[1], (piece[0],)))
            if word[end - 1] not in self.pieces:
                spelt = tuple(FIRST_BYTE + b for b in word[end - 1].encode())
                ending[end].append((end - 1, self.byte_score * len(spelt), spelt))
            forward[end] = max(forward[start] + score for start, score, _ in ending[end])
        out: list[tuple[int, bytes]] = []
        ties = itertools.count()
        queue: list[tuple] = [(-forward[-1], 0, len(word), 0, None)]
        while queue and len(out) < self.best:
            _, _, at, behind, path = heapq.heappop(queue)
            if not at:
                ids = array("i")
                while path:
                    ids.extend(path[0])
                    path = path[1]
                out.append((behind, ids.tobytes()))
                continue
            for start, score, ids in ending[at]:
                total = behind + score
                heapq.heappush(queue, (-(forward[start] + total), -next(ties), start, total, (ids, path)))
        if len(word) <= LONGEST_WORD:
            if len(self.found) >= self.remembered:
                self.found.clear()
            self.found[word] = out
        return out

    def best_paths(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The Viterbi pass over all words at once.

        Returns the pieces' ids in a row, where each word's begin, how many they are, its
        score and how much its second-best segmentation loses (a huge number if it has none).
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        odd = sizes > LONGEST_WORD
        order = np.argsort(-sizes, kind="stable")
        order = order[odd.sum() :]
        own = sizes[order]
        hashes = rolling(letter_grid([words[i] for i in order], own))
        first = np.full(hashes.shape, NO_PATH)
        second, piece = first.copy(), np.zeros(hashes.shape, np.int32)
        first[0] = 0
        unknown = np.zeros(len(order), bool)
        for end in range(1, len(hashes)):
            n = int(np.searchsorted(-own, -end, "right"))
            for start in range(end - 1, max(0, end - self.longest) - 1, -1):
                found = self.lookup(hashes[end, :n] - hashes[start, :n] * self.powers[end - start])
                at = np.flatnonzero(found >= 0)
                if start == end - 1:
                    unknown[:n] |= found < 0
                found = found[at]
                one, two = first[start, at] + self.scores[found], second[start, at] + self.scores[found]
                top = first[end, at]
                second[end, at] = np.maximum(np.minimum(one, top), np.maximum(two, second[end, at]))
                first[end, at] = np.maximum(one, top)
                better = one > top
                piece[end, at[better]] = found[better]
        odd[order] = unknown
        path = np.full((len(order), len(hashes)), -1, np.int32)
        at, rows = own.copy(), np.flatnonzero(~unknown & (own > 0))
        while len(rows):
            chosen = piece[at[rows], rows]
            at[rows] -= self.sizes[chosen]
            path[rows, at[rows]] = chosen
            rows = rows[at[rows] > 0]
        used = path >= 0
        counts, starts, scores, losses = np.zeros((4, len(words)), np.int64)
        counts[order] = used.sum(axis=1)
        starts[order] = np.cumsum(counts[order]) - counts[order]
        scores[order] = first[own, np.arange(len(own))]
        losses[order] = scores[order] - second[own, np.arange(len(own))]
        ids = [self.ids[path[used]].astype(np.int32)]
        filled = len(ids[0])
        for i in np.flatnonzero(odd):
            (scores[i], best), *others = self.search(words[i])
            losses[i] = scores[i] - others[0][0] if others else -NO_PATH
            ids.append(np.frombuffer(best, np.int32))
            starts[i], counts[i] = filled, len(ids[-1])
            filled += len(ids[-1])
        return np.concatenate(ids), starts, counts, scores, losses

    def segment_all(self, texts: list[str]) -> Iterator[tuple[np.ndarray, list[float], list[list[tuple[int, int, np.ndarray]]]]]:
        """For each text the best ids, the scores of the best segmentations, and how the others differ.

        A difference is (first piece, pieces replaced, ids put there) in the best ids.
        """
        numbers: dict[str, int] = defaultdict(itertools.count().__next__)
        codes = [list(map(numbers.__getitem__, self.words.findall(f" {t}" if t else ""))) for t in texts]
        words = list(numbers)
        flat, starts, counts, scores, losses = self.best_paths(words)
        for own in codes:
            own = np.array(own, np.int64)
            sizes = counts[own]
            before = np.cumsum(sizes) - sizes
            ids = flat[np.repeat(starts[own] - before, sizes) + np.arange(sizes.sum())]
            changes = []
            # Only the words that lose least by a change can differ in the best segmentations.
            for i in np.argsort(losses[own], kind="stable")[: self.best - 1]:
                word = own[i]
                used = flat[starts[word] : starts[word] + counts[word]].tobytes()
                others = [(int(scores[word]) - s, int(i), o) for s, o in self.search(words[word]) if o != used]
                changes += others[: self.best - 1]
            changes = heapq.nsmallest(self.best - 1, changes)
            sets = [c for n in range(len(changes) + 1) for c in itertools.combinations(changes, n)]
            sets = [c for c in sets if len({i for _, i, _ in c}) == len(c)]
            sets = heapq.nsmallest(self.best, sets, key=lambda c: sum(loss for loss, _, _ in c))
            edits = [
                [(int(before[i]), int(sizes[i]), np.frombuffer(o, np.int32)) for _, i, o in sorted(c, key=lambda x: x[1])]
                for c in sets[1:]
            ]
            score = int(scores[own].sum())
            yield ids, [(score - sum(loss for loss, _, _ in c)) / UNITS for c in sets], edits

    def segment(self, text: str) -> tuple[np.ndarray, list[float], list[list[tuple[int, int, np.ndarray]]]]:
        """``segment_all`` for one text."""
        return next(self.segment_all([text]))

    def decode(self, ids: np.ndarray) -> str:
        """The text of a segmentation."""
        return b"".join(map(self.spelling.__getitem__, ids.tolist())).decode()[1:]


def edited(ids: np.ndarray, changes: list[tuple[int, int, np.ndarray]]) -> np.ndarray:
    """The ids of another segmentation, from the best one and how it differs."""
    for first, replaced, other in reversed(changes):
        ids = np.concatenate([ids[:first], other, ids[first + replaced :]])
    return ids


def segmented(documents: DataFrame, model_file: str, best: int = N_BEST, id_column: str = "doc_id") -> DataFrame:
    """The best segmentations of every whole text.

    Returns the id, n_pieces, ids, scores (best first), others (for each further
    segmentation its differences from the best) and round_trip, whether the ids decode to
    the text.  NULL and empty texts have no pieces and one score of 0.  Equal scores keep
    the order of the search.  Repeated rows give repeated results.
    """
    change = pa.struct([("first", pa.int32()), ("replaced", pa.int32()), ("ids", pa.list_(pa.int32()))])
    kinds = [pa.int64(), pa.list_(pa.int32()), pa.list_(pa.float64()), pa.list_(pa.list_(change)), pa.bool_()]
    names = [id_column, "n_pieces", "ids", "scores", "others", "round_trip"]

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Segmenter.load(model_file, best)
        for batch in batches:
            for at, to in text_slices(batch.column("text"), 1 << 21):
                part = batch.slice(at, to - at)
                rows = []
                texts = [t or "" for t in part.column("text").to_pylist()]
                for text, (ids, scores, others) in zip(texts, own.segment_all(texts), strict=True):
                    others = [[{"first": a, "replaced": n, "ids": new} for a, n, new in edits] for edits in others]
                    rows.append((len(ids), ids, scores, others, own.decode(ids) == text))
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(id_column), *columns], names)

    columns = (
        f"`{id_column}` long, n_pieces long, ids array<int>, scores array<double>, "
        "others array<array<struct<first: int, replaced: int, ids: array<int>>>>, round_trip boolean"
    )
    return documents.select(id_column, "text").mapInArrow(segment, columns)
