"""Text quality from random-indexing word vectors and a small neural network.

Every word has a fixed sparse random index vector.  A word's meaning vector is the sum
of the index vectors of its neighbours over the whole corpus; words share a table of
hashed rows.  A document is the mean of its words' vectors with their spread, which a
two-layer network turns into a probability, calibrated by a temperature.  Words are
runs of letters or digits, or runs of marks, so "end&&&" is two words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepline.llm.storage import partitions
from stepline.llm.text import BYTE_CODE, FOLD, SPACE, mix, text_slices, utf8

ROWS = 1 << 13
DIMENSIONS = 32
WINDOW = 2
INPUTS = 3 * DIMENSIONS
HIDDEN = 32
MAX_TRAINING_ROWS = 20_000
STRIPES = 16
SLICE_BYTES = 1 << 16  # the word vectors of this much text fit a processor's cache

MARK = np.zeros(256, bool)
MARK[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
KIND = np.where(SPACE, 0, np.where(MARK, 2, 1)).astype(np.int8)


def index_vectors(seed: int = 5) -> np.ndarray:
    """Two entries of +1 and two of -1 per row."""
    draw = np.random.default_rng(seed)
    places = draw.permuted(np.tile(np.arange(DIMENSIONS), (ROWS, 1)), axis=1)
    out = np.zeros((ROWS, DIMENSIONS), np.float32)
    rows = np.arange(ROWS)[:, None]
    out[rows, places[:, :2]] = 1
    out[rows, places[:, 2:4]] = -1
    return out


def word_rows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The table row of every word, and the words' bounds per text.

    A word is told by its first byte and the sum of its bytes' codes.
    """
    kind = KIND[data]
    first = np.ones(len(data), bool)
    first[1:] = kind[1:] != kind[:-1]
    first[offsets[:-1][offsets[:-1] < len(data)]] = True
    edges = np.flatnonzero(first)
    starts = edges[kind[edges] > 0]
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    codes = BYTE_CODE[data]
    sums = np.add.reduceat(codes, edges)[kind[edges] > 0]
    sums += FOLD[data[starts]].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mix(sums) % np.uint64(ROWS)).astype(np.int64), np.searchsorted(starts, offsets)


def neighbour_sums(texts: DataFrame) -> np.ndarray:
    """The meaning vectors of all table rows, from the neighbours of every word of every text.

    Each task sums its own texts and sends one small table in stripes, which Spark adds up.
    """
    index = texts.sparkSession.sparkContext.broadcast(index_vectors())
    height = ROWS // STRIPES

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros((ROWS, DIMENSIONS), np.float64)
        for batch in batches:
            for at, to in text_slices(batch.column("text"), SLICE_BYTES):
                rows, bounds = word_rows(*utf8(batch.column("text").slice(at, to - at)))
                text = np.repeat(np.arange(to - at), np.diff(bounds))
                seen = index.value[rows]
                near = np.zeros_like(seen)
                for gap in range(1, WINDOW + 1):
                    same = (text[gap:] == text[:-gap])[:, None]
                    near[gap:] += seen[:-gap] * same
                    near[:-gap] += seen[gap:] * same
                order = np.argsort(rows, kind="stable")
                if len(order):
                    cuts = np.flatnonzero(np.diff(rows[order], prepend=-1))
                    pairs[rows[order][cuts]] += np.add.reduceat(near[order], cuts, axis=0)
        blobs = [pairs[i * height : (i + 1) * height].tobytes() for i in range(STRIPES)]
        yield pa.RecordBatch.from_arrays([pa.array(range(STRIPES), pa.int32()), pa.array(blobs)], ["stripe", "sums"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for stripe, blob in zip(batch.column("stripe").to_pylist(), batch.column("sums"), strict=True):
                totals[stripe] = totals.get(stripe, 0) + np.frombuffer(blob.as_buffer())
        for stripe, total in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([stripe], pa.int32()), pa.array([total.tobytes()])], ["stripe", "sums"]
            )

    columns = "stripe int, sums binary"
    parts = texts.select("text").mapInArrow(local, columns)
    stripes = parts.repartition(min(STRIPES, partitions(texts.sparkSession)), "stripe").mapInArrow(added, columns)
    out = np.zeros((STRIPES, height * DIMENSIONS))
    for r in stripes.collect():
        out[r.stripe] += np.frombuffer(r.sums)
    vectors = out.reshape(ROWS, DIMENSIONS)
    return (vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9)).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean, spread and likeness to the word before of each text's word vectors.

    The likeness part tells repeated words from prose.  Texts without words have zeros.
    """
    parts = [pooled_slice(texts.slice(at, to - at), vectors) for at, to in text_slices(texts, SLICE_BYTES)]
    return np.concatenate([np.zeros((0, INPUTS), np.float32), *parts])


def pooled_slice(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    rows, bounds = word_rows(*utf8(texts))
    counts = np.diff(bounds)
    full = np.flatnonzero(counts)
    out = np.zeros((len(counts), INPUTS), np.float32)
    if len(full):
        own, starts, n = vectors[rows], bounds[:-1][full], counts[full][:, None]
        mean = np.add.reduceat(own, starts, axis=0) / n
        out[full, :DIMENSIONS] = mean
        spread = np.add.reduceat(own * own, starts, axis=0) / n - mean**2
        out[full, DIMENSIONS : 2 * DIMENSIONS] = np.sqrt(np.maximum(spread, 0))
        own[1:] *= own[:-1].copy()
        own[starts] = 0
        out[full, 2 * DIMENSIONS :] = np.add.reduceat(own, starts, axis=0) / n
    return out


class Network:
    """Two layers, trained by Adam on the log loss; a held-back fifth sets the temperature.

    Without any label the probability is one half for every text.
    """

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, epochs: int = 60, seed: int = 11):
        draw = np.random.default_rng(seed)
        self.layers: list[np.ndarray] = []
        if not len(inputs):
            return
        self.centre, self.scale = inputs.mean(axis=0), inputs.std(axis=0) + 1e-6
        x, y = (inputs - self.centre) / self.scale, labels.astype(np.float64)
        self.layers = [
            draw.normal(0, (1 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)),
            np.zeros(HIDDEN),
            draw.normal(0, (1 / HIDDEN) ** 0.5, HIDDEN),
            np.zeros(1),
        ]
        self.temperature = 1.0
        order = draw.permutation(len(x))
        held, used = order[: len(x) // 5], order[len(x) // 5 :]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.layers]
        step = 0
        for _ in range(epochs):
            for at in range(0, len(used), 128):
                rows = used[at : at + 128]
                step += 1
                for i, slope in enumerate(self.slopes(x[rows], y[rows])):
                    first, second = moments[i]
                    first += 0.1 * (slope - first)
                    second += 0.001 * (slope**2 - second)
                    rate = 0.003 * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
                    self.layers[i] -= rate * first / (np.sqrt(second) + 1e-8)
        if len(held):
            raw = self.logits(x[held])
            tried = np.geomspace(0.25, 8, 60)
            losses = [np.logaddexp(0, np.where(y[held] == 1, -raw, raw) / t).mean() for t in tried]
            self.temperature = float(tried[int(np.argmin(losses))])

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return np.tanh(x @ a + b) @ c + d[0]

    def slopes(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        a, b, c, d = self.layers
        hidden = np.tanh(x @ a + b)
        off = (1 / (1 + np.exp(-np.clip(hidden @ c + d[0], -40, 40))) - y) / len(y)
        back = np.outer(off, c) * (1 - hidden**2)
        return [x.T @ back + 1e-4 * a, back.sum(axis=0), hidden.T @ off + 1e-4 * c, off.sum(keepdims=True)]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        if not self.layers:
            return np.full(len(inputs), 0.5)
        raw = self.logits((inputs - self.centre) / self.scale) / self.temperature
        return 1 / (1 + np.exp(-np.clip(raw, -40, 40)))


class QualityModel:
    def __init__(self, vectors: np.ndarray, network: Network):
        self.vectors = vectors
        self.network = network

    @classmethod
    def train(cls, texts: DataFrame, labels: DataFrame, most: int = MAX_TRAINING_ROWS) -> QualityModel:
        """Word vectors from all ``texts``; the network from about ``most`` rows of ``labels``.

        ``texts`` has doc_id and text, ``labels`` has doc_id and label (0 or 1).
        """
        vectors = neighbour_sums(texts)
        known = labels.where("label IN (0, 1)")
        share = min(1.0, most / max(1, known.count()))
        # The sample's bound lets it be broadcast.
        drawn = F.broadcast(known.where(F.rand(7) < share).select("doc_id", "label"))
        names = [f"x{i}" for i in range(INPUTS)]

        def inputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = pooled(batch.column("text"), vectors)
                yield pa.RecordBatch.from_arrays([batch.column("label"), *map(pa.array, found.T)], ["label", *names])

        columns = ", ".join(["label int", *(f"{n} float" for n in names)])
        sample = texts.join(drawn, "doc_id").select("text", F.col("label").cast("int"))
        rows = sample.mapInArrow(inputs, columns).toArrow().sort_by([("label", "ascending"), (names[0], "ascending")])
        x = np.stack([rows.column(n).to_numpy() for n in names], axis=1)
        return cls(vectors, Network(x, rows.column("label").to_numpy()))


def scored(documents: DataFrame, model: QualityModel, id_column: str = "doc_id") -> DataFrame:
    """The id, score (calibrated probability of label 1) and predicted label of every whole text.

    NULL, empty and markless texts all get the score of an all-zero document vector.  A model
    that was given no label scores every text 0.5, which counts as label 1.  Repeated rows give repeated results, and an empty table gives none.
    """
    model = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.value.network.probabilities(pooled(batch.column("text"), model.value.vectors))
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column), pa.array(found), pa.array((found >= 0.5).astype(np.int32))],
                [id_column, "score", "predicted"],
            )

    return documents.select(id_column, "text").mapInArrow(score, f"`{id_column}` long, score double, predicted int")


def of_good_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """The documents, with all their columns, that :func:`scored` predicts to have label 1."""
    model = documents.sparkSession.sparkContext.broadcast(model)
    text = documents.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.value.network.probabilities(pooled(batch.column(text), model.value.vectors))
            yield batch.filter(pa.array(found >= 0.5))

    return documents.mapInArrow(kept, documents.schema)
