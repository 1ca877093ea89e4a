"""Language identification as a mixture: which languages a text holds, and in what shares.

The model is a table of smoothed log-probabilities of hashed byte n-grams per language,
trained on labelled texts.  Spans of a few words are scored under every language by the
n-grams they hold; expectation-maximisation then finds the share of each language that
explains the spans best.  Languages are dropped from the mixture while that loses less
likelihood than the penalty for one more language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepline.llm.storage import stored
from stepline.llm.text import FOLD, SPACE, text_slices, utf8

ORDERS = (2, 3, 4)
SPAN_WORDS = 4
CELLS = 1 << 14
MAX_TRAINING_ROWS = 20_000
ROUNDS = 8
FACTOR = np.uint64(0x9E3779B97F4A7C15)
LETTERLESS = np.zeros(256, bool)
LETTERLESS[[*range(0, 65), *range(91, 97), *range(123, 128)]] = True


def gram_cells(data: np.ndarray, order: int) -> np.ndarray:
    """The table cell of the n-gram that ends at each byte.  Digits and marks count as a space."""
    folded = np.where(LETTERLESS[data], 32, FOLD[data]).astype(np.uint64)
    code = folded.copy()
    for back in range(1, order):
        code[back:] = code[back:] * np.uint64(257) + folded[:-back]
    return ((code + np.uint64(order)) * FACTOR >> np.uint64(50)).astype(np.int64)


def training_rows(documents: DataFrame, most: int = MAX_TRAINING_ROWS) -> DataFrame:
    """A random sample of about ``most`` labelled rows, equally many of each label where there are enough."""
    labelled = documents.where("label IS NOT NULL AND text IS NOT NULL").select("text", "label")
    counts = labelled.groupBy("label").agg(F.count("*").alias("rows"))
    # One row per language, so the broadcast side stays small.
    share = F.lit(float(most)) / F.sum(F.lit(1)).over(Window.partitionBy(F.lit(0))) / F.col("rows")
    drawn = labelled.join(F.broadcast(counts.select("label", share.alias("share"))), "label")
    return drawn.where(F.rand(7) < F.col("share")).select("text", "label")


class LanguageModel:
    """log-probabilities of every table cell per order and language."""

    def __init__(self, languages: list[str], tables: np.ndarray):
        self.languages = languages
        self.tables = tables

    @classmethod
    def train(cls, documents: DataFrame) -> LanguageModel:
        """Count the n-grams of the labelled rows (columns text and label) in Spark."""
        rows = stored(training_rows(documents), "language-training")
        languages = [r.label for r in rows.select("label").distinct().orderBy("label").collect()]
        if not languages:
            return cls([], np.zeros((len(ORDERS), CELLS, 0), np.float32))
        width = len(ORDERS) * CELLS

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = {}
            for batch in batches:
                labels = batch.column("label").to_pylist()
                data, offsets = utf8(batch.column("text"))
                for label, a, b in zip(labels, offsets[:-1], offsets[1:], strict=True):
                    total = totals.setdefault(label, np.zeros(width, np.int64))
                    for i, order in enumerate(ORDERS):
                        cells = gram_cells(data[a:b], order)
                        total[i * CELLS : (i + 1) * CELLS] += np.bincount(cells, minlength=CELLS)
            for label, total in totals.items():
                at = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([label] * len(at)), pa.array(at), pa.array(total[at])], ["label", "cell", "n"]
                )

        counted = rows.mapInArrow(count, "label string, cell long, n long")
        counts = np.full((len(languages), width), 0.5)
        place = {label: i for i, label in enumerate(languages)}
        for r in counted.groupBy("label", "cell").agg(F.sum("n").alias("n")).toLocalIterator():
            counts[place[r.label], r.cell] += r.n
        by_order = counts.reshape(len(languages), len(ORDERS), CELLS)
        logs = np.log(by_order / by_order.sum(axis=2, keepdims=True))
        return cls(languages, logs.transpose(1, 2, 0).astype(np.float32).copy())

    def span_scores(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihood of each span with letters under each language, and the spans' bounds per text.

        Each order's n-grams overlap, so their scores are averaged over the orders.
        """
        solid = ~SPACE[data]
        first = solid.copy()
        first[1:] &= ~solid[:-1]
        begins = offsets[:-1][offsets[:-1] < len(data)]
        first[begins] = solid[begins]
        starts = np.flatnonzero(first)
        if not len(starts):
            return np.zeros((0, len(self.languages)), np.float32), np.zeros(len(offsets), np.int64)
        scores = np.zeros((len(data), len(self.languages)), np.float32)
        for i, order in enumerate(ORDERS):
            scores += self.tables[i][gram_cells(data, order)]
        scores[LETTERLESS[data]] = 0
        texts = np.searchsorted(starts, offsets)
        place = np.arange(len(starts)) - np.repeat(texts[:-1], np.diff(texts))
        starts = starts[place % SPAN_WORDS == 0]
        spans = np.add.reduceat(scores, starts, axis=0) / len(ORDERS)
        lettered = spans[:, 0] != 0
        bounds = np.searchsorted(starts, offsets)
        return spans[lettered], np.concatenate([[0], np.cumsum(lettered)])[bounds]

    def shares_by_slice(
        self, batch: pa.RecordBatch, text: str | int, lettered: str | int
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Parts of the batch with the mixture of languages of their texts; zeros where there is no letter."""
        for at, to in text_slices(batch.column(text), 1 << 19):
            part = batch.slice(at, to - at)
            shares = self.shares(*self.span_scores(*utf8(part.column(text))))
            shares[~part.column(lettered).to_numpy(zero_copy_only=False)] = 0
            yield part, shares

    def shares(self, spans: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The mixture of languages of each text; zeros for a text without letters."""
        counts = np.diff(bounds)
        full = np.flatnonzero(counts)
        found = np.zeros((len(counts), len(self.languages)))
        if not len(full):
            return found
        own = np.repeat(np.arange(len(full)), counts[full])
        likely = np.exp(spans - spans.max(axis=1, keepdims=True)).astype(np.float64) + 1e-12
        starts = bounds[:-1][full]

        def fitted(kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            share = kept / kept.sum(axis=1, keepdims=True)
            for _ in range(ROUNDS):
                part = share[own] * likely
                part /= part.sum(axis=1, keepdims=True)
                share = np.add.reduceat(part, starts, axis=0) / counts[full][:, None]
            return share, np.add.reduceat(np.log((share[own] * likely).sum(axis=1)), starts)

        kept = np.ones((len(full), len(self.languages)))
        share, fit = fitted(kept)
        penalty = 0.5 * np.log(counts[full] + 1) + 1
        for _ in range(len(self.languages) - 1):
            weakest = np.where(kept > 0, share, 2).argmin(axis=1)
            fewer = kept.copy()
            fewer[np.arange(len(full)), weakest] = 0
            fewer[fewer.sum(axis=1) == 0] = 1
            less_share, less_fit = fitted(fewer)
            drop = (kept.sum(axis=1) > 1) & (less_fit + penalty >= fit)
            if not drop.any():
                break
            kept[drop], share[drop], fit[drop] = fewer[drop], less_share[drop], less_fit[drop]
        found[full] = share
        return found


def has_letter(text: str = "text") -> Column:
    """Whether a text has a letter of any script.  The model sees bytes, which cannot tell one from an emoji or a long dash."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id") -> DataFrame:
    """The language set, shares and main language of every whole text.

    Returns the id, lang_pred (the language with the largest share), score (that share)
    and languages (the shares of the chosen set, largest first).  NULL texts and texts
    without a letter of any script give ``und``, 0 and no languages, and so does every text
    if the model learnt no language.  Ties go to the first language in alphabetical order.
    Repeated rows give repeated results.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast((model.languages, model.tables))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = LanguageModel(*broadcast.value)
        for batch in batches:
            for part, shares in own.shares_by_slice(batch, "text", "lettered"):
                best = shares.argmax(axis=1)
                known = shares.sum(axis=1) > 0
                sets = [
                    [{"lang": own.languages[i], "share": float(s[i])} for i in np.argsort(-s, kind="stable") if s[i] > 0]
                    for s in shares
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(id_column),
                        pa.array([own.languages[i] if k else "und" for i, k in zip(best, known, strict=True)]),
                        pa.array(np.minimum(shares.max(axis=1), 1.0)),
                        pa.array(sets, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))),
                    ],
                    [id_column, "lang_pred", "score", "languages"],
                )

    columns = f"`{id_column}` long, lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    if not model.languages:
        return documents.select(id_column, F.lit("und"), F.lit(0.0), F.array().cast("array<struct<lang: string, share: double>>")).toDF(
            id_column, "lang_pred", "score", "languages"
        )
    return documents.select(id_column, "text", has_letter().alias("lettered")).mapInArrow(predict, columns)


def in_known_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents, with all their columns, whose language :func:`identify` can tell.

    A model that learnt no language cannot judge, and keeps every text with a letter.
    """
    if not model.languages:
        return documents.where(has_letter())
    broadcast = documents.sparkSession.sparkContext.broadcast((model.languages, model.tables))
    text = documents.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = LanguageModel(*broadcast.value)
        for batch in batches:
            for part, shares in own.shares_by_slice(batch, text, batch.num_columns - 1):
                yield part.select(range(part.num_columns - 1)).filter(pa.array(shares.sum(axis=1) > 0))

    return documents.select("*", has_letter()).mapInArrow(kept, documents.schema)
