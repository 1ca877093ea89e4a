"""Mixing sources to target weights; all texts are made up for the tests."""

import re

import pytest
from pyspark.sql import functions as F

from stepline.llm import jobs, mixing
from tests.llm.rows import ODD_TEXTS, prose

SCHEMA = "doc_id long, text string, source string, rate double, size string"


def reshared(sizes, weights, share, most):
    """Targets by handing out what the limits cut off, again and again."""
    targets, left = dict.fromkeys(sizes, 0.0), share * sum(sizes.values())
    free = {s for s in sizes if weights.get(s, 0) > 0}
    while free and left > 1e-9:
        total = sum(weights[s] for s in free)
        for s in free:
            targets[s] += left * weights[s] / total
        left = 0.0
        for s in list(free):
            if targets[s] >= most * sizes[s]:
                left += targets[s] - most * sizes[s]
                targets[s] = most * sizes[s]
                free.remove(s)
    return targets


def corpus(spark):
    rows = []
    for source, n, words in [("web", 400, 50), ("books", 6, 900), ("é", 40, 30), (None, 30, 20), ("", 90, 10), ("Z", 3, 0)]:
        rows += [(len(rows) + i, prose(len(rows) + i, words + i % 7), source, 0.5, "x") for i in range(n)]
    rows += [(len(rows) + i, t, "odd", 0.5, "x") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[:5], SCHEMA)


def test_targets_equal_repeated_resharing(spark):
    docs = corpus(spark)
    words = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect()}
    sizes = {}
    for r in docs.collect():
        sizes[r.source] = sizes.get(r.source, 0) + words[r.doc_id]
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    for share, most, cycle in [(1.5, 2.0, [3.0, 1.0, 2.0]), (0.4, 2.0, [1.0]), (3.0, 2.0, [1.0, 5.0]), (1.0, 1.0, [0.0, 1.0])]:
        weights = {s: cycle[i % len(cycle)] for i, s in enumerate(order)}
        expected = reshared(sizes, weights, share, most)
        found = mixing.planned_copies(docs, mixing.cycled_weights(docs, cycle), share, most).join(docs.select("doc_id", "source").distinct(), "doc_id")
        for r in found.collect():
            assert (r["size"], r["source_size"]) == (words[r.doc_id], sizes[r.source])
            assert r["target"] == pytest.approx(expected[r.source])
            assert 0 <= r["copies"] <= most


def test_taken_words_come_near_the_targets_and_reruns_agree(spark):
    docs = corpus(spark)
    weights = mixing.cycled_weights(docs, [3.0, 1.0, 2.0])
    plan = mixing.planned_copies(docs, weights, 1.5)
    assert sorted(plan.collect()) == sorted(mixing.planned_copies(docs.repartition(7), weights, 1.5).collect())
    taken = plan.groupBy("source_size", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("size").alias("longest"))
    for r in taken.collect():
        assert abs(r.taken - r.target) <= max(r.longest, 0.02 * r.target)


def test_the_mix_repeats_whole_rows(spark):
    docs = corpus(spark)
    weights = mixing.cycled_weights(docs, [3.0, 1.0, 2.0])
    mix = mixing.mixed(docs, weights, 1.5)
    assert mix.columns == docs.columns
    expected = {}
    for r in mixing.planned_copies(docs, weights, 1.5).collect():
        expected[r.doc_id] = expected.get(r.doc_id, 0) + r.copies
    found = {r.doc_id: r["count"] for r in mix.groupBy("doc_id").count().collect()}
    assert found == {k: n for k, n in expected.items() if n}
    assert not mix.select("doc_id", "text").distinct().exceptAll(docs.select("doc_id", "text").distinct()).count()


def test_empty_tables_and_texts(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mixing.planned_copies(none, mixing.cycled_weights(none, [1.0])).count() == 0
    blank = spark.createDataFrame([(1, None, None, 0.0, ""), (None, " ", "a", 0.0, "")], SCHEMA)
    found = mixing.planned_copies(blank, mixing.cycled_weights(blank, [1.0])).collect()
    assert [(r["size"], r["target"], r["copies"]) for r in found] == [(0, 0.0, 0)] * 2


def test_the_job_covers_every_document(spark, sf001):
    found = jobs.source_mixture(spark, sf001)
    assert found.columns == ["doc_id", "size", "source_size", "target", "taken"]
    assert found.count() == jobs.documents(spark, sf001).count()
    near = found.groupBy("source_size", "target").agg(F.sum("taken").alias("taken"))
    assert all(abs(r.taken - r.target) < 0.1 * r.target for r in near.collect())
    assert found.where("taken > 2 * size OR taken < 0").count() == 0
