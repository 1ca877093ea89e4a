"""Periodic runs against a search by definition; all texts are made up for the tests."""

import hashlib
import random
from fractions import Fraction

from hypothesis import given, settings, strategies as st

from stepline.llm import repeats
from stepline.llm.text import utf8, word_hashes
from tests.llm.rows import ODD_TEXTS, prose, table


def by_definition(words):
    """Every maximal stretch of each period, kept under its smallest period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            to = at
            while to + period < len(words) and words[to] == words[to + period]:
                to += 1
            length = to + period - at
            if to > at and length >= max(6, 4 * period):
                found.setdefault((at, length), period)
            at = to + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def searched(texts):
    import pyarrow as pa

    codes, bounds = word_hashes(*utf8(pa.array(texts)), fold=False)
    runs = [[] for _ in texts]
    for start, length, period in repeats.repeated_stretches(codes, bounds):
        text = max(i for i in range(len(texts)) if bounds[i] <= start)
        runs[text].append((start - int(bounds[text]), length, period))
    return runs


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("abA", max_size=60), min_size=1, max_size=4))
def test_runs_of_short_alphabets(texts):
    texts = [" ".join(t) for t in texts]
    assert searched(texts) == [by_definition(t.split()) for t in texts]


def test_runs_inside_long_and_equal_texts():
    draw = random.Random(5)
    texts = []
    for i in range(60):
        unit = [f"w{draw.randrange(6)}" for _ in range(draw.randrange(1, 40))]
        body = unit * draw.randrange(2, 9)
        texts.append(" ".join([*prose(i, 30).split(), *body[: len(body) - draw.randrange(len(unit))], *prose(i, 30).split()]))
    texts += texts[:5] + ["a " * 3000, "a b " * 2000 + "c", ""]
    assert searched(texts) == [by_definition(t.split()) for t in texts]


def test_operator_on_odd_rows(spark):
    texts = [*ODD_TEXTS, "a a a a a a", "A a A a A a A a", "x  y\tx y\nx y x y z", "a a a a a", "no run here"]
    docs = table(spark, texts).union(table(spark, [None, "r " * 6]).selectExpr("NULL", "text", "lang", "hash", "id", "block"))
    found = repeats.periodic_runs(docs)
    digests = {r.doc_id: r for r in repeats.run_digests(found).collect() if r.doc_id is not None}
    assert found.count() == len(texts) + 2 and len(digests) == len(texts)
    for r in found.where("doc_id IS NOT NULL").collect():
        words = (texts[r.doc_id] or "").encode().split()
        runs = by_definition(words)
        assert [tuple(x) for x in r.runs] == runs
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        left = b" ".join(w for i, w in enumerate(words) if i not in gone)
        assert r.collapsed.encode() == left
        digest = digests[r.doc_id]
        assert digest.collapsed_sha256 == hashlib.sha256(left).hexdigest()
        assert digest.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        best = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x), default=(None,) * 3)
        assert (digest.n_runs, digest.start, digest.length, digest.period) == (len(runs), *best)
        assert digest.exponent_milli == (1000 * best[1] // best[2] if runs else None)


def test_empty_table(spark):
    assert repeats.run_digests(repeats.periodic_runs(table(spark, []))).count() == 0
