"""The audit of sources against plain counting; all texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from stepline.llm import divergence, jobs
from tests.llm.rows import ODD_TEXTS

SCHEMA = "doc_id long, text string, lang string, source string, term string, share double"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
FOLDED = {c: c + 32 for c in range(65, 91)}


def by_hand(docs, least, top):
    """Every number of the audit by counting terms one by one."""
    uses, seen = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        found = [t.translate(FOLDED) for t in TERM.findall(text or "")]
        uses[lang or "", source or ""].update(found)
        seen[lang or ""].update(set(found))
    kept = {lang: [t for t, n in c.items() if n >= least] for lang, c in seen.items()}
    whole = {lang: sum((c for (l, _), c in uses.items() if l == lang), Counter()) for lang in seen}

    def shares(counts, terms):
        total = sum(counts[t] for t in terms) + 2 * len(terms)
        return {t: 1 + 1_000_000_000 * (counts[t] + 2) // total for t in terms}

    def gap(p, q):
        return (p - q) ** 2 // (p + q)

    out = set()
    for (lang, source), counts in uses.items():
        terms = kept[lang]
        p, of_all = shares(counts, terms), shares(whole[lang], terms)
        pairs = []
        for (l, other), c in uses.items():
            if l == lang and other != source:
                q = shares(c, terms)
                pairs.append((-sum(gap(p[t], q[t]) for t in terms), other.encode()))
        best = sorted((-gap(p[t], of_all[t]), t.encode()) for t in terms if counts[t] and p[t] > of_all[t])[:top]
        for part, found in (("pair", sorted(pairs)), ("term", best)):
            out |= {(lang, source, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(found)}
    return out


def audited(spark, docs, **options):
    rows = [(i, *d, "x", 0.0) for i, d in enumerate(docs)]
    found = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA), **options).collect()
    assert len(found) == len(set(found))
    return {tuple(r) for r in found}


def test_audit_equals_counting(spark):
    draw = random.Random(3)
    words = ["".join(draw.choice("abcdeéß漢Z") for _ in range(draw.randrange(1, 5))) for _ in range(500)]
    docs = []
    for i in range(400):
        lang, source = draw.choice(["en", "en", "fr", None]), draw.choice(["a", "a", "a", "b", "ç", "", None])
        few = words[: draw.choice([30, 150, 500])]
        docs.append((" ".join(draw.choice(few) for _ in range(draw.randrange(80))), lang, source))
    docs += [(t, "odd", s) for t in ODD_TEXTS for s in ("x", "y")]
    docs += [("lonely words", "it", "only"), (None, "en", "silent"), ("12 34", "en", "digits"), ("a" * 3000 + "1b", "en", "long")]
    docs += [("same words again", "en", "copies")] * 60
    for least in (1, 3, 10):
        assert audited(spark, docs, least_documents=least) == by_hand(docs, least, 10)


def test_no_kept_term_and_no_rows(spark):
    docs = [("one", "en", "a"), ("two", "en", "b")]
    assert audited(spark, docs) == {("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)}
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shares_of_very_large_counts_are_exact(spark):
    n, total, terms = 5 * 10**15 + 7, 9 * 10**15 + 1, 10**8
    row = spark.createDataFrame([(n, total, terms)], "n long, total long, terms long")
    assert row.select(divergence.share("n", "total", "terms")).first()[0] == 1 + 10**9 * (n + 2) // (total + 2 * terms)


@pytest.mark.parametrize("folder", ["sf0001"])
def test_job_equals_counting_over_the_given_documents(spark, folder, request):
    path = request.getfixturevalue(folder)
    docs = [(r.text, r.lang, r.source) for r in jobs.documents(spark, path).collect()]
    assert {tuple(r) for r in jobs.source_divergence(spark, path).collect()} == by_hand(docs, 10, 10)
