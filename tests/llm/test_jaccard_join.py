import itertools

import pytest

from stepline.llm.jaccard_join import similar_groups
from stepline.llm.links import components
from tests.llm.rows import ODD_TEXTS, prose, table


def shingles(text, width):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lowered.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def expected(texts, width, percent):
    sets = [shingles(t, width) for t in texts]
    label = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    return {(i, len(s), label[i]) for i, s in enumerate(sets)}


def edits(seed, copies, words=60):
    """Copies of one text with a few words replaced, near the threshold on purpose."""
    base = prose(seed, words, 5000).split()
    out = []
    for i in range(copies):
        own = list(base)
        for j in range(i % 4):
            own[(7 * i + 19 * j) % words] = f"new{i}-{j}"
        out.append(" ".join(own))
    return out


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_matches_comparing_all_pairs(spark, width, percent):
    passage = prose(77, 40, 5000)
    texts = ODD_TEXTS + edits(1, 40) + edits(2, 25, 300) + edits(3, 20, 12) + ["same words here"] * 9
    texts += [f"{passage} {prose(200 + i, 6, 5000)}" for i in range(40)]
    found = similar_groups(table(spark, texts), width, percent).collect()
    assert {tuple(r) for r in found} == expected(texts, width, percent)
    assert len(found) == len(texts)


def test_empty_table_gives_no_rows(spark):
    assert similar_groups(table(spark, ["a"]).where("doc_id < 0"), 4, 85).count() == 0


def test_a_long_chain_is_one_component(spark):
    links = spark.range(1, 60).selectExpr("id AS a", "id - 1 AS b").union(spark.sql("SELECT 100L, 101L"))
    found = {r.node: r.label for r in components(links).collect()}
    assert found == {**dict.fromkeys(range(60), 0), 100: 100, 101: 100}
