import hashlib

import numpy as np
import pyarrow as pa
import pytest

from stepline.llm.sketch import as_string, containment, edit_sensitivity, from_string, likeness, merged, sketches
from stepline.llm.text import shingle_hashes, utf8, word_hashes
from tests.llm.rows import ODD_TEXTS, prose, table


def one(text):
    return sketches(pa.array([text]))[0]


@pytest.mark.parametrize("width", [1, 4, 5])
def test_shingle_hashes_match_shingles_cut_by_hand(width):
    texts = [*ODD_TEXTS, *(prose(i, 1 + i, 5) for i in range(40)), "A b C", "a B c"]
    hashes, bounds = shingle_hashes(*word_hashes(*utf8(pa.array(texts))), width)
    seen = {}
    for i, text in enumerate(texts):
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = [w for w in lowered.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
        cut = [tuple(words[j : j + width]) for j in range(max(1, len(words) - width + 1))] if words else []
        own = hashes[bounds[i] : bounds[i + 1]].tolist()
        assert len(own) == len(cut)
        for shingle, value in zip(cut, own, strict=True):
            assert seen.setdefault(shingle, value) == value
    assert len(set(seen.values())) == len(seen)


def test_edits_and_successors(spark):
    texts = ODD_TEXTS + [prose(i, 400) for i in range(40)]
    rows = {r.doc_id: r for r in edit_sensitivity(table(spark, texts).orderBy("text")).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        n = len(text) // 4
        edited = text[: len(text) - n] + following[:n]
        found = rows[i]
        assert found.n_chars == len(text)
        assert found.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found.edited_fingerprint == as_string(one(edited))
        assert found.near_edited == likeness(one(text), one(edited))
        assert found.near_next == likeness(one(text), one(following))
        if i >= len(ODD_TEXTS) and i < len(texts) - 1:
            assert found.near_edited > 0.4 and found.near_next < 0.05


def test_a_short_text_is_found_inside_a_long_one():
    long, short = prose(1, 20_000, 5000), prose(2, 400, 5000)
    whole = one(f"{long} {short}")
    assert containment(one(short), whole) == 1
    assert containment(one(prose(3, 400, 5000)), whole) < 0.05
    assert likeness(whole, merged(one(long), one(short))) > 0.99
    assert np.array_equal(from_string(as_string(whole)), whole)


def test_one_row_follows_itself_and_an_empty_table_gives_none(spark):
    only = edit_sensitivity(table(spark, ["one two three four five six"])).collect()
    assert [r.near_next for r in only] == [1.0]
    assert edit_sensitivity(table(spark, ["a"]).where("doc_id < 0")).count() == 0


def test_repeated_and_missing_ids_give_one_result_each(spark):
    texts = [prose(i, 40) for i in range(60)] + ODD_TEXTS
    docs = table(spark, texts).selectExpr("IF(doc_id < 20, NULL, doc_id DIV 4) AS doc_id", "text", "id", "block")
    docs = docs.union(docs.limit(7))
    found = edit_sensitivity(docs)
    assert found.columns[0] == "doc_id" and found.count() == len(texts) + 7
    expected = sorted((r.doc_id or -1, len(r.text or "")) for r in docs.collect())
    assert sorted((r.doc_id or -1, r.n_chars) for r in found.collect()) == expected
