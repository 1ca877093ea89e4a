import math
from collections import Counter

import numpy as np
import pytest

from stepline.llm import ngram_lm
from tests.llm.rows import ODD_TEXTS, prose, table


@pytest.mark.parametrize("size", [0, 1, 7, 5000])
def test_monotone_sequence_finds_what_it_holds(size):
    draw = np.random.default_rng(size)
    dense = np.arange(1 << 40, (1 << 40) + size, dtype=np.uint64)
    values = np.unique(np.concatenate([draw.integers(0, 1 << 50, size, dtype=np.uint64), dense]))
    sequence = ngram_lm.Monotone(*(ngram_lm.Monotone.arrays(values)[n] for n in ngram_lm.Monotone.names))
    assert sequence.find(values).tolist() == list(range(len(values)))
    others = np.setdiff1d(np.concatenate([values + np.uint64(1), np.array([0, 1 << 60], np.uint64)]), values)
    assert (sequence.find(others) == -1).all()


def words_of(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [w for w in lowered.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w] + [None]


@pytest.mark.parametrize("shard_tokens", [ngram_lm.SHARD_TOKENS, 100])
def test_scores_match_a_model_counted_by_hand(spark, monkeypatch, shard_tokens):
    monkeypatch.setattr(ngram_lm, "SHARD_TOKENS", shard_tokens)
    texts = [prose(i, 80, 60) for i in range(60)] + ODD_TEXTS
    unseen_texts = [*ODD_TEXTS, "never seen words", prose(99, 50, 60), "w1 new w2"]
    trie = ngram_lm.train(table(spark, texts).select("text"))
    found = {r.doc_id: r for r in ngram_lm.scored(table(spark, unseen_texts), trie).collect()}
    one, two = Counter(), Counter()
    for words in map(words_of, texts):
        one.update(words)
        two.update(zip([None, *words], words, strict=False))
    total, once = sum(one.values()), sum(1 for n in one.values() if n == 1)
    unseen = (once + 1) / (total + 2)
    mass = Counter()
    for (a, _), n in two.items():
        mass[a] += n - ngram_lm.DISCOUNT
    assert len(found) == len(unseen_texts)
    for i, text in enumerate(unseen_texts):
        words = words_of(text)
        base = sum(math.log10((one[w] + 0.5) / (total + 0.5 * (len(one) + 1))) for w in words)
        score = 0.0
        for a, b in zip([None, *words], words, strict=False):
            share = one[b] / total * (1 - unseen) if one[b] else unseen
            back = 1 - mass[a] / one[a] if one[a] else 1
            score += math.log10(max(two[a, b] - ngram_lm.DISCOUNT, 0) / max(one[a], 1) + back * share)
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(one[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(base)
        assert abs(r.score - score) <= ngram_lm.STEP * len(words)


def test_pairs_seen_once_are_known(spark):
    trie = ngram_lm.train(table(spark, ["one two three four"]))
    same, turned = (r.score for r in sorted(ngram_lm.scored(table(spark, ["one two three four", "four three two one"]), trie).collect()))
    share = 1 / 5 * (1 - 6 / 7)
    assert same == pytest.approx(5 * math.log10(0.25 + 0.75 * share), abs=5 * ngram_lm.STEP)
    assert turned == pytest.approx(5 * math.log10(0.75 * share), abs=5 * ngram_lm.STEP)


def test_no_training_text_and_no_rows(spark):
    none = table(spark, ["a"]).where("doc_id < 0")
    trie = ngram_lm.train(none)
    assert [r.n_known for r in ngram_lm.scored(table(spark, ["a b"]), trie).collect()] == [0]
    assert ngram_lm.scored(none, trie).count() == 0
