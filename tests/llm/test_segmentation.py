import os

import numpy as np
import pytest

from stepline.llm.segmentation import UNITS, Segmenter, edited, segmented
from tests.llm.rows import ODD_TEXTS, prose, table


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def every_segmentation(segmenter, text):
    """All ways to cut a short text into pieces, as (score, ids)."""
    if not text:
        return [(0.0, [])]
    out = []
    for end in range(1, len(text) + 1):
        found = segmenter.pieces.get(text[:end])
        if found:
            out += [(found[1] / UNITS + s, [found[0], *ids]) for s, ids in every_segmentation(segmenter, text[end:])]
    return out


@pytest.mark.parametrize("text", ["the tea", "a bc de", "hello", "on it in", "xyz"])
def test_best_segmentations_match_trying_all(model_file, text):
    segmenter = Segmenter(model_file, best=4)
    ids, scores, others = segmenter.segment(text)
    expected = sorted(every_segmentation(segmenter, f" {text}"), key=lambda x: -x[0])[:4]
    assert scores == pytest.approx([s for s, _ in expected])
    found = [ids, *(edited(ids, changes) for changes in others)]
    by_ids = {tuple(i): s for s, i in every_segmentation(segmenter, f" {text}")}
    assert [by_ids[tuple(x.tolist())] for x in found] == pytest.approx(scores)
    assert len({tuple(x.tolist()) for x in found}) == len(found)
    assert all(segmenter.decode(x) == text for x in found)


def test_whole_texts_round_trip(spark, model_file):
    texts = [*ODD_TEXTS, "a▁b", prose(1, 3000)]
    rows = segmented(table(spark, texts), model_file).collect()
    assert len(rows) == len(texts)
    assert all(r.round_trip and r.n_pieces == len(r.ids) for r in rows)
    assert [r.scores for r in rows if not texts[r.doc_id]] == [[0.0], [0.0]]
    assert all(np.all(np.diff(r.scores) <= 1e-9) for r in rows)
    assert segmented(table(spark, ["a"]).where("doc_id < 0"), model_file).count() == 0
