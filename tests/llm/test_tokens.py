import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from stepline.llm import packing, token_files
from stepline.llm.storage import shared_folder
from stepline.llm.subwords import SubwordEncoder, default_tokenizer
from tests.llm.rows import ODD_TEXTS, prose, table


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def encoded(encoder, texts):
    ids, bounds = encoder.encode(pa.array(texts, pa.string()), 2)
    return [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def test_remembered_words_give_the_tokenizers_ids(plain):
    texts = ODD_TEXTS + [prose(i, 50) for i in range(5)] + ["a\n b", "a \nb", "a\nb c", "x\r\ny", "!!\x1c!! \x1f a", " <|endoftext|>\n<|endoftext|> b"]
    texts += ["a\u00a0 b", "a \u2003\u3000b\u2028", "word" * 9 + "A " + "word" * 9 + "a", " " * 40 + "\n", " " * 41, None]
    for remembered in (10, 200_000):
        encoder = SubwordEncoder(default_tokenizer(), remembered)
        for _ in range(2):
            assert encoded(encoder, texts) == [plain(t) for t in texts]
    assert encoded(encoder, []) == []


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text(st.sampled_from(" \n\t\u00a0\u2009\u0085\u200bab!'s1é漢\x1c<|>")), max_size=4))
def test_any_mix_of_white_space_is_split_as_the_tokenizer_does(plain, texts):
    assert encoded(SubwordEncoder.load(default_tokenizer()), texts) == [plain(t) for t in texts]


def test_documents_of_the_corpus_are_encoded_alike(spark, sf0001, plain):
    texts = [r.text for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()]
    assert encoded(SubwordEncoder(default_tokenizer()), texts) == [plain(t) for t in texts]


def test_token_files_round_trip(spark, plain):
    texts = ODD_TEXTS + [prose(i, 200) for i in range(30)]
    path = shared_folder(spark, "tokens-test")
    token_files.write_tokens(table(spark, texts, 5).orderBy("text"), path, default_tokenizer())
    tokens = token_files.read_tokens(spark, path)
    start = 0
    sums = {r.doc_id: r for r in token_files.token_checksums(tokens).collect()}
    for row, text in zip(tokens.orderBy("doc_id").collect(), texts, strict=True):
        ids = plain(text)
        assert (row.tokens, row.start, row.n_tokens) == (ids, start, len(ids))
        found = sums[row.doc_id]
        assert (found.start, found.n_tokens) == (start, len(ids))
        assert found.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_positions_are_read_without_the_tokens(spark):
    path = shared_folder(spark, "tokens-test")
    token_files.write_tokens(table(spark, ["a b", "c"]), path, default_tokenizer())
    positions = token_files.read_tokens(spark, path).select("doc_id", "start")
    assert "tokens:array" not in positions._jdf.queryExecution().executedPlan().toString()


def test_empty_table_gives_no_rows(spark):
    empty = table(spark, ["a"]).where("doc_id < 0")
    path = shared_folder(spark, "tokens-test")
    token_files.write_tokens(empty, path, default_tokenizer())
    assert token_files.token_checksums(token_files.read_tokens(spark, path)).count() == 0
    assert packing.packed_pieces(empty, default_tokenizer()).count() == 0


@pytest.mark.parametrize("room", [16, 1024])
def test_packing_places_every_token_once(spark, plain, room):
    texts = ODD_TEXTS + [prose(i, 1 + 37 * i % 900) for i in range(60)]
    rows = packing.packed_pieces(table(spark, texts), default_tokenizer(), room).collect()
    by_document, by_sequence = {}, {}
    for r in rows:
        by_document.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for doc_id, text in enumerate(texts):
        ids, at = plain(text), 0
        for i, r in enumerate(sorted(by_document[doc_id], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (i, at)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            assert i == 0 or r.length == room
            at += r.length
        assert at == len(ids)
    for members in by_sequence.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= room


def test_two_fit_beats_first_fit_and_stays_near_the_bound():
    lengths = np.random.default_rng(1).integers(1, 1024, 5000)
    sequence, _, made = packing.two_fit(lengths, 1024)
    assert np.bincount(sequence, lengths).max() <= 1024
    gaps: list[int] = []
    for n in lengths.tolist():
        at = next((i for i, gap in enumerate(gaps) if gap >= n), None)
        if at is None:
            gaps.append(1024 - n)
        else:
            gaps[at] -= n
    assert made < len(gaps)
    assert made <= 1.01 * lengths.sum() / 1024 + 1


def test_smallest_piece_makes_way_for_two_that_fit_better():
    sequence, _, made = packing.two_fit(np.array([6, 3, 2, 2, 7]), 10)
    assert made == 2
    assert sorted(np.bincount(sequence, [6, 3, 2, 2, 7]).tolist()) == [10, 10]
