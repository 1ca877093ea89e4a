"""The ready-made corpus jobs: their columns, which rows they hold out, and one row per document."""

import zlib

import numpy as np
import pytest

from stepline.llm import jobs


def rest(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.fixture(scope="module")
def ids(spark, sf0001):
    return sorted(r.doc_id for r in jobs.documents(spark, sf0001).select("doc_id").collect())


@pytest.mark.parametrize("job,columns", [
    (jobs.token_table, ["doc_id", "start", "n_tokens", "ids_crc32"]),
    (jobs.near_copies, ["doc_id", "n_shingles", "component_id"]),
    (jobs.exact_copies, ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]),
    (jobs.fingerprints, ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]),
    (jobs.segmentations, ["doc_id"]),
])
def test_one_row_per_document(spark, sf0001, ids, job, columns):
    found = job(spark, sf0001)
    assert set(columns) <= set(found.columns)
    assert sorted({r.doc_id for r in found.select("doc_id").collect()}) == ids


@pytest.mark.parametrize("job,folds", [(jobs.languages, 3), (jobs.quality_scores, 3), (jobs.text_likelihoods, 5)])
def test_held_out_documents(spark, sf0001, ids, job, folds):
    found = job(spark, sf0001).collect()
    assert sorted(r.doc_id for r in found) == ids
    assert all(r.held_out == (rest(r.doc_id, folds) == 1) for r in found)


def test_languages_of_held_out_documents(spark, sf001):
    given = {r.doc_id: r.lang for r in jobs.documents(spark, sf001).collect()}
    found = [r for r in jobs.languages(spark, sf001).collect() if r.held_out and r.lang_pred != "und"]
    assert np.mean([r.lang_pred == given[r.doc_id] for r in found]) > 0.97


def test_quality_of_held_out_documents(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    found = [r for r in jobs.quality_scores(spark, sf001).collect() if r.held_out and labels.get(r.doc_id) is not None]
    assert np.mean([r.predicted == labels[r.doc_id] for r in found]) > 0.9


def test_packed_pieces_cover_the_token_table(spark, sf0001):
    tokens = {r.doc_id: r.n_tokens for r in jobs.token_table(spark, sf0001).collect()}
    packed = {}
    for r in jobs.packed_sequences(spark, sf0001).collect():
        packed[r.doc_id] = packed.get(r.doc_id, 0) + r.length
    assert packed == tokens
