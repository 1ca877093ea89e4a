import numpy as np
import pytest
from pyspark.sql import functions as F

from stepline.llm.language import LanguageModel, identify, in_known_language
from stepline.llm.quality import QualityModel, of_good_quality, scored
from tests.llm.rows import ODD_TEXTS, table

ENGLISH = "the cat and the dog went with others into that house when this rain was there"
GERMAN = "der hund und die katze gingen nicht durch das haus weil ich auch dort schlafe"


def sentences(words, n, seed):
    draw = np.random.default_rng(seed)
    return [" ".join(draw.choice(words.split(), 25)) for _ in range(n)]


def test_languages_and_mixtures(spark):
    english, german = sentences(ENGLISH, 60, 1), sentences(GERMAN, 60, 2)
    labelled = table(spark, english[:40] + german[:40]).withColumn("label", F.when(F.col("doc_id") < 40, "en").otherwise("de"))
    model = LanguageModel.train(labelled.select("text", "label"))
    texts = [*english[40:], *german[40:], " ".join(english[:4] + german[:4]), None, "", "12 %%", "🎉 ❤️", "120 €", "—\u00a0…"]
    rows = [r for r in sorted(identify(table(spark, texts), model).collect())]
    assert [r.lang_pred for r in rows[:40]] == ["en"] * 20 + ["de"] * 20
    assert {x.lang for x in rows[40].languages} == {"en", "de"}
    assert [x.share for x in rows[40].languages] == pytest.approx([0.5, 0.5], abs=0.15)
    assert [(r.lang_pred, r.score, r.languages) for r in rows[41:]] == [("und", 0.0, [])] * 6
    foreign = identify(table(spark, ["漢字", "120 € é"]), model).collect()
    assert all(r.lang_pred != "und" for r in foreign)
    assert identify(table(spark, ODD_TEXTS), model).count() == len(ODD_TEXTS)


def test_quality_of_unseen_texts(spark):
    good = sentences(ENGLISH, 200, 3)
    bad = [" ".join(f"{w}&&&" for w in t.split()) for t in sentences(ENGLISH, 100, 4)]
    bad += [" ".join([t.split()[0]] * 25) for t in sentences(ENGLISH, 100, 5)]
    docs = table(spark, good + bad)
    labels = docs.select("doc_id", (F.col("doc_id") < 200).cast("int").alias("label"))
    model = QualityModel.train(docs, labels.where("doc_id % 3 <> 1"))
    found = scored(docs, model).where("doc_id % 3 = 1").collect()
    assert np.mean([r.predicted == (r.doc_id < 200) for r in found]) > 0.95
    odd = scored(table(spark, ODD_TEXTS), model).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in odd)


def test_filters_keep_whole_rows(spark):
    texts = [*sentences(ENGLISH, 30, 9), *ODD_TEXTS, "120 €"]
    docs = table(spark, texts).withColumn("lettered", F.lit("own column"))
    labelled = docs.selectExpr("text", "'en' AS label")
    languages = LanguageModel.train(labelled)
    known = {r.doc_id for r in identify(docs, languages).where("lang_pred <> 'und'").collect()}
    found = in_known_language(docs, languages)
    assert sorted(found.collect(), key=lambda r: r.doc_id) == [r for r in docs.orderBy("doc_id").collect() if r.doc_id in known]
    scores = QualityModel.train(docs, docs.selectExpr("doc_id", "int(doc_id < 30) AS label"))
    good = {r.doc_id for r in scored(docs, scores).where("predicted = 1").collect()}
    found = of_good_quality(docs, scores)
    assert sorted(found.collect(), key=lambda r: r.doc_id) == [r for r in docs.orderBy("doc_id").collect() if r.doc_id in good]


def test_models_without_any_label(spark):
    docs = table(spark, ["some text", None, "12"])
    languages = LanguageModel.train(docs.selectExpr("text", "CAST(NULL AS string) AS label"))
    assert {(r.lang_pred, r.score, len(r.languages)) for r in identify(docs, languages).collect()} == {("und", 0.0, 0)}
    assert [r.text for r in in_known_language(docs, languages).collect()] == ["some text"]
    scores = QualityModel.train(docs, docs.selectExpr("doc_id", "CAST(NULL AS int) AS label"))
    assert {(r.score, r.predicted) for r in scored(docs, scores).collect()} == {(0.5, 1)}
    assert of_good_quality(docs, scores).count() == 3
