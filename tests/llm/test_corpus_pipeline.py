import corpus_pipeline
from tests.llm.rows import table
from tests.llm.test_models import ENGLISH, sentences


def test_documents_without_an_id_pass_all_stages(spark, tmp_path):
    good = sentences(ENGLISH, 90, 6)
    # Made up for the test: prose with marks stuck to its words.
    bad = [" ".join(f"{w}&&&" for w in t.split()) for t in sentences(ENGLISH, 60, 7)]
    nameless = [*sentences(ENGLISH, 3, 8), good[0], None]
    docs = table(spark, good + bad).select("doc_id", "text", "lang")
    labels = docs.selectExpr("doc_id", "int(doc_id < 90) AS quality").union(spark.sql("SELECT 5000L, 0"))
    more = table(spark, nameless).selectExpr("CAST(NULL AS long) AS doc_id", "text", "lang")
    docs.union(more).write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    kept = docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, kept, str(tmp_path)), name)
    rows = kept.collect()
    assert sorted(r.text for r in rows) == sorted(good + nameless[:3])
    new = {r.doc_id for r in rows if r.text in nameless[:3]}
    assert len(new) == 3 and min(new) > 5000
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in rows}
