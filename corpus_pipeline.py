"""A training corpus from raw documents: known language, good quality, no copies, packed.

Each stage takes the documents that the one before kept.  All but the last return the
columns of the documents.  The first one numbers documents without a doc_id, and they
keep that number from then on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepline.llm import exact_dedup, jaccard_join, language, packing, quality
from stepline.llm.jobs import documents, language_model, quality_model
from stepline.llm.storage import stored
from stepline.llm.subwords import default_tokenizer


def with_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every row without a doc_id one of its own, above all that documents and labels use."""
    nameless = docs.where("doc_id IS NULL")
    if nameless.select("doc_id").isEmpty():
        return docs
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    largest = docs.select("doc_id").union(labels.select("doc_id")).agg(F.max("doc_id")).first()[0] or 0
    # Stored, as a second reading could number the rows in another way.
    numbered = stored(nameless.withColumn("doc_id", F.monotonically_increasing_id() + largest + 1), "numbered-documents")
    return docs.where("doc_id IS NOT NULL").unionByName(numbered)


def of_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: NULL texts and texts without a letter."""
    docs = with_ids(spark, docs, sf_dir)
    return language.in_known_language(docs, language_model(docs))


def of_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is below one half."""
    return quality.of_good_quality(docs, quality_model(spark, docs, sf_dir))


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id of every group of equal texts."""
    kept = exact_dedup.exact_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id of every group linked by a five-word-shingle similarity of 0.8 or more."""
    found = jaccard_join.similar_groups(docs, width=5, percent=80)
    return docs.join(found.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    return packing.packed_pieces(docs, default_tokenizer())


STAGES = [
    ("of_known_language", of_known_language),
    ("of_good_quality", of_good_quality),
    ("one_of_equal_texts", one_of_equal_texts),
    ("one_of_near_copies", one_of_near_copies),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, storing each stage's result."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
