"""Ready-made jobs ``(spark, data_dir) -> DataFrame`` over a folder of Parquet tables.

The jobs read ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality)
and ``conversations`` (conv_id, turn, role, text), each whole.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepline.llm import (
    conversations,
    divergence,
    exact_dedup,
    jaccard_join,
    language,
    mixing,
    ngram_lm,
    packing,
    quality,
    segmentation,
    sketch,
    token_files,
)
from stepline.llm.storage import shared_folder
from stepline.llm.subwords import default_tokenizer


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of every group of equal texts."""
    return exact_dedup.exact_duplicates(documents(spark, data_dir))


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and how much an edit changes it."""
    return sketch.edit_sensitivity(documents(spark, data_dir))


def token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and read back their positions and checksums."""
    path = shared_folder(spark, "token-files")
    token_files.write_tokens(documents(spark, data_dir), path, default_tokenizer())
    return token_files.token_checksums(token_files.read_tokens(spark, path))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.packed_pieces(documents(spark, data_dir), default_tokenizer())


def held_out(folds: int) -> Column:
    """Whether a document is kept from training: crc32 of its id, written out, leaves remainder 1."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 1


def language_model(docs: DataFrame) -> language.LanguageModel:
    """A model learnt from the languages given for two of three documents."""
    return language.LanguageModel.train(docs.where(~held_out(3)).select("text", F.col("lang").alias("label")))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from two of three documents."""
    docs = documents(spark, data_dir)
    found = language.identify(docs, language_model(docs))
    return found.select("doc_id", held_out(3).alias("held_out"), "lang_pred", "score", "languages")


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """Word vectors of all documents, and a network learnt from two of three labelled ones."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return quality.QualityModel.train(docs, labels.where(~held_out(3)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is of good quality, learnt from two of three labelled documents."""
    docs = documents(spark, data_dir)
    return quality.scored(docs, quality_model(spark, docs, data_dir)).select("doc_id", held_out(3).alias("held_out"), "score", "predicted")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a 4-word-shingle similarity of 0.85 or more."""
    return jaccard_join.similar_groups(documents(spark, data_dir), width=4, percent=85)


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under a bigram model of four of five documents."""
    docs = documents(spark, data_dir)
    found = ngram_lm.scored(docs, ngram_lm.train(docs.where(~held_out(5))))
    return found.withColumn("held_out", held_out(5)).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged conversation once, at its full length, as chat text."""
    return conversations.maximal_conversations(spark.read.parquet(f"{data_dir}/conversations.parquet"))


def segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best piece segmentations of every document."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return segmentation.segmented(documents(spark, data_dir), model_file)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes that repeats the corpus one and a half times.

    The sources weigh 3, 1 and 2 in turn, and no document is taken more than twice.
    """
    docs = documents(spark, data_dir)
    found = mixing.planned_copies(docs, mixing.cycled_weights(docs, [3.0, 1.0, 2.0]), share=1.5, most=2.0)
    taken = F.col("size") * F.col("copies")
    return found.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and which terms stand out."""
    return divergence.source_divergence(documents(spark, data_dir))
