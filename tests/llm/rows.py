"""Small document tables for the tests; all texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, hash string, id long, block string"
ODD_TEXTS = [
    None, "", " ", "\n\t ", "a", "A", "a ", "two  words", "two words", "tab\tand\nline", "Ünïcødé 漢字 🎉 test",
    "ends with space ", " starts with one", "line\n\nline\n\n\nline", "zero\0byte", "x" * 5000, "it's we'll I'd",
    "<|endoftext|> is text", "12 345,67 %%% ###", "non breaking   spaces",
]


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


def table(spark: SparkSession, texts: list[str | None], first_id: int = 0) -> DataFrame:
    """One row per text, with extra columns whose names operators use inside."""
    rows = [(first_id + i, t, "en", "h", -1, "b") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
