"""Groups of rows joined by links, found by shuffles alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepline.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """node and label, the smallest node it is linked to over any number of links (columns a and b).

    Each round hangs every node's neighbours below its smallest neighbour, first the
    larger ones, then the smaller ones, so chains halve.  Rounds go on until no link
    changes.  A node with very many links costs one row per task in the minimum, and its
    join partition can be split.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        small_low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(small_low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        edges = stored(small.unionByName(small_low.select("a", F.col("low").alias("b"))).distinct(), "links")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(roots)
