"""A training mix: every source repeated or thinned out to its share of the words.

Only DataFrame functions are used.  A source holding most of the corpus costs one row per
task in the sums, and each document is decided on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepline.llm.storage import stored

DRAWS = 16


def word_count(text: Column) -> Column:
    """The number of words (runs of characters other than space and 0x09-0x0D); NULL has none."""
    marks = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++", "w")
    return F.length(F.regexp_replace(marks, r"[\x20\x09-\x0D]++", "")).cast("long")


def cycled_weights(documents: DataFrame, weights: list[float], source_column: str = "source") -> DataFrame:
    """source and weight: the given weights dealt in turn to the sources by code point, NULL last.

    The order is found in one task, from one row per source.
    """
    sources = documents.select(F.col(source_column).alias("source")).distinct()
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sources.select("source", F.get(F.array(*map(F.lit, weights)), place % len(weights)).cast("double").alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, most: float) -> DataFrame:
    """source, source_size and target: the words that the mix should take of each source.

    The targets add up to ``share`` times all words and follow the weights, but none exceeds
    ``most`` times its source; what that cuts off goes to the others by weight.  So a target
    is the lesser of its limit and weight x level, with one level for all.  With sources in
    the order in which a rising level reaches their limits, each gives the level that holds
    if all before it are at their limits, and the largest possible one is right.  Sources
    without a positive weight have the target 0.  One row per source reaches the one task
    that orders them.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    w = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    known = totals.alias("t").join(weights.alias("w"), F.expr("t.source <=> w.source"), "left")
    known = known.select("t.source", "source_size", w.alias("weight"), (F.col("source_size") * F.lit(float(most))).alias("limit"))
    known = known.withColumn("full_at", F.when(F.col("weight") > 0, F.col("limit") / F.col("weight")))
    rising = Window.orderBy(F.asc_nulls_last("full_at"), "source")
    all_rows = Window.partitionBy(F.lit(0))
    wanted = F.sum("source_size").over(all_rows) * F.lit(float(share))
    before = F.coalesce(F.sum("limit").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    levels = known.withColumn("level", F.when(F.col("weight") > 0, (wanted - before) / weight_left))
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(all_rows)
    target = F.when(F.col("weight") > 0, F.least("limit", F.coalesce(level, F.lit(float("inf"))) * F.col("weight")))
    return levels.select("source", "source_size", F.coalesce(target, F.lit(0.0)).alias("target"))


def copies(key: Column, draw: Column, rate: Column) -> Column:
    """floor(rate) copies, and one more with a chance of the rest, decided by the hash of key and draw."""
    chance = F.shiftrightunsigned(F.xxhash64(key, draw), 11) * F.lit(2.0**-53)
    return F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")


def mixing_rates(sizes: DataFrame, weights: DataFrame, share: float, most: float) -> DataFrame:
    """The targets of all sources with ``rate``, how often each document is taken, and ``draw``.

    A few long documents can carry a source far from its target.  So ``DRAWS`` draws are
    tried for every source, and the one that comes nearest to the target is used.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = stored(source_targets(sizes, weights, share, most).withColumn("rate", rate), "mixing-targets")
    tried = sizes.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source"))
    sums = [F.sum(F.col("size") * copies(F.col("key"), F.lit(i), F.col("rate"))).alias(f"taken_{i}") for i in range(DRAWS)]
    off = [F.struct(F.abs(F.col(f"taken_{i}") - F.col("target")).alias("off"), F.lit(i).alias("draw")) for i in range(DRAWS)]
    found = tried.groupBy("t.source", "source_size", "target", "rate").agg(*sums)
    return stored(found.select("source", "source_size", "target", "rate", F.array_min(F.array(*off))["draw"].alias("draw")), "mixing-rates")


def document_sizes(documents: DataFrame, id_column: str, text_column: str, source_column: str) -> DataFrame:
    return documents.select(
        F.col(id_column).alias("id"),
        F.col(source_column).alias("source"),
        word_count(F.col(text_column)).alias("size"),
        F.xxhash64(id_column, text_column).alias("key"),
    )


def planned_copies(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    most: float = 2.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """For every document: id, size in words, source_size, target and copies.

    ``weights`` has the columns source and weight, one row per source; see
    :func:`source_targets` for ``share`` and ``most``.  NULL is a source like any other.
    NULL and empty texts have size 0.  Rows with the same id and text have equal copies, and
    a rerun gives the same ones.  An empty table gives no rows; other columns are not read.
    """
    sizes = stored(document_sizes(documents, id_column, text_column, source_column), "document-sizes")
    rates = mixing_rates(sizes, weights, share, most)
    found = sizes.alias("s").join(rates.alias("r"), F.expr("s.source <=> r.source"))
    taken = copies(F.col("key"), F.col("draw"), F.col("rate")).alias("copies")
    return found.select(F.col("id").alias(id_column), "size", "source_size", "target", taken)


def mixed(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    most: float = 2.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """The mix itself: every document, with all its columns, as often as :func:`planned_copies` says."""
    sizes = stored(document_sizes(documents, id_column, text_column, source_column), "document-sizes")
    rates = mixing_rates(sizes, weights, share, most).select(F.struct("source", "rate", "draw").alias("__rate"))
    found = documents.join(rates, documents[source_column].eqNullSafe(F.col("__rate.source")))
    times = copies(F.xxhash64(documents[id_column], documents[text_column]), F.col("__rate.draw"), F.col("__rate.rate"))
    repeated = found.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), times.cast("int"))))
    return repeated.drop("__rate", "__copy")
