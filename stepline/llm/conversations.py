"""Chat logs rendered for training, each conversation once and at its full length.

Logs often hold a conversation again after every turn.  A running hash over the turns
gives every prefix of a conversation a fingerprint; a conversation whose own fingerprint
is also that of a shorter part of another one is left out before rendering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepline.llm.storage import stored

BEGIN, END = "<|im_start|>", "<|im_end|>"


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, n_turns, copies and chat of every conversation that no other one continues.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by turn number (NULL
    first), ties by role and text.  Of equal conversations the smallest conv_id stays and
    ``copies`` counts them.  A NULL role is rendered as ``user`` and a NULL text as empty,
    and compared as such.  Nothing ties turns without a conv_id together, so each of them is
    a conversation of one turn.  Markers inside a text are broken up, so no text can end its
    own turn.
    """
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    # Ids of single turns are unique, so these turns spread over all tasks.
    single = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    rows = rows.withColumn("single", single)
    order = Window.partitionBy("conv_id", "single").orderBy("turn", "role", "text")
    placed = rows.withColumn("place", F.row_number().over(order))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hashed = placed.withColumn("one", F.bit_xor(F.xxhash64("place", "role", "text")).over(running)).withColumn(
        "two", F.bit_xor(F.xxhash64("text", F.lit("second"), "role", "place")).over(running)
    )
    last = F.count("*").over(Window.partitionBy("conv_id", "single"))
    prefixes = hashed.withColumn("n", last).where("place < n").select(F.col("place").alias("n_turns"), "one", "two")

    # Only hashes are compared; of the texts, those of single turns alone come along.
    whole = hashed.groupBy("conv_id", "single").agg(
        F.max("place").alias("n_turns"),
        F.max_by("one", "place").alias("one"),
        F.max_by("two", "place").alias("two"),
        F.max(F.when(F.col("single").isNotNull(), rendered(F.col("role"), F.col("text")))).alias("chat"),
    )
    different = whole.groupBy("n_turns", "one", "two").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"), F.max("chat").alias("chat")
    )
    kept = stored(
        different.join(prefixes.distinct(), ["n_turns", "one", "two"], "left_anti").select(
            "conv_id", "n_turns", "copies", "chat"
        ),
        "kept-conversations",
    )
    said = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    chats = (
        rows.join(kept.select("conv_id"), "conv_id", "left_semi")
        .groupBy("conv_id")
        .agg(F.array_join(F.transform(said, lambda t: rendered(t["role"], t["text"])), "").alias("chat"))
    )
    named = kept.drop("chat").join(chats, "conv_id").select("conv_id", "n_turns", "copies", "chat")
    return named.union(kept.where("conv_id IS NULL"))


def rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit(BEGIN), role, F.lit("\n"), F.regexp_replace(text, r"<\|", "< |"), F.lit(f"{END}\n"))
