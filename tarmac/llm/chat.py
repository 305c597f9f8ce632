"""Collapse cumulative chat logs and render the conversations that remain.

A chat log often holds a conversation many times, once after every turn.  A
rolling hash over the turns of each conversation gives a key for every prefix,
so a conversation that a longer one begins with is found by an anti-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.session import stored


def maximal_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Conversations that no longer conversation begins with, as text for training.

    Returns one row per remaining conversation: ``conv_id``, ``n_turns`` and
    ``text``, its turns in order, each as ``<|role|>``, a line feed, its text and
    ``<|end|>``.  Equal conversations are equally long, so all of them remain.

    Turns are ordered by number, then role and text; repeated rows are repeated
    turns.  A null role or text differs from an empty one in comparisons and is
    rendered as empty.  ``<|`` in a text becomes ``<||``, and ``|`` in a role ``||``.  Each turn without a conversation id is a conversation of
    its own.  Other columns are not read.
    """
    turns = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    halves = [F.xxhash64(F.lit(i), "text", F.col("text").isNull()).alias(half) for i, half in ((1, "a"), (2, "b"))]
    lone = turns.where("conv_id is null").select("*", *halves)
    turns = turns.where("conv_id is not null")
    narrow = turns.select("conv_id", "turn", "role", *halves)
    so_far = Window.partitionBy("conv_id").orderBy("turn", "role", "a", "b")
    # A turn's share of the key depends on its place, so sums of equal turns in another order differ.
    shares = lambda place: [F.xxhash64(half, "role", F.col("role").isNull(), place).cast("decimal(38,0)") for half in ("a", "b")]
    hashed = narrow.withColumn("n", F.row_number().over(so_far)).select("conv_id", "n", *(p.alias(f"part_{i}") for i, p in enumerate(shares(F.row_number().over(so_far)))), F.count("*").over(Window.partitionBy("conv_id")).alias("n_turns"))
    rolling = Window.partitionBy("conv_id").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    prefixes = stored(hashed.select("conv_id", "n", "n_turns", *(F.sum(f"part_{i}").over(rolling).alias(f"key_{i}") for i in range(2))), "prefixes")

    key = ["n", "key_0", "key_1"]
    shorter = stored(prefixes.where("n < n_turns").select(*key).distinct(), "shorter")
    whole = prefixes.where("n = n_turns").join(shorter, key, "left_anti").select(F.col("conv_id").alias("kept"), "n_turns")
    # Marks that a role or text has itself are broken up, so that it can't pass for further turns.
    role = F.replace(F.coalesce("role", F.lit("")), F.lit("|"), F.lit("||"))
    said = F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("<||"))
    rendered = F.concat(F.lit("<|"), role, F.lit("|>\n"), said, F.lit("<|end|>"))
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", F.xxhash64(F.lit(1), "text", F.col("text").isNull()).alias("a"), rendered.alias("line"))))
    remaining = turns.join(whole, turns.conv_id.eqNullSafe(whole.kept))
    conversations = remaining.groupBy("conv_id").agg(
        F.any_value("n_turns").cast("long").alias("n_turns"), F.array_join(F.transform(ordered, lambda t: t.line), "\n").alias("text")
    )
    # Turns without an id need no grouping, so they stay spread over tasks, however many there are.
    lone = lone.select("conv_id", rendered.alias("text"), F.lit(1).alias("n"), *(s.alias(f"key_{i}") for i, s in enumerate(shares(F.lit(1)))))
    return conversations.unionByName(lone.join(shorter, key, "left_anti").select("conv_id", F.lit(1).cast("long").alias("n_turns"), "text"))
