"""Mix the sources of a corpus to target weights, repeating none too often."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.llm.tables import whole_rows
from tarmac.operators.keys import surrogate_keys
from tarmac.operators.lookup import bounded_broadcast
from tarmac.session import stored

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_epochs: float) -> DataFrame:
    """Capped water-filling over sources.

    ``sizes`` has ``source`` and ``source_size``.  Sources in code point order,
    null last, take ``weights`` in turn, and share the total size by weight.  No
    target exceeds ``max_epochs`` times its source; what a source can't take is
    shared among the others by weight until none is above.  The level at which
    that ends is found in one pass: with sources sorted by the level that fills
    them, the first one that its own level doesn't fill sets it.
    """
    by_name, by_level = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    # One row per source, however large the corpus is.
    filled, rest = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    levels = (
        sizes.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), turn))
        .withColumn("cap", F.col("source_size") * float(max_epochs))
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("cap").over(filled), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(rest))
    )
    level = F.max(F.when(F.col("fills_at") >= F.col("level"), F.col("level"))).over(Window.partitionBy())
    return levels.withColumn("level", level).select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (1, 2, 3),
    max_epochs: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often a mix takes each document, so that every source comes near its target size.

    Returns per row: ``doc_id``; ``size``, its words (null text: 0);
    ``source_size`` and ``target`` of its source; ``copies``, from 0 to
    ``max_epochs``; ``taken``, the words taken; and ``text_key``.

    A source whose target is 2.3 times its size gives every document twice, and
    three tenths of its documents once more.  Those are every so many-th
    document in order of size, in an order of documents of one size that
    ``seed`` sets; so the taken words miss the target by no more than about the
    longest document.  Reruns agree.  Null is a source of its own.  A source
    without words has target 0 and gives nothing.  Other columns are not read.
    """
    sized = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.xxhash64(text_col).alias("text_key"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "sizes",
    )
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs), "targets")
    order = ["source", "size", F.xxhash64(F.lit(seed), "doc_id", "text_key"), "doc_id"]
    placed = surrogate_keys(sized, "place", order)
    named = bounded_broadcast(targets.withColumnRenamed("source", "of"))
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    share = F.col("epochs") - F.floor("epochs")
    extra = F.floor(F.col("place") * share) - F.floor((F.col("place") - 1) * share)
    return (
        placed.join(named, placed.source.eqNullSafe(named.of))
        .withColumn("epochs", epochs)
        .withColumn("copies", (F.floor("epochs") + extra).cast("int"))
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "text_key")
    )


def take_copies(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every document as often as ``plan``, from :func:`mix_sources`, says."""
    totals = plan.groupBy("doc_id", "text_key").agg(F.sum("copies").cast("int").alias("copies"))
    once = whole_rows(docs, id_col, text_col).dropDuplicates(["id", "key"])
    found = once.join(totals, once.id.eqNullSafe(totals.doc_id) & (once.key == totals.text_key))
    return found.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")
