"""Exact medians without collecting or sorting a group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.session import stored

BINS = 1024


def exact_median(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The median of ``value``, a column of whole numbers, per group of ``keys``: the mean of the middle one or two.

    Every group narrows down where its middle lies.  A histogram of at most ``BINS``
    bins tells which bin holds it, and the next one covers that bin alone, until it
    holds a single number.  A task only ever keeps counts, so a group may hold most
    rows.  Nulls in ``value`` don't count; a group without other values has no row.
    Null keys form a group.  Returns ``keys``, ``rows`` and ``median``.
    """
    counts = stored(rows.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("long").alias("at")).agg(F.count("*").alias("n")), "counts")
    sizes = counts.groupBy(keys).agg(F.sum("n").alias("rows"), F.min("at").alias("low"), F.max("at").alias("high"))
    middle = F.array(F.expr("(rows + 1) div 2"), F.expr("rows div 2 + 1"))
    # One row for each of the two middle places of every group.
    spans = stored(sizes.select(*keys, "rows", "low", "high", F.posexplode(middle).alias("place", "rank")), "spans")
    group = [*keys, "place"]
    while not spans.where("low < high").isEmpty():
        of = spans.select(*(F.col(k).alias(f"of_{k}") for k in keys), "place", "rows", "low", "high", "rank")
        same = F.lit(True)
        for k in keys:
            same &= F.col(k).eqNullSafe(F.col(f"of_{k}"))
        width = F.expr(f"(high - low) div {BINS} + 1")
        inside = counts.join(of, same & F.col("at").between(F.col("low"), F.col("high"))).withColumn("bin", F.col("at") - F.pmod(F.expr("at - low"), width))
        bins = inside.groupBy(*group, "rows", "high", "rank", "bin", width.alias("width")).agg(F.sum("n").alias("n"))
        upto = F.sum("n").over(Window.partitionBy(group).orderBy("bin"))  # at most BINS rows each
        found = bins.withColumn("upto", upto).where((F.col("upto") >= F.col("rank")) & (F.col("upto") - F.col("n") < F.col("rank")))
        high = F.least(F.col("high"), F.col("bin") + F.col("width") - 1)
        rank = F.col("rank") - (F.col("upto") - F.col("n"))
        spans = stored(found.select(*keys, "rows", F.col("bin").alias("low"), high.alias("high"), "place", rank.alias("rank")), "spans")
    return spans.groupBy(*keys, "rows").agg(F.avg("low").alias("median"))
