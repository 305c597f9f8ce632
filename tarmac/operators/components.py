"""Connected components by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (columns ``a``, ``b``) can reach.

    Returns ``node`` and ``component``, one row per node that has a link to
    another node.  Every pass shuffles the links as narrow rows.  Smallest
    neighbours are found by an aggregate and written before they are joined, so
    a node with a large share of all links is combined on the map side first and
    split over tasks in the join.

    Most groups are small and complete from the start: nodes linked to nothing but
    their smallest one.  They are set aside, so only the others are passed again.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    complete, links = _split_complete(links)
    before = None
    while True:
        links = stored(_small_star(_large_star(links)), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            links = links.unionByName(complete)
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now


def _split_complete(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links of the groups whose nodes all have one link, to the same smallest node, and the other links.

    A smallest node's links are among the others if it has a smaller neighbour
    itself or shares one of its larger neighbours with another node."""
    ends = links.select(F.col("a").alias("node"), "b").unionByName(links.select(F.col("b").alias("node"), "b"))
    seen = ends.groupBy("node").agg(F.min("b").alias("low"), F.max("b").alias("high"))
    unsettled = stored(seen.where("low <> high").select("node"), "unsettled")
    around = links.join(unsettled.withColumnRenamed("node", "a"), "a").select("b").unionByName(unsettled.select(F.col("node").alias("b"))).distinct()
    around = stored(around, "unsettled")
    return links.join(around, "b", "left_anti").select("a", "b"), stored(links.join(around, "b", "left_semi").select("a", "b"), "links")


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")), "roots")
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = stored(links.groupBy("a").agg(F.min("b").alias("root")), "roots")
    inner = links.join(smallest, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return inner.unionByName(smallest.select("a", F.col("root").alias("b"))).distinct()
