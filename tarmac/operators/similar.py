"""Texts that are one typing error apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_edit_apart(texts: DataFrame, column: str) -> DataFrame:
    """All pairs of values of ``column`` that one inserted, deleted or replaced character turns into each other.

    ``texts`` has each value once; nulls are left out.  Returns ``a`` and ``b``, ``a``
    being the smaller in code point order.

    Texts aren't compared with each other.  Each is listed under the hashes of what
    remains when one of its characters is left out.  Two that differ in one place
    meet where that place is left out, and a text with a missing character meets the
    other's remainder with its own hash.  Apart from collisions, which the edit
    distance rejects, every pair that meets is a result, however common the words are.
    """
    whole = texts.where(F.col(column).isNotNull()).select(F.col(column).alias("text"))
    places = F.when(F.length("text") > 0, F.sequence(F.lit(1), F.length("text")))
    without = lambda i: F.xxhash64(F.concat(F.substring(F.col("text"), F.lit(1), i - 1), F.substring(F.col("text"), i + 1, F.length("text"))))
    rest = whole.select("text", F.posexplode(F.transform(places, without)).alias("place", "hash"))
    a, b = rest.select(F.col("text").alias("a"), "place", "hash"), rest.select(F.col("text").alias("b"), "place", "hash")
    replaced = a.join(b, ["place", "hash"]).where("a < b").select("a", "b")
    shorter = whole.select(F.col("text").alias("a"), F.xxhash64("text").alias("hash"))
    inserted = shorter.join(b, "hash").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return replaced.unionByName(inserted).where(F.levenshtein("a", "b", 1) == 1).distinct()
