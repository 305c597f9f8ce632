"""A small filter of 64-bit hashes that tasks use to skip what can't match."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 24
_PART = 1 << 15  # bits in each of Spark's bitmaps


class HashFilter:
    """Says for each hash whether it may be in a column; never wrongly no.

    It is built by Spark and takes two megabytes, however many hashes there are,
    so sending it to every task is safe.  The more hashes, the more it lets by;
    a join with the hashes themselves must follow.
    """

    def __init__(self, hashes: DataFrame, column: str) -> None:
        low, high = (hashes.select(self._place(F.col(column), shift).alias("at")) for shift in (0, BITS))
        bits = low.unionByName(high).groupBy(F.bitmap_bucket_number("at").alias("part"))
        self._packed = np.zeros((1 << BITS) // 8, np.uint8)
        for part, bitmap in bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("at"))).collect():
            at = (part - 1) * _PART // 8
            self._packed[at : at + _PART // 8] = np.frombuffer(bitmap, np.uint8)
        self._open: np.ndarray | None = None

    @staticmethod
    def _place(hashes: Column, shift: int) -> Column:
        return F.shiftrightunsigned(hashes, shift).bitwiseAND(F.lit((1 << BITS) - 1)) + 1  # Spark's bitmaps start at 1

    def __getstate__(self) -> dict:
        return {"_packed": self._packed, "_open": None}

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of the hashes that may be in the column."""
        if self._open is None:
            self._open = np.unpackbits(self._packed, bitorder="little").view(bool)
        mask = np.uint64((1 << BITS) - 1)
        found = np.flatnonzero(self._open[hashes & mask])
        return found[self._open[(hashes[found] >> np.uint64(BITS)) & mask]]
