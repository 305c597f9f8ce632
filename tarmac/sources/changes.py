"""Keep a raw table current from the source's change log instead of copying it whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import stored
from tarmac.sources.raw import RAW
from tarmac.sources.warehouse import Warehouse

APPLIED = "applied"


def apply_changes(wh: Warehouse, name: str, changes: DataFrame, key: str, number: str = "change", deleted: str = "deleted") -> DataFrame:
    """Apply a batch of changes to ``raw.name`` and return the table.

    ``changes`` has the table's columns as they are after the change, the change's
    ``number`` and whether it ``deleted`` the row (then only ``key`` counts).  For
    each key the highest number that has ever arrived decides, so batches may come
    late, overlap or be applied again.  The numbers are kept in ``applied.name``, for
    deleted keys too, and published in one commit with the table: a delete is
    remembered when its insert comes after it.

    The stored table isn't shuffled while the keys that a batch changes fit a
    broadcast, by their measured size; a batch without news writes nothing.
    """
    columns = [c for c in changes.columns if c not in (number, deleted)]
    before, applied = wh.read_or_none(RAW, name), wh.read_or_none(APPLIED, name)
    # Of several changes to a key only the last is looked at; counting it combines before the shuffle.
    latest = changes.groupBy(key).agg(F.max_by(F.struct(F.struct(columns).alias("row"), F.col(deleted).alias("gone")), number).alias("last"), F.max(number).alias("number"))
    if applied is not None:
        known = applied.select(F.col(key).alias("known_key"), F.col("number").alias("known"))
        latest = latest.join(known, F.col(key) == F.col("known_key"), "left").where("known is null or number > known")
    fresh = stored(latest.select(key, "number", "last"), "changes")
    if before is not None and fresh.isEmpty():
        return before
    rows, numbers = fresh.where("not last.gone").select("last.row.*"), fresh.select(key, "number")
    if before is not None:
        # A table may gain columns; rows from before have null there.
        rows = before.join(fresh.select(key), key, "left_anti").unionByName(rows, allowMissingColumns=True)
        numbers = applied.join(fresh.select(key), key, "left_anti").unionByName(numbers)
    wh.publish(wh.stage(rows.select(columns), RAW, name), wh.stage(numbers, APPLIED, name))
    return wh.read(RAW, name)
