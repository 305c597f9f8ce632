"""Dimension lookups: a natural key in, a surrogate key out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast to every task only below this many rows.
BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, known_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is proven to be at most
    ``max_rows``; otherwise leave the choice to the planner and AQE, which will
    use a shuffle join.  ``known_rows`` (for example the count recorded when the
    table was written) avoids counting again."""
    rows = known_rows if known_rows is not None else df.count()
    return F.broadcast(df) if rows <= max_rows else df


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    on: str,
    dim_key: str,
    sk: str,
    out: str,
    broadcast: bool = False,
    bypass_nulls: bool = False,
) -> DataFrame:
    """Left join ``df[on]`` to ``dim[dim_key]`` and add ``dim[sk]`` as ``out``.

    Equality is exact and NULL never matches, so a missing or NULL natural key
    gives a NULL surrogate key and the row is kept.  Natural keys of a
    dimension are unique, so the join never multiplies rows.

    A shuffle join sends every NULL key to the same task.  With
    ``bypass_nulls`` those rows skip the join (they could not match anyway)
    and are added back with a NULL key; ``df`` is then read twice, so use it
    on a table scan rather than an expensive expression.
    """
    probe_key = f"__{out}_key"
    side = dim.where(F.col(dim_key).isNotNull()).select(
        F.col(dim_key).alias(probe_key), F.col(sk).alias(out)
    )
    if broadcast:
        side = F.broadcast(side)
    if not bypass_nulls:
        return df.join(side, df[on] == side[probe_key], "left").drop(probe_key)
    keyed = df.where(F.col(on).isNotNull())
    joined = keyed.join(side, keyed[on] == side[probe_key], "left").drop(probe_key)
    unkeyed = df.where(F.col(on).isNull()).withColumn(out, F.lit(None).cast(dim.schema[sk].dataType))
    return joined.unionByName(unkeyed)
