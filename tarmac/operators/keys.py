"""Keyed writes: calendar inserts, type 1 dimension merges and surrogate keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions._cols import col_of
from tarmac.operators.checks import raise_on_duplicates
from tarmac.operators.lookup import bounded_broadcast
from tarmac.session import shared_dir

_POSITION_BITS = 33  # monotonically_increasing_id = partition index << 33 | row position


def audit_stamp(df: DataFrame, load_ts: dt.datetime, name: str = "load_timestamp") -> DataFrame:
    """Set the load stamp; one literal per run so every table of the run agrees."""
    return df.withColumn(name, F.lit(load_ts).cast("timestamp"))


def surrogate_keys(
    df: DataFrame,
    name: str,
    order_by: list[Column | str],
    start: int = 0,
    key_type: str = "bigint",
) -> DataFrame:
    """Add ``name`` = ``start + 1 .. start + n`` following ``order_by``; dense and unique.

    A global ``row_number()`` would pull every row into one task.  Instead the
    rows are range-partitioned and sorted on ``order_by``, then numbered by
    :func:`dense_keys`.  Ties in ``order_by`` are numbered in an arbitrary but
    fixed order.
    """
    cols = [col_of(c) for c in order_by]
    return dense_keys(df.repartitionByRange(*cols).sortWithinPartitions(*cols), name, start, key_type)


def dense_keys(df: DataFrame, name: str, start: int = 0, key_type: str = "bigint") -> DataFrame:
    """Add ``name`` = ``start + 1 .. start + n`` to the rows where they are, without a shuffle.

    The rows are checkpointed to the shared folder, which fixes each row's
    partition and position even if an executor is lost later.  A tiny aggregate
    counts rows per partition; the running offsets (one row per partition, a
    proven bound) are broadcast, and each row's key is its partition's offset
    plus its position in the partition.
    """
    spark = df.sparkSession
    shared_dir(spark)
    fixed = df.checkpoint(eager=True)
    # One small row per partition: its index and row count.
    counts = sorted(
        (r[0], r[1])
        for r in fixed.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1))).collect()
    )
    offsets, running = [], 0
    for part, rows in counts:
        offsets.append((part, running))
        running += rows
    offset_table = spark.createDataFrame(offsets, "_sk_part int, _sk_offset bigint")
    mask = (1 << _POSITION_BITS) - 1
    positioned = fixed.select(
        "*",
        F.spark_partition_id().alias("_sk_pid"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(mask)).alias("_sk_pos"),
    )
    keyed = positioned.join(
        F.broadcast(offset_table), positioned["_sk_pid"] == offset_table["_sk_part"], "inner"
    )
    key = (F.lit(start) + F.col("_sk_offset") + F.col("_sk_pos") + 1).cast(key_type)
    return keyed.select(key.alias(name), *[F.col(c) for c in df.columns])


def insert_if_absent(target: DataFrame | None, batch: DataFrame, key: list[str]) -> DataFrame:
    """Add batch rows whose key is not in ``target``; existing rows stay as they are.

    Repeats of a key within the batch collapse to one row.
    """
    fresh = batch.dropDuplicates(key)
    if target is None:
        return fresh
    return target.unionByName(fresh.join(target.select(*key), key, "left_anti"))


def upsert_scd1(
    target: DataFrame | None,
    batch: DataFrame,
    key: str,
    sk: str,
    load_ts: dt.datetime,
    order_by: list[Column | str] | None = None,
    sk_type: str = "int",
    stamp: str = "load_timestamp",
    attrs: list[str] | None = None,
    previous_max: int | None = None,
) -> DataFrame:
    """Type 1 merge of ``batch`` into the dimension ``target`` on natural key ``key``.

    * A key already present keeps its surrogate key and takes every attribute
      from the batch, NULLs included, stamped ``load_ts`` even if unchanged.
    * A new key gets a surrogate key above every previous one.
    * Keys absent from the batch stay unchanged; nothing is deleted.
    * A NULL key never matches, so each such batch row is inserted anew.
    * A non-NULL key on two batch rows raises :class:`DuplicateKeyError` before
      anything is written, unless ``order_by`` is given: then the row with the
      greatest ``order_by`` value wins (an aggregate with map-side combining,
      so one key holding a third of the batch is still spread over tasks).

    ``previous_max`` is the largest surrogate key of ``target`` if already
    known (for example recorded when it was written); otherwise it is computed.

    ``target`` columns: ``sk``, ``key``, the attributes, ``stamp``.
    ``batch`` columns: ``key``, the attributes (by default every other batch
    column) and any columns ``order_by`` needs.
    """
    attrs = attrs or [c for c in batch.columns if c != key]
    if order_by is None:
        raise_on_duplicates(batch, [key], f"upsert on {key}")
        batch = batch.select(key, *attrs)
    else:
        packed = F.struct(*[F.col(a) for a in attrs]).alias("_win")
        ordering = F.struct(*[col_of(c) for c in order_by])
        keyed_batch = batch.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.max_by(packed, ordering).alias("_win")
        ).select(key, *[F.col(f"_win.{a}").alias(a) for a in attrs])
        batch = keyed_batch.unionByName(batch.where(F.col(key).isNull()).select(key, *attrs))

    out_cols = [sk, key, *attrs, stamp]
    staged = batch.select(key, *attrs, F.lit(load_ts).cast("timestamp").alias(stamp))

    if target is None:
        start = 0
        kept = None
    else:
        start = previous_max if previous_max is not None else (target.agg(F.max(sk)).first()[0] or 0)
        # One full outer join on the natural key sorts every row into updated,
        # new or absent from the batch; it is checkpointed so that all uses below
        # read it instead of joining again.  The batch replaces every attribute,
        # so only the target's keys take part.  Rows with a NULL key can never
        # match, so they bypass the join: however many there are, they never
        # pile into one shuffle partition.
        b = batch.where(F.col(key).isNotNull()).select(F.col(key).alias("_b_key"), *attrs)
        keyed_target = target.where(F.col(key).isNotNull())
        shared_dir(target.sparkSession)
        merged = keyed_target.select(sk, key).join(b, F.col(key) == F.col("_b_key"), "full_outer").checkpoint(eager=True)
        stamped = [F.col("_b_key").alias(key), *attrs, F.lit(load_ts).cast("timestamp").alias(stamp)]
        kept = merged.where(F.col(sk).isNotNull() & F.col("_b_key").isNotNull()).select(sk, *stamped).unionByName(
            target.where(F.col(key).isNull()).select(*out_cols)
        )
        absent = merged.where(F.col("_b_key").isNull()).select(sk)
        if missing := absent.count():
            absent = bounded_broadcast(absent, known_rows=missing)
            kept = kept.unionByName(keyed_target.join(absent, sk, "left_semi").select(*out_cols))
        staged = merged.where(F.col(sk).isNull()).select(*stamped).unionByName(staged.where(F.col(key).isNull()))

    inserted = dense_keys(staged, sk, start=start, key_type=sk_type).select(*out_cols)
    return inserted if kept is None else kept.select(*out_cols).unionByName(inserted)
