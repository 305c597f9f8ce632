"""Data checks that run as distributed aggregates and return their violations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """A batch holds one non-NULL natural key on two rows."""


def null_counts(df: DataFrame, table: str, columns: list[str], include_zero: bool = False) -> DataFrame:
    """Rows holding NULL in each column: ``(table_name, column_name, null_rows)``.

    One aggregate pass over ``df`` counts every column at once; the counts are
    then unpivoted.  Columns without NULLs are left out unless ``include_zero``.
    """
    if not columns:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, null_rows bigint")
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    out = counts.select(
        F.lit(table).alias("table_name"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_rows"))
                    for c in columns
                ]
            )
        ).alias("v"),
    ).select("table_name", "v.column_name", "v.null_rows")
    return out if include_zero else out.where(F.col("null_rows") > 0)


def _key_text(cols: list[str]) -> F.Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def key_violations(df: DataFrame, table: str, key: list[str]) -> DataFrame:
    """Key values held by two or more rows: ``(table_name, key_value, rows)``.

    A composite key is shown as its parts joined by ``|``.  Rows with a NULL in
    any key part form one group with a NULL ``key_value``, always reported.
    The count is a hash aggregate with map-side combining, so a hot key costs
    one partial row per task rather than a skewed shuffle.
    """
    has_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
    parts = [F.when(~has_null, F.col(c)).alias(c) for c in key]
    grouped = df.groupBy(*parts).agg(F.count(F.lit(1)).alias("rows"))
    null_key = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
    return grouped.where(null_key | (F.col("rows") > 1)).select(
        F.lit(table).alias("table_name"),
        F.when(~null_key, _key_text(key)).alias("key_value"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def unique_key_check(df: DataFrame, key: list[str], nulls_allowed: bool = True) -> DataFrame:
    """Violations of ``UNIQUE`` (NULLs exempt) or, with ``nulls_allowed=False``,
    of ``PRIMARY KEY`` (NULLs are violations too): ``(*key, rows)``."""
    grouped = df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    null_key = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
    if nulls_allowed:
        return grouped.where(~null_key & (F.col("rows") > 1))
    return grouped.where(null_key | (F.col("rows") > 1))


def raise_on_duplicates(df: DataFrame, key: list[str], what: str) -> None:
    """Fail if a non-NULL key value occurs twice; reads only the key columns.

    One aggregate over all partitions at once gives the number of repeated
    values and the smallest of them as an example (a ``take`` would scan the
    partitions in growing rounds when, as usual, there is nothing to find).
    Equal keys have equal hashes, and numbers are cheaper to group than text, so
    the keys themselves are grouped only where a hash repeats.
    """
    filled = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    hashes = df.where(filled).groupBy(F.xxhash64(*key)).agg(F.count(F.lit(1)).alias("rows"))
    if not hashes.agg(F.count_if(F.col("rows") > 1)).first()[0]:
        return
    found = (
        unique_key_check(df.select(*key), key)
        .agg(F.count(F.lit(1)).alias("values"), F.min(F.struct(*key)).alias("example"))
        .first()
    )
    if found["values"]:
        example = tuple(found["example"])
        raise DuplicateKeyError(
            f"{what}: {found['values']} values of key {key} repeat in the batch, e.g. {example}"
        )


def repeated_rows(df: DataFrame, table: str) -> DataFrame:
    """``(table_name, rows, distinct_rows, repeated_rows)`` comparing all columns,
    NULLs equal to NULLs; one grouped aggregate with map-side combining."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).select(
        F.lit(table).alias("table_name"),
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
    )
