"""The raw layer: a full, typed, validated copy of each source table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    CharType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from tarmac.functions.jsontext import to_json_text
from tarmac.operators.checks import null_counts
from tarmac.sources.scan import SourceError, source_scan
from tarmac.sources.schemas import SOURCE_TABLES, TableSpec
from tarmac.sources.warehouse import StagedVersion, Warehouse

RAW = "raw"


class NotNullViolation(ValueError):
    """A column the source declares NOT NULL holds NULLs."""


def _raw_type(dtype):
    if isinstance(dtype, (CharType, VarcharType)):
        return StringType()
    if isinstance(dtype, TimestampNTZType):
        return TimestampType()  # zone-less instants are read in the session zone
    return dtype


def raw_conform_types(df: DataFrame, spec: TableSpec | None = None) -> DataFrame:
    """Convert discovered source columns to raw types, in source column order.

    Text of any length becomes ``string``; zone-less timestamps become instants;
    decimals, integers and nested types pass through.  Columns the spec
    declares are cast to the declared type; columns it does not know (a column
    the source gained) are kept with their own type.  A declared required
    column missing from the source is an error.
    """
    declared: StructType | None = spec.schema if spec else None
    if spec:
        missing = [c for c in spec.required if c not in df.columns]
        if missing:
            raise SourceError(f"{spec.name}: required columns {missing} are missing")
    out = []
    for field in df.schema.fields:
        target = _raw_type(field.dataType)
        if declared is not None and field.name in declared.fieldNames():
            target = declared[field.name].dataType
        col = F.col(field.name)
        out.append(col if target == field.dataType else col.cast(target).alias(field.name))
    return df.select(*out)


def raw_json_columns(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Carry JSON columns as validated JSON text; invalid JSON fails the load,
    and both SQL NULL and the JSON literal ``null`` become NULL."""
    if not columns:
        return df
    return df.select(*[to_json_text(c).alias(c) if c in columns else F.col(c) for c in df.columns])


def raw_not_null(df: DataFrame, table: str, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Required columns holding NULLs: ``(table_name, column_name, null_rows)``."""
    return null_counts(df, table, [c for c in columns if c in df.columns])


def raw_prepare(spark: SparkSession, source, table: str, spec: TableSpec | None = None) -> DataFrame:
    """Scan one source table and convert it to the raw representation.

    The copy is a narrow stage without a shuffle: the source's file splits set how many tasks it has.
    """
    spec = spec or SOURCE_TABLES.get(table)
    df = raw_conform_types(source_scan(spark, source, table), spec)
    return raw_json_columns(df, [c for c in (spec.json_columns if spec else ()) if c in df.columns])


def raw_stage(spark: SparkSession, source, table: str, wh: Warehouse, spec: TableSpec | None = None) -> StagedVersion:
    """Write a new raw version of ``table`` and check it, without publishing.

    The NOT NULL rules are counted by the write itself (observed metrics), so
    the table is read from the source exactly once.  A violation discards the
    new version and raises; the published raw table is left untouched.
    """
    spec = spec or SOURCE_TABLES.get(table)
    df = raw_prepare(spark, source, table, spec)
    required = [c for c in (spec.required if spec else ()) if c in df.columns]
    metrics = [F.count_if(F.col(c).isNull()).alias(f"nulls:{c}") for c in required]
    staged = wh.stage(df, RAW, table, metrics=metrics)
    bad = {k.split(":", 1)[1]: v for k, v in staged.metrics.items() if k.startswith("nulls:") and v}
    if bad:
        wh.discard(staged)
        raise NotNullViolation(f"raw.{table}: NULLs in required columns {bad}")
    return staged


def raw_full_refresh(spark: SparkSession, source, table: str, wh: Warehouse, spec: TableSpec | None = None) -> int:
    """Replace ``raw.table`` with the current source snapshot; returns rows copied.

    Schema changes (added columns) and deleted rows are taken on, since the new
    version is written from scratch and published only once complete.
    """
    staged = raw_stage(spark, source, table, wh, spec)
    wh.publish(staged)
    return staged.rows


def raw_ingest_all(
    spark: SparkSession,
    source,
    wh: Warehouse,
    tables: list[str] | None = None,
    parallelism: int = 4,
) -> DataFrame:
    """Refresh every raw table and report ``(table_name, rows_copied)``.

    Copies run as concurrent Spark jobs (small reference tables would leave
    most cores idle if run one after another).  Each table is published on its
    own as soon as it is complete; a failed table does not undo the others and
    is never published partly written.  Failures are raised together at the end.
    """
    names = list(tables or SOURCE_TABLES)
    wh.create_layer(RAW)
    results: dict[str, int] = {}
    errors: dict[str, BaseException] = {}
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {name: pool.submit(raw_stage, spark, source, name, wh) for name in names}
        for name in names:
            try:
                staged = futures[name].result()
            except Exception as exc:
                errors[name] = exc
                continue
            wh.publish(staged)
            results[name] = staged.rows
    if errors:
        detail = "; ".join(f"{t}: {e}" for t, e in errors.items())
        raise SourceError(f"raw refresh failed for {sorted(errors)}: {detail}")
    return spark.createDataFrame(
        [(name, results[name]) for name in names], "table_name string, rows_copied bigint"
    )
