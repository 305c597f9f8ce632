"""Raw copies of tables that are known only from the source's own catalog.

The catalog is a table in the form of ``information_schema.columns``, which most
databases offer: ``table_name``, ``column_name``, ``ordinal_position``,
``data_type`` and ``is_nullable``.  It sets each copy's columns, their order and
types, which of them are required, and which hold JSON.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarmac.session import configure
from tarmac.sources.raw import RAW
from tarmac.sources.scan import SourceError, source_scan
from tarmac.sources.warehouse import StagedVersion, Warehouse

# Names that catalogs give to a type: the name that raw uses, and Spark's type.
TYPES = {
    "text": ("text", "string"),
    "character": ("text", "string"),
    "character varying": ("text", "string"),
    "char": ("text", "string"),
    "varchar": ("text", "string"),
    "bpchar": ("text", "string"),
    "name": ("text", "string"),
    "uuid": ("text", "string"),
    "json": ("jsonb", "string"),
    "jsonb": ("jsonb", "string"),
    "timestamp": ("timestamp with time zone", "timestamp"),
    "timestamptz": ("timestamp with time zone", "timestamp"),
    "timestamp with time zone": ("timestamp with time zone", "timestamp"),
    "timestamp without time zone": ("timestamp with time zone", "timestamp"),
    "date": ("date", "date"),
    "boolean": ("boolean", "boolean"),
    "bool": ("boolean", "boolean"),
    "smallint": ("smallint", "smallint"),
    "int2": ("smallint", "smallint"),
    "integer": ("integer", "int"),
    "int": ("integer", "int"),
    "int4": ("integer", "int"),
    "bigint": ("bigint", "bigint"),
    "int8": ("bigint", "bigint"),
    "real": ("real", "float"),
    "float4": ("real", "float"),
    "double precision": ("double precision", "double"),
    "float8": ("double precision", "double"),
    "numeric": ("numeric", "decimal"),
    "decimal": ("numeric", "decimal"),
    "bytea": ("bytea", "binary"),
}


@dataclass(frozen=True)
class CatalogColumn:
    """A column as the source declares it."""

    name: str
    raw_type: str
    spark_type: str
    required: bool

    @classmethod
    def declared(cls, name: str, data_type: str, required: bool) -> CatalogColumn:
        """Read a type such as ``numeric(12,2)`` or ``timestamp(3) without time zone``."""
        size = "".join(re.findall(r"\(.*?\)", data_type)).replace(" ", "")
        base = " ".join(re.sub(r"\(.*?\)", " ", data_type).lower().split())
        if base not in TYPES:
            raise SourceError(f"column {name!r} has type {data_type!r}, which raw has no type for")
        raw_type, spark_type = TYPES[base]
        if spark_type == "decimal":
            raw_type, spark_type = raw_type + size, "decimal" + (size or "(38,18)")
        return cls(name, raw_type, spark_type, required)


def read_catalog(catalog: DataFrame) -> dict[str, list[CatalogColumn]]:
    """The declared columns of every table, in catalog order: one row per column, however large the tables are."""
    tables = defaultdict(list)
    for r in catalog.orderBy("table_name", "ordinal_position").collect():
        tables[r.table_name].append(CatalogColumn.declared(r.column_name, r.data_type, r.is_nullable == "NO"))
    return dict(tables)


def _stage(spark: SparkSession, source, table: str, columns: list[CatalogColumn], wh: Warehouse) -> tuple[StagedVersion, dict[str, int]]:
    """Write a table and count, in the same pass, the null and invalid values of every column."""
    rows = source_scan(spark, source, table)
    missing = [c.name for c in columns if c.name not in rows.columns]
    if missing:
        raise SourceError(f"{table}: columns {missing} of the catalog are missing")
    typed, written, counts = [], [], []
    for i, c in enumerate(columns):
        source_value, value = F.col(f"`{c.name}`"), F.col(f"v{i}")
        if c.raw_type == "jsonb":
            typed += [source_value.isNull().alias(f"n{i}"), F.try_parse_json(source_value).alias(f"v{i}")]
            written.append(F.when(~F.is_variant_null(value), F.to_json(value)).alias(c.name))
            null, invalid = F.col(f"n{i}") | F.is_variant_null(value), ~F.col(f"n{i}") & value.isNull()
        else:
            typed.append(source_value.cast(c.spark_type).alias(f"v{i}"))
            written.append(value.alias(c.name))
            null, invalid = value.isNull(), F.lit(False)
        counts += [F.count_if(null).alias(f"null{i}"), F.count_if(invalid).alias(f"invalid{i}")]
    observed = Observation(f"rules_{table}_{uuid.uuid4().hex[:8]}")
    staged = wh.stage(rows.select(typed).observe(observed, *counts).select(written), RAW, table)
    return staged, observed.get


def raw_ingest_from_catalog(spark: SparkSession, source, catalog: DataFrame, wh: Warehouse, parallelism: int = 4) -> DataFrame:
    """Copy every table that ``catalog`` lists into raw and report on each of its columns.

    Text of any length becomes text, JSON validated text, every timestamp an
    instant.  A table is published once all its rows are written and no required
    column has nulls (in JSON columns the literal ``null`` is one) and no JSON
    column an invalid value; else its previous raw version stays.  Each table is
    read once: the write itself counts.  Tables that can't be read, such as one
    without a column that the catalog declares, don't hold up the others; they are
    raised together at the end.

    Returns ``table_name``, ``column_name``, ``raw_type``, ``null_rows``,
    ``invalid_rows`` and ``published``.
    """
    configure(spark)
    report, errors = [], {}
    tables = read_catalog(catalog)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        copies = {table: pool.submit(_stage, spark, source, table, columns, wh) for table, columns in tables.items()}
        for table, columns in tables.items():
            try:
                staged, counts = copies[table].result()
            except Exception as error:
                errors[table] = error
                continue
            found = [(c, counts[f"null{i}"], counts[f"invalid{i}"]) for i, c in enumerate(columns)]
            sound = not any(invalid or (c.required and null) for c, null, invalid in found)
            if sound:
                wh.publish(staged)
            else:
                wh.discard(staged)
            report += [(table, c.name, c.raw_type, null, invalid, sound) for c, null, invalid in found]
    if errors:
        raise SourceError("raw copy failed for " + "; ".join(f"{t}: {e}" for t, e in sorted(errors.items())))
    return spark.createDataFrame(report, "table_name string, column_name string, raw_type string, null_rows bigint, invalid_rows bigint, published boolean")
