"""Source scans: Parquet folders or a relational database over JDBC.

A source is anything with ``read(spark, table) -> DataFrame`` that returns all
rows and columns of a table in catalog order, and fails if the table does not
exist or has no columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class SourceError(RuntimeError):
    """A source table is missing or unusable."""


@dataclass(frozen=True)
class FileSource:
    """Tables stored as ``{root}/{table}.parquet`` (a file or a folder of files)."""

    root: str
    suffix: str = ".parquet"

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}{self.suffix}"

    def read(self, spark: SparkSession, table: str, schema: StructType | None = None) -> DataFrame:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        try:
            df = reader.parquet(self.path(table))
        except Exception as exc:  # AnalysisException for a missing path
            raise SourceError(f"source table {table!r} cannot be read: {exc}") from exc
        if not df.columns:
            raise SourceError(f"source table {table!r} has no columns")
        return df


@dataclass(frozen=True)
class JdbcSource:
    """Tables of a relational database, read in parallel over JDBC.

    Columns and types come from the database catalog through the driver.  For
    large tables give ``partitioning[table] = (column, lower, upper, partitions)``
    so that executors read disjoint ranges instead of one task reading all.
    """

    url: str
    schema_name: str = "public"
    properties: dict[str, str] = field(default_factory=dict)
    fetchsize: int = 10_000
    partitioning: dict[str, tuple[str, int, int, int]] = field(default_factory=dict)

    def read(self, spark: SparkSession, table: str, schema: StructType | None = None) -> DataFrame:
        qualified = f"{self.schema_name}.{table}"
        props = {"fetchsize": str(self.fetchsize), **self.properties}
        try:
            if table in self.partitioning:
                column, lower, upper, parts = self.partitioning[table]
                df = spark.read.jdbc(
                    self.url,
                    qualified,
                    column=column,
                    lowerBound=lower,
                    upperBound=upper,
                    numPartitions=parts,
                    properties=props,
                )
            else:
                df = spark.read.jdbc(self.url, qualified, properties=props)
        except Exception as exc:
            raise SourceError(f"source table {qualified!r} cannot be read: {exc}") from exc
        if not df.columns:
            raise SourceError(f"source table {qualified!r} has no columns")
        return df


def source_scan(spark: SparkSession, source, table: str, schema: StructType | None = None) -> DataFrame:
    """All rows and columns of one source table, in the source's column order."""
    return source.read(spark, table, schema)
