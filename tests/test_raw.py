"""The raw layer: faithful copies, JSON handling, NOT NULL rules, schema changes."""

from __future__ import annotations

import pytest

from tarmac.session import scratch_path
from tarmac.sources.raw import  raw_ingest_all
from tarmac.sources.scan import FileSource, SourceError


def _source(spark, tables: dict):
    root = scratch_path(spark, "source")
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}.parquet")
    return FileSource(root)


def test_unreachable_database_is_a_source_error(spark):
    from tarmac.sources.scan import JdbcSource

    # A URL no installed driver accepts: the scan must fail with a clear error, not an empty table.
    source = JdbcSource("jdbc:nowhere://host/db", partitioning={"flights": ("flight_id", 0, 100, 4)})
    with pytest.raises(SourceError):
        source.read(spark, "flights")
