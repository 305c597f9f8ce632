"""The daily refresh: source → raw → staging → mart, one load stamp per run."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.checks import unique_key_check

from tarmac.plans.mart import MART, dim_date_load, dimensions_load, fact_load, fact_month_refresh
from tarmac.plans.staging import STAGING, STAGING_MODELS, staging_build
from tarmac.session import configure
from tarmac.sources.raw import RAW, raw_ingest_all
from tarmac.sources.schemas import SOURCE_TABLES
from tarmac.sources.warehouse import Warehouse

MART_TABLES = ["dim_date", "dim_airport", "dim_aircraft", "dim_passenger", "fct_boardings"]


def warehouse_refresh(
    spark: SparkSession,
    source,
    wh: Warehouse,
    load_ts: dt.datetime | None = None,
    latest_ticket_wins: bool = False,
) -> DataFrame:
    """Run the whole load and report ``(layer, table_name, rows)`` per written table.

    Steps run in order and each reads only what the previous one published; the
    first failure stops the run and leaves every published table readable.  A
    rerun from the start needs no cleanup: raw and staging are replaced, the
    calendar only gains missing days, dimensions are merged on their natural
    keys, and the fact is rebuilt with ids above the previous maximum.
    """
    configure(spark)
    load_ts = load_ts or dt.datetime.now(dt.timezone.utc)
    for layer in (RAW, STAGING, MART):
        wh.create_layer(layer)
    # The calendar depends on nothing else, so it loads while raw is copied.
    # Staging starts only after every raw copy has succeeded.
    with ThreadPoolExecutor(max_workers=1) as pool:
        calendar = pool.submit(dim_date_load, spark, wh)
        raw_ingest_all(spark, source, wh)
        calendar.result()
    staging_build(spark, wh, load_ts)
    dimensions_load(spark, wh, load_ts, latest_ticket_wins)
    fact_load(wh, load_ts)
    return table_counts(spark, wh)


def fact_refresh(spark: SparkSession, source, wh: Warehouse, load_ts: dt.datetime) -> DataFrame:
    """Load raw, staging and dimensions, then only those months of the fact whose rows changed.

    Returns ``(month, rows_before, rows_after, rewritten)``."""
    configure(spark)
    raw_ingest_all(spark, source, wh, tables=list(STAGING_MODELS))
    staging_build(spark, wh, load_ts)
    dimensions_load(spark, wh, load_ts)
    return fact_month_refresh(wh, load_ts)


def table_counts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Row counts of the published tables, as recorded when each was written."""
    rows = []
    for layer, names in ((RAW, list(SOURCE_TABLES)), (STAGING, list(STAGING_MODELS)), (MART, MART_TABLES)):
        for name in names:
            n = wh.rows(layer, name)
            if n is not None:
                rows.append((layer, name, n))
    return spark.createDataFrame(rows, "layer string, table_name string, rows bigint")


def warehouse_rerun(
    spark: SparkSession,
    source,
    wh: Warehouse,
    first_ts: dt.datetime,
    second_ts: dt.datetime,
) -> DataFrame:
    """Refresh twice on the same source; ``(table_name, rows_first, rows_second)`` per mart table."""
    first = {r.table_name: r.rows for r in warehouse_refresh(spark, source, wh, first_ts).where("layer = 'mart'").collect()}
    second = {r.table_name: r.rows for r in warehouse_refresh(spark, source, wh, second_ts).where("layer = 'mart'").collect()}
    return spark.createDataFrame(
        [(t, first.get(t), second.get(t)) for t in MART_TABLES],
        "table_name string, rows_first bigint, rows_second bigint",
    )


# Declared keys of the mart: primary keys reject NULLs and repeats; natural
# keys reject repeats of non-NULL values.
MART_KEYS = [
    ("dim_date", "date_sk", True),
    ("dim_airport", "airport_sk", True),
    ("dim_aircraft", "aircraft_sk", True),
    ("dim_passenger", "passenger_sk", True),
    ("fct_boardings", "fact_id", True),
    ("dim_airport", "airport_code", False),
    ("dim_aircraft", "aircraft_code", False),
    ("dim_passenger", "passenger_id", False),
]


def mart_constraint_check(wh: Warehouse) -> DataFrame:
    """Violations of the mart's declared keys: ``(table_name, column_name, value, rows)``."""
    frames = []
    for table, column, primary in MART_KEYS:
        bad = unique_key_check(wh.read(MART, table).select(column), [column], nulls_allowed=not primary)
        frames.append(
            bad.select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col(column).cast("string").alias("value"),
                F.col("rows").cast("bigint").alias("rows"),
            )
        )
    return reduce(DataFrame.unionByName, frames)
