"""Streaming jobs over a source folder, run until every available file is consumed.

Each job starts its streams with an ``availableNow`` trigger, waits for them,
and returns the resulting table.  Running the same job again with the same
checkpoint resumes from the recorded progress.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators.lookup import bounded_broadcast
from tarmac.plans import mart
from tarmac.plans.jobs import read_sources
from tarmac.plans.staging import (
    stg_aircrafts,
    stg_airports,
    stg_boarding_passes,
    stg_flights,
    stg_ticket_flights,
    stg_tickets,
)
from tarmac.session import configure, scratch_path
from tarmac.sources.schemas import BOARDING_PASSES, FLIGHTS, TICKET_FLIGHTS, TICKETS
from tarmac.sources.warehouse import Warehouse
from tarmac.streaming import loads


def source_path(source_dir: str, table: str) -> str:
    """Files of one table: ``{table}.parquet`` itself, or the files under it if it is a folder.

    A pattern rather than a plain path, because a file stream over a plain
    path requires a folder."""
    return f"{source_dir.rstrip('/')}/{table}.parquet*"


def _wait(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _warehouse(spark: SparkSession, root: str | None, purpose: str) -> tuple[Warehouse, str]:
    """The warehouse at ``root``, by default a new one, and the folder for its streams' progress."""
    configure(spark)
    wh = Warehouse(spark, root or scratch_path(spark, purpose))
    return wh, f"{wh.root}/_checkpoints"


def raw_append_job(spark: SparkSession, source_dir: str, spec, root: str | None = None) -> DataFrame:
    wh, progress = _warehouse(spark, root, f"stream-{spec.name}")
    _wait(loads.raw_append(spark, source_path(source_dir, spec.name), spec, wh, f"{progress}/raw-{spec.name}"))
    return wh.read("raw", spec.name)


def stream_raw_ticket_flights(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Append ticket legs to raw as files arrive; returns the raw table."""
    return raw_append_job(spark, source_dir, TICKET_FLIGHTS, root)


def stream_raw_boarding_passes(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Append boarding passes to raw as files arrive; returns the raw table."""
    return raw_append_job(spark, source_dir, BOARDING_PASSES, root)


def stream_stg_tickets(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stage tickets as they arrive, quarantining invalid contact JSON; returns staging.tickets."""
    wh, progress = _warehouse(spark, root, "stream-tickets")
    _wait(loads.stage_tickets_stream(spark, source_path(source_dir, "tickets"), TICKETS, wh, f"{progress}/staging-tickets"))
    return wh.read("staging", "tickets")


def stream_flights_upsert(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Keep one current row per flight from a stream of flight rows."""
    wh, progress = _warehouse(spark, root, "stream-flights")
    _wait(loads.upsert_stream(spark, source_path(source_dir, "flights"), FLIGHTS, wh, "flight_id", f"{progress}/current-flights"))
    return loads.read_upserted(wh, FLIGHTS, "flight_id")


def stream_daily_revenue(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Running legs and revenue per departure date while legs stream in."""
    configure(spark)
    root = root or scratch_path(spark, "stream-revenue")
    wh = Warehouse(spark, root)
    flights = read_sources(spark, source_dir)["flights"]
    _wait(
        loads.daily_revenue_stream(
            spark, source_path(source_dir, "ticket_flights"), TICKET_FLIGHTS, flights, wh,
            f"{root}/_checkpoints/daily_revenue",
        )
    )
    return wh.read("mart", "daily_revenue")


def stream_fact_append(spark: SparkSession, source_dir: str, root: str | None = None, load_ts: dt.datetime | None = None) -> DataFrame:
    """Append fact rows for ticket legs as they stream in; returns the published fact.

    Flights, tickets and passes are looked up in the source.  The dimensions are
    those published in the warehouse at ``root``; they are loaded first where
    there are none, so a restart gives rows the same keys."""
    wh, progress = _warehouse(spark, root, "stream-fact")
    ts = load_ts or dt.datetime.now(dt.timezone.utc)
    src = read_sources(spark, source_dir)
    tickets, passes = stg_tickets(src["tickets"], ts), stg_boarding_passes(src["boarding_passes"], ts)
    builds = {
        "dim_airport": lambda: mart.dim_airport(None, stg_airports(src["airports"], ts), ts),
        "dim_aircraft": lambda: mart.dim_aircraft(None, stg_aircrafts(src["aircrafts"], ts), ts),
        "dim_passenger": lambda: mart.dim_passenger(None, tickets, ts),
    }
    for name, build in builds.items():
        if not wh.exists(mart.MART, name):
            wh.replace(build(), mart.MART, name)
    # The flight and ticket sides are keyed once and stored; each micro-batch
    # of legs then only joins against these tables and the passes.
    if not (wh.exists("lookup", "flights") and wh.exists("lookup", "tickets")):
        keyed = mart.keyed_flights_and_tickets(
            stg_flights(src["flights"], ts),
            tickets,
            wh.read(mart.MART, "dim_passenger"),
            wh.read(mart.MART, "dim_aircraft"),
            wh.read(mart.MART, "dim_airport"),
            (wh.rows(mart.MART, "dim_aircraft"), wh.rows(mart.MART, "dim_airport")),
        )
        for name, df in zip(("flights", "tickets"), keyed):
            wh.replace(df, "lookup", name)
    flights_keyed, tickets_keyed = wh.read("lookup", "flights"), wh.read("lookup", "tickets")

    def fact_rows(legs: DataFrame) -> DataFrame:
        # Only the batch's own tickets and passes are shuffled.
        numbers = bounded_broadcast(legs.select("ticket_no").distinct())
        own = [df.join(numbers, "ticket_no", "left_semi") for df in (tickets_keyed, passes)]
        return mart.fact_from_keyed(stg_ticket_flights(legs, ts), flights_keyed, *own, ts)

    _wait(loads.fact_append_stream(spark, source_path(source_dir, "ticket_flights"), TICKET_FLIGHTS, fact_rows, wh, f"{progress}/fct_boardings"))
    return wh.read(mart.MART, "fct_boardings").select(*mart.FACT_COLUMNS)
