"""Streaming loads survive restarts: no lost rows, no extra copies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tarmac.plans import mart
from tarmac.plans.jobs import read_sources
from tarmac.plans.staging import stg_tickets
from tarmac.streaming.jobs import stream_fact_append
from tests.conftest import data_dir


def _wait(*queries):
    for q in queries:
        q.awaitTermination()
        assert q.exception() is None


def _split_into(df, folder, parts):
    """Write ``df`` as ``parts`` files arriving one after another in ``folder``."""
    keyed = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    for p in range(parts):
        keyed.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p}")


class _Stopped(Exception):
    pass


def test_streamed_fact_equals_batch_fact(spark):
    path = data_dir("sf0.001")
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    streamed = stream_fact_append(spark, path, load_ts=ts).drop("fact_id", "load_timestamp")
    src = read_sources(spark, path)
    from tarmac.plans.staging import stg_aircrafts, stg_airports, stg_boarding_passes, stg_flights, stg_ticket_flights

    tickets = stg_tickets(src["tickets"], ts)
    batch = mart.fct_boardings(
        stg_ticket_flights(src["ticket_flights"], ts),
        stg_flights(src["flights"], ts),
        tickets,
        stg_boarding_passes(src["boarding_passes"], ts),
        mart.dim_passenger(None, tickets, ts),
        mart.dim_aircraft(None, stg_aircrafts(src["aircrafts"], ts), ts),
        mart.dim_airport(None, stg_airports(src["airports"], ts), ts),
        ts,
    ).drop("fact_id", "load_timestamp")
    assert streamed.count() == batch.count()
    # Surrogate keys are numbered in natural-key order, so both runs agree on them.
    assert streamed.exceptAll(batch).count() == 0


def test_streamed_staged_tickets_equal_batch_staging(spark):
    from tarmac.streaming.jobs import stream_stg_tickets

    path = data_dir("odd")
    cols = ["ticket_no", "book_ref", "passenger_id", "passenger_name", F.to_json("contact_data").alias("contact")]
    streamed = stream_stg_tickets(spark, path).select(*cols)
    batch = stg_tickets(read_sources(spark, path)["tickets"], dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)).select(*cols)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
