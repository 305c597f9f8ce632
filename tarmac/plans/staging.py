"""Staging models: one cleaning projection per raw table.

Each keeps every input row (repeats included), in a narrow scan-project
stage with no shuffle, and appends the run's ``load_timestamp``.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import (
    localized_label,
    minutes_between,
    to_instant,
    to_json_value,
    to_money,
    trim_text,
    upper_trim,
)
from tarmac.sources.warehouse import Warehouse

STAGING = "staging"


def _stamp(load_ts: dt.datetime):
    return F.lit(load_ts).cast("timestamp").alias("load_timestamp")


def stg_flights(raw: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Type the four times, normalise status (trim spaces, upper-case) and add
    signed fractional departure and arrival delays in minutes."""
    return raw.select(
        "flight_id",
        "flight_no",
        to_instant("scheduled_departure").alias("scheduled_departure"),
        to_instant("scheduled_arrival").alias("scheduled_arrival"),
        to_instant("actual_departure").alias("actual_departure"),
        to_instant("actual_arrival").alias("actual_arrival"),
        upper_trim("status").alias("status"),
        "aircraft_code",
        "departure_airport",
        "arrival_airport",
        minutes_between("scheduled_departure", "actual_departure").alias("departure_delay_minutes"),
        minutes_between("scheduled_arrival", "actual_arrival").alias("arrival_delay_minutes"),
        _stamp(load_ts),
    )


def stg_airports(raw: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Trim name and city; keep code, coordinates and time zone."""
    return raw.select(
        "airport_code",
        trim_text("airport_name").alias("airport_name"),
        trim_text("city").alias("city"),
        "coordinates",
        "timezone",
        _stamp(load_ts),
    )


def stg_aircrafts(raw: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Resolve the English model name from JSON labels; keep code and range."""
    return raw.select(
        "aircraft_code",
        localized_label("model", "en").alias("model"),
        "range",
        _stamp(load_ts),
    )


def stg_tickets(raw: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Normalise the passenger name and type contact data as JSON (variant)."""
    return raw.select(
        "ticket_no",
        "book_ref",
        "passenger_id",
        upper_trim("passenger_name").alias("passenger_name"),
        to_json_value("contact_data").alias("contact_data"),
        _stamp(load_ts),
    )


def stg_bookings(raw: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Type the booking time and round the total to cents."""
    return raw.select(
        "book_ref",
        to_instant("book_date").alias("book_date"),
        to_money("total_amount").alias("total_amount"),
        _stamp(load_ts),
    )


def stg_ticket_flights(raw: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Round the fare to cents; keep ticket, flight and fare class as they are."""
    return raw.select(
        "ticket_no",
        "flight_id",
        "fare_conditions",
        to_money("amount").alias("amount"),
        _stamp(load_ts),
    )


def stg_boarding_passes(raw: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Stage passes unchanged with the load stamp."""
    return raw.select("ticket_no", "flight_id", "boarding_no", "seat_no", _stamp(load_ts))


# Staging model of each raw table; seats are not staged.
STAGING_MODELS = {
    "flights": stg_flights,
    "airports": stg_airports,
    "aircrafts": stg_aircrafts,
    "tickets": stg_tickets,
    "bookings": stg_bookings,
    "ticket_flights": stg_ticket_flights,
    "boarding_passes": stg_boarding_passes,
}


def staging_build(
    spark: SparkSession,
    wh: Warehouse,
    load_ts: dt.datetime,
    parallelism: int = 7,
) -> DataFrame:
    """Rebuild all staging tables from the published raw layer.

    The seven tables are written concurrently and published in one commit, so
    readers see either the previous staging layer or the complete new one, all
    stamped with the same ``load_ts``.  A failing cast fails the build and
    nothing is published.  Returns ``(table_name, rows)``.
    """
    wh.create_layer(STAGING)

    def build(name: str):
        return wh.stage(STAGING_MODELS[name](wh.read("raw", name), load_ts), STAGING, name)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {name: pool.submit(build, name) for name in STAGING_MODELS}
        staged, errors = [], []
        for name, fut in futures.items():
            try:
                staged.append(fut.result())
            except Exception as exc:
                errors.append(exc)
    if errors:
        wh.discard(*staged)
        raise errors[0]
    wh.publish(*staged)
    return spark.createDataFrame([(s.name, s.rows) for s in staged], "table_name string, rows bigint")


# Reference SQL for the staging models whose output plain SQL states exactly;
# ``{load_ts}`` is the run's stamp as an ISO timestamp literal.
STG_FLIGHTS_SQL = """
SELECT flight_id, flight_no, scheduled_departure, scheduled_arrival, actual_departure, actual_arrival,
       upper(trim(status)) AS status, aircraft_code, departure_airport, arrival_airport,
       (epoch_us(actual_departure) - epoch_us(scheduled_departure)) / 60e6 AS departure_delay_minutes,
       (epoch_us(actual_arrival) - epoch_us(scheduled_arrival)) / 60e6 AS arrival_delay_minutes,
       TIMESTAMP '{load_ts}' AS load_timestamp
FROM flights
"""

STG_AIRPORTS_SQL = """
SELECT airport_code, trim(airport_name) AS airport_name, trim(city) AS city, coordinates, timezone,
       TIMESTAMP '{load_ts}' AS load_timestamp
FROM airports
"""

STG_BOOKINGS_SQL = """
SELECT book_ref, book_date, CAST(total_amount AS DECIMAL(10,2)) AS total_amount, TIMESTAMP '{load_ts}' AS load_timestamp
FROM bookings
"""

STG_TICKET_FLIGHTS_SQL = """
SELECT ticket_no, flight_id, fare_conditions, CAST(amount AS DECIMAL(10,2)) AS amount,
       TIMESTAMP '{load_ts}' AS load_timestamp
FROM ticket_flights
"""

STG_BOARDING_PASSES_SQL = """
SELECT ticket_no, flight_id, boarding_no, seat_no, TIMESTAMP '{load_ts}' AS load_timestamp FROM boarding_passes
"""
