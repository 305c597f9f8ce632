"""Distinct passengers of routes over any period, from small stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.sources.warehouse import Warehouse

MART, DAILY = "mart", "route_passengers_daily"
LOG_SIZE = 13  # a summary has at most 2^13 registers; the standard error is about 1.2 %


def daily_summaries(legs: DataFrame, flights: DataFrame, tickets: DataFrame) -> DataFrame:
    """One sketch of the passengers per route and UTC day of scheduled departure.

    Counts of days can't be added up, as a passenger may fly on several; sketches can
    be merged.  Each has a bounded size, however many passengers it covers."""
    flights = flights.select("flight_id", "departure_airport", "arrival_airport", F.to_date("scheduled_departure").alias("day")).distinct()
    rows = legs.select("ticket_no", "flight_id").join(tickets.select("ticket_no", "passenger_id"), "ticket_no", "left").join(flights, "flight_id")
    return rows.groupBy("departure_airport", "arrival_airport", "day").agg(F.hll_sketch_agg("passenger_id", LOG_SIZE).alias("passengers"))


def store_summaries(wh: Warehouse, legs: DataFrame, flights: DataFrame, tickets: DataFrame) -> DataFrame:
    """Publish ``mart.route_passengers_daily`` and read it back."""
    wh.create_layer(MART)
    wh.replace(daily_summaries(legs, flights, tickets), MART, DAILY)
    return wh.read(MART, DAILY)


def passengers_between(daily: DataFrame, first: str, last: str) -> DataFrame:
    """Estimated distinct passengers per route from day ``first`` to ``last``, both included."""
    days = daily.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return days.groupBy("departure_airport", "arrival_airport").agg(_estimate())


def passengers_by_period(daily: DataFrame) -> DataFrame:
    """The same for every calendar month, quarter and year, named like 2018-05, 2018-Q2 and 2018."""
    year = F.date_format("day", "yyyy")
    periods = F.array(F.date_format("day", "yyyy-MM"), F.concat(year, F.lit("-Q"), F.quarter("day")), year)
    spread = daily.select("departure_airport", "arrival_airport", F.explode(periods).alias("period"), "passengers")
    return spread.groupBy("departure_airport", "arrival_airport", "period").agg(_estimate())


def _estimate() -> F.Column:
    return F.hll_sketch_estimate(F.hll_union_agg("passengers")).alias("passengers")
