"""Passengers' contact data with the time each version was valid (a type 2 dimension)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.functions import json_text, to_json_value, upper_trim
from tarmac.sources.warehouse import Warehouse

MART, HISTORY = "mart", "passenger_history"
VALUES = ("email", "phone")


def contact_statements(tickets: DataFrame, bookings: DataFrame) -> DataFrame:
    """What each passenger's bookings say about their contact data: one row per passenger and booking time.

    Document numbers hardly repeat, so the cleaned name identifies a passenger.
    Of several tickets booked at one time, the greatest ticket number counts."""
    contact = to_json_value("contact_data")
    stated = tickets.select("book_ref", "ticket_no", upper_trim("passenger_name").alias("passenger_name"), *(json_text(contact, c).alias(c) for c in VALUES))
    stated = stated.join(bookings.groupBy("book_ref").agg(F.min("book_date").alias("stated_at")), "book_ref")
    latest = F.max_by(F.struct(*VALUES), "ticket_no").alias("contact")
    return stated.groupBy("passenger_name", "stated_at").agg(latest).select("passenger_name", "stated_at", "contact.*")


def extend_history(history: DataFrame | None, statements: DataFrame) -> DataFrame:
    """Add ``statements`` to a passenger history and return all of it.

    A version lasts while statements, in order of time, agree in all values, null
    agreeing with null.  A new one closes the passenger's last version.
    Statements have to come in order: none earlier than those already loaded.
    Closed versions are carried over untouched.
    """
    columns = ["passenger_name", "valid_from", "valid_to", *VALUES]
    rows = statements.withColumnRenamed("stated_at", "valid_from")
    if history is not None:
        rows = history.where("valid_to is null").select(rows.columns).unionByName(rows)
    passenger = Window.partitionBy("passenger_name").orderBy("valid_from")
    before = F.lag(F.struct(*VALUES)).over(passenger)
    starts = rows.withColumn("starts", ~F.struct(*VALUES).eqNullSafe(before)).where("starts")
    versions = starts.withColumn("valid_to", F.lead("valid_from").over(passenger)).select(columns)
    return versions if history is None else history.where("valid_to is not null").select(columns).unionByName(versions)


def load_history(wh: Warehouse, statements: DataFrame) -> DataFrame:
    """Add a batch of statements to ``mart.passenger_history`` and publish it."""
    wh.create_layer(MART)
    wh.replace(extend_history(wh.read_or_none(MART, HISTORY), statements), MART, HISTORY)
    return wh.read(MART, HISTORY)


def valid_version(history: DataFrame, events: DataFrame, at: str) -> DataFrame:
    """``events`` with ``valid_from`` of the version that held at their time ``at``, null before the first.

    Versions and events of a passenger are merged in order of time, so a passenger
    with many of both costs a sort, not every combination."""
    marks = history.select("passenger_name", F.col("valid_from").alias(at), F.lit(0).alias("kind"), "valid_from")
    both = marks.unionByName(events.withColumn("kind", F.lit(1)), allowMissingColumns=True)
    order = Window.partitionBy("passenger_name").orderBy(at, "kind")
    return both.withColumn("valid_from", F.last("valid_from", ignorenulls=True).over(order)).where("kind = 1").drop("kind")


def legs_by_version(history: DataFrame, tickets: DataFrame, legs: DataFrame, flights: DataFrame) -> DataFrame:
    """``history`` with ``legs``: the passenger's ticket legs that left while the version was valid."""
    departures = flights.groupBy("flight_id").agg(F.min("scheduled_departure").alias("departure"))
    names = tickets.select("ticket_no", upper_trim("passenger_name").alias("passenger_name"))
    flown = legs.select("ticket_no", "flight_id").distinct().join(departures, "flight_id").join(names, "ticket_no")
    flown = flown.groupBy("passenger_name", "departure").agg(F.count("*").alias("legs"))
    found = valid_version(history, flown, "departure").where("valid_from is not null")
    counts = found.groupBy("passenger_name", "valid_from").agg(F.sum("legs").alias("legs"))
    return history.join(counts, ["passenger_name", "valid_from"], "left").withColumn("legs", F.coalesce("legs", F.lit(0)))
