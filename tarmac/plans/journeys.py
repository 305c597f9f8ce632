"""How early every airport can be reached from every other by scheduled flights."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.functions import upper_trim
from tarmac.session import stored

START = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)


def earliest_arrivals(flights: DataFrame, start: dt.datetime = START) -> DataFrame:
    """The earliest arrival at each airport by one or more flights from each other airport, leaving at or after ``start``.

    A further flight leaves where the one before it arrived, at or after that
    arrival.  Cancelled flights, those that arrive before they leave and repeats
    don't count.  Pairs that no journey connects have no row.

    The arrivals known so far are improved by one more flight at a time, until
    none gets earlier.  They are one row per pair of airports, however many flights
    there are.  From an airport reached on some day, only that day's flights are
    searched one by one; of the days after it, the best arrival on each route is
    known beforehand.  Each step therefore reads a small share of the flights, and
    only from airports whose arrival has just improved.
    """
    leaves, arrives = F.col("scheduled_departure"), F.col("scheduled_arrival")
    usable = flights.where((upper_trim("status") != "CANCELLED") & (arrives >= leaves) & (leaves >= F.lit(start)))
    usable = usable.groupBy(F.col("departure_airport").alias("at"), F.col("arrival_airport").alias("to"), leaves.alias("leaves")).agg(F.min(arrives).alias("arrives"))
    usable = stored(usable.withColumn("day", F.to_date("leaves")), "usable-flights")
    later = stored(_best_of_later_days(usable, start), "later-flights")

    airports = usable.select("at").distinct()
    known = changed = stored(airports.select(F.col("at").alias("origin"), "at", F.lit(start).cast("timestamp").alias("arrival")), "arrivals")
    while True:
        here = changed.withColumn("day", F.to_date("arrival"))
        today = here.join(usable, ["at", "day"]).where("leaves >= arrival").select("origin", "to", "arrives")
        after = here.join(later, ["at", "day"]).select("origin", "to", "arrives")
        reached = today.unionByName(after).groupBy("origin", F.col("to").alias("at")).agg(F.min("arrives").alias("arrives"))
        both = stored(known.join(reached, ["origin", "at"], "full").select("origin", "at", F.least("arrival", "arrives").alias("arrival"), (F.col("arrival").isNull() | (F.col("arrives") < F.col("arrival"))).alias("improved")), "arrivals")
        known, changed = both.drop("improved"), both.where("improved").drop("improved")
        if changed.isEmpty():
            return known.where("origin <> at").select("origin", F.col("at").alias("destination"), "arrival")


def _best_of_later_days(usable: DataFrame, start: dt.datetime) -> DataFrame:
    """Per route and day, from ``start`` to the route's last flight: the earliest arrival by a flight on a later day."""
    route = Window.partitionBy("at", "to").orderBy("day")
    # One row per route and day with flights.
    days = usable.groupBy("at", "to", "day").agg(F.min("arrives").alias("arrives"))
    best = F.min("arrives").over(route.rowsBetween(0, Window.unboundedFollowing))
    since = F.coalesce(F.lag("day").over(route), F.date_sub(F.to_date(F.lit(start)), 1))
    spans = days.select("at", "to", best.alias("arrives"), F.greatest(since, F.to_date(F.lit(start))).alias("since"), F.date_sub("day", 1).alias("until"))
    return spans.where("since <= until").select("at", "to", "arrives", F.explode(F.sequence("since", "until")).alias("day"))


# All journeys by recursion over flights; for small tables.
EARLIEST_ARRIVALS_SQL = """
WITH RECURSIVE f AS (
  SELECT DISTINCT departure_airport AS a, arrival_airport AS b, scheduled_departure AS d, scheduled_arrival AS r FROM flights
  WHERE upper(trim(status, ' ')) <> 'CANCELLED' AND scheduled_arrival >= scheduled_departure AND scheduled_departure >= TIMESTAMPTZ '2018-01-01 00:00:00+00'
), j(origin, place, arrival) AS (
  SELECT a, b, r FROM f UNION SELECT j.origin, f.b, f.r FROM j JOIN f ON f.a = j.place AND f.d >= j.arrival
)
SELECT origin, place AS destination, min(arrival) AS arrival FROM j WHERE origin <> place GROUP BY ALL
"""
