"""Reports over the airline tables: revenue, punctuality, traffic and data quality.

Each report is a function of a mapping from source table name to DataFrame
(read with the declared schemas of :mod:`tarmac.sources.schemas`) and returns
a DataFrame; nothing is collected to the driver.  Reports that are defined
"over the fact rows" use the same join as the boardings fact
(:func:`tarmac.plans.mart.leg_rows`) but skip lookups they do not need.

Joins carry no broadcast hints except where the size is bounded by
construction (the calendar, a top-k list); small reference tables are
broadcast by Spark itself when their estimated or, under AQE, measured size
is below the broadcast threshold.

Where a report's result can be stated in plain SQL, a ``*_SQL`` constant
below it gives that statement over the same source tables; the test suite
runs it in DuckDB and compares.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import (
    date_key,
    days_between,
    json_text,
    localized_label,
    minutes_between,
    month_key,
    to_money,
    trim_text,
    upper_trim,
)
from tarmac.operators.checks import key_violations, null_counts, repeated_rows
from tarmac.operators.components import connected_components
from tarmac.operators.keys import surrogate_keys
from tarmac.operators.median import exact_median
from tarmac.plans.mart import calendar, leg_rows
from tarmac.session import shared_dir, stored
from tarmac.sources.schemas import SOURCE_TABLES

Tables = Mapping[str, DataFrame]

# -- shared shapes ----------------------------------------------------------------------------


def distinct_flights(t: Tables, where: F.Column | None = None) -> DataFrame:
    """One row per flight_id; rows sharing a flight_id are exact copies.

    ``where`` is applied before the deduplication, so it reaches the scan."""
    flights = t["flights"] if where is None else t["flights"].where(where)
    return flights.dropDuplicates(["flight_id"])


def staged_legs(t: Tables) -> DataFrame:
    return t["ticket_flights"].select(
        "ticket_no", "flight_id", "fare_conditions", to_money("amount").alias("amount")
    )


def fact_rows(t: Tables, with_tickets: bool = False, with_passes: bool = True) -> DataFrame:
    """Rows of the boardings fact without surrogate keys: legs ⋈ flights ⟕ tickets ⟕ passes."""
    flights = t["flights"].select(
        "flight_id",
        "flight_no",
        "scheduled_departure",
        "departure_airport",
        "arrival_airport",
        upper_trim("status").alias("status"),
    )
    tickets = t["tickets"].select("ticket_no", "passenger_id") if with_tickets else None
    passes = t["boarding_passes"].select("ticket_no", "flight_id", "boarding_no") if with_passes else None
    return leg_rows(staged_legs(t), flights, tickets, passes)


_FACT_CTE = """
WITH fact AS (
  SELECT tf.ticket_no, tf.flight_id, CAST(tf.amount AS DECIMAL(10,2)) AS amount,
         f.departure_airport, f.arrival_airport, f.scheduled_departure,
         CAST(strftime(f.scheduled_departure AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER) AS date_sk,
         CAST(strftime(f.scheduled_departure AT TIME ZONE 'UTC', '%Y%m') AS INTEGER) AS month,
         bp.boarding_no, t.passenger_id
  FROM ticket_flights tf
  JOIN flights f ON tf.flight_id = f.flight_id
  LEFT JOIN tickets t ON tf.ticket_no = t.ticket_no
  LEFT JOIN boarding_passes bp ON tf.ticket_no = bp.ticket_no AND tf.flight_id = bp.flight_id
)"""

_DISTINCT_FLIGHTS_CTE = """
WITH df AS (SELECT DISTINCT * FROM flights)"""


def _revenue(c: str = "amount") -> F.Column:
    return F.sum(c).cast("decimal(20,2)")


# -- leg and fact reports ---------------------------------------------------------------------


def leg_fare_delay(t: Tables) -> DataFrame:
    """Every ticket leg with a known flight: fare, departure date key, delay and duration."""
    flights = t["flights"].select(
        "flight_id",
        date_key("scheduled_departure").alias("date_sk"),
        minutes_between("scheduled_departure", "actual_departure").alias("departure_delay_minutes"),
        minutes_between("actual_departure", "actual_arrival").alias("flight_duration_minutes"),
    )
    return staged_legs(t).join(flights, "flight_id", "inner").select(
        "ticket_no", "flight_id", "amount", "date_sk", "departure_delay_minutes", "flight_duration_minutes"
    )


LEG_FARE_DELAY_SQL = """
SELECT tf.ticket_no, tf.flight_id, CAST(tf.amount AS DECIMAL(10,2)) AS amount,
       CAST(strftime(f.scheduled_departure AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER) AS date_sk,
       (epoch_us(f.actual_departure) - epoch_us(f.scheduled_departure)) / 60e6 AS departure_delay_minutes,
       (epoch_us(f.actual_arrival) - epoch_us(f.actual_departure)) / 60e6 AS flight_duration_minutes
FROM ticket_flights tf JOIN flights f ON tf.flight_id = f.flight_id
"""


def daily_revenue(t: Tables) -> DataFrame:
    """Fact rows, revenue and boarded rows per departure date key (outside the calendar too)."""
    return (
        fact_rows(t)
        .groupBy(date_key("scheduled_departure").alias("date_sk"))
        .agg(
            F.count(F.lit(1)).alias("fact_rows"),
            _revenue().alias("revenue"),
            F.count("boarding_no").alias("boarded"),
        )
    )


DAILY_REVENUE_SQL = _FACT_CTE + """
SELECT date_sk, count(*) AS fact_rows, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue,
       count(boarding_no) AS boarded
FROM fact GROUP BY date_sk
"""


def route_revenue(t: Tables) -> DataFrame:
    """Fact rows, revenue and distinct passengers per (raw) route."""
    return (
        fact_rows(t, with_tickets=True)
        .groupBy("departure_airport", "arrival_airport")
        .agg(
            F.count(F.lit(1)).alias("fact_rows"),
            _revenue().alias("revenue"),
            F.countDistinct("passenger_id").alias("passengers"),
        )
    )


ROUTE_REVENUE_SQL = _FACT_CTE + """
SELECT departure_airport, arrival_airport, count(*) AS fact_rows,
       CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, count(DISTINCT passenger_id) AS passengers
FROM fact GROUP BY departure_airport, arrival_airport
"""


def approx_passengers_by_route(t: Tables, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct passengers per route (HyperLogLog++, about 1% standard error).

    Each task keeps a fixed-size sketch per route, so the cost does not grow
    with the number of passengers on a route."""
    legs = t["ticket_flights"].select("ticket_no", "flight_id")
    flights = t["flights"].select("flight_id", "departure_airport", "arrival_airport")
    tickets = t["tickets"].select("ticket_no", "passenger_id")
    rows = legs.join(tickets, "ticket_no", "left").join(flights, "flight_id", "inner")
    return rows.groupBy("departure_airport", "arrival_airport").agg(
        F.approx_count_distinct("passenger_id", relative_sd).alias("passengers")
    )


def fare_class_mix(t: Tables) -> DataFrame:
    """Legs, revenue and share of the month's legs per month and fare class."""
    flights = t["flights"].select("flight_id", month_key("scheduled_departure").alias("month"))
    grouped = (
        staged_legs(t)
        .join(flights, "flight_id", "inner")
        .groupBy("month", upper_trim("fare_conditions").alias("fare_class"))
        .agg(F.count(F.lit(1)).alias("legs"), _revenue().alias("revenue"))
    )
    # The window runs over the aggregated (month, class) rows only.
    return grouped.withColumn(
        "leg_share", F.col("legs") / F.sum("legs").over(Window.partitionBy("month"))
    )


FARE_CLASS_MIX_SQL = """
WITH g AS (
  SELECT CAST(strftime(f.scheduled_departure AT TIME ZONE 'UTC', '%Y%m') AS INTEGER) AS month,
         upper(trim(tf.fare_conditions)) AS fare_class, count(*) AS legs,
         CAST(sum(CAST(tf.amount AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS revenue
  FROM ticket_flights tf JOIN flights f ON tf.flight_id = f.flight_id
  GROUP BY 1, 2)
SELECT month, fare_class, legs, revenue, legs / sum(legs) OVER (PARTITION BY month) AS leg_share FROM g
"""


def weekend_revenue(t: Tables) -> DataFrame:
    """Fact rows and revenue on weekend vs weekday departures via the calendar;
    dates outside the calendar form the NULL group."""
    # The calendar has days + 1 rows (1,826 by default), a bound set by its parameters.
    cal = F.broadcast(calendar(t["flights"].sparkSession).select("date_sk", "is_weekend"))
    rows = fact_rows(t).select(date_key("scheduled_departure").alias("date_sk"), "amount")
    return (
        rows.join(cal, "date_sk", "left")
        .groupBy("is_weekend")
        .agg(F.count(F.lit(1)).alias("fact_rows"), _revenue().alias("revenue"))
    )


WEEKEND_REVENUE_SQL = _FACT_CTE + """,
cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_sk, isodow(d) IN (6, 7) AS is_weekend
  FROM (SELECT DATE '2016-01-01' + CAST(i AS INTEGER) AS d FROM range(0, 1826) r(i)))
SELECT c.is_weekend, count(*) AS fact_rows, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
FROM fact LEFT JOIN cal c ON fact.date_sk = c.date_sk GROUP BY c.is_weekend
"""


def monthly_passengers(t: Tables) -> DataFrame:
    """Boarded fact rows and distinct passengers per month of scheduled departure."""
    rows = fact_rows(t, with_tickets=True).where(F.col("boarding_no").isNotNull())
    return rows.groupBy(month_key("scheduled_departure").alias("month")).agg(
        F.count(F.lit(1)).alias("boarded_legs"), F.countDistinct("passenger_id").alias("passengers")
    )


MONTHLY_PASSENGERS_SQL = _FACT_CTE + """
SELECT month, count(*) AS boarded_legs, count(DISTINCT passenger_id) AS passengers
FROM fact WHERE boarding_no IS NOT NULL GROUP BY month
"""


def top_routes_by_month(t: Tables, top: int = 5) -> DataFrame:
    """The ``top`` routes by revenue in each month (ties by the airport codes)."""
    revenue = (
        fact_rows(t)
        .groupBy(month_key("scheduled_departure").alias("month"), "departure_airport", "arrival_airport")
        .agg(_revenue().alias("revenue"))
    )
    order = Window.partitionBy("month").orderBy(
        F.col("revenue").desc(), F.col("departure_airport"), F.col("arrival_airport")
    )
    return (
        revenue.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("month", "rank", "departure_airport", "arrival_airport", "revenue")
    )


TOP_ROUTES_BY_MONTH_SQL = _FACT_CTE + """,
r AS (SELECT month, departure_airport, arrival_airport, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
      FROM fact GROUP BY 1, 2, 3),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY revenue DESC,
        departure_airport COLLATE "C", arrival_airport COLLATE "C") AS INTEGER) AS rank FROM r)
SELECT month, rank, departure_airport, arrival_airport, revenue FROM k WHERE rank <= 5
"""


def fare_by_booking_lead(t: Tables) -> DataFrame:
    """Mean leg fare per fare class by whole weeks between booking and departure."""
    # Written out first: Spark splits a hot flight in a join only where nothing stands between the join and its shuffle.
    shared_dir(t["flights"].sparkSession)
    flights = distinct_flights(t).select("flight_id", "scheduled_departure").checkpoint()
    bookings = t["bookings"].dropDuplicates(["book_ref"]).select("book_ref", "book_date")
    tickets = t["tickets"].select("ticket_no", "book_ref")
    rows = (
        staged_legs(t)
        .join(flights, "flight_id", "inner")
        .join(tickets, "ticket_no", "inner")
        .join(bookings, "book_ref", "inner")
    )
    weeks = F.floor(days_between("book_date", "scheduled_departure") / 7).cast("bigint")
    return rows.groupBy(upper_trim("fare_conditions").alias("fare_class"), weeks.alias("weeks_ahead")).agg(
        F.count(F.lit(1)).alias("legs"), F.avg(F.col("amount").cast("double")).alias("avg_amount")
    )


FARE_BY_BOOKING_LEAD_SQL = """
WITH f AS (SELECT DISTINCT flight_id, scheduled_departure FROM flights),
b AS (SELECT DISTINCT book_ref, book_date FROM bookings)
SELECT upper(trim(tf.fare_conditions)) AS fare_class,
       CAST(floor((epoch_us(f.scheduled_departure) - epoch_us(b.book_date)) / 86400e6 / 7) AS BIGINT) AS weeks_ahead,
       count(*) AS legs, avg(CAST(CAST(tf.amount AS DECIMAL(10,2)) AS DOUBLE)) AS avg_amount
FROM ticket_flights tf JOIN f ON tf.flight_id = f.flight_id
JOIN tickets t ON tf.ticket_no = t.ticket_no JOIN b ON t.book_ref = b.book_ref
GROUP BY 1, 2
"""


# -- flight reports ---------------------------------------------------------------------------


def on_time_performance(t: Tables, threshold_minutes: float = 15.0) -> DataFrame:
    """Share of arrived flights per departure airport that arrived at most
    ``threshold_minutes`` late (early arrivals count as on time)."""
    delay = minutes_between("scheduled_arrival", "actual_arrival")
    arrived = distinct_flights(t, F.col("actual_arrival").isNotNull())
    grouped = arrived.groupBy("departure_airport").agg(
        F.count(F.lit(1)).alias("arrived"), F.count_if(delay <= threshold_minutes).alias("on_time")
    )
    names = t["airports"].select(
        F.col("airport_code").alias("departure_airport"), trim_text("airport_name").alias("airport_name")
    )
    return grouped.join(names, "departure_airport", "left").select(
        "departure_airport",
        "airport_name",
        "arrived",
        "on_time",
        (F.col("on_time") / F.col("arrived")).alias("on_time_share"),
    )


ON_TIME_PERFORMANCE_SQL = _DISTINCT_FLIGHTS_CTE + """,
g AS (SELECT departure_airport, count(*) AS arrived,
        count(*) FILTER (WHERE (epoch_us(actual_arrival) - epoch_us(scheduled_arrival)) / 60e6 <= 15) AS on_time
      FROM df WHERE actual_arrival IS NOT NULL GROUP BY departure_airport)
SELECT g.departure_airport, trim(a.airport_name) AS airport_name, arrived, on_time,
       on_time / arrived AS on_time_share
FROM g LEFT JOIN airports a ON a.airport_code = g.departure_airport
"""


def delay_by_aircraft(t: Tables) -> DataFrame:
    """Average and worst delays per aircraft code, with the resolved model name."""
    dep = minutes_between("scheduled_departure", "actual_departure")
    arr = minutes_between("scheduled_arrival", "actual_arrival")
    grouped = distinct_flights(t).groupBy("aircraft_code").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg(dep).alias("avg_departure_delay"),
        F.avg(arr).alias("avg_arrival_delay"),
        F.max(arr).alias("max_arrival_delay"),
    )
    models = t["aircrafts"].select("aircraft_code", localized_label("model").alias("model"))
    return grouped.join(models, "aircraft_code", "left").select(
        "aircraft_code", "model", "flights", "avg_departure_delay", "avg_arrival_delay", "max_arrival_delay"
    )


def route_duration_stats(t: Tables) -> DataFrame:
    """Actual duration statistics per flight number over flights with both times."""
    duration = minutes_between("actual_departure", "actual_arrival")
    flown = distinct_flights(t, F.col("actual_departure").isNotNull() & F.col("actual_arrival").isNotNull())
    return flown.groupBy("flight_no").agg(
        F.count(F.lit(1)).alias("flights"),
        F.min(duration).alias("min_minutes"),
        F.avg(duration).alias("avg_minutes"),
        F.max(duration).alias("max_minutes"),
    )


ROUTE_DURATION_STATS_SQL = _DISTINCT_FLIGHTS_CTE + """
SELECT flight_no, count(*) AS flights,
       min((epoch_us(actual_arrival) - epoch_us(actual_departure)) / 60e6) AS min_minutes,
       avg((epoch_us(actual_arrival) - epoch_us(actual_departure)) / 60e6) AS avg_minutes,
       max((epoch_us(actual_arrival) - epoch_us(actual_departure)) / 60e6) AS max_minutes
FROM df WHERE actual_departure IS NOT NULL AND actual_arrival IS NOT NULL GROUP BY flight_no
"""


def median_delay_by_route(t: Tables) -> DataFrame:
    """Exact median arrival delay per route, in minutes, over flights that have arrived."""
    arrived = distinct_flights(t, F.col("actual_arrival").isNotNull())
    late = F.unix_micros("actual_arrival") - F.unix_micros("scheduled_arrival")
    medians = exact_median(arrived.withColumn("late", late), ["departure_airport", "arrival_airport"], "late")
    return medians.select("departure_airport", "arrival_airport", F.col("rows").alias("flights"), (F.col("median") / 60e6).alias("median_delay_minutes"))


MEDIAN_DELAY_BY_ROUTE_SQL = _DISTINCT_FLIGHTS_CTE + """
SELECT departure_airport, arrival_airport, count(*) AS flights,
       median(epoch_us(actual_arrival) - epoch_us(scheduled_arrival)) / 60e6 AS median_delay_minutes
FROM df WHERE actual_arrival IS NOT NULL GROUP BY ALL
"""


def aircraft_utilisation(t: Tables) -> DataFrame:
    """Flights and block minutes per aircraft code and month."""
    duration = minutes_between("actual_departure", "actual_arrival")
    return (
        distinct_flights(t)
        .groupBy("aircraft_code", month_key("scheduled_departure").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.coalesce(F.sum(duration), F.lit(0.0)).alias("block_minutes"),
        )
    )


AIRCRAFT_UTILISATION_SQL = _DISTINCT_FLIGHTS_CTE + """
SELECT aircraft_code, CAST(strftime(scheduled_departure AT TIME ZONE 'UTC', '%Y%m') AS INTEGER) AS month,
       count(*) AS flights,
       coalesce(sum((epoch_us(actual_arrival) - epoch_us(actual_departure)) / 60e6), 0.0) AS block_minutes
FROM df GROUP BY 1, 2
"""


def cancellation_rate_by_route(t: Tables) -> DataFrame:
    """Share of cancelled flights per (raw) route, status normalised as in staging."""
    cancelled = upper_trim("status") == "CANCELLED"
    return (
        distinct_flights(t)
        .groupBy("departure_airport", "arrival_airport")
        .agg(F.count(F.lit(1)).alias("flights"), F.count_if(cancelled).alias("cancelled"))
        .withColumn("cancel_share", F.col("cancelled") / F.col("flights"))
    )


CANCELLATION_RATE_BY_ROUTE_SQL = _DISTINCT_FLIGHTS_CTE + """
SELECT departure_airport, arrival_airport, count(*) AS flights,
       count(*) FILTER (WHERE upper(trim(status)) = 'CANCELLED') AS cancelled,
       count(*) FILTER (WHERE upper(trim(status)) = 'CANCELLED') / count(*) AS cancel_share
FROM df GROUP BY 1, 2
"""


def status_normalisation_profile(t: Tables) -> DataFrame:
    """Each raw status spelling, what staging turns it into, and how many rows carry it."""
    return (
        t["flights"]
        .groupBy(F.col("status").alias("raw_status"))
        .agg(F.count(F.lit(1)).alias("flights"))
        .select("raw_status", upper_trim("raw_status").alias("status"), "flights")
    )


STATUS_NORMALISATION_PROFILE_SQL = """
SELECT status AS raw_status, upper(trim(status)) AS status, count(*) AS flights FROM flights GROUP BY 1
"""


# Anomaly names and their rules; status is the normalised (trimmed, upper-case) text.
KNOWN_STATUSES = ["SCHEDULED", "ON TIME", "DELAYED", "DEPARTED", "ARRIVED", "CANCELLED"]


def flight_time_anomalies(t: Tables) -> DataFrame:
    """(flight_id, anomaly) for every rule a flight's times or status break."""
    s = upper_trim("status")
    has_actual = F.col("actual_departure").isNotNull() | F.col("actual_arrival").isNotNull()
    rules = {
        "arrival_before_departure": F.col("actual_arrival") < F.col("actual_departure"),
        "scheduled_arrival_not_after_departure": F.col("scheduled_arrival") <= F.col("scheduled_departure"),
        "actual_time_before_departure_status": s.isin("SCHEDULED", "ON TIME", "DELAYED", "CANCELLED") & has_actual,
        "departed_without_time": s.isin("DEPARTED", "ARRIVED") & F.col("actual_departure").isNull(),
        "arrived_without_time": (s == "ARRIVED") & F.col("actual_arrival").isNull(),
        "unknown_status": ~s.isin(*KNOWN_STATUSES),
    }
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()])
    return (
        t["flights"]
        .select("flight_id", F.explode(F.array_compact(flags)).alias("anomaly"))
        .distinct()
    )


FLIGHT_TIME_ANOMALIES_SQL = """
WITH s AS (SELECT *, upper(trim(status)) AS st FROM flights)
SELECT DISTINCT flight_id, 'arrival_before_departure' AS anomaly FROM s WHERE actual_arrival < actual_departure
UNION SELECT DISTINCT flight_id, 'scheduled_arrival_not_after_departure' FROM s WHERE scheduled_arrival <= scheduled_departure
UNION SELECT DISTINCT flight_id, 'actual_time_before_departure_status' FROM s
  WHERE st IN ('SCHEDULED', 'ON TIME', 'DELAYED', 'CANCELLED') AND (actual_departure IS NOT NULL OR actual_arrival IS NOT NULL)
UNION SELECT DISTINCT flight_id, 'departed_without_time' FROM s WHERE st IN ('DEPARTED', 'ARRIVED') AND actual_departure IS NULL
UNION SELECT DISTINCT flight_id, 'arrived_without_time' FROM s WHERE st = 'ARRIVED' AND actual_arrival IS NULL
UNION SELECT DISTINCT flight_id, 'unknown_status' FROM s
  WHERE st NOT IN ('SCHEDULED', 'ON TIME', 'DELAYED', 'DEPARTED', 'ARRIVED', 'CANCELLED')
"""


def approx_delay_quantiles(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 arrival delay per departure airport.

    ``percentile_approx`` keeps a bounded summary per group and task (rank
    error about 1/accuracy), so a busy airport does not need its delays
    gathered in one place."""
    delay = minutes_between("scheduled_arrival", "actual_arrival")
    rows = distinct_flights(t, F.col("actual_arrival").isNotNull()).select("departure_airport", delay.alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("departure_airport").agg(F.count(F.lit(1)).alias("flights"), q.alias("q")).select(
        "departure_airport",
        "flights",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


# -- passes, seats and airports ---------------------------------------------------------------


def _pass_pairs(t: Tables) -> DataFrame:
    return t["boarding_passes"].select("ticket_no", "flight_id").distinct()


def no_show_by_flight(t: Tables) -> DataFrame:
    """Per departed flight: distinct ticketed legs and those with no boarding pass."""
    legs = t["ticket_flights"].select("ticket_no", "flight_id").distinct()
    boarded = _pass_pairs(t).withColumn("boarded", F.lit(True))
    departed = distinct_flights(t, F.col("actual_departure").isNotNull()).select("flight_id", "flight_no")
    per_leg = legs.join(boarded, ["ticket_no", "flight_id"], "left")
    grouped = per_leg.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("legs"), F.count_if(F.col("boarded").isNull()).alias("no_show")
    )
    return grouped.join(departed, "flight_id", "inner").select(
        "flight_id", "flight_no", "legs", "no_show", (F.col("no_show") / F.col("legs")).alias("no_show_share")
    )


NO_SHOW_BY_FLIGHT_SQL = """
WITH legs AS (SELECT DISTINCT ticket_no, flight_id FROM ticket_flights),
p AS (SELECT DISTINCT ticket_no, flight_id FROM boarding_passes),
f AS (SELECT DISTINCT flight_id, flight_no FROM flights WHERE actual_departure IS NOT NULL),
g AS (SELECT l.flight_id, count(*) AS legs, count(*) FILTER (WHERE p.ticket_no IS NULL) AS no_show
      FROM legs l LEFT JOIN p ON l.ticket_no = p.ticket_no AND l.flight_id = p.flight_id GROUP BY l.flight_id)
SELECT g.flight_id, f.flight_no, legs, no_show, no_show / legs AS no_show_share FROM g JOIN f ON g.flight_id = f.flight_id
"""


def seat_load_factor(t: Tables) -> DataFrame:
    """Per flight with passes: boarded tickets against the seats of its aircraft."""
    boarded = t["boarding_passes"].groupBy("flight_id").agg(F.countDistinct("ticket_no").alias("boarded"))
    seats = t["seats"].groupBy("aircraft_code").agg(F.count(F.lit(1)).alias("seats"))
    flights = distinct_flights(t).select("flight_id", "aircraft_code")
    return (
        boarded.join(flights, "flight_id", "inner")
        .join(seats, "aircraft_code", "left")
        .select(
            "flight_id",
            "aircraft_code",
            "boarded",
            "seats",
            (F.col("boarded") / F.col("seats")).alias("load_factor"),
        )
    )


SEAT_LOAD_FACTOR_SQL = """
WITH b AS (SELECT flight_id, count(DISTINCT ticket_no) AS boarded FROM boarding_passes GROUP BY flight_id),
s AS (SELECT aircraft_code, count(*) AS seats FROM seats GROUP BY aircraft_code),
f AS (SELECT DISTINCT flight_id, aircraft_code FROM flights)
SELECT b.flight_id, f.aircraft_code, boarded, s.seats, boarded / s.seats AS load_factor
FROM b JOIN f ON b.flight_id = f.flight_id LEFT JOIN s ON f.aircraft_code = s.aircraft_code
"""


def seat_conflicts(t: Tables) -> DataFrame:
    """Seats on one flight given to two or more distinct tickets."""
    return (
        t["boarding_passes"]
        .groupBy("flight_id", "seat_no")
        .agg(F.countDistinct("ticket_no").alias("tickets"))
        .where(F.col("tickets") >= 2)
    )


SEAT_CONFLICTS_SQL = """
SELECT flight_id, seat_no, count(DISTINCT ticket_no) AS tickets FROM boarding_passes
GROUP BY 1, 2 HAVING count(DISTINCT ticket_no) >= 2
"""


def airport_traffic(t: Tables) -> DataFrame:
    """Departing and arriving flights, and boarded departing legs, per airport code."""
    flights = distinct_flights(t).select("flight_id", "departure_airport", "arrival_airport")
    dep = flights.groupBy(F.col("departure_airport").alias("airport_code")).agg(
        F.count(F.lit(1)).alias("departures")
    )
    arr = flights.groupBy(F.col("arrival_airport").alias("airport_code")).agg(
        F.count(F.lit(1)).alias("arrivals")
    )
    boarded = (
        t["boarding_passes"]
        .select("ticket_no", "flight_id")
        .join(t["flights"].select("flight_id", "departure_airport"), "flight_id", "inner")
        .repartition("ticket_no")
        .dropDuplicates(["ticket_no", "flight_id"])
        .groupBy(F.col("departure_airport").alias("airport_code"))
        .agg(F.count(F.lit(1)).alias("boarded"))
    )
    return (
        dep.join(arr, "airport_code", "full_outer")
        .join(boarded, "airport_code", "left")
        .select(
            "airport_code",
            F.coalesce("departures", F.lit(0)).alias("departures"),
            F.coalesce("arrivals", F.lit(0)).alias("arrivals"),
            F.coalesce("boarded", F.lit(0)).alias("boarded"),
        )
    )


AIRPORT_TRAFFIC_SQL = """
WITH f AS (SELECT DISTINCT flight_id, departure_airport, arrival_airport FROM flights),
codes AS (SELECT departure_airport AS c FROM f UNION SELECT arrival_airport FROM f),
p AS (SELECT DISTINCT ticket_no, flight_id FROM boarding_passes)
SELECT c AS airport_code,
  (SELECT count(*) FROM f WHERE f.departure_airport = c) AS departures,
  (SELECT count(*) FROM f WHERE f.arrival_airport = c) AS arrivals,
  (SELECT count(*) FROM p JOIN f ON p.flight_id = f.flight_id WHERE f.departure_airport = c) AS boarded
FROM codes
"""


def frequent_passengers(t: Tables, top: int = 100) -> DataFrame:
    """The ``top`` passengers by distinct flown legs (ties by passenger_id).

    The ranking is a distributed top-k (per-task heaps, then a merge of
    ``top`` rows each); names are looked up for those rows only."""
    tickets = t["tickets"].where(F.col("passenger_id").isNotNull())
    leaders = (
        _pass_pairs(t)
        .join(tickets.select("ticket_no", "passenger_id"), "ticket_no", "inner")
        .groupBy("passenger_id")
        .agg(F.count(F.lit(1)).alias("legs"))
        .orderBy(F.col("legs").desc(), F.col("passenger_id"))
        .limit(top)
    )
    # Names only for the leaders: at most ``top`` ids are broadcast to filter tickets.
    names = (
        tickets.join(F.broadcast(leaders.select("passenger_id")), "passenger_id", "left_semi")
        .groupBy("passenger_id")
        .agg(F.max_by(upper_trim("passenger_name"), F.col("ticket_no")).alias("passenger_name"))
    )
    return leaders.join(names, "passenger_id", "left").select("passenger_id", "passenger_name", "legs")


FREQUENT_PASSENGERS_SQL = """
WITH t AS (SELECT * FROM tickets WHERE passenger_id IS NOT NULL),
p AS (SELECT DISTINCT ticket_no, flight_id FROM boarding_passes),
l AS (SELECT t.passenger_id, count(*) AS legs FROM p JOIN t ON p.ticket_no = t.ticket_no GROUP BY 1
      ORDER BY legs DESC, passenger_id COLLATE "C" LIMIT 100),
n AS (SELECT passenger_id, arg_max(upper(trim(passenger_name)), ticket_no) AS passenger_name FROM t GROUP BY 1)
SELECT l.passenger_id, n.passenger_name, l.legs FROM l LEFT JOIN n ON l.passenger_id = n.passenger_id
"""


# -- tickets and bookings ---------------------------------------------------------------------


def _known_ticket_flights(t: Tables) -> DataFrame:
    """Distinct (ticket, flight) pairs whose flight exists, with the flight's times and airports.

    Repeated legs and flights are dropped after the join, so that a hot flight can be split in it."""
    flights = t["flights"].select("flight_id", "scheduled_departure", "scheduled_arrival", "departure_airport", "arrival_airport")
    legs = t["ticket_flights"].select("ticket_no", "flight_id").join(flights, "flight_id", "inner")
    # Every caller groups by ticket.  Dealing the rows by ticket here frees the join to split its partitions.
    return legs.repartition("ticket_no").dropDuplicates(["ticket_no", "flight_id"])


def ticket_itineraries(t: Tables) -> DataFrame:
    """Each ticket's flights as an ordered list of 'DEP-ARR' codes."""
    legs = _known_ticket_flights(t)
    hop = F.struct(
        F.col("scheduled_departure"),
        F.col("flight_id"),
        F.concat_ws("-", "departure_airport", "arrival_airport").alias("hop"),
    )
    # A ticket holds a handful of legs, so each collected list is small.
    return legs.groupBy("ticket_no").agg(
        F.count(F.lit(1)).alias("legs"),
        F.min("scheduled_departure").alias("first_departure"),
        F.transform(F.array_sort(F.collect_list(hop)), lambda h: h["hop"]).alias("route"),
    )


def connection_layovers(t: Tables) -> DataFrame:
    """Consecutive flight pairs of each ticket: do they connect, and the scheduled layover."""
    legs = _known_ticket_flights(t)
    w = Window.partitionBy("ticket_no").orderBy("scheduled_departure", "flight_id")
    nxt = legs.select(
        "ticket_no",
        F.col("flight_id").alias("from_flight_id"),
        F.lead("flight_id").over(w).alias("to_flight_id"),
        F.col("arrival_airport"),
        F.lead("departure_airport").over(w).alias("next_departure_airport"),
        F.col("scheduled_arrival"),
        F.lead("scheduled_departure").over(w).alias("next_departure"),
    )
    return nxt.where(F.col("to_flight_id").isNotNull()).select(
        "ticket_no",
        "from_flight_id",
        "to_flight_id",
        (F.col("arrival_airport") == F.col("next_departure_airport")).alias("connects"),
        minutes_between("scheduled_arrival", "next_departure").alias("layover_minutes"),
    )


CONNECTION_LAYOVERS_SQL = """
WITH f AS (SELECT DISTINCT flight_id, scheduled_departure, scheduled_arrival, departure_airport, arrival_airport FROM flights),
l AS (SELECT DISTINCT tf.ticket_no, f.* FROM (SELECT DISTINCT ticket_no, flight_id FROM ticket_flights) tf
      JOIN f ON tf.flight_id = f.flight_id),
n AS (SELECT ticket_no, flight_id AS from_flight_id, arrival_airport, scheduled_arrival,
        lead(flight_id) OVER w AS to_flight_id, lead(departure_airport) OVER w AS nd,
        lead(scheduled_departure) OVER w AS ns
      FROM l WINDOW w AS (PARTITION BY ticket_no ORDER BY scheduled_departure, flight_id))
SELECT ticket_no, from_flight_id, to_flight_id, arrival_airport = nd AS connects,
       (epoch_us(ns) - epoch_us(scheduled_arrival)) / 60e6 AS layover_minutes
FROM n WHERE to_flight_id IS NOT NULL
"""


def journey_market_revenue(t: Tables, longest_wait_minutes: int = 24 * 60) -> DataFrame:
    """Journeys and revenue by true origin and destination, connecting flights counted as one journey.

    A flight continues the journey of the ticket's flight before it if it leaves
    from where that one arrives, at most ``longest_wait_minutes`` after it."""
    # One row per flight, written out first, so that a hot flight can be split in the join.
    flights = stored(
        distinct_flights(t).select("flight_id", "scheduled_departure", "scheduled_arrival", "departure_airport", "arrival_airport"),
        "flights",
    )
    legs = t["ticket_flights"].select("ticket_no", "flight_id", "amount").join(flights, "flight_id", "inner")
    # Each ticket's legs are sorted once, repeated ones side by side, and read in that order by all that follows.
    w = Window.partitionBy("ticket_no").orderBy("scheduled_departure", "flight_id")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wait = minutes_between(F.lag("scheduled_arrival").over(w), F.col("scheduled_departure"))
    continues = (F.lag("arrival_airport").over(w) == F.col("departure_airport")) & wait.between(0, longest_wait_minutes)
    repeated = F.coalesce(F.lag("flight_id").over(w) == F.col("flight_id"), F.lit(False))
    marked = legs.withColumn("repeated", repeated).withColumn("starts", ~F.col("repeated") & ~F.coalesce(continues, F.lit(False)))
    # Totals of the ticket up to each leg; a journey's own are those at its last leg less those before its first.
    totals = {
        "flights": F.count_if(~F.col("repeated")).over(so_far),
        "paid": F.count("amount").over(so_far),
        "amount": F.sum(F.coalesce("amount", F.lit(0))).over(so_far),
    }
    before = F.struct(
        F.col("departure_airport").alias("origin"),
        (totals["flights"] - 1).alias("flights"),
        (totals["paid"] - F.when(F.col("amount").isNull(), 0).otherwise(1)).alias("paid"),
        (totals["amount"] - F.coalesce("amount", F.lit(0))).alias("amount"),
    )
    placed = marked.select("ticket_no", "scheduled_departure", "flight_id", "arrival_airport", "starts", before.alias("before"), F.struct(*(v.alias(k) for k, v in totals.items())).alias("now"))
    first = F.last(F.when(F.col("starts"), F.col("before")), ignorenulls=True).over(so_far)
    last = F.coalesce(F.lead("starts").over(w), F.lit(True))
    journeys = placed.select("arrival_airport", "now", first.alias("first"), last.alias("last")).where("last").select(
        F.col("first.origin").alias("origin"),
        F.col("arrival_airport").alias("destination"),
        *((F.col(f"now.{k}") - F.col(f"first.{k}")).alias(k) for k in totals),
    )
    return journeys.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("journeys"),
        F.count_if(F.col("flights") > 1).alias("connecting"),
        F.sum(F.when(F.col("paid") > 0, F.col("amount"))).cast("decimal(20,2)").alias("revenue"),
    )


JOURNEY_MARKET_REVENUE_SQL = """
WITH f AS (SELECT DISTINCT flight_id, scheduled_departure, scheduled_arrival, departure_airport, arrival_airport FROM flights),
l AS (SELECT tf.ticket_no, f.flight_id, any_value(scheduled_departure) AS dep, any_value(scheduled_arrival) AS arr,
        any_value(departure_airport) AS from_airport, any_value(arrival_airport) AS to_airport, sum(amount) AS amount
      FROM ticket_flights tf JOIN f ON tf.flight_id = f.flight_id GROUP BY 1, 2),
s AS (SELECT *, CASE WHEN lag(to_airport) OVER w = from_airport
        AND dep BETWEEN lag(arr) OVER w AND lag(arr) OVER w + INTERVAL 24 HOUR THEN 0 ELSE 1 END AS starts
      FROM l WINDOW w AS (PARTITION BY ticket_no ORDER BY dep, flight_id)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY ticket_no ORDER BY dep, flight_id) AS journey FROM s),
j AS (SELECT first(from_airport ORDER BY dep, flight_id) AS origin, last(to_airport ORDER BY dep, flight_id) AS destination,
        count(*) AS flights, sum(amount) AS amount FROM n GROUP BY ticket_no, journey)
SELECT origin, destination, count(*) AS journeys, count(*) FILTER (flights > 1) AS connecting,
       CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
FROM j GROUP BY 1, 2
"""


def booking_lead_time(t: Tables) -> DataFrame:
    """Days between each booking and the first scheduled departure of its legs."""
    first_per_ticket = (
        t["ticket_flights"]
        .select("ticket_no", "flight_id")
        .join(t["flights"].select("flight_id", "scheduled_departure"), "flight_id", "inner")  # repeated flights leave a minimum as it is
        .groupBy("ticket_no")
        .agg(F.min("scheduled_departure").alias("first_departure"))
    )
    first_per_booking = (
        first_per_ticket.join(t["tickets"].select("ticket_no", "book_ref"), "ticket_no", "inner")
        .groupBy("book_ref")
        .agg(F.min("first_departure").alias("first_departure"))
    )
    bookings = t["bookings"].dropDuplicates(["book_ref"]).select("book_ref", "book_date")
    return bookings.join(first_per_booking, "book_ref", "left").select(
        "book_ref",
        "book_date",
        "first_departure",
        days_between("book_date", "first_departure").alias("lead_days"),
    )


BOOKING_LEAD_TIME_SQL = """
WITH b AS (SELECT DISTINCT book_ref, book_date FROM bookings),
fd AS (SELECT t.book_ref, min(f.scheduled_departure) AS first_departure
       FROM ticket_flights tf JOIN flights f ON tf.flight_id = f.flight_id
       JOIN tickets t ON tf.ticket_no = t.ticket_no GROUP BY t.book_ref)
SELECT b.book_ref, b.book_date AT TIME ZONE 'UTC' AS book_date, fd.first_departure AT TIME ZONE 'UTC' AS first_departure,
       (epoch_us(fd.first_departure) - epoch_us(b.book_date)) / 86400e6 AS lead_days
FROM b LEFT JOIN fd ON b.book_ref = fd.book_ref
"""


def booking_total_reconciliation(t: Tables) -> DataFrame:
    """Bookings whose total differs from the sum of their tickets' leg fares (or have no legs)."""
    legs_amount = (
        t["ticket_flights"]
        .select("ticket_no", "amount")
        .join(t["tickets"].select("ticket_no", "book_ref"), "ticket_no", "inner")
        .groupBy("book_ref")
        .agg(F.sum("amount").alias("legs_amount"))
    )
    bookings = t["bookings"].dropDuplicates(["book_ref"]).select("book_ref", "total_amount")
    joined = bookings.join(legs_amount, "book_ref", "left")
    return joined.where(
        F.col("legs_amount").isNull() | (F.col("legs_amount") != F.col("total_amount"))
    ).select(
        "book_ref",
        "total_amount",
        F.col("legs_amount").cast("decimal(22,2)").alias("legs_amount"),
        (F.col("total_amount") - F.col("legs_amount")).cast("decimal(23,2)").alias("difference"),
    )


BOOKING_TOTAL_RECONCILIATION_SQL = """
WITH b AS (SELECT DISTINCT book_ref, total_amount FROM bookings),
l AS (SELECT t.book_ref, sum(tf.amount) AS legs_amount FROM ticket_flights tf
      JOIN tickets t ON tf.ticket_no = t.ticket_no GROUP BY t.book_ref)
SELECT b.book_ref, b.total_amount, CAST(l.legs_amount AS DECIMAL(22,2)) AS legs_amount,
       CAST(b.total_amount - l.legs_amount AS DECIMAL(23,2)) AS difference
FROM b LEFT JOIN l ON b.book_ref = l.book_ref
WHERE l.legs_amount IS NULL OR l.legs_amount <> b.total_amount
"""


def passenger_contacts(t: Tables) -> DataFrame:
    """Each ticket's email and phone from its contact JSON (last repeated key wins)."""
    contact = F.parse_json("contact_data")
    return t["tickets"].select(
        "ticket_no",
        "passenger_id",
        json_text(contact, "email").alias("email"),
        json_text(contact, "phone").alias("phone"),
    )


def passenger_identity_groups(t: Tables) -> DataFrame:
    """Tickets grouped by person: linked by document number, or by name with the same email or phone.

    Links chain.  ``person`` is the smallest ticket number among a person's
    tickets, ``tickets`` their number.  Missing and empty values link nothing."""
    contact = F.parse_json("contact_data")
    name = upper_trim("passenger_name")
    marks = [
        F.struct(F.lit(kind).alias("kind"), value.alias("value"), with_name.alias("name"))
        for kind, value, with_name in (
            ("document", F.col("passenger_id"), F.lit("-")),
            ("email", json_text(contact, "email"), name),
            ("phone", json_text(contact, "phone"), name),
        )
    ]
    marked = t["tickets"].select("ticket_no", F.explode(F.array(*marks)).alias("mark")).select("ticket_no", "mark.*")
    marked = stored(marked.where("value <> '' and name <> ''"), "marks")
    # Every ticket is linked to the first one with its mark, so a mark on many tickets gives no more links than tickets.
    mark = ["kind", "value", "name"]
    firsts = marked.groupBy(*mark).agg(F.min("ticket_no").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = marked.join(stored(firsts.drop("n"), "firsts"), mark).select(F.col("ticket_no").alias("a"), F.col("first").alias("b"))
    people = connected_components(links)
    named = t["tickets"].join(people, F.col("ticket_no") == F.col("node"), "left")
    named = stored(named.select("ticket_no", F.coalesce("component", "ticket_no").alias("person")), "people")
    sizes = stored(named.groupBy("person").agg(F.count(F.lit(1)).alias("tickets")), "sizes")
    return named.join(sizes, "person").select("ticket_no", "person", "tickets")


def tickets_unknown_booking(t: Tables) -> DataFrame:
    """Tickets whose booking reference matches no booking."""
    return t["tickets"].select("ticket_no", "book_ref").join(
        t["bookings"].select("book_ref"), "book_ref", "left_anti"
    ).select("ticket_no", "book_ref")


TICKETS_UNKNOWN_BOOKING_SQL = """
SELECT ticket_no, book_ref FROM tickets t
WHERE NOT EXISTS (SELECT 1 FROM bookings b WHERE b.book_ref = t.book_ref)
"""


def passes_without_leg(t: Tables) -> DataFrame:
    """Boarding passes that belong to no ticket leg."""
    return t["boarding_passes"].join(
        t["ticket_flights"].select("ticket_no", "flight_id"), ["ticket_no", "flight_id"], "left_anti"
    ).select("ticket_no", "flight_id", "boarding_no", "seat_no")


PASSES_WITHOUT_LEG_SQL = """
SELECT ticket_no, flight_id, boarding_no, seat_no FROM boarding_passes p
WHERE NOT EXISTS (SELECT 1 FROM ticket_flights tf WHERE tf.ticket_no = p.ticket_no AND tf.flight_id = p.flight_id)
"""


def leg_reference_gaps(t: Tables) -> DataFrame:
    """Ticket legs whose flight or ticket is missing, flagged by which one."""
    legs, flights, tickets = t["ticket_flights"], t["flights"].select("flight_id"), t["tickets"].select("ticket_no")
    no_flight, flown = legs.join(flights, "flight_id", "left_anti"), legs.join(flights, "flight_id", "left_semi")
    parts = [(no_flight, "left_semi", True, False), (no_flight, "left_anti", True, True), (flown, "left_anti", False, True)]
    return reduce(
        DataFrame.unionByName,
        [
            rows.join(tickets, "ticket_no", how).select(
                "ticket_no", "flight_id", "fare_conditions", "amount", F.lit(flight).alias("missing_flight"), F.lit(ticket).alias("missing_ticket")
            )
            for rows, how, flight, ticket in parts
        ],
    )


LEG_REFERENCE_GAPS_SQL = """
SELECT tf.ticket_no, tf.flight_id, tf.fare_conditions, tf.amount,
       NOT EXISTS (SELECT 1 FROM flights f WHERE f.flight_id = tf.flight_id) AS missing_flight,
       NOT EXISTS (SELECT 1 FROM tickets t WHERE t.ticket_no = tf.ticket_no) AS missing_ticket
FROM ticket_flights tf
WHERE NOT EXISTS (SELECT 1 FROM flights f WHERE f.flight_id = tf.flight_id)
   OR NOT EXISTS (SELECT 1 FROM tickets t WHERE t.ticket_no = tf.ticket_no)
"""


def hot_flight_keys(t: Tables, min_share: float = 0.01) -> DataFrame:
    """Flights holding at least ``min_share`` of all ticket legs: the skewed join keys.

    The total is one count (answered from Parquet metadata), so the threshold
    is a literal and no global window is needed."""
    legs = t["ticket_flights"]
    total = legs.count()
    if total == 0:
        return legs.sparkSession.createDataFrame([], "flight_id bigint, legs bigint, share double")
    counts = legs.groupBy("flight_id").agg(F.count(F.lit(1)).alias("legs"))
    return counts.where(F.col("legs") >= F.lit(min_share * total)).select(
        "flight_id", "legs", (F.col("legs") / F.lit(float(total))).alias("share")
    )


HOT_FLIGHT_KEYS_SQL = """
SELECT flight_id, count(*) AS legs, count(*) / (SELECT count(*) FROM ticket_flights) AS share
FROM ticket_flights GROUP BY flight_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM ticket_flights)
"""


def flight_surrogate_keys(t: Tables, start: int = 0) -> DataFrame:
    """A dense key per distinct flight_id, in flight_id order, above ``start``."""
    ids = t["flights"].select("flight_id").distinct()
    return surrogate_keys(ids, "flight_sk", ["flight_id"], start=start).select("flight_id", "flight_sk")


FLIGHT_SURROGATE_KEYS_SQL = """
SELECT flight_id, row_number() OVER (ORDER BY flight_id) AS flight_sk FROM (SELECT DISTINCT flight_id FROM flights)
"""


# -- data quality over all source tables ------------------------------------------------------


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def raw_not_null_violations(t: Tables) -> DataFrame:
    """Required columns holding NULLs, per source table: checked before raw is replaced."""
    return _union([null_counts(t[name], name, list(c.required)) for name, c in SOURCE_TABLES.items()])


RAW_NOT_NULL_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{col}' AS column_name, count(*) AS null_rows "
    f"FROM {name} WHERE {col} IS NULL HAVING count(*) > 0"
    for name, c in SOURCE_TABLES.items()
    for col in c.required
)


def unique_key_violations(t: Tables) -> DataFrame:
    """Intended key values held by more than one row, for every source table."""
    return _union([key_violations(t[name], name, list(c.key)) for name, c in SOURCE_TABLES.items()])


def _key_violation_sql(name: str, key: tuple[str, ...]) -> str:
    text = " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in key)
    nulls = " OR ".join(f"{k} IS NULL" for k in key)
    return (
        f"SELECT '{name}' AS table_name, CASE WHEN {nulls} THEN NULL ELSE {text} END AS key_value, "
        f"count(*) AS rows FROM {name} GROUP BY 2 HAVING count(*) > 1 OR key_value IS NULL"
    )


UNIQUE_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    _key_violation_sql(name, c.key) for name, c in SOURCE_TABLES.items()
)


def repeated_rows_report(t: Tables) -> DataFrame:
    """Rows, distinct rows and exact repeats in each source table."""
    return _union([repeated_rows(t[name], name) for name in SOURCE_TABLES])


REPEATED_ROWS_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows, "
    f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeated_rows"
    for name in SOURCE_TABLES
)


# Natural keys that feed dimension upserts and fact lookups, checked after staging.
STAGED_KEY_COLUMNS = [
    ("airports", "airport_code"),
    ("aircrafts", "aircraft_code"),
    ("tickets", "passenger_id"),
    ("tickets", "ticket_no"),
    ("flights", "aircraft_code"),
    ("flights", "departure_airport"),
    ("flights", "arrival_airport"),
]


def required_column_nulls_staged(staged: Tables) -> DataFrame:
    """NULL counts (zeros included) of the natural keys in the staged tables."""
    by_table: dict[str, list[str]] = {}
    for table, column in STAGED_KEY_COLUMNS:
        by_table.setdefault(table, []).append(column)
    return _union(
        [null_counts(staged[table], table, cols, include_zero=True) for table, cols in by_table.items()]
    )


REQUIRED_COLUMN_NULLS_STAGED_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) FILTER (WHERE {col} IS NULL) AS null_rows FROM {table}"
    for table, col in STAGED_KEY_COLUMNS
)


# -- load audits and capacity -----------------------------------------------------------------


def fact_fanout_audit(t: Tables) -> DataFrame:
    """How repeated source rows inflate the boardings fact, in one row.

    ``legs`` counts ticket_flights rows, ``legs_known_flight`` those whose
    flight exists, ``fact_rows`` the fact rows they become (repeated flights,
    tickets or passes multiply them), ``fanout_rows`` the difference, and
    ``legs_amount`` / ``fact_amount`` / ``amount_inflation`` the same for money.
    """
    known_legs = staged_legs(t).join(t["flights"].select("flight_id"), "flight_id", "left_semi")
    legs = staged_legs(t).select(F.lit("leg").alias("_kind"), "amount").unionByName(known_legs.select(F.lit("known").alias("_kind"), "amount"))
    fact = fact_rows(t, with_tickets=True).select(F.lit("fact").alias("_kind"), "amount")
    # Legs and fact rows in one stream, summed by kind in a single aggregate.
    is_leg, is_fact = F.col("_kind") == "leg", F.col("_kind") == "fact"
    known_leg = F.col("_kind") == "known"
    totals = legs.unionByName(fact).agg(
        F.count_if(is_leg).alias("legs"),
        F.count_if(known_leg).alias("legs_known_flight"),
        F.count_if(is_fact).alias("fact_rows"),
        F.coalesce(F.sum(F.when(known_leg, F.col("amount"))), F.lit(0)).cast("decimal(20,2)").alias("legs_amount"),
        F.coalesce(F.sum(F.when(is_fact, F.col("amount"))), F.lit(0)).cast("decimal(20,2)").alias("fact_amount"),
    )
    return totals.select(
        "legs",
        "legs_known_flight",
        "fact_rows",
        (F.col("fact_rows") - F.col("legs_known_flight")).alias("fanout_rows"),
        "legs_amount",
        "fact_amount",
        (F.col("fact_amount") - F.col("legs_amount")).cast("decimal(20,2)").alias("amount_inflation"),
    )


FACT_FANOUT_AUDIT_SQL = _FACT_CTE + """,
k AS (SELECT count(*) AS n, coalesce(sum(CAST(amount AS DECIMAL(10,2))), 0) AS a FROM ticket_flights tf
      WHERE EXISTS (SELECT 1 FROM flights f WHERE f.flight_id = tf.flight_id)),
x AS (SELECT count(*) AS n, coalesce(sum(amount), 0) AS a FROM fact)
SELECT (SELECT count(*) FROM ticket_flights) AS legs, k.n AS legs_known_flight, x.n AS fact_rows,
       x.n - k.n AS fanout_rows, CAST(k.a AS DECIMAL(20,2)) AS legs_amount, CAST(x.a AS DECIMAL(20,2)) AS fact_amount,
       CAST(x.a - k.a AS DECIMAL(20,2)) AS amount_inflation
FROM k, x
"""


def route_monthly_load_factor(t: Tables) -> DataFrame:
    """Seats offered and passengers boarded per route and month of scheduled departure.

    Flights are distinct flight_id; a flight offers the seat count of its
    aircraft (none when the aircraft is unknown) and boards its distinct
    ticketed passes.  ``load_factor`` = boarded / seats (NULL without seats).
    """
    seats = t["seats"].groupBy("aircraft_code").agg(F.count(F.lit(1)).alias("seats"))
    boarded = t["boarding_passes"].groupBy("flight_id").agg(F.countDistinct("ticket_no").alias("boarded"))
    flights = distinct_flights(t).select(
        "flight_id",
        "departure_airport",
        "arrival_airport",
        "aircraft_code",
        month_key("scheduled_departure").alias("month"),
    )
    per_flight = flights.join(seats, "aircraft_code", "left").join(boarded, "flight_id", "left")
    return (
        per_flight.groupBy("departure_airport", "arrival_airport", "month")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.sum("seats").alias("seats"),
            F.coalesce(F.sum("boarded"), F.lit(0)).alias("boarded"),
        )
        .withColumn("load_factor", F.col("boarded") / F.col("seats"))
    )


ROUTE_MONTHLY_LOAD_FACTOR_SQL = """
WITH f AS (SELECT DISTINCT flight_id, departure_airport, arrival_airport, aircraft_code,
             CAST(strftime(scheduled_departure AT TIME ZONE 'UTC', '%Y%m') AS INTEGER) AS month FROM flights),
s AS (SELECT aircraft_code, count(*) AS seats FROM seats GROUP BY 1),
b AS (SELECT flight_id, count(DISTINCT ticket_no) AS boarded FROM boarding_passes GROUP BY 1)
SELECT departure_airport, arrival_airport, month, count(*) AS flights, sum(s.seats) AS seats,
       coalesce(sum(b.boarded), 0) AS boarded, coalesce(sum(b.boarded), 0) / sum(s.seats) AS load_factor
FROM f LEFT JOIN s ON f.aircraft_code = s.aircraft_code LEFT JOIN b ON f.flight_id = b.flight_id
GROUP BY 1, 2, 3
"""


def passenger_travel_summary(t: Tables) -> DataFrame:
    """Per passenger (non-NULL passenger_id): tickets, ticketed legs with a known
    flight, flown legs (distinct passes), total fare and first and last departure.

    Every figure is a grouped aggregate with map-side combining, so a
    passenger holding a large share of all tickets is still spread over tasks.
    """
    fares = t["ticket_flights"].groupBy("ticket_no").agg(F.sum("amount").alias("fare"))
    known = _known_ticket_flights(t).groupBy("ticket_no").agg(
        F.count(F.lit(1)).alias("legs"), F.min("scheduled_departure").alias("first"), F.max("scheduled_departure").alias("last")
    )
    flown = _pass_pairs(t).groupBy("ticket_no").agg(F.count(F.lit(1)).alias("flown_legs"))
    tickets = t["tickets"].where(F.col("passenger_id").isNotNull()).select("ticket_no", "passenger_id")
    per_ticket = tickets.join(fares, "ticket_no", "left").join(known, "ticket_no", "left").join(flown, "ticket_no", "left")
    return per_ticket.groupBy("passenger_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.coalesce(F.sum("legs"), F.lit(0)).alias("legs"),
        F.coalesce(F.sum("flown_legs"), F.lit(0)).alias("flown_legs"),
        F.sum("fare").cast("decimal(20,2)").alias("fare_total"),
        F.min("first").alias("first_departure"),
        F.max("last").alias("last_departure"),
    )


PASSENGER_TRAVEL_SUMMARY_SQL = """
WITH t AS (SELECT ticket_no, passenger_id FROM tickets WHERE passenger_id IS NOT NULL),
f AS (SELECT DISTINCT flight_id, scheduled_departure FROM flights),
k AS (SELECT t.passenger_id, count(*) AS legs, min(f.scheduled_departure) AS first_departure,
             max(f.scheduled_departure) AS last_departure
      FROM (SELECT DISTINCT ticket_no, flight_id FROM ticket_flights) l
      JOIN f ON l.flight_id = f.flight_id JOIN t ON l.ticket_no = t.ticket_no GROUP BY 1),
p AS (SELECT t.passenger_id, count(*) AS flown_legs FROM (SELECT DISTINCT ticket_no, flight_id FROM boarding_passes) b
      JOIN t ON b.ticket_no = t.ticket_no GROUP BY 1),
m AS (SELECT t.passenger_id, CAST(sum(tf.amount) AS DECIMAL(20,2)) AS fare_total FROM ticket_flights tf
      JOIN t ON tf.ticket_no = t.ticket_no GROUP BY 1),
c AS (SELECT passenger_id, count(*) AS tickets FROM t GROUP BY 1)
SELECT c.passenger_id, c.tickets, coalesce(k.legs, 0) AS legs, coalesce(p.flown_legs, 0) AS flown_legs, m.fare_total,
       k.first_departure AT TIME ZONE 'UTC' AS first_departure, k.last_departure AT TIME ZONE 'UTC' AS last_departure
FROM c LEFT JOIN k ON c.passenger_id = k.passenger_id LEFT JOIN p ON c.passenger_id = p.passenger_id
LEFT JOIN m ON c.passenger_id = m.passenger_id
"""
