"""Mart models: calendar, type 1 dimensions and the boardings fact."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.functions import (
    date_key,
    date_names,
    date_parts,
    date_series,
    is_weekend,
    json_text,
    minutes_between,
    month_key,
)
from tarmac.operators import insert_if_absent, lookup_key, upsert_scd1
from tarmac.operators.lookup import BROADCAST_MAX_ROWS, bounded_broadcast
from tarmac.session import stored
from tarmac.sources.tables import conform, truncate_reload
from tarmac.sources.warehouse import Warehouse

MART = "mart"

# The default calendar: 2016-01-01 plus 0 .. 365*5 days, i.e. 1,826 days
# ending 2020-12-30.
CALENDAR_START = dt.date(2016, 1, 1)
CALENDAR_DAYS = 365 * 5

# Declared columns and types of the boardings fact.
FACT_DDL = (
    "fact_id bigint, date_sk int, passenger_sk int, aircraft_sk int, departure_airport_sk int, "
    "arrival_airport_sk int, ticket_no string, flight_id bigint, flight_no string, "
    "fare_conditions string, boarding_no string, seat_no string, status string, "
    "amount decimal(10,2), scheduled_departure timestamp, actual_departure timestamp, "
    "departure_delay_minutes double, arrival_delay_minutes double, "
    "flight_duration_minutes double, load_timestamp timestamp"
)

FACT_COLUMNS = [
    "fact_id",
    "date_sk",
    "passenger_sk",
    "aircraft_sk",
    "departure_airport_sk",
    "arrival_airport_sk",
    "ticket_no",
    "flight_id",
    "flight_no",
    "fare_conditions",
    "boarding_no",
    "seat_no",
    "status",
    "amount",
    "scheduled_departure",
    "actual_departure",
    "departure_delay_minutes",
    "arrival_delay_minutes",
    "flight_duration_minutes",
    "load_timestamp",
]


# -- calendar ---------------------------------------------------------------------------------


def calendar(spark: SparkSession, start: dt.date = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """Nine-column calendar rows for ``start .. start + days``."""
    d = F.col("full_date")
    parts = date_parts(d)
    names = date_names(d)
    return date_series(spark, start, days).select(
        date_key(d).alias("date_sk"),
        d,
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        parts["day"].alias("day"),
        parts["day_of_week"].alias("day_of_week"),
        names["day_name"].alias("day_name"),
        names["month_name"].alias("month_name"),
        is_weekend(d).alias("is_weekend"),
    )


def dim_date(
    spark: SparkSession,
    existing: DataFrame | None,
    start: dt.date = CALENDAR_START,
    days: int = CALENDAR_DAYS,
) -> DataFrame:
    """The calendar dimension after adding the days it lacks; existing days stay."""
    return insert_if_absent(existing, calendar(spark, start, days), ["date_sk"])


# -- dimensions -------------------------------------------------------------------------------


def airport_batch(stg_airports: DataFrame) -> DataFrame:
    return stg_airports.select("airport_code", "airport_name", "city", "timezone")


def aircraft_batch(stg_aircrafts: DataFrame) -> DataFrame:
    return stg_aircrafts.select("aircraft_code", "model", "range")


def passenger_batch(stg_tickets: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One passenger row per ticket: name plus email and phone from contact JSON."""
    return stg_tickets.select(
        "passenger_id",
        "passenger_name",
        json_text("contact_data", "email").alias("email"),
        json_text("contact_data", "phone").alias("phone"),
        *keep,
    )


def dim_airport(
    existing: DataFrame | None, stg_airports: DataFrame, load_ts: dt.datetime, previous_max: int | None = None
) -> DataFrame:
    """Upsert name, city and time zone on ``airport_code``."""
    return upsert_scd1(
        existing, airport_batch(stg_airports), "airport_code", "airport_sk", load_ts, previous_max=previous_max
    )


def dim_aircraft(
    existing: DataFrame | None, stg_aircrafts: DataFrame, load_ts: dt.datetime, previous_max: int | None = None
) -> DataFrame:
    """Upsert model and range on ``aircraft_code``."""
    return upsert_scd1(
        existing, aircraft_batch(stg_aircrafts), "aircraft_code", "aircraft_sk", load_ts, previous_max=previous_max
    )


def dim_passenger(
    existing: DataFrame | None,
    stg_tickets: DataFrame,
    load_ts: dt.datetime,
    latest_ticket_wins: bool = False,
    previous_max: int | None = None,
) -> DataFrame:
    """Upsert name, email and phone on ``passenger_id``.

    Tickets are not deduplicated: by default a passenger on two tickets fails
    the load.  With ``latest_ticket_wins`` the ticket with the greatest
    ``ticket_no`` supplies the values instead.
    """
    attrs = ["passenger_name", "email", "phone"]
    if latest_ticket_wins:
        batch = passenger_batch(stg_tickets, keep=("ticket_no",))
        return upsert_scd1(
            existing,
            batch,
            "passenger_id",
            "passenger_sk",
            load_ts,
            order_by=["ticket_no"],
            attrs=attrs,
            previous_max=previous_max,
        )
    return upsert_scd1(
        existing, passenger_batch(stg_tickets), "passenger_id", "passenger_sk", load_ts, previous_max=previous_max
    )


# -- fact -------------------------------------------------------------------------------------


def join_flights(legs: DataFrame, flights: DataFrame) -> DataFrame:
    """Legs with their flight (inner join on ``flight_id``): legs of unknown flights drop out."""
    return legs.join(flights, "flight_id", "inner")


def join_tickets(legs: DataFrame, tickets: DataFrame) -> DataFrame:
    """Legs with their ticket's columns (left join on ``ticket_no``)."""
    return legs.join(tickets, "ticket_no", "left")


def join_boarding_passes(legs: DataFrame, passes: DataFrame, co_partition: bool = False) -> DataFrame:
    """Legs with their boarding passes (left join on ticket and flight).

    With ``co_partition`` both sides are hash-partitioned on ``ticket_no``
    alone, so a following join on ``ticket_no`` needs no further exchange of
    the legs.  Without it the planner is free to pick the join (a broadcast of
    the passes when they are small)."""
    if co_partition:
        legs, passes = legs.repartition("ticket_no"), passes.repartition("ticket_no")
    return legs.join(passes, ["ticket_no", "flight_id"], "left")


def lookup_passenger(df: DataFrame, dim_passenger_df: DataFrame) -> DataFrame:
    """Add ``passenger_sk`` by ``passenger_id``.

    The passenger dimension grows with tickets, so this is a shuffle join.
    Tickets without a passenger id (never matching) bypass it, so however
    many there are they never pile into one task."""
    return lookup_key(
        df, dim_passenger_df, "passenger_id", "passenger_id", "passenger_sk", "passenger_sk", bypass_nulls=True
    )


def lookup_aircraft(df: DataFrame, dim_aircraft_df: DataFrame, broadcast: bool = False) -> DataFrame:
    """Add ``aircraft_sk`` by ``aircraft_code``."""
    return lookup_key(df, dim_aircraft_df, "aircraft_code", "aircraft_code", "aircraft_sk", "aircraft_sk", broadcast)


def lookup_airports(df: DataFrame, dim_airport_df: DataFrame, broadcast: bool = False) -> DataFrame:
    """Add ``departure_airport_sk`` and ``arrival_airport_sk``: one dimension in two roles."""
    df = lookup_key(df, dim_airport_df, "departure_airport", "airport_code", "airport_sk", "departure_airport_sk", broadcast)
    return lookup_key(df, dim_airport_df, "arrival_airport", "airport_code", "airport_sk", "arrival_airport_sk", broadcast)


def leg_rows(
    legs: DataFrame,
    flights: DataFrame,
    tickets: DataFrame | None = None,
    passes: DataFrame | None = None,
) -> DataFrame:
    """Ticket legs joined to their flight, ticket and boarding passes.

    ``legs ⋈ flights`` (inner, on ``flight_id``: unknown flights drop out)
    ``⟕ tickets`` (on ``ticket_no``) ``⟕ passes`` (on ``ticket_no, flight_id``).
    Repeats on any side multiply, as in the plain SQL joins.

    Plan: when tickets are joined too, legs and passes are hash-partitioned on
    ``ticket_no`` alone, so the pass join and the ticket join run in the same
    stage after one shuffle of each input (ticket numbers are never hot).  The
    joined rows are then shuffled once on ``flight_id`` for the flight join,
    where AQE either broadcasts the flights (when their measured size is
    small) or splits the hot flight's partition (skew join).  Flight- and
    ticket-level lookups are done by the caller at that grain, before the legs
    are touched.
    """
    rows = legs if passes is None else join_boarding_passes(legs, passes, co_partition=tickets is not None)
    if tickets is not None:
        rows = join_tickets(rows, tickets)
    return join_flights(rows, flights)


def flights_with_keys(
    stg_flights: DataFrame,
    dim_aircraft_df: DataFrame,
    dim_airport_df: DataFrame,
    dim_rows: tuple[int | None, int | None] = (None, None),
) -> DataFrame:
    """Flights with aircraft and both airport surrogate keys, looked up at flight grain.

    Each of the two dimensions is broadcast only when its row count (given in
    ``dim_rows`` as recorded at write time, or else counted) is proven small."""
    aircraft = bounded_broadcast(dim_aircraft_df, BROADCAST_MAX_ROWS, dim_rows[0])
    airports = bounded_broadcast(dim_airport_df, BROADCAST_MAX_ROWS, dim_rows[1])
    return lookup_airports(lookup_aircraft(stg_flights, aircraft), airports)


def tickets_with_keys(stg_tickets: DataFrame, dim_passenger_df: DataFrame) -> DataFrame:
    """Ticket number to passenger surrogate key, looked up at ticket grain."""
    return lookup_passenger(stg_tickets.select("ticket_no", "passenger_id"), dim_passenger_df)


FLIGHT_FACT_COLUMNS = [
    "flight_id",
    "flight_no",
    "status",
    "scheduled_departure",
    "actual_departure",
    "actual_arrival",
    "departure_delay_minutes",
    "arrival_delay_minutes",
    "aircraft_code",
    "departure_airport",
    "arrival_airport",
]


def keyed_flights_and_tickets(
    stg_flights: DataFrame,
    stg_tickets: DataFrame,
    dim_passenger_df: DataFrame,
    dim_aircraft_df: DataFrame,
    dim_airport_df: DataFrame,
    small_dim_rows: tuple[int | None, int | None] = (None, None),
) -> tuple[DataFrame, DataFrame]:
    """The fact's flight side (with aircraft and airport keys) and ticket side
    (ticket number to passenger key), each looked up at its own grain."""
    flights = flights_with_keys(
        stg_flights.select(*FLIGHT_FACT_COLUMNS), dim_aircraft_df, dim_airport_df, small_dim_rows
    )
    return flights, tickets_with_keys(stg_tickets, dim_passenger_df)


def fact_from_keyed(
    stg_ticket_flights: DataFrame,
    flights_keyed: DataFrame,
    tickets_keyed: DataFrame,
    stg_boarding_passes: DataFrame,
    load_ts: dt.datetime,
    start_id: int = 0,
) -> DataFrame:
    """Fact rows for the given legs, from flight and ticket sides already keyed.

    What depends on the flight alone is computed once a flight, not once a leg."""
    flights_keyed = flights_keyed.select(
        "flight_id",
        "flight_no",
        "status",
        "scheduled_departure",
        "actual_departure",
        "departure_delay_minutes",
        "arrival_delay_minutes",
        minutes_between("actual_departure", "actual_arrival").alias("flight_duration_minutes"),
        date_key("scheduled_departure").alias("date_sk"),
        *[F.col(c).cast("int").alias(c) for c in ("aircraft_sk", "departure_airport_sk", "arrival_airport_sk")],
    )
    rows = leg_rows(
        stg_ticket_flights.select("ticket_no", "flight_id", "fare_conditions", "amount"),
        flights_keyed,
        tickets_keyed,
        stg_boarding_passes.select("ticket_no", "flight_id", "boarding_no", "seat_no"),
    )
    return rows.select(
        (F.lit(start_id).cast("bigint") + 1 + F.monotonically_increasing_id()).alias("fact_id"),
        "date_sk",
        F.col("passenger_sk").cast("int"),
        "aircraft_sk",
        "departure_airport_sk",
        "arrival_airport_sk",
        "ticket_no",
        "flight_id",
        "flight_no",
        "fare_conditions",
        F.col("boarding_no").cast("string").alias("boarding_no"),
        "seat_no",
        "status",
        F.col("amount").cast("decimal(10,2)").alias("amount"),
        "scheduled_departure",
        "actual_departure",
        "departure_delay_minutes",
        "arrival_delay_minutes",
        "flight_duration_minutes",
        F.lit(load_ts).cast("timestamp").alias("load_timestamp"),
    )


def fct_boardings(
    stg_ticket_flights: DataFrame,
    stg_flights: DataFrame,
    stg_tickets: DataFrame,
    stg_boarding_passes: DataFrame,
    dim_passenger_df: DataFrame,
    dim_aircraft_df: DataFrame,
    dim_airport_df: DataFrame,
    load_ts: dt.datetime,
    start_id: int = 0,
    small_dim_rows: tuple[int | None, int | None] = (None, None),
) -> DataFrame:
    """The 20-column boardings fact: one row per (leg, flight, ticket, pass) match.

    ``fact_id`` is ``start_id + 1 + monotonically_increasing_id()``: unique
    (each output partition owns a disjoint id range, and only one attempt of a
    task is ever committed), above the previous maximum, and free of any extra
    shuffle or pass over the data.  Values are otherwise open and sparse.
    ``small_dim_rows`` gives recorded row counts of the aircraft and airport
    dimensions, if known; they are broadcast only when proven small.
    """
    flights, tickets = keyed_flights_and_tickets(
        stg_flights, stg_tickets, dim_passenger_df, dim_aircraft_df, dim_airport_df, small_dim_rows
    )
    return fact_from_keyed(stg_ticket_flights, flights, tickets, stg_boarding_passes, load_ts, start_id)


# -- loads into the warehouse -----------------------------------------------------------------


def dim_date_load(
    spark: SparkSession, wh: Warehouse, start: dt.date = CALENDAR_START, days: int = CALENDAR_DAYS
) -> int:
    """Add missing calendar days to ``mart.dim_date``; returns its row count."""
    wh.create_layer(MART)
    staged = wh.stage(dim_date(spark, wh.read_or_none(MART, "dim_date"), start, days), MART, "dim_date")
    wh.publish(staged)
    return staged.rows


# Surrogate key column of each dimension.
DIM_KEYS = {"dim_airport": "airport_sk", "dim_aircraft": "aircraft_sk", "dim_passenger": "passenger_sk"}


def dimensions_load(
    spark: SparkSession, wh: Warehouse, load_ts: dt.datetime, latest_ticket_wins: bool = False
) -> DataFrame:
    """Upsert the airport, aircraft and passenger dimensions together.

    All three batches are checked for repeated keys before anything is written,
    all three new versions are written, and only then are they published in a
    single commit: either all three change or none.  Returns ``(table_name, rows)``.
    """
    wh.create_layer(MART)
    airports = wh.read("staging", "airports")
    aircrafts = wh.read("staging", "aircrafts")
    tickets = wh.read("staging", "tickets")
    # Each merge checks its batch for repeated keys before it is built, and all
    # three are built and written before any is published.  The three run as
    # concurrent Spark jobs.
    def merge(name: str, build):
        # The largest key was recorded when the previous version was written.
        return build(wh.read_or_none(MART, name), wh.metric(MART, name, f"max:{DIM_KEYS[name]}"))

    builds = {
        "dim_airport": lambda: merge("dim_airport", lambda old, top: dim_airport(old, airports, load_ts, top)),
        "dim_aircraft": lambda: merge("dim_aircraft", lambda old, top: dim_aircraft(old, aircrafts, load_ts, top)),
        "dim_passenger": lambda: merge(
            "dim_passenger", lambda old, top: dim_passenger(old, tickets, load_ts, latest_ticket_wins, top)
        ),
    }
    with ThreadPoolExecutor(max_workers=len(builds)) as pool:
        frames = {name: pool.submit(build) for name, build in builds.items()}
        errors = [f.exception() for f in frames.values() if f.exception() is not None]
        if errors:
            raise errors[0]
        writes = {
            name: pool.submit(wh.stage, f.result(), MART, name, (), [F.max(DIM_KEYS[name]).alias(f"max:{DIM_KEYS[name]}")])
            for name, f in frames.items()
        }
        staged = [w.result() for w in writes.values() if w.exception() is None]
        failed = [w.exception() for w in writes.values() if w.exception() is not None]
    if failed:
        wh.discard(*staged)
        raise failed[0]
    wh.publish(*staged)
    return spark.createDataFrame([(s.name, s.rows) for s in staged], "table_name string, rows bigint")


def dimension_load(wh: Warehouse, name: str, load_ts: dt.datetime, latest_ticket_wins: bool = False) -> int:
    """Merge one dimension from its staged table and publish it on its own; returns its rows.

    Use :func:`dimensions_load` when the three dimensions must change together."""
    sk = DIM_KEYS[name]
    existing = wh.read_or_none(MART, name)
    top = wh.metric(MART, name, f"max:{sk}")
    if name == "dim_airport":
        df = dim_airport(existing, wh.read("staging", "airports"), load_ts, top)
    elif name == "dim_aircraft":
        df = dim_aircraft(existing, wh.read("staging", "aircrafts"), load_ts, top)
    else:
        df = dim_passenger(existing, wh.read("staging", "tickets"), load_ts, latest_ticket_wins, top)
    wh.create_layer(MART)
    staged = wh.stage(df, MART, name, (), [F.max(sk).alias(f"max:{sk}")])
    wh.publish(staged)
    return staged.rows


FILES_PER_MONTH = 8


def last_fact_id(wh: Warehouse) -> int:
    """The largest ``fact_id`` given so far; a load without rows keeps the one before it."""
    recorded = wh.metric(MART, "fct_boardings", "max:fact_id")
    if recorded is not None:
        return int(recorded)
    previous = wh.read_or_none(MART, "fct_boardings")
    return 0 if previous is None else previous.agg(F.max("fact_id")).first()[0] or 0


def fact_frame(wh: Warehouse, load_ts: dt.datetime) -> DataFrame:
    """The fact rows for this run, from published staging and dimensions."""
    return fct_boardings(
        wh.read("staging", "ticket_flights"),
        wh.read("staging", "flights"),
        wh.read("staging", "tickets"),
        wh.read("staging", "boarding_passes"),
        wh.read(MART, "dim_passenger"),
        wh.read(MART, "dim_aircraft"),
        wh.read(MART, "dim_airport"),
        load_ts,
        start_id=last_fact_id(wh),
        small_dim_rows=(wh.rows(MART, "dim_aircraft"), wh.rows(MART, "dim_airport")),
    )


def fact_load(wh: Warehouse, load_ts: dt.datetime) -> int:
    """Replace all rows of ``mart.fct_boardings``; ids continue above the previous maximum."""
    staged = truncate_reload(
        fact_frame(wh, load_ts),
        wh,
        MART,
        "fct_boardings",
        StructType.fromDDL(FACT_DDL),
        metrics=[F.coalesce(F.max("fact_id"), F.lit(last_fact_id(wh))).alias("max:fact_id")],
    )
    return staged.rows


def _by_month(fact: DataFrame, last_id: int) -> DataFrame:
    """Fact rows dealt to tasks by ``month`` and numbered there, above ``last_id``."""
    ids = F.lit(last_id + 1).cast("bigint") + F.monotonically_increasing_id()
    dealt = fact.withColumn("month", month_key("scheduled_departure")).repartition("month", F.pmod(F.xxhash64("ticket_no"), F.lit(FILES_PER_MONTH)))
    return dealt.withColumn("fact_id", ids)


def fact_monthly_load(wh: Warehouse, load_ts: dt.datetime, name: str = "fct_boardings_monthly") -> DataFrame:
    """Write the fact partitioned by ``month`` (yyyymm of the UTC scheduled departure).

    The rows are dealt to tasks by month and a spread of the ticket number, so
    a month has a few files of even size and a hot flight is still spread over
    several tasks.  They are numbered after that, in the tasks that write them.  The new version replaces
    every partition at once; months absent from this load disappear.
    Returns ``(month, rows)`` read back from the published version.
    """
    staged = wh.stage(_by_month(fact_frame(wh, load_ts), last_fact_id(wh)), MART, name, partition_by=("month",))
    wh.publish(staged)
    return (
        wh.read(MART, name)
        .groupBy("month")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )


def _month_digests(fact: DataFrame, suffix: str) -> DataFrame:
    """Rows of each month, and a digest of them that doesn't depend on their order, ids or load time."""
    columns = [c for c in fact.columns if c not in ("fact_id", "load_timestamp")]
    missing = F.array(*(F.col(c).isNull() for c in columns))  # hashes skip nulls
    digest = [F.sum(F.xxhash64(F.lit(i), missing, *columns).cast("decimal(38,0)")) for i in range(2)]
    return fact.groupBy(month_key("scheduled_departure").alias("month")).agg(
        F.count(F.lit(1)).alias(f"rows_{suffix}"), F.struct(*digest).alias(f"digest_{suffix}")
    )


def fact_month_refresh(wh: Warehouse, load_ts: dt.datetime) -> DataFrame:
    """Bring ``mart.fct_boardings`` up to date, writing only the months whose rows changed.

    All changed months are published together; the stored rows of the others
    stay, ids and load time included.  Months that rows were appended to are
    written again.  A fact that isn't stored by month yet is
    written in full.  Returns ``(month, rows_before, rows_after, rewritten)``.
    """
    schema = StructType.fromDDL(FACT_DDL)
    stored_by_month = (wh.entry(MART, "fct_boardings") or {}).get("parts") is not None
    before = wh.read_or_none(MART, "fct_boardings")
    before = wh.spark.createDataFrame([], schema) if before is None else before
    after = stored(conform(fact_frame(wh, load_ts), schema), "fact")  # built once, for the digests and for writing
    same = F.col("digest_before").eqNullSafe(F.col("digest_after"))
    # One row per month, however large the fact is.
    months = (
        _month_digests(before, "before")
        .join(_month_digests(after, "after"), "month", "full")
        .select("month", F.coalesce("rows_before", F.lit(0)), F.coalesce("rows_after", F.lit(0)), (~same).alias("rewritten"))
        .collect()
    )
    added = wh.read_added(MART, "fct_boardings")
    if added is not None:  # rows appended since then move into their months
        grown = {r[0] for r in added.select(month_key("scheduled_departure")).distinct().collect()}
        months = [(r.month, r[1], r[2], r.rewritten or r.month in grown) for r in months]
    changed = [r[0] for r in months if r[3]] if stored_by_month else None
    if changed or changed is None:
        last_id = last_fact_id(wh)
        rows = after if changed is None else after.where(month_key("scheduled_departure").isin(changed))
        rows = _by_month(rows, last_id)
        top = F.coalesce(F.max("fact_id"), F.lit(last_id)).alias("max:fact_id")
        wh.replace_parts(rows, MART, "fct_boardings", "month", changed, sum(r[2] for r in months), [top])
    return wh.spark.createDataFrame(months, "month int, rows_before bigint, rows_after bigint, rewritten boolean")


def lookup_misses(fact: DataFrame, dim_date_df: DataFrame) -> DataFrame:
    """One row counting fact rows with no pass, failed lookups, or a date outside the calendar."""
    # A calendar holds one row per day of its range: bounded by its parameters, not by the data.
    cal = F.broadcast(dim_date_df.select("date_sk", F.lit(True).alias("_in_calendar")))
    rows = fact.join(cal, "date_sk", "left")
    return rows.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(F.col("boarding_no").isNull()).alias("no_pass"),
        F.count_if(F.col("passenger_sk").isNull()).alias("no_passenger"),
        F.count_if(F.col("aircraft_sk").isNull()).alias("no_aircraft"),
        F.count_if(F.col("departure_airport_sk").isNull()).alias("no_departure_airport"),
        F.count_if(F.col("arrival_airport_sk").isNull()).alias("no_arrival_airport"),
        F.count_if(F.col("_in_calendar").isNull()).alias("outside_calendar"),
    )
