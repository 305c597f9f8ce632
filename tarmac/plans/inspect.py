"""Inspection jobs: one library operator applied to the airline source tables.

Each takes ``(spark, source_dir)`` like the other jobs and returns what the
operator produces on the whole table, so its behaviour can be checked on real
data.  Where plain SQL states the same result, a ``*_SQL`` constant follows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import functions as fn
from tarmac import operators as ops
from tarmac.plans import mart
from tarmac.plans.jobs import new_warehouse, read_sources
from tarmac.plans.staging import stg_aircrafts, stg_airports, stg_tickets
from tarmac.session import configure
from tarmac.sources.raw import raw_conform_types as _conform, raw_json_columns as _json_columns
from tarmac.sources.scan import FileSource, source_scan as _scan
from tarmac.sources.schemas import FLIGHTS, TICKETS
from tarmac.sources.tables import replace_table as _replace

STAMP = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    configure(spark)
    return read_sources(spark, source_dir)


# -- sources and writes -----------------------------------------------------------------------


def source_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """All rows and columns of the largest source table, in source order."""
    configure(spark)
    return _scan(spark, FileSource(source_dir), "ticket_flights")


SOURCE_SCAN_SQL = "SELECT * FROM ticket_flights"


def raw_conform_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights as discovered in the source, converted to raw types."""
    configure(spark)
    return _conform(_scan(spark, FileSource(source_dir), "flights"), FLIGHTS)


RAW_CONFORM_TYPES_SQL = """
SELECT flight_id, flight_no, scheduled_departure AT TIME ZONE 'UTC' AS scheduled_departure,
       scheduled_arrival AT TIME ZONE 'UTC' AS scheduled_arrival, actual_departure AT TIME ZONE 'UTC' AS actual_departure,
       actual_arrival AT TIME ZONE 'UTC' AS actual_arrival, status, aircraft_code, departure_airport, arrival_airport
FROM flights
"""


def raw_json_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets with contact data validated and re-rendered as JSON text."""
    configure(spark)
    return _json_columns(_scan(spark, FileSource(source_dir), "tickets", TICKETS.schema), TICKETS.json_columns)


def replace_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seats written as a new table of a new warehouse and read back."""
    src = _sources(spark, source_dir)
    wh = new_warehouse(spark)
    _replace(src["seats"], wh, "raw", "seats")
    return wh.read("raw", "seats")


REPLACE_TABLE_SQL = "SELECT * FROM seats"


# -- keyed writes -----------------------------------------------------------------------------


def insert_if_absent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings inserted by ``book_ref`` twice over: repeats collapse, the second pass adds nothing."""
    bookings = _sources(spark, source_dir)["bookings"]
    once = ops.insert_if_absent(None, bookings, ["book_ref"])
    return ops.insert_if_absent(once, bookings, ["book_ref"])


INSERT_IF_ABSENT_SQL = """
SELECT DISTINCT book_ref, book_date AT TIME ZONE 'UTC' AS book_date, total_amount FROM bookings
"""


def unique_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket legs whose (ticket_no, flight_id) occurs on more than one row."""
    return ops.unique_key_check(_sources(spark, source_dir)["ticket_flights"], ["ticket_no", "flight_id"])


UNIQUE_KEY_CHECK_SQL = """
SELECT ticket_no, flight_id, count(*) AS rows FROM ticket_flights
WHERE ticket_no IS NOT NULL AND flight_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""


def audit_stamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings with a load stamp."""
    return ops.audit_stamp(_sources(spark, source_dir)["bookings"], STAMP)


# -- joins and lookups ------------------------------------------------------------------------


def join_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket legs with their flight; legs of unknown flights drop out."""
    t = _sources(spark, source_dir)
    return mart.join_flights(t["ticket_flights"], t["flights"].select("flight_id", "flight_no", "status"))


JOIN_FLIGHTS_SQL = """
SELECT tf.flight_id, tf.ticket_no, tf.fare_conditions, tf.amount, f.flight_no, f.status
FROM ticket_flights tf JOIN flights f ON tf.flight_id = f.flight_id
"""


def join_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket legs with their ticket's passenger; unknown tickets give NULLs."""
    t = _sources(spark, source_dir)
    return mart.join_tickets(t["ticket_flights"], t["tickets"].select("ticket_no", "passenger_id"))


JOIN_TICKETS_SQL = """
SELECT tf.ticket_no, tf.flight_id, tf.fare_conditions, tf.amount, t.passenger_id
FROM ticket_flights tf LEFT JOIN tickets t ON tf.ticket_no = t.ticket_no
"""


def join_boarding_passes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket legs with their boarding passes; unboarded legs get NULLs, two passes give two rows."""
    t = _sources(spark, source_dir)
    return mart.join_boarding_passes(t["ticket_flights"], t["boarding_passes"])


JOIN_BOARDING_PASSES_SQL = """
SELECT tf.ticket_no, tf.flight_id, tf.fare_conditions, tf.amount, bp.boarding_no, bp.seat_no
FROM ticket_flights tf LEFT JOIN boarding_passes bp ON tf.ticket_no = bp.ticket_no AND tf.flight_id = bp.flight_id
"""


def lookup_passenger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets with the passenger key of a first-loaded passenger dimension."""
    t = _sources(spark, source_dir)
    staged = stg_tickets(t["tickets"], STAMP)
    dim = mart.dim_passenger(None, staged, STAMP)
    return mart.lookup_passenger(t["tickets"].select("ticket_no", "passenger_id"), dim)


def lookup_aircraft(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights with the aircraft key of an aircraft dimension first loaded in the order of its codes."""
    t = _sources(spark, source_dir)
    dim = mart.dim_aircraft(None, stg_aircrafts(t["aircrafts"].orderBy("aircraft_code"), STAMP), STAMP)
    return mart.lookup_aircraft(t["flights"].select("flight_id", "aircraft_code"), dim)


LOOKUP_AIRCRAFT_SQL = """
WITH d AS (SELECT aircraft_code, CAST(row_number() OVER (ORDER BY aircraft_code) AS INTEGER) AS aircraft_sk FROM aircrafts)
SELECT f.flight_id, f.aircraft_code, d.aircraft_sk FROM flights f LEFT JOIN d ON f.aircraft_code = d.aircraft_code
"""


def lookup_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights with departure and arrival keys of an airport dimension first loaded in the order of its codes."""
    t = _sources(spark, source_dir)
    dim = mart.dim_airport(None, stg_airports(t["airports"].orderBy("airport_code"), STAMP), STAMP)
    return mart.lookup_airports(t["flights"].select("flight_id", "departure_airport", "arrival_airport"), dim)


LOOKUP_AIRPORTS_SQL = """
WITH d AS (SELECT airport_code, CAST(row_number() OVER (ORDER BY airport_code) AS INTEGER) AS airport_sk FROM airports)
SELECT f.flight_id, f.departure_airport, f.arrival_airport, dep.airport_sk AS departure_airport_sk,
       arr.airport_sk AS arrival_airport_sk
FROM flights f LEFT JOIN d dep ON f.departure_airport = dep.airport_code
LEFT JOIN d arr ON f.arrival_airport = arr.airport_code
"""


def group_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """The distinct (raw) routes flown."""
    return fn.group_distinct(_sources(spark, source_dir)["flights"], ["departure_airport", "arrival_airport"])


GROUP_DISTINCT_SQL = "SELECT DISTINCT departure_airport, arrival_airport FROM flights"


# -- column functions -------------------------------------------------------------------------


def trim_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airport names and cities without leading and trailing spaces."""
    airports = _sources(spark, source_dir)["airports"]
    return airports.select("airport_code", fn.trim_text("airport_name").alias("airport_name"), fn.trim_text("city").alias("city"))


TRIM_TEXT_SQL = "SELECT airport_code, trim(airport_name) AS airport_name, trim(city) AS city FROM airports"


def upper_trim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flight statuses trimmed of spaces and upper-cased."""
    flights = _sources(spark, source_dir)["flights"]
    return flights.select("flight_id", "status", fn.upper_trim("status").alias("normalised"))


UPPER_TRIM_SQL = "SELECT flight_id, status, upper(trim(status)) AS normalised FROM flights"


def to_instant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booking times typed as instants."""
    bookings = _sources(spark, source_dir)["bookings"]
    return bookings.select("book_ref", fn.to_instant("book_date").alias("book_date"))


TO_INSTANT_SQL = "SELECT book_ref, book_date AT TIME ZONE 'UTC' AS book_date FROM bookings"


def minutes_between(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departure delay and block time of every flight row in fractional minutes."""
    flights = _sources(spark, source_dir)["flights"]
    return flights.select(
        "flight_id",
        fn.minutes_between("scheduled_departure", "actual_departure").alias("departure_delay_minutes"),
        fn.minutes_between("actual_departure", "actual_arrival").alias("flight_duration_minutes"),
    )


MINUTES_BETWEEN_SQL = """
SELECT flight_id, (epoch_us(actual_departure) - epoch_us(scheduled_departure)) / 60e6 AS departure_delay_minutes,
       (epoch_us(actual_arrival) - epoch_us(actual_departure)) / 60e6 AS flight_duration_minutes
FROM flights
"""


def to_money(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leg fares rounded to cents as decimal(10,2)."""
    legs = _sources(spark, source_dir)["ticket_flights"]
    return legs.select("ticket_no", "flight_id", fn.to_money("amount").alias("amount"))


TO_MONEY_SQL = "SELECT ticket_no, flight_id, CAST(amount AS DECIMAL(10,2)) AS amount FROM ticket_flights"


def to_json_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket contact data typed as JSON values (variant)."""
    tickets = _sources(spark, source_dir)["tickets"]
    return tickets.select("ticket_no", fn.to_json_value("contact_data").alias("contact_data"))


def localized_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aircraft models resolved to their English label where they are JSON."""
    aircrafts = _sources(spark, source_dir)["aircrafts"]
    return aircrafts.select("aircraft_code", "model", fn.localized_label("model").alias("label"))


def date_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each flight row's UTC departure date as yyyymmdd."""
    flights = _sources(spark, source_dir)["flights"]
    return flights.select("flight_id", fn.date_key("scheduled_departure").alias("date_sk"))


DATE_KEY_SQL = """
SELECT flight_id, CAST(strftime(scheduled_departure AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER) AS date_sk FROM flights
"""


def date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar parts, padded names and weekend flag of each distinct departure date."""
    flights = _sources(spark, source_dir)["flights"]
    days = flights.select(F.to_date("scheduled_departure").alias("d")).distinct()
    parts, names = fn.date_parts("d"), fn.date_names("d")
    return days.select(
        "d",
        *[c.alias(n) for n, c in parts.items()],
        *[c.alias(n) for n, c in names.items()],
        fn.is_weekend("d").alias("is_weekend"),
    )


DATE_PARTS_SQL = """
WITH d AS (SELECT DISTINCT CAST(scheduled_departure AT TIME ZONE 'UTC' AS DATE) AS d FROM flights)
SELECT d, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(isodow(d) AS INTEGER) AS day_of_week, rpad(strftime(d, '%A'), 9, ' ') AS day_name,
       rpad(strftime(d, '%B'), 9, ' ') AS month_name, isodow(d) IN (6, 7) AS is_weekend
FROM d
"""
