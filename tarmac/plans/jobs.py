"""Runnable jobs: each takes a Spark session and the folder of source tables.

A source folder holds one ``{table}.parquet`` per airline table.  Jobs that
publish tables write into a new warehouse under the session's shared folder
(``spark.checkpoint.dir``) and return what they published, read back.
Reports only read and return a DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import upper_trim
from tarmac.operators.similar import one_edit_apart
from tarmac.plans import audience, history, journeys, mart, refresh, reports
from tarmac.plans.staging import STAGING, STAGING_MODELS, staging_build as _staging_build
from tarmac.session import configure, scratch_path, stored
from tarmac.sources.raw import RAW, raw_full_refresh, raw_ingest_all as _raw_ingest_all, raw_prepare
from tarmac.sources.scan import FileSource
from tarmac.sources.schemas import SOURCE_TABLES
from tarmac.sources.tables import conform, replace_table
from tarmac.sources.warehouse import Warehouse

def read_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The eight source tables, read lazily with their declared schemas."""
    src = FileSource(source_dir)
    return {name: src.read(spark, name, c.schema) for name, c in SOURCE_TABLES.items()}


def new_warehouse(spark: SparkSession, purpose: str = "warehouse") -> Warehouse:
    """An empty warehouse in a new folder under the shared folder."""
    return Warehouse(spark, scratch_path(spark, purpose))


def _now(load_ts: dt.datetime | None) -> dt.datetime:
    return load_ts or dt.datetime.now(dt.timezone.utc)


def report_job(report: Callable[[dict[str, DataFrame]], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """Turn a report over source tables into a job over a source folder."""

    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        configure(spark)
        return report(read_sources(spark, source_dir))

    job.__name__ = report.__name__
    job.__qualname__ = report.__name__
    job.__doc__ = report.__doc__
    return job


# -- reports ----------------------------------------------------------------------------------

leg_fare_delay = report_job(reports.leg_fare_delay)
daily_revenue = report_job(reports.daily_revenue)
route_revenue = report_job(reports.route_revenue)
approx_passengers_by_route = report_job(reports.approx_passengers_by_route)
fare_class_mix = report_job(reports.fare_class_mix)
weekend_revenue = report_job(reports.weekend_revenue)
monthly_passengers = report_job(reports.monthly_passengers)
top_routes_by_month = report_job(reports.top_routes_by_month)
fare_by_booking_lead = report_job(reports.fare_by_booking_lead)
on_time_performance = report_job(reports.on_time_performance)
delay_by_aircraft = report_job(reports.delay_by_aircraft)
median_delay_by_route = report_job(reports.median_delay_by_route)
route_duration_stats = report_job(reports.route_duration_stats)
aircraft_utilisation = report_job(reports.aircraft_utilisation)
cancellation_rate_by_route = report_job(reports.cancellation_rate_by_route)
status_normalisation_profile = report_job(reports.status_normalisation_profile)
flight_time_anomalies = report_job(reports.flight_time_anomalies)
approx_delay_quantiles = report_job(reports.approx_delay_quantiles)
no_show_by_flight = report_job(reports.no_show_by_flight)
seat_load_factor = report_job(reports.seat_load_factor)
seat_conflicts = report_job(reports.seat_conflicts)
airport_traffic = report_job(reports.airport_traffic)
frequent_passengers = report_job(reports.frequent_passengers)
ticket_itineraries = report_job(reports.ticket_itineraries)
connection_layovers = report_job(reports.connection_layovers)
booking_lead_time = report_job(reports.booking_lead_time)
booking_total_reconciliation = report_job(reports.booking_total_reconciliation)
passenger_contacts = report_job(reports.passenger_contacts)
tickets_unknown_booking = report_job(reports.tickets_unknown_booking)
passes_without_leg = report_job(reports.passes_without_leg)
hot_flight_keys = report_job(reports.hot_flight_keys)
flight_surrogate_keys = report_job(reports.flight_surrogate_keys)
raw_not_null_violations = report_job(reports.raw_not_null_violations)
unique_key_violations = report_job(reports.unique_key_violations)
repeated_rows_report = report_job(reports.repeated_rows_report)
fact_fanout_audit = report_job(reports.fact_fanout_audit)
route_monthly_load_factor = report_job(reports.route_monthly_load_factor)
passenger_travel_summary = report_job(reports.passenger_travel_summary)
journey_market_revenue = report_job(reports.journey_market_revenue)
passenger_identity_groups = report_job(reports.passenger_identity_groups)


def required_column_nulls_staged(spark: SparkSession, source_dir: str, load_ts: dt.datetime | None = None) -> DataFrame:
    """NULL counts of the natural keys after the staging projections."""
    configure(spark)
    src = read_sources(spark, source_dir)
    ts = _now(load_ts)
    staged = {name: STAGING_MODELS[name](src[name], ts) for name in ("airports", "aircrafts", "tickets", "flights")}
    return reports.required_column_nulls_staged(staged)


def leg_reference_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine legs with a missing flight or ticket into a table and return it."""
    configure(spark)
    wh = new_warehouse(spark)
    wh.replace(reports.leg_reference_gaps(read_sources(spark, source_dir)), "quarantine", "ticket_flights")
    return wh.read("quarantine", "ticket_flights")


# -- raw layer --------------------------------------------------------------------------------


def raw_copy(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Replace ``raw.table`` in a new warehouse with the source snapshot and read it back."""
    configure(spark)
    wh = new_warehouse(spark)
    raw_full_refresh(spark, FileSource(source_dir), table, wh)
    return wh.read(RAW, table)


def raw_copy_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace raw.flights with the source snapshot; the published copy."""
    return raw_copy(spark, source_dir, "flights")


def raw_copy_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace raw.airports with the source snapshot; the published copy."""
    return raw_copy(spark, source_dir, "airports")


def raw_copy_aircrafts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace raw.aircrafts with the source snapshot; the published copy."""
    return raw_copy(spark, source_dir, "aircrafts")


def raw_copy_seats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace raw.seats with the source snapshot; the published copy."""
    return raw_copy(spark, source_dir, "seats")


def raw_copy_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace raw.bookings with the source snapshot; the published copy."""
    return raw_copy(spark, source_dir, "bookings")


def raw_copy_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace raw.tickets with the source snapshot; the published copy."""
    return raw_copy(spark, source_dir, "tickets")


def raw_copy_ticket_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace raw.ticket_flights with the source snapshot; the published copy."""
    return raw_copy(spark, source_dir, "ticket_flights")


def raw_copy_boarding_passes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace raw.boarding_passes with the source snapshot; the published copy."""
    return raw_copy(spark, source_dir, "boarding_passes")


def raw_ingest_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy all eight source tables into a new raw layer; rows copied per table."""
    configure(spark)
    return _raw_ingest_all(spark, FileSource(source_dir), new_warehouse(spark))


# -- staging ----------------------------------------------------------------------------------


def stage_table(spark: SparkSession, source_dir: str, table: str, load_ts: dt.datetime | None = None) -> DataFrame:
    """Write ``staging.table`` from the source snapshot in a new warehouse and read it back."""
    configure(spark)
    wh = new_warehouse(spark)
    raw = raw_prepare(spark, FileSource(source_dir), table)
    wh.replace(STAGING_MODELS[table](raw, _now(load_ts)), STAGING, table)
    return wh.read(STAGING, table)


def stg_flights(spark: SparkSession, source_dir: str, load_ts: dt.datetime | None = None) -> DataFrame:
    """Write staging.flights from the source snapshot; the published table."""
    return stage_table(spark, source_dir, "flights", load_ts)


def stg_airports(spark: SparkSession, source_dir: str, load_ts: dt.datetime | None = None) -> DataFrame:
    """Write staging.airports from the source snapshot; the published table."""
    return stage_table(spark, source_dir, "airports", load_ts)


def stg_aircrafts(spark: SparkSession, source_dir: str, load_ts: dt.datetime | None = None) -> DataFrame:
    """Write staging.aircrafts from the source snapshot; the published table."""
    return stage_table(spark, source_dir, "aircrafts", load_ts)


def stg_tickets(spark: SparkSession, source_dir: str, load_ts: dt.datetime | None = None) -> DataFrame:
    """Write staging.tickets from the source snapshot; the published table."""
    return stage_table(spark, source_dir, "tickets", load_ts)


def stg_bookings(spark: SparkSession, source_dir: str, load_ts: dt.datetime | None = None) -> DataFrame:
    """Write staging.bookings from the source snapshot; the published table."""
    return stage_table(spark, source_dir, "bookings", load_ts)


def stg_ticket_flights(spark: SparkSession, source_dir: str, load_ts: dt.datetime | None = None) -> DataFrame:
    """Write staging.ticket_flights from the source snapshot; the published table."""
    return stage_table(spark, source_dir, "ticket_flights", load_ts)


def stg_boarding_passes(spark: SparkSession, source_dir: str, load_ts: dt.datetime | None = None) -> DataFrame:
    """Write staging.boarding_passes from the source snapshot; the published table."""
    return stage_table(spark, source_dir, "boarding_passes", load_ts)


def staging_build(spark: SparkSession, source_dir: str, load_ts: dt.datetime | None = None) -> DataFrame:
    """Refresh raw, then rebuild all seven staging tables; rows per staging table."""
    configure(spark)
    wh = new_warehouse(spark)
    _raw_ingest_all(spark, FileSource(source_dir), wh, tables=list(STAGING_MODELS))
    return _staging_build(spark, wh, _now(load_ts))


# -- mart -------------------------------------------------------------------------------------


def dim_date_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the days that an earlier calendar, the table ``calendar_days``, lacks; the published calendar dimension."""
    configure(spark)
    wh = new_warehouse(spark)
    earlier = spark.read.parquet(f"{source_dir}/calendar_days.parquet")
    replace_table(conform(earlier, mart.calendar(spark).schema), wh, mart.MART, "dim_date")
    mart.dim_date_load(spark, wh)
    return wh.read(mart.MART, "dim_date")


def _dimension_job(spark, source_dir, table, name, load_ts, wh=None, latest_ticket_wins=False) -> DataFrame:
    configure(spark)
    wh = wh or new_warehouse(spark)
    wh.replace(STAGING_MODELS[table](raw_prepare(spark, FileSource(source_dir), table), _now(load_ts)), "staging", table)
    mart.dimension_load(wh, name, _now(load_ts), latest_ticket_wins)
    return wh.read(mart.MART, name)


def dim_airport_upsert(spark: SparkSession, source_dir: str, load_ts: dt.datetime | None = None, wh: Warehouse | None = None) -> DataFrame:
    """Merge staged airports into the airport dimension of ``wh`` (by default a new warehouse)."""
    return _dimension_job(spark, source_dir, "airports", "dim_airport", load_ts, wh)


def dim_aircraft_upsert(spark: SparkSession, source_dir: str, load_ts: dt.datetime | None = None, wh: Warehouse | None = None) -> DataFrame:
    """Merge staged aircrafts into the aircraft dimension of ``wh`` (by default a new warehouse)."""
    return _dimension_job(spark, source_dir, "aircrafts", "dim_aircraft", load_ts, wh)


def dim_passenger_upsert(spark: SparkSession, source_dir: str, load_ts: dt.datetime | None = None, wh: Warehouse | None = None) -> DataFrame:
    """Merge staged tickets into the passenger dimension; a passenger on two tickets fails it."""
    return _dimension_job(spark, source_dir, "tickets", "dim_passenger", load_ts, wh)


def dim_passenger_upsert_ordered(spark: SparkSession, source_dir: str, load_ts: dt.datetime | None = None, wh: Warehouse | None = None) -> DataFrame:
    """Merge staged tickets into the passenger dimension, the latest ticket winning per passenger."""
    return _dimension_job(spark, source_dir, "tickets", "dim_passenger", load_ts, wh, latest_ticket_wins=True)


def warehouse_retention(spark: SparkSession, source_dir: str, keep: int = 1) -> DataFrame:
    """Refresh twice, remove what the second refresh superseded, and compare the
    published rows of each table with the rows left in storage."""
    configure(spark)
    wh = new_warehouse(spark)
    first = dt.datetime.now(dt.timezone.utc)
    for load_ts in (first, first + dt.timedelta(days=1)):
        tables = refresh.warehouse_refresh(spark, FileSource(source_dir), wh, load_ts).collect()
    wh.remove_superseded(keep)
    rows = []
    for r in tables:
        left = spark.read.parquet(f"{wh.root}/{r.layer}/{r.table_name}/v-*").count()
        rows.append((r.layer, r.table_name, wh.read(r.layer, r.table_name).count(), left))
    return spark.createDataFrame(rows, "layer string, table_name string, rows bigint, stored_rows bigint")


def _through_staging(spark: SparkSession, source_dir: str, load_ts: dt.datetime) -> Warehouse:
    wh = new_warehouse(spark)
    _raw_ingest_all(spark, FileSource(source_dir), wh, tables=list(STAGING_MODELS))
    _staging_build(spark, wh, load_ts)
    return wh


def dimensions_load(spark: SparkSession, source_dir: str, load_ts: dt.datetime | None = None) -> DataFrame:
    """Raw and staging, then the three dimensions published together; rows per dimension."""
    configure(spark)
    ts = _now(load_ts)
    return mart.dimensions_load(spark, _through_staging(spark, source_dir, ts), ts)


def _refreshed(spark: SparkSession, source_dir: str, load_ts: dt.datetime | None) -> Warehouse:
    configure(spark)
    wh = new_warehouse(spark)
    refresh.warehouse_refresh(spark, FileSource(source_dir), wh, _now(load_ts))
    return wh


def fct_boardings_load(spark: SparkSession, source_dir: str, load_ts: dt.datetime | None = None) -> DataFrame:
    """A full refresh; returns the published boardings fact."""
    return _refreshed(spark, source_dir, load_ts).read(mart.MART, "fct_boardings")


def warehouse_refresh(spark: SparkSession, source_dir: str, load_ts: dt.datetime | None = None) -> DataFrame:
    """The daily refresh into a new warehouse; rows per written table."""
    return refresh.table_counts(spark, _refreshed(spark, source_dir, load_ts))


def warehouse_rerun(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two refreshes of one source; mart row counts after each."""
    configure(spark)
    first = dt.datetime.now(dt.timezone.utc)
    second = first + dt.timedelta(days=1)
    return refresh.warehouse_rerun(spark, FileSource(source_dir), new_warehouse(spark), first, second)


def mart_constraint_check(spark: SparkSession, source_dir: str, load_ts: dt.datetime | None = None) -> DataFrame:
    """A full refresh, then the mart's key violations (none when correct)."""
    return refresh.mart_constraint_check(_refreshed(spark, source_dir, load_ts))


def fact_lookup_misses(spark: SparkSession, source_dir: str, load_ts: dt.datetime | None = None) -> DataFrame:
    """A full refresh, then counts of fact rows whose lookups failed."""
    wh = _refreshed(spark, source_dir, load_ts)
    return mart.lookup_misses(wh.read(mart.MART, "fct_boardings"), wh.read(mart.MART, "dim_date"))


def fact_monthly_partitions(spark: SparkSession, source_dir: str, load_ts: dt.datetime | None = None) -> DataFrame:
    """Build the fact and write it partitioned by month; rows per month written."""
    configure(spark)
    ts = _now(load_ts)
    wh = _through_staging(spark, source_dir, ts)
    mart.dim_date_load(spark, wh)
    mart.dimensions_load(spark, wh, ts)
    return mart.fact_monthly_load(wh, ts)


def airport_earliest_arrival(spark: SparkSession, source_dir: str) -> DataFrame:
    """How early one can reach every airport from every other, changing planes as often as needed."""
    configure(spark)
    return journeys.earliest_arrivals(read_sources(spark, source_dir)["flights"])


def passenger_history(spark: SparkSession, source_dir: str, then: str = "2019-01-01") -> DataFrame:
    """Load passengers' contact data as stated before the day ``then``, then the rest; every version with its legs."""
    configure(spark)
    t, wh = read_sources(spark, source_dir), new_warehouse(spark)
    statements = history.contact_statements(t["tickets"], t["bookings"])
    early = F.col("stated_at") < F.lit(then).cast("timestamp")
    for batch in (statements.where(early), statements.where(~early)):
        versions = history.load_history(wh, batch)
    return history.legs_by_version(versions, t["tickets"], t["ticket_flights"], t["flights"])


def route_passengers_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct passengers per route and month, quarter and year, from stored daily summaries."""
    configure(spark)
    t = read_sources(spark, source_dir)
    daily = audience.store_summaries(new_warehouse(spark), t["ticket_flights"], t["flights"], t["tickets"])
    return audience.passengers_by_period(daily)


def passenger_name_typos(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passenger names that differ by one typing error, with the tickets of each."""
    configure(spark)
    names = read_sources(spark, source_dir)["tickets"].groupBy(upper_trim("passenger_name").alias("name")).agg(F.count("*").alias("tickets"))
    names = stored(names, "names")
    pairs = one_edit_apart(names, "name").withColumnsRenamed({"a": "name", "b": "other_name"})
    others = names.withColumnsRenamed({"name": "other_name", "tickets": "other_tickets"})
    return pairs.join(names, "name").join(others, "other_name").select("name", "other_name", "tickets", "other_tickets")


def stored_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh twice, then list as a new session what each table has in storage and what may be deleted."""
    configure(spark)
    wh = new_warehouse(spark)
    first = dt.datetime.now(dt.timezone.utc)
    for load_ts in (first, first + dt.timedelta(days=1)):
        refresh.warehouse_refresh(spark, FileSource(source_dir), wh, load_ts)
    return Warehouse(spark, wh.root).versions()
