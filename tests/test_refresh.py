"""The daily refresh end to end: counts, fact semantics, reruns and restarts."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tarmac.plans import jobs, mart, reports
from tarmac.plans.jobs import new_warehouse
from tarmac.plans.mart import fact_load, last_fact_id, lookup_misses
from tarmac.plans.refresh import MART_KEYS, fact_refresh, mart_constraint_check, table_counts, warehouse_refresh
from tarmac.sources.scan import FileSource, SourceError
from tests.conftest import data_dir

T1 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)

# The fact as plain SQL over the source tables, with surrogate keys replaced by
# the natural keys they stand for (present in the dimension or not).
FACT_SQL = """
SELECT CAST(strftime(f.scheduled_departure AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER) AS date_sk,
       CASE WHEN t.passenger_id IS NOT NULL THEN t.passenger_id END AS passenger_id,
       (SELECT a.aircraft_code FROM aircrafts a WHERE a.aircraft_code = f.aircraft_code) AS aircraft_code,
       (SELECT a.airport_code FROM airports a WHERE a.airport_code = f.departure_airport) AS dep,
       (SELECT a.airport_code FROM airports a WHERE a.airport_code = f.arrival_airport) AS arr,
       tf.ticket_no, f.flight_id, f.flight_no, tf.fare_conditions, CAST(bp.boarding_no AS VARCHAR) AS boarding_no,
       bp.seat_no, upper(trim(f.status)) AS status, CAST(tf.amount AS DECIMAL(10,2)) AS amount,
       f.scheduled_departure, f.actual_departure,
       (epoch_us(f.actual_departure) - epoch_us(f.scheduled_departure)) / 60e6,
       (epoch_us(f.actual_arrival) - epoch_us(f.scheduled_arrival)) / 60e6,
       (epoch_us(f.actual_arrival) - epoch_us(f.actual_departure)) / 60e6
FROM ticket_flights tf JOIN flights f ON tf.flight_id = f.flight_id
LEFT JOIN tickets t ON tf.ticket_no = t.ticket_no
LEFT JOIN boarding_passes bp ON tf.ticket_no = bp.ticket_no AND tf.flight_id = bp.flight_id
"""


def _without_id_and_stamp(rows):
    return sorted((tuple(x for i, x in enumerate(r) if i not in (0, 19)) for r in rows), key=repr)


class _Stops:
    def __init__(self, inner, table):
        self.inner, self.table = inner, table

    def read(self, spark, table, schema=None):
        if table == self.table:
            raise SourceError("stopped")
        return self.inner.read(spark, table, schema)


@pytest.mark.parametrize("table", ["seats", "tickets"])
def test_no_staging_table_changes_when_a_raw_copy_fails(spark, table):
    class Broken(FileSource):
        def read(self, spark, name, schema=None):
            if name == table:
                raise SourceError(f"{table} is gone")
            return super().read(spark, name, schema)

    wh = new_warehouse(spark)
    with pytest.raises(SourceError, match=f"{table} is gone"):
        warehouse_refresh(spark, Broken(data_dir("sf0.001")), wh, T1)
    assert not [t for t in wh.tables() if t.startswith("staging.")]


def test_removal_leaves_what_is_published_and_later_loads_go_on(spark):
    source, wh = FileSource(data_dir("sf0.001")), new_warehouse(spark)
    for ts in (T1, T1 + dt.timedelta(days=1)):
        warehouse_refresh(spark, source, wh, ts)
    before = {t: wh.read(*t.split(".")).count() for t in wh.tables()}
    keys = {r.passenger_id: r.passenger_sk for r in wh.read("mart", "dim_passenger").where("passenger_id is not null").collect()}
    top = wh.metric("mart", "fct_boardings", "max:fact_id")
    assert wh.remove_superseded() and not wh.remove_superseded()
    assert {t: wh.read(*t.split(".")).count() for t in wh.tables()} == before
    assert spark.read.parquet(f"{wh.root}/mart/fct_boardings/v-*").count() == before["mart.fct_boardings"]
    warehouse_refresh(spark, source, wh, T1 + dt.timedelta(days=2))
    assert wh.read("mart", "fct_boardings").agg({"fact_id": "min"}).first()[0] > top
    assert {r.passenger_id: r.passenger_sk for r in wh.read("mart", "dim_passenger").where("passenger_id is not null").collect()} == keys


def test_fact_ids_go_on_after_an_empty_load(spark):
    wh = new_warehouse(spark)
    warehouse_refresh(spark, FileSource(data_dir("sf0.001")), wh, T1)
    top, legs = last_fact_id(wh), wh.read("staging", "ticket_flights")
    wh.replace(legs.limit(0), "staging", "ticket_flights")
    fact_load(wh, T1)
    assert wh.rows("mart", "fct_boardings") == 0 and last_fact_id(wh) == top
    wh.replace(legs, "staging", "ticket_flights")
    fact_load(wh, T1)
    assert wh.read("mart", "fct_boardings").agg({"fact_id": "min"}).first()[0] > top


def test_dimension_jobs_merge_into_the_previous_dimension(spark):
    wh, path = new_warehouse(spark), data_dir("sf0.001")
    first = {r.airport_code: r.airport_sk for r in jobs.dim_airport_upsert(spark, path, T1, wh).collect()}
    second = {r.airport_code: (r.airport_sk, r.load_timestamp.day) for r in jobs.dim_airport_upsert(spark, path, T1 + dt.timedelta(days=1), wh).collect()}
    assert second == {code: (sk, (T1 + dt.timedelta(days=1)).day) for code, sk in first.items()}


def test_lookup_misses_are_counted(spark):
    # Made-up fact rows: one complete, one without a pass and a passenger, one outside the calendar.
    columns = "date_sk int, boarding_no string, passenger_sk int, aircraft_sk int, departure_airport_sk int, arrival_airport_sk int"
    fact = spark.createDataFrame([(20200101, "1", 1, 1, 1, 1), (20200101, None, None, 1, 1, 1), (20300101, "2", 1, None, None, 1)], columns)
    calendar = spark.createDataFrame([(20200101,)], "date_sk int")
    assert tuple(lookup_misses(fact, calendar).first()) == (3, 1, 1, 1, 1, 0, 1)


def test_calendar_load_adds_missing_days_and_keeps_the_rest(spark):
    folder = data_dir("sf0.001")
    before = {r.date_sk: tuple(r) for r in spark.read.parquet(f"{folder}/calendar_days.parquet").collect()}
    after = jobs.dim_date_load(spark, folder).collect()
    rows = {r.date_sk: tuple(r) for r in after}
    days = {int(f"{dt.date(2016, 1, 1) + dt.timedelta(d):%Y%m%d}"): dt.date(2016, 1, 1) + dt.timedelta(d) for d in range(1826)}
    assert len(rows) == len(after) and rows.keys() == before.keys() | days.keys()
    assert all(rows[k] == v for k, v in before.items())
    for key in days.keys() - before.keys():
        d = days[key]
        assert rows[key] == (key, d, d.year, d.month, d.day, d.isoweekday(), f"{d:%A}".ljust(9), f"{d:%B}".ljust(9), d.isoweekday() > 5)


class _WithoutFlight:
    """A source that lacks one flight."""

    def __init__(self, inner: FileSource, flight_id: int):
        self.inner, self.flight_id = inner, flight_id

    def read(self, spark, table, schema=None):
        rows = self.inner.read(spark, table, schema)
        return rows.where(F.col("flight_id") != self.flight_id) if table == "flights" else rows


def test_month_refresh_rewrites_changed_months_only(spark):
    source = FileSource(data_dir("sf0.001"))
    legs = source.read(spark, "ticket_flights").select("flight_id")
    flight = source.read(spark, "flights").join(legs, "flight_id").where("flight_id <> 7000").orderBy("flight_id").first()
    month = flight.scheduled_departure.year * 100 + flight.scheduled_departure.month
    wh = new_warehouse(spark)
    fact_refresh(spark, _WithoutFlight(source, flight.flight_id), wh, T1)
    first = [tuple(r) for r in wh.read("mart", "fct_boardings").collect()]
    months = fact_refresh(spark, source, wh, T2).collect()
    assert [r.month for r in months if r.rewritten] == [month]
    wh.remove_superseded()
    second = wh.read("mart", "fct_boardings").collect()
    assert len(second) == sum(r.rows_after for r in months) == wh.rows("mart", "fct_boardings")
    in_month = lambda r: r[14].year * 100 + r[14].month == month
    kept = [tuple(r) for r in second if not in_month(r)]
    assert Counter(kept) == Counter(r for r in first if not in_month(r))
    assert min(r.fact_id for r in second if in_month(r)) > max(r[0] for r in first)
    full = new_warehouse(spark)
    warehouse_refresh(spark, source, full, T2)
    assert _without_id_and_stamp(tuple(r) for r in second) == _without_id_and_stamp(tuple(r) for r in full.read("mart", "fct_boardings").collect())
    assert not any(r.rewritten for r in fact_refresh(spark, source, wh, T2).collect())
    # Rows appended by a stream are read, and the next refresh takes them into their month.
    again = wh.read("mart", "fct_boardings").where(F.date_format("scheduled_departure", "yyyyMM") == str(month))
    wh.append({("mart", "fct_boardings"): again}, "stream", 0)
    assert wh.read("mart", "fct_boardings").count() == len(second) + sum(map(in_month, second))
    assert [r.month for r in fact_refresh(spark, source, wh, T2).collect() if r.rewritten] == [month]
    assert wh.read("mart", "fct_boardings").count() == len(second)


def test_mart_constraint_check_reports_broken_keys(spark):
    # Made-up keys: in every key column 1 is there twice, and one value is missing.
    wh = new_warehouse(spark)
    for table in {t for t, _, _ in MART_KEYS}:
        columns = [c for t, c, _ in MART_KEYS if t == table]
        wh.replace(spark.createDataFrame([(v,) * len(columns) for v in (1, 1, 2, None)], ", ".join(f"{c} int" for c in columns)), "mart", table)
    found = {(r.table_name, r.column_name, r.value) for r in mart_constraint_check(wh).collect()}
    repeated = {(t, c, "1") for t, c, _ in MART_KEYS}
    assert found == repeated | {(t, c, None) for t, c, primary in MART_KEYS if primary}


def test_missing_required_values_are_reported(spark):
    tables = jobs.read_sources(spark, data_dir("sf0.001"))
    tables["seats"] = tables["seats"].withColumn("seat_no", F.when(F.col("seat_no") != "1A", F.col("seat_no")))
    missing = tables["seats"].where("seat_no is null").count()
    found = [tuple(r) for r in reports.raw_not_null_violations(tables).collect()]
    assert missing > 0 and found == [("seats", "seat_no", missing)]


def test_latest_ticket_gives_a_passengers_values(spark):
    # Made-up tickets of one passenger, the later one first.
    rows = [("2", "p", "NEW", '{"email": "n@x"}'), ("1", "p", "OLD", '{"email": "o@x", "phone": "5"}')]
    tickets = spark.createDataFrame(rows, "ticket_no string, passenger_id string, passenger_name string, contact_data string")
    tickets = tickets.withColumn("contact_data", F.parse_json("contact_data"))
    found = mart.dim_passenger(None, tickets, T1, latest_ticket_wins=True).select("passenger_id", "passenger_name", "email", "phone").collect()
    assert [tuple(r) for r in found] == [("p", "NEW", "n@x", None)]
