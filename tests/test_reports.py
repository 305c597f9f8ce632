"""Reports against their reference SQL (DuckDB) and against brute-force Python."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import pytest

from tarmac.plans import reports
from tarmac.plans.jobs import read_sources
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

CHECKED = {
    "leg_fare_delay": reports.LEG_FARE_DELAY_SQL,
    "daily_revenue": reports.DAILY_REVENUE_SQL,
    "route_revenue": reports.ROUTE_REVENUE_SQL,
    "fare_class_mix": reports.FARE_CLASS_MIX_SQL,
    "on_time_performance": reports.ON_TIME_PERFORMANCE_SQL,
    "no_show_by_flight": reports.NO_SHOW_BY_FLIGHT_SQL,
    "seat_load_factor": reports.SEAT_LOAD_FACTOR_SQL,
    "frequent_passengers": reports.FREQUENT_PASSENGERS_SQL,
    "weekend_revenue": reports.WEEKEND_REVENUE_SQL,
    "monthly_passengers": reports.MONTHLY_PASSENGERS_SQL,
    "booking_lead_time": reports.BOOKING_LEAD_TIME_SQL,
    "airport_traffic": reports.AIRPORT_TRAFFIC_SQL,
    "route_duration_stats": reports.ROUTE_DURATION_STATS_SQL,
    "connection_layovers": reports.CONNECTION_LAYOVERS_SQL,
    "median_delay_by_route": reports.MEDIAN_DELAY_BY_ROUTE_SQL,
    "aircraft_utilisation": reports.AIRCRAFT_UTILISATION_SQL,
    "cancellation_rate_by_route": reports.CANCELLATION_RATE_BY_ROUTE_SQL,
    "top_routes_by_month": reports.TOP_ROUTES_BY_MONTH_SQL,
    "fare_by_booking_lead": reports.FARE_BY_BOOKING_LEAD_SQL,
    "flight_surrogate_keys": reports.FLIGHT_SURROGATE_KEYS_SQL,
    "hot_flight_keys": reports.HOT_FLIGHT_KEYS_SQL,
    "unique_key_violations": reports.UNIQUE_KEY_VIOLATIONS_SQL,
    "repeated_rows_report": reports.REPEATED_ROWS_REPORT_SQL,
    "leg_reference_gaps": reports.LEG_REFERENCE_GAPS_SQL,
    "tickets_unknown_booking": reports.TICKETS_UNKNOWN_BOOKING_SQL,
    "passes_without_leg": reports.PASSES_WITHOUT_LEG_SQL,
    "booking_total_reconciliation": reports.BOOKING_TOTAL_RECONCILIATION_SQL,
    "flight_time_anomalies": reports.FLIGHT_TIME_ANOMALIES_SQL,
    "seat_conflicts": reports.SEAT_CONFLICTS_SQL,
    "raw_not_null_violations": reports.RAW_NOT_NULL_VIOLATIONS_SQL,
    "status_normalisation_profile": reports.STATUS_NORMALISATION_PROFILE_SQL,
    "fact_fanout_audit": reports.FACT_FANOUT_AUDIT_SQL,
    "route_monthly_load_factor": reports.ROUTE_MONTHLY_LOAD_FACTOR_SQL,
    "passenger_travel_summary": reports.PASSENGER_TRAVEL_SUMMARY_SQL,
    "journey_market_revenue": reports.JOURNEY_MARKET_REVENUE_SQL,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request, spark):
    path = data_dir(request.param)
    return path, read_sources(spark, path), duck(path)


@pytest.mark.parametrize("name", sorted(CHECKED))
def test_report_matches_reference_sql(scale, name):
    _, tables, con = scale
    df = getattr(reports, name)(tables)
    assert_same_rows([tuple(r) for r in df.collect()], con.sql(CHECKED[name]).fetchall(), df.columns)


def test_required_column_nulls_after_staging(scale, spark):
    import datetime as dt

    from tarmac.plans.staging import STAGING_MODELS

    _, tables, con = scale
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    staged = {n: STAGING_MODELS[n](tables[n], ts) for n in ("airports", "aircrafts", "tickets", "flights")}
    df = reports.required_column_nulls_staged(staged)
    assert_same_rows([tuple(r) for r in df.collect()], con.sql(reports.REQUIRED_COLUMN_NULLS_STAGED_SQL).fetchall(), df.columns)


def _pandas(con, table):
    return con.sql(f"SELECT * FROM {table}").df()


def _field_text(v):
    if v is None:
        return None
    return json.dumps(v) if isinstance(v, (dict, list)) else str(v)


def test_passenger_contacts_match_python_json(scale):
    _, tables, con = scale
    got = {r.ticket_no: (r.email, r.phone) for r in reports.passenger_contacts(tables).collect()}
    expected = {}
    for ticket_no, contact in con.sql("SELECT ticket_no, contact_data FROM tickets").fetchall():
        value = json.loads(contact) if contact is not None else None  # Python keeps the last repeated key
        if isinstance(value, dict):
            expected[ticket_no] = tuple(_field_text(value.get(k)) for k in ("email", "phone"))
        else:
            expected[ticket_no] = (None, None)
    assert got == expected


def test_passenger_identity_groups_match_union_find(scale):
    _, tables, con = scale
    contacts = {r.ticket_no: (r.email, r.phone) for r in reports.passenger_contacts(tables).collect()}
    leader = {}

    def find(x):
        while leader.setdefault(x, x) != x:
            x = leader[x]
        return x

    tickets = con.sql("SELECT ticket_no, passenger_id, upper(trim(passenger_name)) FROM tickets").fetchall()
    for ticket, document, name in tickets:
        email, phone = contacts[ticket]
        marks = [("document", document)] if document else []
        marks += [(kind, name, value) for kind, value in (("email", email), ("phone", phone)) if name and value]
        for mark in marks:
            leader[find(mark)] = find(ticket)
    people = defaultdict(list)
    for ticket, _, _ in tickets:
        people[find(ticket)].append(ticket)
    expected = {ticket: (min(group), len(group)) for group in people.values() for ticket in group}
    assert {r.ticket_no: (r.person, r.tickets) for r in reports.passenger_identity_groups(tables).collect()} == expected


def test_identity_links_chain_and_ignore_missing_values(spark):
    # Made-up passengers: 1-2 share a document, 2-3 name and phone, 3-4 name and email; 5-7 share only missing or empty values.
    rows = [
        ("1", "d1", "Ann", "{}"),
        ("2", "d1", " ann l ", '{"phone": "7"}'),
        ("3", None, "ANN L", '{"phone": "7", "email": "a@x"}'),
        ("4", "d4", "Ann L", '{"email": "a@x"}'),
        ("5", None, "Bob", '{"email": ""}'),
        ("6", "", "Bob", '{"email": "", "phone": null}'),
        ("7", "", "Ann", None),
    ]
    tickets = spark.createDataFrame(rows, "ticket_no string, passenger_id string, passenger_name string, contact_data string")
    got = {r.ticket_no: (r.person, r.tickets) for r in reports.passenger_identity_groups({"tickets": tickets}).collect()}
    assert got == {**{n: ("1", 4) for n in "1234"}, **{n: (n, 1) for n in "567"}}
    assert reports.passenger_identity_groups({"tickets": tickets.limit(0)}).count() == 0


def test_ticket_itineraries_match_brute_force(scale):
    _, tables, con = scale
    legs = con.sql(
        "SELECT DISTINCT tf.ticket_no, f.flight_id, f.scheduled_departure, f.departure_airport, f.arrival_airport "
        "FROM ticket_flights tf JOIN (SELECT DISTINCT * FROM flights) f ON tf.flight_id = f.flight_id"
    ).fetchall()
    by_ticket = defaultdict(list)
    for ticket, fid, sched, dep, arr in legs:
        by_ticket[ticket].append((sched, fid, f"{dep}-{arr}"))
    got = {r.ticket_no: (r.legs, list(r.route)) for r in reports.ticket_itineraries(tables).collect()}
    expected = {t: (len(v), [h for _, _, h in sorted(v)]) for t, v in by_ticket.items()}
    assert got == expected


def test_delay_by_aircraft_matches_brute_force(scale):
    _, tables, con = scale
    expected = con.sql(
        "WITH f AS (SELECT DISTINCT * FROM flights) SELECT aircraft_code, count(*), "
        "avg((epoch_us(actual_departure) - epoch_us(scheduled_departure)) / 60e6), "
        "avg((epoch_us(actual_arrival) - epoch_us(scheduled_arrival)) / 60e6), "
        "max((epoch_us(actual_arrival) - epoch_us(scheduled_arrival)) / 60e6) FROM f GROUP BY 1"
    ).fetchall()
    got = {r.aircraft_code: (r.flights, r.avg_departure_delay, r.avg_arrival_delay, r.max_arrival_delay) for r in reports.delay_by_aircraft(tables).collect()}
    assert set(got) == {e[0] for e in expected}
    for code, n, dep, arr, mx in expected:
        g = got[code]
        assert g[0] == n
        for a, b in zip(g[1:], (dep, arr, mx)):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_approx_passengers_within_five_percent(scale):
    _, tables, _ = scale
    exact = {(r.departure_airport, r.arrival_airport): r.passengers for r in reports.route_revenue(tables).collect()}
    approx = {(r.departure_airport, r.arrival_airport): r.passengers for r in reports.approx_passengers_by_route(tables).collect()}
    assert set(approx) == set(exact)
    for route, n in exact.items():
        assert (approx[route] == 0) if n == 0 else abs(approx[route] - n) <= 0.05 * n


def test_approx_delay_quantiles_within_rank_tolerance(scale):
    _, tables, con = scale
    delays = defaultdict(list)
    for airport, d in con.sql(
        "SELECT departure_airport, (epoch_us(actual_arrival) - epoch_us(scheduled_arrival)) / 60e6 "
        "FROM (SELECT DISTINCT * FROM flights) WHERE actual_arrival IS NOT NULL"
    ).fetchall():
        delays[airport].append(d)
    for r in reports.approx_delay_quantiles(tables).collect():
        values = sorted(delays[r.departure_airport])
        n = len(values)
        assert r.flights == n
        for p, got in ((50, r.p50), (90, r.p90), (99, r.p99)):
            target = math.ceil(p / 100 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
