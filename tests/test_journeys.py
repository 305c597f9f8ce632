"""Earliest arrivals, passenger history, route audiences and name typos against plain Python.

Where rows aren't read from the test tables, they are made up.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tarmac.operators.similar import one_edit_apart
from tarmac.plans import audience, history, jobs, journeys, reports
from tarmac.plans.jobs import read_sources
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_earliest_arrivals_match_a_scan_of_all_flights(spark, scale):
    flights = read_sources(spark, data_dir(scale))["flights"]
    start = flights.select(F.lit(journeys.START).cast("timestamp")).first()[0]
    used = sorted(
        (f.scheduled_departure, f.scheduled_arrival, f.departure_airport, f.arrival_airport)
        for f in flights.collect()
        if f.status.strip(" ").upper() != "CANCELLED" and start <= f.scheduled_departure <= f.scheduled_arrival
    )
    expected = []
    for origin in {a for _, _, a, _ in used}:
        best, before = {origin: start}, None
        while best != before:  # flights without duration may need another round
            before = dict(best)
            for leaves, arrives, a, b in used:
                if a in best and best[a] <= leaves and (b not in best or arrives < best[b]):
                    best[b] = arrives
        expected += [(origin, b, t) for b, t in best.items() if b != origin]
    found = jobs.airport_earliest_arrival(spark, data_dir(scale))
    assert_same_rows(found.collect(), expected, found.columns)


def test_earliest_arrivals_match_sql(spark):
    found = jobs.airport_earliest_arrival(spark, data_dir("sf0.001"))
    assert_same_rows(found.collect(), duck(data_dir("sf0.001")).execute(journeys.EARLIEST_ARRIVALS_SQL).fetchall(), found.columns)


def _contact(text):
    contact = json.loads(text) if text else None
    value = lambda x: x if x is None or isinstance(x, str) else json.dumps(x)
    return tuple(value(contact.get(c)) for c in ("email", "phone")) if isinstance(contact, dict) else (None, None)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_passenger_history_matches_plain_python(spark, scale):
    t = {name: rows.collect() for name, rows in read_sources(spark, data_dir(scale)).items() if name in ("tickets", "bookings", "ticket_flights", "flights")}
    booked = {b.book_ref: b.book_date for b in t["bookings"]}
    left = {f.flight_id: f.scheduled_departure for f in t["flights"]}
    said, legs = defaultdict(dict), defaultdict(list)
    name = {k.ticket_no: k.passenger_name.strip(" ").upper() for k in t["tickets"]}
    for k in sorted(t["tickets"], key=lambda k: k.ticket_no):
        if k.book_ref in booked:
            said[name[k.ticket_no]][booked[k.book_ref]] = _contact(k.contact_data)
    for ticket, flight in {(f.ticket_no, f.flight_id) for f in t["ticket_flights"]}:
        if ticket in name and flight in left:
            legs[name[ticket]].append(left[flight])
    expected = []
    for who, statements in said.items():
        versions = []
        for at, contact in sorted(statements.items()):
            if not versions or versions[-1][1] != contact:
                versions.append((at, contact))
        for (start, contact), end in zip(versions, [*(v[0] for v in versions[1:]), None]):
            expected.append((who, start, end, *contact, sum(start <= x and (end is None or x < end) for x in legs[who])))
    found = jobs.passenger_history(spark, data_dir(scale)).select("passenger_name", "valid_from", "valid_to", "email", "phone", "legs")
    assert_same_rows(found.collect(), expected, found.columns)


def test_history_is_the_same_however_it_is_loaded(spark):
    rows = [("A", t, e, None) for t, e in enumerate("xxyyyzzxx")] + [("B", 1, None, None), ("B", 5, None, None), ("C", 7, "c", "1")]
    said = spark.createDataFrame(rows, "passenger_name string, stated_at int, email string, phone string")
    at_once = history.extend_history(None, said)
    assert {(r.valid_from, r.valid_to) for r in at_once.where("passenger_name = 'A'").collect()} == {(0, 2), (2, 5), (5, 7), (7, None)}
    for cut in (1, 4, 6):
        first = history.extend_history(None, said.where(F.col("stated_at") < cut))
        parts = history.extend_history(first, said.where(F.col("stated_at") >= cut))
        assert sorted(map(str, parts.collect())) == sorted(map(str, at_once.collect()))


def test_route_audiences_come_near_exact_counts(spark):
    path = data_dir("sf0.01")
    exact = {
        r[:3]: r[3]
        for r in duck(path).execute("""
          WITH f AS (SELECT DISTINCT flight_id, departure_airport a, arrival_airport b, scheduled_departure d FROM flights),
          legs AS (SELECT a, b, d, passenger_id p FROM ticket_flights JOIN f USING (flight_id) LEFT JOIN tickets USING (ticket_no))
          SELECT a, b, unnest([strftime(d, '%Y-%m'), year(d) || '-Q' || quarter(d), strftime(d, '%Y')]) AS period, p FROM legs
        """.replace("SELECT a, b, unnest", "SELECT a, b, period, count(DISTINCT p) FROM (SELECT a, b, unnest").rstrip() + ") GROUP BY ALL").fetchall()
    }
    found = {tuple(r)[:3]: r.passengers for r in jobs.route_passengers_any_period(spark, path).collect()}
    assert found.keys() == exact.keys()
    off = [abs(found[k] - n) for k, n in exact.items()]
    assert all(d <= max(1, 0.1 * n) for d, n in zip(off, exact.values()))
    assert sum(d <= max(1, 0.05 * n) for d, n in zip(off, exact.values())) >= 0.99 * len(off)
    t = read_sources(spark, path)
    year = audience.passengers_between(audience.daily_summaries(t["ticket_flights"], t["flights"], t["tickets"]), "2018-01-01", "2018-12-31")
    assert {(r[0], r[1], "2018"): r[2] for r in year.collect()} == {k: n for k, n in found.items() if k[2] == "2018"}


def _one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_name_typos_match_comparing_all_names(spark):
    path = data_dir("sf0.01")
    names = Counter(r.passenger_name.strip(" ").upper() for r in read_sources(spark, path)["tickets"].collect())
    by_size, expected = defaultdict(list), []
    for n in sorted(names):
        by_size[len(n)].append(n)
    for size, group in by_size.items():
        for i, a in enumerate(group):
            expected += [(*sorted((a, b)), names[min(a, b)], names[max(a, b)]) for b in [*group[i + 1 :], *by_size.get(size + 1, [])] if _one_apart(a, b)]
    found = jobs.passenger_name_typos(spark, path)
    assert_same_rows(found.collect(), expected, found.columns)


def test_edits_of_odd_texts(spark):
    texts = ["", "a", "b", "ab", "ba", "aab", "aaab", "é", "É", "日本", "日木", "x" * 3000, "x" * 3001, "x" * 1500 + "y" + "x" * 1499, None]
    found = one_edit_apart(spark.createDataFrame([(t,) for t in texts], "t string"), "t").collect()
    texts = sorted(texts[:-1])
    assert sorted(map(tuple, found)) == [(a, b) for i, a in enumerate(texts) for b in texts[i + 1 :] if _one_apart(a, b)]


def test_legs_of_journeys_are_sorted_once_and_never_grouped_by_ticket(spark):
    # Made-up tickets: "a" connects in B, with one leg sold twice; "b" waits too long there; "c" has no amounts.
    time = lambda d, h: dt.datetime(2020, 1, d, h, tzinfo=dt.timezone.utc)
    flights = [(1, time(1, 8), time(1, 9), "A", "B"), (2, time(1, 12), time(1, 14), "B", "C"), (3, time(3, 12), time(3, 14), "B", "C"), (4, time(5, 1), time(5, 2), "C", "D")]
    legs = [("a", 1, 10), ("a", 1, 10), ("a", 2, 5), ("b", 1, 7), ("b", 3, 1), ("c", 4, None)]
    tables = {
        "flights": spark.createDataFrame(flights, "flight_id long, scheduled_departure timestamp, scheduled_arrival timestamp, departure_airport string, arrival_airport string"),
        "ticket_flights": spark.createDataFrame(legs, "ticket_no string, flight_id long, amount int").withColumn("amount", F.col("amount").cast("decimal(10,2)")),
    }
    found = reports.journey_market_revenue(tables)
    assert {tuple(r) for r in found.collect()} == {("A", "C", 1, 1, 25), ("A", "B", 1, 0, 7), ("B", "C", 1, 0, 1), ("C", "D", 1, 0, None)}
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "keys=[ticket_no" not in plan and "min_by" not in plan
