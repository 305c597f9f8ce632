"""Staging models against SQL or brute-force Python, on the clean and the odd tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tarmac.plans import staging
from tarmac.plans.jobs import read_sources
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

TS = dt.datetime(2024, 1, 1, 6, 30, tzinfo=dt.timezone.utc)
WITH_SQL = {
    "flights": staging.STG_FLIGHTS_SQL,
    "airports": staging.STG_AIRPORTS_SQL,
    "bookings": staging.STG_BOOKINGS_SQL,
    "ticket_flights": staging.STG_TICKET_FLIGHTS_SQL,
    "boarding_passes": staging.STG_BOARDING_PASSES_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("table", sorted(WITH_SQL))
def test_staging_matches_sql(spark, scale, table):
    path = data_dir(scale)
    df = staging.STAGING_MODELS[table](read_sources(spark, path)[table], TS)
    sql = WITH_SQL[table].format(load_ts=TS.strftime("%Y-%m-%d %H:%M:%S"))
    assert_same_rows([tuple(r) for r in df.collect()], duck(path).sql(sql).fetchall(), df.columns)


def _label(model: str):
    if not model.startswith("{"):
        return model
    value = json.loads(model).get("en")
    return None if value is None else str(value)


def test_aircraft_models_match_python(spark):
    path = data_dir("odd")
    raw = read_sources(spark, path)["aircrafts"]
    got = {r.aircraft_code: r.model for r in staging.stg_aircrafts(raw, TS).collect()}
    assert got == {r.aircraft_code: _label(r.model) for r in raw.collect()}


def test_tickets_match_python(spark):
    path = data_dir("odd")
    raw = read_sources(spark, path)["tickets"]
    staged = staging.stg_tickets(raw, TS).select(
        "ticket_no", "passenger_name", F.to_json("contact_data").alias("contact"), "load_timestamp"
    )
    got = {r.ticket_no: (r.passenger_name, None if r.contact is None else json.loads(r.contact)) for r in staged.collect()}
    expected = {}
    for r in raw.collect():
        contact = None if r.contact_data is None else json.loads(r.contact_data)  # last repeated key wins
        expected[r.ticket_no] = (r.passenger_name.strip(" ").upper(), contact)
    assert got == expected
    assert staged.select("load_timestamp").distinct().count() == 1
