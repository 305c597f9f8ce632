"""Single operators on whole source tables, against plain SQL."""

from __future__ import annotations

import pytest

from tarmac.plans import inspect
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

CHECKED = {
    "source_scan": inspect.SOURCE_SCAN_SQL,
    "raw_conform_types": inspect.RAW_CONFORM_TYPES_SQL,
    "replace_table": inspect.REPLACE_TABLE_SQL,
    "insert_if_absent": inspect.INSERT_IF_ABSENT_SQL,
    "unique_key_check": inspect.UNIQUE_KEY_CHECK_SQL,
    "join_flights": inspect.JOIN_FLIGHTS_SQL,
    "join_tickets": inspect.JOIN_TICKETS_SQL,
    "join_boarding_passes": inspect.JOIN_BOARDING_PASSES_SQL,
    "lookup_aircraft": inspect.LOOKUP_AIRCRAFT_SQL,
    "lookup_airports": inspect.LOOKUP_AIRPORTS_SQL,
    "group_distinct": inspect.GROUP_DISTINCT_SQL,
    "trim_text": inspect.TRIM_TEXT_SQL,
    "upper_trim": inspect.UPPER_TRIM_SQL,
    "to_instant": inspect.TO_INSTANT_SQL,
    "minutes_between": inspect.MINUTES_BETWEEN_SQL,
    "to_money": inspect.TO_MONEY_SQL,
    "date_key": inspect.DATE_KEY_SQL,
    "date_parts": inspect.DATE_PARTS_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKED))
def test_operator_matches_sql(spark, scale, name):
    path = data_dir(scale)
    df = getattr(inspect, name)(spark, path)
    assert_same_rows([tuple(r) for r in df.collect()], duck(path).sql(CHECKED[name]).fetchall(), df.columns)


def test_passenger_lookup_keeps_every_ticket(spark):
    path = data_dir("odd")
    df = inspect.lookup_passenger(spark, path)
    rows = df.collect()
    assert len(rows) == duck(path).sql("SELECT count(*) FROM tickets").fetchall()[0][0]
    assert all((r.passenger_sk is None) == (r.passenger_id is None) for r in rows)


def test_localized_labels_and_json_values(spark):
    path = data_dir("odd")
    labels = {r.aircraft_code: r.label for r in inspect.localized_label(spark, path).collect()}
    models = {r.aircraft_code: r.model for r in inspect.localized_label(spark, path).collect()}
    for code, model in models.items():
        if not model.startswith("{"):
            assert labels[code] == model
    assert inspect.to_json_value(spark, path).count() == duck(path).sql("SELECT count(*) FROM tickets").fetchall()[0][0]
    assert inspect.audit_stamp(spark, path).select("load_timestamp").distinct().count() == 1
    assert inspect.raw_json_columns(spark, path).where("contact_data = 'null'").count() == 0
