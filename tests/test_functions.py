"""Column expressions on small hand-made rows, including awkward ones."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from tarmac.functions import (
    date_key,
    date_names,
    date_parts,
    is_weekend,
    json_text,
    localized_label,
    minutes_between,
    month_key,
    to_json_value,
    to_money,
    trim_text,
    upper_trim,
)
from tarmac.functions.jsontext import to_json_text

UTC = dt.timezone.utc


def test_trim_and_upper_keep_tabs_and_inner_spaces(spark):
    df = spark.createDataFrame([(" On Time ",), ("\tx ",), ("  a  b ",), (None,), ("álvarez юрий",)], "s string")
    out = [r[0] for r in df.select(upper_trim("s")).collect()]
    assert out == ["ON TIME", "\tX", "A  B", None, "ÁLVAREZ ЮРИЙ"]
    assert [r[0] for r in df.select(trim_text("s")).collect()][:3] == ["On Time", "\tx", "a  b"]


def test_minutes_between_is_signed_fractional_and_null_safe(spark):
    base = dt.datetime(2020, 1, 1, 12, 0, tzinfo=UTC)
    df = spark.createDataFrame(
        [(base, base + dt.timedelta(seconds=90)), (base, base - dt.timedelta(seconds=30)), (base, None)],
        "a timestamp, b timestamp",
    )
    assert [r[0] for r in df.select(minutes_between("a", "b")).collect()] == [1.5, -0.5, None]


def test_date_key_uses_utc_date(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2020, 1, 2, 5, 0, tzinfo=dt.timezone(dt.timedelta(hours=9))),), (dt.datetime(2016, 5, 7, 23, 59, tzinfo=UTC),)],
        "t timestamp",
    )
    assert [tuple(r) for r in df.select(date_key("t"), month_key("t")).collect()] == [(20200101, 202001), (20160507, 201605)]


def test_calendar_parts_and_padded_names(spark):
    df = spark.createDataFrame([(dt.date(2016, 1, 3),), (dt.date(2016, 1, 1),), (None,)], "d date")
    parts, names = date_parts("d"), date_names("d")
    rows = df.select(parts["day_of_week"], names["day_name"], names["month_name"], is_weekend("d")).collect()
    assert tuple(rows[0]) == (7, "Sunday   ", "January  ", True)
    assert tuple(rows[1]) == (5, "Friday   ", "January  ", False)
    assert rows[2][3] is False


def test_money_rounds_half_away_from_zero_and_fails_on_overflow(spark):
    df = spark.createDataFrame(
        [(decimal.Decimal("1.005"),), (decimal.Decimal("-1.005"),)], "m decimal(12,3)"
    )
    assert [r[0] for r in df.select(to_money("m")).collect()] == [decimal.Decimal("1.01"), decimal.Decimal("-1.01")]
    big = spark.createDataFrame([(decimal.Decimal("99999999.995"),)], "m decimal(12,3)")
    with pytest.raises(Exception):
        big.select(to_money("m")).collect()


def test_localized_label_rules(spark):
    rows = [
        ('{"en":"A"}',),
        ('{"fr":"B"}',),
        ("Plain",),
        (' {"en":"A"}',),
        ('"Quoted"',),
        ('{"en": "old", "en": "new"}',),
        ('{"en": null}',),
    ]
    df = spark.createDataFrame(rows, "s string")
    out = [r[0] for r in df.select(localized_label("s")).collect()]
    assert out == ["A", None, "Plain", ' {"en":"A"}', '"Quoted"', "new", None]
    # Deliberately malformed JSON, made up for the test.
    with pytest.raises(Exception):
        spark.createDataFrame([("{bad",)], "s string").select(localized_label("s")).collect()


def test_json_fields_last_key_wins_and_non_objects_give_null(spark):
    # Made-up contact values for the test.
    rows = [('{"email":"a","email":"b"}',), ('{"email":null}',), ("[1]",), ("null",), (None,), ('{"x":{"email":"n"}}',)]
    df = spark.createDataFrame(rows, "s string").select(to_json_value("s").alias("j"))
    assert [r[0] for r in df.select(json_text("j", "email")).collect()] == ["b", None, None, None, None, None]


def test_json_text_turns_json_null_into_sql_null(spark):
    df = spark.createDataFrame([("null",), (None,), ('{"a": 1, "a": 2}',)], "s string")
    assert [r[0] for r in df.select(to_json_text("s")).collect()] == [None, None, '{"a":2}']
