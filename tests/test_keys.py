"""Surrogate keys, type 1 merges and key checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.operators import (
    DuplicateKeyError,
    insert_if_absent,
    key_violations,
    raise_on_duplicates,
    repeated_rows,
    surrogate_keys,
    unique_key_check,
    upsert_scd1,
)

T1 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
SCHEMA = "code string, name string, city string"


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_surrogate_keys_are_dense_ordered_and_layout_free(spark, partitions):
    ids = spark.range(0, 5000, 1, numPartitions=partitions).select((F.col("id") * 7 % 5003).alias("k"))
    keyed = surrogate_keys(ids.repartition(partitions), "sk", ["k"], start=100).collect()
    by_key = sorted((r.k, r.sk) for r in keyed)
    assert [sk for _, sk in by_key] == list(range(101, 5101))


def test_insert_if_absent_keeps_existing_and_collapses_repeats(spark):
    target = spark.createDataFrame([(1, "old")], "k int, v string")
    batch = spark.createDataFrame([(1, "new"), (2, "x"), (2, "x")], "k int, v string")
    out = sorted(tuple(r) for r in insert_if_absent(target, batch, ["k"]).collect())
    assert out == [(1, "old"), (2, "x")]


def _dim(spark, rows, ts):
    return upsert_scd1(None, spark.createDataFrame(rows, SCHEMA), "code", "sk", ts)


def test_upsert_updates_inserts_and_keeps_absent_keys(spark):
    first = _dim(spark, [("A", "a", "x"), ("B", "b", "y")], T1)
    first_rows = {r.code: r for r in first.collect()}
    batch = spark.createDataFrame([("B", "b", None), ("C", "c", "z")], SCHEMA)
    second = {r.code: r for r in upsert_scd1(first, batch, "code", "sk", T2).collect()}
    assert second["A"] == first_rows["A"]
    assert second["B"].sk == first_rows["B"].sk and second["B"].city is None
    assert second["B"].load_timestamp == T2.replace(tzinfo=None)
    assert second["C"].sk == max(r.sk for r in first_rows.values()) + 1


def test_new_rows_are_numbered_where_they_are(spark):
    batch = spark.createDataFrame([("B", "b", "x"), (None, "n", "y"), ("A", "a", "z")], SCHEMA).coalesce(1)
    first = upsert_scd1(None, batch, "code", "sk", T1)
    assert {r.name: r.sk for r in first.collect()} == {"b": 1, "n": 2, "a": 3}


def test_merge_of_every_key_reads_only_the_keys_of_the_dimension(spark):
    first = _dim(spark, [("A", "a", "x"), ("B", "b", "y")], T1)
    unreadable = first.withColumn("city", F.col("city").cast("int").cast("string"))  # fails where it is computed
    batch = spark.createDataFrame([("A", "a", None), ("B", "c", "z")], SCHEMA)
    second = upsert_scd1(unreadable, batch, "code", "sk", T2).collect()
    assert sorted((r.code, r.name, r.city) for r in second) == [("A", "a", None), ("B", "c", "z")]


def test_null_key_is_inserted_again_on_every_run(spark):
    first = _dim(spark, [(None, "n", "x")], T1)
    second = upsert_scd1(first, spark.createDataFrame([(None, "n", "x")], SCHEMA), "code", "sk", T2).collect()
    assert len(second) == 2 and len({r.sk for r in second}) == 2


def test_repeated_key_fails_before_anything_changes(spark):
    batch = spark.createDataFrame([("A", "a", "x"), ("A", "b", "y"), (None, "n", None), (None, "m", None)], SCHEMA)
    with pytest.raises(DuplicateKeyError):
        upsert_scd1(None, batch, "code", "sk", T1)


def test_ordered_upsert_keeps_the_greatest_row(spark):
    batch = spark.createDataFrame(
        [("A", "first", "x", "t1"), ("A", "second", "y", "t2"), (None, "n", None, "t3")],
        "code string, name string, city string, ticket string",
    )
    out = upsert_scd1(None, batch, "code", "sk", T1, order_by=["ticket"], attrs=["name", "city"]).collect()
    named = {r.code: r.name for r in out}
    assert named == {"A": "second", None: "n"}


def test_key_checks(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3)], "t string, f bigint")
    v = [(r.key_value, r.rows) for r in key_violations(df, "x", ["t", "f"]).collect()]
    assert sorted(v, key=str) == sorted([(None, 1), ("a|1", 2)], key=str)
    assert unique_key_check(df, ["t"]).count() == 1
    assert unique_key_check(df, ["t"], nulls_allowed=False).count() == 2
    r = repeated_rows(df, "x").first()
    assert (r.rows, r.distinct_rows, r.repeated_rows) == (4, 3, 1)


def test_calendar_has_1826_days_522_weekend_and_a_rerun_adds_none(spark):
    from tarmac.plans.mart import dim_date

    first = dim_date(spark, None)
    rows = first.collect()
    assert len(rows) == 1826 and sum(r.is_weekend for r in rows) == 522
    keys = [r.date_sk for r in rows]
    assert (min(keys), max(keys), len(set(keys))) == (20160101, 20201230, 1826)
    assert dim_date(spark, first).count() == 1826


def test_repeated_keys_are_told_from_repeated_nulls(spark):
    rows = [("a", 1), ("a", 2), (None, 1), (None, 1), ("b", None), ("b", None)]
    df = spark.createDataFrame(rows, "k string, n int")
    raise_on_duplicates(df, ["k", "n"], "load")
    with pytest.raises(DuplicateKeyError, match="2 values"):
        raise_on_duplicates(df, ["k"], "load")
