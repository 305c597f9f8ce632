"""Properties: idempotent merges, layout-independent results, no fan-out with unique keys."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarmac.operators import upsert_scd1
from tarmac.plans import reports
from tarmac.plans.jobs import read_sources
from tests.conftest import data_dir

T1 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)

codes = st.sampled_from(["A", "B", "C", "D", "É", "a", " A", None])
rows = st.lists(st.tuples(codes, st.sampled_from(["x", "y", None])), min_size=0, max_size=8)


def _keyed(df):
    return sorted((r.code, r.sk, r.name) for r in df.collect() if r.code is not None)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(first=rows, second=rows)
def test_merge_twice_with_the_same_batch_changes_only_stamps_and_null_keys(spark, first, second):
    first = list({r[0]: r for r in first if r[0] is not None}.values()) + [r for r in first if r[0] is None]
    second = list({r[0]: r for r in second if r[0] is not None}.values()) + [r for r in second if r[0] is None]
    schema = "code string, name string"
    dim = upsert_scd1(None, spark.createDataFrame(first, schema), "code", "sk", T1)
    batch = spark.createDataFrame(second, schema)
    once = upsert_scd1(dim, batch, "code", "sk", T2)
    twice = upsert_scd1(once, batch, "code", "sk", T2)
    assert _keyed(once) == _keyed(twice)
    assert twice.where(F.col("code").isNull()).count() == once.where(F.col("code").isNull()).count() + sum(
        1 for r in second if r[0] is None
    )
    assert twice.select("sk").distinct().count() == twice.count()


def test_reports_do_not_depend_on_partition_count(spark):
    tables = read_sources(spark, data_dir("odd"))
    results = []
    for partitions in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        results.append(sorted(tuple(r) for r in reports.route_revenue(tables).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_without_repeats_the_fact_has_one_row_per_known_leg(spark):
    tables = dict(read_sources(spark, data_dir("odd")))
    tables["flights"] = tables["flights"].dropDuplicates(["flight_id"])
    tables["boarding_passes"] = tables["boarding_passes"].dropDuplicates(["ticket_no", "flight_id"])
    audit = reports.fact_fanout_audit(tables).first()
    assert audit.fanout_rows == 0 and audit.amount_inflation == 0
