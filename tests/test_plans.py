"""Physical plans: no Python in the data path, no single-task exchanges, pruned scans."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from tarmac.plans import mart, reports
from tarmac.plans.jobs import read_sources
from tarmac.plans.staging import (
    stg_aircrafts,
    stg_airports,
    stg_boarding_passes,
    stg_flights,
    stg_ticket_flights,
    stg_tickets,
)
from tarmac.session import scratch_path
from tarmac.sources.raw import raw_prepare
from tarmac.sources.scan import FileSource
from tarmac.sources.schemas import SOURCE_TABLES
from tests.conftest import data_dir

TS = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _fact(spark):
    src = read_sources(spark, data_dir("sf0.001"))
    tickets = stg_tickets(src["tickets"], TS)
    return mart.fct_boardings(
        stg_ticket_flights(src["ticket_flights"], TS),
        stg_flights(src["flights"], TS),
        tickets,
        stg_boarding_passes(src["boarding_passes"], TS),
        mart.dim_passenger(None, tickets, TS),
        mart.dim_aircraft(None, stg_aircrafts(src["aircrafts"], TS), TS),
        mart.dim_airport(None, stg_airports(src["airports"], TS), TS),
        TS,
    )


def test_fact_plan_has_no_python_and_no_single_partition_exchange(spark):
    plan = _plan(_fact(spark))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "SinglePartition" not in plan


def test_fact_legs_and_passes_share_one_partitioning(spark):
    plan = _plan(_fact(spark))
    # Legs and passes are each shuffled once on ticket_no; the pass join needs no second exchange.
    assert plan.count("REPARTITION_BY_COL") == 2


@pytest.mark.parametrize(
    "name",
    ["daily_revenue", "route_revenue", "no_show_by_flight", "connection_layovers", "booking_lead_time", "seat_conflicts"],
)
def test_reports_stay_on_the_jvm_and_spread_over_tasks(spark, name):
    plan = _plan(getattr(reports, name)(read_sources(spark, data_dir("sf0.001"))))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "SinglePartition" not in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(reports.seat_conflicts(read_sources(spark, data_dir("sf0.001"))))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<ticket_no:string,flight_id:bigint,seat_no:string>"]


def test_filters_reach_the_scan(spark):
    plan = _plan(reports.on_time_performance(read_sources(spark, data_dir("sf0.001"))))
    assert "PushedFilters: [IsNotNull(actual_arrival)" in plan


def _ancestors(plan: str, needle: str) -> list[str]:
    """Node lines above the first line containing ``needle`` in a plan tree."""
    lines = plan.split("\n")
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    at = next(i for i, line in enumerate(lines) if needle in line)
    chain, current = [], depth[at]
    for i in range(at - 1, -1, -1):
        if depth[i] < current:
            chain.append(lines[i].strip(" :+-"))
            current = depth[i]
    return chain


def test_at_scale_the_leg_stream_is_shuffled_twice(spark):
    # With every size-based broadcast switched off (as for very large tables),
    # legs are exchanged once on ticket_no and once on flight_id, no more.
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in saved:
            spark.conf.set(k, "-1")
        src = read_sources(spark, data_dir("sf0.001"))
        tickets = stg_tickets(src["tickets"], TS)
        fact = mart.fct_boardings(
            stg_ticket_flights(src["ticket_flights"], TS),
            stg_flights(src["flights"], TS),
            tickets,
            stg_boarding_passes(src["boarding_passes"], TS),
            mart.dim_passenger(None, tickets, TS),
            mart.dim_aircraft(None, stg_aircrafts(src["aircrafts"], TS), TS),
            mart.dim_airport(None, stg_airports(src["airports"], TS), TS),
            TS,
            small_dim_rows=(10**9, 10**9),
        )
        chain = _ancestors(_plan(fact), "ticket_flights.parquet")
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    exchanges = [node for node in chain if node.startswith("Exchange")]
    assert len(exchanges) == 2
    assert "ticket_no" in exchanges[0] and "flight_id" in exchanges[1]


@pytest.mark.parametrize(
    "report",
    [
        "booking_lead_time",
        "fare_by_booking_lead",
        "ticket_itineraries",
        "connection_layovers",
        "airport_traffic",
        "leg_reference_gaps",
        "passenger_travel_summary",
        "fact_fanout_audit",
    ],
)
def test_a_hot_flight_is_split_over_tasks(spark, report):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.shuffle.partitions": "40",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # Spark splits a partition by the tasks that wrote it, so each table needs several files.
        folder = scratch_path(spark, "files")
        for name, table in read_sources(spark, data_dir("sf0.01")).items():
            table.repartition(8).write.parquet(f"{folder}/{name}.parquet")
        df = getattr(reports, report)(read_sources(spark, folder))
        df.collect()
        assert re.search(r"Join\(skew=true\) \[flight_id", _plan(df))
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_raw_copies_are_not_shuffled(spark):
    source = FileSource(data_dir("sf0.001"))
    assert not any("Exchange" in _plan(raw_prepare(spark, source, table)) for table in SOURCE_TABLES)


def test_flight_values_are_computed_before_legs_are_joined(spark):
    plan = _fact(spark)._jdf.queryExecution().optimizedPlan().toString()
    above_joins = plan[: plan.index("Join")]
    assert "year(" in plan and "year(" not in above_joins
    assert "unix_micros" not in above_joins
