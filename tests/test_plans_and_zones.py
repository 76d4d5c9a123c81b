"""Plan shape of the main jobs, and results that do not depend on the session time zone."""

from __future__ import annotations

import pytest

from compare import spark_rows
from conftest import tables
from tarmac.plans import flights, landing, mart


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_pushes_the_interval_and_broadcasts_the_dictionary(spark):
    df = mart.enriched_flight_status(spark, tables("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    physical = executed_plan(df)
    assert "PushedFilters: [IsNotNull(departure_time), GreaterThanOrEqual(departure_time" in plan
    assert "ReadSchema: struct<departure_airport:string,departure_time:timestamp,status:string>" in plan
    assert "BroadcastHashJoin" in physical
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert python_node not in physical


def test_landing_parse_stays_in_the_jvm(spark):
    plan = executed_plan(landing.landing_events_conformed(spark, tables("sf0.01")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert python_node not in plan
    assert plan.count("Generate inline") >= 2


ZONE_CASES = [
    flights.departure_hour_counts,
    flights.monthly_status_counts,
    flights.late_row_rebuild_days,
    flights.flight_quality_summary,
    flights.rolling_7day_counts,
    landing.landing_events_conformed,
    landing.landing_hourly_event_counts,
    landing.recompact_late_days,
    landing.landing_event_day_mismatch,
    landing.landing_status_counts,
    flights.departure_times_utc,
    mart.mart_partition_keys,
    mart.mart_reconciliation,
]


@pytest.mark.parametrize("func", ZONE_CASES, ids=[f.__name__ for f in ZONE_CASES])
def test_same_result_in_every_session_zone(spark, session_time_zone, func):
    folder = tables("sf0.01")
    utc = spark_rows(func(spark, folder))
    for zone in ("America/Los_Angeles", "Asia/Kathmandu"):
        session_time_zone(zone)
        assert spark_rows(func(spark, folder)) == utc


def test_dictionary_over_the_bound_is_not_broadcast(spark):
    from tarmac.operators.core import broadcast_if_small, dimension_join, measured_size
    from tarmac.sources.tables import read_airports

    airports = read_airports(spark, tables("sf0.01")).select("type", "name", "iso_region", "iata_code")
    rows, size = measured_size(airports)
    assert rows == airports.count() and size > 0
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        counts = mart.flight_status_counts(spark, tables("sf0.01"))
        small = dimension_join(counts, airports, "departure_airport", "iata_code")
        assert "BroadcastHashJoin" in executed_plan(small)
        big = counts.join(broadcast_if_small(airports, max_rows=rows - 1), counts["departure_airport"].eqNullSafe(airports["iata_code"]))
        plan = big._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
