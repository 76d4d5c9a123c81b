"""Reports on flights as last recorded and on airports' days, against SQL and over reruns."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from importlib import resources

import pytest

from compare import assert_same, duck_rows, spark_rows
from conftest import tables
from tarmac.plans import airport_days, current_flights
from tarmac.session import fresh_checkpoint
from tarmac.sources.tables import FLIGHT_SCHEMA, read_airports, read_flights
from test_oracle import duck

CASES = [
    (current_flights.corrected_status_mart, "corrected_status_mart"),
    (current_flights.status_mart_changes, "status_mart_changes"),
    (current_flights.carrier_seat_kilometres, "carrier_seat_kilometres"),
    (airport_days.airport_peak_load, "airport_peak_load"),
    (airport_days.partial_load_alerts, "partial_load_alerts"),
]


def _rounded(rows: Counter) -> Counter:
    """Sums of distances depend on their order, so they are compared to ten digits."""
    return Counter({tuple(float(f"{v:.9e}") if isinstance(v, float) else v for v in row): n for row, n in rows.items()})


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("func,sql_name", CASES, ids=[c[1] for c in CASES])
def test_query_matches_sql(spark, func, sql_name, scale):
    folder = tables(scale)
    cols, expected = duck_rows(duck(folder), resources.files("tarmac.plans").joinpath(f"{sql_name}.sql").read_text())
    result = func(spark, folder)
    assert result.columns == cols
    assert expected
    assert_same(_rounded(spark_rows(result)), _rounded(expected))


def test_each_flight_is_counted_or_set_aside_and_a_rerun_replaces(spark):
    flights, airports = read_flights(spark, tables("odd")), read_airports(spark, tables("odd"))
    root = fresh_checkpoint(spark, "corrected")
    first = spark_rows(current_flights.publish_corrected_mart(flights, airports, root, "2025-04-01"))
    aside = current_flights.set_aside_flights(spark, root)
    assert set(r["reason"] for r in aside.collect()) == {"no departure time", "no airport code", "unknown airport code"}
    assert sum(row[6] * n for row, n in first.items()) + aside.count() == flights.select("flight_id").distinct().count()
    again = current_flights.publish_corrected_mart(flights.unionByName(flights), airports, root, "2025-04-01")
    assert_same(spark_rows(again), first)
    january = flights.where("departure_time < timestamp'2025-02-01 00:00:00Z'")
    left = current_flights.publish_corrected_mart(january, airports, root, "2025-04-01")
    assert {r["observation_dt"].month for r in left.collect()} == {1}


def test_missed_runs_are_caught_up_and_a_rerun_replaces_its_own_changes(spark):
    flights, airports = read_flights(spark, tables("sf0.001")), read_airports(spark, tables("sf0.001"))
    root = fresh_checkpoint(spark, "changes")
    early = flights.where("recorded_at < timestamp'2025-02-01 00:00:00Z'")
    current_flights.publish_status_changes(early, airports, root)
    whole = spark_rows(current_flights.publish_status_changes(flights, airports, root))
    assert_same(whole, spark_rows(current_flights.status_changes(flights, airports)))
    again = current_flights.publish_status_changes(flights, airports, root, [dt.date(2025, 2, 10)])
    assert_same(spark_rows(again), whole)


def test_reports_of_an_empty_fact_table_are_empty(spark, tmp_path):
    spark.createDataFrame([], FLIGHT_SCHEMA).write.parquet(f"{tmp_path}/flights.parquet")
    read_airports(spark, tables("odd")).write.parquet(f"{tmp_path}/airports.parquet")
    for func, name in CASES:
        places = {"mart_root": f"{tmp_path}/{name}"} if name == "corrected_status_mart" else {"root": f"{tmp_path}/{name}"} if name == "status_mart_changes" else {}
        assert func(spark, str(tmp_path), **places).collect() == []
