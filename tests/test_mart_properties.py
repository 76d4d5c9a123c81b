"""Laws of the status counts over random intervals of the fact table."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import tables
from tarmac.plans import mart
from tarmac.sources.tables import read_airports, read_flights

UTC = dt.timezone.utc
SPAN_START = dt.datetime(2024, 12, 30, tzinfo=UTC)
SPAN_MINUTES = 100 * 24 * 60


def departures(folder):
    return pq.read_table(f"{folder}/flights.parquet", columns=["departure_time"]).column(0).to_pylist()


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(
    st.integers(min_value=0, max_value=SPAN_MINUTES - 2),
    st.integers(min_value=1, max_value=SPAN_MINUTES // 4),
    st.integers(min_value=1, max_value=SPAN_MINUTES // 4),
)
def test_counts_partition_adjacent_intervals(spark, start_min, len_a, len_b):
    folder = tables("sf0.001")
    a = SPAN_START + dt.timedelta(minutes=start_min)
    b = a + dt.timedelta(minutes=len_a)
    c = b + dt.timedelta(minutes=len_b)
    flights = read_flights(spark, folder)
    times = departures(folder)

    def total(lo, hi):
        rows = mart.status_counts(flights, lo, hi, "2025-04-01").agg({"cnt": "sum"}).first()[0]
        return rows or 0

    expected_ab = sum(1 for t in times if t is not None and a <= t < b)
    expected_bc = sum(1 for t in times if t is not None and b <= t < c)
    assert total(a, b) == expected_ab
    assert total(b, c) == expected_bc
    assert total(a, c) == expected_ab + expected_bc


def test_mart_count_law(spark):
    folder = tables("odd")
    flights, airports = read_flights(spark, folder), read_airports(spark, folder)
    for day in ("2025-01-15", "2025-02-14", "2025-03-31"):
        r = mart.mart_reconciliation(spark, folder, day).first()
        rows = mart.mart_rows(flights, airports, *mart.day_interval(day), "2025-04-01").collect()
        assert r["counted_rows"] == r["interval_rows"]
        assert r["mart_rows"] == len(rows) and r["mart_cnt_sum"] == sum(x["cnt"] for x in rows)
        assert r["mart_cnt_sum"] >= r["counted_rows"] - r["unmatched_rows"]
