"""Mart rules on small made-up flights: interval edges, NULL keys, duplicate codes, overwrite scope."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tarmac.functions.time import day_interval
from tarmac.plans import mart
from tarmac.sources.tables import FLIGHT_COLUMNS

UTC = dt.timezone.utc


def tsarr(values):
    return pa.array(values, pa.timestamp("us", tz="UTC"))


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text).astimezone(UTC)


# (departure_time, departure_airport, status) - made up for the test.
FLIGHTS = [
    ("2024-01-14T23:59:59.999999+00:00", "JFK", "on_time"),
    ("2024-01-15T00:00:00+00:00", "JFK", "on_time"),
    ("2024-01-15T12:00:00+00:00", "JFK", "on_time"),
    ("2024-01-14T19:30:00-05:00", "JFK", "delayed"),
    ("2024-01-15T23:59:59.999999+00:00", "LAX", "cancelled"),
    ("2024-01-15T08:00:00+00:00", "LAX", None),
    ("2024-01-15T09:00:00+00:00", "ZZZ", "on_time"),
    ("2024-01-15T10:00:00+00:00", None, "on_time"),
    ("2024-01-15T11:00:00+00:00", "DUP", "on_time"),
    ("2024-01-16T00:00:00+00:00", "JFK", "on_time"),
    ("2024-01-15T20:00:00-08:00", "LAX", "on_time"),
    (None, "JFK", "on_time"),
]

AIRPORTS = [
    ("large", "Alpha", "US-NY", "JFK"),
    ("large", "Bravo", "US-CA", "LAX"),
    ("small", "Dup One", "US-TX", "DUP"),
    ("closed", "Dup Two", "US-TX", "DUP"),
    ("heliport", "No Code One", "US-AK", None),
    ("heliport", "No Code Two", "US-AK", None),
    ("medium", "Unused", "US-WA", "SEA"),
]


@pytest.fixture(scope="module")
def edge_tables(scratch):
    folder = os.path.join(scratch, f"mart-edges-{uuid.uuid4().hex[:6]}")
    os.makedirs(folder)
    n = len(FLIGHTS)
    flights = pa.table(
        {
            "flight_id": pa.array(range(n), pa.int64()),
            "flight_no": [f"XX{i}" for i in range(n)],
            "carrier": ["XX"] * n,
            "departure_airport": [f[1] for f in FLIGHTS],
            "arrival_airport": ["SEA"] * n,
            "departure_time": tsarr([ts(f[0]) for f in FLIGHTS]),
            "actual_departure": tsarr([None] * n),
            "actual_arrival": tsarr([None] * n),
            "status": [f[2] for f in FLIGHTS],
            "aircraft_code": ["320"] * n,
            "seats": pa.array([180] * n, pa.int32()),
            "recorded_at": tsarr([dt.datetime(2024, 1, 16, 1, tzinfo=UTC)] * n),
            "remarks": [None] * n,
        }
    )
    assert flights.column_names == list(FLIGHT_COLUMNS)
    pq.write_table(flights, os.path.join(folder, "flights.parquet"))
    m = len(AIRPORTS)
    airports = pa.table(
        {
            "airport_id": pa.array(range(m), pa.int64()),
            "ident": [f"ID{i}" for i in range(m)],
            "type": [a[0] for a in AIRPORTS],
            "name": [a[1] for a in AIRPORTS],
            "iso_region": [a[2] for a in AIRPORTS],
            "iata_code": [a[3] for a in AIRPORTS],
        }
    )
    pq.write_table(airports, os.path.join(folder, "airports.parquet"))
    return folder


EXPECTED_COUNTS = {
    ("DUP", "on_time", 1),
    ("JFK", "delayed", 1),
    ("JFK", "on_time", 2),
    ("LAX", "cancelled", 1),
    ("LAX", None, 1),
    ("ZZZ", "on_time", 1),
    (None, "on_time", 1),
}


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_counts_in_any_session_zone(spark, edge_tables, session_time_zone, zone):
    session_time_zone(zone)
    rows = mart.flight_status_counts(spark, edge_tables, "2024-01-15").collect()
    assert {(r["departure_airport"], r["status"], r["cnt"]) for r in rows} == EXPECTED_COUNTS
    assert {r["observation_dt"] for r in rows} == {dt.date(2024, 1, 15)}
    assert {r["loaded_dttm"] for r in rows} == {dt.datetime(2024, 1, 16)}


def test_preview_orders_nulls_last(spark, edge_tables):
    rows = mart.flight_status_preview(spark, edge_tables, "2024-01-15").collect()
    order = [(r["rank"], r["departure_airport"], r["status"]) for r in rows]
    assert order == [
        (1, "DUP", "on_time"),
        (2, "JFK", "delayed"),
        (3, "JFK", "on_time"),
        (4, "LAX", "cancelled"),
        (5, "LAX", None),
        (6, "ZZZ", "on_time"),
        (7, None, "on_time"),
    ]


def test_null_keys_match_by_default(spark, edge_tables, session_time_zone):
    session_time_zone("America/Los_Angeles")
    rows = mart.enriched_flight_status(spark, edge_tables, "2024-01-15").collect()
    assert len(rows) == 8 and sum(r["cnt"] for r in rows) == 9
    assert list(rows[0].asDict()) == list(mart.MART_COLUMNS)
    strict = mart.enriched_flight_status_strict(spark, edge_tables, "2024-01-15").collect()
    assert len(strict) == 6 and sum(r["cnt"] for r in strict) == 7


def test_reconciliation_laws(spark, edge_tables):
    r = mart.mart_reconciliation(spark, edge_tables, "2024-01-15").first()
    assert r["interval_rows"] == r["counted_rows"] == 8
    assert r["groups"] == 7 and r["matched_groups"] == 6
    assert r["mart_rows"] == 8 and r["mart_cnt_sum"] == 9 and r["unmatched_rows"] == 1


def test_adjacent_intervals_do_not_overlap(spark, edge_tables):
    a = mart.flight_interval_extract(spark, edge_tables, *day_interval("2024-01-15")).count()
    b = mart.flight_interval_extract(spark, edge_tables, *day_interval("2024-01-16")).count()
    both = mart.flight_interval_extract(spark, edge_tables, day_interval("2024-01-15")[0], day_interval("2024-01-16")[1]).count()
    assert a + b == both and a == 8
    with pytest.raises(ValueError):
        mart.flight_interval_extract(spark, edge_tables, day_interval("2024-01-16")[0], day_interval("2024-01-15")[0])


def test_mart_partition_overwrite_scope(spark, edge_tables, scratch):
    root = os.path.join(scratch, f"mart-{uuid.uuid4().hex[:6]}")
    d15 = mart.flight_status_mart(spark, edge_tables, "2024-01-15", mart_root=root).collect()
    d16 = mart.flight_status_mart(spark, edge_tables, "2024-01-16", mart_root=root).collect()
    assert len(d15) == 8 and len(d16) == 2
    assert os.path.isdir(os.path.join(root, "month=202401", "day=20240115"))
    # Rerun the 16th after its input lost all rows: its partition empties, the 15th stays.
    empty = spark.createDataFrame([], mart.MART_SCHEMA)
    assert mart.publish_mart_day(empty, root, "2024-01-16").count() == 0
    from tarmac.sinks.partitions import read_day

    assert Counter(read_day(spark, root, dt.date(2024, 1, 15), mart.MART_SCHEMA).collect()) == Counter(d15)
    rerun = mart.flight_status_mart(spark, edge_tables, "2024-01-15", mart_root=root).collect()
    assert Counter(rerun) == Counter(d15)


def test_backfill_replaces_range_and_clears_empty_days(spark, edge_tables, scratch):
    root = os.path.join(scratch, f"mart-{uuid.uuid4().hex[:6]}")
    outside = mart.flight_status_mart(spark, edge_tables, "2024-01-16", mart_root=root).collect()
    stale = spark.createDataFrame(
        [(dt.date(2024, 1, 13), "OLD", "t", "n", "r", "s", 5, dt.datetime(2024, 1, 1))], mart.MART_SCHEMA
    )
    mart.publish_mart_day(stale, root, "2024-01-13")
    rows = mart.mart_backfill(spark, edge_tables, "2024-01-13", "2024-01-15", "2024-01-20", mart_root=root).collect()
    assert len(rows) == 9 and {r["observation_dt"] for r in rows} == {dt.date(2024, 1, 14), dt.date(2024, 1, 15)}
    from tarmac.sinks.partitions import read_day

    assert read_day(spark, root, dt.date(2024, 1, 13), mart.MART_SCHEMA).count() == 0
    assert len(read_day(spark, root, dt.date(2024, 1, 16), mart.MART_SCHEMA).collect()) == len(outside)


def test_zone_less_fact_times_are_read_as_utc(spark, edge_tables, scratch, session_time_zone):
    # The same flights stored with UTC wall-clock (zone-less) times.
    folder = os.path.join(scratch, f"ntz-{uuid.uuid4().hex[:6]}")
    os.makedirs(folder)
    table = pq.read_table(os.path.join(edge_tables, "flights.parquet"))
    for name in ("departure_time", "actual_departure", "actual_arrival", "recorded_at"):
        i = table.column_names.index(name)
        table = table.set_column(i, name, table.column(name).cast(pa.timestamp("us")))
    pq.write_table(table, os.path.join(folder, "flights.parquet"))
    pq.write_table(pq.read_table(os.path.join(edge_tables, "airports.parquet")), os.path.join(folder, "airports.parquet"))
    session_time_zone("America/Los_Angeles")
    rows = mart.flight_status_counts(spark, folder, "2024-01-15").collect()
    assert {(r["departure_airport"], r["status"], r["cnt"]) for r in rows} == EXPECTED_COUNTS


def test_zone_less_interval_reaches_the_scan(spark, edge_tables, scratch):
    # The same flights stored with UTC wall-clock (zone-less) times.
    folder = os.path.join(scratch, f"ntz-{uuid.uuid4().hex[:6]}")
    os.makedirs(folder)
    table = pq.read_table(os.path.join(edge_tables, "flights.parquet"))
    i = table.column_names.index("departure_time")
    table = table.set_column(i, "departure_time", table.column("departure_time").cast(pa.timestamp("us")))
    pq.write_table(table, os.path.join(folder, "flights.parquet"))
    df = mart.flight_status_counts(spark, folder, "2024-01-15")
    plan = df._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters"):]
    # Spark abbreviates long filter lists in plan text; the lower bound is always shown in full.
    assert "GreaterThanOrEqual(departure_time,2024-01-15T00:00)" in pushed and "LessThan(departu" in pushed
    assert "departure_time:timestamp_ntz" in pushed
    assert {(r["departure_airport"], r["status"], r["cnt"]) for r in df.collect()} == EXPECTED_COUNTS
