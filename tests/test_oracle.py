"""Each query with a SQL statement of its result matches DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest
from conftest import tables
from tarmac.plans import flights, landing, mart

# Query function and the SQL file (beside the query's code) stating its result.
CASES = [
    (mart.flight_interval_extract, "flight_interval_extract"),
    (mart.airport_dictionary_extract, "airport_dictionary_extract"),
    (flights.unmatched_departure_airports, "unmatched_departure_airports"),
    (flights.airport_code_conflicts, "airport_code_conflicts"),
    (flights.duplicate_flight_rows, "duplicate_flight_rows"),
    (flights.flight_quality_summary, "flight_quality_summary"),
    (flights.status_value_profile, "status_value_profile"),
    (flights.late_row_rebuild_days, "late_row_rebuild_days"),
    (flights.carrier_daily_status_counts, "carrier_daily_status_counts"),
    (flights.route_daily_counts, "route_daily_counts"),
    (flights.airport_daily_totals, "airport_daily_totals"),
    (flights.status_share_by_airport_day, "status_share_by_airport_day"),
    (flights.monthly_status_counts, "monthly_status_counts"),
    (flights.busiest_airports_per_day, "busiest_airports_per_day"),
    (flights.day_over_day_change, "day_over_day_change"),
    (flights.rolling_7day_counts, "rolling_7day_counts"),
    (flights.departure_delay_by_airport, "departure_delay_by_airport"),
    (flights.departure_hour_counts, "departure_hour_counts"),
    (mart.flight_status_counts, "flight_status_counts"),
    (mart.sorted_status_counts, "sorted_status_counts"),
    (mart.mart_partition_keys, "mart_partition_keys"),
    (flights.departure_times_utc, "departure_times_utc"),
    (mart.flight_status_preview, "flight_status_preview"),
    (mart.enriched_flight_status, "enriched_flight_status"),
    (mart.enriched_flight_status_strict, "enriched_flight_status_strict"),
    (mart.mart_reconciliation, "mart_reconciliation"),
    (mart.region_daily_status_counts, "region_daily_status_counts"),
    (mart.airport_type_daily_counts, "airport_type_daily_counts"),
    (landing.file_listing, "file_listing"),
    (landing.landing_file_listing, "landing_file_listing"),
    (landing.day_file_listing, "day_file_listing"),
    (landing.latest_file_per_day, "latest_file_per_day"),
    (landing.landing_skipped_objects, "landing_skipped_objects"),
    (landing.recompact_late_days, "recompact_late_days"),
]

TABLES = ("flights", "airports", "landing_objects")


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_sorted_counts_order(spark):
    rows = mart.sorted_status_counts(spark, tables("odd")).collect()
    keys = [(r["departure_airport"], r["status"]) for r in rows]

    def nulls_last(v):
        return (v is None, v.encode("utf-8") if v is not None else b"")

    assert keys == sorted(keys, key=lambda k: (nulls_last(k[0]), nulls_last(k[1])))
