"""Queries whose output is an estimate or allows ties, checked against exact answers."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from conftest import tables
from tarmac.plans import flights

SCALES = ["sf0.01", "odd"]


def duck(folder):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW flights AS SELECT * FROM read_parquet('{folder}/flights.parquet')")
    return con


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_flight_numbers_within_bounds(spark, scale):
    folder = tables(scale)
    exact = {
        (d, a): (n, k)
        for d, a, n, k in duck(folder).sql(
            """SELECT CAST(departure_time AT TIME ZONE 'UTC' AS DATE), departure_airport, count(*), count(DISTINCT flight_no)
               FROM flights WHERE departure_time IS NOT NULL AND flight_no IS NOT NULL GROUP BY 1, 2"""
        ).fetchall()
    }
    got = flights.approx_distinct_flights_per_airport_day(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        n, k = exact[(r["observation_dt"], r["departure_airport"])]
        assert r["flights"] == n
        assert abs(r["est_flight_nos"] - k) <= (0.05 if k >= 1000 else 0.10) * k


@pytest.mark.parametrize("scale", SCALES)
def test_delay_quantiles_rank_within_one_percent(spark, scale):
    folder = tables(scale)
    delays: dict[str, list[float]] = {}
    for airport, delay in duck(folder).sql(
        """SELECT departure_airport, (epoch_us(actual_departure) - epoch_us(departure_time)) / 60000000.0
           FROM flights WHERE departure_time IS NOT NULL AND actual_departure IS NOT NULL AND departure_airport IS NOT NULL"""
    ).fetchall():
        delays.setdefault(airport, []).append(delay)
    got = {r["departure_airport"]: r for r in flights.approx_delay_quantiles_by_airport(spark, folder).collect()}
    assert set(got) == set(delays)
    for airport, values in delays.items():
        values.sort()
        n = len(values)
        r = got[airport]
        assert r["flights"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            lo = sum(1 for x in values if x < v - 1e-9)
            hi = sum(1 for x in values if x <= v + 1e-9)
            # Some rank of v among the sorted delays lies within 0.01 * n of q * n.
            assert lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n - 1


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters(spark, scale):
    folder = tables(scale)
    counts = dict(
        duck(folder).sql("SELECT departure_airport, count(*) FROM flights WHERE departure_airport IS NOT NULL GROUP BY 1").fetchall()
    )
    total = sum(counts.values())
    got = {r["departure_airport"]: r["est_flights"] for r in flights.approx_top_departure_airports(spark, folder).collect()}
    for code, n in counts.items():
        if n >= 0.02 * total:
            assert code in got
        if n < 0.01 * total:
            assert code not in got
    for code, est in got.items():
        assert abs(est - counts[code]) <= 0.001 * total


@pytest.mark.parametrize("scale", SCALES)
def test_latest_version_fixed_columns(spark, scale):
    folder = tables(scale)
    exact = {
        fid: (rec, versions)
        for fid, rec, versions in duck(folder).sql(
            """WITH d AS (SELECT DISTINCT * FROM flights)
               SELECT flight_id, max(recorded_at), count(*) FROM d GROUP BY flight_id"""
        ).fetchall()
    }
    got = flights.flight_latest_version(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        rec, versions = exact[r["flight_id"]]
        assert r["versions"] == versions
        assert r["recorded_at"].replace(tzinfo=None) == rec.astimezone(dt.timezone.utc).replace(tzinfo=None)
