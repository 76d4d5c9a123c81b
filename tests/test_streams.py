"""Streaming jobs: restart from the checkpoint, then compare with the batch or plain-Python answer."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import landing_reference as ref
from compare import assert_same, plain_rows, spark_rows
from conftest import tables
from tarmac.plans import flights as flight_reports
from tarmac.plans import landing, mart
from tarmac.sinks.partitions import read_day_range
from tarmac.sources.tables import FLIGHT_COLUMNS, FLIGHT_SCHEMA, read_airports, read_flights, read_landing_objects
from tarmac.streaming import flights as S
from tarmac.streaming import landing as L

UTC = dt.timezone.utc


def _split(df, col):
    """Two arrival waves: rows before and from the median of ``col``."""
    median = df.select(F.percentile_approx(F.unix_micros(col), 0.5, 100000).alias("m")).first()["m"]
    return df.where(F.unix_micros(col) < median), df.where(F.unix_micros(col) >= median)


def _append(df, folder):
    df.repartition(3).write.mode("append").parquet(folder)


@pytest.fixture
def base(scratch):
    path = os.path.join(scratch, f"stream-{uuid.uuid4().hex[:8]}")
    os.makedirs(path)
    return path


def _run_twice(spark, source_df, order_col, base, start):
    """Stage the first wave, run; stage the second wave, run again from the checkpoint."""
    src = os.path.join(base, "source")
    first, second = _split(source_df, order_col)
    for wave in (first, second):
        _append(wave, src)
        started = start(src)
        for q in started if isinstance(started, tuple) else (started,):
            q.awaitTermination()
            assert q.exception() is None


FLIGHT_SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", FLIGHT_SCALES)
def test_daily_window_counts_restart(spark, base, scale):
    folder = tables(scale)
    out, state = os.path.join(base, "out"), os.path.join(base, "state")
    _run_twice(
        spark,
        read_flights(spark, folder),
        "recorded_at",
        base,
        lambda src: S.daily_window_counts(S.flights_stream(spark, src, 2), out, state),
    )
    got = S.read_daily_window_counts(spark, out)
    batch = flight_reports.daily_status_counts(read_flights(spark, folder))
    want = batch.select(
        F.to_utc_timestamp(F.col("observation_dt").cast("timestamp"), spark.conf.get("spark.sql.session.timeZone")).alias("window_start"),
        F.to_utc_timestamp(F.date_add("observation_dt", 1).cast("timestamp"), spark.conf.get("spark.sql.session.timeZone")).alias("window_end"),
        "departure_airport",
        "status",
        "cnt",
    )
    assert_same(spark_rows(got), spark_rows(want))


@pytest.mark.parametrize("scale", FLIGHT_SCALES)
def test_watermarked_counts_follow_the_grace_rule(spark, base, scale):
    folder = tables(scale)
    out, state = os.path.join(base, "out"), os.path.join(base, "state")
    _run_twice(
        spark,
        read_flights(spark, folder),
        "recorded_at",
        base,
        lambda src: S.watermarked_daily_counts(S.flights_stream(spark, src, 2), out, state),
    )
    rows = pq.read_table(f"{folder}/flights.parquet", columns=["departure_time", "departure_airport", "status", "recorded_at"]).to_pylist()
    want = Counter()
    for r in rows:
        t = r["departure_time"]
        if t is None:
            continue
        day = t.astimezone(UTC).date()
        close = dt.datetime(day.year, day.month, day.day, tzinfo=UTC) + dt.timedelta(days=1, hours=48)
        if r["recorded_at"] < close:
            want[(day, r["departure_airport"], r["status"])] += 1
    got = S.read_watermarked_daily_counts(spark, out)
    assert_same(spark_rows(got), plain_rows((*k, n) for k, n in want.items()))


@pytest.mark.parametrize("scale", FLIGHT_SCALES)
def test_stream_dedup_keeps_each_distinct_row_once(spark, base, scale):
    folder = tables(scale)
    out, state = os.path.join(base, "out"), os.path.join(base, "state")
    _run_twice(
        spark,
        read_flights(spark, folder),
        "recorded_at",
        base,
        lambda src: S.dedup_flights(S.flights_stream(spark, src, 2), out, state),
    )
    got = spark_rows(spark.read.schema(FLIGHT_SCHEMA).parquet(out))
    rows = pq.read_table(f"{folder}/flights.parquet", columns=list(FLIGHT_COLUMNS)).to_pylist()
    want = plain_rows({tuple(r[c] for c in FLIGHT_COLUMNS) for r in rows})
    assert_same(got, want)


def plain_lag(folder):
    codes = set(pq.read_table(f"{folder}/airports.parquet")["iata_code"].to_pylist())
    last = {}
    for r in pq.read_table(f"{folder}/flights.parquet", columns=["departure_airport", "departure_time", "recorded_at"]).to_pylist():
        if r["departure_time"] is not None and r["departure_airport"] in codes:
            day = r["departure_time"].astimezone(dt.timezone.utc).date()
            last[day] = max(last.get(day, r["recorded_at"]), r["recorded_at"])
    for day, at in last.items():
        end = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
        yield day, at, (at - end).total_seconds()


def test_streaming_mart_equals_backfill(spark, base):
    folder = tables("sf0.001")
    paths = {k: os.path.join(base, k) for k in ("mart", "counts", "state")}
    dictionary = read_airports(spark, folder)
    _run_twice(
        spark,
        read_flights(spark, folder),
        "recorded_at",
        base,
        lambda src: S.status_mart(S.flights_stream(spark, src, 2), dictionary, paths["mart"], paths["counts"], paths["state"]),
    )
    lag = S.mart_lag(spark, dictionary, paths["mart"], paths["counts"]).select("observation_dt", "last_change_at", "lag_seconds")
    assert_same(spark_rows(lag), plain_rows(plain_lag(folder)))
    got = read_day_range(spark, paths["mart"], mart.MART_SCHEMA).drop("loaded_dttm", "month", "day")
    want = mart.mart_range_rows(read_flights(spark, folder), dictionary, "2025-01-01", "2025-03-31", "2025-04-01").drop("loaded_dttm")
    assert_same(spark_rows(got), spark_rows(want))


LANDING_SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", LANDING_SCALES)
def test_stream_ingest_restart_files_each_file_once(spark, base, scale):
    folder = tables(scale)
    paths = {k: os.path.join(base, k) for k in ("records", "quarantine", "state")}
    _run_twice(
        spark,
        read_landing_objects(spark, folder),
        "last_modified",
        base,
        lambda src: L.ingest(L.objects_stream(spark, src, 2), paths["records"], paths["quarantine"], paths["state"]),
    )
    got = L.read_ingested(spark, paths["records"])
    want = [(f["ds"], f["object_key"], i, m) for f, i, m in ref.readable_records(folder)]
    assert_same(spark_rows(got), plain_rows(want))
    want = []
    for f in ref.files(folder):
        if f["overlong"] and f["ds"] is not None:
            number, fields = next((k, r) for k, r in enumerate(f["records"], 1) if len(r) > len(f["header"]))
            want.append((f["ds"], f["object_key"], len(f["header"]), number, len(fields)))
    assert_same(spark_rows(L.quarantine_report(spark, paths["quarantine"])), plain_rows(want))


@pytest.mark.parametrize("scale", LANDING_SCALES)
def test_stream_day_totals_and_latest_match_batch(spark, base, scale):
    folder = tables(scale)
    objects = read_landing_objects(spark, folder)
    totals_out, latest_out = os.path.join(base, "totals"), os.path.join(base, "latest")
    _run_twice(spark, objects, "last_modified", base, lambda src: L.day_totals(L.objects_stream(spark, src, 2), totals_out, os.path.join(base, "s1")))
    q = L.latest_file_per_day(L.objects_stream(spark, os.path.join(base, "source"), 2), latest_out, os.path.join(base, "s2"))
    q.awaitTermination()
    assert_same(spark_rows(spark.read.parquet(latest_out)), spark_rows(landing.latest_file_per_day(spark, folder)))
    per = {}
    for f in ref.files(folder):
        if f["ds"] is None:
            continue
        n, ok, recs, last = per.get(f["ds"], (0, 0, 0, None))
        per[f["ds"]] = (
            n + 1,
            ok + (not f["overlong"]),
            recs + (0 if f["overlong"] else len(f["records"])),
            max(x for x in (last, f["last_modified"]) if x is not None),
        )
    assert_same(spark_rows(spark.read.parquet(totals_out)), plain_rows((d, *v) for d, v in per.items()))


def test_ingest_from_a_landing_folder_restarts_without_repeats(spark, base):
    root = "landing/flight_events/"
    area = os.path.join(base, "area")

    def put(key, body):
        path = os.path.join(area, root, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(body)

    paths = {k: os.path.join(base, k) for k in ("records", "quarantine", "state")}

    def run():
        q = L.ingest(L.objects_stream_from_files(spark, area), paths["records"], paths["quarantine"], paths["state"])
        q.awaitTermination()
        assert q.exception() is None

    # Made-up landing files for the test.
    put("2024-01-15/a.csv", "id,st\n1,ok")
    run()
    run()
    assert L.read_ingested(spark, paths["records"]).count() == 1
    put("2024-01-15/b.csv", 'id,st\n2,"late, very"\n3,ok')
    put("2024-01-16/c.csv", "id,st\n4,ok,extra")
    run()
    got = {(r["object_key"].rsplit("/", 1)[-1], r["record_no"]): r["fields"] for r in L.read_ingested(spark, paths["records"]).collect()}
    assert got == {("a.csv", 1): {"id": "1", "st": "ok"}, ("b.csv", 1): {"id": "2", "st": "late, very"}, ("b.csv", 2): {"id": "3", "st": "ok"}}
    assert [tuple(r)[1:] for r in L.quarantine_report(spark, paths["quarantine"]).collect()] == [(f"{root}2024-01-16/c.csv", 2, 1, 3)]


def test_change_log_writes_only_changes_and_is_read_from_few_folders(spark, base, monkeypatch):
    from tarmac.sinks import upsert

    monkeypatch.setattr(upsert, "FAN_IN", 3)
    out = os.path.join(base, "out")
    keys, day = ["day", "airport", "status"], F.col("day")
    days = [dt.date(2025, 2, 14), dt.date(2025, 2, 15)]
    want = {}
    for epoch in range(11):
        changed = [(days[epoch % 2], None if epoch == 4 else f"A{epoch}", None, epoch), (days[0], "hub", "ok", 10 * epoch)]
        changed = changed if epoch != 6 else []
        want |= {row[:3]: row[3] for row in changed}
        batch = spark.createDataFrame(changed, "day date, airport string, status string, cnt long")
        for _ in range(2 if epoch in (3, 8) else 1):  # some micro-batches are replayed after a failure
            upsert.write_changes(batch, out, epoch, day, keys)
            assert upsert.changed_days(spark, out, epoch) == sorted({row[0] for row in changed})
        if (epoch + 1) % 3:
            assert spark.read.parquet(f"{out}/epoch={epoch}").count() == len(changed)
        got = upsert.latest_values(spark, out, batch.schema, keys).collect()
        assert len(got) == len(want) and {tuple(r)[:3]: r["cnt"] for r in got} == want
    assert [f.rpartition("=")[2] for f in upsert._folders(out, 10)] == ["10", "9", "8"]
    assert {r["day"] for r in upsert.latest_values(spark, out, batch.schema, keys, days[1:]).collect()} == {days[1]}
    os.makedirs(f"{out}/epoch=11")  # a micro-batch that failed before its folder was complete
    assert upsert.latest_values(spark, out, batch.schema, keys).count() == len(want)


def test_status_history_is_the_same_in_any_order_of_arrival(spark, base):
    from tarmac.sources.tables import FLIGHT_SCHEMA
    from tarmac.streaming import flights as S

    def moment(hour):
        return dt.datetime(2025, 2, 14, hour, tzinfo=dt.timezone.utc)

    # Made-up flights for the test: repeated moments, a null status and rows that arrive late.
    seen = [(1, 9, "Delayed"), (1, 5, "Scheduled"), (2, 5, None), (1, 7, "Scheduled"), (1, 9, "Arrived"), (1, 6, "Delayed"), (2, 6, None), (2, 7, "Arrived"), (1, 5, "Scheduled")]
    want = {
        (1, 1, "Scheduled", 5, 6), (1, 2, "Delayed", 6, 7), (1, 3, "Scheduled", 7, 9), (1, 4, "Delayed", 9, None),
        (2, 1, None, 5, 7), (2, 2, "Arrived", 7, None),
    }
    for name, rows in (("forward", seen), ("backward", seen[::-1])):
        for part in range(0, len(rows), 3):
            slice_ = spark.createDataFrame([(i, moment(h), s) for i, h, s in rows[part : part + 3]], "flight_id long, recorded_at timestamp, status string")
            spark.createDataFrame([], FLIGHT_SCHEMA).unionByName(slice_, allowMissingColumns=True).coalesce(1).write.mode("append").parquet(f"{base}/{name}/source")
            query = S.status_history(S.flights_stream(spark, f"{base}/{name}/source"), f"{base}/{name}/out", f"{base}/{name}/state")
            query.awaitTermination()
            assert query.exception() is None
        got = S.read_status_history(spark, f"{base}/{name}/out")
        hours = got.select("flight_id", "period_no", "status", F.hour("valid_from"), F.hour("valid_to"))
        assert sorted(map(tuple, hours.collect()), key=str) == sorted(want, key=str)
