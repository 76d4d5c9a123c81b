"""Landing jobs against a plain-Python version of the same rules (see landing_reference)."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

import landing_reference as ref
from compare import assert_same, plain_rows, spark_rows
from conftest import tables
from tarmac.plans import landing
from tarmac.sources import landing as source

SCALES = ["sf0.01", "odd"]
DAY = dt.date(2025, 2, 14)


@pytest.fixture(params=SCALES)
def folder(request):
    return tables(request.param)


def test_parse_matches_python_csv(spark, folder):
    parsed = source.parse_files(source.landing_csv_files(spark.read.parquet(f"{folder}/landing_objects.parquet")))
    got = {r["object_key"]: (list(r["header"]), [list(x) for x in r["rows"]]) for r in parsed.collect()}
    want = {f["object_key"]: (f["header"], f["records"]) for f in ref.files(folder)}
    assert got == want


def test_file_listing_and_row_counts(spark, folder):
    want = plain_rows((f["object_key"], f["ds"], len(f["records"]), f["overlong"]) for f in ref.files(folder))
    assert_same(spark_rows(landing.landing_file_row_counts(spark, folder)), want)


def test_header_variants(spark, folder):
    by = defaultdict(list)
    for f in ref.files(folder):
        by[tuple(f["header"])].append(f)
    want = []
    for header, fs in by.items():
        keys = [f["object_key"] for f in fs]
        days = [f["ds"] for f in fs if f["ds"] is not None]
        want.append((header, len(header), len(fs), min(keys), max(keys), min(days, default=None), max(days, default=None)))
    assert_same(spark_rows(landing.landing_header_variants(spark, folder)), plain_rows(want))


def test_column_types(spark, folder):
    files_with = Counter()
    values = defaultdict(list)
    for f in ref.files(folder):
        if f["overlong"]:
            continue
        for c in set(f["columns"]):
            files_with[c] += 1
        for r in f["records"]:
            for c, v in ref.record_map(f["columns"], r).items():
                values[c].append(v)
    want = [(c, n, sum(v is not None for v in values[c]), ref.infer(values[c])) for c, n in files_with.items()]
    assert_same(spark_rows(landing.landing_column_types(spark, folder)), plain_rows(want))


def test_malformed_records(spark, folder):
    want = []
    for f in ref.files(folder):
        h = len(f["header"])
        for i, r in enumerate(f["records"], start=1):
            if len(r) != h:
                want.append((f["object_key"], f["ds"], i, h, len(r), "short" if len(r) < h else "long"))
    assert_same(spark_rows(landing.landing_malformed_records(spark, folder)), plain_rows(want))


def test_null_tokens(spark, folder):
    want = Counter()
    for f in ref.files(folder):
        for r in f["records"]:
            for c, v in zip(f["columns"], r):
                if v in ref.NULLS:
                    want[(c, v)] += 1
    rows = [(c, t, n) for (c, t), n in want.items()]
    assert_same(spark_rows(landing.landing_null_tokens(spark, folder)), plain_rows(rows))


def test_events_conformed(spark, folder):
    assert_same(spark_rows(landing.landing_events_conformed(spark, folder)), plain_rows(ref.events(folder)))


def test_status_counts(spark, folder):
    want = Counter()
    for f, _, m in ref.readable_records(folder):
        s = m.get("sched_dep")
        day = None
        if s is not None and len(s) >= 10:
            try:
                if ref.re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s[:10]):
                    day = dt.date.fromisoformat(s[:10])
            except ValueError:
                day = None
        want[(day, m.get("dep_airport"), m.get("status"))] += 1
    rows = [(*k, n) for k, n in want.items()]
    assert_same(spark_rows(landing.landing_status_counts(spark, folder)), plain_rows(rows))


def test_daily_summary(spark, folder):
    objs = [ref.listing(o) for o in ref.load_objects(folder)]
    per = defaultdict(lambda: [0, 0, 0, 0])
    for f in ref.files(folder):
        if f["ds"] is None:
            continue
        p = per[f["ds"]]
        p[0] += 1
        p[1] += f["size_bytes"]
        if f["overlong"]:
            p[3] += 1
        else:
            p[2] += len(f["records"])
    rows = []
    for ds, (n, b, recs, bad) in per.items():
        others = sum(1 for o in objs if not o["is_csv"] and o["folder"] == ds.isoformat())
        rows.append((ds, n, b, recs, bad, others))
    assert_same(spark_rows(landing.landing_daily_summary(spark, folder)), plain_rows(rows))


def test_duplicate_records(spark, folder):
    by = ref.group([e for e in ref.event_dicts(folder) if e["event_id"] is not None], lambda e: e["event_id"])
    rows = []
    for eid, es in by.items():
        if len(es) < 2:
            continue
        sig = {(e["flight_no"], e["dep_airport"], e["sched_dep"], e["status"]) for e in es}
        rows.append((eid, len(es), len({e["object_key"] for e in es}), len({e["ds"] for e in es}), len(sig) == 1))
    assert_same(spark_rows(landing.landing_duplicate_records(spark, folder)), plain_rows(rows))


def test_event_day_mismatch(spark, folder):
    want = Counter()
    for e in ref.event_dicts(folder):
        day = ref.utc_day(e["sched_dep"])
        if day is None or day != e["ds"]:
            want[(e["ds"], day)] += 1
    assert_same(spark_rows(landing.landing_event_day_mismatch(spark, folder)), plain_rows((*k, n) for k, n in want.items()))


def test_unknown_airports(spark, folder):
    import pyarrow.parquet as pq

    codes = {c for c in pq.read_table(f"{folder}/airports.parquet", columns=["iata_code"]).column(0).to_pylist() if c is not None}
    by = ref.group([e for e in ref.event_dicts(folder) if e["dep_airport"] is not None and e["dep_airport"] not in codes], lambda e: e["dep_airport"])
    rows = [(c, len(es), len({e["object_key"] for e in es}), min(e["ds"] for e in es), max(e["ds"] for e in es)) for c, es in by.items()]
    assert_same(spark_rows(landing.landing_unknown_airports(spark, folder)), plain_rows(rows))


def test_delay_stats(spark, folder):
    by = ref.group([e for e in ref.event_dicts(folder) if e["delay_min"] is not None], lambda e: (e["ds"], e["dep_airport"]))
    rows = []
    for (ds, ap), es in by.items():
        d = [e["delay_min"] for e in es]
        rows.append((ds, ap, len(d), sum(d) / len(d), max(d), sum(x >= 15 for x in d)))
    assert_same(spark_rows(landing.landing_delay_stats_by_airport(spark, folder)), plain_rows(rows))


def test_hourly_event_counts(spark, folder):
    def hour(t):
        return None if t is None else t.replace(minute=0, second=0, microsecond=0)

    by = ref.group(ref.event_dicts(folder), lambda e: hour(e["event_time"]))
    rows = [(h, len(es), len({e["status"] for e in es if e["status"] is not None})) for h, es in by.items()]
    assert_same(spark_rows(landing.landing_hourly_event_counts(spark, folder)), plain_rows(rows))


def test_approx_distinct_flights_within_bounds(spark, folder):
    by = ref.group([e for e in ref.event_dicts(folder) if e["flight_no"] is not None], lambda e: e["ds"])
    got = {r["ds"]: r for r in landing.approx_landing_distinct_flights(spark, folder).collect()}
    assert set(got) == set(by)
    for ds, es in by.items():
        exact = len({e["flight_no"] for e in es})
        assert got[ds]["records"] == len(es)
        tol = 0.05 if exact >= 1000 else 0.10
        assert abs(got[ds]["est_flights"] - exact) <= tol * exact


def _day_files(folder):
    return [f for f in ref.files(folder) if f["folder"] == DAY.isoformat()]


def test_day_records_by_name(spark, folder):
    fs = _day_files(folder)
    if any(f["overlong"] for f in fs) or not fs:
        with pytest.raises(Exception, match="more fields than the header|no landing CSV file"):
            landing.day_records_by_name(spark, folder).collect()
        return
    rows = [
        (DAY, f["object_key"], f["file_name"], i, ref.record_map(f["columns"], r))
        for f in fs
        for i, r in enumerate(f["records"], start=1)
    ]
    assert_same(spark_rows(landing.day_records_by_name(spark, folder)), plain_rows(rows))


def test_inspect_latest_files(spark, folder):
    fs = ref.files(folder)
    latest = max(fs, key=lambda f: f["object_key"])
    if latest["overlong"]:
        with pytest.raises(Exception, match="more fields than the header"):
            landing.inspect_latest_file(spark, folder).collect()
    else:
        want = [(latest["object_key"], latest["file_name"], len(latest["records"]),
                 [ref.record_map(latest["columns"], r) for r in latest["records"][:5]])]
        assert_same(spark_rows(landing.inspect_latest_file(spark, folder)), plain_rows(want))
    day = _day_files(folder)
    if day:
        f = max(day, key=lambda f: f["object_key"])
        if not f["overlong"]:
            want = [(DAY, f["object_key"], f["file_name"], len(f["records"]),
                     [ref.record_map(f["columns"], r) for r in f["records"][:5]])]
            assert_same(spark_rows(landing.inspect_day_latest_file(spark, folder)), plain_rows(want))
            parsed = [(f["object_key"], i, ref.record_map(f["columns"], r)) for i, r in enumerate(f["records"], 1)]
            assert_same(spark_rows(landing.parse_landing_file(spark, folder)), plain_rows(parsed))
