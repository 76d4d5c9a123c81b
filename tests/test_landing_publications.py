"""The event table, missed files and landing folders against plain Python over the same objects."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

import landing_reference as ref
from compare import assert_same, plain_rows, spark_rows
from conftest import tables
from tarmac.plans import landing, landing_outputs
from tarmac.sources.landing import DEFAULT_ROOT, LandingFolder


def plain_event_table(folder):
    uploaded = {o["object_key"]: o["last_modified"] for o in ref.load_objects(folder)}
    names = [n for n, _ in ref.EVENT if n != "event_id"]
    for event, copies in ref.group((e for e in ref.event_dicts(folder) if e["event_id"] is not None), lambda e: e["event_id"]).items():
        copies.sort(key=lambda e: (uploaded[e["object_key"]], e["object_key"].encode(), e["record_no"]))
        values = {n: next((e[n] for e in reversed(copies) if e[n] is not None), None) for n in names}
        yield ref.utc_day(values["sched_dep"]), event, *values.values(), len(copies), copies[-1]["object_key"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_event_table_has_each_event_once(spark, scale):
    folder, out = tables(scale), tempfile.mkdtemp(prefix="tarmac-events-")
    expected = plain_rows(plain_event_table(folder))
    for _ in range(2):  # a rerun leaves no event twice
        found = landing_outputs.publish_event_table(spark, folder, out)
        assert_same(spark_rows(found), expected)
    without = {(e["object_key"], e["record_no"]) for e in ref.event_dicts(folder) if e["event_id"] is None}
    assert {(r["object_key"], r["record_no"]) for r in spark.read.parquet(f"{out}/without_id").collect()} == without
    days = {name for name in os.listdir(f"{out}/events") if name.startswith("event_day=")}
    assert len(days) == len({row[0] for row in expected})


def plain_missed(folder):
    for day, files in ref.group((f for f in ref.files(folder) if f["ds"] is not None), lambda f: f["ds"]).items():
        start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
        taken = set()
        for quarter in range(1, 97):
            there = [f["object_key"] for f in files if f["last_modified"] <= start + quarter * dt.timedelta(minutes=15)]
            taken |= {max(there)} if there else set()
        for f in files:
            if f["object_key"] not in taken:
                late = f["last_modified"] > start + dt.timedelta(days=1)
                yield day, f["object_key"], "late" if late else "overtaken", "failed" if f["overlong"] else "written", None if f["overlong"] else len(f["records"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_missed_files_are_copied_and_no_others(spark, scale):
    folder, out = tables(scale), tempfile.mkdtemp(prefix="tarmac-copies-")
    expected = list(plain_missed(folder))
    assert_same(spark_rows(landing_outputs.copy_missed_files(spark, folder, out)), plain_rows(expected))
    copies = {(os.path.basename(d)[3:], name) for d, names, _ in os.walk(out) for name in names if name.startswith("source_file=")}
    assert copies == {(str(day), "source_file=" + key.rpartition("/")[2]) for day, key, _, status, _ in expected if status == "written"}


def test_runs_include_their_own_moment(spark):
    day = dt.datetime(2025, 2, 14, tzinfo=dt.timezone.utc)
    at = {"a": -60, "b": 15, "c": 15.1, "d": 30, "e": 24 * 60, "f": 24 * 60 + 0.1}  # minutes after the day began
    rows = [(day.date(), k, day + dt.timedelta(minutes=m)) for k, m in at.items()] + [(None, "g", day)]
    found = landing.missed_files(spark.createDataFrame(rows, "ds date, object_key string, last_modified timestamp"))
    assert {tuple(r)[1:] for r in found.collect()} == {("a", "overtaken"), ("c", "overtaken"), ("f", "late")}


def test_names_in_a_landing_folder_are_literal(spark):
    # The files and their names are made up; the folder repeats the landing root, and a body isn't UTF-8.
    area, out = (tempfile.mkdtemp(prefix="tarmac-area-") for _ in range(2))
    area = f"{area}/{DEFAULT_ROOT}copy"
    names = ["2025-02-14/a b.csv", "2025-02-14/c[1]%20{x}.csv", "2025-02-15/é?*.csv", "2025-02-15/bare.csv", "2025-02-16/bad.csv", "notes/2025-02-16/d.csv"]
    bodies = [b"x\n1\n2\n", b"x,y\n1,2\n", b"x\n\xff\n", b"x\n", b"x\n1,2\n", b"x\n1\n"]
    for name, body in zip(names, bodies):
        path = f"{area}/{DEFAULT_ROOT}{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as out_file:
            out_file.write(body)
    found = landing_outputs.compact_landing_folder(spark, LandingFolder(area), out).collect()
    rows = {r["object_key"].removeprefix(DEFAULT_ROOT): (r["status"], r["records"]) for r in found}
    assert rows == dict(zip(names[:5], [("written", 2), ("written", 1), ("written", 1), ("written", 0), ("failed", None)]))
    assert spark.read.parquet(f"{out}/ds=2025-02-14").count() == 3
    assert spark.read.parquet(f"{out}/ds=2025-02-15").where(F.col("x") == "�").count() == 1
    assert landing.inspect_latest_file(spark, LandingFolder(area)).first()["object_key"] == f"{DEFAULT_ROOT}notes/2025-02-16/d.csv"
