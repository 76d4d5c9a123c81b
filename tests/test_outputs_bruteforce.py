"""Published landing outputs read back and compared with the plain-Python rules."""

from __future__ import annotations

import csv
import glob
import io
import os
import uuid
from collections import Counter, defaultdict

import pytest

import landing_reference as ref
from conftest import tables
from tarmac.plans import landing_outputs

SCALES = ["sf0.01", "odd"]


def typed(value, kind):
    if value is None:
        return None
    if kind == "long":
        return int(value)
    if kind == "double":
        return float(value)
    if kind == "boolean":
        return value.lower() == "true"
    return value


def render(value) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


@pytest.mark.parametrize("scale", SCALES)
def test_latest_file_copies(spark, scratch, scale):
    folder = tables(scale)
    dest = os.path.join(scratch, f"copies-{uuid.uuid4().hex[:6]}")
    summary = {r["ds"]: r for r in landing_outputs.copy_latest_file_each_day(spark, folder, dest_root=dest).collect()}
    by_day = defaultdict(list)
    for f in ref.files(folder):
        if f["ds"] is not None:
            by_day[f["ds"]].append(f)
    assert set(summary) == set(by_day)
    for ds, fs in by_day.items():
        f = max(fs, key=lambda x: x["object_key"])
        row = summary[ds]
        assert row["object_key"] == f["object_key"] and row["source_file"] == f["file_name"]
        written = glob.glob(os.path.join(dest, f"ds={ds.isoformat()}", "source_file=*", "*.csv"))
        if f["overlong"]:
            assert row["status"] == "failed" and row["rows_written"] is None and not written
            continue
        assert row["status"] == "written" and row["rows_written"] == len(f["records"])
        maps = [ref.record_map(f["columns"], r) for r in f["records"]]
        kinds = {c: ref.infer([m[c] for m in maps]) for c in f["columns"]}
        want = [f["columns"]] + [[render(typed(m[c], kinds[c])) for c in f["columns"]] for m in maps]
        assert len(written) == 1
        text = open(written[0], encoding="utf-8").read()
        assert list(csv.reader(io.StringIO(text))) == want


@pytest.mark.parametrize("scale", SCALES)
def test_all_days_compaction(spark, scratch, scale):
    folder = tables(scale)
    out = os.path.join(scratch, f"daily-{uuid.uuid4().hex[:6]}")
    summary = {r["ds"]: r for r in landing_outputs.compact_all_days(spark, folder, out_root=out).collect()}
    by_day = defaultdict(list)
    for f in ref.files(folder):
        if f["ds"] is not None:
            by_day[f["ds"]].append(f)
    assert set(summary) == set(by_day)
    for ds, fs in by_day.items():
        row = summary[ds]
        assert row["files"] == len(fs)
        leaf = os.path.join(out, f"ds={ds.isoformat()}")
        if any(f["overlong"] for f in fs):
            assert row["status"] == "failed" and row["records"] is None and row["column_types"] is None
            assert not os.path.exists(leaf)
            continue
        maps = [ref.record_map(f["columns"], r) for f in sorted(fs, key=lambda x: x["object_key"]) for r in f["records"]]
        names = []
        for f in sorted(fs, key=lambda x: x["object_key"]):
            names += [c for c in f["columns"] if c not in names]
        kinds = {c: ref.infer([m.get(c) for m in maps]) for c in names}
        assert row["status"] == "written" and row["records"] == len(maps) and row["column_types"] == kinds
        data = spark.read.parquet(leaf)
        assert data.columns == names
        want = Counter(tuple(typed(m.get(c), kinds[c]) for c in names) for m in maps)
        assert Counter(tuple(r) for r in data.collect()) == want
