"""Landing-area rules on small made-up objects (file names, headers, quoting, outputs)."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import io
import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tarmac.plans import landing, landing_outputs

ROOT = "landing/flight_events/"
T0 = dt.datetime(2024, 1, 15, 12, 0, tzinfo=dt.timezone.utc)


def make_tables(scratch: str, objects: dict[str, str]) -> str:
    """A tables folder whose landing_objects hold ``objects`` (key -> body); made up for the test."""
    folder = os.path.join(scratch, f"landing-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)
    keys = list(objects)
    bodies = [objects[k] for k in keys]
    table = pa.table(
        {
            "object_key": keys,
            "size_bytes": pa.array([len(b.encode()) for b in bodies], pa.int64()),
            "last_modified": pa.array([T0 + dt.timedelta(minutes=i) for i in range(len(keys))], pa.timestamp("us", tz="UTC")),
            "etag": [uuid.uuid4().hex for _ in keys],
            "storage_class": ["STANDARD"] * len(keys),
            "body": bodies,
        }
    )
    pq.write_table(table, os.path.join(folder, "landing_objects.parquet"))
    return folder


DRIFT = {
    ROOT + "2024-01-15/avia_1.csv": "id,ap,st\n1,JFK,ok",
    ROOT + "2024-01-15/avia_10.csv": "id,st,ap\n2,late,LAX",
    ROOT + "2024-01-15/avia_9.csv": "id,ap,st,gate\n3,SFO,ok,G1\n1,JFK,ok,",
}
SCOPE = {
    ROOT + "2024-01-16/a.csv": "x\n1",
    ROOT + "2024-01-15_old/z.csv": "x\n1",
    ROOT + "2024-01-15/z.txt": "not a csv",
}


def test_header_drift_aligns_by_name(spark, scratch):
    folder = make_tables(scratch, DRIFT)
    rows = landing.day_records_by_name(spark, folder, "2024-01-15").collect()
    assert len(rows) == 4
    by_id = [r["fields"] for r in rows]
    assert {"id": "2", "st": "late", "ap": "LAX"} in by_id
    assert sum(1 for f in by_id if f.get("id") == "1") == 2
    out = os.path.join(scratch, f"daily-{uuid.uuid4().hex[:6]}")
    summary = landing_outputs.compact_day(spark, folder, "2024-01-15", out_root=out).first()
    assert summary["files"] == 3 and summary["records"] == 4
    data = spark.read.parquet(f"{out}/ds=2024-01-15")
    assert data.columns == ["id", "ap", "st", "gate"]
    assert data.where("id = 2").first()["ap"] == "LAX"


def test_latest_file_is_greatest_key_in_exact_folder(spark, scratch):
    folder = make_tables(scratch, {**DRIFT, **SCOPE})
    day = landing.day_file_listing(spark, folder, "2024-01-15").where("is_latest").collect()
    assert [r["file_name"] for r in day] == ["avia_9.csv"]
    overall = landing.inspect_latest_file(spark, folder).first()
    assert overall["object_key"] == ROOT + "2024-01-16/a.csv"
    listing = {r["object_key"]: r for r in landing.landing_file_listing(spark, folder).collect()}
    assert listing[ROOT + "2024-01-15_old/z.csv"]["ds"] is None
    assert ROOT + "2024-01-15/z.txt" not in listing


def test_types_inferred_like_the_compaction(spark, scratch):
    body = "i,n,b,t,c,z\n1,1,True,2024-01-15 10:00:00,NA,007\n2,,False,2024-01-15 11:00:00,JFK,010"
    folder = make_tables(scratch, {ROOT + "2024-01-15/t.csv": body})
    types = {r["column_name"]: r["inferred_type"] for r in landing.landing_column_types(spark, folder).collect()}
    assert types == {"i": "long", "n": "long", "b": "boolean", "t": "string", "c": "string", "z": "long"}
    out = os.path.join(scratch, f"daily-{uuid.uuid4().hex[:6]}")
    landing_outputs.compact_day(spark, folder, "2024-01-15", out_root=out)
    rows = {r["i"]: r for r in spark.read.parquet(f"{out}/ds=2024-01-15").collect()}
    assert rows[1]["z"] == 7 and rows[1]["c"] is None and rows[2]["n"] is None and rows[1]["b"] is True


def test_quoting_short_and_long_rows(spark, scratch):
    quoted = 'a,b\n1,"say ""hi"", ok"\n2,"l1\nl2"\n3,'
    folder = make_tables(
        scratch,
        {
            ROOT + "2024-01-15/q.csv": quoted,
            ROOT + "2024-01-15/s.csv": "a,b\n1,2\n3",
            ROOT + "2024-01-16/l.csv": "a,b\n1,2\n3,4,5",
        },
    )
    q = {r["record_no"]: r["fields"] for r in landing.parse_landing_file(spark, folder, ROOT + "2024-01-15/q.csv").collect()}
    assert q == {1: {"a": "1", "b": 'say "hi", ok'}, 2: {"a": "2", "b": "l1\nl2"}, 3: {"a": "3", "b": None}}
    s = {r["record_no"]: r["fields"] for r in landing.parse_landing_file(spark, folder, ROOT + "2024-01-15/s.csv").collect()}
    assert s[2] == {"a": "3", "b": None}
    with pytest.raises(Exception, match="more fields than the header"):
        landing.parse_landing_file(spark, folder, ROOT + "2024-01-16/l.csv").collect()
    with pytest.raises(landing.LandingError):
        landing.parse_landing_file(spark, folder, ROOT + "2024-01-16/missing.csv")
    bad = landing.landing_malformed_records(spark, folder).collect()
    assert {(r["object_key"].rsplit("/", 1)[-1], r["record_no"], r["kind"]) for r in bad} == {("s.csv", 2, "short"), ("l.csv", 2, "long")}


def test_bom_crlf_and_blank_lines(spark, scratch):
    body = "\ufeffa,b\r\n1,x\r\n\r\n2,y\r\n"
    folder = make_tables(scratch, {ROOT + "2024-01-15/b.csv": body})
    rows = {r["record_no"]: r["fields"] for r in landing.parse_landing_file(spark, folder, ROOT + "2024-01-15/b.csv").collect()}
    assert rows == {1: {"a": "1", "b": "x"}, 2: {"a": "2", "b": "y"}}


def test_csv_copy_keeps_spaces_and_doubles_quotes(spark, scratch):
    body = 'k,v\n1," a "\n2,"q""r"\n3,""\n4,\n5,"x,y"\n6,"l1\nl2"\n7,NA'
    name = "a b[1].csv"
    folder = make_tables(scratch, {ROOT + f"2024-01-15/{name}": body, ROOT + "2024-01-15/0.csv": "k\n9"})
    dest = os.path.join(scratch, f"copies-{uuid.uuid4().hex[:6]}")
    out = landing_outputs.copy_latest_file(spark, folder, "2024-01-15", dest_root=dest).first()
    assert out["source_file"] == name and out["rows_written"] == 7
    files = glob.glob(os.path.join(dest, "ds=2024-01-15", "source_file=*", "*.csv"))
    assert len(files) == 1 and "a b" in files[0]
    text = open(files[0], encoding="utf-8").read()
    assert text.split("\n")[:5] == ["k,v", "1, a ", '2,"q""r"', "3,", "4,"]
    assert '5,"x,y"' in text and '6,"l1\nl2"' in text and "\n7,\n" in text + "\n"
    assert list(csv.reader(io.StringIO(text))) == [
        ["k", "v"], ["1", " a "], ["2", 'q"r'], ["3", ""], ["4", ""], ["5", "x,y"], ["6", "l1\nl2"], ["7", ""]
    ]


def test_copy_replaces_only_its_file(spark, scratch):
    folder = make_tables(scratch, {ROOT + "2024-01-15/b.csv": "x\n1\n2", ROOT + "2024-01-15/a.csv": "x\n5"})
    dest = os.path.join(scratch, f"copies-{uuid.uuid4().hex[:6]}")
    other = os.path.join(dest, "ds=2024-01-15", "source_file=other.csv")
    os.makedirs(other)
    open(os.path.join(other, "part-0.csv"), "w").write("x\n9\n")
    landing_outputs.copy_latest_file(spark, folder, "2024-01-15", dest_root=dest)
    landing_outputs.copy_latest_file(spark, folder, "2024-01-15", dest_root=dest)
    assert os.path.exists(os.path.join(other, "part-0.csv"))
    written = glob.glob(os.path.join(dest, "ds=2024-01-15", "source_file=b.csv", "*.csv"))
    assert len(written) == 1


def test_type_clash_becomes_string(spark, scratch):
    folder = make_tables(scratch, {ROOT + "2024-01-15/1.csv": "v\n1", ROOT + "2024-01-15/2.csv": "v\nx"})
    out = os.path.join(scratch, f"daily-{uuid.uuid4().hex[:6]}")
    summary = landing_outputs.compact_day(spark, folder, "2024-01-15", out_root=out).first()
    assert summary["column_types"] == {"v": "string"}


def test_no_files_or_bad_file_keeps_old_output(spark, scratch):
    good = make_tables(scratch, {ROOT + "2024-01-15/a.csv": "x\n1"})
    out = os.path.join(scratch, f"daily-{uuid.uuid4().hex[:6]}")
    landing_outputs.compact_day(spark, good, "2024-01-15", out_root=out)
    bad = make_tables(scratch, {ROOT + "2024-01-15/a.csv": "x\n1\n2,3"})
    with pytest.raises(landing.LandingError):
        landing_outputs.compact_day(spark, bad, "2024-01-15", out_root=out)
    with pytest.raises(landing.LandingError):
        landing_outputs.compact_day(spark, good, "2024-01-17", out_root=out)
    assert spark.read.parquet(f"{out}/ds=2024-01-15").count() == 1


def test_compact_all_days_judges_each_day(spark, scratch):
    folder = make_tables(
        scratch,
        {
            ROOT + "2024-01-15/a.csv": "x\n1",
            ROOT + "2024-01-16/a.csv": "x\n1\n2,3",
            ROOT + "2024-01-17/a.csv": "y\nq",
            ROOT + "2024-01-17_old/a.csv": "y\nq",
        },
    )
    out = os.path.join(scratch, f"daily-{uuid.uuid4().hex[:6]}")
    status = {r["ds"].isoformat(): r for r in landing_outputs.compact_all_days(spark, folder, out_root=out).collect()}
    assert set(status) == {"2024-01-15", "2024-01-16", "2024-01-17"}
    assert status["2024-01-16"]["status"] == "failed" and status["2024-01-16"]["records"] is None
    assert status["2024-01-15"]["column_types"] == {"x": "long"}
    assert status["2024-01-17"]["column_types"] == {"y": "string"}
    assert sorted(d for d in os.listdir(out) if d.startswith("ds=")) == ["ds=2024-01-15", "ds=2024-01-17"]


def test_skipped_objects_reasons(spark, scratch):
    folder = make_tables(
        scratch,
        {
            ROOT + "2024-01-15/_SUCCESS": "",
            ROOT + "2024-01-15/.hidden.csv": "x\n1",
            ROOT + "2024-01-15/notes.txt": "hello",
            ROOT + "2024-01-15/empty.csv": "",
            ROOT + "2024-01-15_old/a.csv": "x\n1",
            ROOT + "2024-01-15/a.csv": "x\n1",
        },
    )
    reasons = {r["object_key"].split("/", 2)[-1]: r["reason"] for r in landing.landing_skipped_objects(spark, folder).collect()}
    assert reasons == {
        "2024-01-15/_SUCCESS": "hidden",
        "2024-01-15/.hidden.csv": "hidden",
        "2024-01-15/notes.txt": "not_csv",
        "2024-01-15/empty.csv": "empty",
        "2024-01-15_old/a.csv": "no_day_folder",
    }


def test_landing_area_read_from_files_matches_object_table(spark, scratch):
    from pyspark.sql import functions as F

    from tarmac.sources import landing as source

    objects = {
        ROOT + "2024-01-15/a.csv": 'x,y\n1,"p,q"\n2,\n',
        ROOT + "2024-01-15/sub/b.csv": "x\n3",
        ROOT + "2024-01-16/c.csv": "x\r\n4\r\n",
        ROOT + "2024-01-16/notes.txt": "hello",
    }
    base = os.path.join(scratch, f"area-{uuid.uuid4().hex[:6]}")
    for key, body in objects.items():
        path = os.path.join(base, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(body)
    area = source.landing_objects_from_files(spark, base)
    got = {r["object_key"]: (r["body"], r["size_bytes"]) for r in area.collect()}
    assert got == {k: (v, len(v.encode())) for k, v in objects.items()}
    listing = {r["object_key"]: r["ds"] for r in source.landing_csv_files(area).collect()}
    assert listing == {ROOT + "2024-01-15/a.csv": dt.date(2024, 1, 15), ROOT + "2024-01-15/sub/b.csv": None, ROOT + "2024-01-16/c.csv": dt.date(2024, 1, 16)}
    parsed = source.parse_files(source.landing_csv_files(area)).where(F.col("object_key").endswith("a.csv")).first()
    assert [list(r) for r in parsed["rows"]] == [["1", "p,q"], ["2", ""]]


def test_single_file_day_compaction(spark, scratch):
    folder = make_tables(scratch, DRIFT)
    out = os.path.join(scratch, f"daily-{uuid.uuid4().hex[:6]}")
    landing_outputs.compact_day(spark, folder, "2024-01-15", out_root=out, max_files=1)
    assert len(glob.glob(os.path.join(out, "ds=2024-01-15", "*.parquet"))) == 1


def test_recompact_late_days(spark, scratch):
    folder = make_tables(scratch, {ROOT + "2024-01-15/a.csv": "x\n1", ROOT + "2024-01-15/b.csv": "x\n2"})
    # The second object was uploaded a day late (made up for the test).
    table = pq.read_table(os.path.join(folder, "landing_objects.parquet"))
    late = pa.array([T0, T0 + dt.timedelta(days=1)], pa.timestamp("us", tz="UTC"))
    pq.write_table(table.set_column(2, "last_modified", late), os.path.join(folder, "landing_objects.parquet"))
    days = landing.recompact_late_days(spark, folder).collect()
    assert [(r["ds"], r["late_files"], r["files"], r["late_keys"]) for r in days] == [
        (dt.date(2024, 1, 15), 1, 2, [ROOT + "2024-01-15/b.csv"])
    ]
    out = os.path.join(scratch, f"daily-{uuid.uuid4().hex[:6]}")
    done = landing_outputs.recompact_days(spark, folder, [r["ds"] for r in days], out_root=out).collect()
    assert [(r["ds"], r["records"], r["status"]) for r in done] == [(dt.date(2024, 1, 15), 2, "written")]
    assert spark.read.parquet(os.path.join(out, "ds=2024-01-15")).count() == 2


def test_copy_as_parquet(spark, scratch):
    folder = make_tables(scratch, {ROOT + "2024-01-15/a.csv": "x,y\n007,NA\n2,b"})
    dest = os.path.join(scratch, f"copies-{uuid.uuid4().hex[:6]}")
    landing_outputs.copy_latest_file(spark, folder, "2024-01-15", dest_root=dest, fmt="parquet")
    rows = spark.read.parquet(os.path.join(dest, "ds=2024-01-15", "source_file=a.csv")).orderBy("x").collect()
    assert [(r["x"], r["y"]) for r in rows] == [(2, "b"), (7, None)]


def test_malformed_quotes_are_read_leniently(spark, scratch):
    # Made-up malformed files for the test.
    folder = make_tables(
        scratch,
        {
            ROOT + "2024-01-15/mid.csv": 'a,b\nx"y,z\n',
            ROOT + "2024-01-15/after.csv": 'a,b\n"ab"cd,z\n',
            ROOT + "2024-01-15/unclosed.csv": 'a,b\n1,"open\n2,3\n',
        },
    )
    rows = {
        (r["object_key"].rsplit("/", 1)[-1], r["record_no"]): r["fields"]
        for r in landing.day_records_by_name(spark, folder, "2024-01-15").collect()
    }
    assert rows[("mid.csv", 1)] == {"a": 'x"y', "b": "z"}
    assert rows[("after.csv", 1)] == {"a": "abcd", "b": "z"}
    assert rows[("unclosed.csv", 1)] == {"a": "1", "b": '"open'}
    assert rows[("unclosed.csv", 2)] == {"a": "2", "b": "3"}
