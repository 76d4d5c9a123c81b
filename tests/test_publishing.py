"""Published outputs when inputs are empty, odd or fail halfway."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import tables
from tarmac.plans import landing_outputs, mart
from tarmac.sinks import partitions
from tarmac.sinks.partitions import overwrite_leaf, read_day_range, write_day_partitions
from tarmac.sources.landing import DEFAULT_ROOT

DAY = dt.date(2025, 2, 14)


def landing(spark, files: dict[str, str]) -> str:
    """A landing table with these bodies by ``day/name``; the bodies are made up for the tests."""
    folder = tempfile.mkdtemp(prefix="tarmac-landing-")
    at = dt.datetime(2025, 2, 14, 12)
    rows = [(DEFAULT_ROOT + k, len(b), at, "", "", b) for k, b in files.items()]
    schema = "object_key string, size_bytes long, last_modified timestamp, etag string, storage_class string, body string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/landing_objects.parquet")
    return folder


def copied(out: str, name: str, day: dt.date = DAY) -> list[str]:
    folder = f"{out}/ds={day}/source_file={name}"
    return [line for p in sorted(os.listdir(folder)) if p.endswith(".csv") for line in open(f"{folder}/{p}").read().splitlines()]


def test_backfill_without_rows_clears_the_range(spark):
    root = tempfile.mkdtemp(prefix="tarmac-mart-")
    row = (DAY, "AAA", "Arrived", 1, dt.datetime(2025, 4, 1), None, None, None)
    names = {f.name: None for f in mart.MART_SCHEMA.fields}
    values = dict(zip(["observation_dt", "departure_airport", "status", "cnt"], row)) | {}
    stale = spark.createDataFrame([tuple(values.get(n) for n in names)], mart.MART_SCHEMA)
    write_day_partitions(stale, root, [DAY], "observation_dt")
    assert read_day_range(spark, root, mart.MART_SCHEMA).count() == 1
    write_day_partitions(stale.where("cnt < 0"), root, [DAY], "observation_dt")
    assert read_day_range(spark, root, mart.MART_SCHEMA).count() == 0


def test_a_failed_write_keeps_the_old_rows(spark):
    leaf = tempfile.mkdtemp(prefix="tarmac-leaf-") + "/day"
    overwrite_leaf(spark.range(5), leaf)
    with pytest.raises(Exception, match="halfway"):
        overwrite_leaf(spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("halfway"))).otherwise(F.col("id")).alias("id")), leaf)
    assert spark.read.parquet(leaf).count() == 5


def test_header_only_files_replace_old_copies_and_days(spark):
    out, daily = (tempfile.mkdtemp(prefix="tarmac-out-") for _ in range(2))
    full, bare = (landing(spark, {f"{DAY}/a.csv": body}) for body in ("x,y\n1,2\n", "x,y\n"))
    for source, lines in ((full, ["x,y", "1,2"]), (bare, ["x,y"])):
        assert landing_outputs.copy_latest_file(spark, source, DAY, out).first()["rows_written"] == len(lines) - 1
        assert copied(out, "a.csv") == lines
        assert landing_outputs.compact_all_days(spark, source, daily).first()["status"] == "written"
        assert spark.read.parquet(f"{daily}/ds={DAY}").count() == len(lines) - 1


def test_both_header_only_latest_files_are_copied(spark):
    out = tempfile.mkdtemp(prefix="tarmac-out-")
    rows = landing_outputs.copy_latest_file_each_day(spark, tables("sf0.1"), out).where("status = 'written'").collect()
    assert {r["ds"] for r in rows if not r["rows_written"]}
    for r in rows:
        assert copied(out, r["source_file"], r["ds"]), r


def test_a_missing_only_field_is_still_a_record(spark):
    out = tempfile.mkdtemp(prefix="tarmac-out-")
    landing_outputs.copy_latest_file(spark, landing(spark, {f"{DAY}/a.csv": "x\na\nNA\nb\n"}), DAY, out)
    assert copied(out, "a.csv") == ["x", "a", '""', "b"]


@pytest.mark.parametrize("header", ["ds,b,c", "Source_File,b,c", "Gate,gate,GATE", "a,a,a.1"])
def test_any_header_is_published_and_stops_no_other_day(spark, header):
    source = landing(spark, {f"{DAY}/a.csv": f"{header}\n1,2,3\n", "2025-02-15/b.csv": "x\n1\n"})
    out, daily = (tempfile.mkdtemp(prefix="tarmac-out-") for _ in range(2))
    assert {r["status"] for r in landing_outputs.copy_latest_file_each_day(spark, source, out).collect()} == {"written"}
    assert copied(out, "a.csv")[1:] == ["1,2,3"] and len(set(copied(out, "a.csv")[0].lower().split(","))) == 3
    assert {r["status"] for r in landing_outputs.compact_all_days(spark, source, daily).collect()} == {"written"}
    assert sorted(spark.read.parquet(f"{daily}/ds={DAY}").first()) == [1, 2, 3]
    landing_outputs.compact_day(spark, source, DAY, daily)
    assert sorted(spark.read.parquet(f"{daily}/ds={DAY}").first()) == [1, 2, 3]


def test_days_with_late_files_are_compacted_again(spark):
    daily = tempfile.mkdtemp(prefix="tarmac-out-")
    source = landing(spark, {"2025-02-13/a.csv": "x\n1\n", f"{DAY}/b.csv": "x\n1\n"})
    late = landing_outputs.recompact_days_with_late_files(spark, source, daily).collect()
    assert [r["ds"] for r in late] == [dt.date(2025, 2, 13)] and os.listdir(daily).count(f"ds={DAY}") == 0
    assert spark.read.parquet(f"{daily}/ds=2025-02-13").count() == 1


def mart_rows(spark, *days: dt.date, airport: str = "AAA"):
    values = [(d, airport, None, None, None, "Arrived", 1, dt.datetime(2025, 4, 1)) for d in days]
    return spark.createDataFrame(values, mart.MART_SCHEMA)


def stored(spark, root: str) -> dict[dt.date, str]:
    return {r["observation_dt"]: r["departure_airport"] for r in read_day_range(spark, root, mart.MART_SCHEMA).collect()}


def test_a_killed_final_write_leaves_the_old_days(spark, monkeypatch):
    root, other = tempfile.mkdtemp(prefix="tarmac-mart-"), dt.date(2025, 3, 1)
    write_day_partitions(mart_rows(spark, DAY, other), root, [DAY, other], "observation_dt")

    def killed(*_args, **_options):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:  # all rows are in place; the switch to them is what fails
        patch.setattr(partitions, "_switch", killed)
        with pytest.raises(KeyboardInterrupt):
            write_day_partitions(mart_rows(spark, DAY, airport="BBB"), root, [DAY, other], "observation_dt")
    assert stored(spark, root) == {DAY: "AAA", other: "AAA"}
    write_day_partitions(mart_rows(spark, DAY, airport="BBB"), root, [DAY, other], "observation_dt")
    assert stored(spark, root) == {DAY: "BBB"}


def test_rebuilds_are_undone_one_by_one(spark):
    root, other, third = tempfile.mkdtemp(prefix="tarmac-mart-"), dt.date(2025, 3, 1), dt.date(2025, 3, 2)
    with pytest.raises(ValueError, match="nothing to undo"):
        partitions.undo_last_publication(spark, root)
    write_day_partitions(mart_rows(spark, DAY, other), root, [DAY, other], "observation_dt")
    write_day_partitions(mart_rows(spark, DAY, airport="BBB"), root, [DAY, other], "observation_dt")
    write_day_partitions(mart_rows(spark, DAY, third, airport="CCC"), root, [DAY, third], "observation_dt")
    assert mart.undo_rebuild(spark, root).count() == 2
    assert stored(spark, root) == {DAY: "BBB"}
    rows = {r["observation_dt"]: (r["cnt_undone"], r["cnt_restored"]) for r in mart.undo_rebuild(spark, root).collect()}
    assert rows == {DAY: (1, 1), other: (0, 1)}
    assert stored(spark, root) == {DAY: "AAA", other: "AAA"}
    with pytest.raises(ValueError, match="nothing to undo"):
        mart.undo_rebuild(spark, root)
    assert stored(spark, root) == {DAY: "AAA", other: "AAA"}


def test_a_folder_that_cannot_be_replaced_stays(spark):
    leaf = tempfile.mkdtemp(prefix="tarmac-leaf-") + "/ds=2025-02-14"
    overwrite_leaf(spark.range(5), leaf)
    overwrite_leaf(spark.range(7), leaf)
    assert spark.read.parquet(leaf).count() == 7
    assert spark.read.parquet(os.path.dirname(leaf)).count() == 7  # what was replaced is out of sight
