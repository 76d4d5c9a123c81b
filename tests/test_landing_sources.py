"""The landing area as real files, odd line ends, and the SQL sent to fact databases."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from conftest import tables
from tarmac.plans import landing, landing_outputs
from tarmac.sources.landing import DEFAULT_ROOT, LandingFolder, parse_files
from test_landing_edges import make_tables

# Small files made up for these tests.
FILES = {
    DEFAULT_ROOT + "2024-01-15/a.csv": 'x,y\n1,"p,q"\n2,\n',
    DEFAULT_ROOT + "2024-01-15/b.csv": "y,z\r\nlong,2.5\r\n",
    DEFAULT_ROOT + "2024-01-16/c.csv": "x,y\n3,r\n",
    DEFAULT_ROOT + "2024-01-17/d.csv": "x,y\n",
}


@pytest.fixture(scope="module")
def both(scratch):
    """The same files as an object table and as a folder."""
    base = os.path.join(scratch, f"area-{uuid.uuid4().hex[:6]}")
    for key, body in FILES.items():
        path = os.path.join(base, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as file:
            file.write(body)
    return make_tables(scratch, FILES), LandingFolder(base)


def rows(df, *dropped):
    return sorted(map(str, df.drop(*dropped).collect()))


def test_reports_read_real_files(spark, both):
    table, folder = both
    for job in (landing.day_file_listing, landing.inspect_day_latest_file, landing.day_records_by_name):
        assert rows(job(spark, table, "2024-01-15"), "last_modified") == rows(job(spark, folder, "2024-01-15"), "last_modified")
    assert rows(landing.inspect_latest_file(spark, table)) == rows(landing.inspect_latest_file(spark, folder))


def test_published_files_are_the_same(spark, both, scratch):
    results = []
    for source in both:
        out = os.path.join(scratch, f"out-{uuid.uuid4().hex[:6]}")
        summaries = rows(landing_outputs.compact_all_days(spark, source, out)), rows(landing_outputs.copy_latest_file_each_day(spark, source, f"{out}-csv"))
        copies = spark.read.option("recursiveFileLookup", "true").text(f"{out}-csv").withColumn("file", F.regexp_extract(F.input_file_name(), "ds=.*/", 0))
        results.append((summaries, rows(spark.read.parquet(f"{out}/ds=2024-01-15")), rows(spark.read.parquet(f"{out}/ds=2024-01-16")), rows(copies)))
    assert results[0] == results[1]
    assert len(results[0][1]) == 3 and len(results[0][2]) == 1


@pytest.mark.parametrize(
    "body, expected",
    [
        ("a,b\n1,x\ry\r\n2,z", [["1", "x\ry"], ["2", "z"]]),
        ('a,b\n"1",x\ry\r\n2,z\r', [["1", "x\ry"], ["2", "z\r"]]),
        ("a,b\r\n1,x\r\r\n", [["1", "x\r"]]),
    ],
)
def test_a_lone_carriage_return_is_text(spark, body, expected):
    files = spark.createDataFrame([("k", body)], "object_key string, body string")
    assert [list(r) for r in parse_files(files).first()["rows"]] == expected


def test_duplicate_records_copy_no_rows(spark):
    plan = landing.landing_duplicate_records(spark, tables("sf0.001"))._jdf.queryExecution().toString()
    assert "Expand" not in plan
