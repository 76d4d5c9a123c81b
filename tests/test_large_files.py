"""A file parsed in many blocks gives the same records as one parsed whole."""

from __future__ import annotations

import random

import pytest

from tarmac.sources.landing import explode_records, parse_files
from tarmac.sources.large_files import parse_large_file


@pytest.fixture
def small_blocks(spark):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "61")
    yield
    spark.conf.set(key, before)


@pytest.mark.parametrize("seed", range(3))
def test_blocks_give_the_records_of_the_whole_file(spark, tmp_path, small_blocks, seed):
    dice = random.Random(seed)
    # Made-up fields for the test: quotes, commas and line breaks inside quotes, and quotes in odd places.
    kinds = ["7", "", "NA", 'a "b" c', '"x, y"', '"two\nlines"', '"said ""no""\n\n,\r\n"', '"""\n"""', '""', '"closed" tail', "\ufeffé", '"' + "long\n" * 40 + '"']
    lines = ["\ufeffid,id,note"] + [",".join(dice.choices(kinds, k=dice.randint(1, 3))) for _ in range(120)]
    body = "".join(line + dice.choice(["\n", "\r\n", "\n\n"]) for line in lines) + "last,1"
    (tmp_path / "large.csv").write_bytes(body.encode())
    whole = explode_records(parse_files(spark.createDataFrame([("k", body)], "object_key string, body string")))
    want = {r["record_no"]: r["fields"] for r in whole.collect()}
    found = parse_large_file(spark, str(tmp_path / "large.csv"))
    got = {r["record_no"]: r["fields"] for r in found.collect()}
    assert len(want) > 80 and found.count() == len(want)
    assert got == want
    assert spark.read.text(str(tmp_path / "large.csv")).rdd.getNumPartitions() > 20


def test_empty_files_open_quotes_and_overlong_records(spark, tmp_path):
    def parsed(text):
        path = tmp_path / f"{abs(hash(text))}.csv"
        path.write_text(text)
        return parse_large_file(spark, str(path)).collect()

    assert parsed("") == [] and parsed("a,b\n") == []
    with pytest.raises(ValueError, match="never closed"):
        parsed('a,b\n1,"x\n2,y\n')
    with pytest.raises(Exception, match="too many fields in record 2"):
        parsed("a,b\n1,2\n1,2,3\n")
