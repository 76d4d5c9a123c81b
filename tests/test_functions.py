"""UTC day and hour expressions, typed literals and interval parameters."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.functions import time as T

UTC = dt.timezone.utc


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kathmandu", "Pacific/Kiritimati"])
def test_utc_day_hour_and_day_start_ignore_the_session_zone(spark, session_time_zone, zone):
    session_time_zone(zone)
    instants = [
        dt.datetime(2024, 1, 15, 2, 0, tzinfo=UTC),
        dt.datetime(2024, 11, 3, 9, 30, tzinfo=UTC),  # inside the US fall-back hour
        dt.datetime(2024, 1, 14, 23, 59, 59, 999999, tzinfo=UTC),
        dt.datetime(1969, 12, 31, 23, 0, tzinfo=UTC),
    ]
    df = spark.createDataFrame([(t,) for t in instants], "t timestamp")
    rows = df.select(
        T.utc_date("t").alias("d"),
        T.utc_hour("t").alias("h"),
        F.unix_micros(T.utc_day_start("t")).alias("start"),
        F.unix_micros(T.utc_hour_start("t")).alias("hour_start"),
        T.month_key(T.utc_date("t")).alias("m"),
        T.day_key(T.utc_date("t")).alias("k"),
    ).collect()
    for t, r in zip(instants, rows):
        assert r["d"] == t.date()
        assert r["h"] == t.hour
        midnight = dt.datetime(t.year, t.month, t.day, tzinfo=UTC)
        assert r["start"] == int(midnight.timestamp() * 1_000_000)
        assert r["hour_start"] == int(t.replace(minute=0, second=0, microsecond=0).timestamp() * 1_000_000)
        assert r["m"] == f"{t.year:04d}{t.month:02d}" and r["k"] == t.strftime("%Y%m%d")


def test_zone_less_values(spark, session_time_zone):
    session_time_zone("America/Los_Angeles")
    df = spark.createDataFrame([(dt.datetime(2024, 11, 3, 9, 30, tzinfo=UTC),)], "t timestamp")
    wall = df.select(F.expr("timestampadd(MICROSECOND, unix_micros(t), TIMESTAMP_NTZ'1970-01-01 00:00:00')").alias("w"))
    back = wall.select(T.ntz_as_utc_instant("w").alias("i"), T.ntz_literal("2024-11-03 09:30:00").alias("lit"))
    r = back.select(F.unix_micros("i").alias("i"), "lit").first()
    assert r["i"] == int(dt.datetime(2024, 11, 3, 9, 30, tzinfo=UTC).timestamp() * 1_000_000)
    assert r["lit"] == dt.datetime(2024, 11, 3, 9, 30)


def test_parameters():
    assert T.day_interval("2025-02-14") == (
        dt.datetime(2025, 2, 14, tzinfo=UTC),
        dt.datetime(2025, 2, 15, tzinfo=UTC),
    )
    assert T.as_instant("2025-02-14T03:00:00+03:00") == dt.datetime(2025, 2, 14, tzinfo=UTC)
    assert T.as_wallclock(dt.datetime(2025, 2, 14, 3, tzinfo=dt.timezone(dt.timedelta(hours=3)))) == dt.datetime(2025, 2, 14)
    with pytest.raises(ValueError):
        T.check_interval(dt.datetime(2025, 1, 2, tzinfo=UTC), dt.datetime(2025, 1, 2, tzinfo=UTC))
    with pytest.raises(TypeError):
        T.as_date(dt.datetime(2025, 1, 2))
