"""The daily flight-status mart.

One day's job counts the day's flights by UTC day, departure airport and
status, adds the airport dictionary's type, name and region, and publishes the
result as the day's partition of the mart.  The plan is: Parquet scan with the
interval pushed down, partial count, shuffle on the group keys, final count,
broadcast join of the (measured) dictionary, projection, write.

Counting happens before the join, so the join sees one row per group rather
than one per flight; at any scale the joined side is the size of the dictionary
times the statuses, not of the fact table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tarmac.functions.time import (
    as_date,
    as_instant,
    check_interval,
    day_interval,
    day_key,
    instant_literal,
    month_key,
    ntz_literal,
    utc_date,
)
from tarmac.operators.core import (
    broadcast_if_small,
    count_by,
    dimension_join,
    interval_filter,
    utc_days,
)
from tarmac.session import materialize, output_root
from tarmac.sinks.partitions import read_day, read_day_range, undo_last_publication, write_day_partitions
from tarmac.sources.tables import DICTIONARY_COLUMNS, read_airports, read_flights

DEFAULT_DAY = dt.date(2025, 2, 14)
DEFAULT_FIRST_DAY = dt.date(2025, 1, 1)
DEFAULT_LAST_DAY = dt.date(2025, 3, 31)

MART_COLUMNS = (
    "observation_dt",
    "departure_airport",
    "type",
    "name",
    "iso_region",
    "status",
    "cnt",
    "loaded_dttm",
)

MART_SCHEMA = StructType(
    [
        StructField("observation_dt", DateType()),
        StructField("departure_airport", StringType()),
        StructField("type", StringType()),
        StructField("name", StringType()),
        StructField("iso_region", StringType()),
        StructField("status", StringType()),
        StructField("cnt", LongType()),
        StructField("loaded_dttm", TimestampNTZType()),
    ]
)


def default_load_time(day: dt.date | str) -> dt.datetime:
    """The scheduled build time of a day: the next UTC midnight."""
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day) + dt.timedelta(days=1)


# ------------------------------------------------------------------ transforms


def status_counts(flights: DataFrame, start, end, loaded_at) -> DataFrame:
    """Count the interval's flights by UTC day, departure airport and status.

    Every row counts (repeats and reloads too); airport and status are raw
    text, NULL being its own group.  ``loaded_dttm`` is one zone-less load time.
    """
    rows = interval_filter(flights, "departure_time", start, end)
    counts = count_by(
        rows,
        [utc_date("departure_time").alias("observation_dt"), F.col("departure_airport"), F.col("status")],
    )
    return counts.withColumn("loaded_dttm", ntz_literal(loaded_at))


def dictionary_extract(airports: DataFrame) -> DataFrame:
    """The dictionary columns the mart needs, every row kept as stored."""
    return airports.select(*DICTIONARY_COLUMNS)


def enrich_counts(
    counts: DataFrame, dictionary: DataFrame, match_nulls: bool = True, broadcast: bool | None = None
) -> DataFrame:
    """Join status groups to every dictionary row with the same code; mart column order.

    ``broadcast`` None measures the dictionary first; True or False skips the
    measurement when the caller already knows its size.
    """
    joined = dimension_join(
        counts, dictionary, "departure_airport", "iata_code", match_nulls=match_nulls, broadcast=broadcast
    )
    return joined.select(*[counts[c] if c in counts.columns else dictionary[c] for c in MART_COLUMNS])


def mart_rows(flights: DataFrame, airports: DataFrame, start, end, loaded_at, match_nulls: bool = True) -> DataFrame:
    counts = status_counts(flights, start, end, loaded_at)
    return enrich_counts(counts, dictionary_extract(airports), match_nulls=match_nulls)


# ------------------------------------------------------------------------ jobs


def flight_interval_extract(
    spark: SparkSession, tables_dir: str, start=dt.datetime(2025, 2, 14), end=dt.datetime(2025, 2, 15)
) -> DataFrame:
    """Raw flight rows of a UTC interval with their UTC observation date."""
    rows = interval_filter(read_flights(spark, tables_dir, (start, end)), "departure_time", start, end)
    return rows.select(
        "flight_id",
        "departure_time",
        utc_date("departure_time").alias("observation_dt"),
        "departure_airport",
        "status",
    )


def airport_dictionary_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four dictionary columns of every airport row, exactly as stored."""
    return dictionary_extract(read_airports(spark, tables_dir))


def flight_status_counts(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY, loaded_at=None) -> DataFrame:
    """One day's status counts stamped with the run's load time."""
    start, end = day_interval(day)
    flights = read_flights(spark, tables_dir, (start, end))
    return status_counts(flights, start, end, loaded_at or default_load_time(day))


def flight_status_preview(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY, loaded_at=None, k: int = 10) -> DataFrame:
    """The first ``k`` status groups of the day by airport, then status (NULL last)."""
    counts = flight_status_counts(spark, tables_dir, day, loaded_at)
    order = [F.col("departure_airport").asc_nulls_last(), F.col("status").asc_nulls_last()]
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "observation_dt", "departure_airport", "status", "cnt", "loaded_dttm")


def sorted_status_counts(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY, loaded_at=None) -> DataFrame:
    """The day's status counts in airport, then status order (binary order, NULLs last)."""
    counts = flight_status_counts(spark, tables_dir, day, loaded_at)
    return counts.orderBy(F.col("departure_airport").asc_nulls_last(), F.col("status").asc_nulls_last())


def mart_partition_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every UTC departure day of the fact table with its mart partition keys.

    ``month`` is ``yyyyMM`` and ``day`` is ``yyyyMMdd`` of the UTC date, the
    folder names a day's mart partition is written under; ``rows`` counts the
    day's fact rows.
    """
    days = read_flights(spark, tables_dir).where(F.col("departure_time").isNotNull())
    per_day = days.groupBy(utc_date("departure_time").alias("observation_dt")).agg(F.count(F.lit(1)).alias("rows"))
    return per_day.select("observation_dt", month_key("observation_dt").alias("month"), day_key("observation_dt").alias("day"), "rows")


def enriched_flight_status(
    spark: SparkSession, tables_dir: str, day=DEFAULT_DAY, loaded_at=None, match_nulls: bool = True
) -> DataFrame:
    """The day's status counts with airport type, name and region (NULL codes match)."""
    start, end = day_interval(day)
    return mart_rows(
        read_flights(spark, tables_dir, (start, end)),
        read_airports(spark, tables_dir),
        start,
        end,
        loaded_at or default_load_time(day),
        match_nulls=match_nulls,
    )


def enriched_flight_status_strict(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY, loaded_at=None) -> DataFrame:
    """As :func:`enriched_flight_status` with SQL equality: NULL codes never match."""
    return enriched_flight_status(spark, tables_dir, day, loaded_at, match_nulls=False)


def publish_mart_day(rows: DataFrame, mart_root: str, day) -> DataFrame:
    """Replace one day's partition with ``rows`` and return the partition as read back.

    An empty ``rows`` leaves the day's partition empty.  Other days, including
    those of the same month, are not touched.
    """
    d = as_date(day)
    write_day_partitions(rows.select(*MART_COLUMNS), mart_root, [d], "observation_dt")
    return read_day(rows.sparkSession, mart_root, d, MART_SCHEMA)


def flight_status_mart(
    spark: SparkSession, tables_dir: str, day=DEFAULT_DAY, loaded_at=None, mart_root: str | None = None
) -> DataFrame:
    """Publish one day of the enriched counts as that day's mart partition."""
    root = mart_root or output_root(spark, "flight_status_mart")
    rows = enriched_flight_status(spark, tables_dir, day, loaded_at)
    return publish_mart_day(rows, root, day)


def mart_range_rows(flights: DataFrame, airports: DataFrame, first, last, loaded_at) -> DataFrame:
    """Mart rows of every day from ``first`` to ``last`` (each row in its own UTC day)."""
    f, t = as_date(first), as_date(last)
    utc_days(f, t)
    start, _ = day_interval(f)
    _, end = day_interval(t)
    return mart_rows(flights, airports, start, end, loaded_at)


def _read_range(spark: SparkSession, tables_dir: str, first, last) -> DataFrame:
    """Flights of the days from ``first`` to ``last``, the interval pushed to the scan."""
    return read_flights(spark, tables_dir, (day_interval(as_date(first))[0], day_interval(as_date(last))[1]))


def publish_mart_range(flights: DataFrame, airports: DataFrame, mart_root: str, first, last, loaded_at) -> DataFrame:
    """Replace the mart's days from ``first`` to ``last`` by what ``flights`` give; returns them as read back."""
    f, t = as_date(first), as_date(last)
    rows = mart_range_rows(flights, airports, f, t, loaded_at)
    write_day_partitions(rows.select(*MART_COLUMNS), mart_root, utc_days(f, t), "observation_dt")
    return read_day_range(flights.sparkSession, mart_root, MART_SCHEMA, f, t).select(*MART_COLUMNS)


def mart_backfill(
    spark: SparkSession,
    tables_dir: str,
    first=DEFAULT_FIRST_DAY,
    last=DEFAULT_LAST_DAY,
    loaded_at=dt.datetime(2025, 4, 1),
    mart_root: str | None = None,
) -> DataFrame:
    """Build and publish the mart for every day of ``[first, last]`` in one job.

    The counts of all days are one aggregation (one shuffle) and one join; the
    write replaces each day's partition, clears days without rows and leaves
    days outside the range alone.  Returns the range as read back.  Without
    ``mart_root`` it has an output folder of its own, so it never replaces files
    that a reader of a published day still needs.
    """
    root = mart_root or output_root(spark, "flight_status_backfill")
    return publish_mart_range(_read_range(spark, tables_dir, first, last), read_airports(spark, tables_dir), root, first, last, loaded_at)


def changed_days(flights: DataFrame, since, until) -> DataFrame:
    """``observation_dt, new_rows``: UTC departure days of flights recorded from ``since`` to before ``until``."""
    new = interval_filter(flights, "recorded_at", since, until).where(F.col("departure_time").isNotNull())
    return count_by(new, [utc_date("departure_time").alias("observation_dt")], "new_rows")


def _day_sums(stored: DataFrame, suffix: str) -> DataFrame:
    return stored.groupBy("observation_dt").agg(F.count(F.lit(1)).alias(f"mart_rows_{suffix}"), F.sum("cnt").alias(f"cnt_{suffix}"))


def refresh_changed_days(
    flights: DataFrame, airports: DataFrame, mart_root: str, last_run, this_run, first=DEFAULT_FIRST_DAY, last=DEFAULT_LAST_DAY
) -> DataFrame:
    """Rebuild only the mart's days, from ``first`` to ``last``, with flights recorded since ``last_run``.

    A run that was missed needs no rerun of its own: the next one covers all that was
    recorded since the last, however late.  Changed days are rebuilt from everything
    recorded before ``this_run``, their load time, and published together; others keep
    their rows and load time.  Returns a row for each changed day: its newly recorded
    flights, and its mart rows and their sum of ``cnt`` before and after.
    """
    since, until = as_instant(last_run), as_instant(this_run)
    check_interval(since, until)
    f, t = as_date(first), as_date(last)
    spark = flights.sparkSession
    known = interval_filter(flights, "departure_time", day_interval(f)[0], day_interval(t)[1]).where(F.col("recorded_at") < instant_literal(until))
    # One row a day; its days also tell the scan of the rebuild what to skip.
    changed = materialize(changed_days(known, since, until), "changed_days")
    days = sorted(r["observation_dt"] for r in changed.select("observation_dt").collect())
    before = materialize(_day_sums(read_day_range(spark, mart_root, MART_SCHEMA, f, t), "before"), "mart_before")
    if days:
        affected = interval_filter(known, "departure_time", day_interval(days[0])[0], day_interval(days[-1])[1])
        affected = affected.where(utc_date("departure_time").isin(days))
        rows = mart_range_rows(affected, airports, days[0], days[-1], until)
        write_day_partitions(rows.select(*MART_COLUMNS), mart_root, days, "observation_dt")
    after = _day_sums(read_day_range(spark, mart_root, MART_SCHEMA, f, t), "after")
    report = changed.join(before, "observation_dt", "left").join(after, "observation_dt", "left")
    return report.select("observation_dt", "new_rows", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("mart_rows_before", "cnt_before", "mart_rows_after", "cnt_after")])


def partition_inventory(spark: SparkSession, mart_root: str) -> DataFrame:
    """Each stored day of the mart with rows: its partition keys, rows, sum of ``cnt`` and load times."""
    return read_day_range(spark, mart_root, MART_SCHEMA).groupBy("observation_dt", "month", "day").agg(
        F.count(F.lit(1)).alias("mart_rows"),
        F.sum("cnt").alias("mart_cnt_sum"),
        F.max("loaded_dttm").alias("loaded_dttm"),
        F.count_distinct("loaded_dttm").alias("load_times"),
    )


def undo_rebuild(spark: SparkSession, mart_root: str) -> DataFrame:
    """Bring back every day that the mart's last rebuild replaced, as it was stored.

    Returns a row for each day of the rebuild: the sum of ``cnt`` that was undone, the one
    restored, and the load time that the day has again (null without rows).
    """
    stored = materialize(read_day_range(spark, mart_root, MART_SCHEMA), "mart_before_undo")
    undone = stored.groupBy("observation_dt").agg(F.sum("cnt").alias("cnt_undone"))
    days = undo_last_publication(spark, mart_root)
    restored = read_day_range(spark, mart_root, MART_SCHEMA, days[0], days[-1]).groupBy("observation_dt")
    restored = restored.agg(F.sum("cnt").alias("cnt_restored"), F.max("loaded_dttm").alias("loaded_dttm"))
    report = spark.createDataFrame([(d,) for d in days], "observation_dt date").join(undone, "observation_dt", "left").join(restored, "observation_dt", "left")
    sums = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("cnt_undone", "cnt_restored")]
    return report.select("observation_dt", *sums, "loaded_dttm")


def region_daily_status_counts(
    spark: SparkSession, tables_dir: str, first=DEFAULT_FIRST_DAY, last=DEFAULT_LAST_DAY, loaded_at=dt.datetime(2025, 4, 1)
) -> DataFrame:
    """Mart rows of the range rolled up to dictionary region and status."""
    rows = mart_range_rows(_read_range(spark, tables_dir, first, last), read_airports(spark, tables_dir), first, last, loaded_at)
    return rows.groupBy("observation_dt", "iso_region", "status").agg(
        F.sum("cnt").alias("cnt"),
        # A NULL code counts as one value: distinct structs keep NULL members.
        F.count_distinct(F.struct("departure_airport")).alias("airports"),
    )


def airport_type_daily_counts(
    spark: SparkSession, tables_dir: str, first=DEFAULT_FIRST_DAY, last=DEFAULT_LAST_DAY, loaded_at=dt.datetime(2025, 4, 1)
) -> DataFrame:
    """Mart rows of the range rolled up to dictionary airport type and status."""
    rows = mart_range_rows(_read_range(spark, tables_dir, first, last), read_airports(spark, tables_dir), first, last, loaded_at)
    return rows.groupBy("observation_dt", "type", "status").agg(
        F.sum("cnt").alias("cnt"), F.count(F.lit(1)).alias("mart_rows")
    )


def mart_reconciliation(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY, loaded_at=None) -> DataFrame:
    """Reconcile a day's mart with its input: rows in the interval, counted, joined, dropped."""
    d = as_date(day)
    start, end = day_interval(d)
    flights = read_flights(spark, tables_dir, (start, end))
    counts = status_counts(flights, start, end, loaded_at or default_load_time(d))
    holders = (
        read_airports(spark, tables_dir)
        .groupBy(F.col("iata_code"))
        .agg(F.count(F.lit(1)).alias("_holders"))
    )
    matched = counts.join(
        broadcast_if_small(holders), counts["departure_airport"].eqNullSafe(holders["iata_code"]), "left"
    ).withColumn("_k", F.coalesce(F.col("_holders"), F.lit(0)).cast("long"))
    per_day = matched.agg(
        F.coalesce(F.sum("cnt"), F.lit(0)).alias("counted_rows"),
        F.count(F.lit(1)).alias("groups"),
        F.count(F.when(F.col("_k") > 0, True)).alias("matched_groups"),
        F.coalesce(F.sum("_k"), F.lit(0)).alias("mart_rows"),
        F.coalesce(F.sum(F.col("cnt") * F.col("_k")), F.lit(0)).alias("mart_cnt_sum"),
        F.coalesce(F.sum(F.when(F.col("_k") == 0, F.col("cnt"))), F.lit(0)).alias("unmatched_rows"),
    )
    # The interval's row count is one scalar, counted independently of the groups.
    interval_rows = interval_filter(flights, "departure_time", start, end).count()
    return per_day.select(
        F.lit(d).alias("observation_dt"),
        F.lit(interval_rows).cast("long").alias("interval_rows"),
        F.col("counted_rows").cast("long"),
        F.col("groups").cast("long"),
        F.col("matched_groups").cast("long"),
        F.col("mart_rows").cast("long"),
        F.col("mart_cnt_sum").cast("long"),
        F.col("unmatched_rows").cast("long"),
    )


