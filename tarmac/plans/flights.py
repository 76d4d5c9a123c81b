"""Reports over the flight fact table: data quality, daily counts and trends.

All reports group by UTC day (never the session time zone) and treat airport
and status codes as raw text with NULL as its own group.  Heavy work is a
partial + final aggregation; windows run only over already aggregated rows
(one row per day and airport at most), so one hub airport holding a large
share of the flights cannot overload a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.time import (
    epoch_micros,
    month_key,
    next_utc_midnight_micros,
    utc_date,
    utc_hour,
)
from tarmac.operators.core import broadcast_if_small, distinct_rows_with_copies, exact_text_known
from tarmac.sources.tables import FLIGHT_COLUMNS, read_airports, read_flights

MICROS_PER_MINUTE = 60_000_000


def _timed(flights: DataFrame) -> DataFrame:
    """Rows with a departure time, with their UTC observation date."""
    return flights.where(F.col("departure_time").isNotNull()).withColumn(
        "observation_dt", utc_date("departure_time")
    )


def _delay_minutes() -> F.Column:
    """Actual minus scheduled departure in minutes, as a fraction."""
    return (epoch_micros("actual_departure") - epoch_micros("departure_time")) / F.lit(float(MICROS_PER_MINUTE))


def departure_times_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flight's departure instant as UTC wall-clock time and its UTC date.

    ``departure_utc`` is a zone-less timestamp (what the instant reads on a UTC
    clock), ``observation_dt`` its calendar date; both ignore the session zone.
    """
    t = F.col("departure_time")
    wallclock = F.timestamp_add("MICROSECOND", epoch_micros(t), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return read_flights(spark, tables_dir).select(
        "flight_id", "departure_time", wallclock.alias("departure_utc"), utc_date(t).alias("observation_dt")
    )


# ------------------------------------------------------------- data quality


def unmatched_departure_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure codes no dictionary row carries (exact text), with their row counts.

    Flights are aggregated per code first (partial aggregation), so the anti
    join sees one row per code rather than one per flight.
    """
    per_code = (
        read_flights(spark, tables_dir)
        .where(F.col("departure_airport").isNotNull())
        .withColumn("_day", utc_date("departure_time"))
        .groupBy("departure_airport")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("departure_time").alias("rows_with_time"),
            F.min("_day").alias("first_day"),
            F.max("_day").alias("last_day"),
        )
    )
    codes = read_airports(spark, tables_dir).where(F.col("iata_code").isNotNull()).select("iata_code").distinct()
    return per_code.join(
        broadcast_if_small(codes), per_code["departure_airport"] == codes["iata_code"], "left_anti"
    ).select("departure_airport", "rows", "rows_with_time", "first_day", "last_day")


def airport_code_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary codes held by several rows, or not in clean (trimmed upper-case) form."""
    airports = read_airports(spark, tables_dir).where(F.col("iata_code").isNotNull())
    per_code = airports.groupBy("iata_code").agg(
        F.count(F.lit(1)).alias("holders"),
        F.array_sort(F.collect_list("airport_id")).alias("airport_ids"),
        F.array_sort(F.collect_list("type")).alias("types"),
    )
    clean = F.col("iata_code") == F.upper(F.trim(F.col("iata_code")))
    return (
        per_code.withColumn("clean", clean)
        .where((F.col("holders") >= 2) | ~F.col("clean"))
        .select("iata_code", "holders", "airport_ids", "types", "clean")
    )


def duplicate_flight_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of fact rows identical in every column, with two or more copies."""
    groups = distinct_rows_with_copies(read_flights(spark, tables_dir))
    return groups.where(F.col("copies") >= 2)


def flight_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per flight id: the distinct row with the greatest ``recorded_at``.

    Exact copies are folded first (shuffle on all columns), then the versions
    of each id are reduced with partial aggregation, so an id with very many
    rows never lands whole in one task.
    """
    distinct_rows = distinct_rows_with_copies(read_flights(spark, tables_dir)).drop("copies")
    latest = distinct_rows.groupBy("flight_id").agg(
        F.max_by(F.struct(*FLIGHT_COLUMNS), F.col("recorded_at")).alias("_row"),
        F.count(F.lit(1)).alias("versions"),
    )
    return latest.select(*[F.col("_row")[c].alias(c) for c in FLIGHT_COLUMNS], "versions")


def flight_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC departure day (and a NULL-day row): rows with defects that change mart counts."""
    flights = read_flights(spark, tables_dir)
    flagged = exact_text_known(flights, "departure_airport", read_airports(spark, tables_dir), "iata_code", "_known")
    groups = flagged.groupBy(*FLIGHT_COLUMNS, "_known").agg(F.count(F.lit(1)).alias("_copies"))
    late = epoch_micros("recorded_at") >= next_utc_midnight_micros("departure_time")
    n = F.col("_copies")
    return (
        groups.withColumn("observation_dt", utc_date("departure_time"))
        .groupBy("observation_dt")
        .agg(
            F.sum(n).alias("rows"),
            F.coalesce(F.sum(F.when(F.col("departure_airport").isNull(), n)), F.lit(0)).alias("null_airport"),
            F.coalesce(F.sum(F.when(F.col("status").isNull(), n)), F.lit(0)).alias("null_status"),
            F.coalesce(F.sum(F.when(F.col("_known") == F.lit(False), n)), F.lit(0)).alias("unknown_airport"),
            F.sum(n - 1).alias("repeated_rows"),
            F.coalesce(F.sum(F.when(late, n)), F.lit(0)).alias("late_rows"),
        )
        .select(
            "observation_dt",
            *[F.col(c).cast("long").alias(c) for c in ("rows", "null_airport", "null_status", "unknown_airport", "repeated_rows", "late_rows")],
        )
    )


def status_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw status spelling with its rows, flights, folded form and share."""
    per_status = read_flights(spark, tables_dir).groupBy("status").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("flight_id").alias("flights")
    )
    folded = F.lower(F.regexp_replace(F.col("status"), r"(?U)^\s+|\s+$", ""))
    return per_status.select(
        "status",
        "rows",
        "flights",
        folded.alias("folded"),
        (F.col("rows") / per_status.agg(F.sum("rows")).scalar()).alias("share"),
    )


def late_row_rebuild_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose rows arrived after the day's build at the next UTC midnight."""
    late = _timed(read_flights(spark, tables_dir)).where(
        epoch_micros("recorded_at") >= next_utc_midnight_micros("departure_time")
    )
    return late.groupBy("observation_dt").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max("recorded_at").alias("last_recorded_at"),
        F.count_distinct("departure_airport").alias("late_airports"),
    )


# --------------------------------------------------------------- daily counts


def carrier_daily_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per UTC departure day, carrier and raw status."""
    return (
        _timed(read_flights(spark, tables_dir))
        .groupBy("observation_dt", "carrier", "status")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def route_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct flights and cancellations per UTC day and route."""
    return (
        _timed(read_flights(spark, tables_dir))
        .groupBy("observation_dt", "departure_airport", "arrival_airport")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_distinct("flight_id").alias("distinct_flights"),
            F.count(F.when(F.col("status") == "Cancelled", True)).alias("cancelled"),
        )
    )


def airport_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures per UTC day and airport, with distinct statuses and NULL statuses."""
    return (
        _timed(read_flights(spark, tables_dir))
        .groupBy("observation_dt", "departure_airport")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_distinct("status").alias("statuses"),
            F.count(F.when(F.col("status").isNull(), True)).alias("null_status"),
        )
    )


def daily_status_counts(flights: DataFrame) -> DataFrame:
    """Rows per UTC day, departure airport and status over the whole table."""
    return _timed(flights).groupBy("observation_dt", "departure_airport", "status").agg(
        F.count(F.lit(1)).alias("cnt")
    )


def status_share_by_airport_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each status's share of an airport's departures on each UTC day."""
    counts = daily_status_counts(read_flights(spark, tables_dir))
    total = F.sum("cnt").over(Window.partitionBy("observation_dt", "departure_airport"))
    return counts.withColumn("airport_total", total).withColumn(
        "share", F.col("cnt") / F.col("airport_total")
    )


def monthly_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per UTC month (``yyyyMM``), airport and status, with active days."""
    return (
        _timed(read_flights(spark, tables_dir))
        .withColumn("month", month_key("observation_dt"))
        .groupBy("month", "departure_airport", "status")
        .agg(F.count(F.lit(1)).alias("cnt"), F.count_distinct("observation_dt").alias("days"))
    )


def busiest_airports_per_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` departure airports with the most rows on each UTC day."""
    per_airport = (
        _timed(read_flights(spark, tables_dir))
        .where(F.col("departure_airport").isNotNull())
        .groupBy("observation_dt", "departure_airport")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    w = Window.partitionBy("observation_dt").orderBy(F.col("flights").desc(), F.col("departure_airport").asc())
    return (
        per_airport.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("observation_dt", "rank", "departure_airport", "flights")
    )


def day_over_day_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's status count per airport against the previous calendar day's."""
    counts = daily_status_counts(read_flights(spark, tables_dir))
    w = Window.partitionBy("departure_airport", "status").orderBy("observation_dt")
    prev_day = F.lag("observation_dt").over(w)
    prev_cnt = F.when(F.date_diff(F.col("observation_dt"), prev_day) == 1, F.lag("cnt").over(w)).otherwise(F.lit(0))
    return counts.withColumn("prev_cnt", prev_cnt.cast("long")).withColumn(
        "change", F.col("cnt") - F.col("prev_cnt")
    ).select("observation_dt", "departure_airport", "status", "cnt", "prev_cnt", "change")


def rolling_7day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-calendar-day rolling departures per airport, for days with flights."""
    per_day = (
        _timed(read_flights(spark, tables_dir))
        .groupBy("observation_dt", "departure_airport")
        .agg(F.count(F.lit(1)).alias("day_cnt"))
        .withColumn("_d", F.unix_date("observation_dt"))
    )
    w = Window.partitionBy("departure_airport").orderBy("_d").rangeBetween(-6, 0)
    return per_day.select(
        "observation_dt",
        "departure_airport",
        "day_cnt",
        F.sum("day_cnt").over(w).alias("cnt_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("active_days_7d"),
    )


def departure_delay_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay statistics (minutes, actual minus scheduled) per UTC day and airport."""
    rows = _timed(read_flights(spark, tables_dir)).where(F.col("actual_departure").isNotNull())
    return (
        rows.withColumn("_delay", _delay_minutes())
        .groupBy("observation_dt", "departure_airport")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.avg("_delay").alias("avg_delay_min"),
            F.max("_delay").alias("max_delay_min"),
            F.count(F.when(F.col("_delay") >= 15, True)).alias("delayed_15"),
        )
    )


def departure_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures per UTC day and UTC hour of day, with distinct airports."""
    return (
        _timed(read_flights(spark, tables_dir))
        .withColumn("utc_hour", utc_hour("departure_time"))
        .groupBy("observation_dt", "utc_hour")
        .agg(F.count(F.lit(1)).alias("flights"), F.count_distinct("departure_airport").alias("airports"))
    )


# ------------------------------------------------------------- approximations


def approx_distinct_flights_per_airport_day(spark: SparkSession, tables_dir: str, log2_registers: int = 14) -> DataFrame:
    """Estimated distinct flight numbers per UTC day and airport (HyperLogLog).

    The sketch merges map-side and is as small as its group until it fills its
    registers; 2**14 of them keep the standard error under 1%.
    """
    return (
        _timed(read_flights(spark, tables_dir))
        .where(F.col("flight_no").isNotNull())
        .groupBy("observation_dt", "departure_airport")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.hll_sketch_estimate(F.hll_sketch_agg("flight_no", log2_registers)).cast("double").alias("est_flight_nos"),
        )
    )


def approx_delay_quantiles_by_airport(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile departure delay per airport.

    ``percentile_approx`` keeps a mergeable quantile summary per group with
    rank error at most ``1/accuracy`` of the group's rows.
    """
    rows = read_flights(spark, tables_dir).where(
        F.col("departure_time").isNotNull()
        & F.col("actual_departure").isNotNull()
        & F.col("departure_airport").isNotNull()
    )
    q = F.percentile_approx(_delay_minutes(), [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy("departure_airport")
        .agg(F.count(F.lit(1)).alias("flights"), q.alias("_q"))
        .select(
            "departure_airport",
            "flights",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_top_departure_airports(spark: SparkSession, tables_dir: str, min_share: float = 0.015) -> DataFrame:
    """Heavy-hitter departure airports: every code with at least ``min_share`` of flights.

    The per-code counts are exact (a partial aggregation whose output has one
    row per code), which is within any error bound; codes below ``min_share``
    are left out.
    """
    per_code = (
        read_flights(spark, tables_dir)
        .where(F.col("departure_airport").isNotNull())
        .groupBy("departure_airport")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    total = per_code.agg(F.sum("_n")).scalar()
    return per_code.where(F.col("_n") >= total * F.lit(min_share)).select("departure_airport", F.col("_n").cast("double").alias("est_flights"))
