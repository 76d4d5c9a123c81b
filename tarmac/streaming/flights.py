"""Structured Streaming jobs over the flight fact table read as a stream.

The fact stream is any streaming DataFrame with the flight columns, for
example Parquet files dropped by the warehouse loader
(:func:`flights_stream`).  Every query is checkpointed; sinks are either
Spark's file sink (append, exactly-once through its commit log) or an
idempotent ``foreachBatch`` upsert keyed by the group, so a restart from the
checkpoint neither loses nor double-counts rows.

* :func:`daily_window_counts` - one-day tumbling windows of departure time,
  update mode, no watermark: a row recorded weeks late still counts.
* :func:`watermarked_daily_counts` - a day closes at its UTC end plus a grace
  period, judged on each row's own ``recorded_at``; state is kept per
  arrival-day window and evicted by a watermark on ``recorded_at``.
* :func:`dedup_flights` - exact repeats dropped; dedup state evicted by a
  watermark on ``recorded_at`` (copies share it).
* :func:`status_mart` - keeps the mart current: counts per (day, airport,
  status) in state, and each micro-batch rewrites whole the days it touched.

* :func:`status_history` - the periods in which each flight had each status,
  the same in whatever order rows arrive.

Changed groups are appended to a log that is merged as it grows
(:mod:`tarmac.sinks.upsert`), so a micro-batch writes in proportion to its changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.streaming import start_query

from tarmac.functions.time import date_start_micros, epoch_micros, next_utc_midnight_micros, ntz_literal, utc_date
from tarmac.operators.core import broadcast_if_small
from tarmac.plans.mart import MART_COLUMNS, MART_SCHEMA, enrich_counts
from tarmac.sinks.partitions import read_day_range, write_day_partitions
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from tarmac.sinks.upsert import changed_days, latest_values, write_changes
from tarmac.sources.tables import DICTIONARY_COLUMNS, FLIGHT_COLUMNS, FLIGHT_SCHEMA

DAILY_WINDOW_KEYS = ("window_start", "departure_airport", "status")
DAY_KEYS = ("observation_dt", "departure_airport", "status")

_GROUP = [StructField("departure_airport", StringType()), StructField("status", StringType())]
_CNT = [StructField("cnt", LongType())]
DAILY_WINDOW_SCHEMA = StructType(
    [StructField("window_start", TimestampType()), StructField("window_end", TimestampType()), *_GROUP, *_CNT]
)
PARTIAL_SCHEMA = StructType(
    [StructField("arrival_day", TimestampType()), StructField("observation_dt", DateType()), *_GROUP, *_CNT]
)
MOMENT_SCHEMA = StructType([StructField("flight_id", LongType()), StructField("recorded_at", TimestampType()), StructField("status", StringType())])
DAY_COUNT_SCHEMA = StructType([StructField("observation_dt", DateType()), *_GROUP, *_CNT, StructField("last_change_at", TimestampType())])


def flights_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Flight rows from Parquet files arriving under ``path`` (oldest files first)."""
    reader = spark.readStream.schema(FLIGHT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).select(*FLIGHT_COLUMNS)




# ---------------------------------------------------------- daily windows


def daily_window_aggregate(stream: DataFrame) -> DataFrame:
    """Streaming counts per one-day UTC window of departure time, airport and status."""
    rows = stream.where(F.col("departure_time").isNotNull())
    agg = rows.groupBy(F.window("departure_time", "1 day"), "departure_airport", "status").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return agg.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "departure_airport",
        "status",
        "cnt",
    )


def daily_window_counts(
    stream: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None, state_partitions: int | None = None
) -> StreamingQuery:
    """Maintain daily window counts in ``out_root``."""

    def log(batch: DataFrame, epoch: int) -> None:
        write_changes(batch, out_root, epoch, utc_date("window_start"), DAILY_WINDOW_KEYS)

    writer = daily_window_aggregate(stream).writeStream.outputMode("update").foreachBatch(log)
    return start_query(writer, checkpoint, trigger, state_partitions)


def read_daily_window_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Current count of every (window, airport, status)."""
    return latest_values(spark, out_root, DAILY_WINDOW_SCHEMA, DAILY_WINDOW_KEYS)


# ------------------------------------------------------ watermarked days


def watermarked_partials(stream: DataFrame, grace: dt.timedelta, lateness: dt.timedelta) -> DataFrame:
    """Accepted rows counted per (arrival day, observation day, airport, status).

    A row of UTC day D is accepted when ``recorded_at`` is before D+1 00:00
    plus ``grace``.  The arrival-day window on ``recorded_at`` closes once the
    watermark (greatest ``recorded_at`` minus ``lateness``) passes it, which
    evicts its state; rows arriving more than ``lateness`` out of order are
    the stream's late data.
    """
    grace_us = int(grace.total_seconds() * 1_000_000)
    close = next_utc_midnight_micros("departure_time") + F.lit(grace_us)
    accepted = stream.where(F.col("departure_time").isNotNull() & (epoch_micros("recorded_at") < close))
    staged = accepted.withColumn("observation_dt", utc_date("departure_time")).withWatermark(
        "recorded_at", f"{int(lateness.total_seconds())} seconds"
    )
    agg = staged.groupBy(F.window("recorded_at", "1 day"), *DAY_KEYS).agg(F.count(F.lit(1)).alias("cnt"))
    return agg.select(F.col("window.start").alias("arrival_day"), *DAY_KEYS, "cnt")


def watermarked_daily_counts(
    stream: DataFrame,
    out_root: str,
    checkpoint: str,
    grace: dt.timedelta = dt.timedelta(hours=48),
    lateness: dt.timedelta = dt.timedelta(hours=1),
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain the per-arrival-day partial counts of accepted rows in ``out_root``."""

    def log(batch: DataFrame, epoch: int) -> None:
        write_changes(batch, out_root, epoch, F.col("observation_dt"), ("arrival_day", *DAY_KEYS))

    writer = watermarked_partials(stream, grace, lateness).writeStream.outputMode("update").foreachBatch(log)
    return start_query(writer, checkpoint, trigger, state_partitions)


def read_watermarked_daily_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Final daily counts: the current partial counts summed over arrival days."""
    partials = latest_values(spark, out_root, PARTIAL_SCHEMA, ("arrival_day", *DAY_KEYS))
    return partials.groupBy(*DAY_KEYS).agg(F.sum("cnt").cast("long").alias("cnt"))


# ------------------------------------------------------------------ dedup


def dedup_flights(
    stream: DataFrame,
    out_root: str,
    checkpoint: str,
    lateness: dt.timedelta = dt.timedelta(hours=1),
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append each distinct flight row once to Parquet under ``out_root``."""
    distinct = stream.withWatermark("recorded_at", f"{int(lateness.total_seconds())} seconds").dropDuplicates(
        list(FLIGHT_COLUMNS)
    )
    writer = distinct.writeStream.outputMode("append").format("parquet").option("path", out_root)
    return start_query(writer, checkpoint, trigger, state_partitions)


# ------------------------------------------------------------------- mart


def status_mart(
    stream: DataFrame,
    dictionary: DataFrame,
    mart_root: str,
    counts_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the flight-status mart current from the fact stream.

    State holds the running count of every (UTC day, airport, status); each
    micro-batch appends the changed groups to ``counts_root`` and rewrites
    whole the mart partitions of the days it touched, stamped with the
    micro-batch's load time.  Days never touched are not rewritten.
    """
    counts = (
        stream.where(F.col("departure_time").isNotNull())
        .withColumn("observation_dt", utc_date("departure_time"))
        .groupBy(*DAY_KEYS)
        .agg(F.count(F.lit(1)).alias("cnt"), F.max("recorded_at").alias("last_change_at"))
    )
    dictionary = dictionary.select(*DICTIONARY_COLUMNS)

    def publish(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        write_changes(batch, counts_root, epoch, F.col("observation_dt"), DAY_KEYS)
        days = changed_days(spark, counts_root, epoch)
        if not days:
            return
        loaded_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        current = latest_values(spark, counts_root, DAY_COUNT_SCHEMA, DAY_KEYS, days)
        day_counts = current.withColumn("loaded_dttm", ntz_literal(loaded_at))
        # The dictionary is measured again in each micro-batch, as it may grow while the query runs.
        rows = enrich_counts(day_counts, dictionary).select(*MART_COLUMNS)
        write_day_partitions(rows, mart_root, days, "observation_dt")

    writer = counts.writeStream.outputMode("update").foreachBatch(publish)
    return start_query(writer, checkpoint, trigger, state_partitions)


def mart_lag(spark: SparkSession, dictionary: DataFrame, mart_root: str, counts_root: str) -> DataFrame:
    """How long after a UTC day's end the stream last changed the day's mart partition.

    Time is the stream's own, ``recorded_at``, and kept with the counts, so neither the
    micro-batches' borders nor restarts change it.  ``lag_seconds`` is negative where the
    last change came before the day's end; ``loaded_dttm`` is the stored rows' load time.
    """
    codes = dictionary.select("iata_code").distinct()
    counts = latest_values(spark, counts_root, DAY_COUNT_SCHEMA, DAY_KEYS)
    matched = counts.join(broadcast_if_small(codes), counts["departure_airport"].eqNullSafe(codes["iata_code"]), "left_semi")
    changes = matched.groupBy("observation_dt").agg(F.max("last_change_at").alias("last_change_at"))
    loads = read_day_range(spark, mart_root, MART_SCHEMA).groupBy("observation_dt").agg(F.max("loaded_dttm").alias("loaded_dttm"))
    lag = (epoch_micros("last_change_at") - date_start_micros(F.date_add("observation_dt", 1))) / 1_000_000
    return changes.join(loads, "observation_dt").select("observation_dt", "last_change_at", lag.alias("lag_seconds"), "loaded_dttm")


# ---------------------------------------------------------------- history


def status_history(stream: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep each flight's statuses, by the moment they were recorded, in ``out_root``.

    Only the distinct moments are stored, never a period's end, so a row that arrives
    late and falls inside a known period rewrites nothing.
    """

    def log(batch: DataFrame, epoch: int) -> None:
        write_changes(batch.distinct(), out_root, epoch, utc_date("recorded_at"), MOMENT_SCHEMA.names)

    return start_query(stream.select(*MOMENT_SCHEMA.names).writeStream.foreachBatch(log), checkpoint, trigger)


def read_status_history(spark: SparkSession, out_root: str) -> DataFrame:
    """The periods in which each status was a flight's latest known; the last one has no end.

    Of several statuses recorded at one moment the greatest counts, null being lowest.
    Moments in a row with the same status form one period.
    """
    recorded = latest_values(spark, out_root, MOMENT_SCHEMA, MOMENT_SCHEMA.names)
    moments = recorded.groupBy("flight_id", "recorded_at").agg(F.max("status").alias("status"))
    in_time = Window.partitionBy("flight_id").orderBy("recorded_at")
    before = F.lag(F.struct("status")).over(in_time)
    starts = moments.withColumn("_before", before).where(~F.struct("status").eqNullSafe(F.col("_before")))
    return starts.select(
        "flight_id",
        F.row_number().over(in_time).cast("long").alias("period_no"),
        "status",
        F.col("recorded_at").alias("valid_from"),
        F.lead("recorded_at").over(in_time).alias("valid_to"),
    )


__all__ = [
    "daily_window_aggregate",
    "daily_window_counts",
    "dedup_flights",
    "flights_stream",
    "mart_lag",
    "read_daily_window_counts",
    "read_status_history",
    "read_watermarked_daily_counts",
    "status_history",
    "status_mart",
    "watermarked_daily_counts",
    "watermarked_partials",
]
