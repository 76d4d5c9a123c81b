"""Reports that count each flight once, as last recorded, rather than fact rows.

A flight's rows are reduced to its current one by a partial and final maximum, so
repeated rows change nothing and an id with very many rows never lands whole in one
task.  Codes and statuses are brought to one spelling, and each code has one airport.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from tarmac.functions.time import month_key, next_utc_midnight_micros, ntz_literal, utc_date
from tarmac.operators.core import broadcast_if_small, utc_days
from tarmac.plans.mart import MART_COLUMNS, MART_SCHEMA
from tarmac.session import fresh_checkpoint, materialize, output_root
from tarmac.sinks.partitions import overwrite_leaf, publications, read_day_range, write_day_partitions
from tarmac.sources.tables import read_airports, read_flights

EARTH_RADIUS_KM = 6371.0
_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

GROUP_KEYS = ("observation_dt", "departure_airport", "status")
CHANGE_SCHEMA = StructType(
    [
        StructField("run_at", TimestampType()),
        StructField("observation_dt", DateType()),
        StructField("departure_airport", StringType()),
        StructField("status", StringType()),
        StructField("cnt_before", LongType()),
        StructField("cnt_after", LongType()),
    ]
)


def clean_code(code: Column | str) -> Column:
    """``code`` without outer spaces and with a-z raised; null if nothing is left."""
    return F.nullif(F.translate(F.trim(code), _LOWER, _UPPER), F.lit(""))


def clean_status(status: Column | str) -> Column:
    """``status`` without outer spaces and with A-Z lowered; null if nothing is left."""
    return F.nullif(F.translate(F.trim(status), _UPPER, _LOWER), F.lit(""))


def airport_of_code(airports: DataFrame, *columns: str) -> DataFrame:
    """One airport for each clean ``iata_code``, with ``columns`` of its dictionary row.

    Of several rows with a code, large airports come before medium and small ones, then
    any other type, closed ones last, and then the least ``airport_id``.
    """
    kind = F.col("type")
    rank = F.when(kind == "large_airport", 0).when(kind == "medium_airport", 1).when(kind == "small_airport", 2).when(kind == "closed", 4).otherwise(3)
    coded = airports.withColumn("iata_code", clean_code("iata_code")).where("iata_code is not null")
    return coded.groupBy("iata_code").agg(F.min(F.struct(rank, "airport_id", *columns)).alias("_airport")).select("iata_code", *[f"_airport.{c}" for c in columns])


def current_rows(flights: DataFrame, *columns: str, by: tuple[Column | str, ...] = ("flight_id",)) -> DataFrame:
    """``columns`` of each flight's row with the greatest ``recorded_at``, ties by ``columns`` in turn (null lowest)."""
    latest = flights.groupBy(*by).agg(F.max(F.struct("recorded_at", *columns)).alias("_current"))
    return latest.select(*[c for c in latest.columns if c != "_current"], *[f"_current.{c}" for c in columns])


def _grouped(current: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Current rows under the keys of their count, and why a flight has none (``reason``)."""
    codes = dictionary.select(F.col("iata_code").alias("departure_airport"), F.lit(True).alias("_known"))
    clean = current.withColumns({"departure_airport": clean_code("departure_airport"), "status": clean_status("status"), "observation_dt": utc_date("departure_time")})
    reason = (
        F.when(F.col("observation_dt").isNull(), "no departure time")
        .when(F.col("departure_airport").isNull(), "no airport code")
        .when(F.col("_known").isNull(), "unknown airport code")
    )
    return clean.join(broadcast_if_small(codes), "departure_airport", "left").withColumn("reason", reason).drop("_known", "departure_time")


def publish_corrected_mart(flights: DataFrame, airports: DataFrame, mart_root: str, loaded_at) -> DataFrame:
    """Replace the mart in ``mart_root`` by counts of flights, and return it as read back.

    Days that no longer have flights become empty.  Flights without a departure time or
    a known airport are in no count; :func:`set_aside_flights` lists them.
    """
    spark = flights.sparkSession
    dictionary = airport_of_code(airports, "type", "name", "iso_region")
    latest = current_rows(flights, "departure_time", "departure_airport", "status")
    grouped = materialize(_grouped(latest, dictionary), "current_flights")
    counts = grouped.where("reason is null").groupBy(*GROUP_KEYS).agg(F.count(F.lit(1)).alias("cnt"))
    rows = counts.join(broadcast_if_small(dictionary), F.col("departure_airport") == F.col("iata_code")).withColumn("loaded_dttm", ntz_literal(loaded_at))
    stored = [r["day"] for r in publications(spark, mart_root).select("day").distinct().collect()]  # one row a day
    overwrite_leaf(grouped.where("reason is not null"), f"{mart_root.rstrip('/')}/_set_aside")
    write_day_partitions(rows.select(*MART_COLUMNS), mart_root, stored, "observation_dt")
    return read_day_range(spark, mart_root, MART_SCHEMA).select(*MART_COLUMNS)


def set_aside_flights(spark: SparkSession, mart_root: str) -> DataFrame:
    """``flight_id, observation_dt, departure_airport, status, reason`` of the flights that the corrected mart doesn't count."""
    return spark.read.parquet(f"{mart_root.rstrip('/')}/_set_aside").select("flight_id", *GROUP_KEYS, "reason")


def corrected_status_mart(spark: SparkSession, tables_dir: str, loaded_at=dt.datetime(2025, 4, 1), mart_root: str | None = None) -> DataFrame:
    """A status mart that counts flights instead of rows, under one spelling of code and status."""
    root = mart_root or output_root(spark, "corrected_status_mart")
    return publish_corrected_mart(read_flights(spark, tables_dir), read_airports(spark, tables_dir), root, loaded_at)


# ------------------------------------------------------------ nightly changes


def status_changes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """How each nightly run changes the corrected mart's counts (``CHANGE_SCHEMA``).

    The run at a UTC midnight knows the rows recorded before it.  The mart is not built
    for every run: a flight whose current row moves to another group takes one from the
    old group and adds one to the new, and running sums of these moves are the counts.
    """
    run_at = F.timestamp_micros(next_utc_midnight_micros("recorded_at")).alias("run_at")
    known = flights.where(F.col("recorded_at").isNotNull())
    nightly = current_rows(known, "departure_time", "departure_airport", "status", by=("flight_id", run_at))
    grouped = _grouped(nightly, airport_of_code(airports)).withColumn("_group", F.when(F.col("reason").isNull(), F.struct(*GROUP_KEYS)))
    before = F.lag("_group").over(Window.partitionBy("flight_id").orderBy("run_at"))
    moved = grouped.select("run_at", "_group", before.alias("_left")).where(~F.col("_group").eqNullSafe(F.col("_left")))
    moves = F.array(F.struct(F.col("_left").alias("key"), F.lit(-1).alias("n")), F.struct(F.col("_group").alias("key"), F.lit(1).alias("n")))
    steps = moved.select("run_at", F.inline(moves)).where("key is not null").select("run_at", "key.*", "n")
    net = steps.groupBy("run_at", *GROUP_KEYS).agg(F.sum("n").alias("n")).where("n != 0")
    after = F.sum("n").over(Window.partitionBy(*GROUP_KEYS).orderBy("run_at"))
    return net.withColumn("cnt_after", after).withColumn("cnt_before", F.col("cnt_after") - F.col("n")).select(*CHANGE_SCHEMA.names)


def publish_status_changes(flights: DataFrame, airports: DataFrame, root: str, runs: Iterable[dt.date] | None = None) -> DataFrame:
    """Write the changes of nightly ``runs`` (their dates) under ``root``; returns those of all runs so far.

    By default these are all runs that are due and not yet written, so missed ones are
    caught up.  A run that is written again replaces its own changes only.
    """
    spark = flights.sparkSession
    if runs is None:
        run_day = F.date_add(utc_date("recorded_at"), 1)
        first, last = flights.agg(F.min(run_day), F.max(run_day)).first()
        written = {r["day"] for r in publications(spark, root).select("day").distinct().collect()}  # one row a run
        runs = [d for d in utc_days(first, last) if d not in written] if first else []
    runs = list(runs)
    if runs:
        changes = status_changes(flights, airports).withColumn("run_day", utc_date("run_at"))
        write_day_partitions(changes.where(F.col("run_day").isin(runs)), root, runs, "run_day")
    return read_day_range(spark, root, CHANGE_SCHEMA).select(*CHANGE_SCHEMA.names)


def status_mart_changes(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """For each nightly run, the corrected mart's counts that it changed, for systems that follow the mart.

    With ``root``, runs written there before are kept; without, all runs go to a new folder.
    """
    return publish_status_changes(read_flights(spark, tables_dir), read_airports(spark, tables_dir), root or fresh_checkpoint(spark, "status_mart_changes"))


# ------------------------------------------------------------------- capacity


def _distance_km() -> Column:
    """Great-circle distance between the positions ``from_*`` and ``to_*`` (haversine formula)."""
    lat_from, lat_to = F.radians("from_lat"), F.radians("to_lat")
    half_lat, half_lon = (lat_to - lat_from) / 2, F.radians(F.col("to_lon") - F.col("from_lon")) / 2
    square = F.pow(F.sin(half_lat), 2) + F.cos(lat_from) * F.cos(lat_to) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(square > 1, 1.0).otherwise(square)))


def carrier_seat_kilometres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's monthly capacity: seats times distance, summed over the flights that departed.

    Seats are summed by route first, so distances are worked out once a route and month.
    ``left_out`` counts flights without seats or with an unknown airport at either end.
    """
    columns = ("departure_time", "actual_departure", "carrier", "departure_airport", "arrival_airport", "seats")
    flown = current_rows(read_flights(spark, tables_dir), *columns).where("departure_time is not null and actual_departure is not null")
    route = [month_key(utc_date("departure_time")).alias("month"), "carrier", clean_code("departure_airport").alias("from_code"), clean_code("arrival_airport").alias("to_code")]
    routes = flown.groupBy(*route).agg(F.count(F.lit(1)).alias("flights"), F.count("seats").alias("seated"), F.sum("seats").alias("seats"))
    places = materialize(airport_of_code(read_airports(spark, tables_dir), "latitude_deg", "longitude_deg"), "airport_positions")
    for end in ("from", "to"):
        routes = routes.join(broadcast_if_small(places.toDF(f"{end}_code", f"{end}_lat", f"{end}_lon")), f"{end}_code", "left")
    distance = _distance_km()
    return routes.groupBy("month", "carrier").agg(
        F.sum("flights").alias("flights"),
        F.coalesce(F.sum(F.col("seats") * distance), F.lit(0.0)).alias("seat_km"),
        F.sum(F.col("flights") - F.when(distance.isNotNull(), F.col("seated")).otherwise(0)).alias("left_out"),
    )
