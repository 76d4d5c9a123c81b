"""Reading the warehouse tables.

A *tables directory* holds one Parquet dataset per table, ``<dir>/<name>.parquet``.
Readers select only the columns a job needs, so Parquet column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tarmac.functions.time import as_instant, check_interval, instant_literal, ntz_as_utc_instant, ntz_literal

FLIGHT_COLUMNS = (
    "flight_id",
    "flight_no",
    "carrier",
    "departure_airport",
    "arrival_airport",
    "departure_time",
    "actual_departure",
    "actual_arrival",
    "status",
    "aircraft_code",
    "seats",
    "recorded_at",
    "remarks",
)

FLIGHT_SCHEMA = (
    "flight_id bigint, flight_no string, carrier string, departure_airport string, "
    "arrival_airport string, departure_time timestamp, actual_departure timestamp, "
    "actual_arrival timestamp, status string, aircraft_code string, seats int, "
    "recorded_at timestamp, remarks string"
)

# The four dictionary columns the mart carries.
DICTIONARY_COLUMNS = ("type", "name", "iso_region", "iata_code")

LANDING_OBJECT_SCHEMA = (
    "object_key string, size_bytes bigint, last_modified timestamp, etag string, "
    "storage_class string, body string"
)


def as_instants(df: DataFrame) -> DataFrame:
    """Zone-less timestamp columns read as UTC wall-clock time become instants.

    Sources that store UTC wall-clock values (``timestamp_ntz``) then behave
    exactly like sources that store instants; other columns are untouched.
    """
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)]
    for name in ntz:
        df = df.withColumn(name, ntz_as_utc_instant(F.col(name)))
    return df


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_flights(spark: SparkSession, tables_dir: str, interval=None) -> DataFrame:
    """The flight fact table with its thirteen columns (times as instants).

    ``interval`` (start, end) keeps only departures in ``[start, end)``.  It is
    applied to the stored column before any conversion, so the bounds reach the
    Parquet scan whether times are stored as instants or as zone-less UTC
    wall-clock values.
    """
    raw = read_table(spark, tables_dir, "flights").select(*FLIGHT_COLUMNS)
    if interval is not None:
        start, end = (as_instant(v) for v in interval)
        check_interval(start, end)
        t = F.col("departure_time")
        if isinstance(raw.schema["departure_time"].dataType, TimestampNTZType):
            lo, hi = ntz_literal(start), ntz_literal(end)
        else:
            lo, hi = instant_literal(start), instant_literal(end)
        raw = raw.where((t >= lo) & (t < hi))
    return as_instants(raw)


def read_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full airport dictionary."""
    return read_table(spark, tables_dir, "airports")


def read_landing_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing area as a table of objects: key, size, upload time, body."""
    return as_instants(read_table(spark, tables_dir, "landing_objects"))
