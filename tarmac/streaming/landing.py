"""Structured Streaming jobs over the landing area as objects arrive.

The object stream is any streaming DataFrame shaped like the landing object
table (``object_key``, ``size_bytes``, ``last_modified``, ``body``), e.g. Parquet
object batches (:func:`objects_stream`) or, for a real landing folder,
``readStream.format("binaryFile")``.  Parsing a file is stateless, so the
ingest needs no state at all: each micro-batch's new files are parsed once and
written to folders of that micro-batch, so every file lands exactly once across
restarts.  Per-day totals and the latest file per day are small
streaming aggregations (one row per day) kept in complete mode.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.streaming import start_query

from tarmac.sinks.upsert import overwrite_snapshot
from tarmac.sources.landing import DEFAULT_ROOT, explode_records, files_as_objects, landing_csv_files, parse_files
from tarmac.sources.tables import LANDING_OBJECT_SCHEMA

RECORD_SCHEMA = "ds date, object_key string, record_no bigint, fields map<string,string>"
QUARANTINE_SCHEMA = "ds date, object_key string, records bigint, last_modified timestamp, header_fields int, record_no bigint, record_fields int"
# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def objects_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing objects from Parquet batches arriving under ``path`` (oldest first)."""
    reader = spark.readStream.schema(LANDING_OBJECT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def objects_stream_from_files(
    spark: SparkSession, path: str, root: str = DEFAULT_ROOT, max_files_per_trigger: int | None = None
) -> DataFrame:
    """New files of a landing folder as a stream of objects (the landing-table shape).

    ``path`` holds ``root``; keys are paths relative to ``path``.  The file
    source remembers the files it has seen in the query's checkpoint, so each
    file is delivered once across restarts.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(path.rstrip("/") + "/" + root)
    return files_as_objects(files, path)


def _dated_parsed(objects: DataFrame, root: str) -> DataFrame:
    return parse_files(landing_csv_files(objects, root).where(F.col("ds").isNotNull()))


def ingest(
    objects: DataFrame,
    records_root: str,
    quarantine_root: str,
    checkpoint: str,
    root: str = DEFAULT_ROOT,
    trigger: dict | None = None,
) -> StreamingQuery:
    """File every record of each arriving landing CSV file under its folder day.

    Readable files' records go to ``records_root``; files with an overlong record go to
    ``quarantine_root`` instead, with the first such record.  A micro-batch parses its
    files once for both and writes them to folders of its own.  If it fails and runs again
    it writes the same folders, so every file lands exactly once.
    """

    def file(batch: DataFrame, epoch: int) -> None:
        parsed = _dated_parsed(batch, root).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            records = explode_records(parsed.where(~F.col("has_overlong_row"))).select("ds", "object_key", "record_no", "fields")
            records.write.mode("overwrite").partitionBy("ds").parquet(f"{records_root}/batch={epoch}")
            overlong = F.array_position(F.transform("rows", lambda r: F.size(r) > F.size("header")), True)
            quarantined = parsed.where("has_overlong_row").withColumn("record_no", overlong)
            quarantined = quarantined.withColumns({"header_fields": F.size("header"), "record_fields": F.size(F.get("rows", (F.col("record_no") - 1).cast("int")))})
            names = [part.split()[0] for part in QUARANTINE_SCHEMA.split(", ")]
            quarantined.select(*names).write.mode("overwrite").parquet(f"{quarantine_root}/batch={epoch}")
        finally:
            parsed.unpersist()

    return start_query(objects.writeStream.foreachBatch(file), checkpoint, trigger)


def read_ingested(spark: SparkSession, records_root: str) -> DataFrame:
    """The filed records."""
    return spark.read.schema(RECORD_SCHEMA).parquet(records_root).select("ds", "object_key", "record_no", "fields")


def quarantine_report(spark: SparkSession, quarantine_root: str) -> DataFrame:
    """Per quarantined file its number of header names, and its first record with more fields."""
    stored = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_root)
    return stored.select("ds", "object_key", "header_fields", "record_no", "record_fields")


def day_totals(
    objects: DataFrame,
    out_root: str,
    checkpoint: str,
    root: str = DEFAULT_ROOT,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Running per-day files, readable files, records and last arrival."""
    per_file = _dated_parsed(objects, root)
    readable = ~F.col("has_overlong_row")
    totals = per_file.groupBy("ds").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(readable, True)).alias("readable_files"),
        F.coalesce(F.sum(F.when(readable, F.col("records"))), F.lit(0)).cast("long").alias("records"),
        F.max("last_modified").alias("last_arrival"),
    )

    def snapshot(batch: DataFrame, _epoch: int) -> None:
        overwrite_snapshot(batch, out_root)

    return start_query(totals.writeStream.outputMode("complete").foreachBatch(snapshot), checkpoint, trigger, state_partitions)


def latest_file_per_day(
    objects: DataFrame,
    out_root: str,
    checkpoint: str,
    root: str = DEFAULT_ROOT,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Running per-day file count and greatest key (never the latest upload)."""
    files = landing_csv_files(objects.drop("body"), root).where(F.col("ds").isNotNull())
    latest = files.groupBy("ds").agg(
        F.count(F.lit(1)).alias("files"),
        F.max("object_key").alias("latest_key"),
        F.max_by("file_name", "object_key").alias("latest_file_name"),
        F.max_by("last_modified", "object_key").alias("latest_modified"),
    )

    def snapshot(batch: DataFrame, _epoch: int) -> None:
        overwrite_snapshot(batch, out_root)

    return start_query(latest.writeStream.outputMode("complete").foreachBatch(snapshot), checkpoint, trigger, state_partitions)
