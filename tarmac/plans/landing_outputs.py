"""Landing jobs that publish files: day compaction and latest-file copies.

* **Compaction** merges a day's CSV files into one Parquet dataset aligned by
  column name, one column per header name found that day, typed by inference
  over all the day's values.  The day's folder ``<out>/ds=<day>/`` is the unit
  of replacement.
* **Copy** republishes a day's latest file as CSV under
  ``<dest>/ds=<day>/source_file=<name>/``, typed over that file alone, in file
  order; other files of the day stay.

Input is validated with one aggregate before anything is written, so a day
with no files or with an overlong record fails clearly and keeps its old
output.  Multi-day jobs group the days by their inferred schema, store the
parsed records once by group, and write each group from its own part with
dynamic partition overwrite: the number of writes is the number of distinct
schemas, not of days, and no write reads another group's records.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tarmac.functions.time import as_date, utc_date
from tarmac.operators.core import broadcast_if_small
from tarmac.operators.csv_types import SPARK_TYPES, file_column_stats, infer_types, typed_value
from tarmac.plans.landing import (
    DEFAULT_DAY,
    EVENT_FIELDS,
    LandingError,
    _check_readable,
    _day_files,
    _files,
    _latest_key,
    conform_parsed_events,
    landing_file_row_counts,
    missed_files,
    recompact_late_days,
)
from tarmac.session import fresh_checkpoint, materialize, output_root
from tarmac.sinks.partitions import overwrite_leaf, partition_value, run_writes
from tarmac.sources.landing import DEFAULT_ROOT, LandingFolder, explode_records, parse_files

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

COMPACT_SUMMARY = StructType(
    [
        StructField("ds", DateType()),
        StructField("files", LongType()),
        StructField("records", LongType()),
        StructField("column_types", MapType(StringType(), StringType())),
    ]
)


def _schemas(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and column: inferred type and order of first appearance (``_first``)."""
    types = infer_types(file_column_stats(parsed, keys), keys)
    return types.select(*keys, "column_name", "inferred_type", F.col("first").alias("_first"))


def _output_names(names: list[str]) -> Iterator[str]:
    """Column names that differ in more than case, as files need: a later one gets ``.1``, ``.2``..."""
    taken: set[str] = set()
    for name in names:
        free = next(n for k in range(len(names) + 1) if (n := f"{name}.{k}" if k else name).lower() not in taken)
        taken.add(free.lower())
        yield free


def _typed_select(schema: list[tuple[str, str]]) -> list:
    names = _output_names([name for name, _ in schema])
    return [typed_value(F.col("fields").getItem(name), t).cast(SPARK_TYPES[t]).alias(out) for (name, t), out in zip(schema, names)]


def _holds(schema: tuple, *names: str) -> bool:
    """Whether a data column has the name of a partition column."""
    return not {name.lower() for name, _ in schema}.isdisjoint(names)


def _headers_only(spark: SparkSession, header: list[str]) -> DataFrame:
    """No rows, with the header's columns as text."""
    return spark.createDataFrame([], StructType([StructField(name, StringType()) for name in _output_names(header)]))


def _collect_schemas(schemas: DataFrame, key: str | None) -> dict:
    """``{key value: [(column, type), ...]}`` in column order (one row per key and column).

    Only schemas reach the driver: one row per column name and day (or file).
    """
    out: dict = defaultdict(list)
    cols = ([key] if key else []) + ["column_name", "inferred_type"]
    order = ([key] if key else []) + ["_first"]
    for r in schemas.orderBy(*order).select(*cols).collect():
        out[r[key] if key else None].append((r["column_name"], r["inferred_type"]))
    return dict(out)


def _by_schema(records: DataFrame, key: str, by_key: dict) -> list[tuple[tuple, list, DataFrame]]:
    """Each distinct schema of ``by_key`` with its keys and their records.

    The records are parsed and stored once, partitioned by schema.
    """
    groups: dict[tuple, list] = defaultdict(list)
    for value, schema in by_key.items():
        groups[tuple(schema)].append(value)
    spark = records.sparkSession
    kept = records.select("ds", "object_key", "file_name", "record_no", "fields")
    pairs = [(value, number) for number, values in enumerate(groups.values()) for value in values]
    numbers = spark.createDataFrame(pairs, StructType([records.schema[key], StructField("_schema", LongType())]))
    folder = fresh_checkpoint(spark, "records_by_schema")
    kept.join(broadcast_if_small(numbers), key).write.partitionBy("_schema").parquet(folder)
    stored = spark.read.schema(StructType([*kept.schema.fields, StructField("_schema", LongType())])).parquet(folder)
    return [(schema, values, stored.where(F.col("_schema") == n).drop("_schema")) for n, (schema, values) in enumerate(groups.items())]


# --------------------------------------------------------------- compaction


def compact_day(
    spark: SparkSession,
    tables_dir: str | LandingFolder,
    day=DEFAULT_DAY,
    out_root: str | None = None,
    root: str = DEFAULT_ROOT,
    max_files: int | None = None,
) -> DataFrame:
    """Merge one day's landing CSV files into ``<out_root>/ds=<day>/`` as Parquet.

    ``max_files`` (e.g. 1 for a single file a day) repartitions the day's rows
    before writing; by default each task writes its own part file, keeping the
    write parallel.
    """
    d = as_date(day)
    out = out_root or output_root(spark, "landing_daily")
    parsed = parse_files(_day_files(_files(spark, tables_dir, root), d)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _check_readable(parsed, d.isoformat())
        records = explode_records(parsed)
        schema = _collect_schemas(_schemas(parsed, []), None).get(None, [])
        typed = records.select(*_typed_select(schema))
        if max_files:
            typed = typed.repartition(max_files)
        overwrite_leaf(typed, f"{out.rstrip('/')}/ds={d.isoformat()}")
        stats = parsed.agg(F.count(F.lit(1)).alias("files"), F.sum("records").alias("records")).first()
    finally:
        parsed.unpersist()
    return spark.createDataFrame(
        [(d, int(stats["files"]), int(stats["records"] or 0), dict(schema))], COMPACT_SUMMARY
    )


def compact_all_days(
    spark: SparkSession, tables_dir: str | LandingFolder, out_root: str | None = None, root: str = DEFAULT_ROOT, days=None
) -> DataFrame:
    """Compact every landing day (or only ``days``) into its own ``ds=`` partition in one job.

    Each day is typed on its own.  A day with an overlong record is reported
    ``failed`` and keeps its previous output; other days are unaffected.
    """
    out = (out_root or output_root(spark, "landing_daily")).rstrip("/")
    files = _files(spark, tables_dir, root).where(F.col("ds").isNotNull())
    if days is not None:
        files = files.where(F.col("ds").isin(*[as_date(d) for d in days]))
    parsed = parse_files(files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        per_day = parsed.groupBy("ds").agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("records").alias("_records"),
            F.max(F.col("has_overlong_row").cast("int")).alias("_bad"),
        )
        good_days = per_day.where(F.col("_bad") == 0).select("ds")
        good = parsed.join(broadcast_if_small(good_days), "ds", "left_semi")
        records = explode_records(good)
        schemas = _schemas(good, ["ds"]).persist(StorageLevel.MEMORY_AND_DISK)
        by_day = _collect_schemas(schemas, "ds")

        def write_group(schema: tuple, days: list[dt.date], chunk: DataFrame) -> None:
            if _holds(schema, "ds"):
                for day in days:
                    overwrite_leaf(chunk.where(F.col("ds") == day).select(*_typed_select(list(schema))), f"{out}/ds={day}")
                return
            (
                chunk.repartition("ds", "object_key")
                .sortWithinPartitions("ds", "object_key", "record_no")
                .select("ds", *_typed_select(list(schema)))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("ds")
                .parquet(out)
            )

        # One write per distinct day schema; the groups touch disjoint days.
        run_writes([lambda g=group: write_group(*g) for group in _by_schema(records, "ds", by_day)])
        # Days whose files hold headers only have no partition to overwrite: theirs are emptied.
        bare = good.groupBy("ds").agg(F.sum("records").alias("n"), F.array_distinct(F.flatten(F.collect_list("columns"))).alias("header"))
        bare = bare.where((F.col("n") == 0) & (F.size("header") > 0)).collect()
        run_writes([lambda r=r: overwrite_leaf(_headers_only(spark, r["header"]), f"{out}/ds={r['ds']}") for r in bare])
        types = schemas.groupBy("ds").agg(
            F.map_from_entries(F.collect_list(F.struct("column_name", "inferred_type"))).alias("column_types")
        )
        written = F.col("_bad") == 0
        summary = per_day.join(types, "ds", "left").select(
            "ds",
            "files",
            F.when(written, F.col("_records")).cast("long").alias("records"),
            F.when(written, F.col("column_types")).alias("column_types"),
            F.when(written, F.lit("written")).otherwise(F.lit("failed")).alias("status"),
        )
        # Written out before the cache is released, so the result never re-parses.
        result = materialize(summary, "compact_all_days_summary")
        schemas.unpersist()
    finally:
        parsed.unpersist()
    return result


def compact_landing_folder(spark: SparkSession, folder: LandingFolder, out_root: str | None = None, root: str = DEFAULT_ROOT) -> DataFrame:
    """Compact every day of a landing folder; returns what each file contributed.

    One row per dated landing file: its day's ``status``, and the ``records`` of the day's
    dataset that came from it, null where the day failed.
    """
    days = compact_all_days(spark, folder, out_root, root).select("ds", "status")
    files = landing_file_row_counts(spark, folder, root).join(broadcast_if_small(days), "ds")
    return files.select("ds", "object_key", "status", F.when(F.col("status") == "written", F.col("records")).alias("records"))


# --------------------------------------------------------------------- copy


def _write_csv_copies(parsed_ok: DataFrame, dest: str, fmt: str = "csv") -> None:
    """Write each file's records under ``ds=<day>/source_file=<name>``, typed per file.

    ``fmt`` is ``csv`` (header, RFC 4180 quoting) or ``parquet``.
    """
    if fmt not in ("csv", "parquet"):
        raise ValueError(f"unsupported copy format {fmt!r}")
    records = explode_records(parsed_ok)
    schemas = _schemas(parsed_ok, ["object_key"])
    # Header order is the file's own header order.
    by_file = _collect_schemas(schemas, "object_key")
    options = CSV_WRITE_OPTIONS if fmt == "csv" else {}

    def written(schema: tuple) -> tuple[list, dict]:
        """Columns and options; where a record has one field, a missing one is ``""``, as a blank line is no record."""
        columns = _typed_select(list(schema))
        if fmt != "csv" or len(schema) > 1:
            return columns, options
        name = next(_output_names([schema[0][0]]))
        return [F.coalesce(columns[0].cast("string"), F.lit("")).alias(name)], options | {"emptyValue": '""'}

    def leaf(row) -> str:
        return f"{dest}/ds={row['ds']}/source_file={partition_value(row['file_name'])}"

    def write_group(schema: tuple, keys: list[str], chunk: DataFrame) -> None:
        columns, csv = written(schema)
        if _holds(schema, "ds", "source_file"):
            for r in parsed_ok.where(F.col("object_key").isin(*keys)).select("object_key", "ds", "file_name").collect():
                rows = chunk.where(F.col("object_key") == r["object_key"]).repartition(1).sortWithinPartitions("record_no")
                overwrite_leaf(rows.select(*columns), leaf(r), fmt, **csv)
            return
        (
            chunk.withColumn("source_file", F.col("file_name"))
            .repartition("ds", "source_file")
            .sortWithinPartitions("ds", "source_file", "record_no")
            .select("ds", "source_file", *columns)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .options(**csv)
            .partitionBy("ds", "source_file")
            .format(fmt)
            .save(dest)
        )

    # One write per distinct file schema; the groups touch disjoint files.
    run_writes([lambda g=group: write_group(*g) for group in _by_schema(records, "object_key", by_file)])
    # A file without records has no partition to overwrite: its copy is the header alone.
    bare = parsed_ok.where((F.col("records") == 0) & (F.size("columns") > 0)).select("ds", "file_name", "columns").collect()
    spark = parsed_ok.sparkSession
    run_writes([lambda r=r: overwrite_leaf(_headers_only(spark, r["columns"]), leaf(r), fmt, **options) for r in bare])


def copy_latest_file(
    spark: SparkSession,
    tables_dir: str | LandingFolder,
    day=DEFAULT_DAY,
    dest_root: str | None = None,
    root: str = DEFAULT_ROOT,
    fmt: str = "csv",
) -> DataFrame:
    """Parse one day's latest file and republish it under that day and name (CSV by default)."""
    d = as_date(day)
    dest = (dest_root or output_root(spark, "landing_copies")).rstrip("/")
    day_files = _day_files(_files(spark, tables_dir, root), d)
    key = _latest_key(day_files, d.isoformat())
    parsed = parse_files(day_files.where(F.col("object_key") == key)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _check_readable(parsed, key)
        _write_csv_copies(parsed, dest, fmt)
        row = parsed.select("file_name", "records").first()
    finally:
        parsed.unpersist()
    return spark.createDataFrame(
        [(d, key, row["file_name"], int(row["records"]))],
        "ds date, object_key string, source_file string, rows_written bigint",
    )


def _copy_files(files: DataFrame, dest: str, name: str) -> DataFrame:
    """Republish each of ``files`` under its day and name; one row a file, unreadable ones ``failed``.

    Columns of ``files`` other than the body are kept.
    """
    parsed = parse_files(files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ok = ~F.col("has_overlong_row")
        _write_csv_copies(parsed.where(ok), dest)
        summary = parsed.select(
            *[c for c in files.columns if c != "body"],
            F.when(ok, F.lit("written")).otherwise(F.lit("failed")).alias("status"),
            F.when(ok, F.col("records")).alias("rows_written"),
        )
        return materialize(summary, name)
    finally:
        parsed.unpersist()


def copy_latest_file_each_day(
    spark: SparkSession, tables_dir: str | LandingFolder, dest_root: str | None = None, root: str = DEFAULT_ROOT
) -> DataFrame:
    """The latest-file copy for every landing day, in one job; failed days write nothing."""
    dest = (dest_root or output_root(spark, "landing_copies")).rstrip("/")
    files = _files(spark, tables_dir, root).where(F.col("ds").isNotNull())
    latest = files.groupBy("ds").agg(F.max("object_key").alias("object_key"))
    chosen = files.join(broadcast_if_small(latest), ["ds", "object_key"], "left_semi")
    copied = _copy_files(chosen, dest, "copy_latest_file_each_day_summary")
    return copied.select("ds", "object_key", F.col("file_name").alias("source_file"), "status", "rows_written")


def copy_missed_files(
    spark: SparkSession, tables_dir: str | LandingFolder, dest_root: str | None = None, root: str = DEFAULT_ROOT
) -> DataFrame:
    """Republish the files that no run of the quarter-hourly latest-file copy took, in one job.

    Returns each with the reason and whether it was written; an unreadable file stops no
    other.  Files that some run took are neither read nor rewritten.
    """
    dest = (dest_root or output_root(spark, "landing_copies")).rstrip("/")
    files = _files(spark, tables_dir, root)
    missed = broadcast_if_small(materialize(missed_files(files), "missed_files"))
    copied = _copy_files(files.join(missed, ["ds", "object_key"]), dest, "copy_missed_files_summary")
    return copied.select("ds", "object_key", "reason", "status", "rows_written")


# -------------------------------------------------------------- event table

EVENT_ORDER = ("last_modified", "object_key", "record_no")


def merged_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id`` of the conformed ``events``, whose copies are ordered by ``EVENT_ORDER``.

    Each column has its last value that isn't null, so a copy sent again with fewer
    columns erases nothing.  All are running maxima: an event's copies are never gathered.
    """
    place = F.struct(*EVENT_ORDER)
    last = [F.max_by(name, F.when(F.col(name).isNotNull(), place)).alias(name) for name, _ in EVENT_FIELDS if name != "event_id"]
    merged = events.groupBy("event_id").agg(*last, F.count(F.lit(1)).alias("copies"), F.max(place).alias("_last"))
    return merged.select(utc_date("sched_dep").alias("event_day"), *[c for c in merged.columns if c != "_last"], F.col("_last.object_key").alias("last_key"))


def publish_event_table(
    spark: SparkSession, tables_dir: str | LandingFolder, out_root: str | None = None, root: str = DEFAULT_ROOT
) -> DataFrame:
    """Publish every landing event once, typed, in a partition for its scheduled day.

    The table is ``<out_root>/events``, replaced whole, as a new copy can move an event to
    another day.  Records without an event id go to ``<out_root>/without_id``, with their
    file and number.  Returns the table as read back.
    """
    out = (out_root or output_root(spark, "landing_events")).rstrip("/")
    files = _files(spark, tables_dir, root).where(F.col("ds").isNotNull())
    parsed = parse_files(files).where(~F.col("has_overlong_row"))
    events = materialize(conform_parsed_events(parsed, ("ds", "object_key", "last_modified")), "conformed_events")
    merged = merged_events(events.where(F.col("event_id").isNotNull()))
    # A busy day is spread over several files, quiet ones get one each.
    overwrite_leaf(merged.hint("rebalance", "event_day"), f"{out}/events", partition_by=["event_day"])
    overwrite_leaf(events.where(F.col("event_id").isNull()), f"{out}/without_id")
    return spark.read.schema(merged.schema).parquet(f"{out}/events").select(*merged.columns)


def recompact_days(spark: SparkSession, tables_dir: str | LandingFolder, days, out_root: str | None = None, root: str = DEFAULT_ROOT) -> DataFrame:
    """Compact the listed days again (e.g. days with late files), in one job, with per-day status."""
    return compact_all_days(spark, tables_dir, out_root, root, days=list(days))


def recompact_days_with_late_files(
    spark: SparkSession, tables_dir: str | LandingFolder, out_root: str | None = None, root: str = DEFAULT_ROOT
) -> DataFrame:
    """Compact every day again that received files after it ended; returns those days and their late files."""
    late = materialize(recompact_late_days(spark, tables_dir, root), "late_days")
    days = [r["ds"] for r in late.select("ds").collect()]
    if days:
        recompact_days(spark, tables_dir, days, out_root, root)
    return late


__all__ = [
    "LandingError",
    "compact_all_days",
    "compact_day",
    "compact_landing_folder",
    "copy_latest_file",
    "copy_latest_file_each_day",
    "copy_missed_files",
    "merged_events",
    "publish_event_table",
    "recompact_days",
    "recompact_days_with_late_files",
]
