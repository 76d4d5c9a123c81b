"""Jobs over the landing area of flight-event CSV files.

Listing jobs work on object metadata only (no body is read).  Parsing jobs
parse each object once on the executors (see :mod:`tarmac.sources.landing`)
and then aggregate; per-file results come from array functions over the
file's parsed records, per-column profiles from one exploded
``(column, value)`` aggregation with map-side combining.

Jobs that must refuse bad input (no files, or a record with more fields than
its header) check it with one small aggregate before anything is written and
raise :class:`LandingError`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.time import as_date, date_start_micros, epoch_micros, utc_date, utc_hour_start
from tarmac.operators.core import broadcast_if_small
from tarmac.operators.csv_types import (
    file_column_stats,
    infer_types,
    integer_or_null,
    iso_instant_text_to_instant,
    utc_wallclock_text_to_instant,
)
from tarmac.sources.landing import (
    DEFAULT_ROOT,
    NULL_TOKENS,
    LandingFolder,
    explode_records,
    null_if_token,
    landing_csv_files,
    landing_objects_from_files,
    object_listing,
    parse_files,
    preview_maps,
)
from tarmac.sources.tables import read_airports, read_landing_objects

DEFAULT_DAY = dt.date(2025, 2, 14)
PREVIEW_RECORDS = 5

# The typed event schema every landing record is conformed to, in order.
EVENT_FIELDS = (
    ("event_id", "bigint"),
    ("flight_no", "string"),
    ("dep_airport", "string"),
    ("arr_airport", "string"),
    ("sched_dep", "sched"),
    ("event_time", "iso"),
    ("status", "string"),
    ("delay_min", "int"),
    ("pax", "int"),
    ("aircraft", "string"),
    ("gate", "string"),
    ("note", "string"),
    ("source_system", "string"),
)


class LandingError(ValueError):
    """The landing input cannot be processed as asked (no files, unreadable file)."""


# ------------------------------------------------------------------ helpers


def _objects(spark: SparkSession, source: str | LandingFolder, root: str = DEFAULT_ROOT) -> DataFrame:
    """The landing area's objects, from the folder of the object table or from real files."""
    if isinstance(source, LandingFolder):
        return landing_objects_from_files(spark, source.path, root)
    return read_landing_objects(spark, source)


def _files(spark: SparkSession, tables_dir: str | LandingFolder, root: str = DEFAULT_ROOT) -> DataFrame:
    return landing_csv_files(_objects(spark, tables_dir, root), root)


def _day_files(files: DataFrame, day: dt.date) -> DataFrame:
    """Files directly in the folder named exactly ``day``."""
    return files.where(F.col("folder") == F.lit(day.isoformat()))


def _check_readable(parsed: DataFrame, what: str) -> None:
    """Raise unless ``parsed`` has files and none has an overlong record (one aggregate)."""
    row = parsed.agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("has_overlong_row"), True)).alias("bad"),
        F.min(F.when(F.col("has_overlong_row"), F.col("object_key"))).alias("first_bad"),
    ).first()
    if row["files"] == 0:
        raise LandingError(f"no landing CSV file for {what}")
    if row["bad"]:
        raise LandingError(
            f"{row['bad']} landing file(s) for {what} have a record with more fields than the header, "
            f"first {row['first_bad']!r}"
        )


def _require_files(files: DataFrame, what: str) -> None:
    """Raise when there is no file; reads listing columns only (no body)."""
    if files.select("object_key").limit(1).count() == 0:
        raise LandingError(f"no landing CSV file for {what}")


def _fail_on_overlong(parsed: DataFrame, what: str) -> DataFrame:
    """Fail the job, when it runs, at the first file with an overlong record.

    The check rides along the single parsing pass instead of a separate one.
    """
    message = F.concat(
        F.lit(f"landing file for {what} has a record with more fields than the header: "), F.col("object_key")
    )
    return parsed.where(~F.col("has_overlong_row") | F.raise_error(message).isNull())


def _latest_key(files: DataFrame, what: str) -> str:
    key = files.agg(F.max("object_key").alias("k")).first()["k"]
    if key is None:
        raise LandingError(f"no landing CSV file for {what}")
    return key


def readable_records(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT, dated_only: bool = True) -> DataFrame:
    """Records of every landing CSV file without an overlong record (with field maps)."""
    files = _files(spark, tables_dir, root)
    if dated_only:
        files = files.where(F.col("ds").isNotNull())
    parsed = parse_files(files).where(~F.col("has_overlong_row"))
    return explode_records(parsed)


def _typed_event_column(v, kind: str):
    if kind in ("bigint", "int"):
        return integer_or_null(v, kind)
    if kind == "sched":
        return utc_wallclock_text_to_instant(v)
    if kind == "iso":
        return iso_instant_text_to_instant(v)
    return v


def conform_events(records: DataFrame) -> DataFrame:
    """Cast records (with field maps) to the fixed event schema, by column name; bad text gives NULL."""
    out = [F.col("ds"), F.col("object_key"), F.col("record_no")]
    for name, kind in EVENT_FIELDS:
        out.append(_typed_event_column(F.col("fields").getItem(name), kind).alias(name))
    return records.select(*out)


def named_fields(parsed: DataFrame, names, keep=("ds", "object_key")) -> DataFrame:
    """Records of parsed files with the named columns as text, found by header position.

    ``keep`` names the files' own columns that each record gets.

    Each name's position in the file's header is looked up once per file; a
    record's value is then read by position (NULL when the file lacks the
    column or the record is short, missing-value tokens as NULL), with native
    array functions only and no per-record map.
    """
    positions = [F.array_position("columns", name).alias(f"_pos_{i}") for i, name in enumerate(names)]
    records = explode_records(parsed.select(*keep, "rows", *positions), with_map=False)
    values = []
    for i, name in enumerate(names):
        pos = F.col(f"_pos_{i}")
        values.append(F.when(pos > 0, null_if_token(F.get(F.col("values"), (pos - 1).cast("int")))).alias(name))
    return records.select(*keep, "record_no", *values)


def conform_parsed_events(parsed: DataFrame, keep=("ds", "object_key")) -> DataFrame:
    """Cast parsed files' records to the fixed event schema, by column name; bad text gives NULL."""
    names = [name for name, _ in EVENT_FIELDS]
    texts = named_fields(parsed, names, keep)
    return texts.select(
        *keep, "record_no", *[_typed_event_column(F.col(n), kind).alias(n) for n, kind in EVENT_FIELDS]
    )


def conformed_events(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Every record of the readable dated landing files as a typed event."""
    files = _files(spark, tables_dir, root).where(F.col("ds").isNotNull())
    return conform_parsed_events(parse_files(files).where(~F.col("has_overlong_row")))


# ------------------------------------------------------------------ listing


def landing_file_listing(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Every landing CSV file, recursively, with its folder, day and file name."""
    return _files(spark, tables_dir, root).select(
        "object_key", "folder", "file_name", "ds", "size_bytes", "last_modified"
    )


def file_listing(spark: SparkSession, tables_dir: str | LandingFolder, root: str = DEFAULT_ROOT) -> DataFrame:
    """Every object under the landing root, recursively, whatever its kind.

    The raw listing a landing job starts from: key, folder, file name, folder
    day, size and upload time, with ``is_landing_csv`` telling which objects the
    day jobs read (the others carry their ``skip_reason``).
    """
    listing = object_listing(_objects(spark, tables_dir, root), root)
    return listing.where(F.col("folder").isNotNull()).select(
        "object_key", "folder", "file_name", "ds", "size_bytes", "last_modified", "is_landing_csv", "skip_reason"
    )


def day_file_listing(spark: SparkSession, tables_dir: str | LandingFolder, day=DEFAULT_DAY, root: str = DEFAULT_ROOT) -> DataFrame:
    """One day's files (that folder only) with the greatest key marked latest."""
    d = as_date(day)
    files = _day_files(_files(spark, tables_dir, root), d).select(
        "object_key", "file_name", "size_bytes", "last_modified"
    )
    # The greatest key is one scalar (a partial aggregation over listing rows).
    latest = files.agg(F.max("object_key").alias("k")).first()["k"]
    return files.select(
        F.lit(d).alias("ds"),
        "object_key",
        "file_name",
        "size_bytes",
        "last_modified",
        (F.col("object_key") == F.lit(latest)).alias("is_latest") if latest is not None else F.lit(False).alias("is_latest"),
    )


def latest_file_per_day(spark: SparkSession, tables_dir: str | LandingFolder, root: str = DEFAULT_ROOT) -> DataFrame:
    """Per day: number of files and the greatest key (not the latest upload)."""
    files = _files(spark, tables_dir, root).where(F.col("ds").isNotNull())
    return files.groupBy("ds").agg(
        F.count(F.lit(1)).alias("files"),
        F.max("object_key").alias("latest_key"),
        F.max_by("file_name", "object_key").alias("latest_file_name"),
        F.max_by("last_modified", "object_key").alias("latest_modified"),
    )


def landing_skipped_objects(spark: SparkSession, tables_dir: str | LandingFolder, root: str = DEFAULT_ROOT) -> DataFrame:
    """Objects no day job reads, with the first reason that applies."""
    listing = object_listing(_objects(spark, tables_dir, root), root)
    return listing.where(F.col("skip_reason").isNotNull()).select("object_key", "size_bytes", F.col("skip_reason").alias("reason"))


def recompact_late_days(spark: SparkSession, tables_dir: str | LandingFolder, root: str = DEFAULT_ROOT) -> DataFrame:
    """Days that received files at or after the day ended (00:00 UTC of ds + 1)."""
    files = _files(spark, tables_dir, root).where(F.col("ds").isNotNull())
    late = epoch_micros("last_modified") >= date_start_micros("ds") + F.lit(86_400_000_000)
    per_day = files.groupBy("ds").agg(
        F.count(F.when(late, True)).alias("late_files"),
        F.count(F.lit(1)).alias("files"),
        F.min(F.when(late, F.col("last_modified"))).alias("first_late"),
        F.max(F.when(late, F.col("last_modified"))).alias("last_late"),
        F.array_sort(F.collect_list(F.when(late, F.col("object_key")))).alias("late_keys"),
    )
    return per_day.where(F.col("late_files") > 0)


def missed_files(files: DataFrame) -> DataFrame:
    """``ds, object_key, reason`` of the files that no run of the quarter-hourly latest-file copy took.

    A day's runs come every quarter of an hour, from 00:15 to the next midnight UTC, and
    each takes the greatest key uploaded so far.  What a file's first run passes over, all
    later ones do too, so the greatest key up to each run decides.  ``reason`` is ``late``
    for uploads after the last run, else ``overtaken``.
    """
    quarter = 15 * 60 * 1_000_000
    uploaded, start = epoch_micros("last_modified"), date_start_micros("ds")
    run = F.greatest(F.ceil((uploaded - start) / quarter).cast("int"), F.lit(1))
    dated = files.where(F.col("ds").isNotNull()).select("ds", "object_key", run.alias("run"), (uploaded - start > 96 * quarter).alias("late"))
    # At most 96 rows a day, however many files it has.
    taken = dated.where(~F.col("late")).groupBy("ds", "run").agg(F.max("object_key").alias("greatest"))
    taken = taken.withColumn("greatest", F.max("greatest").over(Window.partitionBy("ds").orderBy("run")))
    seen = dated.join(taken, ["ds", "run"], "left")
    missed = seen.where(F.col("late") | (F.col("object_key") < F.col("greatest")))
    return missed.select("ds", "object_key", F.when(F.col("late"), F.lit("late")).otherwise(F.lit("overtaken")).alias("reason"))


# ------------------------------------------------------------- file reports


def _inspect(parsed: DataFrame, what: str) -> DataFrame:
    return _fail_on_overlong(parsed, what).select(
        "object_key",
        "file_name",
        "records",
        preview_maps(F.col("rows"), F.col("columns"), PREVIEW_RECORDS).alias("preview"),
    )


def inspect_latest_file(spark: SparkSession, tables_dir: str | LandingFolder, root: str = DEFAULT_ROOT) -> DataFrame:
    """The greatest-keyed landing file anywhere: key, record count, first records."""
    files = _files(spark, tables_dir, root)
    key = _latest_key(files, "the landing area")
    return _inspect(parse_files(files.where(F.col("object_key") == key)), key)


def inspect_day_latest_file(spark: SparkSession, tables_dir: str | LandingFolder, day=DEFAULT_DAY, root: str = DEFAULT_ROOT) -> DataFrame:
    """One day's latest file: key, record count, first records."""
    d = as_date(day)
    files = _day_files(_files(spark, tables_dir, root), d)
    key = _latest_key(files, d.isoformat())
    out = _inspect(parse_files(files.where(F.col("object_key") == key)), key)
    return out.select(F.lit(d).alias("ds"), *out.columns)


def parse_landing_file(spark: SparkSession, tables_dir: str | LandingFolder, object_key: str | None = None, root: str = DEFAULT_ROOT) -> DataFrame:
    """Records of one landing object keyed by header names (default: 2025-02-14's latest)."""
    files = _files(spark, tables_dir, root)
    if object_key is None:
        object_key = _latest_key(_day_files(files, DEFAULT_DAY), DEFAULT_DAY.isoformat())
    chosen = files.where(F.col("object_key") == object_key)
    _require_files(chosen, object_key)
    parsed = _fail_on_overlong(parse_files(chosen), object_key)
    return explode_records(parsed).select("object_key", "record_no", "fields")


def day_records_by_name(spark: SparkSession, tables_dir: str | LandingFolder, day=DEFAULT_DAY, root: str = DEFAULT_ROOT) -> DataFrame:
    """All records of one day's files aligned by column name, with source lineage."""
    d = as_date(day)
    day_files = _day_files(_files(spark, tables_dir, root), d)
    _require_files(day_files, d.isoformat())
    parsed = _fail_on_overlong(parse_files(day_files), d.isoformat())
    return explode_records(parsed).select(
        F.lit(d).alias("ds"), "object_key", "file_name", "record_no", "fields"
    )


def landing_file_row_counts(spark: SparkSession, tables_dir: str | LandingFolder, root: str = DEFAULT_ROOT) -> DataFrame:
    """Records per landing file and whether the file has an overlong record."""
    return parse_files(_files(spark, tables_dir, root)).select("object_key", "ds", "records", "has_overlong_row")


def landing_header_variants(spark: SparkSession, tables_dir: str | LandingFolder, root: str = DEFAULT_ROOT) -> DataFrame:
    """Distinct header layouts (name lists in order) and the files using each."""
    parsed = parse_files(_files(spark, tables_dir, root))
    return parsed.groupBy("header").agg(
        F.size(F.first("header")).alias("columns"),
        F.count(F.lit(1)).alias("files"),
        F.min("object_key").alias("first_key"),
        F.max("object_key").alias("last_key"),
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
    ).select("header", F.col("columns").cast("int"), "files", "first_key", "last_key", "first_ds", "last_ds")


def landing_column_types(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """One inferred type per column name across all readable landing files."""
    parsed = parse_files(_files(spark, tables_dir, root)).where(~F.col("has_overlong_row"))
    types = infer_types(file_column_stats(parsed, []), [])
    return types.select("column_name", "files", "values", "inferred_type")


def landing_malformed_records(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Records whose field count differs from their file's header (quarantine list)."""
    records = explode_records(parse_files(_files(spark, tables_dir, root)), with_map=False)
    header_fields = F.size("header")
    record_fields = F.size("values")
    return records.where(record_fields != header_fields).select(
        "object_key",
        "ds",
        "record_no",
        header_fields.alias("header_fields"),
        record_fields.alias("record_fields"),
        F.when(record_fields < header_fields, F.lit("short")).otherwise(F.lit("long")).alias("kind"),
    )


def landing_null_tokens(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Which missing-value spellings each column uses, over every landing record."""
    records = explode_records(parse_files(_files(spark, tables_dir, root)), with_map=False)
    pairs = F.arrays_zip(F.col("columns").alias("column_name"), F.col("values").alias("token"))
    cells = records.select(F.inline(F.slice(pairs, 1, F.least(F.size("columns"), F.size("values")))))
    return (
        cells.where(F.col("token").isin(*NULL_TOKENS))
        .groupBy("column_name", "token")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


# ------------------------------------------------------------ event reports


def landing_events_conformed(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Every readable dated record cast to the typed event schema."""
    return conformed_events(spark, tables_dir, root)


def landing_status_counts(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Records per scheduled day (from ``sched_dep``), departure airport and status."""
    files = _files(spark, tables_dir, root).where(F.col("ds").isNotNull())
    parsed = parse_files(files).where(~F.col("has_overlong_row"))
    records = named_fields(parsed, ["sched_dep", "dep_airport", "status"])
    head = F.substring(F.col("sched_dep"), 1, 10)
    parsed_day = F.try_to_timestamp(head, F.lit("yyyy-MM-dd")).cast("date")
    day = F.when(
        head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & (F.date_format(parsed_day, "yyyy-MM-dd") == head), parsed_day
    )
    return records.groupBy(day.alias("observation_dt"), "dep_airport", "status").agg(F.count(F.lit(1)).alias("cnt"))


def landing_daily_summary(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Per folder day: files, bytes, readable records, unreadable files, other objects."""
    listing = object_listing(_objects(spark, tables_dir, root), root)
    files = listing.where(F.col("is_landing_csv") & F.col("ds").isNotNull())
    per_file = parse_files(files).select("ds", "size_bytes", "records", "has_overlong_row")
    per_day = per_file.groupBy("ds").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").alias("total_bytes"),
        F.coalesce(F.sum(F.when(~F.col("has_overlong_row"), F.col("records"))), F.lit(0)).alias("records"),
        F.count(F.when(F.col("has_overlong_row"), True)).alias("bad_files"),
    )
    others = (
        listing.where(~F.col("is_landing_csv") & F.col("folder").isNotNull())
        .groupBy(F.col("folder").alias("_folder"))
        .agg(F.count(F.lit(1)).alias("other_objects"))
    )
    joined = per_day.join(others, F.date_format("ds", "yyyy-MM-dd") == F.col("_folder"), "left")
    return joined.select(
        "ds",
        "files",
        F.col("total_bytes").cast("long"),
        F.col("records").cast("long"),
        "bad_files",
        F.coalesce(F.col("other_objects"), F.lit(0)).alias("other_objects"),
    )


def landing_duplicate_records(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Event ids sent more than once, across files and days."""
    events = conformed_events(spark, tables_dir, root).where(F.col("event_id").isNotNull())
    signature = F.struct("flight_no", "dep_airport", "sched_dep", "status")
    # One row per id and file first; a file lies in one day, so only the days still need a distinct count.
    per_file = events.groupBy("event_id", "ds", "object_key").agg(
        F.count(F.lit(1)).alias("_n"), F.min(signature).alias("_least"), F.max(signature).alias("_most")
    )
    per_id = per_file.groupBy("event_id").agg(
        F.sum("_n").alias("occurrences"),
        F.count(F.lit(1)).alias("files"),
        F.count_distinct("ds").alias("days"),
        F.min("_least").eqNullSafe(F.max("_most")).alias("identical"),
    )
    return per_id.where(F.col("occurrences") >= 2)


def landing_event_day_mismatch(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Records whose scheduled UTC day differs from (or is missing against) their folder day."""
    events = conformed_events(spark, tables_dir, root).withColumn("event_day", utc_date("sched_dep"))
    return (
        events.where(F.col("event_day").isNull() | (F.col("event_day") != F.col("ds")))
        .groupBy("ds", "event_day")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def landing_unknown_airports(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Departure codes in landing events that no dictionary row carries (exact text)."""
    per_code = (
        conformed_events(spark, tables_dir, root)
        .where(F.col("dep_airport").isNotNull())
        .groupBy("dep_airport")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("object_key").alias("files"),
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
        )
    )
    codes = read_airports(spark, tables_dir).where(F.col("iata_code").isNotNull()).select("iata_code").distinct()
    return per_code.join(broadcast_if_small(codes), per_code["dep_airport"] == codes["iata_code"], "left_anti")


def landing_delay_stats_by_airport(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Average and maximum reported delay per folder day and departure airport."""
    events = conformed_events(spark, tables_dir, root).where(F.col("delay_min").isNotNull())
    return events.groupBy("ds", "dep_airport").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("delay_min").alias("avg_delay_min"),
        F.max("delay_min").alias("max_delay_min"),
        F.count(F.when(F.col("delay_min") >= 15, True)).alias("delayed_15"),
    )


def landing_hourly_event_counts(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Records per UTC hour of their event time, with distinct statuses."""
    events = conformed_events(spark, tables_dir, root)
    return events.groupBy(utc_hour_start("event_time").alias("event_hour")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("status").alias("statuses")
    )


def approx_landing_distinct_flights(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT, rsd: float = 0.01) -> DataFrame:
    """Per folder day: records with a flight number and an estimate of distinct numbers."""
    events = conformed_events(spark, tables_dir, root).where(F.col("flight_no").isNotNull())
    return events.groupBy("ds").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("flight_no", rsd).cast("double").alias("est_flights"),
    )
