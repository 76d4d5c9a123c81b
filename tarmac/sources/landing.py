"""The landing area: CSV objects under ``<root><YYYY-MM-DD>/<name>``.

The landing area is handled as a table of objects (``object_key``,
``size_bytes``, ``last_modified``, ``body``), whether it comes from an object
listing table or from files read with Spark's ``binaryFile`` source.  Each CSV
body is parsed on the executors with built-in regular-expression and array
functions (no Python in the row path):

* a leading byte-order mark is dropped;
* outside quotes, CRLF or LF ends a line, a lone CR is text; blank lines are skipped;
* a field in double quotes may hold commas, line breaks and doubled quotes;
* nothing is trimmed; the first line gives the column names;
* later lines are records numbered from 1 in file order; a short record has
  NULL for its missing columns, a record with more fields than the header
  makes the file unreadable (``has_overlong_row``);
* the usual missing-value spellings (:data:`NULL_TOKENS`) become NULL;
* malformed quoting is read leniently: a quote inside an unquoted field and
  text after a closing quote are kept, and a quote that is never closed stays
  literal text instead of swallowing the rest of the file.

One object is parsed by one task.  Objects are the producer's upload unit
(several small files a day), so work spreads over objects.  A single huge file
is parsed in blocks by :mod:`tarmac.sources.large_files`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_ROOT = "landing/flight_events/"


@dataclass(frozen=True)
class LandingFolder:
    """A landing area kept as real files: ``path`` is the folder or bucket that holds the root.

    Every landing job takes one in place of its tables' folder.
    """

    path: str


# Field values read as missing, exactly as spelled (case-sensitive).
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# One CSV field: a quoted run (doubled quotes inside, anything after the
# closing quote kept) or an unquoted run up to the next comma or line end.
# Possessive quantifiers keep the Java regex engine from backtracking, so
# the cost is linear in the body length.
QUOTED = r'"(?:[^"]++|"")*+"'
UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf"(?:{QUOTED}{UNQUOTED}|{UNQUOTED})"
# A line: fields separated by commas, ended by a line break or the body's end.
_LINE = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
# Fields of one line with a comma appended: each match consumes its comma.
_FIELD_WITH_COMMA = rf"({_FIELD}),"
_UNQUOTE = rf'(?s)^"((?:[^"]++|"")*+)"(.*)$'


def _lit(value: str) -> Column:
    return F.lit(value)


# ------------------------------------------------------------------- listing


def object_listing(objects: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Add ``folder``, ``file_name``, ``ds``, ``is_landing_csv`` and ``skip_reason``.

    ``folder`` is the key between ``root`` and the file name (NULL outside
    ``root``); ``ds`` is the folder as a date when it is exactly a valid
    ``YYYY-MM-DD``.  A landing CSV file is under ``root``, named ``*.csv``
    (case-sensitive), not hidden (``_`` or ``.`` prefix) and not empty.
    """
    key = F.col("object_key")
    under = key.startswith(root)
    rel = F.substring(key, len(root) + 1, 1 << 30)
    file_name = F.substring_index(key, "/", -1)
    folder = F.when(
        under,
        F.when(F.instr(rel, "/") > 0, F.regexp_extract(rel, r"(?s)^(.*)/[^/]*$", 1)).otherwise(F.lit("")),
    )
    parsed = F.try_to_timestamp(folder, _lit("yyyy-MM-dd")).cast("date")
    ds = F.when(
        folder.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & (F.date_format(parsed, "yyyy-MM-dd") == folder), parsed
    )
    hidden = file_name.startswith("_") | file_name.startswith(".")
    not_csv = ~file_name.endswith(".csv")
    empty = F.col("size_bytes") <= 0
    is_csv = under & ~hidden & ~not_csv & ~empty
    reason = (
        F.when(hidden, F.lit("hidden"))
        .when(not_csv, F.lit("not_csv"))
        .when(empty, F.lit("empty"))
        .when(ds.isNull(), F.lit("no_day_folder"))
    )
    return (
        objects.withColumn("folder", folder)
        .withColumn("file_name", file_name)
        .withColumn("ds", ds)
        .withColumn("is_landing_csv", F.coalesce(is_csv, F.lit(False)))
        .withColumn("skip_reason", reason)
    )


def landing_csv_files(objects: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Only the landing CSV files, with their listing columns."""
    return object_listing(objects, root).where(F.col("is_landing_csv"))


def files_as_objects(files: DataFrame, folder: str) -> DataFrame:
    """Rows of Spark's ``binaryFile`` source, batch or stream, in the object table's shape.

    Keys are the paths below ``folder``, whatever characters they hold.  Bytes that aren't
    UTF-8 are replaced.
    """
    spark = files.sparkSession
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    base = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).makeQualified(place).toString()
    return files.select(
        F.substring("path", len(base) + 2, 1 << 30).alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("last_modified"),
        F.lit(None).cast("string").alias("etag"),
        F.lit(None).cast("string").alias("storage_class"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
    )


def landing_objects_from_files(spark: SparkSession, path: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Read a landing area stored as files into the object-table shape.

    ``path`` is the folder that holds ``root``; keys are the paths relative to
    it.  Spark's file listing skips names starting with ``_`` or ``.``.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{path.rstrip('/')}/{root}")
    return files_as_objects(files, path)


# ------------------------------------------------------------------- parsing


def _unquote(field: Column) -> Column:
    """The text of a field: outer quotes removed, doubled quotes made single."""
    inner = F.regexp_extract(field, _UNQUOTE, 1)
    tail = F.regexp_extract(field, _UNQUOTE, 2)
    return F.when(
        field.startswith('"') & field.rlike(_UNQUOTE),
        F.concat(F.replace(inner, _lit('""'), _lit('"')), tail),
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """``array<string>`` of a CSV line's field texts (unquoted, not yet NULL-mapped).

    A line without a quote character is split on commas directly; only lines
    with quotes take the quote-aware pattern.
    """
    raw = F.regexp_extract_all(F.concat(line, _lit(",")), _lit(_FIELD_WITH_COMMA), 1)
    quoted = F.transform(raw, _unquote)
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(quoted)


def split_lines(body: Column) -> Column:
    """``array<string>`` of the non-blank CSV lines of a body (quoted line breaks kept).

    A body without a quote character is split on line breaks directly; only
    bodies with quotes take the quote-aware pattern.
    """
    text = F.regexp_replace(body, r"^\uFEFF", "")
    by_pattern = F.regexp_extract_all(text, _lit(_LINE), 1)
    by_breaks = F.split(text, "\r?\n", -1)
    lines = F.when(F.instr(text, '"') == 0, by_breaks).otherwise(by_pattern)
    return F.filter(lines, lambda x: x != "")


def null_if_token(value: Column) -> Column:
    """NULL for the missing-value spellings, the text otherwise."""
    return F.when(~value.isin(*NULL_TOKENS), value)


def unique_names(names: Column) -> Column:
    """Repeated header names get the first free of ``.1``, ``.2``... so every name is a distinct map key."""

    def rename(taken: Column, x: Column) -> Column:
        tries = F.transform(
            F.sequence(_lit(0), F.size(taken)), lambda k: F.when(k == 0, x).otherwise(F.concat(x, _lit("."), k.cast("string")))
        )
        return F.concat(taken, F.slice(F.filter(tries, lambda t: ~F.array_contains(taken, t)), 1, 1))

    repeated = F.aggregate(names, F.array().cast("array<string>"), rename)
    return F.when(F.size(F.array_distinct(names)) == F.size(names), names).otherwise(repeated)


def _spread(files: DataFrame) -> DataFrame:
    """Spread a batch input of few partitions over the cluster's task slots.

    A small object table may arrive as one Parquet row group, i.e. one task.
    Large inputs already have many partitions and are left as they are, so
    no body is shuffled at scale; streams are planned per micro-batch.
    """
    if files.isStreaming:
        return files
    try:
        slots = files.sparkSession.sparkContext.defaultParallelism
        partitions = files.rdd.getNumPartitions()
    except Exception:
        # Sessions without the RDD API (Spark Connect) keep the input's partitioning.
        return files
    if partitions >= slots:
        return files
    return files.repartition(slots, F.col("object_key"))


def _barrier(df: DataFrame, keep: list[str], **exprs: Column) -> DataFrame:
    """Compute ``exprs`` once per row behind a generator.

    Catalyst does not push filters below a generator's output, so a later
    filter on a parsed column cannot inline (and re-run) the parse.
    """
    packed = F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))
    return df.select(*keep, F.inline(packed))


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file's body once; one row per file.

    Adds ``header`` (column names in file order), ``columns`` (the names as map
    keys, repeats renamed), ``rows`` (``array<array<string>>`` of record field
    texts), ``records`` (the number of records) and ``has_overlong_row``.
    The body itself is dropped.
    """
    keep = [c for c in files.columns if c != "body"]
    tokenized = _barrier(_spread(files), keep, _lines=split_lines(F.col("body")))
    lines = F.col("_lines")
    parsed = _barrier(
        tokenized,
        keep,
        header=F.when(F.size(lines) > 0, split_fields(lines[0])).otherwise(F.array().cast("array<string>")),
        rows=F.transform(F.slice(lines, 2, 1 << 30), split_fields),
    )
    widest = F.coalesce(F.array_max(F.transform("rows", lambda r: F.size(r))), F.lit(0))
    return (
        parsed.withColumn("columns", unique_names(F.col("header")))
        .withColumn("records", F.size("rows").cast("long"))
        .withColumn("has_overlong_row", widest > F.size("header"))
    )


def record_map(columns: Column, fields: Column) -> Column:
    """``map<string,string>`` of a record: every header name to its value or NULL."""
    return F.map_from_arrays(columns, F.transform(columns, lambda _, i: null_if_token(F.get(fields, i))))


def explode_records(parsed: DataFrame, with_map: bool = True) -> DataFrame:
    """One row per record: ``record_no`` (1-based, file order), ``values`` and ``fields``.

    ``values`` is the record's raw field texts; ``fields`` maps the header's
    names to the values (missing-value tokens as NULL).  File-level columns
    other than ``rows`` are kept.
    """
    exploded = parsed.select(
        *[c for c in parsed.columns if c != "rows"],
        F.posexplode("rows").alias("_pos", "values"),
    ).withColumn("record_no", (F.col("_pos") + 1).cast("long")).drop("_pos")
    if with_map:
        exploded = exploded.withColumn("fields", record_map(F.col("columns"), F.col("values")))
    return exploded


def preview_maps(parsed_rows: Column, columns: Column, n: int) -> Column:
    """The first ``n`` records of a parsed file as field maps, in file order."""
    return F.transform(F.slice(parsed_rows, 1, n), lambda r: record_map(columns, r))
