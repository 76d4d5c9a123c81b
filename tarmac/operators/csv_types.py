"""Type inference and typed values for CSV text columns.

A column is ``long`` when every non-NULL value is an optional sign and digits
that fit in 64 bits (so ``007`` is a long), else ``double`` when every value is
a decimal number, else ``boolean`` when every value is ``True``/``False`` in
one of three spellings, else ``string``.  A column without values is
``string``; timestamps stay text.  The inference is one partial aggregation
over per-file column statistics, so it merges map-side and never gathers a
column's values in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.sources.landing import null_if_token

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Spellings read as booleans.
BOOLEAN_TEXTS = ("True", "False", "TRUE", "FALSE", "true", "false")

SPARK_TYPES = {"long": "bigint", "double": "double", "boolean": "boolean", "string": "string"}


def is_long_text(v: Column) -> Column:
    return v.rlike(INTEGER_TEXT) & v.try_cast("bigint").isNotNull()


def is_double_text(v: Column) -> Column:
    return is_long_text(v) | v.rlike(DECIMAL_TEXT)


def is_boolean_text(v: Column) -> Column:
    return v.isin(*BOOLEAN_TEXTS)


def file_column_stats(parsed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per (file, header column) with the column's value statistics in that file.

    Columns: ``keys``, ``object_key``, ``column_name``, ``position``, ``values``
    (non-NULL count) and ``all_long`` / ``all_double`` / ``all_bool`` (every
    non-NULL value has that form; true when there is none).  Each file's records
    are folded once per column with ``aggregate``, so no record is exploded.
    """

    def fold(name: Column, i: Column) -> Column:
        init = F.struct(
            F.lit(0).cast("long").alias("values"),
            F.lit(True).alias("all_long"),
            F.lit(True).alias("all_double"),
            F.lit(True).alias("all_bool"),
        )

        def step(acc: Column, record: Column) -> Column:
            v = null_if_token(F.get(record, i))
            absent = v.isNull()
            return F.struct(
                (acc["values"] + F.when(absent, F.lit(0)).otherwise(F.lit(1))).cast("long").alias("values"),
                (acc["all_long"] & (absent | is_long_text(v))).alias("all_long"),
                (acc["all_double"] & (absent | is_double_text(v))).alias("all_double"),
                (acc["all_bool"] & (absent | is_boolean_text(v))).alias("all_bool"),
            )

        return F.struct(name.alias("column_name"), i.alias("position"), F.aggregate("rows", init, step).alias("s"))

    per_column = parsed.select(*keys, "object_key", F.inline(F.transform("columns", fold)))
    return per_column.select(
        *keys,
        "object_key",
        "column_name",
        "position",
        *[F.col("s")[c].alias(c) for c in ("values", "all_long", "all_double", "all_bool")],
    )


def infer_types(stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge per-file statistics into one type per ``keys + [column_name]``.

    Adds ``files``, ``values``, ``inferred_type`` and ``first`` (the least
    (object_key, position), i.e. where the column first appears).  A partial
    aggregation: only one row per column and task crosses the shuffle.
    """
    agg = stats.groupBy(*keys, "column_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("values").cast("long").alias("values"),
        F.bool_and("all_long").alias("_all_long"),
        F.bool_and("all_double").alias("_all_double"),
        F.bool_and("all_bool").alias("_all_bool"),
        F.min(F.struct("object_key", "position")).alias("first"),
    )
    inferred = (
        F.when(F.col("values") == 0, F.lit("string"))
        .when(F.col("_all_long"), F.lit("long"))
        .when(F.col("_all_double"), F.lit("double"))
        .when(F.col("_all_bool"), F.lit("boolean"))
        .otherwise(F.lit("string"))
    )
    return agg.withColumn("inferred_type", inferred).drop("_all_long", "_all_double", "_all_bool")


def typed_value(v: Column, inferred_type: str) -> Column:
    """Cast text to the inferred type; values the inference accepted always cast."""
    if inferred_type == "long":
        return v.try_cast("bigint")
    if inferred_type == "double":
        return v.try_cast("double")
    if inferred_type == "boolean":
        return F.lower(v).try_cast("boolean")
    return v


def integer_or_null(v: Column, spark_type: str) -> Column:
    """An integer of ``spark_type`` when the text is sign and digits in range, else NULL."""
    return F.when(v.rlike(INTEGER_TEXT), v.try_cast(spark_type))


def utc_wallclock_text_to_instant(v: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text read as a UTC time; anything else gives NULL."""
    ok = v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    return F.when(ok, F.try_to_timestamp(F.concat(v, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))


def iso_instant_text_to_instant(v: Column) -> Column:
    """ISO 8601 text with ``Z`` or a ``+HH:MM`` offset as an instant; else NULL."""
    ok = v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$")
    whole = F.try_to_timestamp(v, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    fraction = F.try_to_timestamp(v, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    return F.when(ok, F.coalesce(whole, fraction))
