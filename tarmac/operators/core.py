"""DataFrame steps the mart and the reports are built from.

Every step is a plain DataFrame transformation: Catalyst keeps the filters on
raw columns next to the Parquet scan, aggregates are planned as partial
(map-side) plus final aggregation, and the dictionary join is a broadcast hash
join only when the dictionary has been measured to be small.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.time import check_interval, instant_literal, as_instant

# A dictionary side is broadcast only below both bounds; above them the join
# stays a shuffle join (and adaptive execution may still switch it at runtime).
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def interval_filter(df: DataFrame, column: str, start, end) -> DataFrame:
    """Rows with ``start <= column < end``; a NULL time is out.

    Bounds are typed instants compared with the raw column, so the predicate
    is pushed to the Parquet or JDBC scan.  ``start`` must be before ``end``.
    """
    s, e = as_instant(start), as_instant(end)
    check_interval(s, e)
    t = F.col(column)
    return df.where((t >= instant_literal(s)) & (t < instant_literal(e)))


def count_by(df: DataFrame, keys: Sequence[Column | str], name: str = "cnt") -> DataFrame:
    """One row per present key combination with its row count; NULL keys form groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def measured_size(df: DataFrame) -> tuple[int, int]:
    """Rows and approximate bytes of a (small) DataFrame, measured by one aggregate."""
    width = F.lit(16)
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.dataType.simpleString() == "string":
            width = width + F.coalesce(F.octet_length(c), F.lit(0))
        else:
            width = width + F.lit(8)
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(width).alias("b")).first()
    return int(row["n"]), int(row["b"] or 0)


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """Hint a broadcast only after measuring that ``df`` fits both bounds."""
    rows, size = measured_size(df)
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df


def without_documents(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_rows: int = 500_000, max_bytes: int = 8 << 20) -> DataFrame:
    """``docs`` without those in ``found``; all columns and other rows stay.

    ``found`` has ``doc_id`` and ``text_key``, the text's ``xxhash64``, which tells
    repeated ids apart.  It is read twice, so it should be a stored table.
    """
    found = broadcast_if_small(found, max_rows, max_bytes)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"))
    same = rows["doc_id"].eqNullSafe(found["doc_id"]) & rows["text_key"].eqNullSafe(found["text_key"])
    return rows.join(found, same, "left_anti").select("row.*")


def dimension_join(
    facts: DataFrame,
    dictionary: DataFrame,
    left_on: str,
    right_on: str,
    match_nulls: bool = True,
    broadcast: bool | None = None,
) -> DataFrame:
    """Inner join of facts to every dictionary row with an equal key.

    Keys compare as exact text.  Unmatched facts drop and a key held by k
    dictionary rows gives k output rows; the dictionary is never deduplicated.
    With ``match_nulls`` a NULL key matches a NULL key (null-safe equality),
    otherwise SQL equality applies and NULL keys match nothing.
    The dictionary is broadcast when measured small (or when ``broadcast`` is
    True); the null-safe key is still a hash-join key.
    """
    if broadcast is None:
        right = broadcast_if_small(dictionary)
    elif broadcast:
        right = F.broadcast(dictionary)
    else:
        right = dictionary
    lk, rk = facts[left_on], right[right_on]
    cond = lk.eqNullSafe(rk) if match_nulls else (lk == rk)
    return facts.join(right, cond, "inner")


def distinct_rows_with_copies(df: DataFrame, name: str = "copies") -> DataFrame:
    """Group identical rows (every column equal, NULL equal to NULL) and count them.

    The shuffle is keyed on all columns, so even a flight id or airport that
    holds a third of the table spreads over all partitions.
    """
    return df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias(name))


def exact_text_known(df: DataFrame, column: str, dictionary: DataFrame, dict_column: str, name: str) -> DataFrame:
    """Add a boolean ``name``: whether ``column`` equals some ``dict_column`` value exactly.

    NULL in ``column`` gives NULL.  The dictionary's distinct codes are joined
    with a size-checked broadcast; the fact side is never shuffled for it.
    """
    codes = (
        dictionary.where(F.col(dict_column).isNotNull())
        .select(F.col(dict_column).alias("_dict_code"))
        .distinct()
        .withColumn("_dict_hit", F.lit(True))
    )
    joined = df.join(broadcast_if_small(codes), F.col(column) == F.col("_dict_code"), "left")
    flag = F.when(F.col(column).isNull(), F.lit(None).cast("boolean")).otherwise(F.coalesce(F.col("_dict_hit"), F.lit(False)))
    return joined.withColumn(name, flag).drop("_dict_code", "_dict_hit")


def utc_days(first: dt.date, last: dt.date) -> list[dt.date]:
    """Calendar days from ``first`` to ``last`` inclusive (parameters, not data)."""
    if last < first:
        raise ValueError(f"last day {last} is before first day {first}")
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
