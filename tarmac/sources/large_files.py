"""Parsing one large CSV file with many tasks.

Spark reads a text file in blocks that end at line breaks, but whether a line break
ends a record depends on the quotes before it.  Each line maps the state at its start
(outside or inside quotes) to the state at its end, so a block can be judged for both
states at once, without the blocks before it.  One row a block then tells which of the
two holds and how many records came before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.session import materialize
from tarmac.sources.landing import QUOTED, UNQUOTED, record_map, split_fields, unique_names

# Whole fields, then a quote that the line doesn't close.
_LEFT_OPEN = rf'^(?:(?:{QUOTED}{UNQUOTED}|(?!"){UNQUOTED}),)*+"(?:[^"]++|"")*+\z'


def _judged_lines(spark: SparkSession, path: str) -> DataFrame:
    """Each line with its state before it and the records begun up to it, for both states at its block's start."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place")
    )
    so_far = Window.partitionBy("block").orderBy("place")
    first = (F.col("block") == 0) & (F.row_number().over(so_far) == 1)
    lines = lines.withColumn("line", F.when(first, F.regexp_replace("line", r"^\uFEFF", "")).otherwise(F.col("line")))
    after = {s: F.concat(F.lit('"' * s), F.col("line")).rlike(_LEFT_OPEN).cast("int") for s in (0, 1)}
    ends = lines.withColumns({"_from_0": after[0], "_from_1": after[1]})
    turns = ends.withColumn("_turns", F.sum(F.when((F.col("_from_0") == 1) & (F.col("_from_1") == 0), 1).otherwise(0)).over(so_far))
    # A line that ends in the same state either way settles the state; later ones may turn it.
    settled = F.last(F.when(F.col("_from_0") == F.col("_from_1"), F.col("_from_0") + F.col("_turns")), ignorenulls=True).over(so_far)
    states = turns.withColumn("_settled", settled)
    end = {s: F.pmod(F.coalesce("_settled", F.lit(s)) + F.col("_turns"), F.lit(2)) for s in (0, 1)}
    states = states.withColumns({f"end_{s}": end[s] for s in (0, 1)})
    states = states.withColumns({f"inside_{s}": F.lag(f"end_{s}", 1, s).over(so_far) for s in (0, 1)})
    begins = {s: F.when((F.col(f"inside_{s}") == 0) & ~F.col("line").isin("", "\r"), 1).otherwise(0) for s in (0, 1)}
    states = states.withColumns({f"records_{s}": F.sum(begins[s]).over(so_far) for s in (0, 1)})
    return states.select("line", "block", "place", *[f"{c}_{s}" for c in ("end", "inside", "records") for s in (0, 1)])


def _chosen(column: str) -> Column:
    return F.when(F.col("state") == 0, F.col(f"{column}_0")).otherwise(F.col(f"{column}_1"))


def parse_large_file(spark: SparkSession, path: str) -> DataFrame:
    """``record_no, fields`` of the CSV file at ``path``, as the landing jobs parse it.

    Names come from the first line, missing-value spellings are null and records count
    from 1.  An empty file has no records.  A quote that is never closed is an error, as
    is a record with more fields than there are names, when it is read.
    """
    lines = materialize(_judged_lines(spark, path), "judged_lines")
    last = F.max_by(F.struct("end_0", "end_1", "records_0", "records_1"), "place").alias("last")
    state, before, blocks = 0, 0, []
    for row in lines.groupBy("block").agg(last).orderBy("block").collect():  # one row a block of the file
        blocks.append((row["block"], state, before))
        state, before = row["last"][f"end_{state}"], before + row["last"][f"records_{state}"]
    if state:
        raise ValueError(f"a quote in {path} is never closed")

    starts = F.broadcast(spark.createDataFrame(blocks, "block long, state int, before long"))
    known = lines.join(starts, "block").where((_chosen("inside") == 1) | ~F.col("line").isin("", "\r"))
    numbered = known.select((F.col("before") + _chosen("records") - 1).alias("record_no"), "place", "block", "line")
    parts = F.array_sort(F.collect_list(F.struct("block", "place", "line")))
    text = F.regexp_replace(F.array_join(F.transform(parts, lambda p: p["line"]), "\n"), r"\r\z", "")
    records = numbered.groupBy("record_no").agg(text.alias("text")).select("record_no", split_fields(F.col("text")).alias("values"))
    header = records.where("record_no = 0").select(unique_names(F.col("values")).alias("names")).first()
    names = F.array(*[F.lit(n) for n in header["names"]]) if header else F.array().cast("array<string>")
    too_many = F.raise_error(F.concat(F.lit("too many fields in record "), F.col("record_no").cast("string")))
    fields = F.when(F.size("values") > F.size(names), too_many.cast("map<string,string>")).otherwise(record_map(names, F.col("values")))
    return records.where("record_no > 0").select("record_no", fields.alias("fields"))
