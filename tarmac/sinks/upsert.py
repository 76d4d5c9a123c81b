"""Current values of streaming aggregates, kept as a log of changes that is merged as it grows.

Structured Streaming's update mode emits, per micro-batch, the groups whose
aggregate changed, each with its full current value.  Micro-batch ``n`` writes them
once, to ``<root>/epoch=<n>``; nothing that is stored gets rewritten for them.

So that readers find few folders however long a stream runs, every ``FAN_IN``-th
micro-batch writes its changes merged with those of the ``FAN_IN - 1`` before it, every
``FAN_IN`` squared-th merges that many, and so on.  What a folder covers follows from
its number, so the newest complete folder leads to all others that count.  A value is
written again once for each power of ``FAN_IN`` that the stream's length reaches, and
storage rules may remove merged folders when no reader needs them any more.

A micro-batch that is replayed after a failure replaces its own folder; until that is
complete, readers see the state before it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from tarmac.sinks.partitions import storage

FAN_IN = 8
PART = "part_day"
EPOCH = "changed_in"


def _covered(epoch: int) -> int:
    """How many micro-batches, up to this one, the folder of ``epoch`` holds."""
    count = 1
    while (epoch + 1) % (count * FAN_IN) == 0:
        count *= FAN_IN
    return count


def _folders(root: str, epoch: int, first: int = 0) -> list[str]:
    """The folders that together hold the changes of the micro-batches from ``first`` to ``epoch``."""
    found = []
    while epoch >= first:
        found.append(f"{root.rstrip('/')}/epoch={epoch}")
        epoch -= _covered(epoch)
    return found


def _newest(spark: SparkSession, root: str) -> int:
    """The last micro-batch whose folder is complete, -1 if there is none."""
    place, files = storage(spark, root)
    if not files.exists(place(root)):
        return -1
    names = [re.fullmatch(r"epoch=(\d+)", status.getPath().getName()) for status in files.listStatus(place(root))]
    for epoch in sorted((int(name[1]) for name in names if name), reverse=True):
        if files.exists(place(f"{root.rstrip('/')}/epoch={epoch}/_SUCCESS")):
            return epoch
    return -1


def _read(spark: SparkSession, folders: Sequence[str], schema: StructType) -> DataFrame:
    full = StructType([*schema.fields, StructField(PART, DateType()), StructField(EPOCH, LongType())])
    return spark.read.schema(full).parquet(*folders) if folders else spark.createDataFrame([], full)


def _merged(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The last value of each group, and the micro-batch that it is from."""
    values = [c for c in rows.columns if c not in (*keys, PART, EPOCH)]
    last = rows.groupBy(PART, *keys).agg(F.max(EPOCH).alias(EPOCH), *[F.max_by(c, EPOCH).alias(c) for c in values])
    return last.select(*rows.columns)


def write_changes(batch: DataFrame, root: str, epoch: int, day: Column, keys: Sequence[str]) -> None:
    """Store the groups that micro-batch number ``epoch`` changed.

    ``keys`` name a group and ``day`` is the same for all values of a group.  Each
    micro-batch has to be written, those without changes too.
    """
    changes = batch.withColumns({PART: day.cast("date"), EPOCH: F.lit(epoch).cast("long")})
    before = _folders(root, epoch - 1, epoch - _covered(epoch) + 1)
    if before:
        changes = _merged(changes.unionByName(_read(batch.sparkSession, before, batch.schema)), keys)
    # Sorted by day, so that readers of a few days skip the other row groups.
    writer = changes.sortWithinPartitions(PART).write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.parquet(f"{root.rstrip('/')}/epoch={epoch}")


def changed_days(spark: SparkSession, root: str, epoch: int) -> list:
    """The days of the groups that micro-batch number ``epoch`` changed."""
    written = _read(spark, [f"{root.rstrip('/')}/epoch={epoch}"], StructType([]))
    return sorted(r[PART] for r in written.where(F.col(EPOCH) == epoch).select(PART).distinct().collect())


def latest_values(spark: SparkSession, root: str, schema: StructType, keys: Sequence[str], days: Sequence | None = None) -> DataFrame:
    """The current row of every group.

    ``schema`` is the micro-batches' schema and ``keys`` name a group, as when it was
    written.  ``days`` restricts the read to those days.
    """
    stored = _read(spark, _folders(root, _newest(spark, root)), schema)
    if days is not None:
        stored = stored.where(F.col(PART).isin(*days))
    return _merged(stored, keys).select(*schema.names)


def overwrite_snapshot(batch: DataFrame, root: str) -> None:
    """Replace the whole stored result with a complete-mode micro-batch."""
    batch.write.mode("overwrite").parquet(root)
