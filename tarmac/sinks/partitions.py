"""Partition-scoped writes: a rerun replaces its own output and nothing else, and never halfway.

A day-partitioned dataset such as the mart keeps each publication of a day as a
version of its own, ``<root>/month=<yyyyMM>/day=<yyyyMMdd>/version=<id>/``.  Rows are
written first; one small file in ``<root>/_publications`` then switches all days of
the publication to them at once.  Until that file is complete, and if its write
fails, readers see the versions before.  These stay stored, so a publication can be
undone without computing anything again; storage rules may remove them when they
are older than any undo or running reader.  One job publishes to a dataset at a time.

Other outputs are single folders at a fixed path (:func:`overwrite_leaf`): the new
folder is written beside the old one and takes its place by renaming.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: One row for each day of a publication: the version it got, null if it has no rows, and the one it had.
#: ``undoes`` is the publication that this one takes back.
PUBLICATION_SCHEMA = "publication bigint, day date, version string, replaced string, undoes bigint"


def _month(d: dt.date) -> str:
    return f"{d.year:04d}{d.month:02d}"


def _day(d: dt.date) -> str:
    return f"{d.year:04d}{d.month:02d}{d.day:02d}"


def day_leaf(root: str, day: dt.date) -> str:
    """Directory of one day's partition of a month/day partitioned dataset."""
    return f"{root.rstrip('/')}/month={_month(day)}/day={_day(day)}"


def storage(spark: SparkSession, path: str):
    """Spark's path class, and the file system that holds ``path``."""
    place = spark._jvm.org.apache.hadoop.fs.Path
    return place, place(path).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def overwrite_leaf(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = (), **options) -> None:
    """Replace the folder ``path`` by one with ``df``'s rows (possibly none), which may hold partitions.

    The new folder is complete before the old one steps aside, so no failure while rows
    are computed or written costs the old ones.  The old folder stays as
    ``_replaced-<id>`` beside the new one, where readers of the dataset don't look.
    """
    parent, _, _ = path.rstrip("/").rpartition("/")
    run = uuid.uuid4().hex[:12]
    staged, replaced = f"{parent}/_staged-{run}", f"{parent}/_replaced-{run}"
    df.write.format(fmt).options(**options).partitionBy(*partition_by).save(staged)
    place, files = storage(df.sparkSession, path)
    was_there = files.exists(place(path))
    if was_there and not files.rename(place(path), place(replaced)):
        raise OSError(f"cannot replace {path}")
    if not files.rename(place(staged), place(path)):
        if was_there:
            files.rename(place(replaced), place(path))
        raise OSError(f"cannot publish {path}")


def partition_value(value: str) -> str:
    """``value`` as Spark spells it in the name of a partition folder."""
    return re.sub(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", value)


def publications(spark: SparkSession, root: str) -> DataFrame:
    """The dataset's publications (``PUBLICATION_SCHEMA``); none if nothing was published yet."""
    log = f"{root.rstrip('/')}/_publications"
    place, files = storage(spark, log)
    return spark.read.schema(PUBLICATION_SCHEMA).parquet(log) if files.exists(place(log)) else spark.createDataFrame([], PUBLICATION_SCHEMA)


def _versions(spark: SparkSession, root: str) -> dict[dt.date, str | None]:
    """The current version of every day ever published: one row a day."""
    current = publications(spark, root).groupBy("day").agg(F.max_by("version", "publication").alias("version"))
    return {r["day"]: r["version"] for r in current.collect()}


def _switch(spark: SparkSession, root: str, versions: dict[dt.date, str | None], undoes: int | None = None) -> None:
    """Make these the days' current versions, by one file that is there whole or not at all."""
    before = _versions(spark, root)
    number = (publications(spark, root).agg(F.max("publication")).first()[0] or 0) + 1
    rows = [(number, day, version, before.get(day), undoes) for day, version in sorted(versions.items())]
    spark.createDataFrame(rows, PUBLICATION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/_publications")


def write_day_partitions(df: DataFrame, root: str, days: Iterable[dt.date], day_column: str) -> None:
    """Replace ``days`` under ``root`` with ``df``'s rows, all at once.

    ``df`` holds the rows of all the days, keyed by the DATE column ``day_column``.
    Days of ``days`` that have no rows become empty; other days are untouched.
    """
    from tarmac.functions.time import day_key, month_key

    version, written = uuid.uuid4().hex[:12], Observation()
    keyed = df.withColumns({"month": month_key(day_column), "day": day_key(day_column), "version": F.lit(version)})
    keyed = keyed.repartition("month", "day").observe(written, F.collect_set(day_column).alias("days"))
    keyed.write.mode("append").partitionBy("month", "day", "version").parquet(root)
    present = set(written.get["days"])
    _switch(df.sparkSession, root, {d: version if d in present else None for d in {*days, *present}})


def undo_last_publication(spark: SparkSession, root: str) -> list[dt.date]:
    """Bring back what the last publication replaced, as it was stored; returns its days.

    A further call takes back the publication before.  One that replaced nothing, such
    as a dataset's first, can't be undone: that is an error and changes nothing.
    """
    log = publications(spark, root)
    undone = log.where("undoes is not null").select(F.col("undoes").alias("publication")).distinct()
    open_ones = log.where("undoes is null").join(undone, "publication", "left_anti")
    last = open_ones.groupBy("publication").agg(F.count("replaced").alias("replaced")).orderBy(F.desc("publication")).first()
    if last is None or not last["replaced"]:
        raise ValueError(f"nothing to undo in {root}")
    number = last["publication"]
    replaced = {r["day"]: r["replaced"] for r in log.where(F.col("publication") == number).collect()}
    _switch(spark, root, replaced, undoes=number)
    return sorted(replaced)


def read_day_range(
    spark: SparkSession, root: str, schema: StructType, first: dt.date = dt.date.min, last: dt.date = dt.date.max
) -> DataFrame:
    """Current rows of the days from ``first`` to ``last``, with text ``month``/``day`` keys.

    Only the folders of these days' current versions are listed and read.
    """
    full = StructType([*schema.fields, StructField("month", StringType()), StructField("day", StringType()), StructField("version", StringType())])
    current = {d: v for d, v in _versions(spark, root).items() if v is not None and first <= d <= last}
    if not current:
        return spark.createDataFrame([], full).drop("version")
    folders = [f"{day_leaf(root, d)}/version={v}" for d, v in sorted(current.items())]
    return spark.read.schema(full).option("basePath", root).parquet(*folders).drop("version")


def read_day(spark: SparkSession, root: str, day: dt.date, schema: StructType) -> DataFrame:
    """One day's current rows, with the given schema."""
    return read_day_range(spark, root, schema, day, day).select(*schema.names)


def run_writes(writes, max_parallel: int = 4) -> None:
    """Run independent partition writes as concurrent Spark jobs.

    Each write must replace partitions no other write touches (dynamic
    partition overwrite stages every job under its own folder), so the jobs
    only share the cluster.  The first failure is raised after all finish.
    """
    from concurrent.futures import ThreadPoolExecutor

    writes = list(writes)
    if len(writes) <= 1 or max_parallel <= 1:
        for w in writes:
            w()
        return
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(writes))) as pool:
        futures = [pool.submit(w) for w in writes]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]
