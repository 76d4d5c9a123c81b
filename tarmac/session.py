"""Locations a job needs from its session: output roots and checkpoint folders.

Nothing here leaves session settings changed.  On a cluster both come from shared
storage that the cluster names: ``spark.checkpoint.dir`` for checkpoints and
``tarmac.output.root`` (or the SQL warehouse directory) for outputs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

BATCH_ROWS = 1_000


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    When neither is set, the warehouse directory hosts a ``_checkpoints`` folder.
    """
    root = _conf(spark, "spark.checkpoint.dir")
    if root is None:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root is None:
        root = f"{warehouse_root(spark)}/_checkpoints"
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    return (_conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse").rstrip("/")


def output_root(spark: SparkSession, job: str) -> str:
    """Default output location of a job: ``tarmac.output.root`` or the warehouse."""
    base = _conf(spark, "tarmac.output.root") or f"{warehouse_root(spark)}/tarmac"
    return f"{base.rstrip('/')}/{job}"


def fresh_checkpoint(spark: SparkSession, name: str) -> str:
    """A new checkpoint folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Queries that start in here hand at most ``BATCH_ROWS`` rows at once to Python.

    A batch of whole texts is held several times over, by Spark and by Python, in
    each running task.  A smaller setting of the session stays.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    previous = spark.conf.get(key)
    if 0 < int(previous) <= BATCH_ROWS:
        yield
        return
    spark.conf.set(key, str(BATCH_ROWS))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in a new folder under the shared checkpoint root; read it back.

    Cuts the lineage (e.g. to a cache about to be released) without passing
    rows through the driver.
    """
    folder = fresh_checkpoint(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
