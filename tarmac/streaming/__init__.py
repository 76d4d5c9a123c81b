"""Structured Streaming versions of the fact-table and landing-area jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery


def start_query(writer, checkpoint: str, trigger: dict | None, state_partitions: int | None = None) -> StreamingQuery:
    """Start a checkpointed query (``availableNow`` unless a trigger is given).

    ``state_partitions`` sets the number of state and shuffle partitions for
    this query only: a stream copies the session's settings when it starts
    (and keeps the count in its checkpoint), so the value is set around
    ``start()`` and the caller's session is restored right after.
    """
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    if not state_partitions:
        return writer.start()
    spark = SparkSession.getActiveSession()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(int(state_partitions)))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)
