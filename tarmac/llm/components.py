"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import materialize


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's larger (or smaller) neighbours, and the node itself, to its least one."""
    if larger:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = _least_neighbour(links)
    moved = links.join(low, "a")
    if larger:
        moved = moved.where("b > a")
    tied = moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not larger:
        tied = tied.unionByName(low.select("a", F.col("low").alias("b")))
    return tied.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a`` and ``b``, 64-bit) that isn't its own root.

    The root is the component's least node.  Links stay in Spark; each pass is
    written to the checkpoint folder, so a lost executor costs one pass at
    most, and neighbours meet by partial minima, so a node with very many links
    needs no task of its own.  The number of passes grows with the logarithm of
    the longest chain.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links = materialize(links, "links")  # each pass reads them several times
    before = None
    while True:
        for larger in (True, False):
            links = materialize(_stars(links, larger), "components")
        now = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
