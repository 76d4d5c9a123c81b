"""How document filters interact: what each removes at every place of every order.

Which documents a chain of filters keeps doesn't depend on the order, but what each
filter appears to do there does.  A document's failures form a mask of one bit a
filter.  Each mask becomes one wide integer with a 64-bit field for every counter
at each step of all 120 orders.  Spark counts the documents of each mask; a part's
audit is then the sum of these integers times their counts, unpacked once.  No
field can overflow into the next, as none exceeds the number of documents.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import materialize

#: A: few words; B: few distinct words; C: many capitals; D: symbols; E: copy of an earlier document.
FILTERS = "ABCDE"
ORDERS = tuple(permutations(range(len(FILTERS))))
COUNTERS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")

_SPACE = re.compile(rb"[ \t-\r]")
_CAPITALS = bytes(range(65, 91))
_INSIDE_CHARACTERS = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#$%&*|"
_CHUNK = 1 << 20


def _chunks(data: bytes) -> Iterator[bytes]:
    """About a megabyte each, cut before white space."""
    at = 0
    while at < len(data):
        space = _SPACE.search(data, at + _CHUNK)
        end = space.start() if space else len(data)
        yield data[at:end]
        at = end


def own_faults(data: bytes) -> int:
    """The mask of those filters that judge a UTF-8 text by itself (all but the last)."""
    words, distinct = 0, set()
    for chunk in _chunks(data):
        found = chunk.split()  # of bytes: at ASCII white space only
        words += len(found)
        distinct.update(found)
    without = lambda some: len(data) - len(data.translate(None, some))
    fails = (
        words < 200,
        100 * len(distinct) < 50 * words,
        100 * without(_CAPITALS) > 2 * (len(data) - without(_INSIDE_CHARACTERS)),
        without(_SYMBOLS) > 0,
    )
    return sum(fail << k for k, fail in enumerate(fails))


@cache
def packed(mask: int, good: bool, toxic: bool) -> int:
    """A document's outcomes at all steps of all orders, as one integer."""
    fields = np.zeros((len(ORDERS), len(FILTERS), len(COUNTERS)), "<u8")
    for order, own in zip(ORDERS, fields):
        gone = False
        for f, step in zip(order, own):
            fails = bool(mask >> f & 1)
            removed = fails and not gone
            step[:] = not (gone or fails), removed, fails and gone, mask == 1 << f, removed and good, removed and toxic
            gone = gone or fails
    return int.from_bytes(fields.tobytes(), "little")


def unpacked(total: int) -> np.ndarray:
    """The counters of a sum: orders x steps x ``COUNTERS``."""
    shape = len(ORDERS), len(FILTERS), len(COUNTERS)
    return np.frombuffer(total.to_bytes(8 * int(np.prod(shape)), "little"), "<u8").reshape(shape).astype(np.int64)


def _audit(masks: pa.Table) -> pa.Table:
    """One part's rows from its counted masks."""
    counted = zip(*(masks[c].to_pylist() for c in ("documents", "mask", "good", "toxic")))
    fields = unpacked(sum(n * packed(*mask) for n, *mask in counted))
    order = np.array(ORDERS)
    removed = np.bincount(order.ravel(), fields[:, :, COUNTERS.index("removed")].ravel(), len(FILTERS)).astype(np.int64)
    steps = fields.reshape(-1, len(COUNTERS))
    columns = {
        "part": pa.repeat(masks["part"][0], len(steps)),
        "filter_order": pa.array(["".join(FILTERS[f] for f in own) for own in ORDERS for _ in own]),
        "step": pa.array(np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(ORDERS))),
        **{name: pa.array(steps[:, k]) for k, name in enumerate(COUNTERS)},
        "shapley": pa.array(removed[order.ravel()]),
    }
    return pa.table(columns)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch["text"]]
        faults = pa.array([own_faults(t) for t in texts], pa.int32())
        digests = pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], faults, digests], ["doc_id", "part", "faults", "digest"])


def filter_audit(docs: DataFrame, labels: DataFrame, part_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts for every part of ``docs``, order of the filters and step.

    Columns: ``part, filter_order, step``, then the documents that the step keeps,
    removes, would remove if an earlier one hadn't (``redundant``), those that fail
    no other filter (``unique_fails``), the removed ones that ``labels`` calls good
    (``quality`` 1) or toxic, and ``shapley``, the filter's removals over all orders.

    Null texts are empty ones and a null part is the empty one.  Repeated rows count
    each; a row is a copy only of smaller ids, so rows that share an id aren't copies
    of each other, and null ids neither are nor have copies.  Of repeated labels any
    counts.  Without documents there are no rows.  Other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), F.col(text_col).cast("string").alias("text"))
    rows = materialize(rows.mapInArrow(_measured, f"doc_id {kind}, part string, faults int, digest binary"), "own_faults")
    copied = rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    # Stored, so that the joins can split a text with very many copies over tasks.
    copied = materialize(copied.select("digest", "first"), "copied_texts")
    marks = labels.where("quality = 1 or toxic = 1").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marks = materialize(marks, "label_marks")
    yes = lambda c: F.coalesce(c, F.lit(False))
    judged = rows.join(copied, "digest", "left").join(marks, "doc_id", "left").select(
        "part",
        (F.col("faults") + yes(F.col("doc_id") > F.col("first")).cast("int") * (1 << FILTERS.index("E"))).alias("mask"),
        yes(F.col("good")).alias("good"),
        yes(F.col("toxic")).alias("toxic"),
    )
    masks = judged.groupBy("part", "mask", "good", "toxic").agg(F.count("mask").alias("documents"))
    counters = ", ".join(f"{c} long" for c in (*COUNTERS, "shapley"))
    return masks.groupBy("part").applyInArrow(_audit, f"part string, filter_order string, step int, {counters}")


def document_filter_audit(spark: SparkSession, tables: str) -> DataFrame:
    """The filters' interactions on each source of the ``documents`` table."""
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    return filter_audit(docs, labels)
