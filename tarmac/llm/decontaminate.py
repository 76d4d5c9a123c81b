"""Benchmark passages in documents, found by winnowed word n-grams in plain SQL functions.

A passage of ``SPAN`` words holds six five-word grams, and both sides keep the
smallest gram hash of every six in a row.  So any shared span of ``SPAN`` words
shares a kept hash.  Documents that meet a benchmark fingerprint are then read
again, and all their spans are compared with the benchmark's.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.core import broadcast_if_small, without_documents
from tarmac.session import materialize

SPAN, GRAM = 10, 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BROADCAST_ROWS, _BROADCAST_BYTES = 500_000, 8 << 20


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once a row, however often the body reads it."""
    return F.transform(F.array(value), body)[0]


def _runs(values: Column, size: int, combine: Callable[..., Column]) -> Column:
    """``combine`` of each ``size`` neighbours in an array."""
    count = F.size(values) - (size - 1)
    places = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: combine(*[F.get(values, i + j) for j in range(size)]))


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words: runs of digits, letters and characters beyond ASCII, A-Z as a-z."""
    words = F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), _BREAKS), "")
    return F.transform(F.coalesce(words, F.array().cast("array<string>")), lambda w: F.xxhash64(w))


def spans(hashes: Column, size: int) -> Column:
    """A hash for each ``size`` words in a row."""
    return _runs(hashes, size, F.xxhash64)


def fingerprints(hashes: Column, size: int) -> Column:
    """The kept gram hashes: every span of ``size`` words holds one.  Short spans are their own grams."""
    if size < SPAN:
        return F.array_distinct(spans(hashes, size))
    return F.array_distinct(_with(spans(hashes, GRAM), lambda grams: _runs(grams, SPAN - GRAM + 1, F.least)))


def _same(left: DataFrame, right: DataFrame) -> Column:
    return left["doc_id"].eqNullSafe(right["doc_id"]) & left["text_key"].eqNullSafe(right["text_key"])


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents with benchmark passages: ``doc_id, text_key, n_hit, items``.

    ``benchmark`` has ``item_id`` and ``text``.  A passage is ``SPAN`` words in a
    row of an item, or a whole shorter item; null texts and those without words
    have none.  ``n_hit`` counts the document's words inside such passages and
    ``items`` lists the items.  Repeated rows give one row; ``text_key`` is
    ``xxhash64`` of the text and tells repeated ids apart.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = materialize(items.withColumn("size", F.least(F.size("words"), F.lit(SPAN))), "benchmark_words")
    sizes = sorted(row["size"] for row in items.select("size").distinct().collect())  # at most SPAN values

    found = None
    for size in sizes:
        own = items.where(F.col("size") == size)
        prints = own.select(F.explode(fingerprints(F.col("words"), size)).alias("print")).distinct()
        kept = docs.select("doc_id", "text_key", F.explode(_with(word_hashes(F.col("text")), lambda w: fingerprints(w, size))).alias("print"))
        met = kept.join(broadcast_if_small(prints, _BROADCAST_ROWS, _BROADCAST_BYTES), "print", "left_semi").select("doc_id", "text_key").distinct()
        met = broadcast_if_small(materialize(met, "fingerprint_hits"), _BROADCAST_ROWS, _BROADCAST_BYTES)
        again = docs.join(met, _same(docs, met), "left_semi")
        placed = again.select("doc_id", "text_key", F.posexplode(_with(word_hashes(F.col("text")), lambda w: spans(w, size))).alias("start", "span"))
        passages = own.select("item_id", F.explode(spans(F.col("words"), size)).alias("span")).distinct()
        hits = placed.join(broadcast_if_small(passages, _BROADCAST_ROWS, _BROADCAST_BYTES), "span")
        hits = hits.select("doc_id", "text_key", "item_id", "start", (F.col("start") + size).alias("stop"))
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        found = docs.crossJoin(items.select("item_id").limit(0)).select("doc_id", "text_key", "item_id", F.lit(0).alias("start"), F.lit(0).alias("stop"))

    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "stop"))),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda seen, s: F.struct((seen.n + F.greatest(F.lit(0), s.stop - F.greatest(seen.end, s.start))).alias("n"), F.greatest(seen.end, s.stop).alias("end")),
        lambda seen: seen.n.cast("long"),
    )
    return found.groupBy("doc_id", "text_key").agg(covered.alias("n_hit"), F.collect_set("item_id").alias("items"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark passage; all columns and other rows stay."""
    found = materialize(contamination(docs, benchmark, id_col, text_col).select("doc_id", "text_key"), "contaminated")
    return without_documents(docs, found, id_col, text_col, _BROADCAST_ROWS, _BROADCAST_BYTES)


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of the ``benchmark`` table in each row of ``documents``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = materialize(contamination(docs, spark.read.parquet(f"{tables}/benchmark.parquet")), "contamination")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.size(word_hashes(F.col("text"))).cast("long").alias("n_words"))
    rows = rows.join(broadcast_if_small(found.withColumnsRenamed({"doc_id": "id", "text_key": "key"}), _BROADCAST_ROWS, _BROADCAST_BYTES), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
    items = F.coalesce(F.transform("items", lambda i: i.cast("string")), F.array().cast("array<string>"))
    return rows.select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items), ","), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )
