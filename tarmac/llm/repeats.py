"""Removal of long passages that repeat anywhere in a corpus, exact to the byte.

A passage is any string of ``LENGTH`` bytes, so each start in a text is a suffix
to be ordered by its first ``LENGTH`` bytes.  A radix sort, most significant
digit first, splits the suffixes into ever finer groups, and a suffix alone in
its group leaves.  Suffixes of equal rank through ``LENGTH`` bytes are the
repeated passages; nothing is ordered beyond that depth.

Neighbouring suffixes travel as one row while they agree on a digit:

1. The first digit of a suffix is the smallest hash among the ``GRAM``-byte grams
   in its first ``LENGTH`` bytes.  Neighbours mostly share it, about 85 at a time.
2. The second digit is the whole string that such a run of suffixes covers.
3. Only runs that agree on the first digit and differ on the second are taken
   apart, into blocks of ``BLOCK`` suffixes.  Their digits are the string that all
   suffixes of a block begin with, give or take its edges, and the one they cover.
4. Blocks that again agree only on the former come apart into single suffixes,
   whose last digit is all of their ``LENGTH`` bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import text
from tarmac.session import materialize

LENGTH, GRAM = 200, 32
BLOCK = 8
_CHUNK = 1 << 20
_KEY = ["doc_id", "text_key"]
_RUN = ["start", "count", "anchor", "open", "digit", "whole"]


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of each ``size`` values in a row, from minima ahead and back within blocks."""
    padded = np.pad(values, (0, -len(values) % size), constant_values=np.iinfo(values.dtype).max).reshape(-1, size)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    back = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - size + 1
    return np.minimum(back[:count], ahead[size - 1 : size - 1 + count])


def runs(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Starts, lengths, anchors and first digits of the runs of suffixes; none reaches beyond its text.

    The anchor is where the gram of the first digit lies, counted from the start.
    """
    places = np.arange(_CHUNK + LENGTH, dtype=np.uint64)
    for first in range(0, len(data) - LENGTH + 1, _CHUNK):
        part = data[first : first + _CHUNK + LENGTH - 1]
        grams = text.Rolling(part).windows(GRAM)
        # Smallest hash, then leftmost place: both depend on the suffix's bytes alone.
        anchors = _sliding_min((grams & np.uint64(~0xFFFFFF & (1 << 64) - 1)) | places[: len(grams)], LENGTH - GRAM + 1)
        anchors = (anchors & np.uint64(0xFFFFFF)).astype(np.int64)
        starts = np.arange(first, first + len(anchors))
        owners = np.searchsorted(offsets, starts, "right")
        fits = starts + LENGTH <= offsets[np.minimum(owners, len(offsets) - 1)]
        starts, owners, anchors = starts[fits], owners[fits], anchors[fits]
        breaks = np.flatnonzero(np.diff(anchors, prepend=-1) | np.diff(owners, prepend=-1))
        yield starts[breaks], np.diff(breaks, append=len(starts)), anchors[breaks] + first - starts[breaks], grams[anchors[breaks]]


def _first_digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text.blocks(batch["text"]):
            for starts, counts, anchors, digits in runs(data, offsets):
                owners = np.searchsorted(offsets, starts, "right") - 1
                columns = [batch[k].take(pa.array(row + owners)) for k in _KEY]
                columns += [pa.array(starts - offsets[owners]), pa.array(counts.astype(np.int32)), pa.array(anchors.astype(np.int32)), pa.array(digits.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, [*_KEY, "start", "count", "anchor", "digit"])


def _bytes(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer() or b"", np.uint8)


def _second_digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, value in enumerate(batch["text"]):
            found = batch["runs"][i].values
            starts, counts = found.field("start").to_numpy(), found.field("count").to_numpy()
            data = memoryview(_bytes(value))
            whole = [xxhash.xxh3_64_intdigest(data[a : a + n - 1 + LENGTH], seed=n) for a, n in zip(starts.tolist(), counts.tolist())]
            columns = [pa.repeat(batch[k][i], len(found)) for k in _KEY]
            columns += [found.field("start"), found.field("count"), found.field("anchor"), pa.repeat(True, len(found)), found.field("digit"), pa.array(np.array(whole, np.uint64).view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, [*_KEY, *_RUN])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs in blocks that end where the distance to the anchor divides by ``BLOCK``, so equal suffixes meet in equal blocks."""
    for batch in batches:
        for i, value in enumerate(batch["text"]):
            data, found, rows = memoryview(_bytes(value)), batch["runs"][i].values, []
            for start, count, anchor, is_open in zip(*(found.field(k).to_pylist() for k in ("start", "count", "anchor", "open"))):
                at, end, anchor = start, start + count, start + anchor
                while at < end:
                    last = min(end, at + (anchor - at) % BLOCK + 1)
                    edge = at + (anchor - at) % BLOCK
                    common = xxhash.xxh3_64_intdigest(data[edge : edge - BLOCK + 1 + LENGTH], seed=anchor - edge)
                    whole = xxhash.xxh3_64_intdigest(data[at : last - 1 + LENGTH], seed=last - at)
                    rows.append((at, last - at, anchor - at, is_open, common, whole))
                    at = last
            columns = list(zip(*rows))
            hashes = [pa.array(np.array(c, np.uint64).view(np.int64)) for c in columns[4:]]
            columns = [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*(pa.repeat(batch[k][i], len(rows)) for k in _KEY), *columns, *hashes], [*_KEY, *_RUN])


def _last_digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, value in enumerate(batch["text"]):
            data, found = _bytes(value), batch["runs"][i].values
            starts, open_runs = [], []
            hashes = []
            for a, n, is_open in zip(*(found.field(k).to_pylist() for k in ("start", "count", "open"))):
                hashes.append(text.Rolling(data[a : a + n - 1 + LENGTH]).windows(LENGTH))
                starts.append(np.arange(a, a + n))
                open_runs.append(np.full(n, is_open))
            starts = np.concatenate(starts)
            columns = [pa.repeat(batch[k][i], len(starts)) for k in _KEY]
            columns += [pa.array(starts), pa.array(np.concatenate(open_runs)), pa.array(np.concatenate(hashes).view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, [*_KEY, "start", "open", "digit"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for value, spans in zip(batch["text"], batch["spans"]):
            data = _bytes(value)
            edges = np.zeros(len(data) + 1, np.int64)
            if spans.is_valid:
                np.add.at(edges, spans.values.field("start").to_numpy(), 1)
                np.subtract.at(edges, spans.values.field("stop").to_numpy(), 1)
            removed = np.cumsum(edges)[:-1] > 0
            kept = data[~removed].tobytes()
            rows.append((len(data), len(data) - len(kept), int(np.count_nonzero(np.diff(removed.astype(np.int8), prepend=0) == 1)), hashlib.sha256(kept).hexdigest(), kept))
        columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 5, (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def _same(left: DataFrame, right: DataFrame) -> Column:
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_key"] == right["text_key"])


def _listed(rows: DataFrame, name: str, *columns: str) -> DataFrame:
    """One row per document with the set of its ``columns``; a document's size bounds it."""
    return rows.groupBy(*_KEY).agg(F.collect_set(F.struct(*columns)).alias(name))


def _joined(left: DataFrame, lists: DataFrame, name: str, how: str) -> DataFrame:
    return left.join(lists, _same(left, lists), how).select(*[left[c] for c in left.columns], lists[name])


def _ranked(rows: DataFrame, name: str) -> DataFrame:
    """Add to runs how many ``copies`` their whole string has, and whether they go on ``apart``.

    Of runs that share their first digit only, each different one goes on, and
    one copy stands for all; copies are settled, so they are no longer ``open``.
    Runs that neither go on nor have open copies are done with and left out.
    """
    rows = materialize(rows, name)
    one = F.min(F.struct(*_KEY, "start")).alias("one")
    copies = rows.groupBy("whole").agg(F.count("whole").alias("copies"), one)
    mixed = rows.groupBy("digit").agg(F.min("whole").alias("least"), F.max("whole").alias("most")).where("least < most")
    ranked = rows.join(copies, "whole").join(mixed.select("digit", F.lit(True).alias("mixed")), "digit", "left")
    chosen = F.col("mixed") & ((F.col("copies") == 1) | F.struct(*_KEY, "start").eqNullSafe(F.col("one")))
    ranked = ranked.select(*_KEY, *_RUN[:4], "copies", F.coalesce(chosen, F.lit(False)).alias("apart"))
    return materialize(ranked.where("apart or (open and copies > 1)"), f"ranked_{name}")


def _apart(ranked: DataFrame) -> DataFrame:
    chosen = ranked.where("apart").withColumn("open", F.col("open") & (F.col("copies") == 1))
    return _listed(chosen, "runs", *_RUN[:4])


def _settled(ranked: DataFrame) -> DataFrame:
    """The spans of runs that have copies."""
    return ranked.where("open and copies > 1").select(*_KEY, "start", (F.col("start") + F.col("count") - 1 + LENGTH).alias("stop"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_text: bool = True) -> DataFrame:
    """Each row of ``docs`` without the passages that occur more than once.

    Columns: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept``.  Texts are
    taken as UTF-8; nulls count as empty.  Every byte goes that lies in a string of
    ``LENGTH`` bytes which also starts elsewhere, in the same row or another, its
    first occurrence included; ``kept`` joins the others, and is null unless
    ``with_text``, which saves writing texts that nothing repeats.  Repeated rows are
    copies of each other, so all their long passages go.  Other columns are ignored.
    """
    text_of = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    docs = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_of).alias("text_key"), text_of.alias("text"))
    key = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long"

    first = docs.mapInArrow(_first_digits, f"{key}, start long, count int, anchor int, digit long")
    shared = first.groupBy("digit").agg(F.count("digit").alias("n")).where("n > 1").select("digit")
    lists = _listed(first.join(shared, "digit"), "runs", "start", "count", "anchor", "digit")
    known = _joined(docs, lists, "runs", "left").select(
        *_KEY,
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.when(F.col("runs").isNull(), F.sha2("text", 256)).alias("sha256"),
        F.when(F.col("runs").isNotNull() | F.lit(with_text), F.col("text").cast("binary")).alias("text"),
        "runs",
    )
    known = materialize(known, "shared_passages")
    texts = known.where("runs is not null").select(*_KEY, "text")

    run = f"{key}, start long, count int, anchor int, open boolean, digit long, whole long"
    whole_runs = _ranked(known.where("runs is not null").select(*_KEY, "text", "runs").mapInArrow(_second_digits, run), "passage_runs")
    blocks = _ranked(_joined(texts, _apart(whole_runs), "runs", "inner").mapInArrow(_blocks, run), "passage_blocks")
    last = _joined(texts, _apart(blocks), "runs", "inner").mapInArrow(_last_digits, f"{key}, start long, open boolean, digit long")
    last = materialize(last, "single_suffixes")
    equal = last.groupBy("digit").agg(F.count("digit").alias("n")).where("n > 1").select("digit")

    single = last.where("open").join(equal, "digit").select(*_KEY, "start", (F.col("start") + LENGTH).alias("stop"))
    spans = _settled(whole_runs).unionByName(_settled(blocks)).unionByName(single)
    cut = _joined(texts, _listed(spans, "spans", "start", "stop"), "spans", "left").select("doc_id", "text", "spans")
    cut = cut.mapInArrow(_cut, f"{key.rpartition(',')[0]}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    none = F.lit(0).cast("long")
    clean = known.where("runs is null").select("doc_id", "n_bytes", none.alias("n_removed"), none.alias("n_spans"), F.col("sha256").alias("kept_sha256"), F.col("text").alias("kept"))
    return clean.unionByName(cut).withColumn("kept", F.when(F.lit(with_text), F.col("kept").cast("string")))


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What the ``documents`` table loses when its repeated passages go."""
    return without_repeats(spark.read.parquet(f"{tables}/documents.parquet"), with_text=False).drop("kept")
