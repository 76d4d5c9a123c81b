"""Toxicity scores: a bidirectional gated network over every window of a text.

A word enters as numbers fitted on labelled texts: how much the word itself, and
the character triples in it, speak for a toxic text, and its length.  The
network reads overlapping windows of ``WINDOW`` words, and a text scores as its
most toxic window.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tarmac.llm import text
from tarmac.llm.gated_network import Adam, Network, _sigmoid
from tarmac.operators.core import without_documents
from tarmac.session import materialize

WINDOW, STRIDE = 32, 16
#: The training sample: at most this many labelled texts, each of at most this many bytes.
TRAIN_ROWS, TRAIN_BYTES = 6_000, 20_000
REJECTED_FROM = 0.3
_BUCKETS, _TRIPLES = 1 << 18, 1 << 14
_FOLDS = 4
_INSIDE = text.table(tuple(b for b in range(128) if not chr(b).isalpha()))


def _read(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each word's bucket and start, the bucket of the character triple at each byte, and the texts' places."""
    data = text.lower(data)
    starts, ends, places = text.words(data, offsets, _INSIDE)
    buckets = (text.Rolling(data).ranges(starts, ends) >> np.uint64(64 - 18)).astype(np.int64)
    one = np.where(_INSIDE[data], data, 0).astype(np.int64)
    two, three = np.zeros_like(one), np.zeros_like(one)
    two[1:], three[2:] = one[:-1], one[:-2]
    two[starts] = three[starts] = 0
    seconds = starts[ends - starts > 1] + 1
    three[seconds] = 0
    triples = np.where(one > 0, 1 + (one * 7919 + two * 104729 + three * 1299709) % (_TRIPLES - 1), 0).astype(np.int16)
    return buckets, np.column_stack([starts, ends]), triples, places


def _leaning(counts: np.ndarray, totals: np.ndarray, strength: float) -> np.ndarray:
    """Log odds of toxic texts among those with a feature, against all; few texts say little."""
    prior = (totals[1] + 1) / (totals.sum() + 2)
    odds = (counts[1] + strength * prior) / (counts[0] + strength * (1 - prior))
    return np.log(odds * (1 - prior) / prior).astype(np.float32)


class Scorer:
    """What was learned from labelled texts; small enough to go out with every task."""

    def __init__(self, words: np.ndarray, triples: np.ndarray, network: Network):
        self.words, self.triples, self.network = words, triples, network

    def vectors(self, buckets: np.ndarray, spans: np.ndarray, triples: np.ndarray) -> np.ndarray:
        return _vectors(self.words, self.triples, buckets, spans, triples)

    def score(self, texts: pa.Array) -> Iterator[float]:
        """Each text's score; one without words is a single empty window."""
        for _, data, offsets in text.blocks(texts, 1 << 18):
            buckets, spans, triples, places = _read(data, offsets)
            starts, owners = _windows(places)
            vectors = self.vectors(buckets, spans, triples)
            best = np.full(len(places) - 1, -np.inf, np.float32)
            for k in range(0, len(starts), 4096):
                part = slice(k, k + 4096)
                np.maximum.at(best, owners[part], self.network.logits(*_cut(vectors, starts[part], places[owners[part] + 1])))
            yield from _sigmoid(best.astype(np.float64)).tolist()


def _vectors(words: np.ndarray, chars: np.ndarray, buckets: np.ndarray, spans: np.ndarray, triples: np.ndarray) -> np.ndarray:
    if not len(buckets):
        return np.zeros((0, 4), np.float32)
    leanings = chars[triples]
    lengths = np.diff(spans, axis=1)[:, 0]
    mean = np.add.reduceat(leanings, spans[:, 0]) / lengths
    most = np.maximum.reduceat(leanings, spans[:, 0])
    return np.column_stack([words[buckets], mean, most, np.minimum(lengths, 20) / 20]).astype(np.float32)


def _windows(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words and texts of all windows; the last of a text may be short or empty."""
    counts = 1 + np.maximum(0, -(-(np.diff(places) - WINDOW) // STRIDE))
    owners = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts)
    return places[owners] + number * STRIDE, owners


def _cut(vectors: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    steps = starts + np.arange(WINDOW)[:, None]
    mask = steps < ends
    padded = vectors if len(vectors) else np.zeros((1, 4), np.float32)
    return padded[np.minimum(steps, len(padded) - 1)] * mask[:, :, None], mask.astype(np.float32)


def train(texts: pa.Array, labels: np.ndarray, epochs: int = 12, seed: int = 1) -> Scorer:
    """Fit on texts with labels 0 and 1.

    The leanings that a training text sees come from the other folds' texts, so
    the network learns how far they hold for new texts.  It trains on each text's
    most toxic window so far.  Without labelled texts every score is low.
    """
    labels = np.asarray(labels, np.int64)
    fold = np.random.default_rng(seed).integers(0, _FOLDS, len(labels))
    counts = [np.zeros((_FOLDS, 2, n), np.float32) for n in (_BUCKETS, _TRIPLES)]
    totals = np.zeros((_FOLDS, 2))
    read = []
    for i, (value, label) in enumerate(zip(texts, labels)):
        data = np.frombuffer((value.as_py() or "").encode(), np.uint8)
        buckets, spans, triples, _ = _read(data, np.array([0, len(data)]))
        read.append((buckets.astype(np.int32), spans.astype(np.int32), triples))  # all texts' are held at once
        for kept, seen in zip(counts, (buckets, triples)):
            kept[fold[i], label, np.unique(seen)] += 1
        totals[fold[i], label] += 1
    whole = [_leaning(c.sum(axis=0), totals.sum(axis=0), s) for c, s in zip(counts, (2, 20))]
    whole[1][0] = 0
    network = Network(4, seed=seed)
    if not len(labels):
        return Scorer(*whole, network)

    vectors = [np.zeros((0, 4), np.float32)] * len(labels)
    for f in range(_FOLDS):
        words, chars = (_leaning(c.sum(axis=0) - c[f], totals.sum(axis=0) - totals[f], s) for c, s in zip(counts, (2, 20)))
        chars[0] = 0
        for i in np.flatnonzero(fold == f):
            vectors[i] = _vectors(words, chars, *read[i])
            read[i] = None
    places = np.concatenate([[0], np.cumsum([len(v) for v in vectors])])
    starts, owners = _windows(places)
    vectors = np.concatenate(vectors)
    ends = places[owners + 1]
    steps = Adam(network.weights)
    draw = np.random.default_rng(seed)
    # At first the most toxic window is the one with the most telling word.
    lead = np.concatenate([_cut(vectors, starts[k : k + 8192], ends[k : k + 8192])[0][:, :, 0].max(axis=0) for k in range(0, len(starts), 8192)])
    for epoch in range(epochs):
        if epoch and epoch % 3 == 0:
            lead = np.concatenate([network.logits(*_cut(vectors, starts[k : k + 4096], ends[k : k + 4096])) for k in range(0, len(starts), 4096)])
        order = np.lexsort((lead, owners))
        top = order[np.searchsorted(owners[order], np.arange(len(labels)), "right") - 1]
        for _ in range(max(1, 1500 // len(labels))):
            for part in np.array_split(draw.permutation(len(labels)), max(1, len(labels) // 64)):
                chosen = top[part]
                steps.step(network.gradients(*_cut(vectors, starts[chosen], ends[chosen]), labels[part]))
    return Scorer(*whole, network)


def labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The bounded training sample: texts with ``labels.toxic`` of 0 or 1, in an order that ids scatter."""
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).where(F.octet_length("text") <= TRAIN_BYTES)
    marks = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = marks.join(rows.select("doc_id", F.xxhash64("text").alias("key")).distinct(), "doc_id")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "key").limit(TRAIN_ROWS)
    return rows.withColumn("key", F.xxhash64("text")).join(F.broadcast(chosen), ["doc_id", "key"]).select("doc_id", "text", "toxic")


def fit(sample: DataFrame) -> Scorer:
    """Train in one task on a bounded ``sample`` (``doc_id, text, toxic``); only the small scorer comes back."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = list(batches)
        texts = pa.chunked_array([b["text"] for b in read], pa.string()).combine_chunks()
        marks = np.concatenate([np.zeros(0, np.int64), *(b["toxic"].to_numpy() for b in read)])
        yield pa.RecordBatch.from_pydict({"scorer": pa.array([pickle.dumps(train(texts, marks))], pa.binary())})

    ordered = sample.repartition(1).sortWithinPartitions("doc_id", "text").select("text", "toxic")
    found = ordered.mapInArrow(learn, "scorer binary").first()
    return pickle.loads(found["scorer"]) if found else train(pa.array([], pa.string()), np.zeros(0, np.int64))


def toxicity(scorer: Scorer, column: str) -> F.Column:
    """Each text's score from 0 to 1; null and empty texts score as texts without words."""
    @arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(scorer.score(texts), pa.float64())

    return scored(F.col(column).cast("string"))


def without_toxic(docs: DataFrame, scorer: Scorer, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that score ``REJECTED_FROM`` or more; all columns and other rows stay.

    Only the rejected documents' ids are stored.  Scores are worked out for that
    table, so texts reach Python in small batches, whatever reads the result.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), toxicity(scorer, text_col).alias("score"))
    rejected = materialize(rows.where(F.col("score") >= REJECTED_FROM).select("doc_id", "text_key"), "toxic_documents")
    return without_documents(docs, rejected, id_col, text_col)


def held_out(id_col: str = "doc_id") -> F.Column:
    """Whether a document is kept from training, by its id alone."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def trained(spark: SparkSession, tables: str) -> Scorer:
    """A scorer for the tables' ``labels``, without the held-out documents."""
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet").where(~held_out()) for t in ("documents", "labels"))
    return fit(labelled(docs, labels))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of the ``documents`` table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    scores = docs.select("doc_id", held_out().alias("held_out"), toxicity(trained(spark, tables), "text").alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= REJECTED_FROM).cast("int"))
