"""Hard negatives: for each anchor and positive, the best other-label rows that score just below the positive.

Vectors meet in cells of some rows and some anchors, dealt out by Spark, so that
every anchor meets every row once and no task holds more than one cell.  Inside a
cell, a threshold join finds the rows that score at least as much as is needed:

* The dimensions form groups.  A row's first groups stay out of the index as long as
  their norm, times the largest anchor's, is below the threshold; they alone can't
  reach it.
* Scores add up over the indexed groups.  A pair leaves when even the norms of what is
  left out couldn't lift it to the anchor's threshold; only the rest is scored in full.
* The threshold starts high and falls until each anchor has enough rows, or until no
  lower score would count.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import materialize

#: Rows and anchors of a cell at most, on average.
ROWS, ANCHORS = 8_192, 2_048
_GROUP = 8
_BATCH = 64
_STEPS = (0.9, 0.7, 0.4)


class Block:
    """Rows of integer vectors; ``norms[:, g]`` is the length of each row's first ``g`` groups of dimensions."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.norms = vectors, norms_of(vectors)

    def at_least(self, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs that score ``least`` or more, one bound an anchor: anchors, rows and scores."""
        lengths = norms_of(anchors)
        groups = lengths.shape[1] - 1
        # How many first groups stay out of each row's index; the bounds are a little wide against rounding.
        out = (self.norms[:, 1:] * lengths[:, -1].max(initial=0) * (1 + 1e-9) < least.min(initial=np.inf)).sum(axis=1)
        order = np.argsort(out, kind="stable")
        indexed = np.searchsorted(out[order], np.arange(groups), "right")
        scores = np.zeros((len(anchors), len(order)))
        for g in reversed(range(groups)):
            dims, rows = slice(g * _GROUP, (g + 1) * _GROUP), order[: indexed[g]]
            scores[:, : len(rows)] += anchors[:, dims] @ self.vectors[rows, dims].T
        rest = lengths[:, out[order]] * self.norms[order, out[order]]
        who, place = np.nonzero(scores + rest * (1 + 1e-9) >= least[:, None])
        found = scores[who, place]
        rows = order[place]
        for g in range(1, groups + 1):
            part = np.flatnonzero(out[rows] == g)
            for k in range(0, len(part), 1 << 16):
                some = part[k : k + (1 << 16)]
                found[some] += np.einsum("ij,ij->i", anchors[who[some], : g * _GROUP], self.vectors[rows[some], : g * _GROUP])
        reached = found >= least[who]
        return who[reached], rows[reached], found[reached]


def norms_of(vectors: np.ndarray) -> np.ndarray:
    """Each vector's length over its first 0, 1, 2... groups of dimensions."""
    squares = (vectors**2).reshape(len(vectors), vectors.shape[1] // _GROUP, _GROUP).sum(axis=2)
    return np.sqrt(np.pad(np.cumsum(squares, axis=1), ((0, 0), (1, 0))))


def _first(key: np.ndarray, scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` best of each key: higher scores first, ties by smaller id."""
    order = np.lexsort((ids, -scores, key))
    starts = np.flatnonzero(np.diff(key[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[rank < count]


def _falling(floor: np.ndarray, top: np.ndarray, search: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> None:
    """Search with thresholds from near ``top`` down to ``floor``; ``search`` tells which of the given anchors are done."""
    waiting = np.flatnonzero(top >= floor)
    for step in (*_STEPS, None):
        if len(waiting):
            least = floor[waiting] if step is None else np.maximum(floor[waiting], top[waiting] - (1 - step) * np.abs(top[waiting]))
            done = search(waiting, least) | (least <= floor[waiting])
            waiting = waiting[~done]


def _table(names: list[str], rows: list[tuple[np.ndarray, ...]]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*rows)] if rows else [np.zeros(0)] * len(names)
    return pa.table({name: pa.array(c.astype(np.int64)) for name, c in zip(names, columns)})


def _matrices(*tables: pa.Table) -> list[np.ndarray]:
    """The tables' vectors with one number of columns, whole groups of them; shorter vectors end in zeros."""
    vectors = [t["vector"].combine_chunks() for t in tables]
    lengths = [pc.list_value_length(v).to_numpy(zero_copy_only=False).astype(np.int64) for v in vectors]
    width = _GROUP * max(1, *(-(-n.max(initial=0) // _GROUP) for n in lengths))
    found = []
    for own, n in zip(vectors, lengths):
        matrix = np.zeros((len(n), width))
        matrix[np.arange(width) < n[:, None]] = own.flatten().to_numpy(zero_copy_only=False)
        found.append(matrix)
    return found


def _positives(count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        vectors, queries = _matrices(rows, anchors)
        labels, ids, own, names = (t[c].to_numpy() for t in (rows, anchors) for c in ("label", "id"))
        for label in np.unique(own):
            same = np.flatnonzero(labels == label)
            if not len(same):
                continue
            block = Block(vectors[same])
            for chosen in np.array_split(np.flatnonzero(own == label), -(-np.count_nonzero(own == label) // _BATCH)):
                top = norms_of(queries[chosen])[:, -1] * block.norms[:, -1].max()

                def search(waiting: np.ndarray, least: np.ndarray) -> np.ndarray:
                    who, row, score = block.at_least(queries[chosen[waiting]], least)
                    other = ids[same[row]] != names[chosen[waiting[who]]]
                    who, row, score = who[other], row[other], score[other]
                    full = np.bincount(who, minlength=len(waiting)) >= count
                    keep = (full | (least == -np.inf))[who]
                    best = _first(who[keep], score[keep], ids[same[row[keep]]], count)
                    found.append((names[chosen[waiting[who[keep][best]]]], ids[same[row[keep][best]]], score[keep][best]))
                    return full

                _falling(np.full(len(chosen), -np.inf), top, search)
        return _table(["anchor_id", "positive_id", "score"], found)

    return find


def _negatives(count: int, share: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        vectors, queries = _matrices(rows, anchors)
        block = Block(vectors)
        labels, ids, own, names = (t[c].to_numpy() for t in (rows, anchors) for c in ("label", "id"))
        positives, tops = anchors["positive_id"].to_numpy(), anchors["score"].to_numpy().astype(float)
        floors = np.ceil(share * tops / 100)
        for chosen in np.array_split(np.arange(len(own)), max(1, -(-len(own) // _BATCH))):

            def search(waiting: np.ndarray, least: np.ndarray) -> np.ndarray:
                at = chosen[waiting]
                who, row, score = block.at_least(queries[at], least)
                fits = (labels[row] != own[at[who]]) & (score <= tops[at[who]])
                who, row, score = who[fits], row[fits], score[fits]
                full = np.bincount(who, minlength=len(waiting)) >= count
                keep = (full | (least <= floors[at]))[who]
                best = _first(who[keep], score[keep], ids[row[keep]], count)
                pair = at[who[keep][best]]
                found.append((names[pair], positives[pair], ids[row[keep][best]], tops[pair], score[keep][best]))
                return full

            _falling(floors[chosen], tops[chosen], search)
        return _table(["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"], found)

    return find


def _meet(rows: DataFrame, anchors: DataFrame, find: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``find`` on every pair of a block of ``rows`` and a block of ``anchors``."""
    down, across = (-(-df.count() // size) or 1 for df, size in ((rows, ROWS), (anchors, ANCHORS)))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    rows = rows.select("*", block(down).alias("down"), every(across).alias("across"))
    anchors = anchors.toDF(*anchors.columns)  # columns of their own, as anchors are rows too
    anchors = anchors.select("*", block(across).alias("across"), every(down).alias("down"))
    return rows.groupBy("down", "across").cogroup(anchors.groupBy("down", "across")).applyInArrow(find, schema)


def _best(rows: DataFrame, keys: list[str], score: str, name: str, count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), F.col(name))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """``id, label, vector`` of the rows that take part; each component becomes ``floor(scale * x)``."""
    values = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), values.alias("vector"))
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & whole)
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    return rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")


def hard_negatives(
    vectors: DataFrame,
    anchors: str = "true",
    positives: int = 5,
    negatives: int = 5,
    share: int = 80,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Hard negatives of the rows that the condition ``anchors`` (on ``id`` and ``label``) picks.

    A score is the inner product of two vectors in whole ``scale``-ths, rounded down.  An
    anchor's ``positives`` are the best other rows with its label.  For each, the best
    ``negatives`` rows with another label follow that score no more than it and at least
    ``share`` hundredths of it.  Ties go to smaller ids; fewer rows are returned where
    there are no more.  Columns: ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.

    Rows take no part with a null id or label, or with a vector that is null or holds a
    null, NaN or infinity.  Shorter vectors count as ending in zeros.  Of rows with one id, the least
    by label and vector counts.  Other columns are ignored.
    """
    rows = materialize(integer_vectors(vectors, id_col, vector_col, label_col, scale), "integer_vectors")
    chosen = rows.where(anchors)
    near = _meet(rows, chosen, _positives(positives), "anchor_id long, positive_id long, score long")
    near = materialize(_best(near, ["anchor_id"], "score", "positive_id", positives).drop("rank"), "positives")
    asked = near.join(chosen, near["anchor_id"] == chosen["id"]).select("id", "label", "vector", "positive_id", "score")
    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    found = _best(_meet(rows, asked, _negatives(negatives, share), schema), ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
