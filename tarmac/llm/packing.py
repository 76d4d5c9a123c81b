"""Packing of tokenized documents into sequences: a grouping genetic algorithm on islands.

Pieces are dealt out over islands of bounded size.  On each, a few packings
evolve: a child takes whole well-filled sequences from one parent, the other
parent's sequences that hold the same pieces break up, and the pieces set free
go where they fit best.  Between two rounds each island's fullest sequences
migrate to the next island, as patterns of lengths.  What is left in poorly
filled sequences then meets once more, across islands.
"""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.tokens import balanced, word_ids
from tarmac.session import materialize

CAPACITY = 2048
ISLAND = 5_000
_POPULATION, _CHILDREN, _MIGRANTS = 3, 6, 200
_WELL_FILLED = 0.98

_PIECE = "piece int, start long, length long, ids_crc32 long"
_PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


def pieces(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Each document's ids, then ``end_id``, as pieces of at most ``capacity``: ``doc_id, piece, start, length, ids_crc32``.

    ``with_ids`` adds the ids themselves.  A null or empty text is ``end_id`` alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(tokenizer)
        for batch in batches:
            row = 0
            for texts in balanced(batch["text"]):
                owners, rows, ids = [], [], []
                for found in encode(texts):
                    whole = np.append(found, np.uint32(end_id)).astype("<u4")
                    for k, start in enumerate(range(0, len(whole), capacity)):
                        part = whole[start : start + capacity]
                        owners.append(row)
                        rows.append((k, start, len(part), zlib.crc32(part.tobytes())))
                        ids.append(part.astype(np.int32))
                    row += 1
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
                columns = [batch["doc_id"].take(pa.array(owners, pa.int64())), *[pa.array(c, k) for c, k in zip(zip(*rows), kinds)]]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.list_(pa.int32()))] if with_ids else columns, _PIECE_COLUMNS + ["ids"] * with_ids)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, {_PIECE}" + ", ids array<int>" * with_ids)


class Packing:
    """One packing of the pieces with these lengths; ``bins`` maps a number to its pieces."""

    def __init__(self, lengths: list[int], capacity: int, bins: list[list[int]] = []):
        self.lengths, self.capacity = lengths, capacity
        self.bins: dict[int, list[int]] = dict(enumerate(bins))
        self.room = {b: capacity - sum(lengths[i] for i in own) for b, own in self.bins.items()}

    def best_fit(self, loose: list[int]) -> Packing:
        """Put the loose pieces, longest first, where the least room remains."""
        by_room: dict[int, list[int]] = defaultdict(list)
        rooms = 0  # bit r is set where a sequence has room r
        for b, r in self.room.items():
            by_room[r].append(b)
            rooms |= 1 << r
        following = max(self.bins, default=-1) + 1
        for i in sorted(loose, key=lambda i: -self.lengths[i]):
            length = self.lengths[i]
            fitting = rooms >> length
            if fitting:
                r = length + (fitting & -fitting).bit_length() - 1
                b = by_room[r].pop()
                if not by_room[r]:
                    rooms ^= 1 << r
            else:
                b, r = following, self.capacity
                self.bins[b] = []
                following += 1
            self.bins[b].append(i)
            self.room[b] = r - length
            by_room[r - length].append(b)
            rooms |= 1 << (r - length)
        return self

    def worth(self) -> float:
        """Fewer sequences first, then fuller ones: the mean of the squared fill."""
        return sum((1 - r / self.capacity) ** 2 for r in self.room.values()) / max(1, len(self.room))

    def child(self, other: Packing, draw: random.Random) -> Packing:
        """``other``'s well-filled sequences, in part, and what they leave of this packing."""
        full = [b for b, r in other.room.items() if r <= (1 - _WELL_FILLED) * self.capacity]
        return self.with_bins([other.bins[b] for b in draw.sample(full, len(full) // 3)], draw)

    def with_bins(self, injected: list[list[int]], draw: random.Random) -> Packing:
        taken = {i for own in injected for i in own}
        whole, loose = list(injected), []
        for b, own in self.bins.items():
            if taken.isdisjoint(own) and (self.room[b] <= (1 - _WELL_FILLED) * self.capacity or draw.random() < 0.5):
                whole.append(own)
            else:
                loose += [i for i in own if i not in taken]
        return Packing(self.lengths, self.capacity, [list(b) for b in whole]).best_fit(loose)


def evolve(lengths: list[int], capacity: int, seed: int, start: list[list[int]] | None = None, patterns: list[list[int]] = []) -> list[list[int]]:
    """The best packing found, fullest sequences first.

    Starts from ``start``, or from best fit; ``patterns`` are lengths of full
    sequences from elsewhere, which join in as far as pieces of these lengths exist.
    """
    draw = random.Random(seed)
    first = Packing(lengths, capacity, start) if start else Packing(lengths, capacity).best_fit(range(len(lengths)))
    least = -(-sum(lengths) // capacity)
    population = [first]
    if patterns:
        free: dict[int, list[int]] = defaultdict(list)
        for i, n in enumerate(lengths):
            free[n].append(i)
        injected = []
        for pattern in patterns:
            if all(len(free[n]) >= pattern.count(n) for n in set(pattern)):
                injected.append([free[n].pop() for n in pattern])
        population.append(first.with_bins(injected, draw))
    while len(population) < _POPULATION:
        population.append(first.with_bins([], draw))
    for _ in range(_CHILDREN):
        population.sort(key=lambda p: (len(p.bins), -p.worth()))
        if len(population[0].bins) == least:
            break
        one, other = draw.sample(population, 2)
        population[-1] = min(population[-1], one.child(other, draw), key=lambda p: (len(p.bins), -p.worth()))
    best = min(population, key=lambda p: (len(p.bins), -p.worth()))
    return [best.bins[b] for b in sorted(best.bins, key=best.room.__getitem__)]


def _placed(rows: pa.Table, bins: list[list[int]]) -> pa.Table:
    """The pieces in their sequences' order, with the sequence, the place in it and the room it has left."""
    rows = rows.take(pa.array([i for own in bins for i in own], pa.int64()))
    lengths = rows["length"].to_numpy()
    numbers = np.repeat(np.arange(len(bins)), [len(own) for own in bins])
    ends = np.cumsum(lengths)
    filled = np.bincount(numbers, lengths, len(bins)).astype(np.int64)
    before = np.cumsum(filled) - filled
    found = {"bin": numbers, "offset": ends - lengths - before[numbers], "room": CAPACITY - filled[numbers]}
    rows = rows.select([c for c in rows.column_names if c not in found])
    for name, values in found.items():
        rows = rows.append_column(name, pa.array(values, pa.int64()))
    return rows


def pack(cut: DataFrame, id_kind: str) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``CAPACITY``; every piece gets one place."""
    schema = f"doc_id {id_kind}, {_PIECE}, number long, island long, bin long, offset long, room long"

    def settle(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return _placed(rows, evolve(rows["length"].to_pylist(), CAPACITY, key[0].as_py()))

    def resettle(key: tuple[pa.Scalar, ...], rows: pa.Table, migrants: pa.Table) -> pa.Table:
        start: dict[int, list[int]] = defaultdict(list)
        for i, b in enumerate(rows["bin"].to_pylist()):
            start[b].append(i)
        return _placed(rows, evolve(rows["length"].to_pylist(), CAPACITY, key[0].as_py(), list(start.values()), migrants["pattern"].to_pylist()))

    def islands(rows: DataFrame) -> int:
        return -(-rows.count() // ISLAND) or 1

    numbered = materialize(cut.withColumn("number", F.monotonically_increasing_id()), "pieces")
    count = islands(numbered)
    dealt = numbered.withColumn("island", F.pmod(F.xxhash64("number"), F.lit(count)))
    first = materialize(dealt.groupBy("island").applyInArrow(settle, schema), "first_packing")
    full = first.where((F.col("room") == 0) & (F.col("bin") < _MIGRANTS)).groupBy("island", "bin").agg(F.collect_list("length").alias("pattern"))
    moved = full.select(((F.col("island") + 1) % count).alias("island"), "pattern")
    second = first.groupBy("island").cogroup(moved.groupBy("island")).applyInArrow(resettle, schema)
    second = materialize(second, "second_packing")
    loose = second.where(F.col("room") > (1 - _WELL_FILLED) * CAPACITY)
    again = islands(loose)
    last = loose.withColumn("island", count + F.pmod(F.xxhash64("number"), F.lit(again))).groupBy("island").applyInArrow(settle, schema)
    placed = second.where(F.col("room") <= (1 - _WELL_FILLED) * CAPACITY).unionByName(last)
    return placed.select(*_PIECE_COLUMNS, (F.col("island") * (1 << 32) + F.col("bin")).alias("sequence_id"), "offset")


def packed(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All of ``docs`` in sequences of at most ``CAPACITY`` tokens, one row for each piece.

    Columns: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    ``tokenizer`` is a ``tokenizers`` file that every executor can open.  Only
    documents longer than a sequence are cut.  Null and empty texts are one
    token; repeated rows are packed each; other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return pack(pieces(docs, tokenizer), docs.schema["doc_id"].dataType.simpleString())


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ``documents`` table in sequences, by the word tokenizer in ``TOKENIZER_DIR``."""
    return packed(spark.read.parquet(f"{tables}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
