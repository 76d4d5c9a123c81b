"""Groups of near-duplicate documents: an exact Jaccard join on word shingles.

Documents link when their sets of five-word shingles have a Jaccard similarity
of at least 0.8.  The join is size-aware.  Small sets enumerate their subsets of
the sizes that a link needs, so a shared subset is a link.  Large sets scan
inverted lists.  The boundary is where enumeration starts to cost more rows.

Large sets take three steps, each on fewer rows:

1. Every set sends its ``SAMPLE`` smallest shingle hashes.  A linked set shares
   at least four fifths of its shingles, so fewer than ``_SHARED`` shared ones
   among these have a chance under 1e-10; such sets leave.
2. The remaining sets list their rarest shingles, as many as the similarity
   allows to differ, with their positions.  Positions and sizes bound the
   overlap of two sets that meet in a list.
3. In each list the least edited set is compared with all others.  That joins
   up groups of copies with one comparison per member.  Only sets that still
   belong to different groups are then compared with one another.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import text
from tarmac.llm.components import components
from tarmac.operators.core import broadcast_if_small
from tarmac.session import materialize

SAMPLE = 64
_SHARED = 28
_WHOLE = SAMPLE * 4 // 5
_LARGEST_SMALL = 16
_BROADCAST_ROWS, _BROADCAST_BYTES = 500_000, 8 << 20


def overlap_needed(a: int, b: int) -> int:
    """Shared elements that sets of these sizes need for a similarity of 0.8."""
    return -(-4 * (a + b) // 9)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, classes, samples = [], [], []
        for shingles in text.shingle_sets(batch["text"]):
            sizes.append(len(shingles))
            classes.append(np.bitwise_xor.reduce(text.mix(shingles)) + np.uint64(len(shingles)))
            samples.append(shingles[:SAMPLE].view(np.int64).copy())  # a view would keep the whole set in memory
        offsets = np.concatenate([[0], np.cumsum([len(s) for s in samples])]).astype(np.int32)
        values = np.concatenate(samples) if samples else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                batch["text_key"],
                pa.array(sizes, pa.int64()),
                pa.array(np.array(classes, np.uint64).view(np.int64), mask=np.array(sizes, int) == 0),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)),
            ],
            ["doc_id", "text_key", "size", "class", "sample"],
        )


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, shingles in enumerate(text.shingle_sets(batch["text"])):
            yield pa.RecordBatch.from_arrays(
                [batch["class"][i : i + 1], pa.array([shingles.view(np.int64)], pa.list_(pa.int64()))], ["class", "shingles"]
            )


@cache
def _partners(size: int) -> list[int]:
    return [m for m in range(max(1, size * 4 // 5), size * 5 // 4 + 1) if overlap_needed(size, m) <= min(size, m)]


@cache
def subsets(size: int) -> int:
    """Rows that a set of this size sends when it enumerates subsets."""
    return sum(comb(size, overlap_needed(size, m)) for m in _partners(size))


def _enumerate(boundary: int):
    def enumerate_subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[int, int, int, int]] = []
            for label, sample in zip(batch["class"].to_pylist(), batch["sample"]):
                items = text.mix(np.array(sample.values, np.int64).view(np.uint64))
                size = len(items)
                for m in _partners(size):
                    if min(size, m) <= boundary:
                        chosen = np.array(list(combinations(range(size), overlap_needed(size, m))))
                        keys = text.mix(items[chosen].sum(axis=1, dtype=np.uint64)).view(np.int64)
                        rows += [(label, int(k), min(size, m), max(size, m), size) for k in keys]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["class", "subset", "low", "high", "size"])

    return enumerate_subsets


def _small_links(sets: DataFrame, boundary: int) -> DataFrame:
    """Links of sets of which one has at most ``boundary`` shingles.

    A subset is listed for one pair of sizes and as long as their needed
    overlap, so each set of one size links with each of the other.
    """
    rows = sets.where(F.col("size").between(1, boundary * 5 // 4)).select("class", "sample")
    rows = rows.mapInArrow(_enumerate(boundary), "class long, subset long, low long, high long, size long")
    key = ["subset", "low", "high"]
    ends = rows.groupBy(key).agg(
        F.min(F.when(F.col("size") == F.col("low"), F.col("class"))).alias("first_low"),
        F.min(F.when(F.col("size") == F.col("high"), F.col("class"))).alias("first_high"),
        F.min("class").alias("least"),
        F.max("class").alias("most"),
    )
    ends = ends.where("least < most and first_low is not null and first_high is not null")
    other = F.when(F.col("size") == F.col("low"), F.col("first_high")).otherwise(F.col("first_low"))
    return rows.join(ends, key).select(F.col("class").alias("a"), other.alias("b")).distinct()


def _survivors(sets: DataFrame, boundary: int) -> DataFrame:
    """Classes of large sets whose sample leaves room for a link, with one document each."""
    large = sets.where(F.col("size") > boundary)
    listed = large.select("class", F.explode("sample").alias("shingle"))
    shared = listed.groupBy("shingle").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least < most")
    met = listed.join(shared.select("shingle"), "shingle").groupBy("class").agg(F.count("shingle").alias("met"))
    members = large.groupBy("class", "size").agg(F.count("size").alias("copies"), F.min(F.struct("doc_id", "text_key")).alias("one"))
    needed = F.when(F.col("size") <= _WHOLE, F.ceil(F.col("size") * 4 / 5)).otherwise(_SHARED)
    return members.join(met, "class").where(F.col("met") >= needed * F.col("copies")).select("class", "one.doc_id", "one.text_key")


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose whole sets reach the similarity."""
    first = sets.select(F.col("class").alias("a"), F.col("shingles").alias("left"))
    second = sets.select(F.col("class").alias("b"), F.col("shingles").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - shared
    return pairs.join(first, "a").join(second, "b").where(100 * shared >= 80 * union).select("a", "b")


def _meet(a_size: str, a_place: str, b_size: str, b_place: str) -> F.Column:
    """Whether two sets that first meet at these places can still share enough."""
    room = F.least(F.col(a_size) - F.col(a_place), F.col(b_size) - F.col(b_place))
    return 9 * room >= 4 * (F.col(a_size) + F.col(b_size))


def _lists(sets: DataFrame) -> DataFrame:
    """Inverted lists of each set's rarest shingles: ``shingle, class, size, place``."""
    rows = sets.select("class", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    counts = rows.groupBy("shingle").agg(F.count("class").alias("sets")).where("sets > 1")
    ranked = (
        rows.join(counts, "shingle")
        .groupBy("class", "size")
        .agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("ranked"))
        .withColumn("alone", F.col("size") - F.size("ranked"))
        .withColumn("most", F.col("size") - F.ceil(F.col("size") * 4 / 5) + 1 - F.col("alone"))
        .where("most > 0")
    )
    placed = ranked.select("class", "size", "alone", F.posexplode(F.slice("ranked", 1, F.col("most").cast("int"))))
    return placed.select(F.col("col.shingle").alias("shingle"), "class", "size", (F.col("alone") + F.col("pos")).alias("place"))


def _large_links(docs: DataFrame, sets: DataFrame, boundary: int) -> DataFrame:
    """Links that join up the groups of sets of more than ``boundary`` shingles."""
    chosen = materialize(_survivors(sets, boundary), "shingle_survivors")
    same = docs["doc_id"].eqNullSafe(chosen["doc_id"]) & (docs["text_key"] == chosen["text_key"])
    whole = docs.join(broadcast_if_small(chosen, _BROADCAST_ROWS, _BROADCAST_BYTES), same).select("class", "text")
    whole = whole.groupBy("class").agg(F.first("text").alias("text")).mapInArrow(_shingles, "class long, shingles array<long>")
    whole = materialize(whole, "shingle_sets")
    lists = materialize(_lists(whole), "shingle_lists")

    hubs = lists.groupBy("shingle").agg(F.min(F.struct(F.expr("place / size"), "class", "size", "place")).alias("hub"))
    hubs = hubs.select("shingle", F.col("hub.class").alias("b"), F.col("hub.size").alias("b_size"), F.col("hub.place").alias("b_place"))
    spokes = lists.join(hubs, "shingle").where(F.col("class") != F.col("b")).where(_meet("size", "place", "b_size", "b_place"))
    star = materialize(_verified(spokes.select(F.col("class").alias("a"), "b").distinct(), whole), "star_links")

    roots = components(star).withColumnRenamed("node", "class")
    placed = lists.join(roots, "class", "left").withColumn("root", F.coalesce("root", "class"))
    groups = placed.groupBy("shingle", "root").agg(F.count("class").alias("members"))
    bulk = groups.groupBy("shingle").agg(F.max(F.struct("members", "root")).alias("bulk"), F.count("root").alias("roots"))
    placed = placed.join(bulk.where("roots > 1").select("shingle", F.col("bulk.root").alias("bulk")), "shingle")
    left, right = placed.where("root <> bulk").alias("l"), placed.alias("r")
    apart = (F.col("l.root") != F.col("r.root")) & ((F.col("r.root") == F.col("r.bulk")) | (F.col("l.class") < F.col("r.class")))
    across = left.join(right, (F.col("l.shingle") == F.col("r.shingle")) & apart & _meet("l.size", "l.place", "r.size", "r.place"))
    across = across.select(F.col("l.class").alias("a"), F.col("r.class").alias("b")).distinct()
    return star.unionByName(_verified(across, whole))


def _boundary(sets: DataFrame) -> int:
    """The largest size at which enumerating subsets sends no more rows than inverted lists.

    Lists send each shingle to be counted and to be matched; documents beyond
    one for each set send theirs too, so the measured share of copies adds to
    the lists' cost.
    """
    seen = sets.where(F.col("size") > 0).agg(F.count("class").alias("n"), F.approx_count_distinct("class").alias("distinct")).first()
    sends = 2 + min(1.0, seen["n"] / max(1, seen["distinct"]) - 1) if seen["n"] else 2
    return max(n for n in range(1, _LARGEST_SMALL + 1) if n == 1 or subsets(n) <= sends * n)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its group: ``doc_id, text_key, n_shingles, component_id, root``.

    Words are runs without ASCII white space, A-Z count as a-z.  A text of fewer
    than five words is one shingle.  Texts without words, and nulls, have no
    shingles and link with nothing.  ``component_id`` is the smallest id that
    links lead to, the document's own included; null ids don't count for it.
    Groups can share it where ids repeat or are null; ``root`` is one group's
    alone, and null for texts without words.
    ``text_key`` is ``xxhash64`` of the text and tells repeated ids apart.
    Repeated rows stay, in one group.  Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).cast("string").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    sets = docs.mapInArrow(_sets, f"doc_id {kind}, text_key long, size long, class long, sample array<long>")
    sets = materialize(sets, "shingle_samples")
    boundary = _boundary(sets)
    links = _small_links(sets, boundary).unionByName(_large_links(docs, sets, boundary))
    roots = components(links).withColumnRenamed("node", "class")
    rows = sets.drop("sample").join(roots, "class", "left").withColumn("root", F.coalesce("root", "class"))
    least = rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return rows.join(least, "root", "left").select(
        "doc_id",
        "text_key",
        F.col("size").alias("n_shingles"),
        F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id"),
        "root",
    )


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    found = near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", "n_shingles", "component_id")


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without near duplicates: of each group the document with the smallest id stays.

    Documents without words stay, as they belong to no group.  Of repeated rows
    one stays; so does one of several documents of a group that share its
    smallest id.  A null id comes after all others.
    """
    found = materialize(near_duplicates(docs, id_col, text_col), "near_duplicates")
    kept = found.where(F.col("n_shingles") > 0).groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("kept"))
    kept = materialize(kept.select("kept.doc_id", "kept.text_key").unionByName(found.where("n_shingles = 0").select("doc_id", "text_key").distinct()), "kept_documents")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"))
    same = rows["id"].eqNullSafe(kept["doc_id"]) & (rows["key"] == kept["text_key"])
    rows = rows.join(kept, same, "left_semi").dropDuplicates(["id", "key"])
    return rows.select("row.*")
