"""Quality rules for documents: a short-circuit cascade ordered by rejections per cost.

Every document gets its base measures.  Documents that pass the base limits
meet further rules, and the first rule that rejects one ends its way.  A rule's
cost and the share it rejects are measured on a sample, and the rule with the
most rejections per second comes first.  The order changes the work, never the
verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import text

#: Documents that the order of the rules is measured on; verdicts don't depend on it.
SAMPLE_ROWS = 400

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_DIGITS = np.isin(np.arange(256), list(b"0123456789"))
_POINTS = np.arange(256) & 0xC0 != 0x80


@dataclass
class Measured:
    """One text as bytes, with its words and base measures."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    word_chars: int = 0
    symbols: int = 0
    repeated_lines: int = 0
    repeated_words: int = 0

    @property
    def words(self) -> int:
        return len(self.starts)

    @property
    def failed(self) -> bool:
        return self.words < 10 or 100 * self.repeated_words > 20 * self.words


@dataclass(frozen=True)
class Rule:
    """``rejects`` sees texts that passed the base limits, so each has ten words or more."""

    name: str
    rejects: Callable[[Measured], bool]


def _one_word_text(m: Measured) -> bool:
    return np.unique(m.hashes, return_counts=True)[1].max() > 0.5 * m.words


RULES = (
    Rule("symbols", lambda m: m.symbols > 0.1 * m.words),
    Rule("word_length", lambda m: not 2 <= m.word_chars / m.words <= 30),
    Rule("repeated_lines", lambda m: m.repeated_lines > 0.5 * (1 + np.count_nonzero(m.data == 10))),
    Rule("digits", lambda m: np.count_nonzero(_DIGITS[m.data]) > 0.7 * m.word_chars),
    Rule("one_word", _one_word_text),
)


def measure(texts: pa.Array) -> Iterator[Measured]:
    """The base measures of each text; a null has no words."""
    inside = text.table()
    for _, data, offsets in text.blocks(texts):
        starts, ends, places = text.words(data, offsets, inside)
        rolling = text.Rolling(data)
        hashes = rolling.ranges(starts, ends)
        windows = text.shingles(np.lib.stride_tricks.sliding_window_view(hashes, 5)) if len(hashes) >= 5 else hashes[:0]
        points = np.concatenate([[0], np.cumsum(_POINTS[data] & inside[data])])
        symbols = np.concatenate([[0], np.cumsum(_SYMBOLS[data])])
        breaks = np.flatnonzero(data == 10)
        for k, (a, b) in enumerate(zip(places[:-1], places[1:])):
            begin, end = offsets[k], offsets[k + 1]
            own = breaks[np.searchsorted(breaks, begin) : np.searchsorted(breaks, end)]
            lines, stops = np.concatenate([[begin], own + 1]), np.concatenate([own, [end]])
            filled = np.searchsorted(starts, stops) > np.searchsorted(starts, lines)
            lines = rolling.ranges(lines[filled], stops[filled])
            m = Measured(data[begin:end], starts[a:b], ends[a:b], hashes[a:b], int(points[end] - points[begin]), int(symbols[end] - symbols[begin]))
            m.repeated_lines = len(lines) - len(np.unique(lines))
            if b - a > 5:
                _, group, counts = np.unique(windows[a : b - 4], return_inverse=True, return_counts=True)
                twice = np.flatnonzero(counts[group] > 1)
                cover = np.zeros(b - a + 1, np.int64)
                cover[twice] += 1
                np.subtract.at(cover, twice + 5, 1)
                m.repeated_words = int(np.count_nonzero(np.cumsum(cover)))
            yield m


def by_rejections_per_cost(texts: pa.Array, rules: tuple[Rule, ...] = RULES) -> tuple[Rule, ...]:
    """The rules in the order that ends rejected texts soonest, by time and rejections on ``texts``."""
    passed = [m for m in measure(texts) if not m.failed]

    def worth(rule: Rule) -> float:
        began = time.perf_counter()
        rejected = sum(bool(rule.rejects(m)) for m in passed)
        return (rejected + 0.01) / (time.perf_counter() - began + 1e-9)

    return tuple(sorted(rules, key=worth, reverse=True))


def quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs`` its base measures, whether it passed, and the rule that rejected it.

    Columns: ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, rejected_by``.  Null and empty texts have
    no words and fail; repeated rows each get a verdict; other columns are
    ignored.  ``rejected_by`` is ``base``, a rule's name or null; where several
    rules would reject a text, it names the one that came first.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sample = docs.select("text").limit(SAMPLE_ROWS).toArrow()["text"].combine_chunks()
    ordered = by_rejections_per_cost(sample, rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for m in measure(batch["text"]):
                by = "base" if m.failed else next((r.name for r in ordered if r.rejects(m)), None)
                rows.append((m.words, m.word_chars, m.symbols, m.repeated_lines, m.repeated_words, m.failed, by is None, by))
            columns = [batch["doc_id"], *map(list, zip(*rows))] if rows else [batch["doc_id"], *[[]] * 8]
            kinds = [batch["doc_id"].type, *[pa.int64()] * 5, pa.bool_(), pa.bool_(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) if isinstance(c, list) else c for c, k in zip(columns, kinds)], _COLUMNS)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(judge, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in _COLUMNS[1:6]) + ", base_failed boolean, kept boolean, rejected_by string")


_COLUMNS = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by"]


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality verdicts on the ``documents`` table."""
    return quality(spark.read.parquet(f"{tables}/documents.parquet"))
