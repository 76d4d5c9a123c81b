"""Secrets in texts: one automaton pass over all bytes, exact spans in the stretches that it finds."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tarmac.llm import text
from tarmac.llm.automaton import Automaton


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  ``pattern`` ends in a character set with its least count, as ``{6,}``.

    Matches are taken from the left, as long as they go, with any count from
    one; those that stay under the least count are dropped afterwards.  What
    ``rest`` matches right behind a match, over any length, belongs to it.
    Where the pattern fails, ``skipped`` passes over text in which it would fail
    from every later start too, so that no run is read once for each start in it.
    """

    kind: str
    pattern: str
    rest: str = ""
    skipped: str = ""

    def spans(self, value: str) -> Iterator[tuple[int, int]]:
        loose, strict = _compiled(self.pattern, self.skipped)
        for match in loose.finditer(value):
            if strict.fullmatch(value, *match.span()):
                yield match.span()

    def behind(self, data: np.ndarray, at: int, end: int) -> int:
        """How many characters from byte ``at`` on, and before ``end``, belong to a match that ends there."""
        match = _compiled_rest(self.rest).match(data, at, end) if self.rest else None
        return len(match[0].decode()) if match else 0


@cache
def _compiled(pattern: str, skipped: str) -> tuple[re.Pattern, re.Pattern]:
    loose = re.sub(r"\{\d+,\}$", "+", pattern)
    return re.compile(f"{loose}|{skipped}" if skipped else loose, re.ASCII), re.compile(pattern, re.ASCII)


@cache
def _compiled_rest(rest: str) -> re.Pattern:
    return re.compile(rest.encode())


def _key_behind_header() -> str:
    """What follows a private key's first line: all up to its END line, or else its base64 lines.

    Line breaks may be escaped, as in JSON, or have become spaces.  Lines may be
    indented or quoted.  Without an END line, only base64 that fills a line or
    is too long for a word counts as the key's.
    """
    to_end = r"[^-]*+(?:-(?!----)[^-]*+)*+-{5,}+END [A-Z ]*PRIVATE KEY(?:-(?!-{0,4}BEGIN ))*+"
    around = r"""(?:\\+[nrt]|[\s"'`,;>|#])*+"""
    next_line = rf"""[ \t"'`,;]*+(?:\\+[nr]|[\r\n]){around}"""
    fields = rf"(?:{next_line}(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
    long = r"[A-Za-z0-9+/]{40,}+=*+"
    line = r"""[A-Za-z0-9+/]++=*+(?=[ \t"'`,;]*+(?:[\\\r\n]|\Z))"""
    return rf"{to_end}|{fields}(?:{around}{long}|{next_line}{line})(?:{around}(?:{long}|{line}))*+"


RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}"""),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-{5,}", rest=_key_behind_header()),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}", skipped=r"eyJ[A-Za-z0-9_-]*"),
    Rule("personal_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
)


@cache
def _automaton(rules: tuple[Rule, ...]) -> Automaton:
    """The automaton of the rules.

    Behind a literal start any count of characters will do: that adds few
    stretches to look at, and counting runs for several rules at once would multiply states.
    """
    return Automaton([r.pattern if r.pattern[0] == "[" else re.sub(r"\{\d+,\d*\}", "+", r.pattern) for r in rules])


def find(texts: pa.Array, rules: tuple[Rule, ...] = RULES) -> Iterator[list[tuple[str, int, int]]]:
    """For each text its spans ``kind, start, end`` in characters, by start, then in the rules' order."""
    automaton = _automaton(rules)
    for _, data, offsets in text.blocks(texts, 2 << 20):
        found: list[list[tuple[str, int, int]]] = [[] for _ in offsets[1:]]
        begins, ends = automaton.find(data, offsets)
        if len(begins):
            rows = np.searchsorted(offsets, begins, "right") - 1
            characters = np.cumsum(data & 0xC0 != 0x80, dtype=np.int32) - (data & 0xC0 != 0x80)  # those before each byte
            before = characters[begins] - characters[offsets[rows]]
            for row, begin, end, shift in zip(rows.tolist(), begins.tolist(), ends.tolist(), before.tolist()):
                value = data[begin:end].tobytes().decode()
                spans = []
                for rule in rules:
                    for a, b in rule.spans(value):
                        after = np.searchsorted(characters, characters[begin] + b - 1, "right") if rule.rest else end
                        spans.append((rule.kind, a + shift, b + shift + rule.behind(data, after, offsets[row + 1])))
                found[row] += sorted(spans, key=lambda s: s[1])
        yield from found


def secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs`` its secrets: ``doc_id, found array<struct<kind,start,end>>``.

    Null and empty texts have none; repeated rows each get theirs; other columns
    are ignored.  Spans of one kind never overlap, those of two kinds may.
    """

    @arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def found(texts: pa.Array) -> pa.Array:
        rows = [[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in find(texts, rules)]
        return pa.array(rows, pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})))

    return docs.select(F.col(id_col).alias("doc_id"), found(F.col(text_col).cast("string")).alias("found"))


def redacted(column: str, mask: str = "[secret]", rules: tuple[Rule, ...] = RULES) -> F.Column:
    """The text with each run of secret characters replaced by ``mask``; a null stays null."""

    @arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        changed, values = np.zeros(len(texts), bool), []
        for row, spans in enumerate(find(texts, rules)):
            if spans:
                value, end, pieces = texts[row].as_py(), 0, []
                for _, start, stop in spans:
                    if start >= end:
                        pieces += [value[end:start], mask]
                    end = max(end, stop)
                changed[row] = True
                values.append("".join([*pieces, value[end:]]))
        # Texts without secrets stay as they are, outside Python's memory.
        return pc.replace_with_mask(texts, pa.array(changed), pa.array(values, texts.type))

    return masked(F.col(column).cast("string"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of the ``documents`` table: counts by kind, and spans as ``kind:start:end``."""
    found = secrets(spark.read.parquet(f"{tables}/documents.parquet"))
    base = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select(
        "doc_id",
        *map(count, base),
        F.sha2(joined(F.filter("found", lambda s: s.kind.isin(*base))), 256).alias("base_sha256"),
        joined("found").alias("spans"),
    )
