"""Token counts and token ids of whole texts, from tokenizer files.

Both ways split texts where the tokenizer always separates them and encode each
distinct part once per task and batch: word parts repeat often, and a very long
text never reaches the tokenizer as one string.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tarmac.llm import text

#: Distinct parts that a task remembers before it starts afresh.
REMEMBERED = 600_000


class Remembered(dict):
    """Encoded parts of texts; ``learn`` encodes those that are new, in one batch."""

    def __init__(self, encode: Callable[[list[str]], list], most: int = REMEMBERED):
        super().__init__()
        self.encode, self.most = encode, most

    def learn(self, parts: Iterable[str]) -> None:
        if len(self) > self.most:
            self.clear()
        new = [p for p in parts if p not in self]
        self.update(zip(new, self.encode(new)))


def balanced(texts: pa.Array, most: int = 1 << 20) -> Iterator[list[str]]:
    """The texts in order, in batches of about ``most`` bytes; a null is an empty text."""
    for first, _, offsets in text.blocks(texts, most):
        yield [t or "" for t in texts.slice(first, len(offsets) - 1).to_pylist()]


# A lone space between other characters; the model writes a space as U+2581, so that counts as one.
_SAFE = re.compile("(?<=[^ ▁]) (?=[^ ▁])")


def _parts(value: str) -> list[str]:
    if "  " in value or "▁" in value or value[:1] == " " or value[-1:] == " ":
        return _SAFE.split(value)
    return value.split(" ")


@cache
def _piece_counter(path: str) -> tuple[Callable[[str], list[str]], Remembered]:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    # Parts are safe if no piece crosses from a word into a space and each part gets the space it lost.
    safe = not any("▁" in p.lstrip("▁") for p in pieces) and model.encode("a b") == model.encode("a") + model.encode("b")
    return _parts if safe else lambda value: [value], Remembered(lambda new: [len(ids) for ids in model.encode(new, num_threads=1)])


def count_tokens(column: str, model: str) -> F.Column:
    """Tokens of each text under a ``sentencepiece`` model file; an empty or null text has none."""

    @arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        split, known = _piece_counter(model)
        for texts in batches:
            counts: list[int] = []
            for batch in balanced(texts):
                parts = [split(t) for t in batch]
                known.learn(set().union(*parts))
                counts += [sum(map(known.__getitem__, p)) for p in parts]
            yield pa.array(counts, pa.int64())

    return counted(F.col(column).cast("string"))


def token_counts(docs: DataFrame, model: str, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``model`` is the path of a ``sentencepiece`` model that every executor can
    open.  Nothing is shuffled: tasks get texts as the scan deals them out, by
    bytes, and return counts only.  Null and empty texts have 0 bytes and tokens;
    repeated rows each get theirs; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows = rows.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count_tokens("text", model).alias("n_tokens"))
    return rows.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of the ``documents`` table under the piece model in ``TOKENIZER_DIR``."""
    return token_counts(spark.read.parquet(f"{tables}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


# Marks that many tokenizers separate from a word before them. Apostrophes may belong to it; < and | may begin a special token.
_MARKS = "!\"#$%&()*+,-./:;=?@[]^_`{}~"
# Latin, Greek and Cyrillic letters that stay letters when normalized; others can end in an accent, which joins the marks.
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏΑ-ΡΣ-ώЀ-ҁҊ-ԯ"


@cache
def word_ids(path: str) -> Callable[[list[str]], list[np.ndarray]]:
    """A function from texts to their ids under a ``tokenizers`` file, without added special tokens.

    Where the tokenizer drops white space, words are encoded apart from each other,
    and each distinct word of a call is looked up once.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path)
    encode = lambda texts: [np.array(e.ids, np.uint32) for e in model.encode_batch_fast(texts, add_special_tokens=False)]
    apart, one, other, blank, upper = encode(["a b\nc", "a", "b", " \n", "A"])
    if len(blank) or apart.tolist() != [*one, *other, *encode(["c"])[0]]:
        return encode
    one_case = upper.tolist() == one.tolist()
    marks = "".join(m for m in _MARKS if encode(["a" + m])[0].tolist() == [*one, *encode([m])[0]])
    marked = rf"([{_LETTERS}])([{re.escape(marks)}]+)( |$)" if marks else None

    def encode_words(words: list[str]) -> list[bytes]:
        """Letters-only words go in one text; each of them is one word of the encoding."""
        plain = [w for w in words if w.lower().isalpha()]
        result = {}
        if plain:
            whole = model.encode(" ".join(plain), add_special_tokens=False)
            places = np.flatnonzero(np.diff(np.array(whole.word_ids, np.int64), prepend=-1))
            if len(places) == len(plain):
                ids = np.array(whole.ids, np.uint32).tobytes()
                ends = [*(4 * places[1:]).tolist(), len(ids)]
                result = {w: ids[a:b] for w, a, b in zip(plain, (4 * places).tolist(), ends)}
        rest = [w for w in words if w not in result]
        result |= zip(rest, (ids.tobytes() for ids in encode(rest)))
        return [result[w] for w in words]

    known = Remembered(encode_words, 400_000)

    def words_of(texts: list[str]) -> pa.ListArray:
        """The texts' words, marks at their ends apart."""
        spaced = pc.replace_substring(pa.array(texts, pa.string()), "\n", " ")
        return pc.split_pattern(pc.replace_substring_regex(spaced, marked, r"\1 \2\3") if marked else spaced, " ")

    def ids(texts: list[str]) -> list[np.ndarray]:
        if not texts:
            return []
        parts = words_of(texts)
        words = parts.flatten()
        if one_case:
            # Special tokens are found by their case, and other letters' case can decide how accents join them.
            plain = pc.and_not(pc.string_is_ascii(words), pc.match_substring(words, "<"))
            words = pc.if_else(plain, pc.ascii_lower(words), words)
        words = words.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        known.learn(distinct)
        found = pa.array([known[w] for w in distinct], pa.large_binary()).take(words.indices)
        _, offsets, every = found.buffers()
        bounds = np.frombuffer(offsets, np.int64)[parts.offsets.to_numpy()] // 4
        return np.split(np.frombuffer(every, np.uint32, bounds[-1]), bounds[1:-1])

    return ids
