"""Operators that judge one text at a time, against plain Python versions on odd rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from conftest import tables
from tarmac.llm import quality, secret_scan, tokens, toxicity, urls
from tarmac.llm.automaton import Automaton
from tarmac.llm.gated_network import Network

# Texts made up for the tests; the credentials in them are invented too.
ODD = [
    "", None, " ", "  a  b ", "a▁ b", "a \n b", "<s> x</s>", "ＡＢ  ﬁ", "\x00 a", "tab\tb  ", "é é x",
    "don't STOP's <|endoftext|>x <|ENDOFTEXT|> a,. b,, ΣΑΣ, İ.", "x1,2. y", "one two three four five " * 40,
    "line a\nline a\n\nline b", "password = 'abcdef12' ###", "word " * 12 + "x" * 5000,
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "clash") for i, t in enumerate(ODD)] + [(None, "null id", None), (3, ODD[3], None)]
    return spark.createDataFrame(rows, "doc_id int, text string, score string")


def test_token_counts_equal_the_library_on_whole_texts(odd):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    texts = [r["text"] or "" for r in odd.collect()]
    got = tokens.token_counts(odd, path, limit=30).collect()
    assert [r["n_tokens"] for r in got] == [len(model.encode(t)) for t in texts]
    assert [r["n_bytes"] for r in got] == [len(t.encode()) for t in texts]
    assert all(r["over_limit"] == (r["n_tokens"] > 30) for r in got)
    assert tokens.token_counts(odd.limit(0), path).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_ids_equal_the_library_on_whole_texts(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [t or "" for t in ODD]
    model = Tokenizer.from_file(path)
    assert [a.tolist() for a in tokens.word_ids(path)(texts)] == [model.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_ids_of_marks_after_letters_of_any_script(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    # Normalizing splits some letters, such as U+0958, into a letter and an accent.
    texts = [f"{letter}{mark} b{letter}{mark}" for letter in "aÉßİΣжא語\u0958\u095b\ufb2a" for mark in (",", ".", "?!", "***", "'", "'s", "<", "|>")]
    model = Tokenizer.from_file(path)
    assert [a.tolist() for a in tokens.word_ids(path)(texts)] == [model.encode(t, add_special_tokens=False).ids for t in texts]


def plain_quality(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_quality_measures_and_verdicts(odd):
    got = quality.quality(odd).collect()
    assert [tuple(r)[1:7] for r in got] == [plain_quality(r["text"]) for r in odd.collect()]
    assert all(r["kept"] == (r["rejected_by"] is None) and not (r["base_failed"] and r["kept"]) for r in got)
    assert quality.quality(odd.limit(0)).count() == 0


def test_quality_verdicts_do_not_depend_on_the_order_of_rules(odd):
    kept = [[r["kept"] for r in quality.quality(odd, rules).collect()] for rules in (quality.RULES, quality.RULES[::-1])]
    assert kept[0] == kept[1]


def test_menus_are_rejected_for_their_symbols(spark):
    menu = " ".join(f"Entry{i} page{i} |" for i in range(20))  # made up for the test, as is the prose
    prose = " ".join(f"word{i}" for i in range(30)) + " R&D costs $5 #1"
    got = quality.quality(spark.createDataFrame([(1, menu), (2, prose)], "doc_id int, text string")).collect()
    assert {r["doc_id"]: r["rejected_by"] for r in got} == {1: "symbols", 2: None}


def test_rules_that_reject_more_for_less_come_first():
    slow = quality.Rule("slow", lambda m: sum(range(20_000)) < 0)
    quick = quality.Rule("quick", lambda m: True)
    texts = pa.array([" ".join(f"w{i}{j}" for i in range(20)) for j in range(20)])
    assert [r.name for r in quality.by_rejections_per_cost(texts, (slow, quick))] == ["quick", "slow"]


def plain_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assign = re.compile(r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
    found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text or "") if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
    return [(kind, a, b) for a, _, kind, b in sorted(found)]


def test_secret_spans_equal_single_patterns():
    draw = random.Random(1)
    parts = ["token", "secret", "=", ":", " ", "a", "b0f", "AKIA", "ZZZZ", "1234567890abcdef", "\n", "'", "é"]  # invented
    texts = [*ODD, "secret=token: abcdefgh", "AKIAAKIA" + "A" * 13, "ſecret=abcdefgh", "é api_key:" + " " * 3000 + "z" * 8, "f" * 5000, "é語, " * 900 + "token=abcdef1, é " + "x, " * 900 + "c0ffee" * 5 + "語"]
    texts += ["".join(draw.choices(parts, k=draw.randint(1, 60))) for _ in range(300)]
    rules = secret_scan.RULES[:3]
    assert list(secret_scan.find(pa.array(texts), rules)) == [plain_secrets(t) for t in texts]


def test_redaction_masks_secrets_only(spark):
    rows = [("a password = 'abcdef12' b",), ("clean é",), (None,), ("",)]  # an invented password
    got = spark.createDataFrame(rows, "text string").select(secret_scan.redacted("text")).collect()
    assert [r[0] for r in got] == ["a [secret]' b", "clean é", None, ""]


def private_keys():
    """Private keys made up for the test, in the forms that texts hold them."""
    draw = random.Random(4)
    lines = ["".join(draw.choices("ABCDwxyz0189+/", k=64)) for _ in range(40)] + ["Qx7/9w=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    whole = [begin, *lines, end]
    fields = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0123456789ABCDEF", ""]
    yield from (gap.join(whole) for gap in ("\n", "\r\n", "\\n", " ", "\n    ", "\n> "))
    yield '\\n" +\n  "'.join(whole)
    yield "\n".join([begin, *fields, *lines, end])
    yield "\n".join([begin, *fields, *lines])
    yield from (gap.join([begin, *lines]) for gap in ("\n", "\r\n", "\\n", "\n  "))


def test_private_keys_are_masked_to_their_end():
    keys = list(private_keys())
    texts = [f"é before {key}\nand words, after" for key in keys] + [f"{keys[0]}{keys[0]}\nwords here", "a -----BEGIN PRIVATE KEY----- line comes first"]
    found = [[(a, b) for kind, a, b in spans if kind == "private_key"] for spans in secret_scan.find(pa.array(texts))]
    size = len(keys[0])
    assert found == [[(9, 9 + len(key))] for key in keys] + [[(0, size), (size, 2 * size)], [(2, 29)]]


def test_redaction_leaves_nothing_of_a_private_key(spark):
    rows = [(f"é before {key}\nand words, after",) for key in private_keys()]
    got = spark.createDataFrame(rows, "text string").select(secret_scan.redacted("text")).distinct().collect()
    assert [r[0] for r in got] == ["é before [secret]\nand words, after"]


def test_signed_tokens_of_any_length_are_found():
    long, short = "eyJ" + "hbGci0" * 1500, "eyJzdWIiOiJh"  # invented tokens
    texts = [f"é {long}.{short} b", f"x{short}.{long}", f"{short}.eyJabc.{short}", f"{short}.{short}.{short}", "eyJ" * 300_000, f"{'eyJ' * 300_000}.{short}"]
    found = [[(a, b) for kind, a, b in spans if kind == "signed_token"] for spans in secret_scan.find(pa.array(texts))]
    assert found == [[(2, 3 + len(long + short))], [(1, 2 + len(short + long))], [], [(0, 25)], [], [(0, 900_013)]]


def test_automaton_refuses_patterns_that_multiply_states():
    with pytest.raises(ValueError):
        Automaton(["[a-f]{40,}", "[a-e]{40,}x", "[b-f]{40,}y", "[c-f]q[a-f]{40,}"])


def test_network_gradients_equal_differences():
    draw = np.random.default_rng(0)
    network = Network(3, 4)
    inputs, labels = draw.standard_normal((5, 6, 3)).astype(np.float32), np.array([0, 1, 1, 0, 1, 0])
    mask = np.ones((5, 6), np.float32)
    mask[3:, 2] = 0
    loss = lambda: np.mean(np.logaddexp(0, logits := network.logits(inputs, mask)) - labels * logits)
    found = network.gradients(inputs, mask, labels)
    for name, weights in network.weights.items():
        at = (0,) * weights.ndim
        before = weights[at]
        weights[at] = before + 0.01
        above = loss()
        weights[at] = before - 0.01
        below = loss()
        weights[at] = before
        assert abs((above - below) / 0.02 - found[name][at]) < 1e-3


def test_toxicity_on_held_out_documents(spark):
    folder = tables("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").collect()
    found = [r["predicted"] for r in rows if r["toxic"] == 1]
    wrong = [r["predicted"] for r in rows if r["toxic"] == 0]
    assert np.mean(found) > 0.85 and np.mean(wrong) < 0.05


def test_toxicity_of_odd_texts_and_without_labels(odd):
    scorer = toxicity.train(pa.array(["fine words here", "vile words here"] * 20), np.array([0, 1] * 20), epochs=2)
    scores = [r[0] for r in odd.select(toxicity.toxicity(scorer, "text")).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    unlabelled = toxicity.train(pa.array([], pa.string()), np.array([], int))
    assert all(s < 0.3 for s in unlabelled.score(pa.array(ODD)))


def test_toxicity_without_labelled_rows(spark, odd):
    scorer = toxicity.fit(odd.select("doc_id", "text").withColumn("toxic", F.lit(1)).limit(0))
    assert all(s < 0.3 for s in scorer.score(pa.array(ODD)))


def test_url_verdicts_in_a_session_that_observed_metrics(spark):
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    pages = [(1, "http://a.net/x"), (2, "http://b.org/fr/y"), (3, "http://c.com/z")]
    got = urls.verdicts(spark.createDataFrame(pages, "page_id int, url string")).collect()
    assert {r["page_id"]: r["rule"] for r in got} == {1: "net/", 2: "org/fr/", 3: None}
