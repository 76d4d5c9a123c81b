"""The filter audit against a plain replay of every order."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from tarmac.llm import filter_audit

SCHEMA = "doc_id int, text string, source string, part string, good string"  # the last two clash with inner names


def plain_audit(rows, labels):
    texts = [t or "" for _, t, _ in rows]
    faults = []
    for (i, _, _), text in zip(rows, texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        faults.append(
            {
                "A": len(words) < 200,
                "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                "D": bool(re.search(r"[#$%&*|]", text)),
                "E": any(t == text and i is not None and j is not None and j < i for (j, _, _), t in zip(rows, texts)),
            }
        )
    good = {i for i, q, _ in labels if q == 1}
    toxic = {i for i, _, x in labels if x == 1}
    found = {}
    shapley = Counter()
    for order in permutations("ABCDE"):
        for part in {s or "" for _, _, s in rows}:
            alive = [k for k, (_, _, s) in enumerate(rows) if (s or "") == part]
            whole = list(alive)
            for step, f in enumerate(order, 1):
                removed = [k for k in alive if faults[k][f]]
                redundant = [k for k in whole if k not in alive and faults[k][f]]
                alive = [k for k in alive if not faults[k][f]]
                alone = [k for k in whole if faults[k][f] and sum(faults[k].values()) == 1]
                lost = [sum(rows[k][0] in marked for k in removed) for marked in (good, toxic)]
                found[part, "".join(order), step] = [len(alive), len(removed), len(redundant), len(alone), *lost]
                shapley[part, f] += len(removed)
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def test_audit_equals_a_replay_of_every_order(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdefghijklmnoé", k=5))
    long = " ".join(word() for _ in range(230))
    texts = [None, "", "short", "Short # text", long, long + " |", "SHOUT " * 250, "a\x0bb\x85c\xa0d " * 60, long.upper(), "\n".join([long] * 3)]
    rows = [(i, draw.choice(texts), draw.choice(["web", "books", None, ""])) for i in range(60)]
    rows += [rows[3], (None, long, "web"), (None, long, "web"), (7, "short", "books")]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 70, 2)] + [(4, 1, 1), (None, 1, 1)]
    docs = spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA)
    marks = spark.createDataFrame(labels, "doc_id int, quality int, toxic int")
    found = filter_audit.filter_audit(docs, marks).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == plain_audit(rows, labels)
    assert len(found) == 600 * 3
    assert filter_audit.filter_audit(docs.limit(0), marks).count() == 0


def test_words_are_counted_alike_in_chunks(monkeypatch):
    text = (" ".join(str(k % 700) for k in range(5000)) + "\x0b\n x").encode()
    whole = filter_audit.own_faults(text)
    monkeypatch.setattr(filter_audit, "_CHUNK", 64)
    assert filter_audit.own_faults(text) == whole
    assert b"".join(filter_audit._chunks(text)) == text


def test_sums_of_many_documents_stay_apart():
    n = 1 << 62
    fields = filter_audit.unpacked(n * filter_audit.packed(0b00011, True, False) + filter_audit.packed(0, False, False))
    first = dict(zip(filter_audit.COUNTERS, fields[0, 0].tolist()))
    assert first == {"kept": 1, "removed": n, "redundant": 0, "unique_fails": 0, "good_lost": n, "toxic_lost": 0}
