"""Operators over whole tables, against plain Python versions on odd rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tarmac.llm import decontaminate, jaccard, packing, repeats, urls, warc
from tarmac.llm.components import components
from tarmac.session import fresh_checkpoint

SCHEMA = "doc_id int, text string, class string, start string"  # the last two clash with inner names


def frame(spark, rows):
    return spark.createDataFrame([(*r, None, "x") for r in rows], SCHEMA)


def plain_removal(rows, length=repeats.LENGTH):
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(b[a : a + length] for _, b in data for a in range(len(b) - length + 1))
    for i, b in data:
        gone = np.zeros(len(b), bool)
        for a in range(len(b) - length + 1):
            if seen[b[a : a + length]] > 1:
                gone[a : a + length] = True
        kept = bytes(x for x, g in zip(b, gone) if not g)
        spans = int(np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1))
        yield i, len(b), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()


def test_repeated_passages_go_to_the_byte(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdefgé", k=draw.randint(1, 9)))
    passage = " ".join(word() for _ in range(80))
    rows = [(1, "a" * 1000), (2, None), (None, "é" * 150), (3, "x" * 199), (3, "x" * 200), (4, "x" * 200), (5, "b" * 200)]
    rows += [(6, "q" * 50 + "ab" * 120)] * 2 + [(7, ""), (8, passage), (8, passage[:150])]
    for i in range(30):
        a = draw.randint(0, 200)
        rows.append((10 + i, " ".join(word() for _ in range(40)) + passage[a : a + draw.randint(150, 260)] + word() * 20))
    got = repeats.without_repeats(frame(spark, rows)).drop("kept").collect()
    assert Counter(map(tuple, got)) == Counter(plain_removal(rows))
    assert repeats.without_repeats(frame(spark, rows).limit(0)).count() == 0


def plain_components(rows):
    """For each row its shingles and its group's number."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    return sets, group


def plain_groups(rows):
    sets, group = plain_components(rows)
    least = defaultdict(list)
    for g, (i, _) in zip(group, rows):
        if i is not None:
            least[g].append(i)
    return [(i, len(s), min(least[g], default=None)) for (i, _), s, g in zip(rows, sets, group)]


def near_rows():
    draw = random.Random(5)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a b"), (5, "A  b"), (6, "a b c"), (None, "a b"), (4, "other words"), (7, "x y z u v"), (8, "x y z u v w")]
    for k, n in enumerate([6, 7, 8, 9, 10, 12, 14, 18, 25, 40, 60, 90, 200]):
        base = [f"w{draw.randint(0, 10**6)}" for _ in range(n)]
        for c in range(14):
            copy = list(base)
            for _ in range(draw.randint(0, 1 + n // 40)):
                copy[draw.choice([0, n - 1, draw.randrange(n)])] = f"e{draw.randint(0, 10**6)}"
            copy = copy[draw.randint(0, 1) :] + [f"t{draw.randint(0, 99)}"] * draw.randint(0, 1)
            rows.append((100 * (k + 1) + c, " ".join(copy)))
    return rows


def test_near_duplicate_groups_equal_all_pairs(spark):
    rows = near_rows()
    got = jaccard.near_duplicates(frame(spark, rows)).drop("text_key", "root").collect()
    assert Counter(map(tuple, got)) == Counter(plain_groups(rows))


def test_one_document_of_each_group_stays(spark):
    rows = near_rows() + [(100, near_rows()[10][1])] * 2
    rows += [(None, f"text {i} without an id") for i in range(5)] + [(None, "text 0 WITHOUT an id"), (9, "one text"), (9, "unrelated words")]
    kept = jaccard.one_of_each_group(frame(spark, rows))
    sets, group = plain_components(rows)
    group_of = {row: g for row, g, own in zip(rows, group, sets) if own}
    least = {g: min((i for (i, _), h in group_of.items() if h == g and i is not None), default=None) for g in group_of.values()}
    full = [(r["doc_id"], r["text"]) for r in kept.collect() if (r["text"] or "").strip()]
    assert Counter((group_of[row], row[0]) for row in full) == Counter(least.items()) and kept.columns == ["doc_id", "text", "class", "start"]
    assert jaccard.one_of_each_group(kept.limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 140)}, 201: 200, 202: 200}


def plain_contamination(rows, items, span=decontaminate.SPAN):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    passages = defaultdict(set)
    for i, t in items:
        w = words(t)
        n = min(span, len(w))
        for a in range(len(w) - n + 1 if w else 0):
            passages[tuple(w[a : a + n])].add(i)
    for i, t in rows:
        w, hit, found = words(t), set(), set()
        for n in {len(p) for p in passages}:
            for a in range(len(w) - n + 1):
                if own := passages.get(tuple(w[a : a + n])):
                    hit |= set(range(a, a + n))
                    found |= own
        if hit:
            yield i, len(hit), tuple(sorted(found))


def test_benchmark_passages_equal_a_plain_search(spark):
    count = " ".join(map(str, range(100)))
    rows = [(1, None), (2, ""), (3, "A b c"), (None, "x a b c y a,b,c"), (4, "a b"), (4, count[:90]), (5, "é " + count[60:200]), (5, "é " + count[60:200])]
    items = [(10, "a b c"), (9, None), (9, count[20:160]), (11, "!"), (12, "a b c")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    docs = frame(spark, rows)
    got = [(r["doc_id"], r["n_hit"], tuple(sorted(r["items"]))) for r in decontaminate.contamination(docs, benchmark).collect()]
    wanted = set(plain_contamination(rows, items))
    assert len(got) == len(set(got)) and set(got) == wanted
    kept = decontaminate.without_contaminated(docs, benchmark).collect()
    assert Counter((r["doc_id"], r["text"]) for r in kept) == Counter([(1, None), (2, ""), (4, "a b")])
    assert decontaminate.contamination(docs, benchmark.limit(0)).count() == 0


def test_url_rules_and_model(spark):
    rows = [(1, None), (2, "x"), (2, "HTTP://A.Example.NET/en/x?q=://b.org/"), (3, "x://net?/"), (3, "x://xnet/"), (4, "://NET/"), (5, "a://b.org/fr/#"), (5, "a://b.example.com/de/")]
    got = urls.verdicts(spark.createDataFrame([(*r, "x") for r in rows], "page_id int, url string, host string")).collect()
    assert [(r["host"], r["path"], r["rule"]) for r in got] == [
        ("", "", None), ("", "", None), ("a.example.net", "/en/x", "example.net/en/"), ("net", "", None),
        ("xnet", "/", None), ("net", "/", "net/"), ("b.org", "/fr/", "org/fr/"), ("b.example.com", "/de/", "example.com/de/"),
    ]
    assert {r["verdict"] for r in got} <= {"allow", "block"}
    assert urls.verdicts(spark.createDataFrame([], "page_id int, url string")).count() == 0


def test_url_model_on_held_out_urls(spark):
    rows = [(f"{'shop' if i % 2 else 'news'}{i}.example", f"/{i}", float(i % 2)) for i in range(200)]
    known, new = (spark.createDataFrame(part, "host string, path string, blocked double") for part in (rows[:150], rows[150:]))
    judged = urls.train(known).transform(urls._grams(new)).collect()
    assert np.mean([r["prediction"] == r["blocked"] for r in judged]) > 0.95


def test_archives_round_trip(spark):
    rows = [(1, "u", None), (2, None, ""), (None, "u\n x", "é"), (3, "u", "z"), (3, "u", "z"), (4, "u", "z"), (5, "u", "a\r\n\r\nWARC/1.1\r\n")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    folder = fresh_checkpoint(spark, "archives_test")
    got = warc.read_archives(warc.write_archives(pages, folder), folder, "int").collect()
    first = {None: 1, "": 1, "é": None, "z": 3, rows[-1][2]: 5}
    wanted = Counter()
    for i, _, html in rows:
        data = (html or "").encode()
        refers_to = None if first[html] == i else first[html]
        code = base64.b32encode(hashlib.sha1(data).digest()).decode()
        wanted[i, len(data), code, "response" if refers_to is None else "revisit", refers_to, None if refers_to else data.decode()] += 1
    assert Counter((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"], r["html"]) for r in got) == wanted
    empty = fresh_checkpoint(spark, "archives_test")
    assert warc.read_archives(warc.write_archives(pages.limit(0), empty), empty, "int").count() == 0


def test_each_member_of_a_normalised_archive_stands_alone():
    records = [warc.record(str(i), None, b"x" * i, None) for i in range(5)]
    target, index = io.BytesIO(), io.BytesIO()
    assert warc.normalise(io.BytesIO(gzip.compress(b"".join(records))), target, index) == 5
    places = [tuple(map(int, line.split())) for line in index.getvalue().splitlines()]
    assert [gzip.decompress(target.getvalue()[a : a + n]) for a, n in places] == records


@pytest.mark.parametrize("count", [0, 1, 400])
def test_packing_places_every_piece_once(spark, count):
    from tokenizers import Tokenizer

    draw = random.Random(count)
    rows = [(i if i % 7 else None, " ".join(draw.choices(["word", "other,", "é", "x1"], k=int(draw.paretovariate(0.7) * 20) % 6000))) for i in range(count)]
    rows += [(3, None), (3, "")] * (count > 1)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    got = packing.packed(frame(spark, rows), path).collect()
    model, wanted = Tokenizer.from_file(path), Counter()
    for i, text in rows:
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for k, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start : start + 2048]
            wanted[i, k, start, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter(tuple(r)[:5] for r in got) == wanted
    sequences = defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(places)])
        assert [a for a, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 2048
    least = -(-sum(r["length"] for r in got) // 2048)
    assert len(sequences) <= least * 1.02 + 1


def test_evolution_never_needs_more_sequences_than_best_fit():
    draw = random.Random(2)
    lengths = [draw.randint(300, 1100) for _ in range(600)]
    first = packing.Packing(lengths, 2048).best_fit(range(len(lengths)))
    evolved = packing.evolve(lengths, 2048, seed=1, patterns=[[1024, 1024], [700, 700, 648]])
    assert sorted(i for own in evolved for i in own) == list(range(600))
    assert len(evolved) <= len(first.bins) and all(sum(lengths[i] for i in own) <= 2048 for own in evolved)
