"""Hard negatives against all scores in plain Python."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tarmac.llm import negatives


def plain_negatives(rows, is_anchor):
    known = {}
    for i, v, label in rows:
        if i is None or label is None or v is None or any(x is None or not math.isfinite(x) for x in v):
            continue
        row = (label, [math.floor(256 * x) for x in v])
        known[i] = min(known.get(i, row), row)
    score = lambda a, b: sum(x * y for x, y in zip(known[a][1], known[b][1]))
    found = []
    for a in filter(is_anchor, known):
        ranked = sorted((-score(a, b), b) for b in known if b != a)
        for minus, p in [(m, b) for m, b in ranked if known[b][0] == known[a][0]][:5]:
            window = [(m, b) for m, b in ranked if known[b][0] != known[a][0] and 80 * -minus <= 100 * -m <= 100 * -minus][:5]
            found += [(a, p, k, b, -minus, -m) for k, (m, b) in enumerate(window, 1)]
    return sorted(found)


@pytest.mark.parametrize("dims", [3, 20])
def test_negatives_equal_all_scores(spark, monkeypatch, dims):
    monkeypatch.setattr(negatives, "ROWS", 60)
    monkeypatch.setattr(negatives, "ANCHORS", 20)
    draw = random.Random(dims)
    common = [draw.gauss(0, 1) for _ in range(dims)]
    vector = lambda: common if draw.random() < 0.3 else [c + draw.gauss(0, 0.8) for c in common]
    rows = [(i, vector(), draw.choice([0, 1, 1, 1, 2])) for i in range(300)]
    rows += [(300, [-x for x in common], 3), (301, common, 3), (302, [0.0] * dims, 4), (303, [0.0] * dims, 4), (304, common, 5), (305, common[:2], 1)]
    rows += [rows[0], (0, vector(), 2), (400, None, 1), (410, common, None), (None, common, 1), (420, [None, *common[1:]], 1), (430, [math.nan, *common[1:]], 1), (440, [math.inf, *common[1:]], 1), (450, [], 1)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<float>, label int, score string, rank int")
    rows = [(i, v and [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    found = negatives.hard_negatives(table, "id % 10 = 0 or id > 299")
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, lambda i: i % 10 == 0 or i > 299)
    assert negatives.hard_negatives(table.limit(0)).count() == 0


def test_index_loses_no_pair():
    draw = np.random.default_rng(4)
    rows, anchors = (np.floor(draw.standard_normal((n, 32)) * draw.uniform(1, 90, (n, 1))) for n in (500, 40))
    scores = anchors @ rows.T
    block = negatives.Block(rows)
    for quantile in (0, 0.5, 0.99, 1):
        least = np.quantile(scores, quantile, axis=1)
        found = defaultdict(float, {(a, r): s for a, r, s in zip(*(c.tolist() for c in block.at_least(anchors, least)))})
        assert found == {(a, r): scores[a, r] for a, r in zip(*(c.tolist() for c in np.nonzero(scores >= least[:, None])))}
