"""The corpus pipeline's stages that score or change whole texts in Python."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from tarmac.llm import toxicity


def without_python(df, capsys) -> bool:
    """Whether reading ``df`` sends no rows to Python, in batches of whatever size its reader's session has."""
    capsys.readouterr()
    df.explain()
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan
    return "Python" not in plan and "Arrow" not in plan


def test_toxic_documents_leave_and_all_others_stay(spark, capsys):
    scorer = toxicity.train(pa.array(["fine words here", "vile words here"] * 40), np.array([0, 1] * 40), epochs=6)
    texts = [(1, "fine words here"), (1, "vile words here"), (None, "vile words here"), (None, "fine words here"), (2, "fine words here"), (2, "fine words here"), (3, "vile words here"), (3, "vile words here"), (4, None), (None, None)]
    docs = spark.createDataFrame([(*t, "x") for t in texts], "doc_id int, text string, text_key string")
    scores = docs.select("*", toxicity.toxicity(scorer, "text").alias("score")).collect()
    expected = Counter(tuple(r)[:3] for r in scores if r.score < toxicity.REJECTED_FROM)
    assert 0 < sum(expected.values()) < len(texts)
    kept = toxicity.without_toxic(docs, scorer)
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == expected
    assert without_python(kept, capsys)
