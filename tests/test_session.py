"""Storing a table hands rows to Python in small batches and leaves the session as it was."""

from __future__ import annotations

import pyarrow as pa
import pytest

from tarmac.session import BATCH_ROWS, materialize

KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.mark.parametrize("setting, most", [("10000", BATCH_ROWS), ("0", BATCH_ROWS), ("300", 300)])
def test_materialize_uses_small_batches(spark, setting, most):
    def batch_sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows]})

    before = spark.conf.get(KEY)
    spark.conf.set(KEY, setting)
    try:
        sizes = [r.rows for r in materialize(spark.range(0, 5000, 1, 1).mapInArrow(batch_sizes, "rows long"), "batch_sizes").collect()]
        assert spark.conf.get(KEY) == setting
    finally:
        spark.conf.set(KEY, before)
    assert sum(sizes) == 5000 and max(sizes) == most
