"""Concurrent independent writes and output locations."""

from __future__ import annotations

import threading

import pytest

from tarmac.session import checkpoint_root, output_root
from tarmac.sinks.partitions import day_leaf, run_writes


def test_run_writes_runs_every_write_then_raises_the_first_failure():
    done = []
    lock = threading.Lock()

    def ok(i):
        def write():
            with lock:
                done.append(i)

        return write

    def fail():
        raise RuntimeError("write failed")

    with pytest.raises(RuntimeError, match="write failed"):
        run_writes([ok(1), fail, ok(2), ok(3)], max_parallel=2)
    assert sorted(done) == [1, 2, 3]
    done.clear()
    run_writes([ok(4)], max_parallel=4)
    assert done == [4]


def test_locations_come_from_the_session(spark):
    import datetime as dt

    assert checkpoint_root(spark).endswith("checkpoints")
    assert output_root(spark, "flight_status_mart").endswith("/tarmac/flight_status_mart")
    assert day_leaf("s3a://b/mart/", dt.date(2025, 2, 14)) == "s3a://b/mart/month=202502/day=20250214"
