"""Uploads that arrive again, out of order and empty, across restarts of the stream."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from skyfare.plans.store import FareStore
from skyfare.schemas import ARRIVALS_SCHEMA
from skyfare.sources.tables import new_work_dir
from skyfare.streaming.common import drain
from skyfare.streaming.upload_stream import start_upload_stream, upload_progress
from tests.test_batch_run import boundary_lines


def _at(hour: int) -> dt.datetime:
    return dt.datetime(2025, 3, 1, hour, tzinfo=dt.timezone.utc)


# Made-up arrivals in two parts: b.csv comes again with an earlier time, empty.csv has no lines, late.csv never arrives.
PARTS = [[(3, "up/b.csv", _at(9)), (4, "up/empty.csv", _at(8))], [(7, "up/b.csv", _at(7)), (2, "up/a.csv", _at(8)), (9, "up/b.csv", _at(12))]]


@pytest.mark.parametrize("restart", [True, False])
def test_each_upload_loads_once_in_arrival_order(spark, restart):
    store = FareStore(new_work_dir(spark, "uploads"))
    lines = boundary_lines(spark, "up/a.csv").union(boundary_lines(spark, "up/b.csv")).union(boundary_lines(spark, "up/late.csv"))
    arrivals, sink = f"{store.root}/arrivals", f"{store.root}/uploads"
    for part in PARTS:
        spark.createDataFrame([(i, name, at) for i, name, at in part], ARRIVALS_SCHEMA).coalesce(1).write.mode("append").parquet(arrivals)
        if restart or part is PARTS[-1]:
            drain(start_upload_stream(spark, arrivals, lines, store, sink, f"{store.root}/_c", max_files=9))
    found = {r.file_name: tuple(r)[2:] for r in upload_progress(spark, store, sink).collect()}
    mean = Decimal("1120.00")  # 5600.01 over five facts
    assert found == {"up/b.csv": (1, 5, 5, mean), "up/a.csv": (2, 5, 10, mean), "up/empty.csv": (3, 0, 10, mean)}
    assert store.read_quarantine(spark).count() == 20
