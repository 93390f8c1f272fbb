"""Top routes replayed batch by batch against a plain reading, on made-up bookings."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from skyfare.operators.replay import contenders, replay_top_route_upserts
from skyfare.schemas import FACT_SCHEMA, KPI_ROUTE_SCHEMA


@pytest.mark.parametrize("k", [1, 3, 50])
def test_replay_equals_a_plain_reading(spark, k):
    rng = random.Random(k)
    names, rows, count, written = FACT_SCHEMA.fieldNames(), [], {}, {}
    for batch in range(1, 13):
        busy = rng.sample(range(14), 5)
        for route in busy:
            for _ in range(rng.randrange(1, 9)):
                fact = {"batch_id": f"b{batch:02}", "source_iata": f"S{route:02}", "destination_iata": "D", "ingestion_timestamp": dt.datetime(2024, 1, batch)}
                rows.append(tuple(fact.get(c) for c in names))
                count[f"S{route:02}"] = count.get(f"S{route:02}", 0) + 1
        for route in sorted(count, key=lambda r: (-count[r], r))[:k]:
            written[route] = (count[route], batch)
    found = replay_top_route_upserts(spark.createDataFrame(rows, FACT_SCHEMA), spark.createDataFrame([], KPI_ROUTE_SCHEMA), k).collect()
    assert {r.source_iata: (r.booking_count, r.written_step) for r in found} == written


def test_small_routes_are_never_laid_out(spark):
    # Made-up running counts: two big routes from the first of 100 steps on, and 500 small ones.
    spans = [(f"B{i}", "D", 1, 101, 1000 + i) for i in range(2)] + [(f"S{i:03}", "D", 1 + i % 100, 101, 3) for i in range(500)]
    rows = spark.createDataFrame(spans, "source_iata string, destination_iata string, step int, until int, booking_count long")
    assert {r.source_iata for r in contenders(rows, 100, 2).collect()} == {"B0", "B1"}
