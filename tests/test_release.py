"""Quarantined records: history over runs, and release after correction, once."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from skyfare.plans import release_jobs
from skyfare.plans.release import quarantine_history, release_quarantined
from skyfare.schemas import QUARANTINE_RUNS_SCHEMA
from tests.compare import assert_same

FIRST, SECOND = (dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc) for day in (1, 2))
FARE = {
    "airline": "A", "source": "X", "destination": "Y", "departure_date_time": dt.datetime(2024, 5, 1, 8), "arrival_date_time": dt.datetime(2024, 5, 1, 9),
    "duration_hrs": Decimal("1.00"), "stopovers": "Direct", "class": "Economy", "base_fare_bdt": Decimal("100.00"), "tax_surcharge_bdt": Decimal("5.00"),
    "total_fare_bdt": Decimal("105.00"), "seasonality": "Regular", "days_before_departure": 3, "file_name": "f.csv",
}
# Made-up rejected rows: id, batch, row number in the file, run, corrected or still without an airline.
ROWS = [
    (1, "b", 1, FIRST, False), (2, "b", 2, FIRST, True),  # the second run accepted row 2
    (3, "b", 1, SECOND, False), (4, "b", 1, SECOND, True),  # written twice in one run, the later one corrected
    (5, "b", 3, SECOND, False), (6, "old", 1, None, True),
]


def _rows(spark, rows):
    names = QUARANTINE_RUNS_SCHEMA.fieldNames()
    values = [{**FARE, "id": i, "batch_id": b, "source_row_number": n, "quarantine_timestamp": at, **({} if fine else {"airline": None})}
              for i, b, n, at, fine in rows]
    return spark.createDataFrame([tuple(v.get(c) for c in names) for v in values], QUARANTINE_RUNS_SCHEMA)


def test_history_matches_sql(spark, sf01, odd):
    for folder in (sf01, odd):
        assert assert_same(release_jobs.quarantine_history(spark, folder), release_jobs.QUARANTINE_HISTORY_SQL, folder)


def test_history_of_runs(spark):
    found = {(r.batch_id, r.source_row_number): (r.runs, r.still_quarantined) for r in quarantine_history(_rows(spark, ROWS)).collect()}
    assert found == {("b", 1): (2, True), ("b", 2): (1, False), ("b", 3): (1, True), ("old", 1): (0, True)}
