"""End-to-end runs of the fare job on a small boundary upload, reruns,
second batches and the quality gate."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from skyfare.plans.store import FareStore
from skyfare.schemas import CSV_LINES_SCHEMA
from skyfare.sources.tables import new_work_dir

RUN_TS = dt.datetime(2025, 3, 4, 6, 0, tzinfo=dt.timezone.utc)
HEADER = (
    "Airline,Source,Source Name,Destination,Destination Name,Departure Date & Time,"
    "Arrival Date & Time,Duration (hrs),Stopovers,Aircraft Type,Class,Booking Source,"
    "Base Fare (BDT),Tax & Surcharge (BDT),Total Fare (BDT),Seasonality,Days Before Departure"
)
COLS = [
    "airline", "source", "source_name", "destination", "destination_name", "dep", "arr",
    "duration", "stopovers", "aircraft", "class", "booking", "base", "tax", "total",
    "season", "days",
]
BASE = {
    "airline": "Alpha Air", "source": "DAC", "source_name": '"Dhaka, Bangladesh"',
    "destination": "CXB", "destination_name": '"Coast ""Intl"""', "dep": "2025-03-01 10:00:00",
    "arr": "2025-03-01 11:00:00", "duration": "1.0", "stopovers": "Direct", "aircraft": "Jet A",
    "class": "Economy", "booking": "Web", "base": "1000", "tax": "150", "total": "1150",
    "season": "Regular", "days": "10",
}
# Made-up fare rows, each touching one side of a quality rule.
CHANGES = [
    {},
    {"total": "9999", "season": "Eid"},
    {"airline": "Beta Air", "tax": "0", "total": "1000", "duration": "40", "days": "365",
     "season": "Winter Holidays"},
    {"airline": "Beta Air", "destination": "CGP", "base": "1000.005", "duration": "40.004",
     "days": "0"},
    {"season": "eid"},
    {"airline": "NA"},
    {"base": "0.004"},
    {"tax": "-0.01"},
    {"duration": "0"},
    {"duration": "40.01"},
    {"days": "-1"},
    {"days": "366"},
    {"arr": "2025-03-01 10:00:00"},
    {"total": "", "base": "-5", "duration": "41", "days": "400", "arr": "2025-03-01 09:00:00"},
    {"dep": "not-a-date"},
]


def boundary_lines(spark, name="uploads/boundary.csv", shuffle=False):
    rows = [{**BASE, **c} for c in CHANGES]
    order = list(range(len(COLS)))
    if shuffle:
        order = order[::-1]
    header = HEADER.split(",")
    text = [",".join(header[i] for i in order)]
    text += [",".join(r[COLS[i]] for i in order) for r in rows]
    return spark.createDataFrame(
        [(name, i + 1, t) for i, t in enumerate(text)], CSV_LINES_SCHEMA
    )


@pytest.fixture()
def store(spark):
    return FareStore(new_work_dir(spark, "test"))


def test_missing_table_folder_raises(spark, tmp_path):
    from skyfare.sources.tables import InputMissingError, named_table

    with pytest.raises(InputMissingError):
        named_table(spark, str(tmp_path / "absent"), "fact_fares")
