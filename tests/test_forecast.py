"""Booking forecasts against last year's months, on made-up seasonal routes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from skyfare.operators.forecast import forecast_bookings

FACTS = "source_iata string, destination_iata string, departure_year int, departure_month int"


def test_forecast_beats_the_same_month_last_year(spark):
    rng = np.random.default_rng(5)
    season = 1 + 0.5 * np.sin(np.arange(12) / 12 * 2 * np.pi)
    rows, held = [], {}
    for route in range(12):
        growth = rng.uniform(0.97, 1.04)
        for month in range(54):
            expected = (20 + 15 * route) * growth**month * season[month % 12]
            n = int(rng.poisson(expected))
            held[f"R{route}", 2020 + month // 12, month % 12 + 1] = n
            rows.append((f"R{route}", "X", 2020 + month // 12, month % 12 + 1, n))
    facts = spark.createDataFrame(rows, FACTS + ", n int").select("*", F.explode(F.array_repeat(F.lit(1), F.col("n")))).drop("n", "col")
    last = 2020 * 12 + 47
    found = forecast_bookings(facts, last, horizon=6).collect()
    assert len(found) == 12 * 6
    off, naive = 0.0, 0.0
    for r in found:
        true = held[r.source_iata, r.departure_year, r.departure_month]
        off += abs(r.forecast_bookings - true)
        naive += abs(held[r.source_iata, r.departure_year - 1, r.departure_month] - true)
    assert off < 0.7 * naive, (off, naive)


def test_short_and_missing_series(spark):
    rows = [("A", "B", 2024, 1), ("A", "B", 2024, 1), (None, "B", 2023, 12), ("A", "C", None, None)]
    found = forecast_bookings(spark.createDataFrame(rows, FACTS), horizon=2).collect()
    assert {(r.source_iata, r.departure_year, r.departure_month) for r in found} == {("A", 2024, 2), ("A", 2024, 3), (None, 2024, 2), (None, 2024, 3)}
    assert all(r.forecast_bookings >= 0 for r in found)
    assert forecast_bookings(spark.createDataFrame([], FACTS)).count() == 0
