"""Monthly bookings per route, forecast by seasonal smoothing.

Facts are first counted per route and departure month, so each route's series
has one row a month whatever its number of bookings.  A series is the product
of a level, a damped growth and the factor of the calendar month.  Months of
which a route has seen few take their factor mostly from the whole network.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON = 6
DAMPING = 0.9
MIN_BOOKINGS = 24  # a month's factor counts half from the route, half from the network, at so many bookings
# Smoothing weights tried for each route: of the level and of the growth.
WEIGHTS = tuple(product((0.1, 0.3, 0.5, 0.8), (0.0, 0.1, 0.3)))
ROUTE = ("source_iata", "destination_iata")
FORECAST_SCHEMA = "source_iata string, destination_iata string, departure_year int, departure_month int, forecast_bookings double"


def monthly_bookings(facts: DataFrame) -> DataFrame:
    """Bookings of each route and departure month; ``month`` counts months since year 0."""
    month = (F.col("departure_year") * 12 + F.col("departure_month") - 1).alias("month")
    return facts.groupBy(*ROUTE, month).agg(F.count(F.lit(1)).alias("bookings"))


def smooth(values: np.ndarray, level_weight: float, growth_weight: float, horizon: int) -> tuple[np.ndarray, float]:
    """Forecasts of a series of logarithms, and the mean error one month ahead."""
    level, growth, errors = values[0], 0.0, []
    for value in values[1:]:
        expected = level + DAMPING * growth
        errors.append(abs(value - expected))
        before, level = level, expected + level_weight * (value - expected)
        growth = DAMPING * growth + growth_weight * (level - before - DAMPING * growth)
    return level + growth * np.cumsum(DAMPING ** np.arange(1, horizon + 1)), float(np.mean(errors)) if errors else 0.0


def seasonal_factors(months: np.ndarray, bookings: np.ndarray) -> np.ndarray:
    """Logarithm of each calendar month's bookings against the year around it; 0 for months never seen whole."""
    logs, factors = np.log1p(bookings), np.zeros(12)
    if len(logs) < 24:  # a single year can't tell season from growth
        return factors
    around = np.convolve(logs, np.r_[0.5, np.ones(11), 0.5] / 12, "valid")
    ratio = pd.Series(logs[6:-6] - around).groupby(months[6:-6] % 12).mean()
    factors[ratio.index] = ratio - ratio.mean()
    return factors


def forecast_series(months: np.ndarray, bookings: np.ndarray, network: np.ndarray, last: int, horizon: int) -> np.ndarray:
    """Bookings of the ``horizon`` months after ``last``; months without a row had none."""
    filled = np.zeros(last - months.min() + 1)
    filled[months - months.min()] = bookings
    every = np.arange(months.min(), last + 1)
    trust = filled.mean() / (filled.mean() + MIN_BOOKINGS)
    own = seasonal_factors(every, filled)
    season = trust * own + (1 - trust) * network if own.any() else network
    rest = np.log1p(filled) - season[every % 12]
    ahead, _ = min((smooth(rest, a, b, horizon) for a, b in WEIGHTS), key=lambda found: found[1])
    return np.maximum(np.expm1(ahead + season[np.arange(last + 1, last + 1 + horizon) % 12]), 0)


def forecast_bookings(facts: DataFrame, last_month: int | None = None, horizon: int = HORIZON) -> DataFrame:
    """Expected bookings of every route in the ``horizon`` months after ``last_month``.

    ``last_month`` counts months since year 0 and defaults to the last with
    bookings; later facts are left out.  Facts without a departure month have
    no influence.  Only the network's monthly sums reach Spark's driver.
    """
    monthly = monthly_bookings(facts).filter("month IS NOT NULL")
    total = monthly.groupBy("month").agg(F.sum("bookings").alias("bookings")).orderBy("month").toPandas()
    last = last_month if last_month is not None else int(total["month"].max()) if len(total) else 0
    total = total[total["month"] <= last]
    network = np.zeros(12)
    if len(total):
        every = np.arange(total["month"].min(), last + 1)
        network = seasonal_factors(every, total.set_index("month")["bookings"].reindex(every, fill_value=0).to_numpy(float))

    def one(route: pd.DataFrame) -> pd.DataFrame:
        ahead = np.arange(last + 1, last + 1 + horizon)
        found = forecast_series(route["month"].to_numpy(), route["bookings"].to_numpy(float), network, last, horizon)
        return pd.DataFrame({
            "source_iata": route["source_iata"].iloc[0], "destination_iata": route["destination_iata"].iloc[0],
            "departure_year": ahead // 12, "departure_month": ahead % 12 + 1, "forecast_bookings": found})

    return monthly.filter(F.col("month") <= last).groupBy(*ROUTE).applyInPandas(one, FORECAST_SCHEMA)
