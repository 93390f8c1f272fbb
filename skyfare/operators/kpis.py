"""Fare KPIs over the fact table.

Every KPI is one hash aggregation with map-side partial aggregation, so a hot
airline or route is collapsed before the shuffle.  Means are exact: the
decimal sum is divided by the count and rounded once (see
:func:`skyfare.functions.numeric.mean_2dp`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfare.functions.numeric import avg_fare, mean_2dp

DEFAULT_TOP_ROUTES = 20


def _stamp(df: DataFrame, run_ts: dt.datetime | None) -> DataFrame:
    if run_ts is None:
        return df
    return df.withColumn("last_updated", F.lit(run_ts).cast("timestamp"))


def avg_fare_by_airline(facts: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """airline, avg_total_fare_bdt, record_count (+ last_updated)."""
    out = facts.groupBy("airline").agg(
        avg_fare().alias("avg_total_fare_bdt"), F.count(F.lit(1)).alias("record_count")
    )
    return _stamp(out, run_ts)


def seasonal_variation(facts: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """seasonality, is_peak_season, avg_total_fare_bdt, record_count."""
    out = facts.groupBy("seasonality", "is_peak_season").agg(
        avg_fare().alias("avg_total_fare_bdt"), F.count(F.lit(1)).alias("record_count")
    )
    return _stamp(out, run_ts)


def booking_count_by_airline(facts: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """airline, booking_count: one fact is one booking."""
    out = facts.groupBy("airline").agg(F.count(F.lit(1)).alias("booking_count"))
    return _stamp(out, run_ts)


def route_label(src: Column, dst: Column) -> Column:
    """'<source> to <destination>'; a NULL part is skipped, not propagated."""
    return F.concat_ws("", src, F.lit(" to "), dst)


def route_stats(facts: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Per directed route: route_name, booking_count, avg_total_fare_bdt."""
    out = facts.groupBy("source_iata", "destination_iata").agg(
        F.count(F.lit(1)).alias("booking_count"), avg_fare().alias("avg_total_fare_bdt")
    ).select(
        "source_iata", "destination_iata",
        route_label(F.col("source_iata"), F.col("destination_iata")).alias("route_name"),
        "booking_count", "avg_total_fare_bdt",
    )
    return _stamp(out, run_ts)


def top_routes(routes: DataFrame, k: int = DEFAULT_TOP_ROUTES) -> DataFrame:
    """The k routes with most bookings; ties by source then destination.

    Plans as a single TakeOrderedAndProject over the per-route aggregate; the
    rank is numbered over those k rows only.
    """
    order = [F.desc("booking_count"), F.asc("source_iata"), F.asc("destination_iata")]
    top = routes.orderBy(*order).limit(k)
    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(*order)).cast("int")
    )


def monthly_airline_fares(facts: DataFrame) -> DataFrame:
    """Per airline, departure year and month: record_count and mean fare."""
    return facts.groupBy("airline", "departure_year", "departure_month").agg(
        F.count(F.lit(1)).alias("record_count"), avg_fare().alias("avg_total_fare_bdt")
    )


def class_fare_summary(facts: DataFrame) -> DataFrame:
    """Per travel class: count, lowest, highest and mean total fare."""
    return facts.groupBy("class").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.min("total_fare_bdt").cast("decimal(12,2)").alias("min_total_fare_bdt"),
        F.max("total_fare_bdt").cast("decimal(12,2)").alias("max_total_fare_bdt"),
        avg_fare().alias("avg_total_fare_bdt"),
    )


def route_seasonal_fares(facts: DataFrame) -> DataFrame:
    """Per directed route, season and peak flag: count and mean fare."""
    return facts.groupBy(
        "source_iata", "destination_iata", "seasonality", "is_peak_season"
    ).agg(F.count(F.lit(1)).alias("record_count"), avg_fare().alias("avg_total_fare_bdt"))


def route_fare_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per directed route: exact fact count and approximate p50 / p90 fare.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges
    partial sketches, so a hot route never gathers its values in one place.
    Rank error is at most 1/accuracy of the route's facts.
    """
    q = F.percentile_approx(
        F.col("total_fare_bdt").cast("double"), [0.5, 0.9], accuracy
    )
    return facts.groupBy("source_iata", "destination_iata").agg(
        F.count(F.lit(1)).alias("facts"), q.alias("q")
    ).select(
        "source_iata", "destination_iata", "facts",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
    )


def approx_distinct_flights(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per airline: HyperLogLog++ estimate of distinct (route, departure date)."""
    flight = F.struct("source_iata", "destination_iata", "departure_date")
    return facts.groupBy("airline").agg(
        F.approx_count_distinct(flight, rsd).cast("double").alias("distinct_flights")
    )


# Advance-purchase windows (days before departure) used to band fares.
BOOKING_WINDOWS: list[tuple[str, int, int]] = [
    ("0-7", 0, 7), ("8-30", 8, 30), ("31-90", 31, 90), ("91-365", 91, 365),
]


def booking_window_band() -> Column:
    """The advance-purchase band of ``days_before_departure``; NULL outside."""
    band = None
    for label, lo, hi in BOOKING_WINDOWS:
        cond = F.col("days_before_departure").between(lo, hi)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    return band


def booking_window_fares(facts: DataFrame) -> DataFrame:
    """Per class and advance-purchase band: fact count and mean fare."""
    return facts.withColumn("booking_window", booking_window_band()).groupBy(
        "class", "booking_window"
    ).agg(F.count(F.lit(1)).alias("record_count"), avg_fare().alias("avg_total_fare_bdt"))


def route_monthly_trend(facts: DataFrame) -> DataFrame:
    """Per directed route and departure month: facts, mean fare and the
    change against the route's previous month with facts.

    The window runs over the per-route monthly aggregate (one row per route
    and month), never over fact rows, so a hot route costs no more than any
    other.
    """
    monthly = facts.groupBy(
        "source_iata", "destination_iata", "departure_year", "departure_month"
    ).agg(F.count(F.lit(1)).alias("record_count"), avg_fare().alias("avg_total_fare_bdt"))
    w = Window.partitionBy("source_iata", "destination_iata").orderBy(
        "departure_year", "departure_month"
    )
    prev = F.lag("avg_total_fare_bdt").over(w)
    return monthly.withColumn(
        "change_bdt", (F.col("avg_total_fare_bdt") - prev).cast("decimal(13,2)")
    )


def route_competitor_fares(facts: DataFrame) -> DataFrame:
    """Each airline's mean fare on a route and class next to that of its competitors there.

    Facts are reduced to one row per airline, route and class; a market's sums
    come from a second, small aggregate, and the competitors' are the rest.
    """
    market = ["source_iata", "destination_iata", "class"]
    own = facts.groupBy(*market, "airline").agg(
        F.sum("total_fare_bdt").cast("decimal(22,2)").alias("fares"), F.count(F.lit(1)).alias("booking_count"))
    every = Window.partitionBy(*market)
    rest = own.withColumns({
        "all_fares": F.sum("fares").over(every), "all_bookings": F.sum("booking_count").over(every),
    }).withColumn("others", F.col("all_bookings") - F.col("booking_count"))
    return rest.select(
        *market, "airline", "booking_count", mean_2dp(F.col("fares"), F.col("booking_count")).alias("avg_total_fare_bdt"),
        F.when(F.col("others") > 0, mean_2dp(F.col("all_fares") - F.col("fares"), F.nullif("others", F.lit(0)))).alias("competitor_avg_fare_bdt"),
        (100.0 * F.col("booking_count") / F.col("all_bookings")).alias("booking_share_pct"),
    )


# Mergeable per-airline state: sums and counts merge, rounded means do not.
def airline_fare_state(facts: DataFrame) -> DataFrame:
    """airline, fare_sum decimal(22,2), record_count."""
    return facts.groupBy("airline").agg(
        F.sum("total_fare_bdt").cast("decimal(22,2)").alias("fare_sum"),
        F.count(F.lit(1)).alias("record_count"),
    )


def merge_fare_state(*states: DataFrame) -> DataFrame:
    """Merge per-airline states; associative and commutative."""
    out = states[0]
    for s in states[1:]:
        out = out.unionByName(s)
    return out.groupBy("airline").agg(
        F.sum("fare_sum").cast("decimal(22,2)").alias("fare_sum"),
        F.sum("record_count").cast("long").alias("record_count"),
    )


def finish_fare_state(state: DataFrame) -> DataFrame:
    """Add avg_total_fare_bdt to a per-airline state."""
    return state.withColumn(
        "avg_total_fare_bdt", mean_2dp(F.col("fare_sum"), F.col("record_count"))
    )
