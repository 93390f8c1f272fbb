"""Enrichment of valid staged rows into fact rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfare.schemas import FACT_SCHEMA, PEAK_SEASONS

# The eleven staged fields the transform needs, with their fact names.
TRANSFORM_FIELDS: list[tuple[str, str]] = [
    ("id", "flight_price_id"),
    ("airline", "airline"),
    ("source", "source_iata"),
    ("destination", "destination_iata"),
    ("departure_date_time", "departure_date_time"),
    ("class", "class"),
    ("seasonality", "seasonality"),
    ("days_before_departure", "days_before_departure"),
    ("base_fare_bdt", "base_fare_bdt"),
    ("tax_surcharge_bdt", "tax_surcharge_bdt"),
    ("total_fare_bdt", "total_fare_bdt"),
]


def project_rename(valid: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Keep the eleven transform fields; rename id and the airport codes.

    ``keep`` lists extra columns to carry along (such as ``batch_id``).
    """
    cols = [F.col(src).alias(dst) for src, dst in TRANSFORM_FIELDS]
    return valid.select(*cols, *[F.col(k) for k in (keep or [])])


def recomputed_total() -> Column:
    """base + tax, exact in cents, as decimal(12,2)."""
    return (F.col("base_fare_bdt") + F.col("tax_surcharge_bdt")).cast("decimal(12,2)")


def peak_season(col: str = "seasonality") -> Column:
    """True exactly for the peak seasons (case and spaces matter); never NULL."""
    return F.coalesce(F.col(col).isin(*PEAK_SEASONS), F.lit(False))


def date_parts(col: str = "departure_date_time") -> dict[str, Column]:
    """Departure date, month and year from a wall-clock time, no zone change."""
    ts = F.col(col)
    return {
        "departure_date": F.to_date(ts),
        "departure_month": F.month(ts).cast("int"),
        "departure_year": F.year(ts).cast("int"),
    }


def to_facts(valid: DataFrame, run_ts: dt.datetime | Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid staged rows -> the sixteen fact columns, in table order.

    The stated total is replaced by base + tax; the load time is the run's
    one timestamp, not the staging time; ``batch_id`` is the staged row's.
    ``keep`` lists extra columns to carry along behind them.
    """
    ts = run_ts if isinstance(run_ts, Column) else F.lit(run_ts)
    x = project_rename(valid, keep=["batch_id", *keep]).withColumns({
        **date_parts(),
        "is_peak_season": peak_season(),
        "total_fare_bdt": recomputed_total(),
        "ingestion_timestamp": ts.cast("timestamp"),
    })
    return x.select(*[F.col(f.name).cast(f.dataType) for f in FACT_SCHEMA.fields], *keep)
