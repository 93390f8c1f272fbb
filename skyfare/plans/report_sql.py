"""Shared SQL fragments of the statements kept beside each report.

The reports are written with the DataFrame API; each also has a plain SQL
statement of what it returns (DuckDB dialect, tables as views by name), used
by the tests as an independent check.
"""

from __future__ import annotations

# Exact two-place mean of a positive decimal column `t`, via integer cents.
CENTS_MEAN = (
    "CAST(CAST((2 * SUM(CAST(t * 100 AS BIGINT)) + COUNT(*)) // (2 * COUNT(*)) AS BIGINT)"
    " * 0.01 AS DECIMAL(12,2))"
)

# Same, for a pre-aggregated cent sum `sc` and count `n`.
CENTS_MEAN_OF_SUMS = (
    "CAST(CAST((2 * sc + n) // (2 * n) AS BIGINT) * 0.01 AS DECIMAL(12,2))"
)

# The run time the stock reports stamp (2026-01-01T00:00:00Z).
RUN_TS = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"

# Every staged row with its rule message, constraint message and verdict.
VERDICT_CTE = """
checked AS (
  SELECT *,
    NULLIF(CONCAT(
      CASE WHEN COALESCE(airline IS NULL OR source IS NULL OR destination IS NULL
                OR base_fare_bdt IS NULL OR tax_surcharge_bdt IS NULL OR total_fare_bdt IS NULL, FALSE)
           THEN '; Missing required column values' ELSE '' END,
      CASE WHEN COALESCE(base_fare_bdt <= 0 OR tax_surcharge_bdt < 0 OR total_fare_bdt <= 0, FALSE)
           THEN '; Negative or zero fare' ELSE '' END,
      CASE WHEN COALESCE(duration_hrs <= 0 OR duration_hrs > 40, FALSE)
           THEN '; Invalid duration' ELSE '' END,
      CASE WHEN COALESCE(days_before_departure < 0 OR days_before_departure > 365, FALSE)
           THEN '; Days before departure out of range' ELSE '' END,
      CASE WHEN COALESCE(departure_date_time >= arrival_date_time, FALSE)
           THEN '; Departure after arrival' ELSE '' END), '') AS rule_message,
    NULLIF(CONCAT(
      CASE WHEN length(airline) > 100 THEN '; Constraint violation: airline' ELSE '' END,
      CASE WHEN length(source) > 10 THEN '; Constraint violation: source' ELSE '' END,
      CASE WHEN length(source_name) > 150 THEN '; Constraint violation: source_name' ELSE '' END,
      CASE WHEN length(destination) > 10 THEN '; Constraint violation: destination' ELSE '' END,
      CASE WHEN length(destination_name) > 150 THEN '; Constraint violation: destination_name' ELSE '' END,
      CASE WHEN departure_date_time IS NULL THEN '; Constraint violation: departure_date_time' ELSE '' END,
      CASE WHEN arrival_date_time IS NULL THEN '; Constraint violation: arrival_date_time' ELSE '' END,
      CASE WHEN duration_hrs IS NULL THEN '; Constraint violation: duration_hrs' ELSE '' END,
      CASE WHEN stopovers IS NULL OR length(stopovers) > 20 THEN '; Constraint violation: stopovers' ELSE '' END,
      CASE WHEN length(aircraft_type) > 100 THEN '; Constraint violation: aircraft_type' ELSE '' END,
      CASE WHEN class IS NULL OR length(class) > 50 THEN '; Constraint violation: class' ELSE '' END,
      CASE WHEN length(booking_source) > 100 THEN '; Constraint violation: booking_source' ELSE '' END,
      CASE WHEN abs(base_fare_bdt + tax_surcharge_bdt) > 9999999999.99
           THEN '; Constraint violation: total_fare_bdt' ELSE '' END,
      CASE WHEN seasonality IS NULL OR length(seasonality) > 50 THEN '; Constraint violation: seasonality' ELSE '' END,
      CASE WHEN days_before_departure IS NULL THEN '; Constraint violation: days_before_departure' ELSE '' END,
      CASE WHEN length(file_name) > 255 THEN '; Constraint violation: file_name' ELSE '' END
    ), '') AS constraint_message
  FROM fare_staging
),
verdict AS (
  SELECT *,
    rule_message IS NULL AND constraint_message IS NULL AS is_valid,
    CASE WHEN rule_message IS NULL AND constraint_message IS NULL THEN NULL
         ELSE CONCAT(COALESCE(rule_message, ''), COALESCE(constraint_message, '')) END
      AS validation_message
  FROM checked
),
summary AS (
  SELECT batch_id, COUNT(*) AS total_rows,
    COUNT(*) FILTER (WHERE is_valid) AS valid_rows,
    COUNT(*) FILTER (WHERE NOT is_valid) AS invalid_count
  FROM verdict GROUP BY batch_id
),
gated AS (
  SELECT *,
    CASE WHEN total_rows = 0 THEN 0.0
         ELSE round_even(CAST(invalid_count AS DOUBLE) / total_rows * 100, 2) END AS invalid_pct
  FROM summary
)
"""

# Facts the transform makes from valid staged rows, stamped with RUN_TS.
NEW_FACTS_CTE = f"""
new_facts AS (
  SELECT id AS flight_price_id, airline, source AS source_iata, destination AS destination_iata,
    CAST(departure_date_time AS DATE) AS departure_date,
    CAST(month(departure_date_time) AS INTEGER) AS departure_month,
    CAST(year(departure_date_time) AS INTEGER) AS departure_year,
    class, seasonality,
    COALESCE(seasonality IN ('Winter Holidays', 'Eid'), FALSE) AS is_peak_season,
    days_before_departure, base_fare_bdt, tax_surcharge_bdt,
    CAST(base_fare_bdt + tax_surcharge_bdt AS DECIMAL(12,2)) AS total_fare_bdt,
    {RUN_TS} AS ingestion_timestamp, batch_id
  FROM verdict WHERE is_valid
)
"""


def with_verdict(body: str, *ctes: str) -> str:
    """A statement over the verdict CTEs (plus extra CTEs) of fare_staging."""
    extra = "".join("," + c for c in ctes)
    return f"WITH {VERDICT_CTE}{extra}\n{body}"
