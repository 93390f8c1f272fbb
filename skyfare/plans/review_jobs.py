"""Reports for reviewing uploads and planning capacity.

Each function takes a Spark session and the folder holding the fare tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfare.operators import compare, flights, withdrawal
from skyfare.plans.fact_jobs import valid_staged
from skyfare.plans.facts import fare_totals
from skyfare.plans.report_sql import CENTS_MEAN, with_verdict
from skyfare.sources.tables import named_table, new_work_dir


def airline_peak_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights that each airline has in the air at its busiest moment of every month."""
    return flights.peak_flights(valid_staged(spark, tables_dir))


def suspicious_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid staged fares that lie far from past fares of their route and class."""
    return compare.suspicious_fares(valid_staged(spark, tables_dir), named_table(spark, tables_dir, "fact_fares"))


def upload_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each staged batch departs from the loaded facts, column by column."""
    return compare.upload_drift(valid_staged(spark, tables_dir), named_table(spark, tables_dir, "fact_fares"))


def batch_withdrawal_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four KPI tables as they would stand without each batch."""
    path = f"{new_work_dir(spark, 'batch-totals')}/fare_totals"
    fare_totals(named_table(spark, tables_dir, "fact_fares")).write.parquet(path)
    return withdrawal.kpis_without_batches(spark.read.parquet(path))


# SQL statements of what the reports above return (DuckDB dialect, tables as views).
PEAK_FLIGHTS_SQL = with_verdict("""
SELECT airline, CAST(year(departs) AS INTEGER) AS departure_year, CAST(month(departs) AS INTEGER) AS departure_month,
  COUNT(*) AS flights, MAX(in_air) AS peak_flights, arg_min(departs, (-in_air, departs)) AS peak_at
FROM (SELECT a.airline, a.departs, (SELECT COUNT(*) FROM flights b
        WHERE b.airline = a.airline AND b.departs <= a.departs AND b.lands > a.departs) AS in_air
      FROM flights a)
GROUP BY 1, 2, 3""", """flights AS (
  SELECT airline, source, destination, departure_date_time AS departs, MAX(arrival_date_time) AS lands
  FROM verdict WHERE is_valid GROUP BY ALL)""")
SUSPICIOUS_FARES_SQL = with_verdict("""
SELECT id, fare_bdt, median_fare_bdt, 0.6745 * abs(ln(CAST(fare_bdt AS DOUBLE) / CAST(median_fare_bdt AS DOUBLE))) / spread AS score
FROM (SELECT id, source, destination, class, CAST(base_fare_bdt + tax_surcharge_bdt AS DECIMAL(12,2)) AS fare_bdt
      FROM verdict WHERE is_valid) JOIN medians USING (source, destination, class), spreads
WHERE spread > 0 AND score > 3.5""", """medians AS (
  SELECT source_iata AS source, destination_iata AS destination, class, quantile_disc(total_fare_bdt, 0.5) AS median_fare_bdt
  FROM fact_fares WHERE total_fare_bdt > 0 GROUP BY ALL)""", """spreads AS (
  SELECT quantile_disc(abs(ln(CAST(total_fare_bdt AS DOUBLE) / CAST(median_fare_bdt AS DOUBLE))), 0.5) AS spread
  FROM fact_fares f JOIN medians m ON f.source_iata = m.source AND f.destination_iata = m.destination AND f.class = m.class
  WHERE total_fare_bdt > 0)""")
# Every batch's rows of one column next to all facts: own and past count them.
_SIDE_BY_SIDE = """(
  SELECT batch_id, size, {0} AS x, 1 AS own, 0 AS past FROM verdict JOIN sizes USING (batch_id) WHERE is_valid
  UNION ALL SELECT sizes.batch_id, size, {1}, 0, 1 FROM sizes, fact_fares)"""
_TEXT_DRIFT = f"""
SELECT batch_id, '{{0}}' AS column_name, SUM(apart) / 2 AS drift
FROM (SELECT batch_id, abs(SUM(own) / size - SUM(past) / (SELECT NULLIF(COUNT(*), 0) FROM fact_fares)) AS apart
      FROM {_SIDE_BY_SIDE} GROUP BY batch_id, size, x)
GROUP BY batch_id"""
_NUMBER_DRIFT = f"""
SELECT batch_id, '{{0}}', MAX(abs(own_upto / size - past_upto / (SELECT NULLIF(COUNT(*), 0) FROM fact_fares)))
FROM (SELECT batch_id, size, SUM(own) OVER upto AS own_upto, SUM(past) OVER upto AS past_upto
      FROM {_SIDE_BY_SIDE} WINDOW upto AS (PARTITION BY batch_id ORDER BY x))
GROUP BY batch_id"""
UPLOAD_DRIFT_SQL = with_verdict(
    "\nUNION ALL".join([
        *(_TEXT_DRIFT.format(*c) for c in (("airline", "airline"), ("source", "source_iata"), ("destination", "destination_iata"), ("class", "class"))),
        *(_NUMBER_DRIFT.format(c, c) for c in ("base_fare_bdt", "tax_surcharge_bdt", "days_before_departure"))]),
    "sizes AS (SELECT batch_id, COUNT(*) AS size FROM verdict WHERE is_valid GROUP BY batch_id)")
BATCH_WITHDRAWAL_SQL = f"""
WITH left_over AS (
  SELECT b.batch_id AS w, f.*, total_fare_bdt AS t
  FROM (SELECT DISTINCT batch_id FROM fact_fares WHERE batch_id IS NOT NULL) b
  JOIN fact_fares f ON f.batch_id IS DISTINCT FROM b.batch_id)
SELECT w AS withdrawn_batch_id, 'avg_fare_by_airline' AS kpi, airline AS key_1, CAST(NULL AS VARCHAR) AS key_2,
  COUNT(*) AS record_count, {CENTS_MEAN} AS avg_total_fare_bdt
FROM left_over GROUP BY w, airline
UNION ALL
SELECT w, 'seasonal_variation', seasonality, CASE WHEN is_peak_season THEN 'true' ELSE 'false' END, COUNT(*), {CENTS_MEAN}
FROM left_over GROUP BY w, seasonality, is_peak_season
UNION ALL
SELECT w, 'booking_count_by_airline', airline, NULL, COUNT(*), NULL FROM left_over GROUP BY w, airline
UNION ALL
SELECT * FROM (
  SELECT w, 'top_routes', source_iata, destination_iata, COUNT(*) AS n, {CENTS_MEAN}
  FROM left_over GROUP BY w, source_iata, destination_iata
  QUALIFY ROW_NUMBER() OVER (PARTITION BY w ORDER BY n DESC, source_iata, destination_iata) <= 20)"""
