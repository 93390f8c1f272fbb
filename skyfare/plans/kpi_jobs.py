"""KPI reports and jobs over the fact table.

Each function takes a Spark session and the folder holding the fare tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.operators import audit, kpis
from skyfare.operators.forecast import forecast_bookings
from skyfare.operators.replay import replay_top_route_upserts
from skyfare.operators.upsert import keyed_upsert as upsert
from skyfare.operators.enrich import to_facts
from skyfare.plans.defaults import DEFAULT_RUN_TS
from skyfare.plans.report_sql import (
    CENTS_MEAN, CENTS_MEAN_OF_SUMS, NEW_FACTS_CTE, RUN_TS, with_verdict,
)
from skyfare.plans.fact_jobs import valid_staged
from skyfare.plans.facts import fare_totals
from skyfare.plans.kpi_refresh import kpi_long_form, refresh_kpis
from skyfare.plans.store import FARE_TOTALS, FareStore
from skyfare.schemas import KPI_AIRLINE_SCHEMA
from skyfare.sources.tables import named_table, new_work_dir


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return named_table(spark, tables_dir, "fact_fares")


def all_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts plus the facts the transform makes from staging."""
    new = to_facts(valid_staged(spark, tables_dir), DEFAULT_RUN_TS)
    return _facts(spark, tables_dir).unionByName(new)


def kpi_avg_fare_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean total fare and fact count per airline."""
    return kpis.avg_fare_by_airline(_facts(spark, tables_dir))


def kpi_seasonal_variation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean total fare and fact count per season and peak flag."""
    return kpis.seasonal_variation(_facts(spark, tables_dir))


def kpi_booking_count_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings (facts) per airline."""
    return kpis.booking_count_by_airline(_facts(spark, tables_dir))


def route_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact count and mean fare per directed route."""
    return kpis.route_stats(_facts(spark, tables_dir))


def kpi_top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 busiest directed routes, ranked."""
    return kpis.top_routes(kpis.route_stats(_facts(spark, tables_dir))).select(
        "rank", "source_iata", "destination_iata", "route_name", "booking_count",
        "avg_total_fare_bdt",
    )


def monthly_airline_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fare and fact count per airline and departure month."""
    return kpis.monthly_airline_fares(_facts(spark, tables_dir))


def class_fare_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact count, lowest, highest and mean fare per travel class."""
    return kpis.class_fare_summary(_facts(spark, tables_dir))


def route_seasonal_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fare and fact count per directed route and season."""
    return kpis.route_seasonal_fares(_facts(spark, tables_dir))


def route_fare_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile fare per directed route."""
    return kpis.route_fare_quantiles(_facts(spark, tables_dir))


def approx_distinct_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct flights (route and departure date) per airline."""
    return kpis.approx_distinct_flights(_facts(spark, tables_dir))


def route_competitor_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fares and booking shares of the airlines on each route and class."""
    return kpis.route_competitor_fares(_facts(spark, tables_dir))


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected bookings of every route in the months after the last load.

    Flights that depart later are only partly booked by then, so they don't count.
    """
    facts = _facts(spark, tables_dir)
    loaded = facts.agg(F.max("ingestion_timestamp").alias("at")).select(F.year("at") * 12 + F.month("at") - 1).first()[0]
    return forecast_bookings(facts, loaded)


def keyed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh airline KPIs merged into the stored airline KPI table."""
    old = named_table(spark, tables_dir, "kpi_airline_state")
    new = kpis.avg_fare_by_airline(_facts(spark, tables_dir), DEFAULT_RUN_TS)
    return upsert(old, new.select(*KPI_AIRLINE_SCHEMA.fieldNames()), ["airline"])


def kpi_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild and publish the four KPI tables over all facts.

    Returns the published tables in one long form.
    """
    store = FareStore(new_work_dir(spark, "kpis"))
    return kpi_long_form(refresh_kpis(spark, store, DEFAULT_RUN_TS, other_facts=all_facts(spark, tables_dir)))


def incremental_kpi_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-airline mergeable fare state: stored state merged with new batches.

    The stored facts are reduced to totals once; each staged batch then adds its
    own, and a batch loaded again replaces them.
    """
    store = FareStore(new_work_dir(spark, "kpi-state"))
    new = to_facts(valid_staged(spark, tables_dir), DEFAULT_RUN_TS)
    for facts in (_facts(spark, tables_dir), new):
        load = store.load(spark, FARE_TOTALS)
        load.write({FARE_TOTALS: fare_totals(facts)})
        load.publish(load.rows(FARE_TOTALS))
    return kpis.finish_fare_state(kpis.merge_fare_state(store.read(spark, FARE_TOTALS).select("airline", "fare_sum", "record_count"))).select(
        "airline", "fare_sum", "record_count", "avg_total_fare_bdt"
    )


def top_routes_upsert_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored top-routes table after plain upserts batch after batch."""
    return replay_top_route_upserts(
        _facts(spark, tables_dir), named_table(spark, tables_dir, "kpi_route_state")
    )


def kpi_fact_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored airline KPIs against values recomputed from the facts."""
    return audit.kpi_fact_consistency(
        named_table(spark, tables_dir, "kpi_airline_state"), _facts(spark, tables_dir)
    )


def kpi_lineage_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airline: source files, batches and rows behind its new facts."""
    return audit.lineage_by_airline(valid_staged(spark, tables_dir))


def airline_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airline spellings that differ only in case or white space."""
    return audit.airline_name_variants(
        named_table(spark, tables_dir, "fare_staging"), _facts(spark, tables_dir)
    )


def batch_referential_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches missing from the run log, and run states that contradict facts."""
    return audit.batch_referential_check(
        named_table(spark, tables_dir, "load_runs"),
        named_table(spark, tables_dir, "fare_staging"),
        _facts(spark, tables_dir),
    )


# SQL statements of what the reports above return (DuckDB dialect, tables as views).
AVG_FARE_BY_AIRLINE_SQL = f"""
SELECT airline, {CENTS_MEAN} AS avg_total_fare_bdt, COUNT(*) AS record_count
FROM (SELECT airline, total_fare_bdt AS t FROM fact_fares) GROUP BY airline"""
SEASONAL_VARIATION_SQL = f"""
SELECT seasonality, is_peak_season, {CENTS_MEAN} AS avg_total_fare_bdt, COUNT(*) AS record_count
FROM (SELECT seasonality, is_peak_season, total_fare_bdt AS t FROM fact_fares) GROUP BY 1, 2"""
BOOKINGS_BY_AIRLINE_SQL = "SELECT airline, COUNT(*) AS booking_count FROM fact_fares GROUP BY airline"
ROUTE_STATS_SQL = f"""
SELECT source_iata, destination_iata, source_iata || ' to ' || destination_iata AS route_name,
  COUNT(*) AS booking_count, {CENTS_MEAN} AS avg_total_fare_bdt
FROM (SELECT source_iata, destination_iata, total_fare_bdt AS t FROM fact_fares) GROUP BY 1, 2"""
TOP_ROUTES_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY booking_count DESC, source_iata, destination_iata) AS INTEGER)
  AS rank, * FROM ({ROUTE_STATS_SQL})
ORDER BY booking_count DESC, source_iata, destination_iata LIMIT 20"""
MONTHLY_AIRLINE_FARES_SQL = f"""
SELECT airline, departure_year, departure_month, COUNT(*) AS record_count,
  {CENTS_MEAN} AS avg_total_fare_bdt
FROM (SELECT airline, departure_year, departure_month, total_fare_bdt AS t FROM fact_fares)
GROUP BY 1, 2, 3"""
CLASS_FARES_SQL = f"""
SELECT class, COUNT(*) AS record_count, min(t) AS min_total_fare_bdt, max(t) AS max_total_fare_bdt,
  {CENTS_MEAN} AS avg_total_fare_bdt
FROM (SELECT class, total_fare_bdt AS t FROM fact_fares) GROUP BY class"""
ROUTE_SEASON_FARES_SQL = f"""
SELECT source_iata, destination_iata, seasonality, is_peak_season, COUNT(*) AS record_count,
  {CENTS_MEAN} AS avg_total_fare_bdt
FROM (SELECT source_iata, destination_iata, seasonality, is_peak_season, total_fare_bdt AS t
      FROM fact_fares) GROUP BY 1, 2, 3, 4"""
AIRLINE_UPSERT_SQL = f"""
WITH new AS ({AVG_FARE_BY_AIRLINE_SQL})
SELECT airline, avg_total_fare_bdt, record_count, {RUN_TS} AS last_updated FROM new
UNION ALL
SELECT * FROM kpi_airline_state WHERE airline NOT IN (SELECT airline FROM new)"""
KPI_CONSISTENCY_SQL = f"""
WITH f AS ({AVG_FARE_BY_AIRLINE_SQL})
SELECT COALESCE(s.airline, f.airline) AS airline, s.record_count AS stored_count,
  s.avg_total_fare_bdt AS stored_avg, COALESCE(f.record_count, 0) AS fact_count,
  f.avg_total_fare_bdt AS fact_avg,
  COALESCE(s.airline IS NOT NULL AND f.airline IS NOT NULL AND s.record_count = f.record_count
           AND s.avg_total_fare_bdt = f.avg_total_fare_bdt, FALSE) AS agrees
FROM kpi_airline_state s FULL OUTER JOIN f ON s.airline = f.airline"""
REFERENTIAL_SQL = """
WITH loaded AS (
  SELECT batch_id, COUNT(*) AS rows FROM (
    SELECT batch_id FROM fare_staging UNION ALL SELECT batch_id FROM fact_fares)
  WHERE batch_id IS NOT NULL GROUP BY batch_id),
fc AS (SELECT batch_id, COUNT(*) AS n FROM fact_fares WHERE batch_id IS NOT NULL GROUP BY batch_id)
SELECT batch_id, 'missing_run' AS issue, rows FROM loaded
WHERE batch_id NOT IN (SELECT batch_id FROM load_runs WHERE batch_id IS NOT NULL)
UNION ALL
SELECT r.batch_id, 'success_without_facts', 0 FROM load_runs r LEFT JOIN fc USING (batch_id)
WHERE r.state = 'success' AND fc.n IS NULL
UNION ALL
SELECT r.batch_id, 'unfinished_with_facts', fc.n FROM load_runs r JOIN fc USING (batch_id)
WHERE r.state <> 'success'"""
NAME_VARIANTS_SQL = """
WITH raw AS (
  SELECT airline AS raw FROM fare_staging WHERE airline IS NOT NULL
  UNION ALL SELECT airline FROM fact_fares WHERE airline IS NOT NULL),
per AS (SELECT raw, COUNT(*) AS n FROM raw GROUP BY raw)
SELECT lower(regexp_replace(regexp_replace(raw, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))
  AS normalized, COUNT(*) AS variants, SUM(n) AS rows
FROM per GROUP BY 1 HAVING COUNT(*) >= 2"""
LINEAGE_SQL = with_verdict("""
SELECT airline, COUNT(DISTINCT file_name) AS source_files, COUNT(DISTINCT batch_id) AS batches,
  COUNT(*) AS fact_rows
FROM verdict WHERE is_valid GROUP BY airline""")
INCREMENTAL_STATE_SQL = with_verdict(f"""
SELECT airline, CAST(SUM(t) AS DECIMAL(22,2)) AS fare_sum, COUNT(*) AS record_count,
  {CENTS_MEAN} AS avg_total_fare_bdt
FROM (SELECT airline, total_fare_bdt AS t FROM fact_fares
      UNION ALL SELECT airline, total_fare_bdt FROM new_facts)
GROUP BY airline""", NEW_FACTS_CTE)
KPI_REFRESH_SQL = with_verdict(f"""
SELECT 'avg_fare_by_airline' AS kpi, airline AS key_1, CAST(NULL AS VARCHAR) AS key_2,
  COUNT(*) AS record_count, {CENTS_MEAN} AS avg_total_fare_bdt
FROM all_facts GROUP BY airline
UNION ALL
SELECT 'seasonal_variation', seasonality, CASE WHEN is_peak_season THEN 'true' ELSE 'false' END,
  COUNT(*), {CENTS_MEAN} FROM all_facts GROUP BY seasonality, is_peak_season
UNION ALL
SELECT 'booking_count_by_airline', airline, NULL, COUNT(*), NULL FROM all_facts GROUP BY airline
UNION ALL
SELECT * FROM (
  SELECT 'top_routes', source_iata, destination_iata, COUNT(*) AS n, {CENTS_MEAN}
  FROM all_facts GROUP BY source_iata, destination_iata
  ORDER BY n DESC, source_iata, destination_iata LIMIT 20)""",
    NEW_FACTS_CTE,
    """all_facts AS (
  SELECT airline, seasonality, is_peak_season, source_iata, destination_iata, total_fare_bdt AS t
  FROM fact_fares
  UNION ALL SELECT airline, seasonality, is_peak_season, source_iata, destination_iata,
    total_fare_bdt FROM new_facts)""")
TOP_ROUTES_REPLAY_SQL = f"""
WITH steps AS (
  SELECT batch_id, ROW_NUMBER() OVER (ORDER BY min(ingestion_timestamp) ASC NULLS FIRST,
                                               batch_id ASC NULLS FIRST) AS step
  FROM fact_fares GROUP BY batch_id),
per AS (
  SELECT s.step, f.source_iata, f.destination_iata, COUNT(*) AS n,
    SUM(CAST(f.total_fare_bdt * 100 AS BIGINT)) AS sc
  FROM fact_fares f JOIN steps s ON f.batch_id IS NOT DISTINCT FROM s.batch_id GROUP BY 1, 2, 3),
firsts AS (SELECT source_iata, destination_iata, min(step) AS first_step FROM per GROUP BY 1, 2),
grid AS (
  SELECT r.source_iata, r.destination_iata, g.step
  FROM firsts r JOIN steps g ON g.step >= r.first_step),
cum AS (
  SELECT g.source_iata, g.destination_iata, g.step,
    SUM(COALESCE(p.n, 0)) OVER w AS n, SUM(COALESCE(p.sc, 0)) OVER w AS sc
  FROM grid g LEFT JOIN per p
    ON p.source_iata = g.source_iata AND p.destination_iata = g.destination_iata AND p.step = g.step
  WINDOW w AS (PARTITION BY g.source_iata, g.destination_iata ORDER BY g.step
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
top AS (
  SELECT * FROM cum
  QUALIFY ROW_NUMBER() OVER (PARTITION BY step ORDER BY n DESC, source_iata, destination_iata) <= 20),
written AS (
  SELECT source_iata, destination_iata, source_iata || ' to ' || destination_iata AS route_name,
    CAST(n AS BIGINT) AS booking_count, {CENTS_MEAN_OF_SUMS} AS avg_total_fare_bdt,
    CAST(step AS INTEGER) AS written_step
  FROM top QUALIFY ROW_NUMBER() OVER (PARTITION BY source_iata, destination_iata ORDER BY step DESC) = 1)
SELECT * FROM written
UNION ALL
SELECT DISTINCT source_iata, destination_iata, route_name, booking_count, avg_total_fare_bdt,
  0 AS written_step
FROM kpi_route_state k
WHERE NOT EXISTS (SELECT 1 FROM written w
                  WHERE w.source_iata = k.source_iata AND w.destination_iata = k.destination_iata)"""


def booking_window_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fare and fact count per travel class and advance-purchase band."""
    return kpis.booking_window_fares(_facts(spark, tables_dir))


def route_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean fare per directed route and its change month over month."""
    return kpis.route_monthly_trend(_facts(spark, tables_dir))


BOOKING_WINDOW_FARES_SQL = f"""
SELECT class, CASE WHEN days_before_departure BETWEEN 0 AND 7 THEN '0-7'
                   WHEN days_before_departure BETWEEN 8 AND 30 THEN '8-30'
                   WHEN days_before_departure BETWEEN 31 AND 90 THEN '31-90'
                   WHEN days_before_departure BETWEEN 91 AND 365 THEN '91-365' END AS booking_window,
  COUNT(*) AS record_count, {CENTS_MEAN} AS avg_total_fare_bdt
FROM (SELECT class, days_before_departure, total_fare_bdt AS t FROM fact_fares) GROUP BY 1, 2"""
ROUTE_MONTHLY_TREND_SQL = f"""
WITH m AS (
  SELECT source_iata, destination_iata, departure_year, departure_month, COUNT(*) AS record_count,
    {CENTS_MEAN} AS avg_total_fare_bdt
  FROM (SELECT source_iata, destination_iata, departure_year, departure_month, total_fare_bdt AS t
        FROM fact_fares) GROUP BY 1, 2, 3, 4)
SELECT *, CAST(avg_total_fare_bdt - lag(avg_total_fare_bdt) OVER (
    PARTITION BY source_iata, destination_iata ORDER BY departure_year, departure_month)
  AS DECIMAL(13,2)) AS change_bdt
FROM m"""
COMPETITOR_FARES_SQL = f"""
WITH own AS (
  SELECT source_iata, destination_iata, class, airline, SUM(CAST(total_fare_bdt * 100 AS BIGINT)) AS sc, COUNT(*) AS n
  FROM fact_fares GROUP BY ALL),
rest AS (
  SELECT a.source_iata, a.destination_iata, a.class, a.airline, SUM(b.sc) AS sc, SUM(b.n) AS n
  FROM own a LEFT JOIN own b ON a.source_iata = b.source_iata AND a.destination_iata = b.destination_iata
    AND a.class = b.class AND a.airline <> b.airline GROUP BY ALL)
SELECT source_iata, destination_iata, class, airline, own.n AS booking_count,
  {CENTS_MEAN_OF_SUMS.replace("sc", "own.sc").replace("* n)", "* own.n)").replace("+ n)", "+ own.n)")} AS avg_total_fare_bdt,
  {CENTS_MEAN_OF_SUMS.replace("sc", "rest.sc").replace("* n)", "* rest.n)").replace("+ n)", "+ rest.n)")} AS competitor_avg_fare_bdt,
  100.0 * own.n / (own.n + COALESCE(rest.n, 0)) AS booking_share_pct
FROM own JOIN rest USING (source_iata, destination_iata, class, airline)"""
