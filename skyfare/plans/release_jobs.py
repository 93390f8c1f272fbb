"""Reports on quarantined records and their release after correction.

Each function takes a Spark session and the folder holding the fare tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfare.plans import release
from skyfare.plans.defaults import DEFAULT_RUN_TS
from skyfare.plans.facts import store_facts
from skyfare.plans.store import FareStore
from skyfare.sources.tables import named_table, new_work_dir


def quarantine_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last rejection of every quarantined record, and whether it is still held."""
    return release.quarantine_history(named_table(spark, tables_dir, "fare_quarantine"))


def quarantine_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the held records again; those now valid join the facts and the KPIs."""
    store = FareStore(new_work_dir(spark, "release"))
    facts = named_table(spark, tables_dir, "fact_fares")
    store_facts(facts, store, facts)
    return release.release_quarantined(spark, named_table(spark, tables_dir, "fare_quarantine"), store, DEFAULT_RUN_TS)


# SQL statement of the history (DuckDB dialect, tables as views).
QUARANTINE_HISTORY_SQL = """
SELECT batch_id, file_name, source_row_number,
  MIN(quarantine_timestamp) AS first_quarantined_at, MAX(quarantine_timestamp) AS last_quarantined_at,
  COUNT(DISTINCT quarantine_timestamp) AS runs,
  MAX(quarantine_timestamp) IS NOT DISTINCT FROM
    (SELECT MAX(b.quarantine_timestamp) FROM fare_quarantine b WHERE b.batch_id = q.batch_id) AS still_quarantined
FROM fare_quarantine q GROUP BY batch_id, file_name, source_row_number"""
