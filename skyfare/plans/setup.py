"""Create the fare tables if they do not exist yet.

The tables belong to the SQL catalog, under the store's database; what the jobs
load is what plain SQL sees.  Existing tables keep their columns and rows.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from skyfare.plans.store import ANALYTICS_TABLES, STAGING_TABLES, FareStore


def init_staging_tables(spark: SparkSession, store: FareStore) -> list[str]:
    """Staging, quarantine and what validation keeps; returns the names created now."""
    return store.create(spark, STAGING_TABLES)


def init_analytics_tables(spark: SparkSession, store: FareStore) -> list[str]:
    """Facts, their totals, the four KPI tables and the run log; returns the names created now."""
    return store.create(spark, ANALYTICS_TABLES)
