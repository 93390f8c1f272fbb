"""Jobs that create the SQL tables, load them and report what SQL sees.

Each function takes a Spark session and the folder holding the fare tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.plans.defaults import DEFAULT_RUN_TS
from skyfare.plans.facts import store_facts
from skyfare.plans.kpi_jobs import all_facts
from skyfare.plans.kpi_refresh import refresh_kpis
from skyfare.plans.quality_jobs import validated_store
from skyfare.plans.setup import init_analytics_tables, init_staging_tables
from skyfare.plans.store import FACTS, KPI_TABLES, QUARANTINE, STAGING, FareStore
from skyfare.sources.loads import LoadTable
from skyfare.sources.tables import new_work_dir


def filled_columns(spark: SparkSession, store: FareStore, tables: list[LoadTable]) -> DataFrame:
    """SQL type and number of filled rows of every column, as plain SQL sees the tables."""

    def one(table: LoadTable) -> DataFrame:
        rows = spark.sql(f"SELECT * FROM {store.database}.{table.name}")
        counts = rows.agg(*(F.count(c).alias(c) for c in rows.columns))
        return counts.select(F.inline(F.array(*(
            F.struct(F.lit(table.name).alias("table_name"), F.lit(c).alias("column_name"), F.lit(kind).alias("data_type"), F.col(c).alias("filled_rows"))
            for c, kind in rows.dtypes))))

    return reduce(DataFrame.union, map(one, tables))


def staging_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create staging and quarantine, load all staged rows, and show both tables' columns."""
    store = validated_store(spark, tables_dir, "staging-tables")[0]
    init_staging_tables(spark, store)  # a second creation changes nothing
    return filled_columns(spark, store, [STAGING, QUARANTINE])


def analytics_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the fact and KPI tables, load all facts and their KPIs, and show the tables' columns."""
    store = FareStore(new_work_dir(spark, "analytics-tables"))
    init_analytics_tables(spark, store)
    facts = all_facts(spark, tables_dir)
    store_facts(facts, store, facts)
    refresh_kpis(spark, store, DEFAULT_RUN_TS)
    init_analytics_tables(spark, store)  # a second creation changes nothing
    return filled_columns(spark, store, [FACTS, *KPI_TABLES])
