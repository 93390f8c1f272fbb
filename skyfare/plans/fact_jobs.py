"""Reports and jobs that turn valid staged rows into facts.

Each function takes a Spark session and the folder holding the fare tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.operators.enrich import (
    date_parts, peak_season, project_rename as project_fields,
    recomputed_total, to_facts,
)
from skyfare.operators.quality import verdict
from skyfare.plans.defaults import DEFAULT_RUN_TS
from skyfare.plans.report_sql import NEW_FACTS_CTE, with_verdict
from skyfare.plans.facts import load_facts, store_facts
from skyfare.plans.store import FACTS, FareStore
from skyfare.schemas import FACT_SCHEMA
from skyfare.sources.tables import named_table, new_work_dir, read_table


def valid_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows with no rule hit and no constraint finding."""
    return verdict(named_table(spark, tables_dir, "fare_staging")).filter("is_valid")


def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven transform fields of each valid row, renamed."""
    return project_fields(valid_staged(spark, tables_dir))


def recompute_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stated and recomputed total of each valid row, and whether they differ."""
    v = valid_staged(spark, tables_dir)
    return v.select(
        F.col("id").alias("flight_price_id"),
        F.col("total_fare_bdt").alias("stated_total"),
        recomputed_total().alias("total_fare_bdt"),
    ).withColumn("changed", F.col("stated_total") != F.col("total_fare_bdt"))


def date_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure date, month and year of every staged row."""
    return named_table(spark, tables_dir, "fare_staging").select("id", *[
        c.alias(n) for n, c in date_parts().items()
    ])


def peak_season_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak-season flag of every staged row."""
    return named_table(spark, tables_dir, "fare_staging").select(
        "id", "seasonality", peak_season().alias("is_peak_season")
    )


def batch_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch id and the run's one load time of each fact row."""
    return to_facts(valid_staged(spark, tables_dir), DEFAULT_RUN_TS).select(
        "flight_price_id", "batch_id", "ingestion_timestamp"
    )


def drop_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The columns of the facts as written, in order."""
    path = new_work_dir(spark, "fact-columns")
    to_facts(valid_staged(spark, tables_dir), DEFAULT_RUN_TS).write.parquet(path)
    stored = spark.read.parquet(path).schema.fields
    return spark.createDataFrame(
        [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(stored, 1)],
        "position int, column_name string, data_type string")


def _new_facts_store(spark: SparkSession, tables_dir: str, label: str) -> FareStore:
    store = FareStore(new_work_dir(spark, label))
    valid = valid_staged(spark, tables_dir)
    load_facts(valid, store, DEFAULT_RUN_TS, valid.select("batch_id").distinct())
    return store


def fact_transform_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich every valid staged row into a fact and append it by batch."""
    store = _new_facts_store(spark, tables_dir, "facts")
    return store.read_facts(spark)


def fact_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts plus the new facts, read back from the fact table."""
    store = FareStore(new_work_dir(spark, "fact-append"))
    old = named_table(spark, tables_dir, "fact_fares")
    store_facts(old, store, old)
    valid = valid_staged(spark, tables_dir)
    load_facts(valid, store, DEFAULT_RUN_TS, valid.select("batch_id").distinct())
    return store.read_facts(spark)


def clustered_write(
    spark: SparkSession, tables_dir: str,
    source: str = "QDH", destination: str = "QCX", year: int = 2024,
) -> DataFrame:
    """Lay facts out by departure year, sorted by route and date; look one up.

    The read-back filter prunes to one year's folder and, through Parquet
    min/max statistics on the sorted columns, to the row groups of the route.
    """
    path = f"{new_work_dir(spark, 'clustered')}/fact_fares"
    facts = named_table(spark, tables_dir, "fact_fares")
    (
        facts.repartitionByRange("departure_year", *FACTS.sort)
        .sortWithinPartitions("departure_year", *FACTS.sort)
        .write.mode("overwrite").partitionBy("departure_year").parquet(path)
    )
    back = read_table(spark, path, FACT_SCHEMA)
    return back.filter(
        (F.col("departure_year") == year)
        & (F.col("source_iata") == source) & (F.col("destination_iata") == destination)
    ).select(*FACT_SCHEMA.fieldNames())


# SQL statements of what the reports above return (DuckDB dialect, tables as views).
TRANSFORM_FIELDS_SQL = with_verdict("""
SELECT id AS flight_price_id, airline, source AS source_iata, destination AS destination_iata,
  departure_date_time, class, seasonality, days_before_departure, base_fare_bdt,
  tax_surcharge_bdt, total_fare_bdt
FROM verdict WHERE is_valid""")
RECOMPUTED_TOTAL_SQL = with_verdict("""
SELECT id AS flight_price_id, total_fare_bdt AS stated_total,
  CAST(base_fare_bdt + tax_surcharge_bdt AS DECIMAL(12,2)) AS total_fare_bdt,
  total_fare_bdt <> CAST(base_fare_bdt + tax_surcharge_bdt AS DECIMAL(12,2)) AS changed
FROM verdict WHERE is_valid""")
DATE_PARTS_SQL = """
SELECT id, CAST(departure_date_time AS DATE) AS departure_date,
  CAST(month(departure_date_time) AS INTEGER) AS departure_month,
  CAST(year(departure_date_time) AS INTEGER) AS departure_year
FROM fare_staging"""
PEAK_FLAG_SQL = """
SELECT id, seasonality, COALESCE(seasonality IN ('Winter Holidays', 'Eid'), FALSE) AS is_peak_season
FROM fare_staging"""
BATCH_STAMP_SQL = with_verdict(
    "SELECT flight_price_id, batch_id, ingestion_timestamp FROM new_facts", NEW_FACTS_CTE
)
NEW_FACTS_SQL = with_verdict("SELECT * FROM new_facts", NEW_FACTS_CTE)
FACTS_AFTER_APPEND_SQL = with_verdict(
    "SELECT * FROM fact_fares UNION ALL SELECT * FROM new_facts", NEW_FACTS_CTE
)
ROUTE_LOOKUP_SQL = """
SELECT * FROM fact_fares
WHERE departure_year = 2024 AND source_iata = 'QDH' AND destination_iata = 'QCX'"""
