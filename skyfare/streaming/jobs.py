"""Streaming reports: staged fare rows land in the staging table by batch
and stream through the job until drained.

Each function takes a Spark session and the folder holding the fare tables,
lands the staged rows in a fresh store, runs its stream to completion
(available-now trigger) and returns the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.operators.kpis import airline_fare_state
from skyfare.plans.facts import store_facts
from skyfare.plans.report_sql import CENTS_MEAN, NEW_FACTS_CTE, with_verdict
from skyfare.plans.store import STAGING, FareStore
from skyfare.sources.tables import named_table, new_work_dir
from skyfare.streaming.common import drain
from skyfare.streaming.fact_stream import start_fact_stream, streamed_facts
from skyfare.streaming.kpi_stream import (
    airline_kpis, daily_fares, hourly_quality, start_airline_kpi_stream,
    start_daily_fare_stream, start_hourly_quality_stream,
)
from skyfare.streaming.low_fares import low_fares, start_low_fare_stream
from skyfare.streaming.upload_stream import start_upload_stream, upload_progress


def files_per_trigger(spark: SparkSession) -> int:
    """Micro-batch size in files: a few files per core of the cluster."""
    return 4 * spark.sparkContext.defaultParallelism


def land_staging(spark: SparkSession, tables_dir: str, label: str) -> FareStore:
    """Write the staged rows into a fresh store's staging table by batch."""
    store = FareStore(new_work_dir(spark, label))
    stage(store, named_table(spark, tables_dir, "fare_staging"))
    return store


def stage(store: FareStore, rows: DataFrame) -> None:
    """Make rows with the staging columns the new contents of their batches."""
    load = store.load(rows.sparkSession, STAGING)
    load.write({STAGING: rows.withColumns({"is_valid": F.lit(True), "validation_message": F.lit(None).cast("string")})})
    load.publish(rows)


def streaming_fact_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream staged batches into facts; the facts once the stream drains."""
    store = land_staging(spark, tables_dir, "fact-stream")
    facts, rejects = f"{store.root}/stream_facts", f"{store.root}/stream_quarantine"
    drain(start_fact_stream(spark, store, facts, rejects, f"{store.root}/_checkpoints/facts", files_per_trigger(spark)))
    return streamed_facts(spark, store, facts, rejects)


def streaming_upload_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load uploads at their first arrival; the facts and their mean fare after each."""
    store = FareStore(new_work_dir(spark, "upload-stream"))
    facts = named_table(spark, tables_dir, "fact_fares")
    store_facts(facts, store, facts)
    arrivals, sink = f"{store.root}/arrivals", f"{store.root}/stream_uploads"
    named_table(spark, tables_dir, "upload_arrivals").write.parquet(arrivals)
    drain(start_upload_stream(spark, arrivals, named_table(spark, tables_dir, "fare_csv_lines"), store, sink,
                              f"{store.root}/_checkpoints/uploads", files_per_trigger(spark)))
    return upload_progress(spark, store, sink)


def streaming_airline_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airline fare KPIs kept current while staged batches stream in."""
    store = land_staging(spark, tables_dir, "kpi-stream")
    sink = f"{store.root}/stream_airline_state"
    q = start_airline_kpi_stream(
        spark, store.files(STAGING), sink, f"{store.root}/_checkpoints/airline", files_per_trigger(spark)
    )
    drain(q)
    base = airline_fare_state(named_table(spark, tables_dir, "fact_fares"))
    return airline_kpis(spark, sink, base)


def hourly_load_quality_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged and rejected rows per hour of load time, from the stream."""
    store = land_staging(spark, tables_dir, "hourly-stream")
    sink = f"{store.root}/stream_hourly"
    q = start_hourly_quality_stream(
        spark, store.files(STAGING), sink, f"{store.root}/_checkpoints/hourly", files_per_trigger(spark)
    )
    drain(q)
    return hourly_quality(spark, sink)


def watermarked_daily_fares_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fare per departure day, without late loads, and whether the day is closed."""
    store = land_staging(spark, tables_dir, "daily-stream")
    sink = f"{store.root}/stream_daily"
    q = start_daily_fare_stream(
        spark, store.files(STAGING), sink, f"{store.root}/_checkpoints/daily",
        max_files=files_per_trigger(spark),
    )
    drain(q)
    return daily_fares(spark, sink).orderBy(F.col("departure_day"))


def streaming_low_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newly loaded fares that undercut all earlier ones of their route and class."""
    store = land_staging(spark, tables_dir, "low-fares")
    sink = f"{store.root}/stream_low_fares"
    drain(start_low_fare_stream(spark, store.files(STAGING), sink, f"{store.root}/_checkpoints/low_fares", files_per_trigger(spark)))
    return low_fares(spark, sink, named_table(spark, tables_dir, "fact_fares"))


# SQL statements of the drained stream results (DuckDB dialect, tables as views).
HOURLY_QUALITY_SQL = with_verdict("""
SELECT date_trunc('hour', ingestion_timestamp) AS window_start, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE NOT is_valid) AS invalid_rows
FROM verdict GROUP BY 1""")
STREAMED_AIRLINE_KPIS_SQL = with_verdict(f"""
SELECT airline, {CENTS_MEAN} AS avg_total_fare_bdt, COUNT(*) AS record_count
FROM (SELECT airline, total_fare_bdt AS t FROM fact_fares
      UNION ALL SELECT airline, total_fare_bdt FROM new_facts)
GROUP BY airline""", NEW_FACTS_CTE)
LOW_FARES_SQL = with_verdict("""
SELECT flight_price_id, source_iata, destination_iata, class, total_fare_bdt, previous_low_bdt
FROM (SELECT *, MIN(total_fare_bdt) OVER (
        PARTITION BY source_iata, destination_iata, class ORDER BY loaded NULLS FIRST, flight_price_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_low_bdt
      FROM (SELECT id AS flight_price_id, source AS source_iata, destination AS destination_iata, class,
              CAST(base_fare_bdt + tax_surcharge_bdt AS DECIMAL(12,2)) AS total_fare_bdt, ingestion_timestamp AS loaded
            FROM verdict WHERE is_valid
            UNION ALL
            SELECT NULL, source_iata, destination_iata, class, MIN(total_fare_bdt), NULL
            FROM fact_fares GROUP BY ALL))
WHERE flight_price_id IS NOT NULL AND total_fare_bdt < previous_low_bdt""")
