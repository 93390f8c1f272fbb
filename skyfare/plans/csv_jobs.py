"""Reports over raw CSV uploads (a line table of files).

Each function takes a Spark session and the folder holding the fare tables,
and returns a DataFrame.  Jobs that write keep their tables in a fresh folder
under the session's shared scratch root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.functions.text import base_name
from skyfare.operators.ingest import staging_defaults
from skyfare.plans.defaults import DEFAULT_BATCH_ID, DEFAULT_RUN_TS
from skyfare.plans.ingest import allocate_ids, ingest_lines, typed_records, uploaded_files
from skyfare.plans.store import FareStore
from skyfare.schemas import FARE_COLUMNS
from skyfare.sources.csv_lines import (
    CsvHeaderError, fare_text_records, file_record_counts, header_fields, line_layout, record_texts,
)
from skyfare.sources.tables import named_table, new_work_dir, require_input


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return named_table(spark, tables_dir, "fare_csv_lines")


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data record's 17 fields as text, bound by header name."""
    return fare_text_records(_lines(spark, tables_dir)).select(*FARE_COLUMNS)


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each header field of each file with its normalized column name.

    Fails when two fields of one file normalize to the same name.
    """
    fields = header_fields(_lines(spark, tables_dir))
    dups = fields.groupBy("file_path", "column_name").count().filter("count > 1").limit(1).collect()
    if dups:
        raise CsvHeaderError(
            f"{dups[0]['file_path']}: two header fields normalize to {dups[0]['column_name']!r}"
        )
    return fields.withColumnRenamed("file_path", "file_name")


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure and arrival of each record as wall-clock timestamps."""
    return typed_records(_lines(spark, tables_dir)).select(
        "file_name", "source_row_number", "departure_date_time", "arrival_date_time"
    )


def coerce_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numeric fields of each record in their storage types."""
    return typed_records(_lines(spark, tables_dir)).select(
        "file_name", "source_row_number", "duration_hrs", "base_fare_bdt",
        "tax_surcharge_bdt", "total_fare_bdt", "days_before_departure",
    )


def file_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: its path, the base name records are tagged with, and records."""
    return file_record_counts(_lines(spark, tables_dir)).select(
        "file_path", base_name("file_path").alias("file_name"), "records"
    )


def source_row_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record numbers per file, in file order, with each record's airline."""
    return fare_text_records(_lines(spark, tables_dir), columns=["airline"]).select(
        "file_name", "source_row_number", "airline"
    )


def _id_floor(spark: SparkSession, tables_dir: str) -> int:
    best = 0
    for name, col in (("fare_staging", "id"), ("fact_fares", "flight_price_id")):
        v = named_table(spark, tables_dir, name).agg(F.max(col)).first()[0]
        if v is not None:
            best = max(best, int(v))
    return best


def surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New ids for every record, after the highest stored id."""
    lines = _lines(spark, tables_dir)
    layout = line_layout(lines)
    starts = allocate_ids(uploaded_files(lines, layout), _id_floor(spark, tables_dir)).select("file_path", "id_start")
    return record_texts(lines, layout=layout, per_file=starts).select(
        base_name("file_path").alias("file_name"), "source_row_number",
        (F.col("id_start") + F.col("source_row_number")).cast("long").alias("id"))


def column_defaults(
    spark: SparkSession, tables_dir: str,
    run_ts: dt.datetime = DEFAULT_RUN_TS, batch_id: str = DEFAULT_BATCH_ID,
) -> DataFrame:
    """Staging defaults of newly staged records."""
    recs = fare_text_records(_lines(spark, tables_dir), columns=["airline"])
    return staging_defaults(recs, run_ts, batch_id).select(
        "file_name", "source_row_number", "is_valid", "validation_message",
        "ingestion_timestamp", "batch_id",
    )


def _ingest(spark: SparkSession, tables_dir: str, label: str) -> tuple[FareStore, DataFrame]:
    path = f"{tables_dir.rstrip('/')}/fare_csv_lines.parquet"
    require_input(spark, [path])
    store = FareStore(new_work_dir(spark, label))
    staged = ingest_lines(
        spark, _lines(spark, tables_dir), store, DEFAULT_RUN_TS,
        extra_ids=((named_table(spark, tables_dir, "fare_staging"), "id"),
                   (named_table(spark, tables_dir, "fact_fares"), "flight_price_id")),
    )
    return store, staged


def staging_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage each file as its own batch; rows written per batch, read back."""
    store, _ = _ingest(spark, tables_dir, "staging-append")
    return store.read_staging(spark).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows_written")
    )


def csv_ingest_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed staged rows of every record, after writing them to staging."""
    store, _ = _ingest(spark, tables_dir, "csv-ingest")
    return store.read_staging(spark).select("file_name", "source_row_number", *FARE_COLUMNS)
