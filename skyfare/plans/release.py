"""Quarantined records: their history, and their release after correction.

A rerun of a batch rejects its records anew, so one record can have a row for
every run.  Only the batch's latest run says which records are still held.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.operators.enrich import to_facts
from skyfare.operators.quality import verdict
from skyfare.plans.facts import fare_totals
from skyfare.plans.kpi_refresh import refresh_kpis
from skyfare.plans.store import FACTS, FARE_TOTALS, REVIEWS, FareStore

RECORD = ("batch_id", "file_name", "source_row_number")


def quarantine_history(quarantined: DataFrame) -> DataFrame:
    """When runs first and last rejected each record, how many did, and whether it is still held.

    Everything is rolled up from one aggregate of a row per record.
    """
    at = F.col("quarantine_timestamp")
    records = quarantined.groupBy(*RECORD).agg(
        F.min(at).alias("first_quarantined_at"), F.max(at).alias("last_quarantined_at"), F.count_distinct(at).alias("runs"))
    latest = records.groupBy(F.col("batch_id").alias("of_batch")).agg(F.max("last_quarantined_at").alias("latest"))
    return records.join(latest, F.col("batch_id").eqNullSafe(F.col("of_batch"))).select(
        *records.columns, F.col("last_quarantined_at").eqNullSafe(F.col("latest")).alias("still_quarantined"))


def held_records(quarantined: DataFrame) -> DataFrame:
    """The row that stands for each record of its batch's latest run: the one with the greatest id."""
    latest = quarantined.groupBy(F.col("batch_id").alias("of_batch")).agg(F.max("quarantine_timestamp").alias("latest"))
    last_run = quarantined.join(
        latest, F.col("batch_id").eqNullSafe(F.col("of_batch")) & F.col("quarantine_timestamp").eqNullSafe(F.col("latest")), "left_semi")
    return last_run.groupBy(*RECORD).agg(F.max_by(F.struct(*quarantined.columns), "id").alias("row")).select("row.*")


def release_quarantined(spark: SparkSession, quarantined: DataFrame, store: FareStore, run_ts: dt.datetime) -> DataFrame:
    """Judge the held records again and load those now valid as facts.

    ``quarantined`` has the staging columns, with corrections in place, and
    ``quarantine_timestamp``; it is not changed.  Each judgement is kept as a
    review.  A released record is closed by its review, so running again
    releases nothing twice; a later run of its batch that rejects it under a
    new id opens it again.  Facts and reviews are published together, and then
    the KPI tables follow.  Returns the reviews of this run.
    """
    reviews = store.read(spark, REVIEWS)
    closed = reviews.filter("released").select("id")
    judged = verdict(held_records(quarantined).join(closed, "id", "left_anti"))
    load = store.load(spark, REVIEWS, FACTS, FARE_TOTALS)
    now = judged.select("batch_id", "id", F.col("is_valid").alias("released"), "validation_message",
                        F.lit(run_ts).cast("timestamp").alias("reviewed_at"), F.lit(load.load_id).alias("review"))
    batches = quarantined.select("batch_id").distinct()
    new_facts = to_facts(judged.filter("is_valid"), run_ts)
    grown = new_facts.select(F.col("batch_id").alias("of_batch")).distinct()

    def of_grown(rows: DataFrame) -> DataFrame:
        return rows.join(grown, F.col("batch_id").eqNullSafe(F.col("of_batch")), "left_semi")

    known = reviews.join(batches.withColumnRenamed("batch_id", "of_batch"), F.col("batch_id").eqNullSafe(F.col("of_batch")), "left_semi")
    load.write({REVIEWS: known.unionByName(now), FACTS: of_grown(store.read_facts(spark)).unionByName(new_facts)})
    load.write({FARE_TOTALS: fare_totals(load.rows(FACTS))})
    written = load.rows(FACTS)
    load.publish(batches, only={FACTS: written, FARE_TOTALS: written})
    if not written.isEmpty():
        refresh_kpis(spark, store, run_ts)
    return load.rows(REVIEWS).filter(F.col("review") == load.load_id).select("id", "batch_id", "released", "validation_message")
