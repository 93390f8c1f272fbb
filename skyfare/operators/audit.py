"""Consistency checks across staging, facts, the run log and stored KPIs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfare.functions.timeutil import utc_wall_clock
from skyfare.operators.kpis import avg_fare_by_airline


def batch_reconciliation(summary: DataFrame) -> DataFrame:
    """Per batch: staged, valid, quarantined and fact rows, and whether the
    split balances (valid + quarantined = staged).  Facts are the valid rows
    of batches that pass the gate, else 0."""
    return summary.select(
        "batch_id",
        F.col("total_rows").alias("staged_rows"),
        "valid_rows",
        F.col("invalid_count").alias("quarantined_rows"),
        F.when(F.col("gate_passed"), F.col("valid_rows")).otherwise(F.lit(0)).cast("long")
        .alias("fact_rows"),
        ((F.col("valid_rows") + F.col("invalid_count")) == F.col("total_rows")).alias("balanced"),
    )


def batch_referential_check(
    runs: DataFrame, staged: DataFrame, facts: DataFrame
) -> DataFrame:
    """Findings between the run log and the loaded tables.

    'missing_run': a batch of staging or facts absent from the run log (rows
    = its rows in those tables).  'success_without_facts': a successful run
    with no facts (rows = 0).  'unfinished_with_facts': a run in another state
    that has facts (rows = their count).  NULL batch ids are ignored.
    """
    loaded = staged.select("batch_id").unionByName(facts.select("batch_id")).filter(
        F.col("batch_id").isNotNull()
    ).groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    run_ids = runs.select("batch_id").filter(F.col("batch_id").isNotNull()).distinct()
    missing = loaded.join(run_ids, "batch_id", "left_anti").select(
        "batch_id", F.lit("missing_run").alias("issue"), "rows"
    )
    fact_counts = facts.filter(F.col("batch_id").isNotNull()).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("fact_rows")
    )
    r = runs.filter(F.col("batch_id").isNotNull()).select("batch_id", "state").join(
        fact_counts, "batch_id", "left"
    )
    success_empty = r.filter((F.col("state") == "success") & F.col("fact_rows").isNull()).select(
        "batch_id", F.lit("success_without_facts").alias("issue"), F.lit(0).cast("long").alias("rows")
    )
    unfinished = r.filter(
        ~F.coalesce(F.col("state") == "success", F.lit(False)) & F.col("fact_rows").isNotNull()
    ).select(
        "batch_id", F.lit("unfinished_with_facts").alias("issue"),
        F.col("fact_rows").alias("rows"),
    )
    return missing.unionByName(success_empty).unionByName(unfinished)


def normalized_name() -> Column:
    """Trim, collapse inner white-space runs to one space, lower-case."""
    trimmed = F.regexp_replace(F.col("raw"), r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"(?U)\s+", " "))


def airline_name_variants(*tables: DataFrame) -> DataFrame:
    """Airline spellings that differ only in case or white space.

    Rows per raw spelling are counted first (partial aggregation), so only
    one row per spelling is normalized and regrouped.
    """
    raw = None
    for t in tables:
        part = t.select(F.col("airline").alias("raw")).filter(F.col("raw").isNotNull())
        raw = part if raw is None else raw.unionByName(part)
    per = raw.groupBy("raw").agg(F.count(F.lit(1)).alias("n"))
    return per.withColumn("normalized", normalized_name()).groupBy("normalized").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("n").cast("long").alias("rows")
    ).filter(F.col("variants") >= 2)


def kpi_fact_consistency(stored: DataFrame, facts: DataFrame) -> DataFrame:
    """Stored airline KPIs against values recomputed from the facts."""
    s = stored.select(
        F.col("airline").alias("s_airline"),
        F.col("record_count").alias("stored_count"),
        F.col("avg_total_fare_bdt").alias("stored_avg"),
    )
    f = avg_fare_by_airline(facts).select(
        F.col("airline").alias("f_airline"),
        F.col("record_count").alias("f_count"),
        F.col("avg_total_fare_bdt").alias("fact_avg"),
    )
    j = s.join(f, s["s_airline"].eqNullSafe(f["f_airline"]), "full_outer")
    present = F.col("s_airline").isNotNull() & F.col("f_airline").isNotNull()
    return j.select(
        F.coalesce("s_airline", "f_airline").alias("airline"),
        "stored_count", "stored_avg",
        F.coalesce("f_count", F.lit(0)).cast("long").alias("fact_count"),
        "fact_avg",
        F.coalesce(
            present & (F.col("stored_count") == F.col("f_count"))
            & (F.col("stored_avg") == F.col("fact_avg")),
            F.lit(False),
        ).alias("agrees"),
    )


def lineage_by_airline(valid: DataFrame) -> DataFrame:
    """Per airline: distinct source files and batches, and fact rows."""
    return valid.groupBy("airline").agg(
        F.count_distinct("file_name").alias("source_files"),
        F.count_distinct("batch_id").alias("batches"),
        F.count(F.lit(1)).alias("fact_rows"),
    )


LATE_DEPARTURE_DAYS = 30


def late_departures(staged: DataFrame, days: int = LATE_DEPARTURE_DAYS) -> DataFrame:
    """Per batch: rows whose departure lies more than ``days`` before the
    batch was loaded, i.e. fares for flights that had long left when the
    upload arrived.

    The load time is the batch's earliest ``ingestion_timestamp`` read as a
    UTC wall clock.  Rows are counted by batch and departure time before they
    meet the one-row-per-batch table of load times.
    """
    loaded = utc_wall_clock(staged.sparkSession, F.col("ingestion_timestamp"))
    loads = staged.groupBy("batch_id").agg(F.min(loaded).alias("loaded_at"))
    times = staged.groupBy("batch_id", "departure_date_time").agg(F.count(F.lit(1)).alias("n"))
    j = times.join(loads, "batch_id")
    late = F.col("departure_date_time") < F.col("loaded_at") - F.make_dt_interval(F.lit(days))
    return j.groupBy("batch_id").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(late, F.col("n")).otherwise(0)).alias("late_rows"),
        F.min(F.when(late, F.col("departure_date_time"))).alias("earliest_late_departure"),
        F.first("loaded_at").alias("loaded_at"),
    )
