"""Reports and jobs over staged fare rows: rules, verdicts, quarantine, gate.

Each function takes a Spark session and the folder holding the fare tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.operators import audit, duplicates
from skyfare.operators.quality import (
    RULES_BY_NAME, apply_rules as apply_fare_rules, batch_summary, gate, verdict,
    rule_hits,
)
from skyfare.plans.defaults import DEFAULT_RUN_TS
from skyfare.plans.report_sql import RUN_TS, with_verdict
from skyfare.plans.store import QUARANTINE, FareStore
from skyfare.plans.validate import annotate_quarantine, quarantine_rows, validate_rows
from skyfare.schemas import FARE_COLUMNS, STAGING_SCHEMA, VALIDATED_SCHEMA
from skyfare.sources.tables import named_table, new_work_dir


def _staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return named_table(spark, tables_dir, "fare_staging")


def _checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows with their verdict."""
    return verdict(_staging(spark, tables_dir))


def staging_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged row with its declared types."""
    return _staging(spark, tables_dir).select(*STAGING_SCHEMA.fieldNames())


def _rule_report(name: str):
    rule = RULES_BY_NAME[name]

    def report(spark: SparkSession, tables_dir: str) -> DataFrame:
        return _staging(spark, tables_dir).filter(rule.fires()).select(
            "id", F.lit(rule.message).alias("message")
        )

    report.__name__ = name
    report.__doc__ = f"Staged rows flagged by {name}: id, message ({rule.message!r})."
    return report


rule_required = _rule_report("rule_required")
rule_fares = _rule_report("rule_fares")
rule_duration = _rule_report("rule_duration")
rule_booking_window = _rule_report("rule_booking_window")
rule_time_order = _rule_report("rule_time_order")


def apply_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity and accumulated message of every staged row (fare rules)."""
    return apply_fare_rules(_staging(spark, tables_dir)).select(
        "id", "is_valid", "validation_message"
    )


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage-constraint findings of each staged row that has any."""
    return _checked(spark, tables_dir).filter("check_constraints").select(
        "id", "constraint_message"
    )


def select_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected staged rows with their full messages."""
    return _checked(spark, tables_dir).filter(~F.col("is_valid")).select(
        "id", "batch_id", "validation_message"
    )


def select_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows that pass every rule and constraint."""
    return _checked(spark, tables_dir).filter("is_valid").select("id", *FARE_COLUMNS, "batch_id")


def annotate_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine audit columns of every rejected row."""
    inv = _checked(spark, tables_dir).filter(~F.col("is_valid"))
    return annotate_quarantine(inv, DEFAULT_RUN_TS).select(
        "id", "batch_id", "quarantine_timestamp", "quarantine_reason_summary",
        "quarantine_notes", "is_valid",
    )


def quarantine_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows per batch and reason summary."""
    inv = _checked(spark, tables_dir).filter(~F.col("is_valid"))
    return annotate_quarantine(inv, DEFAULT_RUN_TS).groupBy(
        "batch_id", "quarantine_reason_summary"
    ).agg(F.count(F.lit(1)).alias("rows"))


def quarantine_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write rejected rows to a quarantine table by batch; read them back."""
    store = FareStore(new_work_dir(spark, "quarantine"))
    checked = _checked(spark, tables_dir)
    load = store.load(spark, QUARANTINE)
    load.write({QUARANTINE: quarantine_rows(checked, DEFAULT_RUN_TS)})
    load.publish(checked)
    return store.read_quarantine(spark).select(
        "id", *FARE_COLUMNS, "batch_id", "is_valid", "validation_message"
    )


def validated_store(spark: SparkSession, tables_dir: str, label: str) -> tuple[FareStore, DataFrame]:
    """Validate the staged rows into a fresh store: quarantine the rejects and
    keep the valid rows as the store's staging, batch by batch."""
    store = FareStore(new_work_dir(spark, label))
    staged = _staging(spark, tables_dir).withColumns({
        "is_valid": F.lit(True), "validation_message": F.lit(None).cast("string"),
    }).select(*VALIDATED_SCHEMA.fieldNames())
    return store, validate_rows(staged, store, DEFAULT_RUN_TS, raise_on_gate=False)


def purge_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per batch before and after removing rejected rows from staging."""
    store, summary = validated_store(spark, tables_dir, "purge")
    kept = store.read_staging(spark).groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_kept"))
    return summary.select("batch_id", F.col("total_rows").alias("rows_before")).join(
        kept, "batch_id", "left"
    ).select("batch_id", "rows_before", F.coalesce("rows_kept", F.lit(0)).alias("rows_kept"))


def staging_validate_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate all staged batches; the quarantined rows as written."""
    store, _ = validated_store(spark, tables_dir, "validate")
    return store.read_quarantine(spark).select(
        "id", "batch_id", "validation_message", "quarantine_reason_summary",
        "quarantine_timestamp", "quarantine_notes",
    )


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gate(batch_summary(_checked(spark, tables_dir)))


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows per batch before validation."""
    return _staging(spark, tables_dir).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("total_rows")
    )


def rule_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each rule flags, per batch (a row may count under several)."""
    return rule_hits(_checked(spark, tables_dir))


def invalid_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows per batch, each row once."""
    return _checked(spark, tables_dir).groupBy("batch_id").agg(
        F.count_if(~F.col("is_valid")).alias("invalid_count")
    )


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-batch validation summary."""
    return batch_summary(_checked(spark, tables_dir))


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: rounded invalid share and whether it passes the gate."""
    return _summary(spark, tables_dir).select("batch_id", "invalid_pct", "gate_passed")


def skip_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: valid rows and whether its facts would be loaded."""
    return _summary(spark, tables_dir).select(
        "batch_id", "valid_rows",
        (F.col("gate_passed") & (F.col("valid_rows") > 0)).alias("loads_facts"),
    )


def batch_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: does valid + quarantined equal staged, and fact rows."""
    return audit.batch_reconciliation(_summary(spark, tables_dir))


def duplicate_record_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records staged more than once: first id, copies, batches."""
    return duplicates.duplicate_record_groups(_staging(spark, tables_dir))


def dedup_staged_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One id per set of identical records, with the set's size."""
    return duplicates.dedup_records(_staging(spark, tables_dir))


def check_unique_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File positions staged twice and fact ids that would collide."""
    return duplicates.repeated_keys(
        _staging(spark, tables_dir), named_table(spark, tables_dir, "fact_fares")
    )


# SQL statements of what the reports above return (DuckDB dialect, tables as views).
_FARE_COLS = ", ".join(FARE_COLUMNS)

STAGING_ROWS_SQL = "SELECT * FROM fare_staging"

RULE_REQUIRED_SQL = """SELECT id, 'Missing required column values' AS message FROM fare_staging
WHERE COALESCE(airline IS NULL OR source IS NULL OR destination IS NULL OR base_fare_bdt IS NULL
   OR tax_surcharge_bdt IS NULL OR total_fare_bdt IS NULL, FALSE)"""
RULE_FARES_SQL = """SELECT id, 'Negative or zero fare' AS message FROM fare_staging
WHERE COALESCE(base_fare_bdt <= 0 OR tax_surcharge_bdt < 0 OR total_fare_bdt <= 0, FALSE)"""
RULE_DURATION_SQL = """SELECT id, 'Invalid duration' AS message FROM fare_staging
WHERE COALESCE(duration_hrs <= 0 OR duration_hrs > 40, FALSE)"""
RULE_BOOKING_WINDOW_SQL = """SELECT id, 'Days before departure out of range' AS message FROM fare_staging
WHERE COALESCE(days_before_departure < 0 OR days_before_departure > 365, FALSE)"""
RULE_TIME_ORDER_SQL = """SELECT id, 'Departure after arrival' AS message FROM fare_staging
WHERE COALESCE(departure_date_time >= arrival_date_time, FALSE)"""

RULE_VERDICT_SQL = with_verdict(
    "SELECT id, rule_message IS NULL AS is_valid, rule_message AS validation_message FROM checked"
)
CONSTRAINT_FINDINGS_SQL = with_verdict(
    "SELECT id, constraint_message FROM checked WHERE constraint_message IS NOT NULL"
)
INVALID_ROWS_SQL = with_verdict(
    "SELECT id, batch_id, validation_message FROM verdict WHERE NOT is_valid"
)
VALID_ROWS_SQL = with_verdict(f"SELECT id, {_FARE_COLS}, batch_id FROM verdict WHERE is_valid")
QUARANTINE_AUDIT_SQL = with_verdict(f"""
SELECT id, batch_id, {RUN_TS} AS quarantine_timestamp,
  left(validation_message, 500) AS quarantine_reason_summary,
  CAST(NULL AS VARCHAR) AS quarantine_notes, FALSE AS is_valid
FROM verdict WHERE NOT is_valid""")
QUARANTINE_REASON_COUNTS_SQL = with_verdict("""
SELECT batch_id, left(validation_message, 500) AS quarantine_reason_summary, COUNT(*) AS rows
FROM verdict WHERE NOT is_valid GROUP BY 1, 2""")
QUARANTINED_ROWS_SQL = with_verdict(f"""
SELECT id, {_FARE_COLS}, batch_id, FALSE AS is_valid, validation_message
FROM verdict WHERE NOT is_valid""")
QUARANTINE_WRITE_SQL = with_verdict(f"""
SELECT id, batch_id, validation_message,
  left(validation_message, 500) AS quarantine_reason_summary,
  {RUN_TS} AS quarantine_timestamp, CAST(NULL AS VARCHAR) AS quarantine_notes
FROM verdict WHERE NOT is_valid""")
PURGE_COUNTS_SQL = with_verdict(
    "SELECT batch_id, total_rows AS rows_before, valid_rows AS rows_kept FROM summary"
)
ROWS_PER_BATCH_SQL = "SELECT batch_id, COUNT(*) AS total_rows FROM fare_staging GROUP BY batch_id"
INVALID_PER_BATCH_SQL = with_verdict("SELECT batch_id, invalid_count FROM summary")
VALIDATION_SUMMARY_SQL = with_verdict("""
SELECT batch_id, total_rows, valid_rows, invalid_count, invalid_pct,
  invalid_count > 0 AS quarantined FROM gated""")
GATE_SQL = with_verdict("SELECT batch_id, invalid_pct, invalid_pct <= 90 AS gate_passed FROM gated")
LOADS_FACTS_SQL = with_verdict("""
SELECT batch_id, valid_rows, invalid_pct <= 90 AND valid_rows > 0 AS loads_facts FROM gated""")
RECONCILIATION_SQL = with_verdict("""
SELECT batch_id, total_rows AS staged_rows, valid_rows, invalid_count AS quarantined_rows,
  CASE WHEN invalid_pct <= 90 THEN valid_rows ELSE 0 END AS fact_rows,
  valid_rows + invalid_count = total_rows AS balanced
FROM gated""")
RULE_HITS_SQL = with_verdict("""
SELECT batch_id, rule, hits FROM flags UNPIVOT (hits FOR rule IN
  (rule_required, rule_fares, rule_duration, rule_booking_window, rule_time_order, check_constraints))""",
    """flags AS (
  SELECT batch_id,
    COUNT(*) FILTER (WHERE rule_message LIKE '%; Missing required column values%') AS rule_required,
    COUNT(*) FILTER (WHERE rule_message LIKE '%; Negative or zero fare%') AS rule_fares,
    COUNT(*) FILTER (WHERE rule_message LIKE '%; Invalid duration%') AS rule_duration,
    COUNT(*) FILTER (WHERE rule_message LIKE '%; Days before departure out of range%')
      AS rule_booking_window,
    COUNT(*) FILTER (WHERE rule_message LIKE '%; Departure after arrival%') AS rule_time_order,
    COUNT(*) FILTER (WHERE constraint_message IS NOT NULL) AS check_constraints
  FROM checked GROUP BY batch_id)""")
DUPLICATE_GROUPS_SQL = f"""
SELECT min(id) AS first_id, COUNT(*) AS copies, COUNT(DISTINCT batch_id) AS batches
FROM fare_staging GROUP BY {_FARE_COLS} HAVING COUNT(*) >= 2"""
DEDUP_SQL = f"SELECT min(id) AS id, COUNT(*) AS copies FROM fare_staging GROUP BY {_FARE_COLS}"
REPEATED_KEYS_SQL = """
SELECT 'file_row' AS "check", file_name || '#' || CAST(source_row_number AS VARCHAR) AS key_value,
  COUNT(*) AS occurrences
FROM fare_staging GROUP BY file_name, source_row_number HAVING COUNT(*) > 1
UNION ALL
SELECT 'fact_id', CAST(k AS VARCHAR), COUNT(*) FROM (
  SELECT id AS k FROM fare_staging UNION ALL SELECT flight_price_id FROM fact_fares)
GROUP BY k HAVING COUNT(*) > 1"""


def late_departure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged batch: rows whose flight left more than 30 days before the
    batch was loaded."""
    return audit.late_departures(_staging(spark, tables_dir))


LATE_DEPARTURES_SQL = """
WITH loads AS (
  SELECT batch_id, min(CAST(timezone('UTC', ingestion_timestamp) AS TIMESTAMP)) AS loaded_at
  FROM fare_staging GROUP BY batch_id)
SELECT s.batch_id, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE s.departure_date_time < l.loaded_at - INTERVAL 30 DAY) AS late_rows,
  min(s.departure_date_time) FILTER (WHERE s.departure_date_time < l.loaded_at - INTERVAL 30 DAY)
    AS earliest_late_departure,
  any_value(l.loaded_at) AS loaded_at
FROM fare_staging s JOIN loads l ON s.batch_id = l.batch_id GROUP BY s.batch_id"""
