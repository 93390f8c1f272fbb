"""Repeated records and repeated keys.

All checks are hash aggregations with map-side partial aggregation, so a
group of copies holding a large share of the rows is collapsed on each
executor before it is shuffled; no group is ever gathered as a list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfare.schemas import FARE_COLUMNS


def record_marks(columns: list[str] = FARE_COLUMNS) -> list[Column]:
    """Two hashes that are equal for equal records (NULL equals NULL, exact text).

    Together they have 128 bits, so different records share them about never,
    and a shuffle moves 16 bytes of a record instead of all its columns.
    Hashes skip NULLs, so which columns are NULL is hashed too.
    """
    missing = [F.col(c).isNull() for c in columns]
    return [F.xxhash64(F.lit(seed), *columns, *missing).alias(f"mark_{seed}") for seed in (0, 1)]


def record_copies(staged: DataFrame, columns: list[str] = FARE_COLUMNS) -> DataFrame:
    """One row per set of identical records.

    first_id (smallest id), copies (rows) and batches (distinct batch ids).
    """
    return staged.select("id", "batch_id", *record_marks(columns)).groupBy("mark_0", "mark_1").agg(
        F.min("id").alias("first_id"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("batch_id").alias("batches"),
    ).select("first_id", "copies", "batches")


def duplicate_record_groups(staged: DataFrame) -> DataFrame:
    """Sets of two or more identical records: first_id, copies, batches."""
    return record_copies(staged).filter(F.col("copies") >= 2)


def dedup_records(staged: DataFrame) -> DataFrame:
    """Keep the smallest id of each set of identical records: id, copies."""
    return staged.select("id", *record_marks()).groupBy("mark_0", "mark_1").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")
    ).select("id", "copies")


def repeated_keys(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Keys occurring more than once: check, key_value, occurrences.

    'file_row': a (file_name, source_row_number) position staged more than
    once.  'fact_id': an id the fact load would use (every staged id) that
    collides with another staged id or a stored fact id.
    """
    file_row = staged.groupBy("file_name", "source_row_number").agg(
        F.count(F.lit(1)).alias("occurrences")
    ).filter(F.col("occurrences") > 1).select(
        F.lit("file_row").alias("check"),
        F.concat_ws("#", "file_name", F.col("source_row_number").cast("string")).alias("key_value"),
        "occurrences",
    )
    ids = staged.select(F.col("id").alias("k")).unionByName(
        facts.select(F.col("flight_price_id").alias("k"))
    )
    fact_id = ids.groupBy("k").agg(F.count(F.lit(1)).alias("occurrences")).filter(
        F.col("occurrences") > 1
    ).select(
        F.lit("fact_id").alias("check"), F.col("k").cast("string").alias("key_value"),
        "occurrences",
    )
    return file_row.unionByName(fact_id)
