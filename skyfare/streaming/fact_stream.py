"""Incremental fact load: staged batches stream into the fact table."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skyfare.operators.enrich import to_facts
from skyfare.operators.quality import verdict
from skyfare.plans.store import STAGING, FareStore
from skyfare.plans.validate import quarantine_rows
from skyfare.schemas import FACT_SCHEMA, QUARANTINE_SCHEMA
from skyfare.streaming.common import read_epochs, staging_stream, write_epoch

_LOAD = T.StructField("load_id", T.LongType())
_LOADS = T.StructType([FACT_SCHEMA["batch_id"], _LOAD])


def start_fact_stream(
    spark: SparkSession,
    store: FareStore,
    facts_root: str,
    quarantine_root: str,
    checkpoint: str,
    max_files: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Check each micro-batch, quarantine its rejects and append its facts.

    Each micro-batch's facts carry that micro-batch's own load time.  Output
    folders are keyed by micro-batch id, so a replay after a crash rewrites
    exactly what the failed attempt may have left.  Every row keeps the load it
    was staged by, and readers follow a batch's latest load: a corrected upload
    replaces the facts of the old one, and no earlier fact is read for it.
    """

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        load_ts = dt.datetime.now(dt.timezone.utc)
        checked = verdict(batch).persist()
        outputs = [
            (quarantine_rows(checked, load_ts, keep=("load_id",)), quarantine_root),
            (to_facts(checked.filter("is_valid"), load_ts, keep=("load_id",)), facts_root),
        ]
        try:
            # The two writes read the same persisted rows; run them together.
            with ThreadPoolExecutor(max_workers=2) as pool:
                list(pool.map(lambda o: write_epoch(o[0], o[1], epoch_id), outputs))
        finally:
            checked.unpersist()

    w = staging_stream(spark, store.files(STAGING), max_files).writeStream.foreachBatch(per_batch)
    w = w.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def _latest(spark: SparkSession, store: FareStore, roots: list[str], root: str, schema: T.StructType) -> DataFrame:
    """Streamed rows of each batch's latest published load that the stream has reached."""
    seen = None
    for r in roots:  # a load may have left only facts or only rejects
        part = read_epochs(spark, r, _LOADS).select("batch_id", "load_id").distinct()
        seen = part if seen is None else seen.union(part)
    published = store.published(spark, STAGING).select(F.col("batch_id").alias("b"), F.col("load_id").alias("l"))
    latest = seen.join(published, F.col("batch_id").eqNullSafe(F.col("b")) & (F.col("load_id") == F.col("l")), "left_semi").groupBy(
        F.col("batch_id").alias("b")).agg(F.max("load_id").alias("l"))
    rows = read_epochs(spark, root, T.StructType([*schema.fields, _LOAD]))
    return rows.join(latest, F.col("batch_id").eqNullSafe(F.col("b")) & (F.col("load_id") == F.col("l")), "left_semi").select(*schema.fieldNames())


def streamed_facts(spark: SparkSession, store: FareStore, facts_root: str, quarantine_root: str) -> DataFrame:
    """All facts the stream has appended, without those of replaced loads."""
    return _latest(spark, store, [facts_root, quarantine_root], facts_root, FACT_SCHEMA)


def streamed_quarantine(spark: SparkSession, store: FareStore, facts_root: str, quarantine_root: str) -> DataFrame:
    """All rows the stream has quarantined, without those of replaced loads."""
    return _latest(spark, store, [facts_root, quarantine_root], quarantine_root, QUARANTINE_SCHEMA)
