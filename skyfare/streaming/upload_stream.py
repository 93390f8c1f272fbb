"""Uploads loaded as they arrive: each file once, whatever arrives again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skyfare.functions.numeric import mean_2dp
from skyfare.functions.text import base_name
from skyfare.plans.batch_run import run_fare_batches
from skyfare.plans.store import FARE_TOTALS, FareStore
from skyfare.schemas import ARRIVALS_SCHEMA
from skyfare.streaming.common import EPOCH_COLUMN, read_epochs, write_epoch

_FIRST = T.StructType([ARRIVALS_SCHEMA[c] for c in ("file_name", "arrived_at", "arrival_id")])


def start_upload_stream(
    spark: SparkSession, arrivals: str, lines: DataFrame, store: FareStore, sink_root: str, checkpoint: str,
    max_files: int = 1, available_now: bool = True,
) -> StreamingQuery:
    """Run the whole fare job for every file at its first arrival.

    ``arrivals`` is a folder where files with (arrival_id, file_name, arrived_at)
    land; ``lines`` holds the lines of all uploads.  The stream's state keeps the
    earliest arrival of each file and hands on those that changed.  A file is
    loaded in the micro-batch that first names it.  A micro-batch that is
    repeated after a crash loads the same files again, which replaces them.
    """

    def per_batch(changed: DataFrame, epoch_id: int) -> None:
        write_epoch(changed, sink_root, epoch_id)
        seen = read_epochs(spark, sink_root, _FIRST)
        loaded = seen.filter(F.col(EPOCH_COLUMN) < epoch_id).select("file_name")
        named = seen.filter(F.col(EPOCH_COLUMN) == epoch_id).select("file_name").join(loaded, "file_name", "left_anti")
        new = lines.join(named, "file_name", "left_semi")
        if not new.isEmpty():
            run_fare_batches(spark, new, store, dt.datetime.now(dt.timezone.utc), raise_on_gate=False)

    source = spark.readStream.schema(ARRIVALS_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(arrivals)
    first = source.groupBy("file_name").agg(F.min(F.struct("arrived_at", "arrival_id")).alias("first")).select("file_name", "first.*")
    w = first.writeStream.outputMode("update").foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def upload_progress(spark: SparkSession, store: FareStore, sink_root: str) -> DataFrame:
    """The facts and their mean fare after each upload, in the order of first arrivals.

    Summed up from the totals of each batch; facts of other batches in the
    store count from the start.
    """
    uploads = read_epochs(spark, sink_root, _FIRST).groupBy("file_name").agg(F.min(F.struct("arrived_at", "arrival_id")).alias("first")).select(
        "file_name", "first.*", base_name("file_name").alias("upload"))
    totals = store.read(spark, FARE_TOTALS).groupBy("batch_id").agg(F.sum("fare_sum").alias("fares"), F.sum("record_count").alias("facts"))
    own = uploads.join(totals, F.col("upload") == F.col("batch_id"), "left").select("file_name", "arrived_at", "arrival_id", "fares", "facts")
    # All other facts stand before the first upload, as one row without a name.
    before = totals.join(uploads, F.col("batch_id") == F.col("upload"), "left_anti").agg(F.sum("fares").alias("fares"), F.sum("facts").alias("facts"))
    order = Window.orderBy(F.col("file_name").isNotNull(), "arrived_at", "arrival_id")  # one row a file
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return own.unionByName(before, allowMissingColumns=True).fillna(0, ["fares", "facts"]).select(
        "file_name", "arrived_at", (F.row_number().over(order) - 1).cast("bigint").alias("load_number"), F.col("facts").alias("fact_rows"),
        F.sum("facts").over(running).alias("facts_after"), F.sum("fares").over(running).alias("fares_after"),
    ).filter("file_name IS NOT NULL").withColumn(
        "avg_total_fare_after", F.when(F.col("facts_after") > 0, mean_2dp(F.col("fares_after"), F.col("facts_after")))).drop("fares_after")
