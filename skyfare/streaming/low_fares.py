"""New low fares: staged rows that undercut every earlier fare of their route and class."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyfare.operators.enrich import to_facts
from skyfare.operators.quality import verdict
from skyfare.sources.tables import path_exists
from skyfare.streaming.common import epoch_dir, read_latest_epoch, staging_stream, write_epoch

MARKET = ("source_iata", "destination_iata", "class")
LOWS_SCHEMA = ("flight_price_id bigint, source_iata string, destination_iata string, class string, "
               "total_fare_bdt decimal(12,2), loaded_at timestamp, previous_low_bdt decimal(12,2)")
_PARTS = 64


def falling_lows(fares: DataFrame, *parts: Column) -> DataFrame:
    """The fares below all earlier ones of their market, with the lowest of those.

    The order is that of loading, then id.
    """
    earlier = Window.partitionBy(*MARKET, *parts).orderBy("loaded_at", "flight_price_id").rowsBetween(Window.unboundedPreceding, -1)
    lowest = fares.withColumn("previous_low_bdt", F.min("total_fare_bdt").over(earlier))
    return lowest.filter(F.coalesce(F.col("total_fare_bdt") < F.col("previous_low_bdt"), F.lit(True)))


def start_low_fare_stream(
    spark: SparkSession, staging_path: str, sink_root: str, checkpoint: str, max_files: int = 1, available_now: bool = True,
) -> StreamingQuery:
    """Keep the falling lows of every route and class while staged rows stream in.

    The lows of all rows are the lows of those kept so far and of the new ones
    together, so the result does not depend on how files fall into
    micro-batches or in which order they come.  What is kept per market is
    short.  A market that holds most rows of a micro-batch is first thinned out
    in parts.  Each micro-batch writes a folder of its own from the one before,
    so a replay after a crash changes nothing.
    """

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        valid = verdict(batch).filter("is_valid").withColumn("loaded", F.col("ingestion_timestamp"))
        new = to_facts(valid, F.current_timestamp(), keep=("loaded",)).select(
            "flight_price_id", *MARKET, "total_fare_bdt", F.col("loaded").alias("loaded_at"))
        kept = falling_lows(new, F.pmod(F.xxhash64("flight_price_id"), F.lit(_PARTS))).drop("previous_low_bdt")
        if epoch_id and path_exists(spark, epoch_dir(sink_root, epoch_id - 1)):
            before = spark.read.schema(LOWS_SCHEMA).parquet(epoch_dir(sink_root, epoch_id - 1))
            kept = kept.unionByName(before.drop("previous_low_bdt"))
        write_epoch(falling_lows(kept), sink_root, epoch_id)

    w = staging_stream(spark, staging_path, max_files).writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def low_fares(spark: SparkSession, sink_root: str, facts: DataFrame) -> DataFrame:
    """The new lows so far, judged also against the fares that were loaded before the stream began."""
    lows = read_latest_epoch(spark, sink_root, spark.createDataFrame([], LOWS_SCHEMA).schema)
    stored = facts.groupBy(*MARKET).agg(F.min("total_fare_bdt").alias("stored_low"))
    return lows.join(stored, list(MARKET), "left").withColumn(
        "previous_low_bdt", F.least("previous_low_bdt", "stored_low").cast("decimal(12,2)"),
    ).filter("total_fare_bdt < previous_low_bdt").select("flight_price_id", *MARKET, "total_fare_bdt", "previous_low_bdt")
