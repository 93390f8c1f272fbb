"""Streaming aggregates: airline fare KPIs, hourly load quality and daily
fares without late loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skyfare.functions.numeric import mean_2dp
from skyfare.functions.timeutil import wall_clock_as_utc
from skyfare.operators.enrich import recomputed_total, to_facts
from skyfare.operators.kpis import finish_fare_state, merge_fare_state
from skyfare.operators.quality import verdict
from skyfare.streaming.common import read_latest_epoch, staging_stream, write_epoch

AIRLINE_STATE_SCHEMA = T.StructType([
    T.StructField("airline", T.StringType()),
    T.StructField("fare_sum", T.DecimalType(22, 2)),
    T.StructField("record_count", T.LongType()),
])
HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("rows", T.LongType()),
    T.StructField("invalid_rows", T.LongType()),
])
DAILY_SCHEMA = T.StructType([
    T.StructField("departure_day", T.TimestampType()),
    T.StructField("fares", T.LongType()),
    T.StructField("fare_sum", T.DecimalType(22, 2)),
    T.StructField("latest_load", T.TimestampType()),
])
CLOSING_DELAY = "2 days"


def _start(df: DataFrame, mode: str, sink_root: str, checkpoint: str,
           available_now: bool) -> StreamingQuery:
    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, sink_root, epoch_id)

    w = df.writeStream.outputMode(mode).foreachBatch(per_batch).option(
        "checkpointLocation", checkpoint
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def start_airline_kpi_stream(
    spark: SparkSession, staging_path: str, sink_root: str, checkpoint: str,
    max_files: int = 1, available_now: bool = True,
) -> StreamingQuery:
    """Running per-airline fare sums and counts of the streamed facts.

    The state store keeps exact sums and counts (never rounded means), so
    the mean can be finished at any time; every late or old row counts.
    """
    facts = to_facts(verdict(staging_stream(spark, staging_path, max_files)).filter("is_valid"),
                     F.current_timestamp())
    state = facts.groupBy("airline").agg(
        F.sum("total_fare_bdt").cast("decimal(22,2)").alias("fare_sum"),
        F.count(F.lit(1)).alias("record_count"),
    )
    return _start(state, "complete", sink_root, checkpoint, available_now)


def airline_kpis(spark: SparkSession, sink_root: str, base_state: DataFrame) -> DataFrame:
    """Stored starting state merged with the stream's latest state."""
    streamed = read_latest_epoch(spark, sink_root, AIRLINE_STATE_SCHEMA)
    merged = finish_fare_state(merge_fare_state(base_state, streamed))
    return merged.select("airline", "avg_total_fare_bdt", "record_count")


def start_hourly_quality_stream(
    spark: SparkSession, staging_path: str, sink_root: str, checkpoint: str,
    max_files: int = 1, available_now: bool = True,
) -> StreamingQuery:
    """Staged and rejected rows per UTC hour of load time.

    No watermark: a row counts however late it arrives.  State holds one
    entry per hour of load time.
    """
    checked = verdict(staging_stream(spark, staging_path, max_files))
    hourly = checked.groupBy(F.window("ingestion_timestamp", "1 hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("is_valid")).alias("invalid_rows")
    ).select(F.col("window.start").alias("window_start"), "rows", "invalid_rows")
    return _start(hourly, "complete", sink_root, checkpoint, available_now)


def hourly_quality(spark: SparkSession, sink_root: str) -> DataFrame:
    return read_latest_epoch(spark, sink_root, HOURLY_SCHEMA)


def start_daily_fare_stream(
    spark: SparkSession, staging_path: str, sink_root: str, checkpoint: str,
    delay: str = CLOSING_DELAY, max_files: int = 1, available_now: bool = True,
) -> StreamingQuery:
    """Running fare total per departure day, without fares loaded too late.

    A fare is late when it was loaded more than ``delay`` after its departure
    day began (wall clock read as UTC).  That depends on the row alone, so the
    totals are the same however the files fall into micro-batches.  State holds
    one entry per departure day.
    """
    loaded = F.col("ingestion_timestamp")
    valid = verdict(staging_stream(spark, staging_path, max_files)).filter("is_valid")
    day = wall_clock_as_utc(spark, F.to_date("departure_date_time"))
    in_time = ~F.coalesce(loaded > day + F.expr(f"INTERVAL {delay}"), F.lit(False))
    daily = valid.groupBy(day.alias("departure_day")).agg(
        F.count_if(in_time).alias("fares"),
        F.sum(F.when(in_time, recomputed_total())).cast("decimal(22,2)").alias("fare_sum"),
        F.max(loaded).alias("latest_load"),
    )
    return _start(daily, "complete", sink_root, checkpoint, available_now)


def daily_fares(spark: SparkSession, sink_root: str, delay: str = CLOSING_DELAY) -> DataFrame:
    """Fares of each departure day; ``closed`` once later loads can't add to it."""
    days = read_latest_epoch(spark, sink_root, DAILY_SCHEMA)
    latest = days.agg(F.max("latest_load")).first()[0]
    closed = F.col("departure_day") + F.expr(f"INTERVAL {delay}") < F.lit(latest).cast("timestamp")
    return days.filter("fares > 0").select(
        "departure_day", "fares", "fare_sum", mean_2dp(F.col("fare_sum"), F.col("fares")).alias("avg_total_fare_bdt"),
        F.coalesce(closed, F.lit(False)).alias("closed"))
