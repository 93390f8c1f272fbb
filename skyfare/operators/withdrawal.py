"""The KPI tables as they would stand without a batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfare.functions.numeric import mean_2dp
from skyfare.operators.kpis import DEFAULT_TOP_ROUTES


def kpis_without_batches(totals: DataFrame, k: int = DEFAULT_TOP_ROUTES) -> DataFrame:
    """All KPI rows that remain when each batch is withdrawn by itself.

    ``totals`` has exact fare sums and counts per batch, airline, season and
    route; it is read several times.  A batch's part is taken off the whole, so
    no fact is read again.  Returns withdrawn_batch_id, kpi, key_1, key_2,
    record_count and avg_total_fare_bdt.  Rows without a batch always stay.
    """
    batches = totals.select("batch_id").dropna().distinct().withColumn("number", F.row_number().over(Window.orderBy("batch_id")))
    how_many = batches.count()

    def remaining(key_1: Column, key_2: Column, candidates: int | None = None) -> DataFrame:
        sums = (F.sum("fare_sum").cast("decimal(22,2)").alias("fares"), F.sum("record_count").cast("bigint").alias("n"))
        parts = totals.groupBy("batch_id", key_1.alias("key_1"), key_2.alias("key_2")).agg(*sums)
        whole = parts.groupBy("key_1", "key_2").agg(F.sum("fares").alias("all_fares"), F.sum("n").alias("all_n"))
        if candidates:
            # A withdrawal lowers the last place by at most the largest part; routes below that can't move up.
            last = whole.orderBy(F.desc("all_n")).limit(candidates).agg(F.min("all_n")).first()[0] or 0
            largest = parts.filter("batch_id IS NOT NULL").agg(F.max("n")).first()[0] or 0
            whole = whole.filter(F.col("all_n") >= last - largest)
        # One row for each batch and key, as in the result.
        each = whole.withColumn("number", F.explode(F.sequence(F.lit(1), F.lit(how_many)))) if how_many else whole.withColumn("number", F.lit(0))
        own = parts.select(F.col("batch_id").alias("b"), F.col("key_1").alias("k1"), F.col("key_2").alias("k2"), "fares", "n")
        same = (F.col("batch_id") == F.col("b")) & F.col("key_1").eqNullSafe(F.col("k1")) & F.col("key_2").eqNullSafe(F.col("k2"))
        return each.join(batches, "number").join(own, same, "left").select(
            F.col("batch_id").alias("withdrawn_batch_id"), "key_1", "key_2",
            (F.col("all_n") - F.coalesce("n", F.lit(0))).alias("record_count"),
            (F.col("all_fares") - F.coalesce("fares", F.lit(0))).alias("fares")).filter("record_count > 0")

    def named(kpi: str, rows: DataFrame, mean: Column) -> DataFrame:
        return rows.select("withdrawn_batch_id", F.lit(kpi).alias("kpi"), "key_1", "key_2", "record_count", mean.alias("avg_total_fare_bdt"))

    mean, none = mean_2dp(F.col("fares"), F.col("record_count")), F.lit(None).cast("string")
    airlines = remaining(F.col("airline"), none)
    seasons = remaining(F.col("seasonality"), F.when(F.col("is_peak_season"), "true").otherwise("false"))
    busiest = Window.partitionBy("withdrawn_batch_id").orderBy(F.desc("record_count"), "key_1", "key_2")
    routes = remaining(F.col("source_iata"), F.col("destination_iata"), k).withColumn("rank", F.row_number().over(busiest)).filter(F.col("rank") <= k)
    return (
        named("avg_fare_by_airline", airlines, mean)
        .unionByName(named("seasonal_variation", seasons, mean))
        .unionByName(named("booking_count_by_airline", airlines, F.lit(None).cast("decimal(12,2)")))
        .unionByName(named("top_routes", routes, mean))
    )
