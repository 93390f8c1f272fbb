"""Replay of the stored top-routes KPI through plain keyed upserts.

A plain upsert of the top-k routes never deletes a route that drops out of
the top k, so the stored table keeps growing.  This replays that behaviour
batch by batch over the facts to show which routes linger and since when.

Scale design: facts are first reduced to one row per (batch, route) with
map-side partial aggregation.  A route's running count only changes at its own
batches, so each such row stands for all steps up to the route's next one.
The k routes that lead in the end give a lower bound of the k-th place at every
step.  It never falls, so a row below it at its first step is below it at all
of them and is dropped.  Only the rest, hardly more than k routes, is laid out step by
step.  Nothing is collected but the number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfare.functions.numeric import mean_2dp
from skyfare.operators.kpis import DEFAULT_TOP_ROUTES, route_label


def batch_steps(facts: DataFrame) -> DataFrame:
    """batch_id -> step: batches in order of earliest load time.

    Batches without any load time come first; ties go by batch id, NULL
    first.  One row per batch, so the ordering window is small.
    """
    b = facts.groupBy("batch_id").agg(F.min("ingestion_timestamp").alias("first_ts"))
    w = Window.orderBy(F.col("first_ts").asc_nulls_first(), F.col("batch_id").asc_nulls_first())
    return b.select("batch_id", F.row_number().over(w).cast("int").alias("step"))


def _each_step(spans: DataFrame) -> DataFrame:
    """Spans laid out as one row for every step they last."""
    return spans.withColumn("step", F.explode(F.sequence(F.col("step"), F.col("until") - 1))).drop("until")


def contenders(spans: DataFrame, n_steps: int, k: int) -> DataFrame:
    """Spans (route, step, until, booking_count) that may reach the top ``k`` at some step."""
    leaders = spans.filter(F.col("until") == n_steps + 1).orderBy(F.desc("booking_count"), "source_iata", "destination_iata").limit(k).select(
        F.col("source_iata").alias("s"), F.col("destination_iata").alias("d"))
    of_leaders = spans.join(
        leaders, F.col("source_iata").eqNullSafe(F.col("s")) & F.col("destination_iata").eqNullSafe(F.col("d")), "left_semi")
    # Before all k of them have bookings, any route can be among the first k.
    bound = _each_step(of_leaders).groupBy(F.col("step").alias("at")).agg(
        F.when(F.count(F.lit(1)) == k, F.min("booking_count")).otherwise(0).alias("least"))
    return spans.join(bound, F.col("step") == F.col("at"), "left").filter(
        F.col("booking_count") >= F.coalesce("least", F.lit(0))).drop("at", "least")


def replay_top_route_upserts(
    facts: DataFrame, start: DataFrame, k: int = DEFAULT_TOP_ROUTES
) -> DataFrame:
    """The top-routes table after upserting the top k of each batch prefix.

    Returns source_iata, destination_iata, route_name, booking_count,
    avg_total_fare_bdt and written_step (0 for starting rows never rewritten).
    """
    steps = batch_steps(facts)
    n_steps = steps.count()
    keys = ["source_iata", "destination_iata"]
    per = facts.groupBy("batch_id", *keys).agg(
        F.sum("total_fare_bdt").cast("decimal(22,2)").alias("s"),
        F.count(F.lit(1)).alias("n"),
    )
    per = per.join(steps, per["batch_id"].eqNullSafe(steps["batch_id"])).select(
        "step", *keys, "s", "n"
    )
    own = Window.partitionBy(*keys).orderBy("step")
    running = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = per.select(
        *keys, "step", F.lead("step", 1, n_steps + 1).over(own).alias("until"),
        F.sum("n").over(running).alias("booking_count"),
        F.sum("s").over(running).cast("decimal(22,2)").alias("fare_sum"),
    )
    cum = _each_step(contenders(spans, n_steps, k))
    by_step = Window.partitionBy("step").orderBy(
        F.desc("booking_count"), F.asc("source_iata"), F.asc("destination_iata")
    )
    top = cum.withColumn("r", F.row_number().over(by_step)).filter(F.col("r") <= k)
    last = Window.partitionBy(*keys).orderBy(F.desc("step"))
    written = top.withColumn("i", F.row_number().over(last)).filter(F.col("i") == 1).select(
        *keys,
        route_label(F.col("source_iata"), F.col("destination_iata")).alias("route_name"),
        F.col("booking_count").cast("long").alias("booking_count"),
        mean_2dp(F.col("fare_sum"), F.col("booking_count")).alias("avg_total_fare_bdt"),
        F.col("step").alias("written_step"),
    )
    kept = start.join(
        written.select(*[F.col(c).alias(f"w_{c}") for c in keys]),
        (start["source_iata"].eqNullSafe(F.col("w_source_iata")))
        & (start["destination_iata"].eqNullSafe(F.col("w_destination_iata"))),
        "left_anti",
    ).select(
        *keys, "route_name", "booking_count", "avg_total_fare_bdt",
        F.lit(0).alias("written_step"),
    ).dropDuplicates(keys)
    return written.unionByName(kept)
