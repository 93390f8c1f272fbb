"""Streaming jobs: results equal the batch computation, and a restart from
saved progress neither loses nor doubles rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from skyfare.operators.enrich import to_facts
from skyfare.operators.kpis import airline_fare_state, avg_fare_by_airline
from skyfare.operators.quality import verdict
from skyfare.plans.store import STAGING, FareStore
from skyfare.schemas import STAGING_SCHEMA
from skyfare.sources.tables import named_table, new_work_dir
from skyfare.streaming.common import drain
from skyfare.streaming.fact_stream import start_fact_stream, streamed_facts
from skyfare.streaming.jobs import stage
from skyfare.streaming.kpi_stream import (
    airline_kpis, hourly_quality, start_airline_kpi_stream, start_hourly_quality_stream,
)

COLS = [c for c in STAGING_SCHEMA.fieldNames()]


def _land(store, staged, batches):
    stage(store, staged.filter(F.col("batch_id").isin(batches)))


def test_fact_stream_survives_restart(spark, sf001):
    staged = named_table(spark, sf001, "fare_staging").select(*COLS).cache()
    batches = sorted(r[0] for r in staged.select("batch_id").distinct().collect())
    store = FareStore(new_work_dir(spark, "stream-test"))
    facts_root, q_root = f"{store.root}/facts", f"{store.root}/quarantine"
    ckpt = f"{store.root}/_ckpt"
    _land(store, staged, batches[:1])
    drain(start_fact_stream(spark, store, facts_root, q_root, ckpt, max_files=1))
    first = streamed_facts(spark, store, facts_root, q_root).count()
    # Restart from the saved progress after the remaining batches land.
    _land(store, staged, batches[1:])
    drain(start_fact_stream(spark, store, facts_root, q_root, ckpt, max_files=1))
    # Validation rewrites staging: the new files hold rows that are loaded already.
    _land(store, store.read_staging(spark), batches)
    drain(start_fact_stream(spark, store, facts_root, q_root, ckpt, max_files=1))
    got = streamed_facts(spark, store, facts_root, q_root).drop("ingestion_timestamp")
    want = to_facts(verdict(staged).filter("is_valid"), F.current_timestamp()).drop(
        "ingestion_timestamp")
    assert 0 < first < got.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    staged.unpersist()  # other tests read the plans of uncached tables


def test_airline_and_hourly_streams_equal_batch_results(spark, sf001):
    staged = named_table(spark, sf001, "fare_staging").select(*COLS)
    batches = sorted(r[0] for r in staged.select("batch_id").distinct().collect())
    store = FareStore(new_work_dir(spark, "stream-test"))
    _land(store, staged, batches)
    sink, hsink = f"{store.root}/airline", f"{store.root}/hourly"
    drain(start_airline_kpi_stream(spark, store.files(STAGING), sink, f"{store.root}/_a", max_files=1))
    drain(start_hourly_quality_stream(spark, store.files(STAGING), hsink, f"{store.root}/_h", max_files=1))
    facts = named_table(spark, sf001, "fact_fares")
    got = airline_kpis(spark, sink, airline_fare_state(facts))
    new = to_facts(verdict(staged).filter("is_valid"), F.current_timestamp())
    want = avg_fare_by_airline(facts.unionByName(new))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    hourly = hourly_quality(spark, hsink)
    j = verdict(staged)
    want_h = j.groupBy(F.date_trunc("hour", "ingestion_timestamp").alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("is_valid")).alias("invalid_rows"))
    assert hourly.exceptAll(want_h).count() == 0 and want_h.exceptAll(hourly).count() == 0


def _fare_rows(spark, batch, days, id0, loaded=1):
    import datetime as dt
    from decimal import Decimal

    names = STAGING_SCHEMA.fieldNames()
    rows = []
    for i, day in enumerate(days):
        dep = dt.datetime(2025, 3, day, 10, 0)
        vals = {
            "id": id0 + i, "airline": "A", "source": "X", "destination": "Y",
            "departure_date_time": dep, "arrival_date_time": dep + dt.timedelta(hours=1),
            "duration_hrs": Decimal("1.00"), "stopovers": "Direct", "class": "Economy",
            "base_fare_bdt": Decimal("100.00"), "tax_surcharge_bdt": Decimal(str(day)),
            "total_fare_bdt": Decimal("100.00") + Decimal(str(day)), "seasonality": "Regular",
            "days_before_departure": 3, "file_name": "f.csv", "source_row_number": i + 1,
            "batch_id": batch,
            "ingestion_timestamp": dt.datetime(2025, 3, loaded, tzinfo=dt.timezone.utc),
        }
        rows.append(tuple(vals.get(n) for n in names))
    return spark.createDataFrame(rows, STAGING_SCHEMA)


def test_daily_fares_leave_out_late_loads(spark):
    from skyfare.streaming.kpi_stream import daily_fares, start_daily_fare_stream

    store = FareStore(new_work_dir(spark, "daily-test"))
    sink, ckpt = f"{store.root}/daily", f"{store.root}/_daily"
    # Made-up staged fares: a first batch, then one loaded on the 13th with two late days.
    _land(store, _fare_rows(spark, "b1", [10, 10, 20], 1), ["b1"])
    drain(start_daily_fare_stream(spark, store.files(STAGING), sink, ckpt))
    _land(store, _fare_rows(spark, "b2", [5, 10, 11, 25], 100, loaded=13), ["b2"])
    drain(start_daily_fare_stream(spark, store.files(STAGING), sink, ckpt))
    got = {r["departure_day"].day: (r["fares"], str(r["avg_total_fare_bdt"]), r["closed"])
           for r in daily_fares(spark, sink).collect()}
    assert got == {10: (2, "110.00", True), 11: (1, "111.00", False), 20: (1, "120.00", False), 25: (1, "125.00", False)}


def test_daily_fares_do_not_depend_on_the_trigger_size(spark, sf001):
    from skyfare.streaming.kpi_stream import daily_fares, start_daily_fare_stream

    store = FareStore(new_work_dir(spark, "daily-test"))
    staged = named_table(spark, sf001, "fare_staging").select(*COLS)
    stage(store, staged)
    found = []
    for files in (1, 16):
        sink = f"{store.root}/daily{files}"
        drain(start_daily_fare_stream(spark, store.files(STAGING), sink, f"{store.root}/_c{files}", max_files=files))
        found.append(sorted(daily_fares(spark, sink).collect()))
    assert found[0] == found[1] and found[0]


def test_fact_stream_follows_a_corrected_upload(spark):
    store = FareStore(new_work_dir(spark, "stream-test"))
    sinks = f"{store.root}/facts", f"{store.root}/quarantine"
    # Made-up fares: the second upload of the batch has one row less and other fares under the same ids.
    for days in ([10, 11, 12], [20, 21]):
        stage(store, _fare_rows(spark, "b1", days, 1))
        drain(start_fact_stream(spark, store, *sinks, f"{store.root}/_c"))
        got = streamed_facts(spark, store, *sinks).select("flight_price_id", "tax_surcharge_bdt").collect()
        assert sorted((r[0], int(r[1])) for r in got) == [(i + 1, day) for i, day in enumerate(days)]
    # In a third upload every row is invalid.
    stage(store, _fare_rows(spark, "b1", [20], 1).withColumn("airline", F.lit(None).cast("string")))
    drain(start_fact_stream(spark, store, *sinks, f"{store.root}/_c"))
    assert streamed_facts(spark, store, *sinks).count() == 0
