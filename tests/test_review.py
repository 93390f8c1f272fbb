"""Peak flights, outliers and low fares on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from skyfare.operators.compare import lower_medians
from skyfare.operators.flights import peak_flights
from skyfare.plans.store import STAGING, FareStore
from skyfare.sources.tables import named_table, new_work_dir
from skyfare.streaming.common import drain
from skyfare.streaming.jobs import stage, streaming_low_fares
from skyfare.streaming.low_fares import low_fares, start_low_fare_stream


def test_a_landing_frees_its_place_at_once(spark):
    def at(day: int, hour: int) -> dt.datetime:
        return dt.datetime(2025, 3, day, hour)

    rows = [
        ("x", "A", "B", at(31, 20), at(31, 22)), ("x", "A", "B", at(31, 20), at(31, 23)),  # two fares of one flight
        ("x", "B", "A", at(31, 23), at(31, 23) + dt.timedelta(hours=5)),  # leaves as the first lands
        ("x", "A", "C", at(31, 23) + dt.timedelta(hours=2), at(31, 23) + dt.timedelta(hours=3)),  # in April, beside it
        ("y", "A", "B", at(1, 0), at(1, 1)),
    ]
    staged = spark.createDataFrame(
        rows, "airline string, source string, destination string, departure_date_time timestamp_ntz, arrival_date_time timestamp_ntz")
    assert sorted(tuple(r) for r in peak_flights(staged).collect()) == [
        ("x", 2025, 3, 2, 1, at(31, 20)), ("x", 2025, 4, 1, 2, dt.datetime(2025, 4, 1, 1)), ("y", 2025, 3, 1, 1, at(1, 0))]
    assert peak_flights(staged.limit(0)).count() == 0


def test_medians_equal_sorting(spark):
    rng = random.Random(2)
    rows = [(rng.choice("aaaab"), round(rng.lognormvariate(0, 2), 3)) for _ in range(3000)] + [("c", 1.0), ("c", 2.0), ("d", 0.5)]
    counted = spark.createDataFrame(rows, "k string, v double").groupBy("k", "v").agg(F.count("*").alias("n"))
    for scales in ((), (0.1,), (2.0, 64.0)):
        found = {r.k: r.v for r in lower_medians(counted, ["k"], "v", scales).collect()}
        for key in "abcd":
            own = sorted(v for k, v in rows if k == key)
            assert found[key] == own[math.ceil(len(own) / 2) - 1]


def test_low_fares_do_not_depend_on_arrival(spark, sf001):
    staged, facts = named_table(spark, sf001, "fare_staging"), named_table(spark, sf001, "fact_fares")
    batches = sorted((r[0] for r in staged.select("batch_id").distinct().collect()), reverse=True)
    store = FareStore(new_work_dir(spark, "low-fares-test"))
    sink, saved = f"{store.root}/lows", f"{store.root}/_saved"
    for part in (batches[:1], batches[1:], batches[:1]):  # latest first, then the rest after a restart, then one again
        stage(store, staged.filter(F.col("batch_id").isin(part)))
        drain(start_low_fare_stream(spark, store.files(STAGING), sink, saved))
    got = {tuple(r) for r in low_fares(spark, sink, facts).collect()}
    assert got and got == {tuple(r) for r in streaming_low_fares(spark, sf001).collect()}
