"""Invariants of the fare tables: splits balance, ids are unique, totals
are recomputed, KPI counts add up, and nothing depends on partition counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from skyfare.operators.enrich import to_facts
from skyfare.operators.kpis import (
    avg_fare_by_airline, booking_count_by_airline, route_stats, seasonal_variation,
)
from skyfare.operators.quality import verdict
from skyfare.plans import csv_jobs, kpi_jobs
from skyfare.plans.defaults import DEFAULT_RUN_TS
from skyfare.sources.tables import named_table


def test_split_and_fact_invariants(spark, odd):
    staged = named_table(spark, odd, "fare_staging")
    checked = verdict(staged)
    n = staged.count()
    valid = checked.filter("is_valid")
    assert valid.count() + checked.filter(~F.col("is_valid")).count() == n
    assert checked.filter(F.col("is_valid").isNull()).count() == 0
    facts = to_facts(valid, DEFAULT_RUN_TS)
    assert facts.filter(
        F.col("total_fare_bdt") != F.col("base_fare_bdt") + F.col("tax_surcharge_bdt")
    ).count() == 0
    nf = facts.count()
    for kpi, col in ((avg_fare_by_airline, "record_count"), (seasonal_variation, "record_count"),
                     (booking_count_by_airline, "booking_count"), (route_stats, "booking_count")):
        assert kpi(facts).agg(F.sum(col)).first()[0] == nf


def test_new_ids_are_unique_and_clear_of_stored_ids(spark, sf01):
    ids = csv_jobs.surrogate_key(spark, sf01)
    assert ids.select("id").distinct().count() == ids.count()
    top = max(
        named_table(spark, sf01, "fare_staging").agg(F.max("id")).first()[0],
        named_table(spark, sf01, "fact_fares").agg(F.max("flight_price_id")).first()[0],
    )
    assert ids.agg(F.min("id")).first()[0] == top + 1


def test_results_do_not_depend_on_partition_count(spark, sf01):
    reports = [kpi_jobs.kpi_top_routes, kpi_jobs.route_monthly_trend, csv_jobs.source_row_number]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = [sorted(map(tuple, r(spark, sf01).collect()), key=repr) for r in reports]
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = [sorted(map(tuple, r(spark, sf01).collect()), key=repr) for r in reports]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_late_departures_do_not_depend_on_session_zone(spark, sf01):
    from skyfare.plans.quality_jobs import late_departure_report

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        utc = sorted(map(tuple, late_departure_report(spark, sf01).collect()))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Dhaka")
        local = sorted(map(tuple, late_departure_report(spark, sf01).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == local
