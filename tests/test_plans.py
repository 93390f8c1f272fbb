"""Plan checks: the hot paths stay in the JVM, filters and column pruning
reach the scan, and top routes plan as a single top-k."""

from __future__ import annotations

import re

import pytest

from skyfare.plans import csv_jobs, fact_jobs, kpi_jobs, quality_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", [
    quality_jobs.validation_summary, quality_jobs.select_valid, quality_jobs.rule_hit_counts,
    fact_jobs.project_rename, kpi_jobs.kpi_top_routes, kpi_jobs.route_fare_quantiles,
    csv_jobs.coerce_types, kpi_jobs.top_routes_upsert_replay,
], ids=lambda f: f.__name__)
def test_no_python_in_plans(spark, sf001, report):
    plan = _plan(report(spark, sf001))
    for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert op not in plan


def test_top_routes_is_one_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(kpi_jobs.kpi_top_routes(spark, sf001))


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(kpi_jobs.kpi_avg_fare_by_airline(spark, sf001))
    assert "ReadSchema: struct<airline:string,total_fare_bdt:decimal(12,2)>" in plan
    plan = _plan(quality_jobs.rule_time_order(spark, sf001))
    assert "departure_date_time" in plan and "PushedFilters" in plan
    assert "booking_source" not in plan


@pytest.mark.parametrize("report", [csv_jobs.csv_scan, csv_jobs.coerce_types, csv_jobs.surrogate_key], ids=lambda f: f.__name__)
def test_record_text_is_not_exchanged_by_file(spark, sf001, report):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(report(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    lines = plan.splitlines()
    by_file = [lines[i + 1] for i, x in enumerate(lines) if re.search(r"Exchange hashpartitioning\(file_path#\d+, \d+\)", x)]
    assert by_file and not any("text#" in x for x in by_file)  # lines move once, by file and block
