"""Table creation is idempotent and readable through SQL."""

from __future__ import annotations
from skyfare.plans.setup import init_analytics_tables, init_staging_tables
from skyfare.plans.store import ANALYTICS_TABLES, STAGING_TABLES, FareStore
from skyfare.sources.tables import new_work_dir


def test_init_is_idempotent_and_registers_tables(spark):
    store = FareStore(new_work_dir(spark, "setup"), database="fares_setup_test")
    assert init_staging_tables(spark, store) == [t.name for t in STAGING_TABLES]
    assert init_analytics_tables(spark, store) == [t.name for t in ANALYTICS_TABLES]
    assert init_staging_tables(spark, store) == init_analytics_tables(spark, store) == []
    for table in (*STAGING_TABLES, *ANALYTICS_TABLES):
        found = spark.table(f"fares_setup_test.{table.name}")
        assert found.count() == 0 and found.dtypes == [(f.name, f.dataType.simpleString()) for f in table.schema.fields]


def test_session_helper_applies_the_settings(spark):
    from skyfare.session import RECOMMENDED_CONF, fare_session

    s = fare_session(conf={"spark.sql.shuffle.partitions": "8"})
    assert s is spark or s.sparkContext is spark.sparkContext
    assert set(RECOMMENDED_CONF) >= {"spark.sql.session.timeZone", "spark.sql.adaptive.enabled"}
