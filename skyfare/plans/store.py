"""The tables of one deployment of the fare job, in the SQL catalog."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyfare.schemas import (
    FACT_SCHEMA, FARE_TOTALS_SCHEMA, ID_RANGE_SCHEMA, KPI_AIRLINE_SCHEMA, KPI_BOOKING_SCHEMA, KPI_ROUTE_SCHEMA,
    KPI_SEASON_SCHEMA, LOAD_RUNS_SCHEMA, QUARANTINE_SCHEMA, REVIEW_SCHEMA, SUMMARY_SCHEMA, VALIDATED_SCHEMA,
)
from skyfare.sources.loads import PUBLISHED, Load, LoadTable, create_load_tables

STAGING = LoadTable("staging", VALIDATED_SCHEMA)
QUARANTINE = LoadTable("quarantine", QUARANTINE_SCHEMA)
SUMMARY = LoadTable("validation_summary", SUMMARY_SCHEMA)
ID_RANGES = LoadTable("id_ranges", ID_RANGE_SCHEMA)
REVIEWS = LoadTable("quarantine_reviews", REVIEW_SCHEMA)
FACTS = LoadTable("facts", FACT_SCHEMA, partitions=("departure_year",), sort=("source_iata", "destination_iata", "departure_date"))
# Exact fare sums and counts of each batch, from which every KPI is rolled up.
FARE_TOTALS = LoadTable("fare_totals", FARE_TOTALS_SCHEMA)
RUN_LOG = LoadTable("load_runs", LOAD_RUNS_SCHEMA, by_batch=False)
KPI_TABLES = [
    LoadTable("kpi_avg_fare_by_airline", KPI_AIRLINE_SCHEMA, by_batch=False),
    LoadTable("kpi_seasonal_variation", KPI_SEASON_SCHEMA, by_batch=False),
    LoadTable("kpi_booking_count_by_airline", KPI_BOOKING_SCHEMA, by_batch=False),
    LoadTable("kpi_top_routes", KPI_ROUTE_SCHEMA, by_batch=False),
]
STAGING_TABLES = [STAGING, QUARANTINE, SUMMARY, ID_RANGES, REVIEWS]
ANALYTICS_TABLES = [FACTS, FARE_TOTALS, *KPI_TABLES, RUN_LOG]


@dataclass(frozen=True)
class FareStore:
    """Tables below ``root``, in ``database`` or in one named after the root."""

    root: str
    database: str = ""

    def __post_init__(self) -> None:
        if not self.database:
            object.__setattr__(self, "database", "fares_" + hashlib.sha256(self.root.encode()).hexdigest()[:12])

    def create(self, spark: SparkSession, tables: list[LoadTable]) -> list[str]:
        """Create those of the tables that are absent; returns their names."""
        return create_load_tables(spark, self.database, self.root, tables)

    def read(self, spark: SparkSession, table: LoadTable) -> DataFrame:
        """The published rows of a table."""
        self.create(spark, [table])
        return spark.table(f"{self.database}.{table.name}")

    def load(self, spark: SparkSession, *tables: LoadTable) -> Load:
        """Start a load of these tables."""
        self.create(spark, list(tables))
        return Load(spark, self.database)

    def published(self, spark: SparkSession, table: LoadTable) -> DataFrame:
        """``batch_id`` and ``load_id`` of everything ever published to a table."""
        self.create(spark, [table])
        return spark.table(f"{self.database}.{PUBLISHED}").filter(f"table_name = '{table.name}'").select("batch_id", "load_id")

    def files(self, table: LoadTable) -> str:
        """The folder of a table's files, for streams that follow new ones."""
        return f"{self.root}/{table.name}_loads"

    def read_staging(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, STAGING)

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, QUARANTINE)

    def read_facts(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, FACTS)
