"""SQL tables that change load by load.

Every write is a new load: its rows go to folders of their own and nobody
sees them until the load is published, in one small file for all its tables.
For each batch, readers follow the load published last.  So a
rerun replaces a batch whole, a write may read what it replaces, and a crash
between two writes leaves the old rows in view.

The tables belong to the session catalog.  ``<table>_loads`` holds the rows of
all loads, and the view ``<table>`` shows the published ones.  Both are written
and read through the catalog, so plain SQL sees what the jobs see.  Replaced
loads stay in storage; no job here deletes files.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfare.sources.tables import path_exists

PUBLISHED = "published_loads"


@dataclass(frozen=True)
class LoadTable:
    """A table replaced batch by batch or, without ``by_batch``, as a whole.

    ``partitions`` are further partition columns; files are sorted by ``sort``.
    """

    name: str
    schema: T.StructType
    by_batch: bool = True
    partitions: tuple[str, ...] = ()
    sort: tuple[str, ...] = ()

    @property
    def folders(self) -> tuple[str, ...]:
        return (*(("batch_id",) if self.by_batch else ()), "load_id", *self.partitions)


def _ddl(fields: list[T.StructField]) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)


def _create(spark: SparkSession, database: str, root: str, name: str, fields: list[T.StructField], parts: tuple[str, ...]) -> None:
    split = f"PARTITIONED BY ({', '.join(parts)})" if parts else ""
    path = f"{root}/{name}"
    stored = path_exists(spark, path)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({_ddl(fields)}) USING parquet {split} LOCATION '{path}'")
    if stored and parts:  # known to storage, new to this catalog
        spark.sql(f"MSCK REPAIR TABLE {database}.{name}")


def create_load_tables(spark: SparkSession, database: str, root: str, tables: list[LoadTable]) -> list[str]:
    """Create the tables that the catalog lacks, below ``root``; returns their names."""
    missing = [t for t in tables if not spark.catalog.tableExists(f"{database}.{t.name}")]
    if not missing:
        return []
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}'")
    _create(spark, database, root, PUBLISHED, T.StructType.fromDDL("table_name string, batch_id string, load_id bigint").fields, ())
    for t in missing:
        fields = [f for f in t.schema.fields if f.name not in t.folders]
        fields += [T.StructField("load_id", T.LongType()) if c == "load_id" else t.schema[c] for c in t.folders]
        _create(spark, database, root, f"{t.name}_loads", fields, t.folders)
        columns = ", ".join(f"rows.`{c}`" for c in t.schema.fieldNames())
        batch, same = ("batch_id, ", "rows.batch_id <=> latest.batch_id AND ") if t.by_batch else ("", "")
        spark.sql(f"""
            CREATE VIEW IF NOT EXISTS {database}.{t.name} AS
            SELECT {columns} FROM {database}.{t.name}_loads AS rows
            LEFT SEMI JOIN (
              SELECT {batch}max(load_id) AS load_id FROM {database}.{PUBLISHED}
              WHERE table_name = '{t.name}' {"GROUP BY batch_id" if t.by_batch else ""}
            ) AS latest ON {same}rows.load_id = latest.load_id""")
    return [t.name for t in missing]


class Load:
    """One load in the making: write its tables, then publish them together."""

    def __init__(self, spark: SparkSession, database: str) -> None:
        self._spark, self._database = spark, database
        last = spark.table(f"{database}.{PUBLISHED}").agg(F.max("load_id")).first()[0]
        # Numbers grow with time, and a number is never used twice, not even after a crash.
        self.load_id = max(time.time_ns(), (last or 0) + 1)
        self._written: list[LoadTable] = []

    def write(self, rows: dict[LoadTable, DataFrame]) -> None:
        """Write rows of several tables side by side; they stay out of sight until published."""

        def one(item: tuple[LoadTable, DataFrame]) -> None:
            table, df = item
            columns = [f for f in table.schema.fields if f.name not in table.folders]
            parts = [F.lit(self.load_id).alias("load_id") if c == "load_id" else F.col(c) for c in table.folders]
            # Large partitions are spread over several tasks, small ones gathered.
            body = df.select(*(F.col(f.name).cast(f.dataType) for f in columns), *parts).hint("rebalance", *table.folders)
            if table.sort:
                body = body.sortWithinPartitions(*table.folders, *table.sort)
            body.write.insertInto(f"{self._database}.{table.name}_loads")

        with ThreadPoolExecutor(max_workers=max(1, len(rows))) as pool:
            list(pool.map(one, rows.items()))
        self._written += rows

    def rows(self, table: LoadTable) -> DataFrame:
        """What this load has written to a table."""
        return self._spark.table(f"{self._database}.{table.name}_loads").filter(F.col("load_id") == self.load_id)

    def publish(self, batches: DataFrame | None = None, only: dict[LoadTable, DataFrame] | None = None) -> None:
        """Let readers see this load.

        ``batches`` (``batch_id``) names all batches that it replaces, also those
        that now have no rows.  ``only`` does so for single tables.
        """
        entries = self._spark.createDataFrame(
            [(t.name, None, self.load_id) for t in self._written if not t.by_batch], "table_name string, batch_id string, load_id bigint")
        for table in self._written:
            if table.by_batch:
                own = (only or {}).get(table, batches).select("batch_id").distinct()
                entries = entries.union(own.select(F.lit(table.name), "batch_id", F.lit(self.load_id)))
        entries.coalesce(1).write.insertInto(f"{self._database}.{PUBLISHED}")  # one file: all or nothing
