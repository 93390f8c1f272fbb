"""Relational-database source and sink for the fare tables.

Writes go through Spark's JDBC writer in insert batches; reads are split into
parallel ranges of a numeric key, so each executor reads one id range.
Connection details (URL, user, password, driver) come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FACT_INSERT_BATCH = 10000
STAGING_INSERT_BATCH = 5000


def write_jdbc(
    df: DataFrame, url: str, table: str, options: dict[str, str] | None = None,
    batch_size: int = FACT_INSERT_BATCH, mode: str = "append",
) -> None:
    """Append ``df`` to ``table`` with ``batch_size`` rows per insert batch.

    Spark commits per partition; callers that need all-or-nothing semantics
    load into a staging table first and swap it in on the database side.
    """
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .options(**(options or {}))
        .mode(mode)
        .save()
    )


def read_jdbc_by_range(
    spark: SparkSession, url: str, table: str, key: str, partitions: int,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of the numeric ``key``.

    The key's bounds are fetched first with one small query, so the ranges
    cover the table evenly whatever its ids are.
    """
    opts = {"url": url, **(options or {})}
    bounds = (
        spark.read.format("jdbc").options(**opts)
        .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
        .load().first()
    )
    reader = spark.read.format("jdbc").options(**opts).option("dbtable", table)
    if bounds is None or bounds["lo"] is None:
        return reader.load()
    return (
        reader.option("partitionColumn", key)
        .option("lowerBound", str(int(bounds["lo"])))
        .option("upperBound", str(int(bounds["hi"]) + 1))
        .option("numPartitions", str(max(1, partitions)))
        .load()
    )


def align_types(df: DataFrame, like: DataFrame) -> DataFrame:
    """Cast columns read back from a database to the types of ``like``."""
    return df.select(*[F.col(f.name).cast(f.dataType) for f in like.schema.fields])
