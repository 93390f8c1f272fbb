"""Stream sources and idempotent micro-batch sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skyfare.schemas import STAGING_SCHEMA
from skyfare.sources.tables import read_table

EPOCH_COLUMN = "micro_batch"


def staging_stream(spark: SparkSession, staging_path: str, max_files: int = 1) -> DataFrame:
    """Staged rows, each with its ``load_id``, as a stream of the files landing under ``staging_path``."""
    return (
        spark.readStream.schema(T.StructType([*STAGING_SCHEMA.fields, T.StructField("load_id", T.LongType())]))
        .option("maxFilesPerTrigger", max_files)
        .parquet(staging_path)
    )


def epoch_dir(root: str, epoch_id: int) -> str:
    return f"{root.rstrip('/')}/{EPOCH_COLUMN}={epoch_id}"


def write_epoch(df: DataFrame, root: str, epoch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's output to its own folder, replacing a replay."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(epoch_dir(root, epoch_id))


def read_epochs(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Everything written by :func:`write_epoch` under ``root``."""
    full = T.StructType(list(schema.fields) + [T.StructField(EPOCH_COLUMN, T.LongType())])
    return read_table(spark, root, full)


def read_latest_epoch(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The output of the last micro-batch (for complete-mode results)."""
    all_ = read_epochs(spark, root, schema)
    last = all_.agg(F.max(EPOCH_COLUMN)).first()[0]
    if last is None:
        return spark.createDataFrame([], schema)
    return all_.filter(F.col(EPOCH_COLUMN) == last).drop(EPOCH_COLUMN)


def drain(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
