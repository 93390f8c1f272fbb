"""Shared pieces of the corpus operators: word pattern, file reads, cut lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfare.sources.tables import new_work_dir

# White space as the corpus operators see it: the ASCII characters only.
SPACE_CHARS = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ARROW_BATCH_BYTES = 4 << 20


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` as stored."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def limit_arrow_batches(spark: SparkSession) -> None:
    """Let the session hand texts to Python workers some 4 MB at a time.

    Spark's default of 64 MB stands several times in memory, for every task
    and on both sides.  The setting stays, as plans read it when they run.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared scratch folder and read it back.

    Cuts the lineage, survives lost executors, and lets the planner see the
    true size of what was written (so only small tables are ever broadcast).
    """
    path = f"{new_work_dir(df.sparkSession, label)}/{label}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
