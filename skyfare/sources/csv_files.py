"""CSV files on disk -> the line table read by :mod:`skyfare.sources.csv_lines`.

Lines get their 1-based number in file order without a global sort: the text
reader keeps each split's lines in order inside one partition, so a line's
offset inside its split is ``monotonically_increasing_id - min id of the
split``.  One small aggregate per split (count, min id) and a running sum
over each file's splits give every split its starting line number.  The scan
is persisted so both passes see the same splits and ids.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfare.sources.tables import require_input


def read_csv_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(file_name, line_number, line) for every physical line of the files.

    ``file_name`` is the full path Spark reports.  Fails with an input error
    before reading when a path is missing.  Lines keep any trailing carriage
    return; the record reader drops it.
    """
    require_input(spark, paths)
    raw = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("mid"),
        F.col("value").alias("line"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    splits = raw.groupBy("file_name", "split_start").agg(
        F.min("mid").alias("min_mid"), F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn("offset", F.coalesce(F.sum("n").over(w), F.lit(0)))
    return raw.join(splits, ["file_name", "split_start"]).select(
        "file_name",
        (F.col("offset") + F.col("mid") - F.col("min_mid") + 1).cast("long").alias("line_number"),
        "line",
    )
