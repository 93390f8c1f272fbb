"""Parquet tables read with declared schemas, input checks and the cluster's
shared scratch folder.

An absent or empty table reads as zero rows, and a ``batch_id`` such as ``007``
stays text.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class InputMissingError(FileNotFoundError):
    """An input path does not exist; nothing has been read or written."""


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, from ``spark.checkpoint.dir``.

    Only a local session without the setting gets a fresh local folder; on a
    cluster the setting is required, because executors must share the path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current
        elif _is_local(spark):
            root = tempfile.mkdtemp(prefix="skyfare-ckpt-")
            spark.conf.set("spark.checkpoint.dir", root)
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str = "run") -> str:
    """A fresh, unique folder under the shared root for one job's tables."""
    return f"{shared_root(spark)}/skyfare-{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, asked of its Hadoop file system (no listing)."""
    jvm = spark.sparkContext._jvm
    if jvm is not None:
        p = jvm.org.apache.hadoop.fs.Path(path)
        return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))
    try:
        spark.read.format("binaryFile").load(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def require_input(spark: SparkSession, paths: list[str]) -> None:
    """Fail with :class:`InputMissingError` before anything is read or written."""
    missing = [p for p in paths if not path_exists(spark, p)]
    if missing:
        raise InputMissingError(f"input not found: {', '.join(missing)}")


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with its declared schema; absent -> zero rows."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise


def named_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the table's declared schema.

    Tables without a declared schema are read as stored.
    """
    from skyfare.schemas import DECLARED

    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    require_input(spark, [path])
    schema = DECLARED.get(name)
    if schema is None:
        return spark.read.parquet(path)
    return read_table(spark, path, schema)


def input_presence(spark: SparkSession, paths: list[str], root: str = "") -> DataFrame:
    """(path, found) for each requested path, relative to ``root``."""
    prefix = f"{root.rstrip('/')}/" if root else ""
    rows = [(p, path_exists(spark, prefix + p)) for p in paths]
    return spark.createDataFrame(rows, "path string, found boolean")
