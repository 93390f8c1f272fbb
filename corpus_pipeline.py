"""The corpus pipeline: from raw documents to packed training sequences.

Every stage takes (spark, docs, tables_dir) and works on all that the stage
before it kept.  :func:`run` writes each stage's result as Parquet in the
cluster's shared scratch folder and reads it back for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.llm.common import corpus_table, written
from skyfare.llm.mixing import mix_documents
from skyfare.llm.packing import pack_documents
from skyfare.llm.quality import clean_documents
from skyfare.llm.queries import WORD_TOKENIZER
from skyfare.llm.secrets import redact_secrets
from skyfare.llm.simhash import drop_near_duplicates


def _measured(docs: DataFrame) -> DataFrame:
    """Bring the character counts in line with texts that a stage changed."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop failing lines, and documents that are poor or lose too much."""
    return _measured(clean_documents(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets by a mark."""
    return _measured(redact_secrets(docs))


def source_mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take the sources in their target shares, shard by shard."""
    return _measured(mix_documents(docs))


def sequence_packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the mix and pack it into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("secret scan", secret_scan),
    ("source mixing", source_mixing),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, in order."""
    docs = corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
