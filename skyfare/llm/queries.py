"""Reports over the corpus tables; each takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.llm.chat import render_conversations
from skyfare.llm.common import corpus_table
from skyfare.llm.embeddings import near_duplicate_vectors
from skyfare.llm.language import fit_languages, languages_of
from skyfare.llm.licenses import find_licenses
from skyfare.llm.mixing import plan_mix
from skyfare.llm.packing import pack_documents
from skyfare.llm.passages import remove_passages
from skyfare.llm.quality import quality_of
from skyfare.llm.repeats import remove_repeats
from skyfare.llm.resampling import draw_like_target
from skyfare.llm.secrets import BASE_PATTERNS, find_secrets
from skyfare.llm.simhash import near_duplicate_groups

WORD_TOKENIZER = "word_bpe_49k.json"  # in the folder that TOKENIZER_DIR names


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    docs = corpus_table(spark, tables_dir, "documents")
    return docs.select("doc_id", quality_of(F.col("text")).alias("q")).select(
        "doc_id", *(f"q.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                       "base_failed", "kept", "n_lines_removed")))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document in its training sequence, with a checksum of its token ids."""
    docs = corpus_table(spark, tables_dir, "documents")
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the weighted mix takes of every document."""
    planned = plan_mix(corpus_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    taken = F.aggregate("draws", F.lit(0).cast("bigint"), lambda a, d: a + d["words"])
    return planned.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def _span_digest(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known formats, and all spans."""
    found = find_secrets(corpus_table(spark, tables_dir, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"].isin(*BASE_PATTERNS))
    kinds = F.transform("secrets", lambda s: s["kind"])
    return found.select(
        "doc_id",
        *((F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in BASE_PATTERNS),
        F.sha2(_span_digest(known), 256).alias("base_sha256"), _span_digest(F.col("secrets")).alias("spans"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near-duplicates."""
    return near_duplicate_groups(corpus_table(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names, and where."""
    found = find_licenses(corpus_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), F.col("first_phrase").alias("first_word"),
        F.col("last_phrase").alias("last_word"), F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("license_labels", ",").alias("labels"), F.col("license_score").alias("score"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of near-duplicates of every embedding of the same label."""
    return near_duplicate_vectors(corpus_table(spark, tables_dir, "embeddings")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def rendered_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged conversations that no longer one continues, as training text."""
    return render_conversations(corpus_table(spark, tables_dir, "conversations"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the two thirds that are not held out."""
    docs = corpus_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_languages(docs.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), languages_of(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", F.array_join("found.others", ",").alias("other_langs"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document repeats from earlier ones, and a checksum of the rest."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def repeated_word_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in passages found elsewhere too, and a checksum of the rest."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def target_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank among the twentieth drawn."""
    docs, target = (corpus_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return draw_like_target(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
