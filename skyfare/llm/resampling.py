"""Drawing the documents that look most like a target collection.

Words and runs of two and three words are counted in hash buckets, once over
all documents and once over the target texts.  A bucket that the target fills
more than the documents do speaks for a document that holds it; a document's
weight is the sum over its buckets.  Weights get random noise (the Gumbel
trick), so that the highest scores are a draw in proportion to the weights.
The score that ends the draw is found by bisection: each job counts the rows up
to several thresholds at once, and no job sorts or gathers the documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfare.llm.common import limit_arrow_batches, written

BUCKETS = 10_000
MIN_WORDS = 20
SEED = 42
WORDS_AT_ONCE = 1 << 16
THRESHOLDS = 15  # counted by one job, so each job halves the range four times
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_ORDER = ("loss", "doc_id", "row")  # the best row is the smallest; loss is the negative score


def feature_buckets(text: bytes | None) -> Iterator[tuple[int, np.ndarray]]:
    """Slice by slice of a text: its words, and the buckets of the runs of one to three words that end there.

    The checksum of a run goes on from that of the run without its last word.
    """
    words = (m.group() for m in _WORD.finditer((text or b"").lower()))
    single, double = [], []  # checksums of the runs before a slice that its first word continues
    while found := list(islice(words, WORDS_AT_ONCE)):
        joined = [b" " + word for word in found]
        single += map(crc32, found)
        pairs = list(map(crc32, joined[len(found) - len(single) + 1:], single))
        double += pairs
        triples = list(map(crc32, joined[len(found) - len(double) + 1:], double)) if double else []
        ones = single[-len(found):]
        yield len(found), np.array(ones + pairs + triples, np.uint32) % BUCKETS
        single, double = single[-1:], double[-1:]


def _bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often all texts together fill each bucket; every task sends one row a bucket at most."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, buckets in feature_buckets(text.as_py()):
                    counts += np.bincount(buckets, minlength=BUCKETS)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["bucket", "n"])

    total = texts.mapInArrow(counted, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[total.column("bucket").to_numpy()] = total.column("n").to_numpy()
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much more the target fills each bucket, rounded down."""
    s, t = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(source.tolist(), target.tolist(), strict=True)])


def _noise(doc_id: str) -> Column:
    """Gumbel noise that depends on the document's id alone, in thousandths."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{SEED}:"), F.col(doc_id).cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def _value_at(rows: DataFrame, key: str, k: int) -> tuple[int, int]:
    """The ``k``-th smallest value of ``key``, and how many rows lie below it."""
    low, high = rows.agg(F.min(key), F.max(key)).first()
    below = 0
    while low < high:
        marks = sorted({low + (high - low) * i // (THRESHOLDS + 1) for i in range(1, THRESHOLDS + 1)})
        counts = rows.agg(*(F.count_if(F.col(key) <= m) for m in marks)).first()
        for mark, n in zip(marks, counts, strict=True):
            if n >= k:
                high = mark
                break
            low, below = mark + 1, n
    return low, below


def _first_rows(rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` first rows in the order of :data:`_ORDER`; ties of one key are cut by the next."""
    tied, before, first = rows, F.lit(True), F.lit(False)
    for key in _ORDER:
        value, below = _value_at(tied, key, k)
        first = first | (before & (F.col(key) < value))
        before = before & (F.col(key) == value)
        tied, k = tied.filter(F.col(key) == value), k - below
    return rows.filter(first | before)


def _ranks(chosen: DataFrame) -> DataFrame:
    """``row`` and ``rank`` from 1: ranges of rows are sorted apart, then shifted by the rows before them."""
    sorted_rows = chosen.repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER)
    # The generated id holds the partition above bit 33 and the place within it below.
    placed = written(sorted_rows.select("row", F.monotonically_increasing_id().alias("place")), "ranked")
    placed = placed.select("row", F.shiftright("place", 33).alias("part"), (F.col("place") % (1 << 33)).alias("place"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a partition
    shifts = placed.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    return placed.join(shifts, "part").select("row", (F.col("shift") + F.col("place") + 1).alias("rank"))


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every document by its likeness to ``target`` and draw the best ``percent``.

    One row per document: ``doc_id``, ``n_words``, ``n_features``, ``weight``,
    ``score`` and ``rank``, which is null for those not drawn.  ``percent``
    refers to the documents of :data:`MIN_WORDS` words or more, and only these
    are drawn; equal scores go by the smaller id.  Both tables have a column
    named ``text``; other columns have no influence.

    A null text has no words.  A document without an id has no score and is
    never drawn.  Rows that repeat an id are scored and drawn one by one.
    Without target texts, all buckets speak against the words that are common.
    """
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    gains = bucket_gains(_bucket_counts(texts.select("text")), _bucket_counts(target.select(F.col(text).cast("binary"))))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((3, batch.num_rows), np.int64)
            for i, value in enumerate(batch.column(1)):
                for words, buckets in feature_buckets(value.as_py()):
                    sums[:, i] += words, len(buckets), gains[buckets].sum()
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sums)], ["doc_id", "n_words", "n_features", "weight"])

    measured = texts.mapInArrow(weighed, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
    scored = written(measured.withColumns({
        "score": F.col("weight") + _noise("doc_id"), "row": F.monotonically_increasing_id()}), "scores")
    able = scored.filter(F.col("score").isNotNull() & (F.col("n_words") >= MIN_WORDS)).select((-F.col("score")).alias("loss"), "doc_id", "row")
    wanted = able.count() * percent // 100
    ranks = _ranks(_first_rows(able, wanted)) if wanted else able.select("row", F.lit(None).cast("bigint").alias("rank"))
    return scored.join(ranks, "row", "left").drop("row")


def resample_documents(docs: DataFrame, target: DataFrame, percent: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that :func:`draw_like_target` draws, with all their columns.

    Rows that share an id are all kept when one of them is drawn.
    """
    drawn = draw_like_target(docs, target, percent, doc_id, text).filter(F.col("rank").isNotNull())
    return docs.join(drawn.select(F.col("doc_id").alias(doc_id)).distinct(), doc_id, "left_semi")
