"""Finding licence notices by diagonal voting.

The hashes of all word pairs of the texts are joined with those of the notices
below.  Each hit votes for a diagonal, the offset between the text and the
notice; votes on one diagonal are one occurrence.  Neighbouring diagonals are
merged, which bridges a missing or an extra word, and a merged span counts
once enough of its notice is covered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfare.llm.common import written

# Runs of ASCII letters and digits, and of all characters beyond ASCII.
LICENSE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases that name a licence wherever their words stand together.
LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Notices that may be quoted with small changes.
LICENSE_NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "this program is free software you can redistribute it and or modify it": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under cc by": "cc-by",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "all rights reserved": "all-rights-reserved",
}

MERGED_DIAGONALS = 3  # words by which parts of one notice may be shifted
LEAST_COVERED = 0.8
_PLACES_PER_MASK = 64


def _notice_pairs(spark: SparkSession, notices: dict[str, str]) -> DataFrame:
    """Every word pair of every phrase and notice with its place: some 150 rows for the usual ones."""
    notices = [(True, *x) for x in LICENSE_PHRASES.items()] + [(False, *x) for x in notices.items()]
    rows = [
        (number, exact, label, len(words) - 1, at, words[at], words[at + 1])
        for number, (exact, words, label) in enumerate((exact, text.split(), label) for exact, text, label in notices)
        for at in range(len(words) - 1)
    ]
    found = spark.createDataFrame(rows, "notice int, exact boolean, label string, pairs int, at int, first string, second string")
    return found.withColumn("pair", F.xxhash64("first", "second")).drop("first", "second")


def find_licenses(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", notices: dict[str, str] = LICENSE_NOTICES,
) -> DataFrame:
    """Adds what licences each text names.

    ``n_words``; ``n_phrases``, ``first_phrase`` and ``last_phrase``: the count
    of :data:`LICENSE_PHRASES` and the first and last word (from 0) at which
    one starts; ``phrase_labels`` and ``license_labels``: sorted labels of the
    phrases, and of phrases and notices; ``license_score``: the largest covered
    share of a notice.  Columns of these names are replaced.

    ``notices`` maps texts of any length, whole licences too, to their labels;
    they are lower-case words with single spaces.  Of notices found at the same
    word the longest counts, so "CC BY-NC" is not "CC BY".

    A null or empty text names none.  Repeated rows and rows without an id get
    the result of their own text.
    """
    # Lower case keeps word bounds; no letter beyond ASCII turns into one of the notices' words.
    words = F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(LICENSE_WORD), F.lit(0))
    key = F.xxhash64(F.col(doc_id), F.col(text))
    pairs = docs.select(key.alias("key"), words.alias("words")).select(
        "key", F.posexplode(F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1)))).alias("place", "pair"))
    votes = (
        pairs.join(F.broadcast(_notice_pairs(docs.sparkSession, notices)), "pair")  # as long as the notices
        .groupBy("key", "notice", "exact", "label", "pairs", (F.col("place") - F.col("at")).alias("diagonal"),
                 F.floor(F.col("at") / _PLACES_PER_MASK).alias("mask"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, at % {_PLACES_PER_MASK})")).alias("covered"))
    )
    in_order = Window.partitionBy("key", "notice").orderBy("diagonal")
    step = F.col("diagonal") - F.lag("diagonal").over(in_order)
    fresh = F.coalesce(step > F.when(F.col("exact"), 0).otherwise(MERGED_DIAGONALS), F.lit(True))
    spans = (
        votes.withColumn("fresh", fresh.cast("int")).withColumn("span", F.sum("fresh").over(in_order))
        .groupBy("key", "notice", "exact", "label", "pairs", "span", "mask")
        .agg(F.min("diagonal").alias("start"), F.bit_count(F.bit_or("covered")).alias("covered"))
        .groupBy("key", "notice", "exact", "label", "pairs", "span")
        .agg(F.min("start").alias("start"), (F.sum("covered") / F.first("pairs")).alias("score"))
        .filter(F.col("score") >= F.when(F.col("exact"), 1.0).otherwise(LEAST_COVERED))
        .withColumn("longest", F.max("pairs").over(Window.partitionBy("key", "exact", "start")))
        .filter(F.col("exact") | (F.col("pairs") == F.col("longest")))
    )
    phrase = F.col("exact")
    found = written(spans.groupBy("key").agg(
        F.count_if(phrase).alias("n_phrases"),
        F.min(F.when(phrase, F.col("start"))).cast("bigint").alias("first_phrase"),
        F.max(F.when(phrase, F.col("start"))).cast("bigint").alias("last_phrase"),
        F.array_sort(F.collect_set(F.when(phrase, F.col("label")))).alias("phrase_labels"),
        F.array_sort(F.collect_set("label")).alias("license_labels"),
        F.max("score").alias("license_score")), "licenses")
    own, other = (name + "_" * max(map(len, docs.columns)) for name in ("_own", "_other"))  # longer than any column, so they clash with none
    found = found.withColumnRenamed("key", other)
    none = F.array().cast("array<string>")
    return (
        docs.drop(*found.columns)
        .withColumns({"n_words": F.size(words).cast("bigint"), own: key})
        .join(found, F.col(own) == F.col(other), "left")
        .withColumns({
            "n_phrases": F.coalesce("n_phrases", F.lit(0)).cast("bigint"),
            "phrase_labels": F.coalesce("phrase_labels", none),
            "license_labels": F.coalesce("license_labels", none),
            "license_score": F.coalesce("license_score", F.lit(0.0)),
        }).drop(own, other)
    )
