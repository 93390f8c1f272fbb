"""Draws by likeness to a target against a plain reading of the scores, on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import pytest

from skyfare.llm import resampling
from skyfare.llm.resampling import draw_like_target, resample_documents


def features(text: str | None) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = (" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["river", "Stone", "Étude", "x1", "end.", "old-new", "港", "night"]
    return {i: " ".join(rng.choices(words[i % 4:], k=rng.randrange(10, 60))) for i in range(300)} | {900: None, 901: "", 902: "one"}


@pytest.mark.parametrize("slice_words", [1, 3, 1 << 16])
def test_scores_and_ranks_equal_a_plain_reading(spark, texts, monkeypatch, slice_words):
    monkeypatch.setattr(resampling, "WORDS_AT_ONCE", slice_words)
    found = [sum(n for n, _ in resampling.feature_buckets(x and x.encode())) for x in texts.values()]
    assert found == [features(x)[0] for x in texts.values()]
    for text in texts.values():
        parts = [b for _, buckets in resampling.feature_buckets(text and text.encode()) for b in buckets.tolist()]
        assert sorted(parts) == sorted(features(text)[1])


def test_draw_equals_a_plain_reading(spark, texts):
    target = ["river stone river", "Night 港 night", None]
    rows = draw_like_target(spark.createDataFrame(list(texts.items()), "doc_id int, text string").repartition(5),
                            spark.createDataFrame([(x,) for x in target], "text string"), percent=10).collect()
    own = {i: features(x) for i, x in texts.items()}
    s, t = ([b for _, f in fs for b in f] for fs in (own.values(), map(features, target)))
    gains = {b: math.floor(1000 * math.log((t.count(b) + 1) * (len(s) + 10000) / ((s.count(b) + 1) * (len(t) + 10000)))) for b in set(s)}
    want = {}
    for i, (n, f) in own.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in f)
        want[i] = (n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    able = sorted((i for i in want if want[i][0] >= 20), key=lambda i: (-want[i][3], i))
    ranks = {i: k for k, i in enumerate(able[:len(able) // 10], 1)}
    assert len(ranks) > 10
    assert {r.doc_id: (r.n_words, r.n_features, r.weight, r.score, r["rank"]) for r in rows} == {i: (*w, ranks.get(i)) for i, w in want.items()}


def test_ties_are_cut_by_the_next_key(spark):
    rows = spark.createDataFrame([(loss, doc, 10 * doc + k) for loss in (-5, -5, 3) for doc in (1, 2, 3) for k in (0, 1)], "loss long, doc_id long, row long").distinct()
    every = sorted(map(tuple, rows.collect()))
    for k in (1, 2, 3, 7, 12):
        assert sorted(map(tuple, resampling._first_rows(rows, k).collect())) == every[:k]


def test_odd_rows_and_columns(spark):
    text = "a b c d e " * 5
    docs = spark.createDataFrame([(i % 20 or None, text, "x") for i in range(40)], "doc_id int, text string, score string")
    target = spark.createDataFrame([("a b",)], "text string")
    drawn = draw_like_target(docs, target)
    assert drawn.filter("rank is not null").count() == 1 and drawn.count() == 40
    assert drawn.filter("doc_id is null and (score is not null or rank is not null)").count() == 0
    assert resample_documents(docs, target).columns == docs.columns
    assert draw_like_target(docs.limit(0), target.limit(0)).count() == 0
