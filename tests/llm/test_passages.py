"""Repeated passages of words against a search of all windows, on small made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from skyfare.llm import passages
from skyfare.llm.passages import remove_passages


def by_search(texts: dict) -> dict:
    """Words, removed words and the rest of each text, by comparing all windows."""
    words = {i: (x or "").split() for i, x in texts.items()}
    seen = Counter(tuple(w[p:p + 35]) for w in words.values() for p in range(len(w) - 34))
    found = {}
    for i, w in words.items():
        gone = {q for p in range(len(w) - 34) if seen[tuple(w[p:p + 35])] > 1 for q in range(p, p + 35)}
        found[i] = (len(w), len(gone), " ".join(x for q, x in enumerate(w) if q not in gone))
    return found


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    shared = [[rng.choice("abcdefgh") for _ in range(rng.randrange(30, 90))] for _ in range(12)]
    found = {}
    for i in range(120):
        parts = [rng.choice(shared) if rng.random() < 0.6 else [f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(60))]
                 for _ in range(rng.randrange(5))]
        found[i] = " ".join(x for p in parts for x in p)
    # One word over and over, a passage twice in one text, copies, an empty and a null text.
    line = " ".join(f"n{k}" for k in range(40))
    return found | {200: "x " * 36, 201: "x " * 35, 202: f"{line} new {line}", 203: "", 204: None, **dict.fromkeys(range(300, 340), line + " same end")}


def test_removed_words_equal_a_search_of_all_windows(spark, texts):
    rows = remove_passages(spark.createDataFrame(list(texts.items()), "doc_id int, text string").repartition(7)).collect()
    want = by_search(texts)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows} == want
    assert any(0 < removed < n for n, removed, _ in want.values())


def test_long_texts_are_hashed_by_slices(monkeypatch):
    text = b" one two\nthree  four five" * 50
    whole = passages.word_hashes(text)
    monkeypatch.setattr(passages, "BYTES_AT_ONCE", 7)
    assert (passages.word_hashes(text) == whole).all() and len(whole) == 250


def test_odd_rows_and_columns(spark):
    line = " ".join(f"n{k}" for k in range(40))
    rows = spark.createDataFrame([(None, line, "x", 7), (1, line, None, 7), (1, line, None, 7)], "doc_id int, text string, place string, n_words int")
    found = remove_passages(rows)
    assert found.columns == ["doc_id", "text", "place", "n_words", "n_removed", "kept_text"]
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in found.collect()) == [(0, 40, 0), (1, 40, 40), (1, 40, 40)]
    assert remove_passages(rows.limit(0)).count() == 0
