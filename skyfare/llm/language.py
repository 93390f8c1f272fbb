"""Language identification by multilingual mixture inference.

Each language is a distribution over letter trigrams, counted over all
labelled documents.  A text is cut into short stretches; expectation
maximisation estimates which share of them each language wrote, and the set
of languages is the one with the best penalised likelihood.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
GRAM_BITS = 15  # trigrams share 2**15 counters
STRETCH = 32  # trigrams that are taken to be in one language
ROUNDS = 12
CHARS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_chances: np.ndarray  # trigram counter by language


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case code point of every letter; 0 for all other characters."""
    return np.fromiter((ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(0x110000)), np.uint32, 0x110000)


def trigrams(text: str) -> np.ndarray:
    """The counter of each letter trigram, word ends included; empty without letters."""
    codes = _letters()[np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)]
    codes = codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]  # one gap between words
    if not codes.any():
        return np.empty(0, np.int64)
    mixed = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1]) * np.uint32(0x85EBCA6B) + codes[2:]
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0xC2B2AE35)
    return (mixed >> np.uint32(32 - GRAM_BITS)).astype(np.int64)


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count the trigrams of all texts with a language.

    What reaches the driver is one number per language and trigram counter.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for value, label in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                found = np.bincount(trigrams(value.as_py()), minlength=1 << GRAM_BITS)
                totals[label] = totals[label] + found if label in totals else found
        for label, found in totals.items():
            grams = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(grams), pa.string()), pa.array(grams), pa.array(found[grams])],
                                             ["lang", "gram", "n"])

    rows = labelled.select(text, lang).dropna().mapInArrow(counted, "lang string, gram bigint, n bigint")
    counts = rows.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    labels = counts.column("lang").to_numpy()
    languages = tuple(sorted(set(labels)))
    table = np.full((1 << GRAM_BITS, len(languages)), 0.5)
    if languages:
        table[counts.column("gram").to_numpy(), np.searchsorted(languages, labels)] += counts.column("n").to_numpy()
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def _mixtures(chances: np.ndarray, starts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language shares of each text and their log-likelihood, given the languages allowed."""
    sizes = np.diff(np.append(starts, len(chances)))[:, None]
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        joint = chances * np.repeat(shares, sizes[:, 0], axis=0)
        whole = joint.sum(axis=1, keepdims=True) + 1e-300
        shares = np.add.reduceat(joint / whole, starts) / sizes
    return shares, np.add.reduceat(np.log(whole[:, 0]), starts)


def infer(texts: list[str], model: LanguageModel) -> list[list[tuple[str, float]]]:
    """Languages of each text with their shares, largest first; none without letters.

    A text gets further languages until its penalised likelihood stops rising.
    """
    found: list[list[tuple[str, float]]] = [[] for _ in texts]
    grams = [trigrams(text) for text in texts]
    known = [i for i, g in enumerate(grams) if len(g)]
    if not known or not model.languages:
        return found
    parts = []
    for i in known:
        edges = np.arange(0, len(grams[i]), STRETCH)
        step = STRETCH * max(1, CHARS_AT_ONCE // STRETCH // len(model.languages))
        parts.append(np.concatenate([
            np.add.reduceat(model.log_chances[grams[i][at:at + step]], edges[:len(range(at, min(at + step, len(grams[i])), STRETCH))])
            for at in range(0, len(grams[i]), step)]))
    logs = np.concatenate(parts).astype(np.float64)
    chances = np.exp(logs - logs.max(axis=1, keepdims=True))
    sizes = np.array([len(p) for p in parts])
    starts = np.cumsum(sizes) - sizes
    shares, _ = _mixtures(chances, starts, np.ones((len(known), len(model.languages))))
    rank = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1)
    best, score, rising = shares, np.full(len(known), -np.inf), np.full(len(known), True)
    for n in range(1, len(model.languages) + 1):
        own, likelihood = _mixtures(chances, starts, (rank < n).astype(float))
        penalised = likelihood - (n - 1) * (np.log(sizes) / 2 + 1)
        rising &= penalised > score
        if not rising.any():
            break
        best, score = np.where(rising[:, None], own, best), np.where(rising, penalised, score)
    for i, row in zip(known, best, strict=True):
        order = np.argsort(-row, kind="stable")
        found[i] = [(model.languages[j], float(row[j])) for j in order if row[j] > 1e-3]
    return found


def languages_of(text: Column, model: LanguageModel) -> Column:
    """``lang``, its share ``score``, and ``others``, further languages by share.

    ``und`` with score 0 for a null text, one without letters, and any text
    when no labelled documents were given.
    """
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("others", pa.list_(pa.string()))])

    @F.arrow_udf("lang string, score double, others array<string>")
    def inferred(texts: pa.Array) -> pa.Array:
        rows, chunk, size = [], [], 0
        for value in texts:
            chunk.append(value.as_py() or "")
            size += len(chunk[-1])
            if size > CHARS_AT_ONCE:
                rows += infer(chunk, model)
                chunk, size = [], 0
        rows += infer(chunk, model)
        return pa.array([
            {"lang": r[0][0], "score": min(1.0, r[0][1]), "others": [x for x, _ in r[1:]]} if r else {"lang": UNKNOWN, "score": 0.0, "others": []}
            for r in rows], kind)

    return inferred(text)
