"""Removing passages of words that stand in more than one place.

A passage is repeated when 35 consecutive words of it also stand elsewhere.
Any such window holds one of the other place's fixed blocks, the 18-word blocks
into which each document is cut from its start.  So the blocks of all documents
are indexed, and every run of 18 words is probed against them.  A window is
known by the smallest of its hits.  Where such a hit stands in several places,
its windows are extended to 35 words and compared; neighbouring windows
that repeat add up to the longest passages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from skyfare.llm.common import limit_arrow_batches, written

WINDOW = 35
BLOCK = (WINDOW + 1) // 2  # the longest block that lies whole in every window
RUNS = WINDOW - BLOCK + 1  # runs of 18 words in a window
FILTER_BITS = 28  # 32 MB a filter; fuller ones let more windows through, with the same result
WORDS_AT_ONCE = 1 << 17
BYTES_AT_ONCE = 1 << 20
NO_OWNER = -(2**63)  # stands for a missing id, so that its windows count for others
_BASE = 0x9E3779B97F4A7C15
_NO_HIT = np.uint64(2**64 - 1)
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_WINDOWS = "mark bigint, check bigint, doc_id bigint, place bigint, bits bigint"
_PLACES = "doc_id bigint, place bigint, bits bigint"


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word; long texts are split a slice at a time."""
    parts, at = [], 0
    while at < len(text):
        space = _SPACE.search(text, at + BYTES_AT_ONCE)
        end = space.end() if space else len(text)
        words = text[at:end].split()
        parts.append(np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)))
        at = end
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(29))


def rolling_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive values, as differences of running sums."""
    n = len(values)
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(n, _BASE, np.uint64))
        back = np.cumprod(np.full(n - length + 1, pow(_BASE, -1, 2**64), np.uint64))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * powers)))
        return _mixed((sums[length:] - sums[:-length]) * back)


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Documents of 35 words or more, several at once: their ids, word counts and word hashes."""
    ids, parts, size = [], [], 0
    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
        words = word_hashes(text.as_py() or b"")
        if len(words) >= WINDOW:
            ids.append(doc_id)
            parts.append(words)
            size += len(words)
        if size > WORDS_AT_ONCE:
            yield np.array(ids), np.array([len(p) for p in parts]), np.concatenate(parts)
            ids, parts, size = [], [], 0
    if parts:
        yield np.array(ids), np.array([len(p) for p in parts]), np.concatenate(parts)


def _within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... for each size."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _holds(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slots = keys >> np.uint64(64 - FILTER_BITS)
    return table[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1) == 1


def _filter_of(keys: DataFrame) -> np.ndarray:
    """One bit for the leading digits of each key, in a table of fixed size."""
    slot = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - FILTER_BITS}) & 63 as int))")
    words = keys.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    table[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return table


def _block_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the blocks into which each document is cut from its start."""
    for batch in batches:
        for _, sizes, words in _texts(batch):
            at = _within(sizes)
            fits = (at % BLOCK == 0) & (at + BLOCK <= np.repeat(sizes, sizes))
            keys = rolling_hashes(words, BLOCK)[np.flatnonzero(fits)]
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(keys).view(np.int64))], ["key"])


def _sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = choose(values[:-step], values[step:]), done + step
    return values


def _window_keys(words: np.ndarray, sizes: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of 18 words, where windows start, and the smallest hit of each window."""
    runs = rolling_hashes(words, BLOCK)
    least = _sliding(np.where(_holds(index, runs), runs, _NO_HIT), RUNS, np.minimum)
    starts = np.flatnonzero(_within(sizes) + WINDOW <= np.repeat(sizes, sizes))
    return runs, starts, least[starts]


def _hit_counts(runs: np.ndarray, starts: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys of windows, and in how many places each stands."""
    padded = np.zeros(len(runs) + RUNS - 1, np.uint64)
    padded[starts + RUNS - 1] = keys
    # No key exceeds the runs in its window, so a run is some window's key if the greatest around it equals it.
    return np.unique(runs[_sliding(padded, RUNS, np.maximum) == runs], return_counts=True)


def _set_bits(ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window starts in bitmaps of 64 places; neighbours in the given order share one."""
    bits = np.uint64(1) << (starts & 63).astype(np.uint64)
    place = starts >> 6
    opens = np.flatnonzero(np.concatenate(([True], (np.diff(place) != 0) | (np.diff(ids) != 0))))
    return ids[opens], place[opens], np.bitwise_or.reduceat(bits, opens).view(np.int64)


def _equal_to_last(mark: np.ndarray, check: np.ndarray) -> np.ndarray:
    return np.concatenate(([False], (mark[1:] == mark[:-1]) & (check[1:] == check[:-1])))


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of windows that have an equal one, from windows in order; only the last row is held back."""
    held, held_repeats = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [c.to_numpy() for c in batch.columns]
        if held is not None:
            columns = [np.concatenate((h, c)) for h, c in zip(held, columns, strict=True)]
        mark, check, ids, places, bits = columns
        known = bits != 0
        repeats = _equal_to_last(mark, check) & ~known
        repeats[:-1] |= repeats[1:]
        repeats[0] |= held_repeats
        held, held_repeats = [c[-1:] for c in columns], bool(repeats[-1])
        found = np.flatnonzero(repeats & ~known)
        parts = [(ids[known], places[known], bits[known])]
        if len(found):
            parts.append(_set_bits(ids[found], places[found]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)], ["doc_id", "place", "bits"])


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Bitmaps of the windows that also stand elsewhere: bit i of ``place`` p is the window at word 64 p + i.

    ``docs`` has ``doc_id`` and the text as ``text`` in bytes.
    """
    spark = docs.sparkSession
    index = spark.sparkContext.broadcast(_filter_of(docs.mapInArrow(_block_keys, "key bigint")))

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sizes, words in _texts(batch):
                found, n = _hit_counts(*_window_keys(words, sizes, index.value))
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["key", "n"])

    several = docs.mapInArrow(hits, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")).filter("n > 1")
    shared = spark.sparkContext.broadcast(_filter_of(several))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for ids, sizes, words in _texts(batch):
                _, starts, keys = _window_keys(words, sizes, index.value)
                starts = starts[_holds(shared.value, keys)]
                own = [rolling_hashes(x, WINDOW)[starts] for x in (words, _mixed(words))]
                parts.append((*own, np.repeat(ids, sizes)[starts], _within(sizes)[starts]))
            if sum(len(p[0]) for p in parts):
                mark, check, ids, places = (np.concatenate(c) for c in zip(*parts, strict=True))
                yield _once_each(mark, check, ids, places)

    rows = docs.mapInArrow(windows, _WINDOWS)
    return rows.repartition("mark").sortWithinPartitions("mark", "check").mapInArrow(_repeated, _PLACES)


def _once_each(mark: np.ndarray, check: np.ndarray, ids: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """Each different window once, and bitmaps of those that a batch itself repeats.

    However many documents share a passage, a batch sends its windows once.
    """
    order = np.lexsort((check, mark))
    again = _equal_to_last(mark[order], check[order])
    several = again.copy()
    several[:-1] |= again[1:]
    first, found = np.sort(order[~again]), np.sort(order[several])
    columns = [(mark[first], check[first], ids[first], places[first], np.zeros(len(first), np.int64))]
    if len(found):
        known = _set_bits(ids[found], places[found])
        columns.append((_mixed(known[0].astype(np.uint64)), np.zeros(len(known[0]), np.uint64), *known))
    mark, check, *others = (np.concatenate(c) for c in zip(*columns, strict=True))
    return pa.RecordBatch.from_arrays(
        [pa.array(c) for c in (mark.view(np.int64), check.view(np.int64), *others)], ["mark", "check", "doc_id", "place", "bits"])


def without_windows(text: bytes, windows: list[tuple[int, int]]) -> tuple[int, int, bytes]:
    """Words of a text, words covered by the windows given as bitmaps, and the others joined by one space."""
    words = text.split()
    if not windows:
        return len(words), 0, b" ".join(words)
    starts = np.zeros(len(words) + 64, bool)
    for place, bits in windows:
        starts[place * 64:place * 64 + 64] |= np.unpackbits(np.array([bits], "<i8").view(np.uint8), bitorder="little").view(bool)[:max(0, len(starts) - place * 64)]
    opened = np.cumsum(starts[:len(words)])
    covered = opened - np.concatenate((np.zeros(WINDOW, np.int64), opened))[:len(words)] > 0
    return len(words), int(covered.sum()), b" ".join([words[i] for i in np.flatnonzero(~covered)])


def remove_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Adds ``n_words``, ``n_removed`` and ``kept_text`` to each document.

    Removes every word covered by a window of :data:`WINDOW` words that also
    starts anywhere else, in the same document or another; the first place
    loses it too.  Windows are judged on the texts as they came, and the words
    kept are joined by one space.  Existing columns of these names are replaced.

    A null text has no words.  A row without an id keeps its words, though
    others lose what they share with it.  Rows that share an id lose what
    either of them repeats.
    """
    limit_arrow_batches(docs.sparkSession)
    owner = F.coalesce(F.col(doc_id).cast("bigint"), F.lit(NO_OWNER))
    texts = docs.select(owner.alias("doc_id"), F.col(text).cast("binary").alias("text"))
    found = written(repeated_windows(texts), "windows").groupBy("doc_id").agg(F.collect_list(F.struct("place", "bits")).alias("windows"))

    @F.arrow_udf("n_words bigint, n_removed bigint, kept_text string")
    def rest(texts: pa.Array, windows: pa.Array) -> pa.Array:
        rows = [without_windows(x.as_py() or b"", [(w["place"], w["bits"]) for w in own.as_py() or ()])
                for x, own in zip(texts, windows, strict=True)]
        n_words, n_removed, kept = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            names=["n_words", "n_removed", "kept_text"])

    whole = docs.select(F.struct("*").alias("doc"), F.col(doc_id).cast("bigint").alias("id"))
    joined = whole.join(found, F.col("id") == F.col("doc_id"), "left")
    results = ("n_words", "n_removed", "kept_text")
    return joined.select("doc", rest(F.col("doc")[text].cast("binary"), F.col("windows")).alias("rest")).select(
        *(F.col("doc")[c].alias(c) for c in docs.columns if c not in results), *(f"rest.{c}" for c in results))
