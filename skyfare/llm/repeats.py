"""Removing passages that documents repeat from earlier documents.

A window is any 50 consecutive bytes.  Each window is keyed by the smallest
hash among its 24-byte strings, so equal windows have equal keys, and runs of
neighbouring windows with one key travel together as one segment.  Keys seen
in two documents or more are found first; only their segments are exchanged
and compared window by window, in the order of document ids.  Keys of very
many documents are not gathered: their segments and windows are spread by
content.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.llm.common import limit_arrow_batches, written

WINDOW = 50
_GRAM = 24
_PRIME = np.uint64(0x100000001B3)
_MIX = np.uint64(0xFF51AFD7ED558CCD)
FILTER_BITS = 28  # the filter of repeated keys has 2**28 bits, 32 MB, whatever the input
CROWD = 1 << 15  # documents with one key from which on no single task gathers it
_SEGMENT = "key bigint, doc_id bigint, start bigint, piece binary"


def _rolling(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` bytes, joined from hashes of powers of two."""
    power, size, step, total, done = data.astype(np.uint64) + np.uint64(1), 1, _PRIME, None, 0
    with np.errstate(over="ignore"):
        while True:
            if length & size:
                if total is None:
                    total = power
                else:
                    n = len(total) - size
                    total = total[:n] * step + power[done:done + n]
                done += size
            if size * 2 > length:
                break
            power, step, size = power[:-size] * step + power[size:], step * step, size * 2
        total = total * _MIX
        return (total ^ (total >> np.uint64(32))) * _MIX


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def segments(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First window and key of each segment of a document of 50 bytes or more."""
    keys = _sliding_least(_rolling(data, _GRAM), WINDOW - _GRAM + 1)
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return starts, keys[starts]


def _documents(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
        data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid and len(text.as_buffer()) else b""
        if doc_id is not None and len(data) >= WINDOW:
            yield doc_id, data


def _document_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [np.unique(segments(data)[1]) for _, data in _documents(batch)]
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64))], ["key"])


def _windows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every window of a batch of segments: its row, its place in the segment and its hash."""
    keys = batch.column(0).to_numpy()
    sizes = np.array([len(x.as_buffer()) for x in batch.column(3)])
    data = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8)
    counts = sizes - WINDOW + 1
    row = np.repeat(np.arange(len(sizes)), counts)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    with np.errstate(over="ignore"):
        return row, inside, _rolling(data, WINDOW)[(np.cumsum(sizes) - sizes)[row] + inside] ^ (keys.view(np.uint64)[row] * _PRIME)


def _each_window(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            row, inside, found = _windows(batch)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(batch.column(1).to_numpy()[row]), pa.array(batch.column(2).to_numpy()[row] + inside)],
                ["window", "doc_id", "start"])


def _repeated_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges that an earlier document has, from segments by key and document.

    The first document with a window keeps it.  Of a key that goes on in the
    next batch only its different windows are remembered.
    """
    last_key, seen, seen_by = None, np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, ids, starts = (batch.column(i).to_numpy() for i in range(3))
        row, inside, found = _windows(batch)
        if keys[0] != last_key:
            seen, seen_by = seen[:0], seen_by[:0]
        windows, by = np.concatenate((seen, found)), np.concatenate((seen_by, ids[row]))
        _, first, group = np.unique(windows, return_index=True, return_inverse=True)
        repeated = (by[first][group] != by)[len(seen):]
        last_key = keys[-1]
        of_last = first[(first < len(seen)) & (keys[0] == last_key) | (first >= len(seen)) & (keys[row[np.maximum(first - len(seen), 0)]] == last_key)]
        seen, seen_by = windows[of_last], by[of_last]
        at = np.flatnonzero(repeated)
        if len(at):
            opens = np.concatenate(([True], (np.diff(at) > 1) | (np.diff(row[at]) > 0)))
            closes = np.append(opens[1:], True)
            first_at, last_at = at[opens], at[closes]
            yield pa.RecordBatch.from_arrays([
                pa.array(ids[row[first_at]]), pa.array(starts[row[first_at]] + inside[first_at]),
                pa.array(starts[row[last_at]] + inside[last_at] + WINDOW)], ["doc_id", "start", "end"])


def _key_filter(keys: DataFrame, crowd: int) -> tuple[np.ndarray, np.ndarray]:
    """Bits of the keys' leading digits, in a table of fixed size, and which of its words have a crowded key."""
    slot = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    words = keys.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - FILTER_BITS}) & 63 as int))")).alias("bits"),
        F.max(F.col("n") >= crowd).alias("crowded")).toArrow()
    at = words.column("word").to_numpy()
    table, crowded = np.zeros(1 << (FILTER_BITS - 6), np.uint64), np.zeros(1 << (FILTER_BITS - 6), bool)
    table[at] = words.column("bits").to_numpy().view(np.uint64)
    crowded[at] = words.column("crowded").to_numpy()
    return table, crowded


def _crowded_ranges(rows: DataFrame) -> DataFrame:
    """Byte ranges that an earlier document has, from segments of crowded keys.

    A segment that an earlier document has as a whole is repeated as a whole.
    Only the first document with a segment compares its windows with those of
    other segments.  No step gathers a key, and the tables of first documents
    are written so that the planner can split the joins where they are skewed.
    """
    same = ["key", "mark"]
    every = written(rows.withColumn("mark", F.xxhash64("piece")), "crowded")
    firsts = written(every.groupBy(*same).agg(F.min("doc_id").alias("first")), "firsts")
    places = every.select(*same, "doc_id", "start", (F.col("start") + F.octet_length("piece")).alias("end"))
    whole = places.join(firsts, same).filter("doc_id > first").select("doc_id", "start", "end")
    own = every.join(firsts.withColumnRenamed("first", "doc_id"), [*same, "doc_id"]).select("key", "doc_id", "start", "piece")
    windows = written(own.mapInArrow(_each_window, "window bigint, doc_id bigint, start bigint"), "windows")
    holders = written(windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter(
        "first < last").select("window", "first"), "holders")
    return whole.union(windows.join(holders, "window").filter("doc_id > first").select(
        "doc_id", "start", (F.col("start") + WINDOW).alias("end")))


def _copies(texts: DataFrame) -> DataFrame:
    """Documents whose whole text a smaller id also has: ``copy`` and ``size``."""
    marks = ["size", "a", "b"]
    marked = texts.filter(F.col("doc_id").isNotNull() & (F.octet_length("text") >= WINDOW)).select(
        "doc_id", F.octet_length("text").cast("bigint").alias("size"),
        F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    several = marked.groupBy(*marks).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    return written(marked.join(several, marks).filter("doc_id > first").select(F.col("doc_id").alias("copy"), "size").distinct(), "copies")


def repeated_ranges(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", crowd: int = CROWD) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` of bytes that a smaller id's text also has.

    Copies of whole texts are found by two hashes and their size, and left out
    of the search for passages.  ``crowd`` is the number of documents with one
    key from which on its segments are spread; it does not change the result.
    """
    limit_arrow_batches(docs.sparkSession)
    every = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    copies = _copies(every)
    texts = every.join(copies, F.col("doc_id") == F.col("copy"), "left_anti")
    repeated = texts.mapInArrow(_document_keys, "key bigint").groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    filters = _key_filter(repeated, crowd)
    any_crowded = bool(filters[1].any())
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def candidates(batches: Iterator[pa.RecordBatch], of_crowds: bool) -> Iterator[pa.RecordBatch]:
        table, crowded = shared.value
        for batch in batches:
            keys, ids, places, pieces = [], [], [], []
            for doc, data in _documents(batch):
                starts, found = segments(data)
                ends = np.append(starts[1:], len(data) - WINDOW + 1) + WINDOW - 1
                slots = found >> np.uint64(64 - FILTER_BITS)
                words = slots >> np.uint64(6)
                hits = np.flatnonzero((table[words] >> (slots & np.uint64(63)) & np.uint64(1)) * (crowded[words] == of_crowds))
                raw = data.tobytes()
                pieces += [raw[a:b] for a, b in zip(starts[hits].tolist(), ends[hits].tolist(), strict=True)]
                keys.append(found[hits])
                places.append(starts[hits])
                ids.append(np.full(len(hits), doc, np.int64))
            if pieces:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(ids)), pa.array(np.concatenate(places)),
                     pa.array(pieces, pa.binary())], ["key", "doc_id", "start", "piece"])

    rows = texts.mapInArrow(lambda batches: candidates(batches, False), _SEGMENT)
    passages = rows.repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(
        _repeated_windows, "doc_id bigint, start bigint, end bigint")
    if any_crowded:
        passages = passages.union(_crowded_ranges(texts.mapInArrow(lambda batches: candidates(batches, True), _SEGMENT)))
    return passages.union(copies.select("copy", F.lit(0).cast("bigint"), "size"))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", crowd: int = CROWD) -> DataFrame:
    """Adds ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_bytes`` to each document.

    Removes every byte covered by a 50-byte string that a document with a
    smaller id also has; overlaps count, and texts are judged as they came.
    ``kept_bytes`` is the rest of the text in UTF-8, possibly cut within a
    character.  A null text counts as empty.  A row without an id keeps its
    text and takes none from others; rows with one id count as one document.
    See :func:`repeated_ranges` for ``crowd``.
    """
    ranges = written(repeated_ranges(docs, doc_id, text, crowd), "ranges").groupBy(F.col("doc_id").alias("_ranges_of")).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_ranges"))
    zero = F.lit(0).cast("bigint")
    # Overlapping and touching ranges become one span.
    merged = F.aggregate(
        "_ranges", F.array().cast("array<struct<start:bigint,end:bigint>>"),
        lambda done, x: F.when(
            (F.size(done) > 0) & (x["start"] <= F.get(done, F.size(done) - 1)["end"]),
            F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(F.struct(
                F.get(done, F.size(done) - 1)["start"].alias("start"),
                F.greatest(F.get(done, F.size(done) - 1)["end"], x["end"]).alias("end"))))
        ).otherwise(F.concat(done, F.array(x))))
    raw = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    spans = written(ranges.select("_ranges_of", merged.alias("_spans")), "spans")

    @F.arrow_udf("binary")
    def rest(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        kept = []
        for value, spans in zip(texts.to_pylist(), cuts.to_pylist(), strict=True):
            at, parts = 0, []
            for span in spans or ():
                parts.append(value[at:span["start"]])
                at = span["end"]
            kept.append(b"".join((*parts, value[at:])))
        return pa.array(kept, pa.binary())

    joined = docs.join(spans, F.col(doc_id) == F.col("_ranges_of"), "left")
    removed = F.aggregate(F.coalesce("_spans", F.array().cast("array<struct<start:bigint,end:bigint>>")), zero, lambda a, x: a + x["end"] - x["start"])
    return joined.withColumns({
        "n_bytes": F.octet_length(raw).cast("bigint"), "n_removed": removed,
        "n_spans": F.coalesce(F.size("_spans"), F.lit(0)).cast("bigint"),
        "kept_bytes": F.when(F.col("_spans").isNull(), raw).otherwise(rest(raw, F.col("_spans"))),
    }).drop("_ranges_of", "_spans")
