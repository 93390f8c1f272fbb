"""Near-duplicate documents by SimHash, found by meeting in the middle.

Two 64-bit fingerprints that differ in at most three bits are found without
comparing all pairs: each emits every variant within half that distance, one
flipped bit, and the odd third bit is covered by leaving out one of three
blocks of bits.  Fingerprints that meet on a variant are then verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfare.llm.common import limit_arrow_batches, written
from skyfare.llm.components import connected_components

MAX_BITS = 3
HASH_SEED = 42
BLOCKS = ((0, 21), (21, 42), (42, 64))  # bit ranges


def fingerprint(text: str, shingle: int = 3) -> int:
    """A bit is set when over half of the shingles' hashes have it set."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > n, bitorder="little").view("<u8")[0])


def fingerprint_of(text: Column, shingle: int = 3) -> Column:
    """Signed 64-bit fingerprint of each whole text; 0 for a null or wordless one."""

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(x.as_py() or "", shingle) for x in texts], np.uint64)
        return pa.array(found.view(np.int64))

    return hashed(text)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _variants(value: Column) -> Column:
    """The keys on which fingerprints up to three bits apart meet.

    Leave out the block that holds the highest differing bit.  At most two
    others differ in the rest, all in lower blocks: one flip by each side, or
    by one side alone, makes the rest equal.  Each key has a mark in the block
    left out, which keeps the blocks' keys apart.
    """
    everything = (1 << 64) - 1
    keys = [
        value.bitwiseAND(F.lit(_signed(everything ^ ((1 << high) - (1 << low))))).bitwiseXOR(F.lit(_signed(flip | 1 << low)))
        for low, high in BLOCKS for flip in (0, *(1 << i for i in range(low)))
    ]
    return F.array(*keys)


def _forest(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that join all values up to three bits apart, one per value reached.

    Visited values are not compared again, so a dense group costs few passes.
    """
    left = values
    while len(left) > 1:
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            at = waiting.pop()
            near = np.bitwise_count(left ^ at) <= MAX_BITS
            found, left = left[near], left[~near]
            waiting += list(found)
            yield from ((int(at), int(x)) for x in found)


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Verified links from rows (key, value) sorted by key; a key may span batches."""
    kind = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    kept_keys = kept_values = np.empty(0, np.int64)

    def links(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, np.int64)
        sizes = np.diff(np.append(starts, len(keys)))
        first = starts[sizes == 2]
        near = np.bitwise_count(values[first].view(np.uint64) ^ values[first + 1].view(np.uint64)) <= MAX_BITS
        a, b = [values[first[near]]], [values[first[near] + 1]]
        unsigned = values.view(np.uint64)
        more = [x for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True)
                for x in _forest(unsigned[start:start + size])]
        if more:
            pairs = np.array(more, np.uint64).view(np.int64)
            a.append(pairs[:, 0])
            b.append(pairs[:, 1])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (a, b)], schema=kind)

    for batch in batches:
        keys = np.concatenate((kept_keys, batch.column(0).to_numpy()))
        values = np.concatenate((kept_values, batch.column(1).to_numpy()))
        last = np.searchsorted(keys, keys[-1]) if len(keys) else 0
        kept_keys, kept_values = keys[last:], values[last:]
        yield links(keys[:last], values[:last])
    yield links(kept_keys, kept_values)


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed 64 bits) and ``component_id`` of each document.

    The component is the smallest id reachable over links of at most three
    differing bits.  Copies share one fingerprint and are linked once.  A null
    text counts as empty; documents without words are copies of each other.  A
    row without an id belongs to its text's component and can't name one: it is
    null if no row in it has an id.
    """
    limit_arrow_batches(docs.sparkSession)
    marked = written(docs.select(F.col(doc_id).alias("doc_id"), fingerprint_of(F.col(text), shingle).alias("fingerprint")), "fingerprints")
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    variants = nodes.select(F.explode(_variants(F.col("fingerprint"))).alias("key"), "fingerprint")
    links = variants.repartition("key").sortWithinPartitions("key").mapInArrow(_met, "a bigint, b bigint")
    roots = connected_components(links)
    placed = nodes.join(roots, nodes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root"))
    placed = written(placed, "roots")
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(placed.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """Keep the document with the smallest id of each component.

    Columns stay as they are.  Rows that share an id count as one document,
    and rows without an id stay, since none can be named to go.
    """
    surplus = near_duplicate_groups(docs, doc_id, text, shingle).filter("doc_id != component_id").select(
        F.col("doc_id").alias("_surplus")).distinct()
    return docs.join(written(surplus, "surplus"), F.col(doc_id) == F.col("_surplus"), "left_anti")
