"""Near-duplicate embeddings by cross-polytope hashing.

Vectors are rotated by sign flips and fast Hadamard transforms; a hash is the
axis nearest to the rotated vector.  Two hashes make a bucket.  Each vector
also probes the buckets of its second-best axes.  Vectors that share a bucket
are verified by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.llm.common import written
from skyfare.llm.components import connected_components

TABLES = 8
PROBES = 3  # buckets per table: the best axes, and the second-best of either hash
BLOCK = 2048  # vectors of a bucket that are compared at a time
SEED = 11
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of sign flips and a Hadamard transform; width is a power of two."""
    width = vectors.shape[1]
    for flip in signs:
        vectors, step = vectors * flip, 1
        while step < width:
            pairs = vectors.reshape(len(vectors), -1, 2, step)
            vectors = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(-1, width)
            step *= 2
    return vectors


def bucket_keys(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """``TABLES * PROBES`` bucket keys per vector, for vectors of one length."""
    n, size = vectors.shape
    width = 1 << max(1, (size - 1).bit_length())
    unit = np.zeros((n, width))
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    unit[:, :size] = vectors / largest
    random, rows = np.random.default_rng(SEED), np.arange(n)
    keys = np.empty((n, TABLES * PROBES), np.uint64)
    for table in range(TABLES):
        best, second = [], []
        for _ in range(2):
            turned = _rotate(unit, random.choice((-1.0, 1.0), (3, width)))
            axes = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            found = np.abs(turned[rows[:, None], axes])
            axes = np.where((found[:, :1] >= found[:, 1:]), axes, axes[:, ::-1])
            codes = axes * 2 + (turned[rows[:, None], axes] > 0)
            best.append(codes[:, 0])
            second.append(codes[:, 1])
        start = (labels.astype(np.uint64) * _MIX + np.uint64(size)) * _MIX + np.uint64(table)
        for probe, (a, b) in enumerate(((best[0], best[1]), (second[0], best[1]), (best[0], second[1]))):
            keys[:, table * PROBES + probe] = ((start * _MIX + a.astype(np.uint64)) * _MIX + b.astype(np.uint64)) * _MIX
    return keys


def _bucketed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column("embedding")
        sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            rows = batch.filter(pa.array(sizes == size))
            if rows.num_rows:
                flat = rows.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                keys = bucket_keys(flat.reshape(-1, size), rows.column("label").to_numpy()).view(np.int64)
                buckets = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), keys.ravel())
                yield pa.RecordBatch.from_arrays([*rows.columns, buckets], [*rows.schema.names, "keys"])


def _first_met(a: np.ndarray, b: np.ndarray, here: int) -> np.ndarray:
    """For pairs of key lists: whether ``here`` is the first place where they meet.

    Places are ordered by table and key, so each pair counts in one bucket.
    """
    first = np.ones(len(a), bool)
    table = int(np.argmax(a[0] == here)) // PROBES if len(a) else 0
    for t in range(table + 1):
        for p in range(PROBES):
            for q in range(PROBES):
                live = np.flatnonzero(first)
                x, y = a[live, t * PROBES + p], b[live, t * PROBES + q]
                first[live[(x == y) & ((x < here) if t == table else True)]] = False
    return first


def _compared(least: float):
    """A function over rows sorted by bucket and block pair that yields links.

    For each vector with links in a bucket: how many vectors it links to that
    no earlier bucket has shown, and a vector that it hangs together with.
    """
    kind = pa.schema([("node", pa.int64()), ("links", pa.int64()), ("to", pa.int64())])

    def compare(rows: pa.Table) -> pa.RecordBatch | None:
        here, ids = rows.column("key")[0].as_py(), rows.column("node").to_numpy()
        sizes = rows.column("embedding").combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
        labels, blocks = rows.column("label").to_numpy(), rows.column("block").to_numpy()
        if len(np.unique(sizes)) > 1:  # two buckets' keys are equal by chance
            parts = [compare(rows.filter(pa.array(sizes == s))) for s in np.unique(sizes)]
            parts = [p for p in parts if p is not None]
            return pa.Table.from_batches(parts).combine_chunks().to_batches()[0] if parts else None
        vectors = rows.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        near = np.triu(unit @ unit.T >= least, 1)
        if rows.column("high")[0].as_py() != rows.column("low")[0].as_py():
            near &= blocks[:, None] != blocks[None, :]  # pairs within a block are compared elsewhere
        a, b = np.nonzero(near)
        same = labels[a] == labels[b]
        a, b = a[same], b[same]
        if not len(a):
            return None
        keys = rows.column("keys").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        copies, links = rows.column("copies").to_numpy(), np.zeros(len(ids), np.int64)
        news = _first_met(keys[a], keys[b], here)
        np.add.at(links, a[news], copies[b[news]])
        np.add.at(links, b[news], copies[a[news]])
        group = ids.copy()
        while True:
            low = np.minimum(group[a], group[b])
            before = group.copy()
            np.minimum.at(group, a, low)
            np.minimum.at(group, b, low)
            if (before == group).all():
                break
        linked = np.unique(np.concatenate((a, b)))
        return pa.RecordBatch.from_arrays([pa.array(x[linked]) for x in (ids, links, group)], schema=kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []

        def bounds(table: pa.Table) -> np.ndarray:
            marks = np.stack([table.column(c).to_numpy() for c in ("key", "low", "high")])
            return np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1

        def groups(table: pa.Table, edges: list[int]) -> Iterator[pa.RecordBatch]:
            for start, end in zip(edges, edges[1:], strict=False):
                if end - start > 1 and (found := compare(table.slice(start, end - start))) is not None:
                    yield found

        for batch in batches:
            kept.append(batch)
            table = pa.Table.from_batches(kept)
            edges = bounds(table).tolist()
            if edges:  # the last group may go on in the next batch
                yield from groups(table, [0, *edges])
                kept = table.slice(edges[-1]).to_batches()
        if kept:
            table = pa.Table.from_batches(kept)
            yield from groups(table, [0, *bounds(table).tolist(), table.num_rows])

    return run


def near_duplicate_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label", least: float = 0.98,
) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` for each vector.

    Vectors link when their labels are equal and their cosine, in double
    precision, is ``least`` or more.  ``n_links`` counts the other vectors
    linked directly, ``component_id`` is the smallest id reachable.  Equal
    vectors are compared once for all copies, and large buckets in blocks.

    A vector without label, or that is null, empty, zero or holds nulls or
    non-finite numbers, links with nothing, as do vectors of unequal length.
    """
    given = vectors.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(embedding).cast("array<float>").alias("embedding"),
                           F.col(label).cast("bigint").alias("label"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.col("label").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    classes = written(given.filter(sound).groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    fields = "label bigint, embedding array<float>, node bigint, copies bigint"
    placed = written(classes.mapInArrow(_bucketed, f"{fields}, keys array<bigint>"), "buckets")
    rows = placed.withColumn("key", F.explode("keys"))
    full = written(rows.groupBy("key").count().filter(F.col("count") > 1).select(
        F.col("key").alias("full"), F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "full-buckets")
    split = (
        rows.join(full, F.col("key") == F.col("full"))
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .select("key", "low", "high", "block", "label", "embedding", "node", "copies", "keys")
    )
    found = written(split.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
                    .mapInArrow(_compared(least), "node bigint, links bigint, to bigint"), "links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("node", "to")).withColumnRenamed("node", "root_of")
    groups = (
        classes.join(links, "node", "left").join(roots, F.col("node") == F.col("root_of"), "left")
        .select(F.col("label").alias("_label"), F.col("embedding").alias("_embedding"),
                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    )
    return given.join(groups, (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding")), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
