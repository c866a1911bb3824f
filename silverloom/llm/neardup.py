"""Near-duplicate documents by b-bit MinHash.

1. Each text gives its set of distinct word shingles, a fingerprint of the set, and 128
   minima of which four bits each are kept, packed into 64 bytes. Full minima are only
   hashed into the keys of the bands.
2. Documents with the same set count as one from here on, so copies cost nothing.
3. Sets that share a band are candidates. Their similarity is estimated from the number
   of equal four-bit values, corrected for the one in sixteen that agree by chance.
   Each bucket gives a spanning forest of its likely links, never all its pairs.
4. The forests join sets into clusters. Within a cluster full sets are compared, and only
   links at or above the threshold join documents.

Buckets and clusters beyond a bounded size are cut into blocks, and every two blocks are
compared in a task of their own, so no group has to fit into one task and no link is lost.

A document without words is linked with nothing. Documents without an id are left out of
the groups. Rows that repeat an id are one document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverloom.llm.components import components, stored
from silverloom.llm.words import Words, find_words, hash_runs, mix, run_starts, text_slices

MINIMA = 128
#: Chance of missing a pair right at the threshold, at most.
MISSED = 1e-4
#: Standard errors that an estimate may lie below the threshold.
MARGIN = 4.0
#: Sets of a bucket, and shingles of a cluster, that one block holds on average.
BLOCK_SETS = 8192
BLOCK_SHINGLES = 2_000_000
#: Members of clusters (24 bytes each) that are broadcast to pick out their texts; more
#: are joined by a shuffle.
BROADCAST_MEMBERS = 1_000_000

_FACTORS = (mix(np.arange(1, MINIMA + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_OFFSETS = mix(np.arange(1001, MINIMA + 1001, dtype=np.uint64)).astype(np.uint32)
_LOW_BITS = np.uint64(0x1111111111111111)


def band_rows(threshold: float) -> int:
    """The most minima a band can have while links are found almost surely."""
    fits = [r for r in range(1, 17) if (1 - threshold**r) ** (MINIMA // r) <= MISSED]
    return max(fits, default=1)


def estimate_floor(threshold: float) -> float:
    """Estimated similarity from which on a pair may reach the threshold."""
    return threshold - MARGIN * math.sqrt(threshold * (1 - threshold) / MINIMA) * 16 / 15


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Each row's distinct shingles, sorted; fewer words than ``size`` are one shingle."""
    starts, bounds = run_starts(words, size)
    hashes = hash_runs(words, starts, size)
    out = []
    for row, n in enumerate(np.diff(words.bounds)):
        if n >= size:
            out.append(np.unique(hashes[bounds[row] : bounds[row + 1]]))
        else:
            out.append(hash_runs(words, words.bounds[row : row + 1], int(n)) if n else np.zeros(0, np.uint64))
    return out


def minima(shingles: np.ndarray) -> np.ndarray:
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(values), 2048):
        np.minimum(out, (values[k : k + 2048, None] * _FACTORS + _OFFSETS).min(axis=0), out=out)
    return out


def pack(low: np.ndarray) -> np.ndarray:
    """The low four bits of each minimum, in eight 64-bit numbers."""
    bits = (low & np.uint32(15)).astype(np.uint8)
    return (bits[0::2] | bits[1::2] << 4).view(np.uint64)


def estimates(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Similarity of a packed signature with each of many, corrected for chance."""
    x = one ^ many
    x |= x >> np.uint64(2)
    x |= x >> np.uint64(1)
    equal = MINIMA - np.bitwise_count(x & _LOW_BITS).sum(axis=1, dtype=np.int64)
    return (equal / MINIMA - 1 / 16) / (1 - 1 / 16)


_SIGNED = "doc_id long, n_shingles long, high long, low long, signature binary, bands array<long>"


def signatures(docs: DataFrame, size: int, threshold: float) -> DataFrame:
    rows = band_rows(threshold)
    bands = MINIMA // rows

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, high, low, packed, keys = [], [], [], [], []
            for text in text_slices(batch.column(1)):
                for s in shingle_sets(find_words(text), size):
                    least = minima(s)
                    counts.append(len(s))
                    high.append(int(mix(s).sum(dtype=np.uint64).view(np.int64)))
                    low.append(int(mix(s ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64).view(np.int64)))
                    packed.append(pack(least).tobytes())
                    key = np.arange(bands, dtype=np.uint64)
                    for k in range(rows):
                        key = mix(key * np.uint64(31) + least[k : bands * rows : rows])
                    keys.append(key.view(np.int64) if len(s) else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(counts, pa.int64()), pa.array(high, pa.int64()), pa.array(low, pa.int64()),
                    pa.array(packed, pa.binary()), pa.array(keys, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "high", "low", "signature", "bands"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(signed, _SIGNED)


def _forest(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Edges that join all that links join. ``linked`` tells which of the given others
    an item is linked with; it is only asked about those not reached yet."""
    left, edges = np.arange(count), []
    while len(left):
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = linked(at, left)
            found = left[near]
            left = left[~near]
            edges += [(at, int(k)) for k in found]
            queue += found.tolist()
    return edges


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Runs of equal ``key`` and ``block`` in sorted batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        edges = [0, *cuts.tolist(), batch.num_rows]
        for first, end in zip(edges, edges[1:], strict=False):
            own = (keys[0, first], keys[1, first])
            if held and own != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(first, end - first))
            last = own
    if held:
        yield pa.Table.from_batches(held)


def _in_blocks(members: DataFrame, blocks: str) -> DataFrame:
    """``members`` has key, node and the number of blocks of its group. Each row goes to
    every pair of blocks that holds its own, named by one number."""
    own = F.pmod(F.xxhash64("node"), F.col(blocks))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    return (
        members.withColumn("__own", own)
        .withColumn("__other", other)
        .withColumn("block", F.least("__own", "__other") * F.col(blocks) + F.greatest("__own", "__other"))
        .drop("__own", "__other", blocks)
    )


def _joined(members: DataFrame, edges_of: Callable[[pa.Table], list[tuple[int, int]]]) -> DataFrame:
    """Edges (a, b) that ``edges_of`` finds in each group of (key, block)."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            nodes = group.column("node").to_numpy()
            pairs = np.array(edges_of(group), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(nodes[pairs[:, 0]]), pa.array(nodes[pairs[:, 1]])], names=["a", "b"])

    columns = ["key", "block", *[c for c in members.columns if c not in ("key", "block")]]
    return (
        members.select(*columns).repartition("key", "block").sortWithinPartitions("key", "block").mapInArrow(joined, "a long, b long")
    )


def likely_links(sets: DataFrame, threshold: float) -> DataFrame:
    """A spanning forest of the likely links in each bucket."""
    floor = estimate_floor(threshold)
    bands = sets.select(F.explode("bands").alias("key"), "node")
    buckets = bands.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("a"), F.max("node").alias("b")).where("n > 1")
    buckets = stored(buckets, "buckets")
    pairs = buckets.where("n = 2").select("a", "b").distinct()
    larger = buckets.where("n > 2").select("key", F.ceil(F.col("n") / BLOCK_SETS).alias("blocks"))
    members = bands.join(larger, "key").join(sets.select("node", "signature"), "node")

    def edges_of(group: pa.Table) -> list[tuple[int, int]]:
        packed = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint64).reshape(-1, MINIMA // 16)
        return _forest(len(packed), lambda at, others: estimates(packed[at], packed[others]) >= floor)

    return pairs.union(_joined(_in_blocks(members, "blocks"), edges_of)).distinct()


def confirmed_links(docs: DataFrame, clusters: DataFrame, size: int, threshold: float) -> DataFrame:
    """A spanning forest of the links between full sets in each cluster (node, key,
    n_shingles), where a node is the id of a document that has the set."""
    blocks = clusters.groupBy("key").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    members = clusters.join(blocks, "key").select("node", "key", "blocks")
    if clusters.count() <= BROADCAST_MEMBERS:
        members = F.broadcast(members)  # texts outside the clusters are then not shuffled
    placed = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(members, "node")

    def edges_of(group: pa.Table) -> list[tuple[int, int]]:
        sets = [s for t in text_slices(group.column("text").combine_chunks()) for s in shingle_sets(find_words(t), size)]
        sizes = np.array([len(s) for s in sets])
        values, places = np.unique(np.concatenate(sets), return_inverse=True)
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        marked = np.zeros(len(values), bool)

        def linked(at: int, others: np.ndarray) -> np.ndarray:
            out = np.zeros(len(others), bool)
            ratio = np.minimum(sizes[at], sizes[others]) / np.maximum(np.maximum(sizes[at], sizes[others]), 1)
            own = places[bounds[at] : bounds[at + 1]]
            marked[own] = True
            for k in np.flatnonzero(ratio >= threshold - 1e-9):
                shared = np.count_nonzero(marked[places[bounds[others[k]] : bounds[others[k] + 1]]])
                out[k] = 100 * shared >= round(100 * threshold) * (sizes[at] + sizes[others[k]] - shared)
            marked[own] = False
            return out

        return _forest(len(sets), linked)

    return _joined(_in_blocks(placed, "blocks"), edges_of)


def near_duplicates(docs: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """Per doc_id: ``n_shingles``, ``component_id`` (the smallest doc_id that links of at
    least ``threshold`` reach) and ``kept``, true for that one document."""
    signed = stored(signatures(docs.where("doc_id IS NOT NULL"), size, threshold), "signatures")
    by_set = signed.where("n_shingles > 0").groupBy("high", "low", "n_shingles")
    sets = stored(by_set.agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature"), F.first("bands").alias("bands")), "sets")
    likely = components(likely_links(sets, threshold))
    clusters = stored(likely.select("node", F.col("component").alias("key")).join(sets.select("node", "n_shingles"), "node"), "clusters")
    linked = components(confirmed_links(docs, clusters, size, threshold)).withColumnRenamed("component", "__component")
    rooted = sets.select("high", "low", "n_shingles", "node").join(linked, "node", "left").select(
        "high", "low", "n_shingles", F.coalesce("__component", "node").alias("component_id")
    )
    found = signed.select("doc_id", "n_shingles", "high", "low").join(rooted, ["high", "low", "n_shingles"], "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def one_of_each(docs: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the smallest id, or the
    first row where ids are missing or repeated."""
    rows, ids = docs.agg(F.count(F.lit(1)), F.countDistinct("doc_id")).first()
    if rows == ids:
        kept = near_duplicates(docs, size, threshold).where("kept").select(F.col("doc_id").alias("__kept"))
        return docs.join(kept, F.col("doc_id") == F.col("__kept")).drop("__kept")
    numbered = stored(docs.select(F.struct("*").alias("row"), "text").withColumn("doc_id", F.monotonically_increasing_id()), "numbered")
    return one_of_each(numbered, size, threshold).select("row.*")
