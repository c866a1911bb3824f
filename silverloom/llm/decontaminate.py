"""Benchmark decontamination: find passages of test items in training documents.

Windows of ``length`` consecutive words of the benchmark, lower-cased, form a hash set
that every task holds. Document windows are looked up by hash, and each hit is verified
by comparing its words. An item of fewer words, but not none, is one window. Texts that
are null or without words have no hits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverloom.llm.words import ALPHANUMERIC, TextSlice, Words, find_words, hash_runs, run_starts, text_slices

WINDOW = 13
#: Bytes of benchmark text that are broadcast at once; a larger benchmark takes more passes.
BROADCAST_BYTES = 16 << 20


def _passage(text: TextSlice, words: Words, first: int, length: int) -> bytes:
    """A window's words, as they compare."""
    return b" ".join(
        text.data[words.starts[k] : words.ends[k]].tobytes().lower() for k in range(first, first + length)
    )


def benchmark_windows(items: list[tuple[str | None, str]], length: int) -> dict[int, dict[int, dict[bytes, set[str | None]]]]:
    """By window length and hash: the passages, and the items that hold each."""
    found: dict[int, dict[int, dict[bytes, set[str]]]] = {}
    for text in text_slices(pa.array([t for _, t in items], pa.large_string())):
        words = find_words(text, ALPHANUMERIC)
        for row in range(text.last - text.first):
            first, last = int(words.bounds[row]), int(words.bounds[row + 1])
            size = min(length, last - first)
            if not size:
                continue
            starts = np.arange(first, last - size + 1)
            for start, key in zip(starts, hash_runs(words, starts, size).tolist(), strict=True):
                passages = found.setdefault(size, {}).setdefault(key, {})
                passages.setdefault(_passage(text, words, int(start), size), set()).add(items[text.first + row][0])
    return found


def _scan(windows: dict, text: TextSlice) -> tuple[np.ndarray, list[list[tuple[int, int]]], list[set[str | None]]]:
    """Of each row: its number of words, the word ranges that are hit, and the items."""
    words = find_words(text, ALPHANUMERIC)
    rows = text.last - text.first
    spans: list[list[tuple[int, int]]] = [[] for _ in range(rows)]
    items: list[set[str | None]] = [set() for _ in range(rows)]
    for size, table in windows.items():
        starts, _ = run_starts(words, size)
        hashes = hash_runs(words, starts, size)
        present = np.zeros(1 << 20, bool)
        keys = np.fromiter(table, np.uint64, len(table))
        present[keys >> np.uint64(44)] = True
        for k in np.flatnonzero(present[hashes >> np.uint64(44)]):
            passages = table.get(int(hashes[k]))
            if passages is None:
                continue
            start = int(starts[k])
            if (held := passages.get(_passage(text, words, start, size))) is not None:
                row = int(np.searchsorted(words.bounds, start, side="right")) - 1
                at = start - int(words.bounds[row])
                spans[row].append((at, at + size))
                items[row] |= held
    return np.diff(words.bounds), spans, items


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


_FOUND = "n_words long, spans array<struct<first:int,last:int>>, items array<string>"


def find_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str], length: int = WINDOW) -> DataFrame:
    """The columns ``keep`` of every document (none may be called like those that
    follow); ``n_words``; ``spans``, the merged ranges of words inside any occurrence
    of a benchmark window; ``items``, the sorted ids of the items that occur.
    Items without an id count for the spans alone."""
    spark = docs.sparkSession
    usable = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("string").alias("item_id"), "text")
    total = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + int(total // BROADCAST_BYTES)
    schema = spark.createDataFrame([], _FOUND).schema
    kept = docs.select(*keep).schema
    found = docs.select(
        *keep,
        F.col("text").alias("__text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast(schema["spans"].dataType).alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    whole = found.schema
    for k in range(passes):
        # Each pass holds a part of the items and adds to what earlier ones found.
        part = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        items = [(r.item_id, r.text) for r in part.toLocalIterator()]
        shared = spark.sparkContext.broadcast(benchmark_windows(items, length))
        found = found.mapInArrow(_scanner(shared, keep), whole)
    return found.select(*kept.names, *schema.names)


def _scanner(shared, keep: list[str]):
    n = len(keep)
    span_type = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, all_spans, all_items = [], [], []
            earlier = zip(batch.column(n + 2), batch.column(n + 3), strict=True)
            for text in text_slices(batch.column(n)):
                n_words, spans, items = _scan(shared.value, text)
                counts.append(n_words)
                for new, ids in zip(spans, items, strict=True):
                    old_spans, old_ids = next(earlier)
                    if len(old_spans):
                        new = new + [(s["first"], s["last"]) for s in old_spans.as_py()]
                        ids = ids | set(old_ids.as_py())
                    all_spans.append([{"first": a, "last": b} for a, b in _merged(new)])
                    all_items.append(sorted(ids - {None}))
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[: n + 1],
                    pa.array(np.concatenate([np.zeros(0, np.int64), *counts]).astype(np.int64)),
                    pa.array(all_spans, span_type),
                    pa.array(all_items, pa.list_(pa.string())),
                ],
                names=batch.schema.names,
            )

    return scan


def hit_words():
    """Number of words inside the spans."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])


def is_contaminated(share: int = 20):
    """Whether hit words are at least one in ``share`` words."""
    return (hit_words() > 0) & (hit_words() * share >= F.col("n_words"))


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words in ``spans`` and what stands between them."""
    data = text.encode()
    part = next(text_slices(pa.array([text])), None)
    if part is None or not spans:
        return text
    words = find_words(part, ALPHANUMERIC)
    out, at = [], 0
    for first, last in spans:
        out.append(data[at : int(words.starts[first])])
        at = int(words.ends[last - 1])
    return b"".join([*out, data[at:]]).decode()
