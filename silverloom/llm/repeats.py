"""Passages in which a text repeats itself: the same words over and over.

A run is a stretch of words with smallest period q, at least three periods and RUN_WORDS
words long, that no neighbouring word extends. Runs are found by internal pattern matching:

1. Sorting all positions by the words that follow, in doubling lengths, numbers every block
   of 1, 2, 4, ... words; equal blocks have equal numbers and stand together in the order.
2. A run of period q holds a block of 2^k <= max(q, 8) words at a multiple of 2^k, and the
   same block again q words on, which is less than 2^(k+1). A wavelet tree over the order
   gives each such block's next occurrences there, as range successors.
3. Occurrences that near lie in arithmetic progression, so a few of them give all candidate
   periods. Comparing numbered blocks extends a candidate in both directions.

Many texts are searched at once, up to a slice of about a megabyte; a longer text forms a
slice of its own and takes about 200 bytes of memory a word. Null and empty texts have no
runs and an empty collapsed text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from silverloom.llm.words import EXACT, TextSlice, Words, find_words, text_slices

#: Words in the shortest run, and periods in any run.
RUN_WORDS, RUN_PERIODS = 24, 3
#: Words in the shortest blocks that are looked up. Runs of shorter periods hold one, too.
BLOCK = 8


class Blocks:
    """Numbers of all blocks of 1, 2, 4, ... words, and all positions in the order of the
    words that follow. Every text ends with a value that occurs once."""

    def __init__(self, values: np.ndarray, longest: int):
        n = len(values)
        order = np.argsort(values, kind="stable")
        rank = np.empty(n, np.int32)
        begins = np.flatnonzero(np.concatenate(([True], np.diff(values[order]) != 0)))
        rank[order] = np.repeat(begins, np.diff(np.append(begins, n)))
        self.numbers, self.repeated, length = [rank], [], 1
        while True:
            size = np.bincount(rank, minlength=n)
            self.repeated.append(size)
            slots = np.flatnonzero(size[rank[order]] > 1)
            if not len(slots) or 2 * length * RUN_PERIODS > max(longest, 2 * BLOCK * RUN_PERIODS):
                break
            where = order[slots]
            key = rank[where].astype(np.int64) * n + rank[np.minimum(where + length, n - 1)]
            sort = np.argsort(key, kind="stable")
            order[slots] = where = where[sort]
            key = key[sort]
            first = np.concatenate(([True], np.diff(key) != 0))
            rank = rank.copy()
            rank[where] = slots[first][np.cumsum(first) - 1]
            self.numbers.append(rank)
            length *= 2
        self.order = order

    def stretch(self, at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the longest stretch around each position in which words
        ``period`` apart are equal."""
        ahead, back = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        top = len(self.numbers) - 1
        for level in [top] * (2 * RUN_PERIODS - 1) + list(range(top, -1, -1)):
            number, length = self.numbers[level], 1 << level
            x = at + ahead
            ahead += length * (number[x] == number[x + period])
            x = at - back - length
            back += length * ((x >= 0) & (number[x] == number[x + period]))
        return at - back, at + period + ahead


class Wavelet:
    """A wavelet tree over the numbers 0 to n-1 in any order: from the highest bit down,
    zeros stand before ones, with the count of zeros before every place."""

    def __init__(self, values: np.ndarray):
        self.zeros = []
        for bit in range(max(len(values) - 1, 1).bit_length() - 1, -1, -1):
            one = (values >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate(([0], np.cumsum(~one, dtype=np.int32))).astype(np.int32))
            values = np.concatenate((values[~one], values[one]))

    def successor(self, first: np.ndarray, last: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest number of at least ``least`` among places ``first`` to ``last``,
        or the largest 64-bit number where there is none."""
        size = last - first
        skip, a, b = np.zeros(len(first), np.int64), first, last
        for level, zeros in enumerate(self.zeros):
            one = (least >> (len(self.zeros) - 1 - level) & 1).astype(bool)
            skip += np.where(one, zeros[b] - zeros[a], 0)
            a, b = (np.where(one, x - zeros[x] + zeros[-1], zeros[x]) for x in (a, b))
        none = (skip >= size) | (least >> len(self.zeros) > 0)
        skip, value, a, b = np.where(none, 0, skip), np.zeros(len(first), np.int64), first, last
        for zeros in self.zeros:
            low = zeros[b] - zeros[a]
            one = skip >= low
            skip = np.where(one, skip - low, skip)
            value = 2 * value + one
            a, b = (np.where(one, x - zeros[x] + zeros[-1], zeros[x]) for x in (a, b))
        return np.where(none, np.iinfo(np.int64).max, value)


def _candidates(blocks: Blocks) -> tuple[np.ndarray, np.ndarray]:
    """Positions and periods, among them those of every run."""
    tree, found = None, []
    for level in range(BLOCK.bit_length() - 1, len(blocks.numbers)):
        length, number = 1 << level, blocks.numbers[level]
        at = np.arange(0, len(number), length)
        first = number[at].astype(np.int64)
        last = first + blocks.repeated[level][first]
        again = last - first > 1
        at, first, last = at[again], first[again], last[again]
        if not len(at):
            continue
        tree = tree or Wavelet(blocks.order)
        # Up to one length on, only the nearest occurrence can be a smallest period.
        next_one = tree.successor(first, last, at + 1)
        near = next_one <= at + length
        found.append((at[near], (next_one - at)[near]))
        # Beyond, up to two lengths on, one or two occurrences are tried as they are.
        far = np.where(near, 0, next_one)
        far[near] = tree.successor(first[near], last[near], at[near] + length + 1)
        inside = far < at + 2 * length
        at, first, last, one = at[inside], first[inside], last[inside], far[inside]
        found.append((at, one - at))
        two = tree.successor(first, last, one + 1)
        inside = two < at + 2 * length
        at, first, last, one, two = (x[inside] for x in (at, first, last, one, two))
        found.append((at, two - at))
        # Three or more follow each other at the block's own period. The stretches of that
        # period around the block and around them begin or end a run's period apart.
        inside = tree.successor(first, last, two + 1) < at + 2 * length
        at, one, own = at[inside], one[inside], (two - one)[inside]
        for here, there in zip(blocks.stretch(at, own), blocks.stretch(one, own), strict=True):
            apart = (there > here) & (at + there - here < len(number))
            found.append((at[apart], (there - here)[apart]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def find_runs(words: Words) -> np.ndarray:
    """All runs of a slice's texts as rows (text, start, length, period), sorted. Starts
    count from each text's first word."""
    counts = np.diff(words.bounds)
    rows = np.flatnonzero(counts >= RUN_WORDS)
    if not len(rows):
        return np.zeros((0, 4), np.int64)
    # Texts stand one after another, each with a closing value of its own.
    ends = np.cumsum(counts[rows] + 1)
    starts = ends - counts[rows] - 1
    values = np.empty(ends[-1], np.int64)
    inside = np.ones(len(values), bool)
    inside[ends - 1] = False
    own = np.repeat(words.bounds[rows] - starts, counts[rows]) + np.flatnonzero(inside)
    distinct, values[inside] = np.unique(words.hashes[own], return_inverse=True)
    values[~inside] = len(distinct) + np.arange(len(rows))
    blocks = Blocks(values, int(counts.max()))
    at, period = _candidates(blocks)
    # No stretch around the end of a text is three periods long.
    first, last = blocks.stretch(at, period)
    long = last - first >= np.maximum(RUN_WORDS, RUN_PERIODS * period)
    runs = np.unique(np.stack((first, last, period), axis=1)[long], axis=0)
    if len(runs):  # The smallest period of each stretch comes first.
        runs = runs[np.concatenate(([True], (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)))]
    text = np.searchsorted(ends, runs[:, 0], side="right")
    found = np.stack((rows[text], runs[:, 0] - starts[text], runs[:, 1] - runs[:, 0], runs[:, 2]), axis=1)
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def _collapse(text: TextSlice, words: Words, runs: np.ndarray) -> pa.Array:
    """The words of every text but those that a run repeats, joined by single spaces."""
    change = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(change, words.bounds[runs[:, 0]] + runs[:, 1] + runs[:, 3], 1)
    np.add.at(change, words.bounds[runs[:, 0]] + runs[:, 1] + runs[:, 2], -1)
    kept = np.cumsum(change[:-1]) == 0
    starts, sizes = words.starts[kept], (words.ends - words.starts)[kept] + 1
    ends = np.cumsum(sizes)
    source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)
    data = np.append(text.data, 32).astype(np.uint8)[source]
    data[ends - 1] = 32
    before = np.concatenate(([0], np.cumsum(kept)))[words.bounds]
    bounds = np.concatenate(([0], ends))[before]
    # Each text's last space is left out.
    full = np.diff(bounds) > 0
    data = np.delete(data, bounds[1:][full] - 1)
    offsets = bounds - np.concatenate(([0], np.cumsum(full)))
    return pa.LargeStringArray.from_buffers(len(full), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


_RUN = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
_ADDED = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def collapse_repeats(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row, its ``runs`` by start, then period, and its
    ``collapsed`` text, in which only the first period of every run is left. ``keep`` must
    not name columns ``runs`` and ``collapsed``."""
    n = len(keep)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(n)):
                words = find_words(part, EXACT)
                runs = find_runs(words)
                offsets = np.searchsorted(runs[:, 0], np.arange(part.last - part.first + 1)).astype(np.int32)
                fields = [pa.array(runs[:, k]) for k in (1, 2, 3)]
                lists = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, fields=list(_RUN)))
                kept = [c.slice(part.first, part.last - part.first) for c in batch.columns[:n]]
                yield pa.RecordBatch.from_arrays([*kept, lists, _collapse(part, words, runs)], names=[*keep, "runs", "collapsed"])

    schema = StructType([*docs.select(*keep).schema, *StructType.fromDDL(_ADDED)])
    return docs.select(*keep, F.col(text).alias("__text")).mapInArrow(searched, schema)


def summary(found: DataFrame, keep: list[str]) -> DataFrame:
    """The number of runs of each row, the run that repeats most often for its length (the
    first of equals), and checksums of all runs and of the collapsed text."""
    most = F.expr(
        "reduce(slice(runs, 2, greatest(size(runs) - 1, 0)), get(runs, 0),"
        " (a, b) -> CASE WHEN b.length * a.period > a.length * b.period THEN b ELSE a END)"
    )
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return found.select(
        *keep, F.size("runs").cast("long").alias("n_runs"), most.alias("most"), lines.alias("lines"), "collapsed"
    ).select(
        *keep, "n_runs", "most.*",
        F.expr("1000 * most.length DIV most.period").alias("exponent_milli"),
        F.sha2(F.col("lines").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
