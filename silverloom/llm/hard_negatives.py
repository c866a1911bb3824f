"""Hard negatives: for an anchor and a vector of its label, the vectors of other labels
that score nearly as high.

Every vector is cut into segments, and each segment's mean and deviation are stored. For
two vectors, a segment's part of the inner product lies within the product of the means
plus or minus the product of the deviations, times the segment's length. Summed up, this
bounds the score. Long segments are tried first, then their halves and quarters, and only
what can still matter is scored exactly.

Components are fixed-point numbers, ``floor(256 * x)``, so scores are whole numbers and
equal on every run. Rows with a null id or label, a null vector, or a null or non-finite
component take no part. Shorter vectors are filled up with zeros. Components beyond 32 bits
count as the nearest 32-bit number, and scores are exact up to 2**53. Of anchors that share an id, one is searched; other
rows that share an id each take their own place, and none is matched with itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverloom.llm.components import stored
from silverloom.sources.storage import scratch_dir

#: Steps a unit of a component is divided into.
STEPS = 256
#: Length of the longest segments, a power of two, and how often they are halved.
SEGMENT, HALVINGS = 16, 2
#: Positives of an anchor, and negatives of each positive.
PLACES = 5
#: Bytes of anchor vectors that are searched in one pass over all vectors.
ANCHOR_BYTES = 32 << 20
#: Anchors compared with a batch of vectors at a time.
TILE = 1024

_PREPARED = "vec_id long, label int, is_anchor boolean, vector array<int>, means array<float>, deviations array<float>"
_FOUND = "anchor_id long, vec_id long, score long"


def as_matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Rows of a list column as a matrix, filled up with zeros."""
    lengths = np.diff(np.asarray(column.offsets))
    width = int(lengths.max(initial=0)) if width is None else width
    values = column.flatten().to_numpy(zero_copy_only=False)
    if len(lengths) and (lengths == width).all():
        return values.reshape(len(lengths), width)
    matrix = np.zeros((len(lengths), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def summarise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of every shortest segment."""
    rows, width = vectors.shape
    filled = np.zeros((rows, -(-max(width, 1) // SEGMENT) * SEGMENT))
    filled[:, :width] = vectors
    segments = filled.reshape(rows, -1, SEGMENT >> HALVINGS)
    return segments.mean(axis=2), segments.std(axis=2)


def levels(means: np.ndarray, deviations: np.ndarray) -> list[np.ndarray]:
    """From the longest segments to the shortest, rows whose products bound scores: the
    means of all segments, then their deviations, both times the root of the length."""
    found = []
    for length in (SEGMENT >> k for k in range(HALVINGS, -1, -1)):
        if found:
            squares = np.square(means) + np.square(deviations)
            means = (means[:, ::2] + means[:, 1::2]) / 2
            deviations = np.sqrt(np.maximum((squares[:, ::2] + squares[:, 1::2]) / 2 - np.square(means), 0))
        found.append((np.hstack((means, deviations)) * np.sqrt(length)).astype(np.float32))
    return found[::-1]


def _longest(rows: np.ndarray) -> float:
    return float(np.sqrt(np.square(rows, dtype=np.float64).sum(axis=1).max(initial=0)))


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-number rows, exact up to 2**53."""
    kind = np.float32 if _longest(a) * _longest(b) < 1 << 24 else np.float64
    return a.astype(kind) @ b.astype(kind).T


class Search:
    """The best rows for each window of scores of each anchor, batch by batch."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, same_label: bool):
        self.ids, self.labels, self.vectors, self.same_label = ids, labels, vectors, same_label
        self.levels = levels(*summarise(vectors))
        self.low, self.high = low.astype(np.float64), high.astype(np.float64)
        self.seen = 0
        # Window, score, id and number of every row kept so far.
        self.best = [np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64), np.zeros(0, np.int64)]

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, means: np.ndarray, deviations: np.ndarray) -> None:
        rows = levels(means, deviations)
        groups = [(np.flatnonzero(self.labels == k), np.flatnonzero(labels == k)) for k in np.unique(labels)] if self.same_label else [
            (np.arange(len(self.ids)), np.arange(len(ids)))
        ]
        for anchors, others in groups:
            for first in range(0, len(anchors), TILE):
                self._compare(anchors[first : first + TILE], others, ids, labels, vectors, rows)
        self.seen += len(ids)

    def _compare(self, a: np.ndarray, b: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, rows: list[np.ndarray]) -> None:
        """Offer the rows ``b`` of a batch to the anchors ``a``."""
        open_windows = self.low[a] <= self.high[a]
        least = np.where(open_windows, self.low[a], np.inf).min(axis=1)
        most = np.where(open_windows, self.high[a], -np.inf).max(axis=1)
        for own, other in zip(self.levels, rows, strict=True):
            if not (len(a) and len(b)):
                return
            x, y = own[a], other[b]
            slack = 1 + 1e-4 * _longest(x) * _longest(y)  # more than rounding can take away
            possible = x @ y.T >= (least - slack)[:, None].astype(np.float32)
            if np.isfinite(most).all():
                y[:, y.shape[1] // 2 :] *= -1
                possible &= x @ y.T <= (most + slack)[:, None].astype(np.float32)
            stay, b = possible.any(axis=1), b[possible.any(axis=0)]
            a, least, most = a[stay], least[stay], most[stay]
        if not (len(a) and len(b)):
            return
        scores = inner_products(self.vectors[a], vectors[b])
        if self.low.shape[1] == 1 and len(b) > PLACES:
            scores[self.ids[a][:, None] == ids[b]] = -np.inf
            least = np.maximum(least, np.partition(scores, -PLACES, axis=1)[:, -PLACES])
        i, j = np.nonzero((scores >= least[:, None]) & (scores <= most[:, None]))
        fits = (self.ids[a[i]] != ids[b[j]]) & ((self.labels[a[i]] == labels[b[j]]) == self.same_label)
        i, j = i[fits], j[fits]
        self._offer(a[i], scores[i, j], ids[b[j]], self.seen + b[j])

    def _offer(self, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray, numbers: np.ndarray) -> None:
        """Keep the first PLACES rows of every window, and raise the floor of full ones."""
        windows = self.low.shape[1]
        for k in range(windows):
            fits = (scores >= self.low[anchors, k]) & (scores <= self.high[anchors, k])
            new = (anchors[fits] * windows + k, scores[fits], ids[fits], numbers[fits])
            self.best = [np.concatenate(pair) for pair in zip(self.best, new, strict=True)]
        window, score, row, _ = self.best
        order = np.lexsort((row, -score, window))
        window = window[order]
        place = np.arange(len(window)) - np.searchsorted(window, window)
        self.best = [x[order[place < PLACES]] for x in self.best]
        last = place == PLACES - 1
        self.low.reshape(-1)[window[last]] = score[order[last]]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor ids, row ids and scores of all windows, each row once for an anchor."""
        window, score, row, number = self.best
        anchor = window // self.low.shape[1]
        _, first = np.unique(np.stack((anchor, number)), axis=1, return_index=True)
        return self.ids[anchor[first]], row[first], score[first].astype(np.int64)


def _as_lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets.astype(np.int32), matrix.ravel())


def _prepare(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Usable rows with fixed-point vectors and the summaries of their segments."""

    def prepared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.clip(np.floor(STEPS * as_matrix(batch.column(3))), -(1 << 31), (1 << 31) - 1)
            means, deviations = summarise(whole)
            columns = [whole.astype(np.int32), means.astype(np.float32), deviations.astype(np.float32)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], *map(_as_lists, columns)], names=["vec_id", "label", "is_anchor", "vector", "means", "deviations"]
            )

    usable = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("int"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        F.col("embedding").cast("array<double>").alias("vector"),
    ).where(
        "vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL"
        " AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    )
    return usable.mapInArrow(prepared, _PREPARED)


def _search(prepared: DataFrame, anchors: DataFrame, same_label: bool) -> DataFrame:
    """For every anchor, rows among which are the first PLACES of each of its windows.

    ``anchors`` has ids, labels and vectors, and in the lists ``low`` and ``high`` the ends
    of its windows of scores. They are searched a part at a time, so that what a pass sends
    to the executors stays bounded."""
    spark = prepared.sparkSession
    width = prepared.agg(F.max(F.size("vector"))).first()[0] or 0
    passes = -(-anchors.count() * 4 * max(width, 1) // ANCHOR_BYTES)
    found = scratch_dir(spark, "scores")
    for part in range(passes):
        own = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == part)
        columns = own.select("vec_id", "label", "vector", "low", "high").toArrow().combine_chunks().to_batches()
        if not columns:
            continue
        ids, labels, vector, low, high = columns[0].columns
        shared = spark.sparkContext.broadcast(
            (ids.to_numpy(), labels.to_numpy(), as_matrix(vector, width), as_matrix(low), as_matrix(high), same_label)
        )
        _search_part(prepared, shared, width).write.mode("append").parquet(found)
        shared.destroy()
    if not passes:
        return spark.createDataFrame([], _FOUND)
    return spark.read.schema(_FOUND).parquet(found)


def _search_part(prepared: DataFrame, shared: Broadcast, width: int) -> DataFrame:
    """Each task's best rows for the anchors in ``shared``."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(*shared.value)
        segments = search.levels[-1].shape[1] // 2
        for batch in batches:
            ids, labels, _, vector, means, deviations = batch.columns
            search.add(
                ids.to_numpy(), labels.to_numpy(), as_matrix(vector, width), as_matrix(means, segments), as_matrix(deviations, segments)
            )
        columns = [pa.array(x, pa.int64()) for x in search.found()]
        yield pa.RecordBatch.from_arrays(columns, names=["anchor_id", "vec_id", "score"])

    return prepared.mapInArrow(searched, _FOUND)


def mine(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Negatives of each positive of the anchors that ``is_anchor`` picks.

    An anchor's positives are the PLACES best other rows of its label. A positive's
    negatives are the PLACES best rows of other labels that score at most as high as the
    positive and at least 80% as high. Higher scores come first, then smaller ids."""
    prepared = stored(_prepare(vectors, is_anchor), "segments")
    one = F.min(F.struct("label", "vector"))
    anchors = stored(prepared.where("is_anchor").groupBy("vec_id").agg(one.alias("row")).select("vec_id", "row.*"), "anchors")

    any_score = F.array(F.lit(float("-inf"))).alias("low"), F.array(F.lit(float("inf"))).alias("high")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    near = _search(prepared, anchors.select("*", *any_score), True).withColumn("place", place).where(F.col("place") <= PLACES)
    positives = stored(
        near.select("anchor_id", F.col("vec_id").alias("positive_id"), "place", F.col("score").alias("positive_score")), "positives"
    )

    # Scores from 80% of the positive's up to its own, in whole numbers.
    windows = positives.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.col("positive_score").cast("double"))).alias("high")
    )
    low = F.transform("high", lambda x: F.ceil(x * 4 / 5).cast("double")).alias("low")
    close = _search(prepared, anchors.join(windows, "vec_id").select("*", low), False)
    pairs = positives.join(close.select("anchor_id", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")), "anchor_id")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id"))
    return (
        pairs.where("80 * positive_score <= 100 * negative_score AND negative_score <= positive_score")
        .withColumn("rank", rank)
        .where(F.col("rank") <= PLACES)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
