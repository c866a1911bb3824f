"""Toxicity scores from character n-grams weighted by naive Bayes log-count ratios.

A text's features are its distinct byte n-grams, lower-cased in ASCII and with white
space folded, so that a leading space marks a word's start. Each feature's value is
the log ratio of its frequency in toxic and in clean texts; a logistic model over these
values gives the score. A null or empty text has the features of an empty text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverloom.llm.words import text_slices

ORDERS = (3, 4, 5)
TABLE_BITS = 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32


class Model(NamedTuple):
    weights: np.ndarray
    squares: np.ndarray
    bias: float


def features(text: np.ndarray) -> np.ndarray:
    """Table positions of a text's n-grams; ``text`` holds its UTF-8 bytes."""
    data = np.concatenate(([32], _FOLD[text], [32])).astype(np.uint32)
    found = []
    for order in ORDERS:
        size = len(data) - order + 1
        if size <= 0:
            continue
        hashed = np.full(size, order * 7919, np.uint32)
        for k in range(order):
            hashed = hashed * np.uint32(0x02000327) + data[k : k + size]
        hashed ^= hashed >> np.uint32(15)
        hashed *= np.uint32(0x2C1B3C6D)
        found.append(hashed >> np.uint32(32 - TABLE_BITS))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def fit(texts: list[np.ndarray], toxic: np.ndarray, epochs: int = 5) -> Model:
    """Fit on byte arrays and their labels. With one class only, every text scores
    near that class; without texts, 0."""
    size = 1 << TABLE_BITS
    found = [np.unique(features(t)) for t in texts]
    counts = np.zeros((2, size), np.float32)
    for f, label in zip(found, toxic, strict=True):
        counts[int(label), f] += 1
    n = np.bincount(toxic.astype(int), minlength=2)
    ratio = np.log((counts[1] + 1) / (n[1] + 2)) - np.log((counts[0] + 1) / (n[0] + 2))
    ratio[counts.sum(axis=0) < min(3, max(1, n.min()))] = 0
    ratio = ratio.astype(np.float32)
    weights, seen = np.zeros(size, np.float32), np.zeros(size, np.float32)
    bias = float(np.log((n[1] + 0.5) / (n[0] + 0.5))) if len(texts) else -5.0
    bias_seen = 0.0
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(found)):
            f = found[i]
            x = ratio[f] / np.sqrt(np.square(ratio[f]).sum() + 1e-9)
            error = _logistic(float(weights[f] @ x) + bias) - toxic[i]
            gradient = error * x
            seen[f] += gradient * gradient
            weights[f] -= gradient / np.sqrt(seen[f] + 1e-8)
            bias_seen += error * error
            bias -= 0.5 * error / np.sqrt(bias_seen + 1e-8)
    return Model((weights * ratio).astype(np.float32), ratio * ratio, bias)


def _logistic(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -40, 40))))


def fit_on(sample: pd.DataFrame) -> Model:
    """Fit on the columns ``text`` and ``label`` of a sample."""
    texts = [np.frombuffer((t or "").encode(), np.uint8) for t in sample["text"]]
    return fit(texts, sample["label"].to_numpy(dtype=np.float64))


def score(docs: DataFrame, model: Model, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row, and its ``score`` from 0 to 1. ``keep`` must not
    name a column ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, squares, bias = shared.value
        last = np.empty(len(weights), np.int64)
        for batch in batches:
            scores = np.empty(batch.num_rows)
            for part in text_slices(batch.column(len(keep))):
                for i in range(part.last - part.first):
                    f = features(part.data[part.offsets[i] : part.offsets[i + 1]])
                    places = np.arange(len(f))
                    last[f] = places  # each distinct feature counts at its last place
                    f = f[last[f] == places]
                    total = weights[f].sum() / np.sqrt(squares[f].sum() + 1e-9)
                    scores[part.first + i] = _logistic(float(total) + bias)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(scores)], names=[*keep, "score"])

    schema = docs.select(*keep).schema.add("score", "double")
    return docs.select(*keep, F.col(text).alias("__text")).mapInArrow(scored, schema)
