"""Text quality by logistic regression on hashed word n-grams.

A text's tokens are its runs of letters or digits and its runs of signs, in order and
with case kept. Its features are the hashed single tokens and pairs of tokens, and a
mark for each word that repeats one of the two tokens before it; each weighs its share
of the text. Follow-the-regularised-leader updates keep the weights
of rare features at zero, and a score is one sparse dot product. A text without tokens
is scored by the bias alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverloom.llm.words import ALPHANUMERIC_EXACT, SIGNS, TextSlice, Words, find_words, hash_runs, run_starts, text_slices

TABLE_BITS = 20
ORDERS = (1, 2)
#: The values of a text's features add up to this.
SCALE = 20.0


class Rates(NamedTuple):
    """Settings of the updates: learning rate, its offset, and both penalties."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 0.1


class Model(NamedTuple):
    weights: np.ndarray
    bias: float


def tokens(text: TextSlice) -> Words:
    """Words and runs of signs, in the order of the text."""
    words, signs = find_words(text, ALPHANUMERIC_EXACT), find_words(text, SIGNS)
    order = np.argsort(np.concatenate((words.starts, signs.starts)), kind="stable")
    hashes, starts, ends = (np.concatenate((a, b))[order] for a, b in zip(words[:3], signs[:3], strict=True))
    return Words(hashes, starts, ends, words.bounds + signs.bounds)


def features(text: TextSlice) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each kind of feature, the table positions of all its occurrences and where
    each row's begin."""
    found = tokens(text)
    places, bounds = [], []
    is_word = ALPHANUMERIC_EXACT.is_word[text.data[found.starts]]
    for gap in (1, 2):
        starts, _ = run_starts(found, gap + 1)
        again = starts[is_word[starts] & (found.hashes[starts] == found.hashes[starts + gap])]
        places.append(np.full(len(again), gap))
        bounds.append(np.searchsorted(again, found.bounds))
    for order in ORDERS:
        starts, own = run_starts(found, order)
        places.append((hash_runs(found, starts, order) >> np.uint64(64 - TABLE_BITS)).astype(np.int64))
        bounds.append(own)
    return places, bounds


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(texts: list[str | None], labels: np.ndarray, rates: Rates = Rates(), epochs: int = 4) -> Model:
    """Fit on texts and their labels, 0 or 1. Without texts every score is 0.5."""
    rows = []
    for part in text_slices(pa.array(texts, pa.string())):
        places, bounds = features(part)
        for row in range(part.last - part.first):
            own = np.concatenate([p[b[row] : b[row + 1]] for p, b in zip(places, bounds, strict=True)])
            place, times = np.unique(own, return_counts=True)
            rows.append((place, SCALE * times / max(len(own), 1)))
    size = 1 << TABLE_BITS
    z, n, weights = np.zeros(size), np.zeros(size), np.zeros(size)
    bias, bias_seen = 0.0, 1.0
    shuffle = np.random.default_rng(11)
    for _ in range(epochs):
        for i in shuffle.permutation(len(rows)):
            place, value = rows[i]
            w = weights[place]
            error = float(_logistic(w @ value + bias)) - labels[i]
            gradient = error * value
            grown = n[place] + gradient * gradient
            z[place] += gradient - (np.sqrt(grown) - np.sqrt(n[place])) / rates.alpha * w
            n[place] = grown
            pull = z[place]
            free = np.maximum(np.abs(pull) - rates.l1, 0) * -np.sign(pull)
            weights[place] = free / ((rates.beta + np.sqrt(grown)) / rates.alpha + rates.l2)
            bias_seen += error * error
            bias -= rates.alpha * error / np.sqrt(bias_seen)
    return Model(weights.astype(np.float32), bias)


def fit_on(sample: pd.DataFrame) -> Model:
    """Fit on the columns ``text`` and ``label`` of a sample."""
    return fit(sample["text"].tolist(), sample["label"].to_numpy(dtype=np.float64))


def score_slice(text: TextSlice, model: Model) -> np.ndarray:
    """The scores of a slice's rows."""
    total = np.zeros(text.last - text.first)
    count = np.zeros(text.last - text.first)
    for place, bounds in zip(*features(text), strict=True):
        sums = np.concatenate(([0.0], np.cumsum(model.weights[place], dtype=np.float64)))
        total += np.diff(sums[bounds])
        count += np.diff(bounds)
    return _logistic(SCALE * total / np.maximum(count, 1) + model.bias)


def score(docs: DataFrame, model: Model, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row, and its ``score`` from 0 to 1. ``keep`` must not
    name a column ``score``; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [score_slice(part, shared.value) for part in text_slices(batch.column(len(keep)))]
            scores = pa.array(np.concatenate(parts) if parts else np.zeros(0))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], scores], names=[*keep, "score"])

    schema = docs.select(*keep).schema.add("score", "double")
    return docs.select(*keep, F.col(text).alias("__text")).mapInArrow(scored, schema)
