"""Document log-likelihoods from a gated recurrent language model.

Words are counted over all training documents. The most frequent words have embeddings;
any other word is seen by the network as one of a few spelling classes. The output is
factored: first the class of the next word, then the word in its class, by a softmax for
frequent words and by smoothed counts for the others, so that every word has a
probability and all of them sum to one.

The network is trained on the executors: each task follows truncated backpropagation over
its own documents, and the parameters of all tasks are averaged by the number of words
after each round. Scores carry the state over a whole document, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverloom.llm.components import stored
from silverloom.llm.words import TextSlice, find_words, mix, text_slices

HIDDEN = 16
CLASS_WORDS = 64
HEAD_CLASSES = 16
TAIL_CLASSES = 32
HEAD = HEAD_CLASSES * CLASS_WORDS
CLASSES = HEAD_CLASSES + TAIL_CLASSES
#: Words whose counts every task holds; the counts of others are joined.
HELD_WORDS = 200_000
#: Steps of truncated backpropagation, and documents that are read side by side.
WINDOW = 24
LANES = 512
#: Words that training reads in one go. Longer documents are cut, so that no single one
#: fills whole updates; scores never cut a document.
PIECE = 8 * WINDOW
ROUNDS = 2
#: Squared gradient that every parameter starts with, which tames the first steps.
FIRST_SQUARE = 0.001
END = np.uint64(0x1F83D9ABFB41BD6B)


class Tokens(NamedTuple):
    """Words of some documents, each followed by an end token."""

    words: np.ndarray
    tails: np.ndarray
    bounds: np.ndarray


def tokens(text: TextSlice) -> Tokens:
    words = find_words(text)
    n = len(words.bounds) - 1
    bounds = words.bounds + np.arange(n + 1)
    out = np.full(len(words.hashes) + n, END)
    inside = np.ones(len(out), bool)
    inside[bounds[1:] - 1] = False
    out[inside] = words.hashes
    tails = np.zeros(len(out), np.int64)
    if len(words.starts):
        fold = np.where((text.data >= 65) & (text.data <= 90), text.data + 32, text.data).astype(np.uint64)
        second = fold[np.minimum(words.starts + 1, words.ends - 1)]
        tails[inside] = (mix(fold[words.starts] * np.uint64(256) + second) % np.uint64(TAIL_CLASSES)).astype(np.int64)
    return Tokens(out, tails, bounds)


def count_words(docs: DataFrame) -> DataFrame:
    """Each distinct word (by its 64-bit hash), its spelling class and count."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in text_slices(batch.column(0), 4 << 20):
                found = tokens(text)
                words, first, n = np.unique(found.words, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.view(np.int64)), pa.array(found.tails[first]), pa.array(n)], names=["word", "tail", "n"]
                )

    found = docs.select("text").mapInArrow(counted, "word long, tail long, n long")
    return found.groupBy("word").agg(F.first("tail").alias("tail"), F.sum("n").alias("n"))


class Vocabulary(NamedTuple):
    """Frequent words sorted by hash, their counts and ranks, and overall totals."""

    words: np.ndarray
    counts: np.ndarray
    ranks: np.ndarray
    tail_totals: np.ndarray
    total: int
    distinct: int

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and count of each word; HELD_WORDS and 0 for words not held."""
        if not len(self.words):
            return np.full(len(words), HELD_WORDS), np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        held = self.words[at] == words
        return np.where(held, self.ranks[at], HELD_WORDS), np.where(held, self.counts[at], 0)


def most_frequent(counts: DataFrame, held: int) -> pd.DataFrame:
    """The ``held`` most frequent words, equals by hash. How many words are as frequent is
    known before any is fetched, so that the driver gets hardly more than these."""
    # Exact for words found less than 64 times, within a percent beyond.
    level = F.when(F.col("n") < 64, F.col("n")).otherwise(F.floor(F.log2("n") * 64) - 320).alias("level")
    levels = {r["level"]: r["count"] for r in counts.groupBy(level).count().collect()}
    missing, last = held, 0
    for last in sorted(levels, reverse=True):
        if levels[last] >= missing:
            break
        missing -= levels[last]
    wanted = level >= last
    if last < 64 and levels.get(last, 0) > 2 * missing + 1000:
        # Hashes are even, so some more than are missing lie below this one.
        share = (2 * missing + 1000) / levels[last]
        wanted = (level > last) | ((level == last) & (F.col("word") < int(-(1 << 63) + (1 << 64) * share)))
    return counts.where(wanted).orderBy(F.desc("n"), "word").limit(held).toPandas()


def vocabulary(counts: DataFrame) -> Vocabulary:
    top = most_frequent(counts, HELD_WORDS)
    totals = counts.groupBy("tail").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toPandas()
    tails = np.ones(TAIL_CLASSES)
    np.add.at(tails, totals["tail"].to_numpy(np.int64), (totals["n"] + totals["words"]).to_numpy(float))
    np.subtract.at(tails, top["tail"][:HEAD].to_numpy(np.int64), (top["n"][:HEAD] + 1).to_numpy(float))
    words = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return Vocabulary(
        words[order], top["n"].to_numpy(np.int64)[order], order, tails, int(totals["n"].sum()), int(totals["words"].sum())
    )


Parameters = dict[str, np.ndarray]


def new_parameters(known: Vocabulary, seed: int = 3) -> Parameters:
    """Small random weights; the outputs start from the words' own frequencies."""
    draw = np.random.default_rng(seed)

    def small(*shape: int) -> np.ndarray:
        return draw.normal(0, 0.1, shape).astype(np.float32)

    words = np.ones(HEAD)
    frequent = known.ranks < HEAD
    words[known.ranks[frequent]] += known.counts[frequent]
    words = words.reshape(HEAD_CLASSES, CLASS_WORDS)
    classes = np.concatenate((words.sum(axis=1), known.tail_totals))
    parameters = {
        "input": small(HEAD + TAIL_CLASSES, 3 * HIDDEN),
        "gates": small(HIDDEN, 2 * HIDDEN),
        "state": small(HIDDEN, HIDDEN),
        "class": small(HIDDEN + 1, CLASSES),
        "word": small(HEAD_CLASSES, HIDDEN + 1, CLASS_WORDS),
    }
    parameters["class"][HIDDEN] = np.log(classes / classes.sum())
    parameters["word"][:, HIDDEN] = np.log(words / words.sum(axis=1, keepdims=True))
    return parameters


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _softmax(x: np.ndarray) -> np.ndarray:
    """Over the first axis."""
    np.exp(np.clip(x, -60, 60, out=x), out=x)
    x /= x.sum(axis=0)
    return x


def run_window(p: Parameters, inputs: np.ndarray, fresh: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list]:
    """States before each of the window's outputs. ``inputs`` holds the previous word of
    each step and lane; ``fresh`` marks a document's first step, which starts from zero.
    States are units by lanes, so that every operation runs along the lanes."""
    states, trace = np.empty((len(inputs), *state.shape), np.float32), []
    gate_weights, state_weights = p["gates"].T.copy(), p["state"].T.copy()
    carried = (~fresh).astype(np.float32)
    for t, kept in enumerate(carried):
        old = state * kept
        x = p["input"][inputs[t]].T * kept
        gates = _sigmoid(x[: 2 * HIDDEN] + gate_weights @ old)
        update, reset = gates[:HIDDEN], gates[HIDDEN:]
        held = reset * old
        fresh_state = np.tanh(x[2 * HIDDEN :] + state_weights @ held)
        state = states[t]
        np.add(old, update * (fresh_state - old), out=state)
        trace.append((old, gates, held, fresh_state, kept))
    return states, trace


def outputs(p: Parameters, states: np.ndarray, targets: np.ndarray, gradient: Parameters | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log probability of each target's class, and of the word in it for
    frequent words; with ``gradient``, its parts and the gradient of the states."""
    n = len(targets)
    classes = np.where(targets < HEAD, targets // CLASS_WORDS, targets - HEAD + HEAD_CLASSES)
    # By class, so that the words of each one lie together.
    order = np.argsort(classes.astype(np.uint8), kind="stable")
    classes, targets = classes[order], targets[order]
    wide = np.ones((HIDDEN + 1, n), np.float32)
    wide[:HIDDEN] = states.take(order, axis=0).T
    rows = np.arange(n)
    chance = _softmax(p["class"].T @ wide)
    score = np.log(chance[classes, rows] + 1e-30)
    back = None
    if gradient is not None:
        chance[classes, rows] -= 1
        gradient["class"] = wide @ chance.T
        gradient["word"] = np.zeros_like(p["word"])
        back = p["class"] @ chance
    cuts = np.searchsorted(classes, np.arange(HEAD_CLASSES + 1))
    for c in range(HEAD_CLASSES):
        own = slice(cuts[c], cuts[c + 1])
        if cuts[c] == cuts[c + 1]:
            continue
        chance = _softmax(p["word"][c].T @ wide[:, own])
        places = (targets[own] % CLASS_WORDS, np.arange(cuts[c + 1] - cuts[c]))
        score[own] += np.log(chance[places] + 1e-30)
        if gradient is not None:
            chance[places] -= 1
            gradient["word"][c] = wide[:, own] @ chance.T
            back[:, own] += p["word"][c] @ chance
    given = np.empty_like(order)
    given[order] = rows
    return score[given], None if back is None else back[:HIDDEN].T.take(given, axis=0)


def backward(p: Parameters, inputs: np.ndarray, trace: list, back: np.ndarray, gradient: Parameters) -> None:
    """Adds the gradients of the recurrent part, from the last step to the first."""
    gradient["gates"], gradient["state"] = np.zeros_like(p["gates"]), np.zeros_like(p["state"])
    of_inputs = np.empty((*inputs.shape, 3 * HIDDEN), np.float32)
    later = np.zeros_like(back[0])
    for t in range(len(trace) - 1, -1, -1):
        old, gates, held, fresh_state, kept = trace[t]
        update, reset = gates[:HIDDEN], gates[HIDDEN:]
        now = back[t] + later
        of_all = np.empty((3 * HIDDEN, len(kept)), np.float32)
        of_gates, of_state = of_all[: 2 * HIDDEN], of_all[2 * HIDDEN :]
        np.multiply(now * update, 1 - fresh_state * fresh_state, out=of_state)
        of_held = p["state"] @ of_state
        np.multiply(now, fresh_state - old, out=of_gates[:HIDDEN])
        np.multiply(of_held, old, out=of_gates[HIDDEN:])
        of_gates *= gates * (1 - gates)
        gradient["state"] += held @ of_state.T
        gradient["gates"] += old @ of_gates.T
        later = (now * (1 - update) + of_held * reset + p["gates"] @ of_gates) * kept
        of_all *= kept
        of_inputs[t] = of_all.T
    flat, rows = inputs.ravel(), of_inputs.reshape(-1, 3 * HIDDEN)
    order = np.argsort(flat.astype(np.uint16), kind="stable")
    used, first = np.unique(flat[order], return_index=True)
    gradient["input"] = np.zeros_like(p["input"])
    gradient["input"][used] = np.add.reduceat(rows[order], first)


class Lanes(NamedTuple):
    """Documents laid end to end in lanes: steps by lanes. Place -1 is empty."""

    places: np.ndarray
    fresh: np.ndarray


def lay_out(bounds: np.ndarray) -> Lanes:
    """Lanes of like length, the longest documents first."""
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    lanes = min(LANES, max(1, int(sizes.sum() // (8 * WINDOW))))
    filled, chosen = np.zeros(lanes, np.int64), np.empty(len(sizes), np.int64)
    starts = np.empty(len(sizes), np.int64)
    for first in range(0, len(order), lanes):
        some = order[first : first + lanes]
        shortest = np.argsort(filled, kind="stable")[: len(some)]
        chosen[some], starts[some] = shortest, filled[shortest]
        filled[shortest] += sizes[some]
    places = np.full((int(filled.max(initial=0)), lanes), -1)
    fresh = np.ones(places.shape, bool)
    steps = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - starts, sizes)
    columns = np.repeat(chosen, sizes)
    places[steps, columns] = np.arange(bounds[-1])
    fresh[steps, columns] = False
    fresh[starts, chosen] = True
    return Lanes(places, fresh)


def follow(p: Parameters, targets: np.ndarray, bounds: np.ndarray, learn: Parameters | None = None, rate: float = 0.2) -> np.ndarray:
    """Natural log probability of every target, window by window with the state carried
    on; with ``learn`` (sums of squared gradients), ``p`` is trained on the way."""
    lanes = lay_out(bounds)
    scores = np.zeros(len(targets))
    previous = np.concatenate(([0], targets[:-1]))
    state = np.zeros((HIDDEN, lanes.places.shape[1]), np.float32)
    for first in range(0, len(lanes.places), WINDOW):
        places, fresh = lanes.places[first : first + WINDOW], lanes.fresh[first : first + WINDOW]
        live = places[0] >= 0  # lanes fill from the start, so an empty one stays empty
        if not live.all():
            lanes = Lanes(lanes.places[:, live], lanes.fresh[:, live])
            places, fresh, state = places[:, live], fresh[:, live], state[:, live]
        inputs = previous[places]
        states, trace = run_window(p, inputs, fresh, state)
        state = states[-1]
        used = places >= 0
        gradient: Parameters | None = None if learn is None else {}
        scores[places[used]], back = outputs(p, states.transpose(0, 2, 1)[used], targets[places[used]], gradient)
        if gradient is not None:
            whole = np.zeros_like(states)
            whole.transpose(0, 2, 1)[used] = back
            backward(p, inputs, trace, whole, gradient)
            for name, g in gradient.items():
                g /= used.sum() ** 0.5
                learn[name] += g * g
                p[name] -= rate * g / np.sqrt(learn[name] + 1e-6)
    return scores


def pieces(bounds: np.ndarray) -> np.ndarray:
    """Bounds of the documents' pieces, none of which is longer than PIECE."""
    count = -(-np.diff(bounds) // PIECE)
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.append(np.repeat(bounds[:-1], count) + PIECE * place, bounds[-1])


def _targets(found: Tokens, ranks: np.ndarray) -> np.ndarray:
    return np.where(ranks < HEAD, ranks, HEAD + found.tails)


def train(docs: DataFrame, known: Vocabulary) -> Parameters:
    """Rounds of training on every task's documents, averaged by words read. Each row
    is read in one round, chosen by all its columns, so that copies of a text with
    different ids are spread over the rounds."""
    spark = docs.sparkSession
    parameters = new_parameters(known)
    shared_words = spark.sparkContext.broadcast(known)
    for k in range(ROUNDS):
        shared = spark.sparkContext.broadcast(parameters)

        def trained(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            p = {name: x.copy() for name, x in shared.value.items()}
            squares = {name: np.full_like(x, FIRST_SQUARE) for name, x in p.items()}
            read = 0
            for batch in batches:
                for text in text_slices(batch.column(0), 4 << 20):
                    found = tokens(text)
                    follow(p, _targets(found, shared_words.value.find(found.words)[0]), pieces(found.bounds), squares)
                    read += len(found.words)
            if read:
                flat = np.concatenate([x.ravel() for x in p.values()]) * np.float32(read)
                parts = np.array_split(flat, 64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(64), pa.int32()), pa.array([read] * 64, pa.int64()), pa.array(parts, pa.list_(pa.float32()))],
                    names=["part", "read", "sums"],
                )

        part = docs.where(F.pmod(F.xxhash64(*docs.columns), F.lit(ROUNDS)) == k).select("text")
        parts = part.mapInArrow(trained, "part int, read long, sums array<float>")
        summed = parts.select("part", "read", F.posexplode("sums").alias("at", "x")).groupBy("part", "at").agg(
            (F.sum("x") / F.sum("read")).alias("x")
        )
        mean = summed.orderBy("part", "at").toPandas()["x"].to_numpy(np.float32)
        if len(mean):
            at = 0
            for name, x in parameters.items():
                parameters[name] = mean[at : at + x.size].reshape(x.shape)
                at += x.size
    return parameters


_SCORED = "known long, base double, score double, others array<struct<word:long,n:long>>"


def score(docs: DataFrame, learn_from: Column, keep: list[str]) -> DataFrame:
    """Per row: the columns ``keep``, ``n_tokens``, ``n_known`` (tokens that training
    documents hold), ``train_tokens``, ``base_score`` (log10 probability by smoothed
    counts alone) and ``score`` (by the model). A null text is an end token only."""
    training = docs.where(learn_from).select(*sorted({*keep, "text"}))
    counts = stored(count_words(training), "word-counts")
    known = vocabulary(counts)
    parameters = train(training, known)
    shared = docs.sparkSession.sparkContext.broadcast((known, parameters))
    n = len(keep)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, p = shared.value
        tail_logs = np.log10(known.tail_totals)
        for batch in batches:
            for text in text_slices(batch.column(n), 8 << 20):
                found = tokens(text)
                ranks, counts = known.find(found.words)
                logs = np.log10(counts + 1.0)
                chances = follow(p, _targets(found, ranks), found.bounds) / np.log(10)
                chances += np.where(ranks < HEAD, 0, logs - tail_logs[found.tails])
                firsts = found.bounds[:-1]
                others, bounds = [], [0]
                for a, b in zip(firsts, found.bounds[1:], strict=True):
                    words, times = np.unique(found.words[a:b][counts[a:b] == 0], return_counts=True)
                    others.append((words, times))
                    bounds.append(bounds[-1] + len(words))
                items = pa.StructArray.from_arrays(
                    [pa.array(np.concatenate([w for w, _ in others]).view(np.int64)), pa.array(np.concatenate([t for _, t in others]).astype(np.int64))],
                    names=["word", "n"],
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        *(c.slice(text.first, text.last - text.first) for c in batch.columns[:n]),
                        pa.array(np.diff(found.bounds)),
                        pa.array(np.add.reduceat((counts > 0).astype(np.int64), firsts)),
                        pa.array(np.add.reduceat(logs, firsts)),
                        pa.array(np.add.reduceat(chances, firsts)),
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), items),
                    ],
                    names=[*keep, "n_tokens", "known", "base", "score", "others"],
                )

    schema = docs.select(*keep, F.lit(0).cast("long").alias("n_tokens")).schema
    for field in docs.sparkSession.createDataFrame([], _SCORED).schema:
        schema = schema.add(field)
    rows = docs.select(*keep, F.col("text").alias("__text")).mapInArrow(scored, schema)
    rows = stored(rows.withColumn("__row", F.monotonically_increasing_id()), "scores")
    rare = counts.select("word", F.col("n").alias("count"))
    others = rows.select("__row", F.inline("others")).join(rare, "word")
    added = others.groupBy("__row").agg(F.sum("n").alias("more"), F.sum(F.col("n") * F.log10(F.col("count") + 1.0)).alias("logs"))
    more, logs = F.coalesce("more", F.lit(0)), F.coalesce("logs", F.lit(0.0))
    return rows.join(added, "__row", "left").select(
        *keep,
        "n_tokens",
        (F.col("known") + more).alias("n_known"),
        F.lit(known.total).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * F.log10(F.lit(float(known.total + known.distinct + 1)))).alias("base_score"),
        (F.col("score") + logs).alias("score"),
    )
