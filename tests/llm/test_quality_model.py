"""The quality model against labels it has not seen. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from silverloom.llm import quality_model, words
from silverloom.llm.words import text_slices

ODD = [None, "", " \n\t", "one", "!!", "é ü 漢字", "word " * 3000]


def sentence(draw: random.Random, junk: bool) -> str:
    """Plain prose, or prose with signs stuck to every other word."""
    found = ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 6))) for _ in range(draw.randint(5, 80))]
    return " ".join(w + "%%" * (junk and k % 2) for k, w in enumerate(found))


def test_held_out_texts(spark):
    draw = random.Random(3)
    rows = [(sentence(draw, k % 4 == 0), int(k % 4 != 0)) for k in range(400)]
    model = quality_model.fit([t for t, _ in rows[:300]], np.array([y for _, y in rows[:300]], float))
    docs = spark.createDataFrame([(k, t, "extra") for k, (t, _) in enumerate(rows[300:] + [(t, 0) for t in ODD])], "doc_id long, text string, weights string")
    found = {r.doc_id: r.score for r in quality_model.score(docs, model, ["doc_id", "weights"]).collect()}
    assert len(found) == 100 + len(ODD) and all(0 <= s <= 1 for s in found.values())
    assert sum((found[k] >= 0.7) == bool(y) for k, (_, y) in enumerate(rows[300:])) >= 98
    assert found[100] == found[101] == found[102]
    assert quality_model.score(docs.limit(0), model, ["doc_id"]).count() == 0


def test_scores_are_dot_products():
    """Whole slices score as each text does alone, also a text longer than a slice."""
    draw = random.Random(4)
    texts = [sentence(draw, k % 2 == 0) for k in range(30)] + ["bad bad " * 200_000]
    model = quality_model.fit(texts[:20], np.arange(20) % 2.0)
    together = np.concatenate([quality_model.score_slice(p, model) for p in text_slices(pa.array(texts))])
    for text, score in zip(texts, together, strict=True):
        part = next(text_slices(pa.array([text])))
        places = np.concatenate(quality_model.features(part)[0])
        value = quality_model.SCALE * model.weights[places].astype(float).mean()
        assert score == pytest.approx(1 / (1 + np.exp(-value - model.bias)), abs=1e-6)


def test_model_without_texts():
    assert quality_model.fit([], np.zeros(0)).bias == 0


def test_long_texts_are_cut_between_words(monkeypatch):
    texts = ["alpha beta  gamma " * 20 + "x" * 90 + " end", "ab cd"]
    whole = words.find_words(next(text_slices(pa.array(texts))))
    monkeypatch.setattr(words, "SLICE_BYTES", 16)
    pieces = words.find_words(next(text_slices(pa.array(texts), 1 << 20)))
    assert all(np.array_equal(a, b) for a, b in zip(whole, pieces, strict=True))
