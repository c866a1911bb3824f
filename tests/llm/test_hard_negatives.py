"""Hard negatives against a search of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from silverloom.llm import hard_negatives

PLACES = hard_negatives.PLACES


def all_pairs(rows, is_anchor):
    """The same result by comparing every anchor with every row."""
    usable = [
        (k, [math.floor(256 * x) for x in v], label)
        for k, v, label in rows
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = []
    for anchor, v, label in usable:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), k, other == label) for k, w, other in usable if k != anchor)
        for score, positive, _ in [x for x in scored if x[2]][:PLACES]:
            close = [(k, -s) for s, k, same in scored if not same and -80 * score <= -100 * s <= -100 * score]
            found += [(anchor, positive, rank, k, -score, s) for rank, (k, s) in enumerate(close[:PLACES], 1)]
    return sorted(found)


def vectors(seed: int, n: int, width: int) -> list[tuple]:
    """Vectors made up around a few centres, some of them equal, with odd rows."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(4, width))
    rows = [(k, (centres[k % 4] + draw.normal(size=width) * (k % 3) / 2).tolist(), int(draw.integers(3))) for k in range(n)]
    odd = [None, [], [math.nan] * width, [math.inf] + [0.0] * (width - 1), [None] * width, [0.0] * width, [1.0]]
    return rows + [(n + k, v, 1) for k, v in enumerate(odd)] + [(n + 20, rows[0][1], None)]


@pytest.mark.parametrize("width,passes", [(64, 1), (5, 3), (33, 1)])
def test_equals_all_pairs(spark, monkeypatch, width, passes):
    rows = vectors(width, 400, width)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BYTES", 60 * 4 * width // passes)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    found = hard_negatives.mine(df, df.vec_id % 8 == 0).collect()
    expected = all_pairs(rows, lambda k: k % 8 == 0)
    assert len(expected) > 100 and sorted(map(tuple, found)) == expected


def test_no_anchors_and_empty_tables(spark):
    df = spark.createDataFrame(vectors(1, 20, 4), "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine(df, df.vec_id < 0).count() == 0
    assert hard_negatives.mine(df.limit(0), df.vec_id >= 0).count() == 0


def test_repeated_rows_take_their_own_places(spark):
    rows = [(0, [1.0, 0.0], 0), (0, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [0.9, 0.5], 1), (2, [0.9, 0.5], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = hard_negatives.mine(df, df.vec_id == 0).collect()
    assert [(r.positive_id, r.rank, r.negative_id) for r in found] == [(1, 1, 2), (1, 2, 2)]


def test_bounds_hold():
    draw = random.Random(2)
    a, b = (np.array([[draw.randint(-300, 300) for _ in range(64)] for _ in range(40)]) for _ in range(2))
    exact, before = a @ b.T, None
    for x, y in zip(*(hard_negatives.levels(*hard_negatives.summarise(m)) for m in (a, b)), strict=True):
        half = x.shape[1] // 2
        middle, spread = x[:, :half] @ y[:, :half].T, x[:, half:] @ y[:, half:].T
        assert (np.abs(exact - middle) <= spread * 1.0001 + 1).all()
        assert before is None or spread.mean() < before
        before = spread.mean()
