"""Repeated passages against a plain search of all periods. All texts are made up for
the tests."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest

from silverloom.llm import repeats
from silverloom.llm.words import EXACT, find_words, text_slices


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every run by trying every period: (start, length, period)."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for k in range(len(words) - period + 1):
            if k == len(words) - period or words[k] != words[k + period]:
                if k + period - start >= max(24, 3 * period):
                    found.setdefault((start, k + period), period)
                start = k + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapsed(words: list[str]) -> str:
    repeated = {k for start, length, period in all_runs(words) for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in repeated)


def stuttering(draw: random.Random) -> list[str]:
    """Words in which short and long passages repeat, some inside others, some broken."""
    words = []
    for _ in range(draw.randint(0, 5)):
        unit = [draw.choice("abcd"[: draw.randint(1, 4)]) for _ in range(draw.randint(1, 40))]
        if draw.random() < 0.4:
            unit = unit[: draw.randint(1, len(unit))] * draw.randint(1, 6) + [draw.choice("ab")]
        part = (unit * 8)[: draw.randint(0, 6 * len(unit))]
        if part and draw.random() < 0.3:
            part[draw.randrange(len(part))] = "b"
        words += part
    return words


@pytest.mark.parametrize("seed,slice_bytes", [(1, 1 << 20), (2, 1 << 20), (3, 500)])
def test_equals_all_periods(seed, slice_bytes):
    draw = random.Random(seed)
    docs = [stuttering(draw) for _ in range(300)]
    seen = 0
    for part in text_slices(pa.array([" ".join(d) for d in docs]), slice_bytes):
        words = find_words(part, EXACT)
        runs = repeats.find_runs(words)
        texts = repeats._collapse(part, words, runs).to_pylist()
        for row in range(part.last - part.first):
            own = [tuple(r[1:]) for r in runs.tolist() if r[0] == row]
            assert own == all_runs(docs[part.first + row])
            assert texts[row] == collapsed(docs[part.first + row])
            seen += len(own)
    assert seen > 100


def test_summary_of_odd_texts(spark):
    texts = [
        None, "", " \n\t", "one", "word " * 3000, "é ü  漢字\n", "a b c " * 8 + "x " + "d " * 24, "A a " * 11, "A a " * 12,
        " ".join(f"w{k % 70_000}" for k in range(210_000)),  # longer than a slice
    ]
    docs = spark.createDataFrame([(k, t, "extra") for k, t in enumerate(texts)] * 2, "doc_id long, text string, start string")
    found = repeats.summary(repeats.collapse_repeats(docs.drop("start"), ["doc_id"]), ["doc_id"]).collect()
    assert len(found) == 2 * len(texts)
    for row in found:
        words = (texts[row.doc_id] or "").split()
        runs = all_runs(words) if len(words) < 10_000 else [(0, 210_000, 70_000)]
        text = collapsed(words) if len(words) < 10_000 else " ".join(words[:70_000])
        most = max(runs, key=lambda r: (r[1] / r[2], -r[0])) if runs else (None,) * 3
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *most)
        assert row.exponent_milli == (1000 * most[1] // most[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert repeats.collapse_repeats(docs.limit(0), ["doc_id"]).count() == 0
    assert repeats.collapse_repeats(docs, ["start", "doc_id"]).where("start = 'extra'").count() == 2 * len(texts)
