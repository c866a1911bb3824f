"""Spelling variants of names against a comparison of all pairs. Names are made up for
the tests."""

from __future__ import annotations

import os
import random
import re
import unicodedata

from silverloom.jobs import export
from silverloom.operators.tokens import stacked_names
from silverloom.operators.variants import name_variants
from silverloom.sources.bronze import read_export_table


def form(name: str) -> str:
    kept = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in name.lower())
    words = kept.split(" ")
    words = [w for w in words if w]
    while words and words[-1] in ("inc", "llc", "ltd", "gmbh", "co"):
        words.pop()
    return " ".join(words)


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def all_pairs(names) -> set[tuple[str, str, int]]:
    forms = sorted(((n, form(n)) for n in set(names)), key=lambda pair: pair[0].encode())
    found = set()
    for k, (a, f) in enumerate(forms):
        for b, g in forms[k + 1 :]:
            most = max(len(f), len(g)) // 15
            if not f or not g or abs(len(f) - len(g)) > most or re.sub(r"\D", "", f) != re.sub(r"\D", "", g):
                continue
            edits = 0 if f == g else distance(f, g) if most else 99
            if edits <= most:
                found.add((a, b, edits))
    return found


def test_equals_all_pairs(spark):
    draw = random.Random(1)
    names = ["Acme, Inc.", "ACME Inc", "acme", "Acme Co., Ltd.", "Inc", "Co Inc", "...", "", "Coco LLC", "Studio 2", "Studio 3", "Éclair Ünited Gämes", "Eclair Ünited Gämes"]
    for length in (12, 14, 15, 16, 29, 30, 31, 44, 45, 46, 60, 75, 120, 225, 240):
        base = "".join(draw.choice("abcde fg1é") for _ in range(length))
        for _ in range(14):
            text = list(base)
            for _ in range(draw.randint(0, length // 15 + 1)):
                at = draw.randrange(len(text))
                text[at : at + draw.randint(0, 1)] = draw.choice(["", "x", "y", "é"])
            names.append("".join(text))
    found = name_variants(spark.createDataFrame([(n,) for n in names], "name string")).collect()
    expected = all_pairs(names)
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected
    assert len({e for *_, e in expected}) > 5
    assert name_variants(spark.createDataFrame([], "name string")).count() == 0


def test_developers_of_an_export(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    developers = stacked_names(read_export_table(spark, data_dir), ["developers"]).select("name").distinct()
    expected = all_pairs([r["name"] for r in developers.collect()])
    assert expected and {tuple(r) for r in export.company_variants(spark, data_dir).collect()} == expected
