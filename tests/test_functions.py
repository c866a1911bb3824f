"""Value-level cases of the cleaning, date and cast expressions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from silverloom.functions.dates import parse_date_multi
from silverloom.functions.numeric import cast_strict
from silverloom.functions.text import clean_list_column, is_non_blank, normalize_whitespace
from silverloom.operators.tables import rank_value

NAME_CASES = [
    ("['English', 'French']", ["English", "French"]),
    ("[]", []),
    (None, []),
    ("Action,RPG,,RPG", ["Action", "RPG", "RPG"]),
    ("rpg;RPG", ["rpg", "RPG"]),
    ("English\\r\\nGerman", ["English", "German"]),
    ("\t Old\n  Norse ", ["Old Norse"]),
    ("English<br>German", ["English", "German"]),
    ("English&amp;lt;br&amp;gt;German", ["English", "German"]),
    ("A&amp;nbsp;B", ["A", "B"]),
    ("Salt &amp; Stone", ["Salt &amp", "Stone"]),
    ("['English [b]*[/b]']", ["English *"]),
    ("[b]English[/b]", ["b]English[/b"]),
    ("English (text; audio), Thai", ["English", "Thai"]),
    ("A (b (c) d)", ["A d)"]),
    ("A (b\rc)", ["A"]),
    ("#lang_french", ["french"]),
    ("Acme, Inc.", ["Acme", "Inc."]),
    ("Shoot 'Em Up", ["Shoot Em Up"]),
    ("\u00a0Indie", [" Indie"]),  # a leading no-break space
]

URL_CASES = [
    ("http://h/a.jpg, http://h/b(1).jpg", ["http://h/a.jpg", " http://h/b.jpg"]),
    ("u,,u, ", ["u", "u", " "]),
]

DATE_CASES = [
    ("Oct 21, 2008", dt.date(2008, 10, 21)),
    ("Oct 1, 2008", dt.date(2008, 10, 1)),
    ("Oct  1, 2008", dt.date(2008, 10, 1)),
    ("Oct  1, 2008 ", dt.date(2008, 10, 1)),
    ("May 2020", dt.date(2020, 5, 1)),
    ("Feb 30, 2020", None),
    ("2020-01-01", None),
    ("Coming soon", None),
    ("Q3 2026", None),
    ("Oct 021, 2008", None),
    ("", None),
    (None, None),
]

RANK_CASES = [("97", 97), ("n/a", 0), ("40000", 0), (None, 0), ("", 0), (" 12", 0), ("97.5", 0), ("-5", -5), ("+7", 7)]


def _names(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    cleaned = df.select("i", F.posexplode_outer(clean_list_column("v")).alias("p", "piece"))
    names = cleaned.select("i", "p", normalize_whitespace("piece").alias("name")).where(is_non_blank("name"))
    got = {i: [] for i in range(len(values))}
    for r in names.orderBy("i", "p").collect():
        got[r["i"]].append(r["name"])
    return got


def test_names(spark):
    got = _names(spark, [v for v, _ in NAME_CASES])
    for i, (_, expected) in enumerate(NAME_CASES):
        assert got[i] == expected, NAME_CASES[i]


def test_urls_are_not_trimmed(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(URL_CASES)], "i int, v string")
    pieces = df.select("i", F.posexplode(clean_list_column("v")).alias("p", "url")).where(is_non_blank("url"))
    for i, (_, expected) in enumerate(URL_CASES):
        assert [r["url"] for r in pieces.where(F.col("i") == i).orderBy("p").collect()] == expected


def test_dates(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(DATE_CASES)], "i int, v string")
    got = {r["i"]: r["d"] for r in df.select("i", parse_date_multi("v").alias("d")).collect()}
    for i, (text, expected) in enumerate(DATE_CASES):
        assert got[i] == expected, text


def test_rank(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(RANK_CASES)], "i int, v string")
    out = df.select("i", rank_value("v").alias("r"))
    assert dict(out.dtypes)["r"] == "smallint"
    got = {r["i"]: r["r"] for r in out.collect()}
    for i, (text, expected) in enumerate(RANK_CASES):
        assert got[i] == expected, text


def test_cast_strict_fails_on_overflow(spark):
    ok = spark.createDataFrame([(1,), (2147483647,), (None,)], "g bigint").select(cast_strict("g", "int").alias("g"))
    assert [r["g"] for r in ok.collect()] == [1, 2147483647, None]
    bad = spark.createDataFrame([(1,), (2147483648,)], "g bigint").select(cast_strict("g", "int", "game_id"))
    with pytest.raises(Exception, match="does not fit"):
        bad.collect()
