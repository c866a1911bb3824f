"""The Spark list cleaner agrees with a plain-Python statement of the same rules
on generated text built from the awkward pieces a store export contains."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from silverloom.functions.text import clean_list_column, is_non_blank, normalize_whitespace

PIECES = [
    "[", "]", "'", '"', "\\r", "\\n", "\\t", "\\x", "\r", "\n", "\t", " ", "  ", "\u00a0", "\u2003", "\u3000",
    "\x1c", "<br>", "<b>", "&amp;lt;br&amp;gt;", "&amp;nbsp;", "&amp;", "&amp;Z;", ";", ",", "[b]", "[/b]",
    "(", ")", "(full audio)", "#lang_", "#lang", "A", "rpg", "RPG", "é", "東京", "🎮",
]

# Characters with the Unicode White_Space property.
WHITE_SPACE = "[\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"


def clean_in_python(text: str) -> list[str]:
    text = text.strip("[]").replace("'", "")
    text = re.sub(r"\\[rnt]", ",", text)
    text = re.sub(r"&amp;lt;.*?&amp;gt;|<.*?>|&amp;[a-z]+;", ",", text).replace(";", ",")
    text = re.sub(r"\(.*?\)", "", re.sub(r"\[/?b\]", "", text))
    return text.replace("#lang_", "").split(",")


def names_in_python(text: str) -> list[str]:
    names = [re.sub(WHITE_SPACE, " ", p.strip(" \r\n\t")) for p in clean_in_python(text)]
    return [n for n in names if n != ""]


texts = st.lists(st.sampled_from(PIECES), min_size=0, max_size=12).map("".join)


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=300, max_size=300))
def test_cleaner_matches_plain_python(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
    pieces = {r["i"]: r["p"] for r in df.select("i", clean_list_column("t").alias("p")).collect()}
    exploded = df.select("i", F.posexplode(clean_list_column("t")).alias("pos", "piece"))
    named = exploded.select("i", "pos", normalize_whitespace("piece").alias("n")).where(is_non_blank("n"))
    names = {i: [] for i in range(len(batch))}
    for r in named.orderBy("i", "pos").collect():
        names[r["i"]].append(r["n"])
    for i, text in enumerate(batch):
        assert pieces[i] == clean_in_python(text), repr(text)
        assert names[i] == names_in_python(text), repr(text)
