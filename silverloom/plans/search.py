"""Ranked search in game descriptions over an index of postings.

The index has one row for each word of each document: how often it occurs there and how
long the document is. Rows are stored by groups of words and sorted by word, so a query
reads its own words' rows only, and a word that most games use fills many files instead of
one task. A document's score is the sum of its words' BM25 weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: How soon further occurrences of a word stop to count, and how much length matters.
SATURATION, LENGTH_PART = 1.2, 0.75
#: Groups of words that the index is stored by.
GROUPS = 64

_POSTINGS = "word string, game_id long, times long, length long, word_group int"


def words(text: str) -> Column:
    """Lower-cased runs of letters and digits; markup counts as a space."""
    plain = F.regexp_replace(text, "<[^>]*>", " ")
    return F.transform(F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def _group(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(GROUPS)).cast("int")


def build_index(games: DataFrame, path: str) -> None:
    """Write the index of ``about_the_game`` to the new folder ``path``. ``game_id`` must
    be unique; games without words are no documents."""
    documents = games.select("game_id", words("about_the_game").alias("words")).select(
        "game_id", F.size("words").cast("long").alias("length"), F.explode("words").alias("word")
    )
    postings = documents.groupBy("word", "game_id").agg(F.count(F.lit(1)).alias("times"), F.first("length").alias("length"))
    spread = postings.withColumn("word_group", _group(F.col("word"))).repartitionByRange("word_group", "word", "game_id")
    spread.sortWithinPartitions("word_group", "word", "game_id").write.partitionBy("word_group").parquet(f"{path}/postings")
    whole = postings.sparkSession.read.schema(_POSTINGS).parquet(f"{path}/postings").groupBy("game_id").agg(F.first("length").alias("length"))
    whole.agg(F.count(F.lit(1)).alias("documents"), F.avg("length").alias("mean_length")).write.parquet(f"{path}/totals")


def search(spark: SparkSession, path: str, queries: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` best documents of each query: ``query, position, game_id, score``. Equal
    scores go by game_id."""
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    asked = [(r["query"], w) for r in asked.select("query", F.array_distinct(words("query")).alias("words")).collect() for w in r["words"]]
    terms = spark.createDataFrame(asked, "query string, word string").withColumn("word_group", _group(F.col("word")))
    groups = [r["word_group"] for r in terms.select("word_group").distinct().collect()]
    own = spark.read.schema(_POSTINGS).parquet(f"{path}/postings").where(
        F.col("word_group").isin(groups) & F.col("word").isin(sorted({w for _, w in asked}))
    )
    totals = spark.read.schema("documents long, mean_length double").parquet(f"{path}/totals").first()
    n, mean = totals["documents"], totals["mean_length"] or 1.0
    # One row for each word asked for.
    known = terms.drop("word_group").join(own.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "word")
    rarity = F.log(1 + (n - F.col("n") + 0.5) / (F.col("n") + 0.5))
    length = SATURATION * (1 - LENGTH_PART + LENGTH_PART * F.col("length") / mean)
    weight = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + length)
    parts = own.join(F.broadcast(known), "word").groupBy("query", "game_id").agg(F.sort_array(F.collect_list(weight)).alias("parts"))
    # Added in a fixed order, so that equal documents have equal scores.
    scored = parts.select("query", "game_id", F.aggregate("parts", F.lit(0.0), lambda a, b: a + b).alias("score"))
    position = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "game_id"))
    return scored.withColumn("position", position).where(F.col("position") <= k).select("query", "position", "game_id", "score")
