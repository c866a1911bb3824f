"""Typical and heavy playtime by genre, release quarter and platform, from stored summaries.

A batch of games is reduced to one sketch of its playtimes for each genre, quarter and
platform, and stored. Sketches can be merged, so later games are added as a batch of their
own and earlier ones are never read again. A game has several genres and platforms, so
sketches of single genres can't be merged into one of all genres without counting it
twice; "all" is therefore stored like one more genre and one more platform. Each game has
one quarter, so all quarters are merged when the summaries are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PLATFORMS = ("windows", "mac", "linux")
#: Size of a sketch. Ranks are then off by about 0.1% of the games, far less than the 1%
#: that readers may count on; up to this many games, quantiles are exact.
SKETCH_SIZE = 4096

_SUMMARIES = "genre string, quarter date, platform string, playtimes binary, batch string"


def _with_all(names: Column) -> Column:
    """The different names, and NULL for all."""
    return F.array_append(F.array_compact(F.array_distinct(names)), F.lit(None).cast("string"))


def add_games(gold: DataFrame, path: str, batch: str) -> None:
    """Add the summaries of ``gold`` (rows of the gold table) to those under ``path``. A
    ``batch`` that is already there is refused, so no game counts twice by a repeated load.
    Games that nobody has played are left out."""
    played = gold.where("average_playtime_forever > 0").select(
        F.col("average_playtime_forever").cast("long").alias("playtime"),
        F.trunc("release_date", "quarter").alias("quarter"),
        _with_all(F.col("genres")).alias("genres"),
        _with_all(F.array(*[F.when(F.col(p), F.lit(p)) for p in PLATFORMS])).alias("platforms"),
    )
    rows = played.select("playtime", "quarter", F.explode("genres").alias("genre"), "platforms")
    rows = rows.select("playtime", "quarter", "genre", F.explode("platforms").alias("platform"))
    sketches = rows.groupBy("genre", "quarter", "platform").agg(F.kll_sketch_agg_bigint("playtime", SKETCH_SIZE).alias("playtimes"))
    sketches.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/batch={batch}")


def playtime_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """``genre, quarter, platform, games, median, p90`` over all batches under ``path``;
    NULL means all. Games without a release date count only where ``quarter`` is NULL."""
    stored = spark.read.schema(_SUMMARIES).parquet(path)
    by_quarter, overall = stored.where("quarter IS NOT NULL"), stored.withColumn("quarter", F.lit(None).cast("date"))
    merged = by_quarter.unionByName(overall).groupBy("genre", "quarter", "platform").agg(
        F.kll_merge_agg_bigint("playtimes", SKETCH_SIZE).alias("all")
    )
    return merged.select(
        "genre", "quarter", "platform",
        F.kll_sketch_get_n_bigint("all").alias("games"),
        F.kll_sketch_get_quantile_bigint("all", F.lit(0.5)).cast("int").alias("median"),
        F.kll_sketch_get_quantile_bigint("all", F.lit(0.9)).cast("int").alias("p90"),
    )
