"""The grouped catalogue report, kept current from what a merge changed.

The report is stored by name and release date, as counts and sums. These can be taken back,
so a refresh subtracts what the changed games gave before and adds what they give now. The
newest release is the latest date that still has a game. Prices are added up as decimals,
so taking one back leaves no rounding error; an unknown or non-finite price has no part in
the mean.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverloom.plans.gold import MEMBER_LISTS, gold_games
from silverloom.schema import LIST_COLUMN_BY_SOURCE

_KEYS = ("dimension", "name", "release_date")
_SUMS = {"games": "bigint", "priced": "bigint", "price": "decimal(38,10)", "positive": "bigint", "negative": "bigint"}
_PARTS = ", ".join(["dimension string, name string, release_date date", *[f"{c} {t}" for c, t in _SUMS.items()]])


def _added(rows: DataFrame) -> DataFrame:
    sums = rows.groupBy(*_KEYS).agg(*[F.sum(c).cast(t).alias(c) for c, t in _SUMS.items()])
    return sums.where("games <> 0")


def report_parts(gold: DataFrame, sign: int = 1) -> DataFrame:
    """What the games of ``gold`` give to the report, or take from it with ``sign`` -1."""
    price = F.expr("try_cast(price AS decimal(28,10))")
    values = {
        "games": F.lit(1), "priced": price.isNotNull().cast("int"), "price": F.coalesce(price, F.lit(0)),
        "positive": F.coalesce("positive", F.lit(0)), "negative": F.coalesce("negative", F.lit(0)),
    }
    lists = F.array(*[F.struct(F.lit(c).alias("dimension"), F.array_distinct(c).alias("names")) for c in MEMBER_LISTS])
    rows = gold.select("release_date", *[(v * sign).cast(_SUMS[c]).alias(c) for c, v in values.items()], F.explode(lists).alias("of"))
    return _added(rows.select("release_date", *_SUMS, "of.dimension", F.explode("of.names").alias("name")))


def store_report(layer: Mapping[str, DataFrame], path: str) -> None:
    """Write the report of a whole layer to the new folder ``path``."""
    report_parts(gold_games(layer)).write.parquet(path)


def _changed_games(records: DataFrame, before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """Games that ``records`` replaced, and those that had links to unknown members whose
    ids have been given to new names since."""
    changed = records.select(F.col("game_id").cast("long"))
    for column in MEMBER_LISTS:
        spec = LIST_COLUMN_BY_SOURCE[column]
        last = before[spec.dimension].agg(F.max(spec.id_column)).first()[0] or 0
        linked = before[spec.bridge].where(F.col(spec.id_column) > last)
        named = linked.join(after[spec.dimension].select(spec.id_column), spec.id_column, "left_semi")
        changed = changed.unionByName(named.select(F.col("game_id").cast("long")))
    return changed.distinct()


def refresh_report(
    spark: SparkSession, stored: str, records: DataFrame, before: Mapping[str, DataFrame], after: Mapping[str, DataFrame], path: str
) -> None:
    """Write to the new folder ``path`` the report of the layer ``after``, which came from
    ``before`` by merging ``records``. ``stored`` is the report of ``before``; it stays, so
    an interrupted refresh can be repeated into another folder."""
    changed = _changed_games(records, before, after).checkpoint()
    of_games = ["games", "metrics", *[LIST_COLUMN_BY_SOURCE[c].bridge for c in MEMBER_LISTS]]

    def parts(layer: Mapping[str, DataFrame], sign: int) -> DataFrame:
        own = {name: layer[name].join(changed, "game_id", "left_semi") for name in of_games}
        return report_parts(gold_games({**layer, **own}), sign)

    report = spark.read.schema(_PARTS).parquet(stored)
    _added(report.unionByName(parts(before, -1)).unionByName(parts(after, 1))).write.parquet(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """``dimension, name, games, mean_price, newest_release, positive, negative``."""
    mean = F.try_divide(F.sum("price").cast("double"), F.sum("priced"))
    return spark.read.schema(_PARTS).parquet(path).groupBy("dimension", "name").agg(
        F.sum("games").alias("games"), mean.alias("mean_price"), F.max("release_date").alias("newest_release"),
        F.sum("positive").alias("positive"), F.sum("negative").alias("negative"),
    )
