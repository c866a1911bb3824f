"""The gold table: one wide row per published game, so that reports need no joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverloom.operators.normalize import skew_safe_lookup
from silverloom.schema import LIST_COLUMN_BY_SOURCE
from silverloom.sources.layers import read_layer, refresh_layer

GAME_COLUMNS = ("game_id", "name", "release_date", "price", "windows", "mac", "linux")
METRIC_COLUMNS = ("positive", "negative", "user_score", "average_playtime_forever", "median_playtime_forever")
MEMBER_LISTS = ("genres", "developers", "tags")


def member_names(layer: Mapping[str, DataFrame], column: str) -> DataFrame:
    """Per game, the sorted names of its members: one entry per link whose member
    exists. Members with many links are looked up by broadcast."""
    spec = LIST_COLUMN_BY_SOURCE[column]
    links = layer[spec.bridge].select("game_id", spec.id_column)
    weights = links.groupBy(spec.id_column).agg(F.count(F.lit(1)).alias("links"))
    members = layer[spec.dimension].select(spec.id_column, "name").join(weights, spec.id_column)
    named = skew_safe_lookup(links, members, [spec.id_column], weight="links")
    return named.groupBy("game_id").agg(F.sort_array(F.collect_list("name")).alias(column))


def gold_games(layer: Mapping[str, DataFrame], lists: Sequence[str] = MEMBER_LISTS) -> DataFrame:
    """Each published game with its metrics (of the smallest metric id, where several
    rows hold the game) and the names of its genres, developers and tags. Games without
    metrics have NULLs there; games without links have empty lists. ``lists`` names the
    lists to look up."""
    first = F.min_by(F.struct(*METRIC_COLUMNS), "metric_id").alias("first")
    metrics = layer["metrics"].groupBy("game_id").agg(first).select("game_id", "first.*")
    wide = layer["games"].select(*GAME_COLUMNS).join(metrics, "game_id", "left")
    for column in lists:
        wide = wide.join(member_names(layer, column), "game_id", "left")
    members = [F.coalesce(c, F.array().cast("array<string>")).alias(c) for c in lists]
    return wide.select(*GAME_COLUMNS, *METRIC_COLUMNS, *members)


def publish_gold(spark: SparkSession, layer: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Write the gold table under ``target`` and read it back. A rerun replaces it whole;
    readers see the earlier one until the new one is complete."""
    refresh_layer(spark, {"gold_games": gold_games(layer)}, target)
    return read_layer(spark, target, specs={})["gold_games"]
