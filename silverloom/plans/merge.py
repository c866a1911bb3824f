"""Bringing a published layer up to date with an export, with every published id kept."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverloom.operators.keys import with_dense_id
from silverloom.operators.normalize import distinct_tokens, skew_safe_lookup
from silverloom.operators.tables import build_games, metric_values
from silverloom.operators.tokens import stacked_names
from silverloom.schema import EXPORT_LINE, LIST_COLUMN_BY_SOURCE
from silverloom.sources.layers import LayerConflict, current_version, read_layer, refresh_layer

MERGED_LISTS = ("genres", "developers", "tags")


def _largest(df: DataFrame, id_column: str) -> int:
    return df.agg(F.max(id_column)).first()[0] or 0


def merge_metrics(records: DataFrame, metrics: DataFrame) -> DataFrame:
    """Published games keep their (smallest) metric id; the others get new ones in file
    order."""
    fresh = records.select(EXPORT_LINE, *metric_values())
    ids = metrics.where("game_id IS NOT NULL").groupBy("game_id").agg(F.min("metric_id").alias("metric_id"))
    known = fresh.join(ids, "game_id")
    added = with_dense_id(fresh.join(ids, "game_id", "left_anti"), [EXPORT_LINE], "metric_id", id_type="long")
    added = added.withColumn("metric_id", F.col("metric_id") + _largest(metrics, "metric_id"))
    kept = metrics.join(records.select("game_id"), "game_id", "left_anti").select(*metrics.columns)
    return kept.unionByName(known.unionByName(added).to(metrics.schema))


def merge_members(tokens: DataFrame, members: DataFrame, id_column: str) -> tuple[DataFrame, DataFrame]:
    """The dimension with the new names of ``tokens`` (game_id, name), and the id of
    every name in use (``name``, ``member_id``, ``games``). Of several ids that hold a
    name, the smallest is used."""
    names = tokens.groupBy("name").agg(F.count(F.lit(1)).alias("games"))
    known = members.groupBy("name").agg(F.min(id_column).cast("long").alias("member_id"))
    added = with_dense_id(names.join(known, "name", "left_anti"), ["name"], "member_id", id_type="long")
    added = added.withColumn("member_id", F.col("member_id") + _largest(members, id_column))
    merged = members.unionByName(added.select(F.col("member_id").alias(id_column), "name").to(members.schema))
    return merged, names.join(known, "name").unionByName(added.select("name", "games", "member_id"))


def merge_export(records: DataFrame, layer: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The eight tables of ``layer`` after ``records`` (sound, one per game) replaced
    their games' rows and links. Other games, their links and all members stay."""
    games = layer["games"]
    own = records.select("game_id")
    merged = {
        "games": games.join(own, "game_id", "left_anti").select(*games.columns).unionByName(build_games(records).to(games.schema)),
        "metrics": merge_metrics(records, layer["metrics"]),
    }
    tokens = distinct_tokens(stacked_names(records, MERGED_LISTS))
    for column in MERGED_LISTS:
        spec = LIST_COLUMN_BY_SOURCE[column]
        named = tokens.where(F.col("list_column") == column).select("game_id", "name")
        merged[spec.dimension], ids = merge_members(named, layer[spec.dimension], spec.id_column)
        links = layer[spec.bridge]
        fresh = skew_safe_lookup(named, ids, ["name"], weight="games").select("game_id", F.col("member_id").alias(spec.id_column))
        kept = links.join(own, "game_id", "left_anti").select(*links.columns)
        merged[spec.bridge] = kept.unionByName(fresh.to(links.schema))
    return merged


def publish_merge(
    spark: SparkSession, records: DataFrame, root: str, first: Mapping[str, DataFrame] | None = None, attempts: int = 5
) -> str:
    """Merge ``records`` into the current layer under ``root`` and publish the result;
    returns its run. ``first`` is the layer to start from when none is published yet.

    When another run is published meanwhile, the merge is done again on top of that one,
    so neither is lost. After ``attempts`` the last conflict is raised."""
    for attempt in range(1, attempts + 1):
        version, run_id = current_version(spark, root)
        layer = first if run_id is None else read_layer(spark, root, specs={}, run_id=run_id)
        if layer is None:
            raise FileNotFoundError(f"no committed layer under {root}")
        try:
            return refresh_layer(spark, merge_export(records, layer), root, base=version)
        except LayerConflict:
            if attempt == attempts:
                raise
    raise ValueError("attempts must be 1 or more")


def member_counts(layer: Mapping[str, DataFrame]) -> DataFrame:
    """``dimension, member_id, name, games`` for every member of the merged lists."""
    found = None
    for column in MERGED_LISTS:
        spec = LIST_COLUMN_BY_SOURCE[column]
        linked = layer[spec.bridge].groupBy(spec.id_column).agg(F.countDistinct("game_id").alias("games"))
        rows = layer[spec.dimension].join(linked, spec.id_column, "left").select(
            F.lit(column).alias("dimension"),
            F.col(spec.id_column).cast("long").alias("member_id"),
            "name",
            F.coalesce("games", F.lit(0)).cast("long").alias("games"),
        )
        found = rows if found is None else found.unionByName(rows)
    return found
