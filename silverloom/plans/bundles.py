"""Sets of tags that games often carry together."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverloom.plans.gold import member_names


def _frequent(sets: DataFrame, least: int) -> DataFrame:
    """``tags, games`` of the sets that at least ``least`` games have, counted now and kept."""
    return sets.groupBy("tags").agg(F.count(F.lit(1)).alias("games")).where(F.col("games") >= least).checkpoint()


def _longer(sets: DataFrame) -> DataFrame:
    """Each game's sets with one more of its tags; ``rest`` has the tags that may follow."""
    grown = sets.select("tags", "rest", F.posexplode("rest").alias("place", "tag"))
    return grown.select(
        F.concat("tags", F.array("tag")).alias("tags"),
        F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
    )


def tag_bundles(layer: Mapping[str, DataFrame], one_in: int = 50) -> DataFrame:
    """``tags, games, lift``: every set of two or more tags that at least two games, and at
    least one game in ``one_in``, have together. ``lift`` compares its share of all games
    with what the single tags' shares would give by chance.

    Sets grow by one tag at a time, from frequent ones only and towards more frequent tags,
    so the tag that most games have starts no set. Games are expanded where they are read;
    only the counts of sets are shuffled. The frequent sets are sent to every task: how many
    there are depends on the number of tags of a game, not on the number of games.
    """
    games = layer["games"].select("game_id")
    total = games.count()
    least = max(2, -(-total // one_in))
    tagged = games.join(member_names(layer, "tags"), "game_id").select(F.array_distinct("tags").alias("items")).cache()
    try:
        levels = [_frequent(tagged.select(F.explode("items").alias("tag")).select(F.array("tag").alias("tags")), least)]
        rarest_first = F.transform(F.array_sort(F.collect_list(F.struct("games", "tags"))), lambda s: s["tags"][0])
        known = levels[0].agg(rarest_first.alias("known"))
        # The intersection has the order of its first array, which is the same for all games.
        rest = F.array_intersect("known", "items").alias("rest")
        sets = _longer(tagged.crossJoin(F.broadcast(known)).select(F.array().cast("array<string>").alias("tags"), rest))
        # A frequent set of n + 1 tags has n + 1 frequent subsets of n tags.
        while levels[-1].count() > len(levels):
            sets = _longer(sets)
            levels.append(_frequent(sets, least))
            sets = sets.join(F.broadcast(levels[-1].select("tags")), "tags", "left_semi")
    finally:
        tagged.unpersist()
    found = reduce(DataFrame.unionByName, levels)
    # At most one_in times the mean number of tags of a game.
    single = F.map_from_entries(F.collect_list(F.struct(F.col("tags")[0], F.col("games") / total)))
    shares = found.where(F.size("tags") == 1).agg(single.alias("shares"))
    bundles = found.where(F.size("tags") > 1).select(F.array_sort("tags").alias("tags"), "games")
    chance = F.aggregate("tags", F.lit(1.0), lambda product, tag: product * F.col("shares")[tag])
    return bundles.crossJoin(F.broadcast(shares)).select("tags", "games", (F.col("games") / total / chance).alias("lift"))
