"""Dimensions, bridges and the full-audio flag.

Tokens are ``(game_id, list_column, name)`` triples (see ``tokens.stacked_names``).
A dimension is the distinct names of one list column numbered 1..N in byte
order; a bridge is the distinct ``(game_id, member_id)`` pairs of one column.

Name frequencies are very uneven in a store catalogue (one tag is on almost
every game, one studio on a tenth of them), so the name-to-id lookup never
shuffles a hot name into one task: names whose share of the links is at least
``1 / HOT_SLICES`` are resolved by a broadcast join (there are at most
``HOT_SLICES`` of them, whatever the data size), and only the remaining names,
each holding less than that share, go through a shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverloom.functions.numeric import cast_strict
from silverloom.operators.keys import with_dense_id

HOT_SLICES = 1000


def distinct_tokens(tokens: DataFrame) -> DataFrame:
    """One row per ``(game_id, list_column, name)``; repeats in a list or across
    records of the same game count once."""
    return tokens.select("game_id", "list_column", "name").distinct()


def build_dimensions(tokens: DataFrame, hot_slices: int = HOT_SLICES) -> DataFrame:
    """All dimensions at once from distinct tokens.

    Returns ``list_column, member_id, name, games, hot``: ids restart at 1 per
    list column and follow the names' UTF-8 byte order; ``games`` is the number
    of distinct games linked to the member; ``hot`` marks members holding at
    least ``1 / hot_slices`` of their column's links (see ``skew_safe_lookup``).
    """
    names = tokens.where("list_column IS NOT NULL").groupBy("list_column", "name").agg(F.count(F.lit(1)).alias("games"))
    # One row per list column: a broadcast whose size does not grow with the data.
    totals = names.groupBy(F.col("list_column").alias("__column")).agg(F.sum("games").alias("__links"))
    # With a plain equality Spark would prune the partitions of stored tokens by the totals, and
    # for that count all names twice.
    flagged = names.join(F.broadcast(totals), F.col("list_column").eqNullSafe(F.col("__column"))).select(
        "list_column", "name", "games", (F.col("games") * F.lit(hot_slices) >= F.col("__links")).alias("hot")
    )
    numbered = with_dense_id(flagged, ["name"], "member_id", restart_by=["list_column"])
    return numbered.select("list_column", "member_id", "name", "games", "hot")


def skew_safe_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    *,
    weight: str | None = None,
    hot: str | None = None,
    hot_slices: int = HOT_SLICES,
) -> DataFrame:
    """Inner join ``facts`` to ``dimension`` on ``keys`` without a hot-key task.

    ``dimension`` has one row per key value and either a boolean ``hot`` column
    or a ``weight`` column giving the number of fact rows that carry that key.
    Hot keys -- those holding at least ``1 / hot_slices`` of all fact rows, so at
    most ``hot_slices`` rows -- are joined by broadcast; the others by a shuffle
    join in which no key exceeds that share.
    """
    keys = list(keys)
    if hot is not None:
        is_hot = F.col(hot)
        extra = [hot] + ([weight] if weight else [])
    else:
        total = dimension.agg(F.sum(weight)).scalar()
        is_hot = F.col(weight) * F.lit(hot_slices) >= total
        extra = [weight]
    hot_rows = dimension.where(is_hot).drop(*extra)
    cold_rows = dimension.where(~is_hot).drop(*extra)
    hot_part = facts.join(F.broadcast(hot_rows), keys, "inner")
    cold_facts = facts.join(F.broadcast(hot_rows.select(*keys)), keys, "left_anti")
    cold_part = cold_facts.join(cold_rows, keys, "inner")
    return hot_part.unionByName(cold_part)


def build_bridges(tokens: DataFrame, dimensions: DataFrame) -> DataFrame:
    """``list_column, game_id (int), member_id`` for every distinct pair.

    ``game_id`` is narrowed to 32 bits; a value that does not fit fails the job.
    """
    pairs = skew_safe_lookup(
        tokens.select("game_id", "list_column", "name"),
        dimensions.select("list_column", "name", "member_id", "hot"),
        ["list_column", "name"],
        hot="hot",
    )
    return pairs.select(
        "list_column",
        cast_strict("game_id", "int", "game_id").alias("game_id"),
        "member_id",
    )


def full_audio_pairs(supported: DataFrame, full_audio: DataFrame) -> DataFrame:
    """Left join supported ``(game_id, name)`` pairs with full-audio pairs.

    Both inputs are distinct ``(game_id, name)`` frames; the result keeps every
    supported pair with ``full_audio`` true when the game also lists the name
    with full audio, else NULL. Audio-only names add no row. The join key
    includes the game, so a popular language is spread over many tasks.
    """
    audio = full_audio.select("game_id", "name").distinct().withColumn("full_audio", F.lit(True))
    return supported.select("game_id", "name").join(audio, ["game_id", "name"], "left")


def language_bridge(
    supported: DataFrame, full_audio: DataFrame, languages: DataFrame, *, fill: bool = True
) -> DataFrame:
    """The language bridge with its audio flag: ``game_id (int), language_id, flag``.

    ``supported`` and ``full_audio`` are distinct ``(game_id, name)`` tokens;
    ``languages`` is the language dimension with ``member_id, name, hot``.
    With ``fill`` the flag is ``has_full_audio`` (false when absent); without it,
    the raw left-join column ``full_audio`` (true or NULL).
    """
    flagged = full_audio_pairs(supported, full_audio)
    with_ids = skew_safe_lookup(
        flagged,
        languages.select("name", "member_id", "hot"),
        ["name"],
        hot="hot",
    )
    flag = (
        F.coalesce(F.col("full_audio"), F.lit(False)).alias("has_full_audio")
        if fill
        else F.col("full_audio")
    )
    return with_ids.select(
        cast_strict("game_id", "int", "game_id").alias("game_id"),
        F.col("member_id").alias("language_id"),
        flag,
    )
