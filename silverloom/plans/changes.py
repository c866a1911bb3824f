"""What a load would change: the export compared with the published games.

Each game's last export record in file order is built into its games row and
compared with the published row. Both sides are reduced to ``(game_id,
fingerprint)`` before the join, so long descriptions never cross the network;
the join is on the game id, which is unique per side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverloom.operators.profile import record_fingerprint
from silverloom.operators.tables import build_games
from silverloom.schema import EXPORT_LINE, GAMES_BUILD_COLUMNS

NEW, CHANGED, UNCHANGED, GONE = "new", "changed", "unchanged", "gone"


def export_changes(export: DataFrame, live_games: DataFrame) -> DataFrame:
    """``game_id, status``: ``new`` (only in the export), ``gone`` (only
    published), ``changed`` or ``unchanged`` (the latest record's games row
    against the published one, values compared exactly, NULL equal to NULL)."""
    built = build_games(export, keep=(EXPORT_LINE,))
    build_types = dict(built.dtypes)
    fingerprint = record_fingerprint(list(GAMES_BUILD_COLUMNS), build_types)
    incoming = (
        built.select("game_id", EXPORT_LINE, fingerprint.alias("fp"))
        .groupBy("game_id")
        .agg(F.max_by("fp", EXPORT_LINE).alias("new_fp"))
    )
    published = live_games.select(
        *[F.col(c).cast(build_types[c]).alias(c) for c in GAMES_BUILD_COLUMNS]
    ).select("game_id", fingerprint.alias("old_fp"))
    status = (
        F.when(F.col("old_fp").isNull(), F.lit(NEW))
        .when(F.col("new_fp").isNull(), F.lit(GONE))
        .when(F.col("new_fp") == F.col("old_fp"), F.lit(UNCHANGED))
        .otherwise(F.lit(CHANGED))
    )
    return incoming.join(published, "game_id", "full_outer").select("game_id", status.alias("status"))


def release_calendar(games: DataFrame) -> DataFrame:
    """Releases per calendar month: ``release_month`` (its first day),
    ``games``, ``free_games`` and ``mean_price``. Games without a date form one
    NULL month."""
    return games.groupBy(F.trunc("release_date", "month").alias("release_month")).agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("price") == F.lit(0.0)).alias("free_games"),
        F.avg("price").alias("mean_price"),
    )
