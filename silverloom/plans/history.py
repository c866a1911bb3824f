"""Every version of every game's record across loads.

The catalogue passes through numbered states. The version store of ``sources.layers``
holds one run for each of them, with two tables:

    open     the games of that state and the state since which each is unchanged
    ended    versions that were last seen in the state before

Adding a state reads only the newest ``open``. Ended versions are never written again, so
a load costs as much as the catalogue is large, however long its history is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverloom.operators.profile import record_fingerprint
from silverloom.operators.tables import build_games
from silverloom.schema import EXPORT_LINE, GAMES_BUILD_COLUMNS
from silverloom.sources.layers import all_runs, commit_run, current_version, read_run, run_dir, write_run
from silverloom.sources.storage import new_run_id

_PRINT = "__fingerprint"


def latest_games(export: DataFrame) -> DataFrame:
    """The games row of each game's last record in file order. Whole records are only
    compared by their line before one of them is kept."""
    lines = export.where("game_id IS NOT NULL").groupBy(F.col("game_id").alias("__game")).agg(F.max(EXPORT_LINE).alias("__last"))
    # No line is above the last, so this keeps the last alone. The game is the only key of
    # the join, and joins on it that follow find the records where they need them.
    is_last = (F.col("game_id") == F.col("__game")) & (F.col(EXPORT_LINE) >= F.col("__last"))
    return build_games(export.join(lines, is_last, "left_semi"))


def with_first_state(rows: DataFrame, before: DataFrame, state: int) -> DataFrame:
    """Fingerprinted games with the state since which each is unchanged, given the open
    versions of the state ``before``."""
    known = before.select(F.col("game_id").alias("__game"), F.col(_PRINT).alias("__known"), "first_state")
    # Equal fingerprints, written as a range so that the game is the only key here too:
    # the records of ``latest_games`` are then not shuffled again.
    unchanged = (F.col("game_id") == F.col("__game")) & F.col(_PRINT).between(F.col("__known"), F.col("__known"))
    since = rows.join(known, unchanged, "left").drop("__game", "__known")
    return since.withColumn("first_state", F.coalesce("first_state", F.lit(state)))


def add_state(spark: SparkSession, root: str, games: DataFrame, state: int) -> None:
    """Add the catalogue ``games`` (one row per game_id, none of them NULL) as ``state``
    to the history under ``root``. States are numbered from 1 and added in order; one that
    the history already has is left as it is, so a load can be repeated."""
    version, run_id = current_version(spark, root)
    if state <= version:
        return
    if state > version + 1:
        raise ValueError(f"state {state} can't follow state {version}")
    rows = games.select(*GAMES_BUILD_COLUMNS)
    rows = rows.withColumn(_PRINT, record_fingerprint(GAMES_BUILD_COLUMNS, dict(rows.dtypes)))
    new_id = new_run_id()
    if run_id is None:
        opened = rows.withColumn("first_state", F.lit(state))
        ended = opened.withColumn("last_state", F.lit(state)).limit(0)
        write_run({"open": opened, "ended": ended}, root, new_id)
    else:
        before = read_run(spark, root, run_id, ["open"])["open"]
        write_run({"open": with_first_state(rows, before, state)}, root, new_id)
        # What ended is found from the written fingerprints; the games aren't built again.
        same = ["game_id", _PRINT]
        now = read_run(spark, root, new_id, ["open"])["open"].select(*same)
        write_run({"ended": before.join(now, same, "left_anti").withColumn("last_state", F.lit(state - 1))}, root, new_id)
    commit_run(spark, root, new_id, ["open", "ended"], version)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The columns of games with ``first_state`` and ``last_state``: one row per game and
    unbroken run of states in which it is present and unchanged."""
    runs = all_runs(spark, root)
    if not runs:
        raise FileNotFoundError(f"no history under {root}")
    newest = read_run(spark, root, runs[-1], ["open"])["open"].withColumn("last_state", F.lit(len(runs)))
    ended = spark.read.schema(newest.schema).parquet(*[f"{run_dir(root, r)}/ended" for r in runs])
    return newest.unionByName(ended).select(*GAMES_BUILD_COLUMNS, "first_state", "last_state")
