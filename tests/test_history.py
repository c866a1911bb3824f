"""The history of the catalogue across loads. Records are made up for the tests."""

from __future__ import annotations

import os

import pytest

from silverloom.jobs import export
from silverloom.plans import history
from silverloom.plans.history import add_state, latest_games, read_history
from silverloom.sources import layers
from silverloom.sources.layers import current_version, write_run
from tests.helpers import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(export.catalogue_history(spark, data_dir), *duckdb_rows(data_dir, export.CATALOGUE_HISTORY_SQL))


def test_gaps_returning_versions_and_repeated_loads(spark, small_dir, scratch):
    schema = latest_games(spark.read.parquet(small_dir + "/next_export.parquet")).schema

    def state(names):
        rows = [{"game_id": game, "name": name} for game, name in names.items()]
        return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)

    states = [{1: "a", 2: "x", 3: None}, {1: "b", 3: None}, {1: "a", 2: "x", 3: None}, {}, {3: None}]
    for number, names in enumerate(states, start=1):
        add_state(spark, scratch, state(names), number)
        add_state(spark, scratch, state({9: "not added again"}), number)
    assert current_version(spark, scratch)[0] == 5
    found = sorted((r.game_id, r.first_state, r.last_state, r.name) for r in read_history(spark, scratch).collect())
    assert found == [(1, 1, 1, "a"), (1, 2, 2, "b"), (1, 3, 3, "a"), (2, 1, 1, "x"), (2, 3, 3, "x"), (3, 1, 3, None), (3, 5, 5, None)]
    with pytest.raises(ValueError):
        add_state(spark, scratch, state({}), 7)


def test_each_export_is_shuffled_once_for_a_state(spark, small_dir, scratch, monkeypatch):
    exports = [latest_games(spark.read.parquet(f"{small_dir}/{name}.parquet")) for name in ("next_export", "game_export")]
    plans = []

    def write(tables, *args):
        plans.extend(df._jdf.queryExecution().executedPlan().toString() for name, df in tables.items() if name == "open")
        return write_run(tables, *args)

    for module in (history, layers):
        monkeypatch.setattr(module, "write_run", write, raising=False)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    earlier = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        for state, games in enumerate(exports, start=1):
            add_state(spark, scratch, games, state)
    finally:
        for key, value in earlier.items():
            spark.conf.set(key, value)
    # The export, the last line of each game, and the fingerprints of the state before.
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [2, 3]
