"""Ranked search against plain statements. Descriptions are made up for the tests."""

from __future__ import annotations

import os

import pytest

from silverloom.jobs import live
from silverloom.plans.search import build_index, search
from tests.helpers import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(live.catalogue_search(spark, data_dir), *duckdb_rows(data_dir, live.CATALOGUE_SEARCH_SQL))


def test_ties_odd_texts_and_unknown_words(spark, scratch):
    texts = ["Cozy<br>FARM life", "cozy farm life", None, "", "<b>cozy</b>-cozy ÉTÉ", "<farm> only markup", "x" * 5000 + " farm"]
    games = spark.createDataFrame(list(enumerate(texts)), "game_id long, about_the_game string")
    build_index(games, scratch + "/index")
    found = search(spark, scratch + "/index", ["cozy farm", "été", "nothing here", "", "cozy farm"], k=3).collect()
    places = sorted((r.query, r.position, r.game_id) for r in found)
    assert places == [("cozy farm", 1, 0), ("cozy farm", 2, 1), ("cozy farm", 3, 4), ("été", 1, 4)]
    build_index(games.limit(0), scratch + "/empty")
    assert search(spark, scratch + "/empty", ["cozy"]).count() == 0


def test_a_query_reads_its_own_words_only(spark, scratch):
    games = spark.createDataFrame([(1, "cozy farm")], "game_id long, about_the_game string")
    build_index(games, scratch + "/index")
    plan = search(spark, scratch + "/index", ["cozy"])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(word_group" in plan or "PartitionFilters: [(word_group" in plan
    assert "EqualTo(word,cozy)" in plan
