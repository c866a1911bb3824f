"""Playtime quantiles and tag bundles against plain enumerations. Games are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
from collections import defaultdict

import pytest

from silverloom.jobs import live
from silverloom.plans import playtime
from silverloom.plans.bundles import tag_bundles

GOLD = "release_date date, windows boolean, mac boolean, linux boolean, average_playtime_forever int, genres array<string>"


def groups_of(games):
    """The playtimes of every group, each game once."""
    found = defaultdict(list)
    for g in games:
        if (g.average_playtime_forever or 0) > 0:
            day = g.release_date
            quarter = day and day.replace(month=(day.month - 1) // 3 * 3 + 1, day=1)
            platforms = {p for p in playtime.PLATFORMS if g[p]}
            for key in itertools.product({*g.genres, None}, {quarter, None}, {*platforms, None}):
                found[key].append(g.average_playtime_forever)
    return found


def assert_quantiles(rows, games, error):
    expected = groups_of(games)
    assert {(r.genre, r.quarter, r.platform): r.games for r in rows} == {k: len(v) for k, v in expected.items()}
    assert len(rows) == len(expected)
    for r in rows:
        times = expected[r.genre, r.quarter, r.platform]
        for q, value in ((0.5, r.median), (0.9, r.p90)):
            assert value in times
            assert sum(t < value for t in times) <= (q + error) * len(times)
            assert sum(t <= value for t in times) >= (q - error) * len(times)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_of_published_games(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_quantiles(live.playtime_quantiles(spark, data_dir).collect(), live.gold_games(spark, data_dir).collect(), 0)


def test_later_games_are_added_to_the_summaries(spark, scratch):
    dice = random.Random(5)
    games = [
        (dice.choice([None, dt.date(2024, 2, 29), dt.date(2024, 3, 31), dt.date(2025, 12, 1)]), True, dice.random() < 0.5, None,
         int(dice.paretovariate(0.7)) if k % 9 else 0, dice.choice([[], ["RPG"], ["RPG", "rpg", "RPG"]]))
        for k in range(30_000)
    ]
    first, second = (spark.createDataFrame(part, GOLD) for part in (games[:20_000], games[20_000:]))
    playtime.add_games(first, scratch + "/times", "1")
    playtime.add_games(second, scratch + "/times", "2")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        playtime.add_games(second, scratch + "/times", "2")
    rows = playtime.playtime_quantiles(spark, scratch + "/times").collect()
    assert_quantiles(rows, first.unionByName(second).collect(), 0.01)
    playtime.add_games(first.limit(0), scratch + "/none", "1")
    assert playtime.playtime_quantiles(spark, scratch + "/none").count() == 0


def bundles_of(games, one_in):
    """All sets of frequent tags, grown one tag at a time."""
    least = max(2, -(-len(games) // one_in))
    holders = defaultdict(set)
    for k, tags in enumerate(games):
        for tag in tags:
            holders[tag].add(k)
    single = {(t,): h for t, h in holders.items() if len(h) >= least}
    found, level = {}, single
    while level:
        level = {s + t: h & g for s, h in level.items() for t, g in single.items() if t > s[-1:] and len(h & g) >= least}
        found |= level
    result = {}
    for tags, held in found.items():
        chance = 1.0
        for tag in tags:
            chance *= len(holders[tag]) / len(games)
        result[tags] = (len(held), pytest.approx(len(held) / len(games) / chance))
    return result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bundles_of_published_games(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    expected = bundles_of([g.tags for g in live.gold_games(spark, data_dir).collect()], 50)
    rows = live.tag_bundles(spark, data_dir).collect()
    assert expected and {tuple(r.tags): (r.games, r.lift) for r in rows} == expected and len(rows) == len(expected)


def test_limits_of_bundles(spark):
    """Exactly one game in 50 is enough, but never a single game."""
    names = ["Indie", "Z", "a", "Rare"]

    def found(n, tagged):
        links = [(game, names.index(t)) for game, tags in tagged.items() for t in tags]
        layer = {
            "games": spark.range(n).withColumnRenamed("id", "game_id"),
            "tags": spark.createDataFrame(list(enumerate(names)), "tag_id long, name string"),
            "tags_games": spark.createDataFrame(links, "game_id long, tag_id long"),
        }
        return {tuple(r.tags): r.games for r in tag_bundles(layer).collect()}

    seven = {k: ["Indie", "a", "Z"] for k in range(7)} | {8: ["Rare", "Indie"], 900: ["Rare", "Indie"]}
    assert found(350, seven) == dict.fromkeys([("Indie", "a"), ("Indie", "Z"), ("Z", "a"), ("Indie", "Z", "a")], 7)
    assert found(351, seven) == {}
    assert found(10, {1: ["a", "Z"]}) == {} and found(0, {}) == {}


def test_large_bundles_of_repeated_and_odd_rows(spark):
    """Bundles of many tags, with games and links that come twice, nameless and blank tags,
    and links to nothing."""
    dice = random.Random(3)
    names = [None, "", "Ä", "a", "A", "a", *"BCDEFGH"]
    links = [(game, tag) for game in range(60) for tag in range(len(names)) if dice.random() < 0.6]
    games = [*range(50), 7, 7, None]
    layer = {
        "games": spark.createDataFrame([(g,) for g in games], "game_id int"),
        "tags": spark.createDataFrame(list(enumerate(names)), "tag_id int, name string"),
        "tags_games": spark.createDataFrame([*links, *links[:40], (3, 99), (None, 3), (4, None)], "game_id int, tag_id int"),
    }
    held = [{names[t] for game, t in links if game == g} - {None} for g in games]
    expected = bundles_of(held, 5)
    result = tag_bundles(layer, one_in=5)
    rows = result.collect()
    assert {tuple(r.tags): (r.games, r.lift) for r in rows} == expected and len(rows) == len(expected)
    assert max(map(len, expected)) > 3
    # Sets are counted once: reading the result groups no games again.
    assert "ShuffledRDD" not in result.rdd._jrdd.rdd().toDebugString()
