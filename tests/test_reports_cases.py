"""Hand-built cases of the reports over a tiny made-up published layer."""

from __future__ import annotations

import datetime as dt

from silverloom.plans import reports

AS_OF = dt.date(2001, 8, 31)
RECENT = dt.date(2001, 8, 1)

GAMES = "game_id bigint, name string, release_date date, price double, windows boolean, mac boolean, linux boolean"
METRICS = (
    "metric_id bigint, game_id bigint, user_score smallint, positive int, negative int, "
    "average_playtime_forever int, median_playtime_forever int"
)


def layer(spark, games, metrics, genres=(), game_genre=(), developers=(), game_developer=(), tags=(), tags_games=()):
    return {
        "games": spark.createDataFrame(games, GAMES),
        "metrics": spark.createDataFrame(metrics, METRICS),
        "genres": spark.createDataFrame(list(genres), "genre_id bigint, name string"),
        "game_genre": spark.createDataFrame(list(game_genre), "game_id bigint, genre_id bigint"),
        "developers": spark.createDataFrame(list(developers), "developer_id bigint, name string"),
        "game_developer": spark.createDataFrame(list(game_developer), "game_id bigint, developer_id bigint"),
        "tags": spark.createDataFrame(list(tags), "tag_id bigint, name string"),
        "tags_games": spark.createDataFrame(list(tags_games), "game_id bigint, tag_id bigint"),
    }


def game(i, released=RECENT, price=10.0, platforms=(True, True, True)):
    return (i, f"Game {i}", released, price, *platforms)


def metric(i, pos=0, neg=0, score=0, avg=0, median=0):
    return (i, i, score, pos, neg, avg, median)


def test_recent_cutoff_clamps_to_month_end(spark):
    t = layer(spark, [game(1, dt.date(2001, 2, 28)), game(2, dt.date(2001, 2, 27)), game(3, dt.date(2030, 1, 1))], [])
    got = {r["game_id"] for r in reports.filter_recent_months(t, months=6, as_of=AS_OF).collect()}
    assert got == {1, 3}


def test_acclaimed_thresholds_without_division_error(spark):
    t = layer(
        spark,
        [game(i) for i in range(1, 6)],
        [metric(1, 8000, 2000), metric(2, 7999, 2001), metric(3, 9999, 0), metric(4, 0, 0), metric(5, 8000, 2000)],
        genres=[(1, "RPG"), (2, "rpg")],
        game_genre=[(1, 1), (2, 1), (3, 1), (4, 1), (5, 2)],
    )
    rows = reports.acclaimed_in_genre(t, as_of=AS_OF).collect()
    assert [(r["name"], r["percentual_positivo"]) for r in rows] == [("Game 1", 80.0)]


def test_cross_platform_price_and_playtime_edges(spark):
    t = layer(
        spark,
        [game(1, price=20.0), game(2, price=0.0), game(3, price=20.01), game(4, price=20.0), game(5, price=5.0, platforms=(True, False, True))],
        [metric(1, avg=120), metric(2, avg=120), metric(3, avg=120), metric(4, avg=119), metric(5, avg=500)],
    )
    assert sorted(r["name"] for r in reports.cross_platform_value(t).collect()) == ["Game 1", "Game 2"]


def test_prolific_developers_counts_shared_games_per_developer(spark):
    games = [game(i) for i in range(1, 11)]
    metrics = [metric(i, score=i) for i in range(1, 11)]
    # Studio A has games 1-5, studio B games 5-10 (game 5 shared).
    links = [(i, 1) for i in range(1, 6)] + [(i, 2) for i in range(5, 11)]
    t = layer(spark, games, metrics, developers=[(1, "A"), (2, "B")], game_developer=links)
    rows = reports.prolific_developers(t, as_of=AS_OF).collect()
    assert [(r["developer"], r["total_jogos"], r["media_score"]) for r in rows] == [("B", 6, 7.5)]


def test_top_genres_total_counts_games_without_genre(spark):
    games = [game(1), game(2), game(3)]
    metrics = [metric(i, median=241) for i in (1, 2, 3)]
    t = layer(spark, games, metrics, genres=[(1, "Action"), (2, "RPG")], game_genre=[(1, 1), (1, 2), (2, 2)])
    rows = reports.top_genres_engaged(t, as_of=AS_OF).collect()
    assert sorted((r["total_jogos"], r["genero"], r["frequencia"]) for r in rows) == [(3, "Action", 1), (3, "RPG", 2)]


def test_top_genres_empty_for_free_games_or_exact_threshold(spark):
    games = [game(1, price=0.0), game(2)]
    metrics = [metric(1, median=500), metric(2, median=240)]
    t = layer(spark, games, metrics, genres=[(1, "Action")], game_genre=[(1, 1), (2, 1)])
    assert reports.top_genres_engaged(t, as_of=AS_OF).count() == 0
    assert [r["total_jogos"] for r in reports.count_global(t, as_of=AS_OF).collect()] == [0]


def test_top_tag_puts_unreviewed_games_last(spark):
    # 100 unreviewed games tagged A, 100 reviewed games tagged B.
    games = [game(i) for i in range(1, 201)]
    metrics = [metric(i) for i in range(1, 101)] + [metric(i, 10, 1) for i in range(101, 201)]
    links = [(i, 1) for i in range(1, 101)] + [(i, 2) for i in range(101, 201)]
    t = layer(spark, games, metrics, tags=[(1, "A"), (2, "B")], tags_games=links)
    assert [tuple(r) for r in reports.top_tag_best_rated(t, as_of=AS_OF).collect()] == [("B", 100)]
    assert [tuple(r) for r in reports.top_tag_best_rated(t, as_of=AS_OF, nulls_first=True).collect()] == [("A", 100)]


def test_sort_rows_positions(spark):
    t = layer(spark, [], [], genres=[(1, "b"), (2, "Z"), (3, "a")], game_genre=[(1, 1), (2, 1), (1, 2), (2, 3), (3, 3)])
    got = [tuple(r) for r in reports.sort_rows(t).collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "Z", 1)]


def test_price_bands_edges(spark):
    prices = [None, 0.0, 5.0, 5.01, 40.0, 40.01]
    t = layer(spark, [game(i, price=p) for i, p in enumerate(prices, 1)], [metric(i, 3, 1) for i in range(1, 7)])
    got = {r["price_band"]: r["games"] for r in reports.price_bands(t).collect()}
    assert got == {None: 1, "free": 1, "up to 5": 1, "up to 10": 1, "up to 40": 1, "over 40": 1}


def test_platform_sets(spark):
    sets = [(True, True, True), (True, False, False), (False, False, False), (None, True, None)]
    t = layer(spark, [game(i, platforms=p) for i, p in enumerate(sets, 1)], [metric(i) for i in range(1, 5)])
    got = {r["platforms"]: r["games"] for r in reports.platform_mix(t).collect()}
    assert got == {"windows+mac+linux": 1, "windows": 1, "none": 1, "mac": 1}
    assert all(r["mean_ratio"] is None for r in reports.platform_mix(t).collect())
