"""Catalogue reports over a published layer.

Every report takes the layer as a mapping of silver table name to DataFrame
(``games``, ``metrics``, ``genres``, ``game_genre``, ``developers``,
``game_developer``, ``tags``, ``tags_games``) plus keyword parameters whose
defaults are the reports' standard settings. Dated reports take ``as_of``
(default: today) and keep releases from ``months`` calendar months before it,
with no upper bound.

Grouped counts are computed per member id before the dimension join, so a
member linked to a large share of the games (one studio, one tag) is combined
map-side and never lands whole in one task; the dimension join then sees one row
per id. Small fixed vocabularies (genres, tags) are joined as Catalyst sees fit
from their file sizes; nothing that grows with the data is forced to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverloom.functions.dates import released_since
from silverloom.functions.numeric import percent_of_total, safe_ratio, total_reviews
from silverloom.operators.keys import with_dense_id

Tables = Mapping[str, DataFrame]


def _score_order(score: Column, nulls_first: bool) -> Column:
    return score.desc_nulls_first() if nulls_first else score.desc_nulls_last()


# --- joins and filters -------------------------------------------------------


def join_one_to_one(t: Tables) -> DataFrame:
    """Games joined to their metrics: game_id, name, release_date, positive, negative."""
    games = t["games"].select("game_id", "name", "release_date")
    return games.join(t["metrics"].select("game_id", "positive", "negative"), "game_id", "inner")


def join_through_bridge(t: Tables) -> DataFrame:
    """One row per game-genre link whose game and genre exist."""
    links = t["game_genre"].join(t["genres"].select("genre_id", F.col("name").alias("genre")), "genre_id")
    return t["games"].select("game_id", "name").join(links, "game_id").select("game_id", "name", "genre_id", "genre")


def _all_platforms_within(max_price: float) -> Column:
    on_all = (F.col("windows") == F.lit(True)) & (F.col("mac") == F.lit(True)) & (F.col("linux") == F.lit(True))
    return on_all & (F.col("price") <= F.lit(max_price))


def filter_conjunctive(t: Tables, *, max_price: float = 20) -> DataFrame:
    """Games on all three platforms with price at most ``max_price`` (free included)."""
    return t["games"].where(_all_platforms_within(max_price)).select("game_id", "name", "price")


def filter_recent_months(t: Tables, *, months: int = 6, as_of=None) -> DataFrame:
    """Games released from ``months`` calendar months before ``as_of`` onward."""
    return t["games"].where(released_since("release_date", as_of, months)).select("game_id", "release_date")


# --- the five reports ----------------------------------------------------------


def acclaimed_in_genre(
    t: Tables,
    *,
    genre: str = "RPG",
    months: int = 6,
    as_of=None,
    min_reviews: int = 10000,
    min_percent: float = 80,
) -> DataFrame:
    """Recent games of one genre (exact, case-sensitive name) with at least
    ``min_reviews`` reviews and at least ``min_percent`` % of them positive."""
    games = t["games"].where(released_since("release_date", as_of, months)).select("game_id", "name", "release_date")
    metrics = (
        t["metrics"]
        .select("game_id", "positive", "negative", percent_of_total().alias("percentual_positivo"))
        .where((total_reviews() >= F.lit(min_reviews)) & (F.col("percentual_positivo") >= F.lit(float(min_percent))))
    )
    wanted = t["genres"].where(F.col("name") == F.lit(genre)).select("genre_id")
    in_genre = t["game_genre"].join(wanted, "genre_id").select("game_id")
    return (
        games.join(metrics, "game_id")
        .join(in_genre, "game_id")
        .select("name", "release_date", "positive", "negative", "percentual_positivo")
    )


def cross_platform_value(t: Tables, *, max_price: float = 20, min_playtime: int = 120) -> DataFrame:
    """Games on Windows, Mac and Linux costing at most ``max_price`` with an
    all-time average playtime of at least ``min_playtime`` minutes."""
    games = t["games"].where(_all_platforms_within(max_price)).select(
        "game_id", "name", "price", "windows", "mac", "linux"
    )
    metrics = t["metrics"].where(F.col("average_playtime_forever") >= F.lit(min_playtime)).select(
        "game_id", "average_playtime_forever"
    )
    return games.join(metrics, "game_id").select(
        "name", "price", "windows", "mac", "linux", "average_playtime_forever"
    )


def _developer_totals(t: Tables, games: DataFrame) -> DataFrame:
    """Per developer name: joined rows and the sum and count of user_score,
    over ``games`` (game_id, user_score) linked through game_developer."""
    per_id = (
        games.join(t["game_developer"].select("game_id", "developer_id"), "game_id")
        .groupBy("developer_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("user_score").alias("score_sum"),
            F.count("user_score").alias("score_n"),
        )
    )
    named = per_id.join(t["developers"].select("developer_id", "name"), "developer_id")
    return named.groupBy(F.col("name").alias("developer")).agg(
        F.sum("rows").alias("rows"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("score_n").alias("score_n"),
    )


def _mean(sum_col: str, n_col: str) -> Column:
    return F.try_divide(F.col(sum_col).cast("double"), F.col(n_col).cast("double"))


def prolific_developers(t: Tables, *, months: int = 12, as_of=None, min_games: int = 5) -> DataFrame:
    """Developers with more than ``min_games`` recent joined releases, by mean
    user score descending (ties by name). A game shared by several developers
    counts for each; ids with the same name form one group."""
    recent = t["games"].where(released_since("release_date", as_of, months)).select("game_id")
    scored = recent.join(t["metrics"].select("game_id", "user_score"), "game_id")
    totals = _developer_totals(t, scored).where(F.col("rows") > F.lit(min_games))
    return totals.select(
        "developer",
        F.col("rows").cast("long").alias("total_jogos"),
        _mean("score_sum", "score_n").alias("media_score"),
    ).orderBy(F.col("media_score").desc_nulls_last(), F.col("developer").asc())


def engaged_games(t: Tables, *, months: int = 3, as_of=None, min_median: int = 240) -> DataFrame:
    """Recent paid games whose all-time median playtime exceeds ``min_median``."""
    games = t["games"].where((F.col("price") > F.lit(0)) & released_since("release_date", as_of, months)).select("game_id")
    metrics = t["metrics"].where(F.col("median_playtime_forever") > F.lit(min_median)).select("game_id")
    return games.join(metrics, "game_id")


def count_global(t: Tables, *, months: int = 3, as_of=None, min_median: int = 240) -> DataFrame:
    """Exactly one row: the number of engaged games."""
    return engaged_games(t, months=months, as_of=as_of, min_median=min_median).agg(
        F.count(F.lit(1)).cast("long").alias("total_jogos")
    )


def _counts_by_name(links: DataFrame, id_col: str, dimension: DataFrame, out_name: str, out_count: str) -> DataFrame:
    """Rows of ``links`` counted per id, then per dimension name."""
    per_id = links.groupBy(id_col).agg(F.count(F.lit(1)).alias("__n"))
    return (
        per_id.join(dimension.select(id_col, "name"), id_col)
        .groupBy(F.col("name").alias(out_name))
        .agg(F.sum("__n").cast("long").alias(out_count))
    )


def top_genres_engaged(
    t: Tables, *, months: int = 3, as_of=None, min_median: int = 240, k: int = 5
) -> DataFrame:
    """The number of engaged games (counted before the genre join, so games
    without a genre count) and the ``k`` genres most frequent among them."""
    engaged = engaged_games(t, months=months, as_of=as_of, min_median=min_median)
    total = engaged.agg(F.count(F.lit(1)).cast("long")).scalar()
    links = engaged.join(t["game_genre"].select("game_id", "genre_id"), "game_id")
    freq = _counts_by_name(links, "genre_id", t["genres"], "genero", "frequencia")
    top = freq.orderBy(F.col("frequencia").desc(), F.col("genero").asc()).limit(k)
    return top.select(total.alias("total_jogos"), "genero", "frequencia")


def best_rated(t: Tables, *, months: int = 6, as_of=None, k: int = 100, nulls_first: bool = False) -> DataFrame:
    """The ``k`` recent games with the best positive ratio (ties by game_id)."""
    recent = t["games"].where(released_since("release_date", as_of, months)).select("game_id")
    scored = recent.join(t["metrics"].select("game_id", "positive", "negative"), "game_id").select(
        "game_id", safe_ratio().alias("score")
    )
    return scored.orderBy(_score_order(F.col("score"), nulls_first), F.col("game_id").asc_nulls_last()).limit(k)


def top_tag_best_rated(
    t: Tables, *, months: int = 6, as_of=None, k: int = 100, nulls_first: bool = False
) -> DataFrame:
    """The most frequent tag among the ``k`` best-rated recent games (ties by
    tag name); untagged games keep their place among the ``k``."""
    chosen = best_rated(t, months=months, as_of=as_of, k=k, nulls_first=nulls_first).select("game_id")
    links = chosen.join(t["tags_games"].select("game_id", "tag_id"), "game_id")
    freq = _counts_by_name(links, "tag_id", t["tags"], "tag", "frequencia")
    return freq.orderBy(F.col("frequencia").desc(), F.col("tag").asc()).limit(1)


REPORTS = {
    "acclaimed_in_genre": acclaimed_in_genre,
    "cross_platform_value": cross_platform_value,
    "prolific_developers": prolific_developers,
    "top_genres_engaged": top_genres_engaged,
    "top_tag_best_rated": top_tag_best_rated,
}
DATED_REPORTS = {"acclaimed_in_genre", "prolific_developers", "top_genres_engaged", "top_tag_best_rated"}


# --- grouped building blocks ----------------------------------------------------


def count_grouped(t: Tables) -> DataFrame:
    """Genre links per (genre name, release year), for links whose game exists."""
    years = t["games"].select("game_id", F.year("release_date").alias("release_year"))
    per_id = (
        years.join(t["game_genre"].select("game_id", "genre_id"), "game_id")
        .groupBy("genre_id", "release_year")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    return (
        per_id.join(t["genres"].select("genre_id", "name"), "genre_id")
        .groupBy(F.col("name").alias("genre"), "release_year")
        .agg(F.sum("__n").cast("long").alias("games"))
    )


def avg_grouped(t: Tables) -> DataFrame:
    """Mean user score per developer name over all joined games."""
    scored = t["games"].select("game_id").join(t["metrics"].select("game_id", "user_score"), "game_id")
    return _developer_totals(t, scored).select("developer", _mean("score_sum", "score_n").alias("media_score"))


def having_filter(t: Tables, *, min_games: int = 5) -> DataFrame:
    """Developer names with more than ``min_games`` links."""
    counts = _counts_by_name(t["game_developer"], "developer_id", t["developers"], "developer", "games")
    return counts.where(F.col("games") > F.lit(min_games))


def join_cross_total(t: Tables) -> DataFrame:
    """Links per genre name (to existing games) with the total number of games
    attached to every row as a scalar, not a cross join."""
    total = t["games"].agg(F.count(F.lit(1)).cast("long")).scalar()
    links = t["game_genre"].join(t["games"].select("game_id"), "game_id", "left_semi")
    counts = _counts_by_name(links, "genre_id", t["genres"], "genre", "games")
    return counts.select("genre", "games", total.alias("total_games"))


def distinct_values(t: Tables) -> DataFrame:
    """Distinct developer names."""
    return t["developers"].select("name").distinct()


def key_by_sorted_value(t: Tables) -> DataFrame:
    """Distinct developer names numbered 1..N in byte order."""
    return with_dense_id(distinct_values(t), ["name"], "name_id").select("name", "name_id")


def sort_rows(t: Tables) -> DataFrame:
    """Genre names by link count descending (ties by name), with their position."""
    counts = _counts_by_name(t["game_genre"], "genre_id", t["genres"], "genre", "games")
    ranked = with_dense_id(counts, [F.col("games").desc(), F.col("genre").asc()], "position")
    return ranked.select("position", "genre", "games").orderBy("position")


def top_k_groups(t: Tables, *, k: int = 5) -> DataFrame:
    """The ``k`` tag names with the most links (ties by name)."""
    counts = _counts_by_name(t["tags_games"], "tag_id", t["tags"], "tag", "games")
    return counts.orderBy(F.col("games").desc(), F.col("tag").asc()).limit(k)


def top_k_by_score(t: Tables, *, k: int = 100, nulls_first: bool = False) -> DataFrame:
    """The ``k`` metrics rows with the best positive ratio; ties by game_id
    (NULL last), then metric_id."""
    scored = t["metrics"].select("metric_id", "game_id", safe_ratio().alias("score"))
    return scored.orderBy(
        _score_order(F.col("score"), nulls_first),
        F.col("game_id").asc_nulls_last(),
        F.col("metric_id").asc(),
    ).limit(k)


def derive_columns(t: Tables) -> DataFrame:
    """Metrics with a computed review total, a flag and a constant layer label."""
    total = total_reviews()
    return t["metrics"].select(
        "metric_id",
        "game_id",
        total.alias("total_reviews"),
        (total > F.lit(0)).alias("has_reviews"),
        F.lit("live").alias("layer"),
    )


def percent_positive(t: Tables) -> DataFrame:
    return t["metrics"].select("metric_id", percent_of_total().alias("percentual_positivo"))


def positive_ratio(t: Tables) -> DataFrame:
    return t["metrics"].select("metric_id", safe_ratio().alias("score"))


def developer_portfolio(t: Tables, *, months: int = 12, as_of=None) -> DataFrame:
    """One profile per developer name over the games linked to it (with their
    metrics row): ``games``, ``recent_games`` (released from ``months`` calendar
    months before ``as_of``), ``media_score`` (mean user score) and
    ``paid_share`` (share of those games with a price above 0). Counts are
    combined per developer id before the name join, so a studio on a large
    share of the catalogue never lands whole in one task."""
    games = t["games"].select(
        "game_id",
        released_since("release_date", as_of, months).alias("__recent"),
        (F.col("price") > F.lit(0)).alias("__paid"),
    )
    rows = games.join(t["metrics"].select("game_id", "user_score"), "game_id").join(
        t["game_developer"].select("game_id", "developer_id"), "game_id"
    )
    per_id = rows.groupBy("developer_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("__recent")).alias("recent_games"),
        F.count_if(F.col("__paid")).alias("paid_games"),
        F.sum("user_score").alias("score_sum"),
        F.count("user_score").alias("score_n"),
    )
    named = per_id.join(t["developers"].select("developer_id", "name"), "developer_id")
    totals = named.groupBy(F.col("name").alias("developer")).agg(
        *[F.sum(c).alias(c) for c in ("games", "recent_games", "paid_games", "score_sum", "score_n")]
    )
    return totals.select(
        "developer",
        F.col("games").cast("long").alias("games"),
        F.col("recent_games").cast("long").alias("recent_games"),
        _mean("score_sum", "score_n").alias("media_score"),
        F.try_divide(F.col("paid_games").cast("double"), F.col("games").cast("double")).alias("paid_share"),
    )


def tag_trends(t: Tables) -> DataFrame:
    """Per tag name and release quarter (its first day): ``games`` linked to the
    tag and ``mean_ratio``, the mean positive review ratio of those with reviews.
    Sums are combined per tag id and quarter before the name join, so a tag on
    almost every game is split over many tasks."""
    games = t["games"].select("game_id", F.trunc("release_date", "quarter").alias("release_quarter"))
    rated = games.join(t["metrics"].select("game_id", safe_ratio().alias("__ratio")), "game_id")
    per_id = (
        rated.join(t["tags_games"].select("game_id", "tag_id"), "game_id")
        .groupBy("tag_id", "release_quarter")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.sum("__ratio").alias("ratio_sum"),
            F.count("__ratio").alias("ratio_n"),
        )
    )
    named = per_id.join(t["tags"].select("tag_id", "name"), "tag_id")
    totals = named.groupBy(F.col("name").alias("tag"), "release_quarter").agg(
        F.sum("games").cast("long").alias("games"),
        F.sum("ratio_sum").alias("ratio_sum"),
        F.sum("ratio_n").alias("ratio_n"),
    )
    return totals.select("tag", "release_quarter", "games", _mean("ratio_sum", "ratio_n").alias("mean_ratio"))


# Upper bounds of the paid price bands; prices above the last form one band.
PRICE_BAND_LIMITS = (5, 10, 20, 40)


def price_band(price: Column, limits=PRICE_BAND_LIMITS) -> Column:
    """``free``, ``up to <limit>`` for the first limit the price does not exceed,
    or ``over <last limit>``; NULL for a missing price."""
    band = F.when(price.isNull(), F.lit(None).cast("string")).when(price == F.lit(0.0), F.lit("free"))
    for limit in limits:
        band = band.when(price <= F.lit(float(limit)), F.lit(f"up to {limit}"))
    return band.otherwise(F.lit(f"over {limits[-1]}"))


def price_bands(t: Tables, *, limits=PRICE_BAND_LIMITS) -> DataFrame:
    """Per price band: ``games`` (joined to their metrics), ``mean_playtime``
    (all-time average playtime) and ``mean_ratio`` (positive review ratio of
    the games with reviews). Partial aggregation combines each band map-side,
    so a band holding most games is never shuffled whole."""
    games = t["games"].select("game_id", price_band(F.col("price"), limits).alias("price_band"))
    rows = games.join(
        t["metrics"].select("game_id", "average_playtime_forever", safe_ratio().alias("__ratio")), "game_id"
    )
    return rows.groupBy("price_band").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("average_playtime_forever").alias("mean_playtime"),
        F.avg("__ratio").alias("mean_ratio"),
    )


def platform_set(windows: Column, mac: Column, linux: Column) -> Column:
    """The supported desktop platforms joined by ``+`` (``none`` when no flag is
    true; a NULL flag counts as not supported)."""
    listed = F.concat_ws(
        "+",
        F.when(windows, F.lit("windows")),
        F.when(mac, F.lit("mac")),
        F.when(linux, F.lit("linux")),
    )
    return F.when(listed == F.lit(""), F.lit("none")).otherwise(listed)


def platform_mix(t: Tables) -> DataFrame:
    """Per set of supported platforms: ``games`` (joined to their metrics),
    ``mean_price`` and ``mean_ratio`` (positive review ratio of the games with
    reviews). Few groups, each combined map-side before the shuffle."""
    games = t["games"].select(
        "game_id", "price", platform_set(F.col("windows"), F.col("mac"), F.col("linux")).alias("platforms")
    )
    rows = games.join(t["metrics"].select("game_id", safe_ratio().alias("__ratio")), "game_id")
    return rows.groupBy("platforms").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("price").alias("mean_price"),
        F.avg("__ratio").alias("mean_ratio"),
    )


# An owner bracket as the store writes it: two whole numbers joined by " - ".
OWNER_BRACKET = r"^\s*([0-9]+)\s*-\s*([0-9]+)\s*$"


def owner_brackets(t: Tables) -> DataFrame:
    """Per estimated-owner bracket (``owners_low``, ``owners_high`` parsed from
    text such as ``20000 - 50000``; NULL when the text has another shape):
    ``games`` joined to their metrics, ``mean_peak_ccu`` and ``mean_reviews``."""
    owners = F.col("estimated_owners")
    games = t["games"].select(
        "game_id",
        "peak_ccu",
        F.when(owners.rlike(OWNER_BRACKET), F.regexp_extract(owners, OWNER_BRACKET, 1).try_cast("long")).alias("owners_low"),
        F.when(owners.rlike(OWNER_BRACKET), F.regexp_extract(owners, OWNER_BRACKET, 2).try_cast("long")).alias("owners_high"),
    )
    rows = games.join(t["metrics"].select("game_id", total_reviews().alias("__reviews")), "game_id")
    return rows.groupBy("owners_low", "owners_high").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("peak_ccu").alias("mean_peak_ccu"),
        F.avg("__reviews").alias("mean_reviews"),
    )
