"""Jobs over the stored published layer (the ``live_*`` tables of a data folder).

Each job takes ``(spark, data_dir)`` and returns a DataFrame. The SQL constants
state the same results in plain SQL over the stored tables (views named like the
tables); the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from silverloom.plans import bundles, changes, gold, playtime, reports
from silverloom.plans.search import build_index, search
from silverloom.sources.catalog import read_live_layer
from silverloom.sources.storage import read_table, scratch_dir

RECENT = "CAST(current_date - INTERVAL {months} MONTH AS DATE)"


class _Layer(dict):
    """The live tables by their silver names; each is opened when a job asks for it."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__()
        self._source = spark, data_dir

    def __missing__(self, name: str) -> DataFrame:
        self.update(read_live_layer(*self._source, [name]))
        return self[name]


def _layer(spark: SparkSession, data_dir: str) -> _Layer:
    return _Layer(spark, data_dir)


def gold_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per published game, written as a table of its own and read back."""
    return gold.publish_gold(spark, _layer(spark, data_dir), scratch_dir(spark, "gold_games"))


def playtime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of playtime by genre, release quarter and platform with
    all subtotals, from summaries that later games can be added to."""
    path = scratch_dir(spark, "playtime_quantiles")
    playtime.add_games(gold.gold_games(_layer(spark, data_dir), ["genres"]), path, "published")
    return playtime.playtime_quantiles(spark, path)


def tag_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of tags that at least one published game in 50 has together."""
    return bundles.tag_bundles(_layer(spark, data_dir))


def acclaimed_in_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.acclaimed_in_genre(_layer(spark, data_dir))


def cross_platform_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cross_platform_value(_layer(spark, data_dir))


def prolific_developers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.prolific_developers(_layer(spark, data_dir))


def top_genres_engaged(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_genres_engaged(_layer(spark, data_dir))


def top_tag_best_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_tag_best_rated(_layer(spark, data_dir))


def filter_conjunctive(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.filter_conjunctive(_layer(spark, data_dir))


FILTER_CONJUNCTIVE_SQL = """
SELECT game_id, name, price FROM live_games
WHERE windows AND mac AND linux AND price <= 20
"""


def filter_recent_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.filter_recent_months(_layer(spark, data_dir))


FILTER_RECENT_MONTHS_SQL = f"""
SELECT game_id, release_date FROM live_games WHERE release_date >= {RECENT.format(months=6)}
"""


def join_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.join_one_to_one(_layer(spark, data_dir))


JOIN_ONE_TO_ONE_SQL = """
SELECT g.game_id, g.name, g.release_date, m.positive, m.negative
FROM live_games g JOIN live_metrics m ON g.game_id = m.game_id
"""


def join_through_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.join_through_bridge(_layer(spark, data_dir))


JOIN_THROUGH_BRIDGE_SQL = """
SELECT g.game_id, g.name, gg.genre_id, gen.name AS genre
FROM live_games g
JOIN live_game_genre gg ON g.game_id = gg.game_id
JOIN live_genres gen ON gg.genre_id = gen.genre_id
"""


def join_cross_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.join_cross_total(_layer(spark, data_dir))


JOIN_CROSS_TOTAL_SQL = """
WITH counts AS (
    SELECT gen.name AS genre, COUNT(*) AS games
    FROM live_game_genre gg
    JOIN live_genres gen ON gg.genre_id = gen.genre_id
    WHERE gg.game_id IN (SELECT game_id FROM live_games)
    GROUP BY gen.name
)
SELECT genre, games, (SELECT COUNT(*) FROM live_games) AS total_games FROM counts
"""


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_values(_layer(spark, data_dir))


DISTINCT_VALUES_SQL = "SELECT DISTINCT name FROM live_developers"


def count_global(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.count_global(_layer(spark, data_dir))


COUNT_GLOBAL_SQL = f"""
WITH played AS (SELECT game_id FROM live_metrics WHERE median_playtime_forever > 240)
SELECT count(*) AS total_jogos FROM live_games
WHERE price > 0 AND release_date >= {RECENT.format(months=3)} AND game_id IN (SELECT game_id FROM played)
"""


def count_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.count_grouped(_layer(spark, data_dir))


COUNT_GROUPED_SQL = """
SELECT gen.name AS genre, CAST(year(g.release_date) AS INTEGER) AS release_year, COUNT(*) AS games
FROM live_games g
JOIN live_game_genre gg ON g.game_id = gg.game_id
JOIN live_genres gen ON gg.genre_id = gen.genre_id
GROUP BY gen.name, year(g.release_date)
"""


def avg_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_grouped(_layer(spark, data_dir))


AVG_GROUPED_SQL = """
SELECT d.name AS developer, AVG(m.user_score)::DOUBLE AS media_score
FROM live_games g
JOIN live_game_developer gd ON g.game_id = gd.game_id
JOIN live_developers d ON gd.developer_id = d.developer_id
JOIN live_metrics m ON g.game_id = m.game_id
GROUP BY d.name
"""


def having_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.having_filter(_layer(spark, data_dir))


HAVING_FILTER_SQL = """
SELECT d.name AS developer, COUNT(*) AS games
FROM live_game_developer gd JOIN live_developers d ON gd.developer_id = d.developer_id
GROUP BY d.name
HAVING COUNT(*) > 5
"""


def key_by_sorted_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.key_by_sorted_value(_layer(spark, data_dir))


KEY_BY_SORTED_VALUE_SQL = """
SELECT name, CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS name_id
FROM (SELECT DISTINCT name FROM live_developers)
"""


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sort_rows(_layer(spark, data_dir))


SORT_ROWS_SQL = """
WITH counts AS (
    SELECT gen.name AS genre, COUNT(*) AS games
    FROM live_game_genre gg JOIN live_genres gen ON gg.genre_id = gen.genre_id
    GROUP BY gen.name
)
SELECT CAST(row_number() OVER (ORDER BY games DESC, genre) AS INTEGER) AS position, genre, games
FROM counts ORDER BY position
"""


def top_k_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_k_groups(_layer(spark, data_dir))


TOP_K_GROUPS_SQL = """
SELECT t.name AS tag, COUNT(*) AS games
FROM live_tags_games tg JOIN live_tags t ON tg.tag_id = t.tag_id
GROUP BY t.name
ORDER BY games DESC, tag
LIMIT 5
"""


def top_k_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_k_by_score(_layer(spark, data_dir))


TOP_K_BY_SCORE_SQL = """
SELECT metric_id, game_id,
       CAST(positive AS DOUBLE) / NULLIF(CAST(CAST(positive AS BIGINT) + negative AS DOUBLE), 0) AS score
FROM live_metrics
ORDER BY score DESC NULLS LAST, game_id NULLS LAST, metric_id
LIMIT 100
"""


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.derive_columns(_layer(spark, data_dir))


DERIVE_COLUMNS_SQL = """
SELECT metric_id, game_id, CAST(positive AS BIGINT) + negative AS total_reviews,
       CAST(positive AS BIGINT) + negative > 0 AS has_reviews, 'live' AS layer
FROM live_metrics
"""


def percent_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.percent_positive(_layer(spark, data_dir))


PERCENT_OF_TOTAL_SQL = """
SELECT metric_id,
       CAST(positive AS DOUBLE) * 100.0 / NULLIF(CAST(CAST(positive AS BIGINT) + negative AS DOUBLE), 0) AS percentual_positivo
FROM live_metrics
"""


def safe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.positive_ratio(_layer(spark, data_dir))


SAFE_RATIO_SQL = """
SELECT metric_id,
       CAST(positive AS DOUBLE) / NULLIF(CAST(CAST(positive AS BIGINT) + negative AS DOUBLE), 0) AS score
FROM live_metrics
"""


def release_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.release_calendar(_layer(spark, data_dir)["games"])


RELEASE_CALENDAR_SQL = """
SELECT CAST(date_trunc('month', release_date) AS DATE) AS release_month, COUNT(*) AS games,
       COUNT(*) FILTER (WHERE price = 0) AS free_games, AVG(price) AS mean_price
FROM live_games GROUP BY 1
"""


def developer_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.developer_portfolio(_layer(spark, data_dir))


DEVELOPER_PORTFOLIO_SQL = f"""
SELECT d.name AS developer, COUNT(*) AS games,
       COUNT(*) FILTER (WHERE g.release_date >= {RECENT.format(months=12)}) AS recent_games,
       AVG(m.user_score)::DOUBLE AS media_score,
       CAST(COUNT(*) FILTER (WHERE g.price > 0) AS DOUBLE) / COUNT(*) AS paid_share
FROM live_games g
JOIN live_metrics m ON g.game_id = m.game_id
JOIN live_game_developer gd ON g.game_id = gd.game_id
JOIN live_developers d ON gd.developer_id = d.developer_id
GROUP BY d.name
"""


def tag_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tag_trends(_layer(spark, data_dir))


TAG_TRENDS_SQL = """
SELECT t.name AS tag, CAST(date_trunc('quarter', g.release_date) AS DATE) AS release_quarter,
       COUNT(*) AS games,
       AVG(CAST(m.positive AS DOUBLE) / NULLIF(CAST(CAST(m.positive AS BIGINT) + m.negative AS DOUBLE), 0)) AS mean_ratio
FROM live_games g
JOIN live_metrics m ON g.game_id = m.game_id
JOIN live_tags_games tg ON g.game_id = tg.game_id
JOIN live_tags t ON tg.tag_id = t.tag_id
GROUP BY t.name, date_trunc('quarter', g.release_date)
"""


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_bands(_layer(spark, data_dir))


PRICE_BANDS_SQL = """
SELECT CASE WHEN g.price IS NULL THEN NULL WHEN g.price = 0 THEN 'free'
            WHEN g.price <= 5 THEN 'up to 5' WHEN g.price <= 10 THEN 'up to 10'
            WHEN g.price <= 20 THEN 'up to 20' WHEN g.price <= 40 THEN 'up to 40'
            ELSE 'over 40' END AS price_band,
       COUNT(*) AS games,
       AVG(m.average_playtime_forever)::DOUBLE AS mean_playtime,
       AVG(CAST(m.positive AS DOUBLE) / NULLIF(CAST(CAST(m.positive AS BIGINT) + m.negative AS DOUBLE), 0)) AS mean_ratio
FROM live_games g JOIN live_metrics m ON g.game_id = m.game_id
GROUP BY 1
"""


def platform_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.platform_mix(_layer(spark, data_dir))


PLATFORM_MIX_SQL = """
SELECT coalesce(nullif(concat_ws('+', CASE WHEN g.windows THEN 'windows' END, CASE WHEN g.mac THEN 'mac' END,
                                 CASE WHEN g.linux THEN 'linux' END), ''), 'none') AS platforms,
       COUNT(*) AS games,
       AVG(g.price) AS mean_price,
       AVG(CAST(m.positive AS DOUBLE) / NULLIF(CAST(CAST(m.positive AS BIGINT) + m.negative AS DOUBLE), 0)) AS mean_ratio
FROM live_games g JOIN live_metrics m ON g.game_id = m.game_id
GROUP BY 1
"""


def owner_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.owner_brackets(_layer(spark, data_dir))


OWNER_BRACKETS_SQL = r"""
WITH parsed AS (
    SELECT g.game_id, g.peak_ccu,
           CASE WHEN regexp_full_match(g.estimated_owners, '\s*([0-9]+)\s*-\s*([0-9]+)\s*')
                THEN TRY_CAST(regexp_extract(g.estimated_owners, '^\s*([0-9]+)\s*-\s*([0-9]+)\s*$', 1) AS BIGINT) END AS owners_low,
           CASE WHEN regexp_full_match(g.estimated_owners, '\s*([0-9]+)\s*-\s*([0-9]+)\s*')
                THEN TRY_CAST(regexp_extract(g.estimated_owners, '^\s*([0-9]+)\s*-\s*([0-9]+)\s*$', 2) AS BIGINT) END AS owners_high
    FROM live_games g
)
SELECT p.owners_low, p.owners_high, COUNT(*) AS games, AVG(p.peak_ccu)::DOUBLE AS mean_peak_ccu,
       AVG(CAST(m.positive AS BIGINT) + m.negative)::DOUBLE AS mean_reviews
FROM parsed p JOIN live_metrics m ON p.game_id = m.game_id
GROUP BY p.owners_low, p.owners_high
"""


# --- search ------------------------------------------------------------------------------

SEARCHES = ("cozy farm", "pixel dungeon escape", "story rich space colony")


def catalogue_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten games whose descriptions fit each of SEARCHES best."""
    path = scratch_dir(spark, "catalogue_search")
    build_index(read_table(spark, data_dir, "live_games"), path)
    return search(spark, path, SEARCHES)


CATALOGUE_SEARCH_SQL = f"""
WITH texts AS (
    SELECT game_id, list_transform(regexp_extract_all(regexp_replace(about_the_game, '<[^>]*>', ' ', 'g'), '[\\p{{L}}\\p{{Nd}}]+'), lambda w: lower(w)) AS words
    FROM live_games
),
documents AS (SELECT game_id, words, len(words) AS length FROM texts WHERE len(words) > 0),
totals AS (SELECT count(*) AS n, avg(length) AS mean FROM documents),
terms AS (SELECT query, unnest(string_split(query, ' ')) AS word FROM (SELECT unnest({list(SEARCHES)}) AS query)),
found AS (
    SELECT t.query, t.word, d.game_id, d.length, len(list_filter(d.words, lambda w: w = t.word)) AS times
    FROM terms t JOIN documents d ON list_contains(d.words, t.word)
),
rare AS (SELECT query, word, count(*) AS n FROM found GROUP BY query, word),
scored AS (
    SELECT f.query, f.game_id,
           sum(ln(1 + (t.n - r.n + 0.5) / (r.n + 0.5)) * 2.2 * f.times / (f.times + 1.2 * (0.25 + 0.75 * f.length / t.mean))) AS score
    FROM found f JOIN rare r ON f.query = r.query AND f.word = r.word CROSS JOIN totals t
    GROUP BY f.query, f.game_id
)
SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY round(score, 9) DESC, game_id) AS INTEGER) AS position, game_id, score
FROM scored QUALIFY position <= 10
"""
