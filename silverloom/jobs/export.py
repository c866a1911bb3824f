"""Jobs over the raw export (the stored ``game_export`` table of a data folder).

Each job takes ``(spark, data_dir)``, reads the export once and returns a
DataFrame. Cleaning jobs show one step of the list cleaner on its usual column;
builder jobs produce one silver table; the rest profile the export.

The SQL constants state the same results in DuckDB's dialect over the stored
tables; the test suite runs them and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverloom.functions import text
from silverloom.functions.dates import parse_date_multi as parse_date_expr
from silverloom.functions.numeric import cast_lenient as cast_lenient_expr
from silverloom.functions.numeric import cast_strict as cast_strict_expr
from silverloom.operators.conform import apply_defaults as apply_defaults_op
from silverloom.operators.keys import with_dense_id
from silverloom.operators.normalize import (
    build_bridges,
    build_dimensions,
    language_bridge,
)
from silverloom.operators.profile import approx_members, repeated_keys
from silverloom.operators.tables import build_games as build_games_op
from silverloom.operators.tables import build_media, build_metrics as build_metrics_op, rank_value
from silverloom.operators.tokens import list_names, list_pieces, stacked_names
from silverloom.operators.variants import name_variants
from silverloom.plans import changes, faults, history
from silverloom.plans.silver import TOKENS_SCHEMA, write_tokens
from silverloom.schema import (
    BRIDGES,
    EXPORT_COLUMNS,
    EXPORT_LINE,
    FULL_AUDIO_COLUMN,
    GAMES_BUILD_COLUMNS,
    LIST_COLUMNS,
    METRICS_BUILD_COLUMNS,
)
from silverloom.sources.bronze import read_export_table
from silverloom.sources.storage import read_table, scratch_dir


def _export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export_table(spark, data_dir)


def _per_record(spark, data_dir, column: str, expr, alias: str = "value") -> DataFrame:
    return _export(spark, data_dir).select(EXPORT_LINE, expr(column).alias(alias))


# --- DuckDB forms of the cleaning steps, used by the SQL statements below ------

_EDGE = "' ' || chr(13) || chr(10) || chr(9)"


def _sql_strip_list_syntax(c: str) -> str:
    return f"replace(trim({c}, '[]'), '''', '')"


def _sql_escapes(c: str) -> str:
    return f"regexp_replace({c}, '\\\\[rnt]', ',', 'g')"


def _sql_markup(c: str) -> str:
    return f"replace(regexp_replace({c}, '&amp;lt;.*?&amp;gt;|<.*?>|&amp;[a-z]+;', ',', 'g'), ';', ',')"


def _sql_annotations(c: str) -> str:
    return f"regexp_replace(regexp_replace({c}, '\\[/?b\\]', '', 'g'), '\\(.*?\\)', '', 'g')"


def _sql_marker(c: str) -> str:
    return f"replace({c}, '#lang_', '')"


def _sql_pieces(c: str) -> str:
    cleaned = _sql_marker(_sql_annotations(_sql_markup(_sql_escapes(_sql_strip_list_syntax(c)))))
    return f"string_split({cleaned}, ',')"


def _sql_whitespace(c: str) -> str:
    return f"regexp_replace(trim({c}, {_EDGE}), '[\\s\\p{{Z}}\\x{{0B}}\\x{{85}}]+', ' ', 'g')"


def names_sql(column: str, keep: str) -> str:
    """Rows (keep..., position, name): cleaned non-blank names of ``column``."""
    return f"""
    SELECT {keep}, position, name FROM (
        SELECT {keep}, position, {_sql_whitespace('piece')} AS name FROM (
            SELECT {keep}, CAST(generate_subscripts(p, 1) - 1 AS INTEGER) AS position, unnest(p) AS piece
            FROM (SELECT {keep}, {_sql_pieces(column)} AS p FROM game_export)
        )
    ) WHERE name IS NOT NULL AND name <> ''
    """


def dimension_sql(column: str) -> str:
    return f"""
    SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS member_id, name
    FROM (SELECT DISTINCT name FROM ({names_sql(column, 'game_id')}))
    """


def bridge_sql(column: str) -> str:
    return f"""
    SELECT DISTINCT CAST(t.game_id AS INTEGER) AS game_id, d.member_id
    FROM ({names_sql(column, 'game_id')}) t JOIN ({dimension_sql(column)}) d ON t.name = d.name
    """


def _sql_rank(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS SMALLINT) END"


def release_date_sql(c: str) -> str:
    t = _sql_whitespace(c)
    return f"""CAST(COALESCE(
        CASE WHEN regexp_full_match({t}, '[A-Za-z]{{3}} [0-9]{{1,2}}, [0-9]{{4}}') THEN try_strptime({t}, '%b %d, %Y') END,
        CASE WHEN regexp_full_match({t}, '[A-Za-z]{{3}} [0-9]{{4}}') THEN try_strptime({t}, '%b %Y') END) AS DATE)"""


# --- projections and filters ---------------------------------------------------


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics fields of each record under their published names."""
    cols = [c for c in METRICS_BUILD_COLUMNS]
    return _export(spark, data_dir).select(F.col(EXPORT_LINE).alias("source_line"), *cols)


PROJECT_COLUMNS_SQL = f"SELECT export_line AS source_line, {', '.join(METRICS_BUILD_COLUMNS)} FROM game_export"


def filter_non_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose rank text is present and non-empty (spaces count as text)."""
    return _export(spark, data_dir).where(text.is_non_blank("score_rank")).select(EXPORT_LINE, "score_rank")


FILTER_NON_BLANK_SQL = "SELECT export_line, score_rank FROM game_export WHERE score_rank IS NOT NULL AND score_rank <> ''"


def explode_list(spark: SparkSession, data_dir: str, column: str = "tags") -> DataFrame:
    """One row per cleaned piece of ``column`` with its 0-based position."""
    return list_pieces(_export(spark, data_dir), column, [EXPORT_LINE])


EXPLODE_LIST_SQL = f"""
SELECT export_line, CAST(generate_subscripts(p, 1) - 1 AS INTEGER) AS position, unnest(p) AS piece
FROM (SELECT export_line, {_sql_pieces('tags')} AS p FROM game_export WHERE tags IS NOT NULL)
"""


# --- the cleaning steps, each on its usual column ------------------------------


def clean_list_column(spark: SparkSession, data_dir: str, column: str = "genres") -> DataFrame:
    return _per_record(spark, data_dir, column, text.clean_list_column, "pieces")


CLEAN_LIST_COLUMN_SQL = f"SELECT export_line, {_sql_pieces('genres')} AS pieces FROM game_export"


def strip_list_syntax(spark: SparkSession, data_dir: str, column: str = "tags") -> DataFrame:
    return _per_record(spark, data_dir, column, text.strip_list_syntax)


STRIP_LIST_SYNTAX_SQL = f"SELECT export_line, {_sql_strip_list_syntax('tags')} AS value FROM game_export"


def escapes_to_delimiter(spark: SparkSession, data_dir: str, column: str = "supported_languages") -> DataFrame:
    return _per_record(spark, data_dir, column, text.escapes_to_delimiter)


ESCAPES_TO_DELIMITER_SQL = f"SELECT export_line, {_sql_escapes('supported_languages')} AS value FROM game_export"


def markup_to_delimiter(spark: SparkSession, data_dir: str, column: str = "supported_languages") -> DataFrame:
    return _per_record(spark, data_dir, column, text.markup_to_delimiter)


MARKUP_TO_DELIMITER_SQL = f"SELECT export_line, {_sql_markup('supported_languages')} AS value FROM game_export"


def strip_annotations(spark: SparkSession, data_dir: str, column: str = "supported_languages") -> DataFrame:
    return _per_record(spark, data_dir, column, text.strip_annotations)


STRIP_ANNOTATIONS_SQL = f"SELECT export_line, {_sql_annotations('supported_languages')} AS value FROM game_export"


def strip_marker(spark: SparkSession, data_dir: str, column: str = "supported_languages") -> DataFrame:
    return _per_record(spark, data_dir, column, text.strip_marker)


STRIP_MARKER_SQL = f"SELECT export_line, {_sql_marker('supported_languages')} AS value FROM game_export"


def split_delimited(spark: SparkSession, data_dir: str, column: str = "categories") -> DataFrame:
    return _per_record(spark, data_dir, column, text.split_delimited, "parts")


SPLIT_DELIMITED_SQL = "SELECT export_line, string_split(categories, ',') AS parts FROM game_export"


def normalize_whitespace(spark: SparkSession, data_dir: str, column: str = "name") -> DataFrame:
    return _per_record(spark, data_dir, column, text.normalize_whitespace)


NORMALIZE_WHITESPACE_SQL = f"SELECT export_line, {_sql_whitespace('name')} AS value FROM game_export"


# --- parsing and casts ------------------------------------------------------------


def parse_date_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_record(spark, data_dir, "release_date", parse_date_expr, "release_date")


PARSE_DATE_MULTI_SQL = f"SELECT export_line, {release_date_sql('release_date')} AS release_date FROM game_export"


def cast_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_record(spark, data_dir, "score_rank", lambda c: cast_lenient_expr(c, "smallint"), "score_rank")


CAST_LENIENT_SQL = f"SELECT export_line, {_sql_rank('score_rank')} AS score_rank FROM game_export"


def fill_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_record(spark, data_dir, "score_rank", rank_value, "score_rank")


FILL_NULL_SQL = f"SELECT export_line, COALESCE({_sql_rank('score_rank')}, CAST(0 AS SMALLINT)) AS score_rank FROM game_export"


def cast_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_record(spark, data_dir, "game_id", lambda c: cast_strict_expr(c, "int", "game_id"), "game_id")


CAST_STRICT_SQL = "SELECT export_line, CAST(game_id AS INTEGER) AS game_id FROM game_export"


# --- silver builders --------------------------------------------------------------


def build_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_games_op(_export(spark, data_dir))


BUILD_GAMES_SQL = f"""
SELECT game_id, name, {release_date_sql('release_date')} AS release_date, estimated_owners, peak_ccu, required_age,
       price, discount, dlc_count, about_the_game, reviews, header_image, website, support_url, support_email,
       windows, mac, linux, notes
FROM game_export
"""


def build_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_metrics_op(_export(spark, data_dir))


BUILD_METRICS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY export_line) AS INTEGER) AS metric_id, game_id, metacritic_score,
       metacritic_url, user_score, positive, negative,
       COALESCE({_sql_rank('score_rank')}, CAST(0 AS SMALLINT)) AS score_rank, achievements, recommendations,
       average_playtime_forever, average_playtime_two_weeks, median_playtime_forever, median_playtime_two_weeks
FROM game_export
"""


def build_screenshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_media(_export(spark, data_dir), "screenshots", "screenshot_id")


def _sql_media(column: str, id_col: str) -> str:
    return f"""
    SELECT CAST(row_number() OVER (ORDER BY export_line, position) AS INTEGER) AS {id_col}, game_id, url FROM (
        SELECT export_line, game_id, generate_subscripts(p, 1) AS position, unnest(p) AS url
        FROM (SELECT export_line, game_id, {_sql_pieces(column)} AS p FROM game_export)
    ) WHERE url IS NOT NULL AND url <> ''
    """


BUILD_SCREENSHOTS_SQL = _sql_media("screenshots", "screenshot_id")


def build_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_media(_export(spark, data_dir), "movies", "movie_id")


BUILD_MOVIES_SQL = _sql_media("movies", "movie_id")


def _column_tokens(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Distinct names of the list columns. They are stored, so that the export is
    cleaned once however often they are used."""
    path = f"{scratch_dir(spark, 'tokens')}/tokens"
    write_tokens(_export(spark, data_dir), path, columns)
    return spark.read.schema(TOKENS_SCHEMA).parquet(path)


def build_dimension(spark: SparkSession, data_dir: str, column: str = "developers") -> DataFrame:
    """Distinct cleaned names of ``column`` numbered 1..N in byte order."""
    dims = build_dimensions(_column_tokens(spark, data_dir, column))
    return dims.select("member_id", "name")


BUILD_DIMENSION_SQL = dimension_sql("developers")


def build_bridge(spark: SparkSession, data_dir: str, column: str = "developers") -> DataFrame:
    """Distinct (game_id, member_id) pairs of ``column``."""
    tokens = _column_tokens(spark, data_dir, column)
    return build_bridges(tokens, build_dimensions(tokens)).select("game_id", "member_id")


BUILD_BRIDGE_SQL = bridge_sql("developers")


def _language_tokens(spark, data_dir):
    tokens = _column_tokens(spark, data_dir, "supported_languages", FULL_AUDIO_COLUMN)
    supported = tokens.where(F.col("list_column") == "supported_languages")
    audio = tokens.where(F.col("list_column") == FULL_AUDIO_COLUMN)
    return supported, audio, build_dimensions(supported)


def bridge_membership_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language bridge with ``has_full_audio``."""
    supported, audio, languages = _language_tokens(spark, data_dir)
    return language_bridge(supported, audio, languages)


def _sql_audio_join(flag: str) -> str:
    return f"""
    WITH langs AS ({dimension_sql('supported_languages')}),
    bridge AS ({bridge_sql('supported_languages')}),
    audio AS (
        SELECT DISTINCT CAST(t.game_id AS INTEGER) AS game_id, l.member_id
        FROM ({names_sql('full_audio_languages', 'game_id')}) t JOIN langs l ON t.name = l.name
    )
    SELECT b.game_id, b.member_id AS language_id, {flag}
    FROM bridge b LEFT JOIN audio a ON b.game_id = a.game_id AND b.member_id = a.member_id
    """


BRIDGE_MEMBERSHIP_FLAG_SQL = _sql_audio_join("a.member_id IS NOT NULL AS has_full_audio")


def join_left_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supported-language pairs left-joined with full-audio pairs; no filling."""
    supported, audio, languages = _language_tokens(spark, data_dir)
    return language_bridge(supported, audio, languages, fill=False)


JOIN_LEFT_COMPOSITE_SQL = _sql_audio_join("CASE WHEN a.member_id IS NOT NULL THEN TRUE END AS full_audio")


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language bridge without its flag, conformed to the published bridge:
    the absent flag column takes its default, false."""
    tokens = _column_tokens(spark, data_dir, "supported_languages")
    bridge = build_bridges(tokens, build_dimensions(tokens)).select(
        "game_id", F.col("member_id").alias("language_id")
    )
    return apply_defaults_op(bridge, BRIDGES["game_language"])


APPLY_DEFAULTS_SQL = f"SELECT game_id, member_id AS language_id, FALSE AS has_full_audio FROM ({bridge_sql('supported_languages')})"


# --- keys, lookups and dedupe --------------------------------------------------------


def key_by_row_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records numbered 1..N in file order."""
    return with_dense_id(_export(spark, data_dir).select(EXPORT_LINE), [EXPORT_LINE], "row_id")


KEY_BY_ROW_ORDER_SQL = "SELECT export_line, CAST(row_number() OVER (ORDER BY export_line) AS INTEGER) AS row_id FROM game_export"


def key_by_list_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept tag occurrences numbered 1..N by file order, then list position.

    Records are range-partitioned by file order before their tags are cleaned
    and exploded inside each partition, so the cleaning runs once."""
    records = _export(spark, data_dir).select(EXPORT_LINE, "tags")

    def kept_names(partitioned: DataFrame) -> DataFrame:
        pieces = partitioned.select(EXPORT_LINE, F.posexplode(text.clean_list_column("tags")).alias("position", "piece"))
        names = pieces.select(EXPORT_LINE, "position", text.normalize_whitespace("piece").alias("name"))
        return names.where(text.is_non_blank("name"))

    numbered = with_dense_id(
        records, [EXPORT_LINE, "position"], "token_id", range_by=[EXPORT_LINE], after_partition=kept_names
    )
    return numbered.select("token_id", EXPORT_LINE, "name")


KEY_BY_LIST_POSITION_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY export_line, position) AS INTEGER) AS token_id, export_line, name
FROM ({names_sql('tags', 'export_line')})
"""


def join_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned genre names of each record swapped for published genre ids."""
    names = list_names(_export(spark, data_dir), "genres", [EXPORT_LINE])
    genres = read_table(spark, data_dir, "live_genres").select("name", "genre_id")  # a small fixed vocabulary
    return names.join(genres, "name").select(EXPORT_LINE, "position", "genre_id")


JOIN_KEY_LOOKUP_SQL = f"""
SELECT t.export_line, t.position, g.genre_id
FROM ({names_sql('genres', 'export_line')}) t JOIN live_genres g ON t.name = g.name
"""


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (game_id, cleaned developer name)."""
    names = list_names(_export(spark, data_dir), "developers", ["game_id"], name="developer")
    return names.select("game_id", "developer").distinct()


DEDUPE_BY_KEY_SQL = f"SELECT DISTINCT game_id, name AS developer FROM ({names_sql('developers', 'game_id')})"


# --- profiles ---------------------------------------------------------------------------


def record_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record that blocks a load, with each rule it breaks."""
    return faults.record_faults(_export(spark, data_dir))


def repeated_game_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game ids held by more than one record, with how many distinct versions."""
    return repeated_keys(_export(spark, data_dir), "game_id", EXPORT_LINE, list(EXPORT_COLUMNS))


_DATA_COLUMNS = ", ".join(EXPORT_COLUMNS)
REPEATED_GAME_IDS_SQL = f"""
WITH counted AS (
    SELECT game_id, COUNT(*) AS records, MIN(export_line) AS first_line, MAX(export_line) AS last_line
    FROM game_export GROUP BY game_id HAVING COUNT(*) > 1
),
versions AS (
    SELECT game_id, COUNT(*) AS versions FROM (SELECT DISTINCT {_DATA_COLUMNS} FROM game_export) GROUP BY game_id
)
SELECT c.game_id, c.records, v.versions, c.first_line, c.last_line
FROM counted c JOIN versions v ON c.game_id = v.game_id
"""


def approx_distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct cleaned names per list column (HyperLogLog++)."""
    return approx_members(_export(spark, data_dir), [c.source for c in LIST_COLUMNS])


def company_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Developer names that probably mean the same company."""
    return name_variants(stacked_names(_export(spark, data_dir), ["developers"]).select("name").distinct())


# --- what a load would change ----------------------------------------------------------


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game: new, changed, unchanged or gone, the next export against published games."""
    return changes.export_changes(read_table(spark, data_dir, "next_export"), read_table(spark, data_dir, "live_games"))


_GAME_COMPARED = [c for c in GAMES_BUILD_COLUMNS if c != "game_id"]
EXPORT_CHANGES_SQL = f"""
WITH latest AS (
    SELECT * FROM next_export
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY export_line DESC) = 1
),
built AS (
    SELECT {', '.join(c for c in GAMES_BUILD_COLUMNS if c != 'release_date')},
           {release_date_sql('release_date')} AS release_date
    FROM latest
)
SELECT coalesce(b.game_id, l.game_id) AS game_id,
       CASE WHEN l.game_id IS NULL THEN 'new'
            WHEN b.game_id IS NULL THEN 'gone'
            WHEN {' AND '.join(f'b.{c} IS NOT DISTINCT FROM l.{c}' for c in _GAME_COMPARED)} THEN 'unchanged'
            ELSE 'changed' END AS status
FROM built b FULL OUTER JOIN live_games l ON b.game_id = l.game_id
"""


def catalogue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every game's record through three states of the catalogue: the
    published games, the next export and the full export."""
    root = scratch_dir(spark, "catalogue_history")
    exports = [history.latest_games(read_table(spark, data_dir, name)) for name in ("next_export", "game_export")]
    types = exports[0].schema
    published = read_table(spark, data_dir, "live_games").select(*GAMES_BUILD_COLUMNS).to(types)
    for state, games in enumerate([published, *exports], start=1):
        history.add_state(spark, root, games, state)
    return history.read_history(spark, root)


def _latest_sql(table: str, state: int) -> str:
    return f"""
    SELECT {state} AS state, {', '.join(GAMES_BUILD_COLUMNS).replace('release_date', release_date_sql('release_date') + ' AS release_date')}
    FROM (SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY export_line DESC) = 1)"""


CATALOGUE_HISTORY_SQL = f"""
WITH states AS (
    SELECT 1 AS state, {', '.join(GAMES_BUILD_COLUMNS)} FROM live_games
    UNION ALL {_latest_sql('next_export', 2)}
    UNION ALL {_latest_sql('game_export', 3)}
),
flagged AS (
    SELECT *, CASE WHEN lag(state) OVER by_game = state - 1
                    AND {' AND '.join(f'{c} IS NOT DISTINCT FROM lag({c}) OVER by_game' for c in _GAME_COMPARED)}
                   THEN 0 ELSE 1 END AS begins
    FROM states WINDOW by_game AS (PARTITION BY game_id ORDER BY state)
),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY game_id ORDER BY state) AS version FROM flagged)
SELECT game_id, {', '.join(f'any_value({c}) AS {c}' for c in _GAME_COMPARED)},
       CAST(min(state) AS INTEGER) AS first_state, CAST(max(state) AS INTEGER) AS last_state
FROM numbered GROUP BY game_id, version
"""


def language_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supported language: the games that offer it and the share of them with full
    audio. A game counts once, and audio only for languages it also supports."""
    columns = ["supported_languages", "full_audio_languages"]
    names = stacked_names(_export(spark, data_dir).where("game_id IS NOT NULL"), columns)
    offered = names.groupBy("game_id", "name").agg(
        F.max(F.col("list_column") == columns[0]).alias("supported"), F.max(F.col("list_column") == columns[1]).alias("audio")
    )
    return offered.where("supported").groupBy(F.col("name").alias("language")).agg(
        F.count(F.lit(1)).alias("games"), F.avg(F.col("audio").cast("int")).alias("full_audio_share")
    )


LANGUAGE_COVERAGE_SQL = f"""
WITH offered AS (SELECT DISTINCT game_id, name FROM ({names_sql('supported_languages', 'game_id')}) WHERE game_id IS NOT NULL),
     audio AS (SELECT DISTINCT game_id, name FROM ({names_sql('full_audio_languages', 'game_id')}))
SELECT o.name AS language, count(*) AS games, avg(CASE WHEN a.name IS NULL THEN 0.0 ELSE 1.0 END) AS full_audio_share
FROM offered o LEFT JOIN audio a ON o.game_id = a.game_id AND o.name = a.name
GROUP BY o.name
"""
