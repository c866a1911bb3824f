"""Schemas and table specs of the catalogue model.

The export ("bronze") is one wide record per game with 40 data columns. The
silver layer normalises it into 16 tables. Each silver table is described by a
``TableSpec``: its published column types, the columns that must never be
NULL, its keys, its references to other tables and the value ranges its
published types can hold. The quality checks and the publisher are driven by
these specs, so the games model is one configuration of generic code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 40 data columns of the export, in file (positional) order.
EXPORT_COLUMNS: tuple[str, ...] = (
    "game_id", "name", "release_date", "estimated_owners", "peak_ccu",
    "required_age", "price", "discount", "dlc_count", "about_the_game",
    "supported_languages", "full_audio_languages", "reviews", "header_image",
    "website", "support_url", "support_email", "windows", "mac", "linux",
    "metacritic_score", "metacritic_url", "user_score", "positive", "negative",
    "score_rank", "achievements", "recommendations", "notes",
    "average_playtime_forever", "average_playtime_two_weeks",
    "median_playtime_forever", "median_playtime_two_weeks",
    "developers", "publishers", "categories", "genres", "tags",
    "screenshots", "movies",
)

_LONG = T.LongType()
_STR = T.StringType()
_DBL = T.DoubleType()
_BOOL = T.BooleanType()
_INT = T.IntegerType()
_SHORT = T.ShortType()
_DATE = T.DateType()

# Declared types of the export columns. Counts are read wide (64-bit) so that
# out-of-range values survive the scan and are reported by the domain check
# instead of failing the read; text that is parsed later stays a string.
_EXPORT_TYPES: dict[str, T.DataType] = {
    "game_id": _LONG, "peak_ccu": _LONG, "required_age": _LONG, "price": _DBL,
    "discount": _LONG, "dlc_count": _LONG, "windows": _BOOL, "mac": _BOOL,
    "linux": _BOOL, "metacritic_score": _LONG, "user_score": _LONG,
    "positive": _LONG, "negative": _LONG, "achievements": _LONG,
    "recommendations": _LONG, "average_playtime_forever": _LONG,
    "average_playtime_two_weeks": _LONG, "median_playtime_forever": _LONG,
    "median_playtime_two_weeks": _LONG,
}

EXPORT_SCHEMA = T.StructType(
    [T.StructField(c, _EXPORT_TYPES.get(c, _STR), True) for c in EXPORT_COLUMNS]
)

# The export table as stored: the 40 columns plus the record's file position.
EXPORT_LINE = "export_line"
EXPORT_TABLE_SCHEMA = T.StructType(
    [T.StructField(EXPORT_LINE, _LONG, True)] + list(EXPORT_SCHEMA.fields)
)


@dataclass(frozen=True)
class ListColumn:
    """One list-valued export column and the dimension and bridge built from it."""

    source: str
    id_column: str
    bridge: str

    @property
    def dimension(self) -> str:
        return self.source


# The six normalised list columns: (source column = dimension table, id column, bridge table).
LIST_COLUMNS: tuple[ListColumn, ...] = (
    ListColumn("supported_languages", "language_id", "game_language"),
    ListColumn("categories", "category_id", "game_category"),
    ListColumn("genres", "genre_id", "game_genre"),
    ListColumn("tags", "tag_id", "tags_games"),
    ListColumn("developers", "developer_id", "game_developer"),
    ListColumn("publishers", "publisher_id", "game_publisher"),
)
LIST_COLUMN_BY_SOURCE = {c.source: c for c in LIST_COLUMNS}
FULL_AUDIO_COLUMN = "full_audio_languages"

# Columns of the games table in build order (the export's order, notes last).
GAMES_BUILD_COLUMNS: tuple[str, ...] = (
    "game_id", "name", "release_date", "estimated_owners", "peak_ccu",
    "required_age", "price", "discount", "dlc_count", "about_the_game",
    "reviews", "header_image", "website", "support_url", "support_email",
    "windows", "mac", "linux", "notes",
)

# Columns of the metrics table after metric_id, in build order.
METRICS_BUILD_COLUMNS: tuple[str, ...] = (
    "game_id", "metacritic_score", "metacritic_url", "user_score", "positive",
    "negative", "score_rank", "achievements", "recommendations",
    "average_playtime_forever", "average_playtime_two_weeks",
    "median_playtime_forever", "median_playtime_two_weeks",
)

INT16 = "int16"
INT32 = "int32"
VARCHAR255 = "varchar255"


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    """What a published silver table promises.

    ``schema`` lists the published column types in stored order. Every field is
    nullable so that frames can be conformed with ``DataFrame.to``; the columns
    that must hold a value are listed in ``required`` and enforced by the
    not-null check. ``domains`` maps a column to the range its published type
    holds (16-bit, 32-bit or at most 255 characters). ``defaults`` are filled
    only when a column is absent from the frame being loaded.
    """

    name: str
    schema: T.StructType
    required: tuple[str, ...]
    keys: tuple[tuple[str, ...], ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    domains: tuple[tuple[str, str], ...] = ()
    defaults: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


def _dimension_spec(spec: ListColumn) -> TableSpec:
    limited = spec.source not in ("developers", "publishers")
    return TableSpec(
        name=spec.source,
        schema=_schema((spec.id_column, _INT), ("name", _STR)),
        required=(spec.id_column, "name"),
        keys=((spec.id_column,),),
        domains=(("name", VARCHAR255),) if limited else (),
    )


def _bridge_spec(spec: ListColumn) -> TableSpec:
    cols = [("game_id", _INT), (spec.id_column, _INT)]
    required = ["game_id", spec.id_column]
    defaults = {}
    if spec.bridge == "game_language":
        cols.append(("has_full_audio", _BOOL))
        required.append("has_full_audio")
        defaults["has_full_audio"] = False
    return TableSpec(
        name=spec.bridge,
        schema=_schema(*cols),
        required=tuple(required),
        keys=(("game_id", spec.id_column),),
        foreign_keys=(
            ForeignKey("game_id", "games", "game_id"),
            ForeignKey(spec.id_column, spec.dimension, spec.id_column),
        ),
        defaults=defaults,
    )


GAMES = TableSpec(
    name="games",
    schema=_schema(
        ("game_id", _INT), ("name", _STR), ("release_date", _DATE),
        ("estimated_owners", _STR), ("peak_ccu", _INT), ("required_age", _SHORT),
        ("price", _DBL), ("discount", _SHORT), ("dlc_count", _SHORT),
        ("about_the_game", _STR), ("reviews", _STR), ("header_image", _STR),
        ("website", _STR), ("support_url", _STR), ("support_email", _STR),
        ("notes", _STR), ("windows", _BOOL), ("mac", _BOOL), ("linux", _BOOL),
    ),
    required=(
        "game_id", "name", "release_date", "estimated_owners", "peak_ccu",
        "required_age", "price", "discount", "dlc_count", "header_image",
        "windows", "mac", "linux",
    ),
    keys=(("game_id",),),
    domains=(
        ("game_id", INT32), ("peak_ccu", INT32), ("required_age", INT16),
        ("discount", INT16), ("dlc_count", INT16),
    ),
    defaults={"price": 0.0},
)

METRICS = TableSpec(
    name="metrics",
    schema=_schema(
        ("metric_id", _INT), ("game_id", _INT), ("metacritic_score", _SHORT),
        ("metacritic_url", _STR), ("user_score", _SHORT), ("positive", _INT),
        ("negative", _INT), ("score_rank", _SHORT), ("achievements", _SHORT),
        ("recommendations", _INT), ("average_playtime_forever", _INT),
        ("average_playtime_two_weeks", _INT), ("median_playtime_forever", _INT),
        ("median_playtime_two_weeks", _INT),
    ),
    required=(
        "metric_id", "metacritic_score", "user_score", "positive", "negative",
        "achievements", "average_playtime_forever", "average_playtime_two_weeks",
        "median_playtime_forever", "median_playtime_two_weeks",
    ),
    keys=(("metric_id",), ("game_id",)),
    foreign_keys=(ForeignKey("game_id", "games", "game_id"),),
    domains=(
        ("game_id", INT32), ("metacritic_score", INT16), ("user_score", INT16),
        ("positive", INT32), ("negative", INT32), ("score_rank", INT16),
        ("achievements", INT16), ("recommendations", INT32),
        ("average_playtime_forever", INT32), ("average_playtime_two_weeks", INT32),
        ("median_playtime_forever", INT32), ("median_playtime_two_weeks", INT32),
    ),
)


def _media_spec(name: str, id_column: str) -> TableSpec:
    return TableSpec(
        name=name,
        schema=_schema((id_column, _INT), ("game_id", _INT), ("url", _STR)),
        required=(id_column, "url"),
        keys=((id_column,),),
        foreign_keys=(ForeignKey("game_id", "games", "game_id"),),
    )


SCREENSHOTS = _media_spec("screenshots", "screenshot_id")
MOVIES = _media_spec("movies", "movie_id")

DIMENSIONS = {c.source: _dimension_spec(c) for c in LIST_COLUMNS}
BRIDGES = {c.bridge: _bridge_spec(c) for c in LIST_COLUMNS}

# All 16 silver tables, parents before children (the order a loader must use).
SILVER: dict[str, TableSpec] = {
    "games": GAMES,
    "metrics": METRICS,
    **DIMENSIONS,
    **BRIDGES,
    "screenshots": SCREENSHOTS,
    "movies": MOVIES,
}
SILVER_TABLES: tuple[str, ...] = tuple(SILVER)
LOAD_ORDER: tuple[str, ...] = (
    tuple(DIMENSIONS) + ("games",) + tuple(BRIDGES) + ("metrics", "screenshots", "movies")
)

# The published layer as stored by an earlier load: live_* table -> silver table.
LIVE_TABLES: dict[str, str] = {
    "live_games": "games",
    "live_metrics": "metrics",
    "live_genres": "genres",
    "live_game_genre": "game_genre",
    "live_developers": "developers",
    "live_game_developer": "game_developer",
    "live_tags": "tags",
    "live_tags_games": "tags_games",
}
