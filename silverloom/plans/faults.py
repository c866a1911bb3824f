"""Export records that block a load, with the rules they break."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverloom.functions.dates import parse_date_multi
from silverloom.functions.text import clean_list_column, normalize_whitespace
from silverloom.operators.quality import DOMAIN, MAX_NAME_CHARS, UNIQUE, broken_rules
from silverloom.operators.tables import rank_value
from silverloom.schema import EXPORT_LINE, GAMES_BUILD_COLUMNS, LIST_COLUMNS, METRICS_BUILD_COLUMNS, SILVER, VARCHAR255

FAULT_COLUMNS = (EXPORT_LINE, "game_id", "table_name", "rule", "columns")


def _rule(table: str, rule: str, column: str):
    return F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("columns"))


def long_names() -> list[Column]:
    """For each list whose dimension limits names: the broken rule if a name is too long.
    Cleaning never adds characters, so only lists with more bytes than that are cleaned."""
    limited = [c.source for c in LIST_COLUMNS if ("name", VARCHAR255) in SILVER[c.dimension].domains]

    def too_long(piece):
        return F.char_length(normalize_whitespace(piece)) > MAX_NAME_CHARS

    return [
        F.when((F.octet_length(c) > MAX_NAME_CHARS) & F.exists(clean_list_column(c), too_long), _rule(c, DOMAIN, "name"))
        for c in limited
    ]


def repeated_games(export: DataFrame) -> DataFrame:
    """Every record whose game id another record holds too; ids are counted before
    the join, so only repeated ones take part."""
    repeated = export.where("game_id IS NOT NULL").groupBy("game_id").count().where("count > 1")
    rows = export.select(EXPORT_LINE, "game_id").join(repeated, "game_id", "left_semi")
    return rows.select(EXPORT_LINE, "game_id", F.inline(F.array(*[_rule(t, UNIQUE, "game_id") for t in ("games", "metrics")])))


def own_faults(export: DataFrame) -> DataFrame:
    """One row per export record and rule that its own values break, in one scan."""
    built = {"release_date": parse_date_multi("release_date"), "score_rank": rank_value()}
    columns = list(dict.fromkeys([*GAMES_BUILD_COLUMNS, *METRICS_BUILD_COLUMNS]))
    rows = export.select(EXPORT_LINE, *[built.get(c, F.col(c)).alias(c) for c in columns], F.array(*long_names()).alias("__names"))
    broken = [broken_rules(SILVER[t], own) for t, own in (("games", GAMES_BUILD_COLUMNS), ("metrics", METRICS_BUILD_COLUMNS))]
    return rows.select(EXPORT_LINE, "game_id", F.inline(F.array_compact(F.concat(*broken, "__names")))).select(*FAULT_COLUMNS)


def record_faults(export: DataFrame) -> DataFrame:
    """One row per export record and rule that it breaks: missing and unparseable
    required values, values out of range, overlong names, repeated game ids. The rules
    are those of the published tables, so a record without a row blocks no load."""
    return own_faults(export).unionByName(repeated_games(export)).select(*FAULT_COLUMNS)
