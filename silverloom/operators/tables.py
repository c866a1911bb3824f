"""Builders of the per-record silver tables: games, metrics, screenshots, movies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverloom.functions.dates import parse_date_multi
from silverloom.functions.numeric import cast_lenient, fill_null
from silverloom.functions.text import clean_list_column, is_non_blank
from silverloom.operators.keys import with_dense_id
from silverloom.schema import EXPORT_LINE, GAMES_BUILD_COLUMNS, METRICS_BUILD_COLUMNS


def build_games(export: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The 19 descriptive columns of every record, release date parsed.

    No filter and no dedupe: a repeated game id stays and is reported by the
    uniqueness check, which blocks publishing. ``keep`` columns lead the result.
    """
    cols = [
        parse_date_multi("release_date").alias("release_date") if c == "release_date" else F.col(c)
        for c in GAMES_BUILD_COLUMNS
    ]
    return export.select(*keep, *cols)


def rank_value(c: str = "score_rank"):
    """Rank text as a 16-bit integer; missing or invalid ranks become 0."""
    return fill_null(cast_lenient(c, "smallint"), 0, "smallint")


def build_metrics(export: DataFrame, row_order: Sequence[str] = (EXPORT_LINE,)) -> DataFrame:
    """One numbered row per record: ``metric_id`` = 1..N in file order, then
    the twelve metric columns with ``score_rank`` parsed leniently."""
    cols = [rank_value().alias("score_rank") if c == "score_rank" else F.col(c) for c in METRICS_BUILD_COLUMNS]
    narrow = export.select(*row_order, *cols)
    numbered = with_dense_id(narrow, list(row_order), "metric_id")
    return numbered.select("metric_id", *METRICS_BUILD_COLUMNS)


def build_media(
    export: DataFrame,
    column: str,
    id_column: str,
    row_order: Sequence[str] = (EXPORT_LINE,),
) -> DataFrame:
    """One numbered row per URL piece of ``column``: ``id_column, game_id, url``.

    Pieces are cleaned like any list but neither trimmed nor deduplicated; only
    NULL and empty pieces drop. Ids follow file order, then list position.
    Records are range-partitioned by file order first and cleaned after the
    shuffle, so the cleaning runs once per record.
    """
    records = export.select(*row_order, "game_id", column)

    def kept_pieces(partitioned: DataFrame) -> DataFrame:
        pieces = partitioned.select(*row_order, "game_id", F.posexplode(clean_list_column(column)).alias("position", "url"))
        return pieces.where(is_non_blank("url"))

    numbered = with_dense_id(
        records, [*row_order, "position"], id_column, range_by=list(row_order), after_partition=kept_pieces
    )
    return numbered.select(id_column, "game_id", "url")


def _tag_piece(kind: str):
    """A lambda for ``transform`` that tags each list piece with its table and place."""
    return lambda piece, i: F.struct(F.lit(kind).alias("kind"), i.alias("position"), piece.alias("url"))


def metric_values() -> list[Column]:
    """The columns of a metrics row, but for its id, from an export record."""
    return [rank_value().alias("score_rank") if c == "score_rank" else F.col(c) for c in METRICS_BUILD_COLUMNS]


def build_numbered_tables(
    export: DataFrame,
    media: Sequence[tuple[str, str]] = (("screenshots", "screenshot_id"), ("movies", "movie_id")),
    row_order: Sequence[str] = (EXPORT_LINE,),
) -> dict[str, DataFrame]:
    """``metrics`` and one table per ``(column, id column)`` in ``media``, all
    numbered in a single pass.

    Records are range-partitioned by file order once; inside each partition a
    record yields its metrics row and its kept URL pieces, each tagged with the
    table it belongs to, and numbering restarts per table. The result equals
    ``build_metrics`` and ``build_media`` for each column, with one shuffle and
    one staging write instead of one per table.
    """
    records = export.select(*row_order, *metric_values(), *[column for column, _ in media])

    def tagged_rows(partitioned: DataFrame) -> DataFrame:
        parts = [F.array(F.struct(F.lit("metrics").alias("kind"), F.lit(-1).alias("position"), F.lit(None).cast("string").alias("url")))]
        for column, _ in media:
            parts.append(
                F.transform(F.coalesce(clean_list_column(column), F.array().cast("array<string>")), _tag_piece(column))
            )
        rows = partitioned.select(*row_order, *METRICS_BUILD_COLUMNS, F.inline(F.concat(*parts)))
        is_metrics = F.col("kind") == F.lit("metrics")
        # URL rows need the game alone; their metrics columns are left empty.
        own = [c if c == "game_id" else F.when(is_metrics, F.col(c)).alias(c) for c in METRICS_BUILD_COLUMNS]
        return rows.where(is_metrics | is_non_blank("url")).select(*row_order, *own, "kind", "position", "url")

    numbered = with_dense_id(
        records,
        [*row_order, "position"],
        "__id",
        restart_by=["kind"],
        range_by=list(row_order),
        after_partition=tagged_rows,
    )
    tables = {
        "metrics": numbered.where(F.col("kind") == F.lit("metrics")).select(
            F.col("__id").alias("metric_id"), *METRICS_BUILD_COLUMNS
        )
    }
    for column, id_column in media:
        tables[column] = numbered.where(F.col("kind") == F.lit(column)).select(
            F.col("__id").alias(id_column), "game_id", "url"
        )
    return tables
