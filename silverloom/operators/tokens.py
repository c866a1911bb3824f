"""Explode cleaned list columns into name tokens.

A token is one piece of a cleaned list. ``list_pieces`` keeps every piece with
its 0-based position (blank ones included); ``list_names`` applies the
whitespace normalisation and drops blanks, which is what dimensions, bridges and
lookups consume. ``stacked_names`` emits tokens of several list columns in one
pass over the export, tagged with the column they came from, so the export is
scanned once however many dimensions are built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverloom.functions.text import clean_list_column, is_non_blank, normalize_whitespace


def list_pieces(df: DataFrame, column: str, keep: Sequence[str], *, piece: str = "piece") -> DataFrame:
    """One row per piece of ``column``: ``keep`` columns, ``position``, ``piece``.

    NULL lists give no row; ``[]`` gives one empty piece at position 0.
    """
    return df.select(*keep, F.posexplode(clean_list_column(column)).alias("position", piece))


def list_names(df: DataFrame, column: str, keep: Sequence[str], *, name: str = "name") -> DataFrame:
    """One row per non-blank cleaned name: ``keep`` columns, ``position`` (counted
    before blanks are dropped) and the whitespace-normalised ``name``."""
    pieces = list_pieces(df, column, keep, piece="__piece")
    return (
        pieces.select(*keep, "position", normalize_whitespace("__piece").alias(name))
        .where(is_non_blank(name))
    )


def stacked_names(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ("game_id",)) -> DataFrame:
    """Cleaned names of several list columns in one pass: ``keep`` columns,
    ``list_column`` (the source column's name) and ``name``; blanks dropped."""
    lists = F.array(
        *[
            F.struct(F.lit(c).alias("list_column"), clean_list_column(c).alias("pieces"))
            for c in columns
        ]
    )
    per_column = df.select(*keep, F.inline(lists))
    return (
        per_column.select(*keep, "list_column", F.explode("pieces").alias("__piece"))
        .select(*keep, "list_column", normalize_whitespace("__piece").alias("name"))
        .where(is_non_blank("name"))
    )
