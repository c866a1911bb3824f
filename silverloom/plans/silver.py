"""The load: one export to the 16 silver tables.

Plan, for an export of any size:

1. one pass over the six list columns and the full-audio column emits distinct
   ``(game_id, list_column, name)`` tokens, written once as a table partitioned
   by ``list_column`` (each later step reads only its own column's tokens);
2. all six dimensions are numbered in one distributed sort over the distinct
   names and written the same way;
3. each bridge resolves names to ids with the skew-safe lookup; the language
   bridge first joins the full-audio tokens on ``(game_id, name)``;
4. games is a projection of the export; metrics, screenshots and movies get
   file-order ids in one pass (records are range-partitioned once and each
   partition emits all three kinds of rows).

Intermediates go to ``work_dir``, a folder in the shared checkpoint area, so
lineage stays short and a lost executor only recomputes from written files.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverloom.operators.normalize import (
    build_bridges,
    build_dimensions,
    distinct_tokens,
    language_bridge,
)
from silverloom.operators.tables import build_games, build_numbered_tables
from silverloom.operators.tokens import stacked_names
from silverloom.schema import EXPORT_LINE, FULL_AUDIO_COLUMN, LIST_COLUMNS, SILVER_TABLES
from silverloom.sources.layers import publish_validated

TOKEN_COLUMNS = tuple(c.source for c in LIST_COLUMNS) + (FULL_AUDIO_COLUMN,)
# Stored layouts of the intermediates; the partition column comes last.
TOKENS_SCHEMA = "game_id bigint, name string, list_column string"
DIMENSIONS_SCHEMA = "member_id int, name string, games bigint, hot boolean, list_column string"
DIMENSION_COLUMNS = tuple(c.source for c in LIST_COLUMNS)


def write_tokens(export: DataFrame, path: str, columns: Sequence[str] = TOKEN_COLUMNS) -> None:
    """Distinct name tokens of ``columns``, partitioned by list column."""
    tokens = distinct_tokens(stacked_names(export, columns))
    tokens.write.partitionBy("list_column").parquet(path)


def write_dimensions(tokens: DataFrame, path: str, columns: Sequence[str] = DIMENSION_COLUMNS) -> None:
    """All dimensions, numbered per list column, partitioned by list column."""
    dims = build_dimensions(tokens.where(F.col("list_column").isin(list(columns))))
    dims.write.partitionBy("list_column").parquet(path)


def tokens_of(tokens: DataFrame, column: str) -> DataFrame:
    return tokens.where(F.col("list_column") == column)


def build_normalized(spark: SparkSession, export: DataFrame, work_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Six dimensions and six bridges keyed by silver table name, plus the
    combined dimension frame ``list_column, member_id, name, games``."""
    write_tokens(export, f"{work_dir}/tokens")
    tokens = spark.read.schema(TOKENS_SCHEMA).parquet(f"{work_dir}/tokens")
    write_dimensions(tokens, f"{work_dir}/dimensions")
    dims = spark.read.schema(DIMENSIONS_SCHEMA).parquet(f"{work_dir}/dimensions")

    tables: dict[str, DataFrame] = {}
    for spec in LIST_COLUMNS:
        dim = tokens_of(dims, spec.source)
        tables[spec.dimension] = dim.select(F.col("member_id").alias(spec.id_column), "name")
        if spec.bridge == "game_language":
            tables[spec.bridge] = language_bridge(
                tokens_of(tokens, spec.source), tokens_of(tokens, FULL_AUDIO_COLUMN), dim
            )
        else:
            tables[spec.bridge] = build_bridges(tokens_of(tokens, spec.source), dim).select(
                "game_id", F.col("member_id").alias(spec.id_column)
            )
    return tables, dims


def build_silver(
    spark: SparkSession,
    export: DataFrame,
    work_dir: str,
    row_order: Sequence[str] = (EXPORT_LINE,),
) -> dict[str, DataFrame]:
    """The 16 silver tables built from ``export`` (not validated).

    ``row_order`` names the columns that give file order: ``export_line`` for a
    stored export, or ``SOURCE_ORDER`` for CSV read with its source order. The
    normalised tables and the numbered tables (metrics, screenshots and movies,
    numbered in one pass) do not depend on each other, so their eager steps run
    as concurrent Spark jobs.
    """
    steps = {
        "normalized": lambda: build_normalized(spark, export, work_dir)[0],
        "numbered": lambda: build_numbered_tables(export, row_order=row_order),
    }
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
        built = {name: future.result() for name, future in futures.items()}
    tables = {"games": build_games(export), **built["normalized"], **built["numbered"]}
    return {name: tables[name] for name in SILVER_TABLES}


def stage_export(spark: SparkSession, export: DataFrame, work_dir: str) -> DataFrame:
    """Materialise the export once as parquet (every column parsed, so a
    malformed CSV record fails here) and read it back for the later passes."""
    path = f"{work_dir}/export"
    export.write.parquet(path)
    return spark.read.parquet(path)


def load_export(
    spark: SparkSession,
    export: DataFrame,
    work_dir: str,
    target: str,
    row_order: Sequence[str] = (EXPORT_LINE,),
):
    """The whole load: parse the export once, build the 16 tables, check them
    and publish them all or nothing under ``target``.

    Returns ``(summary, run_id, published)`` as ``publish_validated`` does.
    """
    staged = stage_export(spark, export, work_dir)
    tables = build_silver(spark, staged, work_dir, row_order=row_order)
    return publish_validated(spark, tables, target)
