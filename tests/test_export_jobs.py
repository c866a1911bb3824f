"""Jobs over the raw export agree with their SQL statements."""

from __future__ import annotations

import os

import pytest

from silverloom.jobs import export
from tests.helpers import assert_same_rows, duckdb_rows

NAMES = [
    "project_columns", "filter_non_blank", "explode_list", "clean_list_column",
    "strip_list_syntax", "escapes_to_delimiter", "markup_to_delimiter", "strip_annotations",
    "strip_marker", "split_delimited", "normalize_whitespace", "parse_date_multi",
    "cast_lenient", "fill_null", "cast_strict", "build_games", "build_metrics",
    "build_screenshots", "build_movies", "build_dimension", "build_bridge",
    "bridge_membership_flag", "join_left_composite", "apply_defaults", "key_by_row_order",
    "key_by_list_position", "join_key_lookup", "dedupe_by_key", "repeated_game_ids",
    "language_coverage",
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, data_root, scale, name):
    data_dir = os.path.join(data_root, scale)
    cols, rows = duckdb_rows(data_dir, getattr(export, name.upper() + "_SQL"))
    df = getattr(export, name)(spark, data_dir)
    assert_same_rows(df, cols, rows)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_export_changes(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    cols, rows = duckdb_rows(data_dir, export.EXPORT_CHANGES_SQL)
    assert_same_rows(export.export_changes(spark, data_dir), cols, rows)
    assert {r[1] for r in rows} == {"new", "changed", "unchanged", "gone"}
