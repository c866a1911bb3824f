"""Jobs over the published layer agree with their SQL statements."""

from __future__ import annotations

import os

import pytest

from silverloom.jobs import live
from tests.helpers import assert_same_rows, duckdb_rows

CASES = [
    ("filter_conjunctive", False),
    ("filter_recent_months", False),
    ("join_one_to_one", False),
    ("join_through_bridge", False),
    ("join_cross_total", False),
    ("distinct_values", False),
    ("count_global", False),
    ("count_grouped", False),
    ("avg_grouped", False),
    ("having_filter", False),
    ("key_by_sorted_value", False),
    ("sort_rows", True),
    ("top_k_groups", False),
    ("top_k_by_score", False),
    ("derive_columns", False),
    ("percent_of_total", False),
    ("safe_ratio", False),
    ("release_calendar", False),
    ("developer_portfolio", False),
    ("tag_trends", False),
    ("price_bands", False),
    ("platform_mix", False),
    ("owner_brackets", False),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,ordered", CASES)
def test_matches_sql(spark, data_root, scale, name, ordered):
    data_dir = os.path.join(data_root, scale)
    sql = getattr(live, name.upper() + "_SQL")
    cols, rows = duckdb_rows(data_dir, sql)
    df = getattr(live, name)(spark, data_dir)
    assert_same_rows(df, cols, rows, ordered=ordered)
