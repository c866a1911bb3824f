"""Whole-layer jobs: SQL agreement where the result is fixed by the tables, and
the invariants of the load, refresh and report suite."""

from __future__ import annotations

import os

import pytest

from silverloom.jobs import live, silver
from silverloom.schema import SILVER_TABLES
from tests.helpers import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["normalize_many", "csv_export", "table_load"])
def test_matches_sql(spark, data_root, scale, name):
    data_dir = os.path.join(data_root, scale)
    cols, rows = duckdb_rows(data_dir, getattr(silver, name.upper() + "_SQL"))
    assert_same_rows(getattr(silver, name)(spark, data_dir), cols, rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_load_summary_agrees_with_quality_report(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    summary = {r["table_name"]: r for r in silver.bronze_to_silver(spark, data_dir).collect()}
    assert list(summary) == list(SILVER_TABLES)
    report = silver.silver_quality_report(spark, data_dir).collect()
    per_table = {}
    for r in report:
        per_table[r["table_name"]] = per_table.get(r["table_name"], 0) + r["violations"]
    assert {n: r["violations"] for n, r in summary.items()} == per_table
    published = {r["published"] for r in summary.values()}
    assert published == {sum(per_table.values()) == 0}
    refreshed = {r["table_name"]: r["row_count"] for r in silver.layer_refresh(spark, data_dir).collect()}
    assert refreshed == {n: r["row_count"] for n, r in summary.items()}


def test_a_refresh_rerun_copies_the_rows_built_before(spark, small_dir, monkeypatch):
    plain, runs = silver.refresh_layer, []

    def kept(session, tables, target):
        runs.append((target, plain(session, tables, target), tables))
        return runs[-1][1]

    monkeypatch.setattr(silver, "refresh_layer", kept)
    silver.layer_refresh(spark, small_dir)
    (target, first, _), (again, second, tables) = runs
    assert target == again and first != second and list(tables) == list(SILVER_TABLES)
    for name in SILVER_TABLES:
        assert all(f"/runs/{first}/{name}/" in file for file in tables[name].inputFiles())
        was, now = (spark.read.parquet(f"{target}/runs/{run}/{name}") for run in (first, second))
        assert was.schema == now.schema and was.exceptAll(now).isEmpty() and now.exceptAll(was).isEmpty()


def test_validated_publish_of_live_tables(spark, data_root):
    rows = silver.validated_publish(spark, os.path.join(data_root, "sf0.001")).collect()
    assert {r["table_name"] for r in rows} == {
        "live_games", "live_metrics", "live_genres", "live_game_genre",
        "live_developers", "live_game_developer", "live_tags", "live_tags_games",
    }
    assert all(r["violations"] == 0 and r["published"] for r in rows)


def test_report_suite_counts_each_report(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    counts = {r["report"]: r["row_count"] for r in silver.report_suite(spark, data_dir).collect()}
    for name, count in counts.items():
        assert getattr(live, name)(spark, data_dir).count() == count, name


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_quality_report_and_load_match_sql(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    for name in ("silver_quality_report", "bronze_to_silver", "validated_publish"):
        cols, rows = duckdb_rows(data_dir, getattr(silver, name.upper() + "_SQL"))
        assert_same_rows(getattr(silver, name)(spark, data_dir), cols, rows)
