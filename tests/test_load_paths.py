"""The load from CSV files (file order) agrees with the load from the stored
export (export_line order), and library plans stay on the JVM."""

from __future__ import annotations

import os

import pytest

import silverloom.jobs.export as export_jobs
import silverloom.jobs.live as live_jobs
from silverloom.plans.silver import build_silver, stage_export
from silverloom.schema import EXPORT_COLUMNS, EXPORT_LINE
from silverloom.sources.bronze import SOURCE_ORDER, read_export_csv, read_export_table
from silverloom.sources.csv_io import CSV_WRITE_OPTIONS


def test_csv_load_matches_table_load(spark, data_root, scratch):
    export = read_export_table(spark, os.path.join(data_root, "sf0.001"))
    csv_dir = os.path.join(scratch, "csv")
    ordered = export.repartitionByRange(3, EXPORT_LINE).sortWithinPartitions(EXPORT_LINE)
    ordered.select(*EXPORT_COLUMNS).write.options(**{**CSV_WRITE_OPTIONS, "header": "true"}).csv(csv_dir)

    from_csv = read_export_csv(spark, csv_dir, with_source_order=True)
    from_csv = stage_export(spark, from_csv, os.path.join(scratch, "work_csv"))
    csv_tables = build_silver(spark, from_csv, os.path.join(scratch, "work_csv"), row_order=SOURCE_ORDER)
    table_tables = build_silver(spark, export, os.path.join(scratch, "work_table"))
    for name in ("metrics", "screenshots", "movies", "games", "tags", "tags_games", "game_language"):
        a, b = csv_tables[name], table_tables[name]
        assert a.count() == b.count(), name
        assert a.exceptAll(b).count() == 0, name


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "job",
    [
        export_jobs.build_bridge,
        export_jobs.bridge_membership_flag,
        export_jobs.key_by_list_position,
        export_jobs.repeated_game_ids,
        export_jobs.export_changes,
        live_jobs.prolific_developers,
        live_jobs.top_tag_best_rated,
        live_jobs.sort_rows,
    ],
)
def test_plans_have_no_python_udf(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_reports_push_filters_to_the_scan(spark, small_dir):
    plan = live_jobs.acclaimed_in_genre(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(release_date), GreaterThanOrEqual(release_date" in plan
    assert "EqualTo(name,RPG)" in plan


def test_bridge_lookup_broadcasts_only_hot_names(spark, small_dir):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = export_jobs.build_bridge(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
