"""Loads that set faulty records aside, and merges that keep published ids."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrameWriter

from silverloom.plans.faults import record_faults
from silverloom.plans import merge
from silverloom.plans.merge import MERGED_LISTS, member_counts, merge_export, merge_members
from silverloom.plans.quarantine import SUPERSEDED, load_sound_records, split_export
from silverloom.schema import EXPORT_LINE, LIST_COLUMN_BY_SOURCE
from silverloom.sources.bronze import read_export_table
from silverloom.sources.catalog import read_live_layer
from silverloom.sources.layers import LayerConflict, commit_run, current_version, read_layer, read_run, refresh_layer, write_run


def records(spark, data_dir, rows):
    """Copies of one sound record with other values; each row gives its changes."""
    export = read_export_table(spark, data_dir)
    sound = export.join(record_faults(export), EXPORT_LINE, "left_anti").orderBy(EXPORT_LINE).limit(1)
    found = None
    for changes in rows:
        row = sound.select(*[F.lit(changes[c]).cast(t).alias(c) if c in changes else c for c, t in sound.dtypes])
        found = row if found is None else found.unionByName(row)
    return found


def test_latest_sound_record_of_each_game_is_loaded(spark, small_dir, scratch):
    export = records(
        spark,
        small_dir,
        [
            {"export_line": 1, "game_id": 1},
            {"export_line": 2, "game_id": 2, "release_date": "Coming soon"},
            {"export_line": 3, "game_id": 3},
            {"export_line": 4, "game_id": 3, "name": "Later"},
            {"export_line": 5, "game_id": 3, "achievements": 40000},
        ],
    )
    counts = {r.table_name: r.row_count for r in load_sound_records(spark, export, f"{scratch}/work", f"{scratch}/layer").collect()}
    assert (len(counts), counts["games"], counts["metrics"], counts["quarantine"]) == (17, 2, 2, 3)
    layer = read_layer(spark, f"{scratch}/layer", specs={})
    assert {r.game_id for r in layer["games"].collect()} == {1, 3}
    assert layer["games"].where("game_id = 3").first().name == "Later"
    assert {r.export_line: r.reasons for r in layer["quarantine"].collect()} == {
        2: ["games.release_date: not_null"],
        3: [SUPERSEDED],
        5: ["metrics.achievements: domain"],
    }
    assert layer["quarantine"].columns == [*export.columns, "reasons"]


def test_few_rejected_records_are_joined_without_a_shuffle(spark, small_dir, scratch, monkeypatch):
    plans, plain = {}, DataFrameWriter.parquet

    def write(writer, path, *args, **kwargs):
        plans[path.rpartition("/")[2]] = writer._df._jdf.queryExecution().executedPlan().toString()
        plain(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write)
    loaded, rejected = split_export(spark, read_export_table(spark, small_dir), scratch)
    assert not rejected.isEmpty() and not loaded.isEmpty()
    assert "hashpartitioning" not in plans["judged"]


def test_export_without_a_sound_record(spark, small_dir, scratch):
    export = records(spark, small_dir, [{"export_line": 1, "game_id": 1, "release_date": "soon"}])
    counts = {r.table_name: r.row_count for r in load_sound_records(spark, export, f"{scratch}/work", f"{scratch}/layer").collect()}
    assert counts.pop("quarantine") == 1 and not any(counts.values())


def test_known_names_keep_their_smallest_id(spark):
    members = spark.createDataFrame([(5, "b"), (3, "b"), (7, "unused")], "tag_id long, name string")
    tokens = spark.createDataFrame([(1, "b"), (1, "z"), (2, "B"), (2, "z")], "game_id long, name string")
    merged, ids = merge_members(tokens, members, "tag_id")
    assert {tuple(r) for r in merged.collect()} == {(5, "b"), (3, "b"), (7, "unused"), (8, "B"), (9, "z")}
    assert {(r.name, r.member_id, r.games) for r in ids.collect()} == {("b", 3, 1), ("B", 8, 1), ("z", 9, 2)}


def test_merge_replaces_games_and_a_second_merge_changes_nothing(spark, small_dir, scratch):
    live = read_live_layer(spark, small_dir)
    known = live["games"].agg(F.min("game_id")).first()[0]
    export = records(
        spark,
        small_dir,
        [
            {"export_line": 1, "game_id": known, "name": "Renamed", "genres": "[]", "tags": "['Never seen', 'Indie']"},
            {"export_line": 2, "game_id": 2_000_000_000, "developers": "['Nobody yet']"},
        ],
    )
    loaded, _ = split_export(spark, export, f"{scratch}/work")
    write_run(merge_export(loaded, live), scratch, "once")
    once = read_run(spark, scratch, "once", list(live))
    twice = merge_export(loaded, once)
    for name, table in live.items():
        assert once[name].schema == table.schema
        assert once[name].exceptAll(twice[name]).isEmpty() and twice[name].exceptAll(once[name]).isEmpty()
    assert once["games"].count() == once["metrics"].count() == live["games"].count() + 1
    assert once["games"].where(F.col("game_id") == known).first().name == "Renamed"
    metric_id = live["metrics"].where(F.col("game_id") == known).first().metric_id
    assert once["metrics"].where(F.col("game_id") == known).first().metric_id == metric_id
    assert once["game_genre"].where(F.col("game_id") == known).isEmpty()
    assert once["tags_games"].where(F.col("game_id") == known).count() == 2
    for column in MERGED_LISTS:
        spec = LIST_COLUMN_BY_SOURCE[column]
        assert live[spec.dimension].exceptAll(once[spec.dimension]).isEmpty()
        others = live[spec.bridge].where(F.col("game_id") != known)
        assert others.exceptAll(once[spec.bridge]).isEmpty()
    found = {r.name: r.games for r in member_counts(once).where("dimension <> 'genres'").collect()}
    assert (found["Never seen"], found["Nobody yet"]) == (1, 1)


def test_overlapping_merges_lose_nothing(spark, small_dir, scratch, monkeypatch):
    """A second merge is published while the first one is still at work."""
    live = read_live_layer(spark, small_dir)
    changes = [{"export_line": k, "game_id": 2_000_000_000 + k, "developers": f"['Studio {k}']"} for k in (1, 2)]
    mine, theirs = (records(spark, small_dir, [c]) for c in changes)
    plain, runs = merge.merge_export, []

    def overtaken(given, layer):
        merged = plain(given, layer)
        if not runs:
            runs.append(None)
            runs[0] = merge.publish_merge(spark, theirs, scratch, first=live)
        return merged

    monkeypatch.setattr(merge, "merge_export", overtaken)
    run_id = merge.publish_merge(spark, mine, scratch, first=live)
    assert current_version(spark, scratch) == (2, run_id)
    layer = read_layer(spark, scratch, specs={})
    assert layer["games"].where("game_id > 2000000000").count() == 2
    names = layer["developers"].where("name LIKE 'Studio %'").collect()
    assert {r.name for r in names} == {"Studio 1", "Studio 2"} and len({r.developer_id for r in names}) == 2
    assert read_layer(spark, scratch, specs={}, run_id=runs[0])["games"].where("game_id > 2000000000").count() == 1


def test_a_run_on_an_old_version_is_refused(spark, scratch):
    tables = {"t": spark.range(3)}
    first = refresh_layer(spark, tables, scratch, specs={}, base=0)
    with pytest.raises(LayerConflict):
        refresh_layer(spark, {"t": spark.range(5)}, scratch, specs={}, base=0)
    assert current_version(spark, scratch) == (1, first) and read_layer(spark, scratch, specs={})["t"].count() == 3
    write_run(tables, scratch, "later")
    assert commit_run(spark, scratch, "later", list(tables)) == 2
