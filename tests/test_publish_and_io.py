"""Checks on seeded faults, the all-or-nothing publish, CSV round trips and the
restartable stream."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from silverloom.operators import quality
from silverloom.operators.conform import apply_defaults, conform
from silverloom.operators.normalize import distinct_tokens
from silverloom.operators.tokens import stacked_names
from silverloom.schema import BRIDGES, EXPORT_COLUMNS, GAMES, SILVER
from silverloom.sources.bronze import read_export_csv, read_export_table
from silverloom.sources.csv_io import export_csv, read_csv_export
from silverloom.sources.layers import current_run_id, publish_validated, read_layer
from silverloom.streaming.export_tokens import read_export_tokens, run_export_tokens

SMALL = {
    "games": ("game_id bigint, name string, release_date date, estimated_owners string, peak_ccu bigint, "
              "required_age bigint, price double, discount bigint, dlc_count bigint, header_image string, "
              "windows boolean, mac boolean, linux boolean"),
    "tags": "tag_id int, name string",
    "developers": "developer_id int, name string",
    "tags_games": "game_id int, tag_id int",
    "screenshots": "screenshot_id int, game_id bigint, url string",
}


def _game(i, date="2001-01-01", price=1.0):
    return (i, f"G{i}", date, "0 - 20000", 1, 0, price, 0, 0, "h", True, True, True)


def _tables(spark, games, tags=((1, "t"),), developers=((1, "d"),), links=((1, 1),), shots=((1, 1, "u"),)):
    games_df = spark.createDataFrame(games, SMALL["games"].replace("release_date date", "release_date string"))
    return {
        "games": games_df.withColumn("release_date", F.col("release_date").cast("date")),
        "tags": spark.createDataFrame(list(tags), SMALL["tags"]),
        "developers": spark.createDataFrame(list(developers), SMALL["developers"]),
        "tags_games": spark.createDataFrame(list(links), SMALL["tags_games"]),
        "screenshots": spark.createDataFrame(list(shots), SMALL["screenshots"]),
    }


def _counts(report):
    return {(r["table_name"], r["rule"], r["columns"]): r["violations"] for r in report.collect()}


def test_checks_find_seeded_faults(spark):
    tables = _tables(
        spark,
        [_game(1, date=None), _game(2, price=None), _game(2)],
        tags=[(1, "x" * 256)],
        developers=[(1, "y" * 256)],
        links=[(1, 1), (99, 1)],
        shots=[(1, None, "u")],
    )
    got = _counts(quality.quality_report(tables))
    assert got[("games", "not_null", "release_date")] == 1
    assert got[("games", "not_null", "price")] == 1
    assert got[("games", "unique", "game_id")] == 1
    assert got[("tags_games", "foreign_key", "game_id")] == 1
    assert got[("screenshots", "foreign_key", "game_id")] == 0
    assert got[("tags", "domain", "name")] == 1
    assert ("developers", "domain", "name") not in got
    assert sum(got.values()) == 5


def test_defaults_fill_only_absent_columns(spark):
    bridge = spark.createDataFrame([(1, 2)], "game_id int, language_id int")
    filled = apply_defaults(bridge, BRIDGES["game_language"])
    assert [tuple(r) for r in filled.collect()] == [(1, 2, False)]
    games = _tables(spark, [_game(1, price=None)])["games"]
    assert conform(games, GAMES).first()["price"] is None


def test_refused_publish_keeps_previous_layer(spark, scratch):
    root = os.path.join(scratch, "layer")
    good = _tables(spark, [_game(1), _game(2)], links=[(1, 1), (2, 1)])
    summary, first_run, ok = publish_validated(spark, good, root, SILVER)
    assert ok and all(r["published"] for r in summary.collect())
    bad = _tables(spark, [_game(1), _game(1)])
    summary, second_run, ok = publish_validated(spark, bad, root, SILVER)
    assert not ok
    rows = {r["table_name"]: r for r in summary.collect()}
    assert rows["games"]["violations"] == 1 and not rows["games"]["published"]
    assert current_run_id(spark, root) == first_run != second_run
    layer = read_layer(spark, root)
    assert layer["games"].count() == 2
    assert dict(layer["games"].dtypes)["game_id"] == "int"


def test_csv_round_trip_keeps_null_empty_quotes_and_breaks(spark, scratch):
    # Made-up values with commas, doubled quotes, padding and a line break.
    rows = [(1, None, "a"), (2, "", "b"), (3, ' x ,"q"\nline ', "c"), (4, "Ørnø 東京 🎮", None)]
    df = spark.createDataFrame(rows, "id int, s string, t string")
    path = os.path.join(scratch, "csv")
    export_csv(df, path)
    back = read_csv_export(spark, path, df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_csv_scan_ignores_header_and_fails_fast(spark, scratch):
    good = os.path.join(scratch, "good")
    os.makedirs(good)
    fields = ["7", '"A ""quoted"", name\nsecond line"'] + [""] * 38
    with open(os.path.join(good, "export.csv"), "w") as f:
        f.write("id,title\n" + ",".join(fields) + "\n")
    rows = read_export_csv(spark, good).collect()
    assert len(rows) == 1 and rows[0]["game_id"] == 7
    assert rows[0]["name"] == 'A "quoted", name\nsecond line'
    assert rows[0].asDict() == {**{c: None for c in EXPORT_COLUMNS}, "game_id": 7, "name": rows[0]["name"]}
    bad = os.path.join(scratch, "bad")
    os.makedirs(bad)
    with open(os.path.join(bad, "export.csv"), "w") as f:
        f.write("id,title\n7,short record\n")
    with pytest.raises(Exception):
        read_export_csv(spark, bad).collect()
    typed = os.path.join(scratch, "typed")
    os.makedirs(typed)
    with open(os.path.join(typed, "export.csv"), "w") as f:
        f.write("id\n" + ",".join(["not a number"] + [""] * 39) + "\n")
    with pytest.raises(Exception):
        read_export_csv(spark, typed).collect()


def test_stream_restart_loses_and_doubles_nothing(spark, data_root, scratch):
    export = read_export_table(spark, os.path.join(data_root, "sf0.001"))
    landing, out, ckpt = (os.path.join(scratch, d) for d in ("landing", "out", "ckpt"))
    middle = export.agg(F.percentile_approx("export_line", 0.5)).first()[0]
    first = export.where(F.col("export_line") <= middle)
    first.repartition(3).write.mode("append").parquet(landing)
    run_export_tokens(spark, landing, out, ckpt, max_files_per_trigger=1)
    partial = read_export_tokens(spark, out).count()
    # Second delivery: the rest plus a repeat of the first.
    export.repartition(2).write.mode("append").parquet(landing)
    run_export_tokens(spark, landing, out, ckpt, max_files_per_trigger=1)
    result = read_export_tokens(spark, out)
    expected = distinct_tokens(
        stacked_names(export, ["supported_languages", "categories", "genres", "tags", "developers", "publishers"])
    )
    assert 0 < partial < result.count()
    assert result.count() == expected.count()
    assert result.exceptAll(expected).count() == 0


def test_more_stored_triples_are_compared_by_more_tasks(spark, scratch):
    made_up = spark.range(4_000_000).select(
        F.col("id").alias("game_id"), F.lit("genres").alias("list_column"), F.lit("Indie").alias("name")
    )
    for batch in (made_up, made_up.where("game_id < 1000")):
        batch.write.mode("append").parquet(os.path.join(scratch, "out"))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        triples = read_export_tokens(spark, os.path.join(scratch, "out"))
        per_task = [r["count"] for r in triples.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert sum(per_task) == 4_000_000
    assert max(per_task) < 1_100_000


def test_checks_on_empty_tables_report_every_rule_as_zero(spark):
    tables = _tables(spark, [], tags=[], developers=[], links=[], shots=[])
    report = quality.quality_report(tables).collect()
    assert report and all(r["violations"] == 0 for r in report)
    assert {r["rule"] for r in report} == {"not_null", "unique", "foreign_key", "domain"}
