"""Values at the edges of types, files and published layers keep their meaning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from silverloom.functions.numeric import cast_lenient
from silverloom.operators.profile import approx_members
from silverloom.schema import EXPORT_SCHEMA, GAMES
from silverloom.sources.bronze import read_export_csv
from silverloom.sources.csv_io import export_csv, read_csv_export
from silverloom.sources.layers import commit_run, current_run_id, read_layer, refresh_layer


def test_text_with_a_final_line_break_is_no_integer(spark):
    rows = spark.createDataFrame([("97\n",), ("97",), ("+5",), ("5 ",)], "v string")
    assert [r[0] for r in rows.select(cast_lenient("v")).collect()] == [None, 97, 5, None]


def test_a_list_column_without_names_has_no_members(spark):
    rows = spark.createDataFrame([("['A', 'B']", None), ("['A']", "[]")], "tags string, genres string")
    assert {tuple(r) for r in approx_members(rows, ["tags", "genres"]).collect()} == {("tags", 2), ("genres", 0)}


def test_refresh_keeps_values_wider_than_the_published_type(spark, scratch):
    names = GAMES.schema.fieldNames()
    row = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in GAMES.schema])
    games = row.withColumn("dlc_count", F.lit(40000).cast("long")).withColumn("game_id", F.lit(7).cast("long"))
    for _ in range(2):
        refresh_layer(spark, {"games": games.select(*reversed(names))}, scratch)
    back = read_layer(spark, scratch, specs={})["games"]
    assert back.columns == names
    assert [(r.game_id, r.dlc_count) for r in back.collect()] == [(7, 40000)]


def test_first_record_with_carriage_returns_reads_back(spark, scratch):
    rows = [(1, "a\r\nb\rc"), (2, "plain"), (3, None), (4, "")]
    export_csv(spark.createDataFrame(rows, "id int, note string").coalesce(1), f"{scratch}/out")
    back = read_csv_export(spark, f"{scratch}/out", spark.createDataFrame([], "id int, note string").schema)
    assert sorted(map(tuple, back.collect())) == rows


def test_export_whose_first_record_holds_carriage_returns(spark, scratch):
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in EXPORT_SCHEMA]
    record = spark.range(1).select(*columns).withColumn("name", F.lit("a\r\nb\rc"))
    record.coalesce(1).write.options(header="true", quote='"', escape='"', nullValue="\u0000", lineSep="\n").csv(f"{scratch}/in")
    assert [r["name"] for r in read_export_csv(spark, f"{scratch}/in").collect()] == ["a\r\nb\rc"]


def test_the_run_committed_last_is_current(spark, scratch):
    started = [f"{dt.datetime(2024, 1, 1, hour):%Y%m%dT%H}-run" for hour in (1, 2)]
    assert current_run_id(spark, scratch) is None
    for run in reversed(started):  # the earlier one takes longer
        commit_run(spark, scratch, run, ["games"])
    assert current_run_id(spark, scratch) == started[0]
