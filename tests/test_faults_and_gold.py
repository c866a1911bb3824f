"""Records that block a load are listed with their rules; the gold table holds every game."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from silverloom.jobs import export, silver
from silverloom.plans.faults import long_names, record_faults
from silverloom.plans.gold import publish_gold
from silverloom.schema import EXPORT_LINE


def test_fault_counts_agree_with_the_quality_report(spark, small_dir):
    found = export.record_faults(spark, small_dir).where("table_name IN ('games', 'metrics') AND rule <> 'unique'")
    counts = Counter((r.table_name, r.rule, r["columns"]) for r in found.collect())
    report = silver.silver_quality_report(spark, small_dir).where("table_name IN ('games', 'metrics') AND rule IN ('not_null', 'domain')")
    assert counts == Counter({(r.table_name, r.rule, r["columns"]): r.violations for r in report.collect() if r.violations})
    assert counts


def test_each_rule_lists_its_records(spark, small_dir):
    sound = export._export(spark, small_dir).join(export.record_faults(spark, small_dir), EXPORT_LINE, "left_anti").limit(1)
    line, game = F.col(EXPORT_LINE), F.col("game_id")
    rows = [
        sound.withColumn(EXPORT_LINE, F.lit(1).cast("long")).withColumn("game_id", F.lit(1).cast("long")),
        sound.withColumn(EXPORT_LINE, F.lit(2).cast("long")).withColumn("game_id", F.lit(2).cast("long")).withColumn("release_date", F.lit("Coming soon")),
        sound.withColumn(EXPORT_LINE, F.lit(3).cast("long")).withColumn("game_id", F.lit(3).cast("long")).withColumn("achievements", F.lit(40000).cast("long")),
        sound.withColumn(EXPORT_LINE, F.lit(4).cast("long")).withColumn("game_id", F.lit(4).cast("long")).withColumn("tags", F.lit("a," + "b" * 256 + "," + "c" * 300)),
        sound.withColumn(EXPORT_LINE, F.lit(5).cast("long")).withColumn("game_id", F.lit(6).cast("long")),
        sound.withColumn(EXPORT_LINE, F.lit(6).cast("long")).withColumn("game_id", F.lit(6).cast("long")),
    ]
    records = rows[0]
    for row in rows[1:]:
        records = records.union(row)
    found = record_faults(records).select(line, game, "table_name", "rule", "columns").collect()
    assert {tuple(r) for r in found} == {
        (2, 2, "games", "not_null", "release_date"),
        (3, 3, "metrics", "domain", "achievements"),
        (4, 4, "tags", "domain", "name"),
        *((k, 6, table, "unique", "game_id") for k in (5, 6) for table in ("games", "metrics")),
    }
    assert len(found) == 7


def test_only_lists_that_may_hold_a_long_name_are_cleaned(spark):
    lists = ["ä" * 255, "ä" * 256, "x" * 256, "b," * 200, " " * 300 + "c", "(" + "d" * 300 + ")", "['" + "e" * 255 + "']", "", None]
    rows = spark.createDataFrame(list(enumerate(lists)), "line int, tags string")
    rows = rows.selectExpr("line", *[f"tags AS {c}" if c == "tags" else f"CAST(NULL AS string) AS {c}" for c in ("tags", "genres", "categories", "supported_languages")])
    found = rows.select("line", F.array_compact(F.array(*long_names())).alias("broken"))
    assert [r.line for r in found.where("size(broken) > 0").collect()] == [1, 2]
    assert "octet_length(tags" in found._jdf.queryExecution().optimizedPlan().toString()


def test_gold_row_of_every_game(spark, scratch):
    def table(rows, schema):
        return spark.createDataFrame(rows, schema)

    layer = {
        "games": table([(1, "One"), (2, "Two")], "game_id long, name string")
        .selectExpr("*", "date'2020-01-02' release_date", "1.5D price", "true windows", "false mac", "false linux"),
        "metrics": table([(8, 1, 80), (7, 1, 70), (9, 5, 90)], "metric_id long, game_id long, positive int")
        .selectExpr("*", "1 negative", "2S user_score", "3 average_playtime_forever", "4 median_playtime_forever"),
        "genres": table([(1, "rpg"), (2, "RPG")], "genre_id long, name string"),
        "game_genre": table([(1, 1), (1, 2), (1, 3), (5, 1)], "game_id long, genre_id long"),
        "developers": table([(1, "Same"), (2, "Same")], "developer_id long, name string"),
        "game_developer": table([(1, 1), (1, 2)], "game_id long, developer_id long"),
        "tags": table([(1, "x")], "tag_id long, name string"),
        "tags_games": table([(2, 1)], "game_id long, tag_id long"),
    }
    for _ in range(2):  # a rerun replaces the table
        gold = publish_gold(spark, layer, scratch)
    rows = {r.game_id: r for r in gold.collect()}
    assert gold.count() == 2
    assert (rows[1].positive, rows[1].genres, rows[1].developers, rows[1].tags) == (70, ["RPG", "rpg"], ["Same", "Same"], [])
    assert (rows[2].positive, rows[2].genres, rows[2].developers, rows[2].tags) == (None, [], [], ["x"])
