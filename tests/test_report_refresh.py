"""The refreshed report against one computed anew. Records are made up for the tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from silverloom.jobs import silver
from silverloom.plans import merge
from silverloom.plans.gold import MEMBER_LISTS, gold_games
from silverloom.plans.quarantine import split_export
from silverloom.plans.report_refresh import read_report, refresh_report, store_report
from silverloom.sources.bronze import read_export_table
from silverloom.sources.catalog import read_live_layer
from silverloom.sources.layers import read_layer
from tests.helpers import as_bag


def computed_anew(layer):
    games = gold_games(layer).withColumn("lists", F.array(*[F.struct(F.lit(c).alias("dimension"), F.array_distinct(c).alias("names")) for c in MEMBER_LISTS]))
    names = games.select("*", F.explode("lists").alias("of")).select("*", "of.dimension", F.explode("of.names").alias("member"))
    return names.groupBy("dimension", F.col("member").alias("name")).agg(
        F.count(F.lit(1)), F.avg("price"), F.max("release_date"),
        F.coalesce(F.sum("positive"), F.lit(0)), F.coalesce(F.sum("negative"), F.lit(0)),
    )


def assert_current(report, layer):
    assert as_bag(map(tuple, report.collect())) == as_bag(map(tuple, computed_anew(layer).collect()))


def test_follows_several_merges(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    before = read_live_layer(spark, data_dir)
    store_report(before, f"{scratch}/report-0")
    assert_current(read_report(spark, f"{scratch}/report-0"), before)
    export = read_export_table(spark, data_dir)
    moved = export.where("game_id % 3 = 0").withColumns(
        {"release_date": F.lit("Jan 2001"), "price": F.lit(0.1), "tags": F.lit("['Only one']"), "genres": F.lit(None).cast("string")}
    )
    exports = [export, export, moved]
    for k, export in enumerate(exports, start=1):
        records, _ = split_export(spark, export, f"{scratch}/work-{k}")
        run_id = merge.publish_merge(spark, records, f"{scratch}/layer", first=before)
        after = read_layer(spark, f"{scratch}/layer", specs={}, run_id=run_id)
        refresh_report(spark, f"{scratch}/report-{k - 1}", records, before, after, f"{scratch}/report-{k}")
        assert_current(read_report(spark, f"{scratch}/report-{k}"), after)
        before = after
    first, again = (as_bag(map(tuple, read_report(spark, f"{scratch}/report-{k}").collect())) for k in (1, 2))
    assert first == again == as_bag(map(tuple, silver.report_refresh(spark, data_dir).collect()))


def test_links_to_members_that_appear_later(spark, small_dir, scratch):
    """A link to an unknown developer counts once a merge gives its id to a new name."""
    before = read_live_layer(spark, small_dir)
    untouched = before["games"].agg(F.max("game_id")).first()[0]
    new_id = before["developers"].agg(F.max("developer_id")).first()[0] + 1
    link = spark.createDataFrame([(untouched, new_id)], "game_id long, developer_id long")
    before["game_developer"] = before["game_developer"].unionByName(link.to(before["game_developer"].schema))
    export = read_export_table(spark, small_dir)
    record = export.where(F.col("game_id") != untouched).orderBy("export_line").limit(1).withColumn("developers", F.lit("['Never seen']"))
    store_report(before, f"{scratch}/old")
    run_id = merge.publish_merge(spark, record, f"{scratch}/layer", first=before)
    after = read_layer(spark, f"{scratch}/layer", specs={}, run_id=run_id)
    refresh_report(spark, f"{scratch}/old", record, before, after, f"{scratch}/new")
    report = read_report(spark, f"{scratch}/new")
    assert report.where("name = 'Never seen'").first().games == 2
    assert_current(report, after)
