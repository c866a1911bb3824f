"""Distributed ids, dimensions, bridges, the skew-safe lookup and profiles."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from silverloom.operators import normalize
from silverloom.operators.keys import with_dense_id
from silverloom.operators.normalize import (
    build_bridges,
    build_dimensions,
    distinct_tokens,
    language_bridge,
    skew_safe_lookup,
)
from silverloom.operators.profile import approx_members
from silverloom.operators.tables import build_media, build_metrics, build_numbered_tables
from silverloom.operators.tokens import stacked_names
from silverloom.sources.bronze import read_export_table


def test_dense_id_matches_row_number_under_any_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("s"))
    expected = {r["s"]: i + 1 for i, r in enumerate(df.orderBy("k", "s").collect())}
    for parts in (1, 3, 17):
        got = with_dense_id(df.repartition(parts), ["k", "s"], "rid", num_partitions=parts)
        assert {r["s"]: r["rid"] for r in got.collect()} == expected


def test_dense_id_descending_and_restart(spark):
    rows = [("a", 3), ("a", 1), ("a", 2), ("b", 10), ("b", 20), ("c", 5)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = with_dense_id(df, [F.col("v").desc()], "n", restart_by=["g"], num_partitions=4)
    assert sorted((r["g"], r["v"], r["n"]) for r in got.collect()) == [
        ("a", 1, 3), ("a", 2, 2), ("a", 3, 1), ("b", 10, 2), ("b", 20, 1), ("c", 5, 1)
    ]


def test_dimension_ids_follow_byte_order(spark):
    # Made-up tokens: names b, Z, a, a give Z=1, a=2, b=3.
    tokens = spark.createDataFrame(
        [(1, "developers", "b"), (2, "developers", "Z"), (3, "developers", "a"), (4, "developers", "a")],
        "game_id bigint, list_column string, name string",
    )
    dims = build_dimensions(distinct_tokens(tokens))
    assert sorted((r["name"], r["member_id"], r["games"]) for r in dims.collect()) == [("Z", 1, 1), ("a", 2, 2), ("b", 3, 1)]


def test_names_of_stored_tokens_are_counted_once(spark, scratch):
    rows = [(1, "a", "tags"), (2, "a", "tags"), (2, None, "tags"), (None, "a", "genres"), (3, "x", "movies"), (4, "lost", None)]
    tokens = spark.createDataFrame(rows, "game_id bigint, name string, list_column string")
    tokens.write.partitionBy("list_column").parquet(scratch + "/tokens")
    stored = spark.read.schema(tokens.schema).parquet(scratch + "/tokens")
    plans = []

    def keep_plan(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return with_dense_id(df, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(normalize, "with_dense_id", keep_plan)
        results = [build_dimensions(t.where(F.col("list_column").isin("tags", "genres"))).collect() for t in (tokens, stored)]
    for result in results:
        assert {tuple(r) for r in result} == {("tags", 1, None, 1, True), ("tags", 2, "a", 2, True), ("genres", 1, "a", 1, True)}
    # Partitions pruned by the totals would make the two counts of names differ, so that neither is reused.
    assert plans and "dynamicpruning" not in plans[-1]


def test_skew_safe_lookup_equals_plain_join(spark):
    # One hot name on most facts, many cold ones.
    facts = spark.range(0, 20000).select(
        F.col("id").alias("game_id"),
        F.when(F.col("id") % 10 < 8, F.lit("Indie")).otherwise(F.concat(F.lit("t"), (F.col("id") % 997).cast("string"))).alias("name"),
    )
    weights = facts.groupBy("name").agg(F.count(F.lit(1)).alias("w"))
    dim = with_dense_id(weights, ["name"], "member_id")
    got = skew_safe_lookup(facts, dim.select("name", "member_id", "w"), ["name"], weight="w", hot_slices=100)
    plain = facts.join(dim.select("name", "member_id"), "name")
    assert got.select("game_id", "name", "member_id").exceptAll(plain.select("game_id", "name", "member_id")).count() == 0
    assert got.count() == plain.count() == 20000


def test_bridge_union_of_repeated_game_records(spark):
    # A game exported twice with different lists gets the union of their names.
    export = spark.createDataFrame(
        [(1, "['A', 'B']"), (1, "['B', 'C']"), (2, "[]"), (3, None), (4, " , ")],
        "game_id bigint, developers string",
    )
    tokens = distinct_tokens(stacked_names(export, ["developers"]))
    dims = build_dimensions(tokens)
    pairs = build_bridges(tokens, dims)
    assert dict(pairs.dtypes)["game_id"] == "int"
    assert sorted((r["game_id"], r["member_id"]) for r in pairs.collect()) == [(1, 1), (1, 2), (1, 3)]


def test_full_audio_flag(spark):
    # Supported English,French; audio English,English,Korean.
    export = spark.createDataFrame(
        [(7, "English,French", "English,English,Korean")],
        "game_id bigint, supported_languages string, full_audio_languages string",
    )
    tokens = distinct_tokens(stacked_names(export, ["supported_languages", "full_audio_languages"]))
    supported = tokens.where("list_column = 'supported_languages'")
    audio = tokens.where("list_column = 'full_audio_languages'")
    langs = build_dimensions(supported)
    flagged = language_bridge(supported, audio, langs)
    named = flagged.join(langs.select(F.col("member_id").alias("language_id"), "name"), "language_id")
    assert sorted((r["name"], r["has_full_audio"]) for r in named.collect()) == [("English", True), ("French", False)]
    raw = language_bridge(supported, audio, langs, fill=False)
    assert sorted(r["full_audio"] is None for r in raw.collect()) == [False, True]


def test_approx_members_within_five_percent(spark, data_root):
    export = read_export_table(spark, os.path.join(data_root, "sf0.01"))
    columns = ["supported_languages", "categories", "genres", "tags", "developers", "publishers"]
    approx = {r["list_column"]: r["approx_members"] for r in approx_members(export, columns).collect()}
    exact = {
        r["list_column"]: r["n"]
        for r in distinct_tokens(stacked_names(export, columns))
        .groupBy("list_column")
        .agg(F.countDistinct("name").alias("n"))
        .collect()
    }
    assert set(approx) == set(exact)
    for c in columns:
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c], (c, approx[c], exact[c])


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], "game_id bigint, list_column string, name string")
    assert with_dense_id(empty, ["name"], "n").count() == 0
    dims = build_dimensions(distinct_tokens(empty))
    assert dims.count() == 0
    assert build_bridges(empty, dims).count() == 0


def test_one_pass_numbering_equals_separate_builders(spark, data_root):
    for scale in ("sf0.001", "odd"):
        export = read_export_table(spark, os.path.join(data_root, scale))
        together = build_numbered_tables(export)
        separate = {
            "metrics": build_metrics(export),
            "screenshots": build_media(export, "screenshots", "screenshot_id"),
            "movies": build_media(export, "movies", "movie_id"),
        }
        for name, df in separate.items():
            assert together[name].dtypes == df.dtypes, name
            assert together[name].exceptAll(df).count() == 0 and df.exceptAll(together[name]).count() == 0, name
