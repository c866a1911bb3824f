"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLE_NAMES = (
    "game_export", "live_games", "live_metrics", "live_genres", "live_game_genre",
    "live_developers", "live_game_developer", "live_tags", "live_tags_games",
    "next_export", "events",
)


def duckdb_rows(data_dir: str, sql: str):
    """Run ``sql`` in DuckDB with each stored table registered as a view."""
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_bag(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, expected_cols, expected_rows, ordered: bool = False):
    got_cols = spark_df.columns
    assert got_cols == list(expected_cols), (got_cols, expected_cols)
    got = [tuple(r) for r in spark_df.collect()]
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected_rows]
    else:
        a, b = as_bag(got), as_bag(expected_rows)
        assert len(a) == len(b), (len(a), len(b))
        assert a == b
