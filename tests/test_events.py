"""Sessions and clicks before errors. All events are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from silverloom.jobs import events as jobs
from silverloom.operators.events import latest_before, sessions
from silverloom.streaming.event_log import EVENTS_SCHEMA, read_sessions, run_event_log
from tests.helpers import assert_same_rows, duckdb_rows

START = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(jobs.event_sessions, jobs.EVENT_SESSIONS_SQL), (jobs.error_context, jobs.ERROR_CONTEXT_SQL)])
def test_jobs_match_their_statements(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), *duckdb_rows(data_dir, sql))


def log(seed: int, n: int) -> list[tuple]:
    """Events of three users, of whom one has most; many share a time."""
    draw = random.Random(seed)
    return [
        (k, START + dt.timedelta(minutes=5 * draw.randint(0, 4000)), draw.choice([1, 1, 1, 1, 2, 3]), draw.choice(["click", "error", "view"]), 0.0, "")
        for k in range(n)
    ]


def test_late_and_repeated_events_and_a_restart(spark, scratch):
    """What arrives in any order, twice and with a stop between equals one plain pass."""
    rows = log(1, 300)
    random.Random(2).shuffle(rows)
    landing, out, ckpt = (os.path.join(scratch, d) for d in ("landing", "out", "ckpt"))
    gap = dt.timedelta(hours=3)
    for part in (rows[:200], rows[150:]):
        spark.createDataFrame(part, EVENTS_SCHEMA).repartition(3).write.mode("append").parquet(landing)
        run_event_log(spark, landing, out, ckpt, max_files_per_trigger=2)
    expected = []
    for user in (1, 2, 3):
        own = sorted(r[1] for r in rows if r[2] == user)
        first = 0
        for k in range(1, len(own) + 1):
            if k == len(own) or own[k] - own[k - 1] >= gap:
                expected.append((user, own[first], own[k - 1], k - first))
                first = k
    assert sorted(map(tuple, read_sessions(spark, out, gap).collect())) == sorted(expected)


def test_events_exactly_a_gap_apart(spark):
    times = [0, 60, 119, 180, 240]
    events = spark.createDataFrame([(k, START + dt.timedelta(minutes=m), 1) for k, m in enumerate(times)], "event_id long, ts timestamp_ntz, user_id long")
    found = sessions(events, dt.timedelta(minutes=60)).orderBy("session_start").collect()
    assert [r.events for r in found] == [1, 2, 1, 1]
    assert sessions(events.limit(0), dt.timedelta(minutes=60)).count() == 0


def test_latest_before_equals_a_plain_search(spark):
    rows = log(3, 400)
    events = spark.createDataFrame(rows, EVENTS_SCHEMA).select("event_id", "user_id", "ts", "event_type")
    errors, clicks = events.where("event_type = 'error'"), events.where("event_type = 'click'").select("event_id", "user_id", "ts")
    found = {r.event_id: r.click and (r.click.ts, r.click.event_id) for r in latest_before(errors, clicks, "user_id", "ts", "click").collect()}
    expected = {
        k: max(((t, j) for j, t, u, kind, *_ in rows if kind == "click" and u == user and t < ts), default=None)
        for k, ts, user, name, *_ in rows
        if name == "error"
    }
    assert found == expected
