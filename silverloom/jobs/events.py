"""Jobs over the store's event log: one function of (spark, data_dir) each."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverloom.operators.events import latest_before
from silverloom.sources.storage import read_table, scratch_dir
from silverloom.streaming.event_log import read_sessions, run_event_log

SESSION_GAP = dt.timedelta(hours=6)


def event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's visits, from the event log read as a stream."""
    root = scratch_dir(spark, "event_sessions")
    # Spark streams folders and patterns only; this pattern also fits a single file.
    source = f"{data_dir.rstrip('/')}/{{events.parquet}}"
    run_event_log(spark, source, f"{root}/events", f"{root}/checkpoint")
    return read_sessions(spark, f"{root}/events", SESSION_GAP)


EVENT_SESSIONS_SQL = """
WITH known AS (SELECT DISTINCT event_id, user_id, ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
flagged AS (
    SELECT *, CASE WHEN ts - lag(ts) OVER in_time < INTERVAL 6 HOUR THEN 0 ELSE 1 END AS begins
    FROM known WINDOW in_time AS (PARTITION BY user_id ORDER BY ts, event_id)
),
numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS number FROM flagged
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events
FROM numbered GROUP BY user_id, number
"""


def error_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each error with its user's last click before it, however long ago."""
    events = read_table(spark, data_dir, "events").where("user_id IS NOT NULL AND ts IS NOT NULL")
    errors, clicks = (
        events.where(F.col("event_type") == kind).select("event_id", "user_id", "ts").distinct() for kind in ("error", "click")
    )
    found = latest_before(errors, clicks, "user_id", "ts", "click")
    return found.select("event_id", "user_id", "ts", F.col("click.event_id").alias("click_id"), F.col("click.ts").alias("click_ts"))


ERROR_CONTEXT_SQL = """
WITH known AS (SELECT DISTINCT event_id, user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
clicks AS (SELECT user_id, ts, max(event_id) AS event_id FROM known WHERE event_type = 'click' GROUP BY user_id, ts)
SELECT e.event_id, e.user_id, e.ts, c.event_id AS click_id, c.ts AS click_ts
FROM known e ASOF LEFT JOIN clicks c ON e.user_id = c.user_id AND e.ts > c.ts
WHERE e.event_type = 'error'
"""
