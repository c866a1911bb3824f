"""Operators over events in time, safe for users with a large part of all events.

Times are compared in microseconds, whatever the session's time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Events of a user are looked through this much time at once.
SPAN = dt.timedelta(minutes=10)


def micros(time: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', CAST({time} AS TIMESTAMP_NTZ))")


def _length(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def sessions(events: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Visits of each user: ``user_id, session_start, session_end, events``.

    Events with the same ``event_id, user_id, ts`` are one; those without a user or time
    are left out. A visit ends when the next event is ``gap`` or more away. Events within
    the same slot of length ``gap`` always belong together, so slots are summed up first
    and only these summaries, few for any user, are put in order."""
    known = events.where("user_id IS NOT NULL AND ts IS NOT NULL").select("event_id", "user_id", "ts").distinct()
    slots = known.groupBy("user_id", F.floor(micros("ts") / _length(gap)).alias("slot")).agg(
        F.min("ts").alias("start"), F.max("ts").alias("end"), F.count(F.lit(1)).alias("n")
    )
    in_time = Window.partitionBy("user_id").orderBy("slot")
    apart = F.coalesce(micros("start") - F.lag(micros("end")).over(in_time) >= _length(gap), F.lit(True))
    numbered = slots.withColumn("apart", apart.cast("int")).withColumn("number", F.sum("apart").over(in_time))
    return numbered.groupBy("user_id", "number").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("n").alias("events")
    ).drop("number")


def latest_before(rows: DataFrame, others: DataFrame, by: str, time: str, latest: str) -> DataFrame:
    """Every row with ``latest``: the row of ``others`` with the same ``by`` and the last
    ``time`` strictly before its own, as a struct, or NULL. Of several at that time it is
    the one whose other columns are greatest, in their order.

    One sort finds it within spans of SPAN. What earlier spans hold is summed up to one
    row for each, so no task needs all rows of one value of ``by``. Rows where ``by`` or
    ``time`` is NULL have none."""
    found = F.struct(time, *[c for c in others.columns if c not in (by, time)])
    span = F.floor(F.col("__at") / _length(SPAN)).alias("__span")
    given = rows.select(by, micros(time).alias("__at"), F.struct("*").alias("__row"), F.lit(None).alias("__other"))
    sought = others.where(F.col(by).isNotNull() & F.col(time).isNotNull()).select(
        by, micros(time).alias("__at"), F.lit(None).alias("__row"), found.alias("__other")
    )
    both = given.unionByName(sought).select("*", span)
    within = Window.partitionBy(by, "__span").orderBy("__at").rangeBetween(Window.unboundedPreceding, -1)
    near = both.withColumn("__near", F.max("__other").over(within)).where("__row IS NOT NULL")
    earlier = Window.partitionBy(by).orderBy("__span").rowsBetween(Window.unboundedPreceding, -1)
    spans = both.groupBy(by, "__span").agg(F.max("__other").alias("__last"))
    before = spans.select(by, "__span", F.max("__last").over(earlier).alias("__before"))
    return near.join(before, [by, "__span"], "left").select("__row.*", F.coalesce("__near", "__before").alias(latest))
