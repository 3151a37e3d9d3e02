"""Gap-based sessions without sorting a whole group in one task.

Events of a group (for example a customer's purchases) are ordered by time
then a tie-breaker; an event at least ``gap`` seconds after the previous one
starts a new session.  The session of every event is the latest session
start at or before it -- a running maximum, computed in two levels like
:func:`bazaar.operators.customers.previous_in_sequence`: within
(group, hour) by a window, and across a group's hours by a window over one
row per active hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.operators.customers import previous_in_sequence


def gap_sessions(events: DataFrame, group: str, ts: str, tie: str, gap_seconds: int) -> DataFrame:
    """One row per session: group, session_start, session_end (last event + gap), orders."""
    chained = previous_in_sequence(events, group, ts, tie)
    gap = F.timestamp_diff("SECOND", F.col(f"prev_{ts}"), F.col(ts))
    start = F.when(F.col(f"prev_{ts}").isNull() | (gap >= gap_seconds), F.col(ts))
    ev = chained.withColumns({"_hour": F.date_trunc("hour", F.col(ts)), "_start": start})
    in_hour = Window.partitionBy(group, "_hour").orderBy(ts, tie) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev = ev.withColumn("_in_hour", F.max("_start").over(in_hour))
    hours = ev.groupBy(group, "_hour").agg(F.max("_start").alias("_hour_start"))
    earlier = Window.partitionBy(group).orderBy("_hour") \
        .rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("_before", F.max("_hour_start").over(earlier)).drop("_hour_start")
    sessions = ev.join(hours, [group, "_hour"]).withColumn(
        "session_start", F.coalesce("_in_hour", "_before"))
    return sessions.groupBy(group, "session_start").agg(
        F.timestamp_add("SECOND", F.lit(gap_seconds), F.max(ts)).alias("session_end"),
        F.count_distinct(tie).alias("orders"))
