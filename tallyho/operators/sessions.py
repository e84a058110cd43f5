"""User activity sessions and their mean length per window.

A session is a run of one user's events where each event is less than ``gap``
after the previous one; it spans ``[first event, last event + gap)``.

Sessionizing is sequential per user, and one robot user may own a large share
of all events. So time is cut into slots as long as ``gap``. Events in one slot
are less than ``gap`` apart and share a session, so a slot is summed up by its
first and last event before anything is shuffled. Slots are then stitched to
sessions: at most ``span / gap`` rows per user however many events there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyho.functions.scalars import window_start_of

MINUTE_MS = 60_000
SESSION_GAP_MS = 5 * MINUTE_MS


def user_sessions(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """``user, session_start, session_end, events, duration_minutes``.

    Events exactly ``gap`` apart start a new session; equal times share one.
    ``duration_minutes`` is ``(end - start)`` floored to whole minutes.
    """
    gap_ms = int(gap_ms)
    ev = events.select("user", F.unix_millis(F.col("event_time")).alias("t"))
    slot = F.col("t") - F.pmod(F.col("t"), F.lit(gap_ms))
    pieces = ev.groupBy("user", slot.alias("slot")).agg(
        F.min("t").alias("first_ms"), F.max("t").alias("last_ms"), F.count(F.lit(1)).alias("events")
    )
    by_user = Window.partitionBy("user").orderBy("first_ms", "last_ms")
    prev_last = F.lag("last_ms").over(by_user)
    starts = pieces.withColumn(
        "is_new", F.when(prev_last.isNull() | (F.col("first_ms") - prev_last >= gap_ms), 1).otherwise(0)
    ).withColumn("session_no", F.sum("is_new").over(by_user.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = starts.groupBy("user", "session_no").agg(
        F.min("first_ms").alias("start_ms"), F.max("last_ms").alias("last_ms"), F.sum("events").alias("events")
    )
    end_ms = F.col("last_ms") + F.lit(gap_ms)
    return sessions.select(
        "user",
        F.timestamp_millis("start_ms").alias("session_start"),
        F.timestamp_millis(end_ms).alias("session_end"),
        F.col("events").cast("bigint").alias("events"),
        F.floor((end_ms - F.col("start_ms")) / F.lit(MINUTE_MS)).cast("bigint").alias("duration_minutes"),
    )


def mean_session_duration(sessions: DataFrame, window_ms: int = 30 * MINUTE_MS) -> DataFrame:
    """``window_start, mean_duration, sessions`` for sessions ending in each window.

    A session belongs to the window holding ``session_end - 1 ms``, so one ending
    exactly on a window border belongs to the earlier window.
    """
    stamp = F.unix_millis(F.col("session_end")) - F.lit(1)
    return (
        sessions.select(F.timestamp_millis(window_start_of(stamp, window_ms)).alias("window_start"), "duration_minutes")
        .groupBy("window_start")
        .agg(
            F.avg(F.col("duration_minutes").cast("double")).alias("mean_duration"),
            F.count(F.lit(1)).alias("sessions"),
        )
    )


def user_session_summary(sessions: DataFrame) -> DataFrame:
    """Per user: ``sessions``, ``events``, ``mean_duration`` and ``longest_minutes``."""
    return sessions.groupBy("user").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("events").alias("events"),
        F.avg(F.col("duration_minutes").cast("double")).alias("mean_duration"),
        F.max("duration_minutes").alias("longest_minutes"),
    )
