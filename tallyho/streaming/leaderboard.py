"""Live game leaderboards and statistics over a stream of game messages.

* Team totals per event-time window absorb late events until the allowed
  lateness expires and are labelled EARLY (window still open), ON_TIME (the
  total when event time reached the window end) or LATE (later corrections).
* User totals are all-time sums that never drop late events.
* Spammer-free team totals and session statistics close each window once.

Event time is the message attribute ``timestamp_ms``. Every job writes to an
append-only table through an idempotent per-batch sink and restarts from its
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.operators.events import window_start_column
from tallyho.operators.scores import SPAM_WEIGHT, clean_totals_from_partials, count_flagged
from tallyho.sinks.tables import latest_per_key
from tallyho.streaming.carried import Closed, Step

MINUTE_MS = 60_000

TEAM_STATE_SCHEMA = "team string, end_ms bigint, total bigint, reported boolean, updates bigint"


def team_score_updates(table: str, window_minutes: int = 60, lateness_minutes: int = 120) -> Step:
    """Batch step appending ``team, window_start, total_score, timing, update_no`` updates to ``table``.

    A window's total is reported EARLY while the clock is before the window's end, ON_TIME once when it
    has reached the end, and LATE with later changes. Messages are dropped once the clock has reached the
    end plus the allowed lateness. A batch brings at most one report of each kind for a window.
    """
    window_ms, lateness_ms = int(window_minutes) * MINUTE_MS, int(lateness_minutes) * MINUTE_MS

    def step(events: DataFrame, carried: DataFrame, clock_ms: int) -> Closed:
        early = F.col("clock_ms") < F.col("end_ms")
        score = F.col("score").cast("bigint")
        added = (
            events.withColumn("end_ms", F.unix_millis(window_start_column(window_ms)) + F.lit(window_ms))
            .where(F.col("clock_ms") < F.col("end_ms") + F.lit(lateness_ms))
            .groupBy("team", "end_ms")
            .agg(F.sum(F.when(early, score)).alias("early"), F.sum(F.when(~early, score)).alias("late"))
        )
        ended = F.col("end_ms") <= F.lit(clock_ms)
        on_time = F.coalesce("total", F.lit(0)) + F.coalesce("early", F.lit(0))
        report = lambda when, total, timing: F.when(when, F.struct(total.alias("total_score"), F.lit(timing).alias("timing")))
        known = F.col("total").isNotNull() | F.col("early").isNotNull()
        reports = F.array_compact(
            F.array(
                report(F.col("early").isNotNull(), on_time, "EARLY"),
                report(ended & known & ~F.coalesce("reported", F.lit(False)), on_time, "ON_TIME"),
                report(F.col("late").isNotNull(), on_time + F.col("late"), "LATE"),
            )
        )
        windows = carried.join(added, ["team", "end_ms"], "full").select(
            "team", "end_ms", (on_time + F.coalesce("late", F.lit(0))).alias("total"), ended.alias("reported"),
            F.coalesce("updates", F.lit(0)).alias("before"), reports.alias("reports"),
        ).persist()
        still_open = windows.where(F.col("end_ms") + F.lit(lateness_ms) > F.lit(clock_ms)).select(
            "team", "end_ms", "total", "reported", (F.col("before") + F.size("reports")).alias("updates")
        )
        start = F.timestamp_millis(F.col("end_ms") - F.lit(window_ms)).alias("window_start")
        updates = windows.select("team", start, "before", F.posexplode("reports").alias("pos", "report")).select(
            "team", "window_start", "report.total_score", "report.timing", (F.col("before") + F.col("pos") + 1).cast("int").alias("update_no")
        )
        return Closed(still_open, {table: updates}, windows)

    return step


def closing_totals(history: DataFrame) -> DataFrame:
    """From a table of updates, the ON_TIME total and the last LATE total of every team and window."""
    closed = history.where(F.col("timing") != "EARLY")
    return latest_per_key(closed, ["team", "window_start", "timing"], ["batch_id", "update_no"])


def user_totals(events: DataFrame) -> DataFrame:
    """Running all-time ``user, total_score`` (update mode; nothing is ever late)."""
    return events.groupBy("user").agg(F.sum(F.col("score").cast("bigint")).alias("total_score"))


CLEAN_STATE_SCHEMA = "window_start timestamp, user string, team string, total_score bigint"


def clean_team_scores(team_table: str, flagged_table: str, window_minutes: int = 60, weight: float = SPAM_WEIGHT) -> Step:
    """Batch step appending spammer-free team totals and counts of flagged users of every window that is over.

    ``window_start, user, team, total_score`` sums are carried until the clock has reached the window's end; messages
    after that are dropped. So spammers are flagged over complete windows, and each window is reported once.
    """
    window_ms = int(window_minutes) * MINUTE_MS
    end_ms = F.unix_millis("window_start") + F.lit(window_ms)

    def step(events: DataFrame, carried: DataFrame, clock_ms: int) -> Closed:
        counted = events.withColumn("window_start", window_start_column(window_ms)).where(F.col("clock_ms") < end_ms)
        scores = counted.select("window_start", "user", "team", F.col("score").cast("bigint").alias("total_score"))
        sums = scores.unionByName(carried).groupBy("window_start", "user", "team").agg(F.sum("total_score").alias("total_score")).persist()
        over = sums.where(end_ms <= F.lit(clock_ms))
        users = over.groupBy("window_start", "user").agg(F.sum("total_score").alias("total_score"))
        totals = clean_totals_from_partials(over, weight).select("team", "window_start", "total_score")
        return Closed(sums.where(end_ms > F.lit(clock_ms)), {team_table: totals, flagged_table: count_flagged(users, weight)}, sums)

    return step
