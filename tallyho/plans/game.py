"""Batch game-score jobs over logs of ``user,team,score,timestamp_ms,...`` lines.

Over a data folder the log lines come from the ``game_messages`` table (its
``value`` column; ``message_id`` is carried along). The ``*_job`` functions
read text log files instead and write their results as text.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyho.functions.scalars import LOS_ANGELES, parse_zoned_minute
from tallyho.operators import events as ev
from tallyho.operators import lateness, retention, scores, sessions, thresholds, upkeep
from tallyho.session import checkpoint_root
from tallyho.sinks.text import write_records_text
from tallyho.sources.tables import read_table

DEFAULT_START = "1970-01-01-00-00"
DEFAULT_STOP = "2100-01-01-00-00"
MINUTE_MS = 60_000


def game_lines(spark: SparkSession, tables_dir: str, carry: tuple[str, ...] = ("message_id",)) -> DataFrame:
    return read_table(spark, tables_dir, "game_messages").select(*carry, "value")


def game_events(
    spark: SparkSession, tables_dir: str, observation: Observation | None = None, carry: tuple[str, ...] = ("message_id",)
) -> DataFrame:
    """Valid typed events of ``game_messages`` (redelivered copies kept).

    Jobs that do not need ``message_id`` pass ``carry=()`` so the scan skips it.
    """
    return ev.parse_game_events(game_lines(spark, tables_dir, carry), carry=carry, observation=observation)


def parse_game_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return game_events(spark, tables_dir)


def parse_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.parse_error_counts(game_lines(spark, tables_dir, carry=()))


def user_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.user_score(game_events(spark, tables_dir, carry=()))


def team_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.team_score(game_events(spark, tables_dir, carry=()))


def hourly_team_score_frame(
    events: DataFrame,
    window_minutes: int = 60,
    start_min: str | None = DEFAULT_START,
    stop_min: str | None = DEFAULT_STOP,
    zone: str = LOS_ANGELES,
) -> DataFrame:
    """Team totals per window for events strictly between the two wall-time bounds."""
    start_ms = parse_zoned_minute(start_min, zone) if start_min else None
    stop_ms = parse_zoned_minute(stop_min, zone) if stop_min else None
    kept = ev.filter_time_range(events, start_ms, stop_ms)
    return scores.windowed_team_totals(kept, int(window_minutes) * MINUTE_MS, zone)


def hourly_team_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_team_score_frame(game_events(spark, tables_dir, carry=()))


def hourly_team_score_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly totals between 2026-10-31 22:00 and 2026-11-01 02:30 Los Angeles time.

    The range spans the autumn clock change, so two windows carry the label
    ``2026-11-01 01:00:00.000``.
    """
    return hourly_team_score_frame(game_events(spark, tables_dir, carry=()), 60, "2026-10-31-22-00", "2026-11-01-02-30")


def spammy_users(spark: SparkSession, tables_dir: str, counted: Observation | None = None) -> DataFrame:
    """Users far above the mean total; ``counted`` gets their number as ``flagged_users``."""
    return scores.spammy_users(game_events(spark, tables_dir, carry=()), observation=counted or Observation("spammy_users"))


def spammy_users_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.spammy_users_per_window(game_events(spark, tables_dir, carry=()))


def flagged_user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users play in each hour, and how many of them are flagged as spammers."""
    return scores.flagged_user_counts(game_events(spark, tables_dir, carry=()))


def league_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teams ranked after every hour by their total so far, without spammers' events."""
    return scores.league_table(hourly_clean_team_scores(spark, tables_dir))


def events_without_spammers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.events_without_spammers(game_events(spark, tables_dir)).select(
        "message_id", "user", "team", "score", "window_start"
    )


def hourly_clean_team_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores.clean_team_totals(game_events(spark, tables_dir, carry=()))


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.user_sessions(game_events(spark, tables_dir, carry=()))


def mean_session_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.mean_session_duration(sessions.user_sessions(game_events(spark, tables_dir, carry=())))


def user_session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each user plays: session count, events, mean and longest session."""
    return sessions.user_session_summary(sessions.user_sessions(game_events(spark, tables_dir, carry=())))


def threshold_crossings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return thresholds.threshold_crossings(game_events(spark, tables_dir), 5000)


def threshold_crossings_per_window(spark: SparkSession, tables_dir: str, window_minutes: int = 60, threshold: int = 5000) -> DataFrame:
    """Crossings whose running totals restart in every hourly window.

    Inside a window, events are bucketed by minute so that no sort group holds a
    whole (window, team).
    """
    events = ev.with_window_start(game_events(spark, tables_dir), int(window_minutes) * MINUTE_MS)
    out = thresholds.threshold_crossings(
        events, threshold, keys=("window_start", "team"), bucket=F.floor(F.col("timestamp_ms") / F.lit(MINUTE_MS))
    )
    return out.select("window_start", "team", "crossing_no", "total_score")


def player_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the players who are new on a day, how many play again on each later day."""
    return retention.player_retention(game_events(spark, tables_dir, carry=()))


def hourly_totals_upkeep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly team totals kept up to date delivery by delivery over ``scripted_messages``."""
    messages = read_table(spark, tables_dir, "scripted_messages")
    events = ev.parse_game_events(messages, carry=("batch_no",), event_time_from="attribute")
    folder = f"{checkpoint_root(spark)}/hourly-totals-{uuid.uuid4().hex}"
    for delivery in sorted(r.batch_no for r in messages.select("batch_no").distinct().collect()):
        upkeep.apply_delivery(events.where(F.col("batch_no") == delivery), delivery, folder)
    return upkeep.hourly_totals(spark, folder)


def lateness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, how late messages arrive and what score a two-hour allowed lateness would lose."""
    lines = game_lines(spark, tables_dir, carry=("publish_time",))
    return lateness.lateness_report(ev.parse_game_events(lines, carry=("publish_time",)))


# ---------------------------------------------------------------- file jobs


def read_log_lines(spark: SparkSession, input_path: str) -> DataFrame:
    """Log lines from text files under a path or glob (one ``value`` per line)."""
    return spark.read.text(input_path)


def user_score_job(spark: SparkSession, input_path: str, output_prefix: str, shards: int = 3) -> dict:
    """Total score per user from log files, written as ``user: U, total_score: N`` lines.

    Returns the line counters (``lines``, ``valid``, ``dropped``).
    """
    counts = Observation("parse_counts")
    events = ev.parse_game_events(read_log_lines(spark, input_path), carry=(), observation=counts)
    totals = scores.sum_scores_by_key(events, "user")
    write_records_text(totals, output_prefix, {"user": "user", "total_score": "total_score"}, shards)
    return dict(counts.get)


def hourly_team_score_job(
    spark: SparkSession,
    input_path: str,
    output_prefix: str,
    window_minutes: int = 60,
    start_min: str = DEFAULT_START,
    stop_min: str = DEFAULT_STOP,
    shards: int = 3,
) -> dict:
    """Team totals per window from log files, one text file set per window.

    Lines are ``team: T, total_score: N, window_start: <LA wall time>``.
    Returns the line counters.
    """
    counts = Observation("parse_counts")
    events = ev.parse_game_events(read_log_lines(spark, input_path), carry=(), observation=counts)
    totals = hourly_team_score_frame(events, window_minutes, start_min, stop_min).withColumn(
        "window_end", F.col("window_start") + F.expr(f"make_dt_interval(0, 0, {int(window_minutes)}, 0)")
    )
    write_records_text(
        totals,
        output_prefix,
        {"team": "team", "total_score": "total_score", "window_start": "window_label"},
        shards,
        windowed=True,
    )
    return dict(counts.get)
