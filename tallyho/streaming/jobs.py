"""Streaming job entry points.

Every job reads a folder of message (or bid) files as a stream, writes an
append-only table through an idempotent per-batch sink, and keeps its progress
in a checkpoint folder so that a stopped job resumes without lost or repeated
rows. ``trigger`` defaults follow each job's reporting delay; tests pass
``{"availableNow": True}`` to drain the folder and stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyho.streaming import auctions, carried, leaderboard, milestones, sessions, sink, source
from tallyho.streaming.reports import team_reports


def _events(spark: SparkSession, src: str, max_files_per_trigger: int | None):
    return source.parsed_game_stream(source.read_message_stream(spark, src, max_files_per_trigger=max_files_per_trigger))


def _start_carrying(events: DataFrame, step: carried.Step, schema: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Start a job that carries its open windows, which are kept beside the query's progress."""
    write = carried.carrying_appender(f"{checkpoint}/carried", schema, step)
    return sink.start_batches(events, write, f"{checkpoint}/progress", "append", trigger)


def read_event_stream_job(
    spark: SparkSession, src: str, table: str, checkpoint: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Messages with their event-time attribute, appended as ``message_id, value, event_time``."""
    msgs = source.with_event_time(source.read_message_stream(spark, src, max_files_per_trigger=max_files_per_trigger))
    return sink.start(msgs, table, checkpoint, "append", trigger, name=None)


def ingest_game_events_job(
    spark: SparkSession, src: str, table: str, checkpoint: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Typed game events appended to a table; malformed lines are counted, not written."""
    events = _events(spark, src, max_files_per_trigger).drop("publish_time")
    return sink.start(events, table, checkpoint, "append", trigger)


def leaderboard_job(
    spark: SparkSession,
    src: str,
    team_table: str,
    user_table: str,
    checkpoint_dir: str,
    team_window_minutes: int = 60,
    allowed_lateness_minutes: int = 120,
    team_trigger: dict | None = None,
    user_trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    outputs: tuple[str, ...] = ("team", "user"),
) -> list[StreamingQuery]:
    """Two queries: labelled team-window updates, and user totals every 10 minutes.

    ``outputs`` selects which of the two queries to start.
    """
    events = _events(spark, src, max_files_per_trigger)
    started = []
    if "team" in outputs:
        started.append(
            _start_carrying(
                events,
                leaderboard.team_score_updates(team_table, team_window_minutes, allowed_lateness_minutes),
                leaderboard.TEAM_STATE_SCHEMA,
                f"{checkpoint_dir}/team",
                team_trigger or {"processingTime": "5 minutes"},
            )
        )
    if "user" in outputs:
        with sink.settings_for_query(spark, sink.state_parts(spark)):
            started.append(
                sink.start(
                    leaderboard.user_totals(events),
                    user_table,
                    f"{checkpoint_dir}/user",
                    "update",
                    user_trigger or {"processingTime": "10 minutes"},
                )
            )
    return started


def leaderboard_reports_job(
    spark: SparkSession,
    messages: DataFrame,
    table: str,
    checkpoint: str,
    window_minutes: int = 60,
    lateness_minutes: int = 120,
    early_minutes: int = 5,
    late_minutes: int = 10,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Every EARLY, ON_TIME and LATE report of each team and window, appended to a table.

    ``messages`` is a stream in publish order, for instance from ``read_recorded_stream``.
    """
    clocked = messages.withWatermark("publish_time", "0 seconds")
    reports = team_reports(source.parsed_game_stream(clocked), window_minutes, lateness_minutes, early_minutes, late_minutes)
    with sink.settings_for_query(spark, sink.KEYED_STATE):
        return sink.start(reports, table, checkpoint, "append", trigger)


def game_stats_job(
    spark: SparkSession,
    src: str,
    table_prefix: str,
    checkpoint_dir: str,
    fixed_window_minutes: int = 60,
    session_gap_minutes: int = 5,
    user_activity_window_minutes: int = 30,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    outputs: tuple[str, ...] = ("team", "sessions"),
) -> list[StreamingQuery]:
    """Spammer-free team totals (``<prefix>_team``) and mean session lengths (``<prefix>_sessions``).

    With the team totals, the users of each window and those flagged are counted in ``<prefix>_flagged``.

    ``outputs`` selects which of the two queries to start. By default both run every five minutes.
    """
    trigger = trigger or {"processingTime": "5 minutes"}
    events = _events(spark, src, max_files_per_trigger)
    started = []
    if "team" in outputs:
        totals = leaderboard.clean_team_scores(f"{table_prefix}_team", f"{table_prefix}_flagged", fixed_window_minutes)
        started.append(_start_carrying(events, totals, leaderboard.CLEAN_STATE_SCHEMA, f"{checkpoint_dir}/team", trigger))
    if "sessions" in outputs:
        means = sessions.session_window_means(f"{table_prefix}_sessions", session_gap_minutes, user_activity_window_minutes)
        started.append(_start_carrying(events, means, sessions.SESSION_SCHEMA, f"{checkpoint_dir}/sessions", trigger))
    return started


def team_milestones_job(
    spark: SparkSession,
    src: str,
    table: str,
    checkpoint: str,
    threshold: int = 5000,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    window_minutes: int | None = None,
) -> StreamingQuery:
    """Teams passing multiples of ``threshold``, appended to a leader table.

    With ``window_minutes``, totals restart in every event-time window of that length. Otherwise the
    teams' standings are kept beside the query's progress, below ``checkpoint``.
    """
    events = _events(spark, src, max_files_per_trigger)
    if window_minutes:
        passed = milestones.team_milestones_per_window(events, threshold, window_minutes)
        with sink.settings_for_query(spark, sink.state_parts(spark)):
            return sink.start(passed, table, checkpoint, "append", trigger)
    write = milestones.milestone_appender(table, f"{checkpoint}/standings", threshold)
    return sink.start_batches(events, write, f"{checkpoint}/progress", "append", trigger)


def auction_running_winner_job(
    spark: SparkSession,
    bids_src: str,
    lots_path: str,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Current winner and price after every bid call, as a history table."""
    calls = source.read_message_stream(spark, bids_src, source.BID_CALL_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    lots = spark.read.parquet(lots_path)
    with sink.settings_for_query(spark, sink.KEYED_STATE | sink.state_parts(spark)):
        return sink.start(auctions.running_winners(calls, lots), table, checkpoint, "append", trigger)
