"""Windowed jobs over batches that hold late messages together with the ones that made them late."""

from datetime import datetime, timedelta

from tallyho.streaming import leaderboard, sessions
from tallyho.streaming.carried import carrying_appender
from tallyho.streaming.sink import settings_for_query

EVENTS = "user string, team string, score int, event_time timestamp, publish_time timestamp"
TEN = datetime(2026, 3, 2, 10)


def _write(spark, write, batches):
    """Made-up events ``(user, score, event minute, publish minute)`` after ten o'clock; every batch comes twice."""
    at = lambda minute: TEN + timedelta(minutes=minute)
    for batch_id, rows in enumerate(batches):
        batch = spark.createDataFrame([(u, "red", s, at(t), at(p)) for u, s, t, p in rows], EVENTS)
        write(batch, batch_id)
        write(batch, batch_id)


def _rows(spark, path, *columns):
    return sorted(tuple(r) for r in spark.read.parquet(str(path)).select(*columns).collect())


def test_clean_totals_leave_out_messages_late_within_their_batch(spark, tmp_path):
    step = leaderboard.clean_team_scores(f"{tmp_path}/team", f"{tmp_path}/flagged")
    write = carrying_appender(f"{tmp_path}/carried", leaderboard.CLEAN_STATE_SCHEMA, step)
    _write(spark, write, [[("ann", 1, 5, 6)], [("bob", 2, 50, 51), ("ann", 4, 61, 62), ("bob", 8, 55, 63)], [("ann", 16, 125, 126)]])
    assert _rows(spark, tmp_path / "team", "window_start", "total_score") == [(TEN, 3), (TEN + timedelta(hours=1), 4)]
    assert _rows(spark, tmp_path / "flagged", "window_start", "users", "flagged_users") == [(TEN, 2, 0), (TEN + timedelta(hours=1), 1, 0)]


def test_sessions_leave_out_messages_late_within_their_batch(spark, tmp_path):
    write = carrying_appender(f"{tmp_path}/carried", sessions.SESSION_SCHEMA, sessions.session_window_means(f"{tmp_path}/means"))
    # Minute 4 joins minutes 1 and 7 of the batch before; minute 15 comes when the clock is at 20.
    _write(spark, write, [[("ann", 0, 1, 2), ("ann", 0, 7, 8)], [("ann", 0, 4, 9), ("bob", 0, 20, 21), ("ann", 0, 15, 22)], [("bob", 0, 90, 91)]])
    assert _rows(spark, tmp_path / "means", "window_start", "sessions", "mean_duration") == [(TEN, 2, 8.0)]


def test_team_updates_of_one_batch_are_early_on_time_and_late(spark, tmp_path):
    write = carrying_appender(f"{tmp_path}/carried", leaderboard.TEAM_STATE_SCHEMA, leaderboard.team_score_updates(f"{tmp_path}/team"))
    _write(spark, write, [[("ann", 1, 5, 6), ("bob", 2, 61, 62), ("ann", 4, 50, 63)], [("ann", 8, 55, 64), ("bob", 16, 185, 186), ("ann", 32, 56, 187)]])
    got = _rows(spark, tmp_path / "team", "window_start", "update_no", "timing", "total_score")
    assert [r[1:] for r in got if r[0] == TEN] == [(1, "EARLY", 1), (2, "ON_TIME", 1), (3, "LATE", 5), (4, "LATE", 13)]


def test_small_batches_stay_in_few_files(spark, tmp_path):
    write = carrying_appender(f"{tmp_path}/carried", leaderboard.TEAM_STATE_SCHEMA, leaderboard.team_score_updates(f"{tmp_path}/team"))
    with settings_for_query(spark, {"spark.sql.shuffle.partitions": "64"}):
        _write(spark, write, [[("ann", 1, 60 * hour, 60 * hour) for hour in range(40)]])
    assert len(_rows(spark, tmp_path / "team", "total_score")) == 79
    assert len(list((tmp_path / "team").glob("*/*.parquet"))) <= 2
