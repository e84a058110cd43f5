"""Leaderboard reports with delays per team and window, against a message-by-message model."""

import datetime as dt
import random

import numpy as np
import pytest

from tallyho.sources.recorded import read_recorded_stream
from tallyho.streaming import jobs, sink
from tallyho.streaming.reports import MINUTE_US, Delays, Waiting, due_reports

MINUTE = MINUTE_US
DELAYS = Delays(5 * MINUTE, 10 * MINUTE, 120 * MINUTE)
AT_ONCE = {"processingTime": "0 seconds"}


def model(messages, end):
    """(time, timing, total) of every report for messages (published, score), one moment after another."""
    messages = sorted(m for m in messages if m[0] < end + 120 * MINUTE)
    total = lambda t: sum(s for p, s in messages if p < t)
    reports, reported = [], 0
    while (news := next((p for p, _ in messages if p >= reported), None)) is not None and news < end and news + 5 * MINUTE < end:
        reported = news + 5 * MINUTE
        reports.append((reported, "EARLY", total(reported)))
    if messages and messages[0][0] < end:
        reports.append((end, "ON_TIME", total(end)))
    reported = end
    while (news := next((p for p, _ in messages if p >= reported), None)) is not None:
        reported = min(news + 10 * MINUTE, end + 120 * MINUTE)
        reports.append((reported, "LATE", total(reported)))
    return reports


@pytest.mark.parametrize("seed", range(6))
def test_reports_do_not_depend_on_batches(seed):
    pick = random.Random(seed)
    end = 1000 * MINUTE
    for _ in range(150):
        span = pick.choice((30, 90, 400))
        messages = sorted((end + pick.randrange(-span, span) * MINUTE // pick.choice((1, 2)), pick.randrange(-5, 90)) for _ in range(pick.randrange(1, 25)))
        waiting, got, at = Waiting(), [], 0
        while at < len(messages):
            to = at + pick.randrange(1, 9)
            while to < len(messages) and messages[to][0] == messages[to - 1][0]:
                to += 1
            part = np.array(messages[at:to], np.int64)
            got += due_reports(waiting, end, DELAYS, part[:, 0], part[:, 1], -1)
            if pick.random() < 0.5:  # a timer that goes off between two batches
                now = messages[to][0] if to < len(messages) else part[-1, 0]
                got += due_reports(waiting, end, DELAYS, part[:0, 0], part[:0, 1], int(now))
            at = to
        got += due_reports(waiting, end, DELAYS, np.zeros(0, np.int64), np.zeros(0, np.int64), end + 999 * MINUTE)
        assert got == model(messages, end)


def test_one_early_report_per_delay(spark, tmp_path):
    """Made-up messages of two teams, delivered in three runs: delays pass by the clock, not by batch."""
    start = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
    rows = []
    for team, minutes in (("red", [0, 1, 4, 5, 9, 58, 61, 70, 71, 185]), ("blue", [62, 90])):
        for m in minutes:
            published, event_ms = start + dt.timedelta(minutes=m), int(start.timestamp() * 1000) + 60_000
            rows.append((len(rows), published, f"u,{team},{1 + m},{event_ms}", {"timestamp_ms": str(event_ms)}))
    rows.append((99, start, "not a line", {}))
    source = str(tmp_path / "messages")
    frame = spark.createDataFrame(rows, "message_id bigint, publish_time timestamp, value string, attributes map<string,string>")
    frame.repartitionByRange(3, "publish_time").write.parquet(source)
    table, state = str(tmp_path / "table"), str(tmp_path / "state")
    for until in (5, 66, None):
        until = start + dt.timedelta(minutes=until) if until else None
        messages = read_recorded_stream(spark, source, "publish_time", until, closed=until is None)
        sink.run_to_end(jobs.leaderboard_reports_job(spark, messages, table, state, trigger=AT_ONCE))
    got = {"red": [], "blue": []}
    for r in spark.read.parquet(table).orderBy("reported_at").collect():
        assert r.window_start == start.replace(tzinfo=None)
        minute = (r.reported_at.replace(tzinfo=dt.timezone.utc) - start) / dt.timedelta(minutes=1)
        got[r.team].append((minute, r.timing, r.total_score))
    # The message at minute 185 comes after the allowed lateness.
    assert got["red"] == [(5, "EARLY", 8), (10, "EARLY", 24), (60, "ON_TIME", 83), (71, "LATE", 216), (81, "LATE", 288)]
    assert got["blue"] == [(72, "LATE", 63), (100, "LATE", 154)]
