"""Leaderboard reports with delays of their own for every team and window.

A team's total in a window is reported

* EARLY, some minutes after its first unreported message, while the window is open,
* ON_TIME when the window ends, also without news, if any message came before that,
* LATE, some minutes after the first unreported message since, until the allowed lateness is over.

The clock is the time at which the bus published a message, so a replay makes the same reports as the
live job, however the stream is cut into micro-batches. What is unreported, and since when, is kept in
state; a timer stands at the next report that is due. A micro-batch without messages for a team costs
it nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tallyho.operators.events import window_start_column
from tallyho.session import code_travels_whole

MINUTE_US = 60_000_000

REPORT_SCHEMA = "team string, end_us bigint, reported_us bigint, timing string, total_score bigint"


@dataclass
class Delays:
    """Microseconds until an EARLY and a LATE report, and for which messages are taken after the window."""

    early: int
    late: int
    lateness: int


@dataclass
class Waiting:
    """A window's total so far, the time of its first unreported message (-1: none), and what happened."""

    total: int = 0
    since: int = -1
    before_end: bool = False
    ended: bool = False

    def next_report(self, end: int, delays: Delays) -> tuple[int, str] | None:
        news = self.since >= 0
        if not self.ended and (self.before_end or news and self.since < end):
            early = self.since + delays.early
            return (early, "EARLY") if news and early < end else (end, "ON_TIME")
        return (min(self.since + delays.late, end + delays.lateness), "LATE") if news else None


def due_reports(waiting: Waiting, end: int, delays: Delays, times: np.ndarray, scores: np.ndarray, now: int) -> list[tuple[int, str, int]]:
    """(time, timing, total) of the reports due before one of the new messages, or by ``now``.

    ``times`` ascend. A report covers the messages published before it. ``waiting`` is brought up
    to date with all new messages.
    """
    kept = times < end + delays.lateness
    times, sums = times[kept], np.append(0, np.cumsum(scores[kept]))
    taken, reports = 0, []
    while True:
        if waiting.since < 0 and taken < len(times):
            waiting.since = int(times[taken])
        due = waiting.next_report(end, delays)
        if due is None:
            return reports
        upto = int(np.searchsorted(times, due[0]))
        waiting.total += int(sums[upto] - sums[taken])
        waiting.before_end |= upto > taken and bool(times[taken] < end)
        taken = upto
        if taken == len(times) and now < due[0]:
            return reports
        reports.append((*due, waiting.total))
        waiting.since, waiting.ended = -1, waiting.ended or due[1] != "EARLY"


class _TeamReports(StatefulProcessor):
    """State and timer of one team and window; the key is ``team, end_us``."""

    def __init__(self, delays: Delays):
        self.delays = delays

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getValueState("waiting", "total bigint, since bigint, before_end boolean, ended boolean, timer bigint")

    def _reports(self, key, times, scores, now: int, fired: int | None = None) -> Iterator[pd.DataFrame]:
        end, stored = int(key[1]), self.waiting.get() if self.waiting.exists() else None
        waiting, timer = (Waiting(*stored[:4]), stored[4]) if stored else (Waiting(), None)
        over = end + self.delays.lateness
        if stored is None and not (times < over).any():
            return
        reports = due_reports(waiting, end, self.delays, times, scores, now)
        due = waiting.next_report(end, self.delays)
        wanted = -(-(due[0] if due else over) // 1000)
        if timer is not None and timer not in (wanted, fired):
            self.handle.deleteTimer(timer)
        if due is None and now >= over:
            self.waiting.clear()
        else:
            if timer != wanted or timer == fired:
                self.handle.registerTimer(wanted)
            self.waiting.update((*astuple(waiting), wanted))
        if reports:
            yield pd.DataFrame([(key[0], end, *r) for r in reports], columns=["team", "end_us", "reported_us", "timing", "total_score"])

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        parts = [(pdf["published_us"].to_numpy(), pdf["score"].to_numpy(np.int64)) for pdf in rows]
        times, scores = (np.concatenate(p) for p in zip(*parts))
        order = np.argsort(times, kind="stable")
        yield from self._reports(key, times[order], scores[order], -1)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        none = np.zeros(0, np.int64)
        yield from self._reports(key, none, none, timerValues.getCurrentWatermarkInMs() * 1000, expiredTimerInfo.getExpiryTimeInMs())

    def close(self) -> None:
        pass


def team_reports(
    events: DataFrame, window_minutes: int = 60, lateness_minutes: int = 120, early_minutes: int = 5, late_minutes: int = 10
) -> DataFrame:
    """Stream of ``team, window_start, reported_at, timing, total_score``, one row for each report.

    ``events`` has ``team, score, event_time`` and ``publish_time``, the clock, with a watermark on the
    latter; its micro-batches must follow one another in publish time. Needs the RocksDB state store.
    """
    window_us = int(window_minutes) * MINUTE_US
    delays = Delays(int(early_minutes) * MINUTE_US, int(late_minutes) * MINUTE_US, int(lateness_minutes) * MINUTE_US)
    end_us = F.unix_micros(window_start_column(window_us // 1000)) + F.lit(window_us)
    rows = events.select("team", end_us.alias("end_us"), F.unix_micros("publish_time").alias("published_us"), "score", "publish_time")
    with code_travels_whole(__name__):
        reports = rows.groupBy("team", "end_us").transformWithStateInPandas(
            _TeamReports(delays), outputStructType=REPORT_SCHEMA, outputMode="append", timeMode="EventTime"
        )
    start, at = (F.timestamp_micros(c) for c in (F.col("end_us") - F.lit(window_us), F.col("reported_us")))
    return reports.select("team", start.alias("window_start"), at.alias("reported_at"), "timing", "total_score")
