"""Live activity sessions of users, carried on until no event can join them any more.

An event counts while the clock (see ``tallyho.streaming.carried``) is before
the end of the session that it would make alone, its own time plus the gap. Such a late event may lengthen
a session or join two of them, so a session is closed only when the clock is a whole gap past its end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.operators.sessions import mean_session_duration
from tallyho.session import ship_package
from tallyho.streaming.carried import Closed, Step

MINUTE_MS = 60_000

RUN_COLUMNS = ("first_ms", "last_ms", "events")
SESSION_SCHEMA = "user string, first_ms bigint, last_ms bigint, events bigint"


def stitch(first: np.ndarray, last: np.ndarray, events: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join runs of events (first time, last time, number) that are less than ``gap`` apart."""
    if not len(first):
        return first, last, events
    order = np.argsort(first, kind="stable")
    first, last, events = first[order], np.maximum.accumulate(last[order]), events[order]
    starts = np.flatnonzero(np.append(True, first[1:] - last[:-1] >= gap))
    return first[starts], np.maximum.reduceat(last, starts), np.add.reduceat(events, starts)


def _stitch_users(gap_ms: int):
    def stitched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            runs = batch.column("runs")
            first, last, events = (c.to_numpy() for c in runs.flatten().flatten())
            ends = np.cumsum(runs.value_lengths().to_numpy())
            of_user = [stitch(first[a:b], last[a:b], events[a:b], gap_ms) for a, b in zip([0, *ends[:-1]], ends)]
            users = batch.column("user").take(pa.array(np.repeat(np.arange(len(ends)), [len(s[0]) for s in of_user])))
            yield pa.RecordBatch.from_arrays([users, *(pa.array(np.concatenate(c)) for c in zip(*of_user))], ["user", *RUN_COLUMNS])

    return stitched


def live_sessions(events: DataFrame, carried: DataFrame, gap_minutes: int = 5) -> DataFrame:
    """Sessions so far, ``user, first_ms, last_ms, events``, from a batch's events and the sessions carried from earlier ones.

    ``events`` has ``user``, ``event_ms`` and ``clock_ms``. Events of one user in one slot as long as the gap share a session,
    so slots are summed up before sessions are stitched.
    """
    ship_package(events.sparkSession)
    gap_ms = int(gap_minutes) * MINUTE_MS
    pieces = (
        events.where(F.col("clock_ms") < F.col("event_ms") + F.lit(gap_ms))
        .groupBy("user", F.floor(F.col("event_ms") / F.lit(gap_ms)).alias("slot"))
        .agg(F.min("event_ms").alias("first_ms"), F.max("event_ms").alias("last_ms"), F.count(F.lit(1)).alias("events"))
        .drop("slot")
    )
    by_user = pieces.unionByName(carried).groupBy("user").agg(F.collect_list(F.struct(*RUN_COLUMNS)).alias("runs"))
    return by_user.mapInArrow(_stitch_users(gap_ms), SESSION_SCHEMA)


def session_window_means(table: str, gap_minutes: int = 5, window_minutes: int = 30) -> Step:
    """Batch step appending ``window_start, mean_duration, sessions`` of the sessions that end in each window.

    A session that ends exactly on a border belongs to the window before it. Sessions are carried until
    their window is over and no event can join them any more.
    """
    gap_ms, window_ms = int(gap_minutes) * MINUTE_MS, int(window_minutes) * MINUTE_MS

    def step(events: DataFrame, carried: DataFrame, clock_ms: int) -> Closed:
        sessions = live_sessions(events, carried, gap_minutes).persist()
        end_ms = F.col("last_ms") + F.lit(gap_ms)
        start_ms = F.floor((end_ms - F.lit(1)) / F.lit(window_ms)) * F.lit(window_ms)
        over = start_ms + F.lit(window_ms + gap_ms) <= F.lit(clock_ms)
        ended = sessions.where(over).select(
            "user", F.timestamp_millis(end_ms).alias("session_end"),
            F.floor((end_ms - F.col("first_ms")) / F.lit(MINUTE_MS)).alias("duration_minutes"),
        )
        return Closed(sessions.where(~over), {table: mean_session_duration(ended, window_ms)}, sessions)

    return step
