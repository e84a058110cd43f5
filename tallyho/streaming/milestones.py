"""Live threshold crossings of running team totals, in message arrival order.

All-time totals live in a small table with a version for each micro-batch; totals that restart in every
window live in the state store, which frees them when the window is over.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyho.operators.events import window_start_column
from tallyho.operators.thresholds import MINUTE_MS, threshold_crossings
from tallyho.session import ship_package
from tallyho.sinks.tables import append_batch
from tallyho.streaming.clock import has_reached, wake_after

MILESTONE_SCHEMA = "team string, crossing_no bigint, total_score bigint"
WINDOW_MILESTONE_SCHEMA = "team string, end_ms bigint, crossing_no bigint, total_score bigint"
MILESTONE_STATE = "total bigint, crossings bigint"
STANDINGS_SCHEMA = "team string, total bigint, crossings bigint"

#: Stands for the minute of messages without a publish time, which come first.
NO_TIME = -(2**40)


def _level(totals: np.ndarray, threshold: int) -> np.ndarray:
    # Quotient truncated toward zero.
    return np.sign(totals) * (np.abs(totals) // threshold)


def _add_scores(batches: list[pd.DataFrame], total: int, crossings: int, threshold: int) -> tuple[int, pd.DataFrame]:
    """Apply a micro-batch's scores in arrival order: the new total and the crossings on the way."""
    arrived = pd.concat(batches, ignore_index=True).sort_values(["publish_time", "message_id"], kind="stable")
    totals = total + np.cumsum(arrived["score"].to_numpy(dtype="int64"))
    before = np.concatenate(([total], totals[:-1]))
    passed = totals[_level(before, threshold) < _level(totals, threshold)]
    numbers = np.arange(crossings + 1, crossings + 1 + len(passed))
    return int(totals[-1]), pd.DataFrame({"crossing_no": numbers, "total_score": passed})


def _window_crossings(threshold: int, window_ms: int):
    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        team, end_ms = key[0], int(key[1])
        arrived = [pdf for pdf in batches if len(pdf)]
        if has_reached(state, window_ms, end_ms):
            if state.exists:
                state.remove()
        elif arrived:
            total, crossings = state.get if state.exists else (0, 0)
            total, out = _add_scores(arrived, total, crossings, threshold)
            state.update((total, crossings + len(out)))
            wake_after(state, window_ms, end_ms)
            if len(out):
                yield out.assign(team=team, end_ms=end_ms)[["team", "end_ms", "crossing_no", "total_score"]]

    return update


def milestone_appender(table: str, standings_path: str, threshold: int = 5000) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending ``team, crossing_no, total_score, processing_time`` to ``table``.

    A row is written each time a team's all-time total passes a new multiple of ``threshold``; messages
    of a batch count in ``(publish_time, message_id)`` order and none is too late. Running sums are taken
    by minutes of publish time, so a team's batch is never held in one task. Every batch leaves the teams'
    standings as a version of its own below ``standings_path`` and goes on from the version before it, so
    a batch that is repeated after a restart gives the same rows again.
    """
    if int(threshold) <= 0:
        raise ValueError("threshold must be positive")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = spark.createDataFrame([], STANDINGS_SCHEMA)
        if batch_id:
            before = spark.read.schema(STANDINGS_SCHEMA).parquet(f"{standings_path}/{batch_id - 1}")
        events = batch.select("team", "score", "publish_time", "message_id").persist()
        minute = F.coalesce(F.floor(F.unix_millis("publish_time") / F.lit(MINUTE_MS)), F.lit(NO_TIME))
        passed = threshold_crossings(
            events, threshold, order=("publish_time", "message_id"), bucket=minute, standings=before
        ).withColumn("processing_time", F.current_timestamp())
        append_batch(spark, passed, batch_id, table)
        written = spark.read.schema(f"{MILESTONE_SCHEMA}, batch_id bigint").parquet(table).where(F.col("batch_id") == batch_id)
        changes = [
            before,
            events.groupBy("team").agg(F.sum(F.col("score").cast("bigint")).alias("total"), F.lit(0).cast("bigint").alias("crossings")),
            written.groupBy("team").agg(F.lit(0).cast("bigint").alias("total"), F.count(F.lit(1)).alias("crossings")),
        ]
        after = reduce(DataFrame.unionByName, changes).groupBy("team").agg(F.sum("total").alias("total"), F.sum("crossings").alias("crossings"))
        after.write.mode("overwrite").parquet(f"{standings_path}/{batch_id}")
        events.unpersist()

    return write


def team_milestones_per_window(events: DataFrame, threshold: int, window_minutes: int = 60) -> DataFrame:
    """``window_start, team, crossing_no, total_score`` with totals that restart in every window.

    Rows are dropped, and a window's state is freed, once the latest event time of earlier
    batches has reached the window's end.
    """
    if int(threshold) <= 0:
        raise ValueError("threshold must be positive")
    ship_package(events.sparkSession)
    window_ms = int(window_minutes) * 60_000
    end_ms = F.unix_millis(window_start_column(window_ms)) + F.lit(window_ms)
    crossings = (
        events.select("team", "score", "publish_time", "message_id", "event_time", end_ms.alias("end_ms"))
        .withWatermark("event_time", f"{window_ms} milliseconds")
        .groupBy("team", "end_ms")
        .applyInPandasWithState(
            _window_crossings(int(threshold), window_ms),
            outputStructType=WINDOW_MILESTONE_SCHEMA,
            stateStructType=MILESTONE_STATE,
            outputMode="append",
            timeoutConf=GroupStateTimeout.EventTimeTimeout,
        )
    )
    start = F.timestamp_millis(F.col("end_ms") - F.lit(window_ms)).alias("window_start")
    return crossings.select(start, "team", "crossing_no", "total_score")
