"""Tolerant parsing of game log lines into typed events.

A log line is ``user,team,score,timestamp_ms[,anything...]`` with no quoting.
Lines with fewer than four fields, a score that is not a 32-bit integer, or a
timestamp that is not a 64-bit integer inside years 0001..9999 are dropped (and
can be counted). Everything is a native column expression: parsing is a
projection plus a filter that fuse into one code-generated stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyho.functions.scalars import (
    MAX_EPOCH_MS,
    MIN_EPOCH_MS,
    java_trim,
    parse_int32,
    parse_int64,
    window_start_of,
)

EVENT_COLUMNS = ["user", "team", "score", "timestamp_ms", "event_time"]
HOUR_MS = 60 * 60 * 1000


def _in_time_range(ms: Column) -> Column:
    return ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS)


def _staged_fields(lines: DataFrame, value_col: str, keep: list[str]) -> DataFrame:
    """Split once, trim once, type once: three projections.

    Each stage's outputs are used several times by the next, so Spark keeps the
    stages apart instead of inlining (and recomputing) the split and trims.
    """
    parts = lines.select(*keep, F.split(F.col(value_col), ",", -1).alias("_parts"))
    text = parts.select(
        *keep,
        F.size("_parts").alias("_n"),
        java_trim(F.get(F.col("_parts"), 0)).alias("user"),
        java_trim(F.get(F.col("_parts"), 1)).alias("team"),
        java_trim(F.get(F.col("_parts"), 2)).alias("_score"),
        java_trim(F.get(F.col("_parts"), 3)).alias("_ts"),
    )
    typed = text.select(
        *keep, "_n", "user", "team",
        parse_int32(F.col("_score")).alias("score"),
        parse_int64(F.col("_ts")).alias("timestamp_ms"),
    )
    valid = (F.col("_n") >= 4) & F.col("score").isNotNull() & F.col("timestamp_ms").isNotNull() & _in_time_range(F.col("timestamp_ms"))
    return typed.select(*keep, "user", "team", "score", "timestamp_ms", F.coalesce(valid, F.lit(False)).alias("_valid"))


def attribute_event_ms(attributes: Column, key: str = "timestamp_ms") -> Column:
    """Event time (epoch ms) carried as a message attribute; null when unusable."""
    ms = parse_int64(attributes.getItem(key))
    return F.when(_in_time_range(ms), ms)


def parse_game_events(
    lines: DataFrame,
    value_col: str = "value",
    carry: Sequence[str] = ("message_id",),
    event_time_from: str = "line",
    attributes_col: str = "attributes",
    observation: Observation | str | None = None,
) -> DataFrame:
    """Parse log lines into ``carry + user, team, score, timestamp_ms, event_time``.

    ``event_time_from="line"`` takes event time from the line's own timestamp
    (batch logs); ``"attribute"`` takes it from the message attribute
    ``timestamp_ms`` (message streams) and also drops messages whose attribute is
    unusable. With an ``observation``, the rows read, kept and dropped are
    counted as a side effect of the same pass (``lines``, ``valid``,
    ``dropped``); in a stream pass a metric-set name instead.
    """
    keep = [c for c in carry if c in lines.columns]
    extra = [attributes_col] if event_time_from == "attribute" else []
    if event_time_from not in ("line", "attribute"):
        raise ValueError("event_time_from must be 'line' or 'attribute'")
    typed = _staged_fields(lines, value_col, keep + extra)
    if event_time_from == "attribute":
        event_ms = attribute_event_ms(F.col(attributes_col))
        typed = typed.withColumn("_event_ms", event_ms).withColumn("_valid", F.col("_valid") & F.col("_event_ms").isNotNull())
        event_ms = F.col("_event_ms")
    else:
        event_ms = F.col("timestamp_ms")
    # Convert only valid rows: an out-of-range integer would overflow the conversion.
    event_time = F.when(F.col("_valid"), F.timestamp_millis(event_ms))
    staged = typed.select(*keep, "user", "team", "score", "timestamp_ms", event_time.alias("event_time"), "_valid")
    if observation is not None:
        staged = staged.observe(
            observation,
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("_valid")).alias("valid"),
            F.count_if(~F.col("_valid")).alias("dropped"),
        )
    # Keep valid rows through a 0-or-1-row generator rather than a filter: a
    # filter would be pushed below the projections and re-evaluate every split
    # and trim in its condition.
    out_cols = [c for c in staged.columns if c != "_valid"]
    one = F.array(F.struct(*[F.col(c) for c in out_cols]))
    kept = F.when(F.col("_valid"), one).otherwise(F.array_remove(one, F.struct(*[F.col(c) for c in out_cols])))
    return staged.select(F.inline(kept))


def parse_error_counts(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """One row: ``lines`` read, ``valid`` lines and ``dropped`` lines."""
    typed = _staged_fields(lines, value_col, [])
    return typed.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_valid")).alias("valid"),
        F.count_if(~F.col("_valid")).alias("dropped"),
    )


def filter_time_range(events: DataFrame, start_ms: int | None, stop_ms: int | None, time_col: str = "event_time") -> DataFrame:
    """Keep ``start < event time < stop`` (epoch ms); both bounds are strict and optional."""
    ms = F.unix_millis(F.col(time_col))
    cond = F.lit(True)
    if start_ms is not None:
        cond = cond & (ms > F.lit(int(start_ms)))
    if stop_ms is not None:
        cond = cond & (ms < F.lit(int(stop_ms)))
    return events.where(cond)


def window_start_column(size_ms: int = HOUR_MS, time_col: str = "event_time") -> Column:
    """Start of the epoch-aligned tumbling window ``[start, start + size)`` holding the event."""
    return F.timestamp_millis(window_start_of(F.unix_millis(F.col(time_col)), size_ms))


def with_window_start(events: DataFrame, size_ms: int = HOUR_MS, time_col: str = "event_time", name: str = "window_start") -> DataFrame:
    """Add the start of the epoch-aligned tumbling window holding each event."""
    return events.withColumn(name, window_start_column(size_ms, time_col))
