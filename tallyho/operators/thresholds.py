"""Threshold crossings of running team totals.

A running total per key adds each event's score in ``(timestamp_ms,
message_id)`` order; a row is emitted whenever ``old div threshold < new div
threshold`` (``div`` truncates toward zero, so negative scores can cross a
level again). Jumping several levels at once emits one row.

There are few keys (teams) holding many events each, so a plain window over
``partitionBy(team)`` would put a whole team in one task. Instead events are cut
into ``(key, time bucket)`` groups: each bucket's total is a tiny aggregate, a
prefix sum over buckets gives every bucket its starting offset, and the running
total inside a bucket is offset + local running sum. Emissions are numbered the
same way. Every sort-based window then works on one bucket of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.functions.scalars import score_level

MINUTE_MS = 60 * 1000


def _div(total: Column, threshold: int) -> Column:
    """Integer quotient truncating toward zero (SQL ``div``), exact on 64-bit values."""
    return score_level(total, threshold)


def _prefix_before(df: DataFrame, keys: Sequence[str], order: str, value: str, name: str) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn(name, F.coalesce(F.sum(value).over(w), F.lit(0)).cast("bigint"))


def _go_on_from(df: DataFrame, standings: DataFrame | None, keys: Sequence[str], column: str, standing: str) -> DataFrame:
    if standings is None:
        return df
    added = F.col(column) + F.coalesce(standing, F.lit(0))
    return df.join(standings.select(*keys, standing), keys, "left").withColumn(column, added.cast("bigint")).drop(standing)


def threshold_crossings(
    events: DataFrame,
    threshold: int = 5000,
    keys: Sequence[str] = ("team",),
    order: Sequence[str] = ("timestamp_ms", "message_id"),
    bucket: Column | None = None,
    bucket_ms: int = MINUTE_MS,
    standings: DataFrame | None = None,
) -> DataFrame:
    """``*keys, crossing_no, total_score`` for every crossing of a new multiple.

    ``bucket`` must be monotone in ``order`` (by default the minute of
    ``timestamp_ms``). ``standings`` (``*keys, total, crossings``, one row for each key that has
    one) says where totals and numbers go on from; without it they start at 0.
    """
    if int(threshold) <= 0:
        raise ValueError("threshold must be positive")
    keys = list(keys)
    order = list(order)
    if bucket is None:
        bucket = F.floor(F.col(order[0]) / F.lit(int(bucket_ms)))
    kb = keys + ["bucket"]
    rows = events.select(*keys, *order, F.col("score").cast("bigint").alias("score"), bucket.alias("bucket"))
    # The bucket sums are combined before their small shuffle; the events themselves are shuffled
    # once, and the running sums and the numbering both read that exchange.
    sums = rows.groupBy(*kb).agg(F.sum("score").alias("bucket_sum"))
    ev = rows.repartition(*kb)
    offsets = _prefix_before(sums, keys, "bucket", "bucket_sum", "offset").drop("bucket_sum")
    offsets = _go_on_from(offsets, standings, keys, "offset", "total")

    in_bucket = Window.partitionBy(*kb).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    running = ev.join(offsets, kb).withColumn("total_score", F.col("offset") + F.sum("score").over(in_bucket))
    old = F.col("total_score") - F.col("score")
    emitted = running.where(_div(old, threshold) < _div(F.col("total_score"), threshold))

    numbered = emitted.withColumn(
        "within", F.row_number().over(Window.partitionBy(*kb).orderBy(*order, "total_score"))
    ).select(*kb, "within", "total_score")
    counts = numbered.groupBy(*kb).agg(F.count(F.lit(1)).alias("n"))
    before = _prefix_before(counts, keys, "bucket", "n", "emitted_before").drop("n")
    before = _go_on_from(before, standings, keys, "emitted_before", "crossings")
    return numbered.join(before, kb).select(
        *keys,
        (F.col("emitted_before") + F.col("within")).cast("bigint").alias("crossing_no"),
        F.col("total_score").cast("bigint").alias("total_score"),
    )
