"""How late events reach the message bus, to choose the lateness a live job should allow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyho.operators.events import HOUR_MS, with_window_start

SECOND_US = 1_000_000


def lateness_report(events: DataFrame, lateness_ms: int = 2 * HOUR_MS, window_ms: int = HOUR_MS, percent: int = 99) -> DataFrame:
    """Per event-time window: ``messages``, how many came ``after_end`` of the window,
    how many ``too_late`` for the allowed lateness, the ``lost_score`` of those, and the
    smallest delay in microseconds that ``percent`` of the events do not exceed.

    ``events`` carry ``publish_time``; an event's delay is publish time less event time.
    The percentile is exact and needs no sort of a whole window: counts per second of
    delay find the second it falls in, then only the events of that second are counted
    by microsecond.
    """
    published = F.unix_micros("publish_time")
    timed = (
        with_window_start(events.where(F.col("publish_time").isNotNull()), window_ms)
        .select(
            "window_start",
            "score",
            (published - F.unix_micros("event_time")).alias("delay_us"),
            (published - F.unix_micros("window_start") - F.lit(window_ms * 1000)).alias("past_end_us"),
        )
        .withColumn("delay_s", F.expr(f"delay_us div {SECOND_US}"))
    )
    too_late = F.col("past_end_us") >= F.lit(lateness_ms * 1000)
    seconds = timed.groupBy("window_start", "delay_s").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("past_end_us") >= 0).alias("after_end"),
        F.count_if(too_late).alias("too_late"),
        F.sum(F.when(too_late, F.col("score").cast("bigint")).otherwise(F.lit(0).cast("bigint"))).alias("lost_score"),
    )
    window = Window.partitionBy("window_start")
    ranked = seconds.withColumns(
        {"upto": F.sum("messages").over(window.orderBy("delay_s")), "total": F.sum("messages").over(window)}
    )
    reached = F.col("upto") * 100 >= F.col("total") * percent
    report = ranked.groupBy("window_start").agg(
        *[F.sum(c).alias(c) for c in ("messages", "after_end", "too_late", "lost_score")],
        F.min(F.when(reached, F.col("delay_s"))).alias("delay_s"),
        F.coalesce(F.max(F.when(~reached, F.col("upto"))), F.lit(0)).alias("below"),
    )
    micros = (
        timed.select("window_start", "delay_s", "delay_us")
        .join(report.select("window_start", "delay_s", "below", F.col("messages").alias("total")), ["window_start", "delay_s"])
        .groupBy("window_start", "below", "total", "delay_us")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("upto", F.col("below") + F.sum("n").over(window.orderBy("delay_us")))
    )
    exact = micros.where(reached).groupBy("window_start").agg(F.min("delay_us").alias(f"p{percent}_delay_us"))
    return report.drop("delay_s", "below").join(exact, "window_start")
