"""Windowed jobs whose open windows are carried from one micro-batch to the next in a small table.

Which messages are too late depends on the event-time clock, and the clock moves on within a batch: for each
message it is the latest event time of earlier batches and of messages published in an earlier minute.
A batch may thus hold any span of time, and a backlog needs few batches however many of its messages are late.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.sinks.tables import append_batch
from tallyho.streaming.sink import settings_for_query

MINUTE_MS = 60_000
#: The clock before the first message, and the minute of messages without a publish time, which come first.
NO_TIME = -(2**40) * MINUTE_MS


#: Also lets stored rows have as few partitions as they need.
ADAPTIVE = {"spark.sql.adaptive.enabled": "true", "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


class Closed(NamedTuple):
    """The rows to carry on, the rows to append to each table, and the persisted rows behind both."""

    carried: DataFrame
    tables: Mapping[str, DataFrame]
    persisted: DataFrame


Step = Callable[[DataFrame, DataFrame, int], Closed]


def with_clock(events: DataFrame, clock_ms: int) -> tuple[DataFrame, int]:
    """``events`` with ``event_ms`` and its ``clock_ms``, and the clock after them; ``clock_ms`` is the one before.

    Only one number for each minute of publish time comes to the driver.
    """
    minute = F.coalesce(F.floor(F.unix_millis("publish_time") / F.lit(MINUTE_MS)), F.lit(NO_TIME))
    dated = events.withColumn("event_ms", F.unix_millis("event_time")).withColumn("minute", minute)
    latest = sorted(tuple(r) for r in dated.groupBy("minute").agg(F.max("event_ms")).collect())
    clocks = list(accumulate((ms for _, ms in latest), max, initial=clock_ms))
    by_minute = events.sparkSession.createDataFrame([(m, c) for (m, _), c in zip(latest, clocks)], "minute bigint, clock_ms bigint")
    return dated.join(F.broadcast(by_minute), "minute").drop("minute"), clocks[-1]


def carrying_appender(versions: str, carried_schema: str, step: Step) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for ``step(events, carried, clock_ms)``.

    ``step`` gets a batch's events as from ``with_clock``, the rows carried from the batch before, and the clock after
    the batch. Every batch leaves what it carries on as a version of its own below ``versions`` and goes on from the version
    before it, so a batch that is repeated after a restart gives the same rows again. Appended rows get their
    ``processing_time``.

    Spark plans a stream without adaptive execution, for the sake of keyed state. There is none here, and with it
    the shuffles of a small batch are no longer cut into as many tasks as those of a large one.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        with settings_for_query(batch.sparkSession, ADAPTIVE):
            take(batch.sparkSession, batch, batch_id)

    def take(spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        before, clock_ms = spark.createDataFrame([], carried_schema), NO_TIME
        if batch_id:
            before = spark.read.schema(carried_schema).parquet(f"{versions}/rows/{batch_id - 1}")
            clock_ms = spark.read.schema("clock_ms bigint").parquet(f"{versions}/clock/{batch_id - 1}").first().clock_ms
        batch = batch.persist()
        events, clock_ms = with_clock(batch, clock_ms)
        carried, tables, persisted = step(events, before, clock_ms)
        carried.write.mode("overwrite").parquet(f"{versions}/rows/{batch_id}")
        spark.range(1).select(F.lit(clock_ms).alias("clock_ms")).write.mode("overwrite").parquet(f"{versions}/clock/{batch_id}")
        for table, rows in tables.items():
            append_batch(spark, rows.withColumn("processing_time", F.current_timestamp()), batch_id, table)
        persisted.unpersist()
        batch.unpersist()

    return write
