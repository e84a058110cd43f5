"""Streaming sinks: idempotent per-batch appends and query runners."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyho.sinks.tables import append_batch


def batch_appender(target: str, stamp: bool = True) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each micro-batch to ``target``.

    Rows get ``processing_time`` (the append time) and land in the batch's own
    ``batch_id`` partition; a batch replayed after a restart overwrites that
    partition instead of adding rows, so the table is exactly-once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.withColumn("processing_time", F.current_timestamp()) if stamp else batch
        append_batch(batch.sparkSession, out, batch_id, target)

    return write


def start(
    df: DataFrame,
    target: str,
    checkpoint: str,
    output_mode: str = "append",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``df`` into an idempotent table sink with its own checkpoint folder.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for instance
    ``{"processingTime": "10 minutes"}`` or ``{"availableNow": True}``).
    """
    return start_batches(df, batch_appender(target), checkpoint, output_mode, trigger, name)


def start_batches(
    df: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``df`` with a ``foreachBatch`` function of one's own, which must bear repeated batches."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or {"availableNow": True})).foreachBatch(write).start()


@contextmanager
def settings_for_query(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings that a query started in this block keeps; the session gets its own ones back."""
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


#: Keyed state with timers needs this store.
KEYED_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def state_parts(spark: SparkSession) -> dict[str, str]:
    """Settings that keep a query's state in one part for each core, or fewer if the session shuffles to fewer.

    Every micro-batch opens and stores all parts, even those it brings no rows for. A query that goes on from
    a checkpoint keeps the number it began with.
    """
    key = "spark.sql.shuffle.partitions"
    return {key: str(min(int(spark.conf.get(key)), spark.sparkContext.defaultParallelism))}


def run_to_end(query: StreamingQuery) -> None:
    """Let a query with an interval trigger process all that its source has now and all due timers, then stop it.

    Unlike an "available now" trigger, this also runs the batches without rows in which timers go
    off, whatever the source.
    """
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def read_history(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target)
