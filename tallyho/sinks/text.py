"""Text-file writers.

Output layout:

* ``write_text_sharded``: plain UTF-8 text files under a prefix, at most
  ``shards`` files, replacing an earlier output at the same prefix.
* ``write_text_per_window``: one directory per window,
  ``window=<startUTC>_<endUTC>`` with colon-free labels so that windows of
  different days never share a name, and at most ``shards`` files per window.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions.scalars import format_records, format_utc_label

WINDOW_DIR_COLUMN = "window"


def write_text_sharded(lines: DataFrame, path: str, shards: int = 3, value_col: str = "value") -> None:
    """Write one line per row into at most ``shards`` text files (overwrite)."""
    if int(shards) < 1:
        raise ValueError("shards must be at least 1")
    (
        lines.select(F.col(value_col).cast("string").alias("value"))
        .repartition(int(shards))
        .write.mode("overwrite")
        .text(path)
    )


def window_dir_label(start: Column, end: Column) -> Column:
    """Colon-free ``<start>_<end>`` label in UTC, unique per window."""
    return F.concat(format_utc_label(start), F.lit("_"), format_utc_label(end))


def write_text_per_window(
    rows: DataFrame,
    path: str,
    shards: int = 3,
    value_col: str = "value",
    start_col: str = "window_start",
    end_col: str = "window_end",
) -> None:
    """Write lines into one directory per window, at most ``shards`` files each.

    Input without window columns is refused up front; a row whose window is null
    fails the write.
    """
    for c in (start_col, end_col):
        if c not in rows.columns:
            raise ValueError(f"input carries no window: column {c!r} is missing")
    label = F.when(
        F.col(start_col).isNotNull() & F.col(end_col).isNotNull(),
        window_dir_label(F.col(start_col), F.col(end_col)),
    ).otherwise(F.raise_error(F.lit("row without a window")))
    shard = F.pmod(F.xxhash64(F.col(value_col)), F.lit(int(shards)))
    (
        rows.select(label.alias(WINDOW_DIR_COLUMN), F.col(value_col).cast("string").alias("value"), shard.alias("_shard"))
        .repartition(WINDOW_DIR_COLUMN, "_shard")
        .drop("_shard")
        .write.mode("overwrite")
        .partitionBy(WINDOW_DIR_COLUMN)
        .text(path)
    )


def read_text_per_window(spark: SparkSession, path: str) -> DataFrame:
    """Read back a per-window output as ``window_start, window_end, value``."""
    df = spark.read.text(path)
    parts = F.split(F.col(WINDOW_DIR_COLUMN), "_")

    def parse(c: Column) -> Column:
        # The trailing Z is an explicit zero offset, so the instant is exact in any session zone.
        return F.to_timestamp(c, "yyyyMMdd'T'HHmmss.SSSX")

    return df.select(
        parse(F.get(parts, 0)).alias("window_start"),
        parse(F.get(parts, 1)).alias("window_end"),
        "value",
    )


def write_records_text(
    rows: DataFrame,
    path: str,
    fields: Mapping[str, Column | str],
    shards: int = 3,
    windowed: bool = False,
) -> None:
    """Write each row as ``name: value, name: value`` in declared field order.

    With ``windowed=True`` the rows must carry ``window_start``/``window_end``
    and land in one directory per window.
    """
    text = format_records(fields).alias("value")
    if windowed:
        write_text_per_window(rows.select(text, "window_start", "window_end"), path, shards)
    else:
        write_text_sharded(rows.select(text), path, shards)
