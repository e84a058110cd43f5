"""Text jobs over lines of text files.

Over a data folder the lines come from the ``corpus_lines`` table (``path``,
``line_no``, ``value``). The ``*_job`` functions read text files under a path
or glob instead and write their results as text files.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.operators import text, udfs
from tallyho.sinks.text import write_text_per_window, write_text_sharded
from tallyho.sources.tables import read_table


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines")


def extract_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.extract_words(corpus(spark, tables_dir))


def count_per_element(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.count_per_element(corpus(spark, tables_dir).select("value"))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.word_count(corpus(spark, tables_dir))


def line_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.line_metrics(corpus(spark, tables_dir))


def filtered_word_count(spark: SparkSession, tables_dir: str, pattern: str = text.DEFAULT_FILTER) -> DataFrame:
    return text.filter_keys_regex(word_count(spark, tables_dir), pattern).select("word", "count")


def word_filter_counters(spark: SparkSession, tables_dir: str, pattern: str = text.DEFAULT_FILTER) -> DataFrame:
    return text.word_filter_counters(word_count(spark, tables_dir), pattern)


def spread_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.spread_timestamps(corpus(spark, tables_dir))


def windowed_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.windowed_word_count(corpus(spark, tables_dir))


def udf_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    return udfs.udf_column(word_count(spark, tables_dir))


def udf_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return udfs.udf_sql(spark, word_count(spark, tables_dir))


def distinctive_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keywords: every word of every file, weighed by how typical it is of the file."""
    return text.distinctive_words(corpus(spark, tables_dir))


def udtf_flat_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return udfs.udtf_flat_map(spark, corpus(spark, tables_dir))


# ---------------------------------------------------------------- file jobs


def word_count_job(spark: SparkSession, input_path: str, output_prefix: str, shards: int = 3) -> dict:
    """Count words in text files and write ``word: count`` lines.

    Line metrics (empty lines, line-length count, sum, min and max) are recorded
    on the same pass over the input and returned.
    """
    metrics = Observation("line_metrics")
    lines = spark.read.text(input_path).observe(metrics, *text.line_metrics_columns(F.col("value")))
    counts = text.word_count(lines)
    write_text_sharded(counts.select(F.col("text").alias("value")), output_prefix, shards)
    return dict(metrics.get)


def filtered_word_count_job(
    spark: SparkSession,
    input_path: str,
    pattern: str = text.DEFAULT_FILTER,
    expected: Iterable[tuple[str, int]] | None = None,
) -> tuple[DataFrame, dict]:
    """Count words, keep whole matches of ``pattern`` and check them.

    Returns the kept ``word, count`` rows and the counters ``matched`` and
    ``unmatched`` (distinct words). With ``expected`` rows, any difference in
    either direction raises ``AssertionError``.
    """
    counts = text.word_count(spark.read.text(input_path)).select("word", "count")
    counters = text.word_filter_counters(counts, pattern).first().asDict()
    kept = text.filter_keys_regex(counts, pattern)
    if expected is not None:
        want = spark.createDataFrame(list(expected), "word string, count bigint")
        missing = want.exceptAll(kept).limit(20).collect()
        extra = kept.exceptAll(want).limit(20).collect()
        if missing or extra:
            raise AssertionError(f"filtered counts differ: missing {missing}, unexpected {extra}")
    return kept, counters


def numbered_lines(spark: SparkSession, input_path: str) -> DataFrame:
    """``path, line_no, value`` of text files, with lines counted from 1 in each file.

    Files are read in parallel splits. Row ids give a line's place in its split, and the
    lines of the splits before it, one row per split, are added.
    """
    lines = spark.read.text(input_path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row_id"),
        "value",
    )
    before = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("path", "split").agg(F.min("row_id").alias("first"), F.count(F.lit(1)).alias("n"))
    splits = splits.select("path", "split", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(splits, ["path", "split"]).select("path", (F.col("row_id") + F.col("shift")).alias("line_no"), "value")


def windowed_word_count_job(
    spark: SparkSession,
    input_path: str,
    output_prefix: str,
    window_minutes: int = 10,
    lo: _dt.datetime = text.SPREAD_LO,
    span_minutes: int = 60,
    shards: int = 3,
) -> None:
    """Word counts per window of spread line times, one file set per window.

    A line's time follows from its file and its number in it, however the files are split.
    """
    counts = text.windowed_word_count(numbered_lines(spark, input_path), window_minutes * 60_000, lo, span_minutes * 60_000)
    out = counts.select(
        "window_start",
        (F.col("window_start") + F.expr(f"make_dt_interval(0, 0, {int(window_minutes)}, 0)")).alias("window_end"),
        F.concat_ws(": ", "word", F.col("count").cast("string")).alias("value"),
    )
    write_text_per_window(out, output_prefix, shards)
