"""Word and line operators over tables of text lines.

A word is a maximal run of Unicode letters (general category L). Every other
character separates words; case and code points are kept. Tokenizing is
``split`` + ``filter`` + ``posexplode`` on the JVM, so it stays inside
whole-stage code generation and never calls Python.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.functions.scalars import format_counts, java_trim, window_start_of

# Separator between words: any run of characters that are not letters.
WORD_SEPARATOR = r"[^\p{L}]+"
# Default word filter of the filtered word count.
DEFAULT_FILTER = "Flourish|stomach"

SPREAD_LO = _dt.datetime(2026, 10, 30, tzinfo=_dt.timezone.utc)
SPREAD_SPAN_MS = 60 * 60 * 1000


def words_of(value: Column, separator: str = WORD_SEPARATOR) -> Column:
    """Array of the non-empty words of a line."""
    return F.filter(F.split(value, separator, -1), lambda w: w != F.lit(""))


def extract_words(lines: DataFrame, separator: str = WORD_SEPARATOR, keys=("path", "line_no"), value_col: str = "value") -> DataFrame:
    """One row per word occurrence: ``*keys, position (1-based), word``."""
    keys = [k for k in keys if k in lines.columns]
    return lines.select(*keys, F.posexplode(words_of(F.col(value_col), separator)).alias("pos", "word")).select(
        *keys, (F.col("pos") + 1).cast("int").alias("position"), "word"
    )


def word_count(lines: DataFrame, separator: str = WORD_SEPARATOR, value_col: str = "value") -> DataFrame:
    """``word, count, text`` with text ``word: count``; partial counts combine map-side."""
    words = lines.select(F.explode(words_of(F.col(value_col), separator)).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn("text", format_counts("word", "count"))


def distinctive_words(lines: DataFrame) -> DataFrame:
    """``path, word, count, files, weight``: how typical each word is of each file.

    The weight is the word's share of the file's words times ``ln(files in all / files with the word)``, so a
    word found everywhere weighs 0. Lines shrink to one row per file and word before anything is joined.
    """
    words = lines.select("path", F.explode(words_of(F.col("value"))).alias("word"))
    counts = words.groupBy("path", "word").agg(F.count(F.lit(1)).alias("count"))
    sizes = counts.groupBy("path").agg(F.sum("count").alias("size"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    every_file = lines.select(F.count_distinct("path")).scalar()
    weight = F.col("count") / F.col("size") * F.ln(every_file / F.col("files"))
    return counts.join(sizes, "path").join(spread, "word").select("path", "word", "count", "files", weight.alias("weight"))


def count_per_element(df: DataFrame, col: str = "value") -> DataFrame:
    """How often each distinct value occurs (exact comparison)."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))


def line_metrics_columns(value: Column) -> list[Column]:
    length = F.length(value).cast("bigint")
    return [
        F.count(F.lit(1)).alias("lines"),
        F.count_if(java_trim(value) == F.lit("")).alias("empty_lines"),
        F.coalesce(F.sum(length), F.lit(0)).cast("bigint").alias("length_sum"),
        F.min(length).alias("length_min"),
        F.max(length).alias("length_max"),
    ]


def line_metrics(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """One row: ``lines, empty_lines, length_sum, length_min, length_max``.

    A line is empty when nothing is left after trimming characters up to
    U+0020; lengths are of the untrimmed line in code points.
    """
    return lines.agg(*line_metrics_columns(F.col(value_col)))


def whole_match(col: Column, pattern: str) -> Column:
    """True when the whole value matches ``pattern`` (not just a part of it)."""
    return col.rlike(r"\A(?:" + pattern + r")\z")


def filter_keys_regex(counts: DataFrame, pattern: str = DEFAULT_FILTER, key: str = "word") -> DataFrame:
    """Keep rows whose whole key matches the pattern, case-sensitively."""
    return counts.where(whole_match(F.col(key), pattern))


def word_filter_counters(counts: DataFrame, pattern: str = DEFAULT_FILTER, key: str = "word") -> DataFrame:
    """One row: distinct words that match (``matched``) and do not (``unmatched``)."""
    m = whole_match(F.col(key), pattern)
    return counts.agg(F.count_if(m).alias("matched"), F.count_if(~m).alias("unmatched"))


def spread_time_ms(path: Column, line_no: Column, lo_ms: int, span_ms: int) -> Column:
    """Reproducible time in ``[lo, lo + span)``: ``lo + (h mod span)`` where h is the
    first 12 hex digits of MD5(``path:line_no``)."""
    key = F.concat(path, F.lit(":"), line_no.cast("string"))
    h = F.conv(F.substring(F.md5(key), 1, 12), 16, 10).cast("bigint")
    return F.lit(int(lo_ms)) + F.pmod(h, F.lit(int(span_ms)))


def spread_timestamps(
    lines: DataFrame,
    lo: _dt.datetime = SPREAD_LO,
    span_ms: int = SPREAD_SPAN_MS,
    path_col: str = "path",
    line_col: str = "line_no",
) -> DataFrame:
    """``path, line_no, event_time`` with a seeded, retry-safe pseudo-random time."""
    lo_ms = int(lo.timestamp() * 1000)
    return lines.select(
        path_col, line_col, F.timestamp_millis(spread_time_ms(F.col(path_col), F.col(line_col), lo_ms, span_ms)).alias("event_time")
    )


def windowed_word_count(
    lines: DataFrame,
    window_ms: int = 10 * 60 * 1000,
    lo: _dt.datetime = SPREAD_LO,
    span_ms: int = SPREAD_SPAN_MS,
    separator: str = WORD_SEPARATOR,
) -> DataFrame:
    """``window_start, word, count``: words counted per window of their line's spread time."""
    lo_ms = int(lo.timestamp() * 1000)
    t = spread_time_ms(F.col("path"), F.col("line_no"), lo_ms, span_ms)
    words = lines.select(
        F.timestamp_millis(window_start_of(t, window_ms)).alias("window_start"),
        F.explode(words_of(F.col("value"), separator)).alias("word"),
    )
    return words.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("count"))
