"""Column-level helpers (native Spark expressions only)."""

from tallyho.functions.scalars import (
    format_counts,
    format_records,
    format_zoned_time,
    java_trim,
    parse_int32,
    parse_int64,
    parse_zoned_minute,
    score_level,
    window_start_of,
)

__all__ = [
    "format_counts",
    "format_records",
    "format_zoned_time",
    "java_trim",
    "parse_int32",
    "parse_int64",
    "parse_zoned_minute",
    "score_level",
    "window_start_of",
]
