"""Scalar column expressions shared by the jobs.

All of these compile to native Catalyst expressions, so they stay inside
whole-stage code generation; none of them calls Python per row.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer literal: optional sign, then ASCII digits only.
_INT_PATTERN = r"^[+-]?[0-9]+$"

# Inclusive millisecond range of years 0001..9999.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999

LOS_ANGELES = "America/Los_Angeles"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters removed by a classic "trim": everything from U+0000 to U+0020
# (space, tab, CR, LF and the other C0 controls). Wider white space such as
# U+3000 is kept.
_TRIM_CHARS = "".join(chr(i) for i in range(0x21))


def java_trim(c) -> Column:
    """Remove leading and trailing characters up to U+0020."""
    return F.btrim(_col(c), F.lit(_TRIM_CHARS))


def parse_int32(c) -> Column:
    """Strict 32-bit integer parse: sign and ASCII digits, no overflow; else null."""
    c = _col(c)
    return F.when(c.rlike(_INT_PATTERN), c.try_cast("int"))


def parse_int64(c) -> Column:
    """Strict 64-bit integer parse: sign and ASCII digits, no overflow; else null."""
    c = _col(c)
    return F.when(c.rlike(_INT_PATTERN), c.try_cast("bigint"))


def window_start_of(ms, size_ms: int) -> Column:
    """Start (as epoch ms) of the epoch-aligned tumbling window holding ``ms``."""
    ms = _col(ms)
    return ms - F.pmod(ms, F.lit(int(size_ms)))


def _wall_fields(ts, zone: str) -> dict[str, Column]:
    """Calendar fields of an instant's wall time in ``zone``, without the session zone.

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that
    instant; the shifted epoch milliseconds are then split into a day number
    and a time of day arithmetically.
    """
    shifted = F.unix_millis(F.from_utc_timestamp(_col(ts), zone)) if zone != "UTC" else F.unix_millis(_col(ts))
    day = F.date_from_unix_date(F.floor(shifted / F.lit(86_400_000)).cast("int"))
    tod = F.pmod(shifted, F.lit(86_400_000))
    return {
        "year": F.year(day), "month": F.month(day), "day": F.dayofmonth(day),
        "hour": (tod / 3_600_000).cast("int"), "minute": ((tod % 3_600_000) / 60_000).cast("int"),
        "second": ((tod % 60_000) / 1000).cast("int"), "milli": (tod % 1000).cast("int"),
    }


def format_zoned_time(ts, zone: str = LOS_ANGELES) -> Column:
    """Render an instant as ``yyyy-MM-dd HH:mm:ss.SSS`` wall time in ``zone``.

    The result does not depend on the session time zone.
    """
    f = _wall_fields(ts, zone)
    return F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d.%03d", f["year"], f["month"], f["day"], f["hour"], f["minute"], f["second"], f["milli"]
    )


def format_utc_label(ts) -> Column:
    """Colon-free UTC label ``yyyyMMddTHHmmss.SSSZ`` of an instant."""
    f = _wall_fields(ts, "UTC")
    return F.format_string(
        "%04d%02d%02dT%02d%02d%02d.%03dZ", f["year"], f["month"], f["day"], f["hour"], f["minute"], f["second"], f["milli"]
    )


def parse_zoned_minute(text: str, zone: str = LOS_ANGELES) -> int:
    """Parse a ``yyyy-MM-dd-HH-mm`` wall time in ``zone`` to epoch milliseconds.

    This is a job parameter, parsed once. An ambiguous autumn time takes the
    earlier (daylight) offset; a time inside the spring gap is shifted forward.
    """
    local = _dt.datetime.strptime(text, "%Y-%m-%d-%H-%M").replace(tzinfo=ZoneInfo(zone))
    return int(local.timestamp() * 1000)


def format_counts(key, count) -> Column:
    """``key: count`` text."""
    return F.concat_ws(": ", _col(key), _col(count).cast("string"))


def format_records(fields: Mapping[str, Column | str]) -> Column:
    """``name: value, name: value`` text in declared order; null prints as ``null``."""
    parts = [
        F.concat(F.lit(f"{name}: "), F.coalesce(_col(value).cast("string"), F.lit("null")))
        for name, value in fields.items()
    ]
    return F.concat_ws(", ", *parts)


def score_level(total, threshold: int) -> Column:
    """Integer quotient of a total by a threshold, truncating toward zero (SQL ``div``)."""
    return F.call_function("div", _col(total).cast("bigint"), F.lit(int(threshold)).cast("bigint"))
