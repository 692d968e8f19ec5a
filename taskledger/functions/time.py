"""Time-of-day parsing and timestamp arithmetic on TIMESTAMP_NTZ (UTC) values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# H:mm, HH:mm or HH:mm:ss with an optional fraction of a second.
TIME_PATTERN = r"^(\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d+)?)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant(value) -> Column:
    """A TIMESTAMP_NTZ literal of a text or ``datetime``; columns are left as they are."""
    if isinstance(value, Column):
        return value
    return F.lit(value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)).cast("timestamp_ntz")


def normalize_time(c) -> Column:
    """Time of day as ``HH:mm:ss`` (fraction dropped), or null when it is not a valid time."""
    t = F.trim(_col(c))
    h = F.regexp_extract(t, TIME_PATTERN, 1)
    m = F.regexp_extract(t, TIME_PATTERN, 2)
    s = F.regexp_extract(t, TIME_PATTERN, 3)
    ok = t.rlike(TIME_PATTERN)
    hi = F.when(ok, h.cast("int"))
    mi = F.when(ok, m.cast("int"))
    si = F.when(ok, F.when(s == "", F.lit(0)).otherwise(s.cast("int")))
    valid = ok & (hi <= 23) & (mi <= 59) & (si <= 59)
    return F.when(valid, F.format_string("%02d:%02d:%02d", hi, mi, si))


def seconds_of_day(c) -> Column:
    """Seconds after midnight of an ``HH:mm:ss[.fff]`` time, fraction dropped; null if invalid."""
    t = normalize_time(c)
    return (F.substring(t, 1, 2).cast("int") * 3600 + F.substring(t, 4, 2).cast("int") * 60
            + F.substring(t, 7, 2).cast("int"))


def hhmmss_int(c) -> Column:
    """A time as the integer ``HHmmss`` (fraction dropped), as schedule catalogs store it."""
    t = normalize_time(c)
    return F.regexp_replace(t, ":", "").cast("int")


def epoch_micros(c) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ value, independent of the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, _col(c))


def boundary_seconds(start, end) -> Column:
    """Whole-second boundaries crossed from ``start`` to ``end``.

    Both times are truncated to the second before subtracting, so 0.900 s to
    1.100 s counts as 1 (database ``datediff(second, ...)`` semantics).
    """
    return (F.floor(epoch_micros(end) / F.lit(1_000_000))
            - F.floor(epoch_micros(start) / F.lit(1_000_000))).cast("long")
