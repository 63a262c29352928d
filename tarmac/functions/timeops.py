"""Time expressions: instants, local wall clock, whole minutes and clock labels.

The session time zone is UTC (see ``tarmac.session.use_utc``), so a
``TIMESTAMP`` column holds UTC instants and local wall-clock values are kept
as ``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_seconds(ts: str | Column) -> Column:
    """Whole seconds of a wall-clock value since 1970-01-01 00:00 (no zone involved)."""
    return F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), col_(ts))


def try_cast(c: str | Column, type_name: str) -> Column:
    return col_(c).try_cast(type_name)


def parse_instant(s: str | Column) -> Column:
    """ISO 8601 text such as ``2024-10-27T10:15:00Z`` as a UTC instant; NULL when unreadable."""
    return try_cast(s, "timestamp")


def parse_wall_clock(s: str | Column) -> Column:
    """ISO text without zone, like ``2024-10-27T10:15:00.000``, as wall clock; NULL when unreadable."""
    return try_cast(s, "timestamp_ntz")


def to_local(instant: str | Column, tz: str | Column) -> Column:
    """UTC instant to the wall clock of IANA zone ``tz`` (daylight saving applied)."""
    tz_col = F.lit(tz) if isinstance(tz, str) and "/" in tz else col_(tz)
    return F.convert_timezone(F.lit("UTC"), tz_col, col_(instant).cast("timestamp_ntz"))


def local_to_instant(wall: str | Column, tz: str | Column) -> Column:
    """Wall clock of zone ``tz`` to the UTC instant it names."""
    tz_col = F.lit(tz) if isinstance(tz, str) and "/" in tz else col_(tz)
    return F.convert_timezone(tz_col, F.lit("UTC"), col_(wall)).cast("timestamp")


def ceil_minutes(seconds: Column) -> Column:
    """Whole minutes, rounded up, of a second count."""
    return F.ceil(seconds / F.lit(60.0)).cast("long")


def delay_minutes(sched: str | Column, actual: str | Column) -> Column:
    """``max(0, ceil(seconds from sched to actual / 60))``; NULL without an actual time."""
    secs = F.unix_seconds(col_(actual)) - F.unix_seconds(col_(sched))
    return F.when(col_(actual).isNotNull() & col_(sched).isNotNull(),
                  F.greatest(F.lit(0).cast("long"), ceil_minutes(secs)))


def hhmm(ts: str | Column) -> Column:
    """24-hour zero-padded ``HH:mm`` label of a wall-clock value."""
    return F.date_format(col_(ts), "HH:mm")


def hhmm_minutes(label: str | Column) -> Column:
    """Minutes after midnight of an ``HH:MM`` label."""
    parts = F.split(col_(label), ":")
    return (parts.getItem(0).try_cast("int") * 60 + parts.getItem(1).try_cast("int"))


def iso_weekday(d: str | Column) -> Column:
    """Day of week with Monday 1 through Sunday 7."""
    return (F.weekday(col_(d)) + 1).cast("long")
