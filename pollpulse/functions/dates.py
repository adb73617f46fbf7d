"""Calendar periods of dates and wall-clock timestamps.

Timestamps are ``TIMESTAMP_NTZ`` (wall-clock, no zone), so ``hour`` never shifts with the
session time zone; a value that is only a date reads as hour 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_of(c: str | Column) -> Column:
    """Calendar year as INT."""
    return F.year(_col(c)).cast("int")


def month_of(c: str | Column) -> Column:
    """Calendar month as zero-padded ``yyyy-MM`` text."""
    return F.date_format(_col(c), "yyyy-MM")


def hour_of(c: str | Column) -> Column:
    """Wall-clock hour of day, 0 to 23, as INT."""
    return F.hour(_col(c)).cast("int")


def weekday_of(c: str | Column) -> Column:
    """Day of week from 1 for Monday to 7 for Sunday (ISO numbering)."""
    return ((F.dayofweek(_col(c)) + 5) % 7 + 1).cast("int")


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Microseconds from ``start`` to ``end`` for wall-clock timestamps.

    Subtracting two ``TIMESTAMP_NTZ`` values gives a day-time interval with no zone rules,
    so a span across a daylight-saving change in the session zone keeps its wall-clock length.
    """
    iv = _col(end) - _col(start)
    return (F.extract(F.lit("DAY"), iv).cast("long") * 86_400_000_000
            + F.extract(F.lit("HOUR"), iv).cast("long") * 3_600_000_000
            + F.extract(F.lit("MINUTE"), iv).cast("long") * 60_000_000
            + (F.extract(F.lit("SECOND"), iv) * 1_000_000).cast("long"))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (truncated toward zero), wall-clock."""
    micros = micros_between(start, end)
    return (F.signum(micros) * F.floor(F.abs(micros) / 1_000_000)).cast("long")


_EPOCH = "1970-01-01 00:00:00"


def wall_clock_as_instant(c: str | Column) -> Column:
    """A ``TIMESTAMP`` whose UTC reading equals the wall-clock value, with no zone rules
    applied; event-time operators that need an instant use this, and hour windows over it
    align with wall-clock hours."""
    return F.timestamp_micros(micros_between(F.lit(_EPOCH).cast("timestamp_ntz"), c))


def instant_as_wall_clock(c: str | Column) -> Column:
    """Inverse of :func:`wall_clock_as_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), F.lit(_EPOCH).cast("timestamp_ntz"))
