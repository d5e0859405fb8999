"""Time parsing and elapsed-time arithmetic on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text layouts: yyyy-MM-dd HH:mm:ss, or the same with T between date and time.
TIME_TEXT_SHAPE = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_time(col: str | Column) -> Column:
    """Text to TIMESTAMP_NTZ; anything but a real date and time in the two layouts is null.

    ``try_cast`` rejects impossible dates (month 00, February 30) and never
    consults the session time zone, so a written clock time is kept as is.
    """
    c = _c(col)
    return F.when(c.rlike(TIME_TEXT_SHAPE),
                  F.regexp_replace(c, "T", " ").try_cast("timestamp_ntz"))


def unparseable(col: str | Column) -> Column:
    """True when the text is present but does not parse as a time."""
    c = _c(col)
    return c.isNotNull() & parse_time(c).isNull()


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed microseconds from ``start`` to ``end`` (null when either is null).

    Subtracting zone-less timestamps never consults the session time zone, unlike
    ``timestamp_diff``; the parts of the interval then add up to the total.
    """
    gap = _c(end) - _c(start)

    def part(unit: str) -> Column:
        return F.extract(F.lit(unit), gap)

    seconds = part("DAY").cast("bigint") * 86_400 + part("HOUR") * 3_600 + part("MINUTE") * 60
    return seconds * 1_000_000 + (part("SECOND") * 1_000_000).cast("bigint")


def hour_start(ts: str | Column) -> Column:
    """The full hour a timestamp lies in, by its own clock."""
    c = _c(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.day(c), F.hour(c), F.lit(0), F.lit(0))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed time in fractional hours."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed time in fractional days (seconds over 86,400)."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_DAY))


def floor_days(start: str | Column, end: str | Column) -> Column:
    """Elapsed whole days rounded toward minus infinity: 1 hour early is -1, 23 hours late is 0."""
    return F.floor(micros_between(start, end) / F.lit(float(MICROS_PER_DAY))).cast("bigint")


def add_micros(ts: str | Column, micros: Column) -> Column:
    """Timestamp plus a whole number of microseconds."""
    return F.timestamp_add("MICROSECOND", micros.cast("bigint"), _c(ts))


def at_least_one_day_late(delivered: str | Column, estimate: str | Column) -> Column:
    """Delivery at least 86,400 seconds past the estimate; false when either time is missing."""
    return F.coalesce(micros_between(estimate, delivered) >= F.lit(MICROS_PER_DAY), F.lit(False))


def month_bucket(ts: str | Column) -> Column:
    """Calendar month of a timestamp as text yyyy-MM."""
    return F.date_format(_c(ts), "yyyy-MM")


def month_index(ts: str | Column) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    c = _c(ts)
    return F.year(c) * 12 + F.month(c) - 1
