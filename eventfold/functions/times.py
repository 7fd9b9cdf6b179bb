"""Local wall-clock times: the single parse rule, whole-hour differences and rebasing.

Times in the log are zone-less wall clock.  They are parsed to TIMESTAMP_NTZ so
that differences are plain wall-clock arithmetic, whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed local time: four-digit year, then one- or two-digit fields, 'T' between date and time.
LOCAL_TIME_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"

SECONDS_PER_HOUR = 3600


def parse_local_time(text: Column) -> Column:
    """Parse 'yyyy-M-dTH:m:s' text to TIMESTAMP_NTZ; anything else is NULL, never an error.

    The text must name a real date and a time from 00:00:00 to 23:59:59.  Empty
    text, a space instead of 'T', fractions, a zone suffix or free text give NULL.
    """
    parts = F.split(text, "[-T:]")
    y, mo, d, h, mi, s = (parts.getItem(i).cast("int") for i in range(6))
    shaped = text.rlike(LOCAL_TIME_PATTERN)
    in_range = (h <= 23) & (mi <= 59) & (s <= 59)
    return F.when(shaped & in_range, F.try_make_timestamp_ntz(y, mo, d, h, mi, s))


def is_well_formed(text: Column) -> Column:
    """True when :func:`parse_local_time` gives a time, False otherwise (NULL text included)."""
    return F.coalesce(parse_local_time(text).isNotNull(), F.lit(False))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (TIMESTAMP_NTZ), negative when ``end`` is earlier."""
    return F.timestamp_diff("SECOND", start, end)


def floor_hours(seconds: Column) -> Column:
    """Whole hours of a second count, rounded down: -1 s gives -1, 3599 s gives 0."""
    return F.floor(seconds / F.lit(SECONDS_PER_HOUR)).cast("bigint")


def hours_between(start: Column, end: Column) -> Column:
    """floor(seconds from ``start`` to ``end`` / 3600); NULL if either side is NULL."""
    return floor_hours(seconds_between(start, end))


def shift_days(ts: Column, days: Column | int) -> Column:
    """Move a TIMESTAMP_NTZ by whole calendar days, keeping its time of day; NULL stays NULL."""
    n = days if isinstance(days, Column) else F.lit(days)
    return F.timestamp_add("DAY", n, ts)


def unix_date(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds, with no zone conversion."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).try_cast("int"))
