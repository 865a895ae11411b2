"""Day handling.

Logs carry the day as text.  A row has a day only when the text is exactly
``YYYY-MM-DD`` and names a real calendar day; ``2024-5-7``,
``2024-05-07 00:00:00``, ``2024-02-30`` and ``''`` have none.  A plain Spark
cast would accept the first two, so the pattern is checked first and the
cast is the non-failing ``try_cast`` (ANSI mode raises on bad casts).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact shape of a usable day text: four digits, hyphen, two digits, hyphen, two digits.
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_day(text: Column | str) -> Column:
    """Strictly parse day text into a DateType column, null when unusable."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(DAY_PATTERN), col.try_cast("date"))


def to_day(value: dt.date | str) -> dt.date:
    """Normalise a day argument given as ``date`` or ``YYYY-MM-DD`` text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def days_before(day: dt.date | str, n: int) -> dt.date:
    """``day`` minus ``n`` calendar days, computed once on the client."""
    return to_day(day) - dt.timedelta(days=n)


def raw_day_between(text_col: str, start: dt.date | str | None, end: dt.date | str | None) -> Column:
    """Coarse text-range test on raw day text.

    Every exact ``YYYY-MM-DD`` text of a day in [start, end] lies in the text
    range ``[start, end]`` (ISO dates sort as text), so this is a safe
    pre-filter.  Being a plain comparison of a scanned column it is pushed
    down to the Parquet reader and skips row groups of other days; the strict
    parse afterwards removes the near misses such as ``2024-05-10 00:00:00``.
    A bound that is None leaves its side open.
    """
    return days_between(F.col(text_col), start and to_day(start).isoformat(),
                        end and to_day(end).isoformat())


def days_between(col: Column, start, end) -> Column:
    """``start <= col <= end``, where a bound of None leaves its side open."""
    inside = F.lit(True) if start is None else col >= F.lit(start)
    return inside if end is None else inside & (col <= F.lit(end))


def day_text(col: Column | str) -> Column:
    """A date as ``YYYY-MM-DD`` text."""
    return F.date_format(col, "yyyy-MM-dd")


def utc_instant(day: Column | str, days: int = 0, hours: int = 0) -> Column:
    """The instant 00:00 UTC of ``day`` plus ``days`` and ``hours``.

    Built from days since the epoch, so it does not depend on the session
    time zone (a plain cast of a date to a timestamp would).
    """
    col = F.col(day) if isinstance(day, str) else day
    return F.timestamp_seconds((F.unix_date(col) + F.lit(days)) * F.lit(86400)
                               + F.lit(hours * 3600))


def week_start(col: Column | str) -> Column:
    """The Monday that starts the calendar week of a date."""
    return F.date_trunc("week", col).cast("date")
