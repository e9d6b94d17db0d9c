"""Epoch-second helpers that never depend on the session time zone.

Tweet times are BIGINT epoch seconds.  Calendar values are derived in UTC by
integer arithmetic (``date_from_unix_date``), so the result is the same on
every cluster whatever ``spark.sql.session.timeZone`` says.  Negative epochs
are junk and map to null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Half-open epoch ranges [lo, hi) of the report periods, in UTC.
YEAR_2020 = (1577836800, 1609459200)
MARCH_APRIL_2020 = (1583020800, 1588291200)


def epoch_bounds(first: dt.date, last: dt.date) -> tuple[int, int]:
    """Half-open epoch range covering the UTC days ``first`` to ``last``."""
    epoch = dt.date(1970, 1, 1)
    return ((first - epoch).days * SECONDS_PER_DAY, ((last - epoch).days + 1) * SECONDS_PER_DAY)


def in_range(seconds: Column, bounds: tuple[int, int]) -> Column:
    """``lo <= seconds < hi``; written on the raw column so it reaches the scan."""
    lo, hi = bounds
    return (seconds >= F.lit(lo)) & (seconds < F.lit(hi))


def in_days(day: Column, bounds: tuple[int, int]) -> Column:
    """Whether a DATE is one of the UTC days that the epoch range covers."""
    first, last = (dt.date(1970, 1, 1) + dt.timedelta(seconds=s) for s in (bounds[0], bounds[1] - 1))
    return day.between(F.lit(first), F.lit(last))


def utc_day(seconds: Column) -> Column:
    """UTC calendar day of an epoch second; null for null or negative input."""
    return F.when(seconds >= 0, F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int")))


def utc_month(seconds: Column) -> Column:
    """``yyyy-MM`` of an epoch second in UTC; null for null or negative input."""
    return F.date_format(utc_day(seconds), "yyyy-MM")


def month_of(day: Column) -> Column:
    """``yyyy-MM`` of a DATE column."""
    return F.date_format(day, "yyyy-MM")
