"""Reporting periods derived from a run date.

Periods are closed ranges at one-second resolution: a week ends on Sunday
23:59:59 and a month on its last day 23:59:59.  They are computed once per
run from ``as_of`` and enter plans as ``timestamp_ntz`` literals, so Catalyst
folds them and pushes range filters into the scans.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Period(NamedTuple):
    start: datetime
    end: datetime


def previous_week(as_of: date) -> Period:
    """Last complete Monday 00:00:00 to Sunday 23:59:59 before ``as_of``'s week."""
    monday = as_of - timedelta(days=as_of.weekday() + 7)
    start = datetime(monday.year, monday.month, monday.day)
    return Period(start, start + timedelta(days=7, seconds=-1))


def week_before(period: Period) -> Period:
    return Period(period.start - timedelta(days=7), period.end - timedelta(days=7))


def previous_month(as_of: date) -> Period:
    """First day 00:00:00 to last day 23:59:59 of the month before ``as_of``'s."""
    first_this = datetime(as_of.year, as_of.month, 1)
    last_prev = first_this - timedelta(days=1)
    start = datetime(last_prev.year, last_prev.month, 1)
    return Period(start, first_this - timedelta(seconds=1))


def ts_lit(value: datetime) -> Column:
    """A zone-less timestamp literal."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def date_lit(value: date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def week_start(col: Column) -> Column:
    """Monday of the Monday-Sunday week containing a date or zone-less timestamp.

    Pure date arithmetic, so the result never depends on the session time zone.
    """
    d = F.to_date(col)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def month_start(col: Column) -> Column:
    """First day of the calendar month of a date or zone-less timestamp."""
    return F.trunc(F.to_date(col), "month")
