"""Interval arithmetic used by the duration and utilisation reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_days(start: Column, end: Column) -> Column:
    """Midnights crossed: date of ``end`` minus date of ``start`` (int)."""
    return F.datediff(F.to_date(end), F.to_date(start))


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour spans from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("DAY", start, end)


def elapsed_days_inclusive(start: Column, end: Column) -> Column:
    """Whole 24-hour spans plus one (Monday 09:00 to Tuesday 10:00 gives 2)."""
    return whole_days(start, end) + F.lit(1)


def whole_minutes(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("MINUTE", start, end)


def whole_hours(start: Column, end: Column) -> Column:
    return F.timestamp_diff("HOUR", start, end)


def clipped(start: Column, end: Column, lo: Column, hi: Column) -> tuple[Column, Column]:
    """Clamp an interval to ``[lo, hi]``; use after an overlap filter."""
    return F.greatest(start, lo), F.least(end, hi)


def overlaps(start: Column, end: Column, lo: Column, hi: Column) -> Column:
    """Interval touches the closed period ``[lo, hi]``, ends included."""
    return (start <= hi) & (end >= lo)
