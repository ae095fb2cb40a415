"""Reporting periods and interval arithmetic."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rentalytics.functions.durations import calendar_days, elapsed_days_inclusive, whole_minutes
from rentalytics.functions.periods import month_start, previous_month, previous_week, week_before, week_start

D, T = dt.date, dt.datetime


@pytest.mark.parametrize("as_of", [D(2021, 10, 11), D(2021, 10, 14), D(2021, 10, 17)])
def test_previous_week_whatever_the_run_day(as_of):
    assert previous_week(as_of) == (T(2021, 10, 4), T(2021, 10, 10, 23, 59, 59))


def test_week_before_and_year_boundary():
    week = previous_week(D(2021, 1, 6))
    assert week == (T(2020, 12, 28), T(2021, 1, 3, 23, 59, 59))
    assert week_before(week) == (T(2020, 12, 21), T(2020, 12, 27, 23, 59, 59))


@pytest.mark.parametrize("as_of,start,end", [
    (D(2022, 1, 15), T(2021, 12, 1), T(2021, 12, 31, 23, 59, 59)),
    (D(2024, 3, 1), T(2024, 2, 1), T(2024, 2, 29, 23, 59, 59)),
    (D(2021, 10, 31), T(2021, 9, 1), T(2021, 9, 30, 23, 59, 59)),
])
def test_previous_month(as_of, start, end):
    assert previous_month(as_of) == (start, end)


def test_column_periods_and_day_counts(spark):
    row = spark.createDataFrame(
        [(T(2021, 10, 10, 23, 59), T(2021, 10, 4, 23), T(2021, 10, 6, 1))],
        "t timestamp_ntz, s timestamp_ntz, e timestamp_ntz").select(
        week_start(F.col("t")).alias("week"), month_start(F.col("t")).alias("month"),
        calendar_days(F.col("s"), F.col("e")).alias("cal"),
        elapsed_days_inclusive(F.col("s"), F.col("e")).alias("elapsed"),
        whole_minutes(F.col("e"), F.col("s")).alias("back")).collect()[0]
    assert (row.week, row.month, row.cal, row.elapsed, row.back) == (D(2021, 10, 4), D(2021, 10, 1), 2, 2, -1560)
