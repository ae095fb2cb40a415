"""Reports over a few made-up bookings, with results worked out by hand."""

import datetime as dt

import pytest

from rentalytics.config import ReportConfig
from rentalytics.plans import analytics, monthly
from tests.builders import booking_world, revision

T = dt.datetime
CFG = ReportConfig(as_of=dt.date(2021, 11, 3))


@pytest.fixture(scope="module")
def world(spark):
    """Five bookings: same day, three days ahead and later cancelled, two weeks, ten weeks, and no start."""
    made = T(2021, 10, 5, 12)
    rows = [revision(1, T(2021, 10, 5, 20), T(2021, 10, 6), created=made),
            revision(2, T(2021, 10, 8, 12), T(2021, 10, 9), created=made),
            revision(2, T(2021, 10, 8, 12), T(2021, 10, 9), "CANCELED", created=T(2021, 10, 6), rid=20),
            revision(3, T(2021, 10, 19, 12), T(2021, 10, 20), created=made),
            revision(4, T(2021, 12, 14, 12), T(2021, 12, 15), created=made),
            revision(5, None, None, created=made)]
    assigned = [dict(id=n, reservation_id=n, vehicle_id=100, pickup_station_id=10,
                     return_station_id=11 if n == 1 else None if n == 5 else 10, created_at=made) for n in range(1, 6)]
    return booking_world(spark, rows, rental_vehicles=assigned)


def test_lead_times(world):
    got = {r.bucket: r.bookings for r in analytics.booking_lead_time_buckets(world, CFG).collect()}
    assert got == {"same_day": 1, "d1_to_d6": 1, "w1_to_w4": 1, "over_4w": 1, "unknown": 1}


def test_cancellations(world):
    assert [tuple(r) for r in analytics.cancellation_rate_by_model(world, CFG).collect()] == [("Alpha", 5, 1, 0.2)]


def test_one_way_rentals(world):
    assert [tuple(r) for r in analytics.one_way_rental_share(world, CFG).collect()] == [(5, 4, 1, 0.25)]


def test_a_start_in_the_last_second_counts_from_the_next_day(spark):
    t = booking_world(spark, [revision(1, T(2021, 10, 5, 23, 59, 59, 500_000), T(2021, 10, 7)),
                              revision(2, T(2021, 10, 5, 23, 59, 59), T(2021, 10, 6))])
    got = {r.day.day: r.active_bookings for r in monthly.daily_active_rentals(t, CFG).collect() if r.active_bookings}
    assert got == {5: 1, 6: 2, 7: 1}


def test_weeks_compare_by_calendar(spark):
    """A booking first made in the last half second of a Sunday belongs to that week."""
    cfg = ReportConfig(as_of=dt.date(2021, 10, 20))
    late, now = T(2021, 10, 10, 23, 59, 59, 500_000), T(2021, 10, 12)
    t = booking_world(spark, [revision(n, now, now, created=at) for n, at in enumerate((late, now, now))])
    assert [tuple(r) for r in analytics.bookings_week_over_week(t, cfg).collect()] == [("Alpha", 2, 1, 1, 1.0)]
