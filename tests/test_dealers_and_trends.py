"""Forecast, payment statement, restated weeks and the trend of published runs."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from rentalytics.config import ReportConfig
from rentalytics.jobs.weekly_run import read_section, sections
from rentalytics.jobs.weekly_trend import SECTION_KEYS, weekly_statistics_trend
from rentalytics.plans.analytics import double_booked_vehicles, weekly_bookings_restatement
from rentalytics.plans.dealers import dealer_bookings_forecast, dealer_payment_statement
from rentalytics.sources.tables import Tables
from tests.builders import booking_world, revision

T = dt.datetime
WEEK = dt.timedelta(weeks=1)


def monday(day):
    return day - dt.timedelta(days=day.weekday())


def first_bookings(rows, cutover):
    """Group and time of each booking's first revision since the cutover."""
    first = {}
    for r in sorted(rows, key=lambda r: (r.created_at, r.id)):
        if r.created_at >= cutover:
            first.setdefault(r.reservation_id, (r.group_id, r.created_at))
    return first


def test_restated_weeks_match_a_recount(spark, sf0001):
    cfg = ReportConfig()
    rows = Tables(spark, sf0001).reservations.collect()
    now = {b: monday(at.date()) for b, (_, at) in first_bookings(rows, cfg.cutover).items()}
    got = {r.week_start: r[1:] for r in weekly_bookings_restatement(Tables(spark, sf0001), cfg).collect()}
    week, weeks = monday(cfg.cutover.date()), 0
    while week + WEEK <= monday(cfg.as_of):
        closed = T.combine(week + WEEK, dt.time())
        then = first_bookings([r for r in rows if r.synced_at < closed], cfg.cutover)
        reported = {b for b, (_, at) in then.items() if monday(at.date()) == week}
        restated = {b for b, first in now.items() if first == week}
        assert got[week] == (len(reported), len(restated), len(restated - reported), len(reported - restated))
        week, weeks = week + WEEK, weeks + 1
    assert len(got) == weeks


def test_a_late_revision_moves_a_booking_to_an_earlier_week(spark):
    """Made-up booking: reported in the week of 11 October, then an older revision arrives."""
    rows = [revision(1, T(2021, 12, 1), T(2021, 12, 2), created=T(2021, 10, 12), rid=1),
            revision(1, T(2021, 12, 1), T(2021, 12, 2), created=T(2021, 10, 5), rid=2) | {"synced_at": T(2021, 10, 20)}]
    got = weekly_bookings_restatement(booking_world(spark, rows), ReportConfig(as_of=dt.date(2021, 11, 1)))
    changed = {r.week_start: r[1:] for r in got.collect() if any(r[1:])}
    assert changed == {dt.date(2021, 10, 4): (0, 1, 1, 0), dt.date(2021, 10, 11): (1, 0, 0, 1)}


def test_forecasts_beat_repeating_the_last_week(spark, sf001):
    t = Tables(spark, sf001)
    first = first_bookings(t.reservations.select("id", "reservation_id", "group_id", "created_at").collect(),
                           ReportConfig().cutover)
    made = defaultdict(int)
    for group, at in first.values():
        made[group, monday(at.date())] += 1
    for as_of in (dt.date(2021, 6, 16), dt.date(2022, 3, 2), dt.date(2023, 1, 11), dt.date(2023, 9, 20)):
        last = monday(as_of) - WEEK
        rows = dealer_bookings_forecast(t, ReportConfig(as_of=as_of)).collect()
        assert {r.week_start for r in rows} == {last + WEEK * n for n in range(1, 5)}
        ours = sum((r.expected_bookings - made[r.group_id, r.week_start]) ** 2 for r in rows)
        repeated = sum((made[r.group_id, last] - made[r.group_id, r.week_start]) ** 2 for r in rows)
        assert ours <= repeated


def test_payment_statement_by_hand(spark):
    """Made-up payments: rounding to cents, a refund, amounts that are no number, a booking without revisions."""
    day = T(2021, 10, 5)
    amounts = [(1, 10.005, "gw"), (1, -4.0, None), (1, float("nan"), "gw"), (1, float("inf"), None), (9, 1.0, None)]
    payments = [dict(id=n, reservation_id=b, amount=a, pg_tid=p, currency="EUR", reservation_count=n, paid_at=day)
                for n, (b, a, p) in enumerate(amounts)]
    t = booking_world(spark, [revision(1, day, day)], payment=[*payments, dict(payments[0], id=99, deleted_at=day)])
    got = {r.group_id: r[3:] for r in dealer_payment_statement(t).collect()}
    assert got == {5: ("Dealer", 4, Decimal("10.01"), Decimal("4.00"), Decimal("6.01"), Decimal("10.01")),
                   None: (None, 1, Decimal("1.00"), Decimal("0.00"), Decimal("1.00"), Decimal("0.00"))}


def test_trend_holds_the_published_counts(spark, sf0001, tmp_path):
    cfg, days = ReportConfig(), [dt.date(2023, 11, 8), dt.date(2023, 11, 15)]
    t = Tables(spark, sf0001)
    trend = weekly_statistics_trend(spark, t, str(tmp_path), cfg, days).collect()
    want = defaultdict(int)
    for day in days:
        for _, name, _ in sections(cfg):
            for row in read_section(spark, str(tmp_path), name, day).collect():
                values = row.asDict()
                key = tuple(values.pop(k, None) for k in SECTION_KEYS)
                want.update({(day, name, measure, *key): n for measure, n in values.items() if n})
    assert {tuple(r[:11]): r.value for r in trend if r.value} == want
    assert all(r.change == r.value - r.previous_value for r in trend if r.run_date == days[1])
    assert all(r.previous_value is None and r.change is None for r in trend if r.run_date == days[0])
    # Published runs are read, not computed again.
    again = weekly_statistics_trend(spark, Tables(spark, None, {}), str(tmp_path), cfg, days)
    assert again.count() == len(trend)


def test_bookings_of_any_length_meet(spark):
    """Made-up bookings of one vehicle, from an hour to eight thousand years."""
    spans = [(T(2021, 10, 5, 8), T(2021, 10, 5, 9)), (T(2021, 10, 5), T(2021, 10, 7)), (T(2021, 9, 1), T(2021, 12, 1)),
             (T(2015, 1, 1), T(2022, 1, 1)), (T(2021, 10, 6), T(9999, 12, 31)), (T(9998, 1, 1), T(9998, 1, 2))]
    t = booking_world(spark, [revision(n, *span) for n, span in enumerate(spans)])
    want = {(a, b) for a in range(len(spans)) for b in range(a + 1, len(spans))
            if spans[a][0] <= spans[b][1] and spans[b][0] <= spans[a][1]}
    assert sorted((r[1], r[2]) for r in double_booked_vehicles(t, ReportConfig()).collect()) == sorted(want)
