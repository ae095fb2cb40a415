"""Approximate queries checked against exact answers within their stated bounds."""

from pyspark.sql import functions as F

from rentalytics import queries as q
from rentalytics.functions.durations import calendar_days
from rentalytics.plans.bookings import booking_facts
from rentalytics.sources.tables import Tables


def test_distinct_vehicles_within_5_percent(spark, sf001, duck001):
    got = {r.country_name: r.approx_vehicles for r in q.approx_distinct_vehicles_by_country(spark, sf001).collect()}
    want = dict(duck001.execute(
        "SELECT c.country_name, count(DISTINCT v.vehicle_id) FROM vehicles v "
        "LEFT JOIN business b ON b.id = v.group_id LEFT JOIN country c ON c.id = b.country_id "
        "WHERE v.deleted_at IS NULL GROUP BY 1").fetchall())
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_distinct_bookings_within_5_percent(spark, sf001, duck001):
    got = {r.week_start: r.approx_bookings for r in q.approx_distinct_bookings_by_week(spark, sf001).collect()}
    want = dict(duck001.execute(
        "SELECT CAST(date_trunc('week', created_at) AS DATE), count(DISTINCT reservation_id) "
        "FROM reservations GROUP BY 1").fetchall())
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_quantiles_within_rank_bound(spark, sf001):
    t = Tables(spark, sf001)
    d = [r[0] for r in booking_facts(t, q.DEFAULT).select(
        calendar_days(F.col("reservation_start_time"), F.col("reservation_end_time"))).collect() if r[0] is not None]
    d.sort()
    n = len(d)
    for r in q.approx_rental_duration_quantiles(spark, sf001).collect():
        ranks = [i + 1 for i, v in enumerate(d) if v == r.days]
        assert any(abs(rank - r.q * n) <= 0.01 * n for rank in ranks), (r.q, r.days)


def test_top_vehicles_bounds(spark, sf001, duck001):
    got = {r.vehicle_id: r.approx_count for r in q.approx_top_rented_vehicles(spark, sf001).collect()}
    exact = dict(duck001.execute(
        "SELECT vehicle_id, count(*) FROM rental_vehicles WHERE deleted_at IS NULL GROUP BY 1").fetchall())
    n = sum(exact.values())
    kth = sorted(exact.values(), reverse=True)[19]
    assert len(got) == 20
    assert all(exact[v] >= kth - 0.001 * n and abs(c - exact[v]) <= 0.001 * n for v, c in got.items())
    assert all(v in got for v, c in exact.items() if c > kth + 0.001 * n)
