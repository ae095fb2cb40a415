"""Plan checks (no Cartesian products or Python UDFs, filters reach the scans) and
laws that tie the reports together, at sf0.01."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from rentalytics import queries as q
from rentalytics.functions.durations import calendar_days
from rentalytics.plans.bookings import booking_facts
from rentalytics.sources.tables import Tables

LAZY_QUERIES = [
    q.booking_facts, q.rental_duration_buckets, q.rental_duration_buckets_regional, q.bookings_by_model,
    q.bookings_by_model_distinct, q.bookings_by_regist_type, q.weekly_reserved_days, q.fleet_relation,
    q.fleet_by_country_model, q.fleet_by_dealer, q.payment_channel_detail, q.payment_channel_counts,
    q.monthly_fleet_utilisation, q.monthly_utilisation_by_country,
    q.daily_active_rentals, q.fleet_growth_by_month, q.weekly_bookings_trend, q.bookings_week_over_week,
    q.dealer_weekly_scorecard, q.regist_type_by_country, q.cancellation_rate_by_model,
    q.booking_lead_time_buckets, q.model_fleet_vs_bookings, q.one_way_rental_share,
    q.payment_channel_share_by_country, q.double_booked_vehicles, q.reservation_quarantine,
    q.orphan_reference_audit, q.exact_duplicate_rows, q.join_stage_audit, q.reservation_current_state,
    q.reservation_state_history, q.approx_distinct_vehicles_by_country, q.approx_rental_duration_quantiles,
    q.issue_column_profile, q.issue_resolution_days, q.issue_weekly_flow,
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("fn", LAZY_QUERIES, ids=[f.__name__ for f in LAZY_QUERIES])
def test_plan_has_no_cartesian_product_or_python(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    assert not [op for op in FORBIDDEN if op in plan]


def test_filters_reach_the_scans(spark, sf001):
    plan = _plan(q.weekly_reserved_days(spark, sf001))
    assert "PushedFilters: [IsNull(deleted_at)" in plan
    assert "reservation_start_time" in plan and "ReadSchema" in plan and "note" not in plan.split("ReadSchema")[1]
    plan = _plan(q.monthly_fleet_size(spark, sf001))
    assert "LessThanOrEqual(created_at" in plan


def _one(df):
    return df.collect()[0]


def test_bucket_total_law(spark, sf001):
    t = Tables(spark, sf001)
    b = _one(q.rental_duration_buckets(spark, sf001))
    d = calendar_days(F.col("reservation_start_time"), F.col("reservation_end_time"))
    other = booking_facts(t, q.DEFAULT).filter(d.isNull() | (d < 0)).count()
    assert b.upto_1w + b.upto_1m + b.m1_to_m3 + b.over_3m + other == b.total


def test_payment_counts_sum_to_detail(spark, sf001):
    counts = sum(r.reservation_count for r in q.payment_channel_counts(spark, sf001).collect())
    assert counts == q.payment_channel_detail(spark, sf001).count()


def test_reserved_days_between_one_and_seven(spark, sf001):
    from rentalytics.plans.weekly import reserved_day_rows
    days = reserved_day_rows(Tables(spark, sf001), q.DEFAULT).agg(F.min("days"), F.max("days")).collect()[0]
    assert 1 <= days[0] and days[1] <= 7
    by_dealer = sum(r.reserved_days for r in q.weekly_reserved_days_by_dealer(spark, sf001).collect())
    assert by_dealer == _one(q.weekly_reserved_days(spark, sf001)).reserved_days


def test_fleet_totals(spark, sf001):
    by_model = sum(r.vehicle_count for r in q.fleet_by_country_model(spark, sf001).collect())
    by_dealer = sum(r.vehicle_count for r in q.fleet_by_dealer(spark, sf001).collect())
    assert by_dealer <= by_model


def test_trend_agrees_with_weekly_counts(spark, sf001):
    from rentalytics.functions.periods import previous_week
    week = previous_week(q.DEFAULT.as_of).start.date()
    trend = q.weekly_bookings_trend(spark, sf001).collect()
    by_model = {r.model_name: r for r in q.bookings_by_model(spark, sf001).collect()}
    for name, r in by_model.items():
        rows = sorted((x for x in trend if x.model_name == name), key=lambda x: x.week_start)
        assert rows[-1].cumulative == r.total_count
        assert sum(x.bookings for x in rows if x.week_start == week) == r.week_count


def test_regist_types_by_country_sum(spark, sf001):
    per_type = {r.regist_type: r.reservation_count for r in q.bookings_by_regist_type(spark, sf001).collect()}
    summed = {}
    for r in q.regist_type_by_country(spark, sf001).collect():
        summed[r.regist_type] = summed.get(r.regist_type, 0) + r.rows
    assert summed == per_type


def test_country_minutes_sum_to_totals(spark, sf001):
    total = _one(q.monthly_fleet_utilisation(spark, sf001))
    rows = q.monthly_utilisation_by_country(spark, sf001).collect()
    assert sum(r.available_minutes for r in rows) == total.available_minutes
    assert sum(r.reserved_minutes for r in rows) == total.reserved_minutes


def test_one_current_state_per_booking(spark, sf001):
    hist = q.reservation_state_history(spark, sf001)
    per = hist.groupBy("reservation_id").agg(F.sum(F.col("is_current").cast("int")).alias("n"))
    assert per.filter(F.col("n") != 1).count() == 0
    assert hist.filter(F.col("valid_to") < F.col("valid_from")).count() == 0


def test_issue_backlog_sums_to_issue_rows(spark, sf001):
    total = sum(r.issue_count for r in q.issue_backlog_by_region(spark, sf001).collect())
    assert total == Tables(spark, sf001).issues.count()


def test_streaming_weekly_bookings_sum_to_first_booked(spark, sf0001):
    weekly = sum(r.bookings for r in q.streaming_weekly_first_bookings(spark, sf0001).collect())
    assert weekly == q.streaming_first_booked(spark, sf0001).count()


@pytest.mark.parametrize("fn", [q.weekly_bookings_trend, q.issue_weekly_flow, q.fleet_growth_by_month,
                                q.issue_status_report, q.daily_active_rentals, q.weekly_reserved_days,
                                q.double_booked_vehicles],
                         ids=lambda f: f.__name__)
def test_results_do_not_depend_on_session_time_zone(spark, sf001, fn):
    utc = sorted((tuple(r) for r in fn(spark, sf001).collect()), key=repr)
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    try:
        other = sorted((tuple(r) for r in fn(spark, sf001).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
