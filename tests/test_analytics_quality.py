"""Reports on the booking and fleet relations and the data-quality audits, against DuckDB SQL."""

import datetime as dt

import pytest

from rentalytics import queries as q
from rentalytics.config import ReportConfig
from rentalytics.plans import analytics
from rentalytics.plans import report_sql as ref
from rentalytics.sources.tables import SCHEMAS, Tables
from tests.conftest import assert_same, rows_of_spark

CASES = [
    (q.weekly_bookings_trend, ref.WEEKLY_BOOKINGS_TREND_SQL),
    (q.bookings_week_over_week, ref.BOOKINGS_WEEK_OVER_WEEK_SQL),
    (q.dealer_weekly_scorecard, ref.DEALER_WEEKLY_SCORECARD_SQL),
    (q.weekly_reserved_days_by_dealer, ref.WEEKLY_RESERVED_DAYS_BY_DEALER_SQL),
    (q.station_booking_top10, ref.STATION_BOOKING_TOP10_SQL),
    (q.regist_type_by_country, ref.REGIST_TYPE_BY_COUNTRY_SQL),
    (q.cancellation_rate_by_model, ref.CANCELLATION_RATE_BY_MODEL_SQL),
    (q.booking_lead_time_buckets, ref.BOOKING_LEAD_TIME_BUCKETS_SQL),
    (q.model_fleet_vs_bookings, ref.MODEL_FLEET_VS_BOOKINGS_SQL),
    (q.one_way_rental_share, ref.ONE_WAY_RENTAL_SHARE_SQL),
    (q.payment_channel_share_by_country, ref.PAYMENT_CHANNEL_SHARE_BY_COUNTRY_SQL),
    (q.double_booked_vehicles, ref.DOUBLE_BOOKED_VEHICLES_SQL),
    (q.reservation_quarantine, ref.RESERVATION_QUARANTINE_SQL),
    (q.orphan_reference_audit, ref.ORPHAN_REFERENCE_AUDIT_SQL),
    (q.exact_duplicate_rows, ref.EXACT_DUPLICATE_ROWS_SQL),
    (q.status_value_inventory, ref.STATUS_VALUE_INVENTORY_SQL),
    (q.standard_model_resolution, ref.STANDARD_MODEL_RESOLUTION_SQL),
    (q.join_stage_audit, ref.JOIN_STAGE_AUDIT_SQL),
    (q.reservation_state_history, ref.RESERVATION_STATE_HISTORY_SQL),
    (q.reservation_current_state, ref.CURRENT_STATE_SQL),
    (q.bookings_by_country, ref.BOOKINGS_BY_COUNTRY_SQL),
    (q.monthly_reserved_minutes_by_model, ref.MONTHLY_RESERVED_MINUTES_BY_MODEL_SQL),
    (q.monthly_utilisation_by_model, ref.MONTHLY_UTILISATION_BY_MODEL_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf001, duck001, fn, sql):
    assert_same(fn(spark, sf001), duck001, ref.render(sql, q.DEFAULT))


def test_join_stage_audit_ends_at_booking_facts(spark, sf001):
    stages = dict((r.step, r.rows) for r in q.join_stage_audit(spark, sf001).collect())
    assert stages[9] == q.booking_facts(spark, sf001).count()
    assert stages[3] <= stages[2] and stages[8] <= stages[7] and stages[9] <= stages[8]


def test_latest_model_variants(spark, sf001, duck001):
    got = {(r.vehicle_model_id, r.standard_model_id, r.vehicle_model_name): r.created_at
           for r in q.latest_model_variants(spark, sf001).collect()}
    want = {(a, b, c): d for a, b, c, d in duck001.execute(
        "SELECT vehicle_model_id, standard_model_id, vehicle_model_name, max(created_at) FROM vehicle_models "
        "WHERE is_standard = 0 GROUP BY ALL").fetchall()}
    assert got == want


def _frame(spark, table, rows):
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_double_booking_spanning_weeks(spark):
    T = dt.datetime
    res = _frame(spark, "reservations", [
        dict(id=1, reservation_id=1, reservation_status="CONFIRMED", created_at=T(2021, 1, 1),
             reservation_start_time=T(2021, 3, 1), reservation_end_time=T(2021, 4, 30)),
        dict(id=2, reservation_id=2, reservation_status="INUSE", created_at=T(2021, 1, 1),
             reservation_start_time=T(2021, 4, 30), reservation_end_time=T(2021, 5, 2)),
        dict(id=3, reservation_id=3, reservation_status="INUSE", created_at=T(2021, 1, 1),
             reservation_start_time=T(2021, 4, 30, 0, 0, 1), reservation_end_time=T(2021, 5, 3)),
        dict(id=4, reservation_id=4, reservation_status="RETURNED", created_at=T(2021, 1, 1),
             reservation_start_time=T(2021, 3, 1), reservation_end_time=T(2021, 4, 30)),
    ])
    rv = _frame(spark, "rental_vehicles", [
        dict(id=i, reservation_id=i, vehicle_id=7, created_at=T(2021, 1, 1)) for i in (1, 2, 3, 4)])
    t = Tables(spark, None, dict(reservations=res, rental_vehicles=rv))
    got = rows_of_spark(analytics.double_booked_vehicles(t, ReportConfig()))
    assert got == sorted([(7, 1, 2, T(2021, 4, 30), T(2021, 4, 30)),
                          (7, 2, 3, T(2021, 4, 30, 0, 0, 1), T(2021, 5, 2))], key=repr)


def test_country_split_sums_to_model_counts(spark, sf001):
    by_country = q.bookings_by_country(spark, sf001).collect()
    facts = q.booking_facts(spark, sf001)
    assert sum(r.total_count for r in by_country) == facts.count()


def test_double_booking_equal_starts_reported_once(spark):
    T = dt.datetime
    res = _frame(spark, "reservations", [
        dict(id=i, reservation_id=i, reservation_status="CONFIRMED", created_at=T(2021, 1, 1),
             reservation_start_time=T(2021, 3, 1, 10), reservation_end_time=T(2021, 3, 1, 10 + i))
        for i in (1, 2, 3)] + [
        dict(id=4, reservation_id=4, reservation_status="INUSE", created_at=T(2021, 1, 1),
             reservation_start_time=T(2021, 3, 1, 20), reservation_end_time=T(2021, 3, 2, 1))])
    rv = _frame(spark, "rental_vehicles", [
        dict(id=i, reservation_id=i, vehicle_id=9, created_at=T(2021, 1, 1)) for i in (1, 2, 3, 4)]
        + [dict(id=5, reservation_id=1, vehicle_id=9, created_at=T(2021, 1, 1))])
    t = Tables(spark, None, dict(reservations=res, rental_vehicles=rv))
    got = sorted((r.first_reservation_id, r.second_reservation_id, r.overlap_end.hour)
                 for r in analytics.double_booked_vehicles(t, ReportConfig()).collect())
    assert got == [(1, 2, 11), (1, 3, 11), (2, 3, 12)]
