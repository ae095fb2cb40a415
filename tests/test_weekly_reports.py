"""Booking relation, weekly sections, fleet and payment reports against DuckDB SQL, at sf0.01."""

import pytest

from rentalytics import queries as q
from rentalytics.plans import report_sql as ref
from tests.conftest import assert_same

CASES = [
    (q.plan_vehicles, ref.PLAN_VEHICLES_SQL),
    (q.first_booked, ref.FIRST_BOOKED_SQL),
    (q.booking_facts, ref.BOOKING_FACTS_SQL),
    (q.rental_duration_buckets, ref.RENTAL_DURATION_BUCKETS_SQL),
    (q.bookings_by_model, ref.BOOKINGS_BY_MODEL_SQL),
    (q.bookings_by_model_distinct, ref.BOOKINGS_BY_MODEL_DISTINCT_SQL),
    (q.bookings_by_regist_type, ref.BOOKINGS_BY_REGIST_TYPE_SQL),
    (q.weekly_reserved_days, ref.WEEKLY_RESERVED_DAYS_SQL),
    (q.fleet_relation, ref.FLEET_RELATION_SQL),
    (q.fleet_by_country_model, ref.FLEET_BY_COUNTRY_MODEL_SQL),
    (q.fleet_by_dealer, ref.FLEET_BY_DEALER_SQL),
    (q.vehicles_without_plan, ref.VEHICLES_WITHOUT_PLAN_SQL),
    (q.location_name_inventory, ref.LOCATION_NAME_INVENTORY_SQL),
    (q.payment_labels, ref.PAYMENT_LABELS_SQL),
    (q.payment_channel_detail, ref.PAYMENT_CHANNEL_DETAIL_SQL),
    (q.payment_channel_counts, ref.PAYMENT_CHANNEL_COUNTS_SQL),
]

REGIONAL_CASES = [
    (q.rental_duration_buckets_regional, ref.RENTAL_DURATION_BUCKETS_REGIONAL_SQL),
    (q.bookings_by_model_regional, ref.BOOKINGS_BY_MODEL_REGIONAL_SQL),
    (q.bookings_by_regist_type_regional, ref.BOOKINGS_BY_REGIST_TYPE_REGIONAL_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_default_profile(spark, sf001, duck001, fn, sql):
    assert_same(fn(spark, sf001), duck001, ref.render(sql, q.DEFAULT))


@pytest.mark.parametrize("fn,sql", REGIONAL_CASES, ids=[c[0].__name__ for c in REGIONAL_CASES])
def test_regional_profile(spark, sf001, duck001, fn, sql):
    assert_same(fn(spark, sf001), duck001, ref.render(sql, q.REGIONAL))
