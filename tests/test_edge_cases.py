"""Hand-computed cases for the reporting semantics, on made-up rows.

The reported week is 2021-10-04 00:00:00 to 2021-10-10 23:59:59 (as of 2021-10-11).
"""

import datetime as dt

from pyspark.sql import functions as F

from rentalytics.config import ReportConfig
from rentalytics.plans import bookings, fleet, monthly, payments, weekly
from tests.builders import T, booking_world, revision

CFG = ReportConfig(as_of=dt.date(2021, 10, 11))
REGIONAL = CFG.with_profile("regional")


def test_reserved_days_table(spark):
    rows = [
        revision(1, T(2021, 9, 1), T(2021, 11, 1), "INUSE"),
        revision(2, T(2021, 10, 4, 23), T(2021, 10, 5, 1), "RETURNED"),
        revision(3, T(2021, 10, 4, 9), T(2021, 10, 5, 10), "RETURNED"),
        revision(4, T(2021, 10, 1), T(2021, 10, 4), "RETURNED"),
        revision(5, T(2021, 10, 10, 23, 59, 59), T(2021, 10, 12), "CONFIRMED"),
        revision(6, T(2021, 10, 11), T(2021, 10, 12), "CONFIRMED"),
        revision(7, T(2021, 10, 7), T(2021, 10, 6), "CONFIRMED"),
        revision(8, T(2021, 10, 5), T(2021, 10, 6), "CANCELED"),
        revision(9, T(2021, 10, 5), T(2021, 10, 6), "INUSE", deleted_at=T(2021, 10, 6)),
        revision(10, None, T(2021, 10, 6), "INUSE"),
        revision(11, T(2021, 10, 5), T(2021, 10, 6), " RETURNED"),
    ]
    t = booking_world(spark, rows)
    assert weekly.weekly_reserved_days(t, CFG).collect()[0][0] == 12
    per_row = {r.id: r.days for r in weekly.reserved_day_rows(t, CFG).collect()}
    assert per_row == {1: 7, 2: 1, 3: 2, 4: 1, 5: 1}
    empty = booking_world(spark, [])
    assert weekly.weekly_reserved_days(empty, CFG).collect()[0][0] == 0


def _durations(days):
    start = T(2021, 3, 1, 10)
    rows = []
    for i, d in enumerate(days):
        end = None if d is None else start + dt.timedelta(days=d)
        rows.append(revision(i + 1, start, end, created=T(2021, 2, 1)))
    return rows


def test_duration_buckets_both_profiles(spark):
    t = booking_world(spark, _durations([-1, 0, 6, 7, 28, 29, 30, 89, 90, None]))
    assert tuple(weekly.rental_duration_buckets(t, CFG).collect()[0]) == (2, 3, 2, 1, 10)
    assert tuple(weekly.rental_duration_buckets(t, REGIONAL).collect()[0]) == (2, 2, 3, 1, 10)
    empty = booking_world(spark, [])
    assert tuple(weekly.rental_duration_buckets(empty, CFG).collect()[0]) == (0, 0, 0, 0, 0)


def test_two_live_plans_double_rows_not_bookings(spark):
    plans = [dict(id=1, vehicle_id=100, charge_id=7, created_at=T(2020, 1, 1)),
             dict(id=2, vehicle_id=100, charge_id=8, created_at=T(2020, 1, 1))]
    charge = [dict(id=7, plan_name="Day", daily_rate=1.0, currency="EUR", created_at=T(2020, 1, 1)),
              dict(id=8, plan_name="Week", daily_rate=1.0, currency="EUR", created_at=T(2020, 1, 1))]
    t = booking_world(spark, [revision(1, T(2021, 10, 5), T(2021, 10, 6))], chargevehicle=plans, charge=charge)
    rows = weekly.bookings_by_model(t, CFG).collect()[0]
    assert (rows.week_count, rows.total_count) == (2, 2)
    distinct = weekly.bookings_by_model(t, CFG, count_mode="distinct").collect()[0]
    assert (distinct.week_count, distinct.total_count) == (1, 1)


def test_null_standard_ids_match(spark):
    models = [dict(vehicle_model_id=1, standard_model_id=None, vehicle_model_name="v", is_standard=0,
                   created_at=T(2020, 1, 1)),
              dict(vehicle_model_id=1000, standard_model_id=None, vehicle_model_name="Nameless", is_standard=1,
                   created_at=T(2020, 1, 1))]
    t = booking_world(spark, [revision(1, T(2021, 10, 5), T(2021, 10, 6))], vehicle_models=models)
    assert [r.model_name for r in weekly.bookings_by_model(t, CFG).collect()] == ["Nameless"]


def test_first_booked_counts_deleted_earlier_revision(spark):
    rows = [revision(1, T(2021, 10, 5), T(2021, 10, 6), created=T(2021, 9, 1), rid=1, deleted_at=T(2021, 9, 2)),
            revision(1, T(2021, 10, 5), T(2021, 10, 6), created=T(2021, 10, 5), rid=2)]
    t = booking_world(spark, rows)
    r = weekly.bookings_by_model(t, CFG).collect()[0]
    assert (r.week_count, r.total_count) == (0, 1)
    assert bookings.first_booked(t, CFG).collect()[0].reservated_at == T(2021, 9, 1)


def test_site_name_rule(spark):
    sites = [dict(id=10, name="Test", business_id=5, created_at=T(2020, 1, 1)),
             dict(id=11, name=None, business_id=5, created_at=T(2020, 1, 1)),
             dict(id=12, name="North", business_id=5, created_at=T(2020, 1, 1)),
             dict(id=13, name="test ", business_id=5, created_at=T(2020, 1, 1))]
    t = booking_world(spark, [], locations=sites)
    assert sorted(r.name for r in fleet.location_name_inventory(t, CFG).collect()) == ["North", "test "]


def test_deleted_site_counts_in_bookings_not_in_fleet(spark):
    sites = [dict(id=10, name="North", business_id=5, created_at=T(2020, 1, 1), deleted_at=T(2021, 1, 1))]
    t = booking_world(spark, [revision(1, T(2021, 10, 5), T(2021, 10, 6))], locations=sites)
    assert weekly.bookings_by_model(t, CFG).count() == 1
    assert fleet.fleet_by_country_model(t, CFG).count() == 0


def test_group_without_site_keeps_stationless_vehicles(spark):
    business = [dict(id=5, name="Dealer", country_id=1, created_at=T(2020, 1, 1)),
                dict(id=6, name="Siteless", country_id=1, created_at=T(2020, 1, 1))]
    vehicles = [dict(id=1, vehicle_id=100, vin="a", model_id=1, group_id=5, station_id=10, created_at=T(2020, 1, 1)),
                dict(id=2, vehicle_id=101, vin="b", model_id=1, group_id=6, station_id=None, created_at=T(2020, 1, 1)),
                dict(id=3, vehicle_id=102, vin="c", model_id=1, group_id=5, station_id=None, created_at=T(2020, 1, 1))]
    t = booking_world(spark, [], business=business, vehicles=vehicles)
    assert fleet.fleet_by_country_model(t, CFG).collect()[0].vehicle_count == 2
    assert [r.vehicle_count for r in fleet.fleet_by_dealer(t, CFG).collect()] == [1]


def test_repeated_variant_rows_collapse_only_with_equal_names(spark):
    base = [dict(vehicle_model_id=1000, standard_model_id=1000, vehicle_model_name="Alpha", is_standard=1,
                 created_at=T(2020, 1, 1))]
    same = base + [dict(vehicle_model_id=1, standard_model_id=1000, vehicle_model_name="a", is_standard=0,
                        created_at=T(2020, 1, d)) for d in (1, 2)]
    other = base + [dict(vehicle_model_id=1, standard_model_id=1000, vehicle_model_name=n, is_standard=0,
                         created_at=T(2020, 1, 1)) for n in ("a", "A ")]
    for models, want in ((same, 1), (other, 2)):
        t = booking_world(spark, [], vehicle_models=models)
        assert fleet.fleet_by_country_model(t, CFG).collect()[0].vehicle_count == want


def test_latest_payment_decides_channel(spark):
    rows = [revision(1, T(2021, 10, 5), T(2021, 10, 6)), revision(2, T(2021, 10, 5), T(2021, 10, 6))]
    pays = [dict(id=1, reservation_id=1, pg_tid="tid", reservation_count=0, amount=1.0, currency="EUR",
                 paid_at=T(2021, 10, 5)),
            dict(id=2, reservation_id=1, pg_tid=None, reservation_count=1, amount=1.0, currency="EUR",
                 paid_at=T(2021, 10, 5)),
            dict(id=3, reservation_id=1, pg_tid="tid", reservation_count=2, amount=1.0, currency="EUR",
                 paid_at=T(2021, 10, 5))]
    t = booking_world(spark, rows, payment=pays)
    assert sorted(tuple(r) for r in payments.payment_channel_detail(t, CFG).collect()) == [(1, "Offline"), (2, "Offline")]
    assert [tuple(r) for r in payments.payment_channel_counts(t, CFG).collect()] == [("Offline", 2)]


def test_booking_without_short_record_leaves_regist_types(spark):
    rows = [revision(1, T(2021, 10, 5), T(2021, 10, 6)), revision(2, T(2021, 10, 5), T(2021, 10, 6))]
    short = [dict(reservation_id=1, reservation_status="CONFIRMED", reservation_regist_type="APP", created_at=T(2021, 1, 1)),
             dict(reservation_id=1, reservation_status=None, reservation_regist_type="app", created_at=T(2021, 1, 1)),
             dict(reservation_id=2, reservation_status=None, reservation_regist_type="WEB", created_at=T(2021, 1, 1),
                  deleted_at=T(2021, 1, 2))]
    t = booking_world(spark, rows, reservation_short=short)
    assert weekly.bookings_by_model(t, CFG).collect()[0].total_count == 2
    got = sorted(tuple(r) for r in weekly.bookings_by_regist_type(t, CFG).collect())
    assert got == [("APP", 1, 1), ("app", 1, 1)]


def test_reserved_minutes_month_example(spark):
    rows = [revision(1, T(2021, 8, 31, 12), T(2021, 9, 1, 2), "RETURNED"),
            revision(2, T(2021, 8, 31, 12), T(2021, 9, 1, 2), "CANCELED"),
            revision(3, T(2021, 8, 31, 12), T(2021, 9, 1, 2), "canceled")]
    t = booking_world(spark, rows)
    assert monthly.monthly_reserved_minutes(t, CFG).collect()[0][0] == 240


def test_repartitioning_changes_no_result(spark, sf0001):
    from rentalytics.sources.tables import Tables
    base = Tables(spark, sf0001)
    shuffled = Tables(spark, None, {n: base[n].repartition(7) for n in
                                    ("reservations", "rental_vehicles", "locations", "vehicles", "vehicle_models",
                                     "chargevehicle", "charge")})
    a = sorted(tuple(r) for r in weekly.bookings_by_model(base, ReportConfig()).collect())
    b = sorted(tuple(r) for r in weekly.bookings_by_model(shuffled, ReportConfig()).collect())
    assert a == b


def test_regional_profile_collapses_assignments_and_drops_deleted_vehicles(spark):
    rows = [revision(1, T(2021, 10, 5), T(2021, 10, 6)), revision(2, T(2021, 10, 5), T(2021, 10, 6))]
    assignments = [dict(id=1, reservation_id=1, vehicle_id=100, pickup_station_id=10, created_at=T(2020, 1, 1)),
                   dict(id=1, reservation_id=1, vehicle_id=100, pickup_station_id=10, created_at=T(2020, 1, 1)),
                   dict(id=2, reservation_id=2, vehicle_id=101, pickup_station_id=10, created_at=T(2020, 1, 1))]
    vehicles = [dict(id=1, vehicle_id=100, vin="a", model_id=1, group_id=5, station_id=10, created_at=T(2020, 1, 1)),
                dict(id=2, vehicle_id=101, vin="b", model_id=1, group_id=5, station_id=10, created_at=T(2020, 1, 1),
                     deleted_at=T(2021, 1, 1))]
    plans = [dict(id=1, vehicle_id=100, charge_id=7, created_at=T(2020, 1, 1)),
             dict(id=2, vehicle_id=101, charge_id=7, created_at=T(2020, 1, 1))]
    t = booking_world(spark, rows, rental_vehicles=assignments, vehicles=vehicles, chargevehicle=plans)
    default = weekly.bookings_by_model(t, CFG).collect()[0]
    regional = weekly.bookings_by_model(t, REGIONAL).collect()[0]
    assert (default.week_count, default.total_count) == (3, 3)
    assert (regional.week_count, regional.total_count) == (1, 1)
    # The regional duration buckets skip the vehicle join, so the deleted vehicle still counts there.
    assert weekly.rental_duration_buckets(t, REGIONAL).collect()[0].total == 2


def test_distinct_count_mode_for_buckets_and_types(spark):
    plans = [dict(id=1, vehicle_id=100, charge_id=7, created_at=T(2020, 1, 1)),
             dict(id=2, vehicle_id=100, charge_id=8, created_at=T(2020, 1, 1))]
    charge = [dict(id=c, plan_name="p", daily_rate=1.0, currency="EUR", created_at=T(2020, 1, 1)) for c in (7, 8)]
    rows = [revision(1, T(2021, 10, 5), T(2021, 10, 6), rid=1, created=T(2021, 10, 5)),
            revision(1, T(2021, 10, 5), T(2021, 10, 20), rid=2, created=T(2021, 10, 6))]
    short = [dict(reservation_id=1, reservation_regist_type="APP", created_at=T(2021, 1, 1))]
    t = booking_world(spark, rows, chargevehicle=plans, charge=charge, reservation_short=short)
    assert tuple(weekly.rental_duration_buckets(t, CFG).collect()[0]) == (2, 2, 0, 0, 4)
    assert tuple(weekly.rental_duration_buckets(t, CFG, count_mode="distinct").collect()[0]) == (1, 1, 0, 0, 1)
    assert [tuple(r) for r in weekly.bookings_by_regist_type(t, CFG).collect()] == [("APP", 4, 4)]
    assert [tuple(r) for r in weekly.bookings_by_regist_type(t, CFG, count_mode="distinct").collect()] == [("APP", 1, 1)]


def test_first_and_last_row_per_key(spark):
    from rentalytics.operators.relational import latest_per_key

    df = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 5, "c"), (1, 2, "b")], "k long, t long, v string")
    last = sorted(tuple(r) for r in latest_per_key(df, ["k"], [F.col("t")]).collect())
    first = sorted(tuple(r) for r in latest_per_key(df, ["k"], [F.col("t")], keep="first").collect())
    assert last == [(1, 2, "b"), (2, 5, "c")] and first == [(1, 1, "a"), (2, 5, "c")]
