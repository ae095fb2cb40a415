"""Monthly figures and revision history against DuckDB SQL, plus hand-built cases."""

import datetime as dt

import pytest

from rentalytics import queries as q
from rentalytics.config import ReportConfig
from rentalytics.functions.periods import previous_month
from rentalytics.plans import history, monthly
from rentalytics.plans import report_sql as ref
from rentalytics.sources.tables import SCHEMAS, Tables
from tests.conftest import assert_same

CASES = [
    (q.monthly_fleet_size, ref.MONTHLY_FLEET_SIZE_SQL),
    (q.monthly_fleet_size_with_plan, ref.MONTHLY_FLEET_SIZE_WITH_PLAN_SQL),
    (q.monthly_available_minutes, ref.MONTHLY_AVAILABLE_MINUTES_SQL),
    (q.monthly_reserved_minutes, ref.MONTHLY_RESERVED_MINUTES_SQL),
    (q.monthly_fleet_utilisation, ref.MONTHLY_FLEET_UTILISATION_SQL),
    (q.monthly_utilisation_by_country, ref.MONTHLY_UTILISATION_BY_COUNTRY_SQL),
    (q.monthly_reserved_minutes_by_dealer, ref.MONTHLY_RESERVED_MINUTES_BY_DEALER_SQL),
    (q.regional_monthly_fleet_summary, ref.REGIONAL_MONTHLY_FLEET_SUMMARY_SQL),
    (q.vehicle_idle_periods, ref.VEHICLE_IDLE_PERIODS_SQL),
    (q.daily_active_rentals, ref.DAILY_ACTIVE_RENTALS_SQL),
    (q.fleet_growth_by_month, ref.FLEET_GROWTH_BY_MONTH_SQL),
    (q.reservation_status_path, ref.RESERVATION_STATUS_PATH_SQL),
    (q.reservation_durations, ref.RESERVATION_DURATIONS_SQL),
    (q.late_synced_revisions, ref.LATE_SYNCED_REVISIONS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf001, duck001, fn, sql):
    assert_same(fn(spark, sf001), duck001, ref.render(sql, q.DEFAULT))


def test_previous_month_wraps_the_year():
    assert previous_month(dt.date(2022, 1, 15)) == (dt.datetime(2021, 12, 1), dt.datetime(2021, 12, 31, 23, 59, 59))


def _frame(spark, table, rows):
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_available_and_reserved_minutes_by_hand(spark):
    T = dt.datetime
    cfg = ReportConfig(as_of=dt.date(2021, 10, 11))
    vehicles = _frame(spark, "vehicles", [
        dict(id=1, vehicle_id=1, vin="v1", model_id=1, station_id=10, created_at=T(2021, 8, 1)),
        dict(id=2, vehicle_id=2, vin="v2", model_id=1, station_id=10, created_at=T(2021, 9, 30)),
        dict(id=3, vehicle_id=3, vin="v3", model_id=1, station_id=11, created_at=T(2021, 9, 1)),  # excluded site
        dict(id=4, vehicle_id=4, vin="v4", model_id=1, station_id=10, created_at=T(2021, 9, 1),
             deleted_at=T(2021, 9, 2)),
    ])
    locations = _frame(spark, "locations", [dict(id=10, name="North", created_at=T(2020, 1, 1)),
                                            dict(id=11, name="Test", created_at=T(2020, 1, 1))])
    reservations = _frame(spark, "reservations", [
        dict(id=1, reservation_id=1, reservation_status="RETURNED", reservation_start_time=T(2021, 8, 31, 12),
             reservation_end_time=T(2021, 9, 1, 2), created_at=T(2021, 8, 1)),
        dict(id=2, reservation_id=2, reservation_status="CANCELED", reservation_start_time=T(2021, 8, 31, 12),
             reservation_end_time=T(2021, 9, 1, 2), created_at=T(2021, 8, 1)),
    ])
    t = Tables(spark, None, dict(vehicles=vehicles, locations=locations, reservations=reservations))
    assert monthly.monthly_available_minutes(t, cfg).collect()[0][0] == 44638
    assert monthly.monthly_reserved_minutes(t, cfg).collect()[0][0] == 120
    assert monthly.monthly_fleet_size(t, cfg).collect()[0][0] == 2


def test_durations_by_hand(spark):
    T = dt.datetime
    res = _frame(spark, "reservations", [
        dict(id=1, reservation_id=1, reservation_status="RETURNED", created_at=T(2021, 1, 1),
             reservation_start_time=T(2021, 10, 4, 23), reservation_end_time=T(2021, 10, 6, 1)),
        dict(id=2, reservation_id=2, reservation_status="RETURNED", created_at=T(2021, 1, 1),
             reservation_start_time=T(2021, 10, 4, 9), reservation_end_time=T(2021, 10, 5, 10)),
    ])
    got = {r.id: (r.calendar_days, r.elapsed_days) for r in history.reservation_durations(res).collect()}
    assert got == {1: (2, 2), 2: (1, 2)}
