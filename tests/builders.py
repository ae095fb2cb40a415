"""Small hand-built rental tables for edge-case tests (all rows are made up)."""

from __future__ import annotations

import datetime as dt

from rentalytics.sources.tables import SCHEMAS, Tables

T = dt.datetime


def frame(spark, table, rows):
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def booking_world(spark, reservations, *, rental_vehicles=None, locations=None, vehicles=None,
                  vehicle_models=None, chargevehicle=None, charge=None, business=None, country=None,
                  payment=None, reservation_short=None):
    """Tables with one live site (id 10, ``North``), vehicle 100 of variant 1 of standard
    model 1000 (``Alpha``) on live plan 7, dealer group 5 in country 1, unless overridden.
    Each reservation gets vehicle 100 at site 10 unless ``rental_vehicles`` is given."""
    created = T(2020, 1, 1)
    defaults = dict(
        rental_vehicles=[dict(id=i + 1, reservation_id=r["reservation_id"], vehicle_id=100,
                              pickup_station_id=10, return_station_id=10, created_at=created)
                         for i, r in enumerate({r["reservation_id"]: r for r in reservations}.values())],
        locations=[dict(id=10, name="North", business_id=5, created_at=created)],
        vehicles=[dict(id=1, vehicle_id=100, vin="V100", model_id=1, group_id=5, station_id=10,
                       created_at=created)],
        vehicle_models=[dict(vehicle_model_id=1, standard_model_id=1000, vehicle_model_name="alpha-1",
                             is_standard=0, created_at=created),
                        dict(vehicle_model_id=1000, standard_model_id=1000, vehicle_model_name="Alpha",
                             is_standard=1, created_at=created)],
        chargevehicle=[dict(id=1, vehicle_id=100, charge_id=7, created_at=created)],
        charge=[dict(id=7, plan_name="Day", daily_rate=30.0, currency="EUR", created_at=created)],
        business=[dict(id=5, name="Dealer", country_id=1, created_at=created)],
        country=[dict(id=1, country_name="Norway", iso_code="NO")],
        payment=[],
        reservation_short=[],
    )
    given = dict(rental_vehicles=rental_vehicles, locations=locations, vehicles=vehicles,
                 vehicle_models=vehicle_models, chargevehicle=chargevehicle, charge=charge,
                 business=business, country=country, payment=payment, reservation_short=reservation_short)
    frames = {"reservations": frame(spark, "reservations", reservations)}
    for name, rows in defaults.items():
        frames[name] = frame(spark, name, given[name] if given[name] is not None else rows)
    return Tables(spark, None, frames)


def revision(reservation_id, start, end, status="CONFIRMED", created=T(2021, 10, 5), rid=None, **extra):
    return dict(id=rid if rid is not None else reservation_id, reservation_id=reservation_id, group_id=5,
                reservation_status=status, reservation_start_time=start, reservation_end_time=end,
                created_at=created, synced_at=created, **extra)
