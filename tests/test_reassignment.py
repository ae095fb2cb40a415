"""Reassigned double bookings against looking at every booking and vehicle, over made-up rows."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from rentalytics.plans.analytics import current_assignments
from rentalytics.plans.reassignment import double_booking_reassignment
from tests.builders import booking_world, revision

START = datetime(2023, 10, 1)


def overlap(a, b):
    return a[0] <= b[1] and b[0] <= a[1]


@pytest.mark.parametrize("bookings,vehicles,groups", [(60, 6, 1), (25, 30, 2), (0, 3, 1)])
def test_moves_and_new_vehicles(spark, bookings, vehicles, groups):
    rng = random.Random(bookings)
    rows = []
    for i in range(bookings):
        start = START + timedelta(hours=rng.randint(0, 120))
        rows.append(revision(i, start, start + timedelta(hours=rng.randint(0, 20)), rng.choice(["CONFIRMED", "INUSE", "CONFIRMED", "PENDING"])))
    assigned = [dict(id=i, reservation_id=i, vehicle_id=rng.randint(1, max(2, vehicles // 2)), pickup_station_id=10, created_at=START)
                for i in range(bookings)]
    fleet = [dict(id=v, vehicle_id=v, vin=f"V{v}", model_id=1, group_id=v % groups if v % 7 else None, created_at=START)
             for v in range(1, vehicles + 1)]
    fleet += [dict(id=99, vehicle_id=1, vin="V1", model_id=1, group_id=1, created_at=START)]
    tables = booking_world(spark, rows, rental_vehicles=assigned + assigned[:5], vehicles=fleet)
    moved = double_booking_reassignment(tables).collect()

    held, kept, must = defaultdict(list), defaultdict(list), set()
    for row in current_assignments(tables).collect():
        held[row.vehicle_id].append((row.reservation_start_time, row.reservation_id, row.reservation_end_time))
    for vehicle, listed in held.items():
        for start, booking, end in sorted(listed):
            if any(overlap((start, end), other) for other in kept[vehicle]):
                must.add((booking, vehicle))
            else:
                kept[vehicle].append((start, end))
    assert sorted((r.reservation_id, r.vehicle_id) for r in moved) == sorted(must)

    pools = defaultdict(set)
    for row in fleet:
        if row["group_id"] is not None:
            pools[row["group_id"]].add(row["vehicle_id"])
    fitting = {v: {other for members in pools.values() if v in members for other in members} for v in range(1, vehicles + 1)}
    times = {(r.reservation_id, r.vehicle_id): (r.reservation_start_time, r.reservation_end_time) for r in moved}
    for row in moved:
        if row.new_vehicle_id is not None:
            time = times[row.reservation_id, row.vehicle_id]
            assert row.new_vehicle_id in fitting[row.vehicle_id]
            assert not any(overlap(time, other) for other in kept[row.new_vehicle_id])
            kept[row.new_vehicle_id].append(time)
    for row in moved:
        if row.new_vehicle_id is None:
            time = times[row.reservation_id, row.vehicle_id]
            assert all(any(overlap(time, other) for other in kept[v]) for v in fitting[row.vehicle_id])
    if bookings == 60:
        assert {row.new_vehicle_id is None for row in moved} == {True, False}
