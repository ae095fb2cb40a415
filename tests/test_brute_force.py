"""Interval arithmetic of the reports against plain-Python brute force on random rows."""

import datetime as dt
import random

from rentalytics.config import ReportConfig
from rentalytics.functions.periods import previous_month, previous_week
from rentalytics.plans import monthly, weekly
from tests.builders import T, booking_world, revision

CFG = ReportConfig(as_of=dt.date(2021, 10, 11))
STATUSES = ["CONFIRMED", "INUSE", "RETURNED", "CANCELED", "DELETED", "PENDING", "returned", " RETURNED"]


def _random_rows(seed=7, n=400):
    rng = random.Random(seed)
    base = T(2021, 9, 1)
    rows = []
    for i in range(n):
        start = base + dt.timedelta(seconds=rng.randrange(0, 50 * 86400))
        end = start + dt.timedelta(seconds=rng.randrange(-3 * 86400, 20 * 86400))
        # Pin some ends and starts onto period edges.
        if i % 17 == 0:
            start = T(2021, 10, 10, 23, 59, 59)
        if i % 19 == 0:
            end = T(2021, 10, 4)
        rows.append(revision(i + 1, None if i % 23 == 0 else start, None if i % 29 == 0 else end,
                             status=rng.choice(STATUSES),
                             deleted_at=T(2021, 1, 1) if i % 13 == 0 else None))
    return rows


def test_reserved_days_brute_force(spark):
    rows = _random_rows()
    week = previous_week(CFG.as_of)
    want = {}
    for r in rows:
        s, e = r["reservation_start_time"], r["reservation_end_time"]
        if (r.get("deleted_at") is None and r["reservation_status"] in CFG.bookable_statuses
                and s is not None and e is not None and e >= s and s <= week.end and e >= week.start):
            span = min(e, week.end) - max(s, week.start)
            want[r["id"]] = int(span.total_seconds() // 86400) + 1
    got = {x.id: x.days for x in weekly.reserved_day_rows(booking_world(spark, rows), CFG).collect()}
    assert got == want and want


def test_reserved_minutes_brute_force(spark):
    rows = _random_rows(seed=11)
    month = previous_month(CFG.as_of)
    want = {}
    for r in rows:
        s, e, status = r["reservation_start_time"], r["reservation_end_time"], r["reservation_status"]
        if (r.get("deleted_at") is None and status not in ("DELETED", "CANCELED")
                and s is not None and e is not None and e >= s and s <= month.end and e >= month.start):
            want[r["id"]] = int((min(e, month.end) - max(s, month.start)).total_seconds() // 60)
    got = {x.id: x.minutes for x in monthly.monthly_reserved_rows(booking_world(spark, rows), CFG).collect()}
    assert got == want and want


def test_double_bookings_brute_force(spark):
    from rentalytics.plans.analytics import double_booked_vehicles
    from rentalytics.sources.tables import Tables
    from tests.builders import frame

    rng = random.Random(5)
    base = T(2021, 3, 1)
    res, rv = [], []
    for i in range(1, 121):
        start = base + dt.timedelta(hours=rng.randrange(0, 24 * 40))
        if i % 10 == 0:
            start = base + dt.timedelta(days=3)  # shared starts
        end = start + dt.timedelta(hours=rng.choice([0, 1, 5, 30, 24 * 9]))
        res.append(dict(id=i, reservation_id=i, reservation_status=rng.choice(["CONFIRMED", "INUSE", "RETURNED"]),
                        created_at=T(2021, 1, 1), reservation_start_time=start, reservation_end_time=end))
        rv.append(dict(id=i, reservation_id=i, vehicle_id=rng.randrange(3), created_at=T(2021, 1, 1)))
    current = {r["reservation_id"]: r for r in res if r["reservation_status"] in ("CONFIRMED", "INUSE")}
    want = set()
    for a in rv:
        for b in rv:
            ra, rb = current.get(a["reservation_id"]), current.get(b["reservation_id"])
            if (ra and rb and a["vehicle_id"] == b["vehicle_id"] and ra["id"] < rb["id"]
                    and ra["reservation_start_time"] <= rb["reservation_end_time"]
                    and rb["reservation_start_time"] <= ra["reservation_end_time"]):
                want.add((a["vehicle_id"], ra["id"], rb["id"],
                          max(ra["reservation_start_time"], rb["reservation_start_time"]),
                          min(ra["reservation_end_time"], rb["reservation_end_time"])))
    t = Tables(spark, None, dict(reservations=frame(spark, "reservations", res),
                                 rental_vehicles=frame(spark, "rental_vehicles", rv)))
    got = [tuple(r) for r in double_booked_vehicles(t, CFG).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_next_in_key_splits_a_hot_key(spark):
    from pyspark.sql import functions as F

    from rentalytics.operators.sequence import next_in_key

    rng = random.Random(3)
    rows = [(1, i, rng.randrange(10_000)) for i in range(600)]           # one hot key
    rows += [(k, i, rng.randrange(10_000)) for k in range(2, 60) for i in range(rng.randrange(1, 6))]
    df = spark.createDataFrame(rows, "k long, i long, t long").repartition(5)
    out = next_in_key(df, "k", ["t", "i"], "t", "next_t", num_partitions=7)
    got = {(r.k, r.i): r.next_t for r in out.collect()}
    want = {}
    for k in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == k), key=lambda r: (r[2], r[1]))
        for a, b in zip(ordered, ordered[1:] + [None]):
            want[(k, a[1])] = b[2] if b else None
    assert got == want
    slices = df.repartitionByRange(7, "k", "t", "i").withColumn("s", F.spark_partition_id())
    assert slices.filter(F.col("k") == 1).select("s").distinct().count() > 1
