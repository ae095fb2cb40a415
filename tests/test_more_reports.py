"""Reports on demand, payments, names and open issues against brute force over made-up rows, and figures by hand."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from rentalytics import queries as q
from rentalytics.config import DEFAULT_STATUS_MAP, ReportConfig
from rentalytics.operators.sequence import running
from rentalytics.plans import demand, fleet, issues, monthly, payments, quality, sites
from rentalytics.plans import report_sql as ref
from rentalytics.sources.tables import Tables
from tests.builders import booking_world, frame, revision
from tests.conftest import assert_same, duck_for, rows_of_spark

START = datetime(2023, 10, 1)


def hours(n):
    return START + timedelta(hours=n)


@pytest.mark.parametrize("query,sql", [
    (q.payments_by_booking_state, ref.PAYMENTS_BY_BOOKING_STATE_SQL),
    (q.peak_vehicles_out, ref.PEAK_VEHICLES_OUT_SQL),
    (q.fleet_rollup, ref.render(ref.FLEET_ROLLUP_SQL, q.DEFAULT)),
    (q.issue_survival_by_region, ref.render_issues(ref.ISSUE_SURVIVAL_BY_REGION_SQL, q.DEFAULT)),
], ids=["payments", "peaks", "rollup", "survival"])
def test_reports_agree_with_their_sql(spark, sf001, duck001, query, sql):
    assert_same(query(spark, sf001), duck001, sql)


def test_relation_runs_agree_with_their_sql(spark, sf0001):
    assert_same(q.booking_relation_refresh(spark, sf0001), duck_for(sf0001), ref.booking_relation_refresh_sql(q.DEFAULT, q.LAST_RUNS))


@pytest.mark.parametrize("how", ["sum", "max", "last"])
def test_running_values_carry_over_slices(spark, how):
    rng = random.Random(1)
    # One made-up key holds most rows; null values leave the last one as it is.
    rows = [("hot" if rng.random() < 0.8 else rng.choice("abc"), i, rng.choice([None, 1, 2, 5]) if how == "last" else rng.randint(-3, 3))
            for i in range(400)]
    got = running(spark.createDataFrame(rows, "k string, i int, v long"), ["k"], ["i"], "v", "r", how, num_partitions=9)
    want, state = [], {}
    for key, i, value in rows:
        before = state.get(key)
        if how == "sum":
            state[key] = (before or 0) + value
        elif how == "max":
            state[key] = value if before is None else max(before, value)
        else:
            state[key] = before if value is None else value
        want.append((key, i, value, state[key]))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_running_needs_a_known_way(spark):
    with pytest.raises(ValueError):
        running(spark.range(1), ["id"], ["id"], "id", "r", "mean")


def test_payments_take_the_state_before_them(spark):
    rng = random.Random(2)
    # Booking 1 has most of the made-up rows; times repeat, so that ids decide.
    revisions = [dict(id=i, reservation_id=1 if rng.random() < 0.7 else rng.randint(2, 6), reservation_status=rng.choice("ABC"),
                      created_at=hours(rng.randint(0, 90)), synced_at=START) for i in range(300)]
    paid = [dict(id=i, reservation_id=1 if rng.random() < 0.7 else rng.randint(2, 8), amount=1.0, currency="EUR",
                 paid_at=hours(rng.randint(-5, 95)), deleted_at=START if i % 9 == 0 else None) for i in range(200)]
    tables = Tables(spark, None, {"reservations": frame(spark, "reservations", revisions + revisions[:20]),
                                  "payment": frame(spark, "payment", paid)})
    want = []
    for p in paid:
        if p["deleted_at"] is None:
            past = [r for r in revisions if r["reservation_id"] == p["reservation_id"] and r["created_at"] <= p["paid_at"]]
            state = max(past, key=lambda r: (r["created_at"], r["id"]), default={"id": None, "reservation_status": None})
            want.append((p["id"], p["reservation_id"], p["paid_at"], 1.0, "EUR", state["id"], state["reservation_status"]))
    assert sorted(map(tuple, payments.payments_by_booking_state(tables).collect())) == sorted(want)


def test_peaks_agree_with_counting_every_hour(spark):
    rng = random.Random(3)
    bookings, assigned = [], []
    for i in range(250):
        start, length = rng.randint(0, 200), rng.randint(-2, 30)
        bookings.append(revision(i, hours(start), hours(start + length), rng.choice(["CONFIRMED", "INUSE", "CANCELED"]), rid=i))
        site = rng.choice([10, 10, 10, 11, 12, None])
        assigned += [dict(id=i, reservation_id=i, vehicle_id=rng.randint(1, 15), pickup_station_id=site, created_at=START)] * rng.randint(1, 2)
    tables = booking_world(spark, bookings, rental_vehicles=assigned)
    out = defaultdict(set)
    for a in assigned:
        b = bookings[a["reservation_id"]]
        if b["reservation_status"] != "CANCELED" and a["pickup_station_id"]:
            for h in range(260):
                if b["reservation_start_time"] <= hours(h) < b["reservation_end_time"]:
                    out[a["pickup_station_id"], h].add(a["vehicle_id"])
    want = []
    for site in (10, 11, 12):
        counts = [len(out[site, h]) for h in range(260)]
        first = counts.index(max(counts))
        want.append((site, max(counts), hours(first), hours(next(h for h in range(first, 260) if counts[h] < max(counts)))))
    assert sorted(map(tuple, demand.peak_vehicles_out(tables).collect())) == want


def test_rollup_levels_add_up(spark, sf001):
    tables, cfg = Tables(spark, sf001), ReportConfig()
    levels = defaultdict(list)
    for row in fleet.fleet_rollup(tables, cfg).collect():
        levels[row.level].append(row)
    assert {level: sum(r.vehicle_count for r in rows) for level, rows in levels.items()} == dict.fromkeys(
        fleet.ROLLUP_LEVELS, fleet.fleet_relation(tables, cfg).count())
    assert (sorted((r.country_name, r.model_name, r.vehicle_count) for r in levels["country_model"])
            == sorted(map(tuple, fleet.fleet_by_country_model(tables, cfg).collect())))


def test_rollup_of_an_empty_fleet_is_a_total_of_zero(spark):
    tables = booking_world(spark, [], vehicles=[])
    assert rows_of_spark(fleet.fleet_rollup(tables, ReportConfig())) == [("total", None, None, None, None, None, None, 0, 0)]


def one_edit_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_name_variants_agree_with_comparing_all_pairs(spark):
    rng = random.Random(4)
    names = ["Test", "TEST", "test ", " tEsT ", "Oslo  Nord", "oslo nord", "Oslo Nørd", "Osl Nord", "Tes", None, "", " ",
             "aaaaa", "aaaaaa", "aaaab", "Aaaa", "日本日本日", "日本日日日"]
    names += ["".join(rng.choices("abc", k=5)) for _ in range(60)]
    rows = [dict(id=i, name=name, created_at=START) for i, name in enumerate(names + names[:5])]
    got = sites.site_name_variants(Tables(spark, None, {"locations": frame(spark, "locations", rows)})).collect()
    counts, want = Counter(n for n in names + names[:5] if n is not None), []
    for a in counts:
        for b in counts:
            x, y = (" ".join(n.lower().split()) for n in (a, b))
            if a < b and (x == y or min(len(x), len(y)) >= 5 and one_edit_apart(x, y)):
                want.append((a, b, int(x != y), counts[a], counts[b]))
    assert sorted(map(tuple, got)) == sorted(want)


def issue(region, status, created, updated):
    return dict(issue_key="TASK-1", security_level=region, issue_type="Bug", summary="s", reporter="r", status=status,
                created=created, updated=updated)


def test_survival_by_hand(spark):
    # Made-up issues of one region: resolved after 2, 2 and 5 days, open for 3 and 9 days; the export ends on 10 October.
    rows = [issue("North", "Closed", "2023-10-01 08:00", "2023-10-03 07:00"), issue("North", "Done", "2023-10-02 08:00", "2023-10-04 07:00"),
            issue("North", "Done", "2023-10-01 08:00", "2023-10-06 07:00"), issue("North", "New", "2023-10-07 08:00", "2023-10-08 07:00"),
            issue("North", "Odd", "2023-10-01 08:00", ""), issue(None, "Done", "2023-10-05 08:00", "2023-10-10 07:00"),
            issue(None, "Done", "n/a", "2023-10-10 07:00"), issue(None, "Done", "2023-10-05 08:00", "2023-10-01 07:00")]
    got = issues.issue_survival_by_region(frame(spark, "issues", rows), ReportConfig()).collect()
    assert {(r.region, r.days, r.at_risk, r.resolved, round(r.still_open, 9)) for r in got} == {
        ("North", 2, 5, 2, 0.6), ("North", 5, 2, 1, 0.3), (None, 5, 1, 1, 0.0)}


def test_default_status_map():
    assert DEFAULT_STATUS_MAP == {
        "Closed": "Done", "Done": "Done", "Backlog": "Backlog", "Customer Review": "Awaition confrimation",
        "Clarification Required": "In review", "New": "In review", "Under Review": "In review",
        "Vendor in progress": "In development(Vendor)", "In Progress (Core)": "In development(Core)"}


def test_idle_periods_agree_with_looking_at_every_hour(spark):
    rng = random.Random(5)
    cfg = ReportConfig(as_of=date(2023, 11, 15))
    fleet_rows = [dict(id=v, vehicle_id=v, vin=f"V{v}", model_id=1, group_id=5, station_id=10,
                       created_at=hours(0 if v % 2 else 24 * v)) for v in range(1, 9)]
    bookings, assigned = [], []
    for i in range(60):
        start = rng.randint(-100, 760)
        bookings.append(revision(i, hours(start), hours(start + rng.randint(0, 90)), rng.choice(["RETURNED", "PENDING", "INUSE"]), rid=i))
        assigned += [dict(id=i, reservation_id=i, vehicle_id=rng.randint(1, 9), pickup_station_id=10, created_at=START)]
    tables = booking_world(spark, bookings, vehicles=fleet_rows, rental_vehicles=assigned)
    end, want = datetime(2023, 10, 31, 23, 59, 59), []
    for row in fleet_rows:
        held = [(b["reservation_start_time"], b["reservation_end_time"]) for a in assigned for b in [bookings[a["reservation_id"]]]
                if a["vehicle_id"] == row["vehicle_id"] and b["reservation_status"] != "PENDING"]
        since = None
        for h in range(31 * 24 + 1):
            now = min(hours(h), end)
            free = now >= row["created_at"] and now < end and not any(s <= now < e for s, e in held)
            if free and since is None:
                since = now
            if not free and since is not None:
                want.append((row["vehicle_id"], since, now, int((now - since).total_seconds() // 60)))
                since = None
    assert sorted(map(tuple, monthly.vehicle_idle_periods(tables, cfg).collect())) == sorted(want)


def test_fleet_growth_by_hand(spark):
    rows = [dict(id=1, group_id=5, created_at=datetime(2023, 1, 31, 23, 59, 59)),
            dict(id=2, group_id=5, created_at=datetime(2023, 1, 1), deleted_at=datetime(2023, 2, 28, 23, 59, 59)),
            dict(id=3, group_id=5, created_at=datetime(2023, 3, 1), deleted_at=datetime(2023, 4, 1)),
            dict(id=4, group_id=None, created_at=datetime(2023, 3, 9))]
    tables = booking_world(spark, [], vehicles=rows)
    assert rows_of_spark(monthly.fleet_growth_by_month(tables, ReportConfig())) == sorted([
        ("Norway", date(2023, 1, 1), 2, 2, 2), ("Norway", date(2023, 2, 1), 0, 2, 1), ("Norway", date(2023, 3, 1), 1, 3, 2),
        (None, date(2023, 3, 1), 1, 1, 1)], key=repr)


def test_orphans_are_counted_per_relationship(spark):
    tables = booking_world(
        spark, [revision(1, START, hours(5)), revision(2, START, hours(5)) | {"group_id": 77}],
        payment=[dict(id=i, reservation_id=r, amount=1.0, currency="EUR", paid_at=START) for i, r in enumerate([1, 1, 3, 3, None])],
        business=[dict(id=5, name="Dealer", country_id=None, created_at=START, deleted_at=START)])
    got = {row.relationship: tuple(row)[1:] for row in quality.orphan_reference_audit(tables).collect()}
    assert len(got) == 13
    assert got["payment.reservation_id"] == (5, 1, 2)
    assert got["reservations.group_id"] == (2, 0, 1)
    assert got["business.country_id"] == (1, 1, 0)
    assert got["reservation_short.reservation_id"] == (0, 0, 0)
    assert {name for name, row in got.items() if row[2]} == {"payment.reservation_id", "reservations.group_id"}
