"""The stored booking relation, against full runs over the same rows."""

import os
import tempfile
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rentalytics.config import ReportConfig
from rentalytics.jobs.booking_relation import BookingRelation, refresh_booking_relation
from rentalytics.jobs.weekly_run import read_section, weekly_statistics_run
from rentalytics.plans.bookings import booking_facts
from rentalytics.sources.tables import Tables
from tests.builders import booking_world, revision
from tests.conftest import rows_of_spark

DAYS = [date(2023, 11, 15) - timedelta(weeks=n) for n in (3, 2, 1, 0)]


def full_run(tables, day):
    """The relation joined from scratch from what had reached the source before ``day``."""
    synced = tables.reservations.where(F.col("synced_at") < F.lit(day.isoformat()).cast("timestamp_ntz"))
    return rows_of_spark(booking_facts(tables.with_frames(reservations=synced), replace(ReportConfig(), as_of=day)))


def differences(before, after):
    """Rows to add and to remove, equal rows counted as often as they occur."""
    from collections import Counter
    return [sum((Counter(a) - Counter(b)).values()) for a, b in ((after, before), (before, after))]


def test_refreshed_relation_equals_full_runs(spark, sf0001):
    tables, root = Tables(spark, sf0001), tempfile.mkdtemp()
    stored, before, known = BookingRelation(spark, root, buckets=8), [], 0
    for day in DAYS:
        stored.refresh(tables, replace(ReportConfig(), as_of=day))
        now = full_run(tables, day)
        assert rows_of_spark(BookingRelation(spark, root).relation()) == now
        run = stored.runs().where(F.col("run_date") == F.lit(day)).first()
        synced = tables.reservations.where(F.col("synced_at") < F.lit(day.isoformat()).cast("timestamp_ntz")).count()
        assert (run.new_revisions, run.total_rows) == (synced - known, len(now))
        assert [run.added_rows, run.removed_rows] == differences(before, now)
        before, known = now, synced
    delivered = {(r.run_date, r.source): r.row_count for r in stored.delivered().collect()}
    assert delivered[DAYS[2], "vehicles"] == tables.vehicles.count()
    state = rows_of_spark(stored.runs())
    assert rows_of_spark(refresh_booking_relation(spark, tables, root, ReportConfig(), DAYS[1:])) == state[1:]


@pytest.fixture
def world(spark):
    """A made-up source: one booking per case, all first made in October 2023."""
    start, end = datetime(2023, 12, 1), datetime(2023, 12, 3)
    made = datetime(2023, 10, 3)
    rows = [revision(n, start, end, created=made, rid=10 * n) for n in range(1, 6)]
    return rows, start, end


def test_only_touched_bookings_change(spark, world):
    rows, start, end = world
    cfg, root = replace(ReportConfig(), as_of=date(2023, 10, 11)), tempfile.mkdtemp()
    stored = BookingRelation(spark, root, buckets=64)
    first = booking_world(spark, rows)
    stored.refresh(first, cfg)
    assert stored.relation().count() == 5

    synced = datetime(2023, 10, 12)
    later = rows + [
        revision(1, start, end, "CANCELED", created=synced, rid=11),
        revision(2, start, end + timedelta(days=1), created=synced, rid=21),
        # Made in the week that the second run does not report yet.
        revision(6, start, end, created=datetime(2023, 10, 16), rid=60),
    ]
    moved = first.rental_vehicles.withColumn("pickup_station_id", F.when(F.col("reservation_id") == 3, 99).otherwise(10))
    extra = moved.where("reservation_id = 4").withColumns({"reservation_id": F.lit(6).cast("long"), "id": F.lit(99).cast("long")})
    second = booking_world(spark, later).with_frames(rental_vehicles=moved.unionByName(extra))

    def files():
        return {f for folder, _, names in os.walk(root) for f in (os.path.join(folder, n) for n in names) if f.endswith(".parquet")}

    before = files()
    stored.refresh(second, replace(cfg, as_of=date(2023, 10, 18)))
    assert before <= files()
    assert rows_of_spark(stored.relation()) == full_run(second, date(2023, 10, 18))
    kept = {r.reservation_id for r in stored.relation().collect()}
    assert kept == {1, 2, 4, 5}
    # The booking made on 16 October enters once its week is over, without any new revision.
    stored.refresh(second, replace(cfg, as_of=date(2023, 10, 25)))
    run = stored.runs().orderBy(F.desc("run_date")).first()
    assert (run.new_revisions, run.added_rows, run.removed_rows, run.total_rows) == (0, 1, 0, 6)


def test_stopped_run_leaves_the_old_relation(spark, world, monkeypatch):
    rows, start, end = world
    root, cfg = tempfile.mkdtemp(), replace(ReportConfig(), as_of=date(2023, 10, 11))
    source = booking_world(spark, rows + [revision(1, start, end, "CANCELED", created=datetime(2023, 10, 13), rid=11)])
    stored = BookingRelation(spark, root)
    stored.refresh(source, cfg)
    old = rows_of_spark(stored.relation())
    monkeypatch.setattr(stored.store, "commit", lambda *_: (_ for _ in ()).throw(OSError("made-up loss of the storage")))
    with pytest.raises(OSError):
        stored.refresh(source, replace(cfg, as_of=date(2023, 10, 18)))
    again = BookingRelation(spark, root)
    assert rows_of_spark(again.relation()) == old
    again.refresh(source, replace(cfg, as_of=date(2023, 10, 18)))
    assert rows_of_spark(again.relation()) == full_run(source, date(2023, 10, 18))


def test_revisions_that_show_up_late_are_found_in_the_overlap(spark, world):
    rows, start, end = world
    root, cfg = tempfile.mkdtemp(), replace(ReportConfig(), as_of=date(2023, 10, 11))
    stored = BookingRelation(spark, root, overlap=timedelta(days=30))
    stored.refresh(booking_world(spark, rows[1:]), cfg)
    stored.refresh(booking_world(spark, rows + rows[:1]), replace(cfg, as_of=date(2023, 10, 18)))
    assert rows_of_spark(stored.relation()) == full_run(booking_world(spark, rows + rows[:1]), date(2023, 10, 18))
    assert stored.runs().orderBy(F.desc("run_date")).first().new_revisions == 2


def test_weekly_run_takes_the_stored_relation(spark, sf0001):
    cfg, root = ReportConfig(), tempfile.mkdtemp()
    tables = Tables(spark, sf0001)
    reached = tables.with_frames(reservations=tables.reservations.where("synced_at < '2023-11-15'"))
    stored = BookingRelation(spark, os.path.join(root, "relation"), buckets=8)
    stored.refresh(tables, cfg)
    full = weekly_statistics_run(spark, reached, os.path.join(root, "full"), cfg, land=False)
    quick = weekly_statistics_run(spark, reached, os.path.join(root, "quick"), cfg, land=False, relation=stored.relation())
    assert rows_of_spark(quick) == rows_of_spark(full)
    for section in ("rental_duration_buckets", "bookings_by_model", "weekly_reserved_days"):
        assert (rows_of_spark(read_section(spark, os.path.join(root, "quick"), section, cfg.report_date))
                == rows_of_spark(read_section(spark, os.path.join(root, "full"), section, cfg.report_date)))
    counts = read_section(spark, os.path.join(root, "quick"), "sources_default", cfg.report_date)
    assert {r.source: r.row_count for r in counts.collect()}["vehicles"] == tables.vehicles.count()
