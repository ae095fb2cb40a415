"""Runs that write: reruns replace their own partitions, and results equal the queries."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from rentalytics import queries as q
from rentalytics.config import ReportConfig
from rentalytics.jobs import issue_report, landing, monthly_run, quarantine, revisions, weekly_run
from rentalytics.plans import history, issues
from rentalytics.sources.issue_export import EXPORT_COLUMNS, read_issue_export
from rentalytics.sources.tables import Tables
from tests.conftest import rows_of_spark


def test_weekly_run_manifest_matches_sections(spark, sf0001):
    root = tempfile.mkdtemp(prefix="weekly-")
    src = Tables(spark, sf0001)
    for cfg in (ReportConfig(), ReportConfig(profile="regional")):
        manifest = {r.section: r for r in weekly_run.weekly_statistics_run(spark, src, root, cfg).collect()}
        assert [manifest[n].position for _, n, _ in weekly_run.sections(cfg)] == list(range(1, 8))
        for _, name, plan in weekly_run.sections(cfg):
            published = weekly_run.read_section(spark, root, name, cfg.report_date)
            assert manifest[name].row_count == plan(Tables(spark, sf0001), cfg).count()
            assert rows_of_spark(published) == rows_of_spark(plan(Tables(spark, sf0001), cfg))


def test_weekly_rerun_replaces_only_its_date(spark, sf0001):
    root = tempfile.mkdtemp(prefix="weekly-")
    src = Tables(spark, sf0001)
    first, second = ReportConfig(run_date=dt.date(2023, 11, 15)), ReportConfig(run_date=dt.date(2023, 11, 16))
    weekly_run.weekly_statistics_run(spark, src, root, first)
    weekly_run.weekly_statistics_run(spark, src, root, second)
    weekly_run.weekly_statistics_run(spark, src, root, first)
    table = spark.read.parquet(os.path.join(root, "bookings_by_model"))
    per_date = {r.run_date: r["count"] for r in table.groupBy("run_date").count().collect()}
    expected = q.bookings_by_model(spark, sf0001).count()
    assert per_date == {dt.date(2023, 11, 15): expected, dt.date(2023, 11, 16): expected}


def test_monthly_summary_rerun_keeps_one_row(spark, sf0001):
    root = tempfile.mkdtemp(prefix="monthly-")
    src = Tables(spark, sf0001)
    monthly_run.monthly_fleet_summary_run(spark, src, root, ReportConfig())
    row = monthly_run.monthly_fleet_summary_run(spark, src, root, ReportConfig()).collect()
    assert len(row) == 1
    assert spark.read.parquet(os.path.join(root, "monthly_fleet_summary")).count() == 1
    assert row[0].vehicle_count == q.monthly_fleet_size(spark, sf0001).collect()[0][0]
    assert row[0].reserved_minutes == q.monthly_reserved_minutes(spark, sf0001).collect()[0][0]


def test_snapshot_landing_keeps_every_row(spark, sf0001):
    root = tempfile.mkdtemp(prefix="landing-")
    src = Tables(spark, sf0001).reservations
    landing.reservations_snapshot_landing(spark, src, root, dt.date(2023, 11, 15)).collect()
    landed = landing.reservations_snapshot_landing(spark, src, root, dt.date(2023, 11, 15))
    assert rows_of_spark(landed.drop("snapshot_date")) == rows_of_spark(src)
    assert {r[0] for r in landed.select("snapshot_date").distinct().collect()} == {dt.date(2023, 11, 15)}


def test_quarantine_run_splits_rows(spark, sf0001):
    root = tempfile.mkdtemp(prefix="quarantine-")
    t = Tables(spark, sf0001)
    first = rows_of_spark(quarantine.quarantine_run(spark, t.reservations, t.business, root))
    out = quarantine.quarantine_run(spark, t.reservations, t.business, root)
    assert first == rows_of_spark(out) == rows_of_spark(q.reservation_quarantine(spark, sf0001))
    validated = spark.read.parquet(os.path.join(root, "reservations_validated"))
    bad_ids = {r.id for r in out.collect()}
    assert validated.filter(F.col("id").isin(list(bad_ids))).count() == 0
    assert validated.count() + len(bad_ids) == t.reservations.dropDuplicates(["id"]).count()


def test_revision_store_is_order_and_replay_independent(spark, sf0001):
    res = Tables(spark, sf0001).reservations
    halves = res.randomSplit([0.5, 0.5], seed=3)
    store = revisions.RevisionStore(spark, tempfile.mkdtemp())
    for batch in (halves[1], halves[0], halves[1], res.limit(0)):
        store.merge(batch)
    assert store.log.rows().count() == res.select("id").distinct().count()
    for _ in range(2):
        assert rows_of_spark(store.current_state()) == rows_of_spark(history.current_state(res))
        assert rows_of_spark(store.state_history()) == rows_of_spark(history.reservation_state_history(res))
        store.log.compact()


def test_a_small_batch_leaves_old_files_alone(spark, sf0001):
    res, root = Tables(spark, sf0001).reservations, tempfile.mkdtemp()
    last = res.agg(F.max("id")).first()[0]
    revisions.RevisionStore(spark, root).merge(res.filter(F.col("id") != last))

    def files():
        return {os.path.join(folder, name): os.path.getmtime(os.path.join(folder, name))
                for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet")}

    before = files()
    revisions.RevisionStore(spark, root).merge(res)
    assert before.items() <= files().items()
    assert revisions.RevisionStore(spark, root).revisions().count() == res.select("id").distinct().count()


def test_issue_report_csv_round_trip(spark, sf0001):
    root = tempfile.mkdtemp(prefix="issues-")
    src = Tables(spark, sf0001).issues
    export = os.path.join(root, "export")
    (src.select(*[F.col(c).alias(h) for h, c in EXPORT_COLUMNS.items()])
     .write.option("header", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(export))
    from_csv = read_issue_export(spark, export)
    published = issue_report.publish_issue_report(spark, from_csv, root, ReportConfig())
    assert rows_of_spark(published) == rows_of_spark(issues.issue_status_report(src, ReportConfig()))


def test_issue_export_keeps_multiline_quotes(spark):
    root = tempfile.mkdtemp(prefix="export-")
    path = os.path.join(root, "export.csv")
    # Made-up export: a repeated header name and a quoted summary with a newline and doubled quotes.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('Issue key,Summary,Status,Created,Updated,Labels,Labels,Security Level,Issue Type,Reporter\n')
        fh.write('TASK-1,"Say ""hi""\nthen, leave",New,2021-09-01 10:00,,a,b,,,\n')
    rows = read_issue_export(spark, path).collect()
    assert len(rows) == 1
    assert rows[0].summary == 'Say "hi"\nthen, leave'
    assert rows[0].issue_key == "TASK-1"


def test_weekly_run_without_landing_matches(spark, sf0001):
    root_a, root_b = tempfile.mkdtemp(prefix="weekly-"), tempfile.mkdtemp(prefix="weekly-")
    src = Tables(spark, sf0001)
    landed = rows_of_spark(weekly_run.weekly_statistics_run(spark, src, root_a, ReportConfig()))
    pinned = rows_of_spark(weekly_run.weekly_statistics_run(spark, src, root_b, ReportConfig(), land=False))
    assert landed == pinned
    assert not os.path.exists(os.path.join(root_b, "extracts"))


def test_report_bundle_as_csv(spark, sf0001):
    from rentalytics.jobs.publish import write_report_bundle
    from rentalytics.jobs.storage import read_dated

    root = tempfile.mkdtemp(prefix="bundle-")
    t = Tables(spark, sf0001)
    cfg = ReportConfig()
    sections = [("location_name_inventory", q.location_name_inventory(spark, sf0001)),
                ("weekly_reserved_days", q.weekly_reserved_days(spark, sf0001))]
    manifest = {r.section: r.row_count for r in
                write_report_bundle(spark, sections, root, cfg.report_date, fmt="csv").collect()}
    assert manifest == {"location_name_inventory": q.location_name_inventory(spark, sf0001).count(),
                        "weekly_reserved_days": 1}
    names = {r.name for r in read_dated(spark, os.path.join(root, "location_name_inventory"), "run_date",
                                        cfg.report_date, "csv").collect()}
    assert names == {r.name for r in q.location_name_inventory(spark, sf0001).collect()}
    assert t.locations.count() > 0
