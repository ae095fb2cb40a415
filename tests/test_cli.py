"""The command-line runs, in process."""

import os
import tempfile

from rentalytics import cli


def test_weekly_and_monthly_commands(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-")
    manifest = cli.main(["weekly", "--source", sf0001, "--out", out, "--as-of", "2023-11-15"]).collect()
    assert len(manifest) == 7
    summary = cli.main(["monthly", "--source", sf0001, "--out", out, "--as-of", "2023-11-15"]).collect()
    assert len(summary) == 1 and os.path.isdir(os.path.join(out, "monthly_fleet_summary"))


def test_merge_revisions_command_is_idempotent(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-")
    args = ["merge-revisions", "--source", sf0001, "--out", out]
    first = sorted(tuple(r) for r in cli.main(args).collect())
    assert first == sorted(tuple(r) for r in cli.main(args).collect())


def test_issues_command_reads_a_csv_export(spark, sf0001):
    from pyspark.sql import functions as F

    from rentalytics.sources.issue_export import EXPORT_COLUMNS
    from rentalytics.sources.tables import read_table

    out = tempfile.mkdtemp(prefix="cli-")
    export = os.path.join(out, "export")
    (read_table(spark, sf0001, "issues").select(*[F.col(c).alias(h) for h, c in EXPORT_COLUMNS.items()])
     .write.option("header", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(export))
    by_status = {r.status: r["count"] for r in
                 cli.main(["issues", "--export", export, "--out", out, "--run-date", "2023-11-13"]).collect()}
    assert sum(by_status.values()) == read_table(spark, sf0001, "issues").count()
    assert os.path.isdir(os.path.join(out, "issue_status_report", "run_date=2023-11-13"))
    assert os.path.isdir(os.path.join(out, "issue_export_checks", "run_date=2023-11-13"))
    assert spark.read.parquet(os.path.join(out, "issue_export_broken", "run_date=2023-11-13")).count() == 0


def test_quarantine_and_land_commands(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-")
    rules = {r.rule for r in cli.main(["quarantine", "--source", sf0001, "--out", out]).collect()}
    assert rules and rules <= {"bad_status", "null_end", "end_before_start", "null_group", "unknown_group",
                               "repeated_row"}
    landed = cli.main(["land", "--source", sf0001, "--out", out, "--snapshot-date", "2023-11-15"]).collect()
    assert [r.snapshot_date.isoformat() for r in landed] == ["2023-11-15"]
    assert landed[0]["count"] == spark.read.parquet(os.path.join(sf0001, "reservations.parquet")).count()
