"""Command-line runs, for ``spark-submit rentalytics/cli.py <command> ...`` (ship the
package with ``--py-files``) or ``python -m rentalytics.cli <command> ...``:

    weekly  --source /data/extracts --out /data/reports --as-of 2023-11-15 [--profile regional]
    monthly --source ... --out ... --as-of 2023-11-15
    issues  --export /exports/issues.csv --out ... --run-date 2023-11-13
    quarantine --source ... --out ...
    land    --source ... --out ... --snapshot-date 2023-11-15
    merge-revisions --source ... --out ...

Each command prints the run's result table (manifest, summary row or counts).
"""

from __future__ import annotations

import argparse
from datetime import date

from rentalytics.config import ReportConfig
from rentalytics.jobs.booking_states import BookingStates
from rentalytics.jobs.issue_report import publish_broken_rows, publish_export_checks, publish_issue_report
from rentalytics.jobs.landing import reservations_snapshot_landing
from rentalytics.jobs.monthly_run import monthly_fleet_summary_run
from rentalytics.jobs.quarantine import quarantine_run
from rentalytics.jobs.weekly_run import weekly_statistics_run
from rentalytics.session import build_session
from rentalytics.sources.issue_export import read_issue_export
from rentalytics.sources.tables import Tables


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="rentalytics")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("weekly", "monthly", "quarantine", "land", "merge-revisions"):
        s = sub.add_parser(name)
        s.add_argument("--source", required=True, help="folder of <table>.parquet extracts")
        s.add_argument("--out", required=True, help="shared folder the run publishes into")
        s.add_argument("--as-of", type=date.fromisoformat, default=None)
        s.add_argument("--run-date", type=date.fromisoformat, default=None)
        s.add_argument("--profile", choices=("default", "regional"), default="default")
        s.add_argument("--exclude-site", action="append", default=None, help="site name to leave out")
        s.add_argument("--snapshot-date", type=date.fromisoformat, default=None)
        s.add_argument("--no-land", action="store_true",
                       help="weekly: read immutable Parquet sources in place instead of landing a copy")
    s = sub.add_parser("issues")
    s.add_argument("--export", required=True, help="issue-tracker CSV export (file or folder)")
    s.add_argument("--out", required=True)
    s.add_argument("--run-date", type=date.fromisoformat, default=None)
    return p


def _config(args) -> ReportConfig:
    kwargs = {}
    if getattr(args, "as_of", None):
        kwargs["as_of"] = args.as_of
    if getattr(args, "run_date", None):
        kwargs["run_date"] = args.run_date
    if getattr(args, "profile", None):
        kwargs["profile"] = args.profile
    if getattr(args, "exclude_site", None):
        kwargs["excluded_sites"] = tuple(args.exclude_site)
    return ReportConfig(**kwargs)


def main(argv: list[str] | None = None):
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"rentalytics-{args.command}")
    cfg = _config(args)
    if args.command == "issues":
        export = read_issue_export(spark, args.export)
        result = publish_issue_report(spark, export, args.out, cfg)
        publish_export_checks(spark, export, args.out, cfg)
        publish_broken_rows(spark, args.export, args.out, cfg)
        result = result.groupBy("status").count()
    else:
        tables = Tables(spark, args.source)
        if args.command == "weekly":
            result = weekly_statistics_run(spark, tables, args.out, cfg, land=not args.no_land)
        elif args.command == "monthly":
            result = monthly_fleet_summary_run(spark, tables, args.out, cfg)
        elif args.command == "quarantine":
            result = quarantine_run(spark, tables.reservations, tables.business, args.out).groupBy("rule").count()
        elif args.command == "land":
            landed = reservations_snapshot_landing(spark, tables.reservations, args.out,
                                                   args.snapshot_date or cfg.report_date)
            result = landed.groupBy("snapshot_date").count()
        else:
            states = BookingStates(spark, args.out)
            states.merge(tables.reservations)
            result = states.current_state().groupBy("is_deleted").count()
    result.show(truncate=False)
    return result


if __name__ == "__main__":
    main()
