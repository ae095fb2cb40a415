"""Publishing the weekly issue status report and the export checks.

The report is written as CSV with a header, ordered by ``row_no`` (range
partitioned, so part files follow the order), in the folder of its run date;
a rerun for the same date replaces that folder.  The failed checks of the
export are written next to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rentalytics.config import ReportConfig
from rentalytics.jobs.publish import write_ordered_report
from rentalytics.plans.issues import REPORT_COLUMNS, issue_export_validation, issue_status_report
from rentalytics.sources.issue_export import broken_export_rows


def _dated_folder(root: str, name: str, cfg: ReportConfig) -> str:
    return os.path.join(root, name, f"run_date={cfg.report_date.isoformat()}")


def publish_issue_report(spark: SparkSession, issues: DataFrame, root: str, cfg: ReportConfig) -> DataFrame:
    """Write the numbered report and return it as read back from the published CSV."""
    folder = _dated_folder(root, "issue_status_report", cfg)
    report = issue_status_report(issues, cfg)
    write_ordered_report(report, folder, "row_no")
    return (spark.read.schema(report.schema).option("header", "true").option("multiLine", "true")
            .option("escape", '"').csv(folder).select(*REPORT_COLUMNS))


def publish_export_checks(spark: SparkSession, issues: DataFrame, root: str, cfg: ReportConfig) -> DataFrame:
    """Write the failed export checks beside the report and return them."""
    folder = _dated_folder(root, "issue_export_checks", cfg)
    issue_export_validation(issues, cfg).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def publish_broken_rows(spark: SparkSession, export: str, root: str, cfg: ReportConfig) -> DataFrame:
    """Write the rows of the ``export`` file that cannot be read beside the report and return them."""
    folder = _dated_folder(root, "issue_export_broken", cfg)
    broken_export_rows(spark, export).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)
