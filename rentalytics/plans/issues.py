"""Issue-tracker export to the numbered weekly status report, and its summaries.

The report orders issues by the number in their key (``TASK-2`` before
``TASK-10``), numbers them 1..n, recodes reporters and statuses with exact
whole-value maps, and renders dates as ``05-Sep-2021``; an issue shows a
resolved date only when its recoded status is ``Done``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentalytics.config import ReportConfig
from rentalytics.functions.periods import week_start
from rentalytics.functions.text import ISSUE_KEY_PATTERN, iso_date_prefix, key_sequence, report_date
from rentalytics.operators.numbering import number_rows
from rentalytics.operators.profile import profile_columns
from rentalytics.operators.relational import recode_column
from rentalytics.operators.relational import safe_ratio

REPORT_COLUMNS = ["row_no", "region", "type", "id", "description", "reporter", "status",
                  "reported_date", "resolved_date"]
PROFILED_COLUMNS = REPORT_COLUMNS[1:]


def issue_rows(issues: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Recoded issues with parsed dates, before numbering (one row per issue row)."""
    issues = (issues.withColumn("_reporter", F.col("reporter")).withColumn("_status", F.col("status")))
    issues = recode_column(recode_column(issues, "_reporter", cfg.reporter_map), "_status", cfg.status_map)
    status = F.col("_status")
    return issues.select(
        key_sequence(F.col("issue_key")).alias("seq"),
        F.col("issue_key"), F.col("created"), F.col("updated"),
        F.col("security_level").alias("region"),
        F.col("issue_type").alias("type"),
        F.col("issue_key").alias("id"),
        F.col("summary").alias("description"),
        F.col("_reporter").alias("reporter"),
        status.alias("status"),
        iso_date_prefix(F.col("created")).alias("reported_on"),
        F.when(status == "Done", iso_date_prefix(F.col("updated"))).alias("resolved_on"),
        F.col("security_level"), F.col("issue_type"), F.col("summary"),
        F.col("reporter").alias("raw_reporter"), F.col("status").alias("raw_status"))


def issue_report_frame(issues: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Numbered report rows, with the parsed ``reported_on`` and ``resolved_on`` dates."""
    rows = issue_rows(issues, cfg)
    # Key order, then every input column the report shows, so only rows that
    # render identically can tie.
    order = [F.col("seq").asc_nulls_last(), F.col("issue_key").asc_nulls_first(),
             F.col("created").asc_nulls_first(), F.col("summary").asc_nulls_first(),
             F.col("security_level").asc_nulls_first(), F.col("issue_type").asc_nulls_first(),
             F.col("raw_reporter").asc_nulls_first(), F.col("raw_status").asc_nulls_first(),
             F.col("updated").asc_nulls_first()]
    numbered = number_rows(rows, order)
    return numbered.select(
        "row_no", "region", "type", "id", "description", "reporter", "status",
        report_date(F.col("reported_on")).alias("reported_date"),
        report_date(F.col("resolved_on")).alias("resolved_date"),
        "reported_on", "resolved_on")


def issue_status_report(issues: DataFrame, cfg: ReportConfig) -> DataFrame:
    return issue_report_frame(issues, cfg).select(*REPORT_COLUMNS)


def _unnumbered_report(issues: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Report rows without row numbers, for summaries that do not need the order."""
    return issue_rows(issues, cfg).select(
        "region", "type", "id", "description", "reporter", "status",
        report_date(F.col("reported_on")).alias("reported_date"),
        report_date(F.col("resolved_on")).alias("resolved_date"),
        "reported_on", "resolved_on")


def issue_column_profile(issues: DataFrame, cfg: ReportConfig) -> DataFrame:
    """count, unique, top and freq of every report column (``describe`` on text)."""
    return profile_columns(_unnumbered_report(issues, cfg), PROFILED_COLUMNS)


def unmapped_issue_values(issues: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Reporter and status values no recoding map covers, with their row counts."""
    def uncovered(field: str, mapping: dict) -> DataFrame:
        col = F.col(field)
        cond = col.isNull() | ~col.isin(list(mapping)) if mapping else F.lit(True)
        return issues.filter(cond).select(F.lit(field).alias("field"), col.alias("value"))

    return (uncovered("reporter", cfg.reporter_map).unionByName(uncovered("status", cfg.status_map))
            .groupBy("field", "value").agg(F.count(F.lit(1)).alias("issues")))


def issue_backlog_by_region(issues: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Report rows per region and recoded status (nulls are their own groups)."""
    return (_unnumbered_report(issues, cfg).groupBy("region", "status")
            .agg(F.count(F.lit(1)).alias("issue_count")))


def issue_resolution_days(issues: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Days from reported to resolved date of done issues, per region.

    The lower median is exact and distributed: days are first counted per
    (region, days), and the median is the smallest value whose running count
    reaches ceil(n/2), so no region's rows are ever gathered in one task.
    """
    done = (_unnumbered_report(issues, cfg)
            .filter((F.col("status") == "Done") & F.col("reported_on").isNotNull()
                    & F.col("resolved_on").isNotNull())
            .select("region", F.datediff("resolved_on", "reported_on").cast("long").alias("days")))
    hist = done.groupBy("region", "days").agg(F.count(F.lit(1)).alias("n"))
    by_region = Window.partitionBy("region")
    running = Window.partitionBy("region").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (hist.withColumn("total", F.sum("n").over(by_region))
              .withColumn("upto", F.sum("n").over(running)))
    median = (ranked.filter(F.col("upto") * 2 >= F.col("total"))
              .groupBy("region").agg(F.min("days").alias("median_days")))
    stats = hist.groupBy("region").agg(
        F.sum("n").cast("long").alias("done_issues"),
        (F.sum(F.col("n") * F.col("days")) / F.sum("n")).cast("double").alias("mean_days"),
        F.max("days").alias("max_days"))
    return (stats.join(median, stats["region"].eqNullSafe(median["region"]))
            .select(stats["region"], "done_issues", "mean_days", "median_days", "max_days"))


def issue_weekly_flow(issues: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Issues opened and resolved per Monday-Sunday week, with the running backlog.

    The running total is a window over one row per week, a small table.
    """
    rows = _unnumbered_report(issues, cfg)
    opened = rows.filter(F.col("reported_on").isNotNull()).select(
        week_start(F.col("reported_on")).alias("week_start"), F.lit(1).alias("o"), F.lit(0).alias("r"))
    resolved = rows.filter(F.col("resolved_on").isNotNull()).select(
        week_start(F.col("resolved_on")).alias("week_start"), F.lit(0).alias("o"), F.lit(1).alias("r"))
    weekly = (opened.unionByName(resolved).groupBy("week_start")
              .agg(F.sum("o").cast("long").alias("opened"), F.sum("r").cast("long").alias("resolved")))
    running = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    return weekly.withColumn("open_after", F.sum(F.col("opened") - F.col("resolved")).over(running).cast("long"))


def issue_type_mix_by_region(issues: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Share of each issue type among the issues of its region."""
    counts = (issues.groupBy(F.col("security_level").alias("region"), "issue_type")
              .agg(F.count(F.lit(1)).alias("issue_count")))
    region_total = F.sum("issue_count").over(Window.partitionBy("region"))
    return counts.withColumn("share", safe_ratio(F.col("issue_count"), region_total))


def issue_export_validation(issues: DataFrame, cfg: ReportConfig) -> DataFrame:
    """One row per issue row and failed check: bad_key, repeated_key, bad_created, bad_updated."""
    key_counts = issues.groupBy("issue_key").agg(F.count(F.lit(1)).alias("_key_rows"))
    updated = F.col("updated")
    checks = F.array_compact(F.array(
        F.when(~F.col("issue_key").rlike(ISSUE_KEY_PATTERN), F.lit("bad_key")),
        F.when(F.col("_key_rows") > 1, F.lit("repeated_key")),
        F.when(iso_date_prefix(F.col("created")).isNull(), F.lit("bad_created")),
        F.when(updated.isNotNull() & (updated != "") & iso_date_prefix(updated).isNull(), F.lit("bad_updated")),
    ))
    return (issues.join(key_counts, "issue_key", "left")
            .select("issue_key", F.explode(checks).alias("check")))


def issue_survival_by_region(issues: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Share of a region's issues still open after so many days (product-limit estimate).

    Issues that are not done yet count as waiting until the latest date in the
    export, so slow cases are not left out.  Issues are counted per region and
    days first, and the running figures see only those counts.
    """
    rows = issue_rows(issues, cfg)
    updated = iso_date_prefix(F.col("updated"))
    latest = issues.select(F.greatest(iso_date_prefix(F.col("created")), updated).alias("d")).agg(F.max("d"))
    done = F.coalesce(F.col("status") == "Done", F.lit(False))
    waits = (rows.select("region", done.alias("done"),
                         F.datediff(F.when(done, updated).otherwise(latest.scalar()), "reported_on").cast("long").alias("days"))
             .filter(F.col("days") >= 0).groupBy("region", "days")
             .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("done"), 1)).alias("resolved")))
    by_days = Window.partitionBy("region").orderBy("days")
    return (waits.withColumn("at_risk", F.sum("n").over(by_days.rowsBetween(0, Window.unboundedFollowing)))
            .filter(F.col("resolved") > 0)
            .withColumn("still_open", F.product(1 - F.col("resolved") / F.col("at_risk"))
                        .over(by_days.rowsBetween(Window.unboundedPreceding, 0)))
            .select("region", "days", "at_risk", "resolved", "still_open"))
