"""The monthly run: one summary row per month in a table keyed by month."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalytics.config import ReportConfig
from rentalytics.functions.periods import previous_month
from rentalytics.jobs.storage import read_dated, write_dated
from rentalytics.plans.monthly import monthly_fleet_by_profile, monthly_fleet_summary
from rentalytics.sources.tables import Tables

SUMMARY_COLUMNS = ["month_start", "month_end", "vehicle_count", "vehicle_count_with_plan",
                   "available_minutes", "reserved_minutes"]


def monthly_fleet_summary_run(spark: SparkSession, source: Tables, root: str, cfg: ReportConfig) -> DataFrame:
    """Compute the previous month's row and write it as that month's partition.

    The table ``<root>/monthly_fleet_summary`` is partitioned by ``month`` (the
    month's first day); a rerun for the same month replaces its row only.
    """
    month = previous_month(cfg.as_of)
    path = os.path.join(root, "monthly_fleet_summary")
    key = F.lit(month.start.date().isoformat()).cast("date")
    (monthly_fleet_summary(source, cfg).withColumn("month", key)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))
    return spark.read.parquet(path).filter(F.col("month") == key).select(*SUMMARY_COLUMNS)


def monthly_fleet_by_profile_run(spark: SparkSession, source: Tables, root: str, default: ReportConfig,
                                 regional: ReportConfig) -> DataFrame:
    """Write the month's rows of both sources to a table keyed by month; a rerun replaces them."""
    month, path = previous_month(default.as_of).start.date(), os.path.join(root, "monthly_fleet_by_profile")
    write_dated(monthly_fleet_by_profile(source, default, regional), path, "month", month)
    return read_dated(spark, path, "month", month).drop("month")
