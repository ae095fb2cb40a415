"""Publishing report tables: a dated bundle of sections, and an ordered numbered report."""

from __future__ import annotations

import os
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalytics.jobs.storage import read_dated, run_concurrently, write_dated


def write_report_bundle(spark: SparkSession, sections: list[tuple[str, DataFrame]], root: str, run_date: date,
                        manifest: str = "manifest", parallelism: int = 4, fmt: str = "parquet") -> DataFrame:
    """Write each named section as ``<root>/<name>/run_date=...`` and a manifest of row counts.

    Sections are independent Spark jobs and run concurrently, as Parquet or
    CSV (``fmt``).  A rerun for the same ``run_date`` replaces only that
    date's partitions.  The manifest (``run_date, section, position,
    row_count``, always Parquet) counts the published rows.
    """
    def publish(position, name, df):
        path = os.path.join(root, name)
        write_dated(df, path, "run_date", run_date, fmt)
        return (read_dated(spark, path, "run_date", run_date, fmt, df.schema)
                .agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(name).alias("section"), F.lit(position).cast("int").alias("position"), "row_count"))

    tasks = [lambda p=p, n=n, d=d: publish(p, n, d) for p, (n, d) in enumerate(sections, start=1)]
    counts = run_concurrently(tasks, parallelism)
    manifest_path = os.path.join(root, manifest)
    write_dated(reduce(DataFrame.unionByName, counts), manifest_path, "run_date", run_date)
    return read_dated(spark, manifest_path, "run_date", run_date).select("run_date", "section", "position", "row_count")


def write_ordered_report(df: DataFrame, folder: str, order_col: str) -> None:
    """Write ``df`` as CSV with a header, part files following ``order_col``; replaces ``folder``.

    The sort range-partitions the rows, so part-00000 holds the first rows and
    no task has to hold the whole report.
    """
    (df.orderBy(order_col).write.mode("overwrite")
     .option("header", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(folder))
