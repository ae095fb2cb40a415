"""Published weekly runs side by side."""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalytics.config import ReportConfig
from rentalytics.functions.periods import date_lit
from rentalytics.jobs.storage import read_dated, table_exists
from rentalytics.jobs.weekly_run import land_sources, sections, weekly_statistics_run
from rentalytics.sources.tables import Tables

# What the rows of a section are counted by; a section has some of these.
SECTION_KEYS = {"country_name": "string", "business_name": "string", "business_created_at": "timestamp_ntz",
                "location_name": "string", "location_created_at": "timestamp_ntz", "model_name": "string",
                "on_off": "string", "regist_type": "string"}


def _measures(spark: SparkSession, root: str, section: str, run_date: date) -> DataFrame:
    """A published section with one row per counting column."""
    published = read_dated(spark, os.path.join(root, section), "run_date", run_date)
    keys = [(F.col(name) if name in published.columns else F.lit(None).cast(kind)).alias(name)
            for name, kind in SECTION_KEYS.items()]
    counts = [F.struct(F.lit(name).alias("measure"), F.col(name).alias("value"))
              for name, kind in published.dtypes if kind == "bigint"]
    return (published.select("run_date", F.lit(section).alias("section"), *keys, F.explode(F.array(*counts)).alias("m"))
            .select("run_date", "section", "m.measure", *SECTION_KEYS, "m.value"))


def weekly_statistics_trend(spark: SparkSession, source: Tables, root: str, cfg: ReportConfig,
                            run_dates: Iterable[date]) -> DataFrame:
    """Every count of the weekly runs of ``run_dates`` with its change since the run before.

    Runs already published under ``root`` are read as they are; missing ones
    are published first, all from one extract of the sources.  A count that a
    run lacks is 0 there.
    """
    dates = sorted(set(run_dates))
    # The manifest is written last, so it tells a finished run.
    missing = [day for day in dates if not table_exists(
        spark, os.path.join(root, f"manifest_{cfg.profile}", f"run_date={day.isoformat()}"))]
    if missing:
        landed = land_sources(spark, source, root, missing[-1])
        for day in missing:
            weekly_statistics_run(spark, landed, root, replace(cfg, as_of=day, run_date=day), land=False)
    rows = reduce(DataFrame.unionByName, [_measures(spark, root, name, day)
                                          for day in dates for _, name, _ in sections(cfg)])
    values = [F.coalesce(F.sum(F.when(F.col("run_date") == date_lit(day), F.col("value"))), F.lit(0)) for day in dates]
    before = [F.lit(None).cast("long"), *[F.col("values")[i] for i in range(len(dates) - 1)]]
    runs = F.array(*[F.struct(date_lit(day).alias("run_date"), F.col("values")[i].alias("value"),
                              before[i].alias("previous_value")) for i, day in enumerate(dates)])
    return (rows.groupBy("section", "measure", *SECTION_KEYS).agg(F.array(*values).alias("values"))
            .select("section", "measure", *SECTION_KEYS, F.explode(runs).alias("run"))
            .select("run.run_date", "section", "measure", *SECTION_KEYS, "run.value", "run.previous_value",
                    (F.col("run.value") - F.col("run.previous_value")).alias("change")))
