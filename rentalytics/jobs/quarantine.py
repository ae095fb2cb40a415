"""Splitting reservation revisions into a validated and a quarantine table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalytics.plans.quality import reservation_rule_checks
from rentalytics.session import checkpoint_dir


#: What the rules look at.
CHECKED = ["id", "reservation_id", "group_id", "reservation_status", "reservation_start_time", "reservation_end_time"]


def quarantine_run(spark: SparkSession, reservations: DataFrame, business: DataFrame, root: str) -> DataFrame:
    """Write ``validated`` (rule-abiding rows, once each) and ``quarantine`` (one row per
    broken rule, with the row's values) under ``root``; rerunning rewrites both the same way.

    Rules are checked on narrow rows.  Whole rows, with their notes, are only read
    to be written: those of bad ids to one table, the others to the other.
    Repeated rows break a rule themselves, so no others have copies to drop.
    """
    checkpoint_dir(spark)
    bad = (reservation_rule_checks(reservations.select(*CHECKED), business).filter(F.size("rules") > 0)
           .select("id", "rules").checkpoint(eager=True))
    (reservations.join(bad, "id", "left_anti").select(*reservations.columns)
     .write.mode("overwrite").parquet(os.path.join(root, "reservations_validated")))
    (reservations.join(bad, "id").dropDuplicates(["id"]).select(*reservations.columns, F.explode("rules").alias("rule"))
     .write.mode("overwrite").parquet(os.path.join(root, "reservations_quarantine")))
    return spark.read.parquet(os.path.join(root, "reservations_quarantine")).select("id", "reservation_id", "rule")
