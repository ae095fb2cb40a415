"""Landing source extracts as typed, dated snapshots.

A run reads every source once into a snapshot partition and computes all of
its reports from the snapshot, so the reports of one run see one consistent
state of the sources even if the sources change while the run is going.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rentalytics.jobs.storage import read_dated, run_concurrently, write_dated
from rentalytics.sources.jdbc import project_to_schema
from rentalytics.sources.tables import Tables


def land_table(spark: SparkSession, df: DataFrame, name: str, root: str, snapshot_date: date,
               columns: list[str] | None = None) -> DataFrame:
    """Write one source table as the ``snapshot_date`` partition of ``<root>/<name>``.

    Values are written unchanged under the declared schema (or only
    ``columns`` of it); a rerun for the same date replaces only that
    partition.  Returns the landed partition.
    """
    path = os.path.join(root, name)
    typed = project_to_schema(df, name)
    if columns is not None:
        typed = typed.select(*columns)
    write_dated(typed, path, "snapshot_date", snapshot_date)
    return read_dated(spark, path, "snapshot_date", snapshot_date)


def land_tables(spark: SparkSession, source: Tables, names: list[str], root: str, snapshot_date: date,
                columns: dict[str, list[str]] | None = None, parallelism: int = 4) -> Tables:
    """Land every table in ``names`` and return a ``Tables`` reading the snapshot.

    ``columns`` limits a table to the columns a run reads.  The tables are
    written as concurrent Spark jobs (``parallelism`` at a time), since they
    are independent and small tables would otherwise leave the cluster idle.
    """
    def land(name):
        cols = (columns or {}).get(name)
        return name, land_table(spark, source[name], name, root, snapshot_date, cols).drop("snapshot_date")

    return Tables(spark, None, dict(run_concurrently([lambda n=n: land(n) for n in names], parallelism)))


def reservations_snapshot_landing(spark: SparkSession, reservations: DataFrame, root: str,
                                  snapshot_date: date) -> DataFrame:
    """Land the reservations source; the result carries ``snapshot_date`` on every row."""
    return land_table(spark, reservations, "reservations", root, snapshot_date)
