"""The weekly statistics run: land the extracts, compute seven sections, publish.

Sections are published as separate tables partitioned by ``run_date``; the
manifest lists each section with its row count.  The booking relation feeds
three sections and the fleet relation two, so the run writes each once into the
run folder and the sections read it from there (a written table also survives
executor loss, unlike a cache).
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rentalytics.config import ReportConfig
from rentalytics.jobs.landing import land_tables
from rentalytics.jobs.publish import write_report_bundle
from rentalytics.jobs.storage import read_dated, run_concurrently, write_dated
from rentalytics.plans import fleet, payments, weekly
from rentalytics.plans.bookings import booking_facts
from rentalytics.sources.tables import Tables

SOURCE_TABLES = ["reservations", "rental_vehicles", "reservation_short", "payment", "vehicles",
                 "vehicle_models", "charge", "chargevehicle", "business", "locations", "country"]

# Columns the seven sections read; landing only these keeps free-text columns
# (reservation notes run to thousands of characters) out of the weekly copy.
SECTION_COLUMNS = {
    "reservations": ["id", "reservation_id", "group_id", "reservation_status", "reservation_start_time",
                     "reservation_end_time", "created_at", "deleted_at"],
    "rental_vehicles": ["reservation_id", "vehicle_id", "pickup_station_id", "deleted_at"],
    "reservation_short": ["reservation_id", "reservation_regist_type", "deleted_at"],
    "payment": ["id", "reservation_id", "pg_tid", "reservation_count", "deleted_at"],
    "vehicles": ["id", "vehicle_id", "model_id", "group_id", "station_id", "deleted_at"],
    "vehicle_models": ["vehicle_model_id", "standard_model_id", "vehicle_model_name", "is_standard"],
    "charge": ["id", "deleted_at"],
    "chargevehicle": ["vehicle_id", "charge_id", "deleted_at"],
    "business": ["id", "name", "country_id", "created_at", "deleted_at"],
    "locations": ["id", "name", "business_id", "created_at", "deleted_at"],
    "country": ["id", "country_name"],
}


def sections(cfg: ReportConfig):
    """``(position, section name, plan)`` in bundle order for the profile of ``cfg``."""
    suffix = "_regional" if cfg.regional else ""
    return [
        (1, "rental_duration_buckets" + suffix, weekly.rental_duration_buckets),
        (2, "bookings_by_model" + suffix, weekly.bookings_by_model),
        (3, "fleet_by_country_model", fleet.fleet_by_country_model),
        (4, "fleet_by_dealer", fleet.fleet_by_dealer),
        (5, "payment_channel_counts", payments.payment_channel_counts),
        (6, "bookings_by_regist_type" + suffix, weekly.bookings_by_regist_type),
        (7, "weekly_reserved_days", weekly.weekly_reserved_days),
    ]


def land_sources(spark: SparkSession, source: Tables, root: str, snapshot_date: date, parallelism: int = 4) -> Tables:
    """Land the columns of all sources that the sections read, as the extract of ``snapshot_date``."""
    return land_tables(spark, source, SOURCE_TABLES, os.path.join(root, "extracts"), snapshot_date,
                       columns=SECTION_COLUMNS, parallelism=parallelism)


def weekly_statistics_run(spark: SparkSession, source: Tables, root: str, cfg: ReportConfig,
                          parallelism: int = 4, land: bool = True, relation: DataFrame | None = None) -> DataFrame:
    """Run the bundle for ``cfg`` into ``root`` and return its manifest.

    Layout under ``root``: ``extracts/<table>/snapshot_date=...``,
    ``work/<relation>_<profile>/run_date=...``, ``<section>/run_date=...``,
    ``sources_<profile>/run_date=...`` with the rows that every source
    delivered, and ``manifest_<profile>/run_date=...``.

    ``land=False`` skips the copy for sources that are immutable Parquet
    files: each table is listed once when the run starts and every section
    reads that same file set, which is as consistent as a landed copy without
    rewriting the largest tables every week.  Database or mutable sources
    need the landed copy.

    ``relation`` is the booking relation if it is kept up to date elsewhere
    (:class:`~rentalytics.jobs.booking_relation.BookingRelation`); the run then
    does not join the booking history.
    """
    run_date = cfg.report_date
    if land:
        landed = land_sources(spark, source, root, run_date, parallelism)
    else:
        landed = Tables(spark, None, {name: source[name].select(*SECTION_COLUMNS[name]) for name in SOURCE_TABLES})

    def keep(name, plan):
        path = os.path.join(root, "work", f"{name}_{cfg.profile}")
        write_dated(plan(landed, cfg), path, "run_date", run_date)
        return (name, cfg), read_dated(spark, path, "run_date", run_date).drop("run_date")

    def delivered(name):
        # Parquet files know how many rows they have, so no data is read again.
        return name, landed[name].count()

    counts = spark.createDataFrame(run_concurrently([lambda n=n: delivered(n) for n in SOURCE_TABLES], parallelism),
                                   "source string, row_count long")
    write_dated(counts, os.path.join(root, f"sources_{cfg.profile}"), "run_date", run_date)

    shared = {"booking_facts": booking_facts, "fleet_relation": fleet.fleet_relation}
    if relation is not None:
        landed.derived["booking_facts", cfg] = relation
        del shared["booking_facts"]
    landed.derived.update(run_concurrently([lambda n=n, p=p: keep(n, p) for n, p in shared.items()], parallelism))

    published = [(name, plan(landed, cfg)) for _, name, plan in sections(cfg)]
    return write_report_bundle(spark, published, root, run_date, f"manifest_{cfg.profile}", parallelism)


def read_section(spark: SparkSession, root: str, section: str, run_date) -> DataFrame:
    return read_dated(spark, os.path.join(root, section), "run_date", run_date).drop("run_date")
