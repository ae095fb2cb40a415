"""The booking relation behind the weekly booking statistics.

A bookable row is a live reservation revision with a booking status, whose
booking was first made between the cutover and the end of the reported week,
joined to its vehicle assignment, pickup site, standard model and live rate
plan.  The relation keeps join fan-out on purpose: a booking whose vehicle
has two plans gives two rows, and the weekly counts count rows ("rows" count
mode); ``count_mode="distinct"`` reports count bookings instead.

Plan shape: the dimension side (vehicle -> model -> plan) is built at fleet
scale and joined once to the assignments.  The first-booked time is a partial
aggregate per booking (repeated copies of a revision combine map-side), joined
to the revisions that pass the live/status filter on ``reservation_id``; both
sides and the later join to the assignments share that partitioning, and AQE
splits a booking that holds an outsized share of the rows instead of giving
it to one task, as a window over the booking would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalytics.config import ReportConfig
from rentalytics.functions.periods import previous_week, ts_lit
from rentalytics.operators.relational import live, name_kept
from rentalytics.sources.tables import Tables


def plan_vehicles(t: Tables) -> DataFrame:
    """One ``(vehicle_id, charge_id)`` per live assignment to a live rate plan."""
    plans = live(t.charge).select(F.col("id").alias("charge_id"))
    return (live(t.chargevehicle)
            .join(plans, "charge_id", "left_semi")
            .select("vehicle_id", "charge_id"))


def first_booked(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Least ``created_at`` per booking within ``[cutover, end of reported week]``.

    Every revision takes part, deleted ones and all statuses included.
    """
    week = previous_week(cfg.as_of)
    return (t.reservations
            .filter(F.col("created_at").between(ts_lit(cfg.cutover), ts_lit(week.end)))
            .groupBy("reservation_id")
            .agg(F.min("created_at").alias("reservated_at")))


def bookable_revisions(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Live revisions with a booking status whose booking was first made in range.

    The first-booked time is computed over every revision before this filter.
    """
    week = previous_week(cfg.as_of)
    live_rows = (t.reservations
                 .filter(F.col("deleted_at").isNull()
                         & F.col("reservation_status").isin(list(cfg.bookable_statuses)))
                 .select("id", "reservation_id", "group_id", "reservation_start_time", "reservation_end_time"))
    booked = first_booked(t, cfg).filter(
        F.col("reservated_at").between(ts_lit(cfg.cutover), ts_lit(week.end)))
    return live_rows.join(booked, "reservation_id", "inner")


def kept_sites(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Site ids passing the name rule; deleted sites are kept."""
    return (t.locations.filter(name_kept(F.col("name"), cfg.excluded_sites))
            .select(F.col("id").alias("pickup_station_id")))


def site_assignments(t: Tables, cfg: ReportConfig, distinct: bool = False) -> DataFrame:
    """Live vehicle assignments whose pickup site passes the site rule."""
    rv = live(t.rental_vehicles).select("reservation_id", "vehicle_id", "pickup_station_id")
    if distinct:
        rv = rv.distinct()
    return rv.join(kept_sites(t, cfg), "pickup_station_id", "left_semi")


def standard_models(t: Tables) -> DataFrame:
    """Variant identity -> standard model name, null standard ids matching.

    Each distinct variant ``(vehicle_model_id, standard_model_id, name)`` pairs
    with every standard row of its standard id.  The catalogue is a fixed-size
    table (a few hundred rows), so it is broadcast.
    """
    vm = t.vehicle_models
    variants = (vm.filter(F.col("is_standard") == 0)
                .select("vehicle_model_id", "standard_model_id", "vehicle_model_name").distinct())
    standards = (vm.filter(F.col("is_standard") == 1)
                 .select(F.col("standard_model_id").alias("std_id"),
                         F.col("vehicle_model_name").alias("model_name")))
    return (variants.join(F.broadcast(standards),
                          variants["standard_model_id"].eqNullSafe(standards["std_id"]), "inner")
            .select(F.col("vehicle_model_id").alias("model_id"), "model_name"))


def vehicle_models_of(t: Tables, live_vehicles_only: bool = False) -> DataFrame:
    """``(vehicle_id, model_name)`` through distinct vehicle pairs and the catalogue."""
    veh = live(t.vehicles) if live_vehicles_only else t.vehicles
    pairs = veh.select("vehicle_id", "model_id").distinct()
    return pairs.join(F.broadcast(standard_models(t)), "model_id", "inner").select("vehicle_id", "model_name")


def booking_assignments(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Vehicle assignments with the standard model, once per live plan of the vehicle.

    Under the regional profile, assignments are distinct ``(reservation,
    vehicle, site)`` triples and only live vehicles resolve a model.
    """
    regional = cfg.regional
    vehicles = (vehicle_models_of(t, live_vehicles_only=regional)
                .join(plan_vehicles(t).select("vehicle_id"), "vehicle_id", "inner"))
    return site_assignments(t, cfg, distinct=regional).join(vehicles, "vehicle_id", "inner")


def booking_facts(t: Tables, cfg: ReportConfig) -> DataFrame:
    """The joined booking relation (see module docstring)."""
    cached = t.derived.get(("booking_facts", cfg))
    if cached is not None:
        return cached
    return (bookable_revisions(t, cfg)
            .join(booking_assignments(t, cfg), "reservation_id", "inner")
            .select("id", "reservation_id", "vehicle_id", "pickup_station_id", "model_name",
                    "reservation_start_time", "reservation_end_time", "reservated_at", "group_id"))


def booking_facts_report(t: Tables, cfg: ReportConfig) -> DataFrame:
    """:func:`booking_facts` with its published columns."""
    return booking_facts(t, cfg).drop("group_id")


def duration_relation(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Rows the rental-duration buckets count.

    Default profile: :func:`booking_facts`.  Regional profile: bookable
    revisions times distinct site-checked assignments times live plans, without
    the vehicle and model joins.
    """
    if not cfg.regional:
        return booking_facts(t, cfg)
    assignments = (site_assignments(t, cfg, distinct=True)
                   .join(plan_vehicles(t).select("vehicle_id"), "vehicle_id", "inner"))
    return bookable_revisions(t, cfg).join(assignments, "reservation_id", "inner")
