"""The registered fleet: dealer group, site, vehicle and model rows.

The fleet relation starts from live dealer groups, attaches their non-excluded
sites (or nothing), then the vehicles registered to the group at that site; a
vehicle without a station matches a group that has no site.  Models resolve
through every catalogue row of the vehicle's model id and the standard rows of
its standard id (null matching null).  Distinct rows keep the vehicle row's
identity, so only catalogue repeats with equal names collapse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalytics.config import ReportConfig
from rentalytics.operators.relational import live, name_kept
from rentalytics.plans.bookings import plan_vehicles
from rentalytics.sources.tables import Tables

FLEET_COLUMNS = ["business_id", "business_name", "business_created_at", "location_id", "location_name",
                 "location_created_at", "vehicle_row_id", "variant_name", "standard_model_id",
                 "model_name", "country_name"]


def fleet_relation(t: Tables, cfg: ReportConfig) -> DataFrame:
    cached = t.derived.get(("fleet_relation", cfg))
    if cached is not None:
        return cached
    groups = live(t.business).select(
        F.col("id").alias("business_id"), F.col("name").alias("business_name"),
        F.col("created_at").alias("business_created_at"), "country_id")
    sites = (t.locations.filter(name_kept(F.col("name"), cfg.excluded_sites))
             .select(F.col("id").alias("location_id"), F.col("name").alias("location_name"),
                     F.col("created_at").alias("location_created_at"),
                     F.col("deleted_at").alias("location_deleted_at"),
                     F.col("business_id").alias("site_business_id")))
    dealer_sites = groups.join(sites, groups["business_id"] == sites["site_business_id"], "left")
    veh = live(t.vehicles).select(F.col("id").alias("vehicle_row_id"), F.col("group_id"),
                                  F.col("station_id"), F.col("model_id"))
    fleet = dealer_sites.join(
        veh, (dealer_sites["business_id"] == veh["group_id"])
        & veh["station_id"].eqNullSafe(dealer_sites["location_id"]), "inner")
    vm = t.vehicle_models
    catalogue = vm.select(F.col("vehicle_model_id").alias("model_id"),
                          F.col("vehicle_model_name").alias("variant_name"), "standard_model_id")
    standards = vm.filter(F.col("is_standard") == 1).select(
        F.col("standard_model_id").alias("std_id"), F.col("vehicle_model_name").alias("model_name"))
    models = catalogue.join(F.broadcast(standards),
                            catalogue["standard_model_id"].eqNullSafe(standards["std_id"]), "inner")
    country = t.country.select(F.col("id").alias("country_id"), "country_name")
    return (fleet.filter(F.col("location_id").isNull() | F.col("location_deleted_at").isNull())
            .join(F.broadcast(models), "model_id", "inner")
            .join(F.broadcast(country), "country_id", "inner")
            .select(*FLEET_COLUMNS)
            .distinct())


def fleet_by_country_model(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Fleet rows per country and standard model; null keys left out."""
    return (fleet_relation(t, cfg)
            .filter(F.col("country_name").isNotNull() & F.col("model_name").isNotNull())
            .groupBy("country_name", "model_name").agg(F.count(F.lit(1)).alias("vehicle_count")))


DEALER_KEYS = ["country_name", "business_name", "business_created_at", "location_name", "location_created_at"]


def fleet_by_dealer(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Fleet rows per dealer group and dealership; rows with a null key are left out."""
    rel = fleet_relation(t, cfg)
    for k in DEALER_KEYS:
        rel = rel.filter(F.col(k).isNotNull())
    return rel.groupBy(*DEALER_KEYS).agg(F.count(F.lit(1)).alias("vehicle_count"))


def vehicles_without_plan(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Live vehicle rows whose vehicle has no live assignment to a live plan."""
    planned = plan_vehicles(t).select("vehicle_id")
    names = t.locations.select(F.col("id").alias("station_id"), F.col("name").alias("station_name"))
    return (live(t.vehicles)
            .join(planned, "vehicle_id", "left_anti")
            .join(names, "station_id", "left")
            .select("id", "vehicle_id", "group_id", "station_id", "station_name"))


def location_name_inventory(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Site names the weekly run keeps after the exclusion list, with counts."""
    return (t.locations.filter(name_kept(F.col("name"), cfg.excluded_sites))
            .groupBy("name")
            .agg(F.count(F.lit(1)).alias("sites"),
                 F.count(F.when(F.col("deleted_at").isNull(), 1)).alias("live_sites")))


ROLLUP_LEVELS = {
    "total": [],
    "country": ["country_name"],
    "country_model": ["country_name", "model_name"],
    "dealer_group": ["country_name", "business_id"],
    "dealership": ["country_name", "business_id", "location_id"],
}


def fleet_rollup(t: Tables, cfg: ReportConfig) -> DataFrame:
    """The fleet counted at every level of ``ROLLUP_LEVELS`` in one aggregation.

    Rows are first counted per dealership, model and vehicle, so the levels are
    built from one row for each.  Columns that a level does not name are null; a
    null ``location_id`` at level ``dealership`` stands for vehicles without a site.
    """
    keys = ["country_name", "model_name", "business_id", "location_id"]
    names = ["business_name", "location_name"]
    vehicles = fleet_relation(t, cfg).groupBy(*keys, *names, "vehicle_row_id").agg(F.count(F.lit(1)).alias("n"))
    # An empty fleet still has a total: one row without a vehicle adds nothing elsewhere.
    nothing = t.spark.range(1).select(*[F.lit(None).cast(kind).alias(name) for name, kind in vehicles.dtypes if name != "n"],
                                      F.lit(0).cast("long").alias("n"))
    levels = F.grouping_id(*[F.col(name) for name in keys])
    numbers = {sum(1 << (len(keys) - 1 - i) for i, key in enumerate(keys) if key not in level): name
               for name, level in ROLLUP_LEVELS.items()}
    title = F.coalesce(*[F.when(F.col("_level") == number, F.lit(name)) for number, name in numbers.items()])
    counted = (vehicles.unionByName(nothing)
               .groupingSets([[F.col(c) for c in level] for level in ROLLUP_LEVELS.values()], *[F.col(c) for c in keys])
               .agg(levels.alias("_level"), *[F.max(name).alias(name) for name in names],
                    F.sum("n").alias("vehicle_count"), F.count_distinct("vehicle_row_id").alias("distinct_vehicles"))
               .withColumn("level", title))
    shown = {"business_name": ["dealer_group", "dealership"], "location_name": ["dealership"]}
    return (counted.filter((F.col("vehicle_count") > 0) | (F.col("level") == "total"))
            .select("level", *keys, *[F.when(F.col("level").isin(*at), F.col(name)).alias(name) for name, at in shown.items()],
                    "vehicle_count", "distinct_vehicles"))
