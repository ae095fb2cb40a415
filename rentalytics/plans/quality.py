"""Data-quality audits of the source tables: validation rules, orphan references,
exact duplicates, status spellings and the booking relation's join stages.

Audits count with aggregates over keys rather than materialising joins: an
orphan check joins the distinct child references to the distinct parent keys,
and the join-stage audit multiplies per-key fan-out weights instead of
building the fanned-out rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalytics.config import CANONICAL_STATUSES, ReportConfig
from rentalytics.functions.periods import previous_week, ts_lit
from rentalytics.operators.relational import live, name_kept
from rentalytics.plans.bookings import plan_vehicles
from rentalytics.sources.tables import Tables

QUARANTINE_RULES = ["bad_status", "null_end", "end_before_start", "null_group", "unknown_group", "repeated_row"]


def own_rule_checks(reservations: DataFrame, business: DataFrame) -> DataFrame:
    """Every reservation row with the array of ``rules`` that its own values break.

    The ids of the dealer groups are sent to all tasks, so the rows stay where they are.
    """
    known = business.select(F.col("id").alias("_known_group")).distinct()
    status, start, end, group = (F.col("reservation_status"), F.col("reservation_start_time"),
                                 F.col("reservation_end_time"), F.col("group_id"))
    rules = F.array_compact(F.array(
        F.when(F.coalesce(~status.isin(list(CANONICAL_STATUSES)), F.lit(True)), F.lit("bad_status")),
        F.when(end.isNull(), F.lit("null_end")),
        F.when(end < start, F.lit("end_before_start")),
        F.when(group.isNull(), F.lit("null_group")),
        F.when(group.isNotNull() & F.col("_known_group").isNull(), F.lit("unknown_group")),
    ))
    return (reservations.join(F.broadcast(known), reservations["group_id"] == known["_known_group"], "left")
            .select(*reservations.columns, rules.alias("rules")))


def with_repeats(rules: Column, copies: Column) -> Column:
    """``rules`` and, for a row with several ``copies``, ``repeated_row``."""
    return F.concat(rules, F.when(copies > 1, F.array(F.lit("repeated_row")))
                    .otherwise(F.array().cast("array<string>")))


def reservation_rule_checks(reservations: DataFrame, business: DataFrame) -> DataFrame:
    """Distinct reservation rows with ``copies`` and the array of rules each breaks.

    Rows equal in ``id`` are copies.  Copies are counted on the ids alone, so
    that only repeated rows, few as a rule, are compared with their notes.
    """
    copies = reservations.groupBy("id").agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    single = reservations.join(copies, "id", "left_anti").withColumn("copies", F.lit(1).cast("long"))
    repeated = reservations.join(copies, "id", "left_semi").dropDuplicates(["id"]).join(copies, "id")
    return (own_rule_checks(single.unionByName(repeated), business)
            .withColumn("rules", with_repeats(F.col("rules"), F.col("copies"))))


def reservation_quarantine(reservations: DataFrame, business: DataFrame) -> DataFrame:
    """One row per distinct reservation row and rule it breaks."""
    return (reservation_rule_checks(reservations, business)
            .select("id", "reservation_id", F.explode("rules").alias("rule")))


def orphan_reference_audit(t: Tables) -> DataFrame:
    """Child rows, null references and references to no parent, per relationship."""
    relationships = [
        ("rental_vehicles", "reservation_id", "reservations", "reservation_id"),
        ("reservation_short", "reservation_id", "reservations", "reservation_id"),
        ("payment", "reservation_id", "reservations", "reservation_id"),
        ("rental_vehicles", "vehicle_id", "vehicles", "vehicle_id"),
        ("chargevehicle", "vehicle_id", "vehicles", "vehicle_id"),
        ("rental_vehicles", "pickup_station_id", "locations", "id"),
        ("vehicles", "station_id", "locations", "id"),
        ("reservations", "group_id", "business", "id"),
        ("vehicles", "group_id", "business", "id"),
        ("locations", "business_id", "business", "id"),
        ("vehicles", "model_id", "vehicle_models", "vehicle_model_id"),
        ("chargevehicle", "charge_id", "charge", "id"),
        ("business", "country_id", "country", "id"),
    ]
    parts = []
    for child, col, parent, key in relationships:
        refs = t[child].groupBy(F.col(col).alias("ref")).agg(F.count(F.lit(1)).alias("n"))
        keys = t[parent].select(F.col(key).alias("ref")).distinct().withColumn("_found", F.lit(True))
        parts.append(refs.join(keys, "ref", "left").agg(
            F.lit(f"{child}.{col}").alias("relationship"),
            F.sum("n").cast("long").alias("child_rows"),
            F.coalesce(F.sum(F.when(F.col("ref").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_refs"),
            F.coalesce(F.sum(F.when(F.col("ref").isNotNull() & F.col("_found").isNull(), F.col("n"))),
                       F.lit(0)).cast("long").alias("orphan_rows")))
    return reduce(DataFrame.unionByName, parts).withColumn(
        "child_rows", F.coalesce(F.col("child_rows"), F.lit(0)).cast("long"))


AUDITED_TABLES = ["reservations", "rental_vehicles", "reservation_short", "payment", "vehicles",
                  "vehicle_models", "chargevehicle", "charge", "business", "locations", "country", "issues"]


def exact_duplicate_rows(t: Tables) -> DataFrame:
    """Rows, distinct rows (all columns, null equal to null) and repeats per table.

    Rows are counted by a 64-bit hash of all columns first.  A hash that occurs
    once is a distinct row; only rows that share theirs are compared in full.
    """
    parts = []
    for name in AUDITED_TABLES:
        df = t[name]
        row_hash = F.xxhash64(*df.columns)
        per_hash = df.groupBy(row_hash.alias("_hash")).agg(F.count(F.lit(1)).alias("n"))
        shared = (df.withColumn("_hash", row_hash).join(per_hash.filter("n > 1").select("_hash"), "_hash", "left_semi")
                  .select(*df.columns).distinct())
        counts = (per_hash.select("n", F.when(F.col("n") == 1, 1).otherwise(0).alias("d"))
                  .unionByName(shared.select(F.lit(0).cast("long").alias("n"), F.lit(1).alias("d"))))
        parts.append(counts.agg(F.lit(name).alias("table_name"),
                                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
                                F.coalesce(F.sum("d"), F.lit(0)).cast("long").alias("distinct_rows")))
    return (reduce(DataFrame.unionByName, parts)
            .withColumn("repeated", F.col("rows") - F.col("distinct_rows")))


def status_value_inventory(t: Tables) -> DataFrame:
    """Every status spelling in the revision and short-record tables, with counts."""
    both = (t.reservations.select(F.lit("reservations").alias("table_name"), F.col("reservation_status").alias("status"))
            .unionByName(t.reservation_short.select(F.lit("reservation_short").alias("table_name"),
                                                    F.col("reservation_status").alias("status"))))
    return (both.groupBy("table_name", "status").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("canonical", F.coalesce(F.col("status").isin(list(CANONICAL_STATUSES)), F.lit(False))))


def latest_model_variants(t: Tables) -> DataFrame:
    """Latest row of each variant identity (null created_at counts as latest)."""
    keys = ["vehicle_model_id", "standard_model_id", "vehicle_model_name"]
    order = F.struct(F.col("created_at").isNull(), F.col("created_at"))
    return (t.vehicle_models.filter(F.col("is_standard") == 0)
            .groupBy(*keys)
            .agg(F.max_by(F.struct("created_at", "deleted_at"), order).alias("row"))
            .select(*keys, "row.created_at", "row.deleted_at"))


def standard_model_resolution(t: Tables) -> DataFrame:
    """Each distinct variant with every standard row of its standard id (null matching null)."""
    vm = t.vehicle_models
    variants = (vm.filter(F.col("is_standard") == 0)
                .select("vehicle_model_id", "standard_model_id", F.col("vehicle_model_name").alias("variant_name"))
                .distinct())
    standards = vm.filter(F.col("is_standard") == 1).select(
        F.col("standard_model_id").alias("std_id"), F.col("vehicle_model_name").alias("standard_name"))
    return (variants.join(F.broadcast(standards), variants["standard_model_id"].eqNullSafe(standards["std_id"]))
            .select("vehicle_model_id", "standard_model_id", "variant_name", "standard_name"))


JOIN_STAGES = [
    (1, "reservations"),
    (2, "left join live vehicle assignments"),
    (3, "pickup site rule"),
    (4, "vehicle model pairs"),
    (5, "variant catalogue rows"),
    (6, "standard model rows"),
    (7, "live plan assignments"),
    (8, "first-booked time"),
    (9, "reservation filters"),
]


def join_stage_audit(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Row counts of the booking relation after each join or filter step.

    Fan-out is counted, not built: each vehicle gets the number of rows it
    adds at steps 4-7, each booking sums those over its site-checked
    assignments, and the stage counts are sums of per-booking products.
    """
    week = previous_week(cfg.as_of)
    vm = t.vehicle_models
    n_std = (vm.filter(F.col("is_standard") == 1).groupBy("standard_model_id").agg(F.count(F.lit(1)).alias("n_std")))
    variants = (vm.filter(F.col("is_standard") == 0)
                .select("vehicle_model_id", "standard_model_id", "vehicle_model_name").distinct())
    per_variant = variants.join(F.broadcast(n_std), variants["standard_model_id"].eqNullSafe(n_std["standard_model_id"]),
                                "left").select("vehicle_model_id", F.coalesce(F.col("n_std"), F.lit(0)).alias("n_std"))
    per_model = (per_variant.groupBy(F.col("vehicle_model_id").alias("model_id"))
                 .agg(F.count(F.lit(1)).alias("n_var"), F.sum("n_std").alias("n_var_std")))
    plans = plan_vehicles(t).groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("n_plan"))
    per_vehicle = (t.vehicles.select("vehicle_id", "model_id").distinct()
                   .join(F.broadcast(per_model), "model_id", "left")
                   .groupBy("vehicle_id")
                   .agg(F.count(F.lit(1)).alias("w4"),
                        F.sum(F.coalesce(F.col("n_var"), F.lit(0))).alias("w5"),
                        F.sum(F.coalesce(F.col("n_var_std"), F.lit(0))).alias("w6"))
                   .join(plans, "vehicle_id", "left")
                   .withColumn("w7", F.col("w6") * F.coalesce(F.col("n_plan"), F.lit(0))))
    sites = (t.locations.filter(name_kept(F.col("name"), cfg.excluded_sites))
             .select(F.col("id").alias("pickup_station_id"), F.lit(1).alias("site_ok")))
    rv = live(t.rental_vehicles).select("reservation_id", "vehicle_id", "pickup_station_id")
    per_booking_rv = (rv.join(sites, "pickup_station_id", "left")
                      .join(per_vehicle, "vehicle_id", "left")
                      .groupBy("reservation_id")
                      .agg(F.count(F.lit(1)).alias("n_rv"),
                           *[F.sum(F.when(F.col("site_ok") == 1, F.coalesce(F.col(w), F.lit(0)))).alias(w)
                             for w in ("w4", "w5", "w6", "w7")],
                           F.count(F.when(F.col("site_ok") == 1, 1)).alias("w3")))
    in_range = F.col("created_at").between(ts_lit(cfg.cutover), ts_lit(week.end))
    per_booking_res = (t.reservations.groupBy("reservation_id").agg(
        F.count(F.lit(1)).alias("n_res"),
        F.min(F.when(in_range, F.col("created_at"))).alias("reservated_at"),
        F.count(F.when(F.col("deleted_at").isNull()
                       & F.col("reservation_status").isin(list(cfg.bookable_statuses)), 1)).alias("n_ok")))
    b = per_booking_res.join(per_booking_rv, "reservation_id", "left")
    z = F.lit(0)

    def w(c):
        return F.coalesce(F.col(c), z)

    has_fb = F.col("reservated_at").isNotNull()
    fb_ok = F.col("reservated_at").between(ts_lit(cfg.cutover), ts_lit(week.end))
    totals = b.agg(
        F.sum("n_res").alias("s1"),
        F.sum(F.col("n_res") * F.greatest(w("n_rv"), F.lit(1))).alias("s2"),
        F.sum(F.col("n_res") * w("w3")).alias("s3"),
        F.sum(F.col("n_res") * w("w4")).alias("s4"),
        F.sum(F.col("n_res") * w("w5")).alias("s5"),
        F.sum(F.col("n_res") * w("w6")).alias("s6"),
        F.sum(F.col("n_res") * w("w7")).alias("s7"),
        F.sum(F.when(has_fb, F.col("n_res") * w("w7"))).alias("s8"),
        F.sum(F.when(fb_ok, F.col("n_ok") * w("w7"))).alias("s9"))
    stack = ", ".join(f"{i}, '{name}', CAST(coalesce(s{i}, 0) AS BIGINT)" for i, name in JOIN_STAGES)
    return totals.selectExpr(f"stack({len(JOIN_STAGES)}, {stack}) AS (step, stage, rows)")
