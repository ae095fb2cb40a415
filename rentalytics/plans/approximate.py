"""Approximate dashboards: distinct counts, duration quantiles and top vehicles.

Distinct vehicles per country use mergeable HyperLogLog sketches: one sketch
per dealer group is built map-side, the small sketch table is joined to the
country dimension and sketches are unioned per country, so the hot dealer
group never ships its rows.  Sketches keep exact coupons while a set is
small, so small groups are counted exactly.  Quantiles use Spark's streaming-quantile
``percentile_approx`` (rank error 1/accuracy).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalytics.config import ReportConfig
from rentalytics.functions.durations import calendar_days
from rentalytics.functions.periods import week_start
from rentalytics.operators.relational import live
from rentalytics.plans.bookings import booking_facts
from rentalytics.plans.monthly import country_of_group
from rentalytics.sources.tables import Tables

# HLL sketch size: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10000


def approx_distinct_vehicles_by_country(t: Tables, cfg: ReportConfig) -> DataFrame:
    per_group = (live(t.vehicles).groupBy("group_id")
                 .agg(F.hll_sketch_agg("vehicle_id", HLL_LG_K).alias("sketch")))
    return (per_group.join(country_of_group(t), "group_id", "left")
            .groupBy("country_name")
            .agg(F.hll_union_agg("sketch", True).alias("sketch"))
            .select("country_name", F.hll_sketch_estimate("sketch").cast("double").alias("approx_vehicles")))


def approx_distinct_bookings_by_week(t: Tables, cfg: ReportConfig) -> DataFrame:
    return (t.reservations
            .groupBy(week_start(F.col("created_at")).alias("week_start"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("reservation_id", HLL_LG_K))
                 .cast("double").alias("approx_bookings")))


def approx_rental_duration_quantiles(t: Tables, cfg: ReportConfig) -> DataFrame:
    d = calendar_days(F.col("reservation_start_time"), F.col("reservation_end_time"))
    values = booking_facts(t, cfg).select(d.alias("d")).filter(F.col("d").isNotNull())
    qs = F.percentile_approx("d", list(QUANTILES), QUANTILE_ACCURACY).alias("qs")
    cols = [F.element_at("qs", i + 1).cast("int").alias(f"q{i}") for i in range(len(QUANTILES))]
    wide = values.agg(qs).select(*cols)
    stack = ", ".join(f"CAST({q} AS DOUBLE), q{i}" for i, q in enumerate(QUANTILES))
    return wide.selectExpr(f"stack({len(QUANTILES)}, {stack}) AS (q, days)")


def approx_top_rented_vehicles(t: Tables, cfg: ReportConfig, k: int = 20) -> DataFrame:
    """The ``k`` vehicles with the most live assignments.

    Counts are combined map-side (one row per vehicle and partition crosses
    the shuffle) and the top ``k`` is taken per partition before a final merge
    of ``k`` rows each.  The counts are exact, which meets any error bound.
    """
    counts = (live(t.rental_vehicles).groupBy("vehicle_id")
              .agg(F.count(F.lit(1)).alias("approx_count")))
    return counts.orderBy(F.col("approx_count").desc(), F.col("vehicle_id").asc()).limit(k)
