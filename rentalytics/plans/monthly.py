"""Monthly fleet size, available and reserved time for the previous calendar month.

The month is a closed range from the first day 00:00:00 to the last day
23:59:59.  Available time counts each vehicle from its registration or the
month start to the month end; reserved time clips each live, not-cancelled
revision to the month.  Per-dealer and per-country splits aggregate by
``group_id`` first and only then join the small dealer and country tables, so
the hot dealer group is combined map-side and never shuffled row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentalytics.config import NOT_RESERVED_STATUSES, ReportConfig
from rentalytics.functions.durations import clipped, overlaps, whole_minutes
from rentalytics.functions.periods import date_lit, month_start, previous_month, ts_lit
from rentalytics.operators.numbering import number_rows
from rentalytics.operators.relational import live, name_kept, safe_ratio, sum_or_zero
from rentalytics.plans.history import current_state_with_deleted_at, holding_bookings
from rentalytics.sources.tables import Tables


def monthly_fleet_rows(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Live vehicles at live, non-excluded sites, registered from the floor to month end."""
    month = previous_month(cfg.as_of)
    sites = (live(t.locations).filter(name_kept(F.col("name"), cfg.excluded_sites))
             .select(F.col("id").alias("station_id")))
    lo, hi = ts_lit(month.start), ts_lit(month.end)
    return (live(t.vehicles)
            .filter(F.col("created_at").between(ts_lit(cfg.fleet_floor), hi))
            .join(sites, "station_id", "left_semi")
            .select("id", "vehicle_id", "group_id", "model_id", "created_at",
                    whole_minutes(F.greatest(F.col("created_at"), lo), hi).alias("minutes")))


def monthly_fleet_plan_rows(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Counted vehicles paired with each of their live plan assignments (plans unchecked)."""
    assignments = live(t.chargevehicle).select("vehicle_id")
    return monthly_fleet_rows(t, cfg).join(assignments, "vehicle_id", "inner")


def monthly_reserved_rows(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Live, not-cancelled, valid revisions overlapping the month, with clipped minutes."""
    month = previous_month(cfg.as_of)
    lo, hi = ts_lit(month.start), ts_lit(month.end)
    start, end = F.col("reservation_start_time"), F.col("reservation_end_time")
    status = F.col("reservation_status")
    s, e = clipped(start, end, lo, hi)
    return (t.reservations
            .filter(F.col("deleted_at").isNull() & status.isNotNull()
                    & ~status.isin(list(NOT_RESERVED_STATUSES))
                    & start.isNotNull() & end.isNotNull() & (end >= start) & overlaps(start, end, lo, hi))
            .select("id", "reservation_id", "group_id", whole_minutes(s, e).alias("minutes")))


def monthly_fleet_size(t: Tables, cfg: ReportConfig) -> DataFrame:
    return monthly_fleet_rows(t, cfg).agg(F.count(F.lit(1)).alias("vehicle_count"))


def monthly_fleet_size_with_plan(t: Tables, cfg: ReportConfig) -> DataFrame:
    return monthly_fleet_plan_rows(t, cfg).agg(F.count(F.lit(1)).alias("vehicle_count"))


def monthly_available_minutes(t: Tables, cfg: ReportConfig) -> DataFrame:
    return monthly_fleet_rows(t, cfg).agg(sum_or_zero(F.col("minutes"), "available_minutes"))


def monthly_reserved_minutes(t: Tables, cfg: ReportConfig) -> DataFrame:
    return monthly_reserved_rows(t, cfg).agg(sum_or_zero(F.col("minutes"), "reserved_minutes"))


def _monthly_totals(t: Tables, cfg: ReportConfig) -> DataFrame:
    """All four monthly figures in one aggregate over a union of tagged rows."""
    zero = F.lit(0).cast("long")
    fleet = monthly_fleet_rows(t, cfg).select(F.lit(1).cast("long").alias("vc"), zero.alias("vcp"),
                                              F.col("minutes").cast("long").alias("am"), zero.alias("rm"))
    plans = monthly_fleet_plan_rows(t, cfg).select(zero.alias("vc"), F.lit(1).cast("long").alias("vcp"),
                                                   zero.alias("am"), zero.alias("rm"))
    reserved = monthly_reserved_rows(t, cfg).select(zero.alias("vc"), zero.alias("vcp"), zero.alias("am"),
                                                    F.col("minutes").cast("long").alias("rm"))
    return fleet.unionByName(plans).unionByName(reserved).agg(
        sum_or_zero(F.col("vc"), "vehicle_count"), sum_or_zero(F.col("vcp"), "vehicle_count_with_plan"),
        sum_or_zero(F.col("am"), "available_minutes"), sum_or_zero(F.col("rm"), "reserved_minutes"))


def monthly_fleet_summary(t: Tables, cfg: ReportConfig) -> DataFrame:
    """The monthly run's one row: month bounds and the four figures."""
    month = previous_month(cfg.as_of)
    return _monthly_totals(t, cfg).select(
        ts_lit(month.start).alias("month_start"), ts_lit(month.end).alias("month_end"),
        "vehicle_count", "vehicle_count_with_plan", "available_minutes", "reserved_minutes")


def monthly_fleet_by_profile(t: Tables, default: ReportConfig, regional: ReportConfig) -> DataFrame:
    """The month's fleet and reserved minutes of both sources, a row each.

    The default row counts vehicles, the regional one pairs of vehicle and live
    plan assignment, each under its own excluded sites.  Reserved minutes
    depend on neither and are the same in both rows.
    """
    month = previous_month(default.as_of)
    vehicles, minutes = F.count(F.lit(1)).alias("vehicle_count"), sum_or_zero(F.col("minutes"), "available_minutes")
    none = F.lit(0).cast("long")
    fleets = [rows.agg(vehicles, minutes).select(F.lit(name).alias("profile"), "*", none.alias("reserved_minutes"))
              for name, rows in (("default", monthly_fleet_rows(t, default)),
                                 ("regional", monthly_fleet_plan_rows(t, regional)))]
    reserved = (monthly_reserved_rows(t, default).agg(sum_or_zero(F.col("minutes"), "reserved_minutes"))
                .select(F.explode(F.array(F.lit("default"), F.lit("regional"))).alias("profile"),
                        none.alias("vehicle_count"), none.alias("available_minutes"), "reserved_minutes"))
    return (fleets[0].unionByName(fleets[1]).unionByName(reserved).groupBy("profile")
            .agg(*[F.sum(c).alias(c) for c in ("vehicle_count", "available_minutes", "reserved_minutes")])
            .select("profile", ts_lit(month.start).alias("month_start"), ts_lit(month.end).alias("month_end"),
                    "vehicle_count", "available_minutes", "reserved_minutes"))


def vehicle_idle_periods(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Stretches of the month in which a fleet vehicle stood without a booking, each as long as possible.

    A vehicle is available from its first registration, or the month's start,
    to the month's end.  Bookings in their current state hold all vehicles
    assigned to them.  Only bookings that touch the month are lined up per vehicle.
    """
    month = previous_month(cfg.as_of)
    lo, hi = ts_lit(month.start), ts_lit(month.end)
    fleet = (monthly_fleet_rows(t, cfg).groupBy("vehicle_id").agg(F.greatest(F.min("created_at"), lo).alias("_from")))
    start, end = F.col("reservation_start_time"), F.col("reservation_end_time")
    held = (holding_bookings(t.reservations).filter((start < hi) & (end > lo))
            .join(live(t.rental_vehicles).select("reservation_id", "vehicle_id"), "reservation_id")
            .select("vehicle_id", start.alias("_start"), end.alias("_end")).distinct())
    # The month's end closes the last stretch like one more booking.
    lined = (held.unionByName(fleet.select("vehicle_id", hi.alias("_start"), hi.alias("_end")))
             .join(fleet, "vehicle_id"))
    earlier = (Window.partitionBy("vehicle_id").orderBy("_start", "_end")
               .rowsBetween(Window.unboundedPreceding, -1))
    free = F.greatest(F.max("_end").over(earlier), F.col("_from"))
    return (lined.withColumn("idle_from", free).filter(F.col("idle_from") < F.col("_start"))
            .select("vehicle_id", "idle_from", F.col("_start").alias("idle_to"),
                    whole_minutes(F.col("idle_from"), F.col("_start")).alias("idle_minutes")))


def monthly_fleet_utilisation(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Reserved over available minutes; may exceed 1 (reservations are not tied to the fleet)."""
    totals = _monthly_totals(t, cfg)
    return totals.select("available_minutes", "reserved_minutes",
                         safe_ratio(F.col("reserved_minutes"), F.col("available_minutes")).alias("utilisation"))


def country_of_group(t: Tables) -> DataFrame:
    """``group_id -> country_name`` over all dealer groups, deleted ones included."""
    country = t.country.select(F.col("id").alias("country_id"), "country_name")
    return (t.business.select(F.col("id").alias("group_id"), "country_id")
            .join(F.broadcast(country), "country_id", "left").select("group_id", "country_name"))


def monthly_utilisation_by_country(t: Tables, cfg: ReportConfig) -> DataFrame:
    zero = F.lit(0).cast("long")
    avail = (monthly_fleet_rows(t, cfg).groupBy("group_id")
             .agg(F.sum("minutes").cast("long").alias("am")).withColumn("rm", zero))
    reserved = (monthly_reserved_rows(t, cfg).groupBy("group_id")
                .agg(F.sum("minutes").cast("long").alias("rm")).withColumn("am", zero))
    per_group = avail.unionByName(reserved)
    return (per_group.join(country_of_group(t), "group_id", "left")
            .groupBy("country_name")
            .agg(F.sum("am").cast("long").alias("available_minutes"),
                 F.sum("rm").cast("long").alias("reserved_minutes"))
            .withColumn("utilisation", safe_ratio(F.col("reserved_minutes"), F.col("available_minutes"))))


def monthly_reserved_minutes_by_dealer(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Reserved minutes per dealer group, ranked 1..n (ties by group id, null last)."""
    names = t.business.select(F.col("id").alias("group_id"), F.col("name").alias("business_name"))
    per_group = (monthly_reserved_rows(t, cfg).groupBy("group_id")
                 .agg(F.sum("minutes").cast("long").alias("reserved_minutes"))
                 .join(names, "group_id", "left"))
    ranked = number_rows(per_group, [F.col("reserved_minutes").desc(), F.col("group_id").asc_nulls_last()],
                         name="rank")
    return ranked.select("group_id", "business_name", "reserved_minutes", F.col("rank").cast("int"))


def daily_active_rentals(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Bookings whose current state is active on each day of the month, every day present.

    Each booking adds +1 on its first active day in the month and -1 after its
    last, so the work per booking is constant; the daily counts are a running
    sum over the month's days (at most 31 rows).  A day ends at 23:59:59, so a
    start within its last second counts from the next day on.
    """
    month = previous_month(cfg.as_of)
    first_day, last_day = date_lit(month.start.date()), date_lit(month.end.date())
    state = current_state_with_deleted_at(t.reservations)
    start, end = F.col("reservation_start_time"), F.col("reservation_end_time")
    active = (state.filter(F.col("deleted_at").isNull()
                           & F.col("reservation_status").isin(list(cfg.bookable_statuses))
                           & start.isNotNull() & end.isNotNull() & (end >= start))
              .select(F.greatest(F.to_date(start + F.expr("INTERVAL '0.999999' SECOND")), first_day).alias("a"),
                      F.least(F.to_date(end), last_day).alias("b"))
              .filter(F.col("a") <= F.col("b")))
    deltas = (active.select(F.col("a").alias("day"), F.lit(1).alias("delta"))
              .unionByName(active.select(F.date_add("b", 1).alias("day"), F.lit(-1).alias("delta")))
              .groupBy("day").agg(F.sum("delta").alias("delta")))
    days = (t.spark.range(1).select(F.explode(F.sequence(first_day, last_day)).alias("day")))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (days.join(F.broadcast(deltas.filter(F.col("day") <= last_day)), "day", "left")
            .withColumn("active_bookings",
                        F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(running).cast("long"))
            .select("day", "active_bookings"))


def fleet_growth_by_month(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Vehicles registered per month and country, running total and live count at month end.

    A row is live at the end of month M when it was created by then and not
    deleted by M's last second.  Each row contributes +1 live at its creation
    month and -1 at the month its deletion takes effect, so the per-country
    month grid only carries sums.
    """
    created = month_start(F.col("created_at"))
    # A deletion in the month's final fractional second still leaves the row live at that month's end.
    deleted = month_start(F.col("deleted_at") + F.expr("INTERVAL 999999 MICROSECONDS"))
    ended = F.when(F.col("deleted_at").isNotNull(), F.greatest(created, deleted))
    months = (t.vehicles.groupBy("group_id", created.alias("created"), ended.alias("ended"))
              .agg(F.count(F.lit(1)).alias("n"))
              .join(country_of_group(t), "group_id", "left"))
    events = (months.select("country_name", F.col("created").alias("month"), F.col("n").alias("reg"),
                            F.col("n").alias("live"))
              .unionByName(months.filter(F.col("ended").isNotNull())
                           .select("country_name", F.col("ended").alias("month"), F.lit(0).cast("long").alias("reg"),
                                   (-F.col("n")).alias("live")))
              .groupBy("country_name", "month")
              .agg(F.sum("reg").alias("reg"), F.sum("live").alias("live")))
    spans = (months.groupBy("country_name")
             .agg(F.min("created").alias("first_month"), F.max("created").alias("last_month"))
             .withColumn("last_month", F.max("last_month").over(Window.partitionBy(F.lit(1)))))
    grid = spans.select("country_name", F.explode(
        F.sequence("first_month", "last_month", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    running = Window.partitionBy("country_name").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    joined = (grid.join(events, grid["country_name"].eqNullSafe(events["country_name"])
                        & (grid["month"] == events["month"]), "left")
              .select(grid["country_name"], grid["month"], "reg", "live"))
    # The grid ends at the last creation month; later deletions do not show.
    return (joined
            .withColumn("registered", F.coalesce(F.col("reg"), F.lit(0)).cast("long"))
            .withColumn("cumulative", F.sum("registered").over(running).cast("long"))
            .withColumn("live_at_end", F.sum(F.coalesce(F.col("live"), F.lit(0))).over(running).cast("long"))
            .select("country_name", "month", "registered", "cumulative", "live_at_end"))
