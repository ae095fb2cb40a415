"""Reports built on the booking and fleet relations: trends, dealer and site views,
lead times, cancellations, one-way rentals and payment shares.

Each per-dealer or per-country view aggregates on the fine key first and then
joins the small dimension, so skewed dealer groups and busy sites are
combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentalytics.config import ReportConfig
from rentalytics.functions.durations import whole_hours
from rentalytics.functions.periods import date_lit, previous_week, ts_lit, week_before, week_start
from rentalytics.operators.relational import live, safe_ratio
from rentalytics.plans.bookings import booking_facts, first_booked, vehicle_models_of
from rentalytics.plans.fleet import fleet_relation
from rentalytics.plans.history import current_state_with_deleted_at
from rentalytics.plans.monthly import country_of_group
from rentalytics.plans.payments import payment_channel_detail
from rentalytics.plans.weekly import regist_type_rows, reserved_day_rows
from rentalytics.sources.tables import Tables


def _between(col, period):
    return col.between(ts_lit(period.start), ts_lit(period.end))


def weekly_bookings_trend(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Bookable rows per week of first booking and standard model, with running totals."""
    weekly = (booking_facts(t, cfg).filter(F.col("model_name").isNotNull())
              .groupBy(week_start(F.col("reservated_at")).alias("week_start"), "model_name")
              .agg(F.count(F.lit(1)).alias("bookings")))
    running = Window.partitionBy("model_name").orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    return weekly.withColumn("cumulative", F.sum("bookings").over(running).cast("long"))


def bookings_week_over_week(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Weekly first bookings per model against the week before."""
    week = previous_week(cfg.as_of)
    monday = week_start(F.col("reservated_at"))
    per_model = (booking_facts(t, cfg).filter(F.col("model_name").isNotNull())
                 .groupBy("model_name")
                 .agg(F.count(F.when(monday == date_lit(week.start.date()), 1)).alias("this_week"),
                      F.count(F.when(monday == date_lit(week_before(week).start.date()), 1)).alias("previous_week")))
    return (per_model.filter((F.col("this_week") != 0) | (F.col("previous_week") != 0))
            .withColumn("change", F.col("this_week") - F.col("previous_week"))
            .withColumn("change_ratio", safe_ratio(F.col("change"), F.col("previous_week"))))


def weekly_bookings_restatement(t: Tables, cfg: ReportConfig) -> DataFrame:
    """First bookings per week as reported on the following Monday, and as known now.

    A booking's rows are reduced to one per week of creation with the earliest
    time any of them reached the extract.  The booking was reported in a week
    if a row of that week had arrived by its end and none of an earlier week
    had; it now belongs to the earliest week of all.
    """
    first, last = week_start(ts_lit(cfg.cutover)), date_lit(previous_week(cfg.as_of).start.date())
    created = week_start(F.col("created_at"))
    arrivals = (t.reservations.filter(F.col("created_at") >= ts_lit(cfg.cutover))
                .groupBy("reservation_id", created.alias("week_start")).agg(F.min("synced_at").alias("arrived")))
    earlier = Window.partitionBy("reservation_id").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    closed = F.date_add("week_start", 7).cast("timestamp_ntz")
    reported = (F.col("arrived") < closed) & F.coalesce(F.col("before") >= closed, F.lit(True))
    judged = (arrivals.withColumn("before", F.min("arrived").over(earlier))
              .withColumn("now", F.count(F.lit(1)).over(earlier) == 0)
              .withColumn("then", F.coalesce(reported, F.lit(False))))
    counts = judged.groupBy("week_start").agg(
        F.count(F.when(F.col("then"), 1)).alias("reported"), F.count(F.when(F.col("now"), 1)).alias("restated"),
        F.count(F.when(F.col("now") & ~F.col("then"), 1)).alias("added"),
        F.count(F.when(F.col("then") & ~F.col("now"), 1)).alias("removed"))
    weeks = t.spark.range(1).select(F.explode(F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    return weeks.join(counts, "week_start", "left").na.fill(0)


def dealer_weekly_scorecard(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Live fleet, week and total bookings and reserved days per live dealer group."""
    week = previous_week(cfg.as_of)
    fleet = (fleet_relation(t, cfg).groupBy("business_id").agg(F.count(F.lit(1)).alias("fleet")))
    bookings = (booking_facts(t, cfg).groupBy(F.col("group_id").alias("business_id"))
                .agg(F.count(F.when(_between(F.col("reservated_at"), week), 1)).alias("week_bookings"),
                     F.count(F.lit(1)).alias("total_bookings")))
    days = (reserved_day_rows(t, cfg).groupBy(F.col("group_id").alias("business_id"))
            .agg(F.sum("days").cast("long").alias("reserved_days")))
    groups = live(t.business).select(F.col("id").alias("business_id"), F.col("name").alias("business_name"))
    out = groups.join(fleet, "business_id", "left").join(bookings, "business_id", "left").join(days, "business_id", "left")
    return out.select("business_id", "business_name",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ("fleet", "week_bookings", "total_bookings", "reserved_days")])


def weekly_reserved_days_by_dealer(t: Tables, cfg: ReportConfig) -> DataFrame:
    names = t.business.select(F.col("id").alias("group_id"), F.col("name").alias("business_name"))
    return (reserved_day_rows(t, cfg).groupBy("group_id").agg(F.sum("days").cast("long").alias("reserved_days"))
            .join(names, "group_id", "left").select("group_id", "business_name", "reserved_days"))


def station_booking_top10(t: Tables, cfg: ReportConfig, k: int = 10) -> DataFrame:
    """The ``k`` pickup sites with the most bookable rows (a top-k: per-partition
    top-k then a merge of ``k`` rows per partition)."""
    week = previous_week(cfg.as_of)
    per_site = (booking_facts(t, cfg).groupBy("pickup_station_id")
                .agg(F.count(F.lit(1)).alias("bookings"),
                     F.count(F.when(_between(F.col("reservated_at"), week), 1)).alias("week_bookings")))
    top = per_site.orderBy(F.col("bookings").desc(), F.col("pickup_station_id").asc()).limit(k)
    names = t.locations.select(F.col("id").alias("pickup_station_id"), F.col("name").alias("location_name"))
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("bookings").desc(), F.col("pickup_station_id").asc())))
    return (ranked.join(names, "pickup_station_id", "left")
            .select("rank", "pickup_station_id", "location_name", "bookings", "week_bookings"))


def regist_type_by_country(t: Tables, cfg: ReportConfig) -> DataFrame:
    per_group = (regist_type_rows(t, cfg).groupBy("group_id", "regist_type")
                 .agg(F.count(F.lit(1)).alias("rows")))
    return (per_group.join(country_of_group(t), "group_id", "left")
            .groupBy("country_name", "regist_type").agg(F.sum("rows").cast("long").alias("rows")))


def cancellation_rate_by_model(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Share of bookings per standard model whose latest revision is ``CANCELED``."""
    state = current_state_with_deleted_at(t.reservations).select("reservation_id", "reservation_status")
    booking_models = (live(t.rental_vehicles).select("reservation_id", "vehicle_id").distinct()
                      .join(vehicle_models_of(t), "vehicle_id", "inner")
                      .select("reservation_id", "model_name").distinct())
    return (booking_models.join(state, "reservation_id", "inner")
            .groupBy("model_name")
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.count(F.when(F.col("reservation_status") == "CANCELED", 1)).alias("cancelled"))
            .withColumn("rate", safe_ratio(F.col("cancelled"), F.col("bookings"))))


LEAD_BUCKETS = ["same_day", "d1_to_d6", "w1_to_w4", "over_4w", "unknown"]


def booking_lead_time_buckets(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Hours from first booking to the rental start of the current state, bucketed."""
    state = current_state_with_deleted_at(t.reservations).select("reservation_id", "reservation_start_time")
    lead = whole_hours(F.col("reservated_at"), F.col("reservation_start_time"))
    rows = first_booked(t, cfg).join(state, "reservation_id", "left").select(lead.alias("lead"))
    lc = F.col("lead")
    counts = rows.agg(
        F.count(F.when(lc < 24, 1)).alias("same_day"),
        F.count(F.when((lc >= 24) & (lc < 168), 1)).alias("d1_to_d6"),
        F.count(F.when((lc >= 168) & (lc < 672), 1)).alias("w1_to_w4"),
        F.count(F.when(lc >= 672, 1)).alias("over_4w"),
        F.count(F.when(lc.isNull(), 1)).alias("unknown"))
    return counts.unpivot([], LEAD_BUCKETS, "bucket", "bookings")


def model_fleet_vs_bookings(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Live fleet per standard model against its first bookings of the week."""
    week = previous_week(cfg.as_of)
    fleet = fleet_relation(t, cfg).groupBy("model_name").agg(F.count(F.lit(1)).alias("fleet"))
    weekly = (booking_facts(t, cfg).filter(F.col("model_name").isNotNull()
                                           & _between(F.col("reservated_at"), week))
              .groupBy("model_name").agg(F.count(F.lit(1)).alias("week_bookings")))
    out = fleet.join(weekly, "model_name", "full_outer")
    return out.select("model_name",
                      F.coalesce(F.col("fleet"), F.lit(0)).cast("long").alias("fleet"),
                      F.coalesce(F.col("week_bookings"), F.lit(0)).cast("long").alias("week_bookings")
                      ).withColumn("bookings_per_vehicle", safe_ratio(F.col("week_bookings"), F.col("fleet")))


def one_way_rental_share(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Share of assignments returned to another site, per pickup site's dealer group."""
    rv = (live(t.rental_vehicles).dropDuplicates(["id"])
          .filter(F.col("pickup_station_id").isNotNull() & F.col("return_station_id").isNotNull()))
    per_site = (rv.groupBy("pickup_station_id")
                .agg(F.count(F.lit(1)).alias("assignments"),
                     F.count(F.when(F.col("return_station_id") != F.col("pickup_station_id"), 1)).alias("one_way")))
    sites = t.locations.select(F.col("id").alias("pickup_station_id"), "business_id")
    return (per_site.join(sites, "pickup_station_id", "left")
            .groupBy("business_id")
            .agg(F.sum("assignments").cast("long").alias("assignments"),
                 F.sum("one_way").cast("long").alias("one_way"))
            .withColumn("share", safe_ratio(F.col("one_way"), F.col("assignments"))))


def payment_channel_share_by_country(t: Tables, cfg: ReportConfig) -> DataFrame:
    detail = payment_channel_detail(t, cfg, with_group=True)
    return (detail.join(country_of_group(t), "group_id", "left")
            .groupBy("country_name")
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.count(F.when(F.col("on_off") == "Online", 1)).alias("online"))
            .withColumn("online_share", safe_ratio(F.col("online"), F.col("bookings"))))


# An hour, a day, 30 days and 5 years: each about 24 to 60 times the one before.
BLOCK_HOURS = (1, 24, 720, 43_200)


def current_assignments(t: Tables) -> DataFrame:
    """Vehicles of confirmed and running bookings, once each, with the booking's start and end."""
    state = current_state_with_deleted_at(t.reservations)
    start, end = F.col("reservation_start_time"), F.col("reservation_end_time")
    current = (state.filter(F.col("deleted_at").isNull()
                            & F.col("reservation_status").isin("CONFIRMED", "INUSE")
                            & start.isNotNull() & end.isNotNull() & (end >= start))
               .select("reservation_id", "reservation_start_time", "reservation_end_time"))
    return (live(t.rental_vehicles).select("reservation_id", "vehicle_id").distinct()
            .join(current, "reservation_id", "inner"))


def double_booked_vehicles(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Pairs of current bookings holding one vehicle over overlapping times.

    Two intervals overlap exactly when the later-starting one starts inside
    the other.  Every booking is listed under the blocks it starts in, one for
    each length in ``BLOCK_HOURS``.  It probes the blocks it spans, of the
    longest length below its own, so that even an end in the year 9999 takes
    few probes, and the equi-join on (vehicle, length, block) meets only
    bookings starting inside those blocks.  The start test keeps each
    overlapping pair once.  Candidates beyond the result are bookings starting
    in a booking's first or last block outside its interval, so even a vehicle
    with many short bookings on one day is never paired all-to-all.
    """
    start, end = F.col("reservation_start_time"), F.col("reservation_end_time")
    held = current_assignments(t)

    def block(c, hours):
        """Number of the ``hours``-long block that holds ``c``."""
        hour = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(c)
        return F.floor(hour / hours)

    def key(hours, number):
        return F.struct(F.lit(hours).alias("hours"), number.alias("block"))

    def spanned(hours):
        return F.transform(F.sequence(block(start, hours), block(end, hours)), lambda number: key(hours, number))

    level = spanned(BLOCK_HOURS[-1])
    for hours, longer in reversed(list(zip(BLOCK_HOURS, BLOCK_HOURS[1:]))):
        level = F.when(end < start + F.expr(f"INTERVAL {longer} HOURS"), spanned(hours)).otherwise(level)
    probes = (held.select("vehicle_id", F.col("reservation_id").alias("b_id"),
                          start.alias("b_start"), end.alias("b_end"), F.explode(level).alias("p"))
              .select("vehicle_id", "p.hours", "p.block", "b_id", "b_start", "b_end"))
    starts = (held.select("vehicle_id", F.col("reservation_id").alias("a_id"), start.alias("a_start"),
                          end.alias("a_end"), F.explode(F.array(*[key(h, block(start, h)) for h in BLOCK_HOURS])).alias("s"))
              .select("vehicle_id", "s.hours", "s.block", "a_id", "a_start", "a_end"))
    a_start, b_start = F.col("a_start"), F.col("b_start")
    later_start = (a_start > b_start) | ((a_start == b_start) & (F.col("a_id") > F.col("b_id")))
    pairs = (probes.join(starts, ["vehicle_id", "hours", "block"], "inner")
             .filter(later_start & (a_start <= F.col("b_end"))))
    return pairs.select(
        "vehicle_id",
        F.least("a_id", "b_id").alias("first_reservation_id"),
        F.greatest("a_id", "b_id").alias("second_reservation_id"),
        a_start.alias("overlap_start"),
        F.least("a_end", "b_end").alias("overlap_end"))


def bookings_by_country(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Bookable rows per country of the booking's dealer group: first booked in the week, and cumulative.

    Rows are counted per dealer group first, then the small group-to-country
    map is joined; a booking without a known group or country counts under a
    null country.
    """
    week = previous_week(cfg.as_of)
    per_group = (booking_facts(t, cfg).groupBy("group_id")
                 .agg(F.count(F.when(_between(F.col("reservated_at"), week), 1)).alias("week_count"),
                      F.count(F.lit(1)).alias("total_count")))
    return (per_group.join(country_of_group(t), "group_id", "left")
            .groupBy("country_name")
            .agg(F.sum("week_count").cast("long").alias("week_count"),
                 F.sum("total_count").cast("long").alias("total_count")))


def monthly_reserved_minutes_by_model(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Reserved vehicle-minutes of the previous month per standard model.

    Each booking counts once, in its current state, with its minutes clipped
    to the month.  It lends them to every vehicle it is assigned to, repeated
    assignments counting once, and each vehicle to every standard model it
    resolves to.
    """
    from rentalytics.plans.monthly import monthly_reserved_rows

    current = t.with_frames(reservations=current_state_with_deleted_at(t.reservations))
    per_booking = monthly_reserved_rows(current, cfg).select("reservation_id", "minutes")
    models = vehicle_models_of(t).distinct()
    booking_models = (live(t.rental_vehicles).select("reservation_id", "vehicle_id").distinct()
                      .join(models, "vehicle_id", "inner"))
    return (booking_models.join(per_booking, "reservation_id", "inner")
            .groupBy("model_name")
            .agg(F.sum("minutes").cast("long").alias("reserved_minutes"),
                 F.count_distinct("reservation_id").alias("bookings")))


def monthly_utilisation_by_model(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Available and reserved vehicle-minutes of the previous month per standard model.

    Available minutes come from the monthly fleet rows, each vehicle row under
    every standard model its model id resolves to; reserved minutes are those
    of :func:`monthly_reserved_minutes_by_model`.  Minutes are summed per
    model id (fleet) and per model (reservations) before the small model map
    is joined.  ``utilisation`` is reserved over available, null when nothing
    was available.
    """
    from rentalytics.plans.bookings import standard_models
    from rentalytics.plans.monthly import monthly_fleet_rows

    fleet = monthly_fleet_rows(t, cfg).groupBy("model_id").agg(F.sum("minutes").cast("long").alias("am"))
    models = F.broadcast(standard_models(t).distinct())
    available = (fleet.join(models, "model_id", "inner")
                 .groupBy("model_name").agg(F.sum("am").cast("long").alias("available_minutes")))
    reserved = monthly_reserved_minutes_by_model(t, cfg).select("model_name", "reserved_minutes")
    out = available.join(reserved, "model_name", "full_outer")
    return out.select(
        "model_name",
        F.coalesce(F.col("available_minutes"), F.lit(0)).cast("long").alias("available_minutes"),
        F.coalesce(F.col("reserved_minutes"), F.lit(0)).cast("long").alias("reserved_minutes"),
    ).withColumn("utilisation", safe_ratio(F.col("reserved_minutes"), F.col("available_minutes")))
