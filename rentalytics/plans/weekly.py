"""The seven sections of the weekly statistics run, and the reports around them.

Counts follow the booking relation's rows ("rows" mode) unless a report says
it counts distinct bookings.  Every aggregate is a single ``groupBy``/``agg``
with conditional counts, so each report is one scan and one partial-then-final
aggregation over its relation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalytics.config import ReportConfig
from rentalytics.functions.durations import calendar_days, clipped, elapsed_days_inclusive, overlaps
from rentalytics.functions.periods import previous_week, ts_lit
from rentalytics.operators.relational import live, sum_or_zero
from rentalytics.plans.bookings import booking_facts, duration_relation
from rentalytics.sources.tables import Tables


def _in_week(col, cfg: ReportConfig):
    week = previous_week(cfg.as_of)
    return col.between(ts_lit(week.start), ts_lit(week.end))


def rental_duration_buckets(t: Tables, cfg: ReportConfig, count_mode: str = "rows") -> DataFrame:
    """Bookable rows by calendar days of rental, in four closed buckets plus a total.

    The total also counts negative and unknown durations, so the buckets never
    exceed it.  Edges come from the profile: 0-6, 7-29, 30-89, 90+ by default.
    ``count_mode="distinct"`` counts bookings: a booking counts once in every
    bucket one of its rows falls in, and once in the total.
    """
    e1, e2, e3 = cfg.duration_edges
    d = calendar_days(F.col("reservation_start_time"), F.col("reservation_end_time"))
    rel = duration_relation(t, cfg).select("reservation_id", d.alias("d"))
    dc = F.col("d")
    buckets = {"upto_1w": dc.between(0, e1 - 1), "upto_1m": dc.between(e1, e2 - 1),
               "m1_to_m3": dc.between(e2, e3 - 1), "over_3m": dc >= e3}
    if count_mode == "rows":
        return rel.agg(*[F.count(F.when(cond, 1)).alias(name) for name, cond in buckets.items()],
                       F.count(F.lit(1)).alias("total"))
    if count_mode != "distinct":
        raise ValueError(f"unknown count_mode {count_mode!r}")
    # One row per booking with a flag per bucket, then plain sums: no distinct-aggregate expansion.
    per_booking = rel.groupBy("reservation_id").agg(
        *[F.max(cond.cast("int")).alias(name) for name, cond in buckets.items()])
    return per_booking.agg(*[F.coalesce(F.sum(F.coalesce(F.col(name), F.lit(0))), F.lit(0)).cast("long").alias(name)
                             for name in buckets],
                           F.count(F.lit(1)).alias("total"))


def bookings_by_model(t: Tables, cfg: ReportConfig, count_mode: str = "rows") -> DataFrame:
    """Bookable rows per standard model: first booked in the week, and cumulative.

    ``count_mode="distinct"`` counts distinct bookings instead of joined rows.
    """
    facts = booking_facts(t, cfg).filter(F.col("model_name").isNotNull())
    in_week = _in_week(F.col("reservated_at"), cfg)
    if count_mode == "rows":
        aggs = [F.count(F.when(in_week, 1)).alias("week_count"), F.count(F.lit(1)).alias("total_count")]
    elif count_mode == "distinct":
        # Pre-aggregate to one row per (model, booking): the distinct count then
        # needs no second distinct-aggregate expansion.
        facts = (facts.groupBy("model_name", "reservation_id")
                 .agg(F.max(in_week.cast("int")).alias("in_week")))
        aggs = [F.count(F.when(F.col("in_week") == 1, 1)).alias("week_count"),
                F.count(F.lit(1)).alias("total_count")]
    else:
        raise ValueError(f"unknown count_mode {count_mode!r}")
    return facts.groupBy("model_name").agg(*aggs)


def regist_type_rows(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Bookable rows paired with every live short record of a non-null type."""
    short = (live(t.reservation_short)
             .filter(F.col("reservation_regist_type").isNotNull())
             .select("reservation_id", F.col("reservation_regist_type").alias("regist_type")))
    return booking_facts(t, cfg).join(short, "reservation_id", "inner")


def bookings_by_regist_type(t: Tables, cfg: ReportConfig, count_mode: str = "rows") -> DataFrame:
    """Cumulative bookable rows per registration type (types compare exactly).

    ``count_mode="distinct"`` counts distinct bookings per type instead.
    """
    rows = regist_type_rows(t, cfg)
    if count_mode == "distinct":
        rows = rows.select("regist_type", "reservation_id").distinct()
    elif count_mode != "rows":
        raise ValueError(f"unknown count_mode {count_mode!r}")
    return (rows.groupBy("regist_type")
            .agg(F.count(F.lit(1)).alias("reservation_count"))
            .withColumn("reservated_count", F.col("reservation_count")))


def reserved_day_rows(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Live, valid, bookable-status revisions overlapping the week, with their days.

    A row's days are the whole 24-hour spans of the revision clipped to the
    week, plus one (1 to 7).  Every revision and repeated row counts.
    """
    week = previous_week(cfg.as_of)
    lo, hi = ts_lit(week.start), ts_lit(week.end)
    start, end = F.col("reservation_start_time"), F.col("reservation_end_time")
    s, e = clipped(start, end, lo, hi)
    return (t.reservations
            .filter(F.col("deleted_at").isNull()
                    & F.col("reservation_status").isin(list(cfg.bookable_statuses))
                    & start.isNotNull() & end.isNotNull() & (end >= start)
                    & overlaps(start, end, lo, hi))
            .select("id", "reservation_id", "group_id", elapsed_days_inclusive(s, e).alias("days")))


def weekly_reserved_days(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Total reserved vehicle-days inside the week; 0 when nothing overlaps."""
    return reserved_day_rows(t, cfg).agg(sum_or_zero(F.col("days"), "reserved_days"))
