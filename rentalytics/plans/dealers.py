"""Views for dealer groups beyond the weekly report: expected bookings and payment statements."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalytics.config import ReportConfig
from rentalytics.functions.periods import date_lit, month_start, previous_week, ts_lit, week_start
from rentalytics.operators.relational import live
from rentalytics.plans.history import current_state_with_deleted_at
from rentalytics.sources.tables import Tables

MONEY = "decimal(38,2)"


def dealer_bookings_forecast(t: Tables, cfg: ReportConfig, weeks: int = 4, half_life: float = 4.0) -> DataFrame:
    """Expected first bookings of each dealer group in the ``weeks`` after the reported week.

    The forecast is the mean of the group's weekly counts since its first
    booking, weeks without bookings included, where a week weighs half as much
    as the one ``half_life`` weeks later.  Only rows created by the end of the
    reported week are read, so a forecast can be repeated later.
    """
    week = previous_week(cfg.as_of)
    known = t.reservations.filter(F.col("created_at").between(ts_lit(cfg.cutover), ts_lit(week.end)))
    first = (known.groupBy("reservation_id")
             .agg(F.min_by(F.struct("group_id"), F.struct("created_at", "id")).alias("row"),
                  F.min("created_at").alias("reservated_at"))
             .filter(F.col("row.group_id").isNotNull()))
    age = F.floor(F.datediff(date_lit(week.start.date()), week_start(F.col("reservated_at"))) / 7)
    decay = 0.5 ** (1 / half_life)
    # The weights of ages 0 to n add up to (1 - decay^(n+1)) / (1 - decay).
    expected = (F.sum(F.pow(F.lit(decay), F.col("age"))) * (1 - decay)
                / (1 - F.pow(F.lit(decay), F.max("age") + 1)))
    ahead = F.array(*[date_lit(week.start.date() + timedelta(weeks=n)) for n in range(1, weeks + 1)])
    return (first.select(F.col("row.group_id").alias("group_id"), age.alias("age"))
            .groupBy("group_id").agg(expected.alias("expected_bookings"))
            .select("group_id", F.explode(ahead).alias("week_start"), "expected_bookings"))


def dealer_payment_statement(t: Tables) -> DataFrame:
    """Money collected and refunded per month, dealer group and currency, and the net share paid online.

    A payment belongs to the group of its booking's latest revision.  Amounts
    are rounded to cents first and summed as decimals; amounts that are no
    number count as 0.  Payments are summed per booking before the join.
    """
    cents = F.coalesce(F.round("amount", 2).try_cast(MONEY), F.lit(0).cast(MONEY))
    rows = live(t.payment).select("reservation_id", month_start(F.col("paid_at")).alias("month"), "currency",
                                  cents.alias("cents"), F.col("pg_tid").isNotNull().alias("online"))
    sums = {"collected": F.when(F.col("cents") > 0, F.col("cents")),
            "refunded": F.when(F.col("cents") < 0, -F.col("cents")),
            "online_net": F.when(F.col("online"), F.col("cents"))}
    per_booking = rows.groupBy("reservation_id", "month", "currency").agg(
        F.count(F.lit(1)).alias("payments"), *[F.sum(value).alias(name) for name, value in sums.items()])
    groups = current_state_with_deleted_at(t.reservations).select("reservation_id", "group_id")
    names = t.business.select(F.col("id").alias("group_id"), F.col("name").alias("business_name"))

    def total(name):
        return F.coalesce(F.sum(name), F.lit(0)).cast(MONEY).alias(name)

    return (per_booking.join(groups, "reservation_id", "left")
            .groupBy("month", "group_id", "currency")
            .agg(F.sum("payments").alias("payments"), *[total(name) for name in sums])
            .join(names, "group_id", "left")
            .select("month", "group_id", "currency", "business_name", "payments", "collected", "refunded",
                    (F.col("collected") - F.col("refunded")).cast(MONEY).alias("net"), "online_net"))
