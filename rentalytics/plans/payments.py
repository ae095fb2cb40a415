"""Payment channel of the bookings first made in the reported week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalytics.config import ReportConfig
from rentalytics.functions.periods import previous_week, ts_lit
from rentalytics.operators.relational import live
from rentalytics.operators.sequence import running
from rentalytics.sources.tables import Tables


def payment_labels(t: Tables) -> DataFrame:
    """Live first and second payments labelled ``Offline`` (no gateway id) or ``Online``."""
    return (live(t.payment)
            .filter(F.col("reservation_count").isin(0, 1))
            .select("id", "reservation_id",
                    F.when(F.col("pg_tid").isNull(), F.lit("Offline")).otherwise(F.lit("Online")).alias("on_off")))


def latest_payment_label(labels: DataFrame) -> DataFrame:
    """Of :func:`payment_labels` rows, the label of each booking's payment with the greatest id (ids are unique).

    The label is carried as a 0/1 flag through the aggregate so that it stays
    a fixed-width hash aggregate.
    """
    online = (F.col("on_off") == "Online").cast("int")
    return (labels.groupBy("reservation_id")
            .agg(F.max_by(online, F.col("id")).alias("_online"), F.max("id").alias("payment_id"))
            .select("reservation_id", "payment_id",
                    F.when(F.col("_online") == 1, F.lit("Online")).otherwise(F.lit("Offline")).alias("on_off")))


def seen_in_week(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Bookings with a revision created in the week: all that can have been first made in it.

    The range reaches the scan as a filter, and what it leaves is small enough
    to narrow revisions and payments down before they are aggregated.
    """
    week = previous_week(cfg.as_of)
    return (t.reservations.filter(F.col("created_at").between(ts_lit(week.start), ts_lit(week.end)))
            .select("reservation_id").distinct())


def week_bookings(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Bookings first made in the week that have a qualifying revision.

    A qualifying revision is live, has a booking status, was created on or
    after the cutover and belongs to a live dealer group.  Both conditions are
    evaluated in one aggregation over the revisions of the bookings seen in the week.
    Carries ``group_id`` of the latest qualifying revision for country splits.
    """
    week = previous_week(cfg.as_of)
    groups = live(t.business).select(F.col("id").alias("live_group"))
    res = t.reservations.select("id", "reservation_id", "group_id", "reservation_status",
                                "created_at", "deleted_at").join(seen_in_week(t, cfg), "reservation_id", "left_semi")
    res = res.join(groups, res["group_id"] == groups["live_group"], "left")
    qualifying = (F.col("deleted_at").isNull()
                  & F.col("reservation_status").isin(list(cfg.bookable_statuses))
                  & (F.col("created_at") >= ts_lit(cfg.cutover))
                  & F.col("live_group").isNotNull())
    in_range = F.col("created_at").between(ts_lit(cfg.cutover), ts_lit(week.end))
    per_booking = res.groupBy("reservation_id").agg(
        F.min(F.when(in_range, F.col("created_at"))).alias("reservated_at"),
        F.max_by(F.when(qualifying, F.col("group_id")),
                 F.when(qualifying, F.struct("created_at", "id"))).alias("group_id"),
        F.max(qualifying.cast("int")).alias("qualifies"))
    return (per_booking
            .filter((F.col("qualifies") == 1)
                    & F.col("reservated_at").between(ts_lit(week.start), ts_lit(week.end)))
            .select("reservation_id", "group_id"))


def payment_channel_detail(t: Tables, cfg: ReportConfig, with_group: bool = False) -> DataFrame:
    """Each booking first made in the week with its payment channel (``Offline`` if unpaid)."""
    labels = payment_labels(t).join(seen_in_week(t, cfg), "reservation_id", "left_semi")
    out = (week_bookings(t, cfg)
           .join(latest_payment_label(labels).select("reservation_id", "on_off"), "reservation_id", "left")
           .withColumn("on_off", F.coalesce(F.col("on_off"), F.lit("Offline"))))
    cols = ["reservation_id", "on_off"] + (["group_id"] if with_group else [])
    return out.select(*cols)


def payment_channel_counts(t: Tables, cfg: ReportConfig) -> DataFrame:
    """Bookings first made in the week per payment channel."""
    return (payment_channel_detail(t, cfg).groupBy("on_off")
            .agg(F.count(F.lit(1)).alias("reservation_count")))


def payments_by_booking_state(t: Tables) -> DataFrame:
    """Every live payment with the revision that was its booking's state when it was paid.

    That is the latest revision (``created_at``, then ``id``) made no later than
    the payment; without one, because the booking is unknown or was recorded
    later, both of its columns are null.  Payments and revisions are lined up by
    booking and time, and each payment takes over the last revision before it.
    """
    none = F.lit(None)
    payments = live(t.payment).select(
        "reservation_id", F.col("paid_at").alias("_at"), F.lit(1).alias("_kind"), F.col("id").alias("_id"),
        F.struct("amount", "currency").alias("_payment"), none.cast("struct<id:bigint,status:string>").alias("_revision"))
    revisions = t.reservations.select(
        "reservation_id", F.col("created_at").alias("_at"), F.lit(0).alias("_kind"), F.col("id").alias("_id"),
        none.cast("struct<amount:double,currency:string>").alias("_payment"),
        F.struct("id", F.col("reservation_status").alias("status")).alias("_revision"))
    states = running(payments.unionByName(revisions), ["reservation_id"], ["_at", "_kind", "_id"],
                     "_revision", "_state", "last")
    return (states.filter(F.col("_kind") == 1)
            .select(F.col("_id").alias("payment_id"), "reservation_id", F.col("_at").alias("paid_at"), "_payment.amount",
                    "_payment.currency", F.col("_state.id").alias("revision_id"),
                    F.col("_state.status").alias("reservation_status")))
