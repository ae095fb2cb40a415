"""Booking revision history: current state, status path, validity intervals, durations.

Reservation rows are revisions of a booking.  Copies of a row share its ``id``
and all values, so de-duplicating by ``id`` equals de-duplicating whole rows.
Per-booking results are partial aggregates (``max_by``/``min_by`` over
structs), so each booking's revisions are combined map-side and no booking is
ever gathered as a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalytics.functions.durations import calendar_days, elapsed_days_inclusive, whole_minutes
from rentalytics.functions.periods import month_start
from rentalytics.operators.relational import latest_per_key
from rentalytics.operators.sequence import next_in_key


def current_state(reservations: DataFrame) -> DataFrame:
    """Latest revision (greatest ``created_at``, then ``id``) of every booking.

    ``revision_count`` counts the booking's distinct ids; ``is_deleted`` tells
    whether that latest revision is soft-deleted.  The result does not depend
    on row order or on repeated copies.
    """
    value = F.struct("id", "group_id", "reservation_status", "reservation_start_time",
                     "reservation_end_time", "created_at", "deleted_at")
    return (reservations.groupBy("reservation_id")
            .agg(F.max_by(value, F.struct("created_at", "id")).alias("s"),
                 F.count_distinct("id").alias("revision_count"))
            .select("reservation_id", "s.id", "s.group_id", "s.reservation_status",
                    "s.reservation_start_time", "s.reservation_end_time", "s.created_at",
                    F.col("s.deleted_at").isNotNull().alias("is_deleted"), "revision_count"))


def current_state_with_deleted_at(reservations: DataFrame) -> DataFrame:
    """Latest revision per booking with its ``deleted_at`` (for filters on liveness)."""
    rows = reservations.select("reservation_id", "id", "group_id", "reservation_status", "reservation_start_time",
                               "reservation_end_time", "created_at", "deleted_at")
    return latest_per_key(rows, ["reservation_id"], [F.col("created_at"), F.col("id")])


# A booking in one of these states keeps its vehicles from others.
HOLDING_STATUSES = ("CONFIRMED", "INUSE", "RETURNED")


def holding_bookings(reservations: DataFrame) -> DataFrame:
    """Bookings that hold their vehicles by their latest revision, with its start and end."""
    start, end = F.col("reservation_start_time"), F.col("reservation_end_time")
    return (current_state_with_deleted_at(reservations)
            .filter(F.col("deleted_at").isNull() & F.col("reservation_status").isin(*HOLDING_STATUSES) & (end > start))
            .select("reservation_id", "reservation_start_time", "reservation_end_time"))


def reservation_status_path(reservations: DataFrame) -> DataFrame:
    """First and last status, revision count, time span and whether it was ever in use."""
    order_first = F.struct("created_at", "id")
    return (reservations.groupBy("reservation_id")
            .agg(F.count_distinct("id").alias("revisions"),
                 F.min_by("reservation_status", order_first).alias("first_status"),
                 F.max_by("reservation_status", order_first).alias("last_status"),
                 F.min("created_at").alias("first_created_at"),
                 F.max("created_at").alias("last_created_at"),
                 F.max((F.col("reservation_status") == "INUSE").cast("int")).alias("_in_use"))
            .select("reservation_id", "revisions", "first_status", "last_status", "first_created_at",
                    "last_created_at", F.coalesce(F.col("_in_use") == 1, F.lit(False)).alias("was_in_use")))


def reservation_state_history(reservations: DataFrame) -> DataFrame:
    """Each distinct revision with the interval in which it was the booking's current state.

    ``valid_to`` is the next revision's ``created_at`` in (created_at, id)
    order, null for the current one.  It is computed with
    :func:`next_in_key`, so a booking with an outsized number of revisions is
    split over several tasks.
    """
    revisions = reservations.dropDuplicates(["id"])
    return (next_in_key(revisions, "reservation_id", ["created_at", "id"], "created_at", "valid_to")
            .select("id", "reservation_id", "reservation_status", "reservation_start_time",
                    "reservation_end_time", F.col("created_at").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def reservation_durations(reservations: DataFrame) -> DataFrame:
    """Both day counts (midnights crossed; whole days plus one) and whole minutes per revision."""
    start, end = F.col("reservation_start_time"), F.col("reservation_end_time")
    return (reservations.filter(start.isNotNull() & end.isNotNull())
            .dropDuplicates(["id"])
            .select("id", "reservation_id",
                    calendar_days(start, end).cast("int").alias("calendar_days"),
                    elapsed_days_inclusive(start, end).cast("long").alias("elapsed_days"),
                    whole_minutes(start, end).cast("long").alias("minutes")))


def late_synced_revisions(reservations: DataFrame) -> DataFrame:
    """Revisions per month of creation, how many reached the extract over a day late, and the worst lag."""
    rows = reservations.dropDuplicates(["id"])
    lag_us = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("synced_at"))
    late = F.col("synced_at") > F.col("created_at") + F.expr("INTERVAL 24 HOURS")
    return (rows.groupBy(month_start(F.col("created_at")).alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(late, 1)).alias("late_rows"),
                 F.floor(F.max(lag_us) / F.lit(3_600_000_000)).cast("long").alias("max_lag_hours")))
