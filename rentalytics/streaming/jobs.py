"""Streaming jobs that keep booking tables current as revisions and payments arrive.

Every job appends what a micro-batch brings to an
:class:`~rentalytics.jobs.appended.AppendedTable` and leaves the rest of the
table alone.  A batch replayed after a failure changes nothing for readers,
which together with the checkpointed source offsets gives exactly-once results.
Every ``COMPACT_EVERY`` batches the small files are folded together.  Streaming
aggregation state grows with the number of bookings; on a cluster use the
RocksDB state store (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from rentalytics.config import ReportConfig
from rentalytics.functions.periods import ts_lit, week_start
from rentalytics.jobs.appended import AppendedTable
from rentalytics.jobs.revisions import RevisionStore
from rentalytics.plans.quality import own_rule_checks, with_repeats
from rentalytics.sources.tables import SCHEMAS

# Micro-batch interval of the jobs when they run continuously (``once=False``).
TRIGGER_INTERVAL = "1 minute"
COMPACT_EVERY = 500


def _start(df: DataFrame, fn, checkpoint: str, output_mode: str = "append", once: bool = True) -> StreamingQuery:
    """Start ``fn`` on every micro-batch: all available input then stop (``once``),
    or continuously every ``TRIGGER_INTERVAL``."""
    writer = (df.writeStream.foreachBatch(fn).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=TRIGGER_INTERVAL)
    return writer.start()


def _due(batch_id: int) -> bool:
    return batch_id % COMPACT_EVERY == COMPACT_EVERY - 1


def start_revision_ingest(stream: DataFrame, root: str, once: bool = True) -> StreamingQuery:
    """Land revisions exactly once into the revision log under ``root`` (distinct by id)."""
    store = RevisionStore(stream.sparkSession, root)

    def land(batch: DataFrame, batch_id: int) -> None:
        if _due(batch_id):
            store.log.compact()
        store.merge(batch)

    return _start(stream, land, os.path.join(root, "_checkpoint_ingest"), once=once)


def _first_booked(spark: SparkSession, root: str) -> AppendedTable:
    return AppendedTable(spark, os.path.join(root, "first_booked"), "reservation_id bigint, reservated_at timestamp_ntz",
                         lambda rows: rows.groupBy("reservation_id").agg(F.min("reservated_at").alias("reservated_at")))


def start_first_booked(stream: DataFrame, root: str, cfg: ReportConfig, once: bool = True) -> StreamingQuery:
    """Keep first-booked times, and so the bookings per week of first booking, current.

    The least ``created_at`` since the cutover is a streaming aggregate; a late
    revision that lowers it adds a row that takes the place of the old one.
    """
    table = _first_booked(stream.sparkSession, root)
    least = (stream.filter(F.col("created_at") >= ts_lit(cfg.cutover))
             .groupBy("reservation_id").agg(F.min("created_at").alias("reservated_at")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        if _due(batch_id):
            table.compact()
        table.append(batch)

    return _start(least, apply, os.path.join(root, "_checkpoint_first_booked"), "update", once)


def first_booked_table(spark: SparkSession, root: str) -> DataFrame:
    return _first_booked(spark, root).read()


def weekly_first_bookings_table(spark: SparkSession, root: str) -> DataFrame:
    """Bookings per week of first booking; a booking counts only in the week it belongs to now."""
    return (first_booked_table(spark, root).groupBy(week_start(F.col("reservated_at")).alias("week_start"))
            .agg(F.count(F.lit(1)).alias("bookings")))


def _payment_channel(spark: SparkSession, root: str) -> AppendedTable:
    return AppendedTable(
        spark, os.path.join(root, "payment_channel_latest"), "reservation_id bigint, payment_id bigint, on_off string",
        lambda rows: (rows.groupBy("reservation_id").agg(F.max(F.struct("payment_id", "on_off")).alias("p"))
                      .select("reservation_id", "p.payment_id", "p.on_off")))


def start_payment_channel_latest(stream: DataFrame, root: str, once: bool = True) -> StreamingQuery:
    """Keep the channel of each booking's latest live first or second payment."""
    table = _payment_channel(stream.sparkSession, root)
    labelled = (stream.filter(F.col("deleted_at").isNull() & F.col("reservation_count").isin(0, 1))
                .select("reservation_id", "id",
                        F.when(F.col("pg_tid").isNull(), F.lit("Offline")).otherwise(F.lit("Online")).alias("on_off")))
    latest = (labelled.groupBy("reservation_id").agg(F.max(F.struct("id", "on_off")).alias("p"))
              .select("reservation_id", F.col("p.id").alias("payment_id"), F.col("p.on_off").alias("on_off")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        if _due(batch_id):
            table.compact()
        table.append(batch)

    return _start(latest, apply, os.path.join(root, "_checkpoint_payment_channel"), "update", once)


def payment_channel_latest_table(spark: SparkSession, root: str) -> DataFrame:
    return _payment_channel(spark, root).read()


def _booking_payments(spark: SparkSession, root: str) -> AppendedTable:
    """When each booking was made and first paid, and its latest revision, as known so far."""
    return AppendedTable(
        spark, os.path.join(root, "booking_payments"),
        "reservation_id bigint, made_at timestamp_ntz, paid_at timestamp_ntz, seen_at timestamp_ntz", _first_and_last)


def _first_and_last(rows: DataFrame) -> DataFrame:
    return rows.groupBy("reservation_id").agg(
        F.min("made_at").alias("made_at"), F.min("paid_at").alias("paid_at"), F.max("seen_at").alias("seen_at"))


def start_unpaid_bookings(reservations: DataFrame, payments: DataFrame, root: str, once: bool = True) -> StreamingQuery:
    """Watch two streams for bookings that are made and for money that comes in.

    Both streams feed one aggregate per booking, of the least and greatest times,
    so a payment may arrive before its booking, twice, or long after its deadline
    although it was made in time.
    """
    table, never = _booking_payments(reservations.sparkSession, root), F.lit(None).cast("timestamp_ntz")
    made = reservations.select("reservation_id", F.col("created_at").alias("made_at"), never.alias("paid_at"),
                               F.col("created_at").alias("seen_at"))
    money = F.col("deleted_at").isNull() & (F.col("amount") > 0) & ~F.isnan("amount")
    paid = payments.filter(money).select("reservation_id", never.alias("made_at"), "paid_at", never.alias("seen_at"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        if _due(batch_id):
            table.compact()
        table.append(batch)

    return _start(_first_and_last(made.unionByName(paid)), apply, os.path.join(root, "_checkpoint_unpaid"), "update", once)


def unpaid_bookings_table(spark: SparkSession, root: str, allowed_hours: int = 72) -> DataFrame:
    """Bookings without money ``allowed_hours`` after they were made, once each.

    Deadlines later than the latest revision seen are still running.  A booking
    leaves the table if a payment made in time turns up late.
    """
    bookings = _booking_payments(spark, root).read()
    deadline = F.col("made_at") + F.make_interval(hours=F.lit(allowed_hours))
    now = bookings.agg(F.max("seen_at")).scalar()
    return (bookings.withColumn("deadline", deadline)
            .filter((F.col("paid_at").isNull() | (F.col("paid_at") > F.col("deadline"))) & (F.col("deadline") <= now))
            .select("reservation_id", "made_at", "deadline"))


def _add_copies(rows: DataFrame) -> DataFrame:
    """One row per revision with all its ``copies``; of a batch that was written twice, the last attempt counts.

    Every column is folded by itself, so that readers only shuffle the columns they use.
    """
    others = [name for name in rows.columns if name not in ("id", "copies", "batch_id", "attempt")]
    last = rows.groupBy(F.col("batch_id").alias("_batch")).agg(F.max("attempt").alias("_attempt"))
    counted = rows.join(F.broadcast(last), (F.col("batch_id") == F.col("_batch"))
                        & F.col("attempt").eqNullSafe(F.col("_attempt")), "left_semi")
    # Folded rows stem from several attempts, all of which count.
    return (counted.groupBy("id").agg(*[F.first(name).alias(name) for name in others], F.sum("copies").alias("copies"),
                                      F.max("batch_id").alias("batch_id"))
            .withColumn("attempt", F.lit(None).cast("long")).select(*rows.columns))


def _sink(spark: SparkSession, root: str, name: str) -> AppendedTable:
    schema = StructType(SCHEMAS["reservations"].fields[:]).add("copies", LongType())
    if name == "quarantine":
        schema = schema.add("rules", ArrayType(StringType()))
    return AppendedTable(spark, os.path.join(root, name), schema.add("batch_id", LongType()).add("attempt", LongType()),
                         _add_copies)


def start_reservation_quarantine(stream: DataFrame, business: DataFrame, root: str,
                                 once: bool = True) -> StreamingQuery:
    """Validate revisions as they arrive into a ``validated`` and a ``quarantine`` sink.

    A revision's own values decide its sink, so all its copies reach the same
    one, and a batch is written as it comes, without a shuffle.  Copies are added
    up on reading: a repeated revision then leaves the validated table for the
    quarantine, however the stream was cut into batches.
    """
    spark = stream.sparkSession
    validated, quarantine = _sink(spark, root, "validated"), _sink(spark, root, "quarantine")

    def apply(batch: DataFrame, batch_id: int) -> None:
        if _due(batch_id):
            for sink in (validated, quarantine):
                # Rows that a failed attempt at this batch left behind will be written again.
                sink.compact(lambda rows: rows.filter(F.col("batch_id") < batch_id))
        checked = (own_rule_checks(batch, business).withColumn("copies", F.lit(1).cast("long"))
                   .withColumn("batch_id", F.lit(batch_id).cast("long"))
                   .withColumn("attempt", F.lit(time.time_ns()).cast("long")))
        validated.append(checked.filter(F.size("rules") == 0).drop("rules"))
        quarantine.append(checked.filter(F.size("rules") > 0))

    return _start(stream, apply, os.path.join(root, "_checkpoint_quarantine"), once=once)


def validated_table(spark: SparkSession, root: str) -> DataFrame:
    """Revisions that break no rule, once each."""
    return _sink(spark, root, "validated").read().filter(F.col("copies") == 1).drop("copies", "batch_id", "attempt")


def quarantine_table(spark: SparkSession, root: str) -> DataFrame:
    """Every revision that breaks a rule, with its values, once for each ``rule``."""
    rows = _sink(spark, root, "quarantine").read().unionByName(
        _sink(spark, root, "validated").read().withColumn("rules", F.array().cast("array<string>")))
    return (rows.withColumn("rule", F.explode(with_repeats(F.col("rules"), F.col("copies"))))
            .drop("copies", "batch_id", "attempt", "rules"))
