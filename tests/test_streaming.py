"""Streaming jobs: restart after a stop, late and repeated rows, against batch results."""

import contextlib
import datetime as dt
import io
import os
import re
import tempfile

from pyspark.sql import functions as F

from rentalytics import queries as q
from rentalytics.config import ReportConfig
from rentalytics.jobs.revisions import RevisionStore
from rentalytics.plans import report_sql as ref
from rentalytics.sources.tables import SCHEMAS, Tables
from rentalytics.streaming import jobs, sources
from tests.conftest import assert_same, rows_of_spark


def _two_drops(spark, df, table, split_col):
    """A source folder that first holds the rows before the median of ``split_col``, later all."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    cut = df.select(F.percentile_approx(split_col, 0.5)).collect()[0][0]
    df.filter(F.col(split_col) < cut).coalesce(1).write.parquet(os.path.join(folder, "first"))
    df.filter(~(F.col(split_col) < cut) | F.col(split_col).isNull()).coalesce(1).write.parquet(
        os.path.join(folder, "second"))
    src = tempfile.mkdtemp(prefix="stream-in-")
    os.mkdir(os.path.join(src, f"{table}.parquet"))

    def deliver(part):
        for name in os.listdir(os.path.join(folder, part)):
            if name.endswith(".parquet"):
                os.link(os.path.join(folder, part, name), os.path.join(src, f"{table}.parquet", f"{part}-{name}"))
    return src, deliver


def test_ingest_restarts_without_loss_or_repeats(spark, sf0001):
    res = Tables(spark, sf0001).reservations
    src, deliver = _two_drops(spark, res, "reservations", "synced_at")
    out = tempfile.mkdtemp(prefix="ingest-")
    deliver("first")
    jobs.start_revision_ingest(sources.table_stream(spark, src, "reservations"), out).awaitTermination()
    deliver("second")
    jobs.start_revision_ingest(sources.table_stream(spark, src, "reservations"), out).awaitTermination()
    assert rows_of_spark(RevisionStore(spark, out).revisions()) == rows_of_spark(res.distinct())


def test_first_booked_stream_matches_batch(spark, sf0001):
    res = Tables(spark, sf0001).reservations
    # Deliver newest revisions first, so late rows lower stored values.
    src, deliver = _two_drops(spark, res, "reservations", "created_at")
    out = tempfile.mkdtemp(prefix="fb-")
    for part in ("second", "first"):
        deliver(part)
        stream = sources.table_stream(spark, src, "reservations")
        jobs.start_first_booked(stream, out, ReportConfig()).awaitTermination()
    want = res.filter(F.col("created_at") >= F.lit("2020-09-20 22:00:00").cast("timestamp_ntz")) \
        .groupBy("reservation_id").agg(F.min("created_at").alias("reservated_at"))
    assert rows_of_spark(jobs.first_booked_table(spark, out)) == rows_of_spark(want)
    weekly = rows_of_spark(jobs.weekly_first_bookings_table(spark, out))
    want_weekly = rows_of_spark(want.groupBy(F.to_date(F.date_trunc("week", "reservated_at")).alias("w"))
                                .agg(F.count(F.lit(1)).alias("n")))
    assert weekly == want_weekly


def test_payment_stream_matches_batch(spark, sf001, duck001):
    assert_same(q.streaming_payment_channel_latest(spark, sf001), duck001,
                ref.render(ref.STREAMING_PAYMENT_CHANNEL_LATEST_SQL, q.DEFAULT))


def test_quarantine_stream_reports_a_late_copy_once(spark):
    T = dt.datetime
    schema = SCHEMAS["reservations"]
    row = dict(id=1, reservation_id=1, group_id=None, reservation_status="CONFIRMED",
               reservation_start_time=T(2021, 1, 1), reservation_end_time=T(2021, 1, 2),
               created_at=T(2021, 1, 1), synced_at=T(2021, 1, 1))
    other = dict(row, id=2, reservation_id=2, group_id=5)
    business = spark.createDataFrame([(5, "Dealer", None, T(2020, 1, 1), None)], SCHEMAS["business"])
    src = tempfile.mkdtemp(prefix="q-in-")
    os.mkdir(os.path.join(src, "reservations.parquet"))
    out = tempfile.mkdtemp(prefix="q-out-")

    def drop(name, rows):
        df = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
        df.coalesce(1).write.parquet(os.path.join(src, "tmp-" + name))
        part = [n for n in os.listdir(os.path.join(src, "tmp-" + name)) if n.endswith(".parquet")][0]
        os.link(os.path.join(src, "tmp-" + name, part), os.path.join(src, "reservations.parquet", f"{name}.parquet"))

    for name, rows in (("a", [row, other]), ("b", [row]), ("c", [row])):
        drop(name, rows)
        stream = sources.table_stream(spark, src, "reservations")
        jobs.start_reservation_quarantine(stream, business, out).awaitTermination()
    got = sorted((r.id, r.rule) for r in jobs.quarantine_table(spark, out).collect())
    assert got == [(1, "null_group"), (1, "repeated_row")]
    assert [r.id for r in jobs.validated_table(spark, out).collect()] == [2]
    drop("d", [other])
    jobs.start_reservation_quarantine(sources.table_stream(spark, src, "reservations"), business, out).awaitTermination()
    assert jobs.validated_table(spark, out).count() == 0
    assert (2, "repeated_row") in {(r.id, r.rule) for r in jobs.quarantine_table(spark, out).collect()}


def _shuffled(df):
    """What the plan of ``df`` says about its shuffles, with their columns."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return [part for part in out.getvalue().split("\n\n") if re.search(r"\) Exchange\b", part)]


def _five_revisions(spark):
    """A source folder with revisions 1 to 4, the first of them twice, and their dealer group."""
    T = dt.datetime
    values = dict(group_id=5, reservation_status="CONFIRMED", reservation_start_time=T(2021, 1, 1),
                  reservation_end_time=T(2021, 1, 2), created_at=T(2021, 1, 1), synced_at=T(2021, 1, 1), note="late")
    rows = [dict(values, id=i, reservation_id=i) for i in (1, 1, 2, 3)]
    rows.append(dict(values, id=4, reservation_id=4, group_id=6))
    schema, src = SCHEMAS["reservations"], tempfile.mkdtemp(prefix="five-in-")
    (spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema).repartition(2)
     .write.parquet(os.path.join(src, "reservations.parquet")))
    return src, spark.createDataFrame([(5, "Dealer", None, T(2020, 1, 1), None)], SCHEMAS["business"])


def test_quarantine_stream_shuffles_no_notes(spark, monkeypatch):
    """Batches are written without a shuffle of revisions, and ids and rules are read without one of notes."""
    src, business = _five_revisions(spark)
    out, seen, append = tempfile.mkdtemp(prefix="narrow-out-"), [], jobs.AppendedTable.append
    monkeypatch.setattr(jobs.AppendedTable, "append",
                        lambda self, rows: (seen.append(_shuffled(rows)), append(self, rows)))
    stream = sources.table_stream(spark, src, "reservations")
    jobs.start_reservation_quarantine(stream, business, out).awaitTermination()
    assert len(seen) == 2 and not [part for plan in seen for part in plan if "reservation_id" in part]
    found = jobs.quarantine_table(spark, out).select("id", "reservation_id", "rule")
    reading = _shuffled(found)
    assert reading and not [part for part in reading if "note" in part]
    assert rows_of_spark(found) == [(1, 1, "repeated_row"), (4, 4, "unknown_group")]


def test_quarantine_stream_counts_a_batch_written_twice_once(spark, monkeypatch):
    """A stream that stops between writing a batch and noting it down writes the batch again."""
    src, business = _five_revisions(spark)
    out = tempfile.mkdtemp(prefix="twice-out-")

    def run():
        stream = sources.table_stream(spark, src, "reservations")
        jobs.start_reservation_quarantine(stream, business, out).awaitTermination()
        return (rows_of_spark(jobs.quarantine_table(spark, out).select("id", "rule", "note")),
                rows_of_spark(jobs.validated_table(spark, out).select("id", "note")))

    once = run()
    assert once == ([(1, "repeated_row", "late"), (4, "unknown_group", "late")], [(2, "late"), (3, "late")])
    for name in ("0", ".0.crc"):
        os.remove(os.path.join(out, "_checkpoint_quarantine", "commits", name))
    assert run() == once
    assert jobs._sink(spark, out, "validated").rows().count() == 8
    # The next batch folds the table first; both attempts must still count as one.
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 1)
    more = spark.read.schema(SCHEMAS["reservations"]).parquet(os.path.join(src, "reservations.parquet")).filter("id = 2")
    more.withColumn("id", F.lit(7).cast("long")).write.mode("append").parquet(os.path.join(src, "reservations.parquet"))
    assert run() == (once[0], once[1] + [(7, "late")])


def test_compaction_between_batches_changes_nothing(spark, sf0001, monkeypatch):
    """With a compaction before every batch, three batches give the results of one."""
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 1)
    t = Tables(spark, sf0001)
    src, out = tempfile.mkdtemp(prefix="compact-in-"), tempfile.mkdtemp(prefix="compact-out-")
    t.reservations.repartition(3).write.parquet(os.path.join(src, "reservations.parquet"))

    def stream():
        return sources.table_stream(spark, src, "reservations", max_files_per_trigger=1)

    jobs.start_reservation_quarantine(stream(), t.business, out).awaitTermination()
    jobs.start_first_booked(stream(), out, ReportConfig()).awaitTermination()
    jobs.start_revision_ingest(stream(), out).awaitTermination()
    assert rows_of_spark(jobs.quarantine_table(spark, out).select("id", "reservation_id", "rule")) == rows_of_spark(
        q.reservation_quarantine(spark, sf0001))
    assert rows_of_spark(jobs.first_booked_table(spark, out).select("reservation_id")) == rows_of_spark(
        t.reservations.filter("created_at >= timestamp_ntz'2020-09-20 22:00:00'").select("reservation_id").distinct())
    assert rows_of_spark(RevisionStore(spark, out).revisions()) == rows_of_spark(t.reservations.distinct())


def test_quarantine_stream_matches_batch(spark, sf0001):
    got = rows_of_spark(q.streaming_reservation_quarantine(spark, sf0001))
    assert got == rows_of_spark(q.reservation_quarantine(spark, sf0001))


def test_unpaid_bookings_do_not_depend_on_arrival(spark, sf001, duck001):
    t = Tables(spark, sf001)
    src, deliver_bookings = _two_drops(spark, t.reservations, "reservations", "synced_at")
    paid, deliver_payments = _two_drops(spark, t.payment, "payment", "id")
    out = tempfile.mkdtemp(prefix="unpaid-")
    # Later payments arrive first, and some of them before their bookings.
    for bookings, payments in (("first", "second"), ("second", "first")):
        deliver_bookings(bookings)
        deliver_payments(payments)
        jobs.start_unpaid_bookings(sources.table_stream(spark, src, "reservations"),
                                   sources.table_stream(spark, paid, "payment"), out).awaitTermination()
    assert_same(jobs.unpaid_bookings_table(spark, out), duck001, ref.STREAMING_UNPAID_BOOKINGS_SQL)
