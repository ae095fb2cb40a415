"""Runs repeated over changed, grown or empty sources."""

import os
from datetime import date

from pyspark.sql import functions as F

from rentalytics import queries
from rentalytics.config import ReportConfig
from rentalytics.jobs.landing import reservations_snapshot_landing
from rentalytics.jobs.storage import OUTPUT_ROOT_CONF
from rentalytics.jobs.weekly_run import weekly_statistics_run
from rentalytics.plans.analytics import monthly_reserved_minutes_by_model
from rentalytics.sources.tables import SCHEMAS, Tables
from rentalytics.streaming.sources import table_stream
from tests.conftest import rows_of_spark


def test_an_empty_rerun_replaces_the_old_rows(spark, sf0001, tmp_path):
    reservations = Tables(spark, sf0001).reservations
    day, root = date(2023, 1, 2), str(tmp_path)
    assert reservations_snapshot_landing(spark, reservations.limit(0), root, day).count() == 0
    assert reservations_snapshot_landing(spark, reservations, root, day).count() == reservations.count()
    other = reservations_snapshot_landing(spark, reservations.limit(5), root, date(2023, 1, 3))
    assert reservations_snapshot_landing(spark, reservations.limit(0), root, day).count() == 0
    assert other.count() == 5


def test_a_week_without_bookings_is_published(spark, sf0001, tmp_path):
    cfg = ReportConfig(as_of=date(2025, 1, 15))
    manifest = weekly_statistics_run(spark, Tables(spark, sf0001), str(tmp_path), cfg).collect()
    assert len(manifest) == 7


def test_a_grown_extract_reaches_the_state_tables(spark, sf0001, tmp_path):
    reservations = Tables(spark, sf0001).reservations
    source = str(tmp_path / "source")
    before = spark.conf.get(OUTPUT_ROOT_CONF, None)
    spark.conf.set(OUTPUT_ROOT_CONF, str(tmp_path / "out"))
    try:
        for rows in (reservations.limit(0), reservations.where("reservation_id % 3 = 0"), reservations):
            rows.write.mode("overwrite").parquet(os.path.join(source, "reservations.parquet"))
            state = queries.reservation_current_state_upsert(spark, source)
            assert state.count() == rows.select("reservation_id").distinct().count()
    finally:
        spark.conf.unset(OUTPUT_ROOT_CONF) if before is None else spark.conf.set(OUTPUT_ROOT_CONF, before)


def test_streams_read_one_table_as_file_or_folder(spark, tmp_path):
    rows = spark.createDataFrame([], SCHEMAS["payment"]).union(
        spark.range(6).select(*[F.col("id").cast(f.dataType) if f.name == "id" else F.lit(None).cast(f.dataType)
                                for f in SCHEMAS["payment"].fields]))
    rows.repartition(3).write.parquet(str(tmp_path / "parts" / "payment.parquet"))
    rows.write.parquet(str(tmp_path / "parts" / "payment_history.parquet"))
    rows.coalesce(1).write.parquet(str(tmp_path / "written"))
    (tmp_path / "single").mkdir()
    next((tmp_path / "written").glob("part-*.parquet")).rename(tmp_path / "single" / "payment.parquet")
    for layout in ("parts", "single"):
        seen = []
        stream = table_stream(spark, str(tmp_path / layout), "payment")
        (stream.writeStream.trigger(availableNow=True).option("checkpointLocation", str(tmp_path / f"{layout}-progress"))
         .foreachBatch(lambda batch, _: seen.extend(r.id for r in batch.collect())).start().awaitTermination())
        assert sorted(seen) == list(range(6))


def test_edited_bookings_and_copied_assignments_count_once(spark, sf0001):
    """Made-up revisions: four edits and a copied assignment change no minutes."""
    t, cfg = Tables(spark, sf0001), ReportConfig()
    once = t.with_frames(reservations=t.reservations.where("id is not null"))
    edits = t.reservations
    for n in range(1, 5):
        edits = edits.union(t.reservations.withColumn("id", -F.col("id") * 5 - n)
                            .withColumn("created_at", F.expr(f"created_at - interval {n} days")))
    repeated = t.with_frames(reservations=edits, rental_vehicles=t.rental_vehicles.union(t.rental_vehicles))
    assert rows_of_spark(monthly_reserved_minutes_by_model(repeated, cfg)) == rows_of_spark(
        monthly_reserved_minutes_by_model(once, cfg))
