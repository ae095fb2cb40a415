"""The booking relation as a stored table that each weekly run only brings up to date.

A run takes the revisions that reached the source since the run before, finds
the bookings whose rows can have changed, and joins those again.  Their old rows
leave the relation and the new ones enter it; all other rows stay as they are.
A booking can change for three reasons: it has new revisions, a revision that
was too recent for the last reported week now counts, or its vehicles, their
models, plans or pickup sites changed.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentalytics.config import ReportConfig
from rentalytics.functions.periods import previous_week, ts_lit
from rentalytics.jobs.buckets import BucketStore, Table
from rentalytics.jobs.storage import run_concurrently
from rentalytics.plans.bookings import booking_assignments, booking_facts
from rentalytics.session import checkpoint_dir
from rentalytics.sources.tables import SCHEMAS, Tables

SOURCES = ["rental_vehicles", "locations", "vehicles", "vehicle_models", "chargevehicle", "charge"]
REVISION_COLUMNS = ["id", "reservation_id", "group_id", "reservation_status", "reservation_start_time",
                    "reservation_end_time", "created_at", "deleted_at", "synced_at"]
RELATION = (
    "id bigint, reservation_id bigint, vehicle_id bigint, pickup_station_id bigint, model_name string, "
    "reservation_start_time timestamp_ntz, reservation_end_time timestamp_ntz, reservated_at timestamp_ntz, group_id bigint")
RUN_COLUMNS = "run_date date, new_revisions long, added_rows long, removed_rows long, total_rows long"


class BookingRelation:
    """The stored relation under ``root``, with the revisions it was built from and a record of its runs.

    ``overlap`` is how long before the last run revisions are looked for again,
    for sources where rows can show up later than their ``synced_at`` says.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 32, overlap: timedelta = timedelta(0)):
        self.spark, self.overlap = spark, overlap
        revisions = StructType([SCHEMAS["reservations"][name] for name in REVISION_COLUMNS])
        marks = StructType.fromDDL("reservation_id bigint, mark double")
        self.store = BucketStore(spark, root, {"revisions": Table("reservation_id", revisions),
                                               "relation": Table("reservation_id", StructType.fromDDL(RELATION)),
                                               "marks": Table("reservation_id", marks)}, buckets)

    def relation(self) -> DataFrame:
        """The relation after the last finished run."""
        return self.store.read("relation")

    def runs(self) -> DataFrame:
        """One row per finished run."""
        rows = [(date.fromisoformat(run["run_date"]), *[run[name] for name in
                ("new_revisions", "added_rows", "removed_rows", "total_rows")]) for run in self.store.note.get("runs", [])]
        return self.spark.createDataFrame(rows, RUN_COLUMNS)

    def delivered(self) -> DataFrame:
        """Rows that every source table delivered to every run."""
        rows = [(date.fromisoformat(run["run_date"]), table, count) for run in self.store.note.get("runs", [])
                for table, count in run["delivered"].items()]
        return self.spark.createDataFrame(rows, "run_date date, source string, row_count long")

    def _arrived(self, source: Tables, since: datetime | None, until: datetime) -> DataFrame:
        """Revisions synced before ``until`` that no earlier run has, repeated rows included."""
        rows = source.reservations.select(*REVISION_COLUMNS).where(F.col("synced_at") < ts_lit(until))
        if since is None:
            return rows
        rows = rows.where(F.col("synced_at") >= ts_lit(since - self.overlap))
        if not self.overlap:
            return rows
        held = self.store.read("revisions").where(F.col("synced_at") >= ts_lit(since - self.overlap))
        return rows.join(held.select("id"), "id", "left_anti")

    def refresh(self, source: Tables, cfg: ReportConfig) -> None:
        """Bring the relation to ``cfg.as_of``: revisions synced before that day, counted to the end of its last week.

        Does nothing for a day that is not after the last run's.  Sites, vehicles, models
        and plans may change between runs; give all runs the same cutover and statuses.
        """
        runs, store = self.store.note.get("runs", []), self.store
        columns = store.tables["relation"].schema.names
        last = date.fromisoformat(runs[-1]["run_date"]) if runs else None
        if last and last >= cfg.as_of:
            return
        checkpoint_dir(self.spark)
        since = datetime.combine(last, time()) if last else None
        landed = store.write("revisions", self._arrived(source, since, datetime.combine(cfg.as_of, time())), replace=False)
        arrived = store.written(landed)
        revisions = store.read("revisions").unionByName(arrived)

        # Sums of hashes, as doubles below 2**53, tell whether a booking's assignments are the same as before.
        mark = F.sum(F.pmod(F.xxhash64("vehicle_id", "pickup_station_id", "model_name"), F.lit(1 << 40)).cast("double"))
        marks = booking_assignments(source, cfg).groupBy("reservation_id").agg(mark.alias("mark")).checkpoint()
        before = store.read("marks").withColumnRenamed("mark", "old")
        moved = (marks.join(before, "reservation_id", "full").where(~F.col("mark").eqNullSafe(F.col("old")))
                 .select("reservation_id").checkpoint())
        changes = [landed]
        if last:
            newly = F.col("created_at") > ts_lit(previous_week(last).end)
            newly &= F.col("created_at") <= ts_lit(previous_week(cfg.as_of).end)
            touched = (arrived.select("reservation_id").unionByName(revisions.where(newly).select("reservation_id"))
                       .unionByName(moved).distinct().checkpoint())
            source = source.with_frames(
                reservations=revisions.join(touched, "reservation_id", "left_semi"),
                rental_vehicles=source.rental_vehicles.join(touched, "reservation_id", "left_semi"))
            old = (store.read("relation", store.buckets_of(touched, "reservation_id"))
                   .join(touched, "reservation_id", "left_semi"))
            new = booking_facts(source, cfg).select(*columns).checkpoint()
            count = F.sum("sign")
            changed = (new.withColumn("sign", F.lit(1)).unionByName(old.withColumn("sign", F.lit(-1)))
                       .groupBy(*columns).agg(count.alias("change")).where(F.col("change") != 0).checkpoint())
            added, removed = changed.agg(*[F.coalesce(F.sum(F.greatest(F.lit(0), sign * F.col("change"))), F.lit(0))
                                           for sign in (1, -1)]).first()
            buckets = store.buckets_of(changed, "reservation_id")
            if buckets:
                kept = store.read("relation", buckets).join(touched, "reservation_id", "left_anti")
                entering = new.where(store.bucket("reservation_id").isin(buckets))
                changes.append(store.write("relation", kept.unionByName(entering), buckets))
        else:
            changes.append(store.write("relation", booking_facts(source.with_frames(reservations=revisions), cfg)))
            added, removed = store.written(changes[-1]).count(), 0
        stale = store.buckets_of(moved, "reservation_id")
        if stale:
            changes.append(store.write("marks", marks.where(store.bucket("reservation_id").isin(stale)), stale))

        counts = run_concurrently([arrived.count, *[source[name].count for name in SOURCES]])
        total = (runs[-1]["total_rows"] if runs else 0) + added - removed
        run = {"run_date": cfg.as_of.isoformat(), "new_revisions": counts[0], "added_rows": added, "removed_rows": removed,
               "total_rows": total, "delivered": dict(zip(["reservations", *SOURCES], counts))}
        store.commit(changes, {"runs": [*runs, run]})
        store.tidy()


def refresh_booking_relation(spark: SparkSession, source: Tables, root: str, cfg: ReportConfig,
                             run_dates: list[date]) -> DataFrame:
    """Catch up on the runs of ``run_dates`` that are still missing, oldest first, and report on them."""
    stored = BookingRelation(spark, root)
    for day in sorted(set(run_dates)):
        stored.refresh(source, replace(cfg, as_of=day))
    return stored.runs().where(F.col("run_date").isin(list(run_dates)))
