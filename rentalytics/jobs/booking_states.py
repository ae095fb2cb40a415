"""Every booking's states, kept ready to read while revisions arrive in batches.

Each revision is stored once, with the time the next one took its place and
the number of revisions its booking has.  Current state and state history are
then plain filters.  A batch lines up only the bookings in the buckets it
touches, and gives the same table in any order, any cut and any repetition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType, TimestampNTZType

from rentalytics.jobs.buckets import BucketStore, Table
from rentalytics.operators.sequence import next_in_key
from rentalytics.sources.tables import SCHEMAS

REVISION_COLUMNS = ["id", "reservation_id", "group_id", "reservation_status", "reservation_start_time",
                    "reservation_end_time", "created_at", "deleted_at"]


class BookingStates:
    """Revisions under ``root`` with the interval in which each was its booking's state."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 32):
        schema = (StructType([SCHEMAS["reservations"][name] for name in REVISION_COLUMNS])
                  .add("valid_to", TimestampNTZType()).add("revision_count", LongType()))
        self.store = BucketStore(spark, root, {"states": Table("reservation_id", schema)}, buckets)

    def merge(self, batch: DataFrame) -> None:
        """Add the revisions of ``batch``; those merged before change nothing."""
        buckets = self.store.buckets_of(batch, "reservation_id")
        if not buckets:
            return
        revisions = (self.store.read("states", buckets).select(*REVISION_COLUMNS)
                     .unionByName(batch.select(*REVISION_COLUMNS)).dropDuplicates(["id"]))
        lined = next_in_key(revisions, "reservation_id", ["created_at", "id"], "created_at", "valid_to")
        counts = lined.groupBy("reservation_id").agg(F.count(F.lit(1)).alias("revision_count"))
        self.store.commit([self.store.write("states", lined.join(counts, "reservation_id"), buckets)])

    def current_state(self) -> DataFrame:
        """Latest revision (greatest ``created_at``, then ``id``) of every booking."""
        return (self.store.read("states").where(F.col("valid_to").isNull())
                .select("reservation_id", "id", "group_id", "reservation_status", "reservation_start_time",
                        "reservation_end_time", "created_at", F.col("deleted_at").isNotNull().alias("is_deleted"),
                        "revision_count"))

    def state_history(self) -> DataFrame:
        """Every revision with the interval in which it was its booking's state."""
        return self.store.read("states").select(
            "id", "reservation_id", "reservation_status", "reservation_start_time", "reservation_end_time",
            F.col("created_at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))
