"""Keeping booking state current from landed revision batches.

Every batch adds the revisions it is the first to bring to an append-only log.
Current state and state history are views of the log keyed by booking, so they
are the same whatever order or batches the revisions arrive in, a late revision
closes and opens the right intervals, and a stopped run goes on by merging its
last batch again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalytics.jobs.appended import AppendedTable
from rentalytics.plans.history import current_state, reservation_state_history
from rentalytics.sources.tables import SCHEMAS

#: Up to so many ids of a batch (8 bytes each) are sent to all tasks; more are shuffled.
BROADCAST_IDS = 1_000_000


class RevisionStore:
    """Revision log of bookings under ``root``, with their current state and history."""

    def __init__(self, spark: SparkSession, root: str):
        self.log = AppendedTable(spark, os.path.join(root, "revisions"), SCHEMAS["reservations"])

    def merge(self, batch: DataFrame) -> None:
        """Add the revisions of ``batch`` whose ``id`` the log does not hold yet, once each.

        Only the log's ids within the batch's range are read; new revisions
        carry new ids, so file statistics rule out most of the log.
        """
        low, high, count = batch.agg(F.min("id"), F.max("id"), F.count("id")).first()
        if not count:
            return
        ids = batch.select("id").distinct()
        held = (self.log.rows().filter(F.col("id").between(low, high)).select("id")
                .join(F.broadcast(ids) if count <= BROADCAST_IDS else ids, "id", "left_semi"))
        columns = SCHEMAS["reservations"].names
        self.log.append(batch.select(*columns).dropDuplicates(["id"]).join(held, "id", "left_anti").select(*columns))

    def revisions(self) -> DataFrame:
        """All merged revisions, once each."""
        return self.log.read()

    def current_state(self) -> DataFrame:
        return current_state(self.revisions())

    def state_history(self) -> DataFrame:
        return reservation_state_history(self.revisions())
