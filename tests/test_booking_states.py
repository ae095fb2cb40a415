"""Stored booking states: any order and cut of the revisions, few rewritten buckets, and stopped batches."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rentalytics.jobs.booking_states import BookingStates
from rentalytics.jobs.buckets import MOST_FOLDERS, BucketStore, Table
from rentalytics.plans.history import current_state, reservation_state_history
from rentalytics.sources.tables import Tables
from tests.conftest import rows_of_spark


def files(root):
    return {os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet")}


def test_states_do_not_depend_on_batches(spark, sf0001):
    revisions = Tables(spark, sf0001).reservations
    first, second = revisions.randomSplit([0.5, 0.5], seed=3)
    root = tempfile.mkdtemp()
    for batch in (second, first, second, revisions.limit(0)):
        BookingStates(spark, root, buckets=4).merge(batch)
    states = BookingStates(spark, root)
    assert rows_of_spark(states.current_state()) == rows_of_spark(current_state(revisions))
    assert rows_of_spark(states.state_history()) == rows_of_spark(reservation_state_history(revisions))


def test_a_small_batch_rewrites_its_bucket_alone(spark, sf0001):
    revisions, root = Tables(spark, sf0001).reservations, tempfile.mkdtemp()
    last = revisions.agg(F.max("id")).first()[0]
    states = BookingStates(spark, root, buckets=16)
    states.merge(revisions.where(F.col("id") != last))
    before = files(root)
    states.merge(revisions.where(F.col("id") == last))
    added = {name for name in files(root) - before if "manifest" not in name}
    assert before <= files(root)
    assert len({os.path.dirname(name) for name in added}) == 1
    assert rows_of_spark(states.current_state()) == rows_of_spark(current_state(revisions))


def test_a_stopped_batch_changes_nothing(spark, sf0001, monkeypatch):
    revisions, root = Tables(spark, sf0001).reservations, tempfile.mkdtemp()
    states = BookingStates(spark, root, buckets=4)
    states.merge(revisions.where("id % 2 = 0"))
    before = rows_of_spark(states.state_history())
    monkeypatch.setattr(states.store, "commit", lambda *_: (_ for _ in ()).throw(OSError("made-up loss of the storage")))
    with pytest.raises(OSError):
        states.merge(revisions)
    assert rows_of_spark(BookingStates(spark, root).state_history()) == before


def test_tables_of_many_small_batches_are_tidied(spark):
    root = tempfile.mkdtemp()
    rows = spark.range(3).withColumn("v", F.lit("x"))
    store = BucketStore(spark, root, {"t": Table("id", rows.schema)}, buckets=2)
    change = store.write("t", rows, replace=False)
    # The same made-up batch under many names stands for as many batches.
    for number in range(MOST_FOLDERS + 1):
        os.symlink(os.path.join(root, change.folder), os.path.join(root, f"again-{number}"))
    store.commit([change._replace(folder=f"again-{number}") for number in range(MOST_FOLDERS + 1)], {"batches": 1})
    before = rows_of_spark(store.read("t"))
    store.tidy()
    again = BucketStore(spark, root, {"t": Table("id", rows.schema)})
    assert rows_of_spark(again.read("t")) == before and len(before) == 3 * (MOST_FOLDERS + 1)
    assert again.note == {"batches": 1} and len(again._state["folders"]["t"]) == 1
