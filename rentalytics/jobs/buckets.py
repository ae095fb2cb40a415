"""Tables in hash buckets, of which a batch rewrites only those it changes.

Rows are filed by a hash of their key.  A batch writes new files beside the old
ones; then one commit, a single small file in the manifest, tells readers which
folder holds which bucket from then on.  All tables of a store change in the
same commit, so a batch that stops on the way leaves the state before it
readable, and readers never merge anything.  Replaced files stay on disk until
whoever runs the jobs removes them.  A store has one writer at a time.
"""

from __future__ import annotations

import json
import os
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentalytics.jobs.storage import table_exists

#: A table that is read from more folders than this is written anew by :meth:`BucketStore.tidy`.
MOST_FOLDERS = 32


class Table(NamedTuple):
    key: str
    schema: StructType


class Change(NamedTuple):
    """Rows written for ``buckets`` of ``table`` but not committed yet; they replace or join what is there."""

    table: str
    folder: str
    buckets: list[int]
    replace: bool


class BucketStore:
    """Bucketed ``tables`` under ``path``, with a ``note`` that each commit leaves for the next.

    The number of ``buckets`` is fixed by the first commit.  Choose it so that a
    bucket of the largest table is a few hundred megabytes.
    """

    def __init__(self, spark: SparkSession, path: str, tables: dict[str, Table], buckets: int = 32):
        self.spark, self.path, self.tables = spark, path, tables
        self._manifest = os.path.join(path, "manifest")
        state = {"number": -1, "buckets": buckets, "folders": {name: {} for name in tables}, "note": {}}
        if table_exists(spark, self._manifest):
            state = json.loads(spark.read.parquet(self._manifest).agg(F.max_by("state", "number")).first()[0])
        self._state = state

    @property
    def note(self) -> dict:
        return self._state["note"]

    def bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(F.col(key)), F.lit(self._state["buckets"])).cast("int")

    def buckets_of(self, rows: DataFrame, key: str) -> list[int]:
        """Buckets that the keys of ``rows`` fall into."""
        return sorted(row[0] for row in rows.select(self.bucket(key)).distinct().collect())

    def read(self, name: str, buckets: list[int] | None = None) -> DataFrame:
        """The committed rows of a table, or of some of its buckets."""
        table, parts = self.tables[name], []
        for folder, held in self._state["folders"][name].items():
            wanted = held if buckets is None else sorted(set(held) & set(buckets))
            if wanted:
                rows = self.spark.read.schema(StructType(table.schema.fields[:]).add("bucket", "integer"))
                parts.append(rows.parquet(os.path.join(self.path, folder)).where(F.col("bucket").isin(wanted)).drop("bucket"))
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], table.schema)

    def write(self, name: str, rows: DataFrame, buckets: list[int] | None = None, replace: bool = True) -> Change:
        """Write ``rows`` as the new content of ``buckets`` (default all), or next to it unless ``replace``.

        Large buckets are split over several tasks and small ones share a task.
        """
        buckets = list(range(self._state["buckets"])) if buckets is None else buckets
        folder = f"{name}-{uuid4().hex}"
        (rows.select(*self.tables[name].schema.names, self.bucket(self.tables[name].key).alias("bucket"))
         .hint("rebalance", F.col("bucket")).write.partitionBy("bucket").parquet(os.path.join(self.path, folder)))
        return Change(name, folder, buckets, replace)

    def written(self, change: Change) -> DataFrame:
        """The rows of a change, committed or not."""
        schema = StructType(self.tables[change.table].schema.fields[:]).add("bucket", "integer")
        return self.spark.read.schema(schema).parquet(os.path.join(self.path, change.folder)).drop("bucket")

    def commit(self, changes: list[Change], note: dict | None = None) -> None:
        """Make ``changes`` and the ``note`` visible at once."""
        folders = {name: dict(held) for name, held in self._state["folders"].items()}
        for change in changes:
            held = folders[change.table]
            if change.replace:
                held = {folder: sorted(set(have) - set(change.buckets)) for folder, have in held.items()}
            folders[change.table] = {f: have for f, have in held.items() if have} | {change.folder: change.buckets}
        state = self._state | {"number": self._state["number"] + 1, "folders": folders, "note": note or self.note}
        # One row in one file: it is there in full or not at all.
        (self.spark.createDataFrame([(state["number"], json.dumps(state))], "number long, state string").coalesce(1)
         .write.mode("append").parquet(self._manifest))
        self._state = state

    def tidy(self) -> None:
        """Put tables that many small batches were added to back into one folder each."""
        for name, folders in self._state["folders"].items():
            if len(folders) > MOST_FOLDERS:
                self.commit([self.write(name, self.read(name))])
