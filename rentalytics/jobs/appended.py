"""Tables that batches only ever append to.

A batch writes its own rows and no others, so its cost does not grow with the
table.  Readers fold the rows of a key into one, by a rule that does not care
about order or repeats; a batch applied twice therefore changes nothing.
:meth:`AppendedTable.compact` writes the folded rows as a new generation, which
readers and later batches use from then on.  Old generations stay on disk until
whoever runs the jobs removes them.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalytics.jobs.storage import table_exists


class AppendedTable:
    """Rows of ``schema`` (a DDL string or ``StructType``) under ``path``; ``fold`` merges the rows of each key."""

    def __init__(self, spark: SparkSession, path: str, schema, fold: Callable[[DataFrame], DataFrame] = lambda df: df):
        self.spark, self.path, self.schema, self.fold = spark, path, schema, fold
        self._generations = os.path.join(path, "generations")

    def _folder(self) -> str:
        """The newest finished generation."""
        name = "first"
        if table_exists(self.spark, self._generations):
            name = self.spark.read.parquet(self._generations).agg(F.max_by("folder", "number")).first()[0]
        return os.path.join(self.path, f"rows-{name}")

    def append(self, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self._folder())

    def rows(self) -> DataFrame:
        """All rows as appended; none before the first batch."""
        folder = self._folder()
        if not table_exists(self.spark, folder):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(folder)

    def read(self) -> DataFrame:
        return self.fold(self.rows())

    def compact(self, keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> None:
        """Start a generation from the folded rows of ``keep``; call it only while nobody appends."""
        name = uuid4().hex
        self.fold(keep(self.rows())).write.parquet(os.path.join(self.path, f"rows-{name}"))
        number = self.spark.read.parquet(self._generations).count() if table_exists(self.spark, self._generations) else 0
        (self.spark.range(1).select(F.lit(number).cast("long").alias("number"), F.lit(name).alias("folder"))
         .write.mode("append").parquet(self._generations))
