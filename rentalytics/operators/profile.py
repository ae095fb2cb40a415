"""Column profile of text columns: filled values, distinct values, most frequent value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: ``count`` non-null values, ``unique`` distinct ones,
    ``top`` the most frequent (ties to the smallest in code-point order) and ``freq``.

    Values are counted per (column, value) first, so the per-column step sees
    only distinct values and combines them map-side: a column dominated by one
    value never gathers its rows in one task.  A column without values gets
    ``0, 0, null, null``.
    """
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], columns, "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    filled = F.col("value").isNotNull()
    best = F.min(F.when(filled, F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("v"))))
    stats = (per_value.groupBy("column_name")
             .agg(F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0)).cast("long").alias("count"),
                  F.count(F.when(filled, 1)).alias("unique"),
                  best.alias("best")))
    # Every profiled column gets a row, even when the input has no rows at all.
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (names.join(F.broadcast(stats), "column_name", "left")
            .select("column_name",
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
                    F.coalesce(F.col("unique"), F.lit(0)).cast("long").alias("unique"),
                    F.col("best.v").alias("top"), (-F.col("best.neg_n")).alias("freq")))
