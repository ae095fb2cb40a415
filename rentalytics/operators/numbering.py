"""Gap-free 1-based row numbers in a total order, without a single-task window.

A global ``row_number()`` moves every row into one partition.  Here rows are
range-partitioned on the order, sorted inside each partition, and numbered by
their position plus the number of rows in all earlier partitions.  The ranged
data is checkpointed before positions are read, so a recomputed task after an
executor loss sees the same partitions and the same positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentalytics.session import checkpoint_dir


def number_rows(df: DataFrame, order: list[Column], name: str = "row_no",
                num_partitions: int | None = None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    # One row per partition: a bounded table, safe to number in one task and broadcast.
    offsets = (ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(
                   F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0))))
    local = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (ranged.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .withColumn(name, (F.col("_offset") + local + 1).cast("long"))
            .drop("_part", "_pos", "_offset"))
