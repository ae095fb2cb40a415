"""The next row's value within a key, without gathering a key into one task.

``lead`` over ``Window.partitionBy(key)`` puts every row of a key in one
task, so a key holding a large share of the rows becomes a straggler.  Here
the rows are range-partitioned on ``(key, order)``, which cuts a hot key into
several slices; ``lead`` runs inside each (key, slice) group, and the last row
of a group takes the head of the next slice when that slice continues the same
key.  The slices are checkpointed so that a recomputed task sees the same
slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentalytics.session import checkpoint_dir


def next_in_key(df: DataFrame, key: str, order: list[str], value: str, name: str,
                num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: ``value`` of the next row of the same ``key`` in ``order`` (null for the last).

    ``order`` must make rows of a key unique (e.g. a time and a row id).
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [key, *order]
    ranged = (df.repartitionByRange(n, *sort_cols)
              .withColumn("_slice", F.spark_partition_id())
              .checkpoint(eager=True))
    # One row per slice: its first key and that row's value (bounded by the partition count).
    heads = (ranged.groupBy("_slice")
             .agg(F.min_by(F.struct(F.col(key).alias("k"), F.col(value).alias("v")),
                           F.struct(*sort_cols)).alias("h"))
             .select((F.col("_slice") - 1).alias("_slice"), F.col("h.k").alias("_head_key"),
                     F.col("h.v").alias("_head_value")))
    w = Window.partitionBy(key, "_slice").orderBy(*order)
    within = (ranged.withColumn(name, F.lead(value).over(w))
              .withColumn("_last", F.lead(F.lit(1)).over(w).isNull()))
    joined = within.join(F.broadcast(heads), "_slice", "left")
    continued = F.when(F.col("_last"), F.when(F.col(key) == F.col("_head_key"), F.col("_head_value")))
    return (joined.withColumn(name, F.when(F.col("_last"), continued).otherwise(F.col(name)))
            .drop("_slice", "_head_key", "_head_value", "_last"))


def running(df: DataFrame, keys: list[str], order: list[str], value: str, name: str, how: str = "sum",
            num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: ``value`` gathered up to each row of a key in ``order``.

    ``how`` is ``sum``, ``max``, or ``last`` for the last value that is not null.

    Rows are cut into slices as in :func:`next_in_key`.  What a slice leaves to
    the next one of the same key is a single row, so a key with a large share
    of the rows is spread over tasks.  Rows that agree in ``keys`` and ``order``
    may come in any sequence.
    """
    if how not in ("sum", "max", "last"):
        raise ValueError(f"how must be 'sum', 'max' or 'last', not {how!r}")
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [*keys, *order]
    ranged = (df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
              .withColumn("_slice", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id())
              .checkpoint(eager=True))

    def collected(column, window=None):
        total = {"sum": F.sum, "max": F.max}.get(how, lambda c: F.last(c, ignorenulls=True))(column)
        return total if window is None else total.over(window)

    so_far = Window.partitionBy(*keys, "_slice").orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    within = ranged.withColumn(name, collected(F.col(value), so_far))
    key = F.struct(*keys)
    # One row per slice: its first and last key, and what the last key has gathered in it.
    end = F.struct(key.alias("key"), F.col(name).alias("value"))
    ends = (within.groupBy("_slice")
            .agg(F.min_by(key, F.col("_row")).alias("_first_key"), F.max_by(end, F.col("_row")).alias("_end"))
            .select("_slice", "_first_key", F.col("_end.key").alias("_key"), F.col("_end.value").alias("_left")))
    same_key = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, 0)
    before = ends.withColumn("_left", collected(F.col("_left"), same_key))
    # Empty slices have no row, so the slice before is the one before it in this table.
    in_order = Window.orderBy("_slice")
    carried = before.select("_slice", "_first_key", F.lag(F.struct("_key", "_left")).over(in_order).alias("_before"))
    joined = within.join(F.broadcast(carried), "_slice")
    goes_on = key.eqNullSafe(F.col("_first_key")) & F.col("_first_key").eqNullSafe(F.col("_before._key"))
    carry = F.when(goes_on, F.col("_before._left"))
    here = F.col(name)
    if how == "sum":
        whole = here + F.coalesce(carry, F.lit(0))
    elif how == "max":
        # Not ``greatest``, which does not take structs.
        whole = F.when(here.isNull() | (carry > here), carry).otherwise(here)
    else:
        whole = F.coalesce(here, carry)
    return joined.withColumn(name, whole).drop("_slice", "_row", "_first_key", "_before")
