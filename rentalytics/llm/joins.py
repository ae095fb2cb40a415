"""Joins that depend on how large one side turned out to be."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, size: int, limit: int = 1_000_000) -> DataFrame:
    """``df`` with a broadcast hint if its measured ``size`` is at most ``limit``, else unchanged.

    The large side of a join then stays where it is.  Above the limit both
    sides are shuffled, and adaptive execution splits what is skewed.
    """
    return F.broadcast(df) if size <= limit else df
