"""Small relational helpers shared by the reports.

Each helper is a composition of built-in DataFrame operators so that the whole
plan stays inside Catalyst and whole-stage codegen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentalytics.functions.text import recode


def live(df: DataFrame, *cols: str) -> DataFrame:
    """Rows whose soft-deletion columns are all null (default ``deleted_at``)."""
    cols = cols or ("deleted_at",)
    return df.filter(reduce(lambda a, b: a & b, [F.col(c).isNull() for c in cols]))


def name_kept(name: Column, excluded: tuple[str, ...]) -> Column:
    """Site-name rule: non-null and not exactly one of ``excluded`` (SQL ``NOT IN``)."""
    cond = name.isNotNull()
    if excluded:
        cond = cond & ~name.isin(list(excluded))
    return cond


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column], keep: str = "last") -> DataFrame:
    """The row with the greatest (``keep="last"``) or least (``"first"``) ``order``
    tuple per key.

    Written as ``row_number() == 1`` over the key, which Spark plans with a
    partial group limit before the shuffle: each map partition keeps at most
    one row per key, so a hot key never gathers its rows in one task.  Make
    ``order`` unique per key (add a row id) for a deterministic pick.
    """
    if keep not in ("first", "last"):
        raise ValueError(f"keep must be 'first' or 'last', not {keep!r}")
    ordering = [c.desc_nulls_last() if keep == "last" else c.asc_nulls_first() for c in order]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def sum_or_zero(col: Column, name: str) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("long").alias(name)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, null when ``den`` is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def recode_column(df: DataFrame, column: str, mapping: dict) -> DataFrame:
    """Replace exact whole values of ``column`` through ``mapping``; others pass unchanged."""
    return df.withColumn(column, recode(F.col(column), mapping))
