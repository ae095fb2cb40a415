"""Declared schemas of the source tables and a lazy table loader.

Every read projects to a declared ``StructType`` so that reports never depend
on inferred types, and so that Parquet scans prune to the columns a plan uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampNTZType()
_L = T.LongType()
_S = T.StringType()
_I = T.IntegerType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "reservations": _schema(
        ("id", _L), ("reservation_id", _L), ("group_id", _L), ("reservation_status", _S),
        ("reservation_start_time", _TS), ("reservation_end_time", _TS), ("created_at", _TS),
        ("deleted_at", _TS), ("synced_at", _TS), ("note", _S)),
    "rental_vehicles": _schema(
        ("id", _L), ("reservation_id", _L), ("vehicle_id", _L), ("pickup_station_id", _L),
        ("return_station_id", _L), ("created_at", _TS), ("deleted_at", _TS)),
    "reservation_short": _schema(
        ("reservation_id", _L), ("reservation_status", _S), ("reservation_regist_type", _S),
        ("created_at", _TS), ("deleted_at", _TS)),
    "payment": _schema(
        ("id", _L), ("reservation_id", _L), ("pg_tid", _S), ("reservation_count", _I),
        ("amount", T.DoubleType()), ("currency", _S), ("paid_at", _TS), ("deleted_at", _TS)),
    "vehicles": _schema(
        ("id", _L), ("vehicle_id", _L), ("vin", _S), ("model_id", _L), ("group_id", _L),
        ("station_id", _L), ("created_at", _TS), ("deleted_at", _TS)),
    "vehicle_models": _schema(
        ("vehicle_model_id", _L), ("standard_model_id", _L), ("vehicle_model_name", _S),
        ("is_standard", _I), ("created_at", _TS), ("deleted_at", _TS)),
    "charge": _schema(
        ("id", _L), ("plan_name", _S), ("daily_rate", T.DoubleType()), ("currency", _S),
        ("created_at", _TS), ("deleted_at", _TS)),
    "chargevehicle": _schema(
        ("id", _L), ("vehicle_id", _L), ("charge_id", _L), ("created_at", _TS), ("deleted_at", _TS)),
    "business": _schema(
        ("id", _L), ("name", _S), ("country_id", _L), ("created_at", _TS), ("deleted_at", _TS)),
    "locations": _schema(
        ("id", _L), ("name", _S), ("business_id", _L), ("created_at", _TS), ("deleted_at", _TS)),
    "country": _schema(("id", _L), ("country_name", _S), ("iso_code", _S)),
    "issues": _schema(
        ("issue_key", _S), ("security_level", _S), ("issue_type", _S), ("summary", _S),
        ("reporter", _S), ("status", _S), ("priority", _S), ("created", _S), ("updated", _S),
        ("labels", T.ArrayType(_S, True)), ("description", _S)),
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet extract ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy, cached access to the source tables of one extract root.

    ``tables.reservations`` reads ``<root>/reservations.parquet`` once per
    instance; reports receive a ``Tables`` and pick what they need, so a plan
    scans only the tables (and, through pruning, the columns) it uses.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, frames: dict | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})
        # Relations a run has already materialised (e.g. the booking relation),
        # keyed by (name, configuration), so reports of the run reuse them.
        self.derived: dict = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name} was not supplied")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_frames(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, merged)
