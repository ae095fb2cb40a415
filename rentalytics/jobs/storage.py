"""Where runs write, and how they publish dated tables.

Each run overwrites the folder of its own ``run_date``-style partition, so a
rerun replaces only its own date, also by no rows at all.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentalytics.session import checkpoint_dir

OUTPUT_ROOT_CONF = "spark.rentalytics.outputRoot"


def output_root(spark: SparkSession) -> str:
    """Shared folder for published tables: ``spark.rentalytics.outputRoot`` if set,
    else a ``rentalytics`` folder beside the cluster's checkpoints."""
    configured = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if configured:
        return configured
    return os.path.join(checkpoint_dir(spark), "rentalytics")


def write_dated(df: DataFrame, path: str, column: str, value: date, fmt: str = "parquet") -> None:
    """Write ``df`` as the ``column=value`` partition of the table at ``path``, replacing only it.

    The partition's own folder is overwritten, so an empty ``df`` leaves an
    empty partition.  ``fmt`` is ``parquet`` or ``csv`` (with a header, text kept as is).
    """
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = (writer.option("header", "true").option("escape", '"')
                  .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    writer.save(os.path.join(path, f"{column}={value.isoformat()}"))


def read_dated(spark: SparkSession, path: str, column: str, value: date, fmt: str = "parquet",
               schema: StructType | None = None) -> DataFrame:
    """The ``column=value`` partition, with ``column`` last; an empty CSV partition needs its ``schema``."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("escape", '"').option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return (reader.load(os.path.join(path, f"{column}={value.isoformat()}"))
            .withColumn(column, F.lit(value.isoformat()).cast("date")))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path`` (its schema can be read)."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def run_concurrently(tasks, parallelism: int = 4) -> list:
    """Run independent Spark actions from a small thread pool; results keep task order."""
    if parallelism <= 1 or len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(lambda task: task(), tasks))
