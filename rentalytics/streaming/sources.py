"""Streaming reads of landed source files with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentalytics.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, folder: str, table: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` as they arrive under ``<folder>/<table>.parquet``.

    The table may be one file or a folder of part files.  With ``file_glob``,
    the files of that name pattern in ``folder`` itself are streamed instead.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        return reader.option("pathGlobFilter", file_glob).parquet(folder)
    # A pattern that only this name matches: a stream takes a pattern, but not a plain file.
    return reader.parquet(f"{folder}/{table}.parque[t]")
