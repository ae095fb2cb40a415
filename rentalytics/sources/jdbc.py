"""Reading source tables straight from the operational databases over JDBC.

Reports accept any ``DataFrame`` with the declared columns, so a JDBC read can
replace a Parquet extract.  A partitioned read splits the table by a numeric
column so that executors pull disjoint ranges in parallel; timestamps are read
zone-less.  Land the result with :func:`rentalytics.jobs.landing.land_tables`
before a run, so that every report of the run sees one consistent state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentalytics.sources.tables import SCHEMAS


def read_jdbc_table(spark: SparkSession, url: str, table: str, *, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int | None = None, properties: dict | None = None,
                    fetch_size: int = 10000) -> DataFrame:
    """Whole table, optionally split into ``num_partitions`` ranges of ``partition_column``."""
    reader = (spark.read.format("jdbc")
              .option("url", url)
              .option("dbtable", table)
              .option("preferTimestampNTZ", "true")
              .option("fetchsize", str(fetch_size)))
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    return project_to_schema(df, table)


def read_jdbc_query(spark: SparkSession, url: str, query: str, properties: dict | None = None) -> DataFrame:
    """Result of a query run at the source (filters or aggregates pushed by hand)."""
    reader = (spark.read.format("jdbc").option("url", url).option("query", query)
              .option("preferTimestampNTZ", "true"))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def project_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the declared columns of ``table`` (names match case-insensitively)."""
    schema = SCHEMAS.get(table)
    if schema is None:
        return df
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        if src is None:
            raise ValueError(f"{table}: source has no column {f.name}")
        cols.append(df[src].cast(f.dataType).alias(f.name))
    return df.select(*cols)
