"""Readers for the rental source tables (Parquet extracts, JDBC, CSV exports)."""

from rentalytics.sources.tables import SCHEMAS, Tables, read_table

__all__ = ["SCHEMAS", "Tables", "read_table"]
