"""Source readers: declared schemas and projection of differently cased source columns."""

import datetime as dt

import pytest

from rentalytics.sources.jdbc import project_to_schema
from rentalytics.sources.tables import SCHEMAS, read_table


def test_project_to_schema_matches_names_case_insensitively(spark):
    # Made-up rows shaped like a database table with upper-case and string-typed columns.
    df = spark.createDataFrame(
        [("7", "North", "5", "2021-01-01 00:00:00", None, "extra")],
        "ID string, NAME string, BUSINESS_ID string, CREATED_AT string, DELETED_AT string, OTHER string")
    out = project_to_schema(df, "locations")
    assert out.schema == SCHEMAS["locations"]
    assert tuple(out.collect()[0]) == (7, "North", 5, dt.datetime(2021, 1, 1), None)


def test_project_to_schema_reports_missing_columns(spark):
    df = spark.createDataFrame([(1,)], "id long")
    with pytest.raises(ValueError):
        project_to_schema(df, "locations")


def test_declared_schemas_read_every_table(spark, sf0001):
    for name, schema in SCHEMAS.items():
        assert read_table(spark, sf0001, name).schema == schema
