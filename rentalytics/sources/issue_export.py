"""Reading an issue-tracker CSV export.

Exports are wide CSV files with a header, quoted fields, doubled quotes and
summaries that span lines.  All columns are read as text; only the columns
the status report uses are kept, under the names of the ``issues`` table.

A quote that is never closed makes a CSV reader take the rows after it for the
rest of one field.  Such exports are read again by lines: a line that begins
with an issue key starts a row whatever the quotes before it say, so only the
row with the open quote is lost, and :func:`broken_export_rows` reports it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Export header names of the columns the report reads, and the table names they become.
EXPORT_COLUMNS = {
    "Issue key": "issue_key",
    "Security Level": "security_level",
    "Issue Type": "issue_type",
    "Summary": "summary",
    "Reporter": "reporter",
    "Status": "status",
    "Created": "created",
    "Updated": "updated",
}

# The start of an export row: an issue key in the first column.
_ROW_START = r'"?[A-Z]+-[0-9]+"?,'


def read_issue_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the export as text with its header, keeping multi-line quoted fields whole.

    Multi-line CSV is not splittable, so each file is one task; large exports
    should be delivered as several files.  Headers may repeat (the tracker
    repeats multi-valued fields); the first occurrence of each used column wins, and a
    missing one raises ``ValueError``.  Rows with broken quoting are left out.
    """
    raw = _read_csv(spark, path)
    if _swallows_rows(raw):
        rows = _rows_by_line(spark, path, raw.columns)
        raw = rows.where(~F.col("broken")).select(*[F.col("parsed")[name].alias(name) for name in raw.columns])
    return raw.select(*[_first_column(raw, header, name).alias(name) for header, name in EXPORT_COLUMNS.items()])


def broken_export_rows(spark: SparkSession, path: str) -> DataFrame:
    """Rows that :func:`read_issue_export` leaves out, as text, with the ``line`` of their file they start at."""
    raw = _read_csv(spark, path)
    rows = _rows_by_line(spark, path, raw.columns)
    return rows.where(F.col("broken") & F.lit(_swallows_rows(raw))).select("file", "line", "text")


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read
            .option("header", "true")
            .option("multiLine", "true")
            .option("escape", '"')
            .option("quote", '"')
            .option("inferSchema", "false")
            .option("mode", "PERMISSIVE")
            .csv(path))


def _swallows_rows(raw: DataFrame) -> bool:
    """Whether a field holds what looks like the start of another row."""
    fields = [F.coalesce(F.col(f"`{name}`").rlike(rf"\n{_ROW_START}"), F.lit(False)) for name in raw.columns]
    return not raw.where(reduce(Column.__or__, fields)).isEmpty()


def _rows_by_line(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Every row of the export with its ``text``, its ``parsed`` fields, and whether it is ``broken``.

    Within a stretch that begins with an issue key, a line belongs to the row
    before it if that has an open quote.
    """
    in_file = Window.partitionBy("file").orderBy("_id")
    so_far = in_file.rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("file", "_stretch").orderBy("_id").rowsBetween(Window.unboundedPreceding, -1)
    lines = (spark.read.text(path)
             .select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("_id"))
             .withColumn("line", F.row_number().over(in_file)))
    starts = F.col("value").rlike(rf"\A{_ROW_START}") | (F.col("line") <= 2)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    rows = (lines.withColumn("_stretch", F.sum(starts.cast("int")).over(so_far)).withColumn("_quotes", quotes)
            .withColumn("_open", F.coalesce(F.sum("_quotes").over(before), F.lit(0)) % 2)
            .withColumn("_row", F.sum((1 - F.col("_open")).cast("int")).over(so_far)).where("line > 1")
            .groupBy("file", "_row").agg(F.min("line").alias("line"), F.sum("_quotes").alias("_quotes"),
                                         F.sort_array(F.collect_list(F.struct("line", "value"))).alias("_lines"))
            .withColumn("text", F.array_join(F.transform("_lines", lambda part: part["value"]), "\n")))
    schema = ", ".join(f"`{name}` string" for name in [*columns, "_unreadable"])
    parsed = F.from_csv("text", schema, {"escape": '"', "multiLine": "true", "columnNameOfCorruptRecord": "_unreadable"})
    broken = (F.col("_quotes") % 2 == 1) | F.col("parsed._unreadable").isNotNull()
    return rows.withColumn("parsed", parsed).select("file", "line", "text", "parsed", broken.alias("broken"))


def _first_column(raw: DataFrame, header: str, name: str) -> Column:
    """The first column headed ``header`` (or ``name``).

    Where a header repeats, Spark adds each copy's position to its name.
    """
    for position, column in enumerate(raw.columns):
        if column in (header, f"{header}{position}", name):
            return F.col(f"`{column}`")
    raise ValueError(f"the issue export has no column {header!r}")
