"""Text parsing and rendering for the issue-tracker export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-value pattern of an issue-tracker key: four capitals, dash, digits.
ISSUE_KEY_PATTERN = r"\A[A-Z]{4}-[0-9]+\z"
_ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_SIGNED_INT_PATTERN = r"^\s*[+-]?[0-9]+\s*$"


def key_sequence(key: Column) -> Column:
    """Issue number: the key after its first five characters as a signed integer.

    Null when the rest is not an integer (``FLTO-``, ``FLTO-x12``) or overflows.
    """
    rest = F.substr(key, F.lit(6))
    return F.when(rest.rlike(_SIGNED_INT_PATTERN), F.trim(rest).try_cast("long"))


def iso_date_prefix(text: Column) -> Column:
    """First ten characters read strictly as ``yyyy-MM-dd``; null if unreadable."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(_ISO_DATE_PATTERN), F.try_to_date(head, "yyyy-MM-dd"))


def report_date(d: Column) -> Column:
    """Render a date as ``05-Sep-2021`` (English month abbreviations)."""
    return F.date_format(d, "dd-MMM-yyyy")


def recode(col: Column, mapping: dict) -> Column:
    """Exact whole-value recode; unmapped values and nulls pass unchanged, a value mapped to ``None`` becomes null."""
    if not mapping:
        return col
    keys, values = F.array(*map(F.lit, mapping)), F.array(*[F.lit(v).cast("string") for v in mapping.values()])
    place = F.array_position(keys, col)
    return F.when(place > 0, F.get(values, (place - 1).cast("int"))).otherwise(col)
