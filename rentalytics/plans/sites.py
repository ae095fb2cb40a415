"""Site names that look like the same name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalytics.sources.tables import Tables

#: A typing error tells little about names shorter than this.
LEAST_LENGTH = 5
# White space of any Unicode kind.
SPACE = r"(?U)\s+"


def plain_name(name: Column) -> Column:
    """Lower case, without white space at the ends and with single spaces inside."""
    return F.lower(F.regexp_replace(F.regexp_replace(name, r"(?U)\A\s+|\s+\z", ""), SPACE, " "))


def shortened(name: Column) -> Column:
    """Hashes of a name and of all that is left of it without one of its characters."""
    places = F.sequence(F.lit(1), F.length(name))
    without = F.transform(places, lambda i: F.xxhash64(F.concat(F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1))))
    return F.array_distinct(F.array_append(without, F.xxhash64(name)))


def site_name_variants(t: Tables) -> DataFrame:
    """Pairs of site names that differ only in case, spacing (``edits`` 0) or one typing error (1).

    Two names one edit apart have a shortened form in common, so only names that
    share one are compared.
    """
    names = (t.locations.filter(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("sites"))
             .withColumn("plain", plain_name(F.col("name"))))
    forms = (names.filter(F.length("plain") >= LEAST_LENGTH).select("plain").distinct()
             .select("plain", F.explode(shortened(F.col("plain"))).alias("part")))
    other = forms.select(F.col("plain").alias("other"), "part")
    near = (forms.join(other, "part").filter(F.col("plain") != F.col("other")).select("plain", "other").distinct()
            .filter(F.levenshtein("plain", "other", 1) == 1))
    equal = names.select("plain", F.col("plain").alias("other")).distinct()
    pairs = near.withColumn("edits", F.lit(1)).unionByName(equal.withColumn("edits", F.lit(0)))
    first, second = (names.select(F.col("name").alias(f"{side}_name"), F.col("sites").alias(f"{side}_sites"),
                                  F.col("plain").alias(column)) for side, column in (("first", "plain"), ("second", "other")))
    return (pairs.join(first, "plain").join(second, "other").filter(F.col("first_name") < F.col("second_name"))
            .select("first_name", "second_name", "edits", "first_sites", "second_sites"))
