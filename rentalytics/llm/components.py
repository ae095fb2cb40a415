"""Connected components of a link table by alternating star contraction.

Each pass points the neighbours of every node at the smallest node among
them, first for the larger neighbours, then for the smaller ones, until only
stars around each component's smallest node are left.  The number of passes
grows with the logarithm of the longest chain.  Links are only grouped to a
minimum and joined, so a node with very many links needs no large task, and
nothing but a count and a checksum reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalytics.session import checkpoint_dir


def _links(df: DataFrame, *ends: tuple[str, str]) -> DataFrame:
    """A (``node``, ``root``) row for each pair of columns that differ."""
    pairs = F.array(*[F.struct(F.col(a).alias("node"), F.col(b).alias("root")) for a, b in ends])
    return df.select(F.explode(pairs).alias("link")).select("link.*").where("node != root")


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every linked node except the roots; ``links`` has two columns of one type.

    ``root`` is the smallest node that can be reached.  Repeated links, links
    to oneself and links with a null are allowed and add nothing.
    """
    checkpoint_dir(links.sparkSession)
    a, b = links.columns
    stars = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct().checkpoint())
    before = None
    while True:
        both = _links(stars, ("node", "root"), ("root", "node"))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        larger = (both.join(lowest, "node").where(F.col("root") > F.col("node"))
                  .select(F.col("root").alias("node"), F.least("low", "node").alias("root")).distinct())
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        stars = _links(larger.join(lowest, "node"), ("node", "low"), ("root", "low")).distinct().checkpoint()
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root") % 1_000_000_007)).first()
        if state == before:
            return stars
        before = state
