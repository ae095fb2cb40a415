"""Drop lines that a site repeats over its pages: menus, banners, notices.

A line is boilerplate of its site if the pages that contain it make up more
than ``ratio`` of the site's pages.  Exact copies of a page count once, so a
page mirrored a thousand times is no proof that its lines are boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalytics.llm.joins import broadcast_if_small
from rentalytics.session import checkpoint_dir


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate(pages: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    """Per ``_site`` with any: the hashes of its boilerplate lines.

    Counts are grouped by (site, line), never by site alone.  The sets stay
    small: a site whose pages have ``n`` lines on average has at most
    ``n / ratio`` lines above the ratio.
    """
    page = F.xxhash64("text").alias("page")
    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(line) != "")
    seen = pages.select("_site", page, F.explode(F.array_distinct(F.transform(lines, _line_key))).alias("line"))
    repeated = (seen.groupBy("_site", "line").agg(F.count_distinct("page").alias("pages"))
                .where(F.col("pages") >= min_pages))
    sites = pages.select("_site", page).distinct().groupBy("_site").agg(F.count(F.lit(1)).alias("site_pages"))
    return (repeated.join(sites, "_site").where(F.col("pages") / F.col("site_pages") > ratio)
            .groupBy("_site").agg(F.collect_set("line").alias("_boilerplate")))


def drop_boilerplate_lines(docs: DataFrame, *, site: str = "source", ratio: float = 0.01,
                           min_pages: int = 5) -> DataFrame:
    """Remove boilerplate lines from ``text``; adds ``lines_dropped`` (replacing a column of that name).

    The ratio is low as most headers and footers belong to one section of a site
    and are on a few percent of its pages.  A line needs ``min_pages`` different
    pages, as a ratio says little about a site of a few pages.  Lines compare without surrounding spaces; blank lines
    stay.  Documents without a site form one site.  A null text stays null; a
    text of boilerplate alone becomes empty.  Every row is returned.
    """
    docs = (docs.drop("lines_dropped")
            .withColumn("_site", F.coalesce(F.concat(F.lit("="), F.col(site)), F.lit(""))))
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: (F.trim(line) == "") | ~F.array_contains("_boilerplate", _line_key(line)))
    checkpoint_dir(docs.sparkSession)
    found = boilerplate(docs, ratio, min_pages).checkpoint()
    hashes = found.agg(F.sum(F.size("_boilerplate"))).first()[0] or 0
    marked = docs.join(broadcast_if_small(found, hashes), "_site", "left")
    listed = F.col("_boilerplate").isNotNull() & F.col("text").isNotNull()
    return (marked.withColumn("_kept", F.when(listed, kept))
            .withColumn("lines_dropped", F.when(listed, F.size(lines) - F.size("_kept")).otherwise(0))
            .withColumn("text", F.when(F.col("lines_dropped") > 0, F.array_join("_kept", "\n")).otherwise(F.col("text")))
            .drop("_site", "_boilerplate", "_kept"))
