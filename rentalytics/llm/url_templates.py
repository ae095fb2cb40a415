"""Judge urls by rules, and by what the rules say about pages with the same kind of path.

The paths of a host form a tree with a branch for every segment.  Numbers and
ids in segments become ``#``, and segments that few pages of a branch have
become ``*``.  Neighbouring branches whose pages are labelled and end alike, as
far as their numbers can tell, are merged: ``/{en|fr}/#`` stands for
``/en/17`` and ``/fr/4``.  A template is rejected if enough of the pages that
rules label in it are blocked.

Pages are counted by host and shape of the path first, so the tree is built
from few rows, and a host with very many pages is no larger than others.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalytics.llm.joins import broadcast_if_small
from rentalytics.session import checkpoint_dir

#: Numbers, and hexadecimal ids of eight or more digits.
VARIABLE = r"(?<![0-9A-Za-z])(?=[0-9A-Fa-f-]*[0-9])[0-9A-Fa-f]{8}[0-9A-Fa-f-]*(?![0-9A-Za-z])|[0-9]+"
COUNTS = ("pages", "blocked", "allowed", "ends")
BRANCH = "array<struct<names:array<string>,pages:bigint,blocked:bigint,allowed:bigint,ends:bigint>>"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a url; both empty without ``://``."""
    place = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.substr(url, place + 3)
    host = F.translate(F.regexp_extract(rest, r"\A[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return tuple(F.when(place > 0, part).otherwise("") for part in (host, path))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits a host or one above it and the start of the path; else null."""
    def fits(rule: str) -> Column:
        site, slash, start = rule.partition("/")
        return ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + start)

    longest = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in longest], F.lit(None).cast("string"))


def path_shape(path: Column) -> Column:
    """The path with ``#`` for numbers and ids, without slashes at its end."""
    return F.regexp_replace(F.regexp_replace(path, VARIABLE, "#"), "/+$", "")


def _alike(a: Column, b: Column, confidence: float) -> Column:
    """Whether two branches differ no more in any share of their pages than chance allows (Hoeffding's bound)."""
    room = math.sqrt(math.log(2 / (1 - confidence)) / 2) * (1 / F.sqrt(a["pages"]) + 1 / F.sqrt(b["pages"]))
    near = [F.abs(a[name] / a["pages"] - b[name] / b["pages"]) < room for name in COUNTS[1:]]
    return near[0] & near[1] & near[2]


def merged_branches(branches: Column, confidence: float) -> Column:
    """Join neighbours in a sorted array of branches as long as they are alike."""
    def add(done: Column, branch: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        names = F.concat(last["names"], branch["names"]).alias("names")
        both = F.struct(names, *[(last[name] + branch[name]).alias(name) for name in COUNTS])
        return (F.when(last.isNotNull() & _alike(last, branch, confidence),
                       F.concat(F.slice(done, 1, F.size(done) - 1), F.array(both)))
                .otherwise(F.concat(done, F.array(branch))).cast(BRANCH))

    return F.aggregate(branches, F.array().cast(BRANCH), add)


def path_templates(shapes: DataFrame, *, least_share: float = 0.01, confidence: float = 0.95) -> DataFrame:
    """Add ``template`` to ``shapes``: one row per ``host`` and ``shape`` with its ``pages``, ``blocked`` and ``allowed``.

    A branch keeps its own name if it has ``least_share`` of its parent's pages,
    so a parent has few such branches however many segments follow it.
    """
    segments = F.split("shape", "/")
    parents = F.aggregate(segments, F.array(F.xxhash64("host")),
                          lambda done, segment: F.array_append(done, F.xxhash64(F.element_at(done, -1), segment)))
    steps = (shapes.select("host", "shape", "pages", "blocked", "allowed",
                           F.posexplode(F.arrays_zip(segments.alias("segment"), parents.alias("parent")))
                           .alias("place", "step"))
             .where(F.col("step.segment").isNotNull())
             .select("host", "shape", "pages", "blocked", "allowed", "place", "step.parent", "step.segment",
                     (F.col("place") == F.size(segments) - 1).alias("last")))
    branches = steps.groupBy("parent", "segment").agg(
        *[F.sum(name).alias(name) for name in COUNTS[:3]],
        F.sum(F.when(F.col("last"), F.col("pages")).otherwise(0)).alias("ends"))
    whole = branches.groupBy("parent").agg(F.sum("pages").alias("_whole"))
    named = F.col("pages") >= F.col("_whole") * least_share
    sized = (branches.join(whole, "parent").withColumn("name", F.when(named, F.col("segment")).otherwise("*"))
             .groupBy("parent", "name").agg(*[F.sum(name).alias(name) for name in COUNTS]))
    branch = F.struct(F.array("name").alias("names"), *COUNTS)
    sorted_by = F.struct((F.col("blocked") / F.col("pages")).alias("b"), (F.col("allowed") / F.col("pages")).alias("a"),
                         F.col("name").alias("n"), branch.alias("branch"))
    merged = (sized.groupBy("parent").agg(F.sort_array(F.collect_list(sorted_by)).alias("sorted"))
              .select("parent", F.transform("sorted", lambda s: s["branch"]).alias("sorted"))
              .select("parent", F.explode(merged_branches(F.col("sorted"), confidence)).alias("m"))
              .select("parent", F.sort_array("m.names").alias("names")))
    title = (F.when(F.array_contains("names", "*"), F.lit("*")).when(F.size("names") == 1, F.get("names", F.lit(0)))
             .otherwise(F.concat(F.lit("{"), F.array_join("names", "|"), F.lit("}"))))
    titles = merged.select("parent", F.explode("names").alias("segment"), title.alias("title"))
    template = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "title"))), lambda s: s["title"]), "/")
    return (steps.join(titles, ["parent", "segment"], "left")
            .withColumn("title", F.coalesce("title", F.lit("*")))
            .groupBy("host", "shape").agg(template.alias("template"))
            .join(shapes, ["host", "shape"]))


def judge_urls(pages: DataFrame, rules: dict[str, str], *, url: str = "url", least_purity: float = 0.8,
               prior_pages: float = 4.0, least_share: float = 0.01, confidence: float = 0.95) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` to ``pages``, replacing such columns.

    ``rules`` maps ``host/path`` to ``block`` or ``allow``.  The longest rule
    that fits a url decides; ``rule`` is null if none does.  The pages that rules
    decide are the labels of their templates.  ``purity`` is the blocked share of
    a template's labelled pages, as if there were ``prior_pages`` more, half of
    them blocked.  Urls without a rule are blocked from ``least_purity`` on, so
    a template without labels never is.

    Every row is returned.  A null url, or one without ``://``, has an empty
    host and path.
    """
    checkpoint_dir(pages.sparkSession)
    added = ("host", "path", "rule", "verdict", "template", "purity")
    host, path = host_and_path(F.col(url))
    pages = pages.withColumns({"_host": host, "_path": path}).drop(*[name for name in added if name != url])
    pages = (pages.withColumn("_rule", matching_rule(F.col("_host"), F.col("_path"), rules))
             .withColumn("_shape", path_shape(F.col("_path"))))
    labels = {verdict: [rule for rule in rules if rules[rule] == verdict] for verdict in ("block", "allow")}
    shapes = (pages.groupBy(F.col("_host").alias("host"), F.col("_shape").alias("shape"))
              .agg(F.count(F.lit(1)).alias("pages"),
                   F.count(F.when(F.col("_rule").isin(labels["block"]), 1)).alias("blocked"),
                   F.count(F.when(F.col("_rule").isin(labels["allow"]), 1)).alias("allowed")).checkpoint())
    templates = path_templates(shapes, least_share=least_share, confidence=confidence).checkpoint()
    purity = (F.sum("blocked") + prior_pages / 2) / (F.sum(F.col("blocked") + F.col("allowed")) + prior_pages)
    judged = (templates.select("host", "shape", "template")
              .join(templates.groupBy("host", "template").agg(purity.alias("purity")), ["host", "template"]).checkpoint())
    judged = judged.select(F.col("host").alias("_host"), F.col("shape").alias("_shape"), "template", "purity")
    by_rule = F.when(F.col("_rule").isin(labels["block"]), "block").when(F.col("_rule").isNotNull(), "allow")
    verdict = F.coalesce(by_rule, F.when(F.col("purity") >= least_purity, "block").otherwise("allow"))
    return (pages.join(broadcast_if_small(judged, judged.count()), ["_host", "_shape"])
            .withColumn("verdict", verdict).drop("_shape")
            .withColumnsRenamed({"_host": "host", "_path": "path", "_rule": "rule"}))
