"""Turn raw documents into a training mix: five stages, each written before the next one starts.

Use::

    from corpus_pipeline import run
    mix = run(spark, "/data/corpus")      # <root>/documents.parquet and benchmark.parquet
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalytics.jobs.storage import output_root
from rentalytics.llm.decontamination import benchmark_matches
from rentalytics.llm.joins import broadcast_if_small
from rentalytics.llm.language import identify_languages
from rentalytics.llm.line_dedup import drop_boilerplate_lines
from rentalytics.llm.mixing import mix_sources, word_count
from rentalytics.llm.simhash import near_duplicates
from rentalytics.session import checkpoint_dir

#: A text whose words share no language to this degree is noise; texts in two languages score about 0.5.
LEAST_LANGUAGE_SCORE = 0.3


def _beside(docs: DataFrame, results: tuple[str, ...], stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``stage``, whose operator adds the columns ``results``, and return the columns of ``docs`` alone.

    Columns of ``docs`` with such a name are renamed meanwhile, so they keep their values.
    """
    own = {name: f"_own_{name}" for name in results}
    changed = stage(docs.withColumnsRenamed(own)).drop(*results)
    return changed.withColumnsRenamed({aside: name for name, aside in own.items()}).select(*docs.columns)


def _identity() -> tuple[Column, Column]:
    """Two plain columns that tell rows apart, also where ids are missing or repeated."""
    return F.coalesce(F.col("doc_id"), F.lit(-1)).alias("_doc"), F.xxhash64("text").alias("_text_hash")


def keep_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts without letters and texts in no recognisable language.

    Without any labelled text no language is known, and every text with a letter stays.
    """
    if docs.where("lang is not null and text is not null").isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))

    def stage(own: DataFrame) -> DataFrame:
        found = identify_languages(own, F.lit(True), columns=tuple(own.columns))
        return found.where((F.col("lang_pred") != "und") & (F.col("score") >= LEAST_LANGUAGE_SCORE))

    return _beside(docs, ("lang_pred", "score", "other_words"), stage)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove lines that a source repeats over its documents; ``n_chars`` follows the text."""
    def stage(own: DataFrame) -> DataFrame:
        cleaned = drop_boilerplate_lines(own)
        changed = F.when(F.col("lines_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
        return cleaned.withColumn("n_chars", changed.cast("long"))

    return _beside(docs, ("lines_dropped",), stage)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.

    Only keys are compared and grouped.  Texts stay where they are, unless so
    many are dropped that their keys cannot be sent to all tasks.
    """
    keys = ["_doc", "_text_hash"]
    marked = near_duplicates(docs.select("doc_id", "text", *_identity()), shingle_words=3, max_distance=2,
                             columns=("doc_id", *keys))
    rows = (marked.groupBy("group", F.col("doc_id").isNull().alias("_no_id"), *keys)
            .agg(F.count(F.lit(1)).alias("_rows")).checkpoint())
    first = rows.groupBy("group").agg(F.min(F.struct("_no_id", *keys)).alias("kept"))
    kept = first.select("kept._doc", "kept._text_hash")
    dropped = rows.join(kept, keys, "left_anti").select(*keys).checkpoint()
    # A document that is there several times, id and text alike, is kept once.
    repeated = rows.join(kept, keys, "left_semi").where("_rows > 1").select(*keys).checkpoint()
    aside = dropped.unionByName(repeated)
    named = docs.select("*", *_identity())
    once = named.join(broadcast_if_small(repeated, repeated.count()), keys, "left_semi").dropDuplicates(keys)
    return (named.join(broadcast_if_small(aside, aside.count()), keys, "left_anti").unionByName(once)
            .select(*docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    checkpoint_dir(spark)
    key = F.concat_ws(":", F.col("doc_id").cast("string"), F.xxhash64("text").cast("string"))
    leaks = benchmark_matches(docs.select(key.alias("doc_id"), "text"), spark.read.parquet(f"{root}/benchmark.parquet"))
    leaks = leaks.select(F.col("doc_id").alias("_key")).distinct().checkpoint()
    return (docs.withColumn("_key", key).join(broadcast_if_small(leaks, leaks.count()), "_key", "left_anti")
            .select(*docs.columns))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents of the mix, with the words to take from each (``taken``, over ``size`` for repeats)."""
    return mix_sources(docs.withColumn("size", word_count(F.col("text")))).where(F.col("taken") > 0)


STAGES = [
    ("language", keep_languages),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's result stays in a folder of this run."""
    folder = f"{output_root(spark)}/corpus/{uuid4().hex}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
