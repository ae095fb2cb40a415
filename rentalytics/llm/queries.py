"""The operators of this package over whole tables: each function takes a session and the tables' folder."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalytics.jobs.storage import output_root
from rentalytics.llm.chunking import compare_with_edits
from rentalytics.llm.decontamination import benchmark_matches
from rentalytics.llm.hard_negatives import mine_hard_negatives
from rentalytics.llm.language import identify_languages
from rentalytics.llm.lexical import rank_documents
from rentalytics.llm.line_dedup import drop_boilerplate_lines
from rentalytics.llm.mixing import mix_sources, word_count
from rentalytics.llm.quality import score_quality
from rentalytics.llm.scoring import score_texts
from rentalytics.llm.simhash import near_duplicates
from rentalytics.llm.token_lengths import token_totals
from rentalytics.llm.url_templates import judge_urls
from rentalytics.llm.warc import read_archives, write_archives
from rentalytics.session import checkpoint_dir

HELD_OUT = "held_out"

#: Sections of sites to leave out or to keep; the longest that fits a url decides.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds`` (a null id counts as empty text)."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words the training mix takes from every document, sources weighted 1, 2, 3 in turn."""
    checkpoint_dir(spark)
    sizes = _read(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(sizes.checkpoint()).select("doc_id", "size", "source_size", "target", "taken")


def boilerplate_free_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that their source repeats over more than a hundredth of its documents."""
    docs = _read(spark, root, "documents").select("doc_id", "source", "text")
    return drop_boilerplate_lines(docs)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC archives and return what reading the archives back finds for each page."""
    folder = f"{output_root(spark)}/warc/{uuid4().hex}"
    archives = write_archives(_read(spark, root, "pages"), folder)
    return read_archives(archives, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    marked = near_duplicates(_read(spark, root, "documents"), shingle_words=3, max_distance=2)
    return marked.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two of three folds of the labelled ones."""
    docs = _read(spark, root, "documents")
    found = identify_languages(docs, _fold(3) != 1)
    return found.select("doc_id", (_fold(3) == 1).alias(HELD_OUT), "lang_pred", "score", "other_words")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four of five folds."""
    scored = score_quality(_read(spark, root, "documents"), _read(spark, root, "labels"), _fold(5) == 0)
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def edited_document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of a half-rewritten copy, and how much they share."""
    return compare_with_edits(_read(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, with the edits between item and passage."""
    return benchmark_matches(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Language-model score of every document, learned from nine of ten folds."""
    return score_texts(_read(spark, root, "documents"), _fold(10) == 0)


def token_totals_by_limit(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens of the corpus under every context limit (vocabulary from ``TOKENIZER_DIR``)."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_totals(_read(spark, root, "documents"), vocabulary)


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh label is moved on by one to make confusable rows."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _read(spark, root, "embeddings").withColumn("label", moved)
    return mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def documents_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that fit each benchmark item best by their words."""
    return rank_documents(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's url is to be crawled, by rules and by path templates that the rules label."""
    return judge_urls(_read(spark, root, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity")
