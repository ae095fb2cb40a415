"""Exact token counts of a corpus under every context limit.

Each document is encoded once and only its length kept.  Documents are counted
by length, and sums over all longer lengths then answer, for any limit: how
many documents fit, how many tokens they hold, and how many tokens remain if
longer documents are cut at the limit.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentalytics.session import checkpoint_dir

# Splits text before byte pairs are merged, as the published vocabulary files expect.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def encoding(vocabulary: bytes) -> tiktoken.Encoding:
    """A byte-pair encoding from the lines of a rank file: base64 token, space, rank."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def length_histogram(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """(``length``, ``documents``) over the whole texts; the rank file is read once, by the driver."""
    with open(vocabulary_path, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def lengths(batches):
        for batch in batches:
            encode = encoding(vocabulary.value).encode_ordinary
            found, documents = np.unique([len(encode(text or "")) for text in batch.column(0).to_pylist()],
                                         return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(documents, pa.int64())],
                                             names=["length", "documents"])

    return (docs.select("text").mapInArrow(lengths, "length long, documents long")
            .groupBy("length").agg(F.sum("documents").alias("documents")))


def totals_by_limit(histogram: DataFrame, step: int = 256) -> DataFrame:
    """One row per length that occurs, read as a context limit.

    ``documents`` have exactly this length; ``documents_within`` and
    ``tokens_within`` count those that fit; ``tokens_truncated`` is what is left
    of the corpus if every document is cut at the limit; ``quantile`` is the
    share of documents that fit.  The quantile q of the lengths is the first
    ``length`` whose ``quantile`` is at least q.

    Lengths are summed in ranges of ``step`` first, so no task sees them all.
    """
    tokens = F.col("length") * F.col("documents")
    ranges = histogram.withColumn("_range", F.floor(F.col("length") / step))
    longer = Window.orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    above = (ranges.groupBy("_range").agg(F.sum("documents").alias("_d"), F.sum(tokens).alias("_t"))
             .select("_range", F.coalesce(F.sum("_d").over(longer), F.lit(0)).alias("_above_d"),
                     F.coalesce(F.sum("_t").over(longer), F.lit(0)).alias("_above_t")))
    all_d, all_t = (F.lit(n or 0) for n in histogram.agg(F.sum("documents"), F.sum(tokens)).first())
    within = Window.partitionBy("_range").orderBy(F.col("length").desc()).rowsBetween(Window.unboundedPreceding, -1)
    over_d = F.col("_above_d") + F.coalesce(F.sum("documents").over(within), F.lit(0))
    over_t = F.col("_above_t") + F.coalesce(F.sum(tokens).over(within), F.lit(0))
    return (ranges.join(above, "_range")
            .withColumn("_over_d", over_d).withColumn("_over_t", over_t)
            .select("length", "documents",
                    (all_d - F.col("_over_d")).alias("documents_within"),
                    (all_t - F.col("_over_t")).alias("tokens_within"),
                    (all_t - F.col("_over_t") + F.col("length") * F.col("_over_d")).alias("tokens_truncated"),
                    ((all_d - F.col("_over_d")) / all_d).alias("quantile")))


def token_totals(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Totals for every context limit; a null text has 0 tokens, an empty table gives no rows."""
    checkpoint_dir(docs.sparkSession)
    return totals_by_limit(length_histogram(docs, vocabulary_path).checkpoint())
