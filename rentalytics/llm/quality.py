"""Score text quality with gradient-boosted trees over document statistics.

Each text is reduced to a row of statistics once.  The trees are fitted on a
bounded sample of labelled rows, splitting on histograms of the statistics, and
kept as flat arrays, so that numpy walks all trees for a whole batch at a time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalytics.session import checkpoint_dir

FEATURES = ("log_bytes", "log_words", "log_lines", "word_bytes", "longest_word", "upper", "lower", "digit", "space",
            "beyond_ascii", "sentence_marks", "commas", "pipes", "quotes", "symbols", "byte_entropy", "distinct_words",
            "top_word", "distinct_lines", "line_words", "ended_lines")
_CLASSES = [np.frombuffer(chars, np.uint8) for chars in (
    bytes(range(65, 91)), bytes(range(97, 123)), b"0123456789", b" \t\n\r\x0b\x0c", bytes(range(128, 256)), b".!?",
    b",;:", b"|", b"\"'`", b"#$%&*+/<=>@[\\]^_{}~")]


def text_statistics(text: bytes | None) -> list[float]:
    """The values of ``FEATURES`` for a UTF-8 text; a null or empty text has 0 for all."""
    if not text:
        return [0.0] * len(FEATURES)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    share = counts[counts > 0] / len(text)
    words, lines = text.split(), [line.strip() for line in text.split(b"\n") if line.strip()]
    n_words, n_lines = max(1, len(words)), max(1, len(lines))
    seen: dict[bytes, int] = {}
    for word in words:
        seen[word] = seen.get(word, 0) + 1
    return [np.log1p(len(text)), np.log1p(len(words)), np.log1p(len(lines)), sum(map(len, words)) / n_words,
            max(map(len, words), default=0), *(counts[c].sum() / len(text) for c in _CLASSES),
            -(share * np.log2(share)).sum(), len(seen) / n_words, max(seen.values(), default=0) / n_words,
            len(set(lines)) / n_lines, len(words) / n_lines,
            sum(line.endswith((b".", b"!", b"?")) for line in lines) / n_lines]


class Trees(NamedTuple):
    """Complete binary trees, node ``i`` having the children ``2i + 1`` and ``2i + 2``."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row, all trees walked together."""
        at = np.zeros((len(rows), len(self.feature)), np.int64)
        trees, index = np.arange(len(self.feature)), np.arange(len(rows))[:, None]
        inner = self.feature.shape[1]
        while len(trees) and len(rows) and at[0, 0] < inner:
            at = 2 * at + 1 + (rows[index, self.feature[trees, at]] > self.threshold[trees, at])
        total = self.leaf[trees, at - inner].sum(axis=1) if len(trees) else 0.0
        return 1 / (1 + np.exp(-(self.base + total + np.zeros(len(rows)))))


def fit_trees(rows: np.ndarray, labels: np.ndarray, *, trees: int = 80, depth: int = 4, bins: int = 64,
              rate: float = 0.15, smoothing: float = 5.0) -> Trees:
    """Fit boosted trees to 0/1 labels under logistic loss.

    Without rows of both labels there is nothing to split on: every row then
    gets the smoothed share of label 1.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    base, inner = float(np.log(share / (1 - share))), 2 ** depth - 1
    if len(np.unique(labels)) < 2:
        none = np.zeros((0, inner))
        return Trees(base, none.astype(np.int64), none, np.zeros((0, inner + 1)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, rows.T)])
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf, score = np.zeros((trees, inner + 1)), np.full(len(rows), base)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve, at = labels - p, p * (1 - p), np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            gains, cuts = [], []
            for column in binned:
                cell = (at - first) * bins + column
                g, h = (np.bincount(cell, w, width * bins).reshape(width, bins).cumsum(axis=1) for w in (slope, curve))
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = (g ** 2 / (h + smoothing) + (all_g - g) ** 2 / (all_h - h + smoothing)
                        - all_g ** 2 / (all_h + smoothing))
                cuts.append(gain.argmax(axis=1))
                gains.append(gain.max(axis=1))
            best = np.argmax(gains, axis=0)
            for node in range(width):
                column, cut = best[node], cuts[best[node]][node]
                if gains[column][node] > 1e-6 and cut < len(edges[column]):
                    feature[tree, first + node], threshold[tree, first + node] = column, edges[column][cut]
            at = 2 * at + 1 + (rows[np.arange(len(rows)), feature[tree, at]] > threshold[tree, at])
        g, h = (np.bincount(at - inner, w, inner + 1) for w in (slope, curve))
        leaf[tree] = rate * g / (h + smoothing)
        score += leaf[tree, at - inner]
    return Trees(base, feature, threshold, leaf)


def document_statistics(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``statistics``) of every document."""

    def compute(batches):
        for batch in batches:
            rows = [text_statistics(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))],
                                             names=["doc_id", "statistics"])

    picked = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return picked.mapInArrow(compute, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, statistics array<double>")


def _matrix(rows: list) -> np.ndarray:
    return np.array(rows, np.float64).reshape(-1, len(FEATURES))


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, *, sample_rows: int = 20_000) -> DataFrame:
    """(``doc_id``, ``held_out``, ``score``) of every document; higher scores mean label 1 is likelier.

    Trees learn from about ``sample_rows`` rows, or fewer, of ``labels`` (doc_id,
    quality), drawn by a hash of the id, whose document is not ``held_out``.
    Documents labelled both 0 and 1 teach nothing.  Null and empty texts are
    scored like others; without labels every score is 0.5.
    """
    checkpoint_dir(docs.sparkSession)
    measured = document_statistics(docs).withColumn("held_out", held_out).checkpoint()
    agreed = (labels.groupBy("doc_id").agg(F.min("quality").alias("label"), F.max("quality").alias("_high"))
              .where("label = _high").drop("_high"))
    labelled = measured.where(~F.col("held_out")).join(agreed, "doc_id")
    share = sample_rows / max(1, labelled.count())
    sample = (labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
              .select("statistics", "label").toPandas())
    trees = fit_trees(_matrix(sample["statistics"].tolist()), sample["label"].to_numpy(np.float64))

    def score(batches):
        for batch in batches:
            rows = _matrix(batch.column("statistics").flatten().to_numpy(zero_copy_only=False))
            scores = np.concatenate([trees.probability(part) for part in np.array_split(rows, len(rows) // 2000 + 1)])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(scores, pa.float64())],
                                             names=["doc_id", "held_out", "score"])

    schema = measured.select("doc_id", "held_out", F.lit(0.0).alias("score")).schema
    return measured.select("doc_id", "held_out", "statistics").mapInArrow(score, schema)
