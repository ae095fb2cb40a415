"""Mine hard negatives: vectors of another label that score almost as high as a positive.

Every vector stores its angles to a few reference directions.  The angle of an
anchor and a vector lies between the difference and the sum of their angles to
any reference, which bounds their cosine and, with both norms, their score.
Vectors are laid out by nearest reference and angle, so neighbours in a table
share narrow bounds.  They are read in windows, and only a window whose bounds
meet the scores that an anchor still looks for is multiplied out.

Components are whole numbers, so scores are exact and ties are real.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentalytics.llm.ranking import best_rows
from rentalytics.session import checkpoint_dir

#: Vectors that share one pair of bounds.
WINDOW = 256
#: Rounding of stored angles, in radians.
ANGLE_ERROR = 1e-5
#: Candidates that a task gathers before it keeps the best of them.
GATHERED = 1 << 20
LOWEST, HIGHEST = np.iinfo(np.int64).min + 1, np.iinfo(np.int64).max


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column as a matrix; short lists end in zeros."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    vectors = np.zeros((len(lengths), width))
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    vectors[np.repeat(np.arange(len(lengths)), lengths), place] = column.flatten().to_numpy(zero_copy_only=False)
    return vectors


def whole_vectors(column: pa.Array, width: int, scale: int) -> np.ndarray:
    return np.floor(matrix(column, width) * scale)


def angles_to(directions: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Angles in radians between every vector and every unit direction; a zero vector is at right angles."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.arccos(np.clip(vectors @ directions.T / np.where(norms > 0, norms, 1), -1, 1))


def reference_directions(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` unit vectors of ``sample``, each as far from the ones before as possible."""
    norms = np.linalg.norm(sample, axis=1)
    units = sample[norms > 0] / norms[norms > 0, None]
    if not len(units):
        return np.eye(1, sample.shape[1])
    chosen = [0]
    nearest = units @ units[0]
    while len(chosen) < min(count, len(units)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return units[chosen]


def score_bounds(angles: np.ndarray, norms: np.ndarray, near: np.ndarray, far: np.ndarray, shortest: float,
                 longest: float) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of each anchor with any vector of a window.

    ``near`` and ``far`` are the window's smallest and largest angle to every
    reference, ``shortest`` and ``longest`` its norms.
    """
    least = np.maximum(np.maximum(angles - far, near - angles).max(axis=1) - ANGLE_ERROR, 0)
    most = np.minimum(np.minimum(angles + far, 2 * np.pi - angles - near).min(axis=1) + ANGLE_ERROR, np.pi)
    high, low = np.cos(least), np.cos(most)
    high, low = (norms * cosine * np.where((cosine >= 0) == upper, longest, shortest)
                 for cosine, upper in ((high, True), (low, False)))
    return low - 1 - 1e-9 * abs(low), high + 1 + 1e-9 * abs(high)


def exact_scores(anchors: np.ndarray, vectors: np.ndarray, largest: float) -> np.ndarray:
    """Inner products; from 2**53 on, where doubles round, in integers of any size, cut to the range of a long."""
    if largest < 2 ** 53:
        return anchors @ vectors.T
    a, b = (np.array([[int(x) for x in row] for row in rows], object).reshape(rows.shape) for rows in (anchors, vectors))
    return np.clip(a @ b.T, LOWEST, HIGHEST).astype(np.int64)


class Anchors(NamedTuple):
    """A block of anchors and what they look for: ``starts[a]:starts[a + 1]`` are the searches of anchor ``a``.

    A search asks for scores from ``least`` to ``most``, among vectors of the
    anchor's own label or, if ``others``, among all other ones.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    angles: np.ndarray
    starts: np.ndarray
    least: np.ndarray
    most: np.ndarray
    others: bool


def search(batches, anchors: Anchors, scale: int, count: int):
    """Yield the ``count`` best vectors of a partition for each search: its number, ``vec_id`` and score."""
    norms = np.linalg.norm(anchors.vectors, axis=1)
    least, owner = anchors.least.copy(), np.repeat(np.arange(len(anchors.ids)), np.diff(anchors.starts))
    kept, gathered, held = np.zeros((3, 0), np.int64), [], 0
    some = np.flatnonzero(np.diff(anchors.starts))
    lowest, highest = np.full(len(norms), HIGHEST), np.full(len(norms), LOWEST)

    def settle():
        """Keep the best of what was gathered, and look for nothing worse from then on."""
        nonlocal kept, gathered, held
        anchor, score, vec_id = np.concatenate(gathered, axis=1) if gathered else np.zeros((3, 0), np.int64)
        width = np.diff(anchors.starts)[anchor]
        number = np.repeat(anchors.starts[anchor] - np.cumsum(width) + width, width) + np.arange(width.sum())
        found = np.stack([number, np.repeat(score, width), np.repeat(vec_id, width)])
        found = found[:, (found[1] >= least[number]) & (found[1] <= anchors.most[number])]
        kept = np.concatenate([kept, found], axis=1)
        kept = kept[:, best_rows(*kept, count, distinct=True)]
        full = np.flatnonzero(np.bincount(kept[0], minlength=len(least)) == count)
        least[full] = kept[1][np.searchsorted(kept[0], full, "right") - 1]
        lowest[some] = np.minimum.reduceat(least, anchors.starts[some]) if len(some) else 0
        gathered, held = [], 0

    settle()
    np.maximum.at(highest, owner, anchors.most)
    for batch in batches:
        ids, labels = (batch.column(name).to_numpy() for name in ("vec_id", "label"))
        vectors = whole_vectors(batch.column("embedding"), anchors.vectors.shape[1], scale)
        angles = matrix(batch.column("angles"), anchors.angles.shape[1])
        sizes = np.linalg.norm(vectors, axis=1)
        for first in range(0, len(ids), WINDOW):
            part = slice(first, first + WINDOW)
            low, high = score_bounds(anchors.angles, norms, angles[part].min(axis=0), angles[part].max(axis=0),
                                     sizes[part].min(), sizes[part].max())
            near = np.flatnonzero((high >= lowest) & (low <= highest))
            if not len(near):
                continue
            scores = exact_scores(anchors.vectors[near], vectors[part], norms[near].max() * sizes[part].max())
            fits = (scores >= lowest[near, None]) & (scores <= highest[near, None])
            anchor, row = np.nonzero(fits)
            right = (anchors.labels[near][anchor] != labels[part][row]) == anchors.others
            right &= anchors.ids[near][anchor] != ids[part][row]
            anchor, row = anchor[right], row[right]
            gathered.append(np.stack([near[anchor], scores[anchor, row].astype(np.int64), ids[part][row]]))
            held += len(row)
            if held >= GATHERED or first == 0:
                settle()
    settle()
    yield pa.RecordBatch.from_arrays([pa.array(column) for column in kept], ["search", "score", "vec_id"])


def _laid_out(vectors: DataFrame, width: int, directions: np.ndarray, scale: int) -> DataFrame:
    """Store angles with the vectors, ordered by nearest reference and the angle to it.

    The id is part of the order, so many equal vectors spread over partitions.
    """
    def measure(batches):
        for batch in batches:
            angles = angles_to(directions, whole_vectors(batch.column("embedding"), width, scale))
            nearest = angles.argmin(axis=1)
            stored = pa.ListArray.from_arrays(np.arange(0, angles.size + 1, angles.shape[1], dtype=np.int32),
                                              pa.array(angles.ravel()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, stored, pa.array(nearest), pa.array(angles.min(axis=1))],
                [*batch.schema.names, "angles", "nearest", "angle"])

    schema = ", ".join(f"{name} {kind}" for name, kind in vectors.dtypes)
    order = ["nearest", "angle", "vec_id"]
    return (vectors.mapInArrow(measure, f"{schema}, angles array<double>, nearest long, angle double")
            .repartitionByRange(*order).sortWithinPartitions(*order).drop("nearest", "angle").checkpoint())


def mine_hard_negatives(vectors: DataFrame, anchor: Column, *, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80, scale: int = 256, references: int = 8, sample: int = 512,
                        block: int = 4096) -> DataFrame:
    """Hard negatives of every vector for which ``anchor`` holds.

    ``vectors`` has ``vec_id``, ``label`` (whole numbers) and ``embedding``;
    other columns do not matter.  Each component ``x`` counts as
    ``floor(scale * x)``, and a score is an inner product.  An anchor's
    positives are the ``positives`` best vectors of its label.  For each of
    them, the result has the ``negatives`` best vectors of other labels that
    score at most as high and at least ``least_percent`` of it: ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.  Equal scores go by the smaller ``vec_id``.

    Vectors without id, label or components, and those with a null or
    non-finite component, take no part.  A vector shorter than the longest one
    counts as if it ended in zeros.  Rows repeated in full count once.  An
    anchor without positives, or a positive without fitting negatives, has no row.

    Reference directions come from ``sample`` vectors; they only decide how much
    is skipped, never the result.  Anchors are sent to the tasks in blocks of
    about ``block``, so their number is not limited by memory.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < float("inf")))
    usable = (vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding",
                             F.coalesce(anchor, F.lit(False)).alias("is_anchor"))
              .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite))
    width, count = usable.agg(F.max(F.size("embedding")), F.count(F.when(F.col("is_anchor"), 1))).first()
    width = width or 1
    picked = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").toArrow()
    directions = reference_directions(
        whole_vectors(picked.column(0).combine_chunks(), width, scale), references)
    laid = _laid_out(usable, width, directions, scale)

    def best(anchors: Anchors, most: int) -> DataFrame:
        shared = spark.sparkContext.broadcast(anchors)
        found = laid.select("vec_id", "label", "embedding", "angles").mapInArrow(
            lambda batches: search(batches, shared.value, scale, most), "search long, score long, vec_id long").distinct()
        place = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", place).where(F.col("rank") <= most)

    mined, blocks = None, -(-count // block)
    for number in range(blocks):
        rows = (laid.where(F.col("is_anchor") & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number))
                .select("vec_id", "label", "embedding").distinct().toArrow().combine_chunks())
        if not len(rows):
            continue
        ids, labels = (rows.column(name).to_numpy() for name in ("vec_id", "label"))
        own = whole_vectors(rows.column("embedding").combine_chunks(), width, scale)
        angles, each = angles_to(directions, own), np.arange(len(ids) + 1)
        anchors = Anchors(ids, labels, own, angles, each, np.full(len(ids), LOWEST), np.full(len(ids), HIGHEST), False)
        found = best(anchors, positives).orderBy("search", "rank").toArrow()
        owner, score, positive = (found.column(name).to_numpy() for name in ("search", "score", "vec_id"))
        fits = score >= 0
        owner, score, positive = owner[fits], score[fits], positive[fits]
        least = np.array([-(-least_percent * int(s) // 100) for s in score], np.int64)
        pairs = anchors._replace(starts=np.searchsorted(owner, each), least=least, most=score, others=True)
        named = pa.table({"search": np.arange(len(owner)), "anchor_id": ids[owner], "positive_id": positive,
                          "positive_score": score})
        part = (best(pairs, negatives).join(F.broadcast(spark.createDataFrame(named)), "search")
                .select("anchor_id", "positive_id", F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"),
                        "positive_score", F.col("score").alias("negative_score")))
        mined = part if mined is None else mined.unionByName(part)
    if mined is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    return mined
