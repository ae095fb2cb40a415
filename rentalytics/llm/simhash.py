"""Near-duplicate documents by SimHash: fingerprints a few bits apart are linked.

The 64 bits are cut into blocks.  Two fingerprints that differ in at most
``max_distance`` bits agree in all but that many blocks, so they share at least
one choice of the remaining blocks; joining on each such choice finds every
close pair, and the bit distance is then checked.

Equal fingerprints are grouped first, so copies never meet pairwise.  Where
very many different fingerprints share the same blocks, they are linked
through the values between them instead of pair by pair.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalytics.llm.components import connected_components
from rentalytics.session import checkpoint_dir

BITS = 64
LANES = np.uint64(0x0101010101010101)


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The bits set in over half of the XXH64 values (seed 42) of a text's word shingles.

    A-Z are lower-cased and words split at ASCII white space.  Fewer words than
    a shingle needs form one shingle; no words give 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    span = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[start:end], 42)
                       for start, end in zip((ends - lengths).tolist(), ends[span - 1:].tolist())], np.uint64)
    # Eight bit counters share one 64-bit sum; 255 values cannot overflow a byte.
    padded = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
    padded[:len(hashes)] = hashes
    groups = padded.reshape(-1, 255)
    result = 0
    for shift in range(8):
        sums = ((groups >> np.uint64(shift)) & LANES).sum(axis=1, dtype=np.uint64)
        counts = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        for byte in np.flatnonzero(counts * 2 > len(hashes)):
            result |= 1 << (int(byte) * 8 + shift)
    return result


def fingerprints(docs: DataFrame, shingle_words: int, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` and the ``fingerprint`` of its ``text`` as a signed 64-bit number."""
    picked = docs.select(*columns, F.col("text").cast("binary").alias("_text"))

    def compute(batches):
        for batch in batches:
            values = np.fromiter((simhash(t, shingle_words) for t in batch.column("_text").to_pylist()),
                                 np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(values.view(np.int64))],
                                             names=[*columns, "fingerprint"])

    schema = picked.drop("_text").withColumn("fingerprint", F.lit(0).cast("long")).schema
    return picked.mapInArrow(compute, schema)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _block_keys(max_distance: int, blocks: int) -> Column:
    """One (choice, bits) key for each choice of ``blocks - max_distance`` blocks."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:])]
    chosen = [_signed(sum(kept)) for kept in combinations(masks, blocks - max_distance)]
    return F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
                     for i, mask in enumerate(chosen)])


def _within(radius: int) -> Column:
    """All values at most ``radius`` bits from the fingerprint."""
    flips = [_signed(sum(1 << bit for bit in bits)) for r in range(radius + 1) for bits in combinations(range(BITS), r)]
    return F.transform(F.array(*map(F.lit, flips)), lambda flip: F.col("fingerprint").bitwiseXOR(flip))


def close_links(distinct: DataFrame, max_distance: int, blocks: int = 5, crowded: int = 500) -> DataFrame:
    """Links (``a``, ``b``) that connect all ``fingerprint`` values at most ``max_distance`` bits apart.

    A key shared by more than ``crowded`` fingerprints is not joined with
    itself.  Its fingerprints meet at the values halfway between them: two of
    them are close exactly if some value lies within half the distance of
    both.  Each is linked to the smallest one met there, which connects the
    same fingerprints by a number of links in proportion to theirs.
    """
    keyed = distinct.select("fingerprint", F.explode(_block_keys(max_distance, blocks)).alias("key")).select(
        "fingerprint", "key.*")
    shared = keyed.groupBy("choice", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    keyed = keyed.join(shared, ["choice", "bits"]).checkpoint()
    few = keyed.where(F.col("n") <= crowded).select("choice", "bits", "fingerprint")
    pairs = few.select("choice", "bits", F.col("fingerprint").alias("a")).join(
        few.select("choice", "bits", F.col("fingerprint").alias("b")), ["choice", "bits"])
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    verified = pairs.where((F.col("a") < F.col("b")) & close).select("a", "b")

    many = keyed.where(F.col("n") > crowded).select("fingerprint").distinct()
    near = (many.select("fingerprint", F.explode(_within(max_distance // 2)).alias("between"))
            .groupBy("between").agg(F.min("fingerprint").alias("b")))
    far = many.select(F.col("fingerprint").alias("a"), F.explode(_within(max_distance - max_distance // 2)).alias("between"))
    return verified.union(far.join(near, "between").where("a != b").select("a", "b"))


def near_duplicates(docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2,
                    columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``columns`` of every document with its ``fingerprint``, ``group`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    between fingerprints at most ``max_distance`` bits apart (null if none of
    the group has an id); ``group`` is the same for exactly these documents.
    Null and empty texts have fingerprint 0 and are linked like others; repeated
    rows stay; an empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words, list(dict.fromkeys(["doc_id", *columns]))).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("_first"))
    roots = connected_components(close_links(distinct.select("fingerprint"), max_distance))
    grouped = (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("group", F.coalesce("root", "fingerprint")).drop("root"))
    lowest = grouped.groupBy("group").agg(F.min("_first").alias("component_id"))
    return marked.join(grouped.drop("_first").join(lowest, "group"), "fingerprint")
