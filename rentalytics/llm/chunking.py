"""Fingerprint documents by content-defined chunks and measure containment.

A rolling gear hash over the last 32 bytes decides where a chunk ends, so an
insertion or deletion moves only the boundaries beside it.  A fingerprint is
the set of a text's chunk digests, each carrying its chunk's length: the share
of a text's chunked bytes that another fingerprint also has tells how much of
the text the other one contains.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.pandas.types import to_arrow_type

GEAR = np.random.default_rng(32).integers(0, 1 << 32, 256, np.uint32)
SHORTEST, NORMAL, LONGEST = 16, 32, 255
# Before the normal length an end needs 6 zero bits, after it 4: lengths gather around the normal one.
STRICT, LOOSE = np.uint32(1 << 26), np.uint32(1 << 28)
LENGTH = np.uint64(255)


def chunk_ends(data: bytes) -> list[int]:
    """End offsets of the chunks; all but the last are 16 to 255 bytes long."""
    rolling = GEAR[np.frombuffer(data, np.uint8)]
    for width in (1, 2, 4, 8, 16):
        rolling[width:] = rolling[width:] + (rolling[:-width] << np.uint32(width))
    loose = np.flatnonzero(rolling < LOOSE)
    strict = loose[rolling[loose] < STRICT].tolist()
    loose = loose.tolist()
    ends, end = [], 0
    while end < len(data):
        normal, last = end + NORMAL - 1, min(end + LONGEST, len(data))
        early = bisect_left(strict, end + SHORTEST - 1)
        if early < len(strict) and strict[early] < normal:
            end = strict[early] + 1
        else:
            late = bisect_left(loose, normal)
            end = min(loose[late] + 1, last) if late < len(loose) else last
        ends.append(min(end, len(data)))
    return ends


def fingerprint(text: str) -> np.ndarray:
    """Sorted chunk digests: 56 bits of hash, then the chunk's length in 8 bits."""
    data = text.encode()
    ends = chunk_ends(data)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(data[start:end]) for start, end in zip([0, *ends], ends)], np.uint64)
    lengths = np.diff(np.array([0, *ends], np.int64)).astype(np.uint64)
    return np.unique((hashes & ~LENGTH) | lengths)


def containment(part: np.ndarray, whole: np.ndarray) -> float:
    """Share of the chunked bytes of ``part`` that ``whole`` also has; two empty texts contain each other."""
    if not len(part) or not len(whole):
        return float(len(part) == len(whole))
    found = whole[np.minimum(np.searchsorted(whole, part), len(whole) - 1)] == part
    return float((part[found] & LENGTH).sum() / (part & LENGTH).sum())


def _stretches(ids: DataFrame, count: int) -> list[int]:
    """First ids of about ``count`` stretches of equally many documents."""
    shares = [i / count for i in range(1, count)]
    lowest, others = ids.agg(F.min("_order"), F.percentile_approx("_order", shares, max(10_000, 4 * count))).first()
    return [] if lowest is None else sorted({lowest, *others})


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and a copy whose last half gives way to the next document's beginning.

    "Next" follows ascending ``doc_id``, the first document coming after the
    last; rows of one id follow the order of their text hashes, and a null id
    comes first.  The last ``floor(n / 2)`` of a text's ``n`` code points are
    replaced by the first as many of the next text, or by all it has.  Returns
    ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints and how much of
    the document's fingerprint the edited text (``near_edited``) and the next
    document (``near_next``) contain.  A null text counts as empty.

    Documents move once, to stretches of consecutive ids; the first document of
    a stretch also goes to the end of the stretch before it.
    """
    count = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("_order"))
    starts = np.array(_stretches(keyed, count), np.int64)

    @pandas_udf("array<int>")
    def stretches(order: pd.Series) -> pd.Series:
        """The id's own stretch and, for a first id, the one before."""
        own = np.searchsorted(starts, order, "right") - 1
        first = starts[own] == order.to_numpy()
        return pd.Series([[at, (at - 1) % len(starts)] if head else [at] for at, head in zip(own.tolist(), first)])

    def compare(batches):
        before = None
        for batch in batches:
            rows = []
            for doc_id, text, stretch, follows in zip(*(column.to_pylist() for column in batch.columns)):
                current = (doc_id, text, stretch, follows, fingerprint(text))
                if before and before[2] == stretch and not before[3]:
                    rows.append(_edited_row(before[0], before[1], before[4], text, current[4]))
                before = current
            yield pa.RecordBatch.from_pylist(rows, schema)

    id_type = docs.schema["doc_id"].dataType
    schema = pa.schema([("doc_id", to_arrow_type(id_type)), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                        ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                        ("near_edited", pa.float64()), ("near_next", pa.float64())])
    placed = keyed.select("doc_id", "text", "_order", F.posexplode(stretches("_order")).alias("_follows", "_stretch"))
    return (placed.repartition("_stretch")
            .sortWithinPartitions("_stretch", "_follows", "_order", F.xxhash64("text"))
            .select("doc_id", "text", "_stretch", F.col("_follows") == 1)
            .mapInArrow(compare, f"doc_id {id_type.simpleString()}, n_chars long, edited_sha256 string, "
                                 "fingerprint string, edited_fingerprint string, near_edited double, near_next double"))


def _edited_row(doc_id, text: str, own: np.ndarray, following: str, next_print: np.ndarray) -> dict:
    half = len(text) // 2
    edited = text[:len(text) - half] + following[:half]
    changed = fingerprint(edited)
    return {"doc_id": doc_id, "n_chars": len(text), "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
            "fingerprint": own.astype(">u8").tobytes().hex(), "edited_fingerprint": changed.astype(">u8").tobytes().hex(),
            "near_edited": containment(own, changed), "near_next": containment(own, next_print)}
