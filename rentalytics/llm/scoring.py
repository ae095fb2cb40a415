"""Score texts with a bigram language model kept in a log-frequency Bloom filter.

The filter stores a word pair that occurs ``n`` times as the levels 1 to
``1 + log2(n)``; asking for one level after the other until one is missing gives
the count back, rounded down to a power of two.

A pair's probability is its stored count less a discount.  What the pairs
after a word leave of its count goes to single words by their exact counts, and
one count to all unknown ones, so the probabilities add up to one.

The filter grows with the corpus.  It is built in slices, sent out in parts, and
every part adds its share to each text's score.  A slice also has the counts of
the words its pairs begin with.  Only the ``HEAD`` most frequent words travel with
every part; a text's other words are joined with their counts.  That saves rows
and has no influence on scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from rentalytics.session import checkpoint_dir

HEAD = 200_000
SLICE_BITS = 1 << 23
PART_SLICES = 64
#: A small filter can afford to be almost free of errors.
LEAST_BITS = 1 << 20
#: Pairs after a word are dealt to one more slice for each so many times it occurs.
SPREAD = 1 << 15
BITS_PER_LEVEL, PROBES = 12, 6
DISCOUNT = 0.5
#: Lower-cases A-Z and makes all ASCII white space a space.
FOLD = bytes.maketrans(bytes(range(65, 91)) + b"\t\n\r\x0b\x0c", bytes(range(97, 123)) + b" " * 5)
#: Never part of UTF-8 text, so it can stand for the end of one.
END = b"\xff"
GROUP_BYTES = 1 << 18
#: Tokens that are looked up at once.
STEP = 1 << 17
#: Keys that a task counts before it sends them on; more of them repeat among many.
PACKED = 1_500_000
#: Text whose words are added up together.
BUCKET_BYTES = 1 << 24
UPPER = np.uint64(44)
_RANDOM = np.random.default_rng(9)
LETTER = _RANDOM.integers(0, 1 << 64, 256, np.uint64)
FACTOR = np.uint64(int(_RANDOM.integers(0, 1 << 61)) * 8 + 5)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(base: np.uint64, length: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(length - 1, base)]), dtype=np.uint64)


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, an end after each text, and the position of each end.

    Hashes are differences of a running sum over all bytes, scaled back to the
    start of the word, so no word is handled by itself.  Long texts are read in
    pieces that end between words.
    """
    whole, first, hashes, is_end = b" " + b"".join(text.translate(FOLD) + b" " + END + b" " for text in texts), 0, [], []
    while first < len(whole) - 1:
        # A piece begins and ends with a blank.
        last = whole.find(b" ", first + 2 * GROUP_BYTES)
        last = len(whole) - 1 if last < 0 else last
        data = np.frombuffer(whole, np.uint8, last + 1 - first, first)
        blank = data == 32
        edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        length = 1 << (len(data) - 1).bit_length()
        running = np.cumsum(LETTER[data] * _powers(FACTOR, length)[:len(data)], dtype=np.uint64)
        hashes.append(_mix((running[ends - 1] - running[starts - 1]) * _powers(INVERSE, length)[starts]))
        is_end.append(data[starts] == END[0])
        first = last
    return np.concatenate(hashes), np.flatnonzero(np.concatenate(is_end))


def groups(texts: pa.Array) -> Iterator[tuple[int, int, list[bytes]]]:
    """Runs of texts with about ``GROUP_BYTES`` together, each with its first and last position."""
    first, sizes = 0, pc.binary_length(texts).to_pylist()
    while first < len(sizes):
        last, held = first, 0
        while last < len(sizes) and held < GROUP_BYTES:
            held += sizes[last]
            last += 1
        yield first, last, texts.slice(first, last - first).to_pylist()
        first = last


class Head(NamedTuple):
    """Frequent words by ascending hash, their counts, the pair mass stored for each, and corpus totals.

    ``first`` has the position of the first word for each value of the upper hash bits.
    """

    words: np.ndarray
    counts: np.ndarray
    stored: np.ndarray
    first: np.ndarray
    total: int
    distinct: int

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Position of each hash among the words, -1 if it isn't one."""
        upper = (hashes >> UPPER).astype(np.int64)
        at, end = self.first[upper], self.first[upper + 1]
        found, left = np.full(len(hashes), -1), np.flatnonzero(at < end)
        while len(left):
            hit = self.words[at[left]] == hashes[left]
            found[left[hit]] = at[left[hit]]
            left = left[~hit]
            at[left] += 1
            left = left[at[left] < end[left]]
        return found

    def times(self, at: np.ndarray) -> np.ndarray:
        """Counts of the words at these positions, 0 for -1."""
        return np.append(self.counts, 0.0)[at]


def pair_keys(before: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A key for each pair of words; pairs after the same word sort together."""
    upper = (before >> np.uint64(40)) << np.uint64(40)
    return (upper | ((before * FACTOR + hashes) >> np.uint64(24))).view(np.int64)


def _levels(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts.astype(np.float64))[1]


def _discounted(levels: np.ndarray) -> np.ndarray:
    """What pairs held up to these levels count in the model."""
    return np.where(levels > 0, 2.0 ** (levels - 1) - DISCOUNT, 0.0)


def _probes(keys: np.ndarray, level: int, bits: np.ndarray | np.uint64):
    """For each probe in turn, the positions of the entries (key, ``level``) within slices of so many ``bits``."""
    at = _mix(keys.astype(np.uint64) + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64)))
    step = (at << np.uint64(32)) | (at >> np.uint64(32)) | np.uint64(1)
    for probe in range(PROBES):
        yield (((at + np.uint64(probe) * step) >> np.uint64(32)) * bits) >> np.uint64(32)


def slice_of(keys: np.ndarray, slices: int) -> np.ndarray:
    return (_mix(keys.astype(np.uint64)) >> np.uint64(33)).astype(np.int64) % slices


def pair_slices(pairs: np.ndarray, before: np.ndarray, times: np.ndarray, slices: int) -> np.ndarray:
    """The slice of each pair: one for all pairs after a word, several if it is frequent (``times``, 0 if not)."""
    return slice_of(before.view(np.int64) + pairs % (times.astype(np.int64) // SPREAD + 1), slices)


def build_slice(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """The number of bits in four bytes, then the bits."""
    levels = _levels(counts)
    size = max(int(levels.sum()) * BITS_PER_LEVEL, LEAST_BITS)
    bits = np.zeros(size, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for at in _probes(keys[levels >= level], level, np.uint64(size)):
            bits[at] = True
    return np.uint32(size).tobytes() + np.packbits(bits).tobytes()


def stored_counts(keys: np.ndarray, where: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Counts of the pairs in ``part`` (one row of bytes per slice), 0 for pairs it doesn't hold."""
    sizes = np.ascontiguousarray(part[:, :4]).view(np.uint32)[:, 0].astype(np.uint64)
    level, left = np.zeros(len(keys), np.int64), np.arange(len(keys))
    while len(left):
        asked, missing = int(level[left[0]]) + 1, np.zeros(len(left), bool)
        for at in _probes(keys[left], asked, sizes[where[left]]):
            # Most pairs fail an early probe; only the others are asked again.
            open_ = np.flatnonzero(~missing)
            at = at[open_]
            bits = part[where[left[open_]], (at >> np.uint64(3)) + np.uint64(4)] << (at & np.uint64(7)).astype(np.uint8)
            missing[open_[bits & 128 == 0]] = True
        left = left[~missing]
        level[left] = asked
    return _discounted(level)


def _added_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    held = np.concatenate(keys, axis=1)
    _, index, where = np.unique(held[0], return_index=True, return_inverse=True)
    return held[:, index], np.bincount(where, np.concatenate(counts), len(index)).astype(np.int64)


def _small(values: np.ndarray) -> bytes:
    """Whole numbers from 0 on in as few bytes each as the largest takes, which the first byte says."""
    kind = np.min_scalar_type(int(values.max(initial=0)))
    return bytes([kind.itemsize]) + values.astype(kind).tobytes()


def _from_small(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"u{data[0]}", offset=1).astype(np.int64)


def _to_bytes(keys: np.ndarray) -> list[bytes]:
    """Words, or pairs and the words before them, each of these once for all pairs in a row.

    A pair has the upper bytes of the word before it, so five more are enough.
    """
    if len(keys) == 1:
        return [keys.tobytes(), b"\x01"]
    begins = np.flatnonzero(np.r_[True, keys[1, 1:] != keys[1, :-1]])
    lower = np.ascontiguousarray(keys[0]).view(np.uint8).reshape(-1, 8)[:, :5]
    return [keys[1, begins].tobytes() + lower.tobytes(), _small(np.diff(np.r_[begins, keys.shape[1]]))]


def _from_bytes(data: bytes, runs: bytes) -> np.ndarray:
    runs = _from_small(runs)
    words = np.frombuffer(data, np.int64, len(runs) or len(data) // 8)
    if not len(runs):
        return words[None]
    lower = np.zeros((runs.sum(), 8), np.uint8)
    lower[:, :5] = np.frombuffer(data, np.uint8, offset=8 * len(runs)).reshape(-1, 5)
    before = np.repeat(words, runs)
    return np.stack([lower.view(np.int64)[:, 0] | (before >> 40 << 40), before])


def _count(docs: DataFrame, keys, place, finish, schema: str) -> DataFrame:
    """Count keys over whole texts and return what ``finish`` makes of each bucket's keys and counts.

    ``keys`` gives those of a group of texts as the first row of an array; for
    pairs, a second row has the words before.  ``place`` gives their buckets.  Keys travel
    packed, a row for each bucket, as most pairs of words are too rare to be
    worth a row of their own.
    """

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        values = np.concatenate(held, axis=1)
        _, index, n = np.unique(values[0], return_index=True, return_counts=True)
        found = values[:, index]
        bucket = np.concatenate([place(found[:, at:at + 100_000]) for at in range(0, len(n), 100_000)])
        order = np.argsort(bucket, kind="stable")
        numbers, first = np.unique(bucket[order], return_index=True)
        parts = (*zip(*map(_to_bytes, np.split(found[:, order], first[1:], axis=1))),
                 list(map(_small, np.split(n[order], first[1:]))))
        return pa.RecordBatch.from_arrays([pa.array(numbers), *(pa.array(part, pa.binary()) for part in parts)],
                                          names=["bucket", "keys", "runs", "counts"])

    def count(batches):
        held = []
        for batch in batches:
            for _, _, texts in groups(batch.column(0)):
                held.append(keys(texts))
                if sum(part.shape[1] for part in held) > PACKED:
                    yield packed(held)
                    held = []
        if held:
            yield packed(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n, size, limit = [], [], 0, 1_000_000
        for batch in batches:
            bucket = batch.column("bucket")[0].as_py()
            for values, runs, counts in zip(*(batch.column(name).to_pylist() for name in ("keys", "runs", "counts"))):
                n.append(_from_small(counts))
                found.append(_from_bytes(values, runs))
                size += len(n[-1])
            if size > limit:
                found, n = ([values] for values in _added_up(found, n))
                size = len(n[0])
                limit = max(limit, 2 * size)
        yield finish(bucket, *_added_up(found, n))

    return (docs.select("_text").mapInArrow(count, "bucket long, keys binary, runs binary, counts binary")
            .groupBy("bucket").applyInArrow(merge, schema))


def _word_counts(training: DataFrame, buckets: int) -> DataFrame:
    """``token`` (its hash) and ``n`` of every word."""
    def finish(_, found: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(n)], names=["token", "n"])

    return _count(training, lambda texts: tokens(texts)[0].view(np.int64)[None],
                  lambda found: slice_of(found[0], buckets), finish, "token long, n long")


def _filter_slices(training: DataFrame, frequent, slices: int) -> DataFrame:
    """The filter: a row per slice with its ``bits``, their number of ``entries`` and the words that its pairs follow.

    Frequent words can have pairs in several slices, so each gives a position
    (``common``) and the pair mass it holds (``mass``).  All pairs after another
    word are in one slice, which gives its hash (``words``), count and the share of the
    count that its pairs leave (``facts``).
    """

    def pairs(texts: list[bytes]) -> np.ndarray:
        hashes, _ = tokens(texts)
        # The last token is an end, as is the one before any other text.
        before = np.roll(hashes, 1)
        return np.stack([pair_keys(before, hashes), before.view(np.int64)])

    def place(found: np.ndarray) -> np.ndarray:
        before = found[1].view(np.uint64)
        return pair_slices(found[0], before, frequent.value.times(frequent.value.find(before)), slices)

    def finish(number: int, found: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        levels = _levels(n)
        words, where = np.unique(found[1], return_inverse=True)
        # Every word of a text is followed by one other, so its pairs add up to its count.
        count, mass = np.bincount(where, n), np.bincount(where, _discounted(levels))
        at = frequent.value.find(words.view(np.uint64))
        rare = at < 0
        facts = np.stack([count[rare], 1 - mass[rare] / count[rare]]).astype(np.float32)
        packed = (build_slice(found[0], n), at[~rare].tobytes(), mass[~rare].tobytes(), words[rare].tobytes(),
                  facts.tobytes())
        return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([int(levels.sum())]),
                                           *(pa.array([values], pa.binary()) for values in packed)],
                                          names=["slice", "entries", "bits", "common", "mass", "words", "facts"])

    return _count(training, pairs, place, finish, "slice long, entries long, bits binary, common binary, mass binary, "
                                                  "words binary, facts binary")


class Part(NamedTuple):
    """Slices from number ``first`` on: bits in a row each, and by ascending hash the rarer words their pairs follow."""

    first: int
    bits: np.ndarray
    words: np.ndarray
    facts: np.ndarray

    @classmethod
    def of(cls, rows, first: int, width: int) -> Part:
        rows = list(rows)
        bits = np.zeros((width, max((len(row["bits"]) for row in rows), default=8)), np.uint8)
        for row in rows:
            bits[row["slice"] - first, :len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
        words = np.frombuffer(b"".join(row["words"] for row in rows), np.int64)
        facts = [np.frombuffer(row["facts"], np.float32).reshape(2, -1) for row in rows]
        order = np.argsort(words)
        return cls(first, bits, words[order], np.concatenate([np.zeros((2, 0), np.float32), *facts], axis=1)[:, order])

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count of each word and the share that its pairs leave; 0 and 1 for unknown words."""
        if not len(self.words):
            return np.zeros(len(words)), np.ones(len(words))
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        count, left = self.facts[:, at]
        known = self.words[at] == words
        return np.where(known, count, 0.0), np.where(known, left, 1.0)


def _head(counts: DataFrame, size: int) -> Head:
    """The most frequent words, about ``size`` at most: all that occur more often than a count found by quantile."""
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    if distinct > size:
        least = counts.agg(F.percentile_approx("n", 1 - size / distinct, 100_000)).first()[0]
        counts = counts.where(F.col("n") > least)
    top = counts.toPandas()
    words = top["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    words = words[order]
    first = np.searchsorted((words >> UPPER).astype(np.int64), np.arange((1 << (64 - int(UPPER))) + 1))
    return Head(words, top["n"].to_numpy(np.float64)[order], np.zeros(len(words)), first, total, distinct)


def score_texts(docs: DataFrame, held_out: Column, *, head_words: int = HEAD) -> DataFrame:
    """Log10 probability of every text of ``docs``, learned from those not ``held_out``.

    A-Z are lower-cased, words split at ASCII white space, and each text ends
    with a token of its own.  Returns ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens that occur in training), ``train_tokens``, ``base_score``
    (single words, exact counts with 0.1 added) and ``score`` (the model).

    Null and empty texts consist of their end.  Each row counts and is scored
    by itself, repeated ones too; with nothing to learn from, all tokens are
    unknown and equally likely.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    docs = docs.select("doc_id", held_out.alias("held_out"),
                       F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("_text"))
    training = docs.where(~F.col("held_out"))
    buckets = (training.agg(F.sum(F.length("_text"))).first()[0] or 0) // BUCKET_BYTES + 1
    counts = _word_counts(training, buckets).checkpoint()
    head = _head(counts, head_words)
    send = spark.sparkContext.broadcast
    # A pair never has more levels than it occurs, so this many slices are enough.
    slices = head.total * BITS_PER_LEVEL // SLICE_BITS + 1
    built = _filter_slices(training, send(head), slices).checkpoint()
    entries = 0
    for row in built.select("entries", "common", "mass").toLocalIterator():
        entries += row["entries"]
        head.stored[np.frombuffer(row["common"], np.int64)] += np.frombuffer(row["mass"])
    frequent = send(head)
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    width = -(-slices // (entries * BITS_PER_LEVEL // (SLICE_BITS * PART_SLICES) + 1))
    scored = None
    for first in range(0, slices, width):
        rows = built.where(F.col("slice").between(first, first + width - 1)).select("slice", "bits", "words", "facts")
        piece = _score_part(numbered, frequent, send(Part.of(rows.toLocalIterator(), first, width)), slices)
        scored = piece if scored is None else scored.union(piece)

    smoothed = head.total + 0.1 * (head.distinct + 1)
    # What belongs to the whole text goes with its first word only, as the rest of these rows is sent around.
    once = F.coalesce("_at", F.lit(0)) == 0
    whole = ("doc_id", "held_out", "n_tokens", "_known", "_base", "score")
    rare = (scored.select("*", F.posexplode_outer("_rare").alias("_at", "_item"))
            .select("_row", F.when(once, F.struct(*whole)).alias("_text"), "_item.*")
            .join(counts, "token", "left"))
    n = F.coalesce("n", F.lit(0))
    chance = F.col("chance") + F.col("left") * F.greatest(n, F.lit(1)) / (head.total + 1)
    rare_base = F.when(F.col("token").isNotNull(), F.log10(n + 0.1))
    return (rare.groupBy("_row")
            .agg(F.first("_text.doc_id", True).alias("doc_id"), F.first("_text.held_out", True).alias("held_out"),
                 F.sum("_text.n_tokens").alias("n_tokens"), (F.sum("_text._known") + F.count("n")).alias("n_known"),
                 F.lit(head.total).cast("long").alias("train_tokens"),
                 (F.sum("_text._base") + F.coalesce(F.sum(rare_base), F.lit(0.0))
                  - F.sum("_text.n_tokens") * float(np.log10(smoothed))).alias("base_score"),
                 (F.sum("_text.score") + F.coalesce(F.sum(F.log10(chance)), F.lit(0.0))).alias("score"))
            .drop("_row"))


def _score_part(docs: DataFrame, frequent, part, slices: int) -> DataFrame:
    """What the tokens whose pair falls in this part add to each text; the first part also counts tokens.

    Words that aren't frequent are returned in ``_rare``, to be scored when their count is known.
    """
    id_type = docs.schema["doc_id"].dataType
    rare_type = pa.struct([("token", pa.int64()), ("chance", pa.float32()), ("left", pa.float32())])
    schema = pa.schema([("_row", pa.int64()), ("doc_id", to_arrow_type(id_type)), ("held_out", pa.bool_()),
                        ("n_tokens", pa.int64()), ("_known", pa.int64()),
                        ("_base", pa.float64()), ("score", pa.float64()), ("_rare", pa.list_(rare_type))])

    def score(batches):
        head, own = frequent.value, part.value
        first = own.first
        single = np.append(head.counts / (head.total + 1), 0.0)
        share = np.append(1 - head.stored / np.maximum(head.counts, 1), 1.0)
        known = np.append(np.log10(head.counts + 0.1), 0.0)
        for batch in batches:
            for low, high, texts in groups(batch.column("_text")):
                hashes, ends = tokens(texts)
                frequent_ones = np.zeros(len(hashes), bool)
                logs, base = np.zeros(len(hashes)), np.zeros(len(hashes))
                found = []
                for begin in range(0, len(hashes), STEP):
                    step = slice(begin, begin + STEP)
                    # The last token is an end, as is the one before any other text.
                    now, before = hashes[step], np.take(hashes, np.arange(begin, min(begin + STEP, len(hashes))) - 1)
                    at, before_at = head.find(now), head.find(before)
                    frequent_ones[step], base[step] = at >= 0, known[at]
                    keys, times = pair_keys(before, now), head.times(before_at)
                    where = pair_slices(keys, before, times, slices) - first
                    mine = np.flatnonzero((where >= 0) & (where < len(own.bits)))
                    times, left = times[mine], share[before_at[mine]]
                    other = np.flatnonzero(before_at[mine] < 0)
                    times[other], left[other] = own.find(before[mine[other]].view(np.int64))
                    stored = stored_counts(keys[mine], where[mine], own.bits)
                    chance = np.where(times > 0, stored / np.maximum(times, 1), 0.0)
                    is_rare = at[mine] < 0
                    logs[begin + mine[~is_rare]] = np.log10((chance + left * single[at[mine]])[~is_rare])
                    found.append((begin + mine[is_rare], chance[is_rare].astype(np.float32), left[is_rare].astype(np.float32)))
                rare, chance, left = (np.concatenate(parts) for parts in zip(*found))
                items = pa.StructArray.from_arrays(
                    [pa.array(hashes[rare].view(np.int64)), pa.array(chance), pa.array(left)], fields=list(rare_type))
                begins = np.concatenate([[0], ends[:-1] + 1])
                empty = np.zeros(high - low, np.int64)
                offsets = np.searchsorted(rare, np.append(begins, len(hashes))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(name).slice(low, high - low) for name in ("_row", "doc_id", "held_out")),
                    pa.array(ends + 1 - begins if first == 0 else empty),
                    pa.array(np.add.reduceat(frequent_ones.astype(np.int64), begins) if first == 0 else empty),
                    pa.array(np.add.reduceat(base, begins) if first == 0 else empty.astype(float)),
                    pa.array(np.add.reduceat(logs, begins)),
                    pa.ListArray.from_arrays(pa.array(offsets), items),
                ], schema=schema)

    return docs.mapInArrow(score, f"_row long, doc_id {id_type.simpleString()}, held_out boolean, "
                                  "n_tokens long, _known long, _base double, score double, "
                                  "_rare array<struct<token: long, chance: float, left: float>>")
