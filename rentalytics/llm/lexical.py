"""Rank documents for short queries ("items") by the words they share, straight from the texts.

One Aho-Corasick automaton holds every term of all items and is sent to the
tasks.  Each term stands between two blanks and so does each term of a text,
so only whole terms match.  A first scan counts in how many documents each
term occurs; a second one counts the terms of every document again, maps them
to the items that have them and adds up the items' scores.  No index of the
documents is built or stored, and a task keeps only its best documents per item.

Scores follow BM25 in whole numbers, so they are the same on every machine.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from operator import itemgetter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from rentalytics.llm.ranking import best_rows

#: Bytes of terms stay, A-Z in lower case; all other ASCII becomes a blank.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).translate(
    bytes(b + 32 if 65 <= b <= 90 else b for b in range(256)))
#: Longer texts are read in pieces of so many bytes, cut between terms.
PIECE_BYTES = 1 << 22
#: Term counts that a task scores at once.
GROUP_TERMS = 1 << 16
NO_ID = np.iinfo(np.int64).max


def pieces(text: bytes) -> Iterator[bytes]:
    """The terms of ``text`` between single bytes of white space, a long text in several parts."""
    plain, start = text.translate(PLAIN), 0
    while start < len(plain):
        end = plain.find(b" ", start + PIECE_BYTES)
        end = len(plain) if end < 0 else end
        yield b" %b " % plain[start:end]
        start = end


class Items(NamedTuple):
    """Items with the automaton of their terms; ``posted[t]:posted[t + 1]`` are the items that have term ``t``."""

    ids: list
    automaton: ahocorasick.Automaton
    posted: np.ndarray
    items: np.ndarray
    repeats: np.ndarray


def read_items(rows: list[tuple]) -> Items | None:
    """Items from (id, text in UTF-8) rows; ``None`` if none of them has a term."""
    terms = defaultdict(list)
    for item, (_, text) in enumerate(rows):
        for term, repeats in Counter(b"".join(pieces(text or b"")).split()).items():
            terms[term].append((item, repeats))
    if not terms:
        return None
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        automaton.add_word(f" {term.decode('latin-1')} ", number)
    automaton.make_automaton()
    posted = np.cumsum([0, *map(len, terms.values())])
    items, repeats = np.array([pair for pairs in terms.values() for pair in pairs], np.int64).T
    return Items([key for key, _ in rows], automaton, posted, items, repeats)


def count_terms(text: bytes, automaton: ahocorasick.Automaton) -> tuple[int, Counter]:
    """Number of terms of a text, and how often it has each term of the automaton."""
    length, found = 0, Counter()
    for piece in pieces(text):
        inside = np.frombuffer(piece, np.uint8) != 32
        length += int(np.count_nonzero(inside[1:] > inside[:-1]))
        found.update(map(itemgetter(1), automaton.iter(piece.decode("latin-1"))))
    return length, found


def _document_counts(texts: DataFrame, items: Items, shared) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and documents with each term of the items."""
    def count(batches):
        totals = np.zeros(len(items.posted) + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                length, found = count_terms(text.as_py(), shared.value.automaton)
                totals[0] += length > 0
                totals[1] += length
                totals[2 + np.fromiter(found, np.int64, len(found))] += 1
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals[some])], ["what", "n"])

    counted = texts.select("text").mapInArrow(count, "what long, n long").groupBy("what").agg(F.sum("n").alias("n"))
    totals = np.zeros(len(items.posted) + 1, np.int64)
    for what, n in counted.collect():
        totals[what] = n
    return int(totals[0]), int(totals[1]), totals[2:]


def add_up(documents: np.ndarray, terms: np.ndarray, parts: np.ndarray, items: Items, weights: np.ndarray,
           count: int) -> np.ndarray:
    """Scores of ``count`` documents by item from (document, term, part of the score) counts."""
    width = items.posted[terms + 1] - items.posted[terms]
    place = np.repeat(items.posted[terms] - np.cumsum(width) + width, width) + np.arange(width.sum())
    cell = np.repeat(documents, width) * len(items.ids) + items.items[place]
    scores = np.zeros(count * len(items.ids), np.int64)
    np.add.at(scores, cell, np.repeat(parts, width) * weights[place])
    return scores.reshape(count, -1)


def rank_documents(docs: DataFrame, items: DataFrame, *, best: int = 10, saturation: int = 8, length_share: int = 75,
                   block_bytes: int = 1 << 22) -> DataFrame:
    """The ``best`` documents for each item with a score above 0: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Terms are runs of ASCII letters and digits and of all other characters
    beyond ASCII; only A-Z are lower-cased.  ``saturation`` (tenths of a count)
    says how fast repeats of a term stop to matter, ``length_share`` (percent)
    how much long documents are held back.  A term that an item repeats counts
    repeatedly.  Equal scores go by the smaller ``doc_id``, null last.

    Every row of ``docs`` is a document; null and empty texts have no terms and
    never rank.  Equal rows of ``items`` are one item; an item without terms,
    or whose terms no document has, gets no row.

    Items are taken in blocks of about ``block_bytes`` of text, each of them
    sent to all tasks, so their number is not limited by memory.
    """
    spark, item_type = docs.sparkSession, items.schema["item_id"].dataType
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).where(F.length("text") > 0)
    schema = pa.schema([("item", pa.int64()), ("item_id", to_arrow_type(item_type)), ("doc_id", pa.int64()),
                        ("score", pa.int64())])
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    ranked = None
    for block in range(blocks):
        rows = (items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
                .select("item_id", F.col("text").cast("binary")).distinct().collect())
        read = read_items([tuple(row) for row in rows])
        if read is None:
            continue
        shared = spark.sparkContext.broadcast(read)
        n_docs, n_terms, holding = _document_counts(texts, read, shared)
        weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
        weights = np.repeat(weight, np.diff(read.posted)) * read.repeats

        def search(batches, shared=shared, weights=weights, n_docs=n_docs, n_terms=n_terms):
            asked = shared.value
            kept = np.zeros((3, 0), np.int64)
            least = np.ones(len(asked.ids), np.int64)
            ids, found = [], []

            def settle():
                nonlocal kept, ids, found
                scores = add_up(*np.concatenate(found, axis=1), asked, weights, len(ids))
                document, item = np.nonzero(scores >= least)
                new = np.stack([item, scores[document, item], np.array(ids, np.int64)[document]])
                kept = np.concatenate([kept, new], axis=1)
                kept = kept[:, best_rows(*kept, best)]
                full = np.flatnonzero(np.bincount(kept[0], minlength=len(least)) == best)
                last = np.searchsorted(kept[0], full, "right") - 1
                least[full] = kept[1][last]
                ids, found = [], []

            held = 0
            for batch in batches:
                for doc_id, text in zip(batch.column(0).fill_null(NO_ID).to_pylist(), batch.column(1)):
                    length, counts = count_terms(text.as_py(), asked.automaton)
                    if not counts:
                        continue
                    times = np.fromiter(counts.values(), np.int64, len(counts))
                    relative = 100 - length_share + length_share * length * n_docs // n_terms
                    parts = 1_000_000_000 * times // (1000 * times + saturation * relative)
                    found.append(np.stack([np.full(len(times), len(ids)), np.fromiter(counts, np.int64, len(times)), parts]))
                    ids.append(doc_id)
                    held += len(times)
                    if held >= GROUP_TERMS or len(ids) * len(asked.ids) >= 1 << 20:
                        settle()
                        held = 0
            if ids:
                settle()
            item, score, doc_id = kept
            yield pa.RecordBatch.from_arrays(
                [pa.array(item), pa.array([asked.ids[i] for i in item.tolist()], schema.field("item_id").type),
                 pa.array(doc_id, mask=doc_id == NO_ID), pa.array(score)], schema=schema)

        part = texts.mapInArrow(search, f"item long, item_id {item_type.simpleString()}, doc_id long, score long")
        place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
        part = (part.withColumn("rank", place).where(F.col("rank") <= best)
                .select("item_id", F.col("rank").cast("int"), "doc_id", "score"))
        ranked = part if ranked is None else ranked.unionByName(part)
    if ranked is None:
        return spark.createDataFrame([], f"item_id {item_type.simpleString()}, rank int, doc_id long, score long")
    return ranked
