"""Label the language of every word with a linear-chain conditional random field.

A word is described by its affixes and inner n-grams of up to four bytes, and
by itself if it belongs to the lexicon of frequent words.  Learned transitions
keep neighbouring words together, so short and shared words follow their
context and a text may switch between languages.  Forward-backward gives each
word's probabilities, and a document gets the language with the highest mean.

Labelled documents are in one language each, so training texts are put
together from stretches of several documents; that is where switches are learned.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TABLE = 1 << 16
ORDERS = (2, 3, 4)
WORD = re.compile(r"[^\W\d_]+")
#: Keeps letters and bytes of non-ASCII characters; everything else separates words.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
BYTE_HASH = np.random.default_rng(11).integers(0, 1 << 32, (64, 256), np.uint32) | np.uint32(1)
STRETCH, SEQUENCE = 10, 40
#: Characters of a text that are described at once.
PIECE = 1 << 19


class Words(NamedTuple):
    """Feature rows by byte and order (0: none), where each word begins, and its lexicon row."""

    features: list[np.ndarray]
    starts: np.ndarray
    lexicon: np.ndarray


def describe(texts: list[str]) -> tuple[Words, np.ndarray]:
    """The words of all texts in order, and the number of words of each text."""
    parts = [text.lower().encode("utf-8", "replace").translate(LETTERS) for text in texts]
    data = np.frombuffer(b" " + b" ".join(parts) + b" " * max(ORDERS), np.uint8)
    blank = data == 32
    starts = np.flatnonzero(blank[:-1] & ~blank[1:])
    ends = np.cumsum([len(part) + 1 for part in parts])
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    size = len(data) - max(ORDERS)
    features, mixed, inner = [], BYTE_HASH[0][data[:size]], np.zeros(size, bool)
    for order in range(2, max(ORDERS) + 1):
        mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(2246822519) + BYTE_HASH[order][data[order - 1:][:size]]
        if order > 2:
            inner = inner | blank[order - 2:][:size]
        row = (mixed >> np.uint32(16)).astype(np.int64) + 1 + (order - 2) * TABLE
        row[inner | (blank[:size] & blank[1:size + 1])] = 0
        features.append(row)
    begin = np.zeros(size, np.int64)
    begin[starts] = starts
    place = np.minimum(np.arange(size) - np.maximum.accumulate(begin), len(BYTE_HASH) - 1)
    letters = np.where(blank[:size], np.uint32(0), BYTE_HASH[place, data[:size]])
    whole = np.add.reduceat(letters, starts, dtype=np.uint32)
    return Words(features, starts, (whole >> np.uint32(16)).astype(np.int64)), counts


class Model(NamedTuple):
    """Weights by feature and language, by lexicon word and language, and log transition scores."""

    languages: list[str]
    grams: np.ndarray
    lexicon: np.ndarray
    moves: np.ndarray

    def scores(self, words: Words) -> np.ndarray:
        """Log score of each language for each word, without context."""
        if not len(words.starts):
            return np.zeros((0, len(self.languages)), np.float32)
        total = self.grams[words.features[0]]
        for rows in words.features[1:]:
            total += self.grams[rows]
        return np.add.reduceat(total, words.starts) + self.lexicon[words.lexicon]


def posteriors(scores: np.ndarray, first: np.ndarray, moves: np.ndarray, length: int = 256) -> np.ndarray:
    """Probabilities of the languages for each word by forward-backward; ``first`` marks where texts begin.

    All texts are laid end to end and cut into rows of ``length`` words that
    are worked on side by side.  The product of a row's steps carries the exact
    state across its ends, so one very long text costs no more than many short.
    """
    n, k = scores.shape
    if not n:
        return scores
    rows = -(-n // length)
    weight = np.ones((rows * length, k))
    weight[:n] = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-30
    begins = np.ones(rows * length, bool)
    begins[:n] = first
    weight = np.ascontiguousarray(weight.reshape(rows, length, k).transpose(1, 0, 2))
    begins = np.ascontiguousarray(begins.reshape(rows, length).T)
    step = np.exp(moves)

    product = np.broadcast_to(np.eye(k), (rows, k, k)).copy()
    for t in range(length):
        moved = (product.reshape(-1, k) @ step).reshape(rows, k, k)
        moved[begins[t]] = product[begins[t]].sum(axis=2, keepdims=True) / k
        product = moved * weight[t][:, None, :]
        product /= product.sum(axis=(1, 2), keepdims=True)
    before, after = np.full((rows, k), 1 / k), np.full((rows, k), 1 / k)
    for row in range(1, rows):
        state = before[row - 1] @ product[row - 1]
        before[row] = state / state.sum()
    for row in range(rows - 2, -1, -1):
        state = product[row + 1] @ after[row + 1]
        after[row] = state / state.sum()

    result = np.empty_like(weight)
    state = before
    for t in range(length):
        state = np.where(begins[t][:, None], 1 / k, state @ step) * weight[t]
        state /= state.sum(axis=1, keepdims=True)
        result[t] = state
    state = after
    for t in range(length - 1, -1, -1):
        result[t] *= state
        state = np.where(begins[t][:, None], 1 / k, (state * weight[t]) @ step.T)
        state /= state.sum(axis=1, keepdims=True)
    result /= result.sum(axis=2, keepdims=True)
    return result.transpose(1, 0, 2).reshape(-1, k)[:n]


def fit(samples: list[tuple[str, str]], *, sequences: int = 1000, rounds: int = 40, rate: float = 0.1,
        decay: float = 1e-4, seed: int = 3) -> Model:
    """Fit a model to (text, language) samples by gradient steps on the likelihood of word labels."""
    random = np.random.default_rng(seed)
    words = [(WORD.findall(text), language) for text, language in samples]
    words = [(found, language) for found, language in words if found]
    languages = sorted({language for _, language in words})
    k = len(languages)
    grams, lexicon = np.zeros((1 + len(ORDERS) * TABLE, k), np.float32), np.zeros((TABLE, k), np.float32)
    if k < 2:
        return Model(languages, grams, lexicon, np.zeros((k, k)))
    pools = [[found for found, language in words if language == name] for name in languages]
    texts, labels = [], []
    for _ in range(sequences):
        chosen, tags, speaks = [], [], int(random.integers(k))
        while len(chosen) < SEQUENCE:
            pool = pools[speaks]
            found = pool[random.integers(len(pool))]
            at = int(random.integers(max(1, len(found) - STRETCH)))
            stretch = found[at:at + STRETCH]
            chosen += stretch
            tags += [speaks] * len(stretch)
            if random.random() < 0.3:
                speaks = int(random.integers(k))
        texts.append(" ".join(chosen[:SEQUENCE]))
        labels += tags[:SEQUENCE]
    described, _ = describe(texts)
    frequent = np.array([n >= 3 for n in np.bincount(described.lexicon, minlength=TABLE)], bool)
    truth = np.eye(k)[labels]
    spans = np.diff(described.starts, append=len(described.features[0]))
    lead = described.starts[0]
    moves = np.zeros((k, k))
    pairs = np.zeros((k, k))
    np.add.at(pairs, (np.array(labels).reshape(-1, SEQUENCE)[:, :-1], np.array(labels).reshape(-1, SEQUENCE)[:, 1:]), 1)
    moves = np.log((pairs + 1) / (pairs + 1).sum(axis=1, keepdims=True))
    first = np.arange(len(labels)) % SEQUENCE == 0
    squares = [np.full_like(grams, 1e-8), np.full_like(lexicon, 1e-8), np.full_like(moves, 1e-8)]
    for _ in range(rounds):
        model = Model(languages, grams, lexicon, moves)
        scores = model.scores(described)
        likely = posteriors(scores, first, moves, SEQUENCE)
        miss = (truth - likely).astype(np.float32)
        by_byte = np.repeat(miss, spans, axis=0)
        slopes = [np.stack([sum(np.bincount(rows[lead:], by_byte[:, c], len(grams)) for rows in described.features)
                            for c in range(k)], axis=1),
                  np.stack([np.bincount(described.lexicon, miss[:, c], TABLE) for c in range(k)], axis=1)
                  * frequent[:, None],
                  pairs - _expected_moves(scores, likely, moves)]
        slopes[0][0] = 0
        for weights, slope, square in zip((grams, lexicon, moves), slopes, squares):
            slope = slope - decay * len(labels) * weights
            square += slope ** 2
            weights += (rate * slope / np.sqrt(square)).astype(weights.dtype)
        grams[0] = 0
    return Model(languages, grams, lexicon, moves)


def _expected_moves(scores: np.ndarray, likely: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Expected number of each transition within the training sequences."""
    k = likely.shape[1]
    by_time = lambda values: values.reshape(-1, SEQUENCE, k).transpose(1, 0, 2)
    weight, likely, step = by_time(np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-30), by_time(likely), np.exp(moves)
    total, state = np.zeros((k, k)), np.full((weight.shape[1], k), 1 / k) * weight[0]
    for t in range(1, SEQUENCE):
        # Given the next word's language, the one before it follows from the forward state alone.
        came = state[:, :, None] * step
        came /= came.sum(axis=1, keepdims=True)
        total += (came * likely[t][:, None, :]).sum(axis=0)
        state = (state @ step) * weight[t]
        state /= state.sum(axis=1, keepdims=True)
    return total


def word_scores(texts: list[str], model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Scores of the words of all texts in order, and the number of words of each text.

    Long texts are described in pieces that end between words.
    """
    scores, counts = [np.zeros((0, len(model.languages)), np.float32)], np.zeros(len(texts), np.int64)
    if max(map(len, texts), default=0) <= PIECE:
        words, counts = describe(texts)
        return model.scores(words), counts
    for number, text in enumerate(texts):
        begin = 0
        while begin < len(text):
            end = text.find(" ", begin + PIECE)
            end = len(text) if end < 0 else end
            words, n = describe([text[begin:end]])
            scores.append(model.scores(words))
            counts[number] += n[0]
            begin = end
    return np.concatenate(scores), counts


def identify(texts: list[str], model: Model) -> list[tuple[str, float, int]]:
    """Per text: its language, the mean probability of it over all words, and the words labelled otherwise.

    A text without a letter is ``und`` with score 0.
    """
    scores, counts = word_scores(texts, model)
    ends = np.cumsum(counts)
    first = np.zeros(len(scores), bool)
    first[(ends - counts)[counts > 0]] = True
    sums = np.zeros((len(texts), len(model.languages)))
    other = np.zeros(len(texts), np.int64)
    if len(first) and model.languages:
        likely = posteriors(scores, first, model.moves)
        owner = np.repeat(np.arange(len(texts)), counts)
        for language in range(len(model.languages)):
            sums[:, language] = np.bincount(owner, likely[:, language], len(texts))
        other = np.bincount(owner, likely.argmax(axis=1) != sums.argmax(axis=1)[owner], len(texts)).astype(np.int64)
    result = []
    for text, total, n, foreign in zip(texts, sums, counts, other.tolist()):
        if n and model.languages and any(map(str.isalpha, text)):
            best = int(total.argmax())
            result.append((model.languages[best], min(1.0, float(total[best] / n)), foreign))
        else:
            result.append(("und", 0.0, 0))
    return result


def labelled_sample(docs: DataFrame, per_language: int) -> list[tuple[str, str]]:
    """At most ``per_language`` documents of each ``lang``, drawn by a hash of their id."""
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("_n"))
    # One row per language. A first draw of about twice as many keeps what is ranked small at any corpus size.
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("_n") < 2_000_000 * (per_language + 20)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    rows = (labelled.join(F.broadcast(sizes), "lang").where(drawn)
            .withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_language)
            .select("text", "lang").collect())
    return [tuple(row) for row in rows]


def identify_languages(docs: DataFrame, training: Column, *, per_language: int = 150,
                       columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``columns`` of every document with ``lang_pred``, ``score`` and ``other_words`` (replacing columns so named).

    The model learns from at most ``per_language`` documents of each language
    among those that ``training`` selects.  ``other_words`` counts words labelled
    with another language than the document's.  A null text, or one without a
    letter, is ``und`` with score 0; so is every text if nothing is labelled.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(sorted(labelled_sample(docs.where(training), per_language))))
    results = {"lang_pred": F.lit(""), "score": F.lit(0.0), "other_words": F.lit(0).cast("long")}
    kept = [name for name in columns if name not in results]
    names = [*kept, *results]
    picked = docs.select(*dict.fromkeys([*kept, "text"]))

    def label(batches):
        for batch in batches:
            texts, found, first = [text or "" for text in batch.column("text").to_pylist()], [], 0
            while first < len(texts):
                last, held = first, 0
                while last < len(texts) and held < 1 << 20:
                    held += len(texts[last])
                    last += 1
                found += identify(texts[first:last], model.value)
                first = last
            languages, scores, other = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept), pa.array(languages, pa.string()),
                 pa.array(scores, pa.float64()), pa.array(other, pa.int64())], names=names)

    return picked.mapInArrow(label, picked.select(*kept).withColumns(results).schema)
