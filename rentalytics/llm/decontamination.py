"""Find benchmark passages in documents, slightly edited ones included.

A CGK embedding reads a text from a starting point and, at every step, notes
the character under a pointer and moves on or stays, as a shared random table
says for that step and character.  Two readings of passages a few edits apart
soon fall into step again, so their edit distance becomes a small Hamming
distance, and a few sampled positions are often equal.  Several independent
readings raise the recall.  Windows found this way are candidates; the edit
distance between the item and the text around them decides.

A window is ``WINDOW`` bytes and starts at a word, or at any character of three or
more bytes, as many such scripts set no spaces.  Each item offers several
windows, and only places that begin like one of an item's windows are read in
documents.  Items too short for a window, or with none but at their very
beginning, are searched for as they are.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

WINDOW = 32
STEPS = 2 * WINDOW
SAMPLED = 10
#: Lower-cases A-Z and turns all ASCII white space into spaces.
FOLD = bytes.maketrans(bytes(range(65, 91)) + b"\t\n\r\x0b\x0c", bytes(range(97, 123)) + b" " * 5)
#: Odd factors that hash the first bytes of a window; the embedding is sampled beyond them.
START_WEIGHTS = np.random.default_rng(8).integers(0, 1 << 32, 8, np.uint32) | np.uint32(1)


class Readings(NamedTuple):
    """Random moves by (reading, step, byte) and the sampled steps of every reading."""

    moves: np.ndarray
    sampled: np.ndarray
    weights: np.ndarray


def readings(repeats: int, seed: int) -> Readings:
    random = np.random.default_rng(seed)
    sampled = np.stack([np.sort(random.choice(np.arange(len(START_WEIGHTS), STEPS), SAMPLED, replace=False)) for _ in range(repeats)])
    return Readings(random.integers(0, 2, (repeats, STEPS, 256), np.uint8), sampled,
                    random.integers(1, 1 << 63, (repeats, SAMPLED), np.uint64) | np.uint64(1))


def window_keys(text: np.ndarray, starts: np.ndarray, how: Readings, repeat: int) -> np.ndarray:
    """The sampled positions of each window's embedding, hashed to 64 bits."""
    at, keys = starts.astype(np.int64), np.zeros(len(starts), np.uint64)
    chosen = dict(zip(how.sampled[repeat].tolist(), how.weights[repeat]))
    for step in range(int(how.sampled[repeat, -1]) + 1):
        seen = text[at]
        if step in chosen:
            keys += (seen.astype(np.uint64) + np.uint64(1)) * chosen[step]
            keys ^= keys >> np.uint64(29)
        at += how.moves[repeat, step][seen]
    return keys


def word_starts(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where windows can start in a folded text between zeros, and a 16-bit class of the first bytes there."""
    blank = text <= 32
    starts = np.flatnonzero((blank[:-1] & ~blank[1:]) | (text[1:] >= 0xE0)) + 1
    mixed = np.zeros(len(starts), np.uint32)
    for i, weight in enumerate(START_WEIGHTS):
        mixed += text[starts + i] * weight
        mixed ^= mixed >> np.uint32(15)
    return starts, (mixed >> np.uint32(16)) ^ (mixed & np.uint32(0xFFFF))


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts folded and set apart by zeros that no window can cross, with the offset of each."""
    gap = bytes(STEPS + len(START_WEIGHTS))
    lengths = np.array([len(gap)] + [len(t) + len(gap) for t in texts], np.int64)
    return np.frombuffer(gap + b"".join(t.translate(FOLD) + gap for t in texts), np.uint8), np.cumsum(lengths)[:-1]


def edit_distance_within(item: bytes, text: bytes) -> int:
    """Fewest edits that turn ``item`` into some part of ``text`` (bit-parallel, a column per byte)."""
    if item in text:
        return 0
    where: dict[int, int] = {}
    for i, byte in enumerate(item):
        where[byte] = where.get(byte, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best = distance
    for byte in text:
        match = where.get(byte, 0)
        across = (((match & up) + up) ^ up) | match | down
        rise, fall = down | (full & ~(across | up)), up & across
        distance += bool(rise & last) - bool(fall & last)
        best = min(best, distance)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | (full & ~((match | down) | rise)), rise & (match | down)
    return best


class Index(NamedTuple):
    """Sorted window keys of benchmark items for every reading, with the item and offset of each.

    ``exact`` finds the items that windows cannot be relied on for, if there are any.
    """

    items: list[tuple]
    exact: ahocorasick.Automaton | None
    classes: np.ndarray
    keys: list[np.ndarray]
    origins: list[np.ndarray]


def exact_search(items: list[tuple], wanted: np.ndarray) -> ahocorasick.Automaton | None:
    """An automaton that gives the numbers of the ``wanted`` items; ``None`` without any."""
    numbers: dict[bytes, list[int]] = {}
    for item in np.flatnonzero(wanted).tolist():
        numbers.setdefault(items[item][1], []).append(item)
    if not numbers:
        return None
    automaton = ahocorasick.Automaton()
    for text, same in numbers.items():
        automaton.add_word(text.decode("latin-1"), (len(text), same))
    automaton.make_automaton()
    return automaton


def index_items(items: list[tuple], how: Readings, windows: int, least_bytes: int) -> Index:
    """Index ``items`` (id, text) by up to ``windows`` windows each, those whose first bytes are rarest."""
    items = [(key, text.strip()) for key, text in ((k, (t or b"").translate(FOLD)) for k, t in items)
             if len(text.strip()) >= least_bytes]
    text, offsets = joined([t for _, t in items])
    starts, classes = word_starts(text)
    owner = np.searchsorted(offsets, starts, "right") - 1
    inside = starts - offsets[owner]
    fits = inside + WINDOW <= np.array([len(t) for _, t in items], np.int64)[owner] if items else inside < 0
    starts, classes, owner, inside = starts[fits], classes[fits], owner[fits], inside[fits]
    # In a document, an item's first word can hang on to what is before it.
    exact = exact_search(items, np.bincount(owner[inside > 0], minlength=len(items)) == 0)
    common, taken, chosen = Counter(classes.tolist()), Counter(), []
    for i in sorted(range(len(starts)), key=lambda i: (common[int(classes[i])], i)):
        if taken[owner[i]] < windows:
            taken[owner[i]] += 1
            chosen.append(i)
    wanted = np.zeros(1 << 16, bool)
    wanted[classes[chosen]] = True
    kept = np.flatnonzero(wanted[classes])
    keys, origins = [], []
    for repeat in range(len(how.moves)):
        found = window_keys(text, starts[kept], how, repeat)
        order = np.argsort(found)
        keys.append(found[order])
        origins.append(np.stack([owner[kept], inside[kept]], axis=1)[order])
    return Index(items, exact, wanted, keys, origins)


def _joined_on(before: int, after: int) -> bool:
    """Whether two bytes are letters or digits of one ASCII word."""
    return all(byte < 128 and chr(byte).isalnum() for byte in (before, after))


def find_items(texts: list[bytes], index: Index, how: Readings, max_edits: float) -> dict[tuple[int, int], int]:
    """Edits by (text number, item number) for every item found with at most ``max_edits`` per byte."""
    text, offsets = joined(texts)
    starts, classes = word_starts(text)
    starts = starts[index.classes[classes]]
    candidates = set()
    for repeat, (keys, origins) in enumerate(zip(index.keys, index.origins)):
        if not len(keys):
            continue
        maybe = np.zeros(1 << 18, bool)
        maybe[keys >> np.uint64(46)] = True
        for part in np.array_split(starts, len(starts) // 16_384 + 1):
            found = window_keys(text, part, how, repeat)
            likely = np.flatnonzero(maybe[found >> np.uint64(46)])
            low, high = (np.searchsorted(keys, found[likely], side) for side in ("left", "right"))
            for at, first, last in zip(part[likely].tolist(), low.tolist(), high.tolist()):
                candidates.update((item, at - inside) for item, inside in origins[first:last].tolist())
    edits: dict[tuple[int, int], int] = {}
    if index.exact is not None:
        for end, (size, items) in index.exact.iter(text.tobytes().decode("latin-1")):
            first = end - size + 1
            if size >= WINDOW or not (_joined_on(text[first - 1], text[first]) or _joined_on(text[end], text[end + 1])):
                number = int(np.searchsorted(offsets, first, "right")) - 1
                edits.update({(number, item): 0 for item in items})
    for item, at in sorted(candidates):
        passage = index.items[item][1]
        allowed = int(len(passage) * max_edits)
        number = int(np.searchsorted(offsets, at + len(passage) // 2, "right")) - 1
        if edits.get((number, item)) == 0:
            continue
        around = text[max(0, at - allowed):at + len(passage) + allowed].tobytes()
        distance = edit_distance_within(passage, around)
        if distance <= min(allowed, edits.get((number, item), allowed)):
            edits[number, item] = distance
    return edits


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, *, max_edits: float = 0.1, repeats: int = 16,
                      windows: int = 12, least_bytes: int = 12, seed: int = 5, block_bytes: int = 1 << 24) -> DataFrame:
    """(``doc_id``, ``item_id``, ``edits``, ``item_bytes``) of each benchmark item found in a document.

    An item counts as found if at most ``max_edits`` times its length in edits
    turn it into a part of the text; case and the kind of white space do not
    matter.  Exact passages are always found, edited ones with a probability
    that ``repeats`` and ``windows`` raise.  Items under 32 bytes are found only
    unedited and as whole words; those under ``least_bytes`` prove nothing and
    are left out, as are null texts.  Each row of ``docs`` counts by itself;
    documents without a passage have no row.

    Items are compared in blocks of about ``block_bytes``, each of them sent to
    all tasks, so a benchmark of any size fits in memory.
    """
    how = readings(repeats, seed)
    picked = docs.select("doc_id", F.col("text").cast("binary").alias("text")).where(F.length("text") >= min(least_bytes, WINDOW // 2))
    blocks = (benchmark.agg(F.sum(F.length("text"))).first()[0] or 0) // block_bytes + 1
    id_types = [df.schema[name].dataType for df, name in ((docs, "doc_id"), (benchmark, "item_id"))]
    schema = pa.schema([("doc_id", to_arrow_type(id_types[0])), ("item_id", to_arrow_type(id_types[1])),
                        ("edits", pa.int32()), ("item_bytes", pa.int32())])
    found = None
    for block in range(blocks):
        rows = (benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
                .select("item_id", F.col("text").cast("binary")).distinct().collect())
        index = docs.sparkSession.sparkContext.broadcast(index_items([tuple(r) for r in rows], how, windows, least_bytes))

        def search(batches, index=index):
            for batch in batches:
                ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
                first = 0
                while first < len(texts):
                    last, held = first, 0
                    while last < len(texts) and held < 1 << 22:
                        held += len(texts[last])
                        last += 1
                    edits = find_items(texts[first:last], index.value, how, max_edits)
                    yield pa.RecordBatch.from_pylist(
                        [{"doc_id": ids[first + number], "item_id": index.value.items[item][0], "edits": distance,
                          "item_bytes": len(index.value.items[item][1])}
                         for (number, item), distance in edits.items()], schema)
                    first = last

        part = picked.mapInArrow(search, f"doc_id {id_types[0].simpleString()}, item_id {id_types[1].simpleString()}, "
                                         "edits int, item_bytes int")
        found = part if found is None else found.union(part)
    return found
