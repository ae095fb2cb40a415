"""Operators on training text, each against a brute-force version over small made-up rows."""

import gzip
import heapq
import io
import itertools
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentalytics.llm import chunking, decontamination, language, quality, scoring, simhash, warc
from rentalytics.llm.components import connected_components
from rentalytics.llm.line_dedup import drop_boilerplate_lines
from rentalytics.llm.mixing import mix_sources, sainte_lague, word_count
from rentalytics.llm.token_lengths import encoding, token_totals

DOC = "doc_id long, text string, lang string, source string, n_chars long, score string"


def words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents with copies, a near copy, nulls, an empty, a blank and a very long text."""
    rng = random.Random(4)
    texts = [words(rng, rng.randint(1, 80)) for _ in range(40)]
    texts += [texts[3], texts[3], None, "", " \n\t", words(rng, 30_000), "ÄÖ ß\x0bTab joined x"]
    return [(i, t, None if i % 7 == 0 else "xy"[i % 2], None if i % 9 == 0 else f"s{i % 4}", len(t or ""), "own")
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOC)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOC)


def test_mix_follows_capped_targets(docs, rows, none):
    sized = docs.withColumn("size", word_count(F.col("text"))).withColumn("target", F.lit("own"))
    got = {r.doc_id: r for r in mix_sources(sized, block_words=4).collect()}
    assert len(got) == len(rows)
    held, by_source = Counter(), defaultdict(list)
    for doc_id, text, _, source, *_ in rows:
        assert got[doc_id]["size"] == len((text or "").encode().split())
        assert got[doc_id].taken <= 3 * got[doc_id]["size"]
        held[source] += got[doc_id]["size"]
        by_source[source].append(got[doc_id])
    order = sorted(held, key=lambda s: (s is None, s))
    weight = {s: 1 + i % 3 for i, s in enumerate(order)}
    full, total = set(), sum(held.values())
    while True:
        left = total - sum(3 * held[s] for s in full)
        level = left / sum(weight[s] for s in order if s not in full)
        more = {s for s in order if s not in full and weight[s] * level > 3 * held[s]}
        if not more:
            break
        full |= more
    for source in order:
        target = 3 * held[source] if source in full else weight[source] * level
        assert all(r.target == pytest.approx(target) for r in by_source[source])
        assert sum(r.taken for r in by_source[source]) == pytest.approx(target, abs=8)
    assert {r.doc_id: r.taken for r in mix_sources(sized, block_words=4).collect()} == {k: r.taken for k, r in got.items()}
    assert mix_sources(none.withColumn("size", F.lit(0))).count() == 0


def test_seats_go_to_the_highest_quotients(spark):
    rng = random.Random(1)
    cells = [(shard, str(g), rng.choice([0.3, 5.0, 5.0, 40.0, 700.0]) * rng.random()) for shard in range(12) for g in range(9)]
    got = {(r["shard"], r["group"]): r["blocks"] for r in
           sainte_lague(spark.createDataFrame(cells, "shard int, group string, share double"), 10).collect()}
    for shard in range(12):
        shares = {g: share for s, g, share in cells if s == shard}
        queue = [(-share, g, 0) for g, share in shares.items()]
        heapq.heapify(queue)
        seats = Counter()
        for _ in range(math.floor(sum(shares.values()) / 10 + 0.5)):
            _, g, n = heapq.heappop(queue)
            seats[g] += 1
            heapq.heappush(queue, (-shares[g] / (2 * n + 3), g, n + 1))
        assert {g: got[shard, g] for g in shares} == {g: seats[g] for g in shares}


def test_lines_go_by_their_share_of_a_site(spark, none):
    menu, copied = "Home | About ", "a page mirrored many times"
    pages = [(i, f"{menu}\nstory {i}\n\nend {i}", "en", "a") for i in range(12)]
    pages += [(20 + i, copied, "en", "a") for i in range(30)]
    pages += [(60 + i, f"  {menu}\nother {i}", "en", None) for i in range(4)]
    pages += [(70, None, "en", "a"), (71, "", None, "a"), (72, menu, None, "a")]
    df = spark.createDataFrame(pages, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in drop_boilerplate_lines(df, ratio=0.3).collect()}
    assert len(got) == len(pages)
    assert got[3].text == "story 3\n\nend 3" and got[3].lines_dropped == 1
    assert got[25].text == copied, "copies of one page are one page"
    assert got[61].text == f"  {menu}\nother 1", "four pages are too few to tell"
    assert (got[70].text, got[71].text, got[72].text) == (None, "", "")
    assert drop_boilerplate_lines(none).count() == 0


def test_footers_of_a_section_are_dropped_and_prose_stays(spark):
    footer = "Section news, all rights reserved"
    prose = [f"story {i}\nas told {i // 2}" for i in range(400)]
    pages = [(i, "a", f"{text}\n{footer}" if i % 20 == 0 else text) for i, text in enumerate(prose)]
    df = spark.createDataFrame(pages, "doc_id long, source string, text string")
    assert {r.doc_id: r.text for r in drop_boilerplate_lines(df).collect()} == dict(enumerate(prose))


def test_archives_give_back_every_page(spark, tmp_path):
    html = ["<p>é</p>", "<p>é</p>", None, "", "x" * 400_000, "<p>é</p>"]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://a/{i} b\r\n", h, "own") for i, h in enumerate(html)],
                                  "page_id long, url string, html string, payload string").repartition(3)
    archives = warc.write_archives(pages, tmp_path.as_uri(), archive_bytes=300)
    got = {r.page_id: r for r in warc.read_archives(archives, tmp_path.as_uri(), with_payload=True).collect()}
    assert [(got[i].record_type, got[i].refers_to) for i in range(6)] == [
        ("response", None), ("revisit", 0), ("response", None), ("revisit", 2), ("response", None), ("revisit", 0)]
    for i, text in enumerate(html):
        data = (text or "").encode()
        assert got[i].intact and got[i].payload_bytes == len(data)
        assert got[i].payload_digest == warc._sha1(data)
        assert got[i].payload == (None if got[i].record_type == "revisit" else data)
    assert warc.read_archives(warc.write_archives(pages.limit(0), tmp_path.as_uri()), tmp_path.as_uri()).count() == 0


def test_damaged_archives_are_noticed():
    record = warc.encode_record(1, "http://a", b"payload", None, False, "2020-01-01T00:00:00Z")
    with pytest.raises(EOFError):
        list(warc.read_records(io.BytesIO(record + record[:-20])))
    plain = gzip.decompress(record)
    changed = gzip.compress(plain.replace(b"\r\n\r\npayload", b"\r\n\r\npayloaD"))
    assert [r.intact for r in warc.read_records(io.BytesIO(record + changed))] == [True, False]
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(gzip.compress(plain.replace(b"payload\r\n", b"payload and more\r\n")))))


def components(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(2)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(35)] + [(i, i + 1) for i in range(100, 140)]
    links += [(200, i) for i in range(201, 230)] + [(7, 7), (None, 3)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = components([x for x in links if None not in x], {n for x in links for n in x if n is not None})
    assert got == {n: r for n, r in want.items() if n != r}


def test_simhash_is_a_majority_of_shingle_hashes():
    import xxhash

    for text in ("Ab cd EF gh ij", "one two", "É x y z w", ""):
        found = text.encode().lower().split()
        shingles = [b" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.simhash(text.encode(), 3) == want


@pytest.mark.parametrize("distance, crowded", [(2, 500), (2, 1), (3, 1)])
def test_links_connect_all_close_fingerprints(spark, distance, crowded):
    rng = random.Random(distance)
    values = {0, 1 << 63}
    for _ in range(6):
        centre = rng.getrandbits(64)
        values |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(15)}
    close = [(a, b) for a, b in itertools.combinations(values, 2) if (a ^ b).bit_count() <= distance]
    df = spark.createDataFrame([(simhash._signed(v),) for v in values], "fingerprint long")
    got = simhash.close_links(df, distance, crowded=crowded).collect()
    signed = [(simhash._signed(a), simhash._signed(b)) for a, b in close]
    nodes = {simhash._signed(v) for v in values}
    assert components([tuple(r) for r in got], nodes) == components(signed, nodes)


def test_near_duplicates_keep_every_row(docs, rows, none):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert len(got) == len(rows)
    assert got[40].component_id == got[41].component_id == 3
    assert {got[i].component_id for i in (42, 43, 44)} == {42} and got[42].fingerprint == 0
    assert simhash.near_duplicates(none).count() == 0


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(0)
    scores, moves = rng.normal(size=(7, 3)), rng.normal(size=(3, 3))
    first = np.array([1, 0, 0, 0, 1, 0, 0], bool)
    want = np.zeros((7, 3))
    for low, high in ((0, 4), (4, 7)):
        for path in itertools.product(range(3), repeat=high - low):
            weight = math.exp(sum(scores[low + i, s] for i, s in enumerate(path))
                              + sum(moves[a, b] for a, b in zip(path, path[1:])))
            for i, s in enumerate(path):
                want[low + i, s] += weight
    want /= want.sum(axis=1, keepdims=True)
    for length in (2, 3, 256):
        assert np.allclose(language.posteriors(scores, first, moves, length), want)


def test_languages_are_told_apart_and_mixed_texts_labelled(spark, none):
    rng = random.Random(3)
    spoken = {"aa": "aeioubdg", "bb": "àéstrkln"}
    made = [(i, words(rng, 60, spoken[lang]), lang, "own") for i in range(80) for lang in [("aa", "bb")[i % 2]]]
    mixed = words(rng, 30, spoken["aa"]) + " " + words(rng, 20, spoken["bb"])
    made += [(100, mixed, None, ""), (101, None, "aa", ""), (102, "12 – !", "bb", ""), (103, "", None, "")]
    df = spark.createDataFrame(made, "doc_id long, text string, lang string, score string")
    got = {r.doc_id: r for r in language.identify_languages(df, F.col("doc_id") < 50).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang, _ in made[50:80])
    assert got[100].lang_pred == "aa" and 15 <= got[100].other_words <= 25 and 0.5 < got[100].score < 0.8
    assert all((got[i].lang_pred, got[i].score) == ("und", 0.0) for i in (101, 102, 103))
    assert {r.lang_pred for r in language.identify_languages(df, F.lit(False)).collect()} == {"und"}
    assert language.identify_languages(none, F.lit(True)).count() == 0


def test_quality_scores_separate_held_out_rows(spark, docs, none):
    rng = random.Random(5)
    made = [(i, words(rng, 40) + ("." if i % 3 else " ### $$ | |" * 5)) for i in range(300)]
    df = spark.createDataFrame(made + [(300, None), (301, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(300)] + [(1, 0, 0), (None, 1, 0), (5, None, 0)],
                                   "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in quality.score_quality(df, labels, F.col("doc_id") % 5 == 0).collect()}
    assert all((got[i].score > 0.5) == (i % 3 > 0) for i in range(0, 300, 5))
    assert got[300].score == got[301].score
    assert {r.score for r in quality.score_quality(df, labels.limit(0), F.lit(False)).collect()} == {0.5}
    assert quality.score_quality(none, labels, F.lit(False)).count() == 0


def test_trees_are_walked_like_one_node_at_a_time():
    rng = np.random.default_rng(7)
    rows = rng.normal(size=(400, 5))
    labels = ((rows[:, 1] > 0.3) ^ (rows[:, 4] > 0)).astype(float)
    trees = quality.fit_trees(rows, labels, trees=12, depth=3)

    def walk(tree, row, node=0):
        if node >= trees.feature.shape[1]:
            return trees.leaf[tree, node - trees.feature.shape[1]]
        right = row[trees.feature[tree, node]] > trees.threshold[tree, node]
        return walk(tree, row, 2 * node + 1 + right)

    got = trees.probability(rows)
    want = [1 / (1 + math.exp(-trees.base - sum(walk(tree, row) for tree in range(12)))) for row in rows]
    assert got == pytest.approx(want) and ((got > 0.5) == labels).mean() > 0.95


def test_boilerplate_lines_agree_with_brute_force(spark):
    rng = random.Random(6)
    lines = [words(rng, 4) for _ in range(40)] + ["", "  ", "menu", " menu ", "foot"]
    made = [(i, "\n".join(rng.choices(lines, [1] * 40 + [9, 3, 12, 3, 8], k=rng.randint(1, 9))), rng.choice(["a", "a", "b", None]))
            for i in range(150)]
    made += [(150 + i, made[i][1], made[i][2]) for i in range(20)] + [(200, None, "a"), (201, "", "b")]
    pages, holding = defaultdict(set), defaultdict(set)
    for _, text, site in made:
        pages[site].add(text)
        for line in (text or "").split("\n"):
            holding[site, line.strip()].add(text)
    got = drop_boilerplate_lines(spark.createDataFrame(made, "doc_id long, text string, source string"), ratio=0.2, min_pages=4)
    want = []
    for i, text, site in made:
        cut = {line for line in (text or "").split("\n")
               if line.strip() and len(holding[site, line.strip()]) >= 4 and len(holding[site, line.strip()]) / len(pages[site]) > 0.2}
        kept = None if text is None else "\n".join(line for line in text.split("\n") if line not in cut)
        want.append((i, kept, sum(line in cut for line in (text or "").split("\n"))))
    assert sorted((r.doc_id, r.text, r.lines_dropped) for r in got.collect()) == want


def test_edited_copies_share_half_their_fingerprint(docs, rows, none):
    got = {r.doc_id: r for r in chunking.compare_with_edits(docs).collect()}
    assert len(got) == len(rows)
    import hashlib

    for (i, text, *_), (_, following, *_) in zip(rows, rows[1:] + rows[:1]):
        text, following = text or "", following or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert got[40].fingerprint == got[41].fingerprint == got[3].fingerprint and got[40].near_next == 1
    assert 0.45 < got[45].near_edited < 0.55 and got[45].near_next == 0
    assert chunking.compare_with_edits(none).count() == 0


def test_an_insertion_changes_few_chunks():
    text = words(random.Random(6), 3000)
    changed = chunking.fingerprint(text[:5000] + "inserted" + text[5000:])
    assert chunking.containment(chunking.fingerprint(text), changed) > 0.97
    ends = chunking.chunk_ends(b"a" * 1000)
    assert ends[-1] == 1000 and max(np.diff([0, *ends])) <= 255


def test_edit_distance_matches_the_table():
    rng = random.Random(7)
    for _ in range(200):
        item, text = bytes(rng.choices(b"abc", k=rng.randint(1, 9))), bytes(rng.choices(b"abc", k=rng.randint(0, 15)))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        assert decontamination.edit_distance_within(item, text) == min(row)


def test_benchmark_passages_are_found_edited_or_not(spark, none):
    rng = random.Random(8)
    letters = "abcdefghijklmnoprstuvw"
    items = [(i, words(rng, 40, letters)) for i in range(60)]

    def edited(text):
        return "".join(c if rng.random() > 0.04 else rng.choice(letters) + c * rng.randint(0, 1) for c in text)

    made = [(i, words(rng, 50, letters) + "\n" + text.upper().replace(" ", "\n", 3) + " " + words(rng, 9, letters))
            for i, text in items]
    made += [(100 + i, words(rng, 50, letters) + " " + edited(text)) for i, text in items]
    made += [(200 + i, words(rng, 90, letters)) for i in range(60)] + [(300, None), (301, "")]
    df = spark.createDataFrame(made, "doc_id long, text string")
    bench = spark.createDataFrame(items + items[:1] + [(90, None), (91, "too short")], "item_id long, text string")
    for block_bytes in (1 << 24, 5000):
        found = decontamination.benchmark_matches(df, bench, block_bytes=block_bytes).collect()
        assert len({(r.doc_id, r.item_id) for r in found}) == len(found)
        assert {(r.doc_id, r.item_id) for r in found if r.doc_id < 100} == {(i, i) for i, _ in items}
        near = {(r.doc_id - 100, r.item_id) for r in found if r.doc_id >= 100}
        assert near <= {(i, i) for i, _ in items} and len(near) >= 54
    assert decontamination.benchmark_matches(df, bench.limit(0)).count() == 0
    assert decontamination.benchmark_matches(none, bench).count() == 0


def test_benchmark_passages_are_found_in_text_without_spaces(spark):
    rng = random.Random(3)

    def prose(n):
        return "".join(chr(rng.randint(0x4E00, 0x4E00 + 3000)) for _ in range(n))

    items = [(i, prose(80)) for i in range(40)]
    edited = [(i, "".join(c if rng.random() > 0.04 else prose(1) for c in text)) for i, text in items]
    rows = [(base + i, prose(rng.randint(0, 90)) + text + prose(60)) for base, made in ((0, items), (100, edited)) for i, text in made]
    rows += [(200 + i, prose(300)) for i in range(20)]
    found = decontamination.benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"),
                                              spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found if r.doc_id < 100} == {(i, i) for i, _ in items}
    near = {(r.doc_id - 100, r.item_id) for r in found if r.doc_id >= 100}
    assert near <= {(i, i) for i, _ in items} and len(near) >= 36


def test_short_and_unbroken_benchmark_items_are_found_unedited(spark):
    unbroken = "acgt" * 5 + "ttga" * 10
    items = [(1, "capital of Peru"), (2, unbroken), (3, "Yes"), (4, "capital of peru"), (5, "東京の首都圏")]
    texts = ["Is Lima the CAPITAL\nof Peru?", "capital of Perugia", f"cc{unbroken}", f"cc-{unbroken}.", "yes", "は東京の首都圏です", "no match here"]
    found = decontamination.benchmark_matches(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                              spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(0, 1, 0), (0, 4, 0), (2, 2, 0), (3, 2, 0), (5, 5, 0)}


def test_base_scores_match_exact_counts(docs, rows, none):
    fold = F.col("doc_id") % 5 == 0
    split = {i: [w.lower() for w in (t or "").encode().split()] + [None] for i, t, *_ in rows}
    counts = Counter(w for i, found in split.items() if i % 5 for w in found)
    total = sum(counts.values())
    for head in (100_000, 50):
        got = {r.doc_id: r for r in scoring.score_texts(docs, fold, head_words=head).collect()}
        assert len(got) == len(rows)
        for i, found in split.items():
            want = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in found)
            assert got[i].base_score == pytest.approx(want)
            assert (got[i].n_tokens, got[i].n_known) == (len(found), sum(w in counts for w in found))
            assert got[i].train_tokens == total and got[i].score <= 0
    assert got[41].score > got[41].base_score, "a copied text has known word pairs"
    assert scoring.score_texts(none, fold).count() == 0


def test_long_texts_are_hashed_in_pieces(monkeypatch, rows):
    texts = [(text or "").encode() for _, text, *_ in rows]
    whole = scoring.tokens(texts)
    monkeypatch.setattr(scoring, "GROUP_BYTES", 40)
    for a, b in zip(whole, scoring.tokens(texts), strict=True):
        assert (a == b).all()


def test_long_texts_are_labelled_as_if_uncut(monkeypatch, rows):
    samples = [("ab ba abba bab " * 30, "x"), ("cd dc dcd cddc " * 30, "y")] * 5
    model = language.fit(sorted(samples))
    texts = [text or "" for _, text, *_ in rows] + ["ab dc " * 200 + "cd " * 50]
    whole = language.identify(texts, model)
    monkeypatch.setattr(language, "PIECE", 30)
    for (a, p, n), (b, q, m) in zip(whole, language.identify(texts, model), strict=True):
        assert (a, n) == (b, m) and p == pytest.approx(q)


def test_the_filter_gives_counts_back_as_powers_of_two():
    keys = np.arange(5000, dtype=np.int64)
    counts = np.where(keys % 2, 9, 2)
    bits = np.frombuffer(scoring.build_slice(keys, counts), np.uint8)[None, :]
    stored = scoring.stored_counts(np.arange(10_000), np.zeros(10_000, np.int64), bits)
    assert (stored[:5000] == np.where(keys % 2, 7.5, 1.5)).mean() > 0.98
    assert (stored[5000:] > 0).mean() < 0.02


def test_the_filter_holds_pairs_seen_once():
    keys = np.arange(5000, dtype=np.int64)
    bits = np.frombuffer(scoring.build_slice(keys, np.ones(5000, np.int64)), np.uint8)[None, :]
    assert (scoring.stored_counts(keys, np.zeros(5000, np.int64), bits) == 0.5).mean() > 0.98


def test_scores_match_a_model_of_all_words_and_pairs(spark):
    rng = random.Random(10)
    vocabulary = [words(rng, 1) for _ in range(60)]
    texts = [rng.choices(vocabulary, [1 / i for i in range(1, 61)], k=40) + ["new"] * (i % 2) for i in range(40)]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    pairs = [list(zip([None, *t], [*t, None])) for t in texts]
    seen = Counter(p for found in pairs[::2] for p in found)
    counts = Counter(w for found in pairs[::2] for _, w in found)
    stored = {p: 2 ** int(math.log2(n)) - 0.5 for p, n in seen.items()}
    left = Counter(counts)
    for (before, _), n in stored.items():
        left[before] -= n

    def chance(before, word):
        single = max(counts[word], 1) / (counts.total() + 1)
        return (stored.get((before, word), 0) + left[before] * single) / counts[before] if counts[before] else single

    for head in (1000, 5):
        for r in scoring.score_texts(df, F.col("doc_id") % 2 == 1, head_words=head).collect():
            assert r.score == pytest.approx(sum(math.log10(chance(*p)) for p in pairs[r.doc_id]), rel=1e-5)


def test_scores_do_not_depend_on_the_number_of_parts(spark, monkeypatch):
    rng = random.Random(9)
    texts = [" ".join(rng.choices("abcdefgh", range(1, 9), k=30)) for _ in range(30)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = {r.doc_id: r for r in scoring.score_texts(df, F.col("doc_id") >= 20).collect()}
    monkeypatch.setattr(scoring, "BITS_PER_LEVEL", 1 << 17)
    monkeypatch.setattr(scoring, "PART_SLICES", 1)
    parts = {r.doc_id: r for r in scoring.score_texts(df, F.col("doc_id") >= 20).collect()}
    for i, r in whole.items():
        assert parts[i].score == pytest.approx(r.score) and parts[i].base_score == pytest.approx(r.base_score)
        assert (parts[i].n_tokens, parts[i].n_known) == (r.n_tokens, r.n_known)


def test_token_totals_match_encoded_texts(docs, rows, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        encode = encoding(file.read()).encode_ordinary
    lengths = [len(encode(t or "")) for _, t, *_ in rows]
    got = {r.length: r for r in token_totals(docs, path).collect()}
    assert set(got) == set(lengths)
    for limit, r in got.items():
        fit = [n for n in lengths if n <= limit]
        assert (r.documents, r.documents_within, r.tokens_within) == (lengths.count(limit), len(fit), sum(fit))
        assert r.tokens_truncated == sum(min(n, limit) for n in lengths)
        assert r.quantile == pytest.approx(len(fit) / len(lengths))
    assert token_totals(none, path).count() == 0
