"""Ranked search, hard negatives and url templates against brute-force versions over small made-up rows."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from rentalytics.llm import hard_negatives as hard
from rentalytics.llm import lexical
from rentalytics.llm.url_templates import judge_urls, path_shape

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def ranked_by_hand(docs, items, best):
    counts = {doc_id: Counter(terms(text)) for doc_id, text in docs}
    lengths = {doc_id: sum(found.values()) for doc_id, found in counts.items()}
    n_docs, n_terms = sum(n > 0 for n in lengths.values()), sum(lengths.values())
    holding = Counter(term for found in counts.values() for term in found)
    result = []
    for item_id, text in items:
        scores = []
        for doc_id, found in counts.items():
            if not lengths[doc_id]:
                continue
            relative = 100 - 75 + 75 * lengths[doc_id] * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                        * (10 ** 9 * found[term] // (1000 * found[term] + 8 * relative)) for term in terms(text))
            if score > 0:
                scores.append((-score, doc_id))
        result += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def library():
    """Made-up texts with copies, marks beside terms, letters beyond ASCII, nulls, empties and one long text."""
    rng = random.Random(8)
    words = ["ab", "AB", "b", "été", "x1", "ß", "日本", "long-word", "c.d", "\x7fz", "q\x00r", "Äb", "e\u0301a", "n"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 30))) for _ in range(120)]
    texts += [texts[1]] * 12 + [None, "", " \n", "ab" * 50, " ".join(rng.choices(words, k=20_000))]
    return list(enumerate(texts))


ITEMS = [(1, "ab b b"), (2, "Été, ß! x1"), (3, "日本 c d"), (4, None), (5, " ?"), (6, "nowhere"), (7, "n " * 40 + "word"),
         (8, "r q z"), (9, "Äb äb e\u0301a")]


@pytest.mark.parametrize("block", [1 << 22, 12])
def test_ranked_search_agrees_with_brute_force(spark, library, block):
    docs = spark.createDataFrame([(d, t, 1) for d, t in library], "doc_id long, text string, score int").repartition(5)
    items = spark.createDataFrame(ITEMS + ITEMS[:1], "item_id int, text string")
    found = lexical.rank_documents(docs, items, best=4, block_bytes=block)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == ranked_by_hand(library, ITEMS, 4)


def test_ranked_search_without_rows(spark, library):
    docs = spark.createDataFrame(library, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    assert lexical.rank_documents(docs.limit(0), items).count() == 0
    assert lexical.rank_documents(docs, items.limit(0)).count() == 0
    assert lexical.rank_documents(docs, items.where("item_id in (4, 5)")).count() == 0


def test_long_texts_are_counted_in_pieces(monkeypatch, library):
    asked = lexical.read_items([(1, b"ab n word")])
    whole = [lexical.count_terms((text or "").encode(), asked.automaton) for _, text in library]
    monkeypatch.setattr(lexical, "PIECE_BYTES", 7)
    assert [lexical.count_terms((text or "").encode(), asked.automaton) for _, text in library] == whole
    assert [length for length, _ in whole] == [len(terms(text)) for _, text in library]


def mined_by_hand(rows, anchors):
    whole = {i: (label, [math.floor(256 * x) for x in vector]) for i, label, vector in rows
             if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)}
    result = []
    for a in filter(anchors, whole):
        score = {i: sum(x * y for x, y in zip(whole[a][1], vector)) for i, (_, vector) in whole.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in order if whole[i][0] == whole[a][0]][:5]:
            fits = [i for i in order if whole[i][0] != whole[a][0]
                    and 80 * score[positive] <= 100 * score[i] <= 100 * score[positive]]
            result += [(a, positive, rank, i, score[positive], score[i]) for rank, i in enumerate(fits[:5], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors around a few centres, with copies, ties, zeros, nulls and numbers that are none."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 5))
    rows = [(i, int(rng.integers(3)), np.float32(centres[i % 6] + rng.normal(scale=0.3, size=5)).tolist()) for i in range(900)]
    rows += [(i, i % 3, [0.5, 0.25, 0.0, 0.0, 0.0]) for i in range(900, 1300)]
    rows += [(1300, 1, [0.0] * 5), (1301, None, [1.0] * 5), (1302, 1, None), (1303, 1, [1.0, None, 1.0, 1.0, 1.0]),
             (1304, 2, [math.nan] * 5), (1305, 2, [math.inf] + [1.0] * 4), (1310, 2, [0.5, 0.5])]
    return rows


@pytest.mark.parametrize("block", [4096, 20])
def test_hard_negatives_agree_with_brute_force(spark, vectors, block):
    df = spark.createDataFrame([(*row, "own") for row in vectors + vectors[40:60]],
                               "vec_id long, label int, embedding array<float>, search string").repartition(7)
    found = hard.mine_hard_negatives(df, df.vec_id % 10 == 0, block=block)
    assert sorted(map(tuple, found.collect())) == mined_by_hand(vectors, lambda i: i % 10 == 0)


def test_hard_negatives_without_rows(spark, vectors):
    df = spark.createDataFrame(vectors, "vec_id long, label int, embedding array<float>")
    assert hard.mine_hard_negatives(df.limit(0), df.vec_id % 10 == 0).count() == 0
    assert hard.mine_hard_negatives(df, df.vec_id < 0).count() == 0


def test_score_bounds_hold_and_rule_out_far_windows():
    rng = np.random.default_rng(5)
    anchors = np.floor(256 * rng.normal(size=(50, 6)))
    directions = hard.reference_directions(anchors, 4)
    ruled_out = 0
    for _ in range(40):
        window = np.floor(256 * (rng.normal(size=6) + rng.normal(scale=0.05, size=(30, 6))))
        angles, sizes = hard.angles_to(directions, window), np.linalg.norm(window, axis=1)
        low, high = hard.score_bounds(hard.angles_to(directions, anchors), np.linalg.norm(anchors, axis=1),
                                      angles.min(axis=0), angles.max(axis=0), sizes.min(), sizes.max())
        scores = anchors @ window.T
        assert (scores >= low[:, None]).all() and (scores <= high[:, None]).all()
        ruled_out += (high < 0).sum()
    assert ruled_out


def test_scores_beyond_double_precision_are_exact():
    a, b = np.array([[2.0 ** 30 + 1, 3.0]]), np.array([[2.0 ** 30 + 3, 5.0], [2.0 ** 70, 1.0]])
    scores = hard.exact_scores(a, b, 2.0 ** 60)
    assert scores.tolist() == [[(2 ** 30 + 1) * (2 ** 30 + 3) + 15, hard.HIGHEST]]


RULES = {"net/": "block", "good.net/en/": "allow", "good.com/de/": "block", "org/fr/": "allow"}


@pytest.fixture(scope="module")
def crawled():
    """Made-up urls: one site with a blocked and a kept section, and odd ones."""
    urls = [f"https://www.good.com/de/{i}" for i in range(100)] + [f"http://www.good.com/en/a{i}?q=/de/" for i in range(100)]
    urls += [f"http://WWW.good.com/fr/b{i}#x" for i in range(100)]
    # Pages of one kind under both a blocked host and a path that no rule names.
    urls += [f"https://shop.net/item/{i}" for i in range(50)]
    urls += [None, "", "no scheme/de/", "http://net", "http://internet/x", "http://good.net/en", "http://a.good.net/en/1",
             "x://org/fr/?://net/", "https://ex.org" + "/s" * 3000, "http://é.ORG/FR/", "http://ex.org/a\nb/"]
    return list(enumerate(urls))


def rule_by_hand(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest).group()
    path = re.match(r"[^?#]*", rest[len(host):]).group()
    host = host.translate(LOWER)
    fitting = [rule for rule in RULES for site, start in [rule.split("/", 1)]
               if (host == site or host.endswith("." + site)) and path.startswith("/" + start)]
    return host, path, max(fitting, key=len, default=None)


def test_rules_decide_urls_they_fit(spark, crawled):
    df = spark.createDataFrame([(i, url, "own", 0) for i, url in crawled + crawled[-3:]],
                               "page_id long, url string, shape string, pages int")
    got = judge_urls(df, RULES).collect()
    assert len(got) == len(crawled) + 3
    for row in got:
        host, path, rule = rule_by_hand(row.url)
        assert (row.host, row.path, row.rule, row["shape"]) == (host, path, rule, "own")
        assert row.verdict in ("block", "allow")
        if rule:
            assert row.verdict == RULES[rule]


def test_templates_keep_unlike_sections_apart(spark, crawled):
    df = spark.createDataFrame(crawled, "page_id long, url string")
    found = defaultdict(set)
    for row in judge_urls(df, RULES).where("host = 'www.good.com'").collect():
        found[row.path.split("/")[1]].add((row.template.split("/")[1], row.verdict))
    assert found == {"de": {("de", "block")}, "en": {("{en|fr}", "allow")}, "fr": {("{en|fr}", "allow")}}


def test_template_of_blocked_pages_blocks_the_rest(spark):
    # Rules name most sections of the made-up site one by one; the section they miss looks the same.
    rules = {f"spam.com/{s}/": "block" for s in "abcdefgh"}
    urls = [f"http://spam.com/{s}/{i}" for s in "abcdefgh" for i in range(9)] + ["http://spam.com/zz/1", "http://fine.com/zz/1"]
    got = {row.url: row for row in judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()}
    assert got["http://spam.com/zz/1"].rule is None and got["http://spam.com/zz/1"].verdict == "block"
    assert got["http://fine.com/zz/1"].verdict == "allow"


def test_url_templates_without_rows_or_rules(spark, crawled):
    df = spark.createDataFrame(crawled, "page_id long, url string")
    assert judge_urls(df.limit(0), RULES).count() == 0
    assert {row.verdict for row in judge_urls(df, {}).collect()} == {"allow"}


def test_variable_parts_of_paths(spark):
    df = spark.createDataFrame([("/a12/deadbeef01/x.html",), ("/facade/123e4567-e89b-12d3-a456-426614174000/",), ("//",)], "p string")
    assert [r[0] for r in df.select(path_shape(df.p)).collect()] == ["/a#/#/x.html", "/facade/#", ""]
