"""The corpus pipeline over a small made-up corpus."""

import random

from corpus_pipeline import STAGES, keep_languages, keep_one_of_near_duplicates, mix, run

DOC = "doc_id long, text string, lang string, source string, n_chars long, score int"


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    rng = random.Random(1)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefghiklmnop", k=rng.randint(2, 7))) for _ in range(n))

    leak = prose(40)
    texts = [f"menu of the site\n{prose(60)}" for _ in range(40)]
    texts += [texts[0], texts[0], prose(20) + " " + leak, None, "123 456", ""]
    rows = [(i, t, "aa", f"s{i % 2}", len(t or ""), 7) for i, t in enumerate(texts)] + [(None, prose(50), None, None, None, 7)]
    docs = spark.createDataFrame(rows, DOC)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {}
    for name, stage in STAGES:
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(f"{tmp_path}/out/{name}")
        docs = spark.read.parquet(f"{tmp_path}/out/{name}")
        kept[name] = docs.collect()
        assert docs.columns[:6] == [c.split()[0] for c in DOC.split(", ")] and all(r.score == 7 for r in kept[name])
    assert {r.doc_id for r in kept["language"]} == {None, *range(43)}
    assert all("menu" not in r.text and r.n_chars in (None, len(r.text)) for r in kept["line_dedup"])
    assert sorted(str(r.doc_id) for r in kept["near_dedup"]) == sorted(map(str, [None, *range(40), 42]))
    assert {r.doc_id for r in kept["decontamination"]} == {None, *range(40)}
    assert all(0 < r.taken <= 3 * r["size"] for r in kept["mixing"])
    assert run(spark, str(tmp_path)).count() == len(kept["mixing"])


def test_corpus_without_labels_keeps_its_texts(spark, tmp_path):
    rows = [(1, "a made-up text", None), (2, "日本", None), (3, None, None), (4, "12 - 3", None), (5, None, "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in keep_languages(spark, docs, str(tmp_path)).collect()} == {1, 2}
    assert keep_languages(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_mixing_stage_leaves_a_column_named_like_its_own(spark, tmp_path):
    rows = [(i, "some words " * 9, f"s{i % 3}", "own", "own") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, blocks string, shard string")
    assert {(r.blocks, r.shard) for r in mix(spark, docs, str(tmp_path)).collect()} == {("own", "own")}


def test_one_row_of_each_group_stays(spark, tmp_path):
    rng = random.Random(2)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(40)) for _ in range(6)]
    rows = [(i, texts[i % 6]) for i in range(20)] + [(0, texts[0]), (4, texts[4]), (None, texts[1]), (None, "alone here"), (None, "alone here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in keep_one_of_near_duplicates(spark, docs, str(tmp_path)).collect()]
    assert sorted(kept, key=str) == sorted([*enumerate(texts), (None, "alone here")], key=str)
