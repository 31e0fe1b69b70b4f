"""The whole cleaning pipeline on a small corpus made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def words(rng, n, of=4000):
    return " ".join(f"{'bcdfgklm'[k % 8]}{'aeiou'[k % 5]}{k:x}" for k in (rng.randrange(of) for _ in range(n)))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng, path = random.Random(6), tmp_path_factory.mktemp("corpus")
    passage, question = words(rng, 55), words(rng, 30)
    texts = [words(rng, 200) for _ in range(30)]
    texts[5] = texts[4].replace(" ", "  ", 1)                      # a near copy
    texts[7] = words(rng, 80) + " " + passage + " " + words(rng, 80)
    texts[9] = words(rng, 80) + "\n" + passage[:150] + "\n" + passage[151:] + " " + words(rng, 80)
    texts[10] = words(rng, 80) + " " + passage + "\n" + words(rng, 80)
    texts[12] = words(rng, 90) + " " + question + " " + words(rng, 90)
    texts[14] = "only a few words"
    texts += [None, "", " \n "]
    # `kept`, `n_removed` and `n_words` clash with names that stages use themselves.
    rows = [(n, t, "en", f"host{n % 4}", len(t or ""), "k", n, None) for n, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, kept string, n_removed int, n_words int") \
        .write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(0, question)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path), texts, passage


def test_stages_take_effect_and_keep_the_rest(spark, folder):
    path, texts, passage = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns, ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, path))
        assert docs.columns == columns
        ids[name] = {r["doc_id"] for r in docs.collect()}
    assert set(range(30)) - ids["quality rules"] == {14} and ids["quality rules"] <= set(range(30))
    assert ids["quality rules"] - ids["near duplicates"] == {5} and ids["repeated bytes"] == ids["near duplicates"]
    assert ids["repeated bytes"] - ids["benchmark leaks"] == {12}
    left = {r["doc_id"]: r for r in docs.collect()}
    assert all(r["kept"] == "k" and r["n_removed"] == n and r["n_words"] is None and r["n_chars"] == len(r["text"]) for n, r in left.items())
    # The first copy of the passage stays, later ones go, and line breaks stay.
    assert {n for n, r in left.items() if r["text"] != texts[n]} == {10}
    assert left[10]["text"].count("\n") == 1 and passage[20:-20] not in left[10]["text"]
    tokens = corpus_pipeline.run(spark, path)
    assert {r["doc_id"] for r in tokens.select("doc_id").collect()} == ids["benchmark leaks"]
    assert tokens.filter(F.size("token_ids") == 0).count() == 0


def test_empty_corpus(spark, folder, tmp_path):
    path = folder[0]
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{path}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
