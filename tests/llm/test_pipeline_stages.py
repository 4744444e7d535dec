"""Each stage of the corpus pipeline on small tables made here; every one keeps the columns it is given."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, toxicity string, _repeated string"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "kept", "kept") for i, t in enumerate(texts)], COLUMNS)


def _texts(stage, spark, docs, folder=""):
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    rows = out.collect()
    assert all(r["toxicity"] == r["_repeated"] == "kept" for r in rows)
    return {r["doc_id"]: r["text"] for r in rows}


@pytest.fixture(scope="module")
def words():
    rng = random.Random(8)
    pool = ["".join(rng.choice("abcdefghi") for _ in range(6)) for _ in range(500)]
    return lambda n: " ".join(rng.choices(pool, k=n))


def test_toxic_documents_go(spark, words, tmp_path):
    # Invented insult, made for this test.
    texts = [words(60) + (" zorkish" if i % 4 == 0 else "") for i in range(200)] + [None, ""]
    docs = _docs(spark, texts)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert _texts(pipeline.drop_toxic, spark, docs, str(tmp_path)) == {i: t for i, t in enumerate(texts) if i % 4 or i >= 200}


def test_repeated_lines_and_near_copies_go(spark, words):
    run = "\n".join(words(8) for _ in range(4))
    texts = [f"{run}\n{words(9)}", f"own {words(9)}\n{run}", None]
    left = _texts(pipeline.drop_repeated_lines, spark, _docs(spark, texts))
    assert left == {0: texts[0], 1: texts[1].split("\n")[0], 2: None}
    texts = [words(80), words(80)]
    assert set(_texts(pipeline.drop_near_copies, spark, _docs(spark, [*texts, texts[0], texts[1].upper()]))) == {0, 1}


def test_benchmark_leaks_go(spark, words, tmp_path):
    items = [words(40) for _ in range(5)]
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [words(80), f"{words(50)} {items[2]} {words(50)}", None]
    assert set(_texts(pipeline.drop_benchmark_leaks, spark, _docs(spark, texts), str(tmp_path))) == {0, 2}
