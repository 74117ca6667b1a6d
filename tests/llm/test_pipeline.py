"""The stages of the corpus pipeline on small documents made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

RANDOM = random.Random(11)
WORDS = ["".join(RANDOM.choices("abcdefghilmnoprstu", k=RANDOM.randint(3, 9))) for _ in range(3000)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fp string, copy string, score string, kept string"


def prose(n_words: int = 120) -> str:
    words = RANDOM.choices(WORDS, k=n_words)
    return "\n".join(" ".join(words[k : k + 12]) for k in range(0, n_words, 12))


CLEAN = [prose() for _ in range(30)]
LONG = prose(40_000)
LOOPED = "buy it now " * 100
NOTICE = "all rights in this collection are held by its many authors"


def rows():
    texts = [*(f"{t}\n{NOTICE}" for t in CLEAN), CLEAN[0] + "\n" + NOTICE, LONG, LOOPED, None, "", "short"]
    numbered = [(i, t) for i, t in enumerate(texts)]
    unnumbered = [(None, prose()), (None, prose())]
    return [(i, t, "en", ["a", "b", None][k % 3], len(t or ""), *"wxyz") for k, (i, t) in enumerate([*numbered, numbered[5], *unnumbered])]


@pytest.fixture()
def folder(spark, scratch):
    spark.createDataFrame(rows(), SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.range(30).selectExpr("id doc_id", "1 quality", "0 toxic").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_each_decision_takes_effect(spark, folder):
    docs, seen = corpus_pipeline.documents(spark, folder), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = corpus_pipeline.save(stage(spark, docs, folder), "stage")
        assert out.columns == docs.columns
        docs, seen[name] = out, out.collect()
    texts = {name: sorted(r.text for r in found) for name, found in seen.items()}
    assert {r.doc_id for r in seen["quality rules"]} == {*range(32), None}  # without loops, empty and short texts
    assert not any(NOTICE in t for t in texts["line dedup"]) and len(texts["line dedup"]) == len(texts["quality rules"])
    assert all(r.n_chars == len(r.text) for r in seen["line dedup"])
    # The copies of documents 0 and 5 go; the two documents without a number stay.
    assert len(texts["near-duplicates"]) == len(set(texts["near-duplicates"])) == 33
    assert sorted(r.doc_id for r in seen["near-duplicates"] if r.doc_id is not None) == [*range(30), 31]
    assert set(texts["mixing"]) <= set(texts["near-duplicates"])


def test_all_stages_in_a_row(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    assert pieces.where("length > 1024 or doc_id in (30, 32, 33, 34, 35)").count() == 0 < pieces.count()


def test_no_documents(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
