"""The corpus stages one after the other."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


def test_stages_drop_and_cut_what_they_should(spark, tmp_path):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randrange(3, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    question, passage = prose(30), prose(60)
    texts = {i: prose(150) for i in range(20)}
    texts |= {30: texts[3], 31: texts[4].upper(), 32: passage + " " + prose(80), 33: prose(80) + " " + passage}
    texts |= {34: prose(60) + " " + question, 35: "too short", 36: None, 37: "one two three four five six " * 30}
    docs = [(i, t, "en", "made up", len(t or "")) for i, t in texts.items()]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(1, 1, 0), (2, 1, 0)], "doc_id long, quality int, toxic int"),
        "benchmark": ([("q1", question)], "item_id string, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(rows) == {*range(20), 32, 33}
    assert all(r.n_tokens * 4 == len(r.token_ids) > 0 for r in rows.values())
    assert rows[33].n_chars < len(texts[33]) - len(passage) + 2 and rows[32].n_chars == len(texts[32])


FILTERS = [stage for _, stage in corpus_pipeline.STAGES[:-1]]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels and a benchmark that say nothing about the documents of these tests."""
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q", "unrelated question")], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def prose(seed: int, n: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnoprstuvw", k=6)) for _ in range(n))


def test_documents_without_an_id_survive_and_copies_do_not(spark, folder):
    rows = [(None, prose(1)), (None, prose(2)), (None, prose(2)), (2, prose(3)), (2, prose(3)), (2, prose(3)), (5, prose(4)), (None, prose(4)), (2, prose(5))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, folder)
    expected = [(None, prose(1)), (None, prose(2)), (2, prose(3)), (5, prose(4)), (2, prose(5))]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("stage", FILTERS)
def test_own_columns_come_through(spark, folder, stage):
    names = ["n_words", "items", "kept", "base_failed", "n_removed", "n_hit", "spans", "row_0", "own_0", "a.b", "bits", "component_id"]
    docs = spark.createDataFrame([(i, prose(i), *(f"{n}{i}" for n in names)) for i in range(4)], ["doc_id", "text", *names])
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, docs.collect()))


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_no_documents(spark, folder, stage):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    assert stage(spark, docs, folder).count() == 0


def test_null_and_blank_texts_pass_the_later_stages(spark, folder):
    docs = spark.createDataFrame([(1, None), (2, prose(1)), (None, prose(7))], "doc_id long, text string")
    for stage in FILTERS[1:]:
        docs = stage(spark, docs, folder)
    assert {r.doc_id: r.n_tokens > 0 for r in corpus_pipeline.encode_documents(spark, docs, folder).collect()} == {1: False, 2: True, None: True}
