"""Repeated passages against a plain search over all windows."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from riskline.llm.hashing import difference_cover
from riskline.llm.substrings import remove_repeated_passages


def plain_cut(rows, window):
    """(id, words, removed words, kept words) of every row, from a dictionary of all windows."""
    late = float("inf")
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, words in split:
        for k in range(len(words) - window + 1):
            key = tuple(words[k : k + window])
            first[key] = min(first.get(key, late), late if i is None else i)
    out = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k : k + window])] < (late if i is None else i):
                gone.update(range(k, k + window))
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return Counter(out)


@pytest.mark.parametrize("window", [5, 13])
@pytest.mark.parametrize("block_chars", [4_000, 8_000_000])
def test_same_words_go_as_in_a_plain_search(docs, texts, window, block_chars):
    cut = remove_repeated_passages(docs, window=window, block_chars=block_chars)
    assert set(cut.columns) == {*docs.columns, "n_removed"}
    got = Counter(
        (r.doc_id, r.n_words, r.n_removed, " ".join(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in cut.collect()
    )
    assert got == plain_cut(texts, window)


def test_text_ids_and_clashing_columns(spark, texts):
    rows = [(None if i is None else f"id {i:04}", t, n, "x") for n, (i, t) in enumerate(texts)]
    named = spark.createDataFrame(rows, "name string, body string, `a.b` int, block string").repartition(5)
    cut = remove_repeated_passages(named, "name", "body")
    assert cut.columns == [*named.columns, "n_words", "n_removed"]
    got = Counter(
        (r[0] and int(r[0][3:]), r.n_words, r.n_removed, " ".join(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))) for r in cut.collect()
    )
    assert got == plain_cut(texts, 13)
    assert sorted(r[0] for r in cut.select("`a.b`").collect()) == list(range(len(texts)))


def test_copies_without_an_id_all_stay(spark):
    # Made-up copies; none is smaller than another, so nothing goes.
    docs = spark.range(4000).selectExpr("cast(null as long) doc_id", "repeat('some words here ', 20) text")
    cut = remove_repeated_passages(docs)
    assert cut.where("n_removed = 0").count() == 4000


def test_null_texts_stay_null_and_no_rows_give_none(docs, no_docs):
    assert remove_repeated_passages(docs).where("doc_id = 700 AND text IS NULL AND n_words = 0").count() == 1
    assert remove_repeated_passages(no_docs).count() == 0


@pytest.mark.parametrize("period", range(1, 14))
def test_difference_cover_gives_every_residue(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
