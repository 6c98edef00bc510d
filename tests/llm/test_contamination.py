"""Benchmark passages against a comparison of every window with every place."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from riskline.llm import contamination

WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text):
    return re.findall(WORDS, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(text, items, window):
    words, hit, found = words_of(text), set(), set()
    for item, body in items:
        own = words_of(body)
        size = min(window, len(own))
        wanted = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own and item is not None else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in wanted:
                hit.update(range(i, i + size))
                found.add(item)
    return len(words), len(hit), tuple(sorted(found))


@pytest.fixture(scope="module")
def items(texts):
    long = [t for _, t in texts if t and 60 < len(words_of(t)) < 200]
    # Made-up test questions: cut from the texts, short, blank, repeated and without an id.
    return [
        ("q10", long[0]), ("q9", " ".join(words_of(long[1])[5:25]).upper()), ("q2", "Of, THE!"), ("q3", "?!"), ("q4", None),
        (None, long[2]), ("q2", "Of, THE!"), ("q5", "x 42 blue"), ("q5", "words that occur nowhere"), ("é", "ÉCLAIR"), ("e", "éclair"),
    ]


@pytest.mark.parametrize("max_nodes", [1000, 4_000_000])
def test_hits_equal_a_plain_search(spark, docs, texts, items, max_nodes):
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = contamination.find_benchmark_passages(docs, benchmark, window=6, max_nodes=max_nodes).collect()
    got = Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found)
    assert got == Counter((i, *plain_hits(t, items, 6)) for i, t in texts)
    for row in found:
        for span in row.spans:
            inside = words_of(row.text[span.start : span.end])
            assert inside == words_of(row.text)[span.first_word : span.end_word]


def test_empty_tables(spark, docs, no_docs, items):
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    assert contamination.find_benchmark_passages(no_docs, benchmark).count() == 0
    clean = contamination.find_benchmark_passages(docs, benchmark.where("false"))
    assert clean.where(contamination.contaminated()).count() == 0
    assert clean.where("n_hit = 0 AND size(items) = 0").count() == docs.count()
