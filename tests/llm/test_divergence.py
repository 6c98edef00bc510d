"""Divergence of vocabularies against a plain computation over whole dictionaries."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from riskline.llm import divergence


def plain_divergence(rows, min_docs=3, top=200):
    """(lang, source, part, item, value, rank) from (lang, source, text) rows, with Python's whole numbers."""
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(words)
        in_docs[lang or ""].update(set(words))
    out = []
    for lang, source in counts:
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]
        whole = sum((c for (other, _), c in counts.items() if other == lang), Counter())

        def shares(group):
            total = sum(group[t] for t in kept)
            return {t: 1 + 10**9 * (group[t] + 1) // (total + len(kept)) for t in kept}

        own = shares(counts[lang, source])
        price = lambda t, q: (own[t] - q[t]) ** 2 // q[t]
        parts = {"pair": {}, "term": {}}
        for (other_lang, other), group in counts.items():
            if other_lang == lang and other != source:
                q = shares(group)
                parts["pair"][other] = sum(price(t, q) for t in kept)
        q = shares(whole)
        parts["term"] = {t: price(t, q) for t in kept if counts[lang, source][t] and own[t] > q[t]}
        for part, items in parts.items():
            ranked = sorted(items.items(), key=lambda x: (-x[1], x[0].encode()))
            out += [(lang, source, part, item, value, i) for i, (item, value) in enumerate(ranked, 1) if part == "pair" or i <= top]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    words = ["River", "stone", "école", "日本", "a1b", "x", "THE", "the", "of", "don't", "ÉCOLE", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [
        (rng.choice(["en", "en", "de", None]), rng.choice(["s1", "s2", "s2", "s2", "ß", "", None]),
         " ".join(rng.choices(words, range(1, len(words) + 1), k=rng.randrange(40))))
        for _ in range(150)
    ]
    return [*rows, ("fr", "s1", "seul"), ("fr", "s2", None), ("en", "empty", "12 34"), ("en", None, "the " * 50_000), rows[0], rows[0]]


@pytest.mark.parametrize("slice_entries, top", [(100_000, 200), (7, 3)])
def test_equals_the_plain_computation(spark, rows, slice_entries, top):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, source string, text string, term string, n int").repartition(4)
    got = divergence.source_divergence(docs, top_terms=top, slice_entries=slice_entries)
    assert sorted(map(tuple, got.collect())) == plain_divergence(rows, top=top)


def test_shares_are_exact_for_large_counts():
    for count, total, vocabulary in [(10**15, 5 * 10**15, 10**9), (0, 0, 1), (7, 7, 1), (123_456_789_012, 10**13, 7_654_321)]:
        assert divergence.share(count, total, vocabulary) == 1 + 10**9 * (count + 1) // (total + vocabulary)


def test_no_rows(no_docs):
    assert divergence.source_divergence(no_docs.selectExpr("*", "'' AS lang", "'' AS source")).count() == 0
