"""Fingerprints and groups against a bit-by-bit count and a comparison of all pairs."""

from __future__ import annotations

import itertools
import random
import re

import xxhash
from pyspark.sql import functions as F

from riskline.llm import simhash


def plain_fingerprint(text, shingle=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    parts = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict):
    """The smallest value that each fingerprint reaches over steps of at most two bits."""
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in itertools.combinations(prints, 2):
        if (a ^ b).bit_count() <= 2:
            x, y = sorted((find(a), find(b)))
            root[y] = x
    groups = {}
    for p, ids in prints.items():
        groups.setdefault(find(p), []).extend(i for i in ids if i is not None)
    return {p: min(groups[find(p)], default=None) for p in prints}


def test_groups_equal_those_of_all_pairs(docs, texts):
    prints = {}
    for i, text in texts:
        prints.setdefault(plain_fingerprint(text), []).append(i)
    smallest = plain_groups(prints)
    expected = sorted(((i, f"{p:016x}", smallest[p]) for p, ids in prints.items() for i in ids), key=str)
    got = sorted((tuple(r) for r in simhash.near_duplicates(docs).select("doc_id", "fingerprint", "component_id").collect()), key=str)
    assert got == expected


def test_every_close_pair_agrees_on_a_mask():
    masks = simhash.covering_masks(2)
    for pair in itertools.combinations(range(64), 2):
        assert any(not any(mask >> bit & 1 for bit in pair) for mask in masks)


def test_links_connect_chains_and_stars_of_close_values(spark):
    rng = random.Random(3)
    values = set()
    for _ in range(30):
        value = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 12)):
            values.add(value)
            for bit in rng.sample(range(64), rng.randrange(1, 4)):
                value ^= 1 << bit
    signed = {v - (1 << 64) if v >> 63 else v: v for v in values}
    points = spark.createDataFrame([(s,) for s in signed], "bits long")
    edges = [(signed[a], signed[b]) for a, b in simhash.close_links(points).collect()]
    linked = {v: {v} for v in values}
    for a, b in edges:
        union = linked[a] | linked[b]
        for v in union:
            linked[v] = union
    smallest = plain_groups({v: [v] for v in values})
    assert {v: min(group) for v, group in linked.items()} == smallest


def test_no_rows(no_docs):
    assert simhash.near_duplicates(no_docs).count() == 0


def test_blank_texts_are_one_group(docs):
    groups = simhash.near_duplicates(docs.where(F.col("doc_id").isin(700, 701, 702)))
    assert {(r.fingerprint, r.component_id) for r in groups.collect()} == {("0" * 16, 700)}
