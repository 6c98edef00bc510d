"""The shard table, and rows placed with it."""

from __future__ import annotations

import struct
from collections import Counter

import pytest
import xxhash

from riskline.llm.sharding import lookup_table, place

NAMES = [f"node-{i}" for i in range(10)]


def test_slots_are_even_and_few_move():
    before, after = lookup_table(NAMES, 5003), lookup_table(NAMES[:-1], 5003)
    sizes = Counter(before).values()
    assert max(sizes) - min(sizes) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.1 * 5003


@pytest.mark.parametrize("names, slots", [([], 7), (["a", "a"], 7), (["a", "b"], 2), (["a"], 9)])
def test_bad_tables(names, slots):
    with pytest.raises(ValueError):
        lookup_table(names, slots)


def test_rows_go_where_the_table_says(spark):
    rows = [(i, f"t{i}", "old") for i in range(2000)] + [(5, "copy", None)] * 3 + [(None, f"x{i}", None) for i in range(500)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    placed = place(frame, "doc_id", NAMES, 5003).collect()
    assert Counter((r.doc_id, r.text) for r in placed) == Counter(r[:2] for r in rows)
    table = lookup_table(NAMES, 5003)
    for row in placed:
        assert row.shard == NAMES[table[row.slot]]
        if row.doc_id is not None:
            digest = xxhash.xxh64_intdigest(struct.pack("<q", row.doc_id), 42)
            assert row.slot == (digest - (digest >> 63 << 64)) % 5003
    assert len({r.shard for r in placed if r.doc_id is None}) == 10
    assert place(frame.where("false"), "doc_id", NAMES, 5003).count() == 0


def test_columns_with_dots_come_through(spark):
    rows = spark.createDataFrame([(1, "x"), (None, "y")], ["a.id", "b.c"])
    placed = place(rows, "a.id", ["s1", "s2"])
    assert placed.columns == ["a.id", "b.c", "slot", "shard"]
    assert {tuple(r)[:2] for r in placed.collect()} == {(1, "x"), (None, "y")}
