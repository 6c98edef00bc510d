"""Finding benchmark passages in documents with one Aho-Corasick automaton."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.llm.batches import small_batches
from riskline.session import materialize

#: Upper case A-Z becomes lower case; other ASCII characters but digits and letters become blanks.
NORMAL = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Where an item occurs: a range of words, and the same range in characters of the original text.
SPANS = "array<struct<first_word:int,end_word:int,start:int,end:int,item:string>>"


def normal_words(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters in lower-cased A-Z."""
    return (text or "").encode().translate(NORMAL).split()


@dataclass
class Passages:
    """An automaton over words, each written as two characters, which takes less memory than their letters.

    The two come from different ranges, so that no match begins within a word.
    A node's children are searched one by one; two short steps keep them few.
    """

    codes: dict[bytes, str]
    automaton: ahocorasick.Automaton


#: A word that no passage has.
OTHER = "  "


def _code(number: int) -> str:
    high, low = divmod(number, 512)
    return chr(0x10000 + high) + chr(0x100 + low)


def build_passages(items: list[tuple[str, str | None]], window: int) -> Passages:
    """The windows of all items: runs of ``window`` words, or all words of a shorter item."""
    codes: dict[bytes, str] = {}
    owners: dict[str, set[str]] = {}
    for item, text in items:
        words = [codes.get(word) or codes.setdefault(word, _code(len(codes))) for word in normal_words(text)]
        for i in range(max(1, len(words) - window + 1) if words else 0):
            owners.setdefault("".join(words[i : i + window]), set()).add(item)
    automaton = ahocorasick.Automaton()
    while owners:
        passage, names = owners.popitem()
        automaton.add_word(passage, (len(passage) // 2, tuple(sorted(names))))
    automaton.make_automaton()
    return Passages(codes, automaton)


def scan(passages: Passages, text: str | None) -> tuple[int, list[tuple[int, int, str]]]:
    """The text's word count, and for each occurring item the word ranges that its windows cover."""
    words = normal_words(text)
    if not words or not len(passages.automaton):
        return len(words), []
    ranges: dict[str, list[list[int]]] = {}
    for last, (size, items) in passages.automaton.iter("".join(map(passages.codes.get, words, repeat(OTHER)))):
        stop = (last + 1) // 2
        start = stop - size
        for item in items:
            own = ranges.setdefault(item, [])
            if own and start <= own[-1][1]:
                own[-1] = [min(own[-1][0], start), max(own[-1][1], stop)]
            else:
                own.append([start, stop])
    return len(words), [(s, e, item) for item, own in sorted(ranges.items()) for s, e in own]


def locate(text: str, found: list[tuple[int, int, str]]) -> list[dict]:
    """The word ranges of ``scan`` with their character ranges in the original text."""
    at = [m.span() for m in WORD.finditer(text)] if found else []
    return [
        {"first_word": s, "end_word": e, "start": at[s][0], "end": at[e - 1][1], "item": item} for s, e, item in found
    ]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                            item_text: str = "text", window: int = 13, max_nodes: int = 4_000_000) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items`` and ``spans`` to every row of ``docs``.

    An item's windows are its runs of ``window`` words (all its words if it
    has fewer). ``n_hit`` counts the document's words inside any occurrence,
    ``items`` names the items that occur, sorted as strings, and ``spans``
    holds each occurrence's item and its character range in the original
    text. Columns of those names are replaced. A null text has no words, an
    item without words or id occurs nowhere, and repeated items count once.

    The benchmark's size is checked: an automaton has at most about
    ``max_nodes`` nodes, two for each word of each window, and a larger
    benchmark is scanned for block by block, with the results so far written
    to the shared folder in between.
    """
    spark = docs.sparkSession
    items = benchmark.where(F.col(item_id).isNotNull()).select(
        F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")
    ).distinct()
    n_words = items.agg(F.sum(F.size(F.split("text", "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")))).first()[0] or 0
    n_blocks = 2 * n_words * window // max_nodes + 1
    out = docs.drop("n_words", "n_hit", "items", "spans").withColumns(
        {"n_words": F.lit(0).cast("long"), "spans": F.lit(None).cast(SPANS)}
    )
    for number in range(n_blocks):
        chosen = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == number)
        out = _scan_all(out, text, spark.sparkContext.broadcast({"items": [tuple(row) for row in chosen.collect()]}), window)
        if number + 1 < n_blocks:
            out = materialize(out, "contamination")
    hit = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, x: F.struct(
            (acc["n"] + F.greatest(F.lit(0), x["end_word"] - F.greatest(acc["end"], x["first_word"]))).alias("n"),
            F.greatest(acc["end"], x["end_word"]).alias("end"),
        ),
        lambda acc: acc["n"].cast("long"),
    )
    return out.withColumns({"n_hit": hit, "items": F.array_sort(F.array_distinct("spans.item"))})


def _scan_all(docs: DataFrame, text: str, shared, window: int) -> DataFrame:
    """Set ``n_words`` and add the occurrences of the shared items to ``spans``."""
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The broadcast dictionary keeps the automaton of this Python worker from task to task.
        own = shared.value
        if "passages" not in own:
            own["passages"] = build_passages(own.pop("items"), window)
        for batch in small_batches(batches, text):
            counts, spans = [], []
            for body, before in zip(batch.column(names.index(text)).to_pylist(), batch.column(names.index("spans")).to_pylist()):
                n, found = scan(own["passages"], body)
                counts.append(n)
                spans.append((before or []) + locate(body, found))
            at = names.index("spans")
            batch = batch.set_column(at, "spans", pa.array(spans, batch.schema.field(at).type))
            yield batch.set_column(names.index("n_words"), "n_words", pa.array(counts, pa.int64()))

    return docs.mapInArrow(run, docs.schema)


def contaminated(share: int = 20) -> Column:
    """Whether hit words make up at least one in ``share`` words of a document."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))
