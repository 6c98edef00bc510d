"""How far each source's vocabulary departs from that of the other sources of its language.

Every (language, source) group is a sorted list of term ids with counts, cut
into slices of the vocabulary. The lists of one slice meet in one task, which
merges those of each unordered pair of groups: the shorter list is looked up in
the longer one, and shared, one-sided and absent terms are priced both ways.
All numbers are whole, so the result doesn't depend on how the work is dealt.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskline.llm.batches import small_batches
from riskline.llm.hashing import replace_bytes, split_words
from riskline.session import materialize

#: Letters and bytes beyond ASCII stay, A-Z as lower case; anything else ends a term.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))
#: Shares are counted in billionths, one thousandfold step at a time, so that they stay exact in 64 bits.
STEPS = 3


def share(counts, total, vocabulary):
    """1 + floor(10^9 * (count + 1) / (total + vocabulary)), for NumPy arrays or whole numbers."""
    out, rest = 0, counts + 1
    for _ in range(STEPS):
        digits, rest = np.divmod(rest * 1000, total + vocabulary)
        out = out * 1000 + digits
    return out + 1


def share_column(count: Column, total: Column, vocabulary: Column) -> Column:
    """``share`` as a Spark expression."""
    out, rest = F.lit(0).cast("long"), count + 1
    for _ in range(STEPS):
        out = out * 1000 + F.call_function("div", rest * 1000, total + vocabulary)
        rest = (rest * 1000) % (total + vocabulary)
    return out + 1


def price(p, q):
    """How much share ``p`` departs from share ``q``."""
    return (p - q) * (p - q) // q


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): a term's occurrences and documents in each group."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 4 << 20):
            words, n_words = split_words(replace_bytes(batch.column(2), TERM_BYTES))
            if not len(words):
                continue
            terms = words.dictionary_encode()
            langs, sources = (batch.column(i).dictionary_encode() for i in (0, 1))
            n_terms, n_sources = len(terms.dictionary), len(sources.dictionary)
            group = langs.indices.to_numpy().astype(np.int64) * n_sources + sources.indices.to_numpy()
            in_doc = np.repeat(np.arange(len(batch)), n_words) * n_terms + terms.indices.to_numpy()
            in_doc, n = np.unique(in_doc, return_counts=True)
            values, where = np.unique(group[in_doc // n_terms] * n_terms + in_doc % n_terms, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [
                    langs.dictionary.take(pa.array(values // n_terms // n_sources)),
                    sources.dictionary.take(pa.array(values // n_terms % n_sources)),
                    terms.dictionary.take(pa.array(values % n_terms)).cast(pa.string()),
                    pa.array(np.bincount(where, n).astype(np.int64)),
                    pa.array(np.bincount(where).astype(np.int64)),
                ],
                ["lang", "source", "term", "n", "docs"],
            )

    found = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


@dataclass
class Part:
    """What a group has of one slice of the vocabulary: sorted term ids with their shares, and the share of any other term."""

    source: str
    ids: np.ndarray
    shares: np.ndarray
    absent: int


def compare(a: Part, b: Part, terms: int) -> tuple[int, int]:
    """What a slice of ``terms`` terms adds to the departure of group ``a`` from ``b``, and of ``b`` from ``a``.

    A term can be shared, one-sided or absent from both; all absent ones cost the same.
    """
    if len(a.ids) > len(b.ids):
        return compare(b, a, terms)[::-1]
    # NumPy starts each search where the last one ended, as both lists are sorted.
    at = np.searchsorted(b.ids, a.ids)
    shared = at < len(b.ids)
    shared[shared] = b.ids[at[shared]] == a.ids[shared]
    only_b = np.ones(len(b.ids), bool)
    only_b[at[shared]] = False
    pairs = [
        (a.shares[shared], b.shares[at[shared]]),
        (a.shares[~shared], b.absent),
        (a.absent, b.shares[only_b]),
    ]
    n_absent = terms - len(a.ids) - int(only_b.sum())
    forth = sum(int(price(p, q).sum()) for p, q in pairs) + n_absent * price(a.absent, b.absent)
    back = sum(int(price(q, p).sum()) for p, q in pairs) + n_absent * price(b.absent, a.absent)
    return forth, back


def _price_pairs(entries: pa.Table, groups: pa.Table) -> pa.Table:
    """Compare every unordered pair of a language's groups over one slice of its vocabulary."""
    owner = pc.index_in(entries["source"], groups["source"].combine_chunks()).to_numpy()
    ids, counts = entries["id"].to_numpy(), entries["n"].to_numpy()
    order = np.lexsort((ids, owner))
    ends = np.searchsorted(owner[order], np.arange(len(groups) + 1))
    parts, rows = [], []
    for number, group in enumerate(groups.to_pylist()):
        own = order[ends[number] : ends[number + 1]]
        total, vocabulary = group["total"], group["terms"]
        parts.append(Part(group["source"], ids[own], share(counts[own], total, vocabulary), int(share(0, total, vocabulary))))
        lang, terms = group["lang"], group["slice_terms"]
    for a, b in itertools.combinations(parts, 2):
        forth, back = compare(a, b, terms)
        rows += [(lang, a.source, b.source, forth), (lang, b.source, a.source, back)]
    columns = zip(*rows) if rows else [[]] * 4
    names = {"lang": pa.string(), "source": pa.string(), "item": pa.string(), "value": pa.int64()}
    return pa.table({name: pa.array(list(c), kind) for (name, kind), c in zip(names.items(), columns)})


def source_divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                      min_docs: int = 3, top_terms: int = 200, slice_entries: int = 100_000) -> DataFrame:
    """(lang, source, part, item, value, rank): where each source's use of words departs from others'.

    A language keeps the terms that ``min_docs`` of its documents have. Every
    group gives each kept term a share of its words, and a group's departure
    from another sums the squared difference of shares relative to the other's.
    Part ``pair`` ranks all other sources of the language; part ``term`` ranks
    the ``top_terms`` terms that the source uses more than its language does.

    Null languages, sources and texts count as empty. A group without terms is
    still compared; without kept terms in its language all values are 0. Equal
    values are ranked by name. Repeated documents count each time, and other
    columns are ignored. ``slice_entries`` is about how many (source, term)
    entries of a language one task holds at a time.
    """
    docs = docs.select(
        *[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))]
    )
    counts = materialize(term_counts(docs), "term-counts")
    n_slices = math.ceil(counts.count() / slice_entries) or 1
    # One exchange by slice serves the totals per term, the ids and the filter.
    dealt = counts.withColumn("slice", F.pmod(F.xxhash64("term"), F.lit(n_slices)).cast("int")).repartition("lang", "slice")
    same_term = Window.partitionBy("lang", "slice", "term")
    kept = dealt.withColumns({"lang_n": F.sum("n").over(same_term), "lang_docs": F.sum("docs").over(same_term)}).where(
        F.col("lang_docs") >= min_docs
    )
    kept = kept.withColumn("id", F.dense_rank().over(Window.partitionBy("lang", "slice").orderBy("term")))
    kept = materialize(kept.select("lang", "source", "slice", "id", "term", "n", "lang_n"), "kept-terms")

    slices = materialize(kept.groupBy("lang", "slice").agg(F.max("id").cast("long").alias("slice_terms")), "slices")
    terms = slices.groupBy("lang").agg(F.sum("slice_terms").alias("terms"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(terms, "lang", "left")
    groups = materialize(groups.na.fill(0, ["total", "terms"]), "groups")

    entries = kept.select("lang", "slice", "source", "id", "n").groupBy("lang", "slice")
    compared = entries.cogroup(groups.join(slices, "lang").groupBy("lang", "slice"))
    priced = compared.applyInArrow(_price_pairs, "lang string, source string, item string, value long")
    # A language that keeps no terms has no slices; its groups don't differ.
    bare = groups.where("terms = 0")
    equal = bare.join(bare.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    priced = priced.unionByName(equal.select("lang", "source", "item", F.lit(0).cast("long").alias("value")))
    others = priced.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))

    in_lang = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    measured = kept.join(groups, ["lang", "source"]).join(in_lang, "lang").select(
        "lang", "source", F.col("term").alias("item"),
        share_column(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        share_column(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"),
    )
    difference = F.col("p") - F.col("q")
    telling = measured.where("p > q").select(
        "lang", "source", "item", F.call_function("div", difference * difference, F.col("q")).alias("value"), F.lit("term").alias("part")
    )
    order = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = others.withColumn("rank", order).unionByName(telling.withColumn("rank", order).where(F.col("rank") <= top_terms))
    return ranked.select("lang", "source", "part", "item", "value", "rank")
