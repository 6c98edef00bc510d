"""SimHash fingerprints and near-duplicates by covering locality-sensitive hashing."""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.llm.components import smallest_reachable
from riskline.session import materialize

BITS = 64
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The SimHash of a text's word shingles, as an unsigned number.

    Letters A-Z count as lower case, words are separated by ASCII white space
    and joined by one space. Repeated shingles count as often as they occur.
    A text of fewer words is one shingle; one without words gives 0.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]]).tolist()
    size = min(shingle, len(words))
    hashed = [xxhash.xxh64_intdigest(joined[s:e], seed) for s, e in zip(starts, (ends[size - 1 :] - 1).tolist())]
    bits = np.unpackbits(np.array(hashed, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashed)
    return int.from_bytes(np.packbits(majority, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(id, bits) for every row; ``bits`` is the fingerprint as a signed long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["id", "bits"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text).mapInArrow(compute, f"id {kind}, bits long")


def covering_masks(radius: int, seed: int = 1) -> list[int]:
    """2^(radius+1) - 1 bit masks, one of which avoids any given ``radius`` bits.

    Each bit position gets a random non-zero vector of radius+1 bits, and mask
    v holds the positions whose vector has an odd overlap with v. For any
    ``radius`` positions some v is orthogonal to all their vectors, so that
    mask has none of them.
    """
    rng, size = random.Random(seed), 2 ** (radius + 1)
    vectors = [rng.randrange(1, size) for _ in range(BITS)]
    return [sum(1 << i for i, x in enumerate(vectors) if (x & v).bit_count() % 2) for v in range(1, size)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def close_links(points: DataFrame) -> DataFrame:
    """Edges (a, b) that connect ``bits`` values exactly as all pairs at distance 2 or less would.

    Values that agree on one of the covering masks are candidates. Among
    them, two are at most two bits apart if and only if some value lies at
    most one bit from both, so each candidate names its one-bit neighbours
    outside the mask, and all that name the same neighbour are linked to the
    smallest of them. That is linear in the number of candidates, however
    many share a mask value.
    """
    masks = covering_masks(2)
    flips = [[_signed(1 << i) for i in range(BITS) if not mask >> i & 1] for mask in masks]
    table = F.explode(
        F.array(*[
            F.struct(
                F.lit(v).alias("mask"),
                F.col("bits").bitwiseAND(F.lit(_signed(mask))).alias("part"),
            )
            for v, mask in enumerate(masks)
        ])
    )
    keyed = points.select("bits", table.alias("t")).select("bits", "t.mask", "t.part")
    crowded = keyed.groupBy("mask", "part").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    candidates = keyed.join(crowded, ["mask", "part"])
    near = F.element_at(F.array(*[F.array(F.lit(0).cast("long"), *map(F.lit, f)) for f in flips]), F.col("mask") + 1)
    named = candidates.select("bits", "mask", F.explode(near).alias("flip")).select(
        "bits", "mask", F.col("bits").bitwiseXOR(F.col("flip")).alias("neighbour")
    )
    smallest = named.groupBy("mask", "neighbour").agg(F.min("bits").alias("b"), F.max("bits").alias("top")).where("b < top")
    return named.join(smallest, ["mask", "neighbour"]).where("bits > b").select(F.col("bits").alias("a"), "b").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(id, ``fingerprint``, ``component_id``) for every row of ``docs``.

    Texts whose fingerprints differ in at most two bits are linked, and
    ``component_id`` is the smallest id reachable over such links, the row's
    own included. Null and blank texts have fingerprint 0 and link like any
    other. Repeated rows come back repeated. A row without an id takes part
    in linking; its component id is null only if nothing it reaches has one.
    Copies collapse to one fingerprint before candidates are sought.
    """
    prints = materialize(fingerprints(docs, id_col, text, shingle), "fingerprints")
    points = prints.groupBy("bits").agg(F.min("id").alias("first"))
    roots = smallest_reachable(close_links(points))
    rooted = points.join(roots, F.col("bits") == F.col("node"), "left").select(
        "bits", "first", F.coalesce("root", "bits").alias("root")
    )
    rooted = materialize(rooted, "rooted")
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(firsts, "root").select("bits", "component_id")
    return prints.join(named, "bits").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )
