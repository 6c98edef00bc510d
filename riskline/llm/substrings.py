"""Removing passages that an earlier document already has.

Documents are dealt into blocks of bounded size, and blocks exchange hashes
in two steps. First, anchors: short word windows, hashed only at positions
that belong to a difference cover modulo a period. Two equal long windows,
wherever they start, have an anchor in common. Second, only windows around
anchors that more than one document has are hashed in full and compared, each
with the smallest document id that has it. Every message between blocks holds
each hash once, so a passage that all documents share costs one entry per block.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskline.llm.hashing import BASES, difference_cover, split_words, window_hashes, word_hashes
from riskline.session import materialize

NO_ID = np.iinfo(np.int64).max
_MESSAGE = "bucket int, block int, hashes binary, checks binary, ids binary"
_REPLY = "block int, hashes binary"


class _Block:
    """The documents of one block in order of id, with the word hashes of all of them in one row."""

    def __init__(self, table: pa.Table, text: str):
        ids = table.column("order").combine_chunks().cast(pa.int64()).fill_null(NO_ID).to_numpy()
        self.table = table.take(np.argsort(ids, kind="stable"))
        self.ids = np.sort(ids, kind="stable")
        texts = self.table.column(text).combine_chunks()
        self.words, self.n_words = split_words(texts)
        self.hash_a, self.hash_b = word_hashes(self.words)
        self.starts = np.cumsum(self.n_words) - self.n_words
        self.doc = np.repeat(np.arange(len(ids)), self.n_words)

    def inside(self, size: int) -> np.ndarray:
        """For each window start, whether the window ends in the same document."""
        return self.doc[: max(0, len(self.doc) - size + 1)] == self.doc[size - 1 :]


def _anchors(block: _Block, window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Positions and hashes of the anchors, and their length in words."""
    period = min(13, (window + 1) // 2)
    size = window - period + 1
    place = np.arange(len(block.doc)) - block.starts[block.doc]
    chosen = np.isin(place % period, difference_cover(period))[: max(0, len(place) - size + 1)]
    at = np.flatnonzero(chosen & block.inside(size))
    return at, window_hashes(block.hash_a, size, BASES[0])[at], size


def _distinct(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A sorting order of rows, equal rows in their old order, and where new values begin in it."""
    order = np.lexsort(columns[::-1])
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([c[order][1:] != c[order][:-1] for c in columns], axis=0)
    return order, new


def _batch(rows: list[tuple], schema: str) -> pa.Table:
    """``rows`` as a table with the columns of a DDL ``schema``."""
    kinds = {"int": pa.int32(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) if rows else [[] for _ in fields]
    return pa.table({name: pa.array(list(c), kinds[kind]) for (name, kind), c in zip(fields, columns)})


def _numbers(column: pa.ChunkedArray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The packed numbers of all rows in one array, and where each row's numbers begin and end."""
    parts = [np.frombuffer(x, kind) for x in column.to_pylist()]
    return np.concatenate([np.empty(0, kind), *parts]), np.cumsum([0, *map(len, parts)])


def _answers(table: pa.Table, values: np.ndarray, chosen: np.ndarray, bounds: np.ndarray) -> pa.Table:
    """The chosen values of each message, addressed to the block that sent it."""
    parts = [values[s:e][chosen[s:e]].astype("<u8").tobytes() for s, e in zip(bounds, bounds[1:])]
    return _batch([(block, part) for block, part in zip(table["block"].to_pylist(), parts) if part], _REPLY)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text: str = "text", window: int = 13,
                             block_chars: int = 8_000_000) -> DataFrame:
    """Cut every word out that lies in a repeated window of ``window`` words.

    A window counts as repeated if a document with a smaller id has the same
    words in a row; windows are judged on the texts as given. All columns and
    rows come back, with what is left in ``text`` (white space around kept
    words stays) and with ``n_words`` and ``n_removed``, which replace columns
    of those names. A null text stays null and has no words. Documents
    without an id count as later than all others and, like rows with equal
    ids, not as smaller than each other. Ids may be of any type that has an
    order; texts are ordered by their UTF-8 bytes.

    ``block_chars`` bounds the text that one task holds at a time, beyond its
    longest document. The number of messages is at most the square of the
    number of blocks and the number of hashes, so very large corpora want
    blocks as large as the workers' memory allows.
    """
    plain = docs.drop("n_words", "n_removed")
    # Numbered names, so that no column can clash with those used here.
    rows = plain.toDF(*[f"c{i}" for i in range(len(plain.columns))])
    id_col, text = (f"c{plain.columns.index(name)}" for name in (id_col, text))
    kinds = {f.name: f.dataType for f in rows.schema}
    sizes = rows.groupBy(id_col).agg(F.sum(F.length(text)).alias("size"), F.count("*").alias("copies"))
    size, n_rows, copies = sizes.agg(F.sum("size"), F.sum("copies"), F.max("copies")).first()
    cores = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(cores, math.ceil(max(size or 0, 100 * (n_rows or 0)) / block_chars))

    if isinstance(kinds[id_col], T.IntegralType):
        rows = rows.withColumn("order", F.col(id_col).cast("long"))
    else:
        rows = rows.join(_places(rows.select(id_col)), id_col, "left").select(*kinds, "order")
    key = F.col(id_col)
    if (copies or 0) > 1:
        # Rows that share an id, or have none, are spread by a number of their own. It is
        # written down, as rows could be numbered otherwise when a lost task is repeated.
        rows, key = materialize(rows.withColumn("row", F.monotonically_increasing_id()), "documents"), F.col("row")
    blocks = rows.withColumn("block", F.pmod(F.xxhash64(key), F.lit(n_blocks)).cast("int")).drop("row")

    def messages(number: int, hashes: np.ndarray, *more: np.ndarray) -> list[tuple]:
        bucket = (hashes >> np.uint64(32)) % np.uint64(n_blocks)
        order = np.argsort(bucket, kind="stable")
        ends = np.searchsorted(bucket[order], np.arange(n_blocks + 1))
        return [
            (b, number, *(c[order[s:e]].tobytes() for c in (hashes, *more)), *[None] * (2 - len(more)))
            for b, (s, e) in enumerate(zip(ends, ends[1:]))
            if e > s
        ]

    def send_anchors(table: pa.Table) -> pa.Table:
        block = _Block(table, text)
        _, hashes, _ = _anchors(block, window)
        rows = messages(table["block"][0].as_py(), np.unique(hashes))
        # Within a bucket, 32 bits tell anchors apart well enough to choose candidates.
        return _batch([(b, n, np.frombuffer(h, "<u8").astype("<u4").tobytes(), None, None) for b, n, h, *_ in rows], _MESSAGE)

    def shared_anchors(table: pa.Table) -> pa.Table:
        hashes, bounds = _numbers(table["hashes"], "<u4")
        _, value, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        bucket = np.uint64(table["bucket"][0].as_py())
        return _answers(table, hashes | bucket << np.uint64(32), counts[value] > 1, bounds)

    def send_windows(table: pa.Table, replies: pa.Table) -> pa.Table:
        block = _Block(table, text)
        at, hashes, length = _anchors(block, window)
        n = max(0, len(block.doc) - window + 1)
        # An anchor counts if another block has it too, or another document of this one.
        order, new = _distinct(hashes, block.doc[at])
        values, counts = np.unique(hashes[order][new], return_counts=True)
        live = np.isin(hashes, values[counts > 1])
        if replies.num_rows:
            coded = (hashes & np.uint64(0xFFFFFFFF)) | ((hashes >> np.uint64(32)) % np.uint64(n_blocks) << np.uint64(32))
            live |= np.isin(coded, _numbers(replies["hashes"], "<u8")[0])
        marks = np.zeros(len(block.doc) + 1, np.int64)
        np.add.at(marks, np.maximum(at[live] - (window - length), 0), 1)
        np.add.at(marks, at[live] + 1, -1)
        starts = np.flatnonzero((np.cumsum(marks)[:n] > 0) & block.inside(window))
        a = window_hashes(block.hash_a, window, BASES[0])[starts]
        b = window_hashes(block.hash_b, window, BASES[1])[starts]
        order, new = _distinct(a, b)
        first = np.sort(order[new])  # in order of id, which packs well
        ids = block.ids[block.doc[starts[first]]]
        return _batch(messages(table["block"][0].as_py(), a[first], b[first], ids), _MESSAGE)

    def seen_earlier(table: pa.Table) -> pa.Table:
        a, bounds = _numbers(table["hashes"], "<u8")
        b, _ = _numbers(table["checks"], "<u8")
        ids, _ = _numbers(table["ids"], "<i8")
        order, new = _distinct(a, b)
        earliest = np.minimum.reduceat(ids[order], np.flatnonzero(new))
        later = np.zeros(len(a), bool)
        later[order] = ids[order] > earliest[np.cumsum(new) - 1]
        return _answers(table, a, later, bounds)

    result = T.StructType([T.StructField(name, kind) for name, kind in kinds.items()])
    result = result.add("n_words", "long").add("n_removed", "long")

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        block = _Block(table, text)
        starts = np.flatnonzero(block.inside(window))
        a = window_hashes(block.hash_a, window, BASES[0])[starts]
        b = window_hashes(block.hash_b, window, BASES[1])[starts]
        order, new = _distinct(a, b)
        first = block.ids[block.doc[starts[order[new]]]]  # equal windows are in order of id
        repeated = np.zeros(len(starts), bool)
        repeated[order] = block.ids[block.doc[starts[order]]] > first[np.cumsum(new) - 1]
        if replies.num_rows:
            repeated |= np.isin(a, _numbers(replies["hashes"], "<u8")[0])
        marks = np.zeros(len(block.doc) + 1, np.int64)
        np.add.at(marks, starts[repeated], 1)
        np.add.at(marks, starts[repeated] + window, -1)
        removed = np.cumsum(marks)[:-1] > 0
        n_removed = np.bincount(block.doc, removed, len(block.ids)).astype(np.int64)
        texts = block.table[text].to_pylist()
        for i in np.flatnonzero(n_removed):
            mask = removed[block.starts[i] : block.starts[i] + block.n_words[i]]
            texts[i] = keep_words(texts[i], mask)
        out = block.table.drop_columns(["block", "order"])
        out = out.set_column(out.column_names.index(text), text, pa.array(texts, out.schema.field(text).type))
        return out.append_column("n_words", pa.array(block.n_words, pa.int64())).append_column("n_removed", pa.array(n_removed))

    by_block = blocks.groupBy("block")
    shared = by_block.applyInArrow(send_anchors, _MESSAGE).groupBy("bucket").applyInArrow(shared_anchors, _REPLY)
    windows = by_block.cogroup(shared.groupBy("block")).applyInArrow(send_windows, _MESSAGE)
    earlier = windows.groupBy("bucket").applyInArrow(seen_earlier, _REPLY)
    return by_block.cogroup(earlier.groupBy("block")).applyInArrow(cut, result).toDF(*plain.columns, "n_words", "n_removed")


def _places(ids: DataFrame) -> DataFrame:
    """Each distinct id with a number, its ``order``, that is larger for larger ids."""
    (name,) = ids.columns
    in_order = ids.dropna().distinct().repartitionByRange(name).sortWithinPartitions(name)
    return materialize(in_order.withColumn("order", F.monotonically_increasing_id()), "places")


def keep_words(text: str, removed: np.ndarray) -> str:
    """``text`` without the words marked in ``removed`` and the white space after them."""
    pieces, edges = [], np.flatnonzero(np.diff(np.concatenate([[1], removed, [1]]).astype(np.int8)))
    spans = [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
    for first, end in zip(edges[::2], edges[1::2]):
        pieces.append(text[spans[first][0] : spans[end][0] if end < len(spans) else len(text)])
    return "".join(pieces)
