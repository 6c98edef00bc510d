"""Hashing words and word windows of many texts at once with Arrow and NumPy."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Odd multipliers of the two window hashes.
BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in one array, and how many each text has.

    Words are runs of characters other than ASCII white space; a null text
    has none.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    words = lists.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    ends = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    return words.filter(real), np.diff(ends[offsets])


def word_hashes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of every word; each distinct word is hashed once."""
    if not len(words):
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    coded = words.dictionary_encode()
    digests = b"".join(map(xxhash.xxh3_128_digest, coded.dictionary.cast(pa.large_binary()).to_pylist()))
    both = np.frombuffer(digests, "<u8").reshape(-1, 2)
    codes = coded.indices.to_numpy()
    return both[codes, 0], both[codes, 1]


def window_hashes(hashes: np.ndarray, size: int, base: np.uint64) -> np.ndarray:
    """A hash of the ``size`` values from each position on; empty if there are fewer."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= base
        out += hashes[k : n + k]
    return out


def difference_cover(period: int) -> list[int]:
    """The smallest set of residues whose differences give every residue modulo ``period``."""
    for size in range(1, period + 1):
        for rest in itertools.combinations(range(1, period), size - 1):
            cover = (0, *rest)
            if len({(a - b) % period for a in cover for b in cover}) == period:
                return list(cover)
    return [0]


def replace_bytes(texts: pa.Array, table: bytes) -> pa.Array:
    """``texts`` with every byte looked up in ``table``; a null text becomes empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return texts
    data = memoryview(texts.buffers()[2])[offsets[0] : offsets[-1]].tobytes().translate(table)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data))
