"""Byte-level BPE encoding and decoding by walking a trie of the distinct words.

The last token of a word's encoding depends only on the last tokens of its
shorter prefixes. Each trie node stores that token, so words with a common
prefix share its encoding.
"""

from __future__ import annotations

import json
import math
import re
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskline.llm.batches import small_batches, with_columns

#: How byte-level tokenizers cut a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A blank before a word starts a new word, whatever comes before it.
CHUNKS = re.compile(r" (?=\S)")
#: What a worker remembers at most, about 150 MB each.
MAX_NODES, MAX_CHUNKS = 1_000_000, 600_000


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in a vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, are written as the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def newer_characters() -> frozenset[str]:
    """Letters, numbers and blanks that ``WORDS`` knows from a newer Unicode version than Python does.

    The word patterns of tokenizers predate them, so texts that have any are
    left to the tokenizer library to cut.
    """
    unassigned = "".join(c for c in map(chr, range(0x110000)) if unicodedata.category(c) == "Cn")
    return frozenset(regex.findall(r"[\p{L}\p{N}\s]", unassigned))


class ByteBpe:
    """The vocabulary and merges of a ``tokenizer.json`` file with a byte-level BPE model."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        model, pre = data["model"], data["pre_tokenizer"]
        added = data.get("added_tokens") or []
        if (
            data.get("normalizer") or model["type"] != "BPE" or pre["type"] != "ByteLevel" or pre.get("add_prefix_space")
            or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)
        ):
            raise ValueError("only plain byte-level BPE definitions are supported")
        alphabet = byte_alphabet()
        spelled = {token: bytes(alphabet[c] for c in token) for token in model["vocab"]}
        self.bytes_of = {i: spelled[token] for token, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in added}
        self.bytes_of |= {i: text.encode() for text, i in self.special.items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        ids = model["vocab"]
        self.rank: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.token_of = {spelled[t]: i for t, i in ids.items() if len(spelled[t]) == 1}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, whole = (ids[left], ids[right]), ids[left + right]
            self.rank[pair] = rank
            self.halves.setdefault(whole, pair)
        self.joined_at = {whole: self.rank[pair] for whole, pair in self.halves.items()}
        self.edges: tuple[dict[int, list[int]], dict[int, list[int]]] = ({}, {})
        self._forget(True, True)
        for whole, pair in self.halves.items():
            # A token counts only if encoding its own text gives it.
            if self._first_join(*pair) == pair:
                self.token_of[self.bytes_of[whole]] = whole
        # Lengths of the tokens that end in given two bytes, longest first.
        lengths: dict[bytes, set[int]] = {}
        for token in self.token_of:
            lengths.setdefault(token[-2:], set()).add(len(token))
        self.lengths = {tail: sorted(sizes, reverse=True) for tail, sizes in lengths.items() if len(tail) == 2}
        self.newer = newer_characters()
        self.splitter = Tokenizer.from_str(definition).pre_tokenizer

    def _forget(self, trie: bool, chunks: bool) -> None:
        if trie:
            self.children: dict[int, int] = {}  # node * 256 + byte: next node
            self.last = array("I", [0])  # by node, the last token of the text that leads to it
            self.neighbours: dict[tuple[int, int], bool] = {}
        if chunks:
            self.chunks: dict[str, dict[str, bytes]] = {"": {}, " ": {}}

    def _edge(self, token: int, side: int) -> list[int]:
        """The tokens at one end of ``token`` while it is put together, smallest first."""
        known = self.edges[side]
        if token not in known:
            chain = [token]
            while chain[-1] in self.halves:
                chain.append(self.halves[chain[-1]][side])
            known[token] = chain[::-1]
        return known[token]

    def _first_join(self, left: int, right: int) -> tuple[int, int] | None:
        """The first merge across the border when both tokens are put together side by side.

        The tokens at the border grow in order of merge rank; a merge across
        it happens when its rank comes before the next one on either side,
        where equal ranks go from left to right.
        """
        lefts, rights = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            next_left = self.joined_at[lefts[i + 1]] if i + 1 < len(lefts) else math.inf
            next_right = self.joined_at[rights[j + 1]] if j + 1 < len(rights) else math.inf
            across = self.rank.get((lefts[i], rights[j]))
            if across is not None and across < next_left and across <= next_right:
                return lefts[i], rights[j]
            if next_left == next_right == math.inf:
                return None
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def _last_token(self, word: bytes, end: int, last: list[int]) -> int:
        """The one token that can end the encoding of ``word[:end]``, given those of all shorter prefixes."""
        for size in self.lengths.get(word[max(0, end - 2) : end], ()):
            token = self.token_of.get(word[end - size : end]) if size <= end else None
            if token is None:
                continue
            if size == end:
                return token
            pair = (last[end - size - 1], token)
            fits = self.neighbours.get(pair)
            if fits is None:
                fits = self.neighbours[pair] = self._first_join(*pair) is None
            if fits:
                return token
        return self.token_of[word[end - 1 : end]]

    def encode_word(self, word: bytes) -> list[int]:
        """The ids of a word, which is added to the trie."""
        node, last = 0, []
        for i, byte in enumerate(word):
            step = node << 8 | byte
            node = self.children.get(step, 0)
            if not node:
                node = self.children[step] = len(self.last)
                self.last.append(self._last_token(word, i + 1, last))
            last.append(self.last[node])
        ids, end = [], len(word)
        while end:
            ids.append(last[end - 1])
            end -= len(self.bytes_of[ids[-1]])
        return ids[::-1]

    def split(self, text: str) -> list[str]:
        """The words of ``text``, which join up to it again."""
        if text.isascii() or self.newer.isdisjoint(text):
            return WORDS.findall(text)
        return [text[start:end] for _, (start, end) in self.splitter.pre_tokenize_str(text)]

    def _encode_chunks(self, chunks: set[str], blank: str) -> dict[str, bytes]:
        """The ids of pieces of text; in sorted order, the trie is built and filled depth first."""
        known, words = self.chunks[blank], {}
        for chunk in sorted(chunks - known.keys()):
            ids = []
            for word in self.split(blank + chunk):
                if word not in words:
                    words[word] = self.encode_word(word.encode())
                ids += words[word]
            known[chunk] = np.array(ids, "<u4").tobytes()
        return known

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        self._forget(len(self.last) > MAX_NODES, len(self.chunks[" "]) > MAX_CHUNKS)
        if self.special and any(map(self.special_pattern.search, texts)):
            return [b"".join(self._encode_special(text)) for text in texts]
        chunks = [CHUNKS.split(text) for text in texts]
        first = self._encode_chunks({c[0] for c in chunks}, "")
        later = self._encode_chunks({x for c in chunks for x in c[1:]}, " ")
        return [first[c[0]] + b"".join(map(later.__getitem__, c[1:])) for c in chunks]

    def _encode_special(self, text: str) -> Iterator[bytes]:
        for i, part in enumerate(self.special_pattern.split(text)):
            ids = [self.special[part]] if i % 2 else [t for w in self.split(part) for t in self.encode_word(w.encode())]
            yield np.array(ids, "<u4").tobytes()

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


def _shared(docs: DataFrame, tokenizer_path: str):
    """The definition file, a few megabytes, read once and sent to every executor."""
    with open(tokenizer_path, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast({"definition": file.read()})


def _tokenizer(shared) -> ByteBpe:
    """The tokenizer of this Python worker; the broadcast dictionary keeps it from task to task."""
    own = shared.value
    if "tokenizer" not in own:
        own["tokenizer"] = ByteBpe(own["definition"])
    return own["tokenizer"]


def encode(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``token_ids`` (little-endian 32-bit numbers) to every row.

    Special tokens written in a text become their own id. A null text is
    encoded like an empty one, as no tokens. Columns of those names are
    replaced. Each worker remembers a bounded number of words and starts
    afresh beyond that, which affects speed alone.
    """
    plain = docs.drop("n_tokens", "token_ids")
    shared = _shared(docs, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(shared)
        for batch in small_batches(batches, text):
            ids = bpe.encode([t or "" for t in batch.column(batch.schema.names.index(text)).to_pylist()])
            counts = pa.array([len(x) // 4 for x in ids], pa.int64())
            yield with_columns(batch, {"n_tokens": counts, "token_ids": pa.array(ids, pa.binary())})

    schema = plain.withColumns(_empty({"n_tokens": "long", "token_ids": "binary"})).schema
    return plain.mapInArrow(run, schema)


def decode(tokens: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids``, to every row; null ids give an empty text."""
    plain = tokens.drop("decoded")
    shared = _shared(tokens, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(shared)
        for batch in small_batches(batches, "token_ids"):
            ids = batch.column(batch.schema.names.index("token_ids")).to_pylist()
            texts = [bpe.decode(np.frombuffer(x or b"", "<u4")) for x in ids]
            yield with_columns(batch, {"decoded": pa.array(texts, pa.string())})

    return plain.mapInArrow(run, plain.withColumns(_empty({"decoded": "string"})).schema)


def _empty(kinds: dict[str, str]) -> dict:
    return {name: F.lit(None).cast(kind) for name, kind in kinds.items()}
