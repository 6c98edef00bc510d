"""Token ids against the tokenizer library, and texts restored from them."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskline.llm import bpe, tokens

# Made-up strings that strain word cutting and merging.
ODD = [
    "", " ", "  a", "a  b", "\n\n x\t", "it's we'll I'M 'S", "aaaaaaaaaaaaaaaaaaaaaaaaaa", "<|endoftext|>", "a<|endoftext|> b<|endoftext|>",
    "naïve café ﬁ Ω≈ç√", "日本語テキスト", " wide gap　", "👩‍👩‍👧‍👦 🏳️‍🌈", "٣٤٥ ½ ²", "\x00\x01\x7f", "é", "1234567890123", "=" * 3000,
    "\U0001e4d0\U00011f02x", "abcABCabc" * 2000,
]


@pytest.fixture(scope="module")
def library(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


def random_texts(n):
    rng = random.Random(1)
    letters = "aaabcdeeeefghiinnoorstttu  \n'.,-0129éß中Я ZQ"
    return ["".join(rng.choices(letters, k=rng.randrange(300))) for _ in range(n)]


def test_ids_equal_those_of_the_library(library, tokenizer_path):
    with open(tokenizer_path, encoding="utf-8") as file:
        own = bpe.ByteBpe(file.read())
    for text in ODD + random_texts(500):
        ids = np.frombuffer(own.encode([text])[0], "<u4")
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text[:80]
        assert own.decode(ids) == text


def test_decoding_broken_characters_like_the_library(library, tokenizer_path):
    with open(tokenizer_path, encoding="utf-8") as file:
        own = bpe.ByteBpe(file.read())
    ids = library.encode("日本 👩", add_special_tokens=False).ids
    for i in range(len(ids)):
        assert own.decode(np.array(ids[i:])) == library.decode(ids[i:], skip_special_tokens=False)


def test_table_round_trip(docs, no_docs, texts, library, tokenizer_path):
    decoded = bpe.decode(bpe.encode(docs, tokenizer_path), tokenizer_path).collect()
    assert Counter((r.doc_id, r.decoded) for r in decoded) == Counter((i, t or "") for i, t in texts)
    assert all(r.n_tokens == len(library.encode(r.text or "").ids) for r in decoded)
    assert bpe.decode(bpe.encode(no_docs, tokenizer_path), tokenizer_path).count() == 0


def plain_line_tokens(text, encoding, rule):
    """Tokens of each line, from the library's own offsets."""
    spans = tokens.lines(text)
    counts = [0] * len(spans)
    for start, end in encoding.offsets:
        overlap = [min(e, end) - max(s, start) for s, e in spans]
        touched = [i for i, n in enumerate(overlap) if n > 0]
        counts[{"first": touched[0], "last": touched[-1], "larger": max(touched, key=lambda i: (overlap[i], -i))}[rule]] += 1
    return counts


@pytest.mark.parametrize("rule", tokens.RULES)
def test_line_tokens_equal_the_library_offsets(spark, tokenizer_path, rule):
    library = Tokenizer.from_file(tokenizer_path)
    library.encode_special_tokens = True
    texts = [t for t in ODD + random_texts(60) if len(t) < 1000] + ["a\n\n\n\nb\n", "x \n \n y"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = tokens.section_tokens(frame, tokenizer_path, rule=rule).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.section or 0)
        encoding = library.encode(text, add_special_tokens=False)
        assert [r.n_tokens for r in own] == (plain_line_tokens(text, encoding, rule) if text else [0])
        assert "".join(text[r.start : r.end] for r in own if r.start is not None) == text
        assert {r.doc_tokens for r in own} == {len(encoding.ids)}


def test_odd_rows_have_line_tokens_too(docs, no_docs, tokenizer_path):
    rows = tokens.section_tokens(docs, tokenizer_path)
    assert rows.where("doc_id = 700 AND section IS NULL AND n_tokens = 0").count() == 1
    assert tokens.section_tokens(no_docs, tokenizer_path).count() == 0
