"""Columns and digests that the corpus jobs give for the tables of a folder."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskline.llm import jobs


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(value.encode() if isinstance(value, str) else value).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    """Documents with ids of their own, and a benchmark that one of them contains."""
    path = str(tmp_path_factory.mktemp("tables"))
    # The addresses and numbers are invented.
    more = ["Write to a.b@example.com or 10.0.0.1, or joe [at] example [dot] org.", "Call +49 30 1234567 or pay with 4111 1111 1111 1111"]
    rows = list(enumerate([t for _, t in texts] + more))
    spark.createDataFrame([(i, t, "en", "s") for i, t in rows], "doc_id long, text string, lang string, source string").write.parquet(
        f"{path}/documents.parquet"
    )
    question = next(t for _, t in rows if t and 60 < len(t.split()) < 90)
    spark.createDataFrame([("q2", question), ("q10", question)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, dict(rows), question


def test_personal_data(spark, folder):
    path, rows, _ = folder
    got = {r.doc_id: r for r in jobs.personal_data_spans(spark, path).collect()}
    assert got.keys() == rows.keys()
    first, second = got[len(rows) - 2], got[len(rows) - 1]
    assert (first.n_email, first.n_ip, first.n_card, first.n_phone) == (1, 1, 0, 0)
    assert first.base_sha256 == sha256("email:9:24,ip:28:36")
    assert first.spans == "email:9:24,ip:28:36,email:41:67"
    assert (second.n_email, second.n_ip, second.n_card, second.n_phone) == (0, 0, 1, 1)
    assert second.base_sha256 == sha256(second.spans) and second.spans == "phone:5:19,card:32:51"
    assert all(r.base_sha256 == sha256("") for i, r in got.items() if rows[i] is None)


def test_repeated_passages(spark, folder):
    path, rows, _ = folder
    for r in jobs.repeated_passages(spark, path).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", rows[r.doc_id] or "")
        assert r.n_words == len(words)
        if not r.n_removed:
            assert r.kept_sha256 == sha256(" ".join(words))
        if r.n_removed == r.n_words:
            assert r.kept_sha256 == sha256("")


def test_benchmark_hits(spark, folder):
    path, rows, question = folder
    for r in jobs.benchmark_hits(spark, path).collect():
        if rows[r.doc_id] == question:
            assert (r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (r.n_words, 2, sha256("q10,q2"), True)
        if not r.n_hit:
            assert (r.n_items, r.items_sha256, r.contaminated) == (0, sha256(""), False)


def test_token_digests(spark, folder, tokenizer_path):
    path, rows, _ = folder
    library = Tokenizer.from_file(tokenizer_path)
    library.no_truncation()
    library.no_padding()
    for r in jobs.token_digests(spark, path).collect():
        ids = library.encode(rows[r.doc_id] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256(decoded))
