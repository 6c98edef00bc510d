"""Made-up rows for the corpus operators: ordinary texts, copies and odd cases."""

from __future__ import annotations

import os
import random

import pytest


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """(id, text) rows that share passages, with copies, near copies, nulls, ties and one long text."""
    rng = random.Random(5)
    words = ["river", "Stone", "éclair", "of", "the", "and", "maps", "x", "42", "naïve", "blue", "日本", "co-op", "a,b"]
    gaps = [" "] * 12 + ["\n", "  ", "\t", "\x0b", " \r\n"]

    def prose(n: int) -> str:
        return "".join(rng.choice(words) + rng.choice(gaps) for _ in range(n))

    shared = [prose(n) for n in (13, 14, 30, 60)]
    rows = [(i * 3, prose(rng.randrange(40)) + rng.choice(shared) + prose(rng.randrange(40))) for i in range(60)]
    rows += [(500 + i, rows[i][1]) for i in range(0, 20, 2)]
    rows += [(600 + i, rows[i][1] + " tail") for i in range(5)]
    rows += [(700, None), (701, ""), (702, " \n\t "), (703, "one"), (704, "same same " * 40), (None, shared[3]), (None, None)]
    rows += [(705, prose(20_000)), (706, " no break "), rows[0], rows[0]]
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with further columns, some named like columns that operators add or use."""
    rows = [(i, t, n, f"s{n % 3}", None) for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words int, hash string, items string").repartition(5)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
