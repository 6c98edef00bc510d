"""Token counts of fields or sections, from one encoding of the whole text.

Encoding each section alone would cut tokens at its borders and count too
many. Here the whole text is encoded once, each token's place in it follows
from the token lengths, and every token is given to one section.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskline.llm.batches import small_batches
from riskline.llm.bpe import byte_alphabet

#: Character ranges (start, end) in order, without overlap.
Sections = Callable[[str], list[tuple[int, int]]]
RULES = ("first", "last", "larger")


def lines(text: str) -> list[tuple[int, int]]:
    """Each line with its line break; together they are the whole text."""
    ends = np.cumsum([len(line) + 1 for line in text.split("\n")])
    ends[-1] -= 1
    starts = np.concatenate([[0], ends[:-1]])
    return [(int(s), int(e)) for s, e in zip(starts, ends) if e > s]


def token_ranges(text: str, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The character range of each token from the tokens' lengths in bytes.

    A token that holds part of a character's bytes touches that character.
    """
    if text.isascii():
        ends = np.cumsum(lengths)
        return ends - lengths, ends
    begins = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
    character = np.cumsum(begins) - 1  # of each byte
    ends = np.cumsum(lengths)
    return character[ends - lengths], character[ends - 1] + 1


def attribute(starts: np.ndarray, ends: np.ndarray, sections: np.ndarray, rule: str) -> np.ndarray:
    """How many tokens each section gets; tokens that touch none count for none.

    A token across borders goes to the ``first`` or ``last`` section it
    touches, or to the one with the ``larger`` part of it, the earlier if equal.
    """
    counts = np.zeros(len(sections), np.int64)
    if not len(sections) or not len(starts):
        return counts
    first = np.searchsorted(sections[:, 1], starts, "right")
    last = np.searchsorted(sections[:, 0], ends, "left") - 1
    touched = first <= last
    chosen = last if rule == "last" else first
    if rule == "larger":
        for i in np.flatnonzero(first < last):
            near = sections[first[i] : last[i] + 1]
            chosen[i] += np.argmax(np.minimum(near[:, 1], ends[i]) - np.maximum(near[:, 0], starts[i]))
    np.add.at(counts, chosen[touched], 1)
    return counts


def section_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text: str = "text",
                   sections: Sections = lines, rule: str = "first") -> DataFrame:
    """One row per section: id, ``section`` (from 0), ``start``, ``end``, ``n_tokens``, ``doc_tokens``.

    ``start`` and ``end`` are character offsets in the whole text and
    ``doc_tokens`` is its total, outside the sections included. Special
    tokens written in a text are ordinary text. A text without sections,
    such as a null or empty one, gives one row with null section and offsets
    and no tokens. Repeated rows and null ids come back as they are.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast({"definition": file.read()})
    kind = docs.schema[id_col].dataType.simpleString()
    part = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("n_tokens", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        own = shared.value
        if "tokenizer" not in own:
            own["tokenizer"] = Tokenizer.from_str(own["definition"])
            own["tokenizer"].encode_special_tokens = True
            alphabet = byte_alphabet()
            names = own["tokenizer"].get_vocab(with_added_tokens=True)
            own["lengths"] = np.zeros(max(names.values()) + 1, np.int64)
            for name, i in names.items():
                own["lengths"][i] = len(name) if all(c in alphabet for c in name) else len(name.encode())
        for batch in small_batches(batches, text):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            totals, parts = [], []
            for body, encoding in zip(texts, own["tokenizer"].encode_batch_fast(texts, add_special_tokens=False)):
                lengths = own["lengths"][np.array(encoding.ids, np.int64)]
                spans = sections(body) if body else []
                counts = attribute(*token_ranges(body, lengths), np.array(spans, np.int64).reshape(-1, 2), rule)
                totals.append(len(lengths))
                parts.append([{"start": s, "end": e, "n_tokens": n} for (s, e), n in zip(spans, counts.tolist())])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(parts, pa.list_(part))], ["id", "total", "parts"]
            )

    counted = docs.select(id_col, text).mapInArrow(
        run, f"id {kind}, total long, parts array<struct<start:int,end:int,n_tokens:long>>"
    )
    return counted.select("id", "total", F.posexplode_outer("parts").alias("section", "part")).select(
        F.col("id").alias(id_col), "section", "part.start", "part.end",
        F.coalesce("part.n_tokens", F.lit(0).cast("long")).alias("n_tokens"), F.col("total").alias("doc_tokens"),
    )
