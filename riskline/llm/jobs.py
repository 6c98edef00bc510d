"""The corpus jobs over the tables of a data folder, one function of ``(spark, root)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm import (
    bpe,
    chat,
    contamination,
    divergence,
    filter_audit,
    html_text,
    personal_data,
    quality,
    sharding,
    simhash,
    substrings,
    tokens,
    warc,
)
from riskline.session import run_folder
from riskline.sources.tables import read_table

SHARDS = [f"shard-{i:03d}" for i in range(64)]
CAPTURED = "2024-01-01T00:00:00Z"
BLANKS = "[\\x20\\x09-\\x0D]+"


def tokenizer_file() -> str:
    """The byte-level BPE definition in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def section_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the document."""
    return tokens.section_tokens(read_table(spark, root, "documents"), tokenizer_file())


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in 13-word passages of earlier ones, and a digest of the rest."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    cut = substrings.remove_repeated_passages(docs)
    kept = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), BLANKS, " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document it is linked to."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that are benchmark passages, and whether they are too many."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = contamination.find_benchmark_passages(docs, read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contamination.contaminated().alias("contaminated"),
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to compressed web archives and list their records as read back."""
    folder = run_folder(spark, "archives")
    warc.write_archives(read_table(spark, root, "pages"), folder, CAPTURED)
    return warc.read_archives(spark, folder).drop("payload")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document, the fixed rules and the learned verdict."""
    judged = quality.judge_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return judged.select("doc_id", *quality.STATISTICS, "base_failed", "kept")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = html_text.extract_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode the tokens again, and give digests of both."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, tokenizer_file()).drop("text")
    return bpe.decode(encoded, tokenizer_file()).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the training shard it belongs to."""
    return sharding.place(read_table(spark, root, "documents"), "doc_id", SHARDS)


def formatted_chats(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation that no longer one continues, as one training text."""
    return chat.render_chats(read_table(spark, root, "conversations"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document has e-mail and IP addresses, card and phone numbers, disguised ones included.

    The counts and the digest cover what plain patterns find; ``spans`` lists everything.
    """
    found = personal_data.find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))
    plain = F.filter("personal_data", lambda x: ~x["disguised"])
    kinds = F.transform(plain, lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(personal_data.listed(plain), 256).alias("base_sha256"),
        personal_data.listed(F.col("personal_data")).alias("spans"),
    )


def vocabulary_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far each source's use of words departs from other sources and from its language."""
    return divergence.source_divergence(read_table(spark, root, "documents"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five document filters remove in every order, per language."""
    rows = filter_audit.with_failures(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return filter_audit.audit_filters(rows)
