"""From raw documents to tokens: five stages, each written as a table and read again by the next.

    python corpus_pipeline.py <folder with documents, labels and benchmark>
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm import bpe, contamination, quality, simhash, substrings
from riskline.llm.jobs import tokenizer_file
from riskline.session import materialize, run_folder
from riskline.sources.tables import read_table


def _beside_own_columns(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows ``operator`` gives for ``docs``, with the columns of ``docs`` alone.

    All but id and text have other names meanwhile, so the columns that an
    operator adds neither replace nor hide any of them.
    """
    names = {c: f"own_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    rows = operator(docs.withColumnsRenamed(names))
    return rows.select(*[F.col(names.get(c, c)).alias(c) for c in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the fixed or the learned quality rules reject.

    That includes null and blank texts. Repeated rows are judged alike, a
    document without an id like any other.
    """
    labels = read_table(spark, sf_dir, "labels")
    return _beside_own_columns(docs, lambda own: quality.judge_quality(own, labels).where("kept"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id.

    Of rows that share that id one stays. A document without an id stays if no
    document of its group has one, and then alone.
    """
    row = next(name for name in map("row_{}".format, range(len(docs.columns) + 1)) if name not in docs.columns)
    # Written down, as rows could be numbered otherwise when a lost task is repeated.
    numbered = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    groups = simhash.near_duplicates(numbered, row).join(numbered.select(row, "doc_id"), row)
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", row)).alias("first"))
    return numbered.join(first.select(f"first.{row}"), row, "left_semi").select(*[f"`{c}`" for c in docs.columns])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages out that an earlier document has; all documents stay.

    A null text stays null. Documents without an id count as later than all
    others. A column ``n_chars`` is counted anew.
    """
    cut = _beside_own_columns(docs, substrings.remove_repeated_passages)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text.

    Documents without words stay, as do all if the benchmark is empty.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _beside_own_columns(
        docs, lambda own: contamination.find_benchmark_passages(own, benchmark).where(~contamination.contaminated())
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by ``n_tokens`` and ``token_ids``, also in place of columns of those names.

    A null text has no tokens.
    """
    return bpe.encode(docs, tokenizer_file()).drop("text")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark contamination", drop_contaminated),
    ("token encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; a failed run can be looked into stage by stage."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus").getOrCreate()
    run(session, sys.argv[1]).groupBy("lang").agg(F.count("*"), F.sum("n_tokens")).show()
