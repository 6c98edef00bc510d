"""What each of several filters removes, alone and together, in every order they can run in.

A document fails some set of filters, and everything asked about the filters
depends only on how many documents fail each set. Those counts are tabulated in
Spark. For each part of the corpus the removals of all coalitions of filters
follow; their differences are the counts of each step, and the Shapley values
come from a least-squares fit to the coalitions, solved in whole fractions.
"""

from __future__ import annotations

import itertools
from fractions import Fraction
from math import comb, factorial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.session import materialize

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_failures(text: Column) -> dict[str, Column]:
    """Filters on a single text: too short, too repetitive, too many capitals, odd signs."""
    words = F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * capitals > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def with_failures(docs: DataFrame, labels: DataFrame, part: str = "lang", id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(part, A, B, C, D, E, good, toxic) for every document: the filters it fails and its labels.

    E fails a document whose text some document with a smaller id has too,
    whatever part that is in. Documents with equal ids aren't smaller than
    each other, and one without an id passes E. Null parts and texts count as
    empty. Of several labels of a document the highest counts; one without
    labels is neither good nor toxic.
    """
    given = docs.select(F.col(id_col).alias("id"), F.coalesce(part, F.lit("")).alias("part"), F.coalesce(text, F.lit("")).alias("text"))
    failures = text_failures(F.col("text"))
    rows = materialize(
        given.select("id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), *[c.alias(name) for name, c in failures.items()]), "failures"
    )
    # Matching by id as well spreads the copies of one text over all tasks.
    firsts = rows.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    judged = rows.join(firsts, ["digest", "id"], "left").join(marks, "id", "left")
    return judged.select(
        "part", *failures, (F.col("id").isNotNull() & F.col("first").isNull()).alias("E"),
        F.coalesce(F.col("quality") == 1, F.lit(False)).alias("good"), F.coalesce(F.col("toxic") == 1, F.lit(False)).alias("toxic"),
    )


def solve(matrix: list[list[Fraction]], right: list[Fraction]) -> list[Fraction]:
    """The exact solution of a regular system of linear equations."""
    rows = [[*row, value] for row, value in zip(matrix, right)]
    for i in range(len(rows)):
        pivot = next(k for k in range(i, len(rows)) if rows[k][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for k in range(len(rows)):
            if k != i and rows[k][i]:
                rows[k] = [x - rows[k][i] * y for x, y in zip(rows[k], rows[i])]
    return [row[-1] for row in rows]


def shapley_values(worth: list[int], n: int) -> list[Fraction]:
    """Each player's fair part of ``worth[all]``; ``worth`` is indexed by bit sets of ``n`` players.

    They are the values whose sums come closest to the worth of all
    coalitions, weighted by the Shapley kernel, among those that add up to the
    worth of all players; a last unknown is the multiplier of that condition.
    """
    everyone = 2**n - 1
    matrix = [[Fraction(int(i == n or k == n) if i != k else 0) for k in range(n + 1)] for i in range(n + 1)]
    right = [Fraction(0)] * n + [Fraction(worth[everyone])]
    for coalition in range(1, everyone):
        size = coalition.bit_count()
        weight = Fraction(n - 1, comb(n, size) * size * (n - size))
        members = [i for i in range(n) if coalition >> i & 1]
        for i in members:
            right[i] += weight * worth[coalition]
            for k in members:
                matrix[i][k] += weight
    return solve(matrix, right)[:n]


def step_counts(failed: dict[int, tuple[int, int, int]], filters: str) -> list[tuple]:
    """Counts of every step of every order, from how many documents fail exactly each set of filters.

    ``failed`` maps a bit set to its documents, and the good and toxic ones among them.
    """
    n = len(filters)
    removed = [[sum(c[kind] for fails, c in failed.items() if fails & s) for s in range(2**n)] for kind in range(3)]
    documents = sum(c[0] for c in failed.values())
    fair = [factorial(n) * value for value in shapley_values(removed[0], n)]
    rows = []
    for order in itertools.permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            here, good, toxic = (kind[after] - kind[before] for kind in removed)
            rows.append((
                "".join(filters[k] for k in order), step, documents - removed[0][after], here, removed[0][1 << i] - here,
                failed.get(1 << i, (0,))[0], good, toxic, int(fair[i]),
            ))
            before = after
    return rows


def audit_filters(rows: DataFrame, filters: str = "ABCDE", part: str = "part") -> DataFrame:
    """(part, filter_order, step, ...): what every filter removes at each step of every order.

    ``rows`` has a boolean column per letter of ``filters``, true where the
    filter rejects the document (null counts as false), and ``good`` and
    ``toxic``. Only the counts of failed sets, at most 2^n per part, leave the
    first stage. No rows give no parts.
    """
    bits = sum((F.coalesce(F.col(name), F.lit(False)).cast("int") * (1 << i) for i, name in enumerate(filters)), F.lit(0))
    table = rows.groupBy(F.col(part).alias("part"), bits.alias("fails")).agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )

    def count(cells: pd.DataFrame) -> pd.DataFrame:
        failed = {r.fails: (r.n, r.good, r.toxic) for r in cells.itertuples()}
        out = pd.DataFrame(step_counts(failed, filters), columns=["filter_order", "step", *COUNTS])
        out.insert(0, "part", cells["part"].iloc[0])
        return out

    return table.groupBy("part").applyInPandas(count, f"part string, filter_order string, step int, {', '.join(f'{c} long' for c in COUNTS)}")
