"""Quality rules: text statistics, fixed base rules and a learned decision list.

Everything here is DataFrame expressions. The decision list is learned by
sequential covering: rules that reject low-quality documents are grown one
threshold at a time on half of the labelled statistics, pruned on the other
half, and written out as one ordered ``CASE WHEN`` expression.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 5
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: What the rules may test: each statistic relative to the length of the text.
FEATURES = ["symbols_per_word", "chars_per_word", "upper_share", "dup_lines_per_word", "repeat_share"]


class Condition(NamedTuple):
    """``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, row: dict) -> bool:
        return (row[self.feature] > self.threshold) == self.above

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the statistics and features of ``text``; columns of those names are replaced.

    A null text counts as an empty one. All counts cover the whole text:
    ``n_words`` runs of characters other than white space, ``word_chars``
    their characters, ``n_symbols`` characters of ``#*$%&|<>``,
    ``n_dup_lines`` non-blank lines equal to an earlier one, and
    ``n_repeat_words`` words inside five-word windows that occur at least
    twice in the text.
    """
    body, words, hashes, order, starts = (f"__{x}" for x in ("body", "words", "hashes", "order", "starts"))
    window = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.xxhash64(*[F.get(F.col(words), i + k) for k in range(WINDOW)]),
    )
    lines = F.filter(F.split(F.col(body), "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    # Only texts in which some window hash repeats go on to the sorting steps.
    repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
    sorted_windows = F.array_sort(F.transform(F.col(hashes), lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = F.filter(
        F.col(order),
        lambda x, k: F.coalesce(x["h"] == F.get(F.col(order), k - 1)["h"], F.lit(False))
        | F.coalesce(x["h"] == F.get(F.col(order), k + 1)["h"], F.lit(False)),
    )
    covered = F.aggregate(
        F.col(starts),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, i: F.struct(
            (acc["n"] + i + WINDOW - F.greatest(acc["end"], i)).alias("n"), (i + WINDOW).alias("end")
        ),
        lambda acc: acc["n"],
    )
    n_words = F.greatest(F.col("n_words"), F.lit(1))
    counted = (
        docs.withColumn(body, F.coalesce(F.col(text), F.lit("")))
        .withColumn(words, F.filter(F.split(F.col(body), "[\\x20\\x09-\\x0D]+"), lambda w: w != ""))
        .withColumn(hashes, F.when(F.size(words) > WINDOW, window))
        .withColumn(order, F.when(repeats, sorted_windows))
        .withColumn(starts, F.sort_array(F.transform(twice, lambda x: x["i"])))
        .withColumns(
            {
                "n_words": F.size(words).cast("long"),
                "word_chars": F.length(F.translate(F.col(body), SPACE, "")).cast("long"),
                "n_symbols": _count(F.col(body), SYMBOLS).cast("long"),
                "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
                "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
                "upper_share": _count(F.col(body), UPPER) / F.greatest(F.length(body), F.lit(1)),
            }
        )
        .withColumns(
            {
                "symbols_per_word": F.col("n_symbols") / n_words,
                "chars_per_word": F.col("word_chars") / n_words,
                "dup_lines_per_word": F.col("n_dup_lines") / n_words,
                "repeat_share": F.col("n_repeat_words") / n_words,
            }
        )
    )
    # Filters on the result would be moved below the counting and repeat it for
    # every mention of a statistic; they can't pass an expanded list.
    new = [*STATISTICS, *FEATURES]
    return counted.select(*[f"`{c}`" for c in docs.columns if c not in new], F.inline(F.array(F.struct(*new))))


def base_failed() -> Column:
    """The fixed rules: fewer than ten words, or over a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def labelled_statistics(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", max_labelled: int = 20_000
) -> list[dict]:
    """Features and ``quality`` of about ``max_labelled`` labelled documents that pass the base rules.

    With more labels than that, those whose hashed id falls into one of k
    equal classes are taken, which bounds both the broadcast ids and the rows
    returned. Labels without id or quality are left out; of contradicting
    labels of one document the lower counts.
    """
    known = (
        labels.where(F.col(id_col).isNotNull() & F.col("quality").isNotNull())
        .groupBy(F.col(id_col).alias("__id"))
        .agg(F.min("quality").alias("__quality"))
    )
    classes = max(1, math.ceil(known.count() / max_labelled))
    chosen = known.where(F.pmod(F.xxhash64("__id"), F.lit(classes)) == 0)
    texts = docs.select(F.col(id_col).alias("__id"), F.col(text).alias("__text"))
    rows = text_statistics(texts.join(F.broadcast(chosen), "__id"), "__text").where(~base_failed())
    return [row.asDict() for row in rows.select("__id", "__quality", *FEATURES).collect()]


def _counts(rows: list[dict], conditions: list[Condition]) -> tuple[int, int]:
    """Low-quality and other rows that meet all conditions."""
    met = [r["__quality"] == 0 for r in rows if all(c.holds(r) for c in conditions)]
    return sum(met), len(met) - sum(met)


def _best_condition(rows: list[dict], cuts: dict[str, list[float]]) -> Condition | None:
    """The condition with the largest information gain for low quality (FOIL's measure)."""
    bad = sum(r["__quality"] == 0 for r in rows)
    if not bad or bad == len(rows):
        return None
    before, best, best_gain = math.log2(bad / len(rows)), None, 1e-9
    for feature, thresholds in cuts.items():
        values = sorted((r[feature], r["__quality"] == 0) for r in rows)
        below = below_bad = 0
        for threshold in thresholds:
            while below < len(values) and values[below][0] <= threshold:
                below_bad += values[below][1]
                below += 1
            for above, n, n_bad in ((False, below, below_bad), (True, len(rows) - below, bad - below_bad)):
                gain = n_bad * (math.log2(n_bad / n) - before) if n_bad else 0
                if gain > best_gain:
                    best, best_gain = Condition(feature, above, threshold), gain
    return best


def learn_rules(rows: list[dict], precision: float = 0.9, cuts: int = 64) -> list[list[Condition]]:
    """Learn an ordered list of conjunctions that reject low-quality documents.

    Sequential covering: grow a rule on two thirds of the rows still left,
    drop trailing conditions while that doesn't make it worse on the other
    third, keep it if at least ``precision`` of what it rejects there is of
    low quality, take away the rows it covers and go on. Without labelled
    rows of both kinds the list is empty, which keeps everything.
    """
    rows = sorted(rows, key=lambda r: r["__id"])
    grow = [r for i, r in enumerate(rows) if i % 3]
    prune = rows[::3]
    thresholds = {}
    for feature in FEATURES:
        values = sorted({r[feature] for r in rows})
        middles = [(a + b) / 2 for a, b in zip(values, values[1:])]
        thresholds[feature] = middles[:: max(1, len(middles) // cuts)]
    rules: list[list[Condition]] = []
    while True:
        rule: list[Condition] = []
        covered = grow
        while condition := _best_condition(covered, thresholds):
            rule.append(condition)
            covered = [r for r in covered if condition.holds(r)]

        def worth(conditions: list[Condition]) -> float:
            bad, good = _counts(prune, conditions)
            return (bad - good) / (bad + good) if bad + good else -1.0

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule.pop()
        bad, good = _counts(prune, rule)
        if not rule or not bad or bad < precision * (bad + good):
            return rules
        rules.append(rule)
        grow = [r for r in grow if not all(c.holds(r) for c in rule)]
        prune = [r for r in prune if not all(c.holds(r) for c in rule)]


def verdict(rules: list[list[Condition]]) -> Column:
    """The decision list as one expression: false for the first rule that holds, else true."""
    decision = None
    for rule in rules:
        met = rule[0].column()
        for condition in rule[1:]:
            met = met & condition.column()
        decision = F.when(met, False) if decision is None else decision.when(met, False)
    return F.lit(True) if decision is None else decision.otherwise(True)


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text",
                  max_labelled: int = 20_000) -> DataFrame:
    """Add statistics, ``base_failed`` and ``kept`` to every document.

    No row is dropped or moved: the judgement is one narrow projection. An
    empty or null text fails the base rules. Repeated rows are judged alike.
    """
    rules = learn_rules(labelled_statistics(docs, labels, id_col, text, max_labelled))
    return (
        text_statistics(docs, text)
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & verdict(rules))
    )
