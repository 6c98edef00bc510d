"""Filter audits against running the filters one after another in every order."""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from fractions import Fraction

import pytest

from riskline.llm import filter_audit


def plain_failures(rows):
    """For each (id, part, text): its part and the letters of the filters it fails."""
    out = []
    for i, part, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": i is not None and any(k is not None and k < i and (other or "") == text for k, _, other in rows),
        }
        out.append((i, part or "", "".join(name for name, failed in fails.items() if failed)))
    return out


def plain_audit(rows, labels):
    out, fair = [], defaultdict(int)
    parts = defaultdict(list)
    for i, part, fails in plain_failures(rows):
        parts[part].append((i, fails))
    for part, docs in parts.items():
        steps = []
        for order in itertools.permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                fair[part, name] += len(gone)
                steps.append((
                    part, "".join(order), step, len(left), len(gone), sum(name in f for _, f in docs) - len(gone),
                    sum(f == name for _, f in docs), sum(labels.get(i, (0, 0))[0] == 1 for i, _ in gone),
                    sum(labels.get(i, (0, 0))[1] == 1 for i, _ in gone),
                ))
        out += [(*s, fair[part, s[1][s[2] - 1]]) for s in steps]
    return sorted(out)


@pytest.fixture(scope="module")
def rows(texts):
    long = " ".join(f"word{i}" for i in range(120))
    more = [(900, long), (901, long), (902, long + " #"), (903, "LOUD " * 150), (904, long), (905, None), (906, long.upper())]
    return [(i, [None, "en", "de", "", "en"][n % 5], t) for n, (i, t) in enumerate([*texts, *more])]


def test_equals_running_the_filters_in_every_order(spark, rows):
    labels = [(i, i % 2 if i % 7 else None, int(i % 3 == 0)) for i, _, _ in rows[::2] if i is not None]
    docs = spark.createDataFrame([(*r, True) for r in rows], "doc_id long, lang string, text string, first boolean").repartition(4)
    marks = spark.createDataFrame(sorted(set(labels), key=str), "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(filter_audit.with_failures(docs, marks))
    assert sorted(map(tuple, got.collect())) == plain_audit(rows, {i: marks for i, *marks in labels})


def test_fair_parts_equal_the_mean_over_all_orders():
    worth = [0, 5, 3, 6, 10, 12, 11, 14]
    orders = list(itertools.permutations(range(3)))
    mean = [Fraction(0)] * 3
    for order in orders:
        before = 0
        for i in order:
            mean[i] += Fraction(worth[before | 1 << i] - worth[before], len(orders))
            before |= 1 << i
    assert filter_audit.shapley_values(worth, 3) == mean
    assert filter_audit.shapley_values([0, 4], 1) == [4]


def test_no_rows(spark, no_docs):
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(filter_audit.with_failures(no_docs.selectExpr("*", "'' AS lang"), marks)).count() == 0
