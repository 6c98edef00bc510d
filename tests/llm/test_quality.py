"""Text statistics against a plain count, and learned rules on held-out rows."""

from __future__ import annotations

import random
import re
from collections import Counter

from riskline.llm import quality


def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_statistics_equal_a_plain_count(spark, docs, texts):
    got = quality.text_statistics(docs).select("doc_id", *quality.STATISTICS).collect()
    assert Counter(map(tuple, got)) == Counter((i, *plain_statistics(t)) for i, t in texts)
    # Made-up texts with repeated lines, symbols and overlapping windows.
    rng = random.Random(2)
    rows = [(i, "".join(rng.choices(["a ", "b ", "\n", "#", "a b c d e f\n", " \n", "😀"], k=rng.randrange(60)))) for i in range(300)]
    got = quality.text_statistics(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.select("doc_id", *quality.STATISTICS).collect())) == [(i, *plain_statistics(t)) for i, t in rows]


def made_up(spark, seed, n=600):
    """Labelled texts: low quality means many symbols or very short words."""
    rng, docs, labels = random.Random(seed), [], []
    for i in range(n):
        kind = rng.choice(["good", "good", "symbols", "short"])
        make = {
            "good": lambda: "".join(rng.choices("abcdefghij", k=rng.randrange(3, 9))),
            "symbols": lambda: rng.choice(["#", "$$", "word", "text%"]),
            "short": lambda: rng.choice("abcdefghijklmnop"),
        }[kind]
        docs.append((i, " ".join(make() + str(rng.randrange(99)) * (kind == "good") for _ in range(rng.randrange(30, 90)))))
        labels.append((i, int(kind == "good") if rng.random() > 0.03 else 1))
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int")


def test_rules_hold_on_other_rows(spark):
    rules = quality.learn_rules(quality.labelled_statistics(*made_up(spark, 1)))
    docs, labels = made_up(spark, 2)
    judged = quality.text_statistics(docs).where(~quality.base_failed()).withColumn("kept", quality.verdict(rules))
    rows = judged.join(labels, "doc_id").select("kept", "quality").collect()
    assert sum(r.kept == bool(r.quality) for r in rows) > 0.93 * len(rows)
    assert sum(not r.kept for r in rows if r.quality) < 0.05 * len(rows)


def test_odd_labels_and_empty_tables(spark, docs, no_docs, texts):
    odd = spark.createDataFrame([(3, None), (None, 0), (3, 1), (3, 0), (9999, 1)], "doc_id long, quality int")
    judged = quality.judge_quality(docs, odd)
    assert judged.count() == len(texts)
    assert judged.where("kept IS NULL OR kept = base_failed").count() == 0
    assert quality.judge_quality(no_docs, odd).count() == 0
    assert quality.judge_quality(docs, odd.where("false")).where("kept").count() > 0


def test_long_tables_are_sampled_by_id(spark):
    docs, labels = made_up(spark, 4)
    assert 0 < len(quality.labelled_statistics(docs, labels, max_labelled=200)) < 300
