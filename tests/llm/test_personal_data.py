"""Personal data against the plain patterns, and disguised examples at their place in the original."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from riskline.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in values) % 10 == 0


def fits(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    return {
        "email": True,
        "ip": all(int(p) <= 255 for p in match.split(".")) if kind == "ip" else False,
        "card": 14 <= len(digits) <= 19 and luhn(digits),
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    found = []
    for number, (kind, pattern) in enumerate(PLAIN.items()):
        found += [(*m.span(), number) for m in re.finditer(pattern, text) if fits(kind, m[0])]
    return sorted(found)


def test_plain_finds_equal_the_patterns_on_random_text():
    rng = random.Random(7)
    # Invented pieces that often join to something that looks like personal data.
    pieces = ["a", "b-c", "@", ".", " ", "-", "+", "(", ")", "1", "23", "255", "300", "4111111111111111", "0", "x_y", "%", "é", "4111 1111", "+49 30 "]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 25)))
        assert personal_data.find_plain(text) == plain_spans(text), text
        kept = [span[:3] for span in personal_data.find_all(text) if not span[3]]
        assert kept == plain_spans(text), text


# All names, addresses and numbers here are invented.
DISGUISED = [
    ("email", "john [at] example [dot] com"),
    ("email", "john.doe(at)example.com"),
    ("email", "john dot smith at mail dot example dot com"),
    ("email", "juan arroba correo punto es"),
    ("email", "joe @ example.com"),
    ("email", "joe&#64;example&#46;org"),
    ("email", "jоhn@exаmple.com"),  # Cyrillic о and а
    ("email", "jo​hn@exam­ple.org"),
    ("ip", "one nine two dot one six eight dot one dot one"),
    ("ip", "１９２.168.0.1"),
    ("card", "４１１１ 1111 1111 1111"),
    ("card", "four one one one one one one one one one one one one one one one"),
    ("phone", "＋４９ (30) 1234 56789"),
    ("phone", "plus one two zero two five five five zero one two three"),
    ("phone", "fünf fünf fünf null eins zwei drei vier fünf sechs"),
]


@pytest.mark.parametrize("kind, text", DISGUISED)
def test_disguised_data_is_found_where_it_stands(kind, text):
    before = "été ​; "
    spans = personal_data.find_all(f"{before}{text}, then more")
    assert [(personal_data.KINDS[k], s - len(before), e - len(before), d) for s, e, k, d in spans] == [(kind, 0, len(text), True)]


def test_numbers_hidden_in_a_longer_row_of_digits():
    text = "+1 (269) 555-3296 4111111111111111"
    assert [(text[s:e], personal_data.KINDS[k]) for s, e, k, _ in personal_data.find_all(text)] == [
        ("+1 (269) 555-3296", "phone"), ("4111111111111111", "card"),
    ]


@pytest.mark.parametrize("text", [
    "At this point and later, meet us at example.com. The dot is small.",
    "Ten, nine, eight, seven, six, five, four, three, two, one, zero!",
    "1990 1991 1992 1993 1994 1995 1996 1997",
    "null null null null null null null null null null null null",
    "Version 1.2.3 of 2024-03-01 costs 1,000,000.00",
])
def test_plain_prose_has_none(text):
    assert personal_data.find_all(text) == []


def test_every_row_comes_back(docs, texts):
    found = personal_data.find_personal_data(docs.withColumn("personal_data", F.lit(1)))
    assert found.columns == [*docs.columns, "personal_data"]
    rows = found.select("doc_id", "text", "personal_data").collect()
    assert sorted(((r.doc_id, r.text) for r in rows), key=str) == sorted(texts, key=str)
    for row in rows:
        plain = [(x.start, x.end, personal_data.KINDS.index(x.kind)) for x in row.personal_data if not x.disguised]
        assert plain == plain_spans(row.text or "")


def test_no_rows(no_docs):
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_long_texts_take_linear_time():
    for piece in ("a", "1", "@", "a@", "1 ", "+1", "a dot ", "1.1.", "[ ", "a at "):
        personal_data.find_all(piece * (300_000 // len(piece)))
