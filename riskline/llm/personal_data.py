"""Finding personal data in texts, also where it is written so that programs overlook it.

Plain patterns find e-mail addresses, IP addresses, card and phone numbers as
they stand. A chain of transducers then rewrites the text: look-alike letters
and digits become ASCII, invisible characters vanish, ``[at]`` and ``dot``
become ``@`` and ``.``, spelled-out digits become digits. Each transducer
remembers what it replaced, so whatever the patterns find in the rewritten text
is reported at its place in the original.
"""

from __future__ import annotations

import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskline.llm.batches import small_batches, with_columns

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,disguised:boolean>>"

LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
#: Numbers that are no address are consumed whole, so that long ones cost one step.
DOTTED = re.compile(r"[0-9]++(?:((?:\.[0-9]++){3}))?")
GROUPED = re.compile(r"[0-9](?:[ -]?[0-9])++")
INTERNATIONAL = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")

#: Cyrillic and Greek letters that look like Latin ones.
LETTERS_ALIKE = {
    "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T", "У": "Y", "Х": "X",
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "ѕ": "s", "і": "i", "ј": "j", "ԁ": "d", "ԛ": "q", "ԝ": "w",
    "Α": "A", "Β": "B", "Ε": "E", "Ζ": "Z", "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O", "Ρ": "P", "Τ": "T", "Υ": "Y",
    "Χ": "X", "ο": "o", "ν": "v", "ι": "i", "α": "a", "ρ": "p", "。": ".",
}
#: The digits 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = [
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
]
AT_NAMES = "at|arroba|arobase"
DOT_NAMES = "dot|punkt|point|punto"


def _look_alikes() -> dict[int, str]:
    """Characters beyond ASCII that stand for one ASCII character: digits of all scripts, wide and styled forms."""
    table = {}
    for code in range(0x80, 0x20000):
        char = chr(code)
        plain = str(unicodedata.decimal(char)) if unicodedata.category(char) == "Nd" else unicodedata.normalize("NFKC", char)
        if len(plain) == 1 and " " <= plain <= "~":
            table[code] = plain
    return table | {ord(char): plain for char, plain in LETTERS_ALIKE.items()}


LOOK_ALIKES = _look_alikes()
INVISIBLE = re.compile(f"[{''.join(chr(c) for c in range(0x80, 0x10000) if unicodedata.category(chr(c)) == 'Cf')}]+")
BRACKETED = re.compile(
    rf"(?<!\s)\s*+[\[({{<]\s*+(?:({AT_NAMES}|@)|({DOT_NAMES}|\.))\s*+[\])}}>]\s*+|&(?:#0*+64|(commat));|&#0*+46;", re.I
)
#: How people say an address: the word for "at" with those for a dot. They come together, as "at this point" is plain prose.
SAID_SIGNS = [("at", "dot|punkt"), ("arobase", "point"), ("arroba", "punto")]
SAID_DOMAIN = re.compile(
    "(?<=[A-Za-z0-9._%+-])(?:"
    + "|".join(rf"[ \t]++{at}[ \t]++[A-Za-z0-9-]++(?:[ \t]++(?:{dot})[ \t]++[A-Za-z0-9-]++)++" for at, dot in SAID_SIGNS)
    + r"|[ \t]*+@[ \t]*+[A-Za-z0-9-]++(?:(?:\.|[ \t]++(?:dot|punkt)[ \t]++)[A-Za-z0-9-]++)++)",
    re.I,
)
SAID_DOT = re.compile(rf"[ \t]+(?:{DOT_NAMES})[ \t]+", re.I)
SAID_LOCAL_PART = re.compile(rf"[A-Za-z0-9._%+-]+(?:[ \t]+(?:{DOT_NAMES})[ \t]+[A-Za-z0-9._%+-]+)*\Z", re.I)
#: More characters than the part of an address before its @ can have.
LOOK_BACK = 100
DIGIT_OF = {name: str(digit) for names in DIGIT_NAMES for digit, name in enumerate(names.split())}
NAMES = frozenset(DIGIT_OF)
_NUMBER = rf"(?:{'|'.join(sorted(DIGIT_OF, key=len, reverse=True))}|[0-9]++)\b"
SAID_NUMBER = re.compile(rf"\b(?:plus[ \t]++)?{_NUMBER}(?:(?:[ \t]++(?:{DOT_NAMES}))?[ \t,-]++{_NUMBER}){{3,}}+", re.I)


class Rewritten:
    """A text after a transducer, and the way back from its positions to those of the text before."""

    def __init__(self, text: str, edits: list[tuple[int, int, str]]):
        pieces, at, length = [], 0, 0
        self.new, self.old = [(0, 0)], [(0, 0)]
        for start, end, out in edits:
            pieces += [text[at:start], out]
            length += start - at
            self.new.append((length, length + len(out)))
            self.old.append((start, end))
            length += len(out)
            at = end
        self.text = "".join([*pieces, text[at:]])
        self.starts = [start for start, _ in self.new]

    def _before(self, position: int) -> tuple[int, int]:
        """The characters of the old text that the one at ``position`` stands for."""
        i = bisect_right(self.starts, position) - 1
        if position < self.new[i][1]:
            return self.old[i]
        start = self.old[i][1] + position - self.new[i][1]
        return start, start + 1

    def source(self, start: int, end: int) -> tuple[int, int]:
        return self._before(start)[0], self._before(end - 1)[1]


def _said_addresses(text: str) -> Iterator[tuple[int, int, str]]:
    """E-mail addresses in which words stand for signs, or with blanks around the @."""
    if "@" not in text and not any(dot in text.lower() for dot in DOT_NAMES.split("|")):
        return
    free = 0
    for match in SAID_DOMAIN.finditer(text):
        domain = SAID_DOT.sub(".", re.sub(rf"^[ \t]*(?:{AT_NAMES}|@)[ \t]*", "", match[0], flags=re.I))
        local = SAID_LOCAL_PART.search(text, max(free, match.start() - LOOK_BACK), match.start())
        if local and re.search(r"\.[A-Za-z]{2,}\Z", domain):
            free = match.end()
            yield local.start(), free, f"{SAID_DOT.sub('.', local[0])}@{domain}"


def _plain_number(spoken: str) -> str:
    """Spoken digits as a number.

    Ten or more of them without dots are taken as a phone number, unless they
    are a card's or someone counts up or down.
    """
    words = re.findall(r"[^\W\d_]+|[0-9]+", spoken.lower())
    if sum(w in DIGIT_OF for w in words) < 4:
        return spoken
    out = "".join("+" if w == "plus" else DIGIT_OF.get(w, w if w.isdigit() else ".") for w in words)
    counting = out in string.digits * 3 or out[::-1] in string.digits * 3
    is_phone = out.isdigit() and 10 <= len(out) <= 15 and len(set(out)) > 2 and not counting and not is_card(out)
    return "+" + out if is_phone else out


def _said_numbers(text: str) -> Iterator[tuple[int, int, str]]:
    """Rows of digits, at least four of them spelled out and not all the same."""
    words = text.lower().replace("-", " ").replace(",", " ").split()
    if len(NAMES.intersection(words)) > 1:
        for match in SAID_NUMBER.finditer(text):
            yield match.start(), match.end(), _plain_number(match[0])


def _replace(pattern: re.Pattern, new):
    """A transducer that puts ``new(match)`` in place of every match."""
    return lambda text: ((m.start(), m.end(), new(m)) for m in pattern.finditer(text))


TRANSDUCERS = [
    _replace(INVISIBLE, lambda m: ""),
    _replace(BRACKETED, lambda m: "@" if m[1] or m[3] or "64" in m[0] else "."),
    _said_addresses,
    _said_numbers,
]


def undisguise(text: str) -> tuple[str, list[Rewritten]]:
    """The text in plain signs, and the steps that lead back to the original's positions."""
    # This one keeps every character's place.
    text, steps = text if text.isascii() else text.translate(LOOK_ALIKES), []
    for transducer in TRANSDUCERS:
        if edits := [edit for edit in transducer(text) if edit[2] != text[edit[0] : edit[1]]]:
            steps.append(Rewritten(text, edits))
            text = steps[-1].text
    return text, steps


def is_card(digits: str) -> bool:
    """Whether these are 14 to 19 digits that end in the right check digit (Luhn)."""
    if not 14 <= len(digits) <= 19:
        return False
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + doubled) % 10 == 0


def _is_byte(digits: str) -> bool:
    short = digits.lstrip("0")
    return len(short) < 4 and int(short or 0) <= 255


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1)
        free = at + 1
        if domain and start < at:
            free = domain.end()
            yield start, free
        at = text.find("@", at + 1)


def _long_numbers(text: str, pattern: re.Pattern, fits, retry) -> Iterator[tuple[int, int]]:
    """Matches whose digits fit; with ``retry``, also what it finds in the digit groups of the others."""
    for match in pattern.finditer(text):
        if match.end() - match.start() < 10:
            continue
        if fits("".join(DIGITS.findall(match[0]))):
            yield match.span()
        elif retry:
            yield from retry([m.span() for m in DIGITS.finditer(text, *match.span())], text)


def _cards_among(groups: list[tuple[int, int]], text: str) -> Iterator[tuple[int, int]]:
    """Card numbers that are some neighbouring groups of a longer row of digits.

    They begin with 3 to 6, as payment cards do, and all groups but the last
    have four digits or more; years and other short numbers in a row don't.
    """
    at = 0
    while at < len(groups):
        digits, found = "", None
        for i in range(at, len(groups) if text[groups[at][0]] in "3456" else 0):
            digits += text[slice(*groups[i])]
            if len(digits) > 19:
                break
            if is_card(digits):
                found = i
            if groups[i][1] - groups[i][0] < 4:
                break
        if found is not None:
            yield groups[at][0], groups[found][1]
            at = found
        at += 1


def _phone_ahead(groups: list[tuple[int, int]], text: str) -> Iterator[tuple[int, int]]:
    """The phone number that the first groups of a longer row make."""
    size, end = 0, None
    for start, stop in groups:
        size += stop - start
        if size > 15:
            break
        end = stop if size >= 10 else None
    if end:
        yield groups[0][0] - 1, end


def find_plain(text: str, retry: bool = False) -> list[tuple[int, int, int]]:
    """(start, end, number of the kind) of all personal data in plain signs, in order.

    Matches of a kind don't overlap. A match that fails its check is dropped;
    with ``retry``, card and phone numbers are also sought inside such matches.
    """
    found = [(s, e, 0) for s, e in _emails(text)]
    if DIGITS.search(text):
        for match in DOTTED.finditer(text):
            if match[1] and all(map(_is_byte, match[0].split("."))):
                found.append((*match.span(), 1))
        found += [(s, e, 2) for s, e in _long_numbers(text, GROUPED, is_card, _cards_among if retry else None)]
    if "+" in text:
        phones = _long_numbers(text, INTERNATIONAL, lambda d: 10 <= len(d) <= 15, _phone_ahead if retry else None)
        found += [(s, e, 3) for s, e in phones]
    return sorted(found)


def find_all(text: str) -> list[tuple[int, int, int, bool]]:
    """(start, end, number of the kind, disguised): the plain finds, and disguised ones that overlap none of them."""
    plain = find_plain(text)
    clear, steps = undisguise(text)
    found = [(*span, False) for span in plain]
    ends = []
    for start, end, _ in plain:
        ends.append(max(end, ends[-1] if ends else 0))
    starts = [start for start, _, _ in plain]
    for start, end, kind in find_plain(clear, retry=True):
        for step in reversed(steps):
            start, end = step.source(start, end)
        before = bisect_right(starts, end - 1)
        if not before or ends[before - 1] <= start:
            found.append((start, end, kind, True))
    return sorted(found)


def find_personal_data(docs: DataFrame, text: str = "text", out: str = "personal_data") -> DataFrame:
    """Add ``out`` to every row: kind, character range and whether disguised, of all personal data in ``text``.

    Ranges count characters of the original text, the end is exclusive, and
    they come in order of start, then of ``KINDS``. A null or empty text has
    an empty list. All columns and rows come back; a column named like
    ``out`` is replaced. Every row is read on its own and whole.
    """
    plain = docs.drop(out)
    schema = T.StructType([*plain.schema.fields, *T.StructType.fromDDL(f"`{out}` {SPANS}").fields])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]))
    column = plain.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            found = [
                [(KINDS[k], s, e, disguised) for s, e, k, disguised in find_all(body or "")]
                for body in batch.column(column).to_pylist()
            ]
            rows = [[dict(zip(("kind", "start", "end", "disguised"), span)) for span in spans] for spans in found]
            yield with_columns(batch, {out: pa.array(rows, kind)})

    return plain.mapInArrow(run, schema)


def listed(spans) -> F.Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
