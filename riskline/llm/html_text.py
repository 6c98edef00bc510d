"""Main-text extraction from web pages by scoring the element tree.

Paragraphs pass points for their length and commas on to the elements around
them; an element's points are discounted by the share of its text that lies in
links. The best element and the siblings that go with it are the article.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from riskline.llm.batches import small_batches

TOKEN = re.compile(
    r"<!--.*?(?:--!?>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|</?[a-zA-Z][^>]*\Z",
    re.S,
)
ATTRIBUTE = re.compile(r"([^\s=/>\"']+)\s*(?:=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
#: Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
BLOCKS = set(
    "html body main article section div p h1 h2 h3 h4 h5 h6 header footer nav aside address blockquote pre figure "
    "figcaption ul ol li dl dt dd table caption thead tbody tfoot tr td th form fieldset details summary center dialog "
    "hgroup menu search template noscript".split()
)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that hold text themselves; their points go to the element around them.
PARAGRAPHS = HEADINGS | {"p", "li", "pre", "blockquote", "dt", "dd", "td", "th", "tr", "caption", "figcaption"}
#: An opening tag ends these open elements, up to the nearest element that bounds them.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
            "tbody": {"thead", "tbody", "tr", "td", "th"}, "tfoot": {"thead", "tbody", "tr", "td", "th"}}
BOUNDS = {"ul", "ol", "menu", "dl", "table", "template"}
NOT_TEXT = set(
    "head nav footer aside form fieldset dialog menu search template noscript button select option datalist label input "
    "svg math canvas audio video object applet map progress meter".split()
)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
NOT_TEXT_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "alertdialog", "menu", "menubar", "toolbar"}
#: A class name or id marks what isn't the article if it is made of these words ...
NOT_TEXT_NAMES = set(
    "ad ads adslot adbox advert adverts advertisement adsense sponsor sponsored promo promotion banner breadcrumb breadcrumbs "
    "comment comments commentlist disqus reply replies respond discussion cookie cookies consent gdpr notice notices alert popup "
    "modal overlay menu nav navbar navigation pagination pager footer masthead sidebar widget widgets related recommended "
    "newsletter subscribe subscription signup login share sharing social toolbar search".split()
)
#: ... and of these, which say nothing about the content.
NEUTRAL_NAMES = set(
    "area bar block bottom box btn button buttons col column container content floating footer form group header holder icons inner "
    "item items js left link links list message outer panel posts right row rail section slot stories strip sticky title top unit "
    "wrap wrapper zone".split()
)
TEXT_NAMES = {"content", "article", "post", "entry", "story", "main", "text"}
KEEP, ONLY_HEADINGS, DROP = range(3)


@dataclass
class Element:
    tag: str
    parent: int
    state: int
    in_article: bool
    end: int = 0  # elements from its own number up to this one lie inside
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0


@dataclass
class Page:
    """The page's block elements in page order, and its text blocks as (element, text)."""

    elements: list[Element] = field(default_factory=lambda: [Element("html", -1, KEEP, False)])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def _unwanted(tag: str, attributes: str) -> bool:
    """Whether an element is no part of an article, by its tag, role, visibility or names."""
    if tag in NOT_TEXT:
        return True
    if tag in ("html", "body", "main", "article") or not attributes.strip():
        return False
    values = {m[1].lower(): html.unescape(m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(attributes)}
    if values.get("role", "").lower() in NOT_TEXT_ROLES or "hidden" in values or values.get("aria-hidden") == "true":
        return True
    if re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", values.get("style", "")):
        return True
    if tag not in BLOCKS or tag in HEADINGS or tag in ("blockquote", "pre"):
        return False
    names = f"{values.get('class', '')} {values.get('id', '')}".split()
    if TEXT_NAMES & {n.lower() for n in names}:
        return False
    return any(_names_other_matter(name) for name in names)


def _names_other_matter(name: str) -> bool:
    """Whether all of a name's words are about page furniture: ``related-links`` is, ``related-work`` isn't."""
    words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower()))
    return bool(words & NOT_TEXT_NAMES) and words <= NOT_TEXT_NAMES | NEUTRAL_NAMES


def _is_header(tag: str, attributes: str) -> bool:
    return tag == "header" or re.search(r"(?:class|id)\s*=\s*[\"']?[^\"'>]*\bheader\b", attributes) is not None


def parse(source: str) -> Page:
    """Read a page leniently: unclosed and misplaced tags are taken as browsers take them."""
    page = Page()
    elements, stack = page.elements, [0]
    parts: list[str] = []
    open_tags: Counter[str] = Counter()  # how many elements of each name the stack holds
    link_chars = link = 0

    def flush() -> None:
        nonlocal link_chars
        text = " ".join("".join(parts).split())
        if text:
            own = elements[stack[-1]]
            own.chars += len(text)
            own.link_chars += min(link_chars, len(text))
            page.blocks.append((stack[-1], text))
        parts.clear()
        link_chars = 0

    def close(depth: int) -> None:
        nonlocal link
        flush()
        for number in stack[depth:]:
            elements[number].end = len(elements)
            open_tags[elements[number].tag] -= 1
        del stack[depth:]
        link = link if link < depth else 0

    def add_text(raw: str) -> None:
        nonlocal link_chars
        if raw and elements[stack[-1]].state == KEEP:
            text = html.unescape(raw) if "&" in raw else raw
            parts.append(text)
            link_chars += len(text) if link else 0

    at = 0
    while match := TOKEN.search(source, at):
        add_text(source[at : match.start()])
        at = match.end()
        closing, tag, attributes = match.group(1, 2, 3) if match[2] else match.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            if tag == "a":
                link = 0
            depth = next((d for d in range(len(stack) - 1, 0, -1) if elements[stack[d]].tag == tag), 0) if open_tags[tag] > 0 else 0
            if depth and (tag in BLOCKS or elements[stack[depth]].state == DROP):
                close(depth)
            elif tag in BLOCKS:
                flush()
            continue
        if tag in RAW:
            end = re.compile(f"</{tag}[^>]*>", re.I).search(source, at)
            at = end.end() if end else len(source)
            continue
        if tag in VOID:
            if tag == "hr":
                flush()
            elif tag == "br":
                parts.append(" ")
            continue
        outer = elements[stack[-1]]
        block = tag in BLOCKS
        if tag == "a":
            link = len(stack)
        if not block and (outer.state == DROP or not _unwanted(tag, attributes)):
            continue
        ended = ENDED_BY.get(tag, set()) | ({"p"} if block else set())
        for depth in range(len(stack) - 1, 0, -1):
            if not any(open_tags[name] > 0 for name in ended):
                break
            open_tag = elements[stack[depth]].tag
            if open_tag in ended:
                close(depth)
            elif open_tag in BOUNDS:
                break
        if block:
            flush()
        outer = elements[stack[-1]]
        state = outer.state
        if tag in HEADINGS and state == ONLY_HEADINGS:
            state = KEEP
        if state != DROP and _unwanted(tag, attributes):
            state = DROP
        elif state == KEEP and tag not in HEADINGS and block and _is_header(tag, attributes):
            state = ONLY_HEADINGS if outer.in_article else DROP
        if attributes.endswith("/") and not block:
            continue
        if not block:
            held, parts[:] = parts[:], []
            # An unwanted inline element doesn't cut the text around it.
            end = _inline_end(source, at, tag)
            parts[:] = [*held, " "]
            at = end
            continue
        elements.append(Element(tag, stack[-1], state, outer.in_article or tag in ("article", "main")))
        stack.append(len(elements) - 1)
        open_tags[tag] += 1
    add_text(source[at:])
    close(0)
    return page


def _inline_end(source: str, at: int, tag: str) -> int:
    """Where an unwanted inline element ends: at its closing tag, or else before the next block."""
    depth = 1
    for match in TOKEN.finditer(source, at):
        name = (match[2] or match[5] or "").lower()
        closing = match[1] or match[4]
        if name == tag:
            depth += -1 if closing else 1
            if not depth:
                return match.end()
        elif name in BLOCKS and tag not in NOT_TEXT:
            return match.start()
    return len(source)


def score(page: Page) -> None:
    """Hand every paragraph's points up, then discount each element by its link density."""
    elements = page.elements
    for number, text in page.blocks:
        points = 1 + text.count(",") + min(len(text) // 100, 3)
        target = elements[number].parent if elements[number].tag in PARAGRAPHS else number
        share = 1.0
        while target >= 0 and share > 0.1:
            elements[target].points += points * share
            target, share = elements[target].parent, share / 2
    for element in reversed(elements[1:]):
        elements[element.parent].chars += element.chars
        elements[element.parent].link_chars += element.link_chars
    for element in elements:
        element.points *= 1 - element.link_chars / max(1, element.chars)


def main_text(source: str | None) -> str:
    """The article of a page: its blocks in page order, one per line; empty if there is none."""
    page = parse(source or "")
    if not page.blocks:
        return ""
    score(page)
    elements = page.elements
    best = max(range(len(elements)), key=lambda i: elements[i].points)
    for wanted in ("article", "main"):
        around = best
        while around > 0 and elements[around].tag != wanted:
            around = elements[around].parent
        if around > 0:
            chosen = [around]
            break
    else:
        chosen = [best, *_siblings(elements, best)]
    # Siblings don't overlap, so the last that begins before a block is the only one that can hold it.
    chosen.sort()
    return "\n".join(
        text for number, text in page.blocks
        if (i := bisect_right(chosen, number)) and number < elements[chosen[i - 1]].end
    )


def _siblings(elements: list[Element], best: int) -> list[int]:
    """Siblings of the best element that read like parts of the article: headings, paragraphs, good containers."""
    parent = elements[best].parent
    out = []
    for i, element in enumerate(elements):
        if i != best and i and element.parent == parent and element.chars:
            plain = element.link_chars < 0.25 * element.chars
            if plain and (element.tag in HEADINGS or element.tag == "p" or element.points >= 0.2 * elements[best].points):
                out.append(i)
    return out


def extract_text(pages: DataFrame, source: str = "html") -> DataFrame:
    """Add ``text``, the article of each page, to all columns but ``source``; a column ``text`` is replaced.

    Null and empty pages, and pages without an article, have an empty text.
    Every row is read on its own and whole.
    """
    kept = [c for c in pages.columns if c not in (source, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, source):
            texts = pa.array(map(main_text, batch.column(len(kept)).to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], texts], [*kept, "text"])

    chosen = pages.select(*[f"`{c}`" for c in kept], source)
    return chosen.mapInArrow(run, chosen.withColumnRenamed(source, "text").schema)
