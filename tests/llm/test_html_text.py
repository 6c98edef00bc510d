"""Main text of made-up pages."""

from __future__ import annotations

import pytest

from riskline.llm.html_text import extract_text, main_text

LONG = "A long, plain sentence, with some commas, that goes on for a while and says little. " * 3
BODY = f"<h1>Title</h1><p>{LONG}</p><p>Tom &amp; Ann&#39;s <b>b</b>old  <a href='/x'>link</a>\n here&hellip;</p><ul><li>one<li>two</ul>"
WANTED = f"Title\n{LONG.strip()}\nTom & Ann's bold link here…\none\ntwo"
NOISE = {
    "menu": "<nav><ul><li><a href='/'>Home</a></li></ul></nav>",
    "header": "<header><h2>Site</h2><p>Words, of, the, site</p></header>",
    "footer": f"<footer><p>{LONG}</p></footer>",
    "sidebar": f"<div class='sidebar'><p>{LONG}</p></div>",
    "notice": "<div id='cookie-notice'><p>We use cookies, as all do.</p><button>OK</button></div>",
    "advert": "<div class='ad'><p>Buy, buy, buy</p></div>",
    "form": "<form><p>Name, please</p><input name=a></form>",
    "script": "<script>if (a < b) document.write('<p>x</p>')</script><style>p > a {}</style><!-- <p>old</p> -->",
    "comments": f"<section class='comments'><p>{LONG}</p><p>{LONG}</p></section>",
}


@pytest.mark.parametrize("noise", NOISE)
@pytest.mark.parametrize("tag", ["article", "main", "div class='content'", "div"])
def test_article_without_what_surrounds_it(noise, tag):
    page = f"<!doctype html><html><head><title>No</title></head><body>{{}}<{tag}>{BODY}</{tag.split()[0]}>{{}}</body></html>"
    assert main_text(page.format(NOISE[noise], "")) == WANTED
    assert main_text(page.format("", NOISE[noise])) == WANTED


def test_odd_pages():
    assert [main_text(x) for x in (None, "", " \n", "<p></p>", "<script>a", "<", "<!--")] == ["", "", "", "", "", "<", ""]
    assert main_text("just text") == "just text"
    assert main_text(f"<p>{LONG}<p>second<div>third") == f"{LONG.strip()}\nsecond\nthird"
    assert main_text("<div>" * 3000 + "deep" + "</div>" * 3000) == "deep"


def test_very_long_page_is_read_whole():
    text = main_text("<article>" + f"<p>{LONG}</p>" * 20_000 + "</article>")
    assert text.count("\n") == 19_999


def test_table_of_pages(spark):
    rows = [(1, "u", f"<main>{BODY}</main>", "other"), (2, None, None, "x"), (2, None, None, "x"), (None, "u", "<p>a</p>", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = extract_text(pages).select("page_id", "url", "text").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, "u", WANTED), (2, None, ""), (2, None, ""), (None, "u", "a")], key=str)
    assert extract_text(pages.where("false")).count() == 0


@pytest.mark.parametrize("part", [
    '<section id="search-algorithms"><p>Kept text.</p></section>',
    '<div class="social-history"><p>Kept text.</p></div>',
    '<blockquote class="reply-quote">Kept text.</blockquote>',
    '<h2 id="related-work">Kept text.</h2>',
    '<p><span id="notice-period">Kept text.</span></p>',
])
def test_a_telling_word_in_a_name_deletes_no_text(part):
    page = f"<article><p>First, some words.</p>{part}<p>Last, more words.</p></article>"
    assert main_text(page) == "First, some words.\nKept text.\nLast, more words."


@pytest.mark.parametrize("name", ["related-links", "cookie-banner", "adSlot top", "comment-list", "newsletter_signup box"])
def test_names_of_page_furniture_do(name):
    page = f'<body><div><p>First, some words, and more.</p><div class="{name}"><p>Noise, noise, noise.</p></div><p>Last, more words.</p></div></body>'
    assert main_text(page) == "First, some words, and more.\nLast, more words."


def test_deep_and_flat_pages_take_linear_time():
    for piece in ("<div>", "<ul><li>", "<b>x</b>", "<div><p>some, text</p></div>", "<p>"):
        main_text(piece * 100_000 + "end")
