"""Main text of made-up pages in several layouts."""

from __future__ import annotations

import time

import numpy as np
import pytest

from leadflow.llm import html_extract
from leadflow.llm.html_extract import extract_pages, main_text

LONG = "This paragraph of the article says something at length, with commas, and goes on for a while. " * 3
BLOCKS = ["A title", LONG + "é & <b>", "Short end."]
TEXT = "\n".join(" ".join(b.split()) for b in BLOCKS)
INNER = f"<h1>A&nbsp;title</h1><p><b>{LONG}\n  &eacute; &amp; &lt;b&gt;<br><p>Short <i>end</i>."
MENU = "<ul>" + "".join(f'<li><a href="/{i}">Item {i}</a></li>' for i in range(9)) + "</ul>"
NOTES = f"""<div class="cookie-notice"><p>We use cookies. {LONG}</p></div><div id="top-ad">Buy now</div><script>var a = "</p><p>no";</script>"""
COMMENTS = f"<section class='comments'><h3>Comments</h3><article><p>{LONG} I agree.</p></article></section>"
PAGES = {
    "article": f"<html><head><title>T</title><style>p{{}}</style></head><body><nav>{MENU}</nav>{NOTES}<article>{INNER}</article><footer>&copy; me</footer></body></html>",
    "never closed": f"<head><title>T</title><body><nav>{MENU}</nav>{NOTES}<article>{INNER}",
    "comments inside": f"<body><main><article>{INNER}<form><label>Name</label><button>Send</button></form>{COMMENTS}</article></main><aside>{LONG}</aside></body>",
    "plain elements": f"<body><div class=wrapper-with-sidebar><div>{MENU}</div><div class=content>{INNER}</div><div class=sidebar><p>{LONG}</p></div></div><div>About us</div></body>",
    "upper case": f"<BODY><HEADER><P>Site name</P></HEADER><ARTICLE>{INNER}</ARTICLE><DIV HIDDEN><P>{LONG}</P></DIV></BODY>",
}


@pytest.mark.parametrize("name", PAGES)
def test_layouts(name):
    assert main_text(PAGES[name]) == TEXT


def test_short_article_beside_the_text():
    teaser = "<article><h2>Read next</h2><p>A short teaser.</p></article>"
    for tag in ("div", "section"):
        assert main_text(f"<body><nav>{MENU}</nav><{tag}>{INNER}<p>{LONG}</p></{tag}>{teaser}</body>") == f"{TEXT}\n{LONG.strip()}"
    assert main_text(f"<body><main>{teaser}</main><div>{INNER}<p>{LONG}</p></div></body>") == f"{TEXT}\n{LONG.strip()}"


def test_elements_around_the_article():
    login = "<label for=n>Your name</label><input id=n><select><option>One</select>"
    page = f"<nav>{MENU}</nav>{NOTES}<div>{login}</div><div class=content>{INNER}</div><footer>About us</footer>"
    assert main_text(f"<body><form id=aspnetForm method=post>{page}</form></body>") == TEXT
    for tag in ("form", "form class=search-form", "nav", "aside", "menu", "dialog"):
        assert main_text(f"<body><{tag}><input name=q><article>{INNER}</article></body>") == TEXT
    assert main_text(f"<body><header>Site</header><nav>{MENU}</nav><form><input><main><h1>Short</h1><p>Few words.</p></main>") == "Short\nFew words."
    # Those beside it stay out, even if they are longer.
    assert main_text(f"<body><article><p>Few words.</p></article><aside><p>{LONG}</p></aside><nav>{MENU}</nav></body>") == "Few words."
    assert main_text(f"<nav><h2>Menu</h2>{MENU}</nav>") == ""


def test_names_of_sections_within_the_article():
    parts = f"""<section id="related-work"><h2 id="Social_media">Social media</h2><p>{LONG}</p></section><div id="search-and-ranking"><p>{LONG}</p></div><div class="search-theory"><p>{LONG}</p></div>"""
    text = "\n".join([TEXT, "Social media", *[LONG.strip()] * 3])
    beside = f"""<div class="comment-list"><p>{LONG}</p></div><div class="share-this-story">{MENU}</div>"""
    assert main_text(f"<body><nav>{MENU}</nav><article>{INNER}{parts}{beside}</article></body>") == text
    more = f"<p>{LONG}</p>" * 3
    sections = f"<section id=intro>{INNER}{more}</section><section id=related-work>{more}</section>"
    assert main_text(f"<body><nav>{MENU}</nav><div>{sections}</div><div class='latest-news-sidebar'><p>{LONG}</p></div></body>") == "\n".join([TEXT, *[LONG.strip()] * 6])


def test_clusters_choose_the_region(monkeypatch):
    """Without telling elements or names, only the ratio of text to tags separates the article from lists of links."""
    links = "<div>" + "".join(f'<div><a href="/{i}"><b>Item</b> number {i}</a></div>' for i in range(40)) + "</div>"
    page = f"<body>{links}<div>{INNER}<p>{LONG}</p></div>{links}</body>"
    assert main_text(page) == f"{TEXT}\n{LONG.strip()}"
    rng = np.random.default_rng(1)
    monkeypatch.setattr(html_extract, "text_lines", lambda ratios: rng.random(len(ratios)) < 0.5)
    assert all(main_text(page) != f"{TEXT}\n{LONG.strip()}" for _ in range(5))


def test_hidden_elements_never_closed_or_nested():
    for tag in ("noscript", "button", "object", "select"):
        assert main_text(f"<body><nav>{MENU}</nav><{tag}><article>{INNER}</article></body>") == TEXT
    for tag in ("svg", "object"):
        assert main_text(f"<body><article>{INNER}<{tag}>no<{tag}>no</{tag}>{LONG}</{tag}></article></body>") == TEXT
    assert main_text(f"<body><article>{INNER}<svg/><iframe src=x></iframe></article></body>") == TEXT


def test_deep_nesting_takes_time_in_proportion():
    start = time.process_time()
    assert main_text("<div>" * 50_000 + "deep") == "deep"
    assert main_text("<div>word" * 50_000).count("word") >= 45_000
    assert time.process_time() - start < 10


def test_odd_pages():
    assert [main_text(x) for x in (None, "", "  ", "<", "<nav>a</nav>", "<script>x", "plain\n text")] == ["", "", "", "<", "", "", "plain text"]
    assert main_text("<p>" * 20_000 + "deep" + "</div>" * 20_000) == "deep"


def test_rows_and_columns(spark):
    rows = [(1, "u", PAGES["article"], "x"), (1, None, None, "x"), (None, "v", "", "x")]
    got = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert [tuple(r) for r in got.collect()] == [(1, "u", TEXT), (1, None, ""), (None, "v", "")]
    assert extract_pages(spark.createDataFrame([], "page_id int, url string, html string")).count() == 0
