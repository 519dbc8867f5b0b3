"""The main text of web pages by the ratio of text to tags.

The standard library's parser streams a page's events. Each block of text becomes a line with its length, its tags and the
elements around it. Lines of an article have much text for few tags; menus and footers have little for many. The ratios are smoothed
over neighbouring lines by a Gaussian and split into two clusters. The lines of the upper one
select the content region: the page's article if it holds most of their text, else the innermost element that holds nearly all of it. The page's text is every line of
that region that isn't part of something else, such as a form, an advert or a reader's comment.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text is never shown, or never part of an article.
HIDDEN = frozenset("head script style noscript template iframe object svg canvas select option button textarea datalist audio video map".split())
ASIDE = frozenset("nav footer aside form menu dialog label".split())
#: Elements that begin a line of their own.
LINES = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split())
#: Of these, those that hold other lines; the rest ends with the next line.
HOLDERS = LINES - frozenset("p h1 h2 h3 h4 h5 h6 hr dt dd li".split())
#: Hidden elements that may hold others of their kind.
NESTED = frozenset("object svg template".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in the names of an element's class, id or role that mark something beside the article.
MARKS = frozenset((
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus "
    "footer gdpr login menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted promotion recommended related replies reply respond "
    "search share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget widgets"
).split())
#: Words that only say which part or place of a page a name means.
PLACES = frozenset("a area article articles bar block body bottom box button buttons col column container content form group header icons inner item items left links list main middle outer page panel post posts right section site the title top wrap wrapper".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: How surely an element is beside the article by its attributes: as its id may be the anchor of a section, or its class has a word of MARKS among others, or all of a name says so.
ANCHOR, PARTLY, SURELY = 1, 2, 3
_WORDS = re.compile(r"[a-z]+|[A-Z][a-z]*|[A-Z]+")
_HIDING = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


def _mark(tag: str, attributes: list[tuple[str, str | None]]) -> int:
    """How surely the attributes set an element beside the article; 0 if they don't."""
    found = 0
    if tag in ("html", "body", "main", "article"):
        return found
    for name, value in attributes:
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and value and _HIDING.search(value):
            return SURELY
        # The id of a heading is an anchor made from its text.
        if value and (name in ("class", "role") or name == "id" and tag not in HEADINGS):
            for part in value.split():
                words = {w.lower() for w in _WORDS.findall(part)}
                if not words.isdisjoint(MARKS):
                    if words <= MARKS | PLACES:
                        return SURELY
                    found = max(found, ANCHOR if name == "id" else PARTLY)
    return found


class _Lines(HTMLParser):
    """Collects a page's lines: text, tags in it, and the number of the element that it lies in; -1 outside of all."""

    def __init__(self, ends: Counter[str]):
        super().__init__(convert_charrefs=True)
        # Tag, and how surely its attributes set it beside the article; and the element around each.
        self.elements: list[tuple[str, int]] = []
        self.parents: list[int] = []
        self.open: list[int] = []
        self.names: dict[str, int] = {}  # how many are open of each
        self.lines: list[tuple[str, int, int]] = []
        self.ends = ends  # end tags to come of the hidden kinds
        self.hidden, self.depth, self.text, self.tags = "", 0, [], 0

    def _end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self.open[-1] if self.open else -1))
            self.tags = 0
        self.text = []

    def _close(self, at: int) -> None:
        for i in self.open[at:]:
            self.names[self.elements[i][0]] -= 1
        del self.open[at:]

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            self.depth += tag == self.hidden and tag in NESTED
            return
        self.tags += 1
        if tag in HIDDEN:
            # One that is never closed doesn't hide the rest of the page, unless its text is code.
            if self.ends[tag] > 0 or tag in ("script", "style", "head"):
                self.hidden, self.depth = tag, 1
        elif tag in LINES or tag == "label" and self.names.get("form"):
            self._end_line()
            if self.open and self.elements[self.open[-1]][0] not in HOLDERS:
                self._close(len(self.open) - 1)
            if tag not in EMPTY:
                self.parents.append(self.open[-1] if self.open else -1)
                self.open.append(len(self.elements))
                self.elements.append((tag, _mark(tag, attributes)))
                self.names[tag] = self.names.get(tag, 0) + 1
        elif tag == "br":
            self.text.append(" ")

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in HIDDEN:  # it holds nothing
            return
        self.handle_starttag(tag, attributes)
        if tag not in EMPTY and tag not in LINES:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in HIDDEN:
            self.ends[tag] -= 1
        if self.hidden:
            self.depth -= tag == self.hidden
            if not self.depth or self.hidden == "head" and tag == "html":
                self.hidden = ""
            return
        self.tags += 1
        if tag in LINES or self.names.get(tag):
            self._end_line()
            if self.names.get(tag):
                at = len(self.open) - 1
                while self.elements[self.open[at]][0] != tag:
                    at -= 1
                self._close(at)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)


def text_lines(ratios: np.ndarray, width: float = 1.0) -> np.ndarray:
    """Which lines belong to the upper of two clusters of the smoothed ratios; all, if they are alike."""
    reach = np.arange(-int(3 * width), int(3 * width) + 1)
    weights = np.exp(-(reach**2) / (2 * width**2))
    smooth = np.convolve(np.log1p(ratios), weights)[len(reach) // 2 :][: len(ratios)] / np.convolve(np.ones(len(ratios)), weights)[len(reach) // 2 :][: len(ratios)]
    low, high = smooth.min(), smooth.max()
    for _ in range(20):
        upper = smooth >= (low + high) / 2 - 1e-9
        if upper.all():
            break
        low, high = smooth[~upper].mean(), smooth[upper].mean()
    # Lines whose ratios differ by less than half on average are of one kind.
    return upper if high - low > 0.4 else np.ones(len(ratios), dtype=bool)


class _Page:
    """The lines of a page and its tree of elements, which are numbered in page order: an element comes before those in it."""

    def __init__(self, parser: _Lines):
        self.elements, self.parents = parser.elements, parser.parents
        self.texts = [text for text, _, _ in parser.lines]
        self.at = np.array([at for _, _, at in parser.lines], dtype=np.int64)
        self.sizes = np.array([len(text) for text in self.texts])
        self.ratios = self.sizes / np.array([1 + tags for _, tags, _ in parser.lines])

    def held(self, weight: np.ndarray) -> list[int]:
        """The weight of the lines in each element."""
        out = np.bincount(self.at + 1, weight, len(self.elements) + 1)[1:].tolist()
        for i in range(len(out) - 1, 0, -1):
            if self.parents[i] >= 0:
                out[self.parents[i]] += out[i]
        return out

    def within(self, chosen: Callable[[int], bool], region: int = -1) -> np.ndarray:
        """Which lines lie in a chosen element; with a region, it and the elements around it don't count."""
        out: list[bool] = []
        for i, parent in enumerate(self.parents):
            out.append(i != region and (parent >= 0 and out[parent] or chosen(i)))
        return np.array([*out, False])[self.at]


def _around_article(page: _Page) -> set[int]:
    """Elements of the ASIDE kinds that hold the article, as they are around the whole page or were never closed."""
    elements, total = page.elements, page.sizes.sum()
    # A menu has no paragraphs, and a sidebar longer than the article has the article outside.
    named = page.within(lambda i: elements[i][0] in ("article", "main"))
    held, inside = page.held(page.sizes), page.held(named)
    prose = page.held(page.within(lambda i: elements[i][0] == "p") | named)
    found = {i for i, size in enumerate(held) if elements[i][0] in ASIDE - {"form"} and 10 * size >= 9 * total and prose[i] and inside[i] == named.sum()}
    # Without its controls and labels, a form has little text of its own.
    rest = np.where(page.within(lambda i: elements[i][0] in ASIDE - {"form"} and i not in found), 0, page.sizes)
    return found | {i for i, size in enumerate(page.held(rest)) if elements[i][0] == "form" and 2 * size > rest.sum()}


def _region(page: _Page, weight: np.ndarray) -> int:
    """The article or else the main part with most of the weight; without one, the innermost holder of nearly all of it; -1 for the whole page."""
    held, total = page.held(weight), weight.sum()
    for tag in ("article", "main"):
        found = next((i for i, w in enumerate(held) if page.elements[i][0] == tag and 2 * w > total), -1)
        if found >= 0:
            return found
    return max((i for i, w in enumerate(held) if page.elements[i][0] in HOLDERS and 10 * w >= 9 * total > 0), default=-1)


def main_text(html: str | None) -> str:
    """The article of a page: its blocks, one in a line, with single spaces; empty if there is none."""
    html = html or ""
    parser = _Lines(Counter(tag for tag in map(str.lower, re.findall(r"</([a-zA-Z]+)", html)) if tag in HIDDEN))
    # A head that is never closed ends where the body begins.
    parser.feed(re.sub(r"<body", "</head><body", html, count=1, flags=re.I))
    parser.close()
    parser._end_line()
    if not parser.lines:
        return ""
    page = _Page(parser)
    elements, sizes = page.elements, page.sizes
    # All lines that are shown are clustered, before anything is known of their elements.
    upper = text_lines(page.ratios)
    aside = {i for i, (tag, _) in enumerate(elements) if tag in ASIDE}
    if aside:
        aside -= _around_article(page)
    out = page.within(aside.__contains__)
    if out.all():
        return ""
    sizes = np.where(out, 0, sizes)
    dense = np.where(upper, sizes, 0)
    # What holds nearly all text isn't beside the article, whatever its name says.
    named = {i: size for i, size in enumerate(page.held(sizes)) if elements[i][1] and 10 * size < 9 * sizes.sum()}
    # Nor is a part of the article whose name only has such a word, as "related-work"; its lines are like the article's.
    thick = page.held(dense)
    beside = {i for i, size in named.items() if elements[i][1] == SURELY or 2 * thick[i] < size}
    # A class is more often a sidebar's than a section's, so it doesn't help to choose the region.
    apart = page.within(lambda i: i in beside or i in named and elements[i][1] == PARTLY)
    region = _region(page, np.where(apart, 0, dense if dense[~apart].any() else sizes))
    # An article within the article is a reader's comment; outside of articles, a header is the site's.
    other = {"article": "article", "main": ""}.get(elements[region][0] if region >= 0 else "", "header")
    if region >= 0:
        out |= ~page.within(lambda i: i == region)
    out |= page.within(lambda i: i in beside or elements[i][0] == other, region)
    return "\n".join(text for text, left in zip(page.texts, out.tolist(), strict=True) if not left)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row, from its whole ``html``; a null has the empty text.

    Other columns are ignored. Character references are decoded; text between block elements is one line.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    source = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return source.mapInArrow(run, "page_id long, url string, text string")
