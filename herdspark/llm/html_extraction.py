"""Main text of web pages: parser events, text-to-tag ratio per line, smoothing and a threshold.

The standard library's parser streams a page's events into lines, one per
block of text. Lines in menus, notices and the like are left out by their
elements' names and classes. Each remaining line's text-to-tag ratio is
smoothed with its neighbours' (Gaussian weights); lines above the threshold
between the two clusters of ratios mark where the content lies. The text is all
lines of the elements that hold them (an article counts as one), unless none of
an element's own lines reaches the threshold without its neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr img".split())
#: Elements that never hold an article's text.
LEFT_OUT = frozenset("head title script style noscript template nav aside footer form button select textarea "
                     "iframe object svg canvas dialog menu audio video".split())
#: Words in an element's class, id or role that mark it as something beside the article.
BESIDE = frozenset("ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion nav "
                   "navbar navigation menu breadcrumb breadcrumbs footer sidebar aside complementary cookie cookies "
                   "consent gdpr notice notices alert popup modal newsletter subscribe subscription share sharing "
                   "social related recommended comment comments commentlist disqus reply replies respond login signup search "
                   "pagination pager toolbar masthead contentinfo copyright disclaimer overlay toast skip".split())
#: A header named after one of these belongs to the article, any other to the page.
OF_ARTICLE = frozenset("article post entry story content".split())
#: An element named by these words alone holds the article.
HOLDS_ARTICLE = OF_ARTICLE | {"main", "body", "text"}
#: Names such as ``no-sidebar`` or ``has-comments`` speak of the page's layout.
OF_LAYOUT = frozenset("no not has with without".split())
#: Elements that may stand open around a whole page; an article or its container ends their effect.
AROUND_PAGE = frozenset("nav form".split())
SECTIONS = frozenset("body article main section div td blockquote".split())
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SPREAD = 2.0


class Element(NamedTuple):
    """An open element: why its text is left out (if it is), the element that holds its lines, and whether
    it lies in a named container (1) or in an article (2), and the place of the nearest element around a block."""

    tag: str = ""
    left_out: str = ""
    holder: int = 0
    inside: int = 0
    block: int = -1


def is_beside(names: list[set[str]]) -> bool:
    """Whether an element's names, each a set of words, mark it as something beside the article."""
    holds_article = any(name and name <= HOLDS_ARTICLE for name in names)
    return any(not name.isdisjoint(BESIDE) and name.isdisjoint(OF_LAYOUT) and (len(name) == 1 or not holds_article)
               for name in names)


@dataclass
class Line:
    """One block of text: its pieces, the tags seen since the last one, and the element that holds it."""

    holder: int = 0
    pieces: list[str] = field(default_factory=list)
    tags: int = 0


class LineParser(HTMLParser):
    """Collects the lines of a page outside the elements that are left out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.line = Line()
        self.open: list[Element] = []
        self.open_tags: Counter[str] = Counter()
        self.holders: set[int] = set()
        self.count = 0

    def _break(self) -> None:
        if self.line.pieces:
            self.lines.append(self.line)
            self.holders.add(self.line.holder)
            self.line = Line()
        self.line.holder = self.open[-1].holder if self.open else 0

    def _close_paragraph(self, tag: str) -> None:
        """A new block ends an open paragraph, and a new list item the one before it."""
        top = self.open[-1].block if self.open else -1
        if top >= 0 and (self.open[top].tag == "p" or self.open[top].tag == tag == "li"):
            self._close(top)

    def _close(self, depth: int) -> None:
        self.open_tags.subtract(x.tag for x in self.open[depth:])
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.line.tags += 1
        if tag not in INLINE and tag != "br":
            self._close_paragraph(tag)
            self._break()
        if tag in VOID:
            if tag == "br" and self.line.pieces:
                self.line.pieces.append(" ")
            return
        _, left_out, holder, inside, block = self.open[-1] if self.open else Element()
        article = tag in ("article", "main")
        names = [{w.lower() for w in _NAME.findall(name)}
                 for k, v in attrs if k in ("class", "id", "role") and v for name in v.split()]
        container = tag in SECTIONS and tag != "body" and any(name and name <= HOLDS_ARTICLE for name in names)
        # A form below text of the article is a part of the page, not around it.
        around = left_out in AROUND_PAGE and (article or (container and (
            not inside or (inside == 1 and holder not in self.holders))))
        if tag == "main" or around:
            left_out = ""
        if not left_out and tag not in ("html", "body"):
            words = set().union(*names)
            page_header = (tag == "header" or "header" in words) and not inside and words.isdisjoint(OF_ARTICLE)
            unseen = any(k == "hidden" or (k == "style" and "display:none" in (v or "").replace(" ", "")) for k, v in attrs)
            if tag in LEFT_OUT:
                left_out = tag
            elif unseen or (not article and page_header) or (tag != "main" and is_beside(names)):
                left_out = "name"
        if tag in SECTIONS and (not inside or (article and inside == 1)):
            self.count += 1
            holder = self.count
        if article:
            inside = 2
        elif container:
            inside = max(inside, 1)
        self.open.append(Element(tag, left_out, holder, inside, block if tag in INLINE else len(self.open)))
        self.open_tags[tag] += 1
        if tag not in INLINE:
            self.line.holder = holder

    def handle_endtag(self, tag: str) -> None:
        self.line.tags += 1
        if self.open_tags[tag]:
            depth = len(self.open) - 1
            while self.open[depth].tag != tag:
                depth -= 1
            self._close(depth)
        if tag not in INLINE:
            self._break()

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1].left_out) and (self.line.pieces or not data.isspace()):
            self.line.pieces.append(data)

    def finish(self) -> list[tuple[str, int, int]]:
        """Text, tags and holder of every line."""
        self.close()
        self._break()
        joined = ((" ".join("".join(x.pieces).split()), x.tags, x.holder) for x in self.lines)
        return [x for x in joined if x[0]]


def smooth(values: np.ndarray, spread: float = SPREAD) -> np.ndarray:
    """Gaussian mean of each value and its neighbours; beyond the ends nothing counts."""
    reach = int(3 * spread)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / spread) ** 2)
    ones = np.convolve(np.ones(len(values)), weights)[reach:reach + len(values)]
    return np.convolve(values, weights)[reach:reach + len(values)] / ones


def threshold(values: np.ndarray) -> float:
    """Between the low and the high cluster of the values (two means), at most a third of the high one's mean."""
    cut = min(values.mean(), values.max())
    for _ in range(20):
        low, high = values[values < cut], values[values >= cut]
        if not len(low) or (middle := (low.mean() + high.mean()) / 2) == cut:
            break
        cut = middle
    return min(cut, values[values >= min(cut, values.max())].mean() / 3)


def main_text(html: str) -> str:
    """The page's article as one line of text; empty if there is none."""
    parser = LineParser()
    parser.feed(html)
    lines = parser.finish()
    if not lines:
        return ""
    own = np.array([len(body) / max(tags, 1) for body, tags, _ in lines])
    ratios, holders = smooth(own), np.array([holder for _, _, holder in lines])
    least = threshold(ratios)
    content = set(holders[ratios >= least].tolist())
    content = content & set(holders[own >= least].tolist()) or content
    return " ".join(body for body, _, holder in lines if holder in content)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page, from the whole ``html`` (null: empty text).

    White space within a block becomes one space, and blocks are joined by one
    space in page order. Broken markup is read as far as it goes; repeated rows
    come back repeated, and an empty table gives none.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column("html")]
            yield pa.RecordBatch.from_pydict({
                "page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string())})

    schema = ", ".join(f"{n} {pages.schema[n].dataType.simpleString()}" for n in ("page_id", "url"))
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"{schema}, text string")
