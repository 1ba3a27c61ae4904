"""Main text of web pages: text-to-tag ratios mark the content region."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
HIDDEN = frozenset("head script style noscript template svg math iframe object title".split())
FURNITURE = frozenset("nav footer aside button select textarea menu dialog".split())
# Of these, the ones that may stand inside a line of text without ending it.
EMBEDDED = frozenset("script style noscript template svg math iframe object button select textarea".split())
ARTICLE = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Words in class, id or role that name a part of the page other than its article.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
    "footer menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion related reply replies "
    "respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
NAME = re.compile(r"[a-z]+")
SPACE = re.compile(r"\s+")


class Element(NamedTuple):
    """An open element. Elements are numbered in page order, so those inside one have the numbers that follow its own."""

    tag: str
    number: int
    dropped: bool  # its text is not content
    mark: int  # the innermost form or element with a furniture name around its text; 0 for none


class Block(NamedTuple):
    """Text between two ends of blocks, in pieces with the mark around each."""

    pieces: list[tuple[str, int]]
    tags: int
    element: int  # the innermost element around the block, inline ones aside
    in_article: bool
    in_heading: bool
    in_paragraph: bool


class _Blocks(HTMLParser):
    """Collects text blocks and the tree of elements. Every step takes the same time at any depth."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        self.n_open: Counter[str] = Counter()
        self.parent = [0]  # of each element, the innermost element around it that is not inline
        self.last = [0]  # of each closed element, the number of the last one inside it
        self.marks: dict[int, int] = {}  # each mark and the one around it
        self.articles: set[int] = set()
        self.open_articles = 0
        self.embedded: int | None = None  # depth of an open element that interrupts no block
        self.pieces: list[tuple[str, int]] = []
        self.tags = 0
        self.blocks: list[Block] = []

    def _around(self) -> int:
        """The innermost open element that is not inline; 0 outside all."""
        if not self.open:
            return 0
        top = self.open[-1]
        return self.parent[top.number] if top.tag in INLINE else top.number

    def _end_block(self) -> None:
        if any(text.strip() for text, _ in self.pieces):
            if not (self.open and self.open[-1].dropped):
                heading = any(self.n_open[tag] for tag in HEADINGS)
                self.blocks.append(Block(self.pieces, self.tags, self._around(), self.open_articles > 0, heading, self.n_open["p"] > 0))
            self.tags = 0
        self.pieces = []

    def _close(self, depth: int) -> None:
        if self.embedded is not None and depth <= self.embedded:
            self._forget(self.embedded)
            self.embedded = None
        if self.embedded is None and any(e.tag not in INLINE for e in self.open[depth:]):
            self._end_block()
        self._forget(depth)

    def _forget(self, depth: int) -> None:
        for element in self.open[depth:]:
            self.n_open[element.tag] -= 1
            self.open_articles -= element.number in self.articles
            self.last[element.number] = len(self.parent) - 1
        del self.open[depth:]

    def _depth(self, tag: str, limits: frozenset[str] = frozenset()) -> int | None:
        if not self.n_open[tag]:
            return None
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth].tag == tag:
                return depth
            if self.open[depth].tag in limits:
                return None
        return None

    def _push(self, tag: str, dropped: bool, marked: bool) -> int:
        number, mark = len(self.parent), self.open[-1].mark if self.open else 0
        self.parent.append(self._around())
        self.last.append(number)
        if marked:
            self.marks[number] = mark
        self.open.append(Element(tag, number, dropped, number if marked else mark))
        self.n_open[tag] += 1
        return number

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if self.embedded is not None:
            if tag not in VOID:
                self._push(tag, True, False)
            return
        if tag == "br":
            self._add(" ")
        if tag in VOID and tag != "hr":
            return
        if tag == "body" and (depth := self._depth("head")) is not None:
            self._close(depth)
        if tag in EMBEDDED:
            if tag in FURNITURE:
                self._add(" ")
            self.embedded = len(self.open)
            self._push(tag, True, False)
            return
        if tag not in INLINE:
            self._end_block()
            if (depth := self._depth("p")) is not None:  # a block ends an open paragraph
                self._close(depth)
            if tag in ("li", "dd", "dt", "td", "tr", "option") and (depth := self._depth(tag, frozenset(("ul", "ol", "dl", "table", "select")))) is not None:
                self._close(depth)
        if tag in VOID:
            return
        names = {w for key, value in attrs if key in ("class", "id", "role") and value for w in NAME.findall(value.lower())}
        named = not names.isdisjoint(FURNITURE_NAMES)
        in_article = any(self.n_open[article] for article in ARTICLE)
        other = tag in HIDDEN or tag in FURNITURE or tag == "header" and not in_article
        marked = tag == "form" or named and tag not in ("html", "body", *ARTICLE)
        if marked and tag in INLINE:
            self._add(" ")
        number = self._push(tag, other or bool(self.open and self.open[-1].dropped), marked)
        if tag in ARTICLE and not named:
            self.articles.add(number)
            self.open_articles += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if (depth := self._depth(tag)) is not None:
            self._close(depth)

    def handle_data(self, data: str) -> None:
        if self.embedded is None and not (self.open and self.open[-1].tag in HIDDEN):
            self._add(data)

    def _add(self, text: str) -> None:
        self.pieces.append((text, self.open[-1].mark if self.open else 0))

    def close(self) -> None:
        super().close()
        self._close(0)
        self._end_block()


def smooth(values: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Gaussian smoothing; the ends repeat their own value."""
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(values, reach, mode="edge"), kernel / kernel.sum(), "valid")


def split_level(values: np.ndarray) -> float:
    """The threshold between two clusters of values: the midpoint of their means, found by repetition."""
    level = float(values.mean())
    for _ in range(20):
        low, high = values[values < level], values[values >= level]
        new = (low.mean() + high.mean()) / 2 if len(low) and len(high) else level
        if new == level:
            break
        level = float(new)
    return level


def dense(sizes: list[int], tags: list[int]) -> list[bool]:
    """Whether each block is in the cluster of higher smoothed text-to-tag ratios."""
    ratios = smooth(np.array(sizes, float) / np.maximum(tags, 1))
    return (ratios >= split_level(ratios)).tolist()


def furniture(page: _Blocks) -> set[int]:
    """Forms and elements with furniture names whose text is to be dropped.

    Those that hold most of the page's content are only its wrappers. Content
    is the text of the article elements, or all dense text where more
    of that stands in the open than in article elements.
    """
    found: dict[str, Counter[int]] = {"article": Counter(), "all": Counter()}
    total: Counter[str] = Counter()
    high = dense([sum(len(text) for text, _ in block.pieces) for block in page.blocks], [block.tags for block in page.blocks])
    for block, is_high in zip(page.blocks, high):
        for text, mark in block.pieces:
            for kind in ["article"] * block.in_article + ["all"] * is_high:
                total[kind] += len(text)
                found[kind][mark] += len(text)
            if is_high and not block.in_article and not mark:
                total["open"] += len(text)
    kind = "article" if total["article"] > total["open"] else "all"
    for mark in reversed(page.marks):  # inner marks come later
        found[kind][page.marks[mark]] += found[kind][mark]
    dropped: set[int] = set()
    for mark, outer in page.marks.items():
        if outer in dropped or 2 * found[kind][mark] <= total[kind]:
            dropped.add(mark)
    return dropped


def content_region(page: _Blocks, elements: list[int]) -> int:
    """The innermost article around all of ``elements``, or else the innermost element; 0 is the page."""
    region, last = min(elements), max(elements)
    while region and page.last[region] < last:
        region = page.parent[region]
    article = region
    while article and article not in page.articles:
        article = page.parent[article]
    return article or region


def main_text(html: str | None) -> str:
    """The page's article: its blocks in order, joined by an empty line.

    Each block is a line with a text-to-tag ratio. The smoothed ratios fall
    into two clusters, and the lines of the higher one are the content. The
    smallest element that holds all of them, or the article around it, is the
    region whose blocks are returned, short ones included, with the headings
    and paragraphs right before it and the paragraphs right after it.
    Menus, adverts, forms and the like never count, but a form or a name such
    as "has-sidebar" around most of the content is only its wrapper. Scripts,
    drawings and buttons inside a paragraph leave it whole. A page
    without text gives an empty string.
    """
    page = _Blocks()
    page.feed(html or "")
    page.close()
    if not page.blocks:
        return ""
    dropped = furniture(page) if page.marks else set()
    cleaned = [(SPACE.sub(" ", "".join(text for text, mark in block.pieces if mark not in dropped)).strip(), block) for block in page.blocks]
    texts, blocks = [text for text, _ in cleaned if text], [block for text, block in cleaned if text]
    if not blocks:
        return ""
    high = dense([len(text) for text in texts], [block.tags for block in blocks])
    region = content_region(page, [block.element for block, is_high in zip(blocks, high) if is_high])
    inside = [k for k, block in enumerate(blocks) if not region or region <= block.element <= page.last[region]]
    first, last = inside[0], inside[-1] + 1
    while first and (blocks[first - 1].in_heading or blocks[first - 1].in_paragraph):
        first -= 1
    while last < len(blocks) and blocks[last].in_paragraph:
        last += 1
    return "\n\n".join(texts[first:last])


def main_text_of(html: str) -> Column:
    """``main_text`` of every row of the column named ``html``."""
    return F.pandas_udf(_main_texts, "string")(html)


def _main_texts(pages: pd.Series) -> pd.Series:
    return pd.Series([main_text(p) for p in pages], dtype=object)
