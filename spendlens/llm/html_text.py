"""Main text of web pages by a tree-structured graphical model.

Each element of a page is content or not. What it looks like (tag, class names,
length, share of link text) speaks for one or the other, and so does its
parent: potentials between parent and child are learned apart for inline elements,
blocks of text and containers. Messages passed from the leaves to the root and back give each
element's exact probability. The model is trained on labelled pages.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.frames import bound_batches
from spendlens.llm.labelled_pages import PAGES

INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style noscript template title svg iframe object select textarea button".split())
IN_HEAD = frozenset("head base basefont bgsound link meta noframes noscript script style template title".split())
# Hidden elements that may hold others of their kind.
NESTED = frozenset("noscript object svg template".split())
TAGS = ["article", "main", "section", "div", "p", "h1", "h2", "h3", "li", "ul", "ol", "table", "td", "pre", "blockquote", "nav",
        "header", "footer", "aside", "form", "a", "body", "label"]
# Blocks that hold text or lists of it, rather than a part of the page.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd pre blockquote figure figcaption table tbody thead tr td th caption".split())
FURNITURE = ["nav", "menu", "header", "footer", "sidebar", "aside", "ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "banner",
             "cookie", "cookies", "consent", "notice", "popup", "modal", "comment", "comments", "share", "social", "related", "promo",
             "subscribe", "newsletter", "login", "search", "breadcrumb", "breadcrumbs", "widget", "copyright"]
CONTENT = ["article", "content", "main", "post", "entry", "story", "text", "body"]
# An open element of the key ends where one of its values begins.
CLOSED_BY = {"li": {"li"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"},
             "option": {"option"}}
_SPACE = re.compile(r"\s+")
_NAME = re.compile(r"[a-z]+")


class Page(HTMLParser):
    """The elements of a page in page order, and its text in pieces."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.names, self.marks = ["#page"], [-1], [set()], [{}]
        self.open = [0]
        self.hidden: list[str] = []  # the open hidden element and what is open inside it
        self.pieces: list[tuple[int, int, str]] = []  # element, block number, text
        self.block = 0
        self.feed(html)
        self.close()

    def _end(self, depth: int) -> None:
        if any(self.tags[n] not in INLINE for n in self.open[depth:]):
            self.block += 1
        del self.open[depth:]

    def _shows(self, tag: str) -> bool:
        """Whether a start tag ends the hidden head: a page may leave out its end tag."""
        return self.hidden[0] == "head" and (tag == "body" or self.hidden[-1] == "head" and tag not in IN_HEAD)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.hidden and self._shows(tag):
            self.hidden = []
        if self.hidden:
            if tag not in VOID and (tag != self.hidden[0] or tag in NESTED):
                self.hidden.append(tag)
            return
        if tag in HIDDEN:
            self.hidden = [tag]
            return
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self.block += 1
            return
        for depth in range(len(self.open) - 1, 0, -1):
            tagged = self.tags[self.open[depth]]
            if tagged == "p" and tag not in INLINE or tag in CLOSED_BY.get(tagged, ()):
                self._end(depth)
                break
            if tagged not in INLINE and tagged != "p":
                break
        if tag not in INLINE:
            self.block += 1
        given = {k: v or "" for k, v in attrs}
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.names.append(set(_NAME.findall(" ".join(given.get(k, "") for k in ("class", "id", "role")).lower())))
        self.marks.append(given)
        self.open.append(len(self.tags) - 1)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        # Browsers ignore the slash except on elements that are empty anyway.
        if tag in VOID or tag not in HIDDEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in self.hidden:
            while self.hidden.pop() != tag:
                pass
            return
        # An element that was never closed ends with its parent.
        if self.hidden and any(self.tags[n] == tag for n in self.open):
            self.hidden = []
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] == tag:
                self._end(depth)
                break

    def handle_data(self, data: str) -> None:
        if self.hidden == ["head"] and data.strip():
            self.hidden = []
        if not self.hidden:
            self.pieces.append((self.open[-1], self.block, data))


KINDS = 3


def kind(tag: str) -> int:
    """0 for inline elements, 1 for blocks of text, 2 for containers."""
    return 0 if tag in INLINE else 1 if tag in TEXT_BLOCKS else 2


def looks(page: Page) -> np.ndarray:
    """One row of features per element."""
    size = len(page.tags)
    chars, linked = np.zeros(size), np.zeros(size)
    for at, _, text in page.pieces:
        chars[at] += len(text.strip())
    for n in range(size - 1, 0, -1):
        linked[n] = chars[n] if page.tags[n] == "a" else linked[n]
        chars[page.parents[n]] += chars[n]
        linked[page.parents[n]] += linked[n]
    own = np.zeros((size, 6))
    own[:, 0], own[:, 1] = np.log1p(chars) / 8, linked / np.maximum(chars, 1)
    own[:, 2], own[:, 3] = chars < 40, 1
    tags = np.zeros((size, len(TAGS)))
    for n, tag in enumerate(page.tags):
        if tag in TAGS:
            tags[n, TAGS.index(tag)] = 1
        own[n, 4] = bool(page.names[n] & _FURNITURE)
        own[n, 5] = bool(page.names[n] & _CONTENT)
    # A name or a link says something else about a paragraph than about a part of the page.
    sort = np.array([kind(tag) for tag in page.tags])
    return np.hstack([tags] + [own * (sort == k)[:, None] for k in range(KINDS)])


_FURNITURE, _CONTENT = frozenset(FURNITURE), frozenset(CONTENT)


def marginals(page: Page, x: np.ndarray, weights: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of content per element, and of each parent-child pair of states, by sum-product."""
    size = len(page.tags)
    own = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
    t = np.exp(edges).tolist()  # [kind][parent][child]
    kinds = [kind(tag) for tag in page.tags]
    below = [[1 - p, p] for p in own.tolist()]  # own evidence times messages from below
    up = [[1.0, 1.0] for _ in range(size)]
    for n in range(size - 1, 0, -1):
        k, (b0, b1), parent = t[kinds[n]], below[n], below[page.parents[n]]
        m0, m1 = k[0][0] * b0 + k[0][1] * b1, k[1][0] * b0 + k[1][1] * b1
        total = m0 + m1
        up[n] = [m0 / total, m1 / total]
        p0, p1 = parent[0] * up[n][0], parent[1] * up[n][1]
        total = p0 + p1
        parent[0], parent[1] = p0 / total, p1 / total
    belief, pairs = [list(below[0])], [[0.0] * 4]
    for n in range(1, size):
        k, parent, (b0, b1) = t[kinds[n]], belief[page.parents[n]], below[n]
        # What the parent believes without this child's own message.
        a0, a1 = parent[0] / max(up[n][0], 1e-12), parent[1] / max(up[n][1], 1e-12)
        joint = [a0 * k[0][0] * b0, a0 * k[0][1] * b1, a1 * k[1][0] * b0, a1 * k[1][1] * b1]
        total = sum(joint) or 1.0
        belief.append([(joint[0] + joint[2]) / total, (joint[1] + joint[3]) / total])
        pairs.append([value / total for value in joint])
    return np.array(belief)[:, 1], np.array(pairs).reshape(size, 2, 2)


def labels_of(page: Page) -> np.ndarray:
    """Labels of a training page: the marked element and what it holds, without the parts marked off."""
    y = np.zeros(len(page.tags), np.int64)
    for n in range(1, len(page.tags)):
        y[n] = 0 if "data-off" in page.marks[n] else 1 if "data-main" in page.marks[n] else y[page.parents[n]]
    return y


@cache
def train(pages: tuple[str, ...], steps: int = 150, rate: float = 0.1, ridge: float = 0.002) -> tuple[np.ndarray, np.ndarray]:
    """Weights of looks and ties that make the labels of the pages most likely, by steps of adaptive length."""
    known = []
    for html in pages:
        page = Page(html)
        y, kinds = labels_of(page), np.array([kind(tag) for tag in page.tags])
        seen = np.zeros((KINDS, 2, 2))
        np.add.at(seen, (kinds[1:], y[page.parents[1:]], y[1:]), 1)
        known.append((page, looks(page), y, kinds, seen))
    cut = known[0][1].shape[1]
    values = np.zeros(cut + KINDS * 4)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        slope = -ridge * values
        for page, x, y, kinds, seen in known:
            belief, pairs = marginals(page, x, values[:cut], values[cut:].reshape(KINDS, 2, 2))
            expected = np.zeros((KINDS, 2, 2))
            np.add.at(expected, kinds[1:], pairs[1:])
            slope += np.concatenate([x.T @ (y - belief), (seen - expected).ravel()]) / len(known)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values = values + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return values[:cut], values[cut:].reshape(KINDS, 2, 2)


def main_text(html: str | None, model: tuple[np.ndarray, np.ndarray]) -> str:
    """Blocks of content in page order, one per line; white space inside a block is one space."""
    if not html:
        return ""
    page = Page(html)
    content = marginals(page, looks(page), *model)[0] > 0.5
    blocks: dict[int, list[str]] = {}
    for at, block, text in page.pieces:
        if content[at]:
            blocks.setdefault(block, []).append(text)
    lines = (_SPACE.sub(" ", "".join(parts)).strip() for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extracted(html: Column, pages: Sequence[str] = PAGES) -> Column:
    """The main text of each whole page; null and empty pages have an empty one.

    `pages` are the labelled pages to train on; training takes about five
    seconds, once per program. Texts of any length are read whole; repeated
    rows get equal texts.
    """
    bound_batches(SparkSession.active())
    model = train(tuple(pages))

    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([main_text(t, model) for t in texts], dtype=object)

    return run(html)
