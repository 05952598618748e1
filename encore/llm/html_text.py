"""Main text of web pages from flat blocks of text and a small decision tree.

A page is read once, tag by tag, into blocks of text. What decides about a block is how many
words it has, how many of them are links, the same of the blocks before and after it, and
whether an enclosing element announces an article or something beside one. Forms and names such
as ``sidebar`` also occur on elements around a whole page, so for them it counts how much of the
text lies outside. The tree is trained on the labelled blocks in ``page_blocks.csv``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from html import unescape
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from encore.llm.shared import added, table
from encore.llm.text import append_columns, sliced

#: Elements whose content is never text of the page.
_SKIPPED = "script|style|noscript|template|textarea|title|svg|math|iframe|object|select|button|canvas|audio|video"
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?:svg|math)(?=[\s/])(?:[^>"']++|"[^"]*"|'[^']*')*+(?<=/)>"""
    rf"|<(?P<skipped>{_SKIPPED})(?=[\s/>])[^>]*>.*?(?:</(?P=skipped)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>"']++|"[^"]*"|'[^']*')*+)>|<[/!?a-z][^>]*(?:>|\Z)""",
    re.S | re.I,
)
_LINK = re.compile(r"""(?:^|[\s"'/])href\s*=""", re.I)
_NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""\shidden(?=[\s=/]|$)|style\s*=\s*["'][^"']*display\s*:\s*none""", re.I)
#: Words of a name such as ``side-bar`` or ``SIDEBAR``, and the parts of one such as ``adBanner``.
_WORD = re.compile(r"[a-z]+", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

#: Elements that begin and end blocks; the text of others runs on.
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_BESIDE = frozenset("aside dialog footer header menu nav".split())
#: Words in names of elements that hold an article, or often something beside one.
_ARTICLE_NAMES = frozenset("article entry main post story".split())
_BESIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies copyright disclaimer disqus footer login masthead menu modal nav navbar navigation newsletter"
    " notice notices pager pagination popup promo promotion promotions recommended related replies reply search share sharing"
    " sidebar signup social sponsor sponsored subscribe subscription toolbar widget widgets".split()
)
#: Words outside links that make a block in no article count as text of the page, unlike a slogan or a copyright line.
_PARAGRAPH = 10


@dataclass
class Node:
    """A question about one feature, or an answer."""

    main: float
    feature: int = -1
    most: float = 0.0
    low: Node | None = None
    high: Node | None = None

    def ask(self, blocks: np.ndarray) -> np.ndarray:
        """Share of article blocks in the leaf that each row of features falls into."""
        if self.low is None or self.high is None:
            return np.full(len(blocks), self.main)
        return np.where(blocks[:, self.feature] <= self.most, self.low.ask(blocks), self.high.ask(blocks))


def grow(blocks: np.ndarray, main: np.ndarray, depth: int = 6, least: int = 2) -> Node:
    """A tree that splits at the lowest Gini impurity, down to leaves of ``least`` rows."""
    node, best = Node(float(main.mean())), len(main) * main.mean() * (1 - main.mean()) - 1e-9
    split: tuple[int, float] | None = None
    for feature in range(blocks.shape[1]) if depth else ():
        values = np.unique(blocks[:, feature])
        for most in (values[1:] + values[:-1]) / 2:
            low = blocks[:, feature] <= most
            parts = main[low], main[~low]
            impurity = sum(len(p) * p.mean() * (1 - p.mean()) for p in parts)
            if min(map(len, parts)) >= least and impurity < best:
                best, split = impurity, (feature, float(most))
    if split:
        node.feature, node.most = split
        low = blocks[:, node.feature] <= node.most
        node.low, node.high = grow(blocks[low], main[low], depth - 1, least), grow(blocks[~low], main[~low], depth - 1, least)
    return node


@cache
def block_tree() -> Node:
    """The tree trained on the labelled blocks of this package."""
    rows = np.loadtxt(Path(__file__).with_name("page_blocks.csv"), delimiter=",", skiprows=1)
    return grow(rows[:, :-1], rows[:, -1])


def _place(tag: str, rest: str, outer: int) -> tuple[int, bool]:
    """Where an element's text stands, and whether the element may be a wrapper of something beside an article.

    2 is within an article, 1 within an element that holds one and maybe menus, -1 beside one, 0 if nothing tells.
    """
    if outer < 0 or tag in _BESIDE and not (tag == "header" and outer > 0):
        return -1, False
    place = 2 if tag == "article" else max(outer, 1) if tag == "main" else outer
    if rest and tag not in ("html", "body"):
        if _HIDDEN.search(rest):
            return -1, False
        names = {w.lower() for value in _NAMES.findall(rest) for w in _WORD.findall(value) + _PART.findall(value)}
        # The names of an article may include its topics.
        if names & _BESIDE_NAMES and tag != "main" and not (tag == "article" and names & _ARTICLE_NAMES):
            return place, True
        if names & _ARTICLE_NAMES:
            place = max(place, 1)
    return place, tag == "form"


@dataclass
class Wrapper:
    """A form, or an element named like something beside an article; the first one stands for the page."""

    outer: int = 0
    late: bool = False  #: begins after an article
    own: int = 0  #: words of its text, without that of wrappers in it
    inside: int = 0
    outside: int = 0  #: words of text in the wrappers around it


def page_blocks(html: str) -> tuple[list[str], list[tuple[float, int, float]]]:
    """Text of each block of a page, and its place, words and share of words in links.

    The place is that of :func:`_place`; in a wrapper it is minus the share of the page's text that
    lies outside.
    """
    texts: list[str] = []
    facts: list[tuple[int, int, float, int]] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0
    opened: list[tuple[str, int, int]] = [("", 0, 0)]
    still_open: Counter[str] = Counter()
    wrappers = [Wrapper()]
    article = False

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            words = text.count(" ") + 1
            _, place, wrapper = opened[-1]
            texts.append(text)
            facts.append((place, words, min(1.0, linked / words), wrapper))
            if place > 0 or place == 0 and words - linked >= _PARAGRAPH:
                wrappers[wrapper].own += max(0, words - linked)
        parts.clear()
        linked = 0

    for found in _MARKUP.finditer(html):
        if found.start() > at:
            parts.append(html[at : found.start()])
            linked += len(parts[-1].split()) if in_link else 0
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag == "a":
            in_link = not found["end"] and bool(_LINK.search(found["rest"]))
        elif tag == "br":
            parts.append(" ")
        elif tag in _BLOCKS:
            close()
            if not found["end"]:
                if opened[-1][0] == "p" or tag == "li" == opened[-1][0]:
                    still_open[opened.pop()[0]] -= 1
                if tag != "hr":
                    _, outer, wrapper = opened[-1]
                    place, named = _place(tag, found["rest"], outer)
                    if named:
                        wrappers.append(Wrapper(wrapper, article))
                        wrapper = len(wrappers) - 1
                    elif place > 0 and (tag == "main" or tag == "article" and not wrappers[wrapper].late):
                        wrapper = 0  # unlike comments after an article, it is one itself, whatever it is wrapped in
                    article |= tag == "article" and place > 0
                    opened.append((tag, place, wrapper))
                    still_open[tag] += 1
            elif still_open[tag]:
                article |= tag == "main"
                left = still_open[tag]
                while still_open[tag] == left:
                    still_open[opened.pop()[0]] -= 1
    parts.append(html[at:])
    close()
    for one in wrappers[1:]:
        one.outside = wrappers[one.outer].outside + wrappers[one.outer].own
    for one in reversed(wrappers[1:]):
        one.inside += one.own
        wrappers[one.outer].inside += one.inside
    outside = [one.outside / max(1, one.outside + one.inside) for one in wrappers]
    return texts, [(place if place < 0 else -outside[wrapper] or place, words, links) for place, words, links, wrapper in facts]


def main_texts(pages: list[str | None]) -> list[str]:
    """Main text of each page, its blocks joined by one space."""
    found = [page_blocks(html or "") for html in pages]
    features: list[np.ndarray] = []
    for _, facts in found:
        own = np.array(facts, float).reshape(-1, 3)
        around = np.pad(own[:, 1:], ((1, 1), (0, 0)))
        features.append(np.hstack([own, around[:-2], around[2:]]))
    main = block_tree().ask(np.concatenate(features)) >= 0.5 if found else np.zeros(0, bool)
    out, at = [], 0
    for texts, _ in found:
        out.append(" ".join(text for text, keep in zip(texts, main[at:], strict=False) if keep))
        at += len(texts)
    return out


def extract_text(pages: DataFrame) -> DataFrame:
    """Each row of ``pages`` with ``text``, the main text of its ``html``, and ``n_chars``.

    A null or empty page, or one without an article, gives an empty text. Unclosed and stray
    tags are read as browsers do where that matters; text outside any element counts as a block.
    Links in an ``<article>`` are text like any other. Elsewhere one that stands next to other links
    counts as part of a menu.
    Columns that bear a name of the result are replaced, others stay.
    """
    pages = pages.drop("text", "n_chars")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "html"):
            texts = main_texts(batch.column("html").to_pylist())
            yield append_columns(batch, ["text", "n_chars"], [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())])

    return pages.mapInArrow(extract, added(pages, "text string, n_chars long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")
