"""Main text of web pages.

A streaming parse turns a page into lines, one per block element, each with
its text, the number of tags in it and the element it lies in. Boilerplate
elements (navigation, footers, asides, forms, adverts, notices, comments and
the like) are left out, unless they hold the page's content. The text-to-tag ratio of the lines is smoothed with a
Gaussian, and the lines above a threshold form clusters. The smallest part of
the page around all clusters is the content region. All of its lines are kept,
short ones included; outside it only lines of mere links are left out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import read_table

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong "
             "sub sup time tt u var wbr br".split())
# Elements whose text is never part of an article.
BOILERPLATE = set("head nav footer aside script style noscript template iframe object svg canvas button select option "
                  "textarea dialog menu audio video".split())
# Elements that a page can state as its content.
REGIONS = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that an opening tag of the same group closes.
IMPLIED = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}}
# Whole names in class, id or role that mark boilerplate of any element, without case and trailing numbers.
MARKS = set("ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent notice notices "
            "alert popup modal newsletter subscribe signup sidebar side-bar aside widget nav navbar navigation menu breadcrumb "
            "breadcrumbs footer masthead site-header page-header comment comments disqus replies respond related share sharing "
            "social pagination skip-link complementary contentinfo "
            "ad-banner ad-box ad-container ad-slot ad-unit ad-wrapper google-ad google-ads cookie-banner cookie-bar cookie-consent "
            "cookie-notice comment-body comment-form comment-list comments-area comments-section disqus-thread post-comments "
            "main-menu main-nav main-navigation nav-bar nav-links nav-menu site-nav site-navigation site-footer page-footer "
            "newsletter-form newsletter-signup related-articles related-posts related-links share-buttons share-links social-icons "
            "social-links social-media social-share sidebar-left sidebar-right left-sidebar right-sidebar widget-area".split())
NUMBER = re.compile(r"-?\d+$")
SPREAD = 1.0


def is_marked(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether an element is a form or has a name that marks boilerplate."""
    return tag == "form" or tag not in ("html", "body") and any(
        NUMBER.sub("", name.replace("_", "-")) in MARKS
        for k, v in attrs if v and k in ("class", "id", "role") for name in v.lower().split())


class Lines(HTMLParser):
    """Collects (pieces, tags) per block of a page; each piece of text comes with the node it lies in.

    Nodes are the elements other than plain inline ones, in page order, so a
    node's parent has a smaller number; node 0 is the page itself. Text of
    marked elements is collected too, as only the whole page shows what they hold.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[list[tuple[str, int]], int]] = []
        self.open: list[tuple[str, bool, int]] = []  # tag, hidden, node
        self.parts: list[tuple[str, int]] = []
        self.tags = 0
        self.names = [""]
        self.parents = [0]
        self.regions = [0]  # the innermost article or main around each node, else 0
        self.kinds = [0]  # 2 in headings, else 1 in links
        self.marked = [False]

    def end_line(self) -> None:
        if any(not text.isspace() for text, _ in self.parts):
            self.lines.append((self.parts, self.tags))
        self.parts = []
        self.tags = 0

    def pop(self, depth: int) -> None:
        if any(tag not in INLINE for tag, _, _ in self.open[depth:]):
            self.end_line()
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            if tag == "hr":
                self.end_line()
            return
        if tag not in INLINE:
            self.end_line()
            for depth in range(len(self.open) - 1, -1, -1):
                if self.open[depth][0] in IMPLIED.get(tag, {"p"}):
                    self.pop(depth)
                    break
                if self.open[depth][0] not in INLINE and self.open[depth][0] != "p":
                    break
        _, hidden, node = self.open[-1] if self.open else ("", False, 0)
        marked = is_marked(tag, attrs)
        hidden = (hidden or tag in BOILERPLATE or tag == "header" and not self.regions[node]
                  or any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs))
        if tag not in INLINE or tag == "a" or marked:
            self.names.append(tag)
            self.parents.append(node)
            self.marked.append(marked)
            self.regions.append(len(self.parents) - 1 if tag in REGIONS else self.regions[node])
            self.kinds.append(max(self.kinds[node], 2 if tag in HEADINGS else int(tag == "a")))
            node = len(self.parents) - 1
        self.open.append((tag, hidden, node))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                self.pop(depth)
                return

    def handle_data(self, data: str) -> None:
        _, hidden, node = self.open[-1] if self.open else ("", False, 0)
        if not hidden:
            self.parts.append((data, node))


def smoothed_ratios(lines: list[tuple[str, int, int]]) -> np.ndarray:
    """Characters per tag of each line, smoothed over neighbouring lines."""
    ratios = np.array([len(text) / max(1, tags) for text, tags, _ in lines])
    reach = np.arange(-3, 4)
    kernel = np.exp(-reach**2 / (2 * SPREAD**2))
    return np.convolve(np.pad(ratios, 3, mode="edge"), kernel / kernel.sum(), mode="valid")


def clustered(lines: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """The lines with a high text-to-tag ratio."""
    ratios = smoothed_ratios(lines)
    least = min(ratios.std(), ratios.mean())
    return [line for line, ratio in zip(lines, ratios) if ratio >= least]


def joined(pieces: list[tuple[str, int]]) -> str:
    """The text of a line, with single spaces."""
    return " ".join("".join(text for text, _ in pieces).split())


def unmarked(page: Lines, opened: set[int]) -> list[bool]:
    """For each node whether no mark hides it; marks of ``opened`` nodes, articles and mains do not count."""
    shown = [True]
    for node in range(1, len(page.parents)):
        shown.append(shown[page.parents[node]]
                     and (not page.marked[node] or page.names[node] in REGIONS or node in opened))
    return shown


def shown_nodes(page: Lines, lines: list[tuple[str, int, int]]) -> tuple[list[bool], bool]:
    """For each node whether its text is kept, and whether the page states its content.

    A mark never hides an element around the largest text cluster, nor one
    around the page's only articles; an article that is itself marked, such as
    a comment, is not the page's. Articles found only inside marked elements do
    not speak for the page if most text lies elsewhere.
    """
    shown = unmarked(page, set())
    regions = {page.regions[node] for _, _, node in lines} - {0}
    if all(shown[node] for _, _, node in lines):
        return shown, bool(regions)
    holders = [0]  # the innermost article or main, else div, section, cell or marked element around each node
    for node in range(1, len(page.parents)):
        own = page.names[node] in REGIONS or not page.regions[node] and (
            page.marked[node] or page.names[node] in ("div", "section", "td"))
        holders.append(node if own else holders[page.parents[node]])
    sizes = Counter()
    for text, _, node in clustered(lines):
        sizes[holders[node]] += len(text)
    largest = max(sizes, key=lambda node: (not (page.regions[node] and page.marked[node]), sizes[node]))
    anchors = {largest}
    for name in REGIONS:
        own = {node for node in regions if page.names[node] == name and not page.marked[node]}
        anchors |= own if not any(shown[node] for node in own) else set()
    opened = set()
    for node in anchors:
        while node and node not in opened:
            opened.add(node)
            node = page.parents[node]
    return unmarked(page, opened), bool(page.regions[largest]) or any(shown[node] for node in regions)


def content_region(page: Lines, lines: list[tuple[str, int, int]]) -> list[bool]:
    """For each node whether it lies in the smallest part of the page that holds all clustered lines.

    A table, list or section is never split: the region is a ``div`` or the page.
    """
    below = [0] * len(page.parents)
    dense = clustered(lines)
    for _, _, node in dense:
        below[node] += 1
    for node in range(len(below) - 1, 0, -1):
        below[page.parents[node]] += below[node]
    top = max(node for node, count in enumerate(below) if count == len(dense))
    while top and page.names[top] != "div":
        top = page.parents[top]
    inside = [top == 0]
    for node in range(1, len(below)):
        inside.append(node == top or inside[page.parents[node]])
    return inside


def extract_text(html: str | None) -> str:
    """The main text of a page: its blocks in page order, joined by newlines; empty for a page without text.

    White space inside a block becomes one space. If the page states its
    content with ``article`` or ``main``, all of those and nothing else are
    kept. Of other pages everything but boilerplate is kept; lines that are
    only links count as navigation outside the content region.
    """
    page = Lines()
    page.feed(html or "")
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    shown, states = shown_nodes(page, [(joined(pieces), tags, pieces[0][1]) for pieces, tags in page.lines])
    kept = [([piece for piece in pieces if shown[piece[1]]], tags) for pieces, tags in page.lines]
    kept = [(pieces, (text, tags, pieces[0][1])) for pieces, tags in kept if (text := joined(pieces))]
    stated = [text for _, (text, _, node) in kept if page.regions[node]]
    if states and stated or not kept:
        return "\n".join(stated)
    inside = content_region(page, [line for _, line in kept])
    return "\n".join(text for pieces, (text, _, node) in kept
                     if inside[node] or any(page.kinds[n] != 1 and not piece.isspace() for piece, n in pieces))


def main_text(html: Column) -> Column:
    """A column with the main text of pages; null pages give an empty text."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([extract_text(p) for p in pages], dtype=object)

    return extract(html)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))
