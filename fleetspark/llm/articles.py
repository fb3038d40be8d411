"""Main text of web pages by tree scoring.

Each paragraph earns points for its length and its commas and passes them up to the
elements around it, halved at every level and discounted by the share of its text that is
link text.  The best container is kept, with those of its siblings that score well too, what
stands between them and the heading above.  An article or main element around the best
container takes its place, so that headings and short sections beside it stay.

Defined cases: null html, or a page without text, gives an empty text; unclosed and stray
tags are tolerated; repeated pages are extracted each on their own.
"""

from __future__ import annotations

import html
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.session import ship_package

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
                     r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
                     re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"\bhidden\b|display\s*:\s*none", re.IGNORECASE)

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
CHROME = set("head title nav footer aside form button select iframe object menu dialog".split())
# Words in class, id or role that mark page furniture.
FURNITURE = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies "
                "consent disqus footer header masthead menu nav navbar navigation newsletter notice popup promo "
                "related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_CLOSES_P = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol "
                "p pre section table ul".split())


class Node:
    __slots__ = ("tag", "up", "skip", "score", "link")

    def __init__(self, tag: str, up: Node | None, skip: bool, link: bool):
        self.tag, self.up, self.skip, self.link, self.score = tag, up, skip, link, 0.0


def _is_furniture(tag: str, attributes: str, up: Node) -> bool:
    if tag in CHROME or (tag == "header" and up.tag not in ("article", "main", "section")):
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    names = " ".join("".join(m) for m in _NAMES.findall(attributes)).lower()
    return bool(FURNITURE.intersection(re.split(r"[^a-z]+", names)) or _HIDDEN.search(attributes))


def _blocks(page: str) -> list[tuple[Node, str, float]]:
    """Text blocks in page order: the element that holds each, its text and its link share."""
    root = Node("", None, False, False)
    node, out = root, []
    parts: list[tuple[str, bool]] = []

    def close_block() -> None:
        holder = node
        while holder.tag in INLINE and holder.up:
            holder = holder.up
        text = " ".join(html.unescape("".join(p for p, _ in parts)).split())
        if text:
            linked = sum(len(p) for p, link in parts if link)
            out.append((holder, text, min(1.0, linked / sum(len(p) for p, _ in parts))))
        parts.clear()

    at = 0
    for m in _MARKUP.finditer(page):
        if m.start() > at and not node.skip:
            parts.append((page[at:m.start()], node.link))
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            close_block()
        elif tag == "br":
            parts.append((" ", node.link))
        if m[2]:
            found = node
            while found.up and found.tag != tag:
                if tag in INLINE and found.tag not in INLINE:
                    break
                found = found.up
            if found.up and found.tag == tag:
                node = found.up
        elif tag not in VOID:
            if tag in _CLOSES_P or tag in ("li", "td", "th", "tr", "dt", "dd"):
                ends = "p" if tag in _CLOSES_P else tag
                found = node
                while found.up and (found.tag in INLINE or found.tag == "p") and found.tag != ends:
                    found = found.up
                if found.tag == ends and found.up:
                    node = found.up
            node = Node(tag, node, node.skip or _is_furniture(tag, m[4], node), node.link or tag == "a")
    if not node.skip:
        parts.append((page[at:], node.link))
    close_block()
    return out


def _outermost(node: Node | None, tag: str) -> Node | None:
    found = None
    while node:
        found, node = node if node.tag == tag else found, node.up
    return found


def _is_inside(node: Node | None, top: Node | None) -> bool:
    while node and node is not top:
        node = node.up
    return node is not None


def main_text(page: str | None) -> str:
    """The article's blocks, joined by line feeds."""
    blocks = _blocks(page or "")
    containers: list[Node] = []
    for holder, text, linked in blocks:
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked)
        up = holder.up if holder.tag in HEADINGS or holder.tag in ("p", "li", "pre", "td") else holder
        while up and points > 0.01:
            up.score += points
            containers.append(up)
            up, points = up.up, points / 2
    if not containers:
        return ""
    best = max(containers, key=lambda n: n.score)
    best = _outermost(best, "article") or _outermost(best, "main") or best
    while best.up and best.tag in ("p", "li", "ul", "ol", "dl", "table", "tbody", "tr", "td", "blockquote", "section"):
        best = best.up
    kept = []
    for i, (holder, text, linked) in enumerate(blocks):
        node = holder
        while node and node is not best and node.up is not best.up:
            node = node.up
        if node is best or (node and best.up and (node.score >= max(best.score / 5, 3)
                                                  or (node.tag == "p" and linked < 0.25 and len(text) > 80))):
            kept.append(i)
    first, chosen = kept[0], set(kept)
    above = first
    while above and blocks[above - 1][0].tag not in HEADINGS and _is_inside(blocks[above - 1][0], best.up):
        above -= 1
    while above and blocks[above - 1][0].tag in HEADINGS and _is_inside(blocks[above - 1][0], best.up):
        above, first = above - 1, above - 1
    return "\n".join(text for i, (_, text, linked) in enumerate(blocks)
                     if i in chosen or (first <= i < kept[-1] and linked < 0.5))


def extract(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of the column ``html``."""
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page) for page in batch], dtype=object)

    return pages.withColumn("text", run("html"))


def page_articles_at(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = spark.read.parquet(os.path.join(root, "pages.parquet")).select("page_id", "url", "html")
    return extract(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
