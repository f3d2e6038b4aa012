"""The main text of web pages, without what surrounds it.

A page is cut into blocks of text.  What is known of a block (the elements it
lies in, their class names, its length and links) makes it dear to call it
boilerplate or dear to call it content.  Neighbouring blocks are dear to tell
apart, the more so the closer they are in the document's tree.  The cheapest
labelling is a minimum cut of the graph with these costs as capacities.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidewater.llm.common import read_table

#: Elements that don't interrupt a line of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q "
             "s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text of the page.
UNSEEN = set("audio button canvas datalist head iframe math noscript object option script select "
             "style svg template textarea title video".split())
#: Elements, roles and words in class names or ids that mark text around the article.
AROUND = set("aside footer nav".split())
AROUND_ROLES = set("alert banner complementary contentinfo dialog menu navigation search".split())
AROUND_WORDS = set(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs "
    "comment comments consent cookie cookies copyright disclaimer discussion disqus footer form "
    "gdpr header legal login masthead menu modal nav navbar navigation newsletter notice notices "
    "overlay pager pagination popup promo promotion recommended related replies reply respond "
    "search share sharing sidebar signup social sponsor sponsored subscribe subscription tags "
    "toolbar topbar widget widgets".split())
#: Of these, the ones whose entries may be articles of their own.
ENTRY_WORDS = set("comment comments discussion recommended related replies reply".split())
#: The same for the article itself.
ARTICLE = {"article", "main"}
ARTICLE_WORDS = set("article body content entry main post prose story text".split())
#: An element that opens closes an open one of these kinds, as end tags may be left out.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_ENDS_PARAGRAPH = set("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 "
                      "h4 h5 h6 header hr main nav ol p pre section table ul".split())
_LISTS = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"},
          "th": {"table"}}

#: What it costs to mislabel a block, by where it lies; text counts on top.
IN_ARTICLE, NEAR_ARTICLE, AROUND_ARTICLE, ELSEWHERE = 3.0, 1.5, -6.0, -2.0
#: What it costs to tell neighbours apart, if they are in the same element.
SMOOTHNESS = 2.0


@dataclass
class Element:
    tag: str
    parent: int
    depth: int
    around: bool = False  # marked as text around the article
    by_name: bool = False  # only by its class, id or kind, which may mean a wrapper
    entries: bool = False  # may hold articles that aren't the page's
    article: bool = False
    named_article: bool = False
    holds: frozenset = frozenset()  # which of article, main and h1 lie inside


@dataclass
class Block:
    text: str
    element: int
    linked: int  # letters in links
    distance: int  # steps in the tree from the block before


class _Reader(HTMLParser):
    """Cuts a page into blocks of text and remembers the elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", 0, 0)]
        self.blocks: list[Block] = []
        self.open = [0]
        self.counts: dict[str, int] = {}
        self.unseen = self.links = 0
        self.parts: list[str] = []
        self.linked = 0
        self.lowest = 0  # depth of the last common element since the last block
        self.last_depth = 0

    def _flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            element = next(e for e in reversed(self.open)
                           if self.elements[e].tag not in INLINE or self.elements[e].around)
            depth = self.elements[element].depth
            low = min(self.lowest, depth)
            self.blocks.append(Block(text, element, self.linked, self.last_depth + depth - 2 * low))
            self.lowest = self.last_depth = depth
        self.parts, self.linked = [], 0

    def _breaks(self, element: Element) -> bool:
        return element.tag not in INLINE or element.around

    def _pop(self) -> None:
        element = self.elements[self.open[-1]]
        if self._breaks(element):
            self._flush()
            self.lowest = min(self.lowest, element.depth - 1)
        self.open.pop()
        self.counts[element.tag] -= 1
        self.links -= element.tag == "a"
        self.unseen -= element.tag in UNSEEN or element.tag == "#hidden"

    def _close(self, tags: set[str], until: set[str]) -> None:
        """Close the innermost open element of these kinds, if inside no other list."""
        if any(self.counts.get(t) for t in tags):
            for place in range(len(self.open) - 1, 0, -1):
                tag = self.elements[self.open[place]].tag
                if tag in tags:
                    while len(self.open) > place:
                        self._pop()
                    return self._close(tags, until)
                if tag in until:
                    return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag in _ENDS_PARAGRAPH:
            self._close({"p"}, {"table", "button"})
        if tag in _LISTS:
            self._close(CLOSES[tag], _LISTS[tag])
        if tag in VOID:
            if tag not in INLINE and tag != "br":
                self._flush()
            return
        given = {k: v or "" for k, v in attrs}
        hidden = ("hidden" in given or given.get("aria-hidden") == "true"
                  or "display:none" in given.get("style", "").replace(" ", "").lower())
        parent = self.open[-1]
        element = Element("#hidden" if hidden else tag, parent, self.elements[parent].depth + 1)
        role = given.get("role", "").lower()
        words = set() if tag in ("html", "body") else set(
            re.findall("[a-z]+", f"{given.get('class', '')} {given.get('id', '')}".lower()))
        element.around = tag in AROUND or role in AROUND_ROLES
        if not element.around and (tag in ("form", "header") or words & AROUND_WORDS):
            element.around = element.by_name = True
            element.entries = bool(words & ENTRY_WORDS)
        element.article = (tag in ARTICLE or role in ARTICLE) and not element.around
        element.named_article = bool(words & ARTICLE_WORDS) and tag not in INLINE
        if self._breaks(element):
            self._flush()
        kind = ("h1" if tag == "h1" else "article" if "article" in (tag, role) else "main")
        if tag == "h1" or element.article:
            # Its wrappers aren't around the article, whatever they are called.
            while parent and kind not in self.elements[parent].holds:
                self.elements[parent].holds |= {kind}
                parent = self.elements[parent].parent
        self.elements.append(element)
        self.open.append(len(self.elements) - 1)
        self.counts[element.tag] = self.counts.get(element.tag, 0) + 1
        self.links += tag == "a"
        self.unseen += hidden or tag in UNSEEN

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if self.counts.get(tag) or self.counts.get("#hidden"):
            for place in range(len(self.open) - 1, 0, -1):
                name = self.elements[self.open[place]].tag
                if name == tag or (name == "#hidden" and not self.counts.get(tag)):
                    while len(self.open) > place:
                        self._pop()
                    return

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)  # HTML has no such sections

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.strip())

    def close(self) -> None:
        super().close()
        self._flush()


def read_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """A page's blocks of text, in order, and its elements."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    return reader.blocks, reader.elements


def block_costs(blocks: list[Block], elements: list[Element]) -> list[float]:
    """For each block, how much more likely it is content: above 0 what it costs
    to call it boilerplate, below 0 what it costs to call it content."""
    around, article, named = [False], [False], [False]
    for e in elements[1:]:
        if e.tag == "header":
            wrapper = article[e.parent]  # the article's own header
        else:
            wrapper = e.by_name and bool(e.holds - ({"article"} if e.entries else set()))
        around.append(around[e.parent] or (e.around and not wrapper))
        article.append(article[e.parent] or e.article)
        named.append(named[e.parent] or e.named_article)
    has_article = any(article[b.element] and not around[b.element] for b in blocks)
    costs = []
    for b in blocks:
        tag, words = elements[b.element].tag, b.text.count(" ") + 1
        links = min(b.linked / len(b.text), 1)
        text = min(words, 30) / 15 - 1 + (b.text[-1] in ".!?…。！？\"”»")
        text += 1.0 if tag in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "blockquote") else 0
        # A line that is nothing but a link is an entry of a menu, above all in a list.
        text -= (6.0 if tag in ("li", "td", "dd", "div") else 2.5) * (links > .9) + links
        if around[b.element]:
            place = AROUND_ARTICLE
        elif article[b.element]:
            place = IN_ARTICLE
        elif has_article:
            place = ELSEWHERE
        else:
            place = NEAR_ARTICLE if named[b.element] else 0.0
        costs.append((place + text) * (1 + math.log2(words)))
    return costs


def minimum_cut(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Label nodes so that the costs of labels and of cut edges are least.

    A node labelled false pays its cost if that is above 0, one labelled true if
    it is below.  An edge pays if its nodes differ.  Found as a maximum flow by
    shortest augmenting paths, level graph by level graph.
    """
    n = len(costs)
    source, sink = n, n + 1
    to: list[int] = []
    room: list[int] = []
    out: list[list[int]] = [[] for _ in range(n + 2)]

    def link(a: int, b: int, forth: float, back: float = 0) -> None:
        for x, y, c in ((a, b, forth), (b, a, back)):
            out[x].append(len(to))
            to.append(y)
            room.append(round(c * 1000))

    for i, c in enumerate(costs):
        link(source, i, c) if c > 0 else link(i, sink, -c)
    for a, b, c in edges:
        link(a, b, c, c)
    while True:
        level = [-1] * (n + 2)
        level[source] = 0
        reached = [source]
        for x in reached:
            for e in out[x]:
                if room[e] and level[to[e]] < 0:
                    level[to[e]] = level[x] + 1
                    reached.append(to[e])
        if level[sink] < 0:
            return [level[i] >= 0 for i in range(n)]
        tried = [0] * (n + 2)
        path: list[int] = []
        x = source
        while True:
            if x == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                full = next(i for i, e in enumerate(path) if not room[e])
                x = to[path[full] ^ 1]
                del path[full:]
            while tried[x] < len(out[x]):
                e = out[x][tried[x]]
                if room[e] and level[to[e]] == level[x] + 1:
                    break
                tried[x] += 1
            else:
                if x == source:
                    break
                x = to[path.pop() ^ 1]
                tried[x] += 1
                continue
            path.append(e)
            x = to[e]


def main_text(html: str | None) -> str:
    """The article of a page as one line of text; empty if there is none."""
    blocks, elements = read_blocks(html or "")
    costs = block_costs(blocks, elements)
    # Blocks that follow each other in one element and lean the same way are one node.
    node, totals, edges = [], [], []
    last_in: dict[int, int] = {}
    for i, b in enumerate(blocks):
        parent = elements[b.element].parent
        if i and parent == elements[blocks[i - 1].element].parent and (
                costs[i] > 0) == (costs[i - 1] > 0):
            totals[-1] += costs[i]
        else:
            totals.append(costs[i])
            if i:
                edges.append((len(totals) - 2, len(totals) - 1, SMOOTHNESS / (1 + b.distance / 2)))
            near = last_in.get(parent)
            if near is not None and near < len(totals) - 2:
                edges.append((near, len(totals) - 1, SMOOTHNESS / 4))
        node.append(len(totals) - 1)
        last_in[parent] = node[-1]
    content = minimum_cut(totals, edges)
    return " ".join(b.text for b, k in zip(blocks, node) if content[k])


@F.pandas_udf(StringType())
def main_texts(html: pd.Series) -> pd.Series:
    return html.map(main_text, na_action=None)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Each page's main text and its length in characters.

    Menus, headers, footers, sidebars, notices, adverts, forms and readers'
    comments are left out.  White space within a block becomes one space, blocks
    are joined by one.  A null or empty page has an empty text.  Pages are taken
    one by one, so repeated ones give repeated rows; null ids and URLs stay, and
    extra columns are dropped.
    """
    return pages.select("page_id", "url", main_texts("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def corpus_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main texts of a folder's pages."""
    return extract_main_text(read_table(spark, folder, "pages"))
