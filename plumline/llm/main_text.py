"""Main text of web pages by minimum-cut labelling of text blocks.

A page is cut into blocks at block-level tags.  A linear classifier gives each
block a score from its text, its links and the elements around it.  Scores
become capacities to the two terminals (content and boilerplate); smoothness
edges join blocks that follow each other, and more so those under one parent.
The minimum cut is the labelling of least total cost: a short line between two
paragraphs stays with them, and a lone sentence in a menu does not.

NULL, empty and text-free pages give empty text.  Markup that is never closed,
or closed twice, is read as far as it goes.  Repeated rows give equal results.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements without text of their own, and elements whose text is never shown.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
HIDDEN = {"button", "head", "iframe", "noscript", "object", "option", "script", "select", "style",
          "svg", "template", "textarea", "title"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em",
          "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span",
          "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
BOILERPLATE = {"aside", "dialog", "footer", "form", "menu", "nav"}
MAIN = {"article", "main"}
ROLES = {"alert", "banner", "complementary", "contentinfo", "dialog", "navigation", "search"}
# Words of class and id attributes that mark page furniture.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?|consent|cookies?|copyright|"
    r"disqus|footer|login|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promos?|"
    r"promotion|related|repl(?:y|ies)|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|"
    r"toolbar|widget)(?:$|[\s_-])", re.I)
# Weights of the block classifier (positive: content) and of the smoothness edges.  Only
# page furniture outweighs the four edges of a block: neighbours decide on short lines.
BIAS, IN_MAIN, IN_FURNITURE, PER_WORD, LINKED, SENTENCE = -1.5, 2.5, -10.0, 0.1, -3.0, 0.5
MOST_WORDS = 40
NEXT, SIBLING = 0.3, 1.5


class _Element:
    """An open element with what its text inherits from the elements around it."""

    __slots__ = ("tag", "number", "hidden", "furniture", "main", "linked")

    def __init__(self, tag: str, number: int, attrs: dict[str, str | None], parent: _Element | None):
        self.tag, self.number = tag, number
        up = parent or self
        self.main = tag in MAIN or (parent is not None and up.main)
        self.linked = tag == "a" or (parent is not None and up.linked)
        self.hidden = tag in HIDDEN or "hidden" in attrs or (parent is not None and up.hidden)
        named = f"{attrs.get('class') or ''} {attrs.get('id') or ''}"
        self.furniture = (parent is not None and up.furniture) or tag in BOILERPLATE or (
            tag == "header" and not self.main) or (attrs.get("role") or "").lower() in ROLES or (
            tag not in ("html", "body") and bool(FURNITURE.search(named)))


class PageBlocks(HTMLParser):
    """Collects a page's blocks: text, share of linked characters, element and its parent."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[_Element] = []
        self.blocks: list[tuple[str, float, _Element | None, int]] = []
        self.parts: list[str] = []
        self.linked = 0
        self.elements = 0

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                around = [e for e in self.open if e.tag not in INLINE]
                self.blocks.append((text, min(1.0, self.linked / len(text)),
                                    around[-1] if around else None,
                                    around[-2].number if len(around) > 1 else 0))
            self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag == "br":
                self.parts.append(" ")
        else:
            self.end_block()
            # A paragraph ends where the next block begins.
            for k in range(len(self.open) - 1, -1, -1):
                if self.open[k].tag == "p":
                    del self.open[k:]
                    break
                if self.open[k].tag not in INLINE:
                    break
        if tag not in VOID:
            self.elements += 1
            self.open.append(_Element(tag, self.elements, dict(attrs), self.open[-1] if self.open else None))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k].tag == tag:
                del self.open[k:]
                break
            if tag in INLINE and self.open[k].tag not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1].hidden:
            return
        self.parts.append(data)
        if self.open and self.open[-1].linked:
            self.linked += len(data)


def block_score(text: str, linked: float, element: _Element | None) -> float:
    """How much a block looks like content (above 0) or boilerplate (below 0)."""
    score = BIAS + PER_WORD * min(MOST_WORDS, text.count(" ") + 1) + LINKED * linked
    score += SENTENCE * (text[-1] in ".!?…\"'”»")
    if element is not None:
        score += IN_MAIN * element.main + IN_FURNITURE * element.furniture
    return score


def minimum_cut(scores: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Label each block as content (True) at the least total cost.

    A block pays its score for the wrong label, and an edge its capacity where
    it joins unlike labels.  Blocks whose score outweighs all their edges have
    the same label in every minimum; the rest is solved by maximum flow.
    """
    weight = [0.0] * len(scores)
    for (a, b), capacity in edges.items():
        weight[a] += capacity
        weight[b] += capacity
    open_ = {i for i, s in enumerate(scores) if abs(s) <= weight[i]}
    source, sink = -1, -2
    room: dict[int, dict[int, float]] = defaultdict(lambda: defaultdict(float))
    for i in open_:
        room[source][i] += max(scores[i], 0.0)
        room[i][sink] += max(-scores[i], 0.0)
    for (a, b), capacity in edges.items():
        for one, other in ((a, b), (b, a)):
            if one in open_ and other in open_:
                room[one][other] += capacity
            elif one in open_:
                if scores[other] > 0:
                    room[source][one] += capacity
                else:
                    room[one][sink] += capacity
    while True:
        came = {source: source}
        queue = deque([source])
        while queue and sink not in came:
            at = queue.popleft()
            for to, capacity in room[at].items():
                if capacity > 1e-9 and to not in came:
                    came[to] = at
                    queue.append(to)
        if sink not in came:
            return [i in came if i in open_ else s > 0 for i, s in enumerate(scores)]
        path, at = [], sink
        while at != source:
            path.append((came[at], at))
            at = came[at]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] += flow


def main_text(html: str | None) -> str:
    """The blocks of a page that the minimum cut labels as content, one per line."""
    page = PageBlocks()
    page.feed(html or "")
    page.close()
    page.end_block()
    edges: dict[tuple[int, int], float] = defaultdict(float)
    last_under: dict[int, int] = {}
    for i, (_, _, _, parent) in enumerate(page.blocks):
        if i:
            edges[i - 1, i] += NEXT
        if parent in last_under:
            edges[last_under[parent], i] += SIBLING
        last_under[parent] = i
    kept = minimum_cut([block_score(*b[:3]) for b in page.blocks], edges)
    return "\n".join(b[0] for b, keep in zip(page.blocks, kept) if keep)


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every page, with its length in code points."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                ["page_id", "url", "text"])

    rows = pages.select("page_id", "url", "html")
    schema = rows.withColumnRenamed("html", "text").schema
    return rows.mapInArrow(run, schema).withColumn("n_chars", F.length("text").cast("long"))
