"""Main text of web pages, told from boilerplate by a minimum cut.

A page is read as blocks of text in page order. What a block lies in, how long it
is and how much of it is links give a cost for calling it boilerplate or content;
these are its capacities to the two terminals. Blocks that follow one another, and
blocks with the same parent, are joined by smoothness edges. The minimum cut then
labels all blocks at once: a short paragraph stays with the article around it, a
long sentence in a menu goes with the menu.

An element that looks like boilerplate may be a wrapper of the whole page or of its
article, such as a page-wide form or ``<div class="has-sidebar">``. That shows only
when the page has been read, and then its looks do not count.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.ragged import text_slices

SLICE_BYTES = 8 << 20

#: Comments, drawings closed in their own tag, elements whose content is never read, tags, and a
#: tag the page breaks off in.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"""|<svg(?=[\s/])(?:[^>"']|"[^"]*"|'[^']*')*+(?<=/)>"""
    r"|<(script|style|title|textarea|noscript|template|iframe|svg|object|select)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"|<(/?)([a-z][a-z0-9:-]*)([^>]*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
WORD = re.compile(r"[a-z]+")

#: Elements that begin and end a block.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary "
    "table tbody tfoot thead tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose start ends one that is still open; other blocks end a paragraph.
SELF_CLOSING = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "option": ("option",)}
#: Elements that part words without ending a block.
SPACED_TAGS = frozenset(("br", "td", "th", "img"))

#: Evidence for content (positive) or boilerplate (negative) from an enclosing element.
TAG_EVIDENCE = {
    "article": 6.0, "main": 4.0, "nav": -20.0, "footer": -20.0, "aside": -20.0, "form": -20.0, "menu": -20.0,
    "button": -20.0, "dialog": -20.0, "header": -10.0, "head": -20.0, "address": -3.0,
}
#: The same from words in an element's class, id or role.
UNWANTED_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs byline comment comments complementary "
    "consent contentinfo cookie cookies disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation "
    "newsletter notice notices pager pagination popup promo promoted recommended related replies reply respond search "
    "share sharing sidebar signup social sponsor sponsored subscribe tags toolbar topbar widget".split()
)
WANTED_WORDS = frozenset("article articlebody content entry main post story text".split())
WORD_EVIDENCE = {True: 3.0, False: -20.0}

#: So many characters in an element that speaks for content show that what lies beside it is no wrapper.
MARKED_CHARS = 100
#: What speaks against an element is multiplied by the share of text beside it to this power: little
#: is left where it holds most of the text, nearly all where it is a small part.
WRAPPER_POWER = 2
#: What is a part of a page however much of the text it holds; only an article in it tells otherwise.
PART_TAGS = frozenset("nav footer aside menu button dialog header".split())
PART_WORDS = frozenset("consent cookie cookies gdpr modal popup".split())

#: Capacity between neighbours in page order, and between blocks of one parent.
NEIGHBOUR, SIBLING = 0.5, 1.5


def _evidence(tag: str, attributes: str, inside_article: bool) -> tuple[frozenset[str], float, float]:
    """Unwanted words of an element, evidence from it, and what that is if the element is a wrapper."""
    found = TAG_EVIDENCE.get(tag, 0.0)
    if tag == "header" and inside_article:
        # An article's own header holds its headline.
        found = 0.0
    as_wrapper = found if found > -10.0 else 0.0
    unwanted = frozenset()
    if attributes and tag not in ("html", "body"):
        words = set(WORD.findall(" ".join(NAMES.findall(attributes)).lower()))
        unwanted = UNWANTED_WORDS & words
        wanted = WORD_EVIDENCE[True] if words & WANTED_WORDS else 0.0
        found += WORD_EVIDENCE[False] if unwanted else wanted
        as_wrapper += wanted
    return unwanted, found, as_wrapper


class Element:
    """An element that begins a block, with the text in it that is no link."""

    __slots__ = ("tag", "parent", "unwanted", "evidence", "as_wrapper", "chars")

    def __init__(self, tag: str, parent: int, unwanted: frozenset[str], evidence: float, as_wrapper: float):
        self.tag, self.parent, self.unwanted = tag, parent, unwanted
        self.evidence, self.as_wrapper, self.chars = evidence, as_wrapper, 0

    @property
    def suspect(self) -> bool:
        """Whether the element looks like boilerplate."""
        return self.as_wrapper - self.evidence >= 10.0


def _own_chars(elements: list[Element]) -> list[int]:
    """Characters in each element that lie in no suspect element further in."""
    own = [e.chars for e in elements]
    for i in range(len(elements) - 1, 0, -1):
        if not elements[i].suspect:
            own[elements[i].parent] += own[i]
    return own


def clear_wrappers(elements: list[Element]) -> None:
    """Take back what speaks against elements that wrap the page or its article.

    The less text lies beside an element, the less its looks count. The first element is the page; every other one comes after its parent.
    """
    suspects = [i for i, e in enumerate(elements) if e.suspect]
    own = _own_chars(elements)
    # Text of the page's fixed parts, such as its footer, says nothing about what wraps the rest.
    fixed = [e.suspect and (e.tag in PART_TAGS or bool(e.unwanted & PART_WORDS)) for e in elements]
    total = [0 if part else e.chars for part, e in zip(fixed, elements)]
    around, marked = [0] * len(elements), set()
    for i, element in enumerate(elements):
        around[i] = i if element.suspect else around[element.parent]
        if element.as_wrapper > 0 and own[i] >= MARKED_CHARS:
            marked.add(around[i])
    for i in range(len(elements) - 1, 0, -1):
        if not fixed[i]:
            total[elements[i].parent] += total[i]
    for i in suspects:
        region = around[elements[i].parent]
        # With marked text beside it, an element is a part of the page however much it holds.
        if total[i] and not fixed[i] and region not in marked:
            beside = 1 - total[i] / total[region]
            elements[i].evidence = elements[i].as_wrapper + (elements[i].evidence - elements[i].as_wrapper) * beside**WRAPPER_POWER
    own = _own_chars(elements)
    # An article counts less the more boilerplate it seems to lie in, so that no comment or
    # teaser passes for the article of the page.
    depth, best, weight = [0] * len(elements), 0, float(own[0])
    for i, element in enumerate(elements):
        depth[i] = depth[element.parent] + element.suspect
        if depth[i] and element.tag in ("article", "main") and own[i] / (1 + depth[i]) > weight:
            best, weight = i, own[i] / (1 + depth[i])
    cleared = set()
    while best:
        if elements[best].suspect:
            cleared.add((elements[best].parent, elements[best].tag, elements[best].unwanted))
        best = elements[best].parent
    if cleared:
        # In a list of articles each has a wrapper of the same kind.
        for i in suspects:
            if (elements[i].parent, elements[i].tag, elements[i].unwanted) in cleared:
                elements[i].evidence = elements[i].as_wrapper


def read_blocks(html: str) -> list[tuple[str, float, int]]:
    """Blocks of a page in order: text, evidence for content, and number of the parent element."""
    # Text, evidence of its own, number of its element and of the parent that joins it to others.
    blocks: list[tuple[str, float, int, int]] = []
    elements = [Element("", 0, frozenset(), 0.0, 0.0)]
    # Open elements: tag, number, whether in an article.
    stack: list[tuple[str, int, bool]] = [("", 0, False)]
    parts: list[str] = []
    linked = links = at = 0

    def flush() -> None:
        nonlocal linked
        text = "".join(parts)
        parts.clear()
        text = " ".join((unescape(text) if "&" in text else text).split())
        if text:
            tag, number, _ = stack[-1]
            container = stack[-2][1] if tag in ("p", "li", "h1", "h2", "h3", "h4", "h5", "h6") else number
            words = text.count(" ") + 1
            own = min(3.0, words.bit_length() / 2) - 1.0 - 6.0 * min(1.0, linked / len(text))
            blocks.append((text, own, number, container))
            elements[number].chars += max(len(text) - linked, 0)
        linked = 0

    for match in MARKUP.finditer(html):
        if match.start() > at:
            parts.append(html[at : match.start()])
            if links:
                linked += match.start() - at
        at = match.end()
        closing, tag, attributes = (match[2], match[3], match[4]) if match[3] else (match[5], match[6], match[7])
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if closing else 1
            continue
        if tag in SPACED_TAGS:
            parts.append(" ")
        if tag not in BLOCK_TAGS and tag != "button":
            continue
        flush()
        links = 0
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
        elif tag not in VOID_TAGS:
            ends = SELF_CLOSING.get(tag, ("p",))
            if stack[-1][0] in ends:
                stack.pop()
            _, parent, inside = stack[-1]
            stack.append((tag, len(elements), inside or tag == "article"))
            elements.append(Element(tag, parent, *_evidence(tag, attributes, inside)))
    if at < len(html):
        parts.append(html[at:])
    flush()
    clear_wrappers(elements)
    around = [0.0] * len(elements)
    for i, element in enumerate(elements):
        around[i] = around[element.parent] + element.evidence
    return [(text, around[number] + own, container) for text, own, number, container in blocks]


def smoothness_edges(parents: list[int]) -> list[dict[int, float]]:
    """Capacities between each block and its neighbours in the page and under its parent."""
    edges: list[dict[int, float]] = [{} for _ in parents]
    last: dict[int, int] = {}
    for i, parent in enumerate(parents):
        for j, capacity in ((i - 1, NEIGHBOUR), (last.get(parent, -1), SIBLING)):
            if j >= 0:
                edges[i][j] = edges[j][i] = edges[i].get(j, 0.0) + capacity
        last[parent] = i
    return edges


def minimum_cut(evidence: list[float], edges: list[dict[int, float]]) -> list[bool]:
    """Whether each node is on the source's side of a minimum cut.

    A node with positive evidence has that capacity from the source, one with
    negative evidence has it to the sink. Where a node's evidence outweighs all of
    its edges its side is certain, and its edges become evidence for its
    neighbours. Only what is left needs a maximum flow.
    """
    n = len(evidence)
    excess, rest = list(evidence), [dict(e) for e in edges]
    side: list[bool | None] = [None] * n
    waiting = deque(range(n))
    while waiting:
        i = waiting.popleft()
        if side[i] is None and abs(excess[i]) >= sum(rest[i].values()):
            side[i] = excess[i] > 0
            for j, capacity in rest[i].items():
                excess[j] += capacity if side[i] else -capacity
                del rest[j][i]
                waiting.append(j)
            rest[i] = {}
    unsure = [i for i in range(n) if side[i] is None]
    for source in unsure:
        while excess[source] > 0:
            # Shortest path with room from here to a node that can still drain to the sink.
            before, queue, sink = {source: source}, deque([source]), None
            while queue and sink is None:
                i = queue.popleft()
                for j, capacity in rest[i].items():
                    if capacity > 1e-12 and j not in before:
                        before[j] = i
                        if excess[j] < 0:
                            sink = j
                            break
                        queue.append(j)
            if sink is None:
                break
            path = [sink]
            while path[-1] != source:
                path.append(before[path[-1]])
            flow = min(excess[source], -excess[sink], *(rest[a][b] for b, a in zip(path, path[1:])))
            for b, a in zip(path, path[1:]):
                rest[a][b] -= flow
                rest[b][a] += flow
            excess[source] -= flow
            excess[sink] += flow
    queue = deque(i for i in unsure if excess[i] > 1e-12)
    for i in queue:
        side[i] = True
    while queue:
        i = queue.popleft()
        for j, capacity in rest[i].items():
            if capacity > 1e-12 and side[j] is None:
                side[j] = True
                queue.append(j)
    return [bool(s) for s in side]


def extract(html: str) -> str:
    """Main text of one page, one line per block; empty if it has none."""
    blocks = read_blocks(html)
    kept = minimum_cut([b[1] for b in blocks], smoothness_edges([b[2] for b in blocks]))
    return "\n".join(block[0] for block, keep in zip(blocks, kept) if keep)


def main_text(html: Column) -> Column:
    """Main text of each whole page; empty for a null page."""

    @F.arrow_udf("string")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [extract(page) for part in text_slices(batch, SLICE_BYTES) for page in part.to_pylist()], pa.string()
            )

    return apply(html)


def extract_pages(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Main text of every page, with its length in characters.

    One row per input row, repeats included: ``page_id``, ``url``, ``text`` and
    ``n_chars``. Other input columns are ignored.
    """
    return pages.select("page_id", "url", main_text(F.col(html_column)).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
