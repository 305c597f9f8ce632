"""Extract the main text of web pages with a minimum cut.

Every block of text is a node.  A classifier turns what is known about the block,
the elements around it, its links and its wording, into the cost of calling it
content and of calling it boilerplate.  Neighbours on the page and blocks of one
parent pay for different labels.  The cheapest labelling is a minimum cut.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

HIDDEN = frozenset("script style noscript template svg math head title iframe object canvas audio video select textarea button".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
SIDE_TAGS = frozenset("nav footer aside menu dialog".split())
FORM_TAGS = frozenset(["form", "fieldset"])
SIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo nav navbar navigation menu breadcrumb breadcrumbs sidebar footer header masthead "
    "cookie cookies consent notice alert popup modal comment comments reply replies respond discussion share sharing social related recommended "
    "newsletter subscribe subscription signup login search widget pagination pager copyright disclaimer legal "
    "contentinfo complementary".split()
)
TALK_NAMES = frozenset("comment comments reply replies respond discussion".split())
MAIN_TAGS = frozenset(["article", "main"])
MAIN_NAMES = frozenset("article main content post entry story body articlebody maincontent".split())

# Weights of the classifier, as log-odds for content.
SIDE, MAIN, LINKED, LONG, SENTENCE, BIAS = -8.0, 4.0, -4.0, 1.0, 0.5, 0.2
OUTSIDE = -4.0  # a block outside the part that the page marks as its main one
FEW, MUCH = 60, 900  # characters: beside a wrapper of the page, and of comments that could be one
NEXT, SIBLING = 0.6, 0.9  # cost of different labels for neighbours, and for blocks of one parent
_WHITE = re.compile(r"\s+")
_NAMES = re.compile(r"[a-z]+")
_CLOSES_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())


@dataclass
class _Side:
    """An element whose tag or names are those of side matter; all text outside any is in one without ``around``."""

    around: _Side | None = None
    sure: bool = False  # its tag says so, not only a name or a form, which may wrap the whole page
    talk: bool = False  # comments of readers, often longer than the text they are about
    own: int = 0  # characters without links, less those in side elements within
    inside: int = 0  # the same with them
    cost: float = 0.0  # log-odds for content of what is inside


def _weigh(sides: list[_Side]) -> None:
    """Set the cost of all side elements, given in page order: little if hardly any text of the page is elsewhere."""
    for side in reversed(sides):
        side.inside += side.own
        if side.around:
            side.around.inside += side.inside
    beside = {id(None): 0}
    for side in sides:
        beside[id(side)] = beside[id(side.around)] + side.own
        if side.around:
            others = beside[id(side.around)]
            inside = min(side.inside, MUCH) if side.talk else side.inside
            side.cost = min(side.around.cost, SIDE if side.sure else SIDE * min(1.0, 2 * (FEW + others) / (others + inside + 1)) ** 2)


class _Blocks(HTMLParser):
    """Collects blocks of text with the parent, the side element and main part around, and the linked characters."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = _Side()
        self.sides = [self.page]
        # Tag, side element, whether in a main part, and number of the element that holds its blocks.
        self.open: list[tuple[str, _Side, bool, int]] = []
        self.tags: Counter[str] = Counter()  # how many of each are open
        self.blocks: list[tuple[str, _Side, bool, int, int]] = []
        self.text: list[str] = []
        self.linked = self.elements = self.hidden = self.links = 0

    def _end_block(self) -> None:
        if self.text:
            if text := _WHITE.sub(" ", "".join(self.text)).strip():
                side, main, parent = self.open[-1][1:] if self.open else (self.page, False, 0)
                self.blocks.append((text, side, main, parent, self.linked))
                side.own += max(0, len(text) - self.linked)
            self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "br" or tag not in INLINE:
                self.text.append(" ") if tag == "br" else self._end_block()
            return
        if tag not in INLINE:
            self._end_block()
            if tag in _CLOSES_P and self.tags["p"]:
                self._close("p")
        side, main, parent = self.open[-1][1:] if self.open else (self.page, False, 0)
        names = {n for k, v in attrs if k in ("class", "id", "role", "itemprop") and v for n in _NAMES.findall(v.lower())}
        named = names & (TALK_NAMES if tag == "article" else SIDE_NAMES) and tag not in ("html", "body", "main")
        if tag == "main":
            side, main = self.page, True
        elif tag in SIDE_TAGS or tag in FORM_TAGS or named or (tag == "header" and not main):
            talk = side.talk or bool(names & TALK_NAMES)
            sure = tag in SIDE_TAGS or tag == "header"
            side, main = _Side(side, sure, talk), bool(names & MAIN_NAMES) and not sure and not talk
            self.sides.append(side)
        elif (tag in MAIN_TAGS or names & MAIN_NAMES) and not side.talk and not side.sure:
            main = True
        self.elements += 1
        self.open.append((tag, side, main, parent if tag in INLINE or tag == "p" else self.elements))
        self.tags[tag] += 1
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        if self.tags[tag]:
            self._close(tag)

    def _close(self, tag: str) -> None:
        while True:
            name = self.open.pop()[0]
            self.tags[name] -= 1
            self.hidden -= name in HIDDEN
            self.links -= name == "a"
            if name == tag:
                return

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """``<![`` begins a comment in HTML, whatever follows."""
        return self.parse_bogus_comment(i)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            self.linked += len(data) if self.links else 0


def content_side(odds: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Minimum cut: which nodes stay on the content side.

    ``odds`` are each node's log-odds for content, ``edges`` the costs of
    different labels.  A node's two costs differ by its log-odds, so only that
    difference is left as capacity, to the source or to the sink.
    """
    gain = list(odds)
    room: list[dict[int, float]] = [{} for _ in odds]
    for a, b, cost in edges:
        room[a][b] = room[a].get(b, 0.0) + cost
        room[b][a] = room[b].get(a, 0.0) + cost
    content = [False] * len(odds)
    for start in range(len(odds)):
        while gain[start] > 1e-9 and not content[start]:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                a = queue.popleft()
                for b, free in room[a].items():
                    if free > 1e-9 and b not in came and not content[b]:
                        came[b] = a
                        if gain[b] < -1e-9:
                            end = b
                            break
                        queue.append(b)
            if end is None:  # nothing that is reached from here can lead to the sink any more
                for a in came:
                    content[a] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            flow = min(gain[start], -gain[end], *(room[a][b] for b, a in zip(path, path[1:])))
            gain[start] -= flow
            gain[end] += flow
            for b, a in zip(path, path[1:]):
                room[a][b] -= flow
                room[b][a] += flow
    return content


def main_text(html: str | None) -> str:
    """The main text of a page, one line per block; empty if there is none."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser._end_block()
    blocks = parser.blocks
    odds, edges, latest = [], [], {}
    _weigh(parser.sides)
    marked = any(main and side.cost + MAIN > 0 for _, side, main, *_ in blocks)
    for i, (text, side, main, parent, linked) in enumerate(blocks):
        score = side.cost + MAIN * main
        score = min(score, OUTSIDE) if marked and not main else score
        odds.append(BIAS + score + LINKED * linked / len(text) + LONG * (len(text) >= 80) + SENTENCE * (text[-1] in ".!?"))
        if i:
            edges.append((i - 1, i, NEXT))
        if parent in latest:
            edges.append((latest[parent], i, SIBLING))
        latest[parent] = i
    return "\n".join(b[0] for b, keep in zip(blocks, content_side(odds, edges)) if keep)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace ``html`` by ``text``, the main text of each page, and add ``n_chars``, its characters.

    The whole page is read.  Menus, headers, footers, sidebars, notices, adverts,
    forms, scripts, styles and comments of readers are left out; an element that
    is named like one of them but holds most of the page's text is not.  White space in
    a block becomes one space; blocks follow each other in page order on lines of
    their own.  A null or empty page has an empty text.  Other columns stay,
    except those named ``text`` or ``n_chars``.
    """
    columns = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    schema = StructType([*(pages.schema[c] for c in columns), StructField("text", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html) for html in batch.column(html_col).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), texts], schema.names)

    return pages.select(*columns, html_col).mapInArrow(run, schema).withColumn("n_chars", F.length("text").cast("long"))
