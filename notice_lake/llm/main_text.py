"""The main text of web pages, told from menus, notices and comments by a minimum cut.

A page becomes a row of text blocks. A linear classifier over each block's surroundings, links and length
gives the cost of calling it content or boilerplate. These costs are the capacities from the source and
to the sink of a network, and blocks that stand next to each other or share a parent element are tied by further
edges, the stronger the closer they are in the page's tree. The minimum cut is the cheapest labelling.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from notice_lake.llm.words import text_slices
from notice_lake.session import ship_package

#: Elements that begin and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements without an end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as prose.
SILENT_TAGS = frozenset("script style title template noscript svg math iframe object audio video canvas select textarea button datalist".split())
#: Start tags that end an open element of the same group.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

#: Evidence for content (above 0) or boilerplate from elements around a block.
TAG_EVIDENCE = {"article": 5.0, "main": 4.0, "nav": -12.0, "footer": -12.0, "aside": -12.0, "form": -12.0, "menu": -12.0, "dialog": -12.0, "header": -12.0}
CONTENT_NAMES = frozenset("article body content entry main post story text".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disclaimer discussion "
    "disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notification outbrain overlay pager pagination popup "
    "privacy promo promotion recommended related replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe "
    "taboola teaser toolbar topbar widget".split())
NAME_EVIDENCE = {True: 2.0, False: -12.0}
#: Start value, evidence of a block made of links only, and of each ten words up to thirty.
BIAS, LINKS, TEN_WORDS = -1.0, -4.0, 1.0
#: Strength of the tie between neighbours with the same parent, halved by each step between parents.
TIE = 1.5

_NAMES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    """Text between two block boundaries, with the elements around it by number."""

    path: tuple[int, ...]
    evidence: float
    pieces: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.pieces).split())


def _evidence(tag: str, attributes: list[tuple[str, str | None]]) -> float:
    """What an element says about the text inside it."""
    total = TAG_EVIDENCE.get(tag, 0.0)
    if tag in ("html", "body"):
        return total
    named = {key: value or "" for key, value in attributes}
    if "hidden" in named or named.get("aria-hidden") == "true" or "display:none" in named.get("style", "").replace(" ", ""):
        return NAME_EVIDENCE[False]
    names = {name.lower() for key in ("class", "id", "role") if key in named for name in _NAMES.findall(named[key])}
    if names & BOILERPLATE_NAMES and total <= 0:
        return min(total, NAME_EVIDENCE[False])
    return total + (NAME_EVIDENCE[True] if names & CONTENT_NAMES else 0.0)


class _Blocks(HTMLParser):
    """Collects the text blocks of one page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, float]] = []
        self.count = self.silent = self.links = 0
        self.blocks: list[Block] = []
        self.current: Block | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.current = None
            if self.open and self.open[-1][0] == "p":
                self._close(len(self.open) - 1)
        elif tag == "br" and self.current:
            self.current.pieces.append(" ")
        if tag in VOID_TAGS:
            return
        group = CLOSED_BY.get(tag)
        if group and self.open and self.open[-1][0] in group:
            self._close(len(self.open) - 1)
        self.count += 1
        self.open.append((tag, self.count, _evidence(tag, attrs) if attrs or tag in TAG_EVIDENCE else 0.0))
        self.silent += tag in SILENT_TAGS
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.current = None
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self._close(at)
                return

    def _close(self, at: int) -> None:
        for tag, _, _ in self.open[at:]:
            self.silent -= tag in SILENT_TAGS
            self.links -= tag == "a"
        del self.open[at:]

    def handle_data(self, data: str) -> None:
        if self.silent:
            return
        if self.current is None:
            if data.isspace():
                return
            around = [(number, value) for tag, number, value in self.open if tag in BLOCK_TAGS or value]
            self.current = Block(tuple(number for number, _ in around), sum(value for _, value in around))
            self.blocks.append(self.current)
        self.current.pieces.append(data)
        if self.links:
            self.current.linked += len(data)


def page_blocks(html: str) -> list[Block]:
    """The page's text blocks in order, without empty ones."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    return [block for block in parser.blocks if block.text]


def content_score(block: Block) -> float:
    """Classifier: above 0 for content, below for boilerplate."""
    text = block.text
    words = min(text.count(" ") + 1, 30)
    return BIAS + block.evidence + LINKS * min(1.0, block.linked / len(text)) + TEN_WORDS * words / 10


def ties(blocks: list[Block]) -> dict[tuple[int, int], float]:
    """Smoothness edges between a block and the next one, and the next one with the same parent."""
    edges: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for n, block in enumerate(blocks):
        if n:
            before = blocks[n - 1].path[:-1]
            shared = sum(1 for a, b in zip(before, block.path[:-1], strict=False) if a == b)
            edges[n - 1, n] = TIE / 2 ** (len(before) + len(block.path[:-1]) - 2 * shared)
        parent = block.path[-2] if len(block.path) > 1 else 0
        if last.get(parent, n - 1) < n - 1:
            edges[last[parent], n] = TIE
        last[parent] = n
    return edges


def minimum_cut(scores: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """The labelling (True for content) of least cost: scores lost plus ties cut.

    Blocks that no set of neighbours can sway are settled first; the rest is decided by
    augmenting paths from source to sink, shortest first.
    """
    size = len(scores)
    near: list[dict[int, float]] = [{} for _ in range(size)]
    for (a, b), weight in edges.items():
        near[a][b] = near[a].get(b, 0.0) + weight
        near[b][a] = near[b].get(a, 0.0) + weight
    own, settled = list(scores), [False] * size
    waiting = deque(range(size))
    while waiting:
        n = waiting.popleft()
        if not settled[n] and abs(own[n]) > sum(near[n].values()):
            settled[n] = True
            for other, weight in near[n].items():
                own[other] += weight if own[n] > 0 else -weight
                del near[other][n]
                waiting.append(other)
            near[n] = {}
    if all(settled):
        return [value > 0 for value in own]

    source, sink = size, size + 1
    room: list[dict[int, float]] = [*near, {}, {}]
    for n in range(size):
        if not settled[n]:
            room[source][n], room[n][source] = max(own[n], 0.0), 0.0
            room[n][sink], room[sink][n] = max(-own[n], 0.0), 0.0
    while True:
        came, queue = {source: source}, deque([source])
        while queue and sink not in came:
            n = queue.popleft()
            for other, left in room[n].items():
                if left > 1e-12 and other not in came:
                    came[other] = n
                    queue.append(other)
        if sink not in came:
            return [own[n] > 0 if settled[n] else n in came for n in range(size)]
        path, n = [], sink
        while n != source:
            path.append((came[n], n))
            n = came[n]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] += flow


def main_text(html: str | None) -> str:
    """The page's content blocks, one per line, with white space inside a block as one space."""
    blocks = page_blocks(html or "")
    keep = minimum_cut([content_score(block) for block in blocks], ties(blocks))
    return "\n".join(block.text for block, kept in zip(blocks, keep, strict=True) if kept)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` without ``html``, with ``text``, the main text; empty for a null page or one without content.

    Whole pages are read, however long. Rows keep their number; an input column named ``text`` is replaced.
    """
    ship_package(pages.sparkSession)
    kept = [F.col(f"`{c}`") for c in pages.columns if c != html and c.lower() != "text"]
    source = pages.select(*kept, F.col(f"`{html}`").cast("string").alias("text"))
    schema = T.StructType([*source.schema.fields[:-1], T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text"):
                texts = pa.array(map(main_text, batch["text"].to_pylist()), pa.string())
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], schema.names)

    return source.mapInArrow(run, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
