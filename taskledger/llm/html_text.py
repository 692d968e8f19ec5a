"""Main text of web pages by minimum-cut labelling of their blocks."""

from __future__ import annotations

import html
import re
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# A comment, an element whose content is no page text, or a tag.  What is never closed reaches to the end.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|template|noscript|iframe|svg|select)\b.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>|<[/!?a-z][^>]*+>", re.S | re.I)
NAMED_BY = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset("article main".split())
BOILERPLATE = frozenset("nav footer aside header form menu dialog head button".split())
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(ads?|adverts?|advertisements?|banner|breadcrumbs?|comments?|contentinfo|cookies?|copyright|disqus|"
    r"footer|form|header|login|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|related|"
    r"replies|search|share|sharing|sidebar|social|sponsored|subscribe|widget)(?:$|[\s_-])", re.I)
ARTICLE_NAMES = re.compile(r"(?:^|[\s_-])(article|content|entry|main|post|story)(?:$|[\s_-]|body|text)", re.I)
# Elements whose end tags may be left out: which of them end where one begins, and what they don't reach beyond.
SIBLINGS_END = {"li": (("li",), ("ul", "ol", "menu")), "tr": (("tr",), ("table",)),
                **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))), **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",)))}
# The most that names in the markup and the text's shape add to a block's cost; shape and edges together outweigh names.
NAMED, SHAPE_LIMIT = 3.0, 2.0
# Smoothness between successive blocks, and between those that also share a parent or a grandparent.
ADJACENT, SIBLINGS, COUSINS = 0.4, 1.0, 0.5
FEATURES = 6


@dataclass
class Label:
    """What an element's name, class, id and role say about its text: the page's characters from ``start`` to ``end``."""

    element: int
    content: bool
    afresh: bool
    outer: Label | None
    start: int
    end: int | None = None
    weight: float = 0.0

    def weigh(self, size: int) -> None:
        """Boilerplate stands beside the main text, so the more of a page's text beyond half it holds, the less that says."""
        outer = self.outer.weight if self.outer else 0.0
        if not self.content:
            held = ((size if self.end is None else self.end) - self.start) / max(1, size)
            self.weight = -NAMED * min(1.0, 2 - 2 * held)
        else:
            self.weight = NAMED if self.afresh or outer > -NAMED / 2 else outer


@dataclass
class Block:
    """A stretch of page text between block tags."""

    parent: int
    grandparent: int
    label: Label | None
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""

    @property
    def named(self) -> float:
        return self.label.weight if self.label else 0.0

    def shape(self) -> list[float]:
        """Features of the text alone: size, links, sentence marks and word lengths."""
        words, size = self.text.count(" ") + 1, max(1, len(self.text))
        marks = sum(map(self.text.count, ".,;:!?"))
        return [1.0, np.log(words), min(1.0, self.linked / size), min(1.0, 5 * marks / words),
                float(self.text[-1:] in ".!?"), min(2.0, size / words / 6)]


def _label(tag: str, attributes: str, element: int, outer: Label | None, start: int) -> Label | None:
    """The element's own label, or that of the elements around it."""
    names = " ".join("".join(found) for found in NAMED_BY.findall(attributes)) if attributes else ""
    aside = tag in BOILERPLATE or bool(ASIDE_NAMES.search(names))
    if aside or tag in ARTICLE or ARTICLE_NAMES.search(names):
        return Label(element, not aside, tag in ARTICLE, outer, start)
    return outer


def page_blocks(page: str) -> list[Block]:
    """The page's text blocks in order, character references decoded and white space collapsed."""
    blocks: list[Block] = []
    labels: list[Label] = []
    opened: list[tuple[str, int, Label | None]] = [("", 0, None)]
    # Where in ``opened`` each name stands, and where all elements do that are not inline.
    places: defaultdict[str, list[int]] = defaultdict(list)
    outer = [0]
    block, links, at, serial, size = None, 0, 0, 0, 0

    def add(raw: str) -> None:
        nonlocal block, size
        if raw and (block or not raw.isspace()):
            if block is None:
                block = Block(opened[outer[-1]][1], opened[outer[-2:][0]][1], opened[-1][2])
                blocks.append(block)
            block.parts.append(raw)
            block.linked += len(raw) * (links > 0)
            size += len(raw)

    def close(depth: int) -> None:
        nonlocal links
        while len(opened) > depth:
            name, element, label = opened.pop()
            places[name].pop()
            links -= name == "a"
            if name not in INLINE:
                outer.pop()
            if label and label.element == element:
                label.end = size

    def last(names: tuple[str, ...]) -> int:
        return max((places[name][-1] for name in names if places[name]), default=0)

    for found in MARKUP.finditer(page):
        add(page[at:found.start()])
        at = found.end()
        closing, tag, attributes = found.group(2), (found.group(3) or "").lower(), found.group(4)
        if not tag:
            continue
        if tag == "br":
            add(" ")
        if tag not in INLINE:
            block = None
        if closing:
            depth = last((tag,))
            if depth and (tag not in INLINE or outer[-1] < depth):
                close(depth)
        elif tag not in VOID:
            if tag in SIBLINGS_END:
                ended, within = map(last, SIBLINGS_END[tag])
                if ended > within:
                    close(ended)
            if tag not in INLINE:
                while opened[-1][0] in INLINE or opened[-1][0] == "p":
                    close(len(opened) - 1)
                outer.append(len(opened))
            serial += 1
            label = _label(tag, attributes, serial, opened[-1][2], size)
            if label and label.element == serial:
                labels.append(label)
            places[tag].append(len(opened))
            opened.append((tag, serial, label))
            links += tag == "a"
    add(page[at:])
    for label in labels:
        label.weigh(size)
    for block in blocks:
        block.text = " ".join(html.unescape("".join(block.parts)).split())
    return [block for block in blocks if block.text]


def minimum_cut(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Labels that minimise the costs against them plus the weights of edges between different labels.

    ``costs[i]`` is what labelling block i as boilerplate costs more than labelling it as content.  Blocks
    whose cost outweighs all their edges keep their own label in every minimum cut.  They are settled first and
    pull at their neighbours; the rest is cut by augmenting paths.
    """
    near: list[dict[int, float]] = [{} for _ in costs]
    for a, b, weight in edges:
        near[a][b] = near[a].get(b, 0) + weight
        near[b][a] = near[b].get(a, 0) + weight
    excess, pull = list(costs), [sum(n.values()) for n in near]
    label: list[bool | None] = [None] * len(costs)
    ready = deque(range(len(costs)))
    while ready:
        i = ready.popleft()
        if label[i] is None and abs(excess[i]) >= pull[i]:
            label[i] = excess[i] > 0
            for j, weight in near[i].items():
                if label[j] is None:
                    excess[j] += weight if label[i] else -weight
                    pull[j] -= weight
                    ready.append(j)
    open_blocks = [i for i in range(len(costs)) if label[i] is None]
    room = {i: {j: w for j, w in near[i].items() if label[j] is None} for i in open_blocks}

    def reached(start: list[int], until_sink: bool) -> tuple[dict[int, int], int | None]:
        came, waiting = dict.fromkeys(start, -1), deque(start)
        while waiting:
            i = waiting.popleft()
            if until_sink and excess[i] < -1e-9:
                return came, i
            for j, left in room[i].items():
                if left > 1e-9 and j not in came:
                    came[j] = i
                    waiting.append(j)
        return came, None

    for source in open_blocks:
        while excess[source] > 1e-9:
            came, sink = reached([source], True)
            if sink is None:
                break
            path = [sink]
            while came[path[-1]] >= 0:
                path.append(came[path[-1]])
            flow = min([excess[source], -excess[sink], *(room[b][a] for a, b in zip(path, path[1:]))])
            for a, b in zip(path, path[1:]):
                room[b][a] -= flow
                room[a][b] += flow
            excess[source] -= flow
            excess[sink] += flow
    content, _ = reached([i for i in open_blocks if excess[i] > 1e-9], False)
    return [i in content if label[i] is None else bool(label[i]) for i in range(len(costs))]


def main_text(page: str, weights: np.ndarray) -> str:
    """The blocks on the content side of the minimum cut, joined by spaces."""
    blocks = page_blocks(page)
    if not blocks:
        return ""
    shape = np.clip(np.array([block.shape() for block in blocks]) @ weights, -SHAPE_LIMIT, SHAPE_LIMIT)
    costs = [block.named + float(s) for block, s in zip(blocks, shape)]
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, SIBLINGS if blocks[i - 1].parent == block.parent else ADJACENT))
        if last.get(block.grandparent, i - 1) < i - 1:
            edges.append((last[block.grandparent], i, COUSINS))
        last[block.grandparent] = i
    return " ".join(block.text for block, kept in zip(blocks, minimum_cut(costs, edges)) if kept)


def train_block_classifier(pages: DataFrame, sample: int = 500) -> np.ndarray:
    """Weights of the text-shape features, by logistic regression on about ``sample`` pages (``page_id``, ``html``).

    Blocks inside elements that the markup itself names as an article or as something else are the labelled
    examples; what is learned from them also judges the pages that name nothing.  Only sums of the features'
    products reach the driver.
    """
    count = pages.count()
    chosen = (pages.where(F.pmod(F.xxhash64("page_id"), F.lit(1 << 20)) < F.lit(sample / max(count, 1)) * (1 << 20))
              .select(F.coalesce("html", F.lit("")).alias("html")))

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            labelled = [(block.shape(), block.named > 0) for page in batch["html"] for block in page_blocks(page)
                        if abs(block.named) > NAMED / 2]
            if labelled:
                yield pd.DataFrame({"shape": [np.round(s, 1).tolist() for s, _ in labelled],
                                    "content": [c for _, c in labelled]})

    rows = (chosen.mapInPandas(examples, "shape array<double>, content boolean")
            .groupBy("shape", "content").count().collect())
    weights = np.zeros(FEATURES)
    if rows:
        x, y, n = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float), np.array([r[2] for r in rows], float)
        for _ in range(12):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            curve = (x * (n * p * (1 - p))[:, None]).T @ x + np.eye(FEATURES)
            weights += np.linalg.solve(curve, x.T @ (n * (y - p)) - weights)
    return weights


def extract_main_text(page: str, weights: np.ndarray) -> Column:
    """Main text of a column of HTML pages, empty where the page is null or has none.

    A classifier's costs tie every text block to the content or the boilerplate side of a graph; edges between
    successive blocks and between those near each other in the document tree hold passages together.  The
    minimum cut separates the article from menus, adverts, forms and comments.
    """

    @pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(text, weights) for text in pages], dtype="object")

    return extract(F.coalesce(F.col(page), F.lit("")))
