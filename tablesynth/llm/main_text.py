"""Extract the main text of web pages, block by block.

A page becomes a flat list of text blocks. A decision tree keeps or drops each block by
its word count and link density, those of the blocks before and after it, and whether it is
in an article or in what surrounds one. The tree is trained on the labelled blocks in labelled_blocks.txt, in the
same features. A page is one row and needs nothing of any other page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablesynth.llm.texts import map_texts

#: Comments, elements whose content is no text of the page, declarations, and tags.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|(?P<endless>\Z))
      | <(?P<raw>script|style|title|noscript|template|textarea|select|iframe|object|canvas|svg|math)\b[^>]*>.*?(?:</(?P=raw)\s*>|(?P<unclosed>\Z))
      | <[!?][^>]*>
      | <(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>""",
    re.S | re.I | re.X,
)
#: Elements that stand in a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br input".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where the next block begins.
OPEN_ENDED = frozenset("p li dt dd td th tr option h1 h2 h3 h4 h5 h6".split())
#: Elements, and words in classes, ids and roles, of what surrounds an article.
FURNITURE = frozenset("nav footer aside form menu dialog button".split())
FURNITURE_NAMES = re.compile(
    r"""(?<![a-z])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|comments?|repl(?:y|ies)|respond|menu|nav\w*|sidebar|complementary|widget|footer|contentinfo
      |breadcrumbs?|cookies?|consent|notice|alert|popup|modal|newsletter|subscri\w+|share|sharing|social|related|recommend\w*|login|search|copyright|toolbar
      |pag(?:er|ination))(?![a-z])""",
    re.I | re.X,
)
#: The attributes that name an element's purpose.
NAMING = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*+"|'[^']*+'|[^\s"'>]*+)""", re.I)


@dataclass
class Surround:
    """An element whose kind or name says that it surrounds an article: its words, and whether a main heading is in it."""

    words: int = 0
    heading: bool = False


@dataclass
class Element:
    name: str
    article: bool = False
    heading: bool = False
    link: bool = False
    surrounds: tuple[Surround, ...] = ()

    def inner(self, name: str, attributes: str = "") -> Element:
        article = self.article or name in ("article", "main")
        own = name in FURNITURE or name == "header" and not article or bool(attributes and FURNITURE_NAMES.search(" ".join(NAMING.findall(attributes))))
        return Element(name, article, self.heading or name == "h1", self.link or name == "a", (*self.surrounds, Surround()) if own else self.surrounds)


@dataclass
class Block:
    around: Element
    text: str = ""
    words: int = 0
    linked: int = 0

    def __post_init__(self) -> None:
        for element in self.around.surrounds:
            element.words += self.words
            element.heading |= self.around.heading


@dataclass
class Blocks:
    """Blocks found so far, and the parts of the one that is open."""

    found: list[Block] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    around: Element | None = None

    def add(self, text: str, around: Element) -> None:
        if text and not text.isspace():
            self.around = self.around or around
            self.linked += len(text.split()) if around.link else 0
        self.parts.append(text)

    def end(self) -> None:
        if self.around:
            words = "".join(self.parts).split()
            self.found.append(Block(self.around, " ".join(words), len(words), min(self.linked, len(words))))
        self.parts, self.linked, self.around = [], 0, None


def text_blocks(page: str) -> list[Block]:
    """The blocks of text in a page, in order, each with the elements around its first words."""
    blocks, open_elements, at = Blocks(), [Element("")], 0
    counts: Counter[str] = Counter()
    for tag in MARKUP.finditer(page, 0, page.rfind(">") + 1):  # no tag ends after that
        if tag.start() > at:
            blocks.add(html.unescape(page[at : tag.start()]), open_elements[-1])
        at = tag.end() if tag["endless"] is None and tag["unclosed"] is None else len(page)
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            blocks.end()
        elif name == "br":
            blocks.parts.append(" ")
        if tag["close"]:
            if counts[name]:
                close(open_elements, name, counts)
        elif name not in VOID:
            if name not in INLINE:
                end_open_ended(open_elements, name, counts)
            open_elements.append(open_elements[-1].inner(name, tag["attributes"]))
            counts[name] += 1
    blocks.add(html.unescape(page[at:]), open_elements[-1])
    blocks.end()
    return blocks.found


def close(elements: list[Element], name: str, counts: Counter[str]) -> None:
    """End the innermost element of that name; an inline one is not looked for beyond its block."""
    for k in range(len(elements) - 1, 0, -1):
        if elements[k].name == name:
            counts.subtract(e.name for e in elements[k:])
            del elements[k:]
            return
        if name in INLINE and elements[k].name not in INLINE:
            return


def end_open_ended(elements: list[Element], name: str, counts: Counter[str]) -> None:
    """A block ends a paragraph before it, and a list item or cell one of its own kind, closed or not."""
    k = len(elements) - 1
    while k and elements[k].name in INLINE:
        k -= 1
    if k and elements[k].name in OPEN_ENDED and (elements[k].name == "p" or elements[k].name == name):
        counts.subtract(e.name for e in elements[k:])
        del elements[k:]


def in_furniture(blocks: list[Block]) -> list[bool]:
    """Whether each block is in an element that surrounds the article.

    A name like has-sidebar may stand on an element around the whole article. So an element does
    not count if it has a main heading and over a fifth of the words that are in no such element
    without one, or, on a page without main headings, over half of all words.
    """
    headed = any(b.around.heading for b in blocks)
    words = sum(b.words for b in blocks if not headed or all(e.heading for e in b.around.surrounds))
    wraps = lambda e: e.heading and 5 * e.words > words if headed else 2 * e.words > words
    return [not all(map(wraps, b.around.surrounds)) for b in blocks]


def features(blocks: list[Block]) -> np.ndarray:
    """A row for each block: words and link density of it, the one before and the one after; in furniture; in the article or outside.

    The last is 1 in an article element, -1 outside where the page has one, and 0 on other pages.
    """
    own = np.array([[b.words, b.linked / max(b.words, 1)] for b in blocks], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    has_article = any(b.around.article for b in blocks)
    around = np.array([[furniture, (1 if b.around.article else -1) if has_article else 0] for b, furniture in zip(blocks, in_furniture(blocks))], float).reshape(-1, 2)
    return np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge]), around]) if len(blocks) else np.zeros((0, 8))


@dataclass
class Node:
    """A leaf, or a split: rows whose feature is at most the limit go to low, others to high."""

    main: bool
    feature: int = -1
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None

    def judge(self, rows: np.ndarray) -> np.ndarray:
        if self.low is None:
            return np.full(len(rows), self.main)
        return np.where(rows[:, self.feature] <= self.limit, self.low.judge(rows), self.high.judge(rows))


def train_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 5, least: int = 2) -> Node:
    """Split where the labels' Gini impurity falls most, while both sides keep `least` rows."""
    leaf = Node(labels.mean() >= 0.5)
    best = (2 * labels.mean() * (1 - labels.mean()) * len(labels) - 1e-9, None)
    for k in range(rows.shape[1] if depth else 0):
        values = np.unique(rows[:, k])
        for limit in (values[:-1] + values[1:]) / 2:
            low = rows[:, k] <= limit
            if min(low.sum(), (~low).sum()) >= least:
                impurity = sum(2 * part.mean() * (1 - part.mean()) * len(part) for part in (labels[low], labels[~low]))
                best = min(best, (impurity, (k, limit)), key=lambda x: x[0])
    if best[1] is None:
        return leaf
    k, limit = best[1]
    low = rows[:, k] <= limit
    return Node(leaf.main, k, limit, train_tree(rows[low], labels[low], depth - 1, least), train_tree(rows[~low], labels[~low], depth - 1, least))


def labelled_pages(table: str) -> list[tuple[list[Block], np.ndarray]]:
    """The blocks and labels of each page in a table written like labelled_blocks.txt.

    Lines that begin with the same elements are in the same ones, but for the last.
    """
    pages: list[tuple[list[Block], list[int]]] = []
    for line in table.splitlines():
        if line.startswith("page"):
            pages.append(([], []))
            elements, last = [Element("")], []
        elif line and line[0] != "#":
            label, path, words, linked = (x.strip() for x in line.split("|"))
            steps = path.split()
            shared = next((k for k, (a, b) in enumerate(zip(steps[:-1], last[:-1])) if a != b), min(len(steps), len(last)) - 1)
            del elements[max(shared, 0) + 1 :]
            for step in steps[len(elements) - 1 :]:
                name, _, kind = step.partition(".")
                elements.append(elements[-1].inner(name, f'class="{kind}"' if kind else ""))
            last = steps
            pages[-1][0].append(Block(elements[-1], "", int(words), int(linked)))
            pages[-1][1].append(int(label))
    return [(blocks, np.array(labels)) for blocks, labels in pages]


@cache
def block_tree(table: str) -> Node:
    pages = labelled_pages(table)
    return train_tree(np.vstack([features(b) for b, _ in pages]), np.concatenate([labels for _, labels in pages]))


def main_text(page: str, tree: Node) -> str:
    blocks = text_blocks(page)
    return "\n".join(b.text for b, main in zip(blocks, tree.judge(features(blocks))) if main)


def extract_main_text(pages: DataFrame, labelled: str | None = None, markup: str = "html", page_id: str = "page_id", url: str = "url") -> DataFrame:
    """Per page: page_id, url, text and n_chars.

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined by line breaks in page order. A null or empty page, or one without main
    text, has an empty text. Repeated pages have a row each, other columns are left out, and an
    empty table gives an empty result. labelled: another table of labelled blocks to train on.
    """
    table = labelled or (Path(__file__).parent / "labelled_blocks.txt").read_text()
    kinds = dict(pages.dtypes)

    def extract(rows, data, offsets):
        raw, tree = data.tobytes(), block_tree(table)
        texts = [main_text(raw[a:b].decode("utf-8", "replace"), tree) for a, b in zip(offsets[:-1], offsets[1:])]
        return {"page_id": rows.column(0), "url": rows.column(1), "text": pa.array(texts, pa.string()), "n_chars": np.array([len(t) for t in texts], np.int64)}

    return map_texts(pages, markup, {"page_id": page_id, "url": url}, extract, f"page_id {kinds[page_id]}, url {kinds[url]}, text string, n_chars long")


def pages_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
