"""Extract the main text of web pages.

A page becomes flat blocks of text, cut at block-level tags.  Each block has its
word count and link density, those of its neighbours, and whether it lies in an
element made for side matter (menus, headers, footers, sidebars, notices,
adverts, forms, comments) or in one made for the main text.  A decision tree,
trained on the small table of labelled blocks below, tells main text from the
rest.  Where a page marks its main text, the marks decide; on other pages word
counts and link densities do.

An element's class, id or role makes it side matter only if a whole name says
so: "site-footer" does, "no-sidebar" and "share-prices" do not.  What encloses
the page's ``main`` element is layout, whatever its name, and so is a form that
encloses an article or most of the page's words.

Scripts, styles and markup are dropped; character references are decoded; white
space inside a block becomes one space, and blocks are joined by line feeds in
page order.  Null and empty pages give an empty text; cut-off and wrongly nested
markup is read as far as it goes.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.columns import read_columns
from shelfcast.llm.shingles import as_bytes

# in_main: 1 inside an element for the main text, -1 outside it, 0 if the page has none.
FEATURES = ("words", "link_density", "words_before", "links_before", "words_after", "links_after", "in_side", "in_main")

# Blocks of invented pages: the features above, then 1 for main text and 0 for the rest.
LABELLED_BLOCKS = (
    # Inside an article, whatever its length: headings, paragraphs, one-word lines, paragraphs full of links.
    (8, 0.0, 0, 0.0, 60, 0.0, 0, 1, 1), (60, 0.0, 8, 0.0, 45, 0.1, 0, 1, 1), (1, 0.0, 60, 0.0, 2, 0.0, 0, 1, 1),
    (2, 0.0, 1, 0.0, 12, 1.0, 0, 1, 1), (25, 0.6, 40, 0.0, 30, 0.0, 0, 1, 1), (4, 1.0, 30, 0.0, 50, 0.0, 0, 1, 1),
    (12, 0.0, 1, 1.0, 8, 0.1, 0, 1, 1), (5, 1.0, 3, 1.0, 4, 1.0, 0, 1, 1), (10, 0.0, 9, 0.0, 0, 0.0, 0, 1, 1),
    (6, 1.0, 90, 0.0, 0, 0.0, 0, 1, 1), (3, 0.0, 70, 0.0, 0, 0.0, 0, 1, 1), (40, 0.9, 60, 0.0, 2, 1.0, 0, 1, 1),
    # Side matter, inside the article or not: share links, adverts, newsletter forms, comments, long notices.
    (5, 1.0, 80, 0.0, 3, 1.0, 1, 1, 0), (14, 0.0, 40, 0.0, 60, 0.0, 1, 1, 0), (45, 0.0, 70, 0.0, 30, 0.0, 1, 1, 0),
    (2, 1.0, 1, 1.0, 3, 1.0, 1, -1, 0), (12, 0.0, 1, 1.0, 9, 0.0, 1, -1, 0), (70, 0.0, 12, 0.0, 50, 0.0, 1, -1, 0),
    (1, 1.0, 0, 0.0, 1, 1.0, 1, 0, 0), (9, 0.0, 60, 0.0, 0, 0.0, 1, 0, 0), (30, 0.2, 90, 0.0, 20, 0.0, 1, 0, 0),
    (80, 0.0, 20, 0.0, 40, 0.0, 1, 0, 0), (25, 0.0, 30, 0.0, 25, 0.0, 1, 0, 0), (6, 0.0, 2, 1.0, 30, 0.0, 1, 0, 0),
    # Beside an article.
    (3, 1.0, 0, 0.0, 2, 1.0, 0, -1, 0), (25, 0.0, 4, 1.0, 8, 0.0, 0, -1, 0), (9, 0.0, 70, 0.0, 0, 0.0, 0, -1, 0),
    (40, 0.1, 60, 0.0, 5, 1.0, 0, -1, 0), (50, 0.0, 60, 0.0, 70, 0.0, 0, -1, 0), (12, 0.0, 0, 0.0, 30, 0.0, 0, -1, 0),
    (30, 0.0, 9, 0.0, 45, 0.0, 0, -1, 0), (60, 0.0, 0, 0.0, 0, 0.0, 0, -1, 0),
    # Pages without such elements.  Paragraphs, some with links, first, last or alone among menus.
    (50, 0.0, 7, 0.0, 60, 0.0, 0, 0, 1), (35, 0.1, 50, 0.0, 40, 0.0, 0, 0, 1), (90, 0.0, 35, 0.1, 3, 1.0, 0, 0, 1),
    (22, 0.0, 45, 0.0, 30, 0.0, 0, 0, 1), (17, 0.05, 30, 0.0, 2, 1.0, 0, 0, 1), (40, 0.2, 2, 1.0, 25, 0.0, 0, 0, 1),
    (30, 0.0, 60, 0.0, 0, 0.0, 0, 0, 1), (40, 0.0, 1, 1.0, 0, 0.0, 0, 0, 1), (18, 0.3, 2, 1.0, 1, 1.0, 0, 0, 1),
    (26, 0.35, 0, 0.0, 0, 0.0, 0, 0, 1), (16, 0.0, 0, 0.0, 8, 0.0, 0, 0, 1), (60, 0.0, 3, 1.0, 9, 0.1, 0, 0, 1),
    # Headings and short paragraphs, with running text after them.
    (9, 0.0, 3, 1.0, 55, 0.0, 0, 0, 1), (7, 0.0, 40, 0.0, 50, 0.0, 0, 0, 1), (3, 0.0, 1, 1.0, 24, 0.0, 0, 0, 1),
    (2, 0.0, 0, 0.0, 35, 0.1, 0, 0, 1), (12, 0.0, 20, 0.0, 18, 0.2, 0, 0, 1), (5, 0.0, 2, 1.0, 17, 0.0, 0, 0, 1),
    # Menus and lists of links, short or long, next to anything.
    (1, 1.0, 2, 1.0, 1, 1.0, 0, 0, 0), (3, 1.0, 1, 1.0, 2, 1.0, 0, 0, 0), (6, 0.9, 0, 0.0, 5, 1.0, 0, 0, 0),
    (20, 0.9, 4, 1.0, 15, 0.8, 0, 0, 0), (30, 0.7, 60, 0.0, 12, 0.9, 0, 0, 0), (2, 1.0, 1, 1.0, 40, 0.0, 0, 0, 0),
    (1, 1.0, 0, 0.0, 30, 0.0, 0, 0, 0), (40, 0.8, 50, 0.0, 60, 0.0, 0, 0, 0), (8, 0.5, 70, 0.0, 0, 0.0, 0, 0, 0),
    (10, 0.6, 3, 1.0, 50, 0.0, 0, 0, 0), (18, 0.65, 2, 1.0, 20, 0.0, 0, 0, 0), (5, 1.0, 45, 0.0, 0, 0.0, 0, 0, 0),
    # Captions of menus and closing lines: short, with links or nothing after them.
    (4, 0.0, 2, 1.0, 3, 1.0, 0, 0, 0), (3, 0.0, 9, 0.0, 0, 0.0, 0, 0, 0), (2, 0.0, 1, 1.0, 4, 0.0, 0, 0, 0),
    (9, 0.0, 60, 0.0, 0, 0.0, 0, 0, 0), (12, 0.1, 30, 0.0, 0, 0.0, 0, 0, 0), (2, 0.0, 50, 0.0, 3, 1.0, 0, 0, 0),
    (3, 0.0, 40, 0.0, 20, 0.9, 0, 0, 0), (6, 0.0, 4, 1.0, 0, 0.0, 0, 0, 0), (4, 0.0, 0, 0.0, 18, 0.8, 0, 0, 0),
)

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b.*?(?:</(?P=raw)\b[^>]*(?:>|\Z)|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# Elements whose nesting tells what a block is for.
NESTED = frozenset("article aside body div dialog figure footer form header main menu nav ol section select table td ul button".split())
SIDE = frozenset("aside dialog footer menu nav select button".split())
MAIN = frozenset(("article", "main"))
# A name is side matter if it has a word of the first list and all its other words are of the second.
SIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising advertisements banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disclaimer disqus footer header login masthead menu modal nav navbar navigation newsletter notice popup promo promos promotion "
    "related replies reply respond share sharing sidebar signup social sponsor sponsored sponsors subscribe subscription toolbar widget widgets".split()
)
PLACE_WORDS = frozenset(
    "area article bar block body bottom box button buttons center container content entry first fixed form global group header icons "
    "inner item items last left links list main message outer page panel policy post posts primary right second secondary section site "
    "slot sticky text thread top unit user wrap wrapper".split()
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def names_side_matter(name: str, in_main: bool) -> bool:
    """Whether a class, id or role stands for side matter; an article's own header holds its title."""
    parts = {p.lower() for p in NAME_PARTS.findall(name)}
    side = parts & SIDE_WORDS - ({"header"} if in_main else set())
    return bool(side) and parts - side <= PLACE_WORDS


@dataclass
class Element:
    """An open or closed element: what its tag and names say, and what it turned out to hold."""

    name: str
    parent: int
    side: bool = False
    named_side: bool = False
    main: bool = False
    words: int = 0
    holds: frozenset[str] = frozenset()


@dataclass
class Block:
    text: str
    words: int
    linked: int
    element: int
    side: bool = False
    main: int = 0


def blocks(page: str) -> list[Block]:
    """The page's blocks of text in order."""
    out: list[Block] = []
    parts: list[str] = []
    linked: list[str] = []
    elements = [Element("", 0)]
    nested = [0]
    in_link, at = False, 0

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            words = len(text.split())
            out.append(Block(text, words, min(words, len(html.unescape(" ".join(linked)).split())), nested[-1]))
            elements[nested[-1]].words += words
        parts.clear()
        linked.clear()

    for tag in TAG.finditer(page):
        if tag.start() > at:
            parts.append(page[at : tag.start()])
            if in_link:
                linked.append(parts[-1])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "a":
            in_link = not tag["end"]
        if not name or name in INLINE:
            if name == "br":
                parts.append(" ")
            continue
        close()
        if name not in NESTED:
            continue
        if tag["end"]:
            for i in range(len(nested) - 1, 0, -1):
                if elements[nested[i]].name == name:
                    del nested[i:]
                    break
        else:
            around = elements[nested[-1]]
            names = " ".join(a or b or c for a, b, c in NAMED.findall(tag["rest"])).split() if name not in ("body", "main") else []
            elements.append(Element(
                name, nested[-1], name in SIDE or (name == "header" and not around.main),
                any(names_side_matter(n, around.main) for n in names), around.main or name in MAIN,
            ))
            nested.append(len(elements) - 1)
    if at < len(page):
        parts.append(page[at:])
    close()
    _mark(out, elements)
    return out


def _mark(found: list[Block], elements: list[Element]) -> None:
    """Set each block's ``side`` and ``main`` by the elements around it."""
    for e in reversed(elements[1:]):
        outer = elements[e.parent]
        outer.words += e.words
        outer.holds |= e.holds | (MAIN & {e.name})
    for e in elements[1:]:
        is_form = e.name == "form" and "article" not in e.holds and 2 * e.words <= elements[0].words
        e.side = elements[e.parent].side or e.side or ((e.named_side or is_form) and "main" not in e.holds)
    has_main = any(elements[b.element].main and not elements[b.element].side for b in found)
    for b in found:
        e = elements[b.element]
        b.side, b.main = e.side, (1 if e.main else -1) if has_main else 0


def features(found: list[Block]) -> np.ndarray:
    """A row of FEATURES for each block."""
    own = np.array([(b.words, b.linked / b.words) for b in found], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    around = np.hstack([own, np.vstack([edge, own[:-1]])[: len(own)], np.vstack([own[1:], edge])[: len(own)]])
    return np.hstack([around, np.array([(b.side, b.main) for b in found], float).reshape(-1, 2)])


def grow_tree(rows: np.ndarray, labels: np.ndarray) -> tuple | int:
    """A decision tree that splits by Gini impurity until leaves are pure: (feature, threshold, below, above) or a label."""
    if len(set(labels)) == 1:
        return int(labels[0])
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            below = rows[:, feature] < threshold
            impurity = sum(2 * part.mean() * (1 - part.mean()) * len(part) for part in (labels[below], labels[~below]))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, feature, float(threshold), below)
    if best is None:
        return int(labels.mean() >= 0.5)
    _, feature, threshold, below = best
    return feature, threshold, grow_tree(rows[below], labels[below]), grow_tree(rows[~below], labels[~below])


def trained_tree() -> tuple | int:
    table = np.array(LABELLED_BLOCKS, float)
    return grow_tree(table[:, :-1], table[:, -1])


def classify(tree: tuple | int, row: np.ndarray) -> int:
    while isinstance(tree, tuple):
        feature, threshold, below, above = tree
        tree = below if row[feature] < threshold else above
    return tree


def main_text(page: str, tree: tuple | int) -> str:
    found = blocks(page)
    return "\n".join(b.text for b, row in zip(found, features(found)) if classify(tree, row))


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per page: ``id_col``, ``url`` and ``text``, its main text."""
    tree = trained_tree()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                texts = [main_text((p or b"").decode("utf-8", "replace"), tree) for p in as_bytes(part.column(2))]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], ["id", "url", "text"])

    rows = pages.select(F.col(id_col).alias("id"), F.col("url").cast("string").alias("url"), F.col(html_col).alias("html"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(extract, f"id {kind}, url string, text string").withColumnRenamed("id", id_col)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    texts = extract_text(read_columns(spark, data_dir, "pages", "page_id", "url", "html"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
