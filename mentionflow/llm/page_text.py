"""Extracting the main text of web pages with boosted trees over their elements.

A page becomes a tree of elements with a few numbers each: text and link
density of the subtree, depth, siblings, and words in the tag's attributes.
Gradient-boosted trees say how likely an element belongs to the article. A
page is then decoded from the leaves up: a subtree is kept or dropped as a
whole branch, so nothing is kept below a dropped element.

The trees learn from pages whose markup names its parts (article, nav, footer
and so on), a bounded sample of them. Each element is learnt from twice, once
with all names hidden, so that the article is also found on pages whose markup
names nothing.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.llm.tables import read_corpus, saved

#: Pages that the trees are fitted on at most.
FIT_PAGES = 600
PART = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|textarea)(?=[\s/>])[^>]*(?<!/)>.*?(?:</\1\s*>|\Z)"
                  r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?)*+)>|<[!?/][^>]*>|<[a-zA-Z!?/][^>]*+\Z|[^<]+|<",
                  re.S | re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Elements that are left out with all they hold, if they are closed.
SKIPPED = frozenset("script style textarea noscript template svg iframe select object".split())
#: Elements that end an open element of the same kind of content.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
BREAKS_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol "
                     "p pre section table ul".split())
HIDDEN = frozenset("head title button input".split())
ARTICLE_TAGS = frozenset("article main".split())
OTHER_TAGS = frozenset("nav header footer aside form menu dialog".split())
ARTICLE_WORDS = re.compile(r"article|content|body|entry|main|post|story|text")
OTHER_WORDS = re.compile(r"\bads?\b|advert|banner|breadcrumb|comment|consent|cookie|discuss|footer|form|header|menu|modal|nav|newsletter|"
                         r"notice|popup|promo|related|repl(?:y|ies)|share|sidebar|social|sponsor|subscribe|widget")
SPACE = re.compile(r"\s+")
SENTENCE_MARKS = re.compile(r"[.,;!?\u3001\u3002]")
#: Places of the features that come from names in the markup.
NAME_FEATURES = (9, 10, 11, 12, 16)
#: Characters of pages that are held as trees at once.
PAGES_AT_ONCE = 1_000_000


@dataclass
class Element:
    tag: str
    attributes: str
    parent: "Element | None"
    parts: list = field(default_factory=list)  # elements and texts in page order
    chars: int = 0
    link_chars: int = 0
    elements: int = 0
    paragraphs: int = 0
    marks: int = 0
    depth: int = 1
    article: int = 0  # how many of the element and its ancestors are named as an article, or as something else
    other: int = 0
    in_article: bool = False
    holds_article: bool = False
    hidden: bool = False
    children: list = field(default_factory=list)
    tags: Counter = field(default_factory=Counter)  # of the children


def unwrap_unclosed(element: Element, end: Element) -> None:
    """From ``element`` up to below ``end``, put what unclosed skipped elements hold into their parents."""
    while element is not end:
        if element.tag in SKIPPED:
            for part in element.parts:
                if isinstance(part, Element):
                    part.parent = element.parent
            element.parent.parts[-1:] = element.parts
        element = element.parent


def parse(page: str) -> Element:
    """The tree of a page's elements. Unclosed and misplaced tags are tolerated as browsers do, roughly.

    An unclosed script, style, text area or comment runs to the end of the page.
    Other skipped elements without an end tag count as empty, so no text after them is lost.
    """
    root = here = Element("html", "", None)
    for found in PART.finditer(page):
        token, tag = found[0], (found[3] or "").lower()
        if not token.startswith("<") or token == "<":
            here.parts.append(html.unescape(token))
        elif tag and found[2]:
            up = here
            while up.parent and up.tag != tag:
                up = up.parent
            if up.parent:
                unwrap_unclosed(here, up)
                if tag in SKIPPED:
                    up.parent.parts.pop()
                here = up.parent
        elif tag in SKIPPED and found[4].endswith("/"):
            continue
        elif tag and tag != "html":
            closed = CLOSES.get(tag, set()) | ({"p"} if tag in BREAKS_P else set())
            up = here
            while up.parent and (up.tag in INLINE or up.tag in closed):
                if up.tag in closed:
                    here = up.parent
                    break
                up = up.parent
            new = Element(tag, found[4].lower(), here)
            here.parts.append(new)
            if tag not in VOID and not found[4].endswith("/"):
                here = new
    unwrap_unclosed(here, root)
    return root


def blocks_of(root: Element) -> list[Element]:
    """All block elements, parents first, with what their ancestors say and their sums over the subtree filled in."""
    order, stack = [], [root]
    while stack:
        element = stack.pop()
        order.append(element)
        up = element.parent
        element.article = element.tag in ARTICLE_TAGS or bool(ARTICLE_WORDS.search(element.attributes))
        element.other = element.tag in OTHER_TAGS or bool(OTHER_WORDS.search(element.attributes))
        element.in_article, element.hidden = element.tag in ARTICLE_TAGS, element.tag in HIDDEN
        if up:
            element.depth, element.article, element.other = up.depth + 1, up.article + element.article, up.other + element.other
            element.in_article, element.hidden = element.in_article or up.in_article, element.hidden or up.hidden
        element.children = [p for p in element.parts if isinstance(p, Element)]
        element.tags = Counter(c.tag for c in element.children)
        stack.extend(reversed(element.children))
    for element in reversed(order):
        own = [SPACE.sub(" ", p).strip() for p in element.parts if isinstance(p, str)]
        children = element.children
        element.chars = sum(map(len, own)) + sum(c.chars for c in children)
        element.marks = sum(len(SENTENCE_MARKS.findall(t)) for t in own) + sum(c.marks for c in children)
        element.link_chars = element.chars if element.tag == "a" else sum(c.link_chars for c in children)
        element.elements = 1 + sum(c.elements for c in children)
        element.paragraphs = (element.tag == "p") + sum(c.paragraphs for c in children)
        element.holds_article = (element.in_article and not element.other) or any(c.holds_article for c in children)
    return [e for e in order if e.tag not in INLINE and not e.hidden]


def features(element: Element, root: Element) -> list[float]:
    """Numbers that describe an element: its subtree, attributes, depth, ancestors and siblings."""
    total, up = max(root.chars, 1), element.parent
    siblings, alike = (len(up.children), up.tags[element.tag]) if up else (1, 1)
    around = up.chars if up else element.chars
    return [math.log1p(element.chars), element.chars / total, element.link_chars / max(element.chars, 1),
            element.chars / element.elements, element.paragraphs, element.depth, siblings, alike / siblings,
            around / total, element.article, element.other,
            float(element.tag in ARTICLE_TAGS), float(element.tag in OTHER_TAGS),
            float(element.tag in ("p", "h1", "h2", "h3", "blockquote", "pre")), float(element.tag in ("li", "ul", "ol")),
            element.marks / max(element.chars, 1), float(root.holds_article)]


def named_part(element: Element, root: Element) -> int | None:
    """1 in an article, 0 in what pages name otherwise and beside a named article, None where the markup doesn't say."""
    if element.other:
        return 0
    if element.in_article:
        return 1
    return 0 if root.holds_article and not element.holds_article else None


def examples(page: str | None) -> list[tuple[float, list[float]]]:
    """The label and features of each element whose part is named, and the same without any names."""
    root, out = parse(page or ""), []
    for block in blocks_of(root):
        label = named_part(block, root) if block.chars else None
        if label is not None:
            named = features(block, root)
            out += [(float(label), named), (float(label), [0.0 if k in NAME_FEATURES else x for k, x in enumerate(named)])]
    return out


def block_texts(root: Element, kept: set[int]) -> list[str]:
    """The text of each block in page order, without what lies in elements that aren't kept."""
    out, line = [], []

    def end() -> None:
        if text := SPACE.sub(" ", "".join(line)).strip():
            out.append(text)
        line.clear()

    stack = [iter(root.parts)] if id(root) in kept else []
    ends = [True]
    while stack:
        part = next(stack[-1], None)
        if part is None:
            stack.pop()
            if ends.pop():
                end()
        elif isinstance(part, str):
            line.append(part)
        elif part.tag == "br":
            line.append(" ")
        elif part.tag in INLINE or id(part) in kept:
            block = part.tag not in INLINE
            if block:
                end()
            stack.append(iter(part.parts))
            ends.append(block)
    return out


def tree_odds(trees: list, rows: np.ndarray) -> np.ndarray:
    """The boosted sum for each row; a tree is (feature, threshold, left, right) or a number."""

    def walk(tree, mine: np.ndarray) -> np.ndarray:
        if isinstance(tree, float) or not len(mine):
            return np.full(len(mine), tree if isinstance(tree, float) else 0.0)
        left = mine[:, tree[0]] <= tree[1]
        out = np.empty(len(mine))
        out[left], out[~left] = walk(tree[2], mine[left]), walk(tree[3], mine[~left])
        return out

    return sum((weight * walk(tree, rows) for weight, tree in trees), np.zeros(len(rows)))


def main_texts(pages: list[str | None], trees: list) -> list[str]:
    """The article of each page: its blocks, joined by newlines. Pages without one give an empty text."""
    out, waiting, size = [], [], 0
    for place, page in enumerate(pages):
        root = parse(page or "")
        waiting.append((root, blocks_of(root)))
        size += len(page or "")
        if size >= PAGES_AT_ONCE or place == len(pages) - 1:
            rows = [features(b, root) for root, blocks in waiting for b in blocks]
            odds = tree_odds(trees, np.array(rows)).tolist()
            for root, blocks in waiting:
                out.append(decode(root, blocks, odds[:len(blocks)]))
                del odds[:len(blocks)]
            waiting, size = [], 0
    return out


def main_text(page: str | None, trees: list) -> str:
    """The article of one page."""
    return main_texts([page], trees)[0]


def decode(root: Element, blocks: list[Element], odds: list[float]) -> str:
    """The text of the subtrees that are worth keeping, by the odds of their blocks."""
    own = {id(b): sum(len(SPACE.sub(" ", p).strip()) for p in b.parts if isinstance(p, str))
           + sum(c.chars for c in b.parts if isinstance(c, Element) and c.tag in INLINE) for b in blocks}
    gain, below = {}, {}
    for block, odd in zip(reversed(blocks), reversed(odds)):
        # A block without text of its own costs nothing, so it is kept for the sake of what it holds.
        gain[id(block)] = odd * own[id(block)] + below.get(id(block), 0.0)
        up = block.parent
        while up and up.tag in INLINE:
            up = up.parent
        if up and gain[id(block)] > 0:
            below[id(up)] = below.get(id(up), 0.0) + gain[id(block)]
    return "\n".join(block_texts(root, {k for k, v in gain.items() if v > 0}))


def fit_trees(pages: DataFrame, rows: int = FIT_PAGES) -> list:
    """Boosted trees from the named parts of at most ``rows`` pages, chosen by a hash of page_id."""

    def describe(batches):
        for batch in batches:
            out = [row for page in batch.column("html").to_pylist() for row in examples(page)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in out], pa.float64()),
                                              pa.array([r[1] for r in out], pa.list_(pa.float64()))], names=["label", "x"])

    chosen = pages.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(rows)
    known = saved(pages.join(F.broadcast(chosen), "page_id", "left_semi").select("html").mapInArrow(describe, "label DOUBLE, x ARRAY<DOUBLE>"), "elements")
    if known.select("label").distinct().count() < 2:  # nothing to learn from: go by the names alone
        return [(1.0, (10, 0.5, 1.0, -1.0))]
    model = GBTClassifier(maxIter=12, maxDepth=5, stepSize=0.3, seed=5, maxBins=32, cacheNodeIds=False).fit(
        known.select("label", array_to_vector("x").alias("features")))

    def plain(node):
        if node.numDescendants() == 0:
            return float(node.prediction())
        split = node.split()
        return split.featureIndex(), float(split.threshold()), plain(node.leftChild()), plain(node.rightChild())

    return [(w, plain(t._java_obj.rootNode())) for w, t in zip(model.treeWeights, model.trees)]


def page_texts(pages: DataFrame, trees: list) -> DataFrame:
    """(page_id, url, text, n_chars) for every page; a null page has an empty text."""

    def run(batches):
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                texts = main_texts(part.column("html").to_pylist(), trees)
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                                                  pa.array([len(t) for t in texts], pa.int64())],
                                                 names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        run, "page_id LONG, url STRING, text STRING, n_chars LONG")


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_corpus(spark, tables_dir, "pages")
    return page_texts(pages, fit_trees(pages))
