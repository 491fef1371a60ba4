"""Main text of web pages, by boosted trees over the elements of each page.

Every element is described by its subtree (text, links, density), the words in
its tag, class and id, its depth and its siblings.  Gradient-boosted trees give
each element the odds that it belongs to the article.  Those odds are decoded
over the whole tree at once: an element is only kept if its parent is, and the
choice with the best total wins, so no part of a dropped element survives.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from strata.llm.page_layouts import labelled_pages

COMMENTS = r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)"
#: Comments and tags; the last group is a tag that doesn't end.  In loose markup a quote doesn't hide the end of a tag.
MARKUP = re.compile(COMMENTS + r"""((?:[^"'>]|"[^"]*+"|'[^']*+')*+)>|(<[/!?a-zA-Z])""", re.S)
LOOSE_MARKUP = re.compile(COMMENTS + r"([^>]*+)>|(<[/!?a-zA-Z])", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements whose content is never text.
UNREAD = frozenset("script style noscript template textarea select svg iframe object canvas video audio".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand inside a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br img".split())
#: Elements that a new one of the listed kind closes, and those it cannot close them through.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "body": ({"head"}, set())}


@dataclass
class Node:
    """One block-level element, or an inline one with a class or id of its own."""

    tag: str
    parent: int
    depth: int
    names: tuple[str, ...]
    aside: bool
    start: int          # characters of text before it
    text: int = 0       # characters of text in its subtree
    own: int = 0        # of these, directly in it
    linked: int = 0     # of these, in links
    stops: int = 0      # punctuation marks in its subtree
    nodes: int = 1
    inputs: int = 0


def parse_page(page: str) -> tuple[list[Node], list[tuple[int, int, str]]]:
    """The page's elements in order, and its texts as (element, block, text).

    Unclosed and misplaced tags are handled as browsers do in the common cases.
    Texts with the same block number stand in one line of text.
    """
    nodes, texts = [Node("", -1, 0, (), False, 0)], []
    stack: list[tuple[str, int]] = [("", 0)]
    # Where in the stack each tag is open.
    opened: defaultdict[str, list[int]] = defaultdict(list)
    block = total = links = at = 0

    def read(text: str) -> None:
        nonlocal total
        if text and not text.isspace():
            node = nodes[stack[-1][1]]
            size = len(text)
            texts.append((stack[-1][1], block, text))
            node.own += size
            node.text += size
            node.linked += size * (links > 0)
            node.stops += text.count(".") + text.count(",")
            total += size
        elif text:
            texts.append((stack[-1][1], block, " "))

    def close(depth: int) -> None:
        nonlocal links, block
        while len(stack) > depth:
            tag, index = stack.pop()
            opened[tag].pop()
            links -= tag == "a"
            block += tag not in INLINE
            if index != stack[-1][1]:
                node, parent = nodes[index], nodes[stack[-1][1]]
                parent.text += node.text
                parent.linked += node.linked
                parent.stops += node.stops
                parent.nodes += node.nodes
                parent.inputs += node.inputs

    markup = MARKUP
    while found := markup.search(page, at):
        closing, tag, attributes, endless = found.groups()
        if endless:
            # A quote stays open to the end of the page, or no tag ends any more.
            if markup is LOOSE_MARKUP:
                break
            markup = LOOSE_MARKUP
            continue
        read(page[at:found.start()])
        at = found.end()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            if opened[tag]:
                close(opened[tag][-1])
            continue
        if tag in UNREAD and not attributes.endswith("/"):
            end = re.compile(f"</{tag}", re.I).search(page, at)
            at = page.find(">", end.end()) + 1 or len(page) if end else len(page)
            continue
        if tag in EMPTY:
            nodes[stack[-1][1]].inputs += tag == "input"
            block += tag == "hr"
            if tag == "br":
                texts.append((stack[-1][1], block, " "))
            continue
        inline = tag in INLINE
        if not inline:
            shut, within = CLOSES.get(tag, (frozenset(), frozenset()))
            edge = max((opened[t][-1] for t in (within if tag in CLOSES else ("table", "td", "th")) if opened[t]), default=0)
            ended = [opened[t][at_edge] for t in {"p", *shut} if (at_edge := bisect_right(opened[t], edge)) < len(opened[t])]
            if ended:
                close(min(ended))
            block += 1
        names = tuple(t.lower() for m in NAMES.findall(attributes) for t in TOKEN.findall(max(m))) if attributes else ()
        if inline and (not names or tag == "a"):
            index = stack[-1][1]
        else:
            index, parent = len(nodes), stack[-1][1]
            nodes.append(Node(tag, parent, nodes[parent].depth + 1, names, "data-aside" in attributes, total))
        links += tag == "a"
        nodes[index].inputs += tag in ("button", "label")
        opened[tag].append(len(stack))
        stack.append((tag, index))
    read(page[at:])
    close(1)
    return nodes, texts


def describe_nodes(nodes: list[Node], odds: dict[str, float]) -> np.ndarray:
    """Features of every element of a page."""
    column = np.array([(n.parent, n.depth, n.start, n.text, n.own, n.linked, n.stops, n.nodes, n.inputs) for n in nodes], float).T
    parent, depth, start, text, own, linked, stops, count, inputs = column
    parent = np.maximum(parent, 0).astype(int)
    tag = np.array([odds.get("<" + n.tag, 0.0) for n in nodes])
    names = np.array([min((odds.get(t, 0.0) for t in n.names), default=0.0) for n in nodes])
    good = np.array([max((odds.get(t, 0.0) for t in n.names), default=0.0) for n in nodes])
    known = np.full(len(nodes), float(any(t in odds for n in nodes for t in n.names)))
    around = names.tolist()
    for i in range(1, len(nodes)):
        around[i] = min(around[i], around[nodes[i].parent])
    siblings = np.bincount(parent, minlength=len(nodes))[parent]
    kinds = Counter((n.parent, n.tag) for n in nodes)
    alike = np.array([kinds[n.parent, n.tag] for n in nodes]) / siblings
    mean = np.bincount(parent, text, len(nodes))[parent] / siblings
    whole = max(1.0, text[0])
    return np.stack([depth, np.log1p(text), np.log1p(own), linked / np.maximum(1, text), stops / np.maximum(1, text),
                     np.log1p(count), np.log1p(text / count), inputs / count, tag, names, good, tag[parent], np.array(around)[parent],
                     siblings, alike, np.log1p(text) - np.log1p(mean), text / whole, start / whole, known], 1)


@dataclass
class PageModel:
    """Token odds and boosted trees; every tree is a full list of nodes (feature, threshold, left, right, value)."""

    odds: dict[str, float]
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log odds that each element belongs to the article."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for root in self.roots:
            at = np.full(len(x), root)
            for _ in range(self.depth):
                at = np.where(x[rows, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
            total += self.value[at]
        return 2 * total


def fit_pages(spark: SparkSession, pages: int = 1500, trees: int = 40, depth: int = 5) -> PageModel:
    """Train on labelled example pages; an element's label is whether neither it nor one around it is an aside."""
    parsed = [parse_page(p)[0] for p in labelled_pages(pages)]
    labels, seen = [], {True: Counter(), False: Counter()}
    for nodes in parsed:
        main: list[bool] = []
        for n in nodes:
            main.append(not n.aside and (n.parent < 0 or main[n.parent]))
            if n.parent < 0 or main[n.parent]:
                seen[main[-1]].update({"<" + n.tag, *n.names})
        labels.append(main)
    # Names seen a few times only would tell their own label.
    odds = {t: float(np.log((seen[True][t] + 0.5) / (seen[False][t] + 0.5))) for t, n in (seen[True] + seen[False]).items() if n >= 5}
    rows = [(x.tolist(), float(y)) for nodes, main in zip(parsed, labels)
            for x, y in zip(describe_nodes(nodes, odds), main)]
    table = spark.createDataFrame(rows, "features array<double>, label double").select(array_to_vector("features").alias("features"), "label")
    fitted = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.2, seed=5).fit(table)
    feature, threshold, left, right, value, roots = [], [], [], [], [], []

    def add(node, weight: float) -> int:
        at = len(value)
        for column, start in ((feature, 0), (threshold, 0.0), (left, at), (right, at), (value, weight * node.prediction())):
            column.append(start)
        if node.subtreeDepth():
            feature[at], threshold[at] = node.split().featureIndex(), node.split().threshold()
            left[at], right[at] = add(node.leftChild(), weight), add(node.rightChild(), weight)
        return at

    for tree, weight in zip(fitted.trees, fitted.treeWeights):
        roots.append(add(tree._call_java("rootNode"), weight))
    return PageModel(odds, *map(np.array, (feature, threshold, left, right, value, roots)), depth)


def decode_tree(nodes: list[Node], odds: np.ndarray) -> list[bool]:
    """Which elements to keep: the choice with the highest total odds in which every kept element's parent is kept."""
    best = odds.tolist()
    for i in range(len(nodes) - 1, 0, -1):
        if best[i] > 0:
            best[nodes[i].parent] += best[i]
    kept = [True]
    for i in range(1, len(nodes)):
        kept.append(best[i] > 0 and kept[nodes[i].parent])
    return kept


def join_blocks(texts: list[tuple[int, int, str]], kept: list[bool]) -> str:
    """Kept texts, one line per block, with character references decoded and white space as single spaces."""
    blocks: dict[int, list[str]] = {}
    for node, block, text in texts:
        if kept[node]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_text(pages: DataFrame, model: PageModel, html_column: str = "html") -> DataFrame:
    """Add the main text of every page as ``text`` and its length as ``n_chars``.

    Pages that are NULL, empty or hold no article have the text ''.  The new
    columns replace columns of the same names; all others stay.
    """
    pages = pages.drop("text", "n_chars")
    schema = StructType([*pages.schema.fields, StructField("text", StringType()), StructField("n_chars", LongType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256)
                parsed = [parse_page(p or "") for p in rows.column(html_column).to_pylist()]
                odds = model.score(np.concatenate([describe_nodes(nodes, model.odds) for nodes, _ in parsed]))
                found = []
                for (nodes, texts), own in zip(parsed, np.split(odds, np.cumsum([len(n) for n, _ in parsed])[:-1])):
                    found.append(join_blocks(texts, decode_tree(nodes, own)))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())], schema.names)

    return pages.mapInArrow(extract, schema)
