"""The main text of web pages, by boosted trees over the nodes of each page.

Every block-level element gets features of its subtree, its names, its place and its siblings. The trees
say how likely it belongs to the article, and a dynamic program over the page picks the likeliest labels
that agree: what lies below a dropped element is dropped too, and an article only ends downwards.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstack.llm.boosted_trees import BoostedTrees, train_boosted_trees
from tripstack.llm.components import hashed_sample

#: The classifier learns from so many pages, those with the smallest hashes.
TRAIN_PAGES = 300
#: How much surer than usual the trees must be to drop an element inside an article.
BREAK = 4.0

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_HIDDEN = frozenset("head title script style noscript template iframe svg button select option textarea".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split()
)
_HEADING = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words in tags, classes, ids and roles of what surrounds an article, and of an article.
_AROUND = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs header footer aside sidebar side notice cookie cookies consent banner alert "
    "ad ads adv advert adverts advertisement sponsor sponsored promo promotion form search login signup subscribe newsletter "
    "comment comments reply replies discussion disqus share social related recommended widget popup modal toolbar pagination".split()
)
_ARTICLE = frozenset("article main content post entry story text articlebody".split())
#: Elements that hold the article rather than stand beside it.
_HOLDERS = frozenset("article main h1".split())
_WORD = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")


@dataclass
class _Node:
    """A block-level element: its name's meaning, and what lies directly in it or below it."""

    tag: str
    parent: int
    depth: int
    around: bool
    article: bool
    hidden: bool
    chars: int = 0
    linked: int = 0
    stops: int = 0
    tags: int = 1
    holder: bool = False


class _Page(HTMLParser):
    """Block-level elements of a page and the pieces of text between their tags, in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [_Node("", -1, 0, False, False, False)]
        self.blocks: list[tuple[int, list[str]]] = []
        self._open = [("", 0)]
        self._links = 0
        self._new = True
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID or tag in _INLINE:
            self.nodes[self._open[-1][1]].tags += 1
            if tag == "br":
                self.handle_data(" ")
            elif tag in _INLINE:
                self._open.append((tag, self._open[-1][1]))
                self._links += tag == "a"
            return
        self._new = True
        if tag in ("p", "li") or any(name == "p" for name, _ in self._open):
            self._end("p" if tag != "li" else "li", within=("ul", "ol", "table", "td", "article", "section", "div"))
        names = " ".join([tag, *(value for key, value in attrs if key in ("class", "id", "role") and value)]).lower()
        words = set(_WORD.findall(names))
        above = self._open[-1][1]
        parent = self.nodes[above]
        hidden = parent.hidden or tag in _HIDDEN
        self.nodes.append(_Node(tag, above, parent.depth + 1, bool(words & _AROUND), bool(words & _ARTICLE), hidden))
        self._open.append((tag, len(self.nodes) - 1))

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self._new = True
        self._end(tag)

    def _end(self, tag: str, within: tuple[str, ...] = ()) -> None:
        """Close the innermost open element of this tag and all it holds; stop looking at an element of ``within``."""
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at][0] == tag:
                self._links -= sum(name == "a" for name, _ in self._open[at:])
                del self._open[at:]
                return
            if self._open[at][0] in within:
                return

    def handle_data(self, data: str) -> None:
        at = self._open[-1][1]
        node = self.nodes[at]
        if node.hidden:
            return
        if self._new or self.blocks[-1][0] != at:
            self.blocks.append((at, []))
            self._new = False
        self.blocks[-1][1].append(data)
        size = len(data.strip())
        node.chars += size
        node.linked += size if self._links else 0
        node.stops += data.count(".") + data.count(",")

    def features(self) -> np.ndarray:
        """One row for each node; counts cover its whole subtree."""
        nodes = self.nodes
        for node in reversed(nodes[1:]):
            above = nodes[node.parent]
            above.chars += node.chars
            above.linked += node.linked
            above.stops += node.stops
            above.tags += node.tags
            above.holder |= node.holder or (node.tag in _HOLDERS and not node.around)
        for node in nodes[1:]:
            # names like "with-sidebar" or a form around the whole page say nothing about the article in it
            if node.tag == "body" or (node.holder and 2 * node.chars > nodes[0].chars):
                node.around = False
        same = Counter((node.parent, node.tag) for node in nodes[1:])
        rows, flags = [], [(False, False)]
        for node in nodes[1:]:
            around, article = flags[node.parent]
            above = nodes[node.parent]
            rows.append((
                node.around, around, node.article, article, np.log1p(node.chars), node.linked / (node.chars + 1),
                node.tags / (node.chars + 20), node.stops / (node.chars + 20), node.depth, same[node.parent, node.tag],
                node.chars / (above.chars + 1), node.tag in _HEADING,
            ))
            flags.append((around or node.around, article or node.article))
        return np.array([(0.0,) * 12, *rows], dtype=np.float32)

    def text(self, log_odds: np.ndarray) -> str:
        """The blocks of the likeliest consistent labelling, one on each line."""
        # labels: 0 outside but may hold the article, 1 in the article, 2 dropped with all below
        nodes = self.nodes
        inside = np.clip(log_odds, -8, 8)
        score = np.stack([-inside, inside, -inside + 1e-3], axis=1)
        score[[node.hidden for node in nodes]] = [0, -1e9, 0]
        score[0] = [0, -1e9, -1e9]
        score = score.tolist()
        for at in range(len(nodes) - 1, 0, -1):
            a, b, c = score[at]
            up = score[nodes[at].parent]
            up[0] += max(a, b, c)
            up[1] += max(b, c - BREAK)
            up[2] += c
        label = [0] * len(nodes)
        for at in range(1, len(nodes)):
            lowest = label[nodes[at].parent]
            if lowest == 1:
                score[at][2] -= BREAK
            label[at] = max(range(lowest, 3), key=score[at].__getitem__)
        lines = (_SPACE.sub(" ", "".join(parts)).strip() for at, parts in self.blocks if label[at] == 1)
        return "\n".join(line for line in lines if line)


def train_page_model(pages: DataFrame, html_col: str = "html") -> BoostedTrees:
    """Learn what belongs to an article from pages that mark it by name.

    The pages' own names are the labels. Half of the rows then lose their names, so that density and place
    must tell; others are renamed to something that surrounds articles, and so no longer belong.
    """
    sample = hashed_sample(pages.select(F.col(html_col).alias("html")), "html", TRAIN_PAGES)
    rows = [_Page(row.html).features()[1:] for row in sample.toLocalIterator()]
    x = np.concatenate([np.zeros((0, 12), np.float32), *rows])
    y = ((x[:, 2] + x[:, 3] > 0) & (x[:, 0] + x[:, 1] == 0)).astype(float)
    plain, renamed = x.copy(), x[y == 1]
    plain[:, :4] = 0
    renamed[:, 0] = 1
    below = x[y == 1]
    below[:, 1] = 1
    return train_boosted_trees(np.concatenate([x, plain, renamed, below]), np.concatenate([y, y, np.zeros(2 * len(renamed))]))


def main_text(html: Column, model: BoostedTrees) -> Column:
    """The article of each page: its blocks in page order, one on each line, without what surrounds it.

    Null and empty pages, and pages without an article, give an empty text.
    """

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = []
            for at in range(0, len(batch), 200):
                pages = [_Page(page or "") for page in batch.iloc[at : at + 200]]
                rows = [page.features() for page in pages]
                odds = np.split(model.log_odds(np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1])
                texts += [page.text(part) for page, part in zip(pages, odds)]
            yield pd.Series(texts, dtype=object)

    return extracted(html)
