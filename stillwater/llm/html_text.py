"""Main text of web pages: flat text blocks, told from boilerplate by a small decision tree.

A page becomes a row of blocks. Each is described by its words and link density,
those of its neighbours and the elements around it. The tree is trained on the
labelled blocks below when a task starts.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stillwater.llm.batches import add_from_text

_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)")
_TAG_STOP = re.compile(r"[>\"']")
# Elements whose content is no text of the page, markup in it included.
_OPAQUE = {
    name: re.compile(rf"</{name}\s*>", re.IGNORECASE)
    for name in ("script", "style", "noscript", "template", "textarea", "select", "svg", "head")
}
# Elements that stand within a line; all others end a block.
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
_ARTICLE = frozenset("article main".split())
_AROUND = frozenset("nav header footer aside form menu dialog button".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose end tag may be missing; they do not enclose other blocks here.
_LOOSE = frozenset("p li dt dd tr td th option thead tbody tfoot".split())
# Class names, ids and roles of elements beside the main text, alone or joined by hyphens to each other or to NAME_PARTS.
BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie
    cookies disclaimer footer header menu nav navbar navigation newsletter notice popup promo promos promotion related replies reply share
    sharing sidebar social sponsor sponsored sponsors subscribe widget widgets""".split()
)
NAME_PARTS = frozenset(
    """area article articles bar bottom box btn button buttons consent container content form global icons inner item items left link links list
    main message page post posts primary reader right secondary section signup site slot sticky text top unit user wrap wrapper""".split()
)
# Names of elements that hold the main text; layout names beside them describe the page around it.
_NAMED_MAIN = re.compile(r"(?:(?:main|site|page|entry|post|article|story)-)?(?:content|main|article)(?:-(?:area|wrapper|wrap|container|body))?")
_LAYOUT = re.compile(r"(?:(?:left|right)-)?(?:sidebar|header|footer|menu|nav)(?:-(?:left|right|top|fixed))?")
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

FEATURES = "words link_density words_before links_before words_after links_after in_article in_boilerplate".split()
# Labelled blocks of typical pages: the features above, then 1 for main text.
LABELLED_BLOCKS = """
 8 0.0  0 0.0 40 0.0 1 0 1
40 0.0  8 0.0 55 0.0 1 0 1
 1 0.0 60 0.0 30 0.0 1 0 1
 3 0.0 12 0.0  2 0.0 1 0 1
90 0.1 40 0.0 20 0.0 1 0 1
25 0.3 40 0.0 60 0.1 1 0 1
 6 0.0 30 0.0  9 0.0 1 0 1
 2 1.0 30 0.0 35 0.0 1 0 1
60 0.0  9 0.0  4 0.5 1 0 1
30 0.0 20 0.0  1 0.0 1 0 1
 1 0.0  1 0.0  1 0.0 1 0 1
 9 0.0  5 0.0  0 0.0 1 0 1
 4 0.0 30 0.0  2 1.0 1 0 1
50 0.0  1 0.0  9 0.9 1 0 1
 3 1.0 12 0.2  1 1.0 1 0 1
 1 1.0  1 1.0  1 1.0 1 1 0
 9 0.0 50 0.0 20 0.0 1 1 0
45 0.0 30 0.0 30 0.0 1 1 0
20 0.1  5 0.0 15 0.0 1 1 0
 1 1.0  0 0.0  1 1.0 0 1 0
 1 1.0  1 1.0  1 1.0 0 1 0
 9 0.0  1 1.0 10 0.0 0 1 0
30 0.0 50 0.0  8 0.2 0 1 0
12 0.2 45 0.0  0 0.0 0 1 0
55 0.0 20 0.0 35 0.0 0 1 0
50 0.0  8 0.0 45 0.0 0 0 1
35 0.1 50 0.0 60 0.0 0 0 1
18 0.0 60 0.0 40 0.0 0 0 1
 7 0.0 45 0.0 50 0.0 0 0 1
70 0.0  2 1.0  3 1.0 0 0 1
 2 1.0  2 1.0  3 1.0 0 0 0
 3 1.0  1 1.0 20 0.9 0 0 0
20 0.9  5 1.0  6 0.8 0 0 0
 5 0.0  2 1.0  4 1.0 0 0 0
 6 0.2  3 0.0  0 0.0 0 0 0
 4 0.0  0 0.0  3 1.0 0 0 0
12 0.8 60 0.0  9 0.9 0 0 0
"""
# Words and link density of further blocks outside articles, and of what may stand on either side of them.
PLAIN_BLOCKS = [(1, 0.0), (4, 0.0), (9, 0.0), (10, 0.0), (14, 0.0), (25, 0.1), (30, 0.4), (45, 0.0)]
NEIGHBOURS = [(0, 0.0), (1, 1.0), (3, 1.0), (9, 0.9), (2, 0.0), (6, 0.0), (28, 0.0), (60, 0.0)]


def _names_boilerplate(element: str, attributes: str) -> bool:
    """Whether class, id or role of an element say that it holds no main text."""
    names = " ".join("".join(x) for x in _NAMES.findall(attributes)).lower().replace("_", "-").split()
    if element in _ARTICLE or any(_NAMED_MAIN.fullmatch(x) for x in names):
        names = [x for x in names if not _LAYOUT.fullmatch(x)]
    return any(not BOILERPLATE_NAMES.isdisjoint(parts) and parts <= BOILERPLATE_NAMES | NAME_PARTS for parts in (set(x.split("-")) for x in names))


@dataclass
class Block:
    text: str
    words: int
    link_density: float
    in_article: bool
    in_boilerplate: bool


def _tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """Texts as ("", "", text), and tags as (slash or "", name, attributes); comments and scripts are left out.

    The page is read once from start to end. A quote opens a value only after an
    equals sign, and one that is never closed is an ordinary character.
    """
    at, size = 0, len(page)
    unclosed: set[str] = set()  # characters that don't occur from here on
    while at < size:
        start = page.find("<", at)
        if start < 0 or ">" in unclosed:
            yield "", "", page[at:]
            return
        if start > at:
            yield "", "", page[at:start]
        tag = _TAG.match(page, start)
        if not tag:
            if page.startswith("<!--", start):
                end = page.find("-->", start + 4)
                at = end + 3 if end >= 0 else size
            elif page[start + 1 : start + 2] in ("!", "?", "/"):
                if (end := page.find(">", start)) < 0:
                    unclosed.add(">")
                at = max(start, end + 1)
            else:
                yield "", "", "<"
                at = start + 1
            continue
        end = tag.end()
        while (stop := _TAG_STOP.search(page, end)) and (quote := stop[0]) != ">":
            end = stop.end()
            if quote not in unclosed and page[max(tag.end(), stop.start() - 20) : stop.start()].rstrip().endswith("="):
                closing = page.find(quote, end)
                if closing < 0:
                    unclosed.add(quote)
                else:
                    end = closing + 1
        if not stop:
            unclosed.add(">")
            at = start
            continue
        name, attributes, at = tag[2].lower(), page[tag.end() : stop.start()], stop.end()
        if name in _OPAQUE and not tag[1]:
            closing = _OPAQUE[name].search(page, at)
            at = closing.end() if closing else size
        elif name not in _OPAQUE:
            yield tag[1], name, attributes


@dataclass
class _Aside:
    """An element that its kind or its names call boilerplate."""

    around: int  # the one around it, -1 for none
    by_name: bool
    in_article: bool
    words: int = 0
    blocks: int = 0
    holds_article: bool = False


def _judge(asides: list[_Aside], words: int, articles: int) -> list[bool]:
    """Whether each of ``asides``, or one around it, is boilerplate.

    A name does not count on an element with most of the page's text in several
    blocks, unless the page has an article that it does not hold.
    """
    for aside in reversed(asides):  # inner ones come later
        if aside.around >= 0:
            outer = asides[aside.around]
            outer.words += aside.words
            outer.blocks += aside.blocks
            outer.holds_article |= aside.holds_article
    out: list[bool] = []
    for x in asides:
        main = x.by_name and 2 * x.words > words and x.blocks > 2 and not x.in_article and (x.holds_article or not articles)
        out.append(not main or x.around >= 0 and out[x.around])
    return out


def blocks(page: str) -> list[Block]:
    """The page's text blocks in order, character references decoded and white space joined."""
    found: list[tuple[Block, int]] = []
    asides: list[_Aside] = []
    around: list[tuple[str, bool, int]] = []  # open elements: name, in an article, innermost of asides
    open_names: Counter[str] = Counter()
    in_article, aside, articles = False, -1, 0
    text: list[str] = []
    linked: list[str] = []
    in_link = False

    def end_block() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            size = len(joined.split())
            links = len(html.unescape(" ".join(linked)).split())
            found.append((Block(joined, size, min(1.0, links / size), in_article, False), aside))
            if aside >= 0:
                asides[aside].words += size
                asides[aside].blocks += 1
        text.clear()
        linked.clear()

    for slash, name, value in _tokens(page):
        if not name:
            text.append(value)
            if in_link:
                linked.append(value)
            continue
        if name == "a":
            in_link = not slash
        if name in _INLINE:
            if name == "br":
                text.append(" ")
            continue
        end_block()
        if name in _VOID or name in _LOOSE:
            continue
        if not slash:
            around.append((name, in_article, aside))
            open_names[name] += 1
            named = name not in _AROUND and name not in ("body", "html") and _names_boilerplate(name, value)
            if named or name in _AROUND:
                asides.append(_Aside(aside, named or name == "form", in_article))
                aside = len(asides) - 1
            if name in _ARTICLE:
                in_article = True
                articles += 1
                if aside >= 0:
                    asides[aside].holds_article = True
        elif open_names[name]:
            closed = ""
            while closed != name:
                closed, in_article, aside = around.pop()
                open_names[closed] -= 1
    end_block()
    verdicts = _judge(asides, sum(b.words for b, _ in found), articles)
    return [replace(b, in_boilerplate=verdicts[inner]) if inner >= 0 else b for b, inner in found]


def features(found: list[Block]) -> np.ndarray:
    """A row of FEATURES for each block."""
    own = np.array([(b.words, b.link_density) for b in found], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    flags = np.array([(b.in_article, b.in_boilerplate) for b in found], float).reshape(-1, 2)
    return np.hstack((own, np.vstack((edge, own))[:-1], np.vstack((own, edge))[1:], flags))


@dataclass
class Tree:
    """A node: rows whose ``feature`` is at most ``threshold`` go to ``low``, others to ``high``; a leaf has a label."""

    label: bool
    feature: int = -1
    threshold: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    @classmethod
    def grown(cls, rows: np.ndarray, labels: np.ndarray, depth: int = 5) -> Tree:
        """Splits by the threshold that leaves the least Gini impurity, until a node is pure."""
        node = cls(bool(labels.mean() >= 0.5))
        best = len(labels) * labels.mean() * (1 - labels.mean()) - 1e-9
        if depth == 0 or best <= 0:
            return node
        for feature in range(rows.shape[1]):
            values = np.unique(rows[:, feature])
            for threshold in (values[1:] + values[:-1]) / 2:
                low = rows[:, feature] <= threshold
                left = sum(part.sum() * (1 - part.mean()) for part in (labels[low], labels[~low]))
                if left < best:
                    best, node.feature, node.threshold = left, feature, threshold
        if node.feature >= 0:
            low = rows[:, node.feature] <= node.threshold
            node.low, node.high = (cls.grown(rows[side], labels[side], depth - 1) for side in (low, ~low))
        return node

    def predict(self, rows: np.ndarray) -> np.ndarray:
        if self.feature < 0:
            return np.full(len(rows), self.label)
        low = rows[:, self.feature] <= self.threshold
        return np.where(low, self.low.predict(rows), self.high.predict(rows))


def _plain_blocks() -> list[tuple[float, ...]]:
    """PLAIN_BLOCKS between all NEIGHBOURS, labelled: paragraphs are main text, and so are headings
    and list items, which are short, unless links are all that stands beside them."""
    rows = []
    for (words, links), before, after in product(PLAIN_BLOCKS, NEIGHBOURS, NEIGHBOURS):
        beside = [density > 0.5 for size, density in (before, after) if size]
        rows.append((words, links, *before, *after, 0, 0, words >= 10 or not beside or not all(beside)))
    return rows


def trained_tree() -> Tree:
    """The tree of LABELLED_BLOCKS and PLAIN_BLOCKS."""
    table = np.array([*(line.split() for line in LABELLED_BLOCKS.strip().splitlines()), *_plain_blocks()], float)
    return Tree.grown(table[:, :-1], table[:, -1], depth=9)


def add_main_text(pages: DataFrame, into: str = "main_text", page: str = "html") -> DataFrame:
    """``pages`` with the main text of each whole page, a line for each block; empty if there is none or no page."""

    def make():
        tree = trained_tree()

        def apply(texts: list[bytes]) -> pa.Array:
            found = [blocks(x.decode()) for x in texts]
            kept = tree.predict(np.vstack([np.empty((0, len(FEATURES))), *map(features, found)])).tolist()
            verdicts = iter(kept)
            return pa.array(["\n".join([b.text for b in page_blocks if next(verdicts)]) for page_blocks in found], pa.string())

        return apply

    return add_from_text(pages, make, "string", into, page)
