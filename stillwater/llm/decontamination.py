"""Benchmark decontamination: find and remove passages of test items in documents.

The items form one generalised suffix automaton over normalised words. Each
document is streamed through it once; the automaton's match length tells at
every word how long a passage of some item ends there.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwater.llm.batches import add_from_text

WINDOW = 10

# Words are runs of ASCII digits and letters and of anything beyond ASCII; A-Z count as a-z.
_NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
FOUND = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<first:bigint,last:bigint>>,cleaned:string>"


def normal_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMAL).split()


class ItemAutomaton:
    """Generalised suffix automaton of items; tells which windows of them end at a word.

    A window is ``window`` consecutive words of an item; an item of fewer words
    is one window as a whole, and an item without words has none. Most states have
    a single transition, so that it is kept in plain arrays, about 150 bytes for
    each word of the items.
    """

    def __init__(self, items: Iterable[bytes], window: int = WINDOW):
        self.window = window
        self.words: dict[bytes, int] = {}
        self.word, self.target = array("i", [-1]), array("i", [0])  # the first transition of each state
        self.more: dict[int, dict[int, int]] = {}  # all others
        self.link, self.length = array("i", [-1]), array("i", [0])
        listed = [array("i", [self.words.setdefault(w, len(self.words)) for w in normal_words(text)]) for text in items]
        for words in listed:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.shortest = min((min(window, len(words)) for words in listed if words), default=window)
        self._place_windows(listed)

    def _follow(self, state: int, word: int) -> int:
        """The state that ``word`` leads to, or 0."""
        if self.word[state] == word:
            return self.target[state]
        return more.get(word, 0) if (more := self.more.get(state)) else 0

    def _lead(self, state: int, word: int, target: int) -> None:
        if self.word[state] in (-1, word):
            self.word[state], self.target[state] = word, target
        else:
            self.more.setdefault(state, {})[word] = target

    def _new_state(self, length: int, link: int, like: int | None = None) -> int:
        new = len(self.length)
        self.length.append(length)
        self.link.append(link)
        self.word.append(-1 if like is None else self.word[like])
        self.target.append(0 if like is None else self.target[like])
        if like in self.more:
            self.more[new] = dict(self.more[like])
        return new

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for the strings of ``target`` that are no longer than ``state`` and ``word``."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new_state(self.length[state] + 1, self.link[target], target)
        self.link[target] = copy
        while state >= 0 and self._follow(state, word) == target:
            self._lead(state, word, copy)
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if known := self._follow(last, word):
            return self._split(last, word, known)
        new, state = self._new_state(self.length[last] + 1, 0), last
        while state >= 0 and not (known := self._follow(state, word)):
            self._lead(state, word, new)
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, known)
        return new

    def _place_windows(self, listed: list[array]) -> None:
        """Notes the windows at the states of their strings: their lengths and the numbers of their items."""
        found = array("i"), array("i"), array("i")
        for item, words in enumerate(listed):
            size, state, matched = min(self.window, len(words)), 0, 0
            for word in words:
                state, matched = self._follow(state, word), min(matched + 1, size)
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                if matched == size:
                    for column, value in zip(found, (state, size, item), strict=True):
                        column.append(value)
        windows = np.unique(np.array(found, np.int32).reshape(3, -1), axis=1)
        self.first = array("i", np.searchsorted(windows[0], np.arange(len(self.length) + 1)).astype(np.int32).tobytes())
        self.size, self.item = (array("i", row.tobytes()) for row in windows[1:])
        # For each state, the longest of its suffixes that is a window.
        self.shorter = array("i", bytes(4 * len(self.length)))
        for state in np.argsort(np.frombuffer(self.length, np.int32), kind="stable").tolist()[1:]:
            link = self.link[state]
            self.shorter[state] = link if self.first[link] < self.first[link + 1] else self.shorter[link]

    def _regions(self, words: list[bytes]) -> list[tuple[int, int]]:
        """The parts of ``words`` that can hold a window.

        A run of half a window's words that starts at every ``step``-th word lies
        inside any window there, and is then in an item too.
        """
        run = (self.shortest + 1) // 2
        step, known, out = self.shortest - run + 1, self.words.get, []
        for at in range(0, len(words) - run + 1, step):
            state = 0
            for word in words[at : at + run]:
                state = self._follow(state, known(word, -2))
                if not state:
                    break
            else:
                start = max(0, at + run - self.window)
                if out and out[-1][1] >= start:
                    start = out.pop()[0]
                out.append((start, min(len(words), at + self.window)))
        return out

    def scan(self, words: list[bytes]) -> tuple[set[int], list[tuple[int, int]]]:
        """The numbers of items with a window in ``words``, and the word ranges (first, past the last) that windows cover."""
        found: set[int] = set()
        spans: list[tuple[int, int]] = []
        for first, end in self._regions(words):
            self._stream(words[first:end], first, found, spans)
        return found, spans

    def _stream(self, words: list[bytes], offset: int, found: set[int], spans: list[tuple[int, int]]) -> None:
        """Follows ``words``, which start at ``offset``, through the automaton and adds what they match."""
        state = matched = 0
        for at, text in enumerate(words, offset):
            word = self.words.get(text, -2)
            target = self._follow(state, word)
            while not target and state:
                state = self.link[state]
                matched = self.length[state]
                target = self._follow(state, word)
            if not target:
                matched = 0
                continue
            matched += 1
            state = target
            longest, ending = 0, state
            while ending:
                for k in range(self.first[ending], self.first[ending + 1]):
                    if self.size[k] <= matched:
                        found.add(self.item[k])
                        longest = max(longest, self.size[k])
                ending = self.shorter[ending]
            if longest:
                first = at + 1 - longest
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append((first, at + 1))


def _without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the bytes from the first to the last word of each span."""
    normal, kept, at, word, done = text.translate(_NORMAL) + b" ", [], 0, 0, 0
    bounds = []
    while word < spans[-1][1]:
        while normal[at] == 32:
            at += 1
        end = normal.index(b" ", at)
        bounds.append((at, end))
        at, word = end, word + 1
    for first, last in spans:
        kept.append(text[done : bounds[first][0]])
        done = bounds[last - 1][1]
    return b"".join([*kept, text[done:]])


def find_items(
    docs: DataFrame,
    items: DataFrame,
    into: str = "leaks",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """``docs`` with a struct ``into``: what of the test items each document holds.

    Fields: ``n_words``; ``n_hit``, the words inside a window of an item;
    ``items``, the sorted ids of items with a window there, as text, and a null for
    each of them without an id; ``spans``, the word ranges (last included);
    ``cleaned``, the text without them (null if nothing was found). The items are
    test sets, which do not grow with the corpus: the driver reads them one by one
    and builds one automaton, which all workers share.
    """
    named = items.select(F.col(item_id).cast("string").alias("item"), F.encode(item_text, "UTF-8").alias("text")).where("text IS NOT NULL")
    ids: list[str | None] = []

    def bodies() -> Iterator[bytes]:
        for row in named.toLocalIterator():
            ids.append(row.item)
            yield bytes(row.text)

    shared = docs.sparkSession.sparkContext.broadcast((ItemAutomaton(bodies(), window), ids))

    def make():
        automaton, names = shared.value

        def listed(found: set[int]) -> list[str | None]:
            given = {names[i] for i in found} - {None}
            return [*sorted(given), *[None for i in found if names[i] is None]]

        def apply(texts: list[bytes]) -> pa.Array:
            words = [normal_words(x) for x in texts]
            results = [automaton.scan(own) for own in words]
            kind = pa.struct(
                [
                    ("n_words", pa.int64()),
                    ("n_hit", pa.int64()),
                    ("items", pa.list_(pa.string())),
                    ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                    ("cleaned", pa.string()),
                ]
            )
            rows = [
                {
                    "n_words": len(own),
                    "n_hit": sum(b - a for a, b in covered),
                    "items": listed(found),
                    "spans": [{"first": a, "last": b - 1} for a, b in covered],
                    "cleaned": _without(body, covered).decode() if covered else None,
                }
                for body, own, (found, covered) in zip(texts, words, results, strict=True)
            ]
            return pa.array(rows, kind)

        return apply

    return add_from_text(docs, make, FOUND, into, text)


def remove_items(
    docs: DataFrame, found: str = "leaks", text: str = "text", min_words: int = 1, max_coverage: float = 0.5
) -> DataFrame:
    """Applies the findings of :func:`find_items`: documents that items cover beyond
    ``max_coverage`` of their words go; others lose their covered passages if these
    hold at least ``min_words`` words together. The column ``found`` is dropped."""
    hit, words = F.col(f"{found}.n_hit"), F.col(f"{found}.n_words")
    cut = F.when((hit > 0) & (hit >= min_words), F.col(f"{found}.cleaned")).otherwise(F.col(text))
    return docs.where(hit <= max_coverage * words).withColumn(text, cut).drop(found)
