"""Byte-level BPE: whole texts to token ids by ranked merges, and ids back to bytes.

The distinct words of a task are merged once and looked up from then on, so that
the work follows the vocabulary and not the number of words.
"""

from __future__ import annotations

import base64
import heapq
import json
import re
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwater.llm.batches import add_from_text

# Unicode white space, spelled out as regex libraries differ on separators such as U+001C.
_WHITE = r"\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
SPLIT = (
    r" ?\p{L}+|'(?:s|t|re|ve|m|ll|d)| ?\p{N}+"
    rf"| ?[^{_WHITE}\p{{L}}\p{{N}}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+"
)
# The same for ASCII texts.
ASCII_SPLIT = r" ?[A-Za-z]+|'(?:s|t|re|ve|m|ll|d)| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
# Most recently used words that a worker remembers, at about 0.2 KB each.
REMEMBERED_WORDS = 400_000
_NONE = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """The pieces of a rank file (one base64 piece and its rank a line) with their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def merged_ids(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of ``word`` after merging its neighbouring pieces, lowest rank first, leftmost on a tie."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > 200:
        return _merged_ids_of_long(word, ranks)
    parts = [word[i : i + 1] for i in range(len(word))]
    pairs = [ranks.get(word[i : i + 2], _NONE) for i in range(len(word) - 1)]
    while pairs and (best := min(pairs)) != _NONE:
        i = pairs.index(best)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], _NONE)
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], _NONE)
    return [ranks[part] for part in parts]


def _merged_ids_of_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same with a queue of pairs, whose cost does not grow with the square of the length."""
    parts: list[bytes | None] = [word[i : i + 1] for i in range(len(word))]
    after = list(range(1, len(parts) + 1))
    before = list(range(-1, len(parts) - 1))
    queue = [(rank, i, 2) for i in range(len(parts) - 1) if (rank := ranks.get(word[i : i + 2])) is not None]
    heapq.heapify(queue)
    while queue:
        _, left, size = heapq.heappop(queue)
        right = after[left]
        if parts[left] is None or right >= len(parts) or len(parts[left]) + len(parts[right]) != size:
            continue  # one of the two has been merged meanwhile
        parts[left], parts[right] = parts[left] + parts[right], None
        after[left] = following = after[right]
        if following < len(parts):
            before[following] = left
        for a, b in ((before[left], left), (left, following)):
            if a >= 0 and b < len(parts) and (rank := ranks.get(joined := parts[a] + parts[b])) is not None:
                heapq.heappush(queue, (rank, a, len(joined)))
    return [ranks[part] for part in parts if part is not None]


def text_encoder(ranks: dict[bytes, int]):
    """A function from a text to the int32 array of its ids."""
    split, split_ascii = regex.compile(SPLIT).findall, re.compile(ASCII_SPLIT).findall

    @lru_cache(REMEMBERED_WORDS)
    def ids(word: str) -> bytes:
        return np.array(merged_ids(word.encode(), ranks), np.int32).tobytes()

    def encode(text: str) -> np.ndarray:
        words = split_ascii(text) if text.isascii() else split(text)
        return np.frombuffer(b"".join(map(ids, words)), np.int32)

    return encode


def add_token_ids(docs: DataFrame, ranks: dict[bytes, int], into: str = "ids", text: str = "text") -> DataFrame:
    """``docs`` with the ids of each whole text as ``array<int>``; a null text has none.

    ``ranks`` is a fixed vocabulary (about 50,000 pieces) and is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def make():
        encode = text_encoder(shared.value)

        def apply(texts: list[bytes]) -> pa.Array:
            ids = [encode(x.decode()) for x in texts]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))

        return apply

    return add_from_text(docs, make, "array<int>", into, text)


@cache
def _pieces(pieces: tuple[bytes, ...]) -> str:
    return json.dumps([x.hex() for x in pieces])


def decoded(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that ``ids`` stand for: their pieces, joined."""
    listed: list[bytes] = [b""] * (max(ranks.values(), default=-1) + 1)
    for piece, rank in ranks.items():
        listed[rank] = piece
    table = F.from_json(F.lit(_pieces(tuple(listed))), "array<string>")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""))
