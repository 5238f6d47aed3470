"""Vectorised words of many texts: their bounds and 64-bit hashes, without a Python object for each.

Words are runs of bytes other than space and U+0009 to U+000D.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2^64
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


@cache
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers_upto(base: int, size: int) -> np.ndarray:
    return _powers(base, 1 << max(16, (size - 1).bit_length()))[:size]


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each ``values[start:end]`` that depends on these values and their order only."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers_upto(_BASE, len(values)), out=sums[1:])
    shift = _powers_upto(_INVERSE, len(values) + 1)
    return mixed((sums[ends] - sums[starts]) * shift[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of several texts in one row, text after text."""

    body: bytes  # the texts, each followed by a line break
    starts: np.ndarray  # bytes in body
    ends: np.ndarray
    first: np.ndarray  # the first word of each text, and the number of all words
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Words:
        body = b"\n".join([*texts, b""])
        raw = np.frombuffer(body, np.uint8)
        edges = np.flatnonzero(np.diff(_SPACE[raw], prepend=True))
        starts, ends = edges[::2], edges[1::2]
        text_ends = np.cumsum([0, *(len(x) + 1 for x in texts)])
        return cls(body, starts, ends, np.searchsorted(starts, text_ends), range_hashes(_VALUES[raw], starts, ends))

    def text_of(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
