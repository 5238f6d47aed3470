"""A compressed FM-index over word sequences that counts fixed-length passages.

The index reads a sequence in steps of ``step`` words: its symbols are runs of
``step`` words, one starting at every word, and the symbol that follows one starts
``step`` words later. A passage of n * step words is then found by n backward steps.
"""

from __future__ import annotations

import numpy as np

from stillwater.llm.words import range_hashes


class WaveletMatrix:
    """Rank queries over symbols: one packed bit vector for each bit of a symbol."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels: list[tuple[np.ndarray, np.ndarray, int]] = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit) & 1 == 1
            packed = np.packbits(ones, bitorder="little")
            packed = np.pad(packed, (0, -len(packed) % 8 + 8)).view(np.uint64)
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.uint32)[:-1])).astype(np.uint32)
            zeros = int(len(symbols) - ones.sum())
            self.levels.append((packed, before, zeros))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def rank(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many times each symbol stands before position ``low``, and before ``high``."""
        start = np.zeros_like(low)
        for depth, (packed, before, zeros) in enumerate(self.levels):
            one = (symbols >> (len(self.levels) - 1 - depth)) & 1 == 1
            start, low, high = (self._moved(x, one, packed, before, zeros) for x in (start, low, high))
        return low - start, high - start

    @staticmethod
    def _moved(at: np.ndarray, one: np.ndarray, packed: np.ndarray, before: np.ndarray, zeros: int) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        ones = before[word].astype(np.int64) + np.bitwise_count(packed[word] & below)
        return np.where(one, zeros + ones, at - ones)


class PassageIndex:
    """FM-index of several word sequences for passages of ``length`` words.

    ``words`` are 64-bit word hashes, sequence after sequence, and ``first`` holds
    the first word of each sequence and the number of all words.
    """

    def __init__(self, words: np.ndarray, first: np.ndarray, length: int):
        self.step = next(s for s in (8, 7, 6, 5, 4, 3, 2, 1) if length % s == 0)
        self.length = length
        count, step = len(words), self.step
        left = np.repeat(first[1:], np.diff(first)) - np.arange(count)  # words from each one to its sequence's end
        self.left = left
        whole = np.flatnonzero(left >= step)
        _, ids = np.unique(range_hashes(words, whole, whole + step), return_inverse=True)
        self.symbols = np.zeros(count, np.int64)  # 0 where a sequence has too few words left
        self.symbols[whole] = ids + 1
        order = self._sorted_suffixes(count)
        before = order - step
        same = (before >= 0) & (left[before] == left[order] + step)
        previous = np.where(same, self.symbols[before], 0)
        size = int(self.symbols.max(initial=0)) + 1
        self.start = np.concatenate(([0], np.cumsum(np.bincount(self.symbols, minlength=size))))
        # Symbols that end their sequence precede no suffix; they come first among their equals.
        self.base = self.start[:-1] + np.bincount(self.symbols[left == step], minlength=size)
        self.tree = WaveletMatrix(previous, max(1, (size - 1).bit_length()))

    def _sorted_suffixes(self, count: int) -> np.ndarray:
        """Word positions by the symbols from there on, compared as far as a passage reaches."""
        rank, reach = self.symbols.copy(), 1
        while True:
            ahead = np.zeros(count, np.int64)
            shift = reach * self.step
            if shift < count:
                ahead[:-shift] = np.where(self.left[:-shift] > shift, rank[shift:] + 1, 0)
            order = np.argsort((rank << 32) | ahead, kind="stable")
            reach *= 2
            if reach * self.step >= self.length:
                return order
            key = ((rank << 32) | ahead)[order]
            rank[order] = np.cumsum(np.diff(key, prepend=key[:1]) != 0)

    def counts(self, at: np.ndarray) -> np.ndarray:
        """How often the passage starting at each of these words occurs, by backward search."""
        last = at + self.length - self.step
        symbol = self.symbols[last]
        low, high = self.start[symbol], self.start[symbol + 1]
        for _ in range(self.length // self.step - 1):
            last = last - self.step
            symbol = self.symbols[last]
            low, high = self.tree.rank(symbol, low, high)
            low, high = low + self.base[symbol], high + self.base[symbol]
        return high - low
