"""Longest-previous-factor search over byte strings: which places repeat ``length`` bytes of an earlier one.

The suffixes are sorted by their first ``length`` bytes and then by position. A
suffix whose beginning stood before has its previous smaller position right in
front of it, and its next smaller one never shares the beginning.
"""

from __future__ import annotations

import numpy as np

_BITS = 21  # three fields of a 64-bit sort key: two ranks and a place in the list
_FIRST = 5  # bytes compared by the first sort


def _groups(high: np.ndarray, low: np.ndarray, low_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the keys (high, low) that occur twice or more, sorted by key and then place, and where a new key begins."""
    count = len(high)
    key = (high.astype(np.uint64) << np.uint64(low_bits)) | low.astype(np.uint64)
    if count <= 1 << _BITS and low_bits <= _BITS:
        packed = np.sort((key << np.uint64(_BITS)) | np.arange(count, dtype=np.uint64))
        order, key = (packed & np.uint64((1 << _BITS) - 1)).astype(np.int64), packed >> np.uint64(_BITS)
    else:
        order = np.argsort(key, kind="stable")
        key = key[order]
    new = np.ones(count + 1, bool)
    np.not_equal(key[1:], key[:-1], out=new[1:-1])
    shared = ~(new[:-1] & new[1:])
    return order[shared], new[:-1][shared]


def shared_suffixes(body: np.ndarray, left: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``body`` that share their first ``length`` bytes with another one.

    ``left`` says how many bytes of its own string each position has from there on.
    Returns the positions in suffix order, equal beginnings by position, and for
    each whether the shared beginning stands at an earlier position, which is the
    one before it in this order. Suffixes drop out as soon as they are unique, so
    later sorts only see text that repeats.
    """
    reach = min(_FIRST, length)
    at = np.flatnonzero(left >= reach)
    head = np.zeros(len(at), np.uint64)
    for k in range(reach):
        head = (head << np.uint64(8)) | body[at + k]
    order, new = _groups(head, np.zeros(1, np.uint64), 0)
    rank = np.full(len(body) + 1, -1, np.int64)
    while True:
        found = at[order]
        if reach >= length:
            return found, ~new
        rank[:] = -1
        rank[found] = np.cumsum(new) - 1
        step = min(reach, length - reach)
        at = np.flatnonzero(rank >= 0)
        # The second half must repeat too, and belong to the same string.
        ahead = rank[np.minimum(at + step, len(body))]
        fits = (ahead >= 0) & (left[at] >= reach + step)
        at, ahead = at[fits], ahead[fits]
        order, new = _groups(rank[at], ahead, max(_BITS, int(rank.max(initial=0)).bit_length()))
        reach += step
