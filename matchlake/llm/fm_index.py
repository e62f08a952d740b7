"""A compressed full-text index over word sequences, searched in batches.

The index holds the Burrows-Wheeler transform of many sequences as a wavelet
matrix of packed bits. Backward search then counts how often a sequence of
words occurs, for many searches at once.
"""

from __future__ import annotations

import numpy as np

ONE, LOW = np.uint64(1), np.uint64(63)


class FmIndex:
    """``text``: symbols 1, 2, ... with a 0 after each sequence. Sequences of
    up to ``depth`` symbols can be searched for."""

    def __init__(self, text: np.ndarray, depth: int):
        self.size = len(text)
        order = self._suffix_order(text, depth)
        last = text[order - 1]  # the symbol in front of each suffix
        symbols = int(text.max(initial=0)) + 1
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        self.levels = []
        for level in reversed(range(max(1, (symbols - 1).bit_length()))):
            bits = (last >> level) & 1 == 1
            packed = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, bool)),
                                 bitorder="little").view("<u8")
            ones = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            zeros = len(bits) - int(bits.sum())
            self.levels.append((level, packed, ones, zeros))
            last = np.concatenate([last[~bits], last[bits]])
        every = np.arange(symbols)
        self.origin = self._descend(np.zeros(symbols, np.int64), every)

    @staticmethod
    def _suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
        """Suffixes ordered by their first ``depth`` symbols or more, by
        doubling the length that the ranks tell apart."""
        rank, known = text.astype(np.int64), 1
        while True:
            ahead = np.zeros_like(rank)
            ahead[:-known or None] = rank[known:] + 1
            key = rank * (int(rank.max(initial=0)) + 2) + ahead
            order = np.argsort(key, kind="stable")
            new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            rank[order] = new
            known *= 2
            if known >= depth or new[-1] == len(text) - 1 or known >= len(text):
                return order

    def _descend(self, at: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Follow positions down the wavelet matrix along their symbol's bits."""
        for level, packed, ones, zeros in self.levels:
            word = at >> 6
            below = (ONE << (at.astype(np.uint64) & LOW)) - ONE
            rank = ones[word] + np.bitwise_count(packed[word] & below)
            at = np.where((symbol >> level) & 1 == 1, zeros + rank, at - rank)
        return at

    def extend(self, low: np.ndarray, high: np.ndarray,
               symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search: from the occurrences of X to those of symbol + X."""
        both = self._descend(np.concatenate([low, high]), np.concatenate([symbol, symbol]))
        both += np.tile(self.before[symbol] - self.origin[symbol], 2)
        return both[:len(low)], both[len(low):]


def repeated_windows(text: np.ndarray, start: np.ndarray, end: np.ndarray, window: int,
                     index: FmIndex, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of the sequences ``text[start:end]`` that the index holds twice
    or more, as ranges: (sequence, first window, past the last window).

    Each search runs from one window's end to the left until what it has read
    occurs only once. It settles many windows: all inside a repeated stretch
    are repeated, all around a unique stretch are not. The searches halve the
    window ends that are still open.
    """
    item = np.flatnonzero(end - start >= window)
    low, high = start[item] + window, end[item]  # open window ends, both included
    found = []
    while len(item):
        stop = (low + high) // 2
        at = stop.copy()  # text[at:stop] is known to occur twice
        going = np.arange(len(item))
        first, last = np.zeros(len(item), np.int64), np.full(len(item), index.size)
        while len(going):
            a, b = index.extend(first[going], last[going], text[at[going] - 1])
            more = b - a >= 2
            going, a, b = going[more], a[more], b[more]
            first[going], last[going] = a, b
            at[going] -= 1
            going = going[(at[going] > start[item[going]]) & (stop[going] - at[going] < depth)]
        hit = stop - at >= window
        # Repeated: windows ending in [at + window, stop]. Unique, as they
        # hold text[at - 1:stop]: windows ending in [stop, at - 1 + window].
        settled_low = np.where(hit, np.maximum(at + window, low), stop)
        settled_high = np.where(hit, stop, np.minimum(at - 1 + window, high))
        found.append(np.stack([item[hit], settled_low[hit], settled_high[hit]]))
        left, right = low < settled_low, settled_high < high
        item = np.concatenate([item[left], item[right]])
        low, high = (np.concatenate([low[left], settled_high[right] + 1]),
                     np.concatenate([settled_low[left] - 1, high[right]]))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    item, low, high = np.concatenate(found, axis=1)
    return item, low - window - start[item], high - window - start[item] + 1
