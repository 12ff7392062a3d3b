"""A compressed full-text index over numbered words, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class BitRanks:
    """A packed bit sequence that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, dtype=np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])[:-1].astype(np.int32)

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(below)


class FMIndex:
    """Index of a text of non-negative numbers, for patterns of up to ``depth`` symbols.

    Suffixes are sorted by their first ``depth`` symbols, which is as far as a search
    looks. The symbols before the sorted suffixes lie in a wavelet tree, one packed
    bit sequence per binary digit.
    """

    def __init__(self, text: np.ndarray, depth: int):
        n = len(text)
        self.symbols, rank = np.unique(text, return_inverse=True)
        self.codes = rank.astype(np.int64)
        rank, known = self.codes, 1
        while known < depth:
            # Order by twice as many symbols: each suffix's rank, then that of what follows.
            follows = np.zeros(n, dtype=np.int64)
            follows[: n - known] = rank[known:] + 1
            rank = np.unique(rank * (n + 1) + follows, return_inverse=True)[1]
            known *= 2
        self.suffixes = np.argsort(rank, kind="stable").astype(np.int32)
        row = self.codes[self.suffixes - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(self.codes, minlength=len(self.symbols)))])
        self.levels: list[tuple[int, BitRanks, int]] = []
        for digit in reversed(range(max(1, int(len(self.symbols) - 1).bit_length()))):
            bits = (row >> digit) & 1
            self.levels.append((digit, BitRanks(bits), int(n - bits.sum())))
            row = np.concatenate([row[bits == 0], row[bits == 1]])
        self.start = self._descend(np.arange(len(self.symbols)), np.zeros(len(self.symbols), dtype=np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for digit, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where((symbol >> digit) & 1, zeros + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the patterns with one more symbol in front."""
        base = self.first[symbol] - self.start[symbol]
        return base + self._descend(symbol, low), base + self._descend(symbol, high)

    def first_occurrence(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Where the ``size`` symbols at each of these places of the text first occur in it.

        Searches backwards from each pattern's last symbol and gives up once only the
        place itself is left.
        """
        found = starts.copy()
        going = np.arange(len(starts))
        last = self.codes[starts + size - 1]
        low, high = self.first[last], self.first[last + 1]
        for back in range(2, size + 1):
            several = high - low > 1
            going, low, high = going[several], low[several], high[several]
            if not len(going):
                return found
            low, high = self.extend(self.codes[starts[going] + size - back], low, high)
        several = high - low > 1
        going, low, high = going[several], low[several], high[several]
        if len(going):
            # Equal patterns have one interval, looked through once.
            low, which, same = np.unique(low, return_index=True, return_inverse=True)
            bounds = np.column_stack([low, high[which]]).ravel()
            smallest = np.minimum.reduceat(np.append(self.suffixes, np.int32(len(self.codes))), bounds)[::2]
            found[going] = smallest[same]
        return found
