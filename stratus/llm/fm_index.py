"""An FM-index over word codes: backward search with wavelet ranks, occurrences from sampled positions."""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def suffix_array(codes: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in ascending order, by doubling the length that is compared."""
    rank, step = np.unique(codes, return_inverse=True)[1].astype(np.int64), 1
    while True:
        after = np.full(len(rank), -1, np.int64)
        after[:-step] = rank[step:]
        key = rank * (len(rank) + 1) + after + 1
        order = np.argsort(key, kind="stable")
        fresh = np.empty(len(rank), np.int64)
        fresh[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) > 0)
        if fresh[order[-1]] == len(rank) - 1:
            return order
        rank, step = fresh, step * 2


class WaveletMatrix:
    """Counts how often a code occurs before a position."""

    def __init__(self, codes: np.ndarray) -> None:
        self.levels = max(1, int(codes.max()).bit_length())
        self.zeros, self.total = [], []
        for level in reversed(range(self.levels)):
            ones = (codes >> level & 1).astype(bool)
            self.zeros.append(np.concatenate([[0], np.cumsum(~ones)]))
            self.total.append(self.zeros[-1][-1])
            codes = np.concatenate([codes[~ones], codes[ones]])

    def rank(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Occurrences of each code before each end."""
        starts = np.zeros_like(ends)
        for k, level in enumerate(reversed(range(self.levels))):
            one = (codes >> level & 1).astype(bool)
            zeros = self.zeros[k]
            starts = np.where(one, self.total[k] + starts - zeros[starts], zeros[starts])
            ends = np.where(one, self.total[k] + ends - zeros[ends], zeros[ends])
        return ends - starts


class FMIndex:
    """An index over codes above 0; a final 0 is added as the end of the text."""

    def __init__(self, codes: np.ndarray) -> None:
        codes = np.append(codes, 0).astype(np.int64)
        order = suffix_array(codes)
        self.last = codes[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(codes))])
        self.ranks = WaveletMatrix(self.last)
        self.sampled = order % SAMPLE == 0
        self.position = order[self.sampled]
        self.nth = np.cumsum(self.sampled) - 1

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of the patterns: pattern numbers and start positions.

        Each row of ``patterns`` ends with the pattern's codes; ``lengths`` says how many there are.
        """
        which = np.flatnonzero((patterns < len(self.before) - 1).all(1))
        low, high = np.zeros(len(which), np.int64), np.full(len(which), len(self.last), np.int64)
        for k in range(1, patterns.shape[1] + 1):
            code = patterns[which, -k]
            active = lengths[which] >= k
            low = np.where(active, self.before[code] + self.ranks.rank(code, low), low)
            high = np.where(active, self.before[code] + self.ranks.rank(code, high), high)
            found = low < high
            which, low, high = which[found], low[found], high[found]
        sizes = high - low
        rows = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.repeat(which, sizes), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of index rows: walk back to the next sampled position and count the steps."""
        rows, positions, steps = rows.copy(), np.empty(len(rows), np.int64), 0
        open_ = np.arange(len(rows))
        while len(open_):
            at = rows[open_]
            known = self.sampled[at]
            positions[open_[known]] = self.position[self.nth[at[known]]] + steps
            open_, at = open_[~known], at[~known]
            code = self.last[at]
            rows[open_] = self.before[code] + self.ranks.rank(code, at)
            steps += 1
        return positions
