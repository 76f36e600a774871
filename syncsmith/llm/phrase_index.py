"""Full-text index (FM-index) of a sequence of symbols, searched for many phrases at once.

The Burrows-Wheeler transform of the sequence is held in a wavelet matrix, which answers how often a
symbol occurs before a position. Backward search narrows a phrase to its range of suffixes, and
suffix positions sampled at regular distances give the places of all occurrences.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 16  # every sixteenth suffix position is kept


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in sorted order, by doubling the sorted length.

    Symbol 0 separates texts; separators differ from each other, so a comparison ends at one.
    """
    gaps = np.flatnonzero(symbols == 0)
    rank = symbols.astype(np.int64) + len(gaps)
    rank[gaps] = np.arange(len(gaps))
    length = 1
    while True:
        after = np.zeros(len(rank), np.int64)
        after[:-length] = rank[length:] + 1
        key = rank * (int(after.max(initial=0)) + 1) + after
        order = np.argsort(key, kind="stable")
        fresh = np.append([0], np.cumsum(np.diff(key[order]) != 0)) if len(order) else order
        rank = np.empty(len(order), np.int64)
        rank[order] = fresh
        length *= 2
        if not len(order) or fresh[-1] == len(order) - 1 or length >= len(order):
            return order


class PhraseIndex:
    """Index of ``symbols`` (0 ends each text and stands first and last; others from 1 on)."""

    def __init__(self, symbols: np.ndarray):
        order = suffix_order(symbols)
        before = symbols[order - 1]
        self.levels = max(1, int(symbols.max(initial=1)).bit_length())
        self.smaller = np.searchsorted(np.sort(symbols), np.arange((1 << self.levels) + 1))
        self.ones, self.zeros, column = [], [], before
        for level in reversed(range(self.levels)):
            bit = (column >> level) & 1
            self.ones.append(np.append([0], np.cumsum(bit)).astype(np.int32))
            self.zeros.append(len(bit) - int(bit.sum()))
            column = np.concatenate([column[bit == 0], column[bit == 1]])
        self.bottom = np.zeros(1 << self.levels, np.int64)
        first = np.flatnonzero(np.append([True], np.diff(column) != 0)) if len(column) else np.zeros(0, int)
        self.bottom[column[first]] = first
        sampled = (order % SAMPLE == 0) | (before == 0)
        self.sampled, self.positions = np.append([0], np.cumsum(sampled)), order[sampled]

    def rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before the given row."""
        at = rows
        for k, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            bit = (symbols >> (self.levels - 1 - k)) & 1
            at = np.where(bit == 1, zeros + ones[at], at - ones[at])
        return at - self.bottom[symbols]

    def symbol(self, rows: np.ndarray) -> np.ndarray:
        """The symbol of the transform at each row."""
        at, out = rows, np.zeros(len(rows), np.int64)
        for ones, zeros in zip(self.ones, self.zeros):
            bit = ones[at + 1] - ones[at]
            at = np.where(bit == 1, zeros + ones[at], at - ones[at])
            out = out * 2 + bit
        return out

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that start with each phrase (a row of symbols, padded with 0 on the left)."""
        start, end = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.sampled.size - 1, np.int64)
        for column in phrases.T[::-1]:
            live = np.flatnonzero((column > 0) & (start < end))
            symbols = column[live]
            start[live] = self.smaller[symbols] + self.rank(symbols, start[live])
            end[live] = self.smaller[symbols] + self.rank(symbols, end[live])
        return start, np.maximum(start, end)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Position in the sequence of the suffix at each row: step back to the next sampled one."""
        out, left, steps = np.zeros(len(rows), np.int64), np.arange(len(rows)), 0
        while len(left):
            found = self.sampled[rows + 1] > self.sampled[rows]
            out[left[found]] = self.positions[self.sampled[rows[found]]] + steps
            left, rows, steps = left[~found], rows[~found], steps + 1
            symbols = self.symbol(rows)
            rows = self.smaller[symbols] + self.rank(symbols, rows)
        return out
