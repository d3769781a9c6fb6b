"""A full-text index over sequences of numbers, for counting how often a sequence occurs."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray, depth: int = 64) -> np.ndarray:
    """Order of all suffixes by their first ``depth`` symbols (a power of two), by doubling."""
    rank, width = symbols.astype(np.int64), 1
    while True:
        following = np.zeros_like(rank)
        following[:-width] = rank[width:] + 1
        key = (rank << 32) | following
        order = np.argsort(key, kind="stable")
        width *= 2
        if width >= depth:
            return order
        ordered = key[order]
        rank = np.empty_like(rank)
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])


class WaveletMatrix:
    """Counts of a symbol before any position, from one packed row of bits for each binary digit."""

    def __init__(self, symbols: np.ndarray, digits: int):
        self.digits, self.rows = digits, []
        for digit in range(digits - 1, -1, -1):
            ones = (symbols >> digit) & 1 == 1
            packed = np.packbits(np.concatenate([ones, np.zeros(-len(ones) % 64 + 64, bool)]), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])[:-1]
            self.rows.append((packed, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def position(self, symbol: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Where the symbols that stand before a position end in the sorted bottom row."""
        at = before
        for digit, (packed, ones_before, zeros) in zip(range(self.digits - 1, -1, -1), self.rows):
            word = at >> 6
            mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = ones_before[word] + np.bitwise_count(packed[word] & mask)
            at = np.where((symbol >> digit) & 1 == 1, zeros + ones, at - ones)
        return at


class FMIndex:
    """Index over sequences (numbers of up to 32 bits), each of which stands for ``weights`` equal ones.

    Counts are right for patterns of up to 63 numbers.
    """

    def __init__(self, sequences: np.ndarray, lengths: np.ndarray, weights: np.ndarray):
        known, symbols = np.unique(sequences, return_inverse=True)
        ends = np.cumsum(lengths + 1) - 1
        text = np.zeros(len(symbols) + len(lengths), np.int64)  # 0 ends each sequence
        inside = np.ones(len(text), bool)
        inside[ends] = False
        text[inside] = symbols + 1
        self.text, self.starts = text, ends - lengths
        order = suffix_order(text)
        last = text[order - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(known) + 1))])
        self.last = WaveletMatrix(last, max(1, int(len(known)).bit_length()))
        self.zero = self.last.position(np.arange(len(known) + 1), np.zeros(len(known) + 1, np.int64))
        weight = np.repeat(weights, lengths + 1)
        self.weight_before = np.concatenate([[0], np.cumsum(weight[order])])

    def reach_back(self, ends: np.ndarray, steps: np.ndarray, least: int = 2) -> np.ndarray:
        """From each end in the text, how many symbols back (up to ``steps``) a sequence still occurs ``least`` times."""
        reached = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.text))
        while len(active):
            symbol = self.text[ends[active] - reached[active] - 1]
            offset = self.first[symbol] - self.zero[symbol]
            low, high = offset + self.last.position(symbol, low), offset + self.last.position(symbol, high)
            often = self.weight_before[high] - self.weight_before[low] >= least
            active, low, high = active[often], low[often], high[often]
            reached[active] += 1
            more = reached[active] < steps[active]
            active, low, high = active[more], low[more], high[more]
        return reached
