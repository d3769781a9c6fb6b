"""Sorted integers in little space, searchable without unpacking (Elias-Fano coding)."""

from __future__ import annotations

import tempfile

import numpy as np

_WORD = np.uint64(64)


def mapped(array: np.ndarray) -> np.ndarray:
    """The same array in a memory-mapped file, which vanishes with it; the system pages it in and out."""
    if not array.nbytes:
        return array
    with tempfile.TemporaryFile() as file:
        array.tofile(file)
        file.flush()
        return np.memmap(file, array.dtype, "r", shape=array.shape)


class EliasFano:
    """A sorted sequence of 64-bit integers.

    The low bits of each number stand packed side by side. The high bits form a
    row of bits with a one for each number and a zero wherever they increase.
    """

    def __init__(self, values: np.ndarray):
        values = np.asarray(values, np.uint64)
        self.size = len(values)
        span = int(values[-1]) + 1 if self.size else 1
        self.low_bits = max(0, min(56, (span // max(1, self.size)).bit_length() - 1))
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        self.top = int(high[-1]) if self.size else 0
        row = np.zeros((self.size + self.top + 1 + 63) // 64 * 64 + 64, np.uint8)
        row[high + np.arange(self.size)] = 1
        self.row = mapped(np.packbits(row, bitorder="little").view(np.uint64))
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(self.row), dtype=np.int64)])
        self.zeros_before = np.arange(len(ones)) * 64 - ones
        if self.low_bits:
            low = values & np.uint64((1 << self.low_bits) - 1)
            packed = np.zeros(self.size * self.low_bits + 64, np.uint8)
            at = np.arange(self.size) * self.low_bits
            for bit in range(self.low_bits):
                packed[at + bit] = (low >> np.uint64(bit)) & np.uint64(1)
            packed = np.concatenate([np.packbits(packed, bitorder="little"), np.zeros(8, np.uint8)])
            self._packed = mapped(packed)
            # Reads eight bytes from any byte on.
            self._low = np.ndarray((len(packed) - 8,), "<u8", self._packed, 0, (1,))

    def _low_of(self, index: np.ndarray) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(len(index), np.uint64)
        bit = index * self.low_bits
        return (self._low[bit >> 3] >> (bit & 7).astype(np.uint64)) & np.uint64((1 << self.low_bits) - 1)

    def _first_with(self, high: np.ndarray) -> np.ndarray:
        """Number of elements whose high bits are below ``high``: the ones before zero number ``high``."""
        word = np.searchsorted(self.zeros_before, high, "left") - 1
        word = np.maximum(word, 0)
        left = high - self.zeros_before[word]  # this many zeros into the word
        bits, position, width = ~self.row[word], np.zeros(len(high), np.int64), 32
        while width:  # halve the word until the zero is found
            mask = np.uint64((1 << width) - 1)
            below = np.bitwise_count((bits >> position.astype(np.uint64)) & mask).astype(np.int64)
            skip = below < left
            left = np.where(skip, left - below, left)
            position = np.where(skip, position + width, position)
            width //= 2
        return np.where(high > 0, word * 64 + position + 1 - high, 0)

    def successor(self, x: np.ndarray) -> np.ndarray:
        """Index of the first element that is not below each x; the size of the sequence if there is none."""
        x = np.asarray(x, np.uint64)
        high = (x >> np.uint64(self.low_bits)).astype(np.int64)
        beyond = high > self.top
        high = np.minimum(high, self.top)
        low, end = self._first_with(high), self._first_with(high + 1)
        wanted = x & np.uint64((1 << self.low_bits) - 1)
        while (open_ := low < end).any():
            middle = (low + end) // 2
            less = open_ & (self._low_of(np.minimum(middle, self.size - 1)) < wanted)
            low, end = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, end)
        return np.where(beyond, self.size, low)

    def find(self, x: np.ndarray) -> np.ndarray:
        """Index of each x, or -1 if the sequence lacks it."""
        if not self.size or not len(x):
            return np.full(len(x), -1)
        at = self.successor(x)
        inside = np.minimum(at, self.size - 1)
        x = np.asarray(x, np.uint64)
        high = (x >> np.uint64(self.low_bits)).astype(np.int64)
        same = (at < self.size) & (self._low_of(inside) == (x & np.uint64((1 << self.low_bits) - 1))) & (high <= self.top)
        same &= at < self._first_with(np.minimum(high, self.top) + 1)
        return np.where(same, at, -1)
