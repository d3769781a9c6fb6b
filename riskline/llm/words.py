"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than space and the controls 0x09 to 0x0D.
Texts are handled as the UTF-8 bytes of an Arrow column, without a Python
object for each word, so that a task can pass over gigabytes of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_CHUNK = 1 << 20
_ODD = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        n = max(n, _CHUNK + 1)
        _POWERS["up"], _POWERS["down"] = _powers(_ODD, n), _powers(pow(_ODD, -1, 2**64), n)
    return _POWERS["up"], _POWERS["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _sizes(column: pa.Array) -> pa.Array:
    """Bytes of each text, or of each list of 32-bit numbers."""
    return pc.multiply(pc.list_value_length(column), 4) if pa.types.is_nested(column.type) else pc.binary_length(column)


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_bytes`` in a column of texts or of lists of 32-bit numbers, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(_sizes(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and where each text starts (and the last ends)."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


class Words:
    """Spans and hashes of the words of a column of texts.

    ``first[i]`` is the number of the first word of text i, ``first[-1]`` the
    number of all words. A null text has no words.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        self.data, self.offsets = text_bytes(texts)
        if lower:
            self.data = LOWER[self.data]
        inside = np.zeros(len(self.data) + 2, bool)
        np.logical_not(SPACES[self.data], out=inside[1:-1])
        begins = inside[1:] & ~inside[:-1]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        ends = ~inside[1:] & inside[:-1]
        joined = edges[inside[edges] & inside[edges + 1]]  # two texts meet without a space
        begins[joined] = True
        ends[joined] = True
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(ends)
        self.first = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes: a polynomial in an odd base, from running sums."""
        out = np.empty(len(self), np.uint64)
        at = 0
        while at < len(out):
            base = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.ends, base + _CHUNK, "right")))
            n = int(self.ends[to - 1] - base)
            up, down = _power_tables(n + 1)
            sums = np.zeros(n + 1, np.uint64)
            np.multiply(_BYTE_VALUES[self.data[base : base + n]], up[:n], out=sums[1:])
            np.cumsum(sums, out=sums)
            start, end = self.starts[at:to] - base, self.ends[at:to] - base
            out[at:to] = (sums[end] - sums[start]) * down[start]
            at = to
        return mix(out)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive words, by the run's first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, length):
        out *= np.uint64(_ODD)
        out += hashes[k : k + n]
    return mix(out)
