"""Word boundaries and word hashes of whole Arrow text columns, computed with numpy.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return.  Working on the UTF-8 bytes of a batch at once costs a few array
operations for millions of words instead of a Python call for each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows holding about ``limit`` bytes of ``column``.

    A single longer text makes a slice of its own, so memory follows the longest text.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = (np.cumsum(sizes) - sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            yield batch.slice(start, stop - start)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Rolling:
    """Hashes of any run of a sequence from prefix sums of a polynomial modulo 2**64."""

    def __init__(self, base: int) -> None:
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self._up = self._down = np.empty(0, np.uint64)

    def prefix(self, values: np.ndarray) -> np.ndarray:
        n = len(values) + 1
        if len(self._up) < n:
            self._up, self._down = powers(self.base, n), powers(self.inverse, n)
        out = np.zeros(n, np.uint64)
        np.cumsum(values * self._down[: n - 1], out=out[1:])
        return out

    def run(self, prefix: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (prefix[stop] - prefix[start]) * self._up[start]

    def fixed(self, prefix: np.ndarray, length: int) -> np.ndarray:
        """Hash of each run of ``length`` values, by its start."""
        n = max(0, len(prefix) - length)
        return (prefix[length:] - prefix[:n]) * self._up[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = Rolling(0x9E3779B97F4A7C15)


class Words:
    """The words of a text column: byte spans, 64-bit hashes and the words of each row."""

    def __init__(self, texts: pa.Array, hashed: bool = True) -> None:
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        self.data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
        rows = offsets - offsets[0]
        n = len(self.data)
        inside = ~_SPACE[self.data]
        edge = np.zeros(n + 1, bool)
        edge[rows] = True
        before = np.concatenate(([False], inside[:-1])) if n else inside
        after = np.concatenate((inside[1:], [False])) if n else inside
        self.starts = np.flatnonzero(inside & (~before | edge[:-1]))
        self.stops = np.flatnonzero(inside & (~after | edge[1:])) + 1
        #: Index of each row's first word, and one past the last row's words.
        self.rows = np.searchsorted(self.starts, rows)
        if hashed:
            prefix = _BYTES.prefix(self.data.astype(np.uint64) + np.uint64(1))
            self.hashes = mix(_BYTES.run(prefix, self.starts, self.stops))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    def left(self) -> np.ndarray:
        """For each word, how many words its row has from there on."""
        return np.repeat(self.rows[1:], self.counts) - np.arange(len(self.starts))
