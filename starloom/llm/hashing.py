"""Hashes of words and word sequences for whole Arrow batches of texts at once.

Words are runs of bytes other than space and the five ASCII controls from tab
to carriage return.  A word's hash is a polynomial over its bytes modulo 2**64,
taken as a difference of running sums, so no word becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE = 1 << 19
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
U = np.uint64


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    h = (h ^ (h >> U(33))) * U(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> U(33))) * U(0xC4CEB9FE1A85EC53)
    return h ^ (h >> U(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, one text after another, and where each starts and the last ends.

    Null texts are empty.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[bounds[0]:bounds[-1]], bounds - bounds[0]


class WordHasher:
    """One hash function over words, chosen by ``seed``; with ``fold``, A-Z count as a-z."""

    def __init__(self, seed: int, fold: bool = False):
        draw = np.random.Generator(np.random.PCG64(seed))
        self.values = draw.integers(0, 1 << 64, 256, np.uint64, endpoint=False)
        if fold:
            self.values[65:91] = self.values[97:123]
        self.base = int(draw.integers(0, 1 << 62)) * 4 + 3
        self.steps = draw.integers(0, 1 << 64, 64, np.uint64, endpoint=False) | U(1)
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            size = max(size, PIECE + 1)
            for name, factor in (("powers", self.base), ("inverses", pow(self.base, -1, 1 << 64))):
                row = np.full(size, factor, np.uint64)
                row[0] = 1
                setattr(self, name, np.multiply.accumulate(row))

    def _piece(self, data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inside = ~SPACES[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        breaks = breaks[(breaks > 0) & (breaks < len(data))]
        first[breaks] |= inside[breaks]
        last[breaks - 1] |= inside[breaks - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self._grow(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[:len(data)], out=sums[1:])
        return starts, ends, mix((sums[ends] - sums[starts]) * self.inverses[starts])

    def words(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and hash of every word; ``bounds`` are the texts' limits in ``data``, which no word crosses."""
        found, start = [], 0
        while start < len(data):
            stop = min(start + PIECE, len(data))
            while stop < len(data) and not SPACES[data[stop]]:  # a piece ends before white space or a new text
                ahead = data[stop:stop + PIECE]
                gap = np.flatnonzero(SPACES[ahead])
                following = bounds[np.searchsorted(bounds, stop)]
                stop = int(min(stop + (gap[0] if len(gap) else len(ahead)), following))
                if stop == following:
                    break
            low, high = np.searchsorted(bounds, [start, stop])
            a, b, h = self._piece(data[start:stop], bounds[low:high] - start)
            found.append((a + start, b + start, h))
            start = stop
        if not found:
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
        return tuple(np.concatenate(x) for x in zip(*found))

    def runs(self, words: np.ndarray, length: int) -> np.ndarray:
        """Hash of each run of ``length`` (at most 64) consecutive words; run i starts at word i."""
        count = max(0, len(words) - length + 1)
        total = np.zeros(count, np.uint64)
        for i in range(length):
            total += words[i:i + count] * self.steps[i]
        return mix(total)


@lru_cache(maxsize=8)
def hasher(seed: int, fold: bool = False) -> WordHasher:
    return WordHasher(seed, fold)


def slices(batch: pa.RecordBatch, text: str, limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into ones with about ``limit`` bytes of text, or one row.

    Memory that Arrow holds free is given back at the end: Spark keeps Python
    processes for later jobs, and several share an executor.
    """
    sizes = np.diff(text_bytes(batch.column(text))[1])
    start = total = 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > limit:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < batch.num_rows:
        yield batch.slice(start)
    pa.default_memory_pool().release_unused()
