"""The words of a whole Arrow batch as numbers, exactly: equal words get equal numbers.

A kind of word is a set of bytes.  Words of characters outside ASCII stay
whole, because every byte of such a character is 128 or more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 22
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 booleans, true within the given ranges (both ends included)."""
    chosen = np.zeros(256, bool)
    for first, last in ranges:
        chosen[first:last + 1] = True
    return chosen


class Words:
    """All words of a batch of texts in order.

    ``start`` holds each word's place in ``data``, ``row`` its text, and
    ``code`` its number: the word itself is ``distinct[code]``.  ``cuts``
    tells for each place but the last whether a word also ends behind it.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, letters: np.ndarray, cuts: np.ndarray | None = None):
        inside = letters[data]
        edge = np.zeros(len(data) + 1, bool)
        if cuts is not None:
            edge[1:-1] = cuts
        edge[bounds] = True
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1] | edge[1:-1]
        last[:-1] &= ~inside[1:] | edge[1:-1]
        self.start = np.flatnonzero(first)
        self.row = np.searchsorted(bounds, self.start, "right") - 1
        offsets = np.zeros(len(self.start) + 1, np.int64)
        np.cumsum(np.flatnonzero(last) + 1 - self.start, out=offsets[1:])
        text = pa.LargeStringArray.from_buffers(len(self.start), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
        coded = text.dictionary_encode()
        self.code, self.distinct = coded.indices.to_numpy().astype(np.int64), coded.dictionary


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, how often each occurs, and where each stands in the sorted list of all keys."""
    ordered = np.sort(keys)
    at = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(ordered) else np.empty(0, np.int64)
    return ordered[at], np.diff(np.r_[at, len(ordered)]), at


def codes_of(column: pa.Array, null: str) -> tuple[np.ndarray, list[str]]:
    """A string column as numbers and the list that they point into; nulls read as ``null``."""
    coded = column.cast(pa.large_string()).fill_null(null).dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist()


def key_filter(keys: DataFrame) -> np.ndarray:
    """A filter of fixed size that every ``key`` of the table passes, and few others while it holds under a million."""
    slot = F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1))
    words = (keys.select(F.shiftright(slot, 6).alias("word"), slot.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
             .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).collect())
    found = np.zeros(FILTER_BITS // 64, np.uint64)
    for row in words:
        found[row.word] = row.bits & (1 << 64) - 1
    return found


def passes(chosen: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which 64-bit keys pass a filter."""
    slot = keys & (FILTER_BITS - 1)
    return (chosen[slot >> 6] >> (slot & 63).astype(np.uint64)) & np.uint64(1) == 1
