"""Splitting text into the pieces that byte-level BPE encodes one by one.

A match of the split pattern never holds a visible character followed by a
space, so a text can be cut before every single space that stands between two
visible characters: what a piece encodes to then depends on that piece alone.
That makes results cacheable per space-separated chunk, which repeats far more
often than whole lines do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import regex

SPLIT_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)


class _Uncuttable(Exception):
    """The text has a space next to other white space, where it may not be cut."""


class ChunkCache(dict):
    """Remembers ``compute(chunk)`` for up to ``limit`` chunks, then starts again."""

    def __init__(self, compute: Callable[[str], object], limit: int):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, chunk: str):
        if not chunk or chunk[0].isspace() or chunk[-1].isspace():
            raise _Uncuttable
        if len(self) >= self.limit:
            self.clear()
        found = self.compute(" " + chunk)
        if len(chunk) <= 64:
            self[chunk] = found
        return found

    def pieces(self, text: str) -> list:
        """The results of the text's chunks, in order; their concatenation is the text's result."""
        first, *rest = text.split(" ")
        if not rest:
            return [self.compute(text)]
        if not first or first[0].isspace() or first[-1].isspace():
            return [self.compute(text)]
        try:
            return [self.compute(first), *map(self.__getitem__, rest)]
        except _Uncuttable:
            return [self.compute(text)]


def split(text: str) -> list[str]:
    """The matches of the split pattern; together they are the whole text."""
    return SPLIT_PATTERN.findall(text)


def batches(texts: Iterable[str | None]) -> Iterator[str]:
    """Texts with null read as empty."""
    return (text or "" for text in texts)
