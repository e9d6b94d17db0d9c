"""Token counts of documents under a byte-level BPE, by merging whole batches of words at once.

The words of a batch lie one after another in flat numpy arrays.  In every
step each word finds its own lowest-ranked adjacent pair and merges all its
occurrences; words without a pair left are finished, and the number of their
remaining symbols is their token count.  Texts are then sums over words.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.pretokens import split

CACHED_WORDS = 400_000
GROUP_CHARS = 1 << 20
NO_PAIR = np.int64(1) << 40


def byte_alphabet() -> list[str]:
    """The character that stands for each byte: itself if it prints, else the next free one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(free)) for b in range(256)]


class PairMerger:
    """Merge rules as sorted arrays, applied to many words in step."""

    def __init__(self, vocab: dict[str, int], merges: Iterable[tuple[str, str]]):
        self.bytes = np.array([vocab[c] for c in byte_alphabet()], np.int64)
        self.size = np.int64(max(vocab.values()) + 1)
        pairs = [(vocab[a] * int(self.size) + vocab[b], vocab[a + b]) for a, b in merges]
        keys = np.array([k for k, _ in pairs] or [-1], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.made = np.array([m for _, m in pairs] or [-1], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_PAIR)

    def counts(self, words: list[bytes]) -> np.ndarray:
        """Number of tokens of each word."""
        left_over = np.array([len(w) for w in words], np.int64)
        word = np.repeat(np.arange(len(words)), left_over)
        symbol = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        rank = self._ranks(symbol, word)
        while len(symbol):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lengths = np.diff(np.r_[starts, len(word)])
            lowest = np.minimum.reduceat(rank, starts)
            left_over[word[starts]] = lengths
            open_word = np.repeat(lowest < NO_PAIR, lengths)
            if not open_word.all():
                symbol, word, rank = symbol[open_word], word[open_word], rank[open_word]
                lengths, lowest = lengths[lowest < NO_PAIR], lowest[lowest < NO_PAIR]
            if not len(symbol):
                break
            at = np.flatnonzero(rank == np.repeat(lowest, lengths))
            # In a run such as "aaa" the pairs overlap: every other one merges, from the left.
            run = np.r_[True, (at[1:] != at[:-1] + 1) | (word[at[1:]] != word[at[:-1]])]
            offset = at - np.repeat(at[run], np.diff(np.r_[np.flatnonzero(run), len(at)]))
            at = at[offset % 2 == 0]
            symbol[at] = self.made[rank[at]]
            kept = np.ones(len(symbol), bool)
            kept[at + 1] = False
            at = (np.cumsum(kept) - 1)[at]
            symbol, word, rank = symbol[kept], word[kept], rank[kept]
            near = np.unique(np.r_[at, at[at > 0] - 1])
            rank[near] = self._ranks_at(symbol, word, near)
        return left_over

    def _ranks(self, symbol: np.ndarray, word: np.ndarray) -> np.ndarray:
        return self._ranks_at(symbol, word, np.arange(len(symbol)))

    def _ranks_at(self, symbol: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        found = np.full(len(at), NO_PAIR)
        inside = at + 1 < len(symbol)
        inside[inside] = word[at[inside]] == word[at[inside] + 1]
        found[inside] = self.rank(symbol[at[inside]], symbol[at[inside] + 1])
        return found


class TokenCounter:
    """Counts tokens of texts; special strings inside a text count as one token each."""

    def __init__(self, merger: PairMerger, specials: tuple[str, ...] = ()):
        self.merger, self.specials = merger, specials
        self.words: dict[str, int] = {}
        self.chunks: dict[str, int] = {}

    def _count(self, texts: list[str]) -> list[int]:
        """Tokens of each text, through its distinct words."""
        parts = [split(text) for text in texts]
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        new = list({w for words in parts for w in words}.difference(self.words))
        if new:
            self.words.update(zip(new, self.merger.counts([w.encode() for w in new]).tolist()))
        return [sum(map(self.words.__getitem__, words)) for words in parts]

    def _plain(self, texts: list[str]) -> list[int]:
        """Tokens of texts without special strings, cut at single spaces where that is allowed."""
        if len(self.chunks) > CACHED_WORDS:
            self.chunks.clear()
        heads, tails, new = [], [], set()
        for text in texts:
            head, *tail = text.split(" ")
            unknown = set(tail).difference(self.chunks)
            if tail and (any(map(_touches_space, unknown)) or _touches_space(head)):
                head, tail, unknown = text, [], ()
            heads.append(head)
            tails.append(tail)
            new.update(unknown)
        ordered = list(new)
        found = self._count([" " + chunk for chunk in ordered] + heads)
        self.chunks.update(zip(ordered, found))
        return [n + sum(map(self.chunks.__getitem__, tail)) for n, tail in zip(found[len(ordered):], tails)]

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        totals = np.zeros(len(texts), np.int64)
        group: list[tuple[int, str]] = []
        chars = 0
        for i, text in enumerate(texts):
            parts = [text]
            for special in self.specials:
                cut = [part.split(special) for part in parts]
                totals[i] += sum(len(x) - 1 for x in cut)
                parts = [part for x in cut for part in x]
            group += [(i, part) for part in parts if part]
            chars += len(text)
            if chars >= GROUP_CHARS or i == len(texts) - 1:
                np.add.at(totals, [k for k, _ in group], self._plain([part for _, part in group]))
                group, chars = [], 0
        return totals


def _touches_space(chunk: str) -> bool:
    return not chunk or chunk[0].isspace() or chunk[-1].isspace()


@lru_cache(maxsize=2)
def load_counter(path: str) -> TokenCounter:
    """The counter of a byte-level BPE stored as a tokenizer JSON file."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in stored["model"]["merges"]]
    specials = tuple(t["content"] for t in stored["added_tokens"])
    return TokenCounter(PairMerger(stored["model"]["vocab"], merges), specials)


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add long column ``name``, the token count of column ``text``.

    ``tokenizer_path`` is a file every executor can read.  A null text counts
    as empty and has no tokens.  A column already called ``name`` is replaced.
    """
    schema = T.StructType([*(f for f in docs.schema.fields if f.name != name), T.StructField(name, T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(tokenizer_path)
        for batch in batches:
            found = counter.count([t or "" for t in batch.column(text).to_pylist()])
            kept = [n for n in batch.schema.names if n != name]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), pa.array(found)], [*kept, name])

    return docs.mapInArrow(run, schema)


def run_token_counts(spark, data_root: str, tokenizer_dir: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{data_root}/documents.parquet").select("doc_id", "text")
    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    return count_tokens(sized, path).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
