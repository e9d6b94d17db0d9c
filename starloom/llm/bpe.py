"""Byte-level BPE encoding and decoding by prefix dynamic programming.

For every prefix of a byte string exactly one token can be the last one of
that prefix's encoding.  ``PrefixTable`` stores this token per prefix.  Each
entry depends only on earlier entries, so appended bytes never change what is
stored, and after an edit only entries near it are computed anew.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.hashing import slices
from starloom.llm.pretokens import ChunkCache, split

CACHED_CHUNKS = 200_000
DECODED_ROWS = 500
NEVER = 1 << 62


class Vocabulary:
    """Token ranks of a byte-level BPE; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, ranks))
        self._halves: dict[bytes, tuple[bytes, bytes] | None] = {}
        self._edges: dict[int, tuple[list, list]] = {}
        self.joins: dict[tuple[int, int], bool] = {}

    def halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes ``token``; None if merging never does."""
        if token not in self._halves:
            self._halves[token] = self._split(token)
        return self._halves[token]

    def _split(self, token: bytes) -> tuple[bytes, bytes] | None:
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                return None
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return (parts[0], parts[1]) if len(parts) == 2 else None

    def edges(self, token: int) -> tuple[list, list]:
        """Pieces that stood at the token's left and right end while it was built, with the rank that ended each."""
        known = self._edges.get(token)
        if known is None:
            known = []
            for side in (0, 1):
                piece, until, found = self.tokens[token], NEVER, []
                while True:
                    found.append((piece, until))
                    parts = self.halves(piece)
                    if parts is None:
                        break
                    until, piece = self.ranks[piece], parts[side]
                known.append(found)
            self._edges[token] = known = tuple(known)
        return known

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether two adjacent tokens remain two tokens.

        They don't if, at some time while they were built, the piece at the
        end of one and the piece at the start of the other would have merged
        before either was used up.  Among equal ranks the leftmost merge wins.
        """
        key = (left, right)
        apart = self.joins.get(key)
        if apart is None:
            apart, ranks = True, self.ranks
            for a, a_until in self.edges(left)[1]:
                for b, b_until in self.edges(right)[0]:
                    rank = ranks.get(a + b, NEVER)
                    if rank < a_until and rank <= b_until and rank != NEVER:
                        apart = False
            if len(self.joins) > 400_000:
                self.joins.clear()
            self.joins[key] = apart
        return apart


    def built(self, token: int) -> bool:
        """Whether merging builds this token from its bytes at all."""
        text = self.tokens[token]
        return len(text) == 1 or self.halves(text) is not None


class PrefixTable:
    """The encoding of a growing or edited byte string, one last token per prefix."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def _last_token(self, end: int) -> int:
        data, last, vocabulary = self.data, self.last, self.vocabulary
        ranks = vocabulary.ranks
        for start in range(max(0, end - vocabulary.longest), end):
            token = ranks.get(data[start:end])
            if token is not None and (vocabulary.stays_apart(last[start], token) if start else vocabulary.built(token)):
                return token
        raise ValueError("the vocabulary lacks single bytes")

    def append(self, more: bytes) -> None:
        """Add bytes at the end; stored entries stay as they are."""
        self.data += more
        for end in range(len(self.last), len(self.data) + 1):
            self.last.append(self._last_token(end))

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Replace ``data[start:stop]``; return how many entries were computed anew.

        Entries behind the edit are reused once as many consecutive ones as
        the longest token has bytes came out as before.
        """
        old, shift = self.last, len(new) - (stop - start)
        self.data = self.data[:start] + new + self.data[stop:]
        self.last, same, computed = old[:start + 1], 0, 0
        for end in range(start + 1, len(self.data) + 1):
            if same >= self.vocabulary.longest:
                self.last += old[end - shift:]
                break
            self.last.append(self._last_token(end))
            computed += 1
            behind = end > start + len(new)
            same = same + 1 if behind and self.last[end] == old[end - shift] else 0
        return computed

    def ids(self) -> list[int]:
        """Token ids of the whole string, read from the end."""
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


def read_ranks(lines: list[str]) -> dict[bytes, int]:
    """Ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, filter(str.strip, lines))}


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> Vocabulary:
    with open(path) as lines:
        return Vocabulary(read_ranks(lines.readlines()))


class SharedPrefixes(dict):
    """Last tokens by prefix, shared by all strings that start alike and filled only where needed.

    For short strings: looking an entry up may look up one for each shorter prefix.
    """

    longest = 64

    def __init__(self, vocabulary: Vocabulary, limit: int):
        super().__init__()
        self.vocabulary, self.limit = vocabulary, limit

    def __missing__(self, data: bytes) -> int:
        vocabulary = self.vocabulary
        ranks, joins = vocabulary.ranks, vocabulary.joins
        for start in range(len(data)):
            token = ranks.get(data[start:])
            if token is not None:
                if not start:
                    apart = vocabulary.built(token)
                else:
                    left = self[data[:start]]
                    apart = joins.get((left, token))
                    if apart is None:
                        apart = vocabulary.stays_apart(left, token)
                if apart:
                    self[data] = token
                    return token
        raise ValueError("the vocabulary lacks single bytes")

    def ids(self, data: bytes) -> list[int]:
        if len(self) >= self.limit:
            self.clear()
        found, tokens = [], self.vocabulary.tokens
        while data:
            token = self[data]
            found.append(token)
            data = data[:-len(tokens[token])]
        return found[::-1]


class Encoder:
    """Encodes texts to ids, each match of the split pattern separately."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.prefixes = SharedPrefixes(vocabulary, 2 * CACHED_CHUNKS)
        self.pretokens: dict[str, bytes] = {}
        self.chunks = ChunkCache(self._chunk, CACHED_CHUNKS)

    def _pretoken(self, text: str) -> bytes:
        data = text.encode()
        token = self.vocabulary.ranks.get(data)
        if token is not None:
            ids = [token]
        elif len(data) <= SharedPrefixes.longest:
            ids = self.prefixes.ids(data)
        else:
            ids = PrefixTable(self.vocabulary, data).ids()
        return array("i", ids).tobytes()

    def _chunk(self, text: str) -> bytes:
        found, known = [], self.pretokens
        for piece in split(text):
            ids = known.get(piece)
            if ids is None:
                ids = self._pretoken(piece)
                if len(known) >= CACHED_CHUNKS:
                    known.clear()
                if len(piece) <= 64:
                    known[piece] = ids
            found.append(ids)
        return b"".join(found)

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(self.chunks.pieces(text)), np.int32)

    def forget(self) -> None:
        """Give back the memory of everything remembered about texts; what is known of the vocabulary stays."""
        for remembered in (self.prefixes, self.pretokens, self.chunks):
            remembered.clear()


@lru_cache(maxsize=2)
def _encoder(path: str) -> Encoder:
    return Encoder(_vocabulary(path))


def _added(schema: T.StructType, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*(f for f in schema.fields if f.name != name), T.StructField(name, kind)])


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    kept = [n for n in batch.schema.names if n != name]
    return pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), values], [*kept, name])


def encode(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add column ``ids`` (array of int), the encoding of column ``text`` without special tokens.

    ``ranks_path`` is a file every executor can read.  A null text counts as
    empty and gives an empty array.  A column already named ``ids`` is replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks_path)
        for whole in batches:
            for batch in slices(whole, text):
                found = [encoder.encode(t or "") for t in batch.column(text).to_pylist()]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in found], dtype=np.int64)]).astype(np.int32)
                flat = np.concatenate([np.empty(0, np.int32), *found])
                yield _with_column(batch, ids, pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)))
        encoder.forget()  # Spark keeps the process for other jobs

    return docs.mapInArrow(run, _added(docs.schema, ids, T.ArrayType(T.IntegerType())))


def decode(docs: DataFrame, ranks_path: str, ids: str = "token_ids", data: str = "decoded") -> DataFrame:
    """Add binary column ``data``, the bytes that column ``ids`` stands for; null ids give no bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _vocabulary(ranks_path).tokens
        for whole in batches:
            for start in range(0, whole.num_rows, DECODED_ROWS):
                batch = whole.slice(start, DECODED_ROWS)
                column = batch.column(ids)
                sizes = column.value_lengths().fill_null(0).to_numpy()
                flat, bounds = column.flatten().to_numpy(), np.cumsum([0, *sizes])
                found = [b"".join(map(tokens.__getitem__, flat[a:b].tolist())) for a, b in zip(bounds, bounds[1:])]
                yield _with_column(batch, data, pa.array(found, pa.binary()))

    return docs.mapInArrow(run, _added(docs.schema, data, T.BinaryType()))


def run_encoding_round_trip(spark, data_root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; report token counts and digests of the ids and of the decoded bytes."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    docs = spark.read.parquet(f"{data_root}/documents.parquet").select("doc_id", "text")
    coded = decode(encode(docs, path).drop("text"), path)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
