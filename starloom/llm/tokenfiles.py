"""Token ids of documents in compact binary files with access to single documents.

Every document is a zstandard frame of its own, so short ones can be read
alone.  What short frames lack in context, a shared dictionary gives them: it
is trained on the ids of a sample of the documents and lies beside the files.

A token file holds, in little-endian order:

* 8 bytes ``TOKENS01`` and the 32 bytes of the dictionary's SHA-256,
* the frames, each the document's ids as unsigned 32-bit integers,
* the index: ids of the documents (int64), whether each has one (uint8), and
  the frames' offsets and the tokens before each document (uint64, with the end of the last),
* 16 bytes: number of documents and offset of the index (uint64).
"""

from __future__ import annotations

import hashlib
import os
import uuid
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm.folders import new_folder
from starloom.llm.hashing import slices, text_bytes
from starloom.llm.wordarrays import LOWER, Words, byte_set
from starloom.session import materialize

MAGIC = b"TOKENS01"
CACHED_CHUNKS = 400_000
CACHED_LENGTH = 48
SLICE_BYTES = 8 << 20
SAMPLE_DOCUMENTS = 2000
SAMPLE_TEXT_BYTES = 16 << 10
DICTIONARY_BYTES = 64 << 10
FILE_BYTES = 32 << 20
LEVEL = 3
CHUNK_BYTES = ~byte_set((10, 10), (32, 32))
ASCII_LETTERS = byte_set((65, 90), (97, 122))
PUNCTUATION = byte_set(*((ord(c), ord(c)) for c in ".,;:!?"))
ENCODED_AT_ONCE = 4000


class ChunkEncoder:
    """Encodes texts through their distinct chunks, of which a bounded number is remembered.

    Texts are cut at spaces and line feeds, and between a letter A-Z and the
    punctuation after it.  That is right for tokenizers that split there and
    drop white space: what a chunk gives then depends on that chunk alone.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        self.tokenizer = Tokenizer.from_file(path)
        self.folds = '"Lowercase"' in self.tokenizer.to_str()
        self.known: dict[str, bytes] = {}

    def _chunks(self, chunks: list[str]) -> list[bytes]:
        """The ids of each chunk, four bytes each."""
        if len(self.known) > CACHED_CHUNKS:
            # Keep what this batch uses: mostly the words that are common everywhere.
            self.known = {c: self.known[c] for c in chunks if c in self.known}
        known = self.known
        new = [c for c in chunks if c not in known]
        fresh: dict[str, bytes] = {}
        for start in range(0, len(new), ENCODED_AT_ONCE):
            group = new[start:start + ENCODED_AT_ONCE]
            coded = self.tokenizer.encode_batch_fast(group, add_special_tokens=False)
            fresh.update((c, array("I", e.ids).tobytes()) for c, e in zip(group, coded))
        found = [known[c] if c in known else fresh[c] for c in chunks]
        known.update((c, ids) for c, ids in fresh.items() if len(c) <= CACHED_LENGTH)
        return found

    def encode(self, column: pa.Array, end: int) -> list[np.ndarray]:
        """The ids of each text, ``end`` added; a null text counts as empty."""
        data, bounds = text_bytes(column)
        if self.folds and b"<|" not in data.tobytes():  # special strings keep their case
            data = LOWER[data]
        chunks = Words(data, bounds, CHUNK_BYTES, ASCII_LETTERS[data[:-1]] & PUNCTUATION[data[1:]])
        ids = self._chunks(chunks.distinct.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        first = np.cumsum(sizes) - sizes
        lengths = sizes[chunks.code]
        stops = np.cumsum(lengths)
        places = np.repeat(first[chunks.code] - stops + lengths, lengths) + np.arange(lengths.sum())
        flat = np.frombuffer(b"".join(ids), np.uint32)[places]
        before = np.r_[0, stops][np.searchsorted(chunks.row, np.arange(len(column) + 1))].tolist()
        return [np.append(flat[a:b], np.uint32(end)) for a, b in zip(before, before[1:])]


@lru_cache(maxsize=1)
def _encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(path)


def train_dictionary(texts: Iterable[str], encoder: ChunkEncoder, end: int) -> bytes:
    """A zstandard dictionary for the ids of texts like these; empty if they are too few to learn from."""
    samples = [ids.tobytes() for ids in encoder.encode(pa.array(texts, pa.large_string()), end)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _dictionary(data: bytes, level: int | None = None) -> zstandard.ZstdCompressionDict | None:
    """The dictionary, with ``level`` prepared once for compressing many documents."""
    found = zstandard.ZstdCompressionDict(data) if data else None
    if found and level is not None:
        found.precompute_compress(level=level)
    return found


def compress_documents(docs: DataFrame, tokenizer_path: str, end: int, dictionary: bytes) -> DataFrame:
    """(doc_id, n_tokens, frame) of ``docs`` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(dictionary, LEVEL))
        for whole in batches:
            for batch in slices(whole, "text", SLICE_BYTES):
                found = encoder.encode(batch.column("text"), end)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array([len(ids) for ids in found], pa.int64()),
                     pa.array([packer.compress(ids.tobytes()) for ids in found], pa.binary())],
                    ["doc_id", "n_tokens", "frame"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_tokens long, frame binary")


class TokenFile:
    """Reads documents of an open token file by their place in it."""

    def __init__(self, file: BinaryIO, size: int, dictionary: bytes):
        self.file = file
        head = self._read(0, 40)
        if head != MAGIC + hashlib.sha256(dictionary).digest():
            raise ValueError("not a token file, or written with another dictionary")
        count, index = np.frombuffer(self._read(size - 16, 16), "<u8").tolist()
        stored = self._read(index, size - 16 - index)
        self.doc_ids = np.frombuffer(stored, "<i8", count)
        self.has_id = np.frombuffer(stored, np.uint8, count, 8 * count)
        self.offsets, self.tokens = np.frombuffer(stored, "<u8", offset=9 * count).reshape(2, count + 1).astype(np.int64)
        self.unpacker = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))

    def _read(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def ids(self, place: int) -> np.ndarray:
        """The ids of the document at ``place``; only its own bytes are read."""
        frame = self._read(int(self.offsets[place]), int(self.offsets[place + 1] - self.offsets[place]))
        return np.frombuffer(self.unpacker.decompress(frame), "<u4")


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end: int) -> DataFrame:
    """Write the ids of ``docs`` (doc_id, text) as token files; return their list (part, path, size, documents, tokens, start).

    Documents lie in ascending order of doc_id over all files, those without
    one first; equal ids keep an order of their own.  ``start`` counts the
    tokens in earlier files.  A null text has only the ``end`` id, and an empty
    table gives no files.  The dictionary is learned from SAMPLE_DOCUMENTS
    texts of at most SAMPLE_TEXT_BYTES; only the files' size depends on it.

    Every task attempt writes a file of its own, and only those of successful
    attempts are listed, so lost executors leave no doubled documents.
    """
    drawn = docs.where(F.octet_length("text") <= SAMPLE_TEXT_BYTES).select("text", F.xxhash64("text").alias("draw"))
    last = drawn.select("draw").orderBy("draw").limit(SAMPLE_DOCUMENTS).agg(F.max("draw")).first()[0]
    sample = drawn.where(F.col("draw") <= last).limit(SAMPLE_DOCUMENTS).collect() if last is not None else []
    dictionary = train_dictionary([row.text for row in sample], ChunkEncoder(tokenizer_path), end)
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    with store.open_output_stream(f"{root}/dictionary.zstd", compression=None) as out:
        out.write(dictionary)

    frames = materialize(compress_documents(docs, tokenizer_path, end, dictionary)
                         .withColumn("row", F.monotonically_increasing_id()), "token-frames")
    total = frames.agg(F.sum(F.octet_length("frame"))).first()[0] or 0
    ordered = frames.repartitionByRange(total // FILE_BYTES + 1, "doc_id", "row").sortWithinPartitions("doc_id", "row")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        path, out, ids, tokens, offsets = f"{root}/{uuid.uuid4().hex}.tokens", None, [], [0], [40]
        for batch in batches:
            if out is None:
                out = store.open_output_stream(path, compression=None)
                out.write(MAGIC + hashlib.sha256(dictionary).digest())
            ids += batch.column("doc_id").to_pylist()
            tokens += batch.column("n_tokens").to_pylist()
            for frame in batch.column("frame"):
                offsets.append(offsets[-1] + out.write(frame.as_buffer()))
        if out is not None:
            out.write(np.array([i or 0 for i in ids], "<i8").tobytes() + np.array([i is not None for i in ids], np.uint8).tobytes())
            out.write(np.array([offsets, np.cumsum(tokens)], "<u8").tobytes())
            out.write(np.array([len(ids), offsets[-1]], "<u8").tobytes())
            size = out.tell()
            out.close()
            yield pa.RecordBatch.from_pydict({
                "part": [TaskContext.get().partitionId()], "path": [path], "size": [size], "documents": [len(ids)],
                "tokens": [sum(tokens)]})

    files = materialize(ordered.select("doc_id", "n_tokens", "frame").mapInArrow(
        run, "part long, path string, size long, documents long, tokens long"), "token-files")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))


@lru_cache(maxsize=1)
def _stored_dictionary(folder: str) -> bytes:
    store, root = fs.FileSystem.from_uri(folder)
    with store.open_input_stream(f"{root}/dictionary.zstd", compression=None) as file:
        return file.read()


def read_token_files(files: DataFrame, folder: str, ids: bool = True) -> DataFrame:
    """All documents of the listed files: (doc_id, start, n_tokens, ids_crc32, token_ids); the last is null without ``ids``.

    ``start`` counts the tokens of all documents before.  Each file is read by a task of its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(row["path"]) as file:
                    stored = TokenFile(file, row["size"], _stored_dictionary(folder))
                    for first in range(0, len(stored.doc_ids), 1000):
                        places = range(first, min(first + 1000, len(stored.doc_ids)))
                        found = [stored.ids(i) for i in places]
                        part = slice(places.start, places.stop)
                        yield pa.RecordBatch.from_arrays([
                            pa.array(stored.doc_ids[part], mask=stored.has_id[part] == 0),
                            pa.array(stored.tokens[part] + row["start"]),
                            pa.array([len(x) for x in found], pa.int64()),
                            pa.array([zlib.crc32(x) for x in found], pa.int64()),
                            pa.array(found if ids else [None] * len(found), pa.list_(pa.int64())),
                        ], ["doc_id", "start", "n_tokens", "ids_crc32", "token_ids"])

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long, token_ids array<long>"
    listed = materialize(files, "token-file-list")
    return listed.repartition(max(1, listed.count())).mapInArrow(run, schema)


def run_document_token_files(spark, data_root: str, tokenizer_dir: str | None = None, end: int = 2) -> DataFrame:
    """Write the ids of all documents as token files, read the files back and report every document."""
    folder = new_folder(spark, "tokens")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(spark.read.parquet(f"{data_root}/documents.parquet"), folder, path, end)
    return read_token_files(files, folder, ids=False).select("doc_id", "start", "n_tokens", "ids_crc32")
