"""Removal of passages that an earlier document has already, found by difference-cover anchors.

Only some positions are anchors, for runs of 13 words those whose remainder
modulo 7 is 0, 1 or 3.  These remainders differ by every amount modulo 7, so
two equal runs always have an anchor at the same place within the run, with 7
equal words from there on, however they are shifted against each other.
Anchors are compared across all documents; only runs around shared anchors are
then compared whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starloom.llm.hashing import hasher, slices, text_bytes
from starloom.session import materialize

#: Perfect difference covers by period: the remainders that are anchors.
COVERS = {3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 31: (0, 1, 3, 8, 12, 18)}
WINDOW = 13
NO_ID = -(1 << 63)
#: Runs take the longest period that leaves at least so many words from an anchor on.
LEAST_ANCHOR = 7


def cover_of(window: int) -> tuple[int, tuple[int, ...]]:
    """Period and anchor remainders for runs of ``window`` words."""
    if not 3 + LEAST_ANCHOR - 1 <= window <= 64:
        raise ValueError("runs have 9 to 64 words")
    period = max(p for p in COVERS if window - p + 1 >= LEAST_ANCHOR)
    return period, COVERS[period]


def _anchors(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """(hash, doc_id, position) of the anchors of every text."""
    period, cover = cover_of(window)
    length = window - period + 1
    words = hasher(1)
    for whole in batches:
        for batch in slices(whole, "text"):
            data, bounds = text_bytes(batch.column("text"))
            starts, _, hashes = words.words(data, bounds)
            first = np.searchsorted(starts, bounds)
            row = np.repeat(np.arange(batch.num_rows), np.diff(first))
            position = np.arange(len(starts)) - first[row]
            fits = position + length <= np.diff(first)[row]
            long_enough = (np.diff(first) >= window)[row]
            at = np.flatnonzero(fits & long_enough & np.isin(position % period, cover))
            keys = words.runs(hashes, length)[at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), batch.column("doc_id").take(pa.array(row[at])),
                 pa.array(position[at].astype(np.int32))], ["anchor", "doc_id", "position"])


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """(two hashes, doc_id, start) of the runs around the shared anchors of each text."""
    for whole in batches:
        for batch in slices(whole, "text"):
            data, bounds = text_bytes(batch.column("text"))
            starts, _, one = hasher(2).words(data, bounds)
            two = hasher(3).words(data, bounds)[2]
            first = np.searchsorted(starts, bounds)
            anchors = batch.column("anchors")
            row = np.repeat(np.arange(batch.num_rows), np.diff(anchors.offsets.to_numpy()))
            at = anchors.flatten().to_numpy() + first[row]
            wanted = np.zeros(len(starts) + 1, bool)
            for back in range(cover_of(window)[0]):
                begin = at - back
                fits = (begin >= first[row]) & (begin + window <= first[row + 1])
                wanted[begin[fits]] = True
            begin = np.flatnonzero(wanted)
            row = np.searchsorted(first, begin, side="right") - 1
            keys = [pa.array(hasher(2).runs(one, window)[begin].view(np.int64)),
                    pa.array(hasher(3).runs(two, window)[begin].astype(np.uint32).view(np.int32))]
            yield pa.RecordBatch.from_arrays(
                [*keys, batch.column("doc_id").take(pa.array(row)), pa.array((begin - first[row]).astype(np.int32))],
                ["one", "two", "doc_id", "start"])


def _numbered(docs: DataFrame) -> DataFrame:
    """(doc_id, text) with NO_ID for missing ids.

    Every step joins this same table on an id that can't be null, so Spark
    shuffles the texts once and reads them again for the others.
    """
    return docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")


def exact_copies(texts: DataFrame) -> DataFrame:
    """Ids of documents whose whole text an earlier document has."""
    digests = texts.select("doc_id", F.sha1("text").alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    return digests.join(first.where("first < last"), "digest").where("first < doc_id").select("doc_id")


def repeated_windows(texts: DataFrame, copies: DataFrame, window: int = WINDOW) -> DataFrame:
    """Runs of ``window`` words that also start in a document with a smaller doc_id: (doc_id, starts).

    ``starts`` counts words from 0.  The documents listed in ``copies`` are
    left out: what they hold, an earlier document has.
    """
    same = Window.partitionBy("anchor")
    anchors = texts.join(copies, "doc_id", "left").where("copy is null").select("doc_id", "text").mapInArrow(
        lambda batches: _anchors(batches, window), "anchor long, doc_id long, position int")
    shared = (anchors.withColumn("low", F.min("doc_id").over(same)).withColumn("high", F.max("doc_id").over(same))
              .where("low < high")
              .groupBy("doc_id").agg(F.collect_list("position").alias("anchors")))
    windows = (texts.join(shared, "doc_id", "left").where(F.size(F.coalesce("anchors", F.array())) > 0)
               .mapInArrow(lambda batches: _windows(batches, window), "one long, two int, doc_id long, start int"))
    same = Window.partitionBy("one", "two")
    return (windows.withColumn("low", F.min("doc_id").over(same)).where("low < doc_id")
            .groupBy("doc_id").agg(F.collect_list("start").alias("starts")))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut every word out that lies in a run of ``window`` words which an earlier document (by doc_id) has too.

    Returns (doc_id, words, n_words, n_removed, text): the kept words, how many
    there were and went, and the text without the removed words, with its own
    white space elsewhere.  All runs are judged on the texts as given.  Null and
    empty texts have no words; a null text stays null.  Documents without a
    doc_id come before all others and are never changed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                columns = [[], [], [], []]
                rows = zip(*(batch.column(n).to_pylist() for n in ("text", "starts", "copy")))
                for text, repeated, copy in rows:
                    data = (text or "").encode()
                    words = data.split()
                    if copy:
                        repeated = range(len(words) - window + 1)
                    kept, rest = words, text
                    if repeated:
                        hit = np.zeros(len(words) + 1, np.int64)
                        np.add.at(hit, np.array(repeated), 1)
                        np.add.at(hit, np.array(repeated) + window, -1)
                        gone = np.cumsum(hit)[:-1] > 0
                        kept = [w for w, g in zip(words, gone.tolist()) if not g]
                        rest = _without(data, gone).decode()
                    for column, value in zip(columns, (b" ".join(kept), len(words), len(words) - len(kept), rest)):
                        column.append(value)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(columns[0], pa.binary()).cast(pa.string()),
                     pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64()),
                     pa.array(columns[3], pa.string())],
                    ["doc_id", "words", "n_words", "n_removed", "text"])

    texts = _numbered(docs)
    copies = materialize(exact_copies(texts), "exact-copies").withColumn("copy", F.lit(True))
    joined = (texts.join(repeated_windows(texts, copies, window), "doc_id", "left").join(copies, "doc_id", "left")
              .select("doc_id", "text", "starts", "copy"))
    cut = joined.mapInArrow(run, "doc_id long, words string, n_words long, n_removed long, text string")
    return cut.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def _without(data: bytes, gone: np.ndarray) -> bytes:
    """The text without the marked words and the white space behind each of them."""
    starts, _, _ = hasher(1).words(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
    limits = np.append(starts, len(data))
    changes = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    parts, at = [], 0
    for first, behind in zip(changes[::2], changes[1::2]):
        parts.append(data[at:limits[first]])
        at = limits[behind]
    return b"".join([*parts, data[at:]])


def run_repeated_passages(spark, data_root: str) -> DataFrame:
    """Words of every document and how many stand in passages that earlier documents have, with a digest of the rest."""
    found = remove_repeats(spark.read.parquet(f"{data_root}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("words", 256).alias("kept_sha256"))
