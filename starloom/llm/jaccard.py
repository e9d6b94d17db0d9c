"""Similarity join of documents on word shingles, by set size and by how common shingles are.

Documents with the same shingles form one class.  Two classes can only be
similar if they share one of few keys:

* Small sets: each lists all its subsets of the sizes that a similar set must
  have in common with it.
* Large sets: each stands in the inverted lists of its rarest shingles, as many
  as leave too few others for a similar set to share.

A set is small while it has fewer subsets than the postings it would have to
be compared with.  Every pair of classes that meets under a key and could
still be similar is compared exactly, except where both are known to be
connected already: first each list's most central member is compared with the
others, then only members of different components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from starloom.llm.components import connected_components
from starloom.llm.hashing import hasher, mix, slices, text_bytes
from starloom.session import materialize

BUCKETS = 1 << 18
LARGEST_SMALL = 24


class Threshold:
    """Whole-number bounds for sets whose common part must be ``percent`` % of their union at least."""

    def __init__(self, percent: int):
        if not 50 < percent <= 100:
            raise ValueError("percent must lie above 50 and up to 100")
        self.percent = percent

    def least_partner(self, size: int) -> int:
        return -(-self.percent * size // 100)

    def reach(self, size: int, place: int) -> int:
        """Size of the largest set that can be similar if the first common shingle has this place, from 0."""
        return (size - place) * (100 + self.percent) // self.percent - size

    def postings(self, size: int) -> int:
        """How many of its rarest shingles a set must be listed under."""
        return size - self.least_partner(size) + 1

    def subset_sizes(self, size: int, limit: int) -> set[int]:
        """Sizes of common subsets with similar sets of up to ``limit`` shingles."""
        largest = min(limit, 100 * size // self.percent)
        return {self.least_partner(other) for other in range(size, largest + 1)}

    def small_limit(self, list_length: float) -> int:
        """The largest size at which listing subsets costs less than comparing with inverted lists."""
        limit = 0
        for size in range(1, LARGEST_SMALL + 1):
            subsets = sum(comb(size, k) for k in self.subset_sizes(size, size * 100 // self.percent))
            if subsets > self.postings(size) * (1 + list_length):
                break
            limit = size
        return limit


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, one without words none."""
    hashes = hasher(11, True)
    data, bounds = text_bytes(column)
    starts, _, found = hashes.words(data, bounds)
    first = np.searchsorted(starts, bounds)
    runs = hashes.runs(found, words)
    for a, b in zip(first.tolist(), first[1:].tolist()):
        if b - a >= words:
            yield np.unique(runs[a:b - words + 1])
        else:
            yield hashes.runs(found[a:b], b - a) ^ np.uint64(b - a) if b > a else np.empty(0, np.uint64)


def _signature(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, set): the size of each document's shingle set and its class, null for an empty set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                found = [(len(s), _signature(s) if len(s) else None) for s in shingle_sets(batch.column("text"), words)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array([n for n, _ in found], pa.int64()),
                     pa.array([s for _, s in found], pa.int64())], ["doc_id", "n_shingles", "set"])

    return docs.mapInArrow(run, T.StructType([docs.schema["doc_id"], T.StructField("n_shingles", T.LongType()),
                                              T.StructField("set", T.LongType())]))


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(46)).astype(np.int64)


def shingle_frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """How many documents have a shingle of each hash bucket: a table of fixed size, whatever the corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for whole in batches:
            for batch in slices(whole, "text"):
                found = list(shingle_sets(batch.column("text"), words))
                total += np.bincount(_bucket(np.concatenate(found)), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    rows = counts.toPandas()
    table = np.zeros(BUCKETS, np.int64)
    table[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return table


def _list_length(frequencies: np.ndarray) -> float:
    """Mean number of other sets under a posting's shingle, leaving out the buckets of very common ones."""
    light = frequencies[frequencies <= 2 * np.median(frequencies)].astype(float)
    return max(0.0, (light ** 2).sum() / max(1.0, light.sum()) - light.mean()) if len(light) else 0.0


def _postings(docs: DataFrame, words: int, threshold: Threshold, frequencies: np.ndarray) -> DataFrame:
    """(key, set, size, reach): the keys each class is listed under, and the largest partner it can have there."""
    small = threshold.small_limit(_list_length(frequencies))
    table = docs.sparkSession.sparkContext.broadcast(frequencies.astype(np.int64))

    def keys(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size, found, reach = len(shingles), [], []
        if size <= small:
            for k in sorted(threshold.subset_sizes(size, small)):
                chosen = np.array(list(combinations(range(size), k)))
                found.append(mix(mix(shingles)[chosen].sum(axis=1, dtype=np.uint64) + np.uint64(k)))
                reach.append(np.full(len(chosen), small))
        if size > small or 100 * size // threshold.percent > small:
            ordered = shingles[np.argsort(table.value[_bucket(shingles)], kind="stable")]
            count = threshold.postings(size)
            found.append(ordered[:count])
            reach.append((size - np.arange(count)) * (100 + threshold.percent) // threshold.percent - size)
        return np.concatenate(found), np.concatenate(reach)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for whole in batches:
            for batch in slices(whole, "text"):
                found = []
                for shingles in shingle_sets(batch.column("text"), words):
                    name = _signature(shingles)
                    if len(shingles) and name not in seen:
                        seen.add(name)
                        found.append((name, len(shingles), *keys(shingles)))
                if len(seen) > 1_000_000:
                    seen.clear()
                if found:
                    count = [len(f[2]) for f in found]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate([f[2] for f in found]).view(np.int64)),
                         pa.array(np.repeat([f[0] for f in found], count)),
                         pa.array(np.repeat([f[1] for f in found], count).astype(np.int32)),
                         pa.array(np.concatenate([f[3] for f in found]).astype(np.int32))],
                        ["key", "set", "size", "reach"])

    return docs.select("text").mapInArrow(run, "key long, set long, size int, reach int")


def _with_partners(lists: DataFrame) -> DataFrame:
    """The postings that have another one under their key to which size and reach allow a similar set."""
    alike = lists.groupBy("key", "size", "reach").agg(F.count("*").alias("n"))
    one, two = alike.alias("one"), alike.alias("two")
    met = one.join(two, F.expr(
        "one.key = two.key and one.size <= two.reach and two.size <= one.reach"
        " and (one.n > 1 or one.size <> two.size or one.reach <> two.reach)"), "left_semi")
    return lists.join(met.select("key", "size", "reach"), ["key", "size", "reach"], "left_semi")


def _central_pairs(lists: DataFrame) -> DataFrame:
    """Pairs of each list's most central member, the one with the most room left, and the others."""
    centre = lists.groupBy("key").agg(F.max(F.struct(
        (F.col("reach") - F.col("size")).alias("room"), F.xxhash64("key", "set").alias("draw"),
        "set", "size", "reach")).alias("c"))
    return (lists.join(centre, "key")
            .where("set <> c.set and size <= c.reach and c.size <= reach")
            .select(F.least("set", "c.set").alias("a"), F.greatest("set", "c.set").alias("b")).distinct())


def _remaining_pairs(lists: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs under one key that can be similar and aren't in one component yet.

    Members alike in size and reach are first compared as one, so a large
    group that is connected already costs no more than its few combinations.
    """
    named = lists.join(components.withColumnRenamed("node", "set"), "set", "left").withColumn(
        "component", F.coalesce("component", "set"))
    mixed = named.groupBy("key").agg(F.min("component").alias("l"), F.max("component").alias("h")).where("l < h")
    open_lists = materialize(named.join(mixed.select("key"), "key"), "open-lists")
    alike = open_lists.groupBy("key", "size", "reach").agg(
        F.min("component").alias("low"), F.max("component").alias("high"))
    one, two = alike.alias("one"), alike.alias("two")
    fitting = one.join(two, F.expr(
        "one.key = two.key and one.size <= two.reach and two.size <= one.reach"
        " and (one.size, one.reach) <= (two.size, two.reach)"
        " and not (one.low = two.high and one.high = two.low)"))
    fitting = fitting.select("one.key", *(F.col(f"{t}.{c}").alias(f"{c}_{t}") for t in ("one", "two")
                                          for c in ("size", "reach")))
    for side in ("one", "two"):
        member = open_lists.select("key", *(F.col(c).alias(f"{c}_{side}") for c in ("size", "reach", "set", "component")))
        fitting = fitting.join(member, ["key", f"size_{side}", f"reach_{side}"])
    return (fitting.where("component_one <> component_two")
            .select(F.least("set_one", "set_two").alias("a"), F.greatest("set_one", "set_two").alias("b")).distinct())


def _outline(shingles: np.ndarray) -> bytes:
    """The set's size in 8 bytes, then a bit for each hash bucket, set if it holds a shingle.

    There are two to four buckets a shingle, so this takes a tenth of the set's own room.
    """
    bits = np.zeros(1 << max(3, (2 * len(shingles) - 1).bit_length()), bool)
    bits[shingles & np.uint64(len(bits) - 1)] = True
    return len(shingles).to_bytes(8, "little") + np.packbits(bits).tobytes()


def _most_common(left: memoryview, right: memoryview) -> tuple[int, int]:
    """The largest size that two outlined sets' common part can have, and the sum of their sizes.

    A bucket that only one of the sets fills holds a shingle at least that the other lacks.
    """
    sizes = [int.from_bytes(side[:8], "little") for side in (left, right)]
    bits = [np.unpackbits(np.frombuffer(side[8:], np.uint8)).view(bool) for side in (left, right)]
    width = min(map(len, bits))
    one, two = (b.reshape(-1, width).any(axis=0) for b in bits)
    return min(sizes[0] - int((one & ~two).sum()), sizes[1] - int((two & ~one).sum())), sum(sizes)


def _packed_sets(texts: DataFrame, words: int) -> DataFrame:
    """(set, outline, shingles) of each class; ``texts`` has (set, text).

    The shingle hashes are sorted and cut to their upper 48 bits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                outlines, packed = [], []
                for shingles in shingle_sets(batch.column("text"), words):
                    outlines.append(_outline(shingles))
                    packed.append(shingles.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("set"), pa.array(outlines, pa.binary()), pa.array(packed, pa.binary())],
                    ["set", "outline", "shingles"])

    return texts.select("set", "text").mapInArrow(run, "set long, outline binary, shingles binary")


def _unpacked(packed: memoryview) -> np.ndarray:
    short = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    whole = np.zeros((len(short), 8), np.uint8)
    whole[:, 2:] = short
    return whole.view(np.uint64).ravel()


def _common(left: memoryview, right: memoryview) -> tuple[int, int]:
    """The size of two packed sets' common part, and the sum of their sizes."""
    both = np.concatenate([_unpacked(left), _unpacked(right)])
    both.sort(kind="stable")
    return int((both[1:] == both[:-1]).sum()), len(both)


def _pairs_within(pairs: DataFrame, sets: DataFrame, column: str, measure: Callable, threshold: Threshold) -> DataFrame:
    """The pairs (a, b) of classes that are similar going by what ``measure`` finds in both values of ``column``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                common, total = measure(memoryview(left.as_buffer()), memoryview(right.as_buffer()))
                kept.append(100 * common >= threshold.percent * (total - common))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    second = sets.join(pairs.select(F.col("b").alias("set")), "set", "left_semi")  # the others needn't be moved
    both = (pairs.join(sets.select(F.col("set").alias("a"), F.col(column).alias("left")), "a")
            .join(second.select(F.col("set").alias("b"), F.col(column).alias("right")), "b"))
    return both.select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def _similar(pairs: DataFrame, sets: DataFrame, threshold: Threshold) -> DataFrame:
    """The pairs (a, b) of classes that are similar, by their whole shingle sets.

    Outlines rule out most others first, so that few whole sets are moved.
    """
    likely = materialize(_pairs_within(materialize(pairs, "pairs"), sets, "outline", _most_common, threshold), "likely")
    return materialize(_pairs_within(likely, sets, "shingles", _common, threshold), "similar")


def similar_documents(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` % of their union at least.

    ``docs`` has unique ``doc_id`` and ``text``.  Returns (doc_id, n_shingles,
    component_id), the last being the smallest doc_id reachable over links.  A
    text with fewer than ``words`` words is one shingle; null texts and texts
    without words have none and stand alone.
    """
    threshold = Threshold(percent)
    texts = docs.select("doc_id", "text")
    sets = materialize(_sets(texts, words), "document-sets")
    first = sets.where(F.col("set").isNotNull()).groupBy("set").agg(F.min("doc_id").alias("doc_id"))
    postings = _postings(texts, words, threshold, shingle_frequencies(texts, words))
    together = Window.partitionBy("key")
    shared = materialize(
        postings.withColumn("low", F.min("set").over(together)).withColumn("high", F.max("set").over(together))
        .where("low < high").drop("low", "high").distinct(), "shared-keys")
    lists = materialize(_with_partners(shared), "inverted-lists")
    listed = first.join(lists.select("set").distinct(), "set")
    packed = materialize(_packed_sets(listed.join(texts, "doc_id"), words), "shingle-sets")
    links = _similar(_central_pairs(lists), packed, threshold)
    more = _similar(_remaining_pairs(lists, connected_components(links)), packed, threshold)
    components = materialize(connected_components(links.union(more)), "set-components")
    # Components are named by a class so far; name them by their smallest document.
    named = (first.join(components.withColumnRenamed("node", "set"), "set", "left")
             .withColumn("component", F.coalesce("component", "set")))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "component").select("set", "component_id")
    return sets.join(named, "set", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def run_similar_documents(spark, data_root: str) -> DataFrame:
    """Groups of all documents that share at least 85 % of their four-word shingles."""
    return similar_documents(spark.read.parquet(f"{data_root}/documents.parquet"))
