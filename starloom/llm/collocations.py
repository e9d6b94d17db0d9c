"""Phrases whose words stand together more often than their parts would suggest.

Phrases are found by length.  A phrase of k words is a pair of neighbouring
phrases of k - 1 words that overlap, so every length is one count of pairs,
and only pairs of frequent parts need counting.  Within a task, parts are
numbered by frequency: pairs of the commonest ones fill square tiles, which
are counted by address in dense arrays; thinly filled tiles are counted as
sorted coordinates.  The frequent pairs are then ranked anew for the next length.

The tables of ranks that tasks hold have a fixed size.  Frequent parts beyond
it are met through a fixed-size filter that never misses one, so the counts
are whole however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.hashing import U, mix, slices, text_bytes
from starloom.llm.wordarrays import FILTER_BITS, LOWER, Words, byte_set, codes_of, grouped, key_filter, passes
from starloom.session import materialize

WORD_BYTES = ~byte_set((9, 13), (32, 32), *((ord(c), ord(c)) for c in ".,;:!?"))
BREAK_BYTES = byte_set((10, 13), *((ord(c), ord(c)) for c in ".,;:!?"))
RANKED = 1 << 17
TILE = 1 << 10
SLICE_BYTES = 4 << 20
UNRANKED, RARE = -1, -2


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit key for each pair of keys."""
    return mix(left.view(np.uint64) * U(0x9E3779B97F4A7C15) + mix(right.view(np.uint64))).view(np.int64)


class Ranks:
    """The commonest frequent parts by rank, and a filter that every other frequent part passes."""

    def __init__(self, keys: np.ndarray, others: np.ndarray):
        self.keys, self.others = keys, others
        self.order = np.argsort(keys)
        self.sorted = keys[self.order]

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Rank of each key; UNRANKED if it may be frequent all the same, RARE if it can't be."""
        rest = np.where(passes(self.others, keys), UNRANKED, RARE)
        if not len(self.keys):
            return rest
        at = np.minimum(np.searchsorted(self.sorted, keys), len(self.sorted) - 1)
        return np.where(self.sorted[at] == keys, self.order[at], rest)


def rank_parts(parts: DataFrame, ranked: int) -> Ranks:
    """Rank ``parts`` (key, n); both tables that come back are of bounded size."""
    top = parts.orderBy(F.desc("n"), "key").limit(ranked).select("key", "n").collect()
    others = np.zeros(FILTER_BITS // 64, np.uint64)
    if len(top) == ranked:
        last = top[-1]
        others = key_filter(parts.where((F.col("n") < last.n) | ((F.col("n") == last.n) & (F.col("key") > last.key))))
    return Ranks(np.array([row.key for row in top], np.int64), others)


def count_ranked(left: np.ndarray, right: np.ndarray, side: int = TILE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ranks and how often each occurs.

    Tiles of ``side`` x ``side`` ranks with many pairs are counted by address, all others as sorted coordinates.
    """
    width = int(max(left.max(initial=0), right.max(initial=0))) // side + 1
    tile = left // side * width + right // side
    found, sparse = [], np.ones(len(left), bool)
    for t in np.flatnonzero(np.bincount(tile, minlength=1) >= side * side // 8):
        here = tile == t
        sparse &= ~here
        counts = np.bincount(left[here] % side * side + right[here] % side)
        cells = np.flatnonzero(counts)
        found.append((t // width * side + cells // side, t % width * side + cells % side, counts[cells]))
    reach = width * side
    keys, counts, _ = grouped(left[sparse] * reach + right[sparse])
    found.append((keys // reach, keys % reach, counts))
    return tuple(np.concatenate(x) for x in zip(*found))


def count_pairs(keys: np.ndarray, ranks: np.ndarray, known: np.ndarray, together: np.ndarray) -> tuple:
    """Neighbouring parts that belong ``together`` and aren't rare, as (left key, right key, count).

    ``known`` holds the key of every rank.
    """
    here = np.flatnonzero(together & (ranks[:-1] != RARE) & (ranks[1:] != RARE))
    a, b = ranks[here], ranks[here + 1]
    both = (a >= 0) & (b >= 0)
    left, right, counts = count_ranked(a[both], b[both])
    rest = here[~both]
    rest = rest[np.lexsort((keys[rest + 1], keys[rest]))]
    x, y = keys[rest], keys[rest + 1]
    at = np.flatnonzero(np.r_[True, (x[1:] != x[:-1]) | (y[1:] != y[:-1])]) if len(rest) else rest
    return (np.r_[known[left], x[at]], np.r_[known[right], y[at]], np.r_[counts, np.diff(np.r_[at, len(rest)])])


def _read_words(batch: pa.RecordBatch) -> tuple:
    """(lang, word, key, count) of the batch's distinct words, each word's place in those, and whether the next one follows it."""
    data, bounds = text_bytes(batch.column("text"))
    data = LOWER[data]
    words = Words(data, bounds, WORD_BYTES)
    langs, names = codes_of(batch.column("lang"), "und")
    many = max(1, len(words.distinct))
    distinct, place = np.unique(langs[words.row] * many + words.code, return_inverse=True)
    spelled = words.distinct.take(pa.array(distinct % many)).to_pylist()
    spoken = [names[i] for i in (distinct // many).tolist()]
    keys = np.fromiter((xxhash.xxh3_64_intdigest(f"{a}\t{b}") for a, b in zip(spoken, spelled)), np.uint64, len(distinct))
    piece = np.cumsum(BREAK_BYTES[data])[words.start]
    follows = (piece[1:] == piece[:-1]) & (words.row[1:] == words.row[:-1])
    return (spoken, spelled, keys.view(np.int64), np.bincount(place, minlength=len(distinct))), place, follows


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, phrase, key, n) of every word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in _read_words(batch)[0]], ["lang", "phrase", "key", "n"])

    found = docs.mapInArrow(run, "lang string, phrase string, key long, n long")
    return found.groupBy("lang", "phrase", "key").agg(F.sum("n").alias("n"))


def count_longer(docs: DataFrame, shorter: list[Ranks]) -> DataFrame:
    """(left, right, n) of all pairs of neighbouring parts that may be frequent; ``shorter`` ranks the parts of each length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", SLICE_BYTES):
                (_, _, word_keys, _), place, together = _read_words(batch)
                if len(place) <= len(shorter):
                    continue
                keys, ranks = word_keys[place], shorter[0].of(word_keys)[place]
                for longer in shorter[1:]:
                    here = np.flatnonzero(together & (ranks[:-1] != RARE) & (ranks[1:] != RARE))
                    joined = np.zeros(len(keys) - 1, np.int64)
                    joined[here] = pair_keys(keys[here], keys[here + 1])
                    ranks = np.full(len(joined), RARE)
                    ranks[here] = longer.of(joined[here])
                    keys, together = joined, together[1:]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in count_pairs(keys, ranks, shorter[-1].keys, together)], ["left", "right", "n"])

    found = docs.mapInArrow(run, "left long, right long, n long")
    return found.groupBy("left", "right").agg(F.sum("n").alias("n"))


def _add_keys(pairs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch.column(name).to_numpy() for name in ("left", "right"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pair_keys(left, right))], [*batch.schema.names, "key"])

    return pairs.mapInArrow(run, "left long, right long, n long, key long")


def frequent_phrases(docs: DataFrame, longest: int, least: int, ranked: int = RANKED) -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to ``longest`` words that occur ``least`` times in a language, and each language's number of words.

    Gives (lang, phrase, size, n) and (lang, total).  Phrases are told apart
    by 64-bit keys, words by their text as well.
    """
    docs = docs.select("lang", "text")
    words = materialize(count_words(docs), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    parts = words.where(F.col("n") >= least)
    found, shorter = parts.select("lang", "phrase", F.lit(1).alias("size"), "n"), []
    for size in range(2, longest + 1):
        shorter.append(rank_parts(parts, ranked))
        pairs = _add_keys(count_longer(docs, shorter).where(F.col("n") >= least))
        first = parts.select(F.col("key").alias("left"), "lang", F.col("phrase").alias("start"))
        last = parts.select(F.col("key").alias("right"), F.substring_index("phrase", " ", -1).alias("end"))
        parts = materialize(pairs.join(first, "left").join(last, "right").select(
            "lang", F.concat_ws(" ", "start", "end").alias("phrase"), "key", "n"), "phrases")
        found = found.union(parts.select("lang", "phrase", F.lit(size), "n"))
    return found, totals


def score_cuts(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase with the cut that scores lowest: (lang, phrase, size, a, l, r, n, score).

    A cut's score is 1000 times how much oftener both parts stand together
    than they would by chance, rounded down.  Products are decimals of 38 digits.
    """
    words = F.split("phrase", " ")
    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")
    cuts = phrases.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), cut)
    cuts = (cuts.withColumn("head", F.array_join(F.slice(words, 1, F.col("cut")), " "))
            .withColumn("tail", F.array_join(F.slice(words, F.col("cut") + 1, F.col("size") - F.col("cut")), " ")))
    heads = phrases.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = phrases.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    exact = "cast({} as decimal(17, 0))".format
    score = F.expr(f"({exact('a')} * {exact('total')} * 1000) div ({exact('l')} * {exact('r')})")
    scored = (cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(totals, "lang")
              .withColumn("score", score))
    best = F.min(F.struct("score", "cut", "l", "r")).alias("best")
    return (scored.groupBy("lang", "phrase", "size", "a", "total").agg(best)
            .select("lang", "phrase", "size", "a", "best.l", "best.r", F.col("total").alias("n"), "best.score"))


def drop_covered(scored: DataFrame) -> DataFrame:
    """Drop phrases that occur only inside one longer phrase.

    A phrase inside a much longer one that is as frequent is also inside one that is a single word longer.
    """
    words = F.split("phrase", " ")
    longer = scored.where("size > 2").select("lang", F.col("a").alias("within"), F.explode(F.array(
        F.array_join(F.slice(words, 1, F.col("size") - 1), " "),
        F.array_join(F.slice(words, 2, F.col("size") - 1), " "))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("within").alias("within"))
    return scored.join(longer, ["lang", "phrase"], "left").where("within is null or within < a").drop("within")


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, keep: int = 2000, ranked: int = RANKED) -> DataFrame:
    """The ``keep`` best phrases of 2 to ``longest`` words of each language of ``docs`` (lang, text; further columns are ignored).

    Texts are cut at punctuation and line breaks, so no phrase crosses them;
    A-Z count as a-z.  A null text has no words, a null language is ``und``.
    Repeated rows count each time; an empty table gives no rows.  Of equal
    scores the more frequent phrase comes first, then the one that sorts first.
    """
    phrases, totals = frequent_phrases(docs, longest, least, ranked)
    scored = materialize(score_cuts(phrases, totals), "scored-phrases")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (drop_covered(scored).withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= keep)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def run_document_collocations(spark, data_root: str) -> DataFrame:
    """The 2,000 strongest phrases of every language of the documents."""
    return collocations(spark.read.parquet(f"{data_root}/documents.parquet"))
