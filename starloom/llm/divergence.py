"""How the wording of sources differs: distances between sources, and the terms that each one overuses.

Only 64-bit digests of terms are shuffled and counted.  Texts are collected
for the digests of terms that are common enough to keep, and only the smallest
and the largest text of each: where these differ, several terms share the
digest, and just those terms are counted again by their text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.hashing import slices, text_bytes
from starloom.llm.wordarrays import LOWER, Words, byte_set, codes_of, grouped, key_filter, passes
from starloom.session import materialize

TERM_BYTES = byte_set((65, 90), (97, 122), (128, 255))
SLICE_BYTES = 8 << 20
UNIT = 1_000_000_000
HELD_CELLS = 1 << 21
GROUP = ("lang", "source")
TERM = ("digest", "spelling")


def term_digest(term: str) -> int:
    return xxhash.xxh3_64_intdigest(term)


class TermScan:
    """Counts terms per batch of documents; ``docs`` has (text, lang, source_key), ``digest`` names a term by 64 bits."""

    def __init__(self, docs: DataFrame, digest: Callable[[str], int]):
        self.docs, self.digest = docs, digest

    def _scan(self, schema: str, count: Callable, chosen: np.ndarray | None = None) -> DataFrame:
        digest = self.digest

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in slices(whole, "text", SLICE_BYTES):
                    data, bounds = text_bytes(batch.column("text"))
                    words = Words(LOWER[data], bounds, TERM_BYTES)
                    terms = words.distinct.to_pylist()
                    digests = np.fromiter(map(digest, terms), np.uint64, len(terms)).view(np.int64)
                    row, code = words.row, words.code
                    if chosen is not None:
                        kept = passes(chosen, digests)[code]
                        row, code = row[kept], code[kept]
                    yield pa.RecordBatch.from_pydict(count(batch, row, code, digests, words.distinct))

        return self.docs.mapInArrow(run, schema)

    def documents(self) -> DataFrame:
        """(lang, digest, docs): in how many documents of a language a digest's terms occur."""

        def count(batch, row, code, digests, distinct):
            many = max(1, len(digests))
            lang, langs = codes_of(batch.column("lang"), "")
            in_doc = np.unique(row * many + code)
            found, docs, _ = grouped(lang[in_doc // many] * many + in_doc % many)
            return {"lang": pa.array(langs, pa.string()).take(pa.array(found // many)), "digest": digests[found % many], "docs": docs}

        return self._scan("lang string, digest long, docs long", count).groupBy("lang", "digest").agg(F.sum("docs").alias("docs"))

    def texts(self, chosen: np.ndarray) -> DataFrame:
        """(digest, term, other): the smallest and the largest term of every chosen digest."""

        def count(batch, row, code, digests, distinct):
            used = np.unique(code)
            return {"digest": digests[used], "term": distinct.take(pa.array(used)).cast(pa.string())}

        found = self._scan("digest long, term string", count, chosen)
        return found.groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("other"))

    def uses(self, chosen: np.ndarray) -> DataFrame:
        """(source_key, digest, n): the occurrences of chosen digests."""

        def count(batch, row, code, digests, distinct):
            many = max(1, len(digests))
            names, source = np.unique(batch.column("source_key").to_numpy(), return_inverse=True)
            found, n, _ = grouped(source[row] * many + code)
            return {"source_key": names[found // many], "digest": digests[found % many], "n": n}

        return self._scan("source_key long, digest long, n long", count, chosen)

    def spelled_uses(self, chosen: np.ndarray) -> DataFrame:
        """(source_key, digest, spelling, n, docs): the occurrences of the terms of chosen digests, by their text."""

        def count(batch, row, code, digests, distinct):
            many = max(1, len(digests))
            in_doc, n, _ = grouped(row * many + code)
            code = in_doc % many
            return {"source_key": batch.column("source_key").to_numpy()[in_doc // many], "digest": digests[code],
                    "spelling": distinct.take(pa.array(code)).cast(pa.string()), "n": n, "docs": np.ones(len(n), np.int64)}

        found = self._scan("source_key long, digest long, spelling string, n long, docs long", count, chosen)
        return found.groupBy("source_key", *TERM).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def common_terms(docs: DataFrame, sources: DataFrame, least_docs: int,
                 digest: Callable[[str], int]) -> tuple[DataFrame, DataFrame]:
    """The terms in at least ``least_docs`` documents of a language, with their occurrences in each source, and their texts.

    Gives (lang, digest, spelling, uses), the last a list of (source_key, n),
    and (digest, spelling, term).  ``spelling`` is the term where others share
    its digest, else empty.
    """
    scan = TermScan(docs, digest)
    likely = materialize(scan.documents().where(F.col("docs") >= least_docs).select("lang", "digest"), "common-digests")
    chosen = key_filter(likely.select(F.col("digest").alias("key")))
    texts = materialize(scan.texts(chosen).join(likely.select("digest"), "digest", "left_semi"), "term-texts")
    shared = texts.where("term <> other").select("digest")
    langs = sources.select("source_key", "lang")
    uses = F.collect_list(F.struct("source_key", "n")).alias("uses")
    # Dealt by digest once: both groupings keep that partitioning.
    single = (scan.uses(chosen).repartition("digest").groupBy("digest", "source_key").agg(F.sum("n").alias("n"))
              .join(langs, "source_key").groupBy("lang", "digest").agg(uses)
              .join(likely, ["lang", "digest"], "left_semi").join(shared, "digest", "left_anti")
              .select("lang", "digest", F.lit("").alias("spelling"), "uses"))
    names = texts.where("term = other").select("digest", F.lit("").alias("spelling"), "term")
    if not shared.isEmpty():
        spelled = (scan.spelled_uses(key_filter(shared.select(F.col("digest").alias("key")))).join(shared, "digest", "left_semi")
                   .join(langs, "source_key").groupBy("lang", *TERM).agg(uses, F.sum("docs").alias("docs"))
                   .where(F.col("docs") >= least_docs).drop("docs"))
        spelled = materialize(spelled, "spelled-terms")
        single = single.unionByName(spelled)
        names = names.unionByName(spelled.select(*TERM, F.col("spelling").alias("term")).distinct())
    return materialize(single, "kept-terms"), names


def smoothed(n: Column, total: Column, terms: Column) -> Column:
    """A term's share in billionths, plus one, as if each of the kept terms had occurred five times more."""
    part = (n.cast("decimal(20, 0)") + 5) * F.lit(UNIT).cast("decimal(10, 0)")
    whole = total.cast("decimal(20, 0)") + terms.cast("decimal(17, 0)") * 5
    return 1 + F.call_function("div", part, whole)


def sum_differences(vectors: DataFrame) -> DataFrame:
    """Sum over the rows of each ``lang`` of the differences between all places of ``shares``: (lang, a, b, value).

    Places count from 0.  Tasks add whole blocks of rows up before they emit
    anything, so what is shuffled grows with the result, not with the rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, int], np.ndarray] = {}

        def emit() -> Iterator[pa.RecordBatch]:
            for (lang, first), sums in held.items():
                a, b = np.indices(sums.shape)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * sums.size, pa.string()), pa.array(a.ravel() + first), pa.array(b.ravel()),
                     pa.array(sums.ravel())], ["lang", "a", "b", "value"])
            held.clear()

        for batch in batches:
            langs, names = codes_of(batch.column("lang"), "")
            for code, lang in enumerate(names):
                rows = batch.column("shares").filter(pa.array(langs == code))
                shares = rows.flatten().to_numpy().reshape(len(rows), -1)
                width = shares.shape[1]
                step = max(1, HELD_CELLS // width)
                for first in range(0, width, step):
                    sums = np.stack([np.abs(shares - shares[:, i:i + 1]).sum(axis=0)
                                     for i in range(first, min(first + step, width))])
                    held[lang, first] = held.get((lang, first), 0) + sums
                    if sum(x.size for x in held.values()) > HELD_CELLS:
                        yield from emit()
        yield from emit()

    found = vectors.select("lang", "shares").mapInArrow(run, "lang string, a long, b long, value long")
    return found.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_docs: int = 30, keep: int = 50,
                      digest: Callable[[str], int] = term_digest) -> DataFrame:
    """Compare the wording of the sources of each language of ``docs`` (text, lang, source; other columns are ignored).

    Rows of part ``pair`` hold the distance to each other source of the
    language, summed over the language's common terms; those of part ``term``
    the ``keep`` terms that the source uses most above the language's average.
    A term is a run of letters A-Z, in either case, and characters outside
    ASCII.  Nulls read as empty text, language or source.  A source without
    terms is still compared; a language without common terms has distances of
    0.  Repeated rows count each time, an empty table gives no rows.

    Each language's sources are held in one row: the result has a row for each pair of them anyway.
    """
    named = docs.select("text", *(F.coalesce(F.col(name), F.lit("")).alias(name) for name in GROUP))
    keyed = named.withColumn("source_key", F.xxhash64(*GROUP))
    sources = materialize(keyed.select(*GROUP, "source_key").distinct(), "sources")
    terms, texts = common_terms(keyed.select("text", "lang", "source_key"), sources, least_docs, digest)

    totals = terms.select("lang", F.explode("uses").alias("use")).groupBy("lang", "use.source_key").agg(
        F.sum("use.n").alias("total"))
    kept = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    sources = (sources.join(totals, ["lang", "source_key"], "left").join(kept, "lang", "left")
               .select(*GROUP, "source_key", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms"),
                       (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("place")))
    sources = materialize(sources, "sources")
    unused = F.when(F.col("terms") > 0, smoothed(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    langs = materialize(sources.groupBy("lang", "terms").agg(
        F.sum("total").alias("lang_total"),
        F.array_sort(F.collect_list(F.struct("place", "source_key", "total", unused.alias("unused")))).alias("sources")), "languages")

    # One row a term, with its share in every source of the language.
    counted = terms.join(langs, "lang").withColumn("found", F.map_from_entries("uses"))
    shares = F.transform("sources", lambda s: F.coalesce(
        smoothed(F.try_element_at("found", s["source_key"]), s["total"], F.col("terms")), s["unused"]))
    used = F.transform("sources", lambda s: F.try_element_at("found", s["source_key"]).isNotNull())
    average = smoothed(F.aggregate("uses", F.lit(0).cast("long"), lambda x, use: x + use["n"]), F.col("lang_total"), F.col("terms"))
    vectors = materialize(counted.select("lang", *TERM, shares.alias("shares"), used.alias("used"), average.alias("average")), "shares")

    no_terms = langs.select("lang", F.transform("sources", lambda s: F.lit(0).cast("long")).alias("shares"))
    a = sources.select("lang", F.col("place").alias("a"), "source")
    b = sources.select("lang", F.col("place").alias("b"), F.col("source").alias("item"))
    pairs = (sum_differences(vectors.select("lang", "shares").unionByName(no_terms)).where("a <> b")
             .join(a, ["lang", "a"]).join(b, ["lang", "b"]).select(*GROUP, F.lit("pair").alias("part"), "item", "value"))

    by_value = Window.partitionBy("lang", "place").orderBy(F.desc("value"))
    excess = (vectors.select("lang", *TERM, "average", F.posexplode(F.arrays_zip("shares", "used")).alias("place", "use"))
              .where("use.used and use.shares > average").withColumn("value", F.col("use.shares") - F.col("average"))
              .withColumn("ahead", F.rank().over(by_value)).where(F.col("ahead") <= keep))
    overused = (excess.join(texts, list(TERM)).join(sources.select("lang", "place", "source"), ["lang", "place"])
                .select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), "value"))

    final = Window.partitionBy(*GROUP, "part").orderBy(F.desc("value"), "item")
    return (pairs.unionByName(overused).withColumn("rank", F.row_number().over(final))
            .where((F.col("part") == "pair") | (F.col("rank") <= keep)).select(*GROUP, "part", "item", "value", "rank"))


def run_source_divergence(spark, data_root: str) -> DataFrame:
    """Distances between the documents' sources, and the 50 terms that each source overuses most."""
    return source_divergence(spark.read.parquet(f"{data_root}/documents.parquet"))
