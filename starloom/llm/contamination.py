"""Benchmark decontamination with a positional inverted index over the training documents.

The index holds a posting (term, document, position) for every occurrence of a
term that the benchmark uses, and one end posting with the length of each
document.  A phrase is looked up by its rarest terms: each posting of a term,
less the term's place in the phrase, is a possible start.  Only at starts that
the postings of all these terms share are the document's words compared.
Everything runs on Spark's own expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import materialize

#: ASCII characters that separate words, once A-Z are lower case.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 13
#: So many of a phrase's rarest terms have their postings intersected.
INTERSECTED = 3


def words_of(text: Column) -> Column:
    """The words of a text: runs of digits, ASCII letters in lower case, and all characters beyond ASCII."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    folded = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(F.coalesce(folded, F.lit("")), SEPARATORS), "")


def benchmark_phrases(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct (item_id, words) for each run of ``window`` words; shorter items are one phrase.

    Items without words have none.  A missing item_id is read as ''.
    """
    listed = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                          words_of(F.col("text")).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    return (listed.select("item_id", "all", F.explode(starts).alias("at"))
            .select("item_id", F.slice("all", F.col("at"), window).alias("words")).distinct())


def build_index(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Postings (doc_id, term, position) of the vocabulary's terms; the end posting has a null term.

    Written once to the shared folder.  ``vocabulary`` has distinct terms in column ``term``.
    """
    ends = F.concat(words_of(F.col("text")), F.array(F.lit(None).cast("string")))
    postings = docs.select("doc_id", F.posexplode(ends).alias("position", "term"))
    known = vocabulary.select("term", F.lit(True).alias("_known"))
    index = (postings.join(known, "term", "left").where(F.col("_known") | F.col("term").isNull())
             .select("doc_id", "term", "position"))
    return materialize(index, "positional-index")


def rarest_terms(phrases: DataFrame, index: DataFrame) -> DataFrame:
    """Add each phrase's rarest ``term``, its place ``offset``, and ``others``, the next rarest with theirs.

    Phrases with an unindexed term cannot occur and go.
    """
    counts = index.where(F.col("term").isNotNull()).groupBy("term").count()
    placed = phrases.select("words", F.posexplode("words").alias("offset", "term")).distinct()
    chosen = (placed.join(counts, "term", "left").groupBy("words")
              .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "term", "offset")))
                   .alias("terms"))
              .where("terms[0].count > 0"))
    return phrases.join(chosen, "words").select(
        "item_id", "words", F.col("terms")[0]["term"].alias("term"), F.col("terms")[0]["offset"].alias("offset"),
        F.slice("terms", 2, INTERSECTED - 1).alias("others"))


def _shared_starts(index: DataFrame, anchors: DataFrame, places: DataFrame) -> DataFrame:
    """The places at which the next rarest terms stand where the phrase has them."""
    needed = anchors.select(F.explode(F.concat(F.array("term"), F.col("others.term"))).alias("term")).distinct()
    # Written, so that its size is known: a small table is sent to the postings, which then needn't all be moved.
    index = index.join(materialize(needed, "intersected-terms"), "term", "left_semi")
    for k in range(INTERSECTED - 1):
        # A phrase without a further term is held against its rarest one again, which is there.
        other = F.get("others", F.lit(k))
        places = places.withColumns({
            "_term": F.coalesce(other["term"], "term"),
            "_position": F.col("at") - F.col("offset") + F.coalesce(other["offset"], "offset")})
        postings = index.select(
            F.col("doc_id").alias("_doc"), F.col("term").alias("_held"), F.col("position").alias("_stands"))
        places = places.join(postings, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_term") == F.col("_held"))
                             & (F.col("_position") == F.col("_stands")), "left_semi")
    return places


def _looked_up(docs: DataFrame, index: DataFrame, phrases: DataFrame, exact: bool) -> DataFrame:
    """Documents in which rarest terms occur: (doc_id, words, places).

    A place says that a phrase's rarest term stands at position ``at`` of the
    document and at ``offset`` of the phrase.  ``exact`` keeps only places
    where the next rarest terms stand as in the phrase.
    """
    anchors = materialize(rarest_terms(phrases, index).withColumn("anchor", F.monotonically_increasing_id()), "rarest-terms")
    found = index.join(anchors.select("anchor", "term", "offset", "others"), "term").withColumnRenamed("position", "at")
    if exact:
        found = _shared_starts(index, anchors, found)
    found = (found.select("doc_id", "at", "anchor").join(anchors.select("anchor", "offset", "item_id", "words"), "anchor")
             .select("doc_id", F.struct("at", "offset", "item_id", "words").alias("place"))
             .groupBy("doc_id").agg(F.collect_set("place").alias("places")))
    found = materialize(found, "possible-places").withColumnRenamed("doc_id", "_id")
    return (docs.join(found, docs["doc_id"].eqNullSafe(found["_id"]))
            .select("doc_id", words_of(F.col("text")).alias("words"), "places"))


def phrase_matches(docs: DataFrame, index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Exact matches: (doc_id, n_words, matches), an array of (start, length, item_id) for each document looked up.

    The array is empty where the rarest terms occur without their phrase.  The
    result is written before it is filtered: a filter would otherwise move
    below the step that splits the text, and split it anew for every place.
    """
    def same(place: Column) -> Column:
        start, length = place["at"] - place["offset"], F.size(place["words"])
        return (start >= 0) & (F.slice("words", F.greatest(start, F.lit(0)) + 1, length) == place["words"])

    matches = F.transform(F.filter("places", same), lambda place: F.struct(
        (place["at"] - place["offset"]).alias("start"), F.size(place["words"]).alias("length"),
        place["item_id"].alias("item_id")))
    found = _looked_up(docs, index, phrases, exact=True).select(
        "doc_id", F.size("words").alias("n_words"), matches.alias("matches"))
    return materialize(found, "phrase-matches")


def proximity_matches(docs: DataFrame, index: DataFrame, phrases: DataFrame, within: int) -> DataFrame:
    """(doc_id, items): benchmark items of which all words of a phrase occur near its rarest term.

    Near means at most ``within`` words before or behind it, in any order.
    """
    def close(place: Column) -> Column:
        first = F.greatest(place["at"] - within, F.lit(0))
        around = F.slice("words", first + 1, place["at"] + within + 1 - first)
        return F.size(F.array_except(place["words"], around)) == 0

    items = F.array_sort(F.array_distinct(F.transform(F.filter("places", close), lambda place: place["item_id"])))
    found = _looked_up(docs, index, phrases, exact=False).select("doc_id", F.size("words").alias("n_words"), items.alias("items"))
    return materialize(found, "proximity-matches").where(F.size("items") > 0).select("doc_id", "items")


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, within: int | None = None) -> DataFrame:
    """How much of each document stands in the benchmark: (doc_id, n_words, n_hit, item_ids, contaminated).

    A word is hit if it lies in an occurrence of any benchmark phrase of
    ``window`` words.  A document counts as contaminated if at least a
    twentieth of its words are hit.  Null and empty texts have no words and
    are clean.  Document ids must be unique; further columns are ignored.

    With ``within``, column ``near_item_ids`` lists the items that
    :func:`proximity_matches` finds; they don't count as hits.
    """
    phrases = materialize(benchmark_phrases(items, window), "benchmark-phrases")
    vocabulary = phrases.select(F.explode("words").alias("term")).distinct()
    texts = docs.select("doc_id", "text")
    index = build_index(texts, vocabulary)
    covered = F.flatten(F.transform("matches", lambda m: F.sequence(m["start"], m["start"] + m["length"] - 1)))
    hits = phrase_matches(texts, index, phrases).where(F.size("matches") > 0).select(
        F.col("doc_id").alias("_id"), F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct("matches.item_id")).alias("item_ids"))
    lengths = index.where(F.col("term").isNull()).select("doc_id", F.col("position").cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    none = F.array().cast("array<string>")
    found = lengths.join(hits, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("item_ids", none).alias("item_ids"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))
    if within is None:
        return found
    near = proximity_matches(texts, index, phrases, within).select(F.col("doc_id").alias("_id"), "items")
    return found.join(near, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        *found.columns, F.coalesce("items", none).alias("near_item_ids"))


def run_benchmark_contamination(spark, data_root: str) -> DataFrame:
    """Contamination of every document by the benchmark table, with a digest of the items found and the items near."""
    found = contamination(spark.read.parquet(f"{data_root}/documents.parquet"),
                          spark.read.parquet(f"{data_root}/benchmark.parquet"), within=WINDOW)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
                        "near_item_ids")
