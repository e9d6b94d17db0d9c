"""Language proportions of each document, by expectation-maximisation over n-gram likelihoods.

Training counts the byte trigrams of all labelled documents per language.  A
document is then seen as a mixture of those languages.  Expectation-
maximisation estimates their shares, and a further language is accepted only
if it raises the likelihood by more than a penalty for its parameter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import materialize

GRAMS = 1 << 16
PIECE = 1 << 20
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")
#: Bytes as the model sees them: everything in ASCII but letters is a gap.
FOLD = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashed trigrams of a text and how often each occurs."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    total = None
    for start in range(0, max(1, len(data) - 2), PIECE):
        part = FOLD[data[start:start + PIECE + 2]]
        code = part[:-2] | part[1:-1] << np.uint32(8) | part[2:] << np.uint32(16)
        code = code[(part[:-2] != 32) | (part[1:-1] != 32)]
        found = np.bincount(code * np.uint32(2654435761) >> np.uint32(16), minlength=GRAMS)
        total = found if total is None else total + found
    grams = np.flatnonzero(total)
    return grams, total[grams]


def count_grams(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """Trigram counts per language over all given documents: (lang, gram, n)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for body, label in zip(batch.column(text).to_pylist(), batch.column(lang).to_pylist()):
                grams, n = gram_counts(body)
                totals.setdefault(label, np.zeros(GRAMS, np.int64))[grams] += n
        for label, total in totals.items():
            grams = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * len(grams), pa.string()), pa.array(grams.astype(np.int32)),
                 pa.array(total[grams])], ["lang", "gram", "n"])

    labelled = docs.select(text, lang).where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    counted = labelled.mapInArrow(run, "lang string, gram int, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class MixtureModel:
    """Trigram probabilities of the learned languages."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        """``counts``: trigrams by languages."""
        self.languages = languages
        smoothed = counts + 0.1
        self.chance = smoothed / smoothed.sum(axis=0)

    def _fit(self, chance: np.ndarray, n: np.ndarray, rounds: int = 25) -> tuple[np.ndarray, float]:
        """Shares of the given languages and the log-likelihood they reach."""
        share = np.full(chance.shape[1], 1 / chance.shape[1])
        total = n.sum()
        for _ in range(rounds if len(share) > 1 else 0):
            new = share * ((n / (chance @ share)) @ chance) / total
            moved = np.abs(new - share).max()
            share = new
            if moved < 1e-3:
                break
        return share, float(n @ np.log(chance @ share))

    def shares(self, text: str | None) -> dict[str, float]:
        """Language shares of a text, largest first; empty if it has no letter or nothing was learned."""
        if not text or not self.languages or not LETTER.search(text):
            return {}
        grams, n = gram_counts(text)
        chance = self.chance[grams]
        # Neighbouring trigrams overlap in two of three bytes, so each counts a third.
        n = n / 3
        penalty = 0.5 * np.log(n.sum() + 1) + 1
        everything, _ = self._fit(chance, n)
        single = n @ np.log(chance)
        chosen = [int(np.argmax(single))]
        share, reached = np.ones(1), float(single[chosen[0]])
        for extra in np.argsort(-everything, kind="stable"):
            if int(extra) in chosen:
                continue
            # The likelihood is concave in the shares, so its slopes towards single languages bound what can be gained.
            tried = chance[:, [*chosen, int(extra)]]
            if ((n / (tried[:, :-1] @ share)) @ tried).max() - n.sum() <= penalty:
                continue
            more, now = self._fit(tried, n)
            if now - reached <= penalty:
                continue
            chosen, share, reached = [*chosen, int(extra)], more, now
        order = sorted(range(len(chosen)), key=lambda i: (-share[i], chosen[i]))
        return {self.languages[chosen[i]]: float(share[i]) for i in order}


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> MixtureModel:
    """Learn trigram probabilities from every document with a text and a language label.

    Only counts come to the driver: at most 65,536 for each distinct label.
    """
    rows = materialize(count_grams(docs, text, lang), "language-grams").toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((GRAMS, len(languages)))
    for i, name in enumerate(languages):
        own = rows[rows["lang"] == name]
        counts[own["gram"].to_numpy(), i] = own["n"]
    return MixtureModel(languages, counts)


def identify_languages(docs: DataFrame, model: MixtureModel, text: str = "text") -> DataFrame:
    """Add the language mixture of column ``text``.

    New columns: ``lang_pred`` (the language with the largest share, ``und``
    for a null text or one without letters), ``score`` (its share, 0 for
    ``und``) and ``lang_shares`` (map of all accepted languages).  Columns of
    these names are replaced.
    """
    new = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
           T.StructField("lang_shares", T.MapType(T.StringType(), T.DoubleType()))]
    names = [f.name for f in new]
    kept = [f for f in docs.schema.fields if f.name not in names]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = shared.value
        for batch in batches:
            found = [learned.shares(t) for t in batch.column(text).to_pylist()]
            best = [next(iter(x.items()), (UNDETERMINED, 0.0)) for x in found]
            columns = [pa.array([b[0] for b in best], pa.string()),
                       pa.array([min(1.0, b[1]) for b in best], pa.float64()),
                       pa.array([list(x.items()) for x in found], pa.map_(pa.string(), pa.float64()))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), *columns], [*(f.name for f in kept), *names])

    return docs.mapInArrow(run, T.StructType([*kept, *new]))


def is_held_out(key: Column) -> Column:
    """Whether a document belongs to the quarter kept out of training, by a checksum of its id."""
    return F.crc32(key.cast("string")) % 4 == 2


def run_document_languages(spark, data_root: str) -> DataFrame:
    """Learn from the labelled documents outside the held-out quarter and predict the language of all."""
    docs = spark.read.parquet(f"{data_root}/documents.parquet")
    model = fit_languages(docs.where(~is_held_out(F.col("doc_id"))))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
