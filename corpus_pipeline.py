"""Prepares a document table for language-model training, stage by stage.

Every stage works on what the one before kept and is written as a table, so a
run can lose executors at any time without starting over.

Rows are told apart by a key of their own, which the first stage adds and the
last one drops, so document ids may be missing or repeated.  Keys follow the
order of the ids; rows without an id come last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import bpe, contamination, jaccard, languages, passages
from starloom.session import materialize

ROW_KEY = "_row_key"


def add_row_keys(docs: DataFrame) -> DataFrame:
    """Add a unique number to each row, in the order of doc_id.

    The numbers hold once the result is written.  Sorting by the place in the
    input too spreads rows that share an id, or have none, over the tasks.
    """
    placed = docs.withColumn(ROW_KEY, F.monotonically_increasing_id())
    return placed.orderBy(F.col("doc_id").asc_nulls_last(), ROW_KEY).withColumn(
        ROW_KEY, F.monotonically_increasing_id())


def by_row_key(docs: DataFrame) -> DataFrame:
    """The texts as (doc_id, text), with the row key for an id."""
    return docs.select(F.col(ROW_KEY).alias("doc_id"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Drop documents without a recognisable language; label those that had no label.

    Languages are learned from the labelled documents.  If that gives none,
    texts with letters are an error: all of them would be dropped.
    """
    model = languages.fit_languages(docs)
    if not model.languages and not docs.where(F.col("text").rlike(r"\p{L}")).isEmpty():
        raise ValueError("no language could be learned: no document has both a text and a language label")
    keyed = add_row_keys(docs)
    found = languages.identify_languages(keyed, model)
    kept = found.where(F.col("lang_pred") != languages.UNDETERMINED)
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(keyed.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Of documents that share 80 % of their five-word shingles, keep the one with the smallest id.

    Repeated rows are similar documents too: one of them is kept.
    """
    groups = jaccard.similar_documents(by_row_key(docs), words=5, percent=80)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias(ROW_KEY))
    return docs.join(first, ROW_KEY, "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has; documents left without words go."""
    cut = passages.remove_repeats(by_row_key(docs), window=50).where("n_words > n_removed").select(
        F.col("doc_id").alias(ROW_KEY), "text")
    rest = docs.drop("text", "n_chars").join(cut, ROW_KEY)
    return rest.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark."""
    items = spark.read.parquet(f"{data_root}/benchmark.parquet")
    hit = contamination.contamination(by_row_key(docs), items).where("contaminated").select(
        F.col("doc_id").alias(ROW_KEY))
    return docs.join(hit, ROW_KEY, "left_anti")


def encode_tokens(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Add each document's token ids."""
    return bpe.encode(docs.drop(ROW_KEY), bpe.tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("language identification", keep_known_languages),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, data_root: str) -> DataFrame:
    """Apply all stages to the documents table under ``data_root``."""
    docs = spark.read.parquet(f"{data_root}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_root), name.replace(" ", "-"))
    return docs
