"""Sharding by rendezvous hashing: every record key picks the shard where it scores best.

A shard's score for a key depends on that key and that shard only, so adding a
shard moves just the records that prefer the new one, and removing a shard
moves just its own.  Shards may have weights; their shares of the keys are
proportional to them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SLOT_BUCKETS = 512


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0, 1, ...) of ``key``; ``weights`` has one positive weight for each shard.

    Keys are compared as strings, so the column's type doesn't matter.  All
    null keys go to one shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    text = F.coalesce(key.cast("string"), F.lit(""))
    scores = []
    for shard, weight in enumerate(weights):
        draw = (F.shiftrightunsigned(F.xxhash64(text, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        scores.append(F.struct((-F.log(draw) / F.lit(float(weight))).alias("score"), F.lit(shard).alias("shard")))
    best = scores[0] if len(scores) == 1 else F.least(*scores)
    return best["shard"]


def number_slots(rows: DataFrame, shard: str, order: Sequence[str], slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in long column ``slot``.

    Rows are dealt into a fixed number of buckets for each shard by a hash of
    the ``order`` columns, numbered inside them, and moved up by the sizes of
    the buckets before.  So no task sorts a whole shard.  The ``order`` columns
    should tell rows apart; rows equal in them are numbered in any order.
    """
    if slot in rows.columns:
        rows = rows.drop(slot)
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(SLOT_BUCKETS)))
    sizes = dealt.groupBy(shard, "_bucket").count()
    before = Window.partitionBy(shard).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(shard, "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(shard, "_bucket").orderBy(*order)
    numbered = dealt.withColumn("_row", F.row_number().over(inside))
    # The starts hold SLOT_BUCKETS rows for each shard, whatever the input.
    return (numbered.join(F.broadcast(starts), [shard, "_bucket"])
            .withColumn(slot, F.col("_start") + F.col("_row") - 1)
            .select(*rows.columns, slot))


def run_document_shards(spark, data_root: str, shards: int = 8) -> DataFrame:
    """Deal all documents into shards by their id, with the shard each would have if there were one more.

    A null text counts as empty: size 1 and checksum 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{data_root}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * shards).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
    )
    return number_slots(docs, "shard", ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
