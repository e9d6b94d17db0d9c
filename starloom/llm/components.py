"""Connected components of a link table, by repeatedly re-hanging links on smaller ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import materialize


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest one (itself included)."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low"))
    hung = both.where("b > a").join(low, "a")
    return hung.select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()


def _smaller_together(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them; links go from ``a`` to a smaller ``b``."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for all nodes in ``links`` (a, b), the component being its smallest node.

    Runs until nothing changes, a number of rounds that grows with the
    logarithm of the links.  Nodes with very many links are met only in
    aggregations and joins, which Spark combines or splits.  Links with a null
    or from a node to itself are ignored.
    """
    links = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    summary = F.struct(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0)))
    before = links.agg(summary).first()
    while True:
        links = materialize(_smaller_together(_to_smallest(links)), "links")
        now = links.agg(summary).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
