"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the vectors of a label again and again at the median of a
random projection.  Vectors near a split go to both sides, so that close pairs
seldom part.  Pairs are compared inside the leaves only, and a pair that shares
several leaves counts in one of them.  Leaves report link counts and who is
connected, never single pairs, so a large group of near copies stays cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.session import materialize

TREES = 8
LEAF = 200
#: Nodes of at most so many vectors are split to the end by one task, which holds their projections: 64 bytes each.
IN_TASK = 50_000
DIRECTIONS = 16
#: Quantiles of a node's projections: it is split at the middle one if the outer two lie clear of the spill.
QUANTILES = (0.3, 0.5, 0.7)


def _unit_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, label, vector) with the components as bytes of doubles, for all vectors that can link at all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for vector in batch.column("embedding"):
                values = None
                if vector.is_valid and len(vector) and vector.values.null_count == 0:
                    values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
                    if not np.isfinite(values).all() or not values.any():
                        values = None
                found.append(None if values is None else (values + 0.0).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label").cast(pa.string()), pa.array(found, pa.binary())],
                ["vec_id", "label", "vector"])

    usable = rows.select("vec_id", "label", "embedding").where("label is not null and embedding is not null")
    return usable.mapInArrow(run, "vec_id long, label string, vector binary").where("vector is not null")


def _projections(vectors: DataFrame, trees: int, seed: int) -> DataFrame:
    """A row for each vector and tree: (set, leaf, places), the vector's places along the tree's directions."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        directions: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, same in batch.groupby(batch["vector"].str.len()):
                if size not in directions:
                    directions[size] = np.random.Generator(np.random.PCG64([seed, size])).standard_normal(
                        (size // 8, trees * DIRECTIONS))
                values = np.frombuffer(b"".join(same["vector"]), np.float64).reshape(len(same), -1)
                values = values / np.abs(values).max(axis=1, keepdims=True)
                places = ((values / np.linalg.norm(values, axis=1, keepdims=True)) @ directions[size]).astype(np.float32)
                for tree in range(trees):
                    own = places[:, tree * DIRECTIONS:(tree + 1) * DIRECTIONS]
                    yield pd.DataFrame({"set": same["set"], "label": same["label"], "size": size, "tree": tree,
                                        "places": list(own)})

    rows = vectors.select("set", "label", "vector").mapInPandas(
        run, "set long, label string, size int, tree int, places array<float>")
    return rows.select("set", F.xxhash64("label", "size", "tree").alias("leaf"), "places")


def _split_small(nodes: DataFrame, spill: float, leaf: int) -> DataFrame:
    """Split each node down to its leaves within one task: (set, leaf)."""

    def split(node: pa.Table) -> pa.Table:
        sets = node.column("set").to_numpy()
        places = pc.list_flatten(node.column("places")).to_numpy().reshape(len(sets), DIRECTIONS)
        left, leaves = [np.arange(len(sets))], []
        while left:
            rows = left.pop()
            if len(rows) > leaf:
                low, cut, high = np.quantile(places[rows], QUANTILES, axis=0)
                clear = np.minimum(cut - low, high - cut)
                best = clear.argmax()
                if clear[best] > spill:
                    place = places[rows, best]
                    left += [rows[place <= cut[best] + spill], rows[place >= cut[best] - spill]]
                    continue
            leaves.append(rows)
        part = np.repeat(np.arange(len(leaves), dtype=np.int32), [len(rows) for rows in leaves])
        return pa.table({"set": sets[np.concatenate(leaves)], "leaf": np.full(len(part), node.column("leaf")[0].as_py()),
                         "part": part})

    return nodes.groupBy("leaf").applyInArrow(split, "set long, leaf long, part int").select(
        "set", F.xxhash64("leaf", "part").alias("leaf"))


def grow_forest(vectors: DataFrame, spill: float, trees: int = TREES, leaf: int = LEAF, in_task: int = IN_TASK,
                seed: int = 7) -> DataFrame:
    """The leaves of all trees: (set, leaf), several leaves for vectors near splits.

    A node of more than ``leaf`` vectors is split at the median of the
    direction that spreads its vectors most, and vectors within ``spill`` of it
    go to both sides.  A node so narrow that most would go to both sides in
    every direction is a group of near copies and stays a large leaf.

    Nodes of more than ``in_task`` vectors are split by the whole cluster, one
    level at a time; what is smaller is split to the end by one task.
    """
    nodes = materialize(_projections(vectors, trees, seed), "forest")
    small, narrow = [], []
    while True:
        large = materialize(nodes.groupBy("leaf").count().where(F.col("count") > in_task).select("leaf"), "large-nodes")
        if large.isEmpty():
            break
        quantiles = F.array(*(F.percentile_approx(F.get("places", F.lit(d)), list(QUANTILES), 1000) for d in range(DIRECTIONS)))
        widest = F.array_max(F.transform("quantiles", lambda q, d: F.struct(
            F.least(q[1] - q[0], q[2] - q[1]).alias("clear"), d.alias("direction"), q[1].alias("cut"))))
        splits = materialize(nodes.join(large, "leaf").groupBy("leaf").agg(quantiles.alias("quantiles"))
                             .select("leaf", F.inline(F.array(widest))), "splits")
        small.append(nodes.join(large, "leaf", "left_anti"))
        narrow.append(nodes.join(splits.where(F.col("clear") <= spill), "leaf", "left_semi").select("set", "leaf"))
        place = F.get("places", F.col("direction"))
        sides = F.filter(F.array(F.when(place <= F.col("cut") + spill, F.xxhash64("leaf", F.lit(0))),
                                 F.when(place >= F.col("cut") - spill, F.xxhash64("leaf", F.lit(1)))),
                         lambda side: side.isNotNull())
        nodes = materialize(nodes.join(splits.where(F.col("clear") > spill), "leaf")
                            .select("set", F.explode(sides).alias("leaf"), "places"), "forest")
    leaves = _split_small(reduce(DataFrame.unionByName, small, nodes), spill, leaf)
    return reduce(DataFrame.unionByName, narrow, leaves)


def _leaf_links(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links inside one leaf, or between two blocks of a large one: per vector (set, links, joined)."""
    rows = rows.sort_values("set", ignore_index=True)
    values = np.frombuffer(b"".join(rows["vector"]), np.float64).reshape(len(rows), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    values = values / np.linalg.norm(values, axis=1, keepdims=True)
    close = np.triu(values @ values.T >= least, 1)
    if rows["first"][0] != rows["second"][0]:
        block = rows["block"].to_numpy()
        close &= block[:, None] != block[None, :]
    one, two = np.nonzero(close)
    width = max(map(len, rows["leaves"]))
    leaves = np.array([np.pad(x, (0, width - len(x)), mode="edge") for x in rows["leaves"]])
    # A pair counts in the smallest leaf it shares.
    here, earlier = rows["leaf"][0], np.zeros(len(one), bool)
    for i in range(width):
        mine = leaves[one, i]
        earlier |= (mine < here) & (leaves[two] == mine[:, None]).any(axis=1)
    weight, links = rows["n"].to_numpy(), np.zeros(len(rows), np.int64)
    np.add.at(links, one[~earlier], weight[two[~earlier]])
    np.add.at(links, two[~earlier], weight[one[~earlier]])
    joined = np.arange(len(rows))
    while True:
        before = joined.copy()
        np.minimum.at(joined, two, joined[one])
        np.minimum.at(joined, one, joined[two])
        joined = joined[joined]
        if (before == joined).all():
            break
    linked = np.unique(np.concatenate([one, two]))
    names = rows["set"].to_numpy()
    return pd.DataFrame({"set": names[linked], "links": links[linked], "joined": names[joined[linked]]})


def near_duplicates(rows: DataFrame, least: float = 0.98, trees: int = TREES, leaf: int = LEAF,
                    in_task: int = IN_TASK) -> DataFrame:
    """Link vectors of one label whose cosine is ``least`` or more.

    ``rows`` has unique ``vec_id``, ``label`` and ``embedding``.  Returns
    (vec_id, n_links, component_id, kept): the number of direct links, the
    smallest vec_id reachable over links, and whether that is the vector
    itself.  Rows without a label, and vectors that are null, empty, zero or
    hold null or non-finite components, link with nothing.  Vectors of
    different lengths are never compared.  Links are exact where found; a pair
    that parts in every tree is missed.
    """
    vectors = materialize(_unit_vectors(rows), "vectors")
    # Equal vectors are one set, named by its smallest vec_id.
    sets = materialize(vectors.groupBy("label", "vector").agg(
        F.min("vec_id").alias("set"), F.count("*").alias("n")), "vector-sets")
    # Linked vectors lie at most ``farthest`` apart, and so do their projections by one standard deviation.
    farthest = (2 - 2 * least) ** 0.5
    forest = materialize(grow_forest(sets, farthest / 2, trees, leaf, in_task), "leaves")
    blocks = forest.groupBy("leaf").agg(F.ceil(F.count("*") / F.lit(4 * leaf)).cast("int").alias("blocks"))
    places = forest.groupBy("set").agg(F.sort_array(F.collect_list("leaf")).alias("leaves"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (forest.join(blocks, "leaf").withColumn("block", F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int"))
             .select("set", "leaf", "block", other.alias("other"))
             .select("set", "leaf", "block", F.least("block", "other").alias("first"),
                     F.greatest("block", "other").alias("second")))
    found = (dealt.join(sets.select("set", "n", "vector").join(places, "set"), "set")
             .groupBy("leaf", "first", "second")
             .applyInPandas(lambda group: _leaf_links(group, least), "set long, links long, joined long"))
    found = materialize(found, "leaf-links")
    links = found.groupBy("set").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("set").alias("a"), F.col("joined").alias("b")))
    summary = (sets.join(links, "set", "left").join(components.withColumnRenamed("node", "set"), "set", "left")
               .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                       F.coalesce("component", "set").alias("component_id")))
    known = vectors.join(summary, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id").join(known, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"))


def run_near_duplicate_embeddings(spark, data_root: str) -> DataFrame:
    """Links and groups of all embeddings whose cosine is 0.98 or more within their label."""
    return near_duplicates(spark.read.parquet(f"{data_root}/embeddings.parquet"))
