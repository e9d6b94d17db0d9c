"""Graph jobs against brute-force solutions on small built graphs and the tables."""

import numpy as np
import pytest

from starloom.operators.graph import connected_components, weighted_pagerank


def _groups(spark, groups, extra_nodes=()):
    nodes = sorted({n for g, _ in groups for n in g} | set(extra_nodes))
    node_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    rows = [(" ".join(sorted(g)), w, n) for g, w in groups for n in sorted(g)]
    mem = spark.createDataFrame(rows, "group string, weight long, node string")
    return nodes, node_df, mem


def test_components_brute_force(spark):
    groups = [({"A", "B"}, 1), ({"B", "C", "D"}, 2), ({"X", "Y"}, 1), ({"Z", "Y"}, 3)]
    nodes, node_df, mem = _groups(spark, groups, extra_nodes=["Q"])
    got = {r.node: (r.component, r.size) for r in connected_components(node_df, mem.select("group", "node")).collect()}
    assert got == {"A": ("A", 4), "B": ("A", 4), "C": ("A", 4), "D": ("A", 4),
                   "X": ("X", 3), "Y": ("X", 3), "Z": ("X", 3), "Q": ("Q", 1)}


def test_pagerank_matches_linear_solve(spark):
    groups = [({"A", "B"}, 3), ({"A", "B", "C"}, 1), ({"C", "D"}, 2), ({"E", "F"}, 1)]
    nodes, node_df, mem = _groups(spark, groups, extra_nodes=["G", "H"])
    idx = {n: i for i, n in enumerate(nodes)}
    n, d = len(nodes), 0.85
    w = np.zeros((n, n))
    for g, weight in groups:
        for a in g:
            for b in g:
                if a != b:
                    w[idx[a], idx[b]] += weight
    out = w.sum(1)
    a_mat = np.zeros((n, n))
    for u in range(n):
        if out[u] > 0:
            a_mat[:, u] = w[u] / out[u]
    m = np.eye(n) - d * a_mat - d * np.outer(np.ones(n), (out == 0).astype(float)) / n
    want = np.linalg.solve(m, np.full(n, (1 - d) / n))
    got = {r.node: r["rank"] for r in weighted_pagerank(node_df, mem, d).collect()}
    for name in nodes:
        assert got[name] == pytest.approx(want[idx[name]], rel=1e-6)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-12)


def test_comention_pagerank_on_tweets_matches_linear_solve(spark, sf001):
    from starloom.plans.graphs import comention_pagerank, ticker_groups
    tweets = spark.read.parquet(f"{sf001}/tweets.parquet")
    nodes, mem = ticker_groups(tweets)
    names = sorted(r.node for r in nodes.collect())
    idx = {n: i for i, n in enumerate(names)}
    n, d = len(names), 0.85
    w = np.zeros((n, n))
    for r in mem.collect():
        for other in r.group.split(" "):
            if other != r.node:
                w[idx[r.node], idx[other]] += r.weight
    out = w.sum(1)
    a_mat = np.zeros((n, n))
    for u in range(n):
        if out[u] > 0:
            a_mat[:, u] = w[u] / out[u]
    m = np.eye(n) - d * a_mat - d * np.outer(np.ones(n), (out == 0).astype(float)) / n
    want = np.linalg.solve(m, np.full(n, (1 - d) / n))
    got = {r.ticker: r["rank"] for r in comention_pagerank(tweets).collect()}
    assert set(got) == set(names)
    for name in names:
        assert got[name] == pytest.approx(want[idx[name]], rel=1e-6)
