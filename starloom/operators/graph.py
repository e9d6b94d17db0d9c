"""Graph algorithms over a hypergraph given as memberships (group, node).

A group (for example the set of tickers one tweet carries) links every pair
of its members.  Both algorithms work on the memberships directly, so the
pairs inside a group are never emitted: a tweet carrying many tickers costs
one row per ticker, not one per pair.

Iterations run as Spark jobs; each round's state is written as a table in
the cluster's checkpoint folder and read back, which cuts the lineage (plan,
statistics and constraints) and lets a lost executor be recovered without
replaying every round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import materialize


def connected_components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Label every node with the smallest node reachable from it.

    ``nodes`` has a column ``node``; ``memberships`` has ``group`` and
    ``node``.  Returns ``node, component, size``.  Each round propagates the
    smallest label through every group (two aggregations), so the number of
    rounds follows the graph's diameter; it ends when no label changes.
    """
    memberships = materialize(memberships.select("group", "node"), "memberships")
    labels = materialize(nodes.select("node", F.col("node").alias("label")), "components")
    while True:
        group_min = (memberships.join(labels, "node")
                     .groupBy("group").agg(F.min("label").alias("gl")))
        offered = (memberships.join(group_min, "group")
                   .groupBy("node").agg(F.min("gl").alias("offer")))
        fresh = (labels.join(offered, "node", "left")
                 .select("node", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label")))
        fresh = materialize(fresh, "components")
        changed = (fresh.alias("n").join(labels.alias("o"), "node")
                   .where(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = fresh
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("node", F.col("label").alias("component"), "size")


def weighted_pagerank(nodes: DataFrame, memberships: DataFrame, damping: float = 0.85,
                      rel_tol: float = 1e-7, check_every: int = 5) -> DataFrame:
    """Damped random-walk rank on the weighted graph induced by weighted groups.

    ``memberships`` has ``group``, ``node`` and ``weight`` (how many times
    the group occurs, e.g. tweets carrying exactly that ticker set); groups
    must have at least two distinct members.  The link weight of two nodes
    is the total weight of the groups holding both.  A walker at ``u`` moves
    to a neighbour in proportion to link weight; nodes without links spread
    their rank evenly over all nodes.  Returns ``node, rank`` (ranks sum to 1).

    Teleport and the even spread from unlinked nodes add the same amount to
    every node, so the rank is ``v / sum(v)`` for the solution of
    ``v = 1 + damping * A v`` (``A`` the walk between linked nodes).  That
    iteration has no global term, so a round is two aggregations over the
    memberships: the neighbour sum of ``v`` is, per group g,
    ``weight(g) * (s(g) - x(v))`` with ``x = v / W`` and ``s(g)`` the sum of
    ``x`` over g's members -- computed per group, never per pair.

    Links have no direction, so all eigenvalues of ``A`` are real and within
    -1 and 1.  That allows Chebyshev steps, which also use the state before
    the last one and need about a quarter of the plain iteration's rounds.

    The map contracts by ``damping`` in L1 and every ``v`` is at least 1, so
    once the L1 change ``delta`` of a round satisfies
    ``2 * delta * damping / (1 - damping) <= rel_tol`` every rank is within
    ``rel_tol`` (relative) of the fixed point.
    """
    n_nodes = nodes.count()
    if n_nodes == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    sizes = memberships.groupBy("group").agg(F.count(F.lit(1)).alias("k"))
    member = materialize(memberships.join(sizes, "group").select("group", "node", "weight", "k"), "pagerank")
    out_weight = member.groupBy("node").agg(F.sum(F.col("weight") * (F.col("k") - 1)).cast("double").alias("W"))
    # Only linked nodes take part in the rounds; unlinked ones keep v = 1.
    state = materialize(out_weight.select("node", "W", F.lit(1.0).alias("v"), F.lit(0.0).alias("before")), "pagerank")
    stretch = 1.0
    for round_no in count(1):
        x = state.select("node", (F.col("v") / F.col("W")).alias("x"))
        s = member.join(x, "node").groupBy("group").agg(F.sum("x").alias("s"))
        inflow = (member.join(s, "group").join(x, "node")
                  .groupBy("node").agg(F.sum(F.col("weight") * (F.col("s") - F.col("x"))).alias("inflow")))
        fresh = materialize(state.join(inflow, "node", "left").select(
            "node", "W", "v", "before",
            (F.lit(1.0) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("next")), "pagerank")
        if round_no % check_every == 0:
            delta = fresh.agg(F.sum(F.abs(F.col("next") - F.col("v")))).first()[0]
            if delta is None or 2.0 * delta * damping / (1.0 - damping) <= rel_tol:
                state = fresh.select("node", "W", F.col("next").alias("v"))
                break
        # Each round's state is written out, which keeps every plan small.
        step = F.col("before") + F.lit(stretch) * (F.col("next") - F.col("before"))
        state = fresh.select("node", "W", step.alias("v"), F.col("v").alias("before"))
        stretch = 1 / (1 - damping ** 2 * (1 / 2 if round_no == 1 else stretch / 4))
    unlinked = n_nodes - state.count()
    total = (state.agg(F.sum("v")).first()[0] or 0.0) + unlinked
    return (nodes.select("node").join(state, "node", "left")
            .select("node", (F.coalesce(F.col("v"), F.lit(1.0)) / F.lit(total)).alias("rank")))
