"""Co-mention graph of tickers: connected components and centrality ranking.

Nodes are the cashtags found in tweets (one row per tweet ID first); two
tickers are linked when a tweet carries both.  Tweets carrying the same set
of tickers are merged into one weighted group before any iteration, so the
iterative part runs over distinct ticker sets, not over tweets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import tags
from starloom.operators.graph import connected_components, weighted_pagerank
from starloom.plans.mentions import SQL_TWEET_DEDUP, tweet_dedup
from starloom.sources.tables import TWEETS, read_table


def ticker_groups(tweets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, memberships) of the co-mention hypergraph.

    ``memberships`` has one row per (distinct ticker set of two or more, member)
    with ``weight`` = the number of tweets carrying exactly that set.
    """
    sets = tweet_dedup(tweets, ["Text"]).select(F.array_sort(tags.cashtags(F.col("Text"))).alias("tickers"))
    nodes = sets.select(F.explode("tickers").alias("node")).distinct()
    groups = (sets.where(F.size("tickers") >= 2)
              .groupBy(F.concat_ws(" ", "tickers").alias("group"))
              .agg(F.count(F.lit(1)).alias("weight")))
    memberships = groups.select("group", "weight", F.explode(F.split("group", " ")).alias("node"))
    return nodes, memberships


def ticker_comention_components(tweets: DataFrame) -> DataFrame:
    """Connected components of the co-mention graph, named by their smallest ticker."""
    nodes, memberships = ticker_groups(tweets)
    return connected_components(nodes, memberships.select("group", "node")).select(
        F.col("node").alias("ticker"), "component", "size")


def run_ticker_comention_components(spark: SparkSession, root: str) -> DataFrame:
    return ticker_comention_components(read_table(spark, root, TWEETS))


TICKER_COMENTION_COMPONENTS_SQL = f"""
WITH RECURSIVE one AS ({SQL_TWEET_DEDUP}),
t AS (SELECT ID, list_distinct(list_transform(list_filter(regexp_extract_all(Text, '\\$([A-Za-z]+)', 1),
                                                          lambda x: length(x) <= 6), lambda x: upper(x))) AS l
      FROM one WHERE Text IS NOT NULL),
m AS (SELECT ID, unnest(l) AS n FROM t),
nodes AS (SELECT DISTINCT n FROM m),
e AS (SELECT DISTINCT a.n AS a, b.n AS b FROM m a JOIN m b USING (ID)),
reach(n, r) AS (SELECT n, n FROM nodes UNION SELECT reach.n, e.b FROM reach JOIN e ON e.a = reach.r),
comp AS (SELECT n, min(r) AS component FROM reach GROUP BY n)
SELECT n AS ticker, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""


def comention_pagerank(tweets: DataFrame, damping: float = 0.85) -> DataFrame:
    """Damped random-walk centrality of tickers in the weighted co-mention graph."""
    nodes, memberships = ticker_groups(tweets)
    return weighted_pagerank(nodes, memberships, damping).select(F.col("node").alias("ticker"), "rank")


def run_comention_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return comention_pagerank(read_table(spark, root, TWEETS))
