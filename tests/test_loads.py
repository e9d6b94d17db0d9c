"""Writes that must replace rather than add when repeated."""

import tempfile

from pyspark.sql import functions as F

from starloom.plans import loads
from starloom.sources.warehouse import Warehouse


def test_partitioned_write_replaces_on_rerun(spark, sf001):
    tweets = spark.read.parquet(f"{sf001}/tweets.parquet")
    folder = Warehouse(spark, tempfile.mkdtemp(prefix="folder-test-"))
    first = {r.year_month: r.row_count for r in loads.write_tweets_by_month(tweets, folder, "w1").collect()}
    second = {r.year_month: r.row_count for r in loads.write_tweets_by_month(tweets, folder, "w2").collect()}
    assert first == second
    assert sum(second.values()) == tweets.count()
    negative = tweets.where(F.col("Date").isNull() | (F.col("Date") < 0)).count()
    assert second.get(None, 0) == negative


def test_staging_append_twice_doubles(spark, sf001):
    base = spark.read.parquet(f"{sf001}/stock_prices.parquet")
    staging = loads.StagingTable(spark, base.select(*loads.STAGING_PRICE_COLUMNS), tempfile.mkdtemp(prefix="stg-"))
    landing_lines = spark.read.parquet(f"{sf001}/landing_lines.parquet")
    once = loads.stock_staging_append(spark, staging, landing_lines, "load-1")
    n_once = once.count()
    again = loads.stock_staging_append(spark, staging, landing_lines, "load-1")
    assert again.count() == n_once  # the same batch is not written twice
    twice = loads.stock_staging_append(spark, staging, landing_lines, "load-2")
    rows = twice.collect()
    assert len(rows) == 2 * n_once - base.count()
    assert len({r.src_seq for r in rows}) == len(rows)
