"""Approximate, sampled and learned results checked against exact computations."""

import math

from pyspark.sql import functions as F

from starloom.functions import rules
from starloom.plans import mentions, mobility, models, prices


def test_approx_distinct_within_five_percent(spark, sf001):
    tweets = spark.read.parquet(f"{sf001}/tweets.parquet")
    got = {(r.YearMonth, r.Company): r.approx_tweets for r in mentions.approx_distinct_tweets_monthly(tweets).collect()}
    exact = (tweets.where(F.col("Date") >= 0)
             .select(F.date_format(F.date_from_unix_date(F.floor(F.col("Date") / 86400).cast("int")), "yyyy-MM").alias("m"),
                     rules.first_match(F.col("Text"), rules.COMPANY_RULES).alias("c"), "ID")
             .groupBy("m", "c").agg(F.countDistinct("ID").alias("n")).collect())
    assert len(got) == len(exact)
    for r in exact:
        assert abs(got[(r.m, r.c)] - r.n) <= 0.05 * r.n


def _rank_ok(values, estimate, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(values) if v == estimate]
    return any(abs(p - target) <= 0.01 * n + 1 for p in positions)


def test_volume_percentiles_have_bounded_rank_error(spark, sf001):
    bars = prices.stock_bar_dedup(spark.read.parquet(f"{sf001}/stock_prices.parquet")).where(F.col("volume").isNotNull())
    by_ticker = {}
    for r in bars.select("ticker_symbol", "volume").collect():
        by_ticker.setdefault(r.ticker_symbol, []).append(r.volume)
    for r in prices.run_approx_volume_percentiles(spark, sf001).collect():
        assert r.n == len(by_ticker[r.ticker_symbol])
        assert _rank_ok(by_ticker[r.ticker_symbol], r.p50, 0.5)
        assert _rank_ok(by_ticker[r.ticker_symbol], r.p90, 0.9)


def test_mobility_medians_have_bounded_rank_error(spark, sf001):
    latest = mobility.mobility_latest_revision(spark.read.parquet(f"{sf001}/mobility_report.parquet"))
    rows = latest.where((F.col("country_region") == "United States") & F.col("sub_region_2").isNotNull()
                        & F.col("retail_and_recreation_percent_change_from_baseline").isNotNull()).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.sub_region_1, r.date), []).append(r.retail_and_recreation_percent_change_from_baseline)
    got = mobility.run_approx_mobility_median_by_state(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        assert _rank_ok(groups[(r.sub_region_1, r.date)], r.median_retail, 0.5)


def test_heavy_hitters_are_exact_top_twenty(spark, sf001):
    got = {r.tag: r.est_tweets for r in mentions.run_heavy_hitter_hashtags(spark, sf001).collect()}
    tweets = spark.read.parquet(f"{sf001}/tweets.parquet")
    from starloom.functions import tags
    exact = {r.tag: r.n for r in tweets.select("ID", F.explode(tags.hashtags(F.col("Hashtag"))).alias("tag"))
             .groupBy("tag").agg(F.countDistinct("ID").alias("n")).collect()}
    c20 = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    assert len(got) == min(20, len(exact))
    for tag, est in got.items():
        assert est == exact[tag]
    for tag, n in exact.items():
        if n > c20:
            assert tag in got


def test_stratified_sample_is_reproducible_and_within_bounds(spark, sf001):
    a = mentions.run_tweet_stratified_sample(spark, sf001)
    rows = a.collect()
    assert len({r.ID for r in rows}) == len(rows)
    assert sorted(r.ID for r in rows) == sorted(r.ID for r in mentions.run_tweet_stratified_sample(spark, sf001).collect())
    tweets = spark.read.parquet(f"{sf001}/tweets.parquet")
    strata = {r.Company: r.n for r in mentions.tweet_dedup(tweets)
              .select(rules.first_match(F.col("Text"), rules.COMPANY_RULES).alias("Company"))
              .groupBy("Company").agg(F.count(F.lit(1)).alias("n")).collect()}
    kept = {}
    for r in rows:
        kept[r.Company] = kept.get(r.Company, 0) + 1
    for company, n in strata.items():
        assert abs(kept.get(company, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_tone_classifier_beats_the_majority_class(spark, sf001):
    run = models.tone_classifier(spark.read.parquet(f"{sf001}/tweets.parquet"))
    assert run.metrics["accuracy"] >= 0.60
    assert run.metrics["accuracy"] >= run.metrics["majority_share"] + 0.15
