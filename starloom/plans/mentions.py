"""Tweet mention reports: rule-labelled counts, cashtags, hashtags, tone and engagement.

Tweets arrive in collection order with exact repeats and re-collected copies
(same ID, higher like count).  Reports that count *rows* keep repeats, as the
staging table does; reports that count *tweets* reduce to distinct IDs first.
Every aggregation is a ``groupBy`` with map-side partial aggregation, so a
ticker holding a large share of all rows is combined before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import epochs, rules, tags
from starloom.operators.latest import latest_per_key
from starloom.plans.sqlparts import SQL_COMPANY, SQL_MONTHLY_TICKER, SQL_UTC_DAY, SQL_UTC_MONTH
from starloom.sources.tables import TWEETS, read_table


def _tweets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TWEETS)


def _valid_date(df: DataFrame) -> DataFrame:
    return df.where(F.col("Date").isNotNull() & (F.col("Date") >= 0))


# --- Monthly ticker-rule report -------------------------------------------------

def monthly_ticker_mentions(tweets: DataFrame) -> DataFrame:
    """2020 tweets per calendar month and first-matching ticker rule.

    Rows are counted with repeats; the ``Ticker`` column is not used -- the
    label comes from the text alone.  Sorted by ticker rule, then month.
    """
    return (tweets.where(epochs.in_range(F.col("Date"), epochs.YEAR_2020))
            .select(epochs.utc_month(F.col("Date")).alias("YearMonth"),
                    rules.first_match(F.col("Text"), rules.MONTHLY_TICKER_RULES).alias("CompanyTicker"))
            .groupBy("YearMonth", "CompanyTicker")
            .agg(F.count(F.lit(1)).alias("TweetCount"))
            .orderBy("CompanyTicker", "YearMonth"))


def run_monthly_ticker_mentions(spark: SparkSession, root: str) -> DataFrame:
    return monthly_ticker_mentions(_tweets(spark, root))


MONTHLY_TICKER_MENTIONS_SQL = f"""
SELECT {SQL_UTC_MONTH} AS YearMonth, {SQL_MONTHLY_TICKER} AS CompanyTicker, count(*) AS TweetCount
FROM tweets WHERE Date >= 1577836800 AND Date < 1609459200
GROUP BY 1, 2
"""


def distinct_tweet_tickers(tweets: DataFrame) -> DataFrame:
    """Distinct collector tickers, letter case ignored, null kept as one value."""
    return tweets.select(F.upper(F.col("Ticker")).alias("Ticker")).distinct()


def run_distinct_tweet_tickers(spark: SparkSession, root: str) -> DataFrame:
    return distinct_tweet_tickers(_tweets(spark, root))


DISTINCT_TWEET_TICKERS_SQL = "SELECT DISTINCT upper(Ticker) AS Ticker FROM tweets"


# --- Company mentions of March-April 2020 ---------------------------------------

def labelled_company_mentions(tweets: DataFrame, bounds=epochs.MARCH_APRIL_2020) -> DataFrame:
    """Tweets in ``bounds`` with their first-match company (or 'Other')."""
    return (tweets.where(epochs.in_range(F.col("Date"), bounds))
            .select(F.col("Date").alias("EpochSecond"),
                    rules.first_match(F.col("Text"), rules.COMPANY_RULES).alias("Company")))


def company_mentions_per_second(tweets: DataFrame) -> DataFrame:
    """Mention counts grouped by company and exact epoch second.

    This is the grain the original warehouse load used (its day alias was
    shadowed by the epoch column), so a company has many rows per day.
    """
    return (labelled_company_mentions(tweets)
            .groupBy("Company", "EpochSecond").agg(F.count(F.lit(1)).alias("Mentions"))
            .select(epochs.utc_day(F.col("EpochSecond")).alias("Date"), "Company", "EpochSecond", "Mentions"))


def run_company_mentions_per_second(spark: SparkSession, root: str) -> DataFrame:
    return company_mentions_per_second(_tweets(spark, root))


COMPANY_MENTIONS_PER_SECOND_SQL = f"""
SELECT {SQL_UTC_DAY} AS Date, Company, Date AS EpochSecond, count(*) AS Mentions
FROM (SELECT Date, {SQL_COMPANY} AS Company FROM tweets
      WHERE Date >= 1583020800 AND Date < 1588291200) t
GROUP BY Company, Date
"""


def company_mentions_daily(tweets: DataFrame, bounds=epochs.MARCH_APRIL_2020) -> DataFrame:
    """Mention counts per UTC day and company (repeats counted)."""
    return (labelled_company_mentions(tweets, bounds)
            .select(epochs.utc_day(F.col("EpochSecond")).alias("Date"), "Company")
            .groupBy("Date", "Company").agg(F.count(F.lit(1)).alias("Mentions")))


def run_company_mentions_daily(spark: SparkSession, root: str) -> DataFrame:
    return company_mentions_daily(_tweets(spark, root))


COMPANY_MENTIONS_DAILY_SQL = f"""
SELECT {SQL_UTC_DAY} AS Date, {SQL_COMPANY} AS Company, count(*) AS Mentions
FROM tweets WHERE Date >= 1583020800 AND Date < 1588291200
GROUP BY 1, 2
"""


# --- Tags -----------------------------------------------------------------------

def cashtag_daily_counts(tweets: DataFrame) -> DataFrame:
    """Distinct tweets per UTC day and cashtag; a tweet counts once per ticker it carries."""
    one = _valid_date(tweet_dedup(tweets, ["Date", "Text"]))
    per_tweet = one.select(epochs.utc_day(F.col("Date")).alias("Date"),
                           F.explode(tags.cashtags(F.col("Text"))).alias("ticker"))
    return per_tweet.groupBy("Date", "ticker").agg(F.count(F.lit(1)).alias("tweets"))


def run_cashtag_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return cashtag_daily_counts(_tweets(spark, root))


SQL_TWEET_DEDUP = """
SELECT ID, Date, Text, Likes, Retweets, Replies, Quotes, Ticker, Hashtag, SegmentedText, Segmented, Tone, price FROM (
  SELECT *, row_number() OVER (PARTITION BY ID ORDER BY Likes DESC NULLS LAST, Retweets DESC NULLS LAST,
         Replies DESC NULLS LAST, Quotes DESC NULLS LAST, Date DESC NULLS LAST, Ticker DESC NULLS LAST,
         Tone DESC NULLS LAST, price DESC NULLS LAST, Text DESC NULLS LAST, Hashtag DESC NULLS LAST,
         SegmentedText DESC NULLS LAST, Segmented DESC NULLS LAST) AS rn
  FROM tweets) t WHERE rn = 1
"""

TWEET_DEDUP_SQL = SQL_TWEET_DEDUP

CASHTAG_DAILY_COUNTS_SQL = f"""
WITH one AS ({SQL_TWEET_DEDUP}),
tags AS (
  SELECT DISTINCT ID, Date, upper(unnest(regexp_extract_all(Text, '\\$([A-Za-z]+)', 1))) AS ticker FROM one
  WHERE Date >= 0)
SELECT {SQL_UTC_DAY} AS Date, ticker, count(DISTINCT ID) AS tweets
FROM tags WHERE length(ticker) BETWEEN 1 AND 6
GROUP BY 1, 2
"""


def _tweet_tags(tweets: DataFrame) -> DataFrame:
    return tweets.select("ID", "Date", F.explode(tags.hashtags(F.col("Hashtag"))).alias("tag"))


def hashtag_monthly_counts(tweets: DataFrame) -> DataFrame:
    """Distinct tweets per UTC month and lower-cased hashtag."""
    per_tweet = (_tweet_tags(_valid_date(tweets))
                 .select("ID", epochs.utc_month(F.col("Date")).alias("YearMonth"), "tag").distinct())
    return per_tweet.groupBy("YearMonth", "tag").agg(F.count(F.lit(1)).alias("tweets"))


def run_hashtag_monthly_counts(spark: SparkSession, root: str) -> DataFrame:
    return hashtag_monthly_counts(_tweets(spark, root))


HASHTAG_MONTHLY_COUNTS_SQL = f"""
WITH toks AS (
  SELECT ID, Date, unnest(regexp_split_to_array(Hashtag, '\\s+')) AS tok FROM tweets
  WHERE Hashtag IS NOT NULL AND Date >= 0)
SELECT {SQL_UTC_MONTH} AS YearMonth, lower(substr(tok, 2)) AS tag, count(DISTINCT ID) AS tweets
FROM toks WHERE starts_with(tok, '#') AND length(tok) > 1
GROUP BY 1, 2
"""


def heavy_hitter_hashtags(tweets: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` hashtags carried by the most distinct tweets, over the whole span.

    Counts are exact: per-tag counting is a partially aggregated ``groupBy``
    whose output is one row per distinct tag, and the final top-k keeps only
    ``k`` rows per task before merging.
    """
    counts = (_tweet_tags(tweets).select("ID", "tag").distinct()
              .groupBy("tag").agg(F.count(F.lit(1)).alias("est_tweets")))
    return counts.orderBy(F.desc("est_tweets"), "tag").limit(k)


def run_heavy_hitter_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return heavy_hitter_hashtags(_tweets(spark, root))


# --- Tone and engagement ----------------------------------------------------------

def tone_mix_monthly(tweets: DataFrame) -> DataFrame:
    """Rows per month, company and tone, with the tone's share of the company-month."""
    counts = (_valid_date(tweets)
              .select(epochs.utc_month(F.col("Date")).alias("YearMonth"),
                      rules.first_match(F.col("Text"), rules.COMPANY_RULES).alias("Company"),
                      F.coalesce(F.col("Tone"), F.lit("Unknown")).alias("Tone"))
              .groupBy("YearMonth", "Company", "Tone").agg(F.count(F.lit(1)).alias("tweets")))
    total = F.sum("tweets").over(Window.partitionBy("YearMonth", "Company"))
    return counts.withColumn("share", F.col("tweets") / total)


def run_tone_mix_monthly(spark: SparkSession, root: str) -> DataFrame:
    return tone_mix_monthly(_tweets(spark, root))


TONE_MIX_MONTHLY_SQL = f"""
WITH c AS (
  SELECT {SQL_UTC_MONTH} AS YearMonth, {SQL_COMPANY} AS Company, coalesce(Tone, 'Unknown') AS Tone,
         count(*) AS tweets
  FROM tweets WHERE Date >= 0 GROUP BY 1, 2, 3)
SELECT *, tweets / sum(tweets) OVER (PARTITION BY YearMonth, Company) AS share FROM c
"""


# Order that picks a tweet's kept copy: highest like count, then fixed tie-breaks, long texts last.
DEDUP_ORDER = ("Likes", "Retweets", "Replies", "Quotes", "Date", "Ticker", "Tone", "price", "Text", "Hashtag",
               "SegmentedText", "Segmented")


def tweet_dedup(tweets: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per tweet ID: the collected state with the highest like count.

    Copies with equal likes are told apart by the other counts, the time and
    the text, so the kept copy does not depend on arrival order.

    ``columns`` chooses what to return.  Columns that DEDUP_ORDER compares
    later than all of these can't change them and are neither read nor
    shuffled, so a job that needs no text moves none.
    """
    order = [c for c in DEDUP_ORDER if c in tweets.columns]
    columns = list(columns or tweets.columns)
    if set(columns) <= {"ID", *order}:
        order = order[:max(order.index(c) + 1 if c in order else 1 for c in columns)]
        tweets = tweets.select("ID", *order)
    return latest_per_key(tweets, ["ID"], order).select(*columns)


def run_tweet_dedup(spark: SparkSession, root: str) -> DataFrame:
    return tweet_dedup(_tweets(spark, root))


def top_engaged_tweets(tweets: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most engaging distinct tweets of each UTC month.

    ``row_number() <= k`` lets Spark insert a per-task group limit before the
    shuffle, so each month's partition holds at most ``k`` rows per map task.
    """
    counts = ("Likes", "Retweets", "Replies", "Quotes")
    one = _valid_date(tweet_dedup(tweets.select("ID", "Date", *counts)))
    engagement = sum(F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("Likes", "Retweets", "Replies", "Quotes"))
    scored = one.select(epochs.utc_month(F.col("Date")).alias("YearMonth"), "ID", engagement.alias("engagement"))
    w = Window.partitionBy("YearMonth").orderBy(F.desc("engagement"), "ID")
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("YearMonth", F.col("rank").cast("int").alias("rank"), "ID", "engagement"))


def run_top_engaged_tweets(spark: SparkSession, root: str) -> DataFrame:
    return top_engaged_tweets(_tweets(spark, root))


TOP_ENGAGED_TWEETS_SQL = f"""
WITH one AS ({SQL_TWEET_DEDUP}),
s AS (SELECT {SQL_UTC_MONTH} AS YearMonth, ID,
             CAST(coalesce(Likes, 0) AS BIGINT) + coalesce(Retweets, 0) + coalesce(Replies, 0)
             + coalesce(Quotes, 0) AS engagement
      FROM one WHERE Date >= 0),
r AS (SELECT *, row_number() OVER (PARTITION BY YearMonth ORDER BY engagement DESC, ID) AS rank FROM s)
SELECT YearMonth, CAST(rank AS INTEGER) AS rank, ID, engagement FROM r WHERE rank <= 10
"""


# --- Approximate and sampled views -------------------------------------------------

def approx_distinct_tweets_monthly(tweets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tweet IDs per UTC month and company (HyperLogLog++)."""
    return (_valid_date(tweets)
            .select(epochs.utc_month(F.col("Date")).alias("YearMonth"),
                    rules.first_match(F.col("Text"), rules.COMPANY_RULES).alias("Company"), "ID")
            .groupBy("YearMonth", "Company")
            .agg(F.approx_count_distinct("ID", rsd).alias("approx_tweets")))


def run_approx_distinct_tweets_monthly(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_tweets_monthly(_tweets(spark, root))


def tweet_stratified_sample(tweets: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of distinct tweets, tagged with their company stratum.

    Each tweet ID is kept when a seeded hash of the ID falls below
    ``fraction``; the decision is the same for every copy of a tweet, so
    sampling happens before deduplication and only the sampled rows are
    shuffled.
    """
    scale = 1 << 20
    keep = F.pmod(F.xxhash64(F.col("ID"), F.lit(seed)), F.lit(scale)) < F.lit(int(fraction * scale))
    sampled = tweet_dedup(tweets.where(keep), ["ID", "Date", "Text", "Tone"])
    return sampled.select("ID", rules.first_match(F.col("Text"), rules.COMPANY_RULES).alias("Company"),
                          "Date", "Text", "Tone")


def run_tweet_stratified_sample(spark: SparkSession, root: str) -> DataFrame:
    return tweet_stratified_sample(_tweets(spark, root))


# --- Spikes ---------------------------------------------------------------------------

SPIKE_SPAN = (dt.date(2019, 10, 1), dt.date(2020, 12, 31))


def mention_spike_days(tweets: DataFrame, span=SPIKE_SPAN, baseline_days: int = 28,
                       sigmas: float = 3.0) -> DataFrame:
    """Days whose company mentions exceed the trailing baseline by ``sigmas`` deviations.

    Daily counts are completed with zeros over a calendar of ``span`` (one row
    per company and day, independent of data volume); the baseline is the
    mean and population deviation of the ``baseline_days`` preceding days.
    """
    first, last = span
    spark = tweets.sparkSession
    companies = [name for _, name in rules.COMPANY_RULES]
    calendar = (spark.range(1)
                .select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("Date"))
                .select("Date", F.explode(F.array(*[F.lit(c) for c in companies])).alias("Company")))
    daily = (company_mentions_daily(tweets, epochs.epoch_bounds(first, last))
             .where(F.col("Company") != rules.OTHER))
    full = (calendar.join(F.broadcast(daily), ["Date", "Company"], "left")
            .withColumn("Mentions", F.coalesce(F.col("Mentions"), F.lit(0)).cast("long")))
    w = Window.partitionBy("Company").orderBy("Date").rowsBetween(-baseline_days, -1)
    scored = full.select("Date", "Company", "Mentions",
                         F.avg("Mentions").over(w).alias("baseline_mean"),
                         F.stddev_pop("Mentions").over(w).alias("baseline_sd"))
    return scored.where((F.col("Date") >= F.date_add(F.lit(first), baseline_days))
                        & (F.col("Mentions") > F.col("baseline_mean") + sigmas * F.col("baseline_sd")))


def run_mention_spike_days(spark: SparkSession, root: str) -> DataFrame:
    return mention_spike_days(_tweets(spark, root))


MENTION_SPIKE_DAYS_SQL = f"""
WITH cal AS (SELECT CAST(d AS DATE) AS Date, c AS Company
             FROM generate_series(DATE '2019-10-01', DATE '2020-12-31', INTERVAL 1 DAY) g(d),
                  (VALUES ('Apple'), ('Tesla'), ('Microsoft'), ('Google')) v(c)),
daily AS (SELECT {SQL_UTC_DAY} AS Date, {SQL_COMPANY} AS Company, count(*) AS n
          FROM tweets WHERE Date >= 1569888000 AND Date < 1609459200 GROUP BY 1, 2),
filled AS (SELECT cal.Date, cal.Company, coalesce(daily.n, 0) AS Mentions
         FROM cal LEFT JOIN daily USING (Date, Company)),
scored AS (SELECT *, avg(Mentions) OVER w AS baseline_mean, stddev_pop(Mentions) OVER w AS baseline_sd
           FROM filled WINDOW w AS (PARTITION BY Company ORDER BY Date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT Date, Company, Mentions, baseline_mean, baseline_sd FROM scored
WHERE Date >= DATE '2019-10-29' AND Mentions > baseline_mean + 3 * baseline_sd
"""
