"""Reports over the stored fact table and cross-source analyses.

The fact-table reports read the warehouse as stored.  The analyses join
prices, tweets and mobility after each side has been reduced to at most a
few rows per day, so their joins are between small per-day tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import epochs, rules
from starloom.functions.rules import ticker_key
from starloom.plans.mentions import SQL_TWEET_DEDUP, company_mentions_daily, tweet_dedup
from starloom.plans.mobility import SQL_GEORGIA_DAILY, mobility_georgia_daily
from starloom.plans.prices import SQL_STOCK_BAR_DEDUP, close_returns, closing_bars
from starloom.plans.sqlparts import SQL_COMPANY, SQL_UTC_DAY
from starloom.sources.tables import (MOBILITY, STOCK_PRICES, TWEETS, WH_DIM_COMPANY, WH_FACT, read_table)

FACT_COLUMNS = ("Date", "CompanyID", "StockPerformance", "SocialMentions", "MobilityTrend")


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, WH_FACT)


# --- Top and bottom days -------------------------------------------------------------------

def fact_extremes(fact: DataFrame, measure: str, highest: bool, k: int = 5) -> DataFrame:
    """The ``k`` fact rows with the highest (or lowest) non-null ``measure``; ties by key."""
    order = F.desc(measure) if highest else F.asc(measure)
    return (fact.where(F.col(measure).isNotNull()).orderBy(order, "Date", "CompanyID")
            .limit(k).select(*FACT_COLUMNS))


def run_top_stock_days(spark: SparkSession, root: str) -> DataFrame:
    return fact_extremes(_fact(spark, root), "StockPerformance", True)


def run_bottom_stock_days(spark: SparkSession, root: str) -> DataFrame:
    return fact_extremes(_fact(spark, root), "StockPerformance", False)


def run_top_mention_days(spark: SparkSession, root: str) -> DataFrame:
    return fact_extremes(_fact(spark, root), "SocialMentions", True)


def run_bottom_mention_days(spark: SparkSession, root: str) -> DataFrame:
    return fact_extremes(_fact(spark, root), "SocialMentions", False)


def _extreme_sql(measure: str, direction: str) -> str:
    return (f"SELECT Date, CompanyID, StockPerformance, SocialMentions, MobilityTrend FROM wh_fact_performance "
            f"WHERE {measure} IS NOT NULL ORDER BY {measure} {direction}, Date, CompanyID LIMIT 5")


TOP_STOCK_DAYS_SQL = _extreme_sql("StockPerformance", "DESC")
BOTTOM_STOCK_DAYS_SQL = _extreme_sql("StockPerformance", "ASC")
TOP_MENTION_DAYS_SQL = _extreme_sql("SocialMentions", "DESC")
BOTTOM_MENTION_DAYS_SQL = _extreme_sql("SocialMentions", "ASC")


def mobility_vs_stock(fact: DataFrame) -> DataFrame:
    """Every fact row's mobility beside its stock value, highest mobility first."""
    return (fact.select("Date", "CompanyID", "MobilityTrend", "StockPerformance")
            .orderBy(F.desc_nulls_last("MobilityTrend"), "Date", "CompanyID"))


def run_mobility_vs_stock(spark: SparkSession, root: str) -> DataFrame:
    return mobility_vs_stock(_fact(spark, root))


MOBILITY_VS_STOCK_SQL = """
SELECT Date, CompanyID, MobilityTrend, StockPerformance FROM wh_fact_performance
ORDER BY MobilityTrend DESC NULLS LAST, Date, CompanyID
"""


def warehouse_company_summary(fact: DataFrame, companies: DataFrame) -> DataFrame:
    """Per company: days loaded, mean close, total mentions and mean mobility, with its name."""
    summary = fact.groupBy("CompanyID").agg(
        F.count(F.lit(1)).alias("days"), F.avg("StockPerformance").alias("avg_stock"),
        F.sum("SocialMentions").alias("total_mentions"), F.avg("MobilityTrend").alias("avg_mobility"))
    names = companies.select("CompanyID", "CompanyName")
    return (summary.join(names, "CompanyID", "left")
            .select("CompanyID", "CompanyName", "days", "avg_stock", "total_mentions", "avg_mobility"))


def run_warehouse_company_summary(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_company_summary(_fact(spark, root), read_table(spark, root, WH_DIM_COMPANY))


WAREHOUSE_COMPANY_SUMMARY_SQL = """
SELECT f.CompanyID, c.CompanyName, f.days, f.avg_stock, f.total_mentions, f.avg_mobility FROM (
  SELECT CompanyID, count(*) AS days, avg(StockPerformance) AS avg_stock,
         CAST(sum(SocialMentions) AS BIGINT) AS total_mentions, avg(MobilityTrend) AS avg_mobility
  FROM wh_fact_performance GROUP BY CompanyID) f
LEFT JOIN wh_dim_company c ON c.CompanyID = f.CompanyID
"""


def guarded_corr(x: Column, y: Column, n: Column) -> Column:
    """Pearson correlation, null when fewer than two points or a constant side."""
    return F.when((n >= 2) & (F.var_pop(x) > 0) & (F.var_pop(y) > 0), F.corr(x, y))


def mobility_stock_correlation(fact: DataFrame) -> DataFrame:
    """Per company, correlation of MobilityTrend and StockPerformance over its fact rows."""
    both = F.col("MobilityTrend").isNotNull() & F.col("StockPerformance").isNotNull()
    x = F.when(both, F.col("MobilityTrend"))
    y = F.when(both, F.col("StockPerformance"))
    n = F.count(F.when(both, F.lit(1)))
    return fact.groupBy("CompanyID").agg(n.alias("n"), guarded_corr(x, y, n).alias("correlation"))


def run_mobility_stock_correlation(spark: SparkSession, root: str) -> DataFrame:
    return mobility_stock_correlation(_fact(spark, root))


MOBILITY_STOCK_CORRELATION_SQL = """
SELECT CompanyID, count(*) FILTER (WHERE ok) AS n,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND var_pop(m) FILTER (WHERE ok) > 0
                 AND var_pop(s) FILTER (WHERE ok) > 0
            THEN corr(m, s) FILTER (WHERE ok) END AS correlation
FROM (SELECT CompanyID, MobilityTrend AS m, StockPerformance AS s,
             MobilityTrend IS NOT NULL AND StockPerformance IS NOT NULL AS ok FROM wh_fact_performance) t
GROUP BY CompanyID
"""


# --- Cross-source analyses ------------------------------------------------------------------

def _companies(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(cid, name, t) for cid, name, t in rules.COMPANIES],
                                 "CompanyID int, Company string, ticker string")


def mention_price_correlation(tweets: DataFrame, prices: DataFrame) -> DataFrame:
    """Per company, correlation of daily mentions with daily close over its trading days."""
    spark = tweets.sparkSession
    companies = _companies(spark)
    closes = (closing_bars(prices, [ticker for _, _, ticker in rules.COMPANIES])
              .join(F.broadcast(companies), F.col("ticker_symbol") == F.col("ticker"))
              .select("Company", F.col("day_date").alias("Date"), "close_value"))
    whole_span = (0, 1 << 62)
    mentions = company_mentions_daily(tweets, whole_span)
    days = (closes.join(mentions, ["Company", "Date"], "left")
            .withColumn("Mentions", F.coalesce(F.col("Mentions"), F.lit(0)).cast("double")))
    n = F.count(F.lit(1))
    stats = days.groupBy("Company").agg(n.alias("n_days"),
                                        guarded_corr(F.col("Mentions"), F.col("close_value"), n).alias("correlation"))
    return (companies.select("Company").join(stats, "Company", "left")
            .select("Company", F.coalesce(F.col("n_days"), F.lit(0)).alias("n_days"), "correlation"))


def run_mention_price_correlation(spark: SparkSession, root: str) -> DataFrame:
    return mention_price_correlation(read_table(spark, root, TWEETS), read_table(spark, root, STOCK_PRICES))


def company_daily_panel(tweets: DataFrame, prices: DataFrame, mobility: DataFrame) -> DataFrame:
    """One row per tracked company and trading day: close, return, mentions, tone counts, mobility."""
    spark = tweets.sparkSession
    companies = _companies(spark)
    bars = (close_returns(closing_bars(prices, [ticker for _, _, ticker in rules.COMPANIES]))
            .join(F.broadcast(companies), F.col("ticker_symbol") == F.col("ticker")))
    labelled = (tweets.where(F.col("Date") >= 0)
                .select(epochs.utc_day(F.col("Date")).alias("Date"),
                        rules.company_id(rules.first_match(F.col("Text"), rules.COMPANY_RULES)).alias("CompanyID"),
                        "Tone")
                .where(F.col("CompanyID").isNotNull()))
    counts = labelled.groupBy("Date", "CompanyID").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count(F.when(F.col("Tone") == "Positive", 1)).alias("positive"),
        F.count(F.when(F.col("Tone") == "Negative", 1)).alias("negative"))
    trend = mobility_georgia_daily(mobility).select(F.col("date").alias("Date"), "retail")
    panel = (bars.select(F.col("day_date").alias("Date"), F.col("CompanyID").cast("int"), "close_value", "daily_return")
             .join(counts, ["Date", "CompanyID"], "left")
             .join(trend, "Date", "left"))
    return panel.select("Date", "CompanyID", "close_value", "daily_return",
                        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("mentions", "positive", "negative")],
                        "retail")


def run_company_daily_panel(spark: SparkSession, root: str) -> DataFrame:
    return company_daily_panel(read_table(spark, root, TWEETS), read_table(spark, root, STOCK_PRICES),
                               read_table(spark, root, MOBILITY))


COMPANY_DAILY_PANEL_SQL = f"""
WITH comp(CompanyID, Company, ticker) AS (VALUES (1, 'Apple', 'AAPL'), (2, 'Tesla', 'TSLA'),
                                                 (3, 'Microsoft', 'MSFT'), (4, 'Google', 'GOOGL')),
b AS (SELECT ticker_symbol, day_date, close_value FROM ({SQL_STOCK_BAR_DEDUP}) d WHERE close_value IS NOT NULL),
r AS (SELECT ticker_symbol, day_date, close_value,
             CASE WHEN lag(close_value) OVER w <> 0 THEN close_value / lag(close_value) OVER w - 1 END AS daily_return
      FROM b WINDOW w AS (PARTITION BY ticker_symbol ORDER BY day_date)),
t AS (SELECT {SQL_UTC_DAY} AS Date, {SQL_COMPANY} AS Company, Tone FROM tweets WHERE Date >= 0),
c AS (SELECT Date, Company, count(*) AS mentions, count(*) FILTER (WHERE Tone = 'Positive') AS positive,
             count(*) FILTER (WHERE Tone = 'Negative') AS negative FROM t GROUP BY 1, 2),
g AS ({SQL_GEORGIA_DAILY})
SELECT r.day_date AS Date, comp.CompanyID, r.close_value, r.daily_return,
       coalesce(c.mentions, 0) AS mentions, coalesce(c.positive, 0) AS positive, coalesce(c.negative, 0) AS negative,
       g.retail
FROM comp JOIN r ON r.ticker_symbol = comp.ticker
LEFT JOIN c ON c.Company = comp.Company AND c.Date = r.day_date
LEFT JOIN g ON g.date = r.day_date
"""


def tweet_ticker_key(ticker: Column) -> Column:
    """Collector ticker as a ticker key: trimmed, upper-cased, leading '$' removed."""
    return F.regexp_replace(F.upper(F.trim(ticker)), r"^\$", "")


def asof_close(events: DataFrame, bars: DataFrame, key: str, event_day: str, horizon_end) -> DataFrame:
    """As-of join: for each event, the latest bar of its key on or before its day.

    Bars are turned into validity ranges ``[day, next bar day)`` and expanded
    to one row per (key, calendar day) -- a table bounded by keys times
    calendar days, independent of the number of events -- which the events
    then equi-join.  A hot key only repeats the same small calendar row, so
    the join handles skew like any equi-join (AQE splits hot partitions).
    """
    w = Window.partitionBy(key).orderBy("day_date")
    ranges = bars.select(key, "day_date", "close_value",
                         F.coalesce(F.date_sub(F.lead("day_date").over(w), 1), F.lit(horizon_end)).alias("_until"))
    ranges = ranges.where(F.col("_until") >= F.col("day_date"))
    calendar = ranges.select(key, F.col("day_date").alias("close_day"), "close_value",
                             F.explode(F.sequence("day_date", "_until")).alias(event_day))
    return events.join(calendar, [key, event_day], "left")


def tweet_asof_close(tweets: DataFrame, prices: DataFrame) -> DataFrame:
    """Each tracked-ticker tweet with the latest close on or before its UTC day."""
    one = tweet_dedup(tweets, ["ID", "Date", "Ticker"]).where(F.col("Date").isNotNull() & (F.col("Date") >= 0))
    events = (one.select("ID", tweet_ticker_key(F.col("Ticker")).alias("ticker"),
                         epochs.utc_day(F.col("Date")).alias("tweet_day"))
              .where(F.col("ticker").isin(*rules.TRACKED_TICKERS)))
    bars = closing_bars(prices, rules.TRACKED_TICKERS).withColumnRenamed("ticker_symbol", "ticker")
    last_day = events.agg(F.max("tweet_day")).first()[0]
    if last_day is None:
        return events.select("ID", "ticker", "tweet_day", F.lit(None).cast("date").alias("close_day"),
                             F.lit(None).cast("double").alias("close_value"))
    return asof_close(events, bars, "ticker", "tweet_day", last_day).select(
        "ID", "ticker", "tweet_day", "close_day", "close_value")


def run_tweet_asof_close(spark: SparkSession, root: str) -> DataFrame:
    return tweet_asof_close(read_table(spark, root, TWEETS), read_table(spark, root, STOCK_PRICES))


TWEET_ASOF_CLOSE_SQL = f"""
WITH one AS ({SQL_TWEET_DEDUP}),
ev AS (SELECT ID, regexp_replace(upper(trim(Ticker)), '^\\$', '') AS ticker, {SQL_UTC_DAY} AS tweet_day
       FROM one WHERE Date >= 0),
b AS (SELECT ticker_symbol, day_date, close_value FROM (
        SELECT upper(trim(ticker_symbol)) AS ticker_symbol, day_date, close_value,
               row_number() OVER (PARTITION BY upper(trim(ticker_symbol)), day_date ORDER BY src_seq DESC) AS rn
        FROM stock_prices WHERE ticker_symbol IS NOT NULL AND day_date IS NOT NULL) t
      WHERE rn = 1 AND close_value IS NOT NULL)
SELECT ev.ID, ev.ticker, ev.tweet_day,
       (SELECT max(day_date) FROM b WHERE b.ticker_symbol = ev.ticker AND b.day_date <= ev.tweet_day) AS close_day,
       (SELECT arg_max(close_value, day_date) FROM b WHERE b.ticker_symbol = ev.ticker AND b.day_date <= ev.tweet_day) AS close_value
FROM ev WHERE ev.ticker IN ('TSLA', 'AAPL', 'MSFT', 'GOOGL', 'GOOG', 'AMZN', 'PFE', 'ILMN', 'VEGI', 'DE')
"""


def ticker_universe_overlap(tweets: DataFrame, prices: DataFrame) -> DataFrame:
    """Tickers seen in tweets versus tickers with price bars, with row counts of each."""
    t = (tweets.select(tweet_ticker_key(F.col("Ticker")).alias("ticker"))
         .where(F.col("ticker").isNotNull() & (F.col("ticker") != ""))
         .groupBy("ticker").agg(F.count(F.lit(1)).alias("tweet_rows")))
    p = (prices.select(ticker_key(F.col("ticker_symbol")).alias("ticker")).where(F.col("ticker").isNotNull())
         .groupBy("ticker").agg(F.count(F.lit(1)).alias("price_rows")))
    both = t.join(p, "ticker", "full_outer")
    return both.select("ticker", F.col("tweet_rows").isNotNull().alias("in_tweets"),
                       F.col("price_rows").isNotNull().alias("in_prices"),
                       F.coalesce(F.col("tweet_rows"), F.lit(0)).alias("tweet_rows"),
                       F.coalesce(F.col("price_rows"), F.lit(0)).alias("price_rows"))


def run_ticker_universe_overlap(spark: SparkSession, root: str) -> DataFrame:
    return ticker_universe_overlap(read_table(spark, root, TWEETS), read_table(spark, root, STOCK_PRICES))


TICKER_UNIVERSE_OVERLAP_SQL = """
WITH t AS (SELECT regexp_replace(upper(trim(Ticker)), '^\\$', '') AS ticker, count(*) AS tweet_rows FROM tweets
           WHERE Ticker IS NOT NULL AND regexp_replace(upper(trim(Ticker)), '^\\$', '') <> '' GROUP BY 1),
p AS (SELECT upper(trim(ticker_symbol)) AS ticker, count(*) AS price_rows FROM stock_prices
      WHERE ticker_symbol IS NOT NULL GROUP BY 1)
SELECT coalesce(t.ticker, p.ticker) AS ticker, t.ticker IS NOT NULL AS in_tweets, p.ticker IS NOT NULL AS in_prices,
       coalesce(t.tweet_rows, 0) AS tweet_rows, coalesce(p.price_rows, 0) AS price_rows
FROM t FULL OUTER JOIN p ON t.ticker = p.ticker
"""


MENTION_PRICE_CORRELATION_SQL = f"""
WITH comp(Company, ticker) AS (VALUES ('Apple', 'AAPL'), ('Tesla', 'TSLA'), ('Microsoft', 'MSFT'), ('Google', 'GOOGL')),
b AS (SELECT ticker_symbol, day_date, close_value FROM (
        SELECT upper(trim(ticker_symbol)) AS ticker_symbol, day_date, close_value,
               row_number() OVER (PARTITION BY upper(trim(ticker_symbol)), day_date ORDER BY src_seq DESC) AS rn
        FROM stock_prices WHERE ticker_symbol IS NOT NULL AND day_date IS NOT NULL) t
      WHERE rn = 1 AND close_value IS NOT NULL),
m AS (SELECT {SQL_UTC_DAY} AS Date, {SQL_COMPANY} AS Company, count(*) AS n FROM tweets WHERE Date >= 0 GROUP BY 1, 2),
d AS (SELECT comp.Company, b.close_value AS c, CAST(coalesce(m.n, 0) AS DOUBLE) AS x
      FROM comp JOIN b ON b.ticker_symbol = comp.ticker LEFT JOIN m ON m.Company = comp.Company AND m.Date = b.day_date)
SELECT comp.Company, coalesce(s.n_days, 0) AS n_days, s.correlation FROM comp LEFT JOIN (
  SELECT Company, count(*) AS n_days,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(c) > 0 THEN corr(x, c) END AS correlation
  FROM d GROUP BY Company) s ON s.Company = comp.Company
"""
