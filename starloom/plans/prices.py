"""Daily price bars: staging reports, deduplication, validation and indicators.

The staging table is keyless: bars can be delivered twice or re-delivered
with a corrected close.  ``stock_bar_dedup`` gives one bar per (ticker key,
day) -- the latest delivery by load sequence -- and the indicator jobs start
from it.  Per-ticker windows are bounded by a ticker's trading history (a
few hundred bars a year), never by the number of tickers or deliveries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import epochs
from starloom.functions.rules import ticker_key
from starloom.operators.checks import primary_key_violations
from starloom.operators.fill import nan_to_null, nans_to_nulls
from starloom.operators.latest import latest_per_key
from starloom.session import scratch_path
from starloom.sources.tables import STOCK_PRICES, read_table
from starloom.sources.warehouse import Warehouse

# Tickers of the monthly volume report.
VOLUME_REPORT_TICKERS: tuple[str, ...] = ("AMZN", "GOOG", "GOOGL", "TSLA")

VALUE_COLUMNS = ("close_value", "volume", "open_value", "high_value", "low_value")


# Weights of an average may grow by so many powers of e; a double holds about 709.
EMA_POWERS = 500


def _prices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, STOCK_PRICES)


# --- Monthly volume ranking -------------------------------------------------------------

def top_monthly_volume(prices: DataFrame, tickers=VOLUME_REPORT_TICKERS, k: int = 50) -> DataFrame:
    """The ``k`` largest (ticker, month) volume totals over the chosen tickers.

    Tickers compare upper-cased but not trimmed; a null day forms its own
    month group.  Ranked overall (not per ticker) by total descending with
    nulls last, ties by ticker then month.
    """
    upper = F.upper(F.col("ticker_symbol"))
    return (prices.where(upper.isin(*tickers))
            .groupBy(upper.alias("ticker_symbol"), epochs.month_of(F.col("day_date")).alias("month"))
            .agg(F.sum("volume").alias("total_volume"))
            .orderBy(F.desc_nulls_last("total_volume"), "ticker_symbol", F.asc_nulls_first("month"))
            .limit(k))


def run_top_monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    return top_monthly_volume(_prices(spark, root))


TOP_MONTHLY_VOLUME_SQL = """
SELECT upper(ticker_symbol) AS ticker_symbol, strftime(day_date, '%Y-%m') AS month,
       CAST(sum(volume) AS BIGINT) AS total_volume
FROM stock_prices WHERE upper(ticker_symbol) IN ('AMZN', 'GOOG', 'GOOGL', 'TSLA')
GROUP BY 1, 2
ORDER BY total_volume DESC NULLS LAST, ticker_symbol, month NULLS FIRST
LIMIT 50
"""


# --- Deduplicated bars ----------------------------------------------------------------

def stock_bar_dedup(prices: DataFrame, values: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """One bar per (ticker key, day): every value from the latest delivery, as it was delivered."""
    keyed = (prices.withColumn("ticker_symbol", ticker_key(F.col("ticker_symbol")))
             .where(F.col("ticker_symbol").isNotNull() & F.col("day_date").isNotNull()))
    return latest_per_key(keyed, ["ticker_symbol", "day_date"], "src_seq",
                          ["src_seq", *values]).select("ticker_symbol", "day_date", "src_seq", *values)


def run_stock_bar_dedup(spark: SparkSession, root: str) -> DataFrame:
    return stock_bar_dedup(_prices(spark, root))


SQL_STOCK_BAR_DEDUP = """
SELECT ticker_symbol, day_date, src_seq, close_value, volume, open_value, high_value, low_value FROM (
  SELECT upper(trim(ticker_symbol)) AS ticker_symbol, day_date, src_seq, close_value, volume,
         open_value, high_value, low_value,
         row_number() OVER (PARTITION BY upper(trim(ticker_symbol)), day_date ORDER BY src_seq DESC) AS rn
  FROM stock_prices WHERE ticker_symbol IS NOT NULL AND day_date IS NOT NULL) t
WHERE rn = 1
"""

STOCK_BAR_DEDUP_SQL = SQL_STOCK_BAR_DEDUP


def stock_bar_key_check(prices: DataFrame) -> DataFrame:
    """Staging rows breaking the natural key (ticker key, day): nulls and repeats.

    ``distinct_values`` counts the distinct value tuples in a group (nulls
    equal), telling exact re-deliveries from corrections.
    """
    values = F.struct(*[F.col(c) for c in VALUE_COLUMNS])
    return (primary_key_violations(prices, [ticker_key(F.col("ticker_symbol")), F.col("day_date")],
                                   ["ticker_symbol", "day_date"],
                                   [F.count_distinct(values).alias("distinct_values")])
            .select("ticker_symbol", "day_date", "issue", "n_rows", "distinct_values"))


def run_stock_bar_key_check(spark: SparkSession, root: str) -> DataFrame:
    return stock_bar_key_check(_prices(spark, root))


STOCK_BAR_KEY_CHECK_SQL = """
WITH g AS (
  SELECT upper(trim(ticker_symbol)) AS ticker_symbol, day_date, count(*) AS n_rows,
         count(DISTINCT (close_value, volume, open_value, high_value, low_value)) AS distinct_values
  FROM stock_prices GROUP BY 1, 2)
SELECT ticker_symbol, day_date,
       CASE WHEN ticker_symbol IS NULL OR day_date IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS issue,
       n_rows, distinct_values
FROM g WHERE ticker_symbol IS NULL OR day_date IS NULL OR n_rows > 1
"""


# --- Returns, roll-ups and indicators -----------------------------------------------

def closing_bars(prices: DataFrame, tickers: Sequence[str] | None = None) -> DataFrame:
    """(ticker_symbol, day_date, close_value) of the deduplicated bars with a close, of all tickers or the given ones.

    A close of NaN counts as missing.
    """
    bars = nans_to_nulls(stock_bar_dedup(prices, ["close_value"])).where(F.col("close_value").isNotNull())
    return bars if tickers is None else bars.where(F.col("ticker_symbol").isin(*tickers))


def close_returns(bars: DataFrame) -> DataFrame:
    """``bars`` with ``prev_day`` and ``daily_return``, the change since that day's close; both null for a first bar."""
    w = Window.partitionBy("ticker_symbol").orderBy("day_date")
    before = F.lag("close_value").over(w)
    return bars.withColumns({"prev_day": F.lag("day_date").over(w),
                             "daily_return": F.when(before != 0, F.col("close_value") / before - 1)})


def daily_returns(prices: DataFrame) -> DataFrame:
    """Close-to-close return of each bar after a ticker's first."""
    return (close_returns(closing_bars(prices)).where(F.col("prev_day").isNotNull())
            .select("ticker_symbol", "day_date", "prev_day", "close_value", "daily_return"))


def run_daily_returns(spark: SparkSession, root: str) -> DataFrame:
    return daily_returns(_prices(spark, root))


DAILY_RETURNS_SQL = f"""
WITH b AS (SELECT * FROM ({SQL_STOCK_BAR_DEDUP}) d WHERE close_value IS NOT NULL),
l AS (SELECT ticker_symbol, day_date, close_value,
             lag(day_date) OVER w AS prev_day, lag(close_value) OVER w AS prev_close
      FROM b WINDOW w AS (PARTITION BY ticker_symbol ORDER BY day_date))
SELECT ticker_symbol, day_date, prev_day, close_value,
       CASE WHEN prev_close <> 0 THEN close_value / prev_close - 1 END AS daily_return
FROM l WHERE prev_day IS NOT NULL
"""


def monthly_ohlc(prices: DataFrame) -> DataFrame:
    """Monthly open, high, low, close, volume and bar count per ticker; prices of NaN count as missing."""
    bars = nans_to_nulls(stock_bar_dedup(prices)).withColumn("month", epochs.month_of(F.col("day_date")))
    return (bars.groupBy("ticker_symbol", "month").agg(
        F.min_by("open_value", F.when(F.col("open_value").isNotNull(), F.col("day_date"))).alias("open"),
        F.max("high_value").alias("high"),
        F.min("low_value").alias("low"),
        F.max_by("close_value", F.when(F.col("close_value").isNotNull(), F.col("day_date"))).alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("trading_days")))


def run_monthly_ohlc(spark: SparkSession, root: str) -> DataFrame:
    return monthly_ohlc(_prices(spark, root))


MONTHLY_OHLC_SQL = f"""
WITH b AS (SELECT *, strftime(day_date, '%Y-%m') AS month FROM ({SQL_STOCK_BAR_DEDUP}) d)
SELECT ticker_symbol, month,
       arg_min(open_value, day_date) FILTER (WHERE open_value IS NOT NULL) AS open,
       max(high_value) AS high, min(low_value) AS low,
       arg_max(close_value, day_date) FILTER (WHERE close_value IS NOT NULL) AS close,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS trading_days
FROM b GROUP BY 1, 2
"""


def price_ema(prices: DataFrame, span: int = 20) -> DataFrame:
    """Exponential moving average of close, ``alpha = 2 / (span + 1)``, per ticker.

    The recursion ``ema = alpha * close + (1 - alpha) * previous ema`` starts
    from the first close and runs over all bars.  Written out, it is a sum of
    closes whose weights grow by a constant factor from bar to bar, so a
    running sum gives it at a constant cost per bar.  The weights start anew
    with each chunk of bars, before they leave the range of a double.  What the
    bars before a chunk's predecessor weigh by then is below a double's precision.
    """
    alpha = 2.0 / (span + 1)
    keep = 1 - alpha
    chunk = int(EMA_POWERS / -math.log(keep)) if keep else 1
    by_day = Window.partitionBy("ticker_symbol").orderBy("day_date")
    bar = F.row_number().over(by_day) - 1
    bars = closing_bars(prices).withColumns({
        "_place": bar % chunk, "_chunk": F.floor(bar / chunk), "_first": F.first("close_value").over(by_day)})
    weighted = F.lit(alpha) * F.col("close_value") * F.pow(F.lit(keep), -F.col("_place"))
    in_chunk = Window.partitionBy("ticker_symbol", "_chunk").orderBy("day_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    bars = bars.withColumn("_own", F.pow(F.lit(keep), F.col("_place")) * F.sum(weighted).over(in_chunk))
    before = Window.partitionBy("ticker_symbol").orderBy("_chunk", "day_date").rowsBetween(Window.unboundedPreceding, -1)
    chunk_end = F.last(F.when(F.col("_place") == chunk - 1, F.col("_own")), ignorenulls=True).over(before)
    ema = F.col("_own") + F.pow(F.lit(keep), F.col("_place") + 1) * F.coalesce(chunk_end, "_first")
    return bars.select("ticker_symbol", "day_date", "close_value", ema.alias(f"ema_{span}"))


def run_price_ema_20(spark: SparkSession, root: str) -> DataFrame:
    return price_ema(_prices(spark, root), 20)


PRICE_EMA_20_SQL = f"""
WITH RECURSIVE b AS (
  SELECT ticker_symbol, day_date, close_value,
         row_number() OVER (PARTITION BY ticker_symbol ORDER BY day_date) AS rn
  FROM ({SQL_STOCK_BAR_DEDUP}) d WHERE close_value IS NOT NULL),
e(ticker_symbol, rn, day_date, close_value, ema) AS (
  SELECT ticker_symbol, rn, day_date, close_value, close_value FROM b WHERE rn = 1
  UNION ALL
  SELECT b.ticker_symbol, b.rn, b.day_date, b.close_value,
         (CAST(2 AS DOUBLE) / 21) * b.close_value + (1 - CAST(2 AS DOUBLE) / 21) * e.ema
  FROM e JOIN b ON b.ticker_symbol = e.ticker_symbol AND b.rn = e.rn + 1)
SELECT ticker_symbol, day_date, close_value, ema AS ema_20 FROM e
"""


def volume_rank_by_month(prices: DataFrame, k: int = 10) -> DataFrame:
    """Per month, tickers ranked by total volume (ties share a rank); ranks up to ``k``."""
    totals = (stock_bar_dedup(prices, ["volume"]).where(F.col("volume").isNotNull())
              .groupBy(epochs.month_of(F.col("day_date")).alias("month"), "ticker_symbol")
              .agg(F.sum("volume").alias("total_volume")))
    w = Window.partitionBy("month").orderBy(F.desc("total_volume"))
    return (totals.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)
            .select("month", "ticker_symbol", "total_volume", "rank"))


def run_volume_rank_by_month(spark: SparkSession, root: str) -> DataFrame:
    return volume_rank_by_month(_prices(spark, root))


VOLUME_RANK_BY_MONTH_SQL = f"""
WITH t AS (SELECT strftime(day_date, '%Y-%m') AS month, ticker_symbol, CAST(sum(volume) AS BIGINT) AS total_volume
           FROM ({SQL_STOCK_BAR_DEDUP}) d WHERE volume IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY total_volume DESC) AS INTEGER) AS rank FROM t)
SELECT * FROM r WHERE rank <= 10
"""


def missing_trading_days(prices: DataFrame) -> DataFrame:
    """Trading days inside a ticker's listed period on which it has no bar.

    Trading days are every day with some bar.  Each ticker's span expands to
    its calendar days (bounded by the listing period, not by data volume),
    which equi-join the trading-day calendar and then anti-join the bars --
    no range or nested-loop join.
    """
    bars = stock_bar_dedup(prices, []).select("ticker_symbol", "day_date")
    calendar = bars.select("day_date").distinct()
    spans = (bars.groupBy("ticker_symbol").agg(F.min("day_date").alias("first"), F.max("day_date").alias("last"))
             .where(F.datediff("last", "first") > 1))
    days = spans.select("ticker_symbol",
                        F.explode(F.sequence(F.date_add("first", 1), F.date_sub("last", 1))).alias("day_date"))
    return (days.join(calendar, "day_date", "left_semi")
            .join(bars, ["ticker_symbol", "day_date"], "left_anti")
            .select("ticker_symbol", "day_date"))


def run_missing_trading_days(spark: SparkSession, root: str) -> DataFrame:
    return missing_trading_days(_prices(spark, root))


MISSING_TRADING_DAYS_SQL = f"""
WITH b AS (SELECT ticker_symbol, day_date FROM ({SQL_STOCK_BAR_DEDUP}) d),
cal AS (SELECT DISTINCT day_date AS cal_day FROM b),
spans AS (SELECT ticker_symbol, min(day_date) AS first, max(day_date) AS last FROM b GROUP BY 1)
SELECT s.ticker_symbol, c.cal_day AS day_date FROM spans s JOIN cal c ON c.cal_day > s.first AND c.cal_day < s.last
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.ticker_symbol = s.ticker_symbol AND b.day_date = c.cal_day)
"""


# --- Validation ----------------------------------------------------------------------------

def price_rule_checks() -> list[tuple[str, F.Column]]:
    """(rule name, condition) pairs a staged price row must not meet; a price of NaN counts as missing."""
    t = F.col("ticker_symbol")
    o, h, l, c = (nan_to_null(F.col(x)) for x in ("open_value", "high_value", "low_value", "close_value"))
    all_four = c.isNotNull() & o.isNotNull() & h.isNotNull() & l.isNotNull()
    return [
        ("null_ticker", t.isNull() | (F.trim(t) == "")),
        ("ticker_too_long", F.length(t) > 10),
        ("ticker_not_clean", t != ticker_key(t)),
        ("null_day", F.col("day_date").isNull()),
        ("null_price", c.isNull() | o.isNull() | h.isNull() | l.isNull()),
        ("high_below_low", h < l),
        ("outside_range", all_four & ((c < l) | (c > h) | (o < l) | (o > h))),
        ("bad_volume", F.col("volume").isNull() | (F.col("volume") <= 0)),
        ("non_trading_day", F.dayofweek(F.col("day_date")).isin(1, 7)),
    ]


def price_bar_violations(prices: DataFrame) -> DataFrame:
    """One row per (staged row, broken rule)."""
    broken = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                for name, cond in price_rule_checks()]), lambda x: x.isNotNull())
    return prices.select("src_seq", F.explode(broken).alias("rule"))


def split_clean_prices(prices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with their broken rules as an array)."""
    broken = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                for name, cond in price_rule_checks()]), lambda x: x.isNotNull())
    tagged = prices.withColumn("rules", broken)
    return (tagged.where(F.size("rules") == 0).drop("rules"), tagged.where(F.size("rules") > 0))


def quarantine_prices(prices: DataFrame, store: Warehouse, run: str) -> DataFrame:
    """Write rows that break a rule to table ``price_quarantine`` and the others to ``clean_prices``; list what is broken."""
    clean, broken = split_clean_prices(prices)
    store.replace("clean_prices", clean, run)
    store.replace("price_quarantine", broken, run)
    return store.read("price_quarantine").select("src_seq", F.explode("rules").alias("rule"))


def run_price_bar_violations(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_prices(_prices(spark, root), Warehouse(spark, scratch_path(spark, "price-check")), "check")


PRICE_BAR_VIOLATIONS_SQL = """
WITH r AS (
  SELECT src_seq, 'null_ticker' AS rule FROM stock_prices WHERE ticker_symbol IS NULL OR trim(ticker_symbol) = ''
  UNION ALL SELECT src_seq, 'ticker_too_long' FROM stock_prices WHERE length(ticker_symbol) > 10
  UNION ALL SELECT src_seq, 'ticker_not_clean' FROM stock_prices WHERE ticker_symbol <> upper(trim(ticker_symbol))
  UNION ALL SELECT src_seq, 'null_day' FROM stock_prices WHERE day_date IS NULL
  UNION ALL SELECT src_seq, 'null_price' FROM stock_prices
    WHERE close_value IS NULL OR open_value IS NULL OR high_value IS NULL OR low_value IS NULL
  UNION ALL SELECT src_seq, 'high_below_low' FROM stock_prices WHERE high_value < low_value
  UNION ALL SELECT src_seq, 'outside_range' FROM stock_prices
    WHERE close_value IS NOT NULL AND open_value IS NOT NULL AND high_value IS NOT NULL AND low_value IS NOT NULL
      AND (close_value < low_value OR close_value > high_value OR open_value < low_value OR open_value > high_value)
  UNION ALL SELECT src_seq, 'bad_volume' FROM stock_prices WHERE volume IS NULL OR volume <= 0
  UNION ALL SELECT src_seq, 'non_trading_day' FROM stock_prices WHERE dayofweek(day_date) IN (0, 6))
SELECT * FROM r
"""


# --- Approximate percentiles ---------------------------------------------------------------

def approx_volume_percentiles(prices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per ticker, approximate median and 90th percentile of daily volume.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    result has rank error at most ``n / accuracy`` without sorting a group.
    """
    bars = stock_bar_dedup(prices, ["volume"]).where(F.col("volume").isNotNull())
    q = F.percentile_approx("volume", [0.5, 0.9], accuracy)
    return (bars.groupBy("ticker_symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("ticker_symbol", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def run_approx_volume_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_volume_percentiles(_prices(spark, root))
