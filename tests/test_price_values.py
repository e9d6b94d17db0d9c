"""Closes that are missing or NaN, moving averages over long histories, and tweets reduced to few columns."""

import datetime as dt
import math

import pytest

from starloom.plans import mentions, prices

FIRST_DAY = dt.date(1990, 1, 1)
SCHEMA = "src_seq long, ticker_symbol string, day_date date, close_value double, volume long, open_value double, " \
         "high_value double, low_value double"


def bars(spark, closes, ticker="AAA"):
    rows = [(i, ticker, FIRST_DAY + dt.timedelta(days=i), close, 10, close, close, close) for i, close in enumerate(closes)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("span", [1, 2, 20])
def test_moving_average_matches_its_recursion(spark, span):
    closes = [100 + 50 * math.sin(i * i) for i in range(11000 if span == 20 else 1500)]
    alpha, last, want = 2 / (span + 1), closes[0], []
    for close in closes:
        last = alpha * close + (1 - alpha) * last
        want.append(last)
    found = prices.price_ema(bars(spark, closes), span).orderBy("day_date").collect()
    assert [row[f"ema_{span}"] for row in found] == pytest.approx(want, rel=1e-11)


def test_nan_closes_are_missing(spark):
    nan = float("nan")
    table = bars(spark, [10.0, nan, 11.0, None, 22.0])
    days = [FIRST_DAY + dt.timedelta(days=i) for i in range(5)]
    returns = prices.daily_returns(table).orderBy("day_date").collect()
    assert [(r.day_date, r.prev_day, round(r.daily_return, 9)) for r in returns] == [
        (days[2], days[0], 0.1), (days[4], days[2], 1.0)]
    month = prices.monthly_ohlc(table.where("src_seq < 2")).first()
    assert (month.open, month.high, month.low, month.close, month.trading_days) == (10.0, 10.0, 10.0, 10.0, 2)
    broken = prices.price_bar_violations(table).where("rule <> 'non_trading_day'").collect()
    assert {(r.src_seq, r.rule) for r in broken} == {(1, "null_price"), (3, "null_price")}


@pytest.mark.parametrize("columns", [["ID"], ["ID", "Date", "Ticker"], ["ID", "Text"], ["ID", "Likes", "Segmented"]])
def test_fewer_columns_come_from_the_same_copy(spark, odd, columns):
    tweets = spark.read.parquet(f"{odd}/tweets.parquet")
    changed = tweets.selectExpr(*(f"reverse({c}) as {c}" if c in ("Text", "Ticker") else c for c in tweets.columns))
    both = tweets.unionByName(changed)  # made-up copies that differ in their texts only
    whole = mentions.tweet_dedup(both).select(*columns)
    few = mentions.tweet_dedup(both, columns)
    assert sorted(map(repr, few.collect())) == sorted(map(repr, whole.collect()))
