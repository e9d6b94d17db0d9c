"""Repeated loads, replayed streaming batches and long price histories."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starloom.plans import prices, warehouse
from starloom.sources.tables import MOBILITY, STOCK_PRICES, TWEETS, read_table


@pytest.mark.parametrize("span", [1, 20, 200])
def test_ema_follows_the_recursion_over_all_bars(spark, span):
    closes = [100.0 + (i * 37 % 101) + (1000.0 if i == 0 else 0.0) for i in range(800)]
    rows = [(i, "AAA", dt.date(2018, 1, 1) + dt.timedelta(i), c, c, c, c, 1) for i, c in enumerate(closes)]
    bars = spark.createDataFrame(rows, "src_seq long, ticker_symbol string, day_date date, close_value double, "
                                       "open_value double, high_value double, low_value double, volume long")
    found = [r[0] for r in prices.price_ema(bars, span).orderBy("day_date").select(f"ema_{span}").collect()]
    alpha, value = 2 / (span + 1), closes[0]
    for close, ema in zip(closes, found):
        value = alpha * close + (1 - alpha) * value
        assert ema == pytest.approx(value, rel=1e-12)


def test_second_load_brings_changed_prices(spark, sf001):
    wh = warehouse.seeded_warehouse(spark, sf001)
    tweets, bars, mobility = (read_table(spark, sf001, n) for n in (TWEETS, STOCK_PRICES, MOBILITY))
    first = {(r.Date, r.CompanyID): r.StockPerformance for r in
             warehouse.fact_keyed_build(tweets, bars, mobility).collect()}
    warehouse.star_schema_load(wh, tweets, bars, mobility)
    doubled = bars.withColumn("close_value", F.col("close_value") * 2)
    after = warehouse.star_schema_load(wh, tweets, doubled, mobility).fact.collect()
    changed = {(r.Date, r.CompanyID): r.StockPerformance for r in after}
    assert first and all(changed[k] == 2 * v for k, v in first.items() if v is not None)
