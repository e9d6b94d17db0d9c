"""What the jobs write beside their results, and loads that add to what earlier ones stored."""

import datetime as dt
import os
import re

from pyspark.sql import functions as F

from starloom import __main__ as cli
from starloom.plans import loads, mobility, prices, warehouse
from starloom.sources.tables import LANDING_LINES, MOBILITY, STOCK_PRICES, TWEETS, read_table
from starloom.sources.warehouse import Warehouse

STAGED = "src_seq long, ticker_symbol string, day_date date, close_value double, volume long, " \
         "open_value double, high_value double, low_value double"
#: Made-up bars for the tests; the second file has the columns in another order and one more.
FILES = {
    "company_values_a.csv": "ticker_symbol,day_date,open_value,close_value\nAAA,2020-03-02,1,2\nAAA,2020-03-03,3,4\n",
    "company_values_b.csv": "close_value,extra,open_value,day_date,ticker_symbol\r\n20,x,10,2020-03-02,BBB\r\n",
}


def _write_files(folder):
    os.makedirs(folder)
    for name, content in FILES.items():
        with open(f"{folder}/{name}", "w", newline="") as file:
            file.write(content)


def test_price_folder_binds_each_file_by_its_own_header(spark, tmp_path):
    _write_files(f"{tmp_path}/in")
    staging = loads.StagingTable(spark, spark.createDataFrame([], STAGED), f"{tmp_path}/staging")
    rows = loads.append_price_folder(staging, f"{tmp_path}/in").orderBy("src_seq").collect()
    assert [(r.src_seq, r.ticker_symbol, r.open_value, r.close_value) for r in rows] == [
        (1, "AAA", 1, 2), (2, "AAA", 3, 4), (3, "BBB", 10, 20)]
    again = loads.append_price_folder(staging, f"{tmp_path}/in").collect()
    assert sorted(r.src_seq for r in again) == [1, 2, 3, 4, 5, 6]


def test_tweet_loads_keep_earlier_rejects(spark, sf001, tmp_path):
    tweets = read_table(spark, sf001, TWEETS).select(*loads.TWEET_COLUMN_NAMES)
    staging = loads.StagingTable(spark, tweets, f"{tmp_path}/staging")
    outputs = Warehouse(spark, f"{tmp_path}/outputs")
    lines = read_table(spark, sf001, LANDING_LINES)
    once = loads.tweet_csv_load(spark, staging, lines, None, outputs)
    staged, rejected = once.staged.count(), once.rejected.count()
    twice = loads.tweet_csv_load(spark, staging, lines, None, outputs)
    assert rejected and twice.rejected.count() == 2 * rejected
    assert twice.staged.count() - staged == staged - tweets.count()
    expected = {r[0] for r in twice.staged.select(F.upper("Ticker")).distinct().collect()}
    assert {r[0] for r in twice.distinct_tickers.collect()} == expected


def test_price_check_splits_rows(spark, sf001, tmp_path):
    bars = read_table(spark, sf001, STOCK_PRICES)
    store = Warehouse(spark, f"{tmp_path}/store")
    found = prices.quarantine_prices(bars, store, "check")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, prices.price_bar_violations(bars).collect()))
    clean = store.read("clean_prices")
    assert clean.columns == bars.columns
    assert clean.count() + store.read("price_quarantine").count() == bars.count()


def test_cleaning_stores_profile_and_series(spark, sf001, tmp_path):
    store = Warehouse(spark, f"{tmp_path}/store")
    cleaned = mobility.store_cleaned_mobility(
        mobility.clean_mobility_trends(read_table(spark, sf001, MOBILITY)), store, "clean")
    assert store.read("profile").count() == 6
    assert store.read("series").count() == 5 * cleaned.count()


def test_two_command_line_loads_update_one_warehouse(spark, sf001, tmp_path):
    folder = f"{tmp_path}/wh"
    for mode in ("keyed", "literal"):
        assert cli.main(["run", "star_schema_load", "--data", sf001, "--out", f"{tmp_path}/{mode}",
                         "--set", f"warehouse={folder}", "--set", f"mode={mode}"]) == 0
    wh = Warehouse(spark, folder)
    assert len({name for name in os.listdir(f"{folder}/{warehouse.FACT}") if name.startswith("v=")}) == 3
    stored = {tuple(r) for r in wh.read(warehouse.FACT).collect()}
    literal = {tuple(r) for r in warehouse.run_fact_literal_load(spark, sf001).collect()}
    assert literal and literal <= stored
    assert wh.read(warehouse.KEY_REPORT).where("issue = 'orphan_company'").count()


def test_fact_builds_read_only_their_days(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    for build in (warehouse.run_fact_keyed_build, warehouse.run_fact_literal_load):
        plan = build(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        scans = [line for line in plan.splitlines() if "FileScan" in line]
        for table, day in (("stock_prices", "day_date"), ("mobility_report", "date")):
            scan = next(line for line in scans if f"{table}.parquet" in line)
            assert re.search(rf"DataFilters: .*\({day}#\d+ >= 2020-03-01\)", scan), scan
