"""Files read in splits from a folder, and a warehouse refreshed from them."""

import os

from starloom.plans import loads, refresh, warehouse
from starloom.sources import landing
from starloom.sources.csvfiles import number_lines, split_lines
from starloom.sources.tables import LANDING_LINES, MOBILITY, STOCK_PRICES, TWEETS, read_table
from starloom.sources.warehouse import Warehouse


def write_landed_files(spark, root, folder):
    """The landed files of a line table, as they were; returns their lines by file."""
    files = {}
    for row in read_table(spark, root, LANDING_LINES).orderBy("file_name", "line_no").collect():
        files.setdefault(row.file_name, []).append(row.line)
    os.makedirs(folder)
    for name, lines in files.items():
        with open(f"{folder}/{name}", "w", newline="", encoding="utf-8") as file:
            file.write("\n".join(lines) + "\n")
    return files


def counted(df):
    return sorted(map(str, df.collect()))


def test_lines_keep_their_numbers_over_splits(spark, sf001, tmp_path):
    files = write_landed_files(spark, sf001, f"{tmp_path}/in")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = split_lines(spark.read, f"{tmp_path}/in", "")
        assert lines.select("path", "block").distinct().count() > 2 * len(files)
        found = number_lines(lines).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {(os.path.basename(r.file_name), r.line_no): r.line for r in found} == {
        (name, n): line for name, lines in files.items() for n, line in enumerate(lines, 1)}
    assert len(found) == sum(map(len, files.values()))


def test_refresh_equals_one_load_on_the_grown_tables(spark, sf001, tmp_path):
    write_landed_files(spark, sf001, f"{tmp_path}/in")
    tweets, prices, mobility = (read_table(spark, sf001, name) for name in (TWEETS, STOCK_PRICES, MOBILITY))
    lines = read_table(spark, sf001, LANDING_LINES)

    wh = warehouse.seeded_warehouse(spark, sf001, location=f"{tmp_path}/lasting")
    before = counted(warehouse.star_schema_load(wh, tweets, prices, mobility).fact)
    staged = [loads.StagingTable(spark, table.select(*names), f"{tmp_path}/staging-{i}") for i, (table, names) in enumerate(
        [(tweets, loads.TWEET_COLUMN_NAMES), (prices, loads.STAGING_PRICE_COLUMNS)])]
    again = Warehouse(spark, f"{tmp_path}/lasting")
    for _ in range(2):  # a refresh of the same name adds nothing more
        after = counted(refresh.refresh_from_landing(again, *staged, mobility, f"{tmp_path}/in", run="monday").fact)

    parsed = landing.parse_tweet_files(lines)
    grown_tweets = staged[0].read()
    assert counted(grown_tweets) == counted(tweets.select(*loads.TWEET_COLUMN_NAMES).union(parsed.select(*loads.TWEET_COLUMN_NAMES)))
    grown_prices = loads.run_stock_staging_append(spark, sf001)
    assert counted(staged[1].read()) == counted(grown_prices)
    once = warehouse.star_schema_load(warehouse.seeded_warehouse(spark, sf001), grown_tweets, grown_prices, mobility).fact
    assert after == counted(once) and after != before
    rejected = again.read_appended("tweet_quarantine", landing.REJECTED_SCHEMA)
    assert counted(rejected) == counted(loads.run_tweet_file_quarantine(spark, sf001))
