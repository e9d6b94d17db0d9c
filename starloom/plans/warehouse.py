"""Star-schema warehouse: dimensions, the performance fact, upserts and key checks.

Tables (all keyed):

* ``dim_company (CompanyID, CompanyName, Sector, TickerSymbol)``
* ``dim_date (Date, Day, Month, Year, DayOfWeek)``
* ``dim_mobility (MobilityType, Description)``
* ``fact_performance (Date, CompanyID, StockPerformance, SocialMentions, MobilityTrend)``

The fact grain is (day, company).  Two builds are offered:

* :func:`fact_keyed_build` -- what the schema implies: each company's own
  close, its whole-day mention count and the day's regional retail mobility;
* :func:`fact_literal_load` -- the historical load as originally scripted:
  prices joined to mentions on the date only and mentions grouped by epoch
  second, the last written row winning.  Every input is first reduced to its
  winning row per day, so the many-to-many join is never materialised.

All inputs shrink to a few rows per day before they are joined, so the joins
are over small tables no matter how many tweets or bars arrive.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions import epochs, rules
from starloom.functions.rules import ticker_key
from starloom.operators.checks import orphans, primary_key_violations
from starloom.operators.fill import nans_to_nulls
from starloom.operators.latest import last_non_null_per_key
from starloom.operators.merge import assert_unique_keys, sequential_ids, upsert
from starloom.plans.mobility import mobility_georgia_daily
from starloom.plans.sqlparts import SQL_COMPANY, SQL_COMPANY_ID, SQL_UTC_DAY
from starloom.session import materialize, scratch_path
from starloom.sources.tables import (MOBILITY, RETAIL, STOCK_PRICES, TWEETS, WH_DIM_COMPANY, WH_DIM_DATE,
                                     WH_FACT, read_table)
from starloom.sources.warehouse import Warehouse

DIM_COMPANY = "dim_company"
DIM_DATE = "dim_date"
DIM_MOBILITY = "dim_mobility"
FACT = "fact_performance"
KEY_REPORT = "key_report"

DIM_COMPANY_SCHEMA = T.StructType([
    T.StructField("CompanyID", T.IntegerType(), False),
    T.StructField("CompanyName", T.StringType()),
    T.StructField("Sector", T.StringType()),
    T.StructField("TickerSymbol", T.StringType()),
])
DIM_DATE_SCHEMA = T.StructType([
    T.StructField("Date", T.DateType(), False),
    T.StructField("Day", T.IntegerType()),
    T.StructField("Month", T.IntegerType()),
    T.StructField("Year", T.IntegerType()),
    T.StructField("DayOfWeek", T.StringType()),
])
DIM_MOBILITY_SCHEMA = T.StructType([
    T.StructField("MobilityType", T.StringType(), False),
    T.StructField("Description", T.StringType()),
])
FACT_SCHEMA = T.StructType([
    T.StructField("Date", T.DateType(), False),
    T.StructField("CompanyID", T.IntegerType(), False),
    T.StructField("StockPerformance", T.DoubleType()),
    T.StructField("SocialMentions", T.IntegerType()),
    T.StructField("MobilityTrend", T.DoubleType()),
])
FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)
FACT_KEYS = ("Date", "CompanyID")

# Mobility types of the mobility dimension: (MobilityType, Description).
MOBILITY_TYPES: tuple[tuple[str, str], ...] = (
    ("retail", "Retail and Recreation Mobility"),
    ("transit", "Transit Station Mobility"),
    ("residential", "Residential Mobility"),
    ("workplaces", "Workplaces Mobility"),
)

MAX_TICKER_LENGTH = 10


# --- Inputs reduced per day --------------------------------------------------------------

def company_day_mentions(tweets: DataFrame, bounds=epochs.MARCH_APRIL_2020) -> DataFrame:
    """(Date, CompanyID, SocialMentions): rule-labelled tweets per UTC day, repeats counted."""
    labelled = (tweets.where(epochs.in_range(F.col("Date"), bounds))
                .select(epochs.utc_day(F.col("Date")).alias("Date"),
                        rules.company_id(rules.first_match(F.col("Text"), rules.COMPANY_RULES)).alias("CompanyID")))
    return (labelled.where(F.col("CompanyID").isNotNull())
            .groupBy("Date", "CompanyID").agg(F.count(F.lit(1)).cast("int").alias("SocialMentions")))


def company_day_closes(prices: DataFrame) -> DataFrame:
    """(Date, CompanyID, StockPerformance): the last delivered non-null close of each company's ticker."""
    ticker_to_id = F.create_map(*[F.lit(x) for cid, _, t in rules.COMPANIES for x in (t, cid)])
    keyed = (prices.where(F.col("close_value").isNotNull())
             .withColumn("CompanyID", F.try_element_at(ticker_to_id, F.upper(F.col("ticker_symbol"))))
             .where(F.col("CompanyID").isNotNull()))
    return (last_non_null_per_key(keyed, ["day_date", "CompanyID"], "close_value", "src_seq")
            .select(F.col("day_date").alias("Date"), F.col("CompanyID").cast("int"),
                    F.col("close_value").alias("StockPerformance")))


def fact_keyed_build(tweets: DataFrame, prices: DataFrame, mobility: DataFrame) -> DataFrame:
    """Facts where a company's own close, its mentions and the day's mobility all exist."""
    return (company_day_mentions(tweets).join(company_day_closes(fact_days(prices, "day_date")), list(FACT_KEYS))
            .join(day_trends(mobility), "Date").select(*FACT_COLUMNS))


def fact_days(rows: DataFrame, day: str) -> DataFrame:
    """The rows of the days that facts are built for, with NaN as null; the range reaches the scan."""
    return nans_to_nulls(rows.where(epochs.in_days(F.col(day), epochs.MARCH_APRIL_2020)))


def day_trends(mobility: DataFrame) -> DataFrame:
    """(Date, MobilityTrend) of the days that facts are built for."""
    return mobility_georgia_daily(fact_days(mobility, "date")).select(
        F.col("date").alias("Date"), F.col("retail").cast("double").alias("MobilityTrend"))


def run_fact_keyed_build(spark: SparkSession, root: str) -> DataFrame:
    return fact_keyed_build(read_table(spark, root, TWEETS), read_table(spark, root, STOCK_PRICES),
                            read_table(spark, root, MOBILITY))


SQL_FACT_KEYED = f"""
WITH m AS (
  SELECT {SQL_UTC_DAY} AS Date, {SQL_COMPANY} AS Company, count(*) AS n FROM tweets
  WHERE Date >= 1583020800 AND Date < 1588291200 GROUP BY 1, 2),
mi AS (SELECT Date, {SQL_COMPANY_ID} AS CompanyID, n FROM m),
c AS (
  SELECT day_date AS Date,
         CASE upper(ticker_symbol) WHEN 'AAPL' THEN 1 WHEN 'TSLA' THEN 2 WHEN 'MSFT' THEN 3 WHEN 'GOOGL' THEN 4 END AS CompanyID,
         arg_max(close_value, src_seq) AS close
  FROM stock_prices WHERE NOT isnan(CAST(close_value AS DOUBLE)) AND upper(ticker_symbol) IN ('AAPL', 'TSLA', 'MSFT', 'GOOGL')
  GROUP BY 1, 2),
g AS (
  SELECT date AS Date, arg_max({RETAIL}, src_seq) AS retail FROM mobility_report
  WHERE country_region = 'United States' AND sub_region_1 = 'Georgia' AND {RETAIL} IS NOT NULL GROUP BY 1)
SELECT mi.Date, CAST(mi.CompanyID AS INTEGER) AS CompanyID, c.close AS StockPerformance,
       CAST(mi.n AS INTEGER) AS SocialMentions, CAST(g.retail AS DOUBLE) AS MobilityTrend
FROM mi JOIN c ON mi.Date = c.Date AND mi.CompanyID = c.CompanyID JOIN g ON g.Date = mi.Date
"""

FACT_KEYED_BUILD_SQL = SQL_FACT_KEYED


def fact_literal_load(tweets: DataFrame, prices: DataFrame, mobility: DataFrame) -> DataFrame:
    """The fact table as the original script loads it.

    Every stock bar of a day (any ticker) pairs with every per-second mention
    group of that day and every regional mobility row of that date; per (day,
    company) the pair with the greatest (bar src_seq, mention second, mobility
    src_seq) is the one written last.  Because the pairing is a full product
    per day and each filter touches one input, that winner is the combination
    of each input's own winner -- computed here without the product.
    """
    groups = (tweets.where(epochs.in_range(F.col("Date"), epochs.MARCH_APRIL_2020))
              .select(F.col("Date").alias("sec"),
                      rules.company_id(rules.first_match(F.col("Text"), rules.COMPANY_RULES)).alias("CompanyID"))
              .where(F.col("CompanyID").isNotNull())
              .groupBy("CompanyID", "sec").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("Date", epochs.utc_day(F.col("sec"))))
    last_group = (groups.groupBy("Date", "CompanyID")
                  .agg(F.max_by("n", "sec").cast("int").alias("SocialMentions")))
    last_close = (last_non_null_per_key(fact_days(prices, "day_date"), ["day_date"], "close_value", "src_seq")
                  .select(F.col("day_date").alias("Date"), F.col("close_value").alias("StockPerformance")))
    return (last_group.join(last_close, "Date").join(day_trends(mobility), "Date")
            .select(F.col("Date"), F.col("CompanyID").cast("int"), "StockPerformance", "SocialMentions",
                    "MobilityTrend"))


def run_fact_literal_load(spark: SparkSession, root: str) -> DataFrame:
    return fact_literal_load(read_table(spark, root, TWEETS), read_table(spark, root, STOCK_PRICES),
                             read_table(spark, root, MOBILITY))


FACT_LITERAL_LOAD_SQL = f"""
WITH grp AS (
  SELECT {SQL_COMPANY_ID} AS CompanyID, sec, count(*) AS n FROM (
    SELECT Date AS sec, {SQL_COMPANY} AS Company FROM tweets WHERE Date >= 1583020800 AND Date < 1588291200) t
  WHERE Company <> 'Other' GROUP BY 1, 2),
g AS (SELECT DATE '1970-01-01' + CAST(floor(sec / 86400) AS INTEGER) AS Date, CompanyID, arg_max(n, sec) AS n
      FROM grp GROUP BY 1, 2),
c AS (SELECT day_date AS Date, arg_max(close_value, src_seq) AS close FROM stock_prices
      WHERE NOT isnan(CAST(close_value AS DOUBLE)) GROUP BY 1),
m AS (SELECT date AS Date, arg_max({RETAIL}, src_seq) AS retail FROM mobility_report
      WHERE country_region = 'United States' AND sub_region_1 = 'Georgia' AND {RETAIL} IS NOT NULL GROUP BY 1)
SELECT g.Date, CAST(g.CompanyID AS INTEGER) AS CompanyID, c.close AS StockPerformance,
       CAST(g.n AS INTEGER) AS SocialMentions, CAST(m.retail AS DOUBLE) AS MobilityTrend
FROM g JOIN c USING (Date) JOIN m USING (Date)
"""


# --- Dimensions ------------------------------------------------------------------------------

def calendar_rows(dates: DataFrame) -> DataFrame:
    """Calendar attributes of a one-column DataFrame of dates named ``Date``."""
    return dates.select("Date",
                        F.dayofmonth("Date").alias("Day"), F.month("Date").alias("Month"),
                        F.year("Date").alias("Year"), F.date_format("Date", "EEEE").alias("DayOfWeek"))


def dim_date_build(tweets: DataFrame, prices: DataFrame, bounds=epochs.MARCH_APRIL_2020) -> DataFrame:
    """Calendar rows for dates that have a stock bar and a tweet inside ``bounds``."""
    tweet_days = (tweets.where(epochs.in_range(F.col("Date"), bounds))
                  .select(epochs.utc_day(F.col("Date")).alias("Date")).distinct())
    bar_days = prices.select(F.col("day_date").alias("Date")).where(F.col("Date").isNotNull()).distinct()
    return calendar_rows(tweet_days.join(bar_days, "Date", "left_semi"))


def run_dim_date_build(spark: SparkSession, root: str) -> DataFrame:
    return dim_date_build(read_table(spark, root, TWEETS), read_table(spark, root, STOCK_PRICES))


SQL_DIM_DATE_BUILD = f"""
WITH d AS (
  SELECT DISTINCT {SQL_UTC_DAY} AS Date FROM tweets WHERE Date >= 1583020800 AND Date < 1588291200
  INTERSECT SELECT DISTINCT day_date FROM stock_prices)
SELECT Date, CAST(day(Date) AS INTEGER) AS Day, CAST(month(Date) AS INTEGER) AS Month,
       CAST(year(Date) AS INTEGER) AS Year, dayname(Date) AS DayOfWeek FROM d
"""

DIM_DATE_BUILD_SQL = SQL_DIM_DATE_BUILD


def dim_date_upsert(current: DataFrame, fresh: DataFrame) -> DataFrame:
    """Insert new dates, overwrite existing ones, keep the rest."""
    return upsert(current.select(*DIM_DATE_SCHEMA.names), fresh.select(*DIM_DATE_SCHEMA.names), ["Date"])


def run_dim_date_upsert(spark: SparkSession, root: str) -> DataFrame:
    wh = seeded_warehouse(spark, root)
    fresh = dim_date_build(read_table(spark, root, TWEETS), read_table(spark, root, STOCK_PRICES))
    wh.replace(DIM_DATE, dim_date_upsert(wh.read(DIM_DATE), fresh), "dim-date-upsert")
    return wh.read(DIM_DATE)


DIM_DATE_UPSERT_SQL = f"""
WITH n AS ({SQL_DIM_DATE_BUILD})
SELECT * FROM n UNION ALL
SELECT * FROM wh_dim_date WHERE Date NOT IN (SELECT Date FROM n)
"""


def company_seed(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(cid, name, None, t) for cid, name, t in rules.COMPANIES], DIM_COMPANY_SCHEMA)


def seed_companies(current: DataFrame) -> DataFrame:
    """Add seed companies whose CompanyID is absent; other rows stay unchanged."""
    seed = company_seed(current.sparkSession)
    missing = seed.join(current.select("CompanyID"), "CompanyID", "left_anti")
    return current.select(*DIM_COMPANY_SCHEMA.names).unionByName(missing.select(*DIM_COMPANY_SCHEMA.names))


def dim_company_build(current: DataFrame, prices: DataFrame) -> DataFrame:
    """Extend the company dimension with new tickers from the price data.

    Existing rows are kept as they are (case-variant duplicates included);
    seeds are added where their ID is missing; every new ticker key (trimmed,
    upper-cased, at most 10 characters) gets the next IDs in key order.
    """
    seeded = seed_companies(current)
    known = seeded.select(ticker_key(F.col("TickerSymbol")).alias("key")).where(F.col("key").isNotNull())
    candidates = (prices.select(ticker_key(F.col("ticker_symbol")).alias("key"))
                  .where(F.col("key").isNotNull() & (F.length("key") <= MAX_TICKER_LENGTH)).distinct()
                  .join(known, "key", "left_anti"))
    top = seeded.agg(F.coalesce(F.max("CompanyID"), F.lit(0)).alias("m")).first()["m"]
    numbered = sequential_ids(candidates.withColumn("_b", F.substring("key", 1, 1)), ["key"], "_b",
                              start=int(top) + 1, id_col="CompanyID")
    new = numbered.select(F.col("CompanyID").cast("int"), F.lit(None).cast("string").alias("CompanyName"),
                          F.lit(None).cast("string").alias("Sector"), F.col("key").alias("TickerSymbol"))
    return seeded.unionByName(new)


def run_dim_company_build(spark: SparkSession, root: str) -> DataFrame:
    wh = seeded_warehouse(spark, root)
    prices = read_table(spark, root, STOCK_PRICES)
    wh.replace(DIM_COMPANY, dim_company_build(wh.read(DIM_COMPANY), prices), "dim-company-build")
    return wh.read(DIM_COMPANY)


DIM_COMPANY_BUILD_SQL = """
WITH seed(CompanyID, CompanyName, Sector, TickerSymbol) AS (
  VALUES (1, 'Apple', NULL, 'AAPL'), (2, 'Tesla', NULL, 'TSLA'), (3, 'Microsoft', NULL, 'MSFT'), (4, 'Google', NULL, 'GOOGL')),
s AS (SELECT CompanyID, CompanyName, Sector, TickerSymbol FROM wh_dim_company
      UNION ALL SELECT CAST(CompanyID AS INTEGER), CompanyName, CAST(Sector AS VARCHAR), TickerSymbol FROM seed
      WHERE CompanyID NOT IN (SELECT CompanyID FROM wh_dim_company)),
k AS (SELECT DISTINCT upper(trim(ticker_symbol)) AS key FROM stock_prices
      WHERE ticker_symbol IS NOT NULL AND length(upper(trim(ticker_symbol))) <= 10
      EXCEPT SELECT upper(trim(TickerSymbol)) FROM s WHERE TickerSymbol IS NOT NULL)
SELECT * FROM s UNION ALL
SELECT CAST((SELECT max(CompanyID) FROM s) + row_number() OVER (ORDER BY key) AS INTEGER), NULL, NULL, key FROM k
"""


def mobility_types(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(MOBILITY_TYPES), DIM_MOBILITY_SCHEMA)


def dim_mobility_upsert(current: DataFrame) -> DataFrame:
    """Insert or update the four mobility types; other rows stay."""
    return upsert(current.select(*DIM_MOBILITY_SCHEMA.names), mobility_types(current.sparkSession), ["MobilityType"])


def run_fact_scan(spark: SparkSession, root: str) -> DataFrame:
    """The stored fact table, read back whole."""
    return read_table(spark, root, WH_FACT).select(*FACT_COLUMNS)


FACT_SCAN_SQL = "SELECT Date, CompanyID, StockPerformance, SocialMentions, MobilityTrend FROM wh_fact_performance"


# --- Merges and checks --------------------------------------------------------------------------

FACT_MERGE_WINDOW = (dt.date(2020, 3, 16), dt.date(2020, 4, 15))


def merge_facts(wh: Warehouse, batch: DataFrame, run: str) -> bool:
    """Upsert a fact batch into the stored fact table; a batch repeating a key is an error.

    Only the months of the batch are written.  The batch is small and used
    several times, so it is stored first.  False when ``run`` already did it.
    """
    if wh.written_by(FACT, run):
        return False
    batch = materialize(batch.select(*FACT_COLUMNS), "fact-batch")
    assert_unique_keys(batch, FACT_KEYS)
    return wh.merge(FACT, batch, FACT_KEYS, "Date", run)


def fact_incremental_merge(wh: Warehouse, tweets: DataFrame, prices: DataFrame, mobility: DataFrame, run: str,
                           window=FACT_MERGE_WINDOW) -> DataFrame:
    """Merge the keyed facts of a date window into the stored fact table, and return it."""
    first, last = window
    batch = fact_keyed_build(tweets, prices, mobility).where(F.col("Date").between(F.lit(first), F.lit(last)))
    merge_facts(wh, batch, run)
    return wh.read(FACT)


def run_fact_incremental_merge(spark: SparkSession, root: str) -> DataFrame:
    wh = seeded_warehouse(spark, root)
    return fact_incremental_merge(wh, read_table(spark, root, TWEETS), read_table(spark, root, STOCK_PRICES),
                                  read_table(spark, root, MOBILITY), "fact-incremental-merge")


FACT_INCREMENTAL_MERGE_SQL = f"""
WITH b AS (SELECT * FROM ({SQL_FACT_KEYED}) k WHERE Date BETWEEN DATE '2020-03-16' AND DATE '2020-04-15')
SELECT * FROM b UNION ALL
SELECT f.* FROM wh_fact_performance f
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.Date = f.Date AND b.CompanyID = f.CompanyID)
"""


def fact_foreign_key_check(fact: DataFrame, companies: DataFrame, dates: DataFrame) -> DataFrame:
    """Fact rows whose company or date has no dimension row; one row per missing parent."""
    no_company = orphans(fact, companies, ["CompanyID"]).select("Date", "CompanyID", F.lit("company").alias("missing"))
    no_date = orphans(fact, dates, ["Date"]).select("Date", "CompanyID", F.lit("date").alias("missing"))
    return no_company.unionByName(no_date)


def run_fact_foreign_key_check(spark: SparkSession, root: str) -> DataFrame:
    return fact_foreign_key_check(read_table(spark, root, WH_FACT), read_table(spark, root, WH_DIM_COMPANY),
                                  read_table(spark, root, WH_DIM_DATE))


FACT_FOREIGN_KEY_CHECK_SQL = """
SELECT Date, CompanyID, 'company' AS missing FROM wh_fact_performance f
WHERE CompanyID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_dim_company c WHERE c.CompanyID = f.CompanyID)
UNION ALL
SELECT Date, CompanyID, 'date' FROM wh_fact_performance f
WHERE Date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_dim_date d WHERE d.Date = f.Date)
"""


def dim_company_key_check(companies: DataFrame) -> DataFrame:
    """Null or repeated surrogate keys and ticker keys (case-insensitive) of the company dimension."""
    by_id = (primary_key_violations(companies, ["CompanyID"])
             .select(F.lit("CompanyID").alias("key_name"), F.col("CompanyID").cast("string").alias("key_value"),
                     "issue", "n_rows"))
    by_ticker = (primary_key_violations(companies, [ticker_key(F.col("TickerSymbol"))], ["key"])
                 .select(F.lit("TickerSymbol").alias("key_name"), F.col("key").alias("key_value"), "issue", "n_rows"))
    return by_id.unionByName(by_ticker)


def run_dim_company_key_check(spark: SparkSession, root: str) -> DataFrame:
    return dim_company_key_check(read_table(spark, root, WH_DIM_COMPANY))


DIM_COMPANY_KEY_CHECK_SQL = """
SELECT 'CompanyID' AS key_name, CAST(CompanyID AS VARCHAR) AS key_value,
       CASE WHEN CompanyID IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS issue, count(*) AS n_rows
FROM wh_dim_company GROUP BY CompanyID HAVING CompanyID IS NULL OR count(*) > 1
UNION ALL
SELECT 'TickerSymbol', upper(trim(TickerSymbol)),
       CASE WHEN upper(trim(TickerSymbol)) IS NULL THEN 'null_key' ELSE 'duplicate_key' END, count(*)
FROM wh_dim_company GROUP BY upper(trim(TickerSymbol))
HAVING upper(trim(TickerSymbol)) IS NULL OR count(*) > 1
"""


def fact_primary_key_check(stored: DataFrame, built: DataFrame) -> DataFrame:
    """Null or repeated (Date, CompanyID) keys across the stored and freshly built facts."""
    both = (stored.select(*FACT_KEYS, F.lit(1).alias("_stored"))
            .unionByName(built.select(*FACT_KEYS, F.lit(0).alias("_stored"))))
    return (primary_key_violations(both, list(FACT_KEYS), extra_aggs=[F.sum("_stored").cast("long").alias("stored_rows")])
            .select("Date", "CompanyID", "issue", "n_rows", "stored_rows"))


def run_fact_primary_key_check(spark: SparkSession, root: str) -> DataFrame:
    built = fact_keyed_build(read_table(spark, root, TWEETS), read_table(spark, root, STOCK_PRICES),
                             read_table(spark, root, MOBILITY))
    return fact_primary_key_check(read_table(spark, root, WH_FACT), built)


FACT_PRIMARY_KEY_CHECK_SQL = f"""
WITH b AS (SELECT Date, CompanyID, 1 AS s FROM wh_fact_performance
           UNION ALL SELECT Date, CompanyID, 0 FROM ({SQL_FACT_KEYED}) k)
SELECT Date, CompanyID, CASE WHEN Date IS NULL OR CompanyID IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS issue,
       count(*) AS n_rows, CAST(sum(s) AS BIGINT) AS stored_rows
FROM b GROUP BY Date, CompanyID HAVING Date IS NULL OR CompanyID IS NULL OR count(*) > 1
"""


def key_report(companies: DataFrame, dates: DataFrame, mobility_types_df: DataFrame, fact: DataFrame) -> DataFrame:
    """Duplicate, null and orphan keys of every warehouse table, as one report."""
    def pk(df, table, keys):
        v = primary_key_violations(df, keys)
        return v.select(F.lit(table).alias("table"), F.to_json(F.struct(*keys)).alias("key"), "issue", "n_rows")
    fk = fact_foreign_key_check(fact, companies, dates)
    orphan_rows = fk.select(F.lit(FACT).alias("table"), F.to_json(F.struct(*FACT_KEYS)).alias("key"),
                            F.concat(F.lit("orphan_"), F.col("missing")).alias("issue"), F.lit(1).cast("long").alias("n_rows"))
    return (pk(companies, DIM_COMPANY, ["CompanyID"]).unionByName(pk(dates, DIM_DATE, ["Date"]))
            .unionByName(pk(mobility_types_df, DIM_MOBILITY, ["MobilityType"]))
            .unionByName(pk(fact, FACT, list(FACT_KEYS))).unionByName(orphan_rows))


# --- The warehouse load ---------------------------------------------------------------------------

class LoadResult:
    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @property
    def fact(self) -> DataFrame:
        return self.warehouse.read(FACT)

    @property
    def checks(self) -> DataFrame:
        return self.warehouse.read(KEY_REPORT)


def create_tables(wh: Warehouse) -> None:
    """Create the four warehouse tables where absent."""
    for name, schema in ((DIM_COMPANY, DIM_COMPANY_SCHEMA), (DIM_DATE, DIM_DATE_SCHEMA),
                         (DIM_MOBILITY, DIM_MOBILITY_SCHEMA), (FACT, FACT_SCHEMA)):
        wh.create_if_absent(name, schema)


def star_schema_load(wh: Warehouse, tweets: DataFrame, prices: DataFrame, mobility: DataFrame,
                     run: str | None = None, mode: str = "keyed") -> LoadResult:
    """Load dimensions, then the fact, into ``wh``, and report the keys of all tables; safe to repeat and to resume.

    ``mode`` picks the fact build, ``keyed`` or ``literal``.  Each table
    changes atomically.  Every call is a load of its own, so changed sources
    reach the tables.  To resume a load that stopped part-way, name it with
    ``run`` both times: tables it already wrote are then skipped.
    """
    build = {"keyed": fact_keyed_build, "literal": fact_literal_load}[mode]
    run = run or f"load-{uuid.uuid4().hex[:12]}"
    create_tables(wh)
    wh.replace(DIM_DATE, dim_date_upsert(wh.read(DIM_DATE), dim_date_build(tweets, prices)), run)
    wh.replace(DIM_MOBILITY, dim_mobility_upsert(wh.read(DIM_MOBILITY)), run)
    wh.replace(DIM_COMPANY, seed_companies(wh.read(DIM_COMPANY)), run)
    merge_facts(wh, build(tweets, prices, mobility), run)
    wh.replace(KEY_REPORT, key_report(*map(wh.read, (DIM_COMPANY, DIM_DATE, DIM_MOBILITY, FACT))), run)
    return LoadResult(wh)


def seeded_warehouse(spark: SparkSession, root: str, on_write: Callable[[str], None] | None = None,
                     location: str | None = None) -> Warehouse:
    """A new warehouse under the shared scratch folder, holding the current warehouse tables of ``root``."""
    wh = Warehouse(spark, location or scratch_path(spark, "warehouse"))
    for name, source, schema in ((DIM_COMPANY, WH_DIM_COMPANY, DIM_COMPANY_SCHEMA),
                                 (DIM_DATE, WH_DIM_DATE, DIM_DATE_SCHEMA),
                                 (FACT, WH_FACT, FACT_SCHEMA)):
        wh.replace(name, read_table(spark, root, source).select(*schema.names), "import")
    return Warehouse(spark, wh.root, on_write)


def run_star_schema_load(spark: SparkSession, root: str, warehouse: str | None = None,
                         mode: str = "keyed") -> DataFrame:
    """Load the warehouse in folder ``warehouse`` and return its fact table.

    The first load of a folder takes over the current tables of ``root``;
    later ones update what is there.  Without a folder a new one is used.
    """
    wh = seeded_warehouse(spark, root, location=warehouse)
    return star_schema_load(wh, read_table(spark, root, TWEETS), read_table(spark, root, STOCK_PRICES),
                            read_table(spark, root, MOBILITY), mode=mode).fact


STAR_SCHEMA_LOAD_SQL = f"""
WITH n AS ({SQL_FACT_KEYED})
SELECT * FROM n UNION ALL
SELECT f.* FROM wh_fact_performance f
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.Date = f.Date AND n.CompanyID = f.CompanyID)
"""


def run_star_schema_literal_load(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The warehouse load with the historical fact rule, so that its stored results can be reproduced."""
    return run_star_schema_load(spark, root, warehouse, mode="literal")


STAR_SCHEMA_LITERAL_LOAD_SQL = f"""
WITH n AS ({FACT_LITERAL_LOAD_SQL})
SELECT * FROM n UNION ALL
SELECT f.* FROM wh_fact_performance f
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.Date = f.Date AND n.CompanyID = f.CompanyID)
"""


def run_warehouse_key_report(spark: SparkSession, root: str) -> DataFrame:
    """The key report of the warehouse after a load: duplicate, null and orphan keys of every table."""
    wh = seeded_warehouse(spark, root)
    return star_schema_load(wh, read_table(spark, root, TWEETS), read_table(spark, root, STOCK_PRICES),
                            read_table(spark, root, MOBILITY)).checks


class LoadInterrupted(RuntimeError):
    """Raised by a write hook to stop a load part-way."""


def star_load_restart(spark: SparkSession, root: str, stop_after_writes: int = 2) -> DataFrame:
    """Run the warehouse load, stop it after ``stop_after_writes`` table writes, and resume it.

    The second run uses the same run identifier, so it skips the tables the
    first one committed; the fact table it returns equals that of one
    uninterrupted load.
    """
    writes = []

    def stop(name: str) -> None:
        writes.append(name)
        if len(writes) >= stop_after_writes:
            raise LoadInterrupted(f"stopped after writing {name}")

    location = seeded_warehouse(spark, root).root
    inputs = (read_table(spark, root, TWEETS), read_table(spark, root, STOCK_PRICES), read_table(spark, root, MOBILITY))
    try:
        star_schema_load(Warehouse(spark, location, stop), *inputs, run="daily-load")
    except LoadInterrupted:
        pass
    return star_schema_load(Warehouse(spark, location), *inputs, run="daily-load").fact


def run_star_load_restart(spark: SparkSession, root: str) -> DataFrame:
    return star_load_restart(spark, root)


STAR_LOAD_RESTART_SQL = STAR_SCHEMA_LOAD_SQL
