"""Facts beyond the seeded companies, and a comparison of stored facts with the sources.

:func:`all_company_facts` builds the facts of a company dimension of any size:
tweets count for a company through their cashtags, not through fixed rules.
:func:`reconcile_facts` shows which stored facts no longer agree with the
inputs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import epochs, tags
from starloom.functions.rules import ticker_key
from starloom.operators.fill import nans_to_nulls
from starloom.operators.latest import last_non_null_per_key
from starloom.plans.mobility import mobility_georgia_daily
from starloom.plans.sqlparts import SQL_UTC_DAY
from starloom.plans.warehouse import (DIM_COMPANY, DIM_COMPANY_BUILD_SQL, DIM_DATE, FACT, FACT_COLUMNS, FACT_KEYED_BUILD_SQL,
                                      FACT_KEYS, calendar_rows, create_tables, dim_company_build, dim_date_upsert,
                                      fact_keyed_build, merge_facts, seeded_warehouse)
from starloom.session import materialize
from starloom.sources.tables import MOBILITY, RETAIL, STOCK_PRICES, TWEETS, WH_FACT, read_table
from starloom.sources.warehouse import Warehouse


def listed_companies(companies: DataFrame) -> DataFrame:
    """(ticker, CompanyID) of the companies with a ticker; of those that share one, the smallest ID."""
    return (companies.select(ticker_key(F.col("TickerSymbol")).alias("ticker"), "CompanyID").where("ticker <> ''")
            .groupBy("ticker").agg(F.min("CompanyID").alias("CompanyID")))


def all_company_facts(companies: DataFrame, tweets: DataFrame, prices: DataFrame, mobility: DataFrame) -> DataFrame:
    """The facts of every company and day with a close, a tweet carrying the ticker's cashtag, and Georgia mobility.

    A day's close is the last delivered one that is neither null nor NaN; a
    tweet counts once for each company and day, however often it was collected.
    Days without mobility are dropped before tweets are counted.
    """
    trends = mobility_georgia_daily(mobility).select(
        F.col("date").alias("Date"), F.col("retail").cast("double").alias("MobilityTrend"))
    closes = last_non_null_per_key(
        nans_to_nulls(prices.withColumn("ticker", ticker_key(F.col("ticker_symbol")))), ["day_date", "ticker"],
        "close_value", "src_seq", "StockPerformance").withColumnRenamed("day_date", "Date")
    listed = closes.join(listed_companies(companies), "ticker").join(trends, "Date")
    listed = materialize(listed.select("ticker", *[c for c in FACT_COLUMNS if c != "SocialMentions"]), "listed-days")
    carried = tweets.select("ID", epochs.utc_day(F.col("Date")).alias("Date"), F.explode(tags.cashtags(F.col("Text"))).alias("ticker"))
    mentions = (carried.join(listed.select("Date").distinct(), "Date", "left_semi").distinct()
                .groupBy("Date", "ticker").agg(F.count("*").cast("int").alias("SocialMentions")))
    return listed.join(mentions, ["Date", "ticker"]).select(*FACT_COLUMNS)


def load_all_companies(wh: Warehouse, tweets: DataFrame, prices: DataFrame, mobility: DataFrame,
                       run: str | None = None) -> DataFrame:
    """Extend the company dimension, then load the facts of all its companies and the calendar rows they need.

    Stored facts without a new value stay.  Loading the same inputs again
    changes nothing; a load that stopped is resumed by naming its ``run``.
    """
    run = run or f"load-{uuid.uuid4().hex[:12]}"
    create_tables(wh)
    wh.replace(DIM_COMPANY, dim_company_build(wh.read(DIM_COMPANY), prices), run)
    if not wh.written_by(FACT, run):
        facts = materialize(all_company_facts(wh.read(DIM_COMPANY), tweets, prices, mobility), "company-facts")
        wh.replace(DIM_DATE, dim_date_upsert(wh.read(DIM_DATE), calendar_rows(facts.select("Date").distinct())), run)
        merge_facts(wh, facts, run)
    return wh.read(FACT)


def run_fact_all_companies_load(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load the facts of every listed company into the warehouse in folder ``warehouse``, or a new one."""
    wh = seeded_warehouse(spark, root, location=warehouse)
    return load_all_companies(wh, *(read_table(spark, root, name) for name in (TWEETS, STOCK_PRICES, MOBILITY)))


FACT_ALL_COMPANIES_LOAD_SQL = f"""
WITH k AS (SELECT upper(trim(TickerSymbol)) AS ticker, min(CompanyID) AS CompanyID FROM ({DIM_COMPANY_BUILD_SQL}) c
           WHERE upper(trim(TickerSymbol)) <> '' GROUP BY 1),
p AS (SELECT day_date AS Date, upper(trim(ticker_symbol)) AS ticker, arg_max(close_value, src_seq) AS close
      FROM stock_prices WHERE close_value IS NOT NULL AND NOT isnan(close_value) GROUP BY 1, 2),
g AS (SELECT date AS Date, arg_max({RETAIL}, src_seq) AS retail FROM mobility_report
      WHERE country_region = 'United States' AND sub_region_1 = 'Georgia' AND {RETAIL} IS NOT NULL GROUP BY 1),
w AS (SELECT ID, {SQL_UTC_DAY} AS Date, upper(unnest(regexp_extract_all(Text, '\\$([A-Za-z]+)', 1))) AS ticker
      FROM tweets WHERE Date >= 0),
m AS (SELECT Date, ticker, count(DISTINCT ID) AS n FROM w WHERE length(ticker) <= 6 GROUP BY 1, 2),
f AS (SELECT Date, CompanyID, close AS StockPerformance, CAST(n AS INTEGER) AS SocialMentions,
             CAST(retail AS DOUBLE) AS MobilityTrend
      FROM k JOIN p USING (ticker) JOIN m USING (Date, ticker) JOIN g USING (Date))
SELECT * FROM f UNION ALL
SELECT s.* FROM wh_fact_performance s WHERE NOT EXISTS (
  SELECT 1 FROM f WHERE f.Date = s.Date AND f.CompanyID = s.CompanyID)
"""


# --- Stored facts against the sources -------------------------------------------------------------

# Short names of the measures in the comparison: (short name, fact column).
COMPARED = (("stock", "StockPerformance"), ("mentions", "SocialMentions"), ("mobility", "MobilityTrend"))


def reconcile_facts(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """One row for every key whose stored and rebuilt facts differ, with both sides' measures.

    Nulls are equal to each other and differ from every value.
    """
    def side(facts: DataFrame, name: str) -> DataFrame:
        return facts.select(*FACT_KEYS, F.lit(True).alias(f"in_{name}"),
                            *(F.col(column).alias(f"{name}_{short}") for short, column in COMPARED)).distinct()

    both = side(stored, "stored").join(side(rebuilt, "rebuilt"), list(FACT_KEYS), "full_outer")
    same = F.lit(True)
    for short, _ in COMPARED:
        same &= F.col(f"stored_{short}").eqNullSafe(F.col(f"rebuilt_{short}"))
    status = (F.when(F.col("in_stored").isNull(), "not_stored").when(F.col("in_rebuilt").isNull(), "not_rebuilt")
              .when(~same, "changed"))
    return both.withColumn("status", status).where("status is not null").select(
        *FACT_KEYS, "status", *(f"{name}_{short}" for short, _ in COMPARED for name in ("stored", "rebuilt")))


def run_fact_source_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Compare the stored fact table with the facts that the sources give now."""
    rebuilt = fact_keyed_build(*(read_table(spark, root, name) for name in (TWEETS, STOCK_PRICES, MOBILITY)))
    return reconcile_facts(read_table(spark, root, WH_FACT), rebuilt)


FACT_SOURCE_RECONCILIATION_SQL = f"""
WITH s AS (SELECT DISTINCT *, 1 AS here FROM wh_fact_performance), r AS (SELECT *, 1 AS here FROM ({FACT_KEYED_BUILD_SQL}) k)
SELECT Date, CompanyID,
       CASE WHEN s.here IS NULL THEN 'not_stored' WHEN r.here IS NULL THEN 'not_rebuilt' ELSE 'changed' END AS status,
       s.StockPerformance AS stored_stock, r.StockPerformance AS rebuilt_stock, s.SocialMentions AS stored_mentions,
       r.SocialMentions AS rebuilt_mentions, s.MobilityTrend AS stored_mobility, r.MobilityTrend AS rebuilt_mobility
FROM s FULL JOIN r USING (Date, CompanyID)
WHERE s.here IS NULL OR r.here IS NULL OR s.StockPerformance IS DISTINCT FROM r.StockPerformance
   OR s.SocialMentions IS DISTINCT FROM r.SocialMentions OR s.MobilityTrend IS DISTINCT FROM r.MobilityTrend
"""
