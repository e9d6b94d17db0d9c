"""Loading landed files: parse, quarantine, append to staging and report.

The staging tables are keyless and append-only, as bulk inserts make them: a
second load appends the same rows again.  A staging table is its existing
rows plus appended batches kept in their own folders, so appending never
rewrites (or copies) what is already there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions import epochs
from starloom.operators.merge import sequential_ids
from starloom.plans.mentions import distinct_tweet_tickers, monthly_ticker_mentions
from starloom.plans.prices import top_monthly_volume
from starloom.session import materialize, scratch_path
from starloom.sources import landing
from starloom.sources.csvfiles import FILE_NAME, parse_folder
from starloom.sources.tables import LANDING_LINES, STOCK_PRICES, TWEETS, read_table
from starloom.sources.warehouse import Warehouse

STAGING_PRICE_COLUMNS = ("src_seq", *[name for name, _ in landing.PRICE_COLUMNS])
TWEET_COLUMN_NAMES = tuple(name for name, _ in landing.TWEET_COLUMNS)


def _landing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LANDING_LINES)


# --- Parsing ---------------------------------------------------------------------------------

def run_price_file_parse(spark: SparkSession, root: str) -> DataFrame:
    return landing.parse_price_files(_landing(spark, root))


def _sql_price_field(name: str) -> str:
    return f"f[list_position(list_transform(header, lambda x: trim(x)), '{name}')]"


def _sql_typed(expr: str, type_name: str) -> str:
    if type_name == "string":
        return expr
    if type_name == "date":
        return f"CASE WHEN regexp_full_match({expr}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST({expr} AS DATE) END"
    return f"TRY_CAST({expr} AS {type_name.upper()})"


SQL_PRICE_FILE_PARSE = f"""
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text FROM landing_lines
           WHERE starts_with(file_name, 'company_values_')),
h AS (SELECT file_name, string_split(text, ',') AS header FROM l WHERE line_no = 1),
b AS (SELECT file_name, line_no, string_split(text, ',') AS f FROM l WHERE line_no > 1 AND text <> '')
SELECT b.file_name, b.line_no,
       {', '.join(_sql_typed(_sql_price_field(n), t) + ' AS ' + n for n, t in landing.PRICE_COLUMNS)}
FROM b JOIN h USING (file_name)
"""

PRICE_FILE_PARSE_SQL = SQL_PRICE_FILE_PARSE


def run_tweet_file_parse(spark: SparkSession, root: str) -> DataFrame:
    return landing.parse_tweet_files(_landing(spark, root))


def run_tweet_file_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The tweet records that cannot be loaded, read back from the quarantine table they are written to."""
    return materialize(landing.rejected_tweet_records(landing.tweet_records(_landing(spark, root))), "tweet-quarantine")


# --- Staging appends ----------------------------------------------------------------------------

class StagingTable:
    """A keyless append-only table: base rows plus appended batches.

    ``base`` is the table as it stands (any DataFrame); appended batches are
    written under ``location`` and read back with it, also by later sessions.
    """

    def __init__(self, spark: SparkSession, base: DataFrame, location: str):
        self.base = base
        self.store = Warehouse(spark, location)

    def read(self) -> DataFrame:
        return self.base.unionByName(self.store.read_appended("rows", self.base.schema))

    def has(self, batch: str) -> bool:
        """Whether a batch of this name was committed."""
        return self.store.written_by(f"rows/b={batch}", batch)

    def append(self, rows: DataFrame, batch: str | None = None) -> None:
        """Append ``rows``.

        Every call adds them again, unless it names a ``batch`` that was
        committed before: so a load that stopped can be resumed.
        """
        typed = rows.select(*(F.col(f.name).cast(f.dataType) for f in self.base.schema))
        self.store.append("rows", typed, batch or uuid.uuid4().hex)


def number_new_prices(staged: DataFrame, parsed: DataFrame) -> DataFrame:
    """Give parsed price rows ``src_seq`` values after every staged one, in order of file and line."""
    top = staged.agg(F.coalesce(F.max("src_seq"), F.lit(0)).alias("m")).first()["m"]
    # Buckets are (file, chunk of lines), so one large file is numbered by many tasks.
    bucket = F.struct(F.col("file_name").alias("f"), F.floor(F.col("line_no") / F.lit(landing.LINES_PER_CHUNK)).alias("c"))
    numbered = sequential_ids(parsed.withColumn("_bucket", bucket), ["line_no"], "_bucket",
                              start=int(top) + 1, id_col="src_seq")
    return numbered.select(*STAGING_PRICE_COLUMNS)


def stock_staging_append(spark: SparkSession, staging: StagingTable, landing_lines: DataFrame,
                         batch: str | None = None) -> DataFrame:
    """Parse the landed price files and append them to the staging table (no deduplication)."""
    parsed = landing.parse_price_files(landing_lines)
    staging.append(number_new_prices(staging.read(), parsed), batch)
    return staging.read()


def _price_staging(spark: SparkSession, root: str, staging: str | None) -> StagingTable:
    return StagingTable(spark, read_table(spark, root, STOCK_PRICES).select(*STAGING_PRICE_COLUMNS),
                        staging or scratch_path(spark, "stock-staging"))


def run_stock_staging_append(spark: SparkSession, root: str, staging: str | None = None) -> DataFrame:
    """Append the landed price files to the staging table; another run on the same ``staging`` folder adds them again."""
    return stock_staging_append(spark, _price_staging(spark, root, staging), _landing(spark, root))


def append_price_folder(staging: StagingTable, folder: str, batch: str | None = None, names: str = FILE_NAME) -> DataFrame:
    """Append the company-value CSV files in ``folder``, each bound by its own header, to the staging table and return it."""
    parsed = parse_folder(staging.base.sparkSession, folder, landing.PRICE_FILE_PREFIX,
                          lambda lines: landing.parse_price_files(lines, prefix=""), names)
    staging.append(number_new_prices(staging.read(), parsed), batch)
    return staging.read()


STOCK_STAGING_APPEND_SQL = f"""
WITH p AS ({SQL_PRICE_FILE_PARSE})
SELECT src_seq, ticker_symbol, day_date, close_value, volume, open_value, high_value, low_value FROM stock_prices
UNION ALL
SELECT (SELECT max(src_seq) FROM stock_prices) + row_number() OVER (ORDER BY file_name, line_no),
       ticker_symbol, day_date, close_value, volume, open_value, high_value, low_value FROM p
"""


def stock_csv_load_volume_report(spark: SparkSession, staging: StagingTable, landing_lines: DataFrame,
                                 batch: str | None = None) -> DataFrame:
    """Load the landed price files into staging, then rank ticker-months by volume."""
    return top_monthly_volume(stock_staging_append(spark, staging, landing_lines, batch))


def run_stock_csv_load_volume_report(spark: SparkSession, root: str, staging: str | None = None) -> DataFrame:
    return stock_csv_load_volume_report(spark, _price_staging(spark, root, staging), _landing(spark, root))


STOCK_CSV_LOAD_VOLUME_REPORT_SQL = f"""
WITH s AS (SELECT ticker_symbol, day_date, volume FROM stock_prices
           UNION ALL SELECT ticker_symbol, day_date, volume FROM ({SQL_PRICE_FILE_PARSE}) p)
SELECT upper(ticker_symbol) AS ticker_symbol, strftime(day_date, '%Y-%m') AS month,
       CAST(sum(volume) AS BIGINT) AS total_volume
FROM s WHERE upper(ticker_symbol) IN ('AMZN', 'GOOG', 'GOOGL', 'TSLA')
GROUP BY 1, 2
ORDER BY total_volume DESC NULLS LAST, ticker_symbol, month NULLS FIRST
LIMIT 50
"""


class TweetLoad:
    """Outputs of a tweet file load: the staging table, all records rejected so far and reports."""

    def __init__(self, staged: DataFrame, rejected: DataFrame, distinct_tickers: DataFrame):
        self.staged = staged
        self.rejected = rejected
        self.distinct_tickers = distinct_tickers

    @property
    def monthly_mentions(self) -> DataFrame:
        return monthly_ticker_mentions(self.staged)


def append_tweet_records(staging: StagingTable, records: DataFrame, batch: str, outputs: Warehouse) -> None:
    """Append the records that can be loaded to staging, and the others to table ``tweet_quarantine`` of ``outputs``."""
    records = records.persist()
    try:
        staging.append(landing.bind_tweet_records(records).select(*TWEET_COLUMN_NAMES), batch)
        outputs.append("tweet_quarantine", landing.rejected_tweet_records(records), batch)
    finally:
        records.unpersist()


def append_tweet_folder(staging: StagingTable, folder: str, outputs: Warehouse, batch: str | None = None,
                        names: str = FILE_NAME) -> DataFrame:
    """Append the tweet exports in ``folder`` to the staging table, without deduplication, and return it.

    Every load adds its records again, unless it names a ``batch`` that was
    committed before.  Rejected records are kept in ``tweet_quarantine`` with
    their file and line.
    """
    records = parse_folder(staging.base.sparkSession, folder, landing.TWEET_FILE_PREFIX,
                           lambda lines: landing.tweet_records(lines, prefix=""), names)
    append_tweet_records(staging, records, batch or uuid.uuid4().hex, outputs)
    return staging.read()


def tweet_csv_load(spark: SparkSession, staging: StagingTable, landing_lines: DataFrame, batch: str | None,
                   outputs: Warehouse) -> TweetLoad:
    """Load tweet exports by position and list the tickers staged.

    Accepted records are appended to staging, the others to table
    ``tweet_quarantine`` of ``outputs``; both keep what earlier loads added.
    """
    batch = batch or uuid.uuid4().hex
    append_tweet_records(staging, landing.tweet_records(landing_lines), batch, outputs)
    outputs.replace("distinct_tickers", distinct_tweet_tickers(staging.read()), batch)
    return TweetLoad(staging.read(), outputs.read_appended("tweet_quarantine", landing.REJECTED_SCHEMA),
                     outputs.read("distinct_tickers"))


def run_tweet_csv_load_monthly_mentions(spark: SparkSession, root: str) -> DataFrame:
    staging = StagingTable(spark, read_table(spark, root, TWEETS).select(*TWEET_COLUMN_NAMES),
                           scratch_path(spark, "tweet-staging"))
    outputs = Warehouse(spark, scratch_path(spark, "tweet-load"))
    return tweet_csv_load(spark, staging, _landing(spark, root), None, outputs).monthly_mentions


# --- Partitioned folder write -----------------------------------------------------------------

PARTITIONED_TWEETS = "tweets_by_month"


def write_tweets_by_month(tweets: DataFrame, folder: Warehouse, run: str) -> DataFrame:
    """Write the tweets partitioned by UTC year-month and report rows per partition.

    Each task writes its own rows into the month folders (no shuffle into one
    writer per month).  The folder's content is the newest committed version,
    so writing again replaces it instead of adding to it.
    """
    keyed = tweets.withColumn("year_month", epochs.utc_month(F.col("Date")))
    folder.replace(PARTITIONED_TWEETS, keyed, run, partition_by=("year_month",))
    schema = T.StructType([*tweets.schema.fields, T.StructField("year_month", T.StringType())])
    back = folder.read(PARTITIONED_TWEETS, schema)
    return back.groupBy("year_month").agg(F.count(F.lit(1)).alias("row_count"))


def run_tweets_monthly_folder_write(spark: SparkSession, root: str) -> DataFrame:
    folder = Warehouse(spark, scratch_path(spark, "tweet-folder"))
    return write_tweets_by_month(read_table(spark, root, TWEETS), folder, "write-1")


TWEETS_MONTHLY_FOLDER_WRITE_SQL = """
SELECT CASE WHEN Date >= 0 THEN strftime(DATE '1970-01-01' + CAST(floor(Date / 86400) AS INTEGER), '%Y-%m') END
         AS year_month, count(*) AS row_count
FROM tweets GROUP BY 1
"""
