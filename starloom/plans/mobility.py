"""Regional mobility: region slices, missing-value profiles, imputation and smoothing.

The report has one row per place and day with six percent-change measures.
Rows can be repeated, revised later (a greater ``src_seq``) or missing, and
a state-level filter also matches the state's county rows.  Per-place
windows are bounded by the days of one place; the whole-slice forward fill
uses the bucketed global fill so no task holds the entire slice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.fill import fill_constant, fill_forward_global, fill_forward_within
from starloom.operators.latest import last_non_null_per_key, latest_per_key
from starloom.session import materialize, scratch_path
from starloom.sources.tables import ALL_MOBILITY_MEASURES, MOBILITY, MOBILITY_MEASURES, RETAIL, read_table
from starloom.sources.warehouse import Warehouse

DEFAULT_COUNTRY = "United States"
DEFAULT_REGION = "Georgia"
DEFAULT_FIRST = dt.date(2020, 3, 1)
DEFAULT_LAST = dt.date(2020, 4, 30)

SHORT_NAMES = tuple(short for short, _ in MOBILITY_MEASURES)
# Measures carried forward and measures zero-filled by the cleaning job.
FORWARD_FILLED = ("retail_recreation", "grocery_pharmacy", "workplaces")
ZERO_FILLED = ("transit_stations", "residential")

# Chart titles of the five categories, in chart order: (category, title).
CATEGORY_TITLES: tuple[tuple[str, str], ...] = (
    ("retail_recreation", "Retail & Recreation"),
    ("grocery_pharmacy", "Grocery & Pharmacy"),
    ("workplaces", "Workplaces"),
    ("transit_stations", "Transit Stations"),
    ("residential", "Residential"),
)


def _mobility(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, MOBILITY)


# --- Region slice ------------------------------------------------------------------------

def mobility_region_scan(mobility: DataFrame, country: str = DEFAULT_COUNTRY, region: str = DEFAULT_REGION,
                         first: dt.date = DEFAULT_FIRST, last: dt.date = DEFAULT_LAST) -> DataFrame:
    """Rows of one country and first-level region in a date range, measures under short names.

    Comparisons are exact (case and white space matter); county rows of the
    region are included; nothing is filled.  The filters reach the Parquet
    scan as pushed predicates.
    """
    return (mobility.where((F.col("country_region") == country) & (F.col("sub_region_1") == region)
                           & F.col("date").between(F.lit(first), F.lit(last)))
            .select("src_seq", "date", *[F.col(src).alias(short) for short, src in MOBILITY_MEASURES]))


def run_mobility_region_scan(spark: SparkSession, root: str) -> DataFrame:
    return mobility_region_scan(_mobility(spark, root))


SQL_REGION_SCAN = """
SELECT src_seq, date,
       retail_and_recreation_percent_change_from_baseline AS retail_recreation,
       grocery_and_pharmacy_percent_change_from_baseline AS grocery_pharmacy,
       workplaces_percent_change_from_baseline AS workplaces,
       transit_stations_percent_change_from_baseline AS transit_stations,
       residential_percent_change_from_baseline AS residential
FROM mobility_report
WHERE country_region = 'United States' AND sub_region_1 = 'Georgia'
  AND date BETWEEN DATE '2020-03-01' AND DATE '2020-04-30'
"""

MOBILITY_REGION_SCAN_SQL = SQL_REGION_SCAN


def null_profile(df: DataFrame, cols) -> DataFrame:
    """Percent of rows (0-100) where each column is null; null when there are no rows.

    One aggregation pass, then an unpivot into (column_name, pct_missing).
    """
    n = F.count(F.lit(1))
    aggs = [F.when(n > 0, F.lit(100.0) * F.sum(F.col(c).isNull().cast("long")) / n).alias(c) for c in cols]
    wide = df.agg(*aggs)
    return wide.unpivot([], list(cols), "column_name", "pct_missing")


def mobility_null_profile(mobility: DataFrame) -> DataFrame:
    """Missing-value percentages of the default region slice, date included."""
    return null_profile(mobility_region_scan(mobility), ["date", *SHORT_NAMES])


def run_mobility_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return mobility_null_profile(_mobility(spark, root))


MOBILITY_NULL_PROFILE_SQL = f"""
WITH s AS ({SQL_REGION_SCAN}), n AS (SELECT count(*) AS n FROM s)
SELECT column_name, CASE WHEN n > 0 THEN CAST(100 AS DOUBLE) * nulls / n END AS pct_missing FROM (
  SELECT 'date' AS column_name, count(*) FILTER (WHERE date IS NULL) AS nulls FROM s
  UNION ALL SELECT 'retail_recreation', count(*) FILTER (WHERE retail_recreation IS NULL) FROM s
  UNION ALL SELECT 'grocery_pharmacy', count(*) FILTER (WHERE grocery_pharmacy IS NULL) FROM s
  UNION ALL SELECT 'workplaces', count(*) FILTER (WHERE workplaces IS NULL) FROM s
  UNION ALL SELECT 'transit_stations', count(*) FILTER (WHERE transit_stations IS NULL) FROM s
  UNION ALL SELECT 'residential', count(*) FILTER (WHERE residential IS NULL) FROM s) c, n
"""


# --- Cleaning ---------------------------------------------------------------------------------

class CleanedMobility:
    """Outputs of the cleaning job: the profile, the cleaned rows and the chart series."""

    def __init__(self, profile: DataFrame, cleaned: DataFrame):
        self.profile = profile
        self.cleaned = cleaned

    @property
    def series(self) -> DataFrame:
        return mobility_series(self.cleaned)


def clean_mobility_trends(mobility: DataFrame, country: str = DEFAULT_COUNTRY, region: str = DEFAULT_REGION,
                          first: dt.date = DEFAULT_FIRST, last: dt.date = DEFAULT_LAST) -> CleanedMobility:
    """Profile the slice, forward-fill three measures over the whole slice and zero-fill two.

    The fill order is (date, src_seq) with no grouping, so values carry across
    places as in a single ordered table; leading nulls stay null.
    """
    # Written once: the profile and both steps of the fill read the slice, not the whole table.
    scan = materialize(mobility_region_scan(mobility, country, region, first, last), "region-slice")
    profile = null_profile(scan, ["date", *SHORT_NAMES])
    filled = fill_forward_global(scan, FORWARD_FILLED, bucket="date", tiebreak="src_seq")
    cleaned = fill_constant(filled, ZERO_FILLED, 0).select("src_seq", "date", *SHORT_NAMES)
    return CleanedMobility(profile, cleaned.orderBy("date", "src_seq"))


def store_cleaned_mobility(result: CleanedMobility, store: Warehouse, run: str) -> DataFrame:
    """Write the tables ``profile``, ``cleaned`` and ``series`` of a cleaning job and return the cleaned rows."""
    store.replace("profile", result.profile, run)
    store.replace("cleaned", result.cleaned, run)
    cleaned = store.read("cleaned")
    store.replace("series", mobility_series(cleaned), run)
    return cleaned.orderBy("date", "src_seq")


def run_mobility_trend_cleaning(spark: SparkSession, root: str) -> DataFrame:
    store = Warehouse(spark, scratch_path(spark, "mobility-cleaning"))
    return store_cleaned_mobility(clean_mobility_trends(_mobility(spark, root)), store, "clean")


def _sql_fill(col: str) -> str:
    return (f"last_value({col} IGNORE NULLS) OVER (ORDER BY date, src_seq "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {col}")


MOBILITY_TREND_CLEANING_SQL = f"""
SELECT src_seq, date, {_sql_fill('retail_recreation')}, {_sql_fill('grocery_pharmacy')},
       {_sql_fill('workplaces')}, coalesce(transit_stations, 0) AS transit_stations,
       coalesce(residential, 0) AS residential
FROM ({SQL_REGION_SCAN}) s
"""


def mobility_series(cleaned: DataFrame) -> DataFrame:
    """One titled (date, value) row per input row and category -- the chart data."""
    titles = F.create_map(*[F.lit(x) for pair in CATEGORY_TITLES for x in pair])
    long = cleaned.unpivot(["src_seq", "date"], list(SHORT_NAMES), "category", "value")
    return long.select("src_seq", "date", "category", F.try_element_at(titles, F.col("category")).alias("title"), "value")


def run_mobility_series_long(spark: SparkSession, root: str) -> DataFrame:
    return mobility_series(clean_mobility_trends(_mobility(spark, root)).cleaned)


MOBILITY_SERIES_LONG_SQL = f"""
WITH c AS ({MOBILITY_TREND_CLEANING_SQL})
SELECT src_seq, date, 'retail_recreation' AS category, 'Retail & Recreation' AS title, retail_recreation AS value FROM c
UNION ALL SELECT src_seq, date, 'grocery_pharmacy', 'Grocery & Pharmacy', grocery_pharmacy FROM c
UNION ALL SELECT src_seq, date, 'workplaces', 'Workplaces', workplaces FROM c
UNION ALL SELECT src_seq, date, 'transit_stations', 'Transit Stations', transit_stations FROM c
UNION ALL SELECT src_seq, date, 'residential', 'Residential', residential FROM c
"""


def impute_by_null_rate(df: DataFrame, cols, bucket: str, tiebreak: str, threshold: float = 50.0) -> DataFrame:
    """Zero-fill columns more than ``threshold`` percent missing; forward-fill the rest.

    The decision needs one number per column, so the profile (a single
    aggregated row) is read on the driver; the fills run distributed.
    """
    profile = null_profile(df, cols).collect()
    pct = {r["column_name"]: r["pct_missing"] for r in profile}
    zero = [c for c in cols if pct.get(c) is not None and pct[c] > threshold]
    forward = [c for c in cols if c not in zero]
    out = fill_forward_global(df, forward, bucket, tiebreak) if forward else df
    return fill_constant(out, zero, 0)


def mobility_impute_by_null_rate(mobility: DataFrame) -> DataFrame:
    """The default region slice imputed by each measure's own missing rate."""
    scan = mobility_region_scan(mobility)
    return impute_by_null_rate(scan, list(SHORT_NAMES), "date", "src_seq").select("src_seq", "date", *SHORT_NAMES)


def run_mobility_impute_by_null_rate(spark: SparkSession, root: str) -> DataFrame:
    return mobility_impute_by_null_rate(_mobility(spark, root))


def _sql_impute(col: str) -> str:
    return (f"CASE WHEN p.{col} > 50 THEN coalesce(s.{col}, 0) ELSE last_value(s.{col} IGNORE NULLS) OVER "
            f"(ORDER BY s.date, s.src_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS {col}")


MOBILITY_IMPUTE_BY_NULL_RATE_SQL = f"""
WITH s AS ({SQL_REGION_SCAN}),
p AS (SELECT {', '.join(f'100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS {c}' for c in SHORT_NAMES)} FROM s)
SELECT s.src_seq, s.date, {', '.join(_sql_impute(c) for c in SHORT_NAMES)}
FROM s, p
"""


# --- Revisions, per-place fills and smoothing -----------------------------------------------

LATEST_COLUMNS = ("place_id", "date", "src_seq", "country_region", "sub_region_1", "sub_region_2",
                  *ALL_MOBILITY_MEASURES)


def mobility_latest_revision(mobility: DataFrame) -> DataFrame:
    """One row per (place, date): every column from the latest loaded revision."""
    return latest_per_key(mobility, ["place_id", "date"], "src_seq", LATEST_COLUMNS).select(*LATEST_COLUMNS)


def run_mobility_latest_revision(spark: SparkSession, root: str) -> DataFrame:
    return mobility_latest_revision(_mobility(spark, root))


SQL_LATEST_REVISION = f"""
SELECT {', '.join(LATEST_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY place_id, date ORDER BY src_seq DESC) AS rn FROM mobility_report) t
WHERE rn = 1
"""

MOBILITY_LATEST_REVISION_SQL = SQL_LATEST_REVISION


def mobility_georgia_daily(mobility: DataFrame, country: str = DEFAULT_COUNTRY,
                           region: str = DEFAULT_REGION) -> DataFrame:
    """One mobility value per date: the last loaded non-null retail value of the region."""
    rows = mobility.where((F.col("country_region") == country) & (F.col("sub_region_1") == region))
    return last_non_null_per_key(rows, ["date"], RETAIL, "src_seq", "retail").select("date", "retail", "src_seq")


def run_mobility_georgia_daily(spark: SparkSession, root: str) -> DataFrame:
    return mobility_georgia_daily(_mobility(spark, root))


SQL_GEORGIA_DAILY = f"""
SELECT date, arg_max({RETAIL}, src_seq) AS retail, max(src_seq) AS src_seq
FROM mobility_report
WHERE country_region = 'United States' AND sub_region_1 = 'Georgia' AND {RETAIL} IS NOT NULL
GROUP BY date
"""

MOBILITY_GEORGIA_DAILY_SQL = SQL_GEORGIA_DAILY


def mobility_fill_by_place(mobility: DataFrame) -> DataFrame:
    """Every measure forward-filled within its place over (date, src_seq)."""
    cols = ["src_seq", "place_id", "date", *ALL_MOBILITY_MEASURES]
    return fill_forward_within(mobility.select(*cols), ALL_MOBILITY_MEASURES, ["place_id"], ["date", "src_seq"])


def run_mobility_fill_by_place(spark: SparkSession, root: str) -> DataFrame:
    return mobility_fill_by_place(_mobility(spark, root))


MOBILITY_FILL_BY_PLACE_SQL = "SELECT src_seq, place_id, date, " + ", ".join(
    f"last_value({c} IGNORE NULLS) OVER (PARTITION BY place_id ORDER BY date, src_seq "
    f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {c}" for c in ALL_MOBILITY_MEASURES) + " FROM mobility_report"


ROLLING_MEASURES = (("retail_avg", MOBILITY_MEASURES[0][1]), ("grocery_avg", MOBILITY_MEASURES[1][1]),
                    ("workplaces_avg", MOBILITY_MEASURES[2][1]), ("residential_avg", MOBILITY_MEASURES[4][1]))


def mobility_rolling_7d(mobility: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mean of four measures per place (missing days are absent)."""
    latest = mobility_latest_revision(mobility).withColumn("_d", F.unix_date("date"))
    w = Window.partitionBy("place_id").orderBy("_d").rangeBetween(-(days - 1), 0)
    return latest.select("place_id", "date", F.count(F.lit(1)).over(w).cast("int").alias("n_days"),
                         *[F.avg(src).over(w).alias(name) for name, src in ROLLING_MEASURES])


def run_mobility_rolling_7d(spark: SparkSession, root: str) -> DataFrame:
    return mobility_rolling_7d(_mobility(spark, root))


MOBILITY_ROLLING_7D_SQL = f"""
SELECT place_id, date, CAST(count(*) OVER w AS INTEGER) AS n_days,
       {', '.join(f'avg({src}) OVER w AS {name}' for name, src in ROLLING_MEASURES)}
FROM ({SQL_LATEST_REVISION}) l
WINDOW w AS (PARTITION BY place_id ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""


WEEKLY_MEASURES = (("retail_avg", MOBILITY_MEASURES[0][1]), ("grocery_avg", MOBILITY_MEASURES[1][1]),
                   ("parks_avg", "parks_percent_change_from_baseline"),
                   ("transit_avg", MOBILITY_MEASURES[3][1]), ("workplaces_avg", MOBILITY_MEASURES[2][1]),
                   ("residential_avg", MOBILITY_MEASURES[4][1]))


def _us_counties(latest: DataFrame) -> DataFrame:
    return latest.where((F.col("country_region") == DEFAULT_COUNTRY) & F.col("sub_region_2").isNotNull())


def mobility_weekly_by_state(mobility: DataFrame) -> DataFrame:
    """Mean US county mobility per state and ISO week (weeks start on Monday)."""
    counties = _us_counties(mobility_latest_revision(mobility))
    return (counties.groupBy("sub_region_1", F.date_trunc("week", "date").cast("date").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("rows"), *[F.avg(src).alias(name) for name, src in WEEKLY_MEASURES]))


def run_mobility_weekly_by_state(spark: SparkSession, root: str) -> DataFrame:
    return mobility_weekly_by_state(_mobility(spark, root))


MOBILITY_WEEKLY_BY_STATE_SQL = f"""
SELECT sub_region_1, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS rows,
       {', '.join(f'avg({src}) AS {name}' for name, src in WEEKLY_MEASURES)}
FROM ({SQL_LATEST_REVISION}) l
WHERE country_region = 'United States' AND sub_region_2 IS NOT NULL
GROUP BY 1, 2
"""


def approx_mobility_median_by_state(mobility: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median county retail mobility per state and date (quantile sketch)."""
    counties = _us_counties(mobility_latest_revision(mobility)).where(F.col(RETAIL).isNotNull())
    return (counties.groupBy("sub_region_1", "date")
            .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(RETAIL, 0.5, accuracy).alias("median_retail")))


def run_approx_mobility_median_by_state(spark: SparkSession, root: str) -> DataFrame:
    return approx_mobility_median_by_state(_mobility(spark, root))


def mobility_missing_days(mobility: DataFrame) -> DataFrame:
    """Days absent from each place's series between its first and last date.

    Each place expands to its own calendar span -- bounded by the reporting
    period, not by the data volume -- and the reported days are removed with
    an anti-join on (place, date).
    """
    days = mobility.select("place_id", "date")
    spans = days.groupBy("place_id").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    inner = spans.where(F.datediff("last", "first") > 1)
    expected = inner.select("place_id", F.explode(F.sequence(F.date_add("first", 1), F.date_sub("last", 1)))
                            .alias("date"))
    return expected.join(days, ["place_id", "date"], "left_anti")


def run_mobility_missing_days(spark: SparkSession, root: str) -> DataFrame:
    return mobility_missing_days(_mobility(spark, root))


MOBILITY_MISSING_DAYS_SQL = """
WITH spans AS (SELECT place_id, min(date) AS first, max(date) AS last FROM mobility_report GROUP BY 1),
cal AS (SELECT place_id, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS date, first, last FROM spans)
SELECT place_id, date FROM cal WHERE date > first AND date < last
EXCEPT SELECT place_id, date FROM mobility_report
"""
