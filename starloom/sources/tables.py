"""Access to the raw input tables, one Parquet table per name under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TWEETS = "tweets"
STOCK_PRICES = "stock_prices"
MOBILITY = "mobility_report"
LANDING_LINES = "landing_lines"
WH_DIM_COMPANY = "wh_dim_company"
WH_DIM_DATE = "wh_dim_date"
WH_FACT = "wh_fact_performance"

# Short measure names of the mobility report, in report order: (short name, source column).
MOBILITY_MEASURES: tuple[tuple[str, str], ...] = (
    ("retail_recreation", "retail_and_recreation_percent_change_from_baseline"),
    ("grocery_pharmacy", "grocery_and_pharmacy_percent_change_from_baseline"),
    ("workplaces", "workplaces_percent_change_from_baseline"),
    ("transit_stations", "transit_stations_percent_change_from_baseline"),
    ("residential", "residential_percent_change_from_baseline"),
)
PARKS = "parks_percent_change_from_baseline"
RETAIL = MOBILITY_MEASURES[0][1]
ALL_MOBILITY_MEASURES: tuple[str, ...] = (
    MOBILITY_MEASURES[0][1],
    MOBILITY_MEASURES[1][1],
    PARKS,
    MOBILITY_MEASURES[3][1],
    MOBILITY_MEASURES[2][1],
    MOBILITY_MEASURES[4][1],
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root`` (lazy; pruned by Catalyst)."""
    return spark.read.parquet(table_path(root, name))
