"""The literal fact build against the full per-day pairing it avoids forming."""

from sqlcheck import duck, normalise
from starloom.plans import warehouse
from starloom.plans.sqlparts import SQL_COMPANY, SQL_COMPANY_ID

RETAIL = "retail_and_recreation_percent_change_from_baseline"

# Every bar of a day with every per-second mention group and every regional mobility row of that
# date; per (day, company) the pair with the greatest (bar src_seq, second, mobility src_seq) wins.
FULL_PAIRING_SQL = f"""
WITH grp AS (
  SELECT {SQL_COMPANY_ID} AS CompanyID, sec, count(*) AS n FROM (
    SELECT Date AS sec, {SQL_COMPANY} AS Company FROM tweets WHERE Date >= 1583020800 AND Date < 1588291200) t
  WHERE Company <> 'Other' GROUP BY 1, 2),
g AS (SELECT *, DATE '1970-01-01' + CAST(floor(sec / 86400) AS INTEGER) AS Date FROM grp),
pairs AS (
  SELECT g.Date, g.CompanyID, s.close_value, g.n, m.{RETAIL} AS retail, s.src_seq AS ss, g.sec, m.src_seq AS ms
  FROM g JOIN stock_prices s ON s.day_date = g.Date
         JOIN mobility_report m ON m.date = g.Date AND m.country_region = 'United States' AND m.sub_region_1 = 'Georgia'
  WHERE s.close_value IS NOT NULL AND m.{RETAIL} IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY Date, CompanyID ORDER BY ss DESC, sec DESC, ms DESC) AS rn FROM pairs)
SELECT Date, CAST(CompanyID AS INTEGER), close_value, CAST(n AS INTEGER), CAST(retail AS DOUBLE) FROM ranked WHERE rn = 1
"""


def test_literal_fact_equals_full_pairing(spark, sf001):
    got = normalise([tuple(r) for r in warehouse.run_fact_literal_load(spark, sf001).collect()])
    want = normalise(duck(sf001).execute(FULL_PAIRING_SQL).fetchall())
    assert got == want and len(got) > 0
