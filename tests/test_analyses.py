"""Analyses on small made-up rows whose results are known."""

import datetime as dt

from starloom.plans import facts, warehouse
from starloom.sources.tables import MOBILITY, STOCK_PRICES, TWEETS, read_table

NAN = float("nan")


def day(number):
    return dt.date(2020, 3, number)


def test_reconciliation_after_a_load_finds_only_what_sources_lack(spark, sf001):
    inputs = [read_table(spark, sf001, name) for name in (TWEETS, STOCK_PRICES, MOBILITY)]
    stored = warehouse.star_schema_load(warehouse.seeded_warehouse(spark, sf001), *inputs).fact
    found = facts.reconcile_facts(stored, warehouse.fact_keyed_build(*inputs)).collect()
    assert {row.status for row in found} <= {"not_rebuilt"}


def test_reconciliation_tells_null_from_values(spark):
    stored = spark.createDataFrame([(day(1), 1, None, 2, 1.0), (day(2), 1, 1.0, None, None), (day(3), 1, 1.0, 1, 1.0)], warehouse.FACT_SCHEMA)
    rebuilt = spark.createDataFrame([(day(1), 1, 3.0, 2, 1.0), (day(2), 1, 1.0, None, None), (day(4), 1, 1.0, 1, 1.0)], warehouse.FACT_SCHEMA)
    found = {row.Date: row.status for row in facts.reconcile_facts(stored, rebuilt).collect()}
    assert found == {day(1): "changed", day(3): "not_rebuilt", day(4): "not_stored"}


def test_second_load_of_all_companies_changes_nothing(spark, sf001):
    wh = warehouse.seeded_warehouse(spark, sf001)
    inputs = [read_table(spark, sf001, name) for name in (TWEETS, STOCK_PRICES, MOBILITY)]
    states = []
    for _ in range(2):
        facts.load_all_companies(wh, *inputs)
        states.append([sorted(map(str, wh.read(name).collect())) for name in (warehouse.FACT, warehouse.DIM_DATE, warehouse.DIM_COMPANY)])
    assert states[0] == states[1]
    dates = {r.Date for r in wh.read(warehouse.DIM_DATE).collect()}
    assert {r.Date for r in facts.all_company_facts(wh.read(warehouse.DIM_COMPANY), *inputs).collect()} <= dates
