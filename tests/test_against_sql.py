"""Each job against its DuckDB statement over the same tables."""

import os

import pytest

from sqlcheck import duck
from starloom.plans import ( prices, reports,
                            warehouse)


@pytest.fixture(scope="module")
def connections():
    cache = {}

    def get(root):
        if root not in cache:
            cache[root] = duck(root)
        return cache[root]
    return get


def test_ordered_reports_keep_their_order(spark, sf001):
    rows = reports.run_mobility_vs_stock(spark, sf001).collect()
    keys = [(r.MobilityTrend is None, -(r.MobilityTrend or 0), r.Date, r.CompanyID) for r in rows]
    assert keys == sorted(keys)
    top = prices.run_top_monthly_volume(spark, sf001).collect()
    totals = [r.total_volume for r in top if r.total_volume is not None]
    assert totals == sorted(totals, reverse=True)
