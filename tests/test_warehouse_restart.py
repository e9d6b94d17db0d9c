"""The warehouse load stopped after any table write, or during one, resumes to the same end state."""

import os

import pytest

from starloom.plans import warehouse
from starloom.sources.tables import MOBILITY, STOCK_PRICES, TWEETS, read_table
from starloom.sources.warehouse import Warehouse

TABLES = (warehouse.DIM_DATE, warehouse.DIM_MOBILITY, warehouse.DIM_COMPANY, warehouse.FACT)


def _inputs(spark, root):
    return (read_table(spark, root, TWEETS), read_table(spark, root, STOCK_PRICES), read_table(spark, root, MOBILITY))


def _state(wh):
    return {name: sorted(tuple(r) for r in wh.read(name).collect()) for name in TABLES}


@pytest.fixture(scope="module")
def uninterrupted_state(spark, sf001):
    wh = warehouse.seeded_warehouse(spark, sf001)
    warehouse.star_schema_load(wh, *_inputs(spark, sf001), run="daily-load")
    first = _state(wh)
    # A second run with a new run id upserts the same rows: nothing changes.
    warehouse.star_schema_load(wh, *_inputs(spark, sf001), run="daily-load-again")
    assert _state(wh) == first
    return first


@pytest.mark.parametrize("stop_after", [1, 2, 3, 4])
def test_restart_after_each_write(spark, sf001, uninterrupted_state, stop_after):
    writes = []

    def stop(name):
        writes.append(name)
        if len(writes) >= stop_after:
            raise warehouse.LoadInterrupted(name)

    location = warehouse.seeded_warehouse(spark, sf001).root
    with pytest.raises(warehouse.LoadInterrupted):
        warehouse.star_schema_load(Warehouse(spark, location, stop), *_inputs(spark, sf001), run="daily-load")
    resumed = Warehouse(spark, location)
    warehouse.star_schema_load(resumed, *_inputs(spark, sf001), run="daily-load")
    assert _state(resumed) == uninterrupted_state


def test_write_cut_off_before_commit_is_invisible(spark, sf001, uninterrupted_state):
    location = warehouse.seeded_warehouse(spark, sf001).root
    wh = Warehouse(spark, location)
    before = sorted(tuple(r) for r in wh.read(warehouse.FACT).collect())
    # A version folder without the committer's marker, as a failed write leaves it.
    partial = f"{location}/{warehouse.FACT}/v=000099-daily-load"
    spark.createDataFrame([(None, None, None, None, None)], warehouse.FACT_SCHEMA.simpleString().replace(
        "not null", "")).limit(0).write.parquet(partial)
    os.remove(os.path.join(partial.replace("file:", ""), "_SUCCESS"))
    assert sorted(tuple(r) for r in wh.read(warehouse.FACT).collect()) == before
    warehouse.star_schema_load(wh, *_inputs(spark, sf001), run="daily-load")
    assert _state(wh) == uninterrupted_state
