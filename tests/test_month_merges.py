"""Upserts into stored tables that write only the months they touch."""

import datetime as dt
import os

import pytest

from starloom.operators.merge import DuplicateKeyError
from starloom.plans import warehouse
from starloom.sources.warehouse import Warehouse

KEYS = list(warehouse.FACT_KEYS)


def facts(spark, *rows):
    return spark.createDataFrame([(dt.date(2020, month, day), company, value, 1, None) for month, day, company, value in rows],
                                 warehouse.FACT_SCHEMA)


def stored(wh):
    return sorted((r.Date.month, r.Date.day, r.CompanyID, r.StockPerformance) for r in wh.read(warehouse.FACT).collect())


def files(folder):
    return {os.path.join(path, name): os.stat(os.path.join(path, name)).st_mtime_ns
            for path, _, names in os.walk(folder) for name in names}


def test_other_months_keep_their_files(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.replace(warehouse.FACT, facts(spark, (1, 1, 1, 1.0), (2, 1, 1, 2.0), (3, 1, 1, 3.0)), "first")
    assert warehouse.merge_facts(wh, facts(spark, (2, 1, 1, 20.0), (2, 2, 1, 21.0)), "second")
    assert stored(wh) == [(1, 1, 1, 1.0), (2, 1, 1, 20.0), (2, 2, 1, 21.0), (3, 1, 1, 3.0)]
    before, months = files(tmp_path), wh.months(warehouse.FACT)
    assert warehouse.merge_facts(wh, facts(spark, (3, 1, 2, 30.0), (4, 1, 1, 4.0)), "third")
    expected = [(1, 1, 1, 1.0), (2, 1, 1, 20.0), (2, 2, 1, 21.0), (3, 1, 1, 3.0), (3, 1, 2, 30.0), (4, 1, 1, 4.0)]
    assert stored(wh) == expected
    after = wh.months(warehouse.FACT)
    assert sorted(month for month in after if after[month] != months.get(month)) == ["2020-03", "2020-04"]
    assert before.items() <= files(tmp_path).items()
    assert wh.read(warehouse.FACT).columns == list(warehouse.FACT_COLUMNS)
    # The same run again is skipped, and a new one with the same rows changes nothing.
    assert not warehouse.merge_facts(wh, facts(spark, (3, 1, 2, 99.0)), "third")
    warehouse.merge_facts(wh, facts(spark, (3, 1, 2, 30.0)), "fourth")
    assert stored(wh) == expected


def test_empty_batches_and_tables(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.create_if_absent(warehouse.FACT, warehouse.FACT_SCHEMA)
    for run in ("first", "second"):
        warehouse.merge_facts(wh, facts(spark), run)
        assert stored(wh) == []
    warehouse.merge_facts(wh, facts(spark, (5, 1, 1, 5.0)), "third")
    warehouse.merge_facts(wh, facts(spark), "fourth")
    assert stored(wh) == [(5, 1, 1, 5.0)]


def test_rows_without_a_date_and_replacement(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    schema = "day date, key int, value string"
    wh.replace("t", spark.createDataFrame([(None, 1, "a"), (dt.date(2020, 1, 1), 1, "b")], schema), "first")
    for run, value in (("second", "c"), ("third", "d")):
        wh.merge("t", spark.createDataFrame([(None, 1, value)], schema), ["day", "key"], "day", run)
        assert {(r.day, r.value) for r in wh.read("t").collect()} == {(None, value), (dt.date(2020, 1, 1), "b")}
    wh.replace("t", spark.createDataFrame([(None, 2, "e")], schema), "fourth")
    assert [tuple(r) for r in wh.read("t").collect()] == [(None, 2, "e")]


def test_cut_off_merge_is_invisible(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.replace(warehouse.FACT, facts(spark, (1, 1, 1, 1.0)), "first")
    for run in ("second", "third"):
        warehouse.merge_facts(wh, facts(spark, (1, 1, 1, 2.0)), run)
        before = stored(wh)
        wh.merge(warehouse.FACT, facts(spark, (1, 1, 1, 9.0)), KEYS, "Date", f"cut-{run}")
        path = next(v[2] for v in wh._versions(warehouse.FACT) if v[1] == f"cut-{run}")
        os.remove(os.path.join(path.removeprefix("file:"), "_SUCCESS"))
        assert stored(wh) == before


def test_repeated_keys_in_a_batch_are_an_error(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.create_if_absent(warehouse.FACT, warehouse.FACT_SCHEMA)
    with pytest.raises(DuplicateKeyError):
        warehouse.merge_facts(wh, facts(spark, (1, 1, 1, 1.0), (1, 1, 1, 2.0)), "first")


def test_months_merged_into_older_warehouses_still_count(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.replace(warehouse.FACT, facts(spark, (1, 1, 1, 1.0), (2, 1, 1, 2.0)), "first")
    merged = facts(spark, (1, 1, 1, 1.0), (2, 1, 1, 20.0)).selectExpr("*", "date_format(Date, 'yyyy-MM') AS stored_month")
    merged.write.partitionBy("stored_month").parquet(f"{tmp_path}/{warehouse.FACT}/m=000002-second")
    assert not warehouse.merge_facts(wh, facts(spark, (2, 1, 1, 99.0)), "second")
    warehouse.merge_facts(wh, facts(spark, (1, 1, 1, 10.0)), "third")
    assert stored(wh) == [(1, 1, 1, 10.0), (2, 1, 1, 20.0)]
