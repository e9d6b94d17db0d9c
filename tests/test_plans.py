"""Physical plan shape: pushed filters, pruned columns, no Python in hot paths, no products."""

from starloom.plans import mentions, mobility, prices, reports, warehouse


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_region_scan_pushes_filters_and_prunes(spark, sf001):
    text = plan_text(mobility.run_mobility_region_scan(spark, sf001))
    assert "PushedFilters: [IsNotNull(country_region)" in text or "EqualTo(country_region,United States)" in text
    assert "parks_percent_change_from_baseline" not in text.split("ReadSchema")[1]


def test_epoch_range_reaches_the_scan(spark, sf001):
    text = plan_text(mentions.run_monthly_ticker_mentions(spark, sf001))
    assert "GreaterThanOrEqual(Date,1577836800)" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_literal_fact_has_no_product(spark, sf001):
    text = plan_text(warehouse.run_fact_literal_load(spark, sf001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_reports_stay_in_the_jvm(spark, sf001):
    for df in (prices.run_top_monthly_volume(spark, sf001), reports.run_company_daily_panel(spark, sf001),
               mobility.run_mobility_trend_cleaning(spark, sf001)):
        text = plan_text(df)
        assert "EvalPython" not in text


def test_top_k_is_taken_per_task(spark, sf001):
    text = plan_text(prices.run_top_monthly_volume(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_calendar_gaps_use_equi_joins(spark, sf001):
    for df in (prices.run_missing_trading_days(spark, sf001), mobility.run_mobility_missing_days(spark, sf001)):
        text = plan_text(df)
        assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_mention_report_reads_only_its_columns(spark, sf001):
    text = plan_text(mentions.run_company_mentions_daily(spark, sf001))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert schema.startswith("struct<Date:bigint,Text:string>")
