"""The direction model against the closes it predicts, and place clusters on made-up curves."""

import datetime as dt
from itertools import groupby

from starloom.plans import models, reports
from starloom.sources.tables import ALL_MOBILITY_MEASURES, MOBILITY, STOCK_PRICES, TWEETS, read_table


def test_direction_model_predicts_each_later_day_once(spark, sf001):
    inputs = [read_table(spark, sf001, name) for name in (TWEETS, STOCK_PRICES, MOBILITY)]
    panel = sorted((r.CompanyID, r.Date, r.close_value) for r in reports.company_daily_panel(*inputs).collect())
    rose = {}
    for company, days in groupby(panel, key=lambda row: row[0]):
        days = list(days)
        rose |= {(company, today[1]): int(later[2] > today[2]) for today, later in zip(days, days[1:])
                 if today[1] >= models.DIRECTION_SPLIT}
    run = models.next_day_direction_model(*inputs)
    found = run.predictions.collect()
    assert len(found) == len(rose) > 0
    assert {(r.CompanyID, r.Date): r.rose for r in found} == rose
    assert all(0 <= r.p_rise <= 1 and r.predicted_rise == int(r.p_rise > 0.5) for r in found)
    assert abs(run.metrics["accuracy"] - sum(r.rose == r.predicted_rise for r in found) / len(found)) < 1e-9


def test_clusters_follow_curves_and_not_missing_measures(spark):
    retail, *others = ALL_MOBILITY_MEASURES
    schema = ("src_seq long, place_id string, date date, country_region string, sub_region_1 string, sub_region_2 string, "
              + ", ".join(f"{measure} long" for measure in (retail, *others)))
    rows = []
    for number in range(12):
        level = -60 if number % 2 else 10
        rest = -80 if number % 3 else None
        for week in range(40):
            rows.append((len(rows), f"p{number}", dt.date(2020, 2, 26) + dt.timedelta(days=7 * week), "Land", None, None,
                         level + number % 5, *[rest] * len(others)))
    found = {r.place_id: r.cluster for r in models.mobility_place_clusters(spark.createDataFrame(rows, schema), k=2).collect()}
    assert len(found) == 12
    falling = {found[f"p{number}"] for number in range(1, 12, 2)}
    steady = {found[f"p{number}"] for number in range(0, 12, 2)}
    assert len(falling) == len(steady) == 1 and falling != steady


def test_tones_are_those_of_the_fitted_model(spark):
    # Made-up tweets; some have no term at all.
    words = {"Positive": "gain up rally", "Negative": "loss down crash", "Neutral": "flat day report"}
    rows = [(number, f"{words[tone].split()[number % 3]} w{number % 11} w{number % 7}" if number % 10 else "", tone)
            for number in range(200) for tone in [sorted(words)[number * 7 % 3]]]
    tweets = spark.createDataFrame(rows, "ID long, Text string, Tone string")
    model = models.tone_pipeline().fit(tweets)
    assert type(model.stages[-1].coefficientMatrix).__name__ == "SparseMatrix"
    expected = {r.ID: r.prediction for r in model.transform(tweets).collect()}
    scored = models.predict_labels(model, tweets)
    assert {r.ID: r.prediction for r in scored.select("ID", "prediction").collect()} == expected
    assert len(set(expected.values())) == 3
