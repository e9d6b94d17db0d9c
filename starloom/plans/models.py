"""Learned models: tweet tone from text, next-day price direction, place clusters.

All three are Spark ML pipelines: feature extraction, fitting and scoring run
distributed over the DataFrames; only model coefficients reach the driver.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import (HashingTF, IDF, IndexToString, NGram, RegexTokenizer, SQLTransformer,
                                StandardScaler, StringIndexer, VectorAssembler)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.latest import latest_per_key
from starloom.plans.mentions import tweet_dedup
from starloom.plans.mobility import mobility_latest_revision
from starloom.plans.reports import company_daily_panel
from starloom.session import materialize, scratch_path
from starloom.sources.tables import ALL_MOBILITY_MEASURES, MOBILITY, STOCK_PRICES, TWEETS, read_table


class ModelRun:
    """A fitted pipeline, its held-out predictions and the evaluation figures."""

    def __init__(self, model: PipelineModel, predictions: DataFrame, metrics: dict, path: str | None):
        self.model = model
        self.predictions = predictions
        self.metrics = metrics
        self.path = path


def _save(model: PipelineModel, metrics: dict, path: str, spark: SparkSession) -> None:
    """Write the model to ``path`` and its figures, one row, to ``<path>-metrics``."""
    model.write().save(path)
    columns = ", ".join(f"{name} {'long' if isinstance(value, int) else 'double'}" for name, value in metrics.items())
    spark.createDataFrame([tuple(metrics.values())], columns).write.parquet(f"{path}-metrics")


# --- Tone from text -------------------------------------------------------------------------

def tone_pipeline(seed: int = 42) -> Pipeline:
    """Words and word pairs of the text, TF-IDF weighted, into a multinomial logistic regression."""
    return Pipeline(stages=[
        StringIndexer(inputCol="Tone", outputCol="label", handleInvalid="skip"),
        RegexTokenizer(inputCol="Text", outputCol="words", pattern=r"[^\p{L}\p{N}$#']+", toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=1 << 18),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(maxIter=100, regParam=0.001, elasticNetParam=0.0, family="multinomial"),
    ])


def predict_labels(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the ``prediction`` of a pipeline that ends in a multinomial logistic regression on sparse features.

    The fitted coefficients are mostly zeros, so the model keeps them as a
    sparse matrix, and its own ``transform`` goes through all of that matrix for
    every row.  Here a row only looks up the coefficients of its own terms.
    """
    regression = model.stages[-1]
    coefficients, intercepts = regression.coefficientMatrix.toArray(), regression.interceptVector.toArray()

    @F.pandas_udf("double")
    def prediction(indices: pd.Series, values: pd.Series) -> pd.Series:
        if not len(indices):
            return pd.Series(dtype="float64")
        row = np.repeat(np.arange(len(indices)), indices.map(len))
        weights = coefficients[:, np.concatenate(indices.to_list()).astype(int)] * np.concatenate(values.to_list())
        margins = [np.bincount(row, own, len(indices)) + intercept for own, intercept in zip(weights, intercepts)]
        return pd.Series(np.argmax(margins, axis=0).astype("float64"))

    features = PipelineModel(model.stages[:-1]).transform(rows).withColumn("terms_used", F.unwrap_udt("features"))
    return features.withColumn("prediction", prediction("terms_used.indices", "terms_used.values")).drop("terms_used")


def tone_classifier(tweets: DataFrame, seed: int = 42, model_path: str | None = None) -> ModelRun:
    """Learn tone from text on tweets whose ID is not a multiple of 5; predict the others."""
    rows = tweet_dedup(tweets, ["ID", "Text", "Tone"]).where(F.col("Tone").isNotNull() & F.col("Text").isNotNull())
    rows = materialize(rows, "tone-rows")  # every fitting stage reads them again
    test_rows = F.col("ID") % 5 == 0
    train, test = rows.where(~test_rows), rows.where(test_rows)
    model = tone_pipeline(seed).fit(train)
    labels = model.stages[0].labels
    scored = predict_labels(model, test)
    to_tone = IndexToString(inputCol="prediction", outputCol="predicted_tone", labels=labels)
    predictions = materialize(to_tone.transform(scored).select("ID", "predicted_tone", "Tone"), "tone-predictions")
    stats = predictions.agg(F.avg((F.col("predicted_tone") == F.col("Tone")).cast("double")).alias("accuracy"),
                            F.count(F.lit(1)).alias("n")).first()
    majority = train.groupBy("Tone").count().orderBy(F.desc("count")).first()
    total = train.count()
    metrics = {"accuracy": stats["accuracy"], "test_rows": stats["n"],
               "majority_share": (majority["count"] / total) if total else None}
    if model_path:
        _save(model, metrics, model_path, tweets.sparkSession)
    return ModelRun(model, predictions.select("ID", "predicted_tone"), metrics, model_path)


def run_tone_classifier(spark: SparkSession, root: str) -> DataFrame:
    run = tone_classifier(read_table(spark, root, TWEETS), model_path=scratch_path(spark, "tone-model"))
    return run.predictions


# --- Next-day direction -----------------------------------------------------------------------

DIRECTION_SPLIT = dt.date(2020, 9, 1)


def direction_features(panel: DataFrame) -> DataFrame:
    """Per company and trading day: the day's activity and whether the next close is higher."""
    w = Window.partitionBy("CompanyID").orderBy("Date")
    nxt = F.lead("close_value").over(w)
    mentions = F.col("mentions").cast("double")
    return (panel.withColumn("next_close", nxt)
            .where(F.col("next_close").isNotNull())
            .select("Date", "CompanyID",
                    (F.col("next_close") > F.col("close_value")).cast("double").alias("label"),
                    F.log1p(mentions).alias("log_mentions"),
                    F.when(mentions > 0, F.col("positive") / mentions).otherwise(0.0).alias("positive_share"),
                    F.when(mentions > 0, F.col("negative") / mentions).otherwise(0.0).alias("negative_share"),
                    F.coalesce(F.col("retail").cast("double"), F.lit(0.0)).alias("retail"),
                    F.col("retail").isNull().cast("double").alias("retail_missing"),
                    F.coalesce(F.col("daily_return"), F.lit(0.0)).alias("daily_return")))


def next_day_direction_model(tweets: DataFrame, prices: DataFrame, mobility: DataFrame,
                             split: dt.date = DIRECTION_SPLIT, model_path: str | None = None) -> ModelRun:
    """Logistic model of next-day close direction, trained before ``split`` and tested after it."""
    data = materialize(direction_features(company_daily_panel(tweets, prices, mobility)), "direction-features")
    inputs = ["log_mentions", "positive_share", "negative_share", "retail", "retail_missing", "daily_return"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(maxIter=50, regParam=0.01),
    ])
    train, test = data.where(F.col("Date") < F.lit(split)), data.where(F.col("Date") >= F.lit(split))
    model = pipeline.fit(train)
    scored = model.transform(test)
    predictions = scored.select("Date", "CompanyID", F.col("label").cast("int").alias("rose"),
                                F.col("prediction").cast("int").alias("predicted_rise"),
                                vector_to_array("probability")[1].alias("p_rise"))
    acc = predictions.agg(F.avg((F.col("rose") == F.col("predicted_rise")).cast("double"))).first()[0]
    if model_path:
        _save(model, {"accuracy": acc}, model_path, tweets.sparkSession)
    return ModelRun(model, predictions, {"accuracy": acc}, model_path)


def run_next_day_direction_model(spark: SparkSession, root: str) -> DataFrame:
    run = next_day_direction_model(read_table(spark, root, TWEETS), read_table(spark, root, STOCK_PRICES),
                                   read_table(spark, root, MOBILITY), model_path=scratch_path(spark, "direction-model"))
    return run.predictions


# --- Place clusters ------------------------------------------------------------------------------

CLUSTER_SPAN = (dt.date(2020, 3, 1), dt.date(2020, 10, 31))
CLUSTER_MEASURES = ALL_MOBILITY_MEASURES


def place_curves(mobility: DataFrame, span=CLUSTER_SPAN) -> tuple[DataFrame, list[str]]:
    """One row per place: weekly mean of each measure over ``span`` as columns.

    Where a place has no value, the mean of all places stands in, so that
    missing data neither draws places together nor sets them apart.  The
    means are one row, with a value for each week and measure.
    """
    first, last = span
    weeks = []
    d = first - dt.timedelta(days=first.weekday())
    while d <= last:
        weeks.append(d)
        d += dt.timedelta(days=7)
    rows = (mobility_latest_revision(mobility)
            .where(F.col("date").between(F.lit(first), F.lit(last)))
            .withColumn("week", F.date_trunc("week", "date").cast("date")))
    weekly = rows.groupBy("place_id", "week").agg(*[F.avg(m).alias(m) for m in CLUSTER_MEASURES])
    wide = weekly.groupBy("place_id").pivot("week", weeks).agg(*[F.first(m).alias(m) for m in CLUSTER_MEASURES])
    names = [f"f{i}" for i in range(len(wide.columns) - 1)]
    wide = materialize(wide.toDF("place_id", *names), "place-curves")
    means = wide.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in names]).first().asDict()
    return wide.fillna(means), names


def mobility_place_clusters(mobility: DataFrame, k: int = 6, seed: int = 42) -> DataFrame:
    """K-means clusters of places by the shape of their mobility curves.

    Curves are standardised per feature so that clusters follow the shape and
    level of change, not the measure with the widest range.
    """
    curves, cols = place_curves(mobility)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipeline.fit(curves)
    places = latest_per_key(mobility, ["place_id"], "src_seq", ["country_region", "sub_region_1", "sub_region_2"])
    return model.transform(curves).select("place_id", "cluster").join(places, "place_id", "left")


def run_mobility_place_clusters(spark: SparkSession, root: str) -> DataFrame:
    return mobility_place_clusters(read_table(spark, root, MOBILITY))
