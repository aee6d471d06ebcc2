"""Choosing and testing yield models: several kinds side by side, and refits on ever more years."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agroclimate.config import GOLD_FEATURES, GROWING_MONTHS, SEED
from agroclimate.operators import modeling as md
from agroclimate.operators.common import attach_scalars
from agroclimate.operators.features import season_measures
from agroclimate.operators.quantiles import covering_value
from agroclimate.sources.sinks import write_table

BASELINE = "department_mean"
METRICS = ("rmse", "mae", "r2", "mape", "residual_std")


def candidates(seed: int = SEED) -> dict[str, object]:
    """The kinds of model to compare, by name."""
    own = {"featuresCol": "features", "labelCol": "yield"}
    return {
        "linear_regression": LinearRegression(**own, regParam=0.1),
        "random_forest": RandomForestRegressor(**own, seed=seed, numTrees=50),
        "boosted_trees": GBTRegressor(**own, seed=seed, lossType="squared"),
    }


def candidate_pipeline(train: DataFrame, regressor: object, features: Iterable[str] = GOLD_FEATURES, width: int = 256) -> Pipeline:
    """Department and features → ``regressor``. Missing features get their mean over ``train``, or 0 if it has none.

    Departments are hashed to ``width`` columns, so that new ones can be predicted and no list of them is kept.
    """
    features = list(features)
    means = train.agg(*(F.avg(name).alias(name) for name in features)).first().asDict()
    fill = SQLTransformer(statement=md.fill_statement({name: mean or 0.0 for name, mean in means.items()}, features))
    hashed = FeatureHasher(inputCols=["nom_dep"], outputCol="_department", numFeatures=width)
    assembled = VectorAssembler(inputCols=[*features, "_department"], outputCol="features")
    return Pipeline(stages=[fill, hashed, assembled, regressor])


def compare_models(rows: DataFrame, target: str, seed: int = SEED) -> DataFrame:
    """Fit every candidate on the training rows and rank them by their error on the validation rows.

    ``rows`` come from the training split. Writes each candidate's predictions to ``{target}/predictions/<name>`` and the
    best model, the baseline apart, to ``{target}/best_model``.
    """
    spark = rows.sparkSession
    path = write_table(rows, f"{target}/rows", partition_by=["split"])
    train, valid = (spark.read.parquet(path).where(F.col("split") == name).drop("split") for name in ("train", "validation"))
    n_train = train.count()
    if not n_train:
        raise ValueError("there are no training rows to fit a model on")
    fitted = {name: candidate_pipeline(train, kind).fit(train) for name, kind in candidates(seed).items()}
    predicted = {name: md.predict(model, valid, ["nom_dep", "year", "yield"], "predicted") for name, model in fitted.items()}
    predicted[BASELINE] = md.department_mean_baseline(train, valid).select("nom_dep", "year", "yield", "predicted")
    scores = None
    for name, rows_of in predicted.items():
        written = spark.read.parquet(write_table(rows_of, f"{target}/predictions/{name}"))
        own = md.regression_metrics(written).withColumn("model", F.lit(name))
        scores = scores.unionByName(own) if scores else own
    ranked = scores.withColumn("rank", F.row_number().over(Window.orderBy(F.asc_nulls_last("rmse"), "model")))  # four rows
    result = ranked.select(
        "model", F.lit(n_train).cast("long").alias("n_train"), F.col("n").alias("n_validation"), *METRICS, F.col("rank").cast("int")
    )
    result = spark.read.parquet(write_table(result, f"{target}/comparison"))
    best = result.where(F.col("model") != BASELINE).orderBy("rank").first()["model"]
    fitted[best].write().overwrite().save(f"{target}/best_model")
    return result


def load_best(target: str) -> PipelineModel:
    """The model that :func:`compare_models` kept."""
    return PipelineModel.load(f"{target}/best_model")


def rolling_backtest(rows: DataFrame, target: str, years: Iterable[int] = range(2010, 2015), seed: int = SEED) -> DataFrame:
    """Predict each of ``years`` with a model fitted on all earlier years.

    Writes the predictions to ``{target}/predictions`` and the errors of each year to ``{target}/metrics``. A year without
    earlier rows, or without rows of its own, is left out. Departments new in a year are predicted as well.
    """
    spark = rows.sparkSession
    rows = spark.read.parquet(write_table(rows, f"{target}/rows"))
    labels = md.department_labels(rows)
    schema = "nom_dep string, year int, yield double, prediction double, n_train bigint"
    found = spark.createDataFrame([], schema)
    metrics = spark.createDataFrame([], "year int, n bigint, " + ", ".join(f"{name} double" for name in METRICS))
    for year in years:
        earlier, own = rows.where(F.col("year") < year), rows.where(F.col("year") == year)
        n_train = earlier.count()
        if not n_train or own.isEmpty():
            continue
        model = md.fit_regressor(earlier, labels, seed=seed)
        predicted = md.predict(model, own, ["nom_dep", "year", "yield"]).withColumn("n_train", F.lit(n_train).cast("long"))
        found = found.unionByName(predicted)
    found = spark.read.parquet(write_table(found, f"{target}/predictions"))
    for (year,) in found.select("year").distinct().orderBy("year").collect():  # at most ``years``
        own = md.regression_metrics(found.where(F.col("year") == year), "yield", "prediction")
        metrics = metrics.unionByName(own.withColumn("year", F.lit(year)))
    write_table(metrics, f"{target}/metrics")
    return found


def in_season_outlook(
    rows: DataFrame, weather: DataFrame, target: str, months: Iterable[int] = GROWING_MONTHS, kind: str = "linear_regression", seed: int = SEED
) -> DataFrame:
    """Predict the validation harvests at the end of each of ``months`` from the weather until then.

    ``rows`` come from the training split, ``weather`` from :func:`~agroclimate.operators.features.season_weather`. Weather
    that is missing counts as average. Writes the predictions to ``{target}/predictions`` and the errors of each month
    to ``{target}/metrics``.
    """
    spark = rows.sparkSession
    known = rows.select("nom_dep", "year", "yield", "split").join(weather, ["nom_dep", "year"], "left")
    # forests draw samples by row position, so the order of rows has to be the same in every run
    known = spark.read.parquet(write_table(known.orderBy("nom_dep", "year", "yield"), f"{target}/rows"))
    train, valid = (known.where(F.col("split") == name).drop("split") for name in ("train", "validation"))
    if train.isEmpty():
        raise ValueError("there are no training rows to fit a model on")
    found = spark.createDataFrame([], "cutoff_month int, nom_dep string, year int, yield double, prediction double")
    months = list(months)
    for month in months:
        model = candidate_pipeline(train, candidates(seed)[kind], season_measures(month)).fit(train)
        own = md.predict(model, valid, ["nom_dep", "year", "yield"])
        found = found.unionByName(own.withColumn("cutoff_month", F.lit(month)))
    found = spark.read.parquet(write_table(found, f"{target}/predictions"))
    metrics = spark.createDataFrame([], "cutoff_month int, n bigint, " + ", ".join(f"{name} double" for name in METRICS))
    for month in months:
        own = md.regression_metrics(found.where(F.col("cutoff_month") == month), "yield", "prediction")
        metrics = metrics.unionByName(own.withColumn("cutoff_month", F.lit(month)))
    write_table(metrics, f"{target}/metrics")
    return found


def forecast_bands(forecasts: DataFrame, past: DataFrame, share: float = 0.8) -> DataFrame:
    """``forecasts`` with a lower and an upper bound that ``share`` of the ``past`` predictions would have kept."""
    errors = past.select(F.abs(F.col("yield") - F.col("prediction")).alias("error"))
    margin = covering_value(errors, "error", share).withColumnRenamed("value", "margin")
    banded = attach_scalars(forecasts.select("scenario", "nom_dep", "year", "predicted_yield"), margin)
    return banded.withColumns({
        "lower": F.col("predicted_yield") - F.col("margin"), "upper": F.col("predicted_yield") + F.col("margin"),
    })
