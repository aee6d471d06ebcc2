"""Whole jobs: bronze → silver → gold → model → predictions, impact report, validation.

Each job takes explicit input and output paths; the ``(spark, root)`` functions at the end
run a job on the raw tables of ``root`` and write under the session's shared output folder
(:func:`agroclimate.session.job_dir`), replacing that job's earlier output.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclimate.config import HISTORICAL, LAST_TRAINING_YEAR, SEED
from agroclimate.functions.numbers import strip_space
from agroclimate.operators import cleaning as cl
from agroclimate.operators import features as ft
from agroclimate.operators import impact as im
from agroclimate.operators import modeling as md
from agroclimate.operators import selection as sel
from agroclimate.operators.common import attach_scalars, stack
from agroclimate.session import scoped_dir
from agroclimate.sources import tables
from agroclimate.sources.sinks import export_delimited, write_table

log = logging.getLogger(__name__)


def out_dir(spark: SparkSession, job: str, root: str) -> str:
    return scoped_dir(spark, job, root)


# ---------------------------------------------------------------- bronze → silver


def bronze_to_silver_job(spark: SparkSession, raw_yields: DataFrame, climate: DataFrame, target: str) -> DataFrame:
    """Clean both raw inputs, write ``{target}/yield`` and ``{target}/climate`` (by scenario).

    Returns the row counts after each step, computed from the written tables. The climate feed is read once for each
    table: its departments and years, against which the yields are checked, are kept in ``{target}/coverage``.
    """
    silver_c = cl.climate_silver(climate)
    coverage = climate.filter(F.col("scenario") == HISTORICAL).select("scenario", "nom_dep", "year").distinct()
    coverage = spark.read.parquet(write_table(coverage, f"{target}/coverage"))
    recovered = cl.recover_yield(cl.coerce_yield_numbers(raw_yields))
    silver_y = cl.clean_yield_silver(cl.restrict_to_climate(recovered, coverage))
    y_path = write_table(silver_y, f"{target}/yield")
    c_path = write_table(silver_c, f"{target}/climate", partition_by=["scenario"])
    written_c = spark.read.parquet(c_path)
    cl.warn_metric_gaps(cl.scenario_metric_gaps(written_c))

    names = cl.historical_names(coverage).withColumnRenamed("nom_dep", "_name").withColumn("_known_dep", F.lit(True))
    years = cl.historical_years(coverage).withColumnRenamed("year", "_year").withColumn("_known_year", F.lit(True))
    flagged = recovered.join(names, strip_space(F.col("department")) == F.col("_name"), "left").join(
        years, F.col("year") == F.col("_year"), "left"
    )
    dep = F.coalesce(F.col("_known_dep"), F.lit(False))
    yr = F.coalesce(F.col("_known_year"), F.lit(False))
    steps = flagged.agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(F.col("recovered")).alias("recovered"),
        F.count_if(dep).alias("known_department"),
        F.count_if(dep & yr).alias("known_year"),
    )
    kept = spark.read.parquet(y_path).agg(F.count(F.lit(1)).alias("kept"))
    climate_rows = written_c.agg(F.count(F.lit(1)).alias("climate_rows"))
    gaps = cl.scenario_metric_gaps(written_c).agg(F.count(F.lit(1)).alias("gap_departments"))
    one = attach_scalars(attach_scalars(attach_scalars(steps, kept), climate_rows), gaps)
    names_order = ["read", "recovered", "known_department", "known_year", "kept", "climate_rows", "gap_departments"]
    return stack(one, [], [(n, [F.col(n).cast("bigint")]) for n in names_order], ["step", "rows"])


# ---------------------------------------------------------------- silver → gold


def silver_to_gold_job(
    spark: SparkSession, silver_dir: str, target: str, last_train_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Gold features, training, validation and future-scenario tables from the silver tables."""
    silver_y = spark.read.parquet(f"{silver_dir}/yield")
    silver_c = spark.read.parquet(f"{silver_dir}/climate")
    gold_path = write_table(ft.gold_features(silver_c), f"{target}/features", partition_by=["scenario"])
    gold = spark.read.parquet(gold_path)
    split = spark.read.parquet(write_table(ft.training_split(silver_y, gold, last_train_year), f"{target}/split"))
    write_table(split.filter(F.col("split") == "train").drop("split"), f"{target}/training")
    write_table(split.filter(F.col("split") == "validation").drop("split"), f"{target}/validation")
    write_table(ft.future_scenarios(gold), f"{target}/scenarios")
    return gold.select("scenario", "nom_dep", "year", *ft.GOLD_FEATURES)


# ---------------------------------------------------------------- training and scoring


def train_and_score_job(spark: SparkSession, gold_dir: str, target: str, seed: int = SEED) -> DataFrame:
    """Fit, evaluate, refit on both splits, score every future row, save model and exports."""
    train = spark.read.parquet(f"{gold_dir}/training")
    valid = spark.read.parquet(f"{gold_dir}/validation")
    future = spark.read.parquet(f"{gold_dir}/scenarios")
    both = train.unionByName(valid)
    labels = md.department_labels(both)
    first = md.fit_regressor(train, labels, seed=seed)
    scored_valid = md.predict(first, valid, ["nom_dep", "year", "yield"], "predicted")
    metrics = md.regression_metrics(scored_valid, "yield", "predicted")
    write_table(metrics, f"{target}/validation_metrics")
    first.write().overwrite().save(f"{target}/model_first")
    params = {"model_type": md.MODEL_TYPE, "seed": seed, "validation_threshold_year": LAST_TRAINING_YEAR}
    write_table(md.run_log(params, spark.read.parquet(f"{target}/validation_metrics"), spark), f"{target}/run_log")

    refit = md.fit_regressor(both, labels, seed=seed)
    refit.write().overwrite().save(f"{target}/model")
    known = both.select("nom_dep").distinct()
    scorable = future.join(known, "nom_dep", "left_semi")
    unseen = future.join(known, "nom_dep", "left_anti").agg(F.count(F.lit(1)).alias("n")).first()["n"]
    if unseen:
        log.warning("%d future rows belong to departments without training data and are not scored", unseen)
    preds = md.predict(PipelineModel.load(f"{target}/model"), scorable, ["scenario", "nom_dep", "year"], "predicted_yield")
    path = write_table(preds, f"{target}/predictions", partition_by=["scenario"])
    written = spark.read.parquet(path)
    export_delimited(written.select("nom_dep", "year", "predicted_yield", "scenario"), f"{target}/predictions_csv", ["scenario"])
    return written.select("scenario", "nom_dep", "year", "predicted_yield")


def train_record_job(spark: SparkSession, training_rows: DataFrame, target: str, seed: int = SEED) -> DataFrame:
    """Fit on the training split, save the model, and log parameters and validation metrics."""
    train = training_rows.filter(F.col("split") == "train")
    valid = training_rows.filter(F.col("split") == "validation")
    labels = md.department_labels(training_rows)
    model = md.fit_regressor(train, labels, seed=seed)
    model.write().overwrite().save(f"{target}/model")
    scored = md.predict(model, valid, ["nom_dep", "year", "yield"], "predicted")
    metrics = md.regression_metrics(scored, "yield", "predicted")
    counts = training_rows.agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "validation").alias("n_validation"),
    ).first()
    params = {
        "model_type": md.MODEL_TYPE,
        "seed": seed,
        "validation_threshold_year": LAST_TRAINING_YEAR,
        "n_train": counts["n_train"],
        "n_validation": counts["n_validation"],
    }
    path = write_table(md.run_log(params, metrics, spark), f"{target}/run_log")
    return spark.read.parquet(path)


# ---------------------------------------------------------------- notebook model


def model_table_job(spark: SparkSession, table: DataFrame, target: str) -> DataFrame:
    path = write_table(table, f"{target}/model_table")
    return spark.read.parquet(path)


def notebook_holdout_job(
    spark: SparkSession, table: DataFrame, target: str, splits: tuple[int, int] = (2012, 2016), seed: int = SEED, max_rounds: int = 5000
) -> DataFrame:
    """Impute and encode, pick rounds by early stopping, report hold-out error, refit, export."""
    first, second = splits
    train = table.filter(F.col("year") <= first)
    valid = table.filter((F.col("year") > first) & (F.col("year") <= second))
    test = table.filter(F.col("year") > second)
    _, best = md.select_rounds(train, valid, max_rounds, seed=seed)
    held = train.unionByName(valid).persist()
    fills = md.fitted_fills(held)
    model = md.notebook_pipeline(fills, best + 1, seed=seed).fit(md.in_few_parts(held))
    held.unpersist()
    model.write().overwrite().save(f"{target}/pipeline")
    preds = model.transform(test).select("nom_dep", "year", F.col("yield").alias("y_true"), F.col("prediction").alias("y_pred"))
    path = write_table(preds, f"{target}/holdout_predictions")
    written = spark.read.parquet(path)
    export_delimited(written, f"{target}/holdout_predictions_csv")
    write_table(md.regression_metrics(written, "y_true", "y_pred"), f"{target}/holdout_metrics")
    return written


# ---------------------------------------------------------------- impact report


def impact_report(silver_yields: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Every impact figure in one long table: (section, scenario, name, value)."""
    uplift = im.top_k_uplift(forecasts)
    fin = im.financial_impact(uplift, im.area_baselines(silver_yields))
    change = im.period_change(silver_yields, forecasts)
    land = im.land_use(change, silver_yields)
    carbon = im.carbon_cost(land)
    realloc = im.reallocation_gain(land)
    vuln = change.filter(F.col("pct_change").isNotNull()).agg(
        F.count(F.lit(1)).cast("double").alias("n_compared"),
        F.count_if(F.col("pct_change") < 0).cast("double").alias("n_declining"),
        F.avg("pct_change").alias("mean_pct_change"),
    )

    def rows(df: DataFrame, section: str, cols: list[str], scenario=None) -> DataFrame:
        scen = F.col("scenario") if scenario else F.lit(None).cast("string")
        base = df.withColumn("_scenario", scen)
        long = stack(base, ["_scenario"], [(c, [F.col(c).cast("double")]) for c in cols], ["name", "value"])
        return long.select(F.lit(section).alias("section"), F.col("_scenario").alias("scenario"), "name", "value")

    parts = [
        rows(fin, "financial", ["best_mean", "avg_mean", "impact"], scenario=True),
        rows(vuln, "yield_change", ["n_compared", "n_declining", "mean_pct_change"]),
        rows(carbon, "carbon", ["total_hist_area", "total_area_needed", "extra_land_ha", "extra_land_km2",
                               "area_increase_pct", "co2_t", "co2_mt"]),
        rows(realloc, "reallocation", ["without_area", "with_area", "freed_land", "hist_total", "land_saved",
                                      "co2_saved_t", "share_pct"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- validation


def validate_bronze_job(spark: SparkSession, raw_yields: DataFrame, climate: DataFrame, target: str) -> DataFrame:
    """Quarantine failing rows with a reason; clean only the valid rows into silver tables."""
    bad = cl.quarantine_yields(raw_yields).unionByName(cl.quarantine_climate(climate))
    path = write_table(bad, f"{target}/quarantine")
    bronze_to_silver_job(spark, cl.valid_yields(raw_yields), cl.valid_climate(climate), f"{target}/silver")
    return spark.read.parquet(path)


def orphan_check_job(spark: SparkSession, raw_yields: DataFrame, climate: DataFrame, target: str) -> DataFrame:
    """Write the silver tables, then list silver yield keys without historical silver climate."""
    bronze_to_silver_job(spark, raw_yields, climate, target)
    silver_y = spark.read.parquet(f"{target}/yield")
    silver_c = spark.read.parquet(f"{target}/climate").filter(F.col("scenario") == HISTORICAL)
    keys = silver_y.select("nom_dep", "year").distinct()
    return keys.join(silver_c.select("nom_dep", "year").distinct(), ["nom_dep", "year"], "left_anti")


# ---------------------------------------------------------------- (spark, root) entry points


def bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    return bronze_to_silver_job(spark, tables.yields(spark, root), tables.climate(spark, root), out_dir(spark, "bronze_to_silver", root))


def silver_to_gold(spark: SparkSession, root: str) -> DataFrame:
    base = out_dir(spark, "silver_to_gold", root)
    bronze_to_silver_job(spark, tables.yields(spark, root), tables.climate(spark, root), f"{base}/silver")
    return silver_to_gold_job(spark, f"{base}/silver", f"{base}/gold")


def train_and_score(spark: SparkSession, root: str) -> DataFrame:
    base = out_dir(spark, "train_and_score", root)
    bronze_to_silver_job(spark, tables.yields(spark, root), tables.climate(spark, root), f"{base}/silver")
    silver_to_gold_job(spark, f"{base}/silver", f"{base}/gold")
    return train_and_score_job(spark, f"{base}/gold", f"{base}/models")


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Validation errors of several kinds of yield model and of the department mean; the best model is kept."""
    from agroclimate.plans.features import training_split

    return sel.compare_models(training_split(spark, root), out_dir(spark, "compare_models", root))


def rolling_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Harvests of 2010 to 2014, each predicted from earlier years only."""
    from agroclimate.plans.features import training_split

    return sel.rolling_backtest(training_split(spark, root), out_dir(spark, "rolling_backtest", root))


def in_season_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Harvests predicted at the end of each month from March to July, to learn how early they are predictable."""
    from agroclimate.plans.cleaning import silver_climate_frame
    from agroclimate.plans.features import training_split

    weather = ft.season_weather(silver_climate_frame(spark, root))
    return sel.in_season_outlook(training_split(spark, root), weather, out_dir(spark, "in_season_outlook", root))


def forecast_bands(spark: SparkSession, root: str) -> DataFrame:
    """Future yield forecasts with bounds as wide as the errors on past harvests demand."""
    return sel.forecast_bands(train_and_score(spark, root), rolling_backtest(spark, root))


def train_record(spark: SparkSession, root: str) -> DataFrame:
    from agroclimate.plans.features import training_split

    return train_record_job(spark, training_split(spark, root), out_dir(spark, "model_run_log", root))


def model_table_build(spark: SparkSession, root: str) -> DataFrame:
    from agroclimate.plans.explore import model_table

    return model_table_job(spark, model_table(spark, root), out_dir(spark, "model_table_build", root))


def notebook_holdout_model(spark: SparkSession, root: str) -> DataFrame:
    from agroclimate.plans.explore import model_table

    target = out_dir(spark, "notebook_holdout_model", root)
    table = model_table_job(spark, model_table(spark, root), target)
    return notebook_holdout_job(spark, table, target)


def impact_report_query(spark: SparkSession, root: str) -> DataFrame:
    from agroclimate.plans.cleaning import silver_yield_frame

    return impact_report(silver_yield_frame(spark, root), tables.forecasts(spark, root))


def validate_bronze_inputs(spark: SparkSession, root: str) -> DataFrame:
    return validate_bronze_job(
        spark, tables.yields(spark, root), tables.climate(spark, root), out_dir(spark, "validate_bronze_inputs", root)
    )


def cleaning_orphan_check(spark: SparkSession, root: str) -> DataFrame:
    return orphan_check_job(
        spark, tables.yields(spark, root), tables.climate(spark, root), out_dir(spark, "cleaning_orphan_check", root)
    )
