"""Named key-reconciliation and name-alignment queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclimate.operators import reconcile as rc
from agroclimate.operators import reporting as rp
from agroclimate.plans.cleaning import coerce_yield_numbers, recover_yield
from agroclimate.sources import loaders, tables


def _typed_and_climate(spark: SparkSession, root: str):
    return coerce_yield_numbers(spark, root), tables.climate(spark, root)


def key_overlap(spark: SparkSession, root: str) -> DataFrame:
    return rc.key_overlap(*_typed_and_climate(spark, root))


def scenario_key_diff(spark: SparkSession, root: str) -> DataFrame:
    return rc.scenario_key_diff(tables.climate(spark, root))


def unmatched_key_profile(spark: SparkSession, root: str) -> DataFrame:
    return rc.unmatched_key_profile(*_typed_and_climate(spark, root))


def mismatch_impact(spark: SparkSession, root: str) -> DataFrame:
    return rc.mismatch_impact(*_typed_and_climate(spark, root))


def year_overlap(spark: SparkSession, root: str) -> DataFrame:
    return rc.year_overlap(*_typed_and_climate(spark, root))


def fuzzy_key_candidates(spark: SparkSession, root: str) -> DataFrame:
    return rc.fuzzy_key_candidates(*_typed_and_climate(spark, root))


def join_loss_reasons(spark: SparkSession, root: str) -> DataFrame:
    return rc.join_loss_reasons(*_typed_and_climate(spark, root))


def usable_rows(spark: SparkSession, root: str) -> DataFrame:
    return rc.usable_rows(*_typed_and_climate(spark, root))


def cleaning_funnel(spark: SparkSession, root: str) -> DataFrame:
    typed, climate = _typed_and_climate(spark, root)
    return rc.cleaning_funnel(recover_yield(spark, root), typed, climate)


def history(spark: SparkSession, root: str) -> DataFrame:
    return loaders.load_history(tables.yields(spark, root))


def forecasts(spark: SparkSession, root: str) -> DataFrame:
    return loaders.load_forecasts(tables.forecasts(spark, root))


def regions(spark: SparkSession, root: str) -> DataFrame:
    return loaders.read_regions(tables.shapes(spark, root))


def normalize_names(spark: SparkSession, root: str) -> DataFrame:
    names = (
        tables.yields(spark, root).select(F.col("department").alias("name"))
        .unionByName(tables.climate(spark, root).select(F.col("nom_dep").alias("name")))
        .unionByName(tables.forecasts(spark, root).select(F.col("nom_dep").alias("name")))
        .unionByName(tables.shapes(spark, root).select(F.col("properties.nom").alias("name")))
    )
    return rc.normalize_names(names)


def name_lookup(spark: SparkSession, root: str) -> DataFrame:
    return rc.name_lookup(regions(spark, root))


def align_names(spark: SparkSession, root: str) -> DataFrame:
    deps = (
        history(spark, root).select(F.lit("history").alias("source"), "department").distinct()
        .unionByName(forecasts(spark, root).select(F.lit("forecast").alias("source"), "department").distinct())
    )
    return rc.align_names(deps, name_lookup(spark, root)).select(
        "source", "department", "dep_norm", "department_geo", "matched"
    )


def baseline_area(spark: SparkSession, root: str) -> DataFrame:
    return rp.baseline_area(loaders.history_with_index(tables.yields(spark, root)))


def orphan_forecast_departments(spark: SparkSession, root: str) -> DataFrame:
    fc = forecasts(spark, root)
    base = baseline_area(spark, root).select("department")
    return fc.join(base, "department", "left_anti").groupBy("department").agg(
        F.count(F.lit(1)).alias("n_forecast_rows")
    )
