"""Named feature queries over the silver climate and yields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agroclimate.operators import features as ft
from agroclimate.plans.cleaning import silver_climate_frame, silver_yield_frame
from agroclimate.sources import tables


def dry_spells(spark: SparkSession, root: str) -> DataFrame:
    return ft.dry_spells(silver_climate_frame(spark, root))


def dry_spell_runs(spark: SparkSession, root: str) -> DataFrame:
    return ft.dry_spell_runs(silver_climate_frame(spark, root))


def extreme_days(spark: SparkSession, root: str) -> DataFrame:
    return ft.extreme_days(silver_climate_frame(spark, root))


def winter_precip(spark: SparkSession, root: str) -> DataFrame:
    return ft.winter_precip(silver_climate_frame(spark, root))


def seasonal_stats(spark: SparkSession, root: str) -> DataFrame:
    return ft.seasonal_stats(silver_climate_frame(spark, root))


def gold_features(spark: SparkSession, root: str) -> DataFrame:
    return ft.gold_features(silver_climate_frame(spark, root))


def training_split(spark: SparkSession, root: str) -> DataFrame:
    return ft.training_split(silver_yield_frame(spark, root), gold_features(spark, root))


def annual_metric_wide(spark: SparkSession, root: str) -> DataFrame:
    return ft.annual_metric_wide(tables.climate(spark, root))


def pooled_annual_features(spark: SparkSession, root: str) -> DataFrame:
    return ft.pooled_annual_features(tables.climate(spark, root))


def growing_winter_features(spark: SparkSession, root: str) -> DataFrame:
    return ft.growing_winter_features(tables.climate(spark, root))


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    return ft.lag_features(pooled_annual_features(spark, root))


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How each yearly climate feature shifts from 1982–2014 to 2040–2050 under each scenario."""
    return ft.feature_drift(gold_features(spark, root))
