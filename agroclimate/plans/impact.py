"""Named impact-analysis queries over silver yields and scenario forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agroclimate.operators import impact as im
from agroclimate.plans.cleaning import silver_yield_frame
from agroclimate.sources import tables


def area_baselines(spark: SparkSession, root: str) -> DataFrame:
    return im.area_baselines(silver_yield_frame(spark, root))


def top_k_uplift(spark: SparkSession, root: str) -> DataFrame:
    return im.top_k_uplift(tables.forecasts(spark, root))


def financial_impact(spark: SparkSession, root: str) -> DataFrame:
    return im.financial_impact(top_k_uplift(spark, root), area_baselines(spark, root))


def period_change(spark: SparkSession, root: str) -> DataFrame:
    return im.period_change(silver_yield_frame(spark, root), tables.forecasts(spark, root))


def vulnerability(spark: SparkSession, root: str) -> DataFrame:
    return im.vulnerability(period_change(spark, root))


def land_use(spark: SparkSession, root: str) -> DataFrame:
    return im.land_use(period_change(spark, root), silver_yield_frame(spark, root))


def carbon_cost(spark: SparkSession, root: str) -> DataFrame:
    return im.carbon_cost(land_use(spark, root))


def top_land_expansion(spark: SparkSession, root: str) -> DataFrame:
    return im.top_land_expansion(land_use(spark, root))


def reallocation_gain(spark: SparkSession, root: str) -> DataFrame:
    return im.reallocation_gain(land_use(spark, root))
