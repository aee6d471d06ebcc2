"""Named queries that set future and extreme climates against the past."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agroclimate.operators import analogues as an
from agroclimate.operators import anomalies as am
from agroclimate.operators import features as ft
from agroclimate.operators import reporting as rp
from agroclimate.plans.cleaning import recover_yield, silver_climate_frame, silver_yield_frame
from agroclimate.plans.features import gold_features, training_split
from agroclimate.sources import loaders, tables


def gold_with_readings(spark: SparkSession, root: str) -> DataFrame:
    """Gold features with the counts of readings behind them."""
    return ft.gold_features(silver_climate_frame(spark, root), readings=True)


def climate_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Yearly features as standard deviations from the department's 1982-2014 mean, to flag extreme years."""
    return am.climate_anomalies(gold_with_readings(spark, root))


def explain_harvests(spark: SparkSession, root: str) -> DataFrame:
    """Harvests against their department's trend, with the most unusual climate feature of the year."""
    return am.explain_harvests(training_split(spark, root), climate_anomalies(spark, root))


def extrapolation_check(spark: SparkSession, root: str) -> DataFrame:
    """Future department-years whose climate lies outside what the yield model was trained on."""
    return am.extrapolation_check(gold_features(spark, root), training_split(spark, root))


def yield_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """How much each feature's change by 2040-2050 adds to or takes from a department's yield."""
    return am.yield_change_drivers(training_split(spark, root), climate_anomalies(spark, root))


def precip_unit_check(spark: SparkSession, root: str) -> DataFrame:
    """Precipitation features if the feed is in millimetres or in metres per day."""
    return ft.precip_units(silver_climate_frame(spark, root))


def climate_analogues(spark: SparkSession, root: str) -> DataFrame:
    """The department whose past climate is most like each department's future, with the yields of both."""
    return an.climate_analogues(gold_with_readings(spark, root), silver_yield_frame(spark, root))


def verify_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Exported forecasts against the harvests reported since 2015, and against each department's past mean."""
    return rp.verify_forecasts(recover_yield(spark, root), loaders.load_forecasts(tables.forecasts(spark, root)))
