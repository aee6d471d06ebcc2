"""Named data-quality queries over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agroclimate.operators import quality as q
from agroclimate.plans.cleaning import coerce_yield_numbers
from agroclimate.sources import tables


def duplicate_rows_overview(spark: SparkSession, root: str) -> DataFrame:
    named = {
        tables.CLIMATE: tables.climate(spark, root),
        tables.YIELDS: tables.yields(spark, root),
        tables.SHAPES: tables.shapes(spark, root),
        tables.FORECASTS: tables.forecasts(spark, root),
    }
    return q.duplicate_rows_overview(named)


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return q.null_profile(coerce_yield_numbers(spark, root), tables.climate(spark, root))


def numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    return q.numeric_summary(coerce_yield_numbers(spark, root))


def categorical_summary(spark: SparkSession, root: str) -> DataFrame:
    climate = (tables.CLIMATE, tables.climate(spark, root), ["scenario", "nom_dep", "code_dep", "metric"])
    return q.categorical_summary([climate, (tables.YIELDS, tables.yields(spark, root), ["department"])])


def null_patterns(spark: SparkSession, root: str) -> DataFrame:
    return q.null_patterns(coerce_yield_numbers(spark, root))


def null_crosstab(spark: SparkSession, root: str) -> DataFrame:
    return q.null_crosstab(coerce_yield_numbers(spark, root))


def recoverability(spark: SparkSession, root: str) -> DataFrame:
    return q.recoverability(coerce_yield_numbers(spark, root))


def ratio_consistency(spark: SparkSession, root: str) -> DataFrame:
    return q.ratio_consistency(coerce_yield_numbers(spark, root))


def inconsistent_yields(spark: SparkSession, root: str) -> DataFrame:
    """The yield rows that disagree with production / area by more than 5 %, for correction at the source."""
    return q.inconsistent_yields(coerce_yield_numbers(spark, root))


def missing_by_year(spark: SparkSession, root: str) -> DataFrame:
    return q.missing_by_year(coerce_yield_numbers(spark, root))


def missing_by_department(spark: SparkSession, root: str) -> DataFrame:
    return q.missing_by_department(coerce_yield_numbers(spark, root))


def missing_tiers(spark: SparkSession, root: str) -> DataFrame:
    return q.missing_tiers(missing_by_department(spark, root))


def missing_matrix(spark: SparkSession, root: str) -> DataFrame:
    return q.missing_matrix(coerce_yield_numbers(spark, root))


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    return q.iqr_outliers(coerce_yield_numbers(spark, root))


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    return q.box_stats(coerce_yield_numbers(spark, root))


def suspect_rows(spark: SparkSession, root: str) -> DataFrame:
    return q.suspect_rows(coerce_yield_numbers(spark, root))


def histogram(spark: SparkSession, root: str) -> DataFrame:
    return q.histogram(coerce_yield_numbers(spark, root))


def scenario_coverage(spark: SparkSession, root: str) -> DataFrame:
    return q.scenario_coverage(tables.climate(spark, root))


def period_completeness(spark: SparkSession, root: str) -> DataFrame:
    return q.period_completeness(tables.climate(spark, root))


def coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    return q.coverage_gaps(tables.climate(spark, root))


def value_quality(spark: SparkSession, root: str) -> DataFrame:
    return q.value_quality(tables.climate(spark, root))


def sample_rows(spark: SparkSession, root: str) -> DataFrame:
    return q.sample_rows(tables.climate(spark, root))
