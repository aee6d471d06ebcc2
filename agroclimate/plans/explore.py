"""Named exploratory and notebook-modelling-table queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclimate.config import POOLED_FEATURES
from agroclimate.functions.numbers import parse_integral, parse_number, strip_space
from agroclimate.operators import features as ft
from agroclimate.operators import reconcile as rc
from agroclimate.operators import stats as st
from agroclimate.operators import reporting as rp
from agroclimate.plans.cleaning import coerce_yield_numbers, recover_yield, silver_yield_frame
from agroclimate.sources import loaders, tables

STRATEGY_COLUMNS = ("tmean_mean", "tmean_max", "tmax_mean", "tmax_max", "precip_mean", "precip_max")


def department_ranking(spark: SparkSession, root: str) -> DataFrame:
    return st.department_ranking(coerce_yield_numbers(spark, root))


def yearly_distribution(spark: SparkSession, root: str) -> DataFrame:
    return st.yearly_distribution(tables.climate(spark, root))


def approx_yearly_distribution(spark: SparkSession, root: str) -> DataFrame:
    return st.yearly_distribution(tables.climate(spark, root), exact=False)


def approx_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return st.approx_value_quantiles(tables.climate(spark, root))


def national_trend(spark: SparkSession, root: str) -> DataFrame:
    return st.national_trend(yearly_distribution(spark, root))


def national_yield_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean yield per harvest year over all departments with historical climate."""
    names = rc.key_overlap(coerce_yield_numbers(spark, root), tables.climate(spark, root)).where("status = 'both'")
    return st.national_yield_trend(recover_yield(spark, root), names)


def strategy_model_table(spark: SparkSession, root: str) -> DataFrame:
    """Silver yields (trimmed names) left-joined to yearly metric means and maxima."""
    silver = silver_yield_frame(spark, root).withColumn("nom_dep", strip_space(F.col("nom_dep")))
    wide = ft.annual_metric_wide(tables.climate(spark, root))
    j = silver.select("nom_dep", "year", "yield").join(wide, ["nom_dep", "year"], "left")
    complete = F.col("yield").isNotNull()
    for c in STRATEGY_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return j.select("nom_dep", "year", "yield", *STRATEGY_COLUMNS, complete.alias("complete"))


def department_variability(spark: SparkSession, root: str) -> DataFrame:
    return st.department_variability(strategy_model_table(spark, root))


def model_table(spark: SparkSession, root: str) -> DataFrame:
    """Notebook modelling table: parsed raw yields left-joined to pooled yearly features."""
    raw = tables.yields(spark, root)
    ys = raw.select(
        F.col("department").alias("nom_dep"),
        parse_integral(F.col("year")).alias("year"),
        parse_number(F.col("yield")).alias("yield"),
    ).filter(F.col("nom_dep").isNotNull() & F.col("year").isNotNull() & F.col("yield").isNotNull())
    feats = ft.pooled_annual_features(tables.climate(spark, root))
    return ys.join(feats, ["nom_dep", "year"], "left").select("nom_dep", "year", "yield", *POOLED_FEATURES)


def target_correlations(spark: SparkSession, root: str) -> DataFrame:
    return st.target_correlations(model_table(spark, root), "yield", ("year",) + POOLED_FEATURES)


def seasonal_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of yield with temperature and precipitation of the growing season and of winter."""
    seasons = ft.growing_winter_features(tables.climate(spark, root))
    rows = strategy_model_table(spark, root).filter(F.col("complete")).join(seasons, ["nom_dep", "year"])
    columns = ("temp_growing", "temp_winter", "precip_growing", "precip_winter")
    return st.target_correlations(rows, "yield", columns).drop("rank")


def correlation_pairs(spark: SparkSession, root: str) -> DataFrame:
    rows = strategy_model_table(spark, root).filter(F.col("complete"))
    return st.correlation_pairs(rows, ("yield",) + STRATEGY_COLUMNS)


def quadratic_fit(spark: SparkSession, root: str) -> DataFrame:
    rows = strategy_model_table(spark, root).filter(F.col("complete"))
    return st.quadratic_fit(rows, F.col("tmean_mean") - 273.15, F.col("yield"))


def region_summary(spark: SparkSession, root: str) -> DataFrame:
    rows = strategy_model_table(spark, root).filter(F.col("complete"))
    return st.region_summary(rows, tables.climate(spark, root))


def region_year_values(spark: SparkSession, root: str) -> DataFrame:
    regions = loaders.read_regions(tables.shapes(spark, root))
    return rp.region_year_values(coerce_yield_numbers(spark, root), regions)
