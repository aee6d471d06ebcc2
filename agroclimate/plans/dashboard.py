"""Named dashboard queries: loaders, area projection, KPIs and chart data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclimate.operators import reconcile as rc
from agroclimate.operators import reporting as rp
from agroclimate.plans.keys import baseline_area, forecasts, history, name_lookup, regions
from agroclimate.session import fresh_dir
from agroclimate.sources import loaders, tables

log = logging.getLogger(__name__)


def load_history(spark: SparkSession, root: str) -> DataFrame:
    return history(spark, root)


def load_forecasts(spark: SparkSession, root: str) -> DataFrame:
    return forecasts(spark, root)


def region_names(spark: SparkSession, root: str) -> DataFrame:
    return regions(spark, root)


def project_growth(spark: SparkSession, root: str, growth_pct: float = 0.0) -> DataFrame:
    return rp.project_growth(forecasts(spark, root), baseline_area(spark, root), growth_pct)


def projection(spark: SparkSession, root: str, growth_pct: float = 0.0) -> DataFrame:
    """Forecast rows with projected area and production and the official map name attached."""
    if not -10.0 <= growth_pct <= 10.0:
        raise ValueError("growth_pct must lie between -10 and 10")
    raw_forecasts = tables.forecasts(spark, root)
    loaders.require_columns(raw_forecasts, ("scenario", "nom_dep", "year", "predicted_yield"), "yield forecasts")
    base = baseline_area(spark, root)
    grown = rp.project_growth(forecasts(spark, root), base, growth_pct)
    aligned = rc.align_names(grown, name_lookup(spark, root))
    return aligned.select(
        "department", "year", "scenario", "yield_pred", "area_baseline", "area_adj", "production_pred",
        "dep_norm", "department_geo",
    )


def unmatched_forecast_departments(projected: DataFrame) -> DataFrame:
    """Write all forecast departments without a map match to a table; log their number and its path."""
    rows = projected.filter(F.col("department_geo").isNull()).select("department").distinct()
    path = fresh_dir(rows.sparkSession, "unmatched-departments")
    rows.write.parquet(path)
    written = rows.sparkSession.read.schema(rows.schema).parquet(path)
    count = written.count()
    if count:
        log.warning("%d forecast department(s) without a map match, listed in %s", count, path)
    return written


def dashboard_projection(spark: SparkSession, root: str, growth_pct: float = 0.0) -> DataFrame:
    """Dashboard data job: validated inputs, names aligned to the map, projected area and production."""
    projected = projection(spark, root, growth_pct)
    unmatched_forecast_departments(projected)
    return projected


def historical_kpis(spark: SparkSession, root: str) -> DataFrame:
    return rp.historical_kpis(history(spark, root))


def projected_kpis(spark: SparkSession, root: str) -> DataFrame:
    return rp.projected_kpis(projection(spark, root))


def year_slice(spark: SparkSession, root: str) -> DataFrame:
    return rp.year_slice(projection(spark, root))


def department_series(spark: SparkSession, root: str) -> DataFrame:
    return rp.department_series(history(spark, root))


def scenario_trend(spark: SparkSession, root: str) -> DataFrame:
    return rp.scenario_trend(project_growth(spark, root))


def scenario_comparison(spark: SparkSession, root: str) -> DataFrame:
    return rp.scenario_comparison(project_growth(spark, root))


def dimension_domain(spark: SparkSession, root: str) -> DataFrame:
    return rp.dimension_domain(history(spark, root), forecasts(spark, root))
