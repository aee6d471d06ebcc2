"""Dashboard queries: baseline area, area growth projection, national KPIs and map data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agroclimate.config import AREA_BASELINE_YEAR
from agroclimate.functions.names import with_normalized
from agroclimate.operators.common import attach_scalars


def baseline_area(history: DataFrame, year: int = AREA_BASELINE_YEAR) -> DataFrame:
    """First non-null area per department in ``year``, in export order (smallest ``unnamed_0``)."""
    rows = history.filter(
        (F.col("year") == year) & F.col("area").isNotNull() & F.col("department").isNotNull()
    )
    return rows.groupBy("department").agg(F.min_by("area", "unnamed_0").alias("area_baseline"))


def single_baseline(baseline: DataFrame) -> DataFrame:
    """``baseline``, whose jobs fail if a department has more than one area."""
    found = baseline.groupBy("department").agg(F.first("area_baseline").alias("area_baseline"), F.count("*").alias("_n"))
    message = F.concat(F.lit("more than one baseline area for department "), F.coalesce("department", F.lit("null")))
    area = F.when(F.col("_n") == 1, F.col("area_baseline")).otherwise(F.raise_error(message).cast("double"))
    return found.select("department", area.alias("area_baseline"))


def project_growth(
    forecasts: DataFrame, baseline: DataFrame, growth_pct: float = 0.0, base_year: int = AREA_BASELINE_YEAR
) -> DataFrame:
    """Left join to the baseline area and grow it by ``growth_pct`` per year from ``base_year``.

    A department may have only one baseline area.
    """
    j = forecasts.join(single_baseline(baseline), "department", "left")
    factor = F.pow(F.lit(1.0 + growth_pct / 100.0), (F.col("year") - base_year).cast("double"))
    area_adj = F.col("area_baseline") * factor if growth_pct != 0 else F.col("area_baseline")
    return j.select(
        "department", "year", "scenario", "yield_pred", "area_baseline",
        area_adj.alias("area_adj"),
        (F.col("yield_pred") * area_adj).alias("production_pred"),
    )


def _kpis(df: DataFrame, keys: Sequence[str], y: str, a: str, p: str) -> DataFrame:
    weighted = F.when(F.col(y).isNotNull() & F.col(a).isNotNull(), F.col(y) * F.col(a))
    return df.groupBy(*keys).agg(
        F.coalesce(F.sum(p), F.lit(0.0)).alias("total_production"),
        F.coalesce(F.sum(a), F.lit(0.0)).alias("total_area"),
        (F.coalesce(F.sum(weighted), F.lit(0.0)) / F.greatest(F.coalesce(F.sum(a), F.lit(0.0)), F.lit(1e-9))).alias(
            "weighted_yield"
        ),
    )


def historical_kpis(history: DataFrame) -> DataFrame:
    """Yearly national production, area and area-weighted yield over all history rows."""
    return _kpis(history, ["year"], "yield", "area", "production")


def projected_kpis(projection: DataFrame, metric: str = "production_pred") -> DataFrame:
    """Per scenario and year, over rows with the metric and a map match only."""
    kept = projection.filter(F.col(metric).isNotNull() & F.col("department_geo").isNotNull())
    return _kpis(kept, ["scenario", "year"], "yield_pred", "area_adj", "production_pred")


def year_slice(
    projection: DataFrame, scenario: str | None = None, year: int | None = None, metric: str = "production_pred"
) -> DataFrame:
    """Map rows of one scenario and year (defaults: first scenario, earliest year) with the metric."""
    defaults = projection.agg(F.min("scenario").alias("_s"), F.min("year").alias("_y"))
    chosen = defaults.select(
        (F.lit(scenario) if scenario is not None else F.col("_s")).alias("_s"),
        (F.lit(year) if year is not None else F.col("_y")).alias("_y"),
    )
    rows = attach_scalars(projection, chosen).filter((F.col("scenario") == F.col("_s")) & (F.col("year") == F.col("_y")))
    rows = rows.filter(F.col(metric).isNotNull() & F.col("department_geo").isNotNull())
    return rows.select("department_geo", "department", F.col(metric).alias("value"))


def department_series(history: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """History rows of the chosen departments (default: the first name in sorted order)."""
    if names:
        rows = history.filter(F.col("department").isin(list(names)))
    else:
        first = history.agg(F.min("department").alias("_first"))
        rows = attach_scalars(history, first).filter(F.col("department") == F.col("_first"))
    return rows.select("department", "year", "yield", "area", "production").orderBy("department", "year")


def scenario_trend(projection: DataFrame, scenario: str = "ssp1_2_6") -> DataFrame:
    """Yearly total projected production and area for one scenario (no map match needed)."""
    rows = projection.filter(F.col("scenario") == scenario)
    return rows.groupBy("year").agg(
        F.coalesce(F.sum("production_pred"), F.lit(0.0)).alias("total_production"),
        F.coalesce(F.sum("area_adj"), F.lit(0.0)).alias("total_area"),
    )


def scenario_comparison(projection: DataFrame) -> DataFrame:
    """Total projected production per scenario and year."""
    return projection.groupBy("scenario", "year").agg(
        F.coalesce(F.sum("production_pred"), F.lit(0.0)).alias("total_production")
    )


def dimension_domain(history: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Year bounds of history and forecasts; sorted departments and scenarios offered as choices."""
    hy = history.agg(
        F.lit("history_year").alias("dimension"),
        F.min("year").cast("string").alias("min_value"),
        F.max("year").cast("string").alias("max_value"),
        F.lit(None).cast("array<string>").alias("values"),
    )
    fy = forecasts.agg(
        F.lit("forecast_year").alias("dimension"),
        F.min("year").cast("string").alias("min_value"),
        F.max("year").cast("string").alias("max_value"),
        F.lit(None).cast("array<string>").alias("values"),
    )

    def listed(df: DataFrame, col: str, name: str) -> DataFrame:
        distinct = df.select(col).filter(F.col(col).isNotNull()).distinct()
        return distinct.agg(
            F.lit(name).alias("dimension"),
            F.min(col).alias("min_value"),
            F.max(col).alias("max_value"),
            F.array_sort(F.collect_list(col)).alias("values"),
        )

    return hy.unionByName(fy).unionByName(listed(history, "department", "history_department")).unionByName(
        listed(forecasts, "scenario", "forecast_scenario")
    )


def region_year_values(typed: DataFrame, regions: DataFrame, year: int = 2014, statistic: str = "mean") -> DataFrame:
    """Per map feature: the yearly mean (or sum) of yields whose map-profile key matches its name."""
    if statistic not in ("mean", "sum"):
        raise ValueError("statistic must be 'mean' or 'sum'")
    rows = typed.filter((F.col("year") == year) & F.col("department").isNotNull())
    keyed = with_normalized(rows, "department", "map", "name_key")
    agg = F.avg("yield") if statistic == "mean" else F.sum("yield")
    values = keyed.groupBy("name_key").agg(agg.alias("value")).withColumn("_hit", F.lit(True))
    feats = with_normalized(regions.select("feature_index", F.col("name").alias("nom")), "nom", "map", "name_key")
    j = feats.join(values, "name_key", "left")
    return j.select(
        "feature_index", "nom", "name_key", "value", F.coalesce(F.col("_hit"), F.lit(False)).alias("matched")
    )


def verify_forecasts(recovered: DataFrame, forecasts: DataFrame, last_past: int = 2014) -> DataFrame:
    """Per scenario, the errors of its forecasts on harvests after ``last_past``, and those of expecting the past mean.

    Departments are matched by the dashboard form of their names; blank names are left out. Scenarios without
    a forecast that can be checked keep a row with ``n`` 0.
    """
    named = with_normalized(recovered.where("yield IS NOT NULL AND year IS NOT NULL"), "department", "dashboard", "dep")
    harvests = named.where("dep != ''").groupBy("dep", "year").agg(F.avg("yield").alias("harvest"))
    past = harvests.filter(F.col("year") <= last_past).groupBy("dep").agg(F.avg("harvest").alias("past"))
    later = with_normalized(forecasts.filter(F.col("year") > last_past), "department", "dashboard", "dep").where("dep != ''")
    expected = later.groupBy("scenario", "dep", "year").agg(F.avg("yield_pred").alias("forecast"))
    gap, base = F.col("forecast") - F.col("harvest"), F.col("past") - F.col("harvest")
    errors = expected.join(harvests, ["dep", "year"]).join(past, "dep").groupBy("scenario").agg(
        F.count("*").alias("n"), F.avg(gap).alias("bias"), F.avg(F.abs(gap)).alias("mae"),
        F.sqrt(F.avg(gap * gap)).alias("rmse"), F.sqrt(F.avg(base * base)).alias("past_rmse"),
    )
    every = forecasts.select("scenario").distinct().join(errors, "scenario", "left")
    return every.withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
