"""Impact analysis: financial uplift, yield change, land use, carbon cost and reallocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agroclimate.config import (
    BASELINE_WINDOW,
    CO2_PER_HA,
    FUTURE_WINDOW,
    IMPACT_SCENARIO,
    N_DROPPED,
    PRICE_PER_TONNE,
    TOP_K_DEPARTMENTS,
)
from agroclimate.functions.numbers import nan_to_null
from agroclimate.operators.common import attach_scalars, top_ranked


def area_baselines(silver_yields: DataFrame) -> DataFrame:
    """Mean of department mean areas, mean of yearly total areas, and their ratio."""
    a_dep = silver_yields.groupBy("nom_dep").agg(F.avg("area").alias("_m")).agg(F.avg("_m").alias("a_dep"))
    a_year = silver_yields.groupBy("year").agg(F.coalesce(F.sum("area"), F.lit(0.0)).alias("_s")).agg(
        F.avg("_s").alias("a_year")
    )
    both = attach_scalars(a_dep, a_year)
    ratio = F.when(F.col("a_dep") != 0, F.col("a_year") / F.col("a_dep"))
    return both.select("a_dep", "a_year", ratio.alias("n_deps_needed"))


def department_forecast_means(forecasts: DataFrame) -> DataFrame:
    """Mean non-null forecast per scenario and department (names as stored)."""
    v = nan_to_null(F.col("predicted_yield"))
    return forecasts.groupBy("scenario", "nom_dep").agg(F.avg(v).alias("_mean")).filter(F.col("_mean").isNotNull())


def top_k_uplift(forecasts: DataFrame, k: int = TOP_K_DEPARTMENTS) -> DataFrame:
    """Per scenario: mean of the ``k`` best department means against the mean of all of them.

    The per-scenario top-k is a ``row_number() <= k`` filter, which Spark runs as a window group
    limit (each task keeps ``k`` rows per scenario before the shuffle).
    """
    means = department_forecast_means(forecasts)
    order = Window.partitionBy("scenario").orderBy(F.col("_mean").desc(), F.col("nom_dep").asc())
    best = means.withColumn("_rn", F.row_number().over(order)).filter(F.col("_rn") <= k).groupBy("scenario").agg(
        F.avg("_mean").alias("best_mean")
    )
    overall = means.groupBy("scenario").agg(F.avg("_mean").alias("avg_mean"), F.count(F.lit(1)).alias("n_departments"))
    joined = best.join(overall, "scenario")
    # with k or fewer departments the best set is every department: reuse the same mean exactly
    best_mean = F.when(F.col("n_departments") <= k, F.col("avg_mean")).otherwise(F.col("best_mean"))
    return joined.select("scenario", best_mean.alias("best_mean"), "avg_mean", "n_departments")


def financial_impact(uplift: DataFrame, baselines: DataFrame, price: float = PRICE_PER_TONNE) -> DataFrame:
    """Revenue uplift per scenario, ``(best − avg)·a_dep·price·n``, plus their plain average."""
    j = attach_scalars(uplift, baselines)
    per = j.select(
        "scenario", "best_mean", "avg_mean",
        ((F.col("best_mean") - F.col("avg_mean")) * F.col("a_dep") * price * F.col("n_deps_needed")).alias("impact"),
    )
    avg = per.agg(
        F.lit("average").alias("scenario"),
        F.lit(None).cast("double").alias("best_mean"),
        F.lit(None).cast("double").alias("avg_mean"),
        F.avg("impact").alias("impact"),
    )
    return per.unionByName(avg)


def period_change(
    silver_yields: DataFrame,
    forecasts: DataFrame,
    base: tuple[int, int] = BASELINE_WINDOW,
    future: tuple[int, int] = FUTURE_WINDOW,
    scenario: str = IMPACT_SCENARIO,
) -> DataFrame:
    """Mean historical yield over ``base`` against the mean forecast over ``future``, per department."""
    hist = silver_yields.filter(F.col("year").between(*base)).groupBy("nom_dep").agg(F.avg("yield").alias("hist_yield"))
    fut = forecasts.filter((F.col("scenario") == scenario) & F.col("year").between(*future)).groupBy("nom_dep").agg(
        F.avg(nan_to_null(F.col("predicted_yield"))).alias("future_yield")
    )
    j = hist.join(fut, "nom_dep", "inner")
    change = F.col("future_yield") - F.col("hist_yield")
    pct = F.when(F.col("hist_yield") != 0, F.lit(100.0) * change / F.col("hist_yield"))
    return j.select("nom_dep", "hist_yield", "future_yield", change.alias("abs_change"), pct.alias("pct_change"))


def vulnerability(change: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` largest declines by percent change, with national counts on each row."""
    rows = change.filter(F.col("pct_change").isNotNull())
    summary = rows.agg(
        F.count(F.lit(1)).alias("n_compared"),
        F.count_if(F.col("pct_change") < 0).alias("n_declining"),
        F.avg("pct_change").alias("mean_pct_change"),
    )
    worst = top_ranked(rows, [F.col("pct_change").asc(), F.col("nom_dep").asc()], top)
    return attach_scalars(worst, summary).select(
        F.col("rank").cast("int"), "nom_dep", "pct_change", "n_compared", "n_declining", "mean_pct_change"
    )


def land_use(
    change: DataFrame, silver_yields: DataFrame, base: tuple[int, int] = BASELINE_WINDOW
) -> DataFrame:
    """Land needed to keep historical production at the future yield, and the extra land it implies."""
    area = silver_yields.filter(F.col("year").between(*base)).groupBy("nom_dep").agg(F.avg("area").alias("hist_area"))
    j = change.join(area, "nom_dep", "left")
    production = F.col("hist_yield") * F.col("hist_area")
    needed = F.when(F.col("future_yield") != 0, production / F.col("future_yield"))
    return j.select(
        "nom_dep", "hist_yield", "future_yield", "hist_area",
        production.alias("hist_production"),
        needed.alias("future_area_needed"),
        (needed - F.col("hist_area")).alias("extra_land_ha"),
    )


def carbon_cost(land: DataFrame, co2_per_ha: float = CO2_PER_HA) -> DataFrame:
    """National net extra land (ha, km², percent) and the CO₂ released by converting it."""
    agg = land.agg(
        F.sum("hist_area").alias("total_hist_area"),
        F.sum("future_area_needed").alias("total_area_needed"),
        F.sum("extra_land_ha").alias("extra_land_ha"),
    )
    extra = F.col("extra_land_ha")
    return agg.select(
        "total_hist_area", "total_area_needed", "extra_land_ha",
        (extra / 100.0).alias("extra_land_km2"),
        F.when(F.col("total_hist_area") != 0, F.lit(100.0) * extra / F.col("total_hist_area")).alias("area_increase_pct"),
        (extra * co2_per_ha).alias("co2_t"),
        (extra * co2_per_ha / 1e6).alias("co2_mt"),
    )


def top_land_expansion(land: DataFrame, top: int = 15, co2_per_ha: float = CO2_PER_HA) -> DataFrame:
    """The ``top`` departments needing the most extra land, with the CO₂ of each."""
    rows = land.filter(F.col("extra_land_ha").isNotNull())
    ranked = top_ranked(rows, [F.col("extra_land_ha").desc(), F.col("nom_dep").asc()], top)
    return ranked.select(
        F.col("rank").cast("int"), "nom_dep", "extra_land_ha", (F.col("extra_land_ha") * co2_per_ha).alias("co2_t")
    )


def reallocation_gain(land: DataFrame, n_dropped: int = N_DROPPED, co2_per_ha: float = CO2_PER_HA) -> DataFrame:
    """Land and CO₂ saved by moving the lowest-yield departments' production to the rest.

    The ``n_dropped`` lowest future yields (ties: later name dropped first) come from a
    distributed bottom-n and are flagged back with a join; all sums are then one aggregate.
    """
    rows = land.filter(F.col("hist_production").isNotNull() & (F.col("future_yield") > 0))
    dropped = rows.orderBy(F.col("future_yield").asc(), F.col("nom_dep").desc()).limit(n_dropped).select(
        "nom_dep", F.lit(True).alias("_dropped")
    )
    flagged = rows.join(dropped, "nom_dep", "left").withColumn("_dropped", F.coalesce(F.col("_dropped"), F.lit(False)))
    need = F.col("hist_production") / F.col("future_yield")
    d = F.col("_dropped")
    agg = flagged.agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(need).alias("without_area"),
        F.sum(F.when(~d, need)).alias("_kept_need"),
        F.sum(F.when(d, F.col("hist_production"))).alias("_dropped_prod"),
        F.avg(F.when(~d, F.col("future_yield"))).alias("_kept_mean_yield"),
        F.coalesce(F.sum(F.when(d, F.col("hist_area"))), F.lit(0.0)).alias("freed_land"),
        F.sum("hist_area").alias("hist_total"),
    ).filter(F.col("_n") > n_dropped)
    with_area = F.coalesce(F.col("_kept_need"), F.lit(0.0)) + F.coalesce(F.col("_dropped_prod"), F.lit(0.0)) / F.col(
        "_kept_mean_yield"
    )
    out = agg.withColumn("with_area", with_area).withColumn("land_saved", F.col("without_area") - F.col("with_area"))
    denom = F.col("without_area") - F.col("hist_total")
    return out.select(
        "without_area", "with_area", "freed_land", "hist_total", "land_saved",
        (F.col("land_saved") * co2_per_ha).alias("co2_saved_t"),
        F.when(denom != 0, F.lit(100.0) * F.col("land_saved") / denom).alias("share_pct"),
    )
