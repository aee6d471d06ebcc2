"""Exploratory statistics: distributions, rankings, correlations and a quadratic trend."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agroclimate.config import HISTORICAL, KELVIN_OFFSET
from agroclimate.functions.numbers import nan_to_null, strip_space
from agroclimate.operators.common import attach_scalars, top_ranked

DIST_KEYS = ("scenario", "code_dep", "nom_dep", "year", "metric")


def department_ranking(typed: DataFrame, top: int = 20) -> DataFrame:
    """Departments by mean present yield (exact median too); the ``top`` best with their rank."""
    per = typed.filter(F.col("department").isNotNull()).groupBy("department").agg(
        F.count("yield").alias("n"),
        F.avg("yield").alias("mean"),
        F.percentile(F.col("yield"), 0.5).alias("median"),
    )
    ranked = top_ranked(per, [F.col("mean").desc_nulls_last(), F.col("department").asc()], top)
    return ranked.select(F.col("rank").cast("int"), "department", "n", "mean", "median")


def _distribution_aggs(exact: bool, accuracy: int) -> list[Column]:
    v = nan_to_null(F.col("value"))
    probs = [0.05, 0.5, 0.95]
    q = F.percentile(v, probs) if exact else F.percentile_approx(v, probs, accuracy)
    return [
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        q.alias("_q"),
        F.max(v).alias("max"),
    ]


def yearly_distribution(climate: DataFrame, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """n, mean, std, min, p05, p50, p95, max of each metric per scenario, code, department and year.

    Percentiles are exact (linear interpolation) by default; a group holds one department-year
    of one metric, so its values are bounded by days times grid points. ``exact=False`` uses
    mergeable quantile sketches whose rank error is ``n / accuracy``.
    """
    out = climate.groupBy(*DIST_KEYS).agg(*_distribution_aggs(exact, accuracy))
    return out.select(
        *DIST_KEYS, "n", "mean", "std", "min",
        F.col("_q")[0].cast("double").alias("p05"),
        F.col("_q")[1].cast("double").alias("p50"),
        F.col("_q")[2].cast("double").alias("p95"),
        "max",
    )


def approx_value_quantiles(climate: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Deciles of each metric per scenario over the whole feed, from mergeable quantile sketches."""
    v = nan_to_null(F.col("value"))
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    agg = climate.groupBy("scenario", "metric").agg(
        F.count(v).alias("n"), F.percentile_approx(v, probs, accuracy).alias("_q")
    ).filter(F.col("n") > 0)
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("q"), F.col("_q").alias("value"))
    return agg.select("scenario", "metric", "n", F.explode(pairs).alias("_p")).select(
        "scenario", "metric", F.col("_p.q").cast("double").alias("q"), F.col("_p.value").cast("double").alias("value"), "n"
    )


def national_trend(distribution: DataFrame) -> DataFrame:
    """Unweighted mean across department groups of their yearly means, per scenario and metric."""
    return distribution.filter(F.col("mean").isNotNull()).groupBy("scenario", "metric", "year").agg(
        F.avg("mean").alias("national_mean"), F.count(F.lit(1)).alias("n_departments")
    )


def national_yield_trend(recovered: DataFrame, names: DataFrame) -> DataFrame:
    """Mean yield per harvest year over the rows of known departments, and its correlation with the year.

    ``names`` lists the departments (``name``) that count; names are compared trimmed. Every row weighs the same.
    """
    known = recovered.withColumn("name", strip_space(F.col("department"))).join(names, "name", "left_semi")
    rows = known.where("yield IS NOT NULL AND year IS NOT NULL")
    r, _ = pearson(F.col("year").cast("double"), F.col("yield"))
    yearly = rows.groupBy("year").agg(
        F.avg("yield").alias("mean_yield"), F.count("*").alias("n_rows"), F.count_distinct("name").alias("n_departments")
    )
    return attach_scalars(yearly, rows.agg(r.alias("r_year")))


def department_variability(table: DataFrame, min_obs: int = 20, max_std: float = 1.5) -> DataFrame:
    """Observations, mean and std of yield per department, flagging few observations or high spread."""
    per = table.groupBy("nom_dep").agg(
        F.count("yield").alias("n_obs"), F.avg("yield").alias("mean"), F.stddev_samp("yield").alias("std")
    )
    return per.withColumn("few_obs", F.col("n_obs") < min_obs).withColumn(
        "high_std", F.coalesce(F.col("std") > max_std, F.lit(False))
    )


def pearson(x: Column, y: Column) -> list[Column]:
    """Aggregates giving Pearson's r over rows where both are present: [r, n].

    r is null with fewer than two pairs or when either side is constant over those pairs.
    """
    both = x.isNotNull() & y.isNotNull()
    xm, ym = F.when(both, x), F.when(both, y)
    n = F.count_if(both)
    sx, sy = F.stddev_pop(xm), F.stddev_pop(ym)
    r = F.when((n >= 2) & (sx > 0) & (sy > 0), F.try_divide(F.covar_pop(xm, ym), sx * sy))
    return [r, n]


def target_correlations(table: DataFrame, target: str, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of ``target`` with each column, ranked by r (nulls last, ties by name)."""
    aggs = []
    for c in cols:
        r, n = pearson(F.col(c).cast("double"), F.col(target).cast("double"))
        aggs += [r.alias(f"r__{c}"), n.alias(f"n__{c}")]
    wide = table.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"r__{c}").alias("r"), F.col(f"n__{c}").alias("n")) for c in cols]
    long = wide.select(F.explode(F.array(*structs)).alias("_s")).select("_s.column_name", "_s.r", "_s.n")
    ranked = top_ranked(long, [F.col("r").desc_nulls_last(), F.col("column_name").asc()], len(cols))
    return ranked.select("column_name", "r", F.col("n").cast("bigint"), F.col("rank").cast("int"))


def correlation_pairs(table: DataFrame, cols: Sequence[str], high: float = 0.7) -> DataFrame:
    """Pairs of columns (``col_a < col_b``) with ``abs(r) > high``, from one aggregate."""
    names = sorted(cols)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    aggs = [pearson(F.col(a).cast("double"), F.col(b).cast("double"))[0].alias(f"{a}__{b}") for a, b in pairs]
    wide = table.agg(*aggs)
    structs = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"{a}__{b}").alias("r")) for a, b in pairs]
    long = wide.select(F.explode(F.array(*structs)).alias("_s")).select("_s.col_a", "_s.col_b", "_s.r")
    return long.filter(F.abs(F.col("r")) > high)


def quadratic_fit(table: DataFrame, x: Column, y: Column, points: int = 100, min_rows: int = 4) -> DataFrame:
    """Least-squares ``a·x² + b·x + c`` from distributed centred power sums; curve on even points.

    The 3×3 normal equations are solved in closed form (Cramer's rule) on x centred at its mean,
    then mapped back to the raw x. No output unless at least ``min_rows`` pairs are valid.
    """
    xy = table.select(x.cast("double").alias("x"), y.cast("double").alias("y")).filter(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    centre = xy.agg(F.avg("x").alias("_m"), F.count(F.lit(1)).alias("n"), F.min("x").alias("_xmin"), F.max("x").alias("_xmax"))
    d = F.col("x") - F.col("_m")
    sums = attach_scalars(xy, centre).groupBy("_m", "n", "_xmin", "_xmax").agg(
        F.sum(d * d).alias("s2"), F.sum(d * d * d).alias("s3"), F.sum(d * d * d * d).alias("s4"),
        F.sum("y").alias("t0"), F.sum(d * F.col("y")).alias("t1"), F.sum(d * d * F.col("y")).alias("t2"),
    ).filter(F.col("n") >= min_rows)
    n, s1 = F.col("n").cast("double"), F.lit(0.0)
    s2, s3, s4, t0, t1, t2 = (F.col(c) for c in ("s2", "s3", "s4", "t0", "t1", "t2"))

    def det3(a, b, c, d_, e, f, g, h, i):
        return a * (e * i - f * h) - b * (d_ * i - f * g) + c * (d_ * h - e * g)

    # Normal equations in (A, B, C) for A·d² + B·d + C:
    # [s4 s3 s2][A]   [t2]
    # [s3 s2 s1][B] = [t1]
    # [s2 s1 n ][C]   [t0]
    det = det3(s4, s3, s2, s3, s2, s1, s2, s1, n)
    big_a = det3(t2, s3, s2, t1, s2, s1, t0, s1, n) / det
    big_b = det3(s4, t2, s2, s3, t1, s1, s2, t0, n) / det
    big_c = det3(s4, s3, t2, s3, s2, t1, s2, s1, t0) / det
    m = F.col("_m")
    coef = sums.filter(det != 0).select(
        "n", "_xmin", "_xmax",
        big_a.alias("a"),
        (big_b - 2 * big_a * m).alias("b"),
        (big_a * m * m - big_b * m + big_c).alias("c"),
    )
    curve = coef.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    xi = F.col("_xmin") + F.col("i") * (F.col("_xmax") - F.col("_xmin")) / (points - 1)
    return curve.select(
        F.col("i").cast("int").alias("i"),
        xi.alias("x"),
        (F.col("a") * xi * xi + F.col("b") * xi + F.col("c")).alias("fitted"),
        "a", "b", "c", F.col("n").cast("bigint").alias("n"),
    )


def region_summary(complete_rows: DataFrame, climate: DataFrame, cut: int = 40) -> DataFrame:
    """North/Center (numeric code below ``cut``) against South: mean yield and mean °C of tmax."""
    codes = climate.filter(F.col("scenario") == HISTORICAL).select("nom_dep", "code_dep").distinct()
    j = complete_rows.join(codes, "nom_dep", "left")
    numeric = F.col("code_dep").try_cast("int")
    region = F.when(F.coalesce(numeric < cut, F.lit(False)), F.lit("North/Center")).otherwise(F.lit("South"))
    return j.groupBy(region.alias("region")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("yield").alias("mean_yield"),
        F.avg(F.col("tmax_mean") - KELVIN_OFFSET).alias("mean_temp_c"),
    )
