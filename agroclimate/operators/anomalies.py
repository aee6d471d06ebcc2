"""How unusual a year's climate is: against the department's past, and against what a model has seen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agroclimate.config import BASELINE_YEARS, FUTURE_SCENARIOS, FUTURE_WINDOW, GOLD_FEATURES, HISTORICAL
from agroclimate.operators.common import attach_scalars, stack

#: The readings without which a feature says nothing; the others are null by themselves.
READINGS = {"freeze_days_count": "n_temp_max", "heat_days_count": "n_temp_max"} | dict.fromkeys(
    (
        "dry_periods_count", "max_dry_spell_days", "heavy_rain_days_count",
        "total_precip_growing", "total_precip_non_growing", "winter_precip_total",
    ),
    "n_precip",
)
SAME = 1e-9  # relative difference below which two values count as equal


def observed_features(gold: DataFrame) -> DataFrame:
    """The features as doubles, null where the readings behind them are absent (``gold`` with its counts of readings)."""
    values = {name: F.col(name).cast("double") for name in GOLD_FEATURES}
    for name, count in READINGS.items():
        values[name] = F.when(F.col(count) > 0, values[name])
    return gold.withColumns(values)


def climate_anomalies(gold: DataFrame, base: tuple[int, int] = BASELINE_YEARS, extreme: float = 2.0) -> DataFrame:
    """One row per department-year and feature: its distance from the department's past in standard deviations.

    ``gold`` has the counts of readings. The past is the historical scenario in the years ``base``. ``z``
    is null without a value, without a past, or if the past never varied; a null is never extreme.
    """
    observed = observed_features(gold)
    past = observed.filter((F.col("scenario") == HISTORICAL) & F.col("year").between(*base))
    stats = past.groupBy("nom_dep").agg(
        *(F.avg(name).alias(f"_m_{name}") for name in GOLD_FEATURES),
        *(F.stddev_samp(name).alias(f"_s_{name}") for name in GOLD_FEATURES),
    )
    joined = observed.join(stats, "nom_dep", "left")
    columns = [(name, [F.col(name), F.col(f"_m_{name}"), F.col(f"_s_{name}")]) for name in GOLD_FEATURES]
    long = stack(joined, ["scenario", "nom_dep", "year"], columns, ["feature", "value", "hist_mean", "hist_std"])
    varied = F.when(F.col("hist_std") < SAME * F.abs("hist_mean"), F.lit(0.0)).otherwise(F.col("hist_std"))
    z = F.when(F.col("hist_std") > 0, (F.col("value") - F.col("hist_mean")) / F.col("hist_std"))
    return (
        long.withColumn("hist_std", varied)
        .withColumn("z", z)
        .withColumn("extreme", F.coalesce(F.abs("z") > extreme, F.lit(False)))
    )


def explain_harvests(training: DataFrame, anomalies: DataFrame, least: int = 3) -> DataFrame:
    """Every harvest against its department's straight trend, with the most unusual feature of that year.

    The trend needs ``least`` harvests. It comes from sums that Spark merges, so that no department's rows have to meet.
    """
    harvests = training.groupBy("nom_dep", "year").agg(F.avg("yield").alias("yield"))
    since = F.col("year") - 2000.0  # keeps the squares small
    lines = harvests.groupBy("nom_dep").agg(
        F.count("*").alias("_n"), F.regr_slope("yield", since).alias("_slope"), F.regr_intercept("yield", since).alias("_start")
    )
    trend = F.when(F.col("_n") >= least, F.col("_start") + F.col("_slope") * since)

    own = anomalies.filter(F.col("scenario") == HISTORICAL)
    scored = F.filter(F.collect_list(F.struct(F.abs("z").alias("size"), "feature", "z")), lambda f: f["z"].isNotNull())
    years = own.groupBy("nom_dep", "year").agg(F.count_if("extreme").alias("n_extreme"), scored.alias("_z"))
    largest = F.array_max("_z")["size"]
    first = F.array_min(F.transform(F.filter("_z", lambda f: f["size"] >= largest - SAME), lambda f: F.struct(f["feature"], f["z"])))
    top = years.withColumn("_top", first).select(
        "nom_dep", "year", "n_extreme", F.col("_top.feature").alias("top_feature"), F.col("_top.z").alias("top_z")
    )
    return (
        harvests.join(lines, "nom_dep")
        .join(top, ["nom_dep", "year"], "left")
        .select(
            "nom_dep", "year", "yield", trend.alias("trend_yield"), (F.col("yield") - trend).alias("gap"),
            F.coalesce("n_extreme", F.lit(0)).alias("n_extreme"), "top_feature", "top_z",
        )
    )


def extrapolation_check(gold: DataFrame, training: DataFrame, scenarios: tuple[str, ...] = FUTURE_SCENARIOS) -> DataFrame:
    """The features of every future department-year that lie outside the range of the training rows.

    Nulls, and features that no training row has, are never outside.
    """
    bounds = training.agg(
        *(F.min(name).cast("double").alias(f"_lo_{name}") for name in GOLD_FEATURES),
        *(F.max(name).cast("double").alias(f"_hi_{name}") for name in GOLD_FEATURES),
    )

    def names(side: str, sign: int) -> Column:
        def beyond(name: str) -> Column:
            bound = F.col(f"{side}{name}")
            gap = sign * (F.col(name) - bound)
            return F.when((gap > 0) & (gap >= SAME * F.abs(bound)), F.lit(name))

        return F.array_compact(F.array(*map(beyond, sorted(GOLD_FEATURES))))

    known = training.select("nom_dep").where("nom_dep IS NOT NULL").distinct().withColumn("_known", F.lit(True))
    future = gold.filter(F.col("scenario").isin(*scenarios))
    found = attach_scalars(future, bounds).withColumns({"below": names("_lo_", -1), "above": names("_hi_", 1)})
    return found.join(known, "nom_dep", "left").select(
        "scenario", "nom_dep", "year", (F.size("below") + F.size("above")).cast("long").alias("n_outside"),
        "below", "above", F.coalesce("_known", F.lit(False)).alias("known_department"),
    )


def feature_effects(training: DataFrame, penalty: float = 1.0) -> DataFrame:
    """``feature`` and ``effect``: what one more unit of it does to a department's yield, after Tikhonov.

    Yields, years and features are taken as differences from the department's mean over complete rows, and
    the year takes part so that progress over time isn't laid to the climate. Only the sums of products
    reach the driver, which solves for the 17 coefficients. A feature that never varies has no effect.
    """
    import numpy as np

    names = ["year", *GOLD_FEATURES]
    complete = training.dropna(subset=list(GOLD_FEATURES))
    means = complete.groupBy("nom_dep").agg(*(F.avg(name).alias(f"_m_{name}") for name in (*names, "yield")))
    joined = complete.join(means, complete["nom_dep"].eqNullSafe(means["nom_dep"]))
    centred = joined.select(*((F.col(name) - F.col(f"_m_{name}")).alias(name) for name in (*names, "yield")))
    pairs = [(a, b) for i, a in enumerate(names) for b in (*names[i:], "yield")]
    sums = centred.agg(F.count("*").alias("n"), *(F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a, b in pairs)).first()
    schema = "feature string, effect double"
    if not sums["n"]:
        return training.sparkSession.createDataFrame([], schema)
    product = {pair: sums[f"{pair[0]}*{pair[1]}"] for pair in pairs}
    scale = {name: (product[name, name] / sums["n"]) ** 0.5 for name in names}
    used = [name for name in names if scale[name] >= SAME]
    gram = np.array([[product.get((a, b), product.get((b, a))) / scale[a] / scale[b] for b in used] for a in used])
    target = np.array([product[name, "yield"] / scale[name] for name in used])
    found = dict(zip(used, np.linalg.solve(gram + penalty * np.eye(len(used)), target))) if used else {}
    rows = [(name, float(found[name] / scale[name]) if name in found else 0.0) for name in GOLD_FEATURES]
    return training.sparkSession.createDataFrame(rows, schema)


def yield_change_drivers(
    training: DataFrame, anomalies: DataFrame, years: tuple[int, int] = FUTURE_WINDOW, penalty: float = 1.0
) -> DataFrame:
    """What the change of each feature until ``years`` adds to a department's yield, given its effect on past harvests."""
    later = F.avg(F.when(F.col("year").between(*years), F.col("value")))
    changes = (
        anomalies.filter(F.col("scenario") != HISTORICAL)
        .groupBy("scenario", "nom_dep", "feature")
        .agg((later - F.first("hist_mean")).alias("change"))
    )
    return changes.join(F.broadcast(feature_effects(training, penalty)), "feature").select(
        "scenario", "nom_dep", "feature", "effect", "change", (F.col("effect") * F.col("change")).alias("contribution")
    )
