"""Silver to gold: yearly climate features per scenario, department and year.

Plan shape. Daily silver rows are hash-partitioned once by (scenario, nom_dep, year); the
dry-spell window and a single yearly aggregate then run without another exchange. A window
partition holds one department-year (at most 366 days), so a department that holds a large
share of all rows still spreads over as many tasks as it has scenario-years. Winter
precipitation needs the previous year's autumn; it is carried as two partial sums in the same
aggregate and combined over the small yearly table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agroclimate.config import (
    DRY_DAY_BELOW,
    FREEZE_BELOW_K,
    GOLD_FEATURES,
    GROWING_MONTHS,
    HEAT_ABOVE_K,
    HEAVY_RAIN_ABOVE,
    HISTORICAL,
    LAST_TRAINING_YEAR,
    MIN_DRY_SPELL_DAYS,
    PRECIP_METRIC,
    TEMP_MAX_METRIC,
    TEMP_MEAN_METRIC,
    WINTER_CURR_MONTHS,
    WINTER_PREV_MONTHS,
)
from agroclimate.functions.numbers import nan_to_null, strip_space

YEAR_KEY = ("scenario", "nom_dep", "year")


def _sum0_if_rows(flag: Column, value: Column) -> Column:
    """Sum of ``value`` over flagged rows: 0 when they exist but all values are null, else null."""
    return F.when(F.count_if(flag) > 0, F.coalesce(F.sum(F.when(flag, value)), F.lit(0.0)))


def dry_run_length(precip: str = "precip", dry_below: float = DRY_DAY_BELOW) -> Column:
    """Length of the dry run ending on each row (0 on wet or null rows), runs cut at year end.

    ``run = row_number - row_number of the last non-dry row``, with both over one
    department-year ordered by time. Absent dates do not break a run; a null does.
    """
    order = Window.partitionBy(*YEAR_KEY).orderBy("time", "code_dep")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dry = F.coalesce(F.col(precip) < dry_below, F.lit(False))
    rn = F.row_number().over(order)
    last_wet = F.max(F.when(~dry, rn)).over(running)
    return F.when(dry, rn - F.coalesce(last_wet, F.lit(0))).otherwise(F.lit(0))


def _dry_aggs(min_days: int) -> list[Column]:
    if min_days < 1:
        raise ValueError("min_days must be at least 1")
    return [
        F.count_if(F.col("_run") == min_days).alias("dry_periods_count"),
        F.coalesce(F.max("_run"), F.lit(0)).cast("bigint").alias("max_dry_spell_days"),
    ]


def _extreme_aggs(freeze: float, heat: float, rain: float, temp: str = "temp_max", precip: str = "precip") -> list[Column]:
    return [
        F.count_if(F.col(temp) < freeze).alias("freeze_days_count"),
        F.count_if(F.col(temp) > heat).alias("heat_days_count"),
        F.count_if(F.col(precip) > rain).alias("heavy_rain_days_count"),
    ]


def _seasonal_aggs(growing: tuple[int, ...], temp: str = "temp_mean", precip: str = "precip") -> list[Column]:
    month = F.month("time")
    seasons = {"growing": month.isin(list(growing)), "non_growing": ~month.isin(list(growing))}
    t = F.col(temp)
    out: dict[str, Column] = {}
    for name, flag in seasons.items():
        out[f"temp_max_{name}"] = F.max(F.when(flag, t))
        out[f"temp_mean_{name}"] = F.avg(F.when(flag, t))
        out[f"temp_min_{name}"] = F.min(F.when(flag, t))
        out[f"temp_std_{name}"] = F.stddev_samp(F.when(flag, t))
        out[f"total_precip_{name}"] = _sum0_if_rows(flag, F.col(precip))
    order = [
        "temp_max_growing", "temp_max_non_growing", "temp_mean_growing", "temp_mean_non_growing",
        "temp_min_growing", "temp_min_non_growing", "temp_std_growing", "temp_std_non_growing",
        "total_precip_growing", "total_precip_non_growing",
    ]
    return [out[k].alias(k) for k in order]


def _winter_partial_aggs(precip: str = "precip") -> list[Column]:
    month = F.month("time")
    early = month.isin(list(WINTER_CURR_MONTHS))
    late = month.isin(list(WINTER_PREV_MONTHS))
    p = F.col(precip)
    return [
        F.count_if(early).alias("_early_n"),
        F.sum(F.when(early, p)).alias("_early_sum"),
        F.count_if(late).alias("_late_n"),
        F.sum(F.when(late, p)).alias("_late_sum"),
    ]


def dry_spells(silver: DataFrame, dry_below: float = DRY_DAY_BELOW, min_days: int = MIN_DRY_SPELL_DAYS) -> DataFrame:
    """Dry spells of at least ``min_days`` rows and the longest dry run, per department-year."""
    runs = silver.withColumn("_run", dry_run_length(dry_below=dry_below))
    return runs.groupBy(*YEAR_KEY).agg(*_dry_aggs(min_days))


def dry_spell_runs(silver: DataFrame, min_days: int = MIN_DRY_SPELL_DAYS, dry_below: float = DRY_DAY_BELOW) -> DataFrame:
    """Every dry run piece of at least ``min_days`` rows (cut at year end) with its first and last day."""
    order = Window.partitionBy(*YEAR_KEY).orderBy("time", "code_dep")
    runs = silver.withColumn("_run", dry_run_length(dry_below=dry_below)).withColumn("_rn", F.row_number().over(order))
    # rows of one run share the position of the last non-dry row before it
    dry = runs.filter(F.col("_run") > 0).withColumn("_start", F.col("_rn") - F.col("_run"))
    pieces = dry.groupBy(*YEAR_KEY, "_start").agg(
        F.min("time").alias("first_day"), F.max("time").alias("last_day"), F.count(F.lit(1)).alias("days")
    )
    return pieces.filter(F.col("days") >= min_days).select("scenario", "nom_dep", "year", "first_day", "last_day", "days")


def extreme_days(
    silver: DataFrame,
    freeze: float = FREEZE_BELOW_K,
    heat: float = HEAT_ABOVE_K,
    rain: float = HEAVY_RAIN_ABOVE,
) -> DataFrame:
    """Freeze and heat days by daily maximum temperature and heavy-rain days (strict, nulls never count)."""
    return silver.groupBy(*YEAR_KEY).agg(*_extreme_aggs(freeze, heat, rain))


def seasonal_stats(silver: DataFrame, growing: tuple[int, ...] = GROWING_MONTHS) -> DataFrame:
    """Mean, min, max and sample std of daily mean temperature and total precipitation per season."""
    return silver.groupBy(*YEAR_KEY).agg(*_seasonal_aggs(growing))


def winter_precip(silver: DataFrame) -> DataFrame:
    """Sep–Dec of year Y−1 plus Jan–Feb of Y, assigned to Y, one scenario at a time.

    Includes the winter year after each scenario's last year. The yearly partial sums are
    shifted and re-aggregated, so the daily rows are shuffled only once.
    """
    partial = silver.groupBy(*YEAR_KEY).agg(*_winter_partial_aggs())
    early = partial.select("scenario", "nom_dep", "year", F.col("_early_n").alias("_n"), F.col("_early_sum").alias("_s"))
    late = partial.select(
        "scenario", "nom_dep", (F.col("year") + 1).alias("year"), F.col("_late_n").alias("_n"), F.col("_late_sum").alias("_s")
    )
    return (
        early.unionByName(late)
        .groupBy(*YEAR_KEY)
        .agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s"))
        .filter(F.col("_n") > 0)
        .select(*YEAR_KEY, F.coalesce(F.col("_s"), F.lit(0.0)).alias("winter_precip_total"))
    )


def gold_features(
    silver: DataFrame,
    dry_below: float = DRY_DAY_BELOW,
    min_days: int = MIN_DRY_SPELL_DAYS,
    freeze: float = FREEZE_BELOW_K,
    heat: float = HEAT_ABOVE_K,
    rain: float = HEAVY_RAIN_ABOVE,
    growing: tuple[int, ...] = GROWING_MONTHS,
    precip_scale: float = 1.0,
    readings: bool = False,
) -> DataFrame:
    """All 16 features in one daily shuffle: a window, one yearly aggregate, a yearly window.

    ``precip_scale`` turns the feed's precipitation into millimetres before any threshold applies. With
    ``readings``, ``n_temp_max`` and ``n_precip`` count the readings behind a year, so that a zero
    can be told from an absent value. One row per distinct (scenario, nom_dep, year) of silver. The winter total adds the
    previous year's autumn of the same scenario (``rangeBetween(-1, -1)`` on the year, so a
    missing year is never bridged); a scenario's first year therefore covers Jan–Feb only.
    """
    if precip_scale != 1:
        silver = silver.withColumn("precip", F.col("precip") * precip_scale)
    runs = silver.withColumn("_run", dry_run_length(dry_below=dry_below))
    yearly = runs.groupBy(*YEAR_KEY).agg(
        *(F.count(name).alias(f"n_{name}") for name in ("temp_max", "precip")),
        *_dry_aggs(min_days),
        *_extreme_aggs(freeze, heat, rain),
        *_seasonal_aggs(growing),
        *_winter_partial_aggs(),
    )
    previous = Window.partitionBy("scenario", "nom_dep").orderBy("year").rangeBetween(-1, -1)
    prev_n = F.coalesce(F.sum("_late_n").over(previous), F.lit(0))
    prev_sum = F.sum("_late_sum").over(previous)
    winter = F.when(
        (F.col("_early_n") + prev_n) > 0,
        F.coalesce(F.col("_early_sum"), F.lit(0.0)) + F.coalesce(prev_sum, F.lit(0.0)),
    )
    counts = ["n_temp_max", "n_precip"] if readings else []
    return yearly.withColumn("winter_precip_total", winter).select(*YEAR_KEY, *GOLD_FEATURES, *counts)


def precip_units(
    silver: DataFrame,
    scales: tuple[float, ...] = (1.0, 1000.0),
    dry_below: float = DRY_DAY_BELOW,
    min_days: int = MIN_DRY_SPELL_DAYS,
    rain: float = HEAVY_RAIN_ABOVE,
) -> DataFrame:
    """Per scenario and unit factor, how the yearly precipitation features turn out on average.

    All factors share one shuffle and one sort of the daily rows. Years without any reading are left out.
    """
    daily, aggs, pairs = silver, [F.count("precip").alias("_n")], []
    for i, scale in enumerate(scales):
        daily = daily.withColumn(f"_p{i}", F.col("precip") * scale)
    for i in range(len(scales)):
        daily = daily.withColumn(f"_run{i}", dry_run_length(f"_p{i}", dry_below))
    for i, scale in enumerate(scales):
        values = {
            "total": F.sum(f"_p{i}"),
            "dry_periods": F.count_if(F.col(f"_run{i}") == min_days),
            "max_dry_spell": F.max(f"_run{i}"),
            "heavy_rain_days": F.count_if(F.col(f"_p{i}") > rain),
        }
        aggs += [value.alias(f"{name}{i}") for name, value in values.items()]
        means = [F.avg(f"{name}{i}").alias(f"mean_{name}") for name in values]
        pairs.append(F.struct(F.lit(float(scale)).alias("precip_scale"), F.count("*").alias("n"), *means))
    yearly = daily.groupBy(*YEAR_KEY).agg(*aggs).where("_n > 0")
    return yearly.groupBy("scenario").agg(F.array(*pairs).alias("_s")).select("scenario", F.inline("_s"))


def season_periods(last_month: int = GROWING_MONTHS[-1]) -> dict[str, tuple[int, ...]]:
    """The months that tell about a harvest up to ``last_month``: the winter before it, then each month of growth."""
    winter = {"winter": WINTER_PREV_MONTHS + WINTER_CURR_MONTHS}
    return winter | {f"month_{m}": (m,) for m in GROWING_MONTHS if m <= last_month}


def season_measures(last_month: int = GROWING_MONTHS[-1]) -> list[str]:
    """The columns of :func:`season_weather` that are known at the end of ``last_month``."""
    return [f"{name}_{period}" for period in season_periods(last_month) for name in ("precip", "temp_max", "temp_mean")]


def season_weather(silver: DataFrame) -> DataFrame:
    """Per department and harvest year, mean historical readings of the winter before and of each month of growth.

    Days from September on count for the next year's harvest. A period without readings is null.
    """
    month = F.month("time")
    season = F.year("time") + F.when(month >= WINTER_PREV_MONTHS[0], 1).otherwise(0)
    means = [
        F.avg(F.when(month.isin(*months), F.col(name))).alias(f"{name}_{period}")
        for period, months in season_periods().items() for name in ("precip", "temp_max", "temp_mean")
    ]
    return silver.filter(F.col("scenario") == HISTORICAL).groupBy("nom_dep", season.alias("year")).agg(*means)


def training_split(
    silver_yields: DataFrame, gold: DataFrame, last_train_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Silver yields inner-joined to historical gold features; leakage columns dropped; split by year.

    Names are compared exactly as stored. ``split`` is 'train' up to ``last_train_year``.
    """
    hist = gold.filter(F.col("scenario") == HISTORICAL).drop("scenario")
    joined = silver_yields.select("nom_dep", "year", "yield").join(hist, ["nom_dep", "year"], "inner")
    split = F.when(F.col("year") <= last_train_year, F.lit("train")).otherwise(F.lit("validation"))
    return joined.select("nom_dep", "year", "yield", *GOLD_FEATURES, split.alias("split"))


def future_scenarios(gold: DataFrame) -> DataFrame:
    """Gold rows of every scenario except the historical one."""
    return gold.filter(F.col("scenario") != HISTORICAL)


# ---------------------------------------------------------------- notebook feature variants


def annual_metric_wide(bronze: DataFrame) -> DataFrame:
    """Historical yearly mean and maximum of each metric per trimmed department, one column each."""
    metrics = {"tmean": TEMP_MEAN_METRIC, "tmax": TEMP_MAX_METRIC, "precip": PRECIP_METRIC}
    value = nan_to_null(F.col("value"))
    value = F.when((F.col("metric") == PRECIP_METRIC) & (value < 0), F.lit(0.0)).otherwise(value)
    rows = bronze.filter((F.col("scenario") == HISTORICAL) & F.col("metric").isin(list(metrics.values())))
    rows = rows.select(strip_space(F.col("nom_dep")).alias("nom_dep"), "year", "metric", value.alias("v"))
    aggs = []
    for short, metric in metrics.items():
        picked = F.when(F.col("metric") == metric, F.col("v"))
        aggs += [F.avg(picked).alias(f"{short}_mean"), F.max(picked).alias(f"{short}_max")]
    return rows.groupBy("nom_dep", "year").agg(*aggs)


def pooled_annual_features(bronze: DataFrame, growing: tuple[int, ...] = GROWING_MONTHS) -> DataFrame:
    """Historical yearly features pooling both temperature metrics; precipitation not clipped."""
    rows = bronze.filter(F.col("scenario") == HISTORICAL).select(
        "nom_dep",
        F.year("time").alias("year"),
        F.month("time").isin(list(growing)).alias("_grow"),
        F.col("metric").contains("temperature").alias("_temp"),
        F.col("metric").contains("precip").alias("_rain"),
        nan_to_null(F.col("value")).alias("v"),
    )
    temp, rain, grow = F.col("_temp"), F.col("_rain"), F.col("_grow")
    v = F.col("v")
    out = rows.groupBy("nom_dep", "year").agg(
        F.count_if(temp).alias("_n_temp"),
        F.avg(F.when(temp, v)).alias("temp_mean"),
        F.stddev_samp(F.when(temp, v)).alias("temp_std"),
        F.max(F.when(temp, v)).alias("temp_max"),
        F.avg(F.when(temp & grow, v)).alias("temp_growing_mean"),
        F.max(F.when(temp & grow, v)).alias("temp_growing_max"),
        _sum0_if_rows(rain, v).alias("precip_total"),
        _sum0_if_rows(rain & grow, v).alias("precip_growing_total"),
    )
    return out.filter(F.col("_n_temp") > 0).drop("_n_temp")


def growing_winter_features(
    bronze: DataFrame,
    growing: tuple[int, ...] = GROWING_MONTHS,
    winter: tuple[int, ...] = (10, 11, 12, 1, 2),
) -> DataFrame:
    """Pooled mean temperature and clipped rain totals for Mar–Jul and Oct–Feb of the same year.

    A department-year is kept only with temperature and precipitation rows in both seasons.
    """
    value = nan_to_null(F.col("value"))
    rows = bronze.filter(F.col("scenario") == HISTORICAL).select(
        "nom_dep",
        "year",
        F.month("time").alias("_m"),
        F.col("metric").contains("temperature").alias("_temp"),
        F.col("metric").contains("precip").alias("_rain"),
        value.alias("v"),
    )
    v = F.col("v")
    clipped = F.when(v < 0, F.lit(0.0)).otherwise(v)
    g, w = F.col("_m").isin(list(growing)), F.col("_m").isin(list(winter))
    temp, rain = F.col("_temp"), F.col("_rain")
    out = rows.groupBy("nom_dep", "year").agg(
        F.count_if(temp & g).alias("_tg"),
        F.count_if(temp & w).alias("_tw"),
        F.count_if(rain & g).alias("_pg"),
        F.count_if(rain & w).alias("_pw"),
        F.avg(F.when(temp & g, v)).alias("temp_growing"),
        F.avg(F.when(temp & w, v)).alias("temp_winter"),
        F.coalesce(F.sum(F.when(rain & g, clipped)), F.lit(0.0)).alias("precip_growing"),
        F.coalesce(F.sum(F.when(rain & w, clipped)), F.lit(0.0)).alias("precip_winter"),
    )
    present = (F.col("_tg") > 0) & (F.col("_tw") > 0) & (F.col("_pg") > 0) & (F.col("_pw") > 0)
    return out.filter(present).select("nom_dep", "year", "temp_growing", "temp_winter", "precip_growing", "precip_winter")


def lag_features(df: DataFrame, cols: tuple[str, ...] = ("temp_mean", "precip_total"), n: int = 1) -> DataFrame:
    """Previous row's values per department in year order (the previous year present)."""
    order = Window.partitionBy("nom_dep").orderBy("year")
    lags = [F.lag(c, n).over(order).alias(f"{c}_lag{n}") for c in cols]
    return df.select("nom_dep", "year", *cols, *lags)


def to_celsius(col: Column) -> Column:
    return col - F.lit(273.15)


def feature_drift(
    gold: DataFrame,
    base: tuple[int, int] = (1982, 2014),
    future: tuple[int, int] = (2040, 2050),
    base_scenario: str = HISTORICAL,
) -> DataFrame:
    """Per future scenario, department and feature: mean over ``future`` against the historical mean.

    One aggregate per side over the yearly gold table, then one row per feature (an unpivot of
    the 16 feature means); ``change`` is null when either side has no value.
    """
    means = [F.avg(F.col(c).cast("double")).alias(c) for c in GOLD_FEATURES]
    hist = gold.filter((F.col("scenario") == base_scenario) & F.col("year").between(*base)).groupBy("nom_dep").agg(*means)
    fut = gold.filter((F.col("scenario") != base_scenario) & F.col("year").between(*future)).groupBy(
        "scenario", "nom_dep"
    ).agg(*means)
    h = hist.select("nom_dep", *[F.col(c).alias(f"h_{c}") for c in GOLD_FEATURES])
    j = fut.join(h, "nom_dep", "left")
    structs = [
        F.struct(F.lit(c).alias("feature"), F.col(f"h_{c}").alias("hist_mean"), F.col(c).alias("future_mean"))
        for c in GOLD_FEATURES
    ]
    long = j.select("scenario", "nom_dep", F.explode(F.array(*structs)).alias("_s"))
    return long.select(
        "scenario", "nom_dep", "_s.feature", "_s.hist_mean", "_s.future_mean",
        (F.col("_s.future_mean") - F.col("_s.hist_mean")).alias("change"),
    )
