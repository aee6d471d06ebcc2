"""Data-quality profiles of the yield export and the climate feed, returned as tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agroclimate.config import HISTORICAL
from agroclimate.functions.numbers import nan_to_null, round_half_even
from agroclimate.operators.common import attach_scalars, global_rank, stack
from agroclimate.operators.quantiles import quantiles

MEASURES = ("yield", "area", "production")


def duplicate_rows_overview(named: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, top-level columns and rows repeating an earlier row, per table.

    Distinct rows are counted by grouping on every column (NaN groups with NaN, null with null,
    nested values element by element); partial aggregation keeps the shuffle to distinct rows.
    """
    parts = []
    for name, df in named.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            groups.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
                F.count(F.lit(1)).alias("_distinct"),
            ).select(
                F.lit(name).alias("table_name"),
                "n_rows",
                F.lit(len(df.columns)).cast("int").alias("n_columns"),
                (F.col("n_rows") - F.col("_distinct")).cast("bigint").alias("n_duplicate_rows"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def null_profile(typed_yields: DataFrame, climate: DataFrame) -> DataFrame:
    """Null counts and percentages per column, plus yield rows with any or all measures missing."""
    cols = ("department", "year", "yield", "area", "production")
    y = typed_yields.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
        F.count_if(F.greatest(*[F.col(c).isNull() for c in cols])).alias("*any"),
        F.count_if(F.col("yield").isNull() & F.col("area").isNull() & F.col("production").isNull()).alias("*all_measures"),
    )
    y_rows = stack(
        y, ["_rows"], [(c, [F.col(f"`{c}`")]) for c in cols + ("*any", "*all_measures")], ["column_name", "n_null"]
    ).withColumn("table_name", F.lit("yield_history"))
    c = climate.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(nan_to_null(F.col("value")).isNull()).alias("n_null"),
    ).select("_rows", F.lit("value").alias("column_name"), "n_null", F.lit("climate_daily").alias("table_name"))
    both = y_rows.unionByName(c)
    return both.select(
        "table_name",
        "column_name",
        F.col("n_null").cast("bigint").alias("n_null"),
        F.try_divide(F.lit(100.0) * F.col("n_null"), F.col("_rows")).alias("pct_null"),
    )


def numeric_summary(typed: DataFrame, cols: Sequence[str] = ("year", "yield", "area", "production")) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles (linear interpolation) and max per column."""
    stats = {"n": F.count, "mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    wide = typed.agg(*(of(F.col(c).cast("double")).alias(f"{c}_{name}") for c in cols for name, of in stats.items()))
    rows = stack(wide, [], [(c, [F.col(f"{c}_{name}") for name in stats]) for c in cols], ["column_name", *stats])
    cuts = [F.col("quantiles")[k].alias(name) for k, name in enumerate(("q25", "q50", "q75"))]
    joined = rows.join(F.broadcast(quantiles(typed, cols, [0.25, 0.5, 0.75])), "column_name", "left")
    return joined.select("column_name", "n", "mean", "std", "min", *cuts, "max")


def categorical_summary(tables: Sequence[tuple[str, DataFrame, Sequence[str]]], top: int = 15) -> DataFrame:
    """Distinct non-null values and the ``top`` most frequent values (null included) per text column.

    ``tables`` lists ``(table_name, df, column_names)``. Each table is scanned once: rows are counted by all
    of its columns together, and these counts are added up per column. The top lists use a window
    group limit, so no column's values meet in one task.
    """
    from pyspark.sql import Window

    parts = []
    for table, df, columns in tables:
        values = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
        together = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(together.select(F.lit(table).alias("table_name"), F.inline(F.array(*values)), "rows"))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    counts = every.groupBy("table_name", "column_name", "value").agg(F.sum("rows").alias("n"))
    by_col = Window.partitionBy("table_name", "column_name")
    ranked = counts.withColumn(
        "rank",
        F.row_number().over(by_col.orderBy(F.col("n").desc(), F.col("value").asc_nulls_last())),
    ).filter(F.col("rank") <= top)
    # reading n here too lets Spark reuse the counts' shuffle instead of counting again
    distinct = counts.groupBy("table_name", "column_name").agg(
        F.count_if(F.col("value").isNotNull() & (F.col("n") > 0)).alias("n_distinct")
    )
    return ranked.join(distinct, ["table_name", "column_name"]).select(
        "table_name", "column_name", F.col("rank").cast("int").alias("rank"), "value",
        F.col("n").cast("bigint").alias("n"), F.col("n_distinct").cast("bigint").alias("n_distinct"),
    )


def null_patterns(typed: DataFrame) -> DataFrame:
    """Counts of each combination of missing yield, area and production."""
    return typed.groupBy(
        F.col("yield").isNull().alias("yield_missing"),
        F.col("area").isNull().alias("area_missing"),
        F.col("production").isNull().alias("production_missing"),
    ).agg(F.count(F.lit(1)).alias("n"))


def null_crosstab(typed: DataFrame) -> DataFrame:
    """Missing yield against missing area with row, column and grand totals (a cube)."""
    return (
        typed.select(F.col("yield").isNull().alias("yield_missing"), F.col("area").isNull().alias("area_missing"))
        .cube("yield_missing", "area_missing")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def recoverability(typed: DataFrame) -> DataFrame:
    """Missing yields that production / area can and cannot rebuild, and the rebuilt range."""
    missing = F.col("yield").isNull()
    can = missing & F.col("production").isNotNull() & F.col("area").isNotNull() & (F.col("area") > 0)
    ratio = F.when(can, F.col("production") / F.col("area"))
    return typed.agg(
        F.count_if(missing).alias("n_missing"),
        F.count_if(can).alias("n_recoverable"),
        (F.count_if(missing) - F.count_if(can)).alias("n_unrecoverable"),
        F.avg(ratio).alias("recovered_mean"),
        F.min(ratio).alias("recovered_min"),
        F.max(ratio).alias("recovered_max"),
    )


def _compare_ratio(typed: DataFrame) -> DataFrame:
    """Rows with all three measures, with ``ratio`` (production / area) and its distance from yield in percent."""
    rows = typed.filter(
        F.col("yield").isNotNull() & F.col("area").isNotNull() & F.col("production").isNotNull() & (F.col("area") > 0)
    )
    pct = F.when(F.col("yield") != 0, F.lit(100.0) * F.abs(F.col("yield") - F.col("ratio")) / F.col("yield"))
    return rows.withColumn("ratio", F.col("production") / F.col("area")).withColumn("diff_pct", pct)


def inconsistent_yields(typed: DataFrame, above: float = 5) -> DataFrame:
    """All rows whose yield disagrees with production / area by more than ``above`` percent, the worst first."""
    worst = _compare_ratio(typed).filter(F.col("diff_pct") > above).withColumnRenamed("ratio", "yield_computed")
    shown = ["unnamed_0", "department", "year", "yield", "area", "production", "yield_computed", "diff_pct"]
    return worst.select(*shown).orderBy(F.col("diff_pct").desc(), "unnamed_0")


def ratio_consistency(typed: DataFrame, levels: Sequence[int] = (1, 5, 10)) -> DataFrame:
    """Rows where yield disagrees with production / area by more than each level, in percent."""
    scored = _compare_ratio(typed).select("diff_pct")
    agg = scored.agg(
        F.count(F.lit(1)).alias("n_compared"),
        F.max("diff_pct").alias("max_diff_pct"),
        *[F.count_if(F.col("diff_pct") > lvl).alias(f"_above_{lvl}") for lvl in levels],
    )
    out = stack(agg, ["n_compared", "max_diff_pct"], [(str(lvl), [F.col(f"_above_{lvl}")]) for lvl in levels], ["level", "n_above"])
    return out.select(
        F.col("level").cast("int").alias("level"), "n_compared", F.col("n_above").cast("bigint").alias("n_above"), "max_diff_pct"
    )


def _miss_counts() -> list[Column]:
    return [
        F.count_if(F.col("yield").isNull()).alias("yield_missing"),
        F.count_if(F.col("area").isNull()).alias("area_missing"),
        F.count_if(F.col("production").isNull()).alias("prod_missing"),
    ]


def missing_by_year(typed: DataFrame) -> DataFrame:
    """Per harvest year: rows with a department, null counts, missing-yield percent (1 decimal, half-even)."""
    per = typed.filter(F.col("year").isNotNull()).groupBy("year").agg(
        F.count_if(F.col("department").isNotNull()).alias("n_rows"), *_miss_counts()
    )
    pct = F.when(F.col("n_rows") > 0, round_half_even(F.lit(100.0) * F.col("yield_missing") / F.col("n_rows"), 1))
    return per.withColumn("yield_miss_pct", pct)


def missing_by_department(typed: DataFrame) -> DataFrame:
    """Per department as stored: rows with a year, null counts, missing-yield percent, mean yield and area."""
    per = typed.filter(F.col("department").isNotNull()).groupBy("department").agg(
        F.count_if(F.col("year").isNotNull()).alias("n_years"),
        *_miss_counts(),
        F.avg("yield").alias("yield_mean"),
        F.avg("area").alias("area_mean"),
    )
    pct = F.when(F.col("n_years") > 0, round_half_even(F.lit(100.0) * F.col("yield_missing") / F.col("n_years"), 1))
    return per.select(
        "department", "n_years", "yield_missing", "area_missing", "prod_missing",
        pct.alias("yield_miss_pct"), "yield_mean", "area_mean",
    )


def missing_tiers(by_department: DataFrame, pct: float = 20.0, top: int = 30) -> DataFrame:
    """Tier flags per department and a rank by missing yields (ties by name)."""
    ranked = global_rank(by_department, [F.col("yield_missing").desc(), F.col("department").asc()])
    return ranked.select(
        "department",
        "yield_missing",
        "yield_miss_pct",
        F.coalesce(F.col("yield_miss_pct") > pct, F.lit(False)).alias("high_missing"),
        ((F.col("yield_missing") == F.col("n_years")) & (F.col("n_years") > 0)).alias("always_missing"),
        (F.col("yield_missing") == 0).alias("never_missing"),
        "rank",
        (F.col("rank") <= top).alias("in_top30"),
    )


def missing_matrix(typed: DataFrame) -> DataFrame:
    """Department × year grid of missing-yield counts for departments with any missing yield.

    The year list is one small array attached to each department; absent pairs count 0.
    """
    rows = typed.filter(F.col("department").isNotNull() & F.col("year").isNotNull())
    counts = rows.groupBy("department", "year").agg(F.count_if(F.col("yield").isNull()).alias("n_missing"))
    departments = counts.groupBy("department").agg(F.sum("n_missing").alias("_total")).filter(F.col("_total") > 0)
    years = rows.agg(F.array_sort(F.collect_set("year")).alias("_years"))
    grid = attach_scalars(departments.select("department"), years).select(
        "department", F.explode("_years").alias("year")
    )
    return grid.join(counts, ["department", "year"], "left").select(
        "department", "year", F.coalesce(F.col("n_missing"), F.lit(0)).cast("bigint").alias("n_missing")
    )


def _quartiles(values: DataFrame, col: str = "yield") -> DataFrame:
    """One row ``q1``, ``median``, ``q3``; all null without values."""
    one = values.agg(F.lit(col).alias("column_name"))
    found = one.join(F.broadcast(quantiles(values, [col], [0.25, 0.5, 0.75])), "column_name", "left")
    return found.select(*(F.col("quantiles")[k].alias(name) for k, name in enumerate(("q1", "median", "q3"))))


def iqr_outliers(typed: DataFrame, col: str = "yield", k: float = 1.5) -> DataFrame:
    """Rows strictly outside ``[q1 - k·iqr, q3 + k·iqr]`` with the fences."""
    rows = typed.filter(F.col(col).isNotNull())
    fences = _quartiles(rows, col).select(
        (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("lower_fence"),
        (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("upper_fence"),
    )
    joined = attach_scalars(rows, fences)
    out = joined.filter((F.col(col) < F.col("lower_fence")) | (F.col(col) > F.col("upper_fence")))
    return out.select("unnamed_0", "department", "year", col, "lower_fence", "upper_fence")


def box_stats(typed: DataFrame, col: str = "yield", k: float = 1.5) -> DataFrame:
    """Quartiles, fences, whisker ends and outlier count of a column."""
    rows = typed.filter(F.col(col).isNotNull()).select(F.col(col).alias("v"))
    q = _quartiles(rows, "v").withColumn("iqr", F.col("q3") - F.col("q1"))
    joined = attach_scalars(rows, q)
    lo = F.col("q1") - k * F.col("iqr")
    hi = F.col("q3") + k * F.col("iqr")
    v = F.col("v")
    agg = joined.agg(
        *(F.first(name).alias(name) for name in ("q1", "median", "q3", "iqr")),
        F.min(F.when(v >= lo, v)).alias("whisker_low"),
        F.max(F.when(v <= hi, v)).alias("whisker_high"),
        F.count_if((v < lo) | (v > hi)).alias("n_outliers"),
    )
    return agg.select("q1", "median", "q3", "iqr", "whisker_low", "whisker_high", "n_outliers")


def suspect_rows(typed: DataFrame, small: float = 100.0) -> DataFrame:
    """Rows with zero area, zero production or a positive area below ``small``."""
    flags = typed.select(
        "unnamed_0", "department", "year", "area", "production",
        F.coalesce(F.col("area") == 0, F.lit(False)).alias("zero_area"),
        F.coalesce(F.col("production") == 0, F.lit(False)).alias("zero_production"),
        F.coalesce((F.col("area") > 0) & (F.col("area") < small), F.lit(False)).alias("small_area"),
    )
    return flags.filter(F.col("zero_area") | F.col("zero_production") | F.col("small_area"))


def histogram(typed: DataFrame, col: str = "yield", bins: int = 50) -> DataFrame:
    """Equal-width bins over the non-null values, empty bins included; the last bin is closed."""
    if bins < 1:
        raise ValueError("bins must be positive")
    values = typed.filter(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("v"))
    rng = values.agg(F.min("v").alias("_lo0"), F.max("v").alias("_hi0")).select(
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    ).filter(F.col("_lo").isNotNull())
    width = (F.col("_hi") - F.col("_lo")) / bins

    def edge(i: Column) -> Column:
        return F.col("_lo") + i * (F.col("_hi") - F.col("_lo")) / bins

    guess = F.least(F.greatest(F.floor((F.col("v") - F.col("_lo")) / width).cast("int") + 1, F.lit(1)), F.lit(bins))
    placed = attach_scalars(values, rng).withColumn("_b", guess)
    # Align with the edges as computed for the output, so boundary values land where the edges say.
    b = F.col("_b")
    b = F.when((b > 1) & (F.col("v") < edge(b - 1)), b - 1).otherwise(b)
    b = F.when((b < bins) & (F.col("v") >= edge(b)), b + 1).otherwise(b)
    counts = placed.withColumn("_b", b).groupBy("_b").agg(F.count(F.lit(1)).alias("n"))
    grid = rng.select("_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, grid["bin"] == counts["_b"], "left")
    return out.select(
        F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin") - 1).alias("lower"),
        edge(F.col("bin")).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


# ---------------------------------------------------------------- climate feed profiles


def scenario_coverage(climate: DataFrame) -> DataFrame:
    """Per scenario: year and time range, distinct departments and metrics, rows."""
    return climate.groupBy("scenario").agg(
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
        F.count_distinct("nom_dep").alias("n_departments"),
        F.count_distinct("metric").alias("n_metrics"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def period_completeness(climate: DataFrame, expected: int = 365) -> DataFrame:
    """Rows per scenario, department, year and metric, flagging groups under ``expected`` days."""
    return climate.groupBy("scenario", "nom_dep", "year", "metric").agg(
        F.count(F.lit(1)).alias("n_rows")
    ).withColumn("incomplete", F.col("n_rows") < expected)


def coverage_gaps(climate: DataFrame, first: int = 1982, last: int = 2014) -> DataFrame:
    """Department-years of the historical grid ``first..last`` with no climate row."""
    hist = climate.filter(F.col("scenario") == HISTORICAL)
    present = hist.select("nom_dep", "year").distinct()
    grid = hist.select("nom_dep").distinct().select(
        "nom_dep", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("year")
    )
    gaps = grid.join(present, ["nom_dep", "year"], "left_anti")
    per_dep = gaps.groupBy("nom_dep").agg(F.count(F.lit(1)).alias("n_missing_years"))
    return gaps.join(per_dep, "nom_dep").select("nom_dep", "year", "n_missing_years")


def value_quality(climate: DataFrame, scenario: str | None = HISTORICAL) -> DataFrame:
    """Per metric: counts of rows, missing, infinite and negative readings; ranges and moments."""
    rows = climate if scenario is None else climate.filter(F.col("scenario") == scenario)
    return value_quality_aggregate(rows.groupBy("metric"))


def value_quality_aggregate(grouped) -> DataFrame:
    v = F.col("value")
    finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))
    fv = F.when(finite, v)
    neg = F.when(v < 0, v)
    return grouped.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(v.isNull() | F.isnan(v)).alias("n_null"),
        F.count_if(F.abs(v) == float("inf")).alias("n_inf"),
        F.count_if(v < 0).alias("n_negative"),
        F.min(fv).alias("min_value"),
        F.max(fv).alias("max_value"),
        F.avg(fv).alias("mean_value"),
        F.stddev_samp(fv).alias("std_value"),
        F.min(neg).alias("min_negative"),
        F.max(neg).alias("max_negative"),
    )


def sample_rows(df: DataFrame, n: int = 300_000, seed: int = 42, margin_sigmas: float = 8.0) -> DataFrame:
    """Exactly ``min(n, N)`` rows drawn uniformly without replacement, reproducible by seed.

    The key is a seeded hash of the row's values, so that neither file splits nor row order matter
    (equal rows are drawn together). A pre-filter keeps keys below a threshold that leaves a
    little over ``n`` rows with overwhelming probability, then the ``n`` smallest keys win. The
    final top-n therefore sorts about ``n`` rows, not the table. If the pre-filter ever keeps
    fewer than ``n`` rows, the threshold is dropped and the top-n runs over all rows.
    """
    keyed = df.withColumn("_u", F.xxhash64(F.lit(seed), *df.columns) / F.lit(2.0**64) + 0.5)
    total = df.count()
    if total <= n:
        return df
    p = n / total
    sigma = (total * p * (1 - p)) ** 0.5
    threshold = min(1.0, (n + margin_sigmas * sigma + 10) / total)
    candidates = keyed.filter(F.col("_u") < threshold)
    if candidates.count() < n:
        candidates = keyed
    return candidates.orderBy("_u").limit(n).drop("_u")
