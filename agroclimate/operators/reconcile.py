"""Key reconciliation between the yield export, the climate feed, forecasts and the map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agroclimate.config import HISTORICAL, METRIC_COLUMNS
from agroclimate.functions.names import normalize, simple_name, with_normalized
from agroclimate.functions.numbers import nan_to_null, strip_space
from agroclimate.operators.common import attach_scalars


def yield_names(typed: DataFrame) -> DataFrame:
    """Distinct non-null department names of the yield export, trimmed, as ``name``."""
    return typed.select(strip_space(F.col("department")).alias("name")).filter(F.col("name").isNotNull()).distinct()


def climate_names(climate: DataFrame) -> DataFrame:
    """Distinct trimmed department names of the historical climate rows, as ``name``."""
    hist = climate.filter(F.col("scenario") == HISTORICAL)
    return hist.select(strip_space(F.col("nom_dep")).alias("name")).distinct()


def key_overlap(typed: DataFrame, climate: DataFrame) -> DataFrame:
    """Names in both sources, in yields only or in climate only (one full outer join)."""
    left = yield_names(typed).withColumn("in_yield", F.lit(True))
    right = climate_names(climate).withColumn("in_climate", F.lit(True))
    both = left.join(right, "name", "full")
    in_y = F.coalesce(F.col("in_yield"), F.lit(False))
    in_c = F.coalesce(F.col("in_climate"), F.lit(False))
    status = F.when(in_y & in_c, "both").when(in_y, "yield_only").otherwise("climate_only")
    return both.select("name", in_y.alias("in_yield"), in_c.alias("in_climate"), status.alias("status"))


def scenario_key_diff(climate: DataFrame, base: str = HISTORICAL) -> DataFrame:
    """Departments each scenario lacks ('missing') or adds ('extra') compared with ``base``.

    One grouping by department collects the scenarios it appears in; the scenario list is a
    small one-row array. No scenario × department grid is built.
    """
    pairs = climate.select("scenario", "nom_dep").distinct()
    per_dep = pairs.groupBy("nom_dep").agg(F.collect_set("scenario").alias("_in"))
    others = pairs.filter(F.col("scenario") != base).agg(F.collect_set("scenario").alias("_all"))
    joined = attach_scalars(per_dep, others)
    in_base = F.array_contains("_in", base)
    missing = joined.filter(in_base).select(
        "nom_dep", F.explode(F.array_except("_all", "_in")).alias("scenario"), F.lit("missing").alias("status")
    )
    extra = joined.filter(~in_base).select(
        "nom_dep", F.explode(F.array_remove("_in", base)).alias("scenario"), F.lit("extra").alias("status")
    )
    return missing.unionByName(extra).select("scenario", "nom_dep", "status")


def unmatched_key_profile(typed: DataFrame, climate: DataFrame) -> DataFrame:
    """Row counts, present yields, means and years of names found on one side only."""
    overlap = key_overlap(typed, climate).filter(F.col("status") != "both")
    ystats = typed.groupBy(strip_space(F.col("department")).alias("name")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("yield").alias("n_yield"),
        F.avg("yield").alias("yield_mean"),
        F.avg("area").alias("area_mean"),
        F.array_sort(F.collect_set("year")).alias("_yyears"),
    )
    cyears = climate.filter(F.col("scenario") == HISTORICAL).groupBy(strip_space(F.col("nom_dep")).alias("name")).agg(
        F.array_sort(F.collect_set("year")).alias("_cyears")
    )
    j = overlap.join(ystats, "name", "left").join(cyears, "name", "left")
    yo = F.col("status") == "yield_only"
    return j.select(
        "status",
        "name",
        F.when(yo, F.col("n_rows")).alias("n_rows"),
        F.when(yo, F.col("n_yield")).alias("n_yield"),
        F.when(yo, F.col("yield_mean")).alias("yield_mean"),
        F.when(yo, F.col("area_mean")).alias("area_mean"),
        F.when(yo, F.col("_yyears")).otherwise(F.col("_cyears")).cast("array<int>").alias("years"),
    )


def mismatch_impact(typed: DataFrame, climate: DataFrame) -> DataFrame:
    """Yield rows with and without a historical climate name; unmatched split by missing yield."""
    names = climate_names(climate).withColumn("_m", F.lit(True))
    flagged = typed.join(names, strip_space(F.col("department")) == F.col("name"), "left")
    matched = F.coalesce(F.col("_m"), F.lit(False))
    agg = flagged.agg(
        F.count(F.lit(1)).alias("_all"),
        F.count_if(matched).alias("matched"),
        F.count_if(~matched & F.col("yield").isNotNull()).alias("unmatched_with_yield"),
        F.count_if(~matched & F.col("yield").isNull()).alias("unmatched_null_yield"),
    )
    cats = ("matched", "unmatched_with_yield", "unmatched_null_yield")
    structs = [F.struct(F.lit(c).alias("category"), F.col(c).alias("n_rows")) for c in cats]
    out = agg.select("_all", F.explode(F.array(*structs)).alias("_s"))
    return out.select(
        F.col("_s.category").alias("category"),
        F.col("_s.n_rows").cast("bigint").alias("n_rows"),
        F.try_divide(F.lit(100.0) * F.col("_s.n_rows"), F.col("_all")).alias("pct"),
    )


def year_overlap(typed: DataFrame, climate: DataFrame) -> DataFrame:
    """Harvest years against historical climate years, with the yield rows of each year."""
    y = typed.filter(F.col("year").isNotNull()).groupBy("year").agg(F.count(F.lit(1)).alias("yield_rows"))
    c = climate.filter(F.col("scenario") == HISTORICAL).select("year").distinct().withColumn("_c", F.lit(True))
    j = y.withColumn("_y", F.lit(True)).join(c, "year", "full")
    return j.select(
        "year",
        F.coalesce(F.col("_y"), F.lit(False)).alias("in_yield"),
        F.coalesce(F.col("_c"), F.lit(False)).alias("in_climate"),
        F.coalesce(F.col("yield_rows"), F.lit(0)).cast("bigint").alias("yield_rows"),
    )


def _substrings(df: DataFrame, col: str, out: str) -> DataFrame:
    """Every substring of ``col``, the empty one included (names are short, so this stays small per name)."""
    length = F.length(F.col(col))
    starts = df.select("*", F.explode(F.sequence(F.lit(1), F.greatest(length, F.lit(1)))).alias("_start"))
    spans = starts.select(
        "*", F.explode(F.sequence(F.lit(0), F.greatest(length - F.col("_start") + 1, F.lit(0)))).alias("_len")
    )
    return spans.select(*df.columns, F.substring(F.col(col), F.col("_start"), F.col("_len")).alias(out)).drop_duplicates()


def fuzzy_key_candidates(typed: DataFrame, climate: DataFrame) -> DataFrame:
    """Climate names equal to a yield-only name after simple folding, or containing / contained in it.

    Containment is found with equi-joins on exploded substrings rather than a theta join, so the
    work grows with the number of names times their length, never with name pairs. A name that
    folds to the empty string is contained in every name.
    """
    overlap = key_overlap(typed, climate)
    left = overlap.filter(F.col("status") == "yield_only").select(F.col("name").alias("yield_name"))
    left = left.withColumn("yn", simple_name(F.col("yield_name")))
    right = climate_names(climate).select(F.col("name").alias("climate_name"))
    right = right.withColumn("cn", simple_name(F.col("climate_name")))
    same = left.join(right, left["yn"] == right["cn"]).select("yield_name", "climate_name", F.lit("same").alias("kind"))
    # climate name inside the yield name
    left_subs = _substrings(left, "yn", "_sub")
    inside_yield = left_subs.join(right, left_subs["_sub"] == right["cn"]).select("yield_name", "climate_name")
    # yield name inside the climate name
    right_subs = _substrings(right, "cn", "_sub")
    inside_climate = left.join(right_subs, left["yn"] == right_subs["_sub"]).select("yield_name", "climate_name")
    similar = inside_yield.unionByName(inside_climate).distinct().join(
        same.select("yield_name", "climate_name"), ["yield_name", "climate_name"], "left_anti"
    ).withColumn("kind", F.lit("similar"))
    return same.unionByName(similar)


def historical_metric_means(climate: DataFrame) -> DataFrame:
    """Per (nom_dep as stored, year) of historical rows: mean of each named metric's readings."""
    v = nan_to_null(F.col("value"))
    hist = climate.filter(F.col("scenario") == HISTORICAL)
    return hist.groupBy("nom_dep", "year").agg(
        *[F.avg(F.when(F.col("metric") == m, v)).alias(f"_{c}") for m, c in METRIC_COLUMNS.items()]
    )


def joined_with_climate(typed: DataFrame, climate: DataFrame) -> DataFrame:
    """Yield rows left-joined on (department as stored, year) to yearly historical metric means."""
    means = historical_metric_means(climate).withColumnRenamed("nom_dep", "_dep").withColumnRenamed("year", "_yr")
    j = typed.join(means, (F.col("department") == F.col("_dep")) & (F.col("year") == F.col("_yr")), "left")
    complete = F.col("_temp_mean").isNotNull() & F.col("_temp_max").isNotNull() & F.col("_precip").isNotNull()
    return j.withColumn("_with_climate", complete)


def join_loss_reasons(typed: DataFrame, climate: DataFrame) -> DataFrame:
    """Why yield rows lose climate in the left join: unknown department, unknown year, or other."""
    joined = joined_with_climate(typed, climate)
    lost = joined.filter(~F.col("_with_climate"))
    yield_only = key_overlap(typed, climate).filter(F.col("status") == "yield_only").select(
        F.col("name").alias("_yo"), F.lit(True).alias("_is_yo")
    )
    years = climate.filter(F.col("scenario") == HISTORICAL).select(F.col("year").alias("_hy")).distinct().withColumn(
        "_known_year", F.lit(True)
    )
    flagged = lost.join(yield_only, strip_space(F.col("department")) == F.col("_yo"), "left").join(
        years, F.col("year") == F.col("_hy"), "left"
    )
    reason = (
        F.when(F.coalesce(F.col("_is_yo"), F.lit(False)), F.lit("dept_not_in_climate"))
        .when(~F.coalesce(F.col("_known_year"), F.lit(False)), F.lit("year_not_in_climate"))
        .otherwise(F.lit("unknown"))
    )
    return flagged.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("n_rows"))


def usable_rows(typed: DataFrame, climate: DataFrame) -> DataFrame:
    """Joined rows with a yield, with all climate means, with both, and the rows lost."""
    j = joined_with_climate(typed, climate)
    has_y = F.col("yield").isNotNull()
    has_c = F.col("_with_climate")
    return j.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(has_y).alias("with_yield"),
        F.count_if(has_c).alias("with_climate"),
        F.count_if(has_y & has_c).alias("with_both"),
    ).withColumn("lost", F.col("n_rows") - F.col("with_both"))


def cleaning_funnel(recovered: DataFrame, typed: DataFrame, climate: DataFrame) -> DataFrame:
    """Cumulative survivors of the yield-cleaning rules, each applied to the previous survivors."""
    both = key_overlap(typed, climate).filter(F.col("status") == "both").select(
        F.col("name").alias("_nb"), F.lit(True).alias("_known_dep")
    )
    years = climate.filter(F.col("scenario") == HISTORICAL).select(F.col("year").alias("_hy")).distinct().withColumn(
        "_known_year", F.lit(True)
    )
    flagged = recovered.join(both, strip_space(F.col("department")) == F.col("_nb"), "left").join(
        years, F.col("year") == F.col("_hy"), "left"
    )
    s2 = F.col("yield").isNotNull()
    s3 = s2 & F.coalesce(F.col("_known_dep"), F.lit(False))
    s4 = s3 & F.coalesce(F.col("_known_year"), F.lit(False))
    s5 = s4 & F.coalesce(F.col("area") > 0, F.lit(False))
    agg = flagged.agg(
        F.count(F.lit(1)).alias("original"),
        F.count_if(s2).alias("non_null_yield"),
        F.count_if(s3).alias("known_department"),
        F.count_if(s4).alias("known_year"),
        F.count_if(s5).alias("positive_area"),
    )
    steps = ("original", "non_null_yield", "known_department", "known_year", "positive_area")
    structs = [F.struct(F.lit(i + 1).alias("step_order"), F.lit(s).alias("step"), F.col(s).alias("n_rows")) for i, s in enumerate(steps)]
    out = agg.select("original", F.explode(F.array(*structs)).alias("_s"))
    return out.select(
        F.col("_s.step_order").cast("int").alias("step_order"),
        F.col("_s.step").alias("step"),
        F.col("_s.n_rows").cast("bigint").alias("n_rows"),
        F.try_divide(F.lit(100.0) * F.col("_s.n_rows"), F.col("original")).alias("pct"),
    )


# ---------------------------------------------------------------- names across sources


def normalize_names(names: DataFrame) -> DataFrame:
    """Each distinct name under the three profiles, as (name, profile, normalized)."""
    distinct = names.select("name").filter(F.col("name").isNotNull()).distinct()
    wide = distinct.select(
        "name",
        normalize(F.col("name"), "dashboard").alias("dashboard"),
        normalize(F.col("name"), "map").alias("map"),
        normalize(F.col("name"), "simple").alias("simple"),
    )
    structs = [F.struct(F.lit(p).alias("profile"), F.col(p).alias("normalized")) for p in ("dashboard", "map", "simple")]
    return wide.select("name", F.explode(F.array(*structs)).alias("_s")).select(
        "name", "_s.profile", "_s.normalized"
    )


def name_lookup(regions: DataFrame) -> DataFrame:
    """Dashboard key → official map name; the feature with the largest index wins; collisions flagged."""
    named = with_normalized(regions.filter(F.col("name").isNotNull()), "name", "dashboard", "name_key")
    return named.groupBy("name_key").agg(
        F.max_by("name", "feature_index").alias("official_name"),
        F.count_distinct("name").alias("n_names"),
    ).withColumn("collision", F.col("n_names") > 1)


def align_names(departments: DataFrame, lookup: DataFrame) -> DataFrame:
    """Attach the official map name to each ``department``; unmatched names get null."""
    keyed = with_normalized(departments, "department", "dashboard", "dep_norm")
    keys = lookup.select(F.col("name_key"), F.col("official_name").alias("department_geo"))
    j = keyed.join(keys, keyed["dep_norm"] == keys["name_key"], "left").drop("name_key")
    return j.withColumn("matched", F.col("department_geo").isNotNull())


def rescue_yields(recovered: DataFrame, gold: DataFrame) -> DataFrame:
    """Harvests without climate only because the climate feed spells their department differently.

    Names are compared under the dashboard profile. A harvest is rescued if exactly one name of the historical climate
    matches and has that year; names that fold to nothing match none.
    """
    climate = gold.filter(F.col("scenario") == HISTORICAL).select("nom_dep", "year")
    complete = F.col("department").isNotNull() & F.col("year").isNotNull() & F.col("yield").isNotNull()
    lost = recovered.filter(complete).join(climate.withColumnRenamed("nom_dep", "department"), ["department", "year"], "left_anti")
    forms = with_normalized(climate.select("nom_dep").distinct(), "nom_dep", "dashboard", "_form").filter(F.col("_form") != "")
    single = forms.groupBy("_form").agg(F.min("nom_dep").alias("nom_dep"), F.count("*").alias("_n")).filter(F.col("_n") == 1)
    found = with_normalized(lost, "department", "dashboard", "_form").join(single, "_form").join(climate, ["nom_dep", "year"], "left_semi")
    return found.select("unnamed_0", "department", "nom_dep", "year", "yield")

