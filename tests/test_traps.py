"""Hand-computed cases for the edge rules of cleaning, features, profiles and reports.

All inputs here are small invented rows built by the test itself.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from agroclimate.functions import names
from agroclimate.functions.numbers import parse_integral, parse_number
from agroclimate.operators import cleaning as cl
from agroclimate.operators import features as ft
from agroclimate.operators import impact as im
from agroclimate.operators import quality as q
from agroclimate.operators import reporting as rp
from agroclimate.operators import stats as st
from agroclimate.sources.loaders import load_forecasts, load_history

SILVER_SCHEMA = "scenario string, nom_dep string, code_dep string, year int, time timestamp_ntz, precip double, temp_max double, temp_mean double"


def day(y, m, d):
    return dt.datetime(y, m, d, 12)


def silver(spark, rows):
    return spark.createDataFrame(rows, SILVER_SCHEMA)


def precip_days(spark, start, values, dep="A"):
    rows = []
    for i, p in enumerate(values):
        t = start + dt.timedelta(days=i)
        rows.append(("historical", dep, "01", t.year, t, p, 290.0, 285.0))
    return rows


def test_number_rule(spark):
    df = spark.createDataFrame([("1,5",), (" 2 ",), ("1e2",), ("NA",), ("nan",), ("",), (None,), ("1994.0",), ("1994.5",)], "s string")
    got = df.select(parse_number(F.col("s")).alias("n"), parse_integral(F.col("s")).alias("i")).collect()
    assert [r["n"] for r in got] == [None, 2.0, 100.0, None, None, None, None, 1994.0, 1994.5]
    assert [r["i"] for r in got] == [None, 2, 100, None, None, None, None, 1994, None]


def test_recover_yield(spark):
    raw = spark.createDataFrame(
        [(1, "A", "2000", None, "10", "55"), (2, "A", "2000", None, "0", "55"), (3, "A", "2000", "4", "10", "55")],
        "unnamed_0 bigint, department string, year string, yield string, area string, production string",
    )
    out = cl.recover_yield(cl.coerce_yield_numbers(raw)).orderBy("unnamed_0").collect()
    assert [r["yield"] for r in out] == [5.5, None, 4.0]
    assert [r["recovered"] for r in out] == [True, False, False]


def test_restrict_keeps_padded_names_then_gold_join_drops_them(spark):
    climate = spark.createDataFrame(
        [("historical", "A", "01", day(2000, 1, 1), 2000, "precipitation", 1.0),
         ("historical", "B", "02", day(2001, 1, 1), 2001, "precipitation", 1.0)],
        "scenario string, nom_dep string, code_dep string, time timestamp_ntz, year int, metric string, value double",
    )
    raw = spark.createDataFrame(
        [(1, "A", "2001", "5", "1", "5"), (2, " A ", "2000", "5", "1", "5")],
        "unnamed_0 bigint, department string, year string, yield string, area string, production string",
    )
    kept = cl.silver_yields(raw, climate)
    assert sorted(r["nom_dep"] for r in kept.collect()) == [" A ", "A"]
    gold = ft.gold_features(cl.climate_silver(climate))
    assert ft.training_split(kept, gold).count() == 0


def test_pivot_averages_then_clips(spark):
    climate = spark.createDataFrame(
        [("historical", "A", "01", day(2000, 1, 1), 2000, "precipitation", -3.0),
         ("historical", "A", "01", day(2000, 1, 1), 2000, "precipitation", 1.0),
         ("historical", "A", "01", day(2000, 1, 2), 2000, "near_surface_air_temperature", 280.0),
         ("historical", "A", "01", day(2000, 1, 3), 2000, "surface_wind_speed", 3.0),
         ("historical", "A", "01", day(2000, 1, 4), 2000, "precipitation", float("nan"))],
        "scenario string, nom_dep string, code_dep string, time timestamp_ntz, year int, metric string, value double",
    )
    out = {r["time"].day: r for r in cl.climate_silver(climate).collect()}
    assert set(out) == {1, 2}
    assert out[1]["precip"] == 0.0
    assert out[2]["precip"] is None and out[2]["temp_mean"] == 280.0


@pytest.mark.parametrize(
    "values, count, longest",
    [
        ([0.0] * 6 + [1.0] + [0.0] * 7 + [0.1] + [0.0] * 15, 2, 15),
        ([0.0] * 4 + [None] + [0.0] * 4, 0, 4),
    ],
)
def test_dry_spells(spark, values, count, longest):
    out = ft.dry_spells(silver(spark, precip_days(spark, dt.datetime(2001, 3, 1, 12), values))).collect()
    assert (out[0]["dry_periods_count"], out[0]["max_dry_spell_days"]) == (count, longest)


def test_dry_spell_absent_date_does_not_break_run(spark):
    rows = precip_days(spark, dt.datetime(2001, 3, 1, 12), [0.0] * 4)
    rows += precip_days(spark, dt.datetime(2001, 3, 6, 12), [0.0] * 4)
    out = ft.dry_spells(silver(spark, rows)).collect()[0]
    assert (out["dry_periods_count"], out["max_dry_spell_days"]) == (1, 8)


def test_dry_spell_cut_at_year_end(spark):
    rows = precip_days(spark, dt.datetime(2001, 12, 27, 12), [0.0] * 10)
    out = {r["year"]: (r["dry_periods_count"], r["max_dry_spell_days"]) for r in ft.dry_spells(silver(spark, rows)).collect()}
    assert out == {2001: (0, 5), 2002: (0, 5)}


def test_extreme_days_strict_and_null(spark):
    rows = [
        ("historical", "A", "01", 2001, day(2001, 1, 1), 20.0, 273.15, 270.0),
        ("historical", "A", "01", 2001, day(2001, 1, 2), None, 303.15, 300.0),
        ("historical", "A", "01", 2001, day(2001, 1, 3), None, None, 300.0),
    ]
    out = ft.extreme_days(silver(spark, rows)).collect()[0]
    assert (out["freeze_days_count"], out["heat_days_count"], out["heavy_rain_days_count"]) == (0, 0, 0)


def test_winter_and_seasons_on_daily_rain(spark):
    rows = precip_days(spark, dt.datetime(2001, 1, 1, 12), [1.0] * 730)
    s = silver(spark, rows)
    winter = {r["year"]: r["winter_precip_total"] for r in ft.winter_precip(s).collect()}
    assert winter == {2001: 59.0, 2002: 181.0, 2003: 122.0}
    gold = {r["year"]: r for r in ft.gold_features(s).collect()}
    assert set(gold) == {2001, 2002}
    assert gold[2002]["winter_precip_total"] == 181.0
    assert gold[2001]["total_precip_growing"] == 153.0 and gold[2001]["total_precip_non_growing"] == 212.0


def test_season_with_one_null_rain_row(spark):
    rows = [("historical", "A", "01", 2001, day(2001, 4, 1), None, 290.0, 285.0)]
    out = ft.seasonal_stats(silver(spark, rows)).collect()[0]
    assert out["total_precip_growing"] == 0.0
    assert out["temp_std_growing"] is None
    assert out["temp_mean_non_growing"] is None and out["total_precip_non_growing"] is None


def test_gold_equals_families_joined(spark, sf001):
    from agroclimate.plans import cleaning as pc

    s = pc.silver_climate_frame(spark, sf001)
    fused = ft.gold_features(s)
    parts = (
        ft.dry_spells(s).join(ft.extreme_days(s), ["scenario", "nom_dep", "year"])
        .join(ft.seasonal_stats(s), ["scenario", "nom_dep", "year"])
        .join(ft.winter_precip(s), ["scenario", "nom_dep", "year"], "left")
        .select(*fused.columns)
    )

    def rounded(df):  # sums added in another order differ in the last bits
        return df.select(*[F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])

    assert rounded(fused).exceptAll(rounded(parts)).count() == 0
    assert rounded(parts).exceptAll(rounded(fused)).count() == 0
    assert fused.groupBy("scenario", "nom_dep", "year").count().filter("count > 1").count() == 0


def test_iqr_fences_and_histogram(spark):
    typed = spark.createDataFrame(
        [(i, "A", 2000, float(v)) for i, v in enumerate([1, 2, 3, 4, 100])],
        "unnamed_0 bigint, department string, year int, yield double",
    )
    out = q.iqr_outliers(typed).collect()
    assert [r["yield"] for r in out] == [100.0]
    assert (out[0]["lower_fence"], out[0]["upper_fence"]) == (-1.0, 7.0)
    vals = spark.createDataFrame([(float(v),) for v in range(5)], "yield double")
    assert [r["n"] for r in q.histogram(vals, bins=2).orderBy("bin").collect()] == [2, 3]


def test_name_profiles(spark):
    df = spark.createDataFrame([("Côte-d’Or",), ("Seine_Saint_Denis",), ("Seine_SeineOise",), ("Cote_d_Or",), ("Haute_Corse",)], "n string")
    got = df.select("n", names.dashboard_name(F.col("n")).alias("d"), names.map_name(F.col("n")).alias("m")).collect()
    d = {r["n"]: r["d"] for r in got}
    m = {r["n"]: r["m"] for r in got}
    assert d["Côte-d’Or"] == "cote d or" and d["Seine_Saint_Denis"] == "seine st denis" and d["Seine_SeineOise"] == "yvelines"
    assert m["Côte-d’Or"] == "cote d'or" and m["Cote_d_Or"] == "cote d'or" and m["Haute_Corse"] == "haute-corse"


def test_quadratic_fit_exact(spark):
    df = spark.createDataFrame([(0.0, 1.0), (1.0, 6.0), (2.0, 17.0), (3.0, 34.0)], "x double, y double")
    out = st.quadratic_fit(df, F.col("x"), F.col("y")).orderBy("i").collect()
    assert len(out) == 100
    assert math.isclose(out[0]["a"], 3.0) and math.isclose(out[0]["b"], 2.0) and math.isclose(out[0]["c"], 1.0)
    assert math.isclose(out[-1]["fitted"], 34.0)


def test_growth_projection_and_weighted_yield(spark):
    fc = spark.createDataFrame([("A", 2016, "ssp1_2_6", 5.0)], "department string, year int, scenario string, yield_pred double")
    base = spark.createDataFrame([("A", 100.0)], "department string, area_baseline double")
    r = rp.project_growth(fc, base, 10.0).collect()[0]
    assert math.isclose(r["area_adj"], 121.0) and math.isclose(r["production_pred"], 605.0)
    hist = spark.createDataFrame([(2000, 5.0, 100.0, 500.0), (2000, None, 100.0, None)], "year int, yield double, area double, production double")
    assert rp.historical_kpis(hist).collect()[0]["weighted_yield"] == 2.5


def test_land_carbon_and_reallocation(spark):
    land = spark.createDataFrame(
        [("a", 6.0, 6.0, 100.0), ("b", 5.0, 4.0, 100.0), ("c", 4.0, 2.0, 100.0)],
        "nom_dep string, hist_yield double, future_yield double, hist_area double",
    )
    land = land.withColumn("hist_production", F.col("hist_yield") * F.col("hist_area"))
    land = land.withColumn("future_area_needed", F.col("hist_production") / F.col("future_yield"))
    land = land.withColumn("extra_land_ha", F.col("future_area_needed") - F.col("hist_area"))
    assert im.carbon_cost(land).collect()[0]["extra_land_ha"] == 125.0
    r = im.reallocation_gain(land, n_dropped=1).collect()[0]
    assert (r["with_area"], r["land_saved"], r["co2_saved_t"], r["share_pct"]) == (305.0, 120.0, 12000.0, 96.0)
    assert im.reallocation_gain(land, n_dropped=3).count() == 0


def test_loaders_fail_on_missing_columns(spark):
    bad = spark.createDataFrame([("A",)], "department string")
    with pytest.raises(ValueError, match="year"):
        load_history(bad)
    with pytest.raises(ValueError, match="predicted_yield"):
        load_forecasts(spark.createDataFrame([("A", "s", 2020)], "nom_dep string, scenario string, year int"))


def test_missing_tiers_rank_is_dense_and_ordered(spark, sf01):
    from agroclimate.plans import profiling

    out = profiling.missing_tiers(spark, sf01).orderBy("rank").collect()
    assert [r["rank"] for r in out] == list(range(1, len(out) + 1))
    keys = [(-r["yield_missing"], r["department"]) for r in out]
    assert keys == sorted(keys)


def test_clean_column_names(spark):
    df = spark.createDataFrame([(1, 2.0)], "`Unnamed: 0` int, `Yield (t/ha)` double")
    assert cl.clean_column_names(df).columns == ["unnamed_0", "yield_tha"]
    with pytest.raises(ValueError, match="collide"):
        cl.clean_column_names(spark.createDataFrame([(1, 2)], "`A b` int, `a_b` int"))


def test_geojson_and_prediction_files(spark, tmp_path):
    import json

    from agroclimate.sources import loaders

    # an invented two-feature map and an invented prediction file
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"code": "01", "nom": "Côte-d’Or"}, "geometry": None},
        {"type": "Feature", "properties": {"code": "2A", "nom": "Corse-du-Sud"}, "geometry": None},
    ]}
    (tmp_path / "map.geojson").write_text(json.dumps(doc), encoding="utf-8")
    regions = loaders.read_geojson_regions(spark, str(tmp_path / "map.geojson")).orderBy("feature_index").collect()
    assert [(r["feature_index"], r["code"], r["name"]) for r in regions] == [(0, "01", "Côte-d’Or"), (1, "2A", "Corse-du-Sud")]
    (tmp_path / "p.csv").write_text("nom_dep,year,predicted_yield\nA ,2030,5.5\nB,2031,nan\n", encoding="utf-8")
    got = loaders.load_prediction_files(spark, {"ssp1_2_6": str(tmp_path / "p.csv")}).collect()
    assert [(r["department"], r["year"], r["scenario"], r["yield_pred"]) for r in got] == [("A", 2030, "ssp1_2_6", 5.5)]
    (tmp_path / "y.csv").write_text(";department;year;yield;area;production\n0;A;2001;5,2;10;52\n", encoding="utf-8")
    y = loaders.read_yield_export(spark, str(tmp_path / "y.csv"))
    assert y.columns == ["unnamed_0", "department", "year", "yield", "area", "production"]
    assert cl.coerce_yield_numbers(y).collect()[0]["yield"] is None


def test_inconsistent_yields_lists_all_rows_the_worst_first(spark):
    rows = [("A", 2000, 5.0, 10.0, 50.0), ("B", 2000, 5.0, 10.0, 60.0), ("C", 2000, 5.0, 10.0, 70.0),
            ("D", 2000, 5.0, 10.0, 52.0), ("E", 2000, 5.0, 0.0, 90.0), ("F", 2000, None, 10.0, 90.0)]
    rows = [(i, *row) for i, row in enumerate(rows + [("G", 2000, 5.0, 10.0, 40.0)] * 30)]
    typed = spark.createDataFrame(rows, "unnamed_0 bigint, department string, year int, yield double, area double, production double")
    found = q.inconsistent_yields(typed).collect()
    assert [r.department for r in found] == ["C", "B"] + ["G"] * 30
    assert (found[-1].yield_computed, found[-1].diff_pct) == (4.0, 20.0)


def test_national_yield_trend_weighs_rows_alike(spark):
    rows = [("A ", 2000, 4.0), ("A", 2000, 4.0), ("B", 2000, 7.0), ("B", 2001, None), ("A", 2001, 3.0), ("C", 2001, 9.0)]
    names = spark.createDataFrame([("A",), ("B",)], "name string")
    found = st.national_yield_trend(spark.createDataFrame(rows, "department string, year int, yield double"), names).collect()
    assert sorted(tuple(r)[:4] for r in found) == [(2000, 5.0, 3, 2), (2001, 3.0, 1, 1)]
    assert {round(r.r_year, 9) for r in found} == {-0.577350269}
