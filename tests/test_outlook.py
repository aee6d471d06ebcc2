"""Anomalies, trends, drivers and analogues on small invented tables."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from agroclimate.config import GOLD_FEATURES
from agroclimate.operators import analogues as an
from agroclimate.operators import anomalies as am
from agroclimate.operators import reporting as rp

GOLD = "scenario string, nom_dep string, year int, " + ", ".join(f"{c} double" for c in GOLD_FEATURES) + ", n_temp_max long, n_precip long"


def gold_row(scenario, dep, year, value, n_temp=1, n_precip=1, **other):
    return (scenario, dep, year, *(other.get(c, value) for c in GOLD_FEATURES), n_temp, n_precip)


def test_anomalies_tell_absent_readings_from_zeros(spark):
    rows = [gold_row("historical", "A", 2000 + i, float(v)) for i, v in enumerate((1, 2, 3))]
    rows += [gold_row("ssp5_8_5", "A", 2040, 5.0), gold_row("ssp5_8_5", "A", 2041, 0.0, 0, 0), gold_row("ssp5_8_5", "B", 2040, 5.0)]
    rows += [gold_row("historical", "C", 2000, 0.1), gold_row("historical", "C", 2001, 0.1), gold_row("historical", "D", 2000, 1.0)]
    found = {(r.nom_dep, r.year, r.feature): r for r in am.climate_anomalies(spark.createDataFrame(rows, GOLD)).collect()}
    assert len(found) == len(rows) * 16
    assert (found["A", 2040, "heat_days_count"].z, found["A", 2040, "heat_days_count"].extreme) == (3.0, True)
    assert found["A", 2041, "heat_days_count"].value is None and found["A", 2041, "winter_precip_total"].z is None
    assert found["A", 2041, "temp_mean_growing"].z == -2.0 and not found["A", 2041, "temp_mean_growing"].extreme
    assert found["B", 2040, "heat_days_count"].z is None
    assert found["C", 2000, "heat_days_count"].hist_std == 0.0 and found["C", 2000, "heat_days_count"].z is None
    assert found["D", 2000, "heat_days_count"].hist_std is None


def test_harvests_against_their_trend(spark):
    yields = [("A", 2001, 4.0), ("A", 2002, 5.0), ("A", 2003, 9.0), ("A", 2003, 9.0), ("B", 2001, 1.0), ("B", 2002, 2.0)]
    training = spark.createDataFrame(yields, "nom_dep string, year int, yield double")
    zs = [("A", 2001, "b", 3.0), ("A", 2001, "a", -3.0), ("A", 2001, "c", None), ("A", 2002, "a", None)]
    anomalies = spark.createDataFrame([("historical", *z, abs(z[3] or 0) > 2) for z in zs],
                                      "scenario string, nom_dep string, year int, feature string, z double, extreme boolean")
    found = {(r.nom_dep, r.year): r for r in am.explain_harvests(training, anomalies).collect()}
    assert [round(found["A", y].trend_yield, 9) for y in (2001, 2002, 2003)] == [3.5, 6.0, 8.5]
    assert [round(found["A", y].gap, 9) for y in (2001, 2002, 2003)] == [0.5, -1.0, 0.5]
    assert tuple(found["A", 2001])[5:] == (2, "a", -3.0)
    assert tuple(found["A", 2002])[5:] == tuple(found["A", 2003])[5:] == (0, None, None)
    assert found["B", 2001].trend_yield is None and found["B", 2001].gap is None


def test_bounds_of_the_training_rows_are_inside(spark):
    training = spark.createDataFrame([gold_row("", "A", 2000, 1.0), gold_row("", "A", 2001, 3.0)], GOLD)
    rows = [gold_row("ssp1_2_6", "A", 2030, 3.0, heat_days_count=3.0 + 1e-10, temp_std_growing=None),
            gold_row("ssp1_2_6", "B", 2030, 1.0, heat_days_count=3.1, freeze_days_count=0.0, dry_periods_count=0.5)]
    found = {r.nom_dep: tuple(r)[3:] for r in am.extrapolation_check(spark.createDataFrame(rows, GOLD), training).collect()}
    assert found == {"A": (0, [], [], True), "B": (3, ["dry_periods_count", "freeze_days_count"], ["heat_days_count"], False)}


def test_feature_effects_are_those_of_ridge_regression(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(90, 16)) * np.arange(1, 17)
    x[:, 5] = 7.0
    deps, years = np.arange(90) % 4, 1990 + np.arange(90) // 4
    y = x @ rng.normal(size=16) + 50 * deps
    rows = [(f"d{d}", int(t), float(v), *map(float, own)) for d, t, v, own in zip(deps, years, y, x)]
    schema = "nom_dep string, year int, yield double, " + ", ".join(f"{c} double" for c in GOLD_FEATURES)
    incomplete = [("d0", 2000, 1e6, *[None] * 16)]
    found = {r.feature: r.effect for r in am.feature_effects(spark.createDataFrame(rows + incomplete, schema), 2.0).collect()}

    table = np.column_stack([y, years, x])
    for d in range(4):
        table[deps == d] -= table[deps == d].mean(0)
    target, own = table[:, 0], table[:, 1:]
    scale = np.sqrt((own**2).mean(0))
    used = scale > 1e-9
    own = own[:, used] / scale[used]
    effects = np.zeros(17)
    effects[used] = np.linalg.solve(own.T @ own + 2 * np.eye(used.sum()), own.T @ target) / scale[used]
    assert np.allclose([found[c] for c in GOLD_FEATURES], effects[1:])
    assert found[GOLD_FEATURES[5]] == 0
    assert am.feature_effects(spark.createDataFrame(incomplete, schema)).count() == 0


@pytest.mark.parametrize("bins", [2, 3, 6])
def test_nearest_neighbours_match_brute_force(spark, bins):
    rng = random.Random(bins)
    others = [(f"n{i}", [rng.gauss(0, 1) for _ in range(3)]) for i in range(150)]
    others += [("a-tie", others[7][1]), ("z-tie", others[9][1])] + [(f"same{i}", [5.0] * 3) for i in range(60)]
    points = [(str(i), [rng.gauss(0, 3) for _ in range(3)]) for i in range(80)] + [("on", others[7][1]), ("far", [90.0, 0.0, 5.0])]
    found = an.nearest_neighbours(
        spark.createDataFrame(points, "id string, at array<double>"), spark.createDataFrame(others, "name string, at array<double>"), 3, bins
    )
    expected = {}
    for name, at in points:
        best = min(math.dist(at, other) for _, other in others)
        expected[name] = (min(other for other, own in others if math.dist(at, own) <= best + 1e-9), round(best, 9))
    assert {r.id: (r.name, round(r.distance, 9)) for r in found.collect()} == expected


def test_no_analogues_without_varied_pasts(spark):
    rows = [gold_row("historical", dep, 2000, 1.0) for dep in "AB"] + [gold_row("ssp5_8_5", "A", 2045, 1.0)]
    yields = spark.createDataFrame([("A", 3.0)], "nom_dep string, yield double")
    gold = spark.createDataFrame(rows, GOLD)
    assert an.climate_analogues(gold, yields).count() == 0
    varied = gold.withColumns({c: F.when(F.col("nom_dep") == "A", 1.0).otherwise(2.0) for c in an.ANALOGUE_FEATURES})
    assert [tuple(r)[2:] for r in an.climate_analogues(varied, yields).collect()] == [("A", 0.0, 0.0, 3.0, 3.0)]


def test_forecasts_against_later_harvests(spark):
    harvests = [("Côte-Nord", 2013, 4.0), ("cote_nord ", 2014, 6.0), ("Cote_Nord", 2015, 5.0), ("COTE NORD", 2016, 7.0), (" ", 2015, 9.0), ("B", 2015, 1.0)]
    forecasts = [("s1", "Cote_Nord", 2015, 6.0), ("s1", "Cote_Nord", 2016, 6.0), ("s1", "B", 2015, 3.0), ("s1", "", 2015, 3.0), ("s2", "Z", 2015, 1.0)]
    found = rp.verify_forecasts(
        spark.createDataFrame(harvests, "department string, year int, yield double"),
        spark.createDataFrame(forecasts, "scenario string, department string, year int, yield_pred double"),
    )
    rows = {r.scenario: tuple(r)[1:] for r in found.collect()}
    assert rows["s1"][:4] == (2, 0.0, 1.0, 1.0) and math.isclose(rows["s1"][4], 2**0.5)
    assert rows["s2"] == (0, None, None, None, None)
