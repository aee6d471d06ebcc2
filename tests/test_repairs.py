"""Gap filling, rescued harvests and in-season predictions on small invented tables."""

import math
import random
from datetime import datetime

from pyspark.sql import functions as F

from agroclimate.config import GOLD_FEATURES
from agroclimate.operators import features as ft
from agroclimate.operators import gaps as gp
from agroclimate.operators import reconcile as rc
from agroclimate.operators import selection as sel
from agroclimate.plans import repairs
from tests.test_outlook import GOLD, gold_row

SILVER = "scenario string, nom_dep string, code_dep string, year int, time timestamp_ntz, precip double, temp_max double, temp_mean double"
SHAPES = "feature_index long, properties struct<code:string,nom:string>, geometry struct<type:string,coordinates:array<array<array<double>>>>"


def square(index, code, lon, lat):
    # the extra corner lies inside the box, so that a mean of corners would be off its centre
    corners = [[lon - 1, lat - 1], [lon + 1, lat - 1], [lon + 1, lat + 1], [lon + 0.9, lat + 0.9], [lon - 1, lat + 1]]
    return (index, (code, code), ("Polygon", [corners]))


def metres(a, b):
    (x, y), (u, v) = ([math.radians(n) for n in p] for p in (a, b))
    inner = math.sin(y) * math.sin(v) + math.cos(y) * math.cos(v) * math.cos(x - u)
    return 6_371_000 * math.acos(min(1.0, inner))


def test_gaps_are_filled_as_by_brute_force(spark):
    rng = random.Random(5)
    places = {"01": (2.0, 46.0), "02": (3.0, 46.0), "03": (1.0, 46.0), "04": (2.0, 49.0), "05": (7.0, 44.0)}
    departments = [("B", "01"), ("D", "02"), ("C", "03"), ("A", "04"), ("E", "05"), ("F", "99")]  # C and D are equally far from B
    days = [("historical", datetime(2000 + y, m, d)) for y in range(2) for m in (1, 2) for d in range(1, 8)]
    days += [("ssp1_2_6", datetime(2030, 1, d)) for d in range(1, 9)]
    rows = []
    for scenario, day in days:
        for name, code in departments:
            values = [None if rng.random() < 0.5 else rng.uniform(0, 30) for _ in range(3)]
            if rng.random() < 0.8 and any(v is not None for v in values):
                rows.append((scenario, name, code, day.year, day, *values))
    shapes = [square(0, "01", 60.0, 10.0)] + [square(i + 1, code, *at) for i, (code, at) in enumerate(places.items())]
    found = gp.fill_climate_gaps(spark.createDataFrame(rows, SILVER), gp.department_positions(spark.createDataFrame(shapes, SHAPES)))

    known = {(s, n, t): values for s, n, _, _, t, *values in rows}

    def usual(name, month, k):
        own = [v[k] for (s, n, t), v in known.items() if s == "historical" and n == name and t.month == month and v[k] is not None]
        return sum(own) / len(own) if own else None

    expected = {}
    for scenario, day in days:
        for name, code in departments:
            values = list(known.get((scenario, name, day), [None] * 3))
            filled = []
            for k, column in enumerate(gp.READINGS):
                donors = [(metres(places[code], places[c]), n) for n, c in departments if code in places and c in places
                          and n != name and known.get((scenario, n, day), [None] * 3)[k] is not None]
                if values[k] is None and donors:
                    donor = min(n for away, n in donors if away <= min(donors)[0] + 1)
                    ours, theirs = usual(name, day.month, k), usual(donor, day.month, k)
                    shift = ours - theirs if k and ours is not None and theirs is not None else 0
                    values[k] = known[scenario, donor, day][k] + shift
                    filled.append(column)
            expected[scenario, name, day] = ([v if v is None else round(v, 6) for v in values], filled)
    got = {(r.scenario, r.nom_dep, r.time): ([v if v is None else round(v, 6) for v in tuple(r)[5:8]], r.filled) for r in found.collect()}
    assert got == expected and found.count() == len(expected)


def test_filled_climate_feeds_the_yearly_features(spark, tmp_path):
    day = datetime(2000, 4, 1)
    rows = [("historical", "A", "01", 2000, day, 25.0, 300.0, 290.0), ("historical", "B", "02", 2000, day, None, None, 280.0)]
    shapes = spark.createDataFrame([square(0, "01", 2.0, 46.0), square(1, "02", 3.0, 46.0)], SHAPES)
    repairs.fill_climate_gaps_job(spark.createDataFrame(rows, SILVER), shapes, str(tmp_path))
    yearly = {r.nom_dep: r for r in spark.read.parquet(f"{tmp_path}/features").collect()}
    assert yearly["B"].heavy_rain_days_count == 1 and yearly["B"].temp_mean_growing == 280.0
    empty = repairs.fill_climate_gaps_job(spark.createDataFrame([], SILVER), shapes, f"{tmp_path}/none")
    assert empty.count() == 0


def test_misspelled_departments_are_rescued(spark, tmp_path):
    names = [("Caslac_Nord", 2010), ("Val-d'Orne", 2010), ("Val d Orne", 2011), ("Côte", 2009), ("--", 2010)]
    gold = spark.createDataFrame([gold_row("historical", name, year, 1.0) for name, year in names] + [gold_row("s", "Other", 2010, 1.0)], GOLD)
    harvests = [
        (1, " CASLAC_NORD", 2010, 5.0), (1, " CASLAC_NORD", 2010, 5.0), (2, "caslac nord", 2011, 5.0), (3, "Caslac_Nord", 2010, 6.0),
        (4, "VAL D'ORNE", 2010, 5.0), (5, "cote", 2009, None), (6, "cote", None, 5.0), (7, None, 2010, 5.0), (8, " ", 2010, 5.0),
        (9, "other", 2010, 5.0), (10, "COTE", 2009, 7.0),
    ]
    recovered = spark.createDataFrame(harvests, "unnamed_0 long, department string, year int, yield double")
    silver = recovered.where("department = 'Caslac_Nord'").withColumnRenamed("department", "nom_dep")
    found = repairs.rescue_yield_rows_job(recovered, silver, gold, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == [
        (1, " CASLAC_NORD", "Caslac_Nord", 2010, 5.0), (1, " CASLAC_NORD", "Caslac_Nord", 2010, 5.0), (10, "COTE", "Côte", 2009, 7.0),
    ]
    training = spark.read.parquet(f"{tmp_path}/training")
    assert training.columns == ["nom_dep", "year", "yield", *GOLD_FEATURES, "split"]
    assert sorted(r["yield"] for r in training.collect()) == [5.0, 5.0, 6.0, 7.0]
    assert rc.rescue_yields(recovered, gold.limit(0)).count() == 0


def test_outlook_knows_nothing_of_later_weather_or_harvests(spark, tmp_path):
    rng = random.Random(3)
    days, harvests = [], []
    for d in range(3):
        for year in range(1990, 2015):
            heat = rng.gauss(0, 3)
            harvests.append((f"d{d}", year, d + heat, "train" if year <= 2011 else "validation"))
            for month in range(1, 13):
                value = 280 + (heat if month == 5 else rng.gauss(0, 1))
                days.append(("historical", f"d{d}", f"{d}", year, datetime(year, month, 15), 1.0, value + 5, value))
    harvests += [("d0", 2012, 1.0, "validation"), ("new", 2012, 1.0, "validation")]
    silver = spark.createDataFrame(days, SILVER)
    rows = spark.createDataFrame(harvests, "nom_dep string, year int, yield double, split string")

    def run(rows, silver, name, months=(4, 5)):
        return sel.in_season_outlook(rows, ft.season_weather(silver), f"{tmp_path}/{name}", months)

    def predictions(found):
        return sorted((r.cutoff_month, r.nom_dep, r.year, round(r.prediction, 9)) for r in found.collect())

    first = run(rows, silver, "first")
    assert first.count() == 2 * rows.where("split = 'validation'").count()
    assert all(math.isfinite(r.prediction) for r in first.collect())
    errors = {r.cutoff_month: r.rmse for r in spark.read.parquet(f"{tmp_path}/first/metrics").collect()}
    assert errors[5] < errors[4] / 2  # the weather of May decides these harvests

    later = silver.withColumn("temp_mean", F.when(F.month("time").between(5, 8), 0.0).otherwise(F.col("temp_mean")))
    other = rows.withColumn("yield", F.when(F.col("split") == "validation", F.col("yield") + 9).otherwise(F.col("yield")))
    assert predictions(run(other, later, "second", [4])) == [p for p in predictions(first) if p[0] == 4]
