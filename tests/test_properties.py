"""Property tests against brute-force Python versions, on randomly generated small inputs."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from agroclimate.functions.numbers import parse_number
from agroclimate.operators import features as ft

SCHEMA = "scenario string, nom_dep string, code_dep string, year int, time timestamp_ntz, precip double, temp_max double, temp_mean double"

days = st.lists(
    st.tuples(st.sampled_from([1, 1, 1, 2, 5]), st.sampled_from([None, 0.0, 0.05, 0.0999, 0.1, 0.5, 25.0])),
    min_size=1,
    max_size=60,
)


def brute_force_spells(rows, min_days=7):
    """Walk the days in order; a run piece ends at a non-dry day or a year change."""
    out = {}
    run, year = 0, None
    for t, p in rows:
        if t.year != year:
            run, year = 0, t.year
            out.setdefault(year, [0, 0])
        if p is not None and p < 0.1:
            run += 1
            if run == min_days:
                out[year][0] += 1
            out[year][1] = max(out[year][1], run)
        else:
            run = 0
    return {y: tuple(v) for y, v in out.items()}


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seq=days, start=st.integers(min_value=0, max_value=40))
def test_dry_spells_match_brute_force(spark, seq, start):
    t = dt.datetime(2001, 11, 20, 12) + dt.timedelta(days=start)
    rows = []
    for step, p in seq:
        t = t + dt.timedelta(days=step)
        rows.append((t, p))
    df = spark.createDataFrame([("historical", "A", "01", r[0].year, r[0], r[1], 290.0, 285.0) for r in rows], SCHEMA)
    got = {r["year"]: (r["dry_periods_count"], r["max_dry_spell_days"]) for r in ft.dry_spells(df).collect()}
    assert got == brute_force_spells(rows)


LITERAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def brute_force_number(text):
    if text is None:
        return None
    t = text.strip()
    return float(t) if LITERAL.fullmatch(t) else None


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.text(alphabet="0123456789.,eE+- aNn", max_size=8)), min_size=1, max_size=200))
def test_number_rule_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = {r["i"]: r["n"] for r in df.select("i", parse_number(F.col("s")).alias("n")).collect()}
    assert got == {i: brute_force_number(v) for i, v in enumerate(values)}


def brute_force_winter(rows):
    """Sep–Dec count toward the next year, Jan–Feb toward their own year; null readings add 0."""
    totals = {}
    for t, p in rows:
        if t.month >= 9:
            wy = t.year + 1
        elif t.month <= 2:
            wy = t.year
        else:
            continue
        totals[wy] = totals.get(wy, 0.0) + (p or 0.0)
    return totals


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    seq=st.lists(
        st.tuples(st.integers(min_value=1, max_value=40), st.sampled_from([None, 0.0, 0.5, 1.0, 2.5])),
        min_size=1,
        max_size=40,
    ),
)
def test_winter_totals_match_brute_force(spark, seq):
    t = dt.datetime(2000, 6, 1, 12)
    rows = []
    for step, p in seq:
        t = t + dt.timedelta(days=step)
        rows.append((t, p))
    df = spark.createDataFrame([("historical", "A", "01", r[0].year, r[0], r[1], 290.0, 285.0) for r in rows], SCHEMA)
    expected = brute_force_winter(rows)
    got = {r["year"]: r["winter_precip_total"] for r in ft.winter_precip(df).collect()}
    assert got == expected
    years = {r[0].year for r in rows}
    gold = {r["year"]: r["winter_precip_total"] for r in ft.gold_features(df).collect()}
    assert gold == {y: expected.get(y) for y in years}


def brute_force_seasons(rows):
    """Per year: growing (Mar–Jul) and other-month statistics of temp_mean, rain totals, extreme counts."""
    import statistics

    out = {}
    for year in {t.year for t, *_ in rows}:
        rec = {}
        for name, in_season in (("growing", lambda m: 3 <= m <= 7), ("non_growing", lambda m: not 3 <= m <= 7)):
            part = [r for r in rows if r[0].year == year and in_season(r[0].month)]
            temps = [r[3] for r in part if r[3] is not None]
            rec[f"temp_mean_{name}"] = statistics.fmean(temps) if temps else None
            rec[f"temp_max_{name}"] = max(temps) if temps else None
            rec[f"temp_min_{name}"] = min(temps) if temps else None
            rec[f"temp_std_{name}"] = statistics.stdev(temps) if len(temps) >= 2 else None
            rec[f"total_precip_{name}"] = sum(r[1] or 0.0 for r in part) if part else None
        year_rows = [r for r in rows if r[0].year == year]
        rec["freeze_days_count"] = sum(1 for r in year_rows if r[2] is not None and r[2] < 273.15)
        rec["heat_days_count"] = sum(1 for r in year_rows if r[2] is not None and r[2] > 303.15)
        rec["heavy_rain_days_count"] = sum(1 for r in year_rows if r[1] is not None and r[1] > 20.0)
        out[year] = rec
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    seq=st.lists(
        st.tuples(
            st.integers(min_value=1, max_value=30),
            st.sampled_from([None, 0.0, 5.0, 20.0, 20.5]),
            st.sampled_from([None, 270.0, 273.15, 290.0, 303.15, 305.0]),
            st.sampled_from([None, 268.5, 280.25, 295.75]),
        ),
        min_size=1,
        max_size=40,
    ),
)
def test_seasons_and_extremes_match_brute_force(spark, seq):
    import math

    t = dt.datetime(2001, 1, 1, 12)
    rows = []
    for step, p, tmax, tmean in seq:
        t = t + dt.timedelta(days=step)
        rows.append((t, p, tmax, tmean))
    df = spark.createDataFrame([("historical", "A", "01", r[0].year, r[0], r[1], r[2], r[3]) for r in rows], SCHEMA)
    expected = brute_force_seasons(rows)
    got = {r["year"]: r.asDict() for r in ft.gold_features(df).collect()}
    assert set(got) == set(expected)
    for year, rec in expected.items():
        for key, want in rec.items():
            have = got[year][key]
            if want is None or have is None:
                assert want is None and have is None, (year, key, have, want)
            else:
                assert math.isclose(have, want, rel_tol=1e-9, abs_tol=1e-9), (year, key, have, want)


def _simple(name):
    return re.sub(r"[_\-']", " ", name.lower()).strip()


name_text = st.text(alphabet="abAB_-' ", max_size=6)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(yields=st.lists(name_text, min_size=1, max_size=8), climate=st.lists(name_text, min_size=1, max_size=8))
def test_fuzzy_candidates_match_brute_force(spark, yields, climate):
    from agroclimate.operators import reconcile as rc

    typed = spark.createDataFrame([(y,) for y in yields], "department string")
    feed = spark.createDataFrame([("historical", c) for c in climate], "scenario string, nom_dep string")
    got = {(r["yield_name"], r["climate_name"], r["kind"]) for r in rc.fuzzy_key_candidates(typed, feed).collect()}
    left = {y.strip() for y in yields}
    right = {c.strip() for c in climate}
    expected = set()
    for y in left - right:
        for c in right:
            yn, cn = _simple(y), _simple(c)
            if yn == cn:
                expected.add((y, c, "same"))
            elif yn in cn or cn in yn:
                expected.add((y, c, "similar"))
    assert got == expected


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    values=st.lists(st.tuples(st.integers(min_value=0, max_value=5), st.text(alphabet="abc", min_size=1, max_size=3)),
                    min_size=1, max_size=80, unique_by=lambda t: t[1] + str(t[0])),
    parts=st.integers(min_value=1, max_value=7),
)
def test_global_rank_is_dense_and_sorted(spark, values, parts):
    from agroclimate.operators.common import global_rank

    df = spark.createDataFrame(values, "n int, name string").repartition(parts)
    out = global_rank(df, [F.col("n").desc(), F.col("name").asc()]).collect()
    got = sorted(((r["rank"], r["n"], r["name"]) for r in out))
    expected = sorted(values, key=lambda t: (-t[0], t[1]))
    assert [(r, n, s) for r, n, s in got] == [(i + 1, n, s) for i, (n, s) in enumerate(expected)]
