"""Laws for queries without a fixed output: approximations, sampling, fits and job outputs."""

import glob
import math

import duckdb
import numpy as np

from agroclimate.plans import explore, jobs, profiling
from agroclimate.sources import tables
from tests.conftest import data_root


def _rank_ok(con, approx_rows, keys, tol, min_tol):
    """Every approximate value lies within ``tol·n`` ranks of the exact position (n − 1)·p."""
    con.execute("CREATE OR REPLACE TEMP TABLE a AS SELECT * FROM approx_df")
    key_eq = " AND ".join(f"r.{k} IS NOT DISTINCT FROM a.{k}" for k in keys)
    bad = con.execute(f"""
        WITH r AS (SELECT *, CASE WHEN isnan(value) THEN NULL ELSE value END AS v FROM climate_daily),
        c AS (
          SELECT a.*, count(r.v) FILTER (WHERE r.v < a.val) AS below, count(r.v) FILTER (WHERE r.v <= a.val) AS upto
          FROM a JOIN r ON {key_eq} GROUP BY ALL
        )
        SELECT * FROM c
        WHERE greatest(below, 0) > (n - 1) * p + greatest({min_tol}, {tol} * n)
           OR upto - 1 < (n - 1) * p - greatest({min_tol}, {tol} * n)
    """).fetchall()
    return bad


def test_approx_yearly_distribution_rank_error(spark):
    root = f"{data_root()}/sf0.01"
    approx = explore.approx_yearly_distribution(spark, root)
    exact = explore.yearly_distribution(spark, root)
    keys = ["scenario", "code_dep", "nom_dep", "year", "metric"]
    moments = ["n", "mean", "std", "min", "max"]
    a = approx.select(*keys, *moments).collect()
    b = exact.select(*keys, *moments).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str) or all(
        math.isclose(x or 0, y or 0, rel_tol=1e-9) for ra, rb in zip(sorted(a, key=str), sorted(b, key=str)) for x, y in zip(ra[5:], rb[5:])
    )
    rows = approx.filter("n > 0").collect()
    assert all(r["min"] <= r["p05"] <= r["p50"] <= r["p95"] <= r["max"] for r in rows)
    import pandas as pd

    long = []
    for r in rows:
        for p, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            long.append({**{k: r[k] for k in keys}, "n": r["n"], "p": p, "val": r[col]})
    approx_df = pd.DataFrame(long)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW climate_daily AS SELECT * FROM read_parquet('{root}/climate_daily.parquet')")
    con.register("approx_df", approx_df)
    assert _rank_ok(con, approx_df, keys, 0.01, 1) == []


def test_approx_value_quantiles_rank_error(spark):
    root = f"{data_root()}/sf0.01"
    rows = explore.approx_value_quantiles(spark, root).collect()
    by = {}
    for r in rows:
        by.setdefault((r["scenario"], r["metric"]), []).append((r["q"], r["value"]))
    assert all([v for _, v in sorted(qs)] == sorted(v for _, v in qs) for qs in by.values())
    import pandas as pd

    approx_df = pd.DataFrame([{"scenario": r["scenario"], "metric": r["metric"], "n": r["n"], "p": r["q"], "val": r["value"]} for r in rows])
    con = duckdb.connect()
    con.execute(f"CREATE VIEW climate_daily AS SELECT * FROM read_parquet('{root}/climate_daily.parquet')")
    con.register("approx_df", approx_df)
    assert _rank_ok(con, approx_df, ["scenario", "metric"], 0.001, 0) == []
    n = dict(con.execute(
        "SELECT scenario || '/' || metric, count(value) FILTER (WHERE NOT isnan(value)) FROM climate_daily GROUP BY ALL"
    ).fetchall())
    assert all(r["n"] == n[f"{r['scenario']}/{r['metric']}"] for r in rows)


def test_sample_rows_is_uniform_exact_and_reproducible(spark):
    root = f"{data_root()}/sf0.1"
    full = tables.climate(spark, root)
    total = full.count()
    sample = profiling.sample_rows(spark, root)
    assert sample.count() == min(300_000, total)
    assert sample.exceptAll(full).count() == 0
    share_all = {r["scenario"]: r["count"] / total for r in full.groupBy("scenario").count().collect()}
    share_s = {r["scenario"]: r["count"] / 300_000 for r in sample.groupBy("scenario").count().collect()}
    assert all(abs(share_s.get(k, 0) - v) <= 0.01 for k, v in share_all.items())
    again = profiling.sample_rows(spark, root)
    assert sample.exceptAll(again).count() == 0


def test_quadratic_fit_matches_polyfit(spark):
    root = f"{data_root()}/sf0.01"
    rows = explore.strategy_model_table(spark, root).filter("complete").select("tmean_mean", "yield").collect()
    x = np.array([r["tmean_mean"] - 273.15 for r in rows])
    y = np.array([r["yield"] for r in rows])
    a, b, c = np.polyfit(x, y, 2)
    out = explore.quadratic_fit(spark, root).orderBy("i").collect()
    assert len(out) == 100 and out[0]["n"] == len(rows)
    assert math.isclose(out[0]["a"], a, rel_tol=1e-6, abs_tol=1e-9)
    assert math.isclose(out[0]["b"], b, rel_tol=1e-6, abs_tol=1e-7)
    assert math.isclose(out[0]["c"], c, rel_tol=1e-6, abs_tol=1e-6)
    assert math.isclose(out[0]["x"], x.min()) and math.isclose(out[-1]["x"], x.max())


def test_train_and_score_outputs(spark):
    root = f"{data_root()}/sf0.01"
    scored = jobs.train_and_score(spark, root)
    rows = scored.collect()
    assert rows and all(math.isfinite(r["predicted_yield"]) for r in rows)
    assert len({(r["scenario"], r["nom_dep"], r["year"]) for r in rows}) == len(rows)
    target = jobs.out_dir(spark, "train_and_score", root) + "/models"
    csvs = glob.glob(f"{target}/predictions_csv/scenario=*/*.csv")
    assert csvs
    with open(csvs[0], encoding="utf-8") as fh:
        assert fh.readline().strip() == "nom_dep,year,predicted_yield"
    names = {r["name"] for r in spark.read.parquet(f"{target}/run_log").collect()}
    assert {"rmse", "mae", "r2", "mape", "residual_std", "model_type", "seed"} <= names


def test_impact_report_agrees_with_its_parts(spark):
    from agroclimate.plans import impact

    root = f"{data_root()}/sf0.01"
    report = {(r["section"], r["scenario"], r["name"]): r["value"] for r in jobs.impact_report_query(spark, root).collect()}
    fin = impact.financial_impact(spark, root).collect()
    for r in fin:
        assert math.isclose(report[("financial", r["scenario"], "impact")], r["impact"], rel_tol=1e-9, abs_tol=1e-9)
    carbon = impact.carbon_cost(spark, root).collect()[0]
    for name in ("extra_land_ha", "co2_t", "total_hist_area"):
        got, want = report[("carbon", None, name)], carbon[name]
        assert (got is None and want is None) or math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    realloc = impact.reallocation_gain(spark, root).collect()
    assert bool(realloc) == (("reallocation", None, "land_saved") in report)
