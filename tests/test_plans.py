"""Plan shape of the bronze → gold path: JVM-only, partitioned windows, one daily shuffle each way."""

import re

from agroclimate.operators import cleaning as cl
from agroclimate.operators import features as ft
from agroclimate.sources import tables


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_plan_shape(spark, sf001):
    climate = tables.climate(spark, sf001)
    plan = physical(ft.gold_features(cl.climate_silver(climate)))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(exchanges) <= 3, exchanges
    assert not re.search(r"Exchange SinglePartition", plan)
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert windows and all(spec.strip() for spec in windows), windows


def test_scan_prunes_and_pushes(spark, sf001):
    plan = physical(ft.annual_metric_wide(tables.climate(spark, sf001)))
    assert "PushedFilters: [IsNotNull(scenario), EqualTo(scenario,historical)" in plan
    assert "ReadSchema: struct<scenario:string,nom_dep:string,year:int,metric:string,value:double>" in plan
