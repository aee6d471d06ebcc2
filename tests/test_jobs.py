"""The hold-out job and the guard of baseline areas, on small invented tables."""

import math
import random

import pytest
from pyspark.sql import functions as F
from agroclimate.operators import reporting as rp


def test_a_department_has_one_baseline_area(spark):
    forecasts = spark.createDataFrame([("A", 2030, "s", 2.0)], "department string, year int, scenario string, yield_pred double")
    areas = spark.createDataFrame([("A", 10.0), ("B", 1.0)], "department string, area_baseline double")
    assert rp.project_growth(forecasts, areas).first().production_pred == 20.0
    with pytest.raises(Exception, match="more than one baseline area for department A"):
        rp.project_growth(forecasts, areas.union(areas.where("department = 'A'"))).collect()
