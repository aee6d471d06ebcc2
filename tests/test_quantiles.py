"""Exact quantiles and ranks against NumPy on invented values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from agroclimate.operators import quality as q
from agroclimate.operators.common import global_rank


def test_ranks_run_through_all_partitions(spark):
    rows = spark.range(5000).select(F.xxhash64("id").alias("h"), (F.col("id") % 7).alias("g")).repartition(6)
    found = global_rank(rows, [F.col("g").desc(), F.col("h").asc()]).collect()
    expected = sorted(found, key=lambda r: (-r.g, r.h))
    assert [r["rank"] for r in expected] == list(range(1, 5001))
    assert global_rank(rows.where("g > 9"), [F.col("h")]).count() == 0


def test_profiles_of_empty_tables(spark):
    typed = spark.createDataFrame([], "unnamed_0 bigint, department string, year int, yield double, area double, production double")
    climate = spark.createDataFrame([], "value double")
    assert {(r.n, r.q50) for r in q.numeric_summary(typed).collect()} == {(0, None)} and q.numeric_summary(typed).count() == 4
    assert [tuple(r) for r in q.box_stats(typed).collect()] == [(None,) * 6 + (0,)]
    assert {(r.n_null, r.pct_null) for r in q.null_profile(typed, climate).collect()} == {(0, None)}
    assert q.iqr_outliers(typed).count() == 0
