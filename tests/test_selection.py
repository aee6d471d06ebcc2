"""Model comparison, backtest and forecast bands: laws on the given tables and on invented rows."""

import math

import pytest
from pyspark.sql import functions as F
from agroclimate.operators import selection as sel
from agroclimate.plans import features


@pytest.fixture(scope="module")
def rows(spark, sf01):
    return features.training_split(spark, sf01).persist()


def test_backtest_knows_nothing_of_later_harvests(spark, rows, tmp_path):
    first = sel.rolling_backtest(rows, f"{tmp_path}/a", [2013, 2014])
    changed = rows.withColumn("yield", F.when(F.col("year") >= 2014, F.col("yield") * 3 + 1).otherwise(F.col("yield")))
    second = sel.rolling_backtest(changed, f"{tmp_path}/b", [2014])

    def of(df, year):
        return sorted((r.nom_dep, r.prediction, r.n_train) for r in df.where(F.col("year") == year).collect())

    assert of(first, 2014) == of(second, 2014) and all(math.isfinite(p) for _, p, _ in of(first, 2013))
    assert {n for *_, n in of(first, 2013)} == {rows.where("year < 2013").count()}
    assert first.count() == rows.where("year IN (2013, 2014)").count()
    assert {r.year for r in spark.read.parquet(f"{tmp_path}/a/metrics").collect()} == {2013, 2014}
    assert sel.rolling_backtest(rows, f"{tmp_path}/c", [1900]).count() == 0


def test_bands_are_as_wide_as_past_errors(spark):
    past = spark.createDataFrame([(10.0 + e, 10.0) for e in (5, -1, 4, 2, -3)], "yield double, prediction double")
    forecasts = spark.createDataFrame([("s", "A", 2030, 3.0)], "scenario string, nom_dep string, year int, predicted_yield double")
    assert [tuple(r)[3:] for r in sel.forecast_bands(forecasts, past).collect()] == [(3.0, 4.0, -1.0, 7.0)]
    assert [tuple(r)[3:] for r in sel.forecast_bands(forecasts, past.limit(0)).collect()] == [(3.0, None, None, None)]
