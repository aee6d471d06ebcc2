"""Streaming and delivery merges reach the batch result, also across restarts, late and repeated rows."""

import os

from pyspark.sql import functions as F

from agroclimate.operators import cleaning as cl
from agroclimate.operators import features as ft
from agroclimate.operators import quality as q
from agroclimate.sources import tables
from agroclimate.streaming import deliveries, incremental
from agroclimate.streaming import jobs as sj


def rounded(df):
    return df.select(*[F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])


def same(a, b):
    a, b = rounded(a.select(*b.columns)), rounded(b)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def feed(spark, sf001):
    """The small climate table plus repeated rows, shuffled into three arrival files."""
    climate = tables.climate(spark, sf001)
    repeats = climate.filter(F.abs(F.hash("time", "metric")) % 50 == 0)
    return climate.unionByName(repeats)


def test_stream_restart_with_late_rows_equals_batch(spark, sf001, tmp_path):
    rows = feed(spark, sf001).withColumn("_part", F.abs(F.hash("nom_dep", "time", "metric", "value")) % 3)
    source = str(tmp_path / "feed")
    target = str(tmp_path / "layers")
    # arrival order: part 0, then part 1 (later days mixed with late ones), then part 2 after a restart
    for part in (0, 1):
        rows.filter(F.col("_part") == part).drop("_part").write.mode("append").parquet(source)
    sj.run_climate_layers(spark, source, target, ("silver", "gold", "runs"), max_files_per_trigger=1)
    first_gold = sj.read_layer(spark, target, "gold").count()
    rows.filter(F.col("_part") == 2).drop("_part").write.mode("append").parquet(source)
    sj.run_climate_layers(spark, source, target, ("silver", "gold", "runs"), max_files_per_trigger=1)
    sj.run_climate_layers(spark, source, target, ("silver", "gold", "runs"))  # nothing new: no change
    all_rows = spark.read.parquet(source)
    silver = cl.climate_silver(all_rows)
    same(sj.read_layer(spark, target, "silver"), silver)
    same(sj.read_layer(spark, target, "gold"), ft.gold_features(silver))
    same(sj.read_layer(spark, target, "runs"), ft.dry_spell_runs(silver))
    assert first_gold > 0


def test_stream_value_quality_counts_repeats(spark, sf001, tmp_path):
    source = str(tmp_path / "feed")
    feed(spark, sf001).write.parquet(source)
    sj.run_value_quality(spark, source, str(tmp_path / "q"), max_files_per_trigger=1)
    same(sj.read_layer(spark, str(tmp_path / "q"), "value_quality"), q.value_quality(spark.read.parquet(source)))


def test_runs_agree_with_dry_spell_counts(spark, sf001):
    silver = cl.climate_silver(tables.climate(spark, sf001))
    runs = ft.dry_spell_runs(silver).groupBy("scenario", "nom_dep", "year").agg(F.count(F.lit(1)).alias("n"))
    counts = ft.dry_spells(silver).filter("dry_periods_count > 0")
    j = counts.join(runs, ["scenario", "nom_dep", "year"], "full")
    assert j.filter(~F.col("n").eqNullSafe(F.col("dry_periods_count"))).count() == 0


def test_delivery_merge_averages_across_deliveries(spark, tmp_path):
    # invented readings: the same day delivered twice, once with a negative rain value
    schema = "scenario string, nom_dep string, code_dep string, time timestamp_ntz, year int, metric string, value double"
    import datetime as dt

    t = dt.datetime(2001, 5, 1, 12)
    first = spark.createDataFrame([("historical", "A", "01", t, 2001, "precipitation", -3.0)], schema)
    second = spark.createDataFrame(
        [("historical", "A", "01", t, 2001, "precipitation", 1.0),
         ("historical", "A", "01", t + dt.timedelta(days=1), 2001, "near_surface_air_temperature", 280.0)],
        schema,
    )
    path = str(tmp_path / "silver")
    deliveries.merge_silver(spark, path, first)
    assert deliveries.read_silver(spark, path).collect()[0]["precip"] == 0.0
    deliveries.merge_silver(spark, path, second)
    got = {r["time"]: r for r in deliveries.read_silver(spark, path).collect()}
    assert got[t]["precip"] == 0.0  # mean of -3 and 1 is -1, clipped after averaging
    assert got[t + dt.timedelta(days=1)]["temp_mean"] == 280.0
    assert os.path.isdir(path)


def test_delivery_merge_shuffles_the_table_once(spark, tmp_path):
    """A merge moves the delivery, the table and the result once each, however many steps read them."""

    def shuffled() -> int:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return sum(f.length() for f in map(files.apply, range(files.size())) if f.getName().startswith("shuffle_"))

    # invented readings, one a day
    days = spark.range(60_000).selectExpr(
        "'historical' AS scenario", "concat('d', id % 20) AS nom_dep", "'01' AS code_dep",
        "CAST(timestamp_seconds(86400 * (id DIV 20)) AS timestamp_ntz) AS time", "rand(1) AS value", "'precipitation' AS metric",
    ).selectExpr("*", "year(time) AS year").persist()
    threshold = "spark.sql.autoBroadcastJoinThreshold"  # tables of real size are not broadcast
    usual = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    start = shuffled()
    incremental.partial_sums(days).write.parquet(str(tmp_path / "sums"))
    one = shuffled() - start
    deliveries.merge_silver(spark, str(tmp_path / "silver"), days)
    start = shuffled()
    deliveries.merge_silver(spark, str(tmp_path / "silver"), days)
    spark.conf.set(threshold, usual)
    assert shuffled() - start < 4 * one
    assert deliveries.read_silver(spark, str(tmp_path / "silver")).count() == 60_000
