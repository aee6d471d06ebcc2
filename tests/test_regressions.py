"""Late wet days, folder tables under a URI, replaced files, large years, early stopping, sampling and full lists."""

import datetime as dt
from types import SimpleNamespace

import pytest

from agroclimate.operators import cleaning, quality
from agroclimate.plans import features, streams
from agroclimate.session import output_root
from agroclimate.streaming.incremental import replace_rows

DRY, WET = 0.0, 9.0


def feed(spark, wet_day=None):
    """Ten days of one invented department, dry except for ``wet_day``."""
    start = dt.datetime(2001, 6, 1, 12)
    rows = [
        ("historical", "A", "01", start + dt.timedelta(i), 2001, "precipitation", WET if i == wet_day else DRY)
        for i in range(10)
    ]
    return spark.createDataFrame(
        rows, "scenario string, nom_dep string, code_dep string, time timestamp_ntz, year int, metric string, value double"
    ).coalesce(1)


def test_late_reading_removes_the_only_dry_spell(spark, tmp_path):
    root = f"file://{tmp_path}"
    feed(spark).write.parquet(f"{root}/climate_daily.parquet")
    assert streams.stream_dry_spell_runs(spark, root).count() == 1
    late = feed(spark, wet_day=4).where("value > 0")
    late.unionByName(late).write.mode("append").parquet(f"{root}/climate_daily.parquet")
    assert streams.stream_dry_spell_runs(spark, root).count() == 0
    assert features.dry_spell_runs(spark, root).count() == 0


def test_sample_does_not_depend_on_partitions(spark):
    rows = spark.range(5000).selectExpr("id", "id % 7 AS part")
    first, second = (quality.sample_rows(rows.repartition(n), n=300).collect() for n in (2, 9))
    assert len(first) == 300 and sorted(first) == sorted(second)


def test_every_department_with_a_gap_is_listed(spark):
    gaps = spark.range(120).selectExpr("concat('dep', id) AS nom_dep", "id AS missing_days")
    assert cleaning.warn_metric_gaps(gaps).count() == 120


def test_a_large_year_is_written_by_several_tasks(spark, tmp_path):
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    rows = spark.range(200_000).selectExpr("'historical' AS scenario", "2001 AS year", "id", "rand(1) AS value")
    path = f"{tmp_path}/table"
    spark.conf.set(setting, "256k")
    try:
        for changed in (rows, rows.where("id < 10").withColumn("value", rows["value"] + 1)):
            replace_rows(spark, path, changed, changed, ["id"], rows.columns)
            assert len(list(tmp_path.glob("table/scenario=historical/year=2001/*.parquet"))) > 1
    finally:
        spark.conf.unset(setting)
    written = spark.read.parquet(path)
    assert (written.count(), written.where("value >= 1").count()) == (200_000, 10)


def test_a_cluster_needs_a_shared_folder():
    """The session is a stand-in: a cluster without any setting."""
    conf = {"spark.sql.warehouse.dir": "file:/home/spark-warehouse"}
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: conf.get(key, default)), sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        output_root(session)
    conf["spark.sql.warehouse.dir"] = "hdfs://cluster/warehouse"
    assert output_root(session) == "hdfs://cluster/warehouse/agroclimate-output"
