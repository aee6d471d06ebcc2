"""Named streaming queries: run the stream over the feed until caught up, return the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agroclimate.plans.jobs import out_dir
from agroclimate.sources.tables import CLIMATE, table_path
from agroclimate.streaming import jobs as sj
from agroclimate.streaming.incremental import file_version


# Bumped whenever the streaming state or table layout changes, so that a resumed run never
# meets a checkpoint written by an incompatible version.
LAYOUT_VERSION = "v2"


def _target(spark: SparkSession, root: str, job: str) -> str:
    """Output folder of ``job``; a feed file that was replaced starts a new one."""
    version = LAYOUT_VERSION + file_version(spark, table_path(root, CLIMATE))
    return out_dir(spark, f"{job}/{version}", root)


def _layers(spark: SparkSession, root: str, job: str, layers: tuple[str, ...]) -> str:
    target = _target(spark, root, job)
    sj.run_climate_layers(spark, table_path(root, CLIMATE), target, layers)
    return target


def stream_climate_silver(spark: SparkSession, root: str) -> DataFrame:
    return sj.read_layer(spark, _layers(spark, root, "stream_silver", ("silver",)), "silver")


def stream_gold_features(spark: SparkSession, root: str) -> DataFrame:
    return sj.read_layer(spark, _layers(spark, root, "stream_gold", ("silver", "gold")), "gold")


def stream_dry_spell_runs(spark: SparkSession, root: str) -> DataFrame:
    return sj.read_layer(spark, _layers(spark, root, "stream_runs", ("silver", "runs")), "runs")


def stream_value_quality(spark: SparkSession, root: str) -> DataFrame:
    target = _target(spark, root, "stream_quality")
    sj.run_value_quality(spark, table_path(root, CLIMATE), target)
    return sj.read_layer(spark, target, "value_quality")
