"""Spark session defaults and the shared folders jobs write to."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.agroclimate.output.dir"


def build_session(master: str | None = None, app_name: str = "agroclimate", **conf) -> SparkSession:
    """Session with adaptive execution on; extra ``conf`` entries override the defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # let Spark delete the checkpoint files of merges once nothing refers to them
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir`` if set."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    return current or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``checkpoint()`` has a folder; derives one under the output root if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = checkpoint_dir(spark) or f"{output_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Shared folder for the tables written by the named jobs.

    ``spark.agroclimate.output.dir`` if set, else a folder beside ``spark.checkpoint.dir``, else
    under the session's warehouse folder. A cluster whose warehouse is a local folder needs one of the settings.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    shared = checkpoint_dir(spark)
    if shared:
        return shared.rstrip("/") + "/agroclimate-output"
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set spark.checkpoint.dir or {OUTPUT_DIR_CONF} to a folder that all executors share")
    return warehouse.rstrip("/") + "/agroclimate-output"


def job_dir(spark: SparkSession, job: str) -> str:
    """Fixed output folder of one named job; rerunning the job replaces its content."""
    return f"{output_root(spark)}/{job}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` (used for stream checkpoints and deliveries)."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def scoped_dir(spark: SparkSession, job: str, source: str) -> str:
    """Output folder of ``job`` for one input folder; outputs of different inputs never mix."""
    return f"{job_dir(spark, job)}/{hashlib.sha1(source.encode()).hexdigest()[:10]}"
