"""Structured Streaming jobs over the daily climate feed.

The feed is read as a file stream. Day-level sums and counts are kept in Spark's state store
(no watermark: a late reading for any past day is still applied), and each micro-batch hands the
updated days, with their absolute sums and counts, to ``foreachBatch``. The batch handler
replaces those silver rows and recomputes the gold features and dry-spell pieces of the touched
department-years. Because every write replaces rows with absolute values, replaying a
micro-batch after a failure gives the same tables; the checkpoint makes a restart resume where
the last run stopped.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclimate.config import CLIMATE_COLUMNS, HISTORICAL
from agroclimate.operators import quality as q
from agroclimate.streaming import incremental as inc

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def climate_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """File stream of raw climate rows from a folder of Parquet files, or from one Parquet file."""
    schema = spark.read.parquet(source).select(*CLIMATE_COLUMNS).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if source.endswith(".parquet") and not inc.is_folder(spark, source):
        folder, name = os.path.split(source.rstrip("/"))
        reader = reader.option("pathGlobFilter", name)
        source = folder
    return reader.parquet(source).select(*CLIMATE_COLUMNS)


def _use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state on local disk (RocksDB) unless the session already chose a store."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def run_climate_layers(
    spark: SparkSession,
    source: str,
    target: str,
    layers: tuple[str, ...] = ("silver", "gold", "runs"),
    max_files_per_trigger: int | None = None,
) -> None:
    """Consume everything available in ``source`` and bring the chosen layers under ``target`` up to date.

    Layers: ``silver`` (always maintained), ``gold`` (16 yearly features) and ``runs`` (dry
    spells of at least seven days). Progress is kept in ``{target}/_checkpoint``.
    """
    _use_rocksdb_state(spark)
    silver_path, gold_path, runs_path = f"{target}/silver", f"{target}/gold", f"{target}/runs"
    partials = inc.partial_sums(climate_stream(spark, source, max_files_per_trigger))

    def apply(batch: DataFrame, batch_id: int) -> None:
        # persisted once so the stateful part of the batch is not recomputed for every use
        updated = inc.finalize(batch).persist(StorageLevel.MEMORY_AND_DISK)
        touched = updated.select(*inc.YEAR_KEYS).distinct().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if touched.isEmpty():
                return
            first_load = not inc.table_exists(spark, silver_path)
            inc.upsert_silver(spark, silver_path, updated)
            # on the first load the batch holds every silver row, so features need not re-read them
            rows = updated.select(*inc.SILVER_COLUMNS) if first_load else None
            if "gold" in layers:
                inc.refresh_gold(spark, silver_path, gold_path, touched, rows)
            if "runs" in layers:
                inc.refresh_runs(spark, silver_path, runs_path, touched, rows)
        finally:
            touched.unpersist()
            updated.unpersist()

    from agroclimate.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    query = (
        partials.writeStream.outputMode("update")
        .option("checkpointLocation", f"{target}/_checkpoint")
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_value_quality(spark: SparkSession, source: str, target: str, max_files_per_trigger: int | None = None) -> None:
    """Running per-metric counts and ranges of historical readings, rewritten after each micro-batch."""
    rows = climate_stream(spark, source, max_files_per_trigger).filter(F.col("scenario") == HISTORICAL)
    result = q.value_quality_aggregate(rows.groupBy("metric"))
    table = f"{target}/value_quality"

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    query = (
        result.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{target}/_checkpoint_quality")
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_layer(spark: SparkSession, target: str, layer: str) -> DataFrame:
    path = f"{target}/{layer}"
    if layer == "silver":
        return inc.silver_view(spark, path)
    if layer == "gold":
        return spark.read.parquet(path).select(*inc.GOLD_COLUMNS)
    if layer == "runs":
        return spark.read.parquet(path).select(*inc.RUN_COLUMNS).where("first_day IS NOT NULL")
    if layer == "value_quality":
        return spark.read.parquet(path)
    raise ValueError(f"unknown layer {layer!r}")

