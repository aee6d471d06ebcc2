"""Batch deliveries merged into existing silver and gold tables.

A delivery is a DataFrame of raw climate rows. Merging it adds its sums and counts to the
silver days it touches and recomputes only the gold department-years whose inputs changed (the
touched years and the years whose winter reads their autumn).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agroclimate.operators import features as ft
from agroclimate.streaming import incremental as inc


def merge_silver(spark: SparkSession, silver_path: str, delivery: DataFrame) -> DataFrame:
    """Merge ``delivery`` into the incremental silver table at ``silver_path`` (created if absent).

    Returns the (scenario, nom_dep, year) keys the delivery touched.
    """
    return inc.merge_delivery(spark, silver_path, delivery)


def build_gold(spark: SparkSession, silver_path: str, gold_path: str) -> None:
    """Write the full gold table from the silver table, partitioned by scenario and year."""
    gold = ft.gold_features(inc.silver_view(spark, silver_path)).select(*inc.GOLD_COLUMNS)
    gold.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*inc.PARTITIONS).parquet(gold_path)


def refresh_gold(spark: SparkSession, silver_path: str, gold_path: str, delivery: DataFrame) -> DataFrame:
    """Merge a delivery into silver, then upsert the gold rows it changes; returns the touched keys."""
    touched = merge_silver(spark, silver_path, delivery).checkpoint(eager=True)
    inc.refresh_gold(spark, silver_path, gold_path, touched)
    return touched


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    return inc.silver_view(spark, silver_path)


def read_gold(spark: SparkSession, gold_path: str) -> DataFrame:
    return spark.read.parquet(gold_path).select(*inc.GOLD_COLUMNS)
