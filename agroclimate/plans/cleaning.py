"""Named cleaning queries: typed, recovered and restricted yields; silver climate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agroclimate.operators import cleaning as cl
from agroclimate.session import scoped_dir
from agroclimate.sources import tables
from agroclimate.sources.sinks import write_table


def coerce_yield_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Raw yield export with year and measures typed; every row kept."""
    return cl.coerce_yield_numbers(tables.yields(spark, root))


def recover_yield(spark: SparkSession, root: str) -> DataFrame:
    """Typed yields with missing yields rebuilt from production / area, flagged."""
    return cl.recover_yield(coerce_yield_numbers(spark, root))


def restrict_yield_to_climate(spark: SparkSession, root: str) -> DataFrame:
    """Recovered yields whose trimmed name and year each occur in historical climate."""
    return cl.restrict_to_climate(recover_yield(spark, root), tables.climate(spark, root))


def silver_yield_frame(spark: SparkSession, root: str) -> DataFrame:
    """Silver yield rows, lazily (for queries that build on them)."""
    return cl.clean_yield_silver(restrict_yield_to_climate(spark, root))


def silver_climate_frame(spark: SparkSession, root: str) -> DataFrame:
    """Silver climate rows, lazily: one per scenario, department, code and day."""
    return cl.climate_silver(tables.climate(spark, root))


def clean_yield_silver(spark: SparkSession, root: str) -> DataFrame:
    """Write the silver yield table and return it."""
    path = write_table(silver_yield_frame(spark, root), f"{scoped_dir(spark, 'silver_yield', root)}/yield")
    return spark.read.parquet(path)


def climate_silver(spark: SparkSession, root: str) -> DataFrame:
    """Write the silver climate table partitioned by scenario and return it."""
    path = write_table(
        silver_climate_frame(spark, root), f"{scoped_dir(spark, 'silver_climate', root)}/climate", partition_by=["scenario"]
    )
    return spark.read.parquet(path).select(*cl.SILVER_COLUMNS)


def scenario_metric_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Departments whose ssp2_4_5 silver climate lacks maximum temperature on some day."""
    return cl.scenario_metric_gaps(silver_climate_frame(spark, root))
