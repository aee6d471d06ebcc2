"""Scans of the raw tables kept as Parquet in one folder, one file or directory per table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

CLIMATE = "climate_daily"
YIELDS = "yield_history"
SHAPES = "department_shapes"
FORECASTS = "yield_forecasts"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Parquet scan of any layer; filters and projections are pushed into the scan by Catalyst."""
    return spark.read.parquet(path)


def read_named(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, table_path(root, name))


def read_delimited(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Headed delimited text, every field kept as text for the number rule to type later."""
    return spark.read.option("header", True).option("sep", sep).option("inferSchema", False).csv(path)


def require_columns(df: DataFrame, columns: Iterable[str], table: str = "table") -> DataFrame:
    """Fail, naming the missing columns, if ``df`` lacks any of ``columns``. Runs no job."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{table} is missing required column(s): {', '.join(missing)}")
    return df


def climate(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, CLIMATE)


def yields(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, YIELDS)


def shapes(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, SHAPES)


def forecasts(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, FORECASTS)
