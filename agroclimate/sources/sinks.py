"""Writers of the layered tables and exported files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Replace the Parquet table at ``path`` with ``df``; returns the path."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def export_delimited(df: DataFrame, path: str, partition_by: Sequence[str] = (), sep: str = ",") -> str:
    """Headed delimited files: one folder with one file per value of ``partition_by`` (for example per scenario)."""
    if partition_by:
        df = df.repartition(*partition_by)
    writer = df.write.mode("overwrite").option("header", True).option("sep", sep)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path
