"""Small plan helpers shared by the operators: scalar attachment, ranking, stacking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agroclimate.session import ensure_checkpoint_dir


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df``.

    An equi-join on a constant key against the broadcast one-row side: no row pairs are
    formed, and the small side is bounded to one row by construction (an ungrouped aggregate).
    """
    key = "_scalar_key"
    return (
        df.withColumn(key, F.lit(1))
        .join(F.broadcast(scalars.withColumn(key, F.lit(1))), key)
        .drop(key)
    )


def stack(df: DataFrame, keep: Sequence[str], pairs: Sequence[tuple[str, Sequence[Column]]], names: Sequence[str]) -> DataFrame:
    """Turn groups of columns into rows: each ``(label, [cols...])`` becomes one output row.

    ``names`` are the output column names after the label column (the first of ``names``).
    """
    structs = [
        F.struct(F.lit(label).alias(names[0]), *[c.alias(n) for c, n in zip(cols, names[1:])])
        for label, cols in pairs
    ]
    exploded = df.select(*keep, F.explode(F.array(*structs)).alias("_s"))
    return exploded.select(*keep, *[F.col(f"_s.{n}").alias(n) for n in names])


def top_ranked(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with their 1-based rank.

    The limit runs as a distributed top-k (each task keeps ``k`` rows); only those ``k`` rows
    are ranked together.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """1-based row positions under ``order`` over the whole table, without one-task windows.

    The table is range-partitioned and checkpointed, so that its partitions stay as they are. Each is
    numbered on its own and shifted by the rows of the partitions before it. ``order`` should tell all rows apart.
    """
    ensure_checkpoint_dir(df.sparkSession)
    parts = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    sizes = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    ranked = parts.withColumn(rank_col, own).join(F.broadcast(offsets), "_part")
    return ranked.withColumn(rank_col, (F.col(rank_col) + F.col("_before")).cast("int")).drop("_part", "_before")
