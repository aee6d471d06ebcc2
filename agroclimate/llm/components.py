"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from agroclimate.llm.common import shared_table


def link_to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Move edges to the smallest neighbour of either end: of the larger neighbours, or of the smaller ones.

    ``edges`` hold ``a`` > ``b``. The smallest neighbour is a plain minimum, so a node with very many
    edges is summed up before the shuffle and its edges may be split over tasks.
    """
    if larger_only:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        joined = edges.join(least, "a")
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where("a > b").distinct()


def summary(edges: DataFrame) -> tuple:
    """Number and sum of hashes of the distinct ``edges``, which tell whether a step changed them."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def smallest_members(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest member, for every node that is not itself the smallest.

    Edges ``a``, ``b`` may come in any direction and repeat; loops are ignored. The number of rounds
    grows with the logarithm of the longest path; edges that this function returned take one.
    """
    now = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    now, before = shared_table(now, "component-edges"), None
    mark = summary(now)
    while mark != before:
        now = shared_table(link_to_smallest(link_to_smallest(now, True), False), "component-edges")
        before, mark = mark, summary(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
