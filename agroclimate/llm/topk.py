"""Exact top-k search by inner product over vector approximations.

Queries and candidates meet in blocks of bounded size. In a block, small quantised cells give a
lower and an upper bound of every score; exact vectors are then read in the order of their upper
bound until the k-th best score is certain.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F


def scaled_integers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` per component; null for null vectors and those with a null or non-finite component."""
    doubles = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(doubles, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)) & ~F.isnan(x))
    return F.when(usable, F.transform(doubles, lambda x: F.floor(x * scale).cast("long")))


def exact_scores(query: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products, in integers of any size where 64 bits might not do."""
    largest = float(np.abs(query.astype(float)).max(initial=0)) * float(np.abs(rows.astype(float)).max(initial=0))
    if largest * max(1, len(query)) < 2**62:
        return rows @ query
    return rows.astype(object) @ query.astype(object)


def search_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int, bits: int, step: int = 32
) -> list[tuple[int, int, int]]:
    """The ``k`` best ``(query, row, score)`` per query, ties to the smaller id; a query skips rows with its own id."""
    spread = int(np.abs(rows.astype(float)).max(initial=0)) * 2 + 1
    shift = max(0, spread.bit_length() - bits)
    cells = (rows >> shift).astype(np.float64) * 2.0**shift
    exact = queries.astype(np.float64)
    low = exact @ cells.T
    room = (2.0**shift - 1) * np.stack([np.minimum(exact, 0).sum(1), np.maximum(exact, 0).sum(1)], 1)
    # what rounding may add to a sum of this size
    slack = 1e-12 * np.abs(exact).sum(1) * spread
    found = []
    for i, query in enumerate(queries):
        others = np.flatnonzero(ids != query_ids[i])
        if not len(others):
            continue
        upper = low[i, others] + room[i, 1] + slack[i]
        lower = low[i, others] + room[i, 0] - slack[i]
        certain = np.partition(lower, -k)[-k] if len(lower) > k else -np.inf
        others, upper = others[upper >= certain], upper[upper >= certain]
        order = np.argsort(-upper, kind="stable")
        best: list[tuple[int, int]] = []
        for at in range(0, len(order), step):
            if len(best) == k and -best[-1][0] > upper[order[at]]:
                break
            near = others[order[at : at + step]]
            best += [(-int(score), int(ids[j])) for score, j in zip(exact_scores(query, rows[near]), near)]
            best = sorted(best)[:k]
        found += [(int(query_ids[i]), row, -score) for score, row in best]
    return found


def top_inner_products(
    vectors: DataFrame,
    *,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 5,
    scale: int = 256,
    block: int = 4096,
    cell_bits: int = 6,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` best rows for each query.

    Components are scaled to integers first, so that scores and ties are exact. Vectors that are
    null or hold a null or non-finite component, and rows without an id, take no part; only vectors
    of equal length are compared. Of rows that share a query's id, the smallest vector is the query,
    and none is its own candidate. No queries or no candidates give no rows.
    """
    usable = vectors.select(
        F.col(id_col).cast("long").alias("id"), is_query.alias("asks"), scaled_integers(F.col(vector_col), scale).alias("v")
    ).where(F.col("id").isNotNull() & F.col("v").isNotNull())
    queries = usable.where("asks").groupBy("id").agg(F.min("v").alias("v")).withColumn("size", F.size("v"))
    rows = usable.select("id", "v", F.size("v").alias("size"))
    groups = max(1, ceil(usable.where("asks").count() * 4 / block))
    blocks = max(1, ceil(usable.count() / block))

    def spread(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int")).withColumn(other, every)

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = table["id"].to_numpy()
        return ids, pa.concat_arrays(table["v"].chunks).flatten().to_numpy().reshape(len(ids), -1)

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = search_block(*matrix(asked), *matrix(held), k, cell_bits) if len(asked) and len(held) else []
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    key = ["size", "query_block", "row_block"]
    best = (
        spread(queries, "query_block", groups, "row_block", blocks)
        .groupBy(*key)
        .cogroup(spread(rows, "row_block", blocks, "query_block", groups).groupBy(*key))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
