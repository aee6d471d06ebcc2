"""For a future climate, the department whose past climate comes closest."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agroclimate.config import BASELINE_YEARS, FUTURE_WINDOW, HISTORICAL
from agroclimate.functions.numbers import strip_space
from agroclimate.operators.common import attach_scalars

ANALOGUE_FEATURES = ("temp_mean_growing", "temp_mean_non_growing", "total_precip_growing", "total_precip_non_growing")
TIE = 1e-9


def nearest_cells(points: DataFrame, cells: pd.DataFrame, width: int, slack: float = 1e-6) -> DataFrame:
    """``points`` (``id``, ``at``) once for every cell (``cell``) that may hold their nearest neighbour.

    ``cells`` has the corners ``low`` and ``high`` of each cell and one point ``some`` in it. The nearest of those points
    bounds the distance; cells that begin farther away are left out.
    """
    low, high, some = (np.stack(cells[name]).reshape(-1, width) for name in ("low", "high", "some"))
    numbers = cells["cell"].to_numpy()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 200):  # bounds the distances held at a time
                part = batch.iloc[start : start + 200]
                at = np.stack(part["at"])[:, None]
                most = np.sqrt(((at - some) ** 2).sum(2)).min(1)
                outside = np.maximum(np.maximum(low - at, at - high), 0)
                row, cell = np.nonzero(np.sqrt((outside**2).sum(2)) <= most[:, None] + slack)
                yield part.iloc[row].assign(cell=numbers[cell])

    schema = points.schema.simpleString().removeprefix("struct<").removesuffix(">")
    return points.mapInPandas(run, f"{schema},cell:bigint")


def nearest_neighbours(points: DataFrame, others: DataFrame, width: int, bins: int = 6) -> DataFrame:
    """``id``, ``name`` and ``distance`` of the nearest of ``others`` (``name``, ``at``) for every point (``id``, ``at``).

    ``at`` holds ``width`` numbers. Distances within 1e-9 tie and the smallest name wins. The space is cut along
    the quantiles of each number into at most ``bins ** width`` cells; only those that can hold the nearest
    neighbour of a point are searched for it, so that not every pair is compared.
    """
    shares = [(k + 1) / bins for k in range(bins - 1)]
    cuts = others.agg(*(F.percentile_approx(F.col("at")[k], shares).alias(f"_c{k}") for k in range(width)))
    cell = F.lit(0).cast("long")
    for k in range(width):
        cell = cell * bins + F.size(F.filter(f"_c{k}", lambda cut: cut < F.col("at")[k]))
    placed = attach_scalars(others, cuts).select("name", F.col("at").alias("_at"), cell.alias("cell"))
    corners = [F.array(*(of(F.col("_at")[k]) for k in range(width))).alias(to) for of, to in ((F.min, "low"), (F.max, "high"))]
    cells = placed.groupBy("cell").agg(*corners, F.first("_at").alias("some")).toPandas()  # at most bins ** width rows
    if cells.empty:
        return points.select("id", F.lit(None).cast("string").alias("name"), F.lit(0.0).alias("distance")).limit(0)
    squares = F.zip_with("at", "_at", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda done, square: done + square))
    pairs = nearest_cells(points, cells, width).join(placed, "cell").select("id", "name", distance.alias("distance"))
    best = pairs.withColumn("_best", F.min("distance").over(Window.partitionBy("id"))).where(F.col("distance") <= F.col("_best") + TIE)
    return best.groupBy("id").agg(F.min(F.struct("name", "distance")).alias("_n")).select("id", "_n.name", "_n.distance")


def climate_analogues(
    gold: DataFrame,
    silver_yields: DataFrame,
    features: Sequence[str] = ANALOGUE_FEATURES,
    base: tuple[int, int] = BASELINE_YEARS,
    future: tuple[int, int] = FUTURE_WINDOW,
) -> DataFrame:
    """Per scenario and department, the department whose climate of the years ``base`` is most like that of ``future``.

    ``gold`` has the counts of readings; years without precipitation are left out. Features are compared in standard
    deviations over all departments' pasts. Climates with a missing mean take no part.
    """
    known = gold.filter(F.col("n_precip") > 0)

    def means(scenario: Column, years: tuple[int, int], *by: str) -> DataFrame:
        rows = known.filter(scenario & F.col("year").between(*years))
        return rows.groupBy(*by).agg(*(F.avg(name).alias(name) for name in features)).dropna(subset=list(features))

    is_past = F.col("scenario") == HISTORICAL
    pasts, futures = means(is_past, base, "nom_dep"), means(~is_past, future, "scenario", "nom_dep")
    spread = pasts.agg(*(F.stddev_samp(name).alias(f"_s_{name}") for name in features))
    at = F.array(*(F.col(name) / F.col(f"_s_{name}") for name in features)).alias("at")
    spread = spread.where(" AND ".join(f"_s_{name} > 0" for name in features))
    others = attach_scalars(pasts, spread).select(F.col("nom_dep").alias("name"), at)
    points = attach_scalars(futures, spread).select(F.struct("scenario", "nom_dep").alias("id"), at)
    found = nearest_neighbours(points.select(F.to_json("id").alias("id"), "at"), others, len(features))

    own = F.sqrt(F.aggregate(F.zip_with("at", "_past", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda x, y: x + y))
    pairs = points.join(others.select(F.col("name").alias("_own"), F.col("at").alias("_past")), F.col("id.nom_dep") == F.col("_own"), "left")
    yields = silver_yields.groupBy(strip_space(F.col("nom_dep")).alias("_dep")).agg(F.avg("yield").alias("_yield"))
    rows = pairs.select("id.*", F.to_json("id").alias("id"), own.alias("own_distance")).join(found, "id")
    for side, to in (("nom_dep", "own_yield"), ("name", "analogue_yield")):
        its = yields.select(F.col("_dep").alias(f"_{to}"), F.col("_yield").alias(to))
        rows = rows.join(its, strip_space(F.col(side)) == F.col(f"_{to}"), "left")
    return rows.select("scenario", "nom_dep", F.col("name").alias("analogue"), "distance", "own_distance", "own_yield", "analogue_yield")
