"""Missing daily readings, estimated from the nearest department that has them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agroclimate.config import HISTORICAL
from agroclimate.sources.tables import require_columns

EARTH_RADIUS_M = 6_371_000.0
TIE_M = 1.0
READINGS = ("precip", "temp_max", "temp_mean")
TEMPERATURES = ("temp_max", "temp_mean")


def department_positions(shapes: DataFrame) -> DataFrame:
    """``code_dep, lon, lat``: the centre of each department's bounding box on the map.

    If a code has several features, the one with the largest index counts.
    """
    require_columns(shapes, ("feature_index", "properties", "geometry"), "department map")
    corners = F.flatten("_g.coordinates")
    latest = shapes.groupBy(F.col("properties.code").alias("code_dep")).agg(F.max_by("geometry", "feature_index").alias("_g"))

    def centre(k: int):
        along = F.transform(corners, lambda corner: corner[k])
        return (F.array_min(along) + F.array_max(along)) / 2

    return latest.select("code_dep", centre(0).alias("lon"), centre(1).alias("lat"))


def calendar_grid(silver: DataFrame) -> DataFrame:
    """Every department of a scenario on every day of that scenario.

    Departments are first repeated per year, so that the days of one scenario are joined by many tasks.
    """
    days = silver.select("scenario", "year", "time").distinct()
    departments = silver.select("scenario", "nom_dep", "code_dep").distinct()
    return departments.join(days.select("scenario", "year").distinct(), "scenario").join(days, ["scenario", "year"])


def distances_from(lon: np.ndarray, lat: np.ndarray, own: int) -> np.ndarray:
    """Great-circle distances in metres from the position ``own`` to all; unknown positions are infinitely far."""
    lon, lat = np.radians(lon), np.radians(lat)
    half = np.sin((lat - lat[own]) / 2) ** 2 + np.cos(lat) * np.cos(lat[own]) * np.sin((lon - lon[own]) / 2) ** 2
    return np.nan_to_num(2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(half, 1))), nan=np.inf)


def fill_month(rows: pd.DataFrame) -> pd.DataFrame:
    """Fill the gaps of one month, given every department on every day of it."""
    rows = rows.sort_values(["nom_dep", "code_dep", "time"], ignore_index=True)
    n_days = rows["time"].nunique()

    def by_department(name: str) -> np.ndarray:
        return rows[name].to_numpy(float).reshape(-1, n_days)

    lon, lat = by_department("lon")[:, 0], by_department("lat")[:, 0]
    filled = np.zeros(len(rows), int)
    for bit, name in enumerate(READINGS):
        values = by_department(name)
        known = ~np.isnan(values)
        result = values.copy()
        usual = by_department(f"usual_{name}")[:, 0] if name in TEMPERATURES else np.zeros(len(values))
        for own in np.nonzero(~known.all(1))[0]:
            gaps = np.nonzero(~known[own])[0]
            away = np.where(known[:, gaps], distances_from(lon, lat, own)[:, None], np.inf)
            nearest = away.min(0)
            donor = (away <= nearest + TIE_M).argmax(0)  # departments are in name order
            shift = np.nan_to_num(usual[own] - usual[donor], nan=0.0)
            result[own, gaps] = np.where(np.isfinite(nearest), values[donor, gaps] + shift, np.nan)
        filled |= (~known & ~np.isnan(result)).ravel() << bit
        rows[name] = result.ravel()
    names = [[name for bit, name in enumerate(READINGS) if code >> bit & 1] for code in range(2 ** len(READINGS))]
    rows["filled"] = [names[code] for code in filled]
    return rows[["scenario", "nom_dep", "code_dep", "year", "time", *READINGS, "filled"]]


def fill_climate_gaps(silver: DataFrame, positions: DataFrame) -> DataFrame:
    """Silver climate with a row for every department and day, and missing readings taken from the nearest department.

    A donor needs the reading on the same day of the same scenario. Donors within a metre of the nearest tie, and the
    smallest name wins. Precipitation is copied; temperatures are shifted by what separates the historical means of both
    departments in that calendar month. ``filled`` lists the estimated columns. Without a position or a donor a reading
    stays null.

    Gaps are filled month by month: a task holds all departments for at most 31 days, however long the feed is.
    """
    month = F.month("time").alias("_month")
    past = silver.filter(F.col("scenario") == HISTORICAL)
    usual = past.groupBy("nom_dep", "code_dep", month).agg(*(F.avg(name).alias(f"usual_{name}") for name in TEMPERATURES))
    grid = calendar_grid(silver).join(silver, ["scenario", "nom_dep", "code_dep", "year", "time"], "left")
    known = grid.withColumn("_month", month).join(usual, ["nom_dep", "code_dep", "_month"], "left").join(positions, "code_dep", "left")
    day = silver.schema["time"].dataType.simpleString()
    schema = f"scenario string, nom_dep string, code_dep string, year int, time {day}, precip double, temp_max double, temp_mean double"
    return known.groupBy("scenario", "year", "_month").applyInPandas(fill_month, f"{schema}, filled array<string>")
