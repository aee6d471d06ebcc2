"""Typed loaders of the dashboard inputs: yield history, forecasts and the department map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agroclimate.config import FORECAST_COLUMNS, YIELD_COLUMNS
from agroclimate.functions.numbers import nan_to_null, parse_integral, parse_number, strip_space
from agroclimate.sources.tables import require_columns

# Property names that may hold the department name, in order of preference.
NAME_FIELDS = ("nom", "name", "NOM_DEP", "Nom", "department", "DEP_NOM")


def history_with_index(raw: DataFrame) -> DataFrame:
    """Yield rows with a usable year, name trimmed and numbers typed; keeps the export index."""
    require_columns(raw, YIELD_COLUMNS, "yield history")
    index = F.col("unnamed_0") if "unnamed_0" in raw.columns else F.lit(None).cast("bigint")
    typed = raw.select(
        index.alias("unnamed_0"),
        strip_space(F.col("department")).alias("department"),
        parse_integral(F.col("year")).alias("year"),
        parse_number(F.col("yield")).alias("yield"),
        parse_number(F.col("area")).alias("area"),
        parse_number(F.col("production")).alias("production"),
    )
    return typed.filter(F.col("year").isNotNull())


def load_history(raw: DataFrame) -> DataFrame:
    """Dashboard yield history: trimmed names, typed numbers, rows without a year dropped.

    Missing yields are not recovered here; that is a cleaning step.
    """
    return history_with_index(raw).drop("unnamed_0")


def load_forecasts(raw: DataFrame) -> DataFrame:
    """Forecast rows as ``department, year, scenario, yield_pred``; incomplete rows dropped."""
    require_columns(raw, FORECAST_COLUMNS, "yield forecasts")
    out = raw.select(
        strip_space(F.col("nom_dep")).alias("department"),
        F.col("year").cast("int").alias("year"),
        F.col("scenario").cast("string").alias("scenario"),
        nan_to_null(F.col("predicted_yield").cast("double")).alias("yield_pred"),
    )
    return out.filter(
        F.col("department").isNotNull() & F.col("year").isNotNull() & F.col("yield_pred").isNotNull()
    )


def region_name_field(shapes: DataFrame, preferred: tuple[str, ...] = NAME_FIELDS) -> str:
    """First property field naming the department; decided from the schema, no job."""
    props = shapes.schema["properties"].dataType
    names = [f.name for f in props.fields]
    for field in preferred:
        if field in names:
            return field
    strings = [f.name for f in props.fields if f.dataType.simpleString() == "string" and f.name != "code"]
    if strings:
        return strings[0]
    raise ValueError(f"no department name among the map properties: {names}")


def read_regions(shapes: DataFrame, name_field: str | None = None) -> DataFrame:
    """The department map as a dimension: ``feature_index, code, name``; geometry is not read."""
    require_columns(shapes, ("feature_index", "properties"), "department map")
    field = name_field or region_name_field(shapes)
    props = shapes.schema["properties"].dataType
    code = F.col("properties.code") if "code" in props.fieldNames() else F.lit(None).cast("string")
    return shapes.select(
        F.col("feature_index").cast("bigint").alias("feature_index"),
        code.cast("string").alias("code"),
        F.col(f"properties.`{field}`").cast("string").alias("name"),
    )


def read_geojson_regions(spark, path: str, name_field: str | None = None) -> DataFrame:
    """Map features of a GeoJSON FeatureCollection file as ``feature_index, code, name``.

    Each file is one JSON document; features are exploded with their position. Geometry is
    not read.
    """
    doc = spark.read.option("multiLine", True).json(path)
    features = doc.select(F.posexplode("features").alias("feature_index", "feature"))
    shaped = features.select(
        F.col("feature_index").cast("bigint").alias("feature_index"),
        F.col("feature.properties").alias("properties"),
    )
    return read_regions(shaped, name_field)


def load_prediction_files(spark, paths: dict[str, str], sep: str = ",") -> DataFrame:
    """Per-scenario prediction files (``nom_dep, year, predicted_yield``) stacked and loaded.

    ``paths`` maps a scenario label to a headed delimited file or folder.
    """
    from agroclimate.sources.tables import read_delimited

    parts = []
    for scenario, path in paths.items():
        raw = read_delimited(spark, path, sep)
        require_columns(raw, ("nom_dep", "year", "predicted_yield"), f"predictions of {scenario}")
        parts.append(raw.select(
            F.lit(scenario).alias("scenario"),
            F.col("nom_dep"),
            parse_integral(F.col("year")).alias("year"),
            parse_number(F.col("predicted_yield")).alias("predicted_yield"),
        ))
    if not parts:
        raise ValueError("no prediction files given")
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return load_forecasts(stacked)


def read_yield_export(spark, path: str, sep: str = ";") -> DataFrame:
    """The raw yield export as delimited text, column names cleaned (blank first header → ``unnamed_0``)."""
    from agroclimate.operators.cleaning import clean_column_names
    from agroclimate.sources.tables import read_delimited

    raw = read_delimited(spark, path, sep)
    first = raw.columns[0]
    if first in ("", "_c0"):
        raw = raw.withColumnRenamed(first, "Unnamed: 0")
    cleaned = clean_column_names(raw)
    return cleaned.withColumn("unnamed_0", F.col("unnamed_0").cast("bigint"))
