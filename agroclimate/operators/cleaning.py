"""Bronze to silver cleaning of the yield export and the daily climate feed."""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agroclimate.config import CLIMATE_COLUMNS, GAP_SCENARIO, HISTORICAL, METRIC_COLUMNS, YIELD_COLUMNS
from agroclimate.functions.numbers import is_present, parse_integral, parse_number, strip_space
from agroclimate.session import fresh_dir
from agroclimate.sources.tables import require_columns

log = logging.getLogger(__name__)

SILVER_KEYS = ("scenario", "nom_dep", "code_dep", "year", "time")
SILVER_COLUMNS = SILVER_KEYS + ("precip", "temp_max", "temp_mean")


# ---------------------------------------------------------------- column names


def clean_name(name: str) -> str:
    """Strip, lower-case, turn white-space runs into '_' and drop anything outside [a-z0-9_]."""
    folded = re.sub(r"\s+", "_", name.strip().lower())
    return re.sub(r"[^a-z0-9_]", "", folded)


def clean_column_names(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`clean_name`; two columns may not end up with one name."""
    names = [clean_name(c) for c in df.columns]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"column names collide after cleaning: {dupes}")
    return df.toDF(*names)


# ---------------------------------------------------------------- yields


def coerce_yield_numbers(raw: DataFrame) -> DataFrame:
    """Type the text export: year and measures become numbers, unparseable values null."""
    require_columns(raw, YIELD_COLUMNS, "yield export")
    index = F.col("unnamed_0") if "unnamed_0" in raw.columns else F.col("_c0")
    return raw.select(
        index.cast("bigint").alias("unnamed_0"),
        F.col("department").cast("string").alias("department"),
        parse_integral(F.col("year")).alias("year"),
        parse_number(F.col("yield")).alias("yield"),
        parse_number(F.col("area")).alias("area"),
        parse_number(F.col("production")).alias("production"),
    )


def recoverable(df: DataFrame, target: str = "yield", num: str = "production", den: str = "area"):
    """True where a missing target can be rebuilt as ``num / den``."""
    return F.col(target).isNull() & F.col(num).isNotNull() & F.col(den).isNotNull() & (F.col(den) > 0)


def recover_yield(typed: DataFrame, target: str = "yield", num: str = "production", den: str = "area") -> DataFrame:
    """Fill a null target from ``num / den`` where both exist and ``den > 0``; flag it."""
    can = recoverable(typed, target, num, den)
    return typed.withColumn("recovered", can).withColumn(
        target, F.when(can, F.col(num) / F.col(den)).otherwise(F.col(target))
    )


def historical_keys(climate: DataFrame) -> DataFrame:
    """Distinct (nom_dep, year) of the historical climate rows: one scan, partially aggregated."""
    return climate.filter(F.col("scenario") == HISTORICAL).select("nom_dep", "year").distinct()


def historical_names(climate: DataFrame, trim: bool = False) -> DataFrame:
    """Distinct department names of the historical climate rows, as ``nom_dep``."""
    name = strip_space(F.col("nom_dep")) if trim else F.col("nom_dep")
    return historical_keys(climate).select(name.alias("nom_dep")).distinct()


def historical_years(climate: DataFrame) -> DataFrame:
    """Distinct years of the historical climate rows, as ``year``."""
    return historical_keys(climate).select("year").distinct()


def restrict_to_climate(rows: DataFrame, climate: DataFrame, trim_keys: bool = False) -> DataFrame:
    """Keep rows whose trimmed name and, separately, whose year occur in historical climate.

    The name is trimmed for the membership test only; kept rows keep the stored name unless
    ``trim_keys`` is set. Both tests are semi joins against small distinct-key tables derived
    from one distinct (name, year) aggregate of the feed, so the feed is scanned once.
    """
    keys = historical_keys(climate)
    names = keys.select(F.col("nom_dep").alias("_name")).distinct()
    years = keys.select(F.col("year").alias("_year")).distinct()
    kept = rows.join(names, strip_space(F.col("department")) == F.col("_name"), "left_semi")
    kept = kept.join(years, F.col("year") == F.col("_year"), "left_semi")
    if trim_keys:
        kept = kept.withColumn("department", strip_space(F.col("department")))
    return kept


def clean_yield_silver(restricted: DataFrame) -> DataFrame:
    """Silver yields: null yields dropped, index removed, ``department`` renamed ``nom_dep``."""
    return restricted.filter(F.col("yield").isNotNull()).select(
        F.col("department").alias("nom_dep"), "year", "yield", "area", "production"
    )


def silver_yields(raw_yields: DataFrame, climate: DataFrame) -> DataFrame:
    """The whole yield cleaning chain: type, recover, restrict to climate coverage, drop nulls."""
    recovered = recover_yield(coerce_yield_numbers(raw_yields))
    return clean_yield_silver(restrict_to_climate(recovered, climate))


# ---------------------------------------------------------------- climate


def map_metric_names(long: DataFrame, mapping: dict[str, str] = METRIC_COLUMNS) -> DataFrame:
    """Add ``column`` = the silver column of each long metric name, null for unknown metrics."""
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    return long.withColumn("column", F.try_element_at(F.create_map(*pairs), F.col("metric")))


def climate_silver(bronze: DataFrame, mapping: dict[str, str] = METRIC_COLUMNS, clip_floor: float = 0.0) -> DataFrame:
    """Long daily feed to one row per (scenario, nom_dep, code_dep, year, time).

    Readings of unknown metrics and NaN or null readings are dropped first, so a key exists only
    with at least one usable reading. Each metric column is the mean of its readings (repeated
    rows and grid points averaged), a fixed conditional aggregate rather than a discovered pivot.
    Negative precipitation is then clipped to 0; null stays null.
    """
    require_columns(bronze, CLIMATE_COLUMNS, "climate feed")
    usable = bronze.filter(F.col("metric").isin(list(mapping)) & is_present(F.col("value")))
    by_column = {column: metric for metric, column in mapping.items()}
    aggs = [
        F.avg(F.when(F.col("metric") == by_column[c], F.col("value"))).alias(c)
        for c in ("precip", "temp_max", "temp_mean")
    ]
    wide = usable.groupBy(*SILVER_KEYS).agg(*aggs)
    precip = F.col("precip")
    return wide.withColumn(
        "precip", F.when(precip < clip_floor, F.lit(clip_floor)).otherwise(precip)
    ).select(*SILVER_COLUMNS)


def scenario_metric_gaps(silver: DataFrame, scenario: str = GAP_SCENARIO, column: str = "temp_max") -> DataFrame:
    """Departments whose silver rows of ``scenario`` lack ``column`` on some day, with the count."""
    return (
        silver.filter((F.col("scenario") == scenario) & F.col(column).isNull())
        .groupBy("nom_dep")
        .agg(F.count(F.lit(1)).alias("missing_days"))
    )


def warn_metric_gaps(gaps: DataFrame, scenario: str = GAP_SCENARIO) -> DataFrame:
    """Write all departments with a metric gap to a table of their own; log their number and its path."""
    path = fresh_dir(gaps.sparkSession, "metric-gaps")
    gaps.write.parquet(path)
    written = gaps.sparkSession.read.schema(gaps.schema).parquet(path)
    count = written.count()
    if count:
        log.warning(
            "%s silver climate lacks maximum temperature for %d department(s), listed in %s; their heat, "
            "freeze, rain and dry-spell features will be zero",
            scenario, count, path,
        )
    return written


# ---------------------------------------------------------------- validation


def yield_reject_reason(raw: DataFrame):
    """First validation failure of a raw yield row, null when the row is valid."""

    def bad(name: str):
        text = strip_space(F.col(name).cast("string"))
        missing = text.isNull() | (text == "") | text.isin("NA", "nan")
        return ~missing & parse_number(F.col(name)).isNull()

    return (
        F.when(F.col("department").isNull(), F.lit("null_department"))
        .when(parse_integral(F.col("year")).isNull(), F.lit("bad_year"))
        .when(bad("yield") | bad("area") | bad("production"), F.lit("bad_number"))
    )


def quarantine_yields(raw: DataFrame) -> DataFrame:
    """Yield rows that fail validation, with the first reason that applies."""
    require_columns(raw, YIELD_COLUMNS, "yield export")
    index = F.col("unnamed_0") if "unnamed_0" in raw.columns else F.lit(None)
    return raw.select(
        F.lit("yield_history").alias("source"),
        index.cast("bigint").alias("row_ref"),
        yield_reject_reason(raw).alias("reason"),
    ).filter(F.col("reason").isNotNull())


def valid_yields(raw: DataFrame) -> DataFrame:
    """The yield rows that pass validation, unchanged."""
    require_columns(raw, YIELD_COLUMNS, "yield export")
    return raw.filter(yield_reject_reason(raw).isNull())


def quarantine_climate(bronze: DataFrame, mapping: dict[str, str] = METRIC_COLUMNS) -> DataFrame:
    """Climate rows with an unknown metric or a year that differs from the year of ``time``."""
    require_columns(bronze, CLIMATE_COLUMNS, "climate feed")
    reason = (
        F.when(~F.coalesce(F.col("metric").isin(list(mapping)), F.lit(False)), F.lit("unknown_metric"))
        .when(~F.col("year").eqNullSafe(F.year("time")), F.lit("year_mismatch"))
    )
    return bronze.select(
        F.lit("climate_daily").alias("source"), F.lit(None).cast("bigint").alias("row_ref"), reason.alias("reason")
    ).filter(F.col("reason").isNotNull())


def valid_climate(bronze: DataFrame, mapping: dict[str, str] = METRIC_COLUMNS) -> DataFrame:
    """The climate rows that pass validation."""
    return bronze.filter(F.col("metric").isin(list(mapping)) & F.col("year").eqNullSafe(F.year("time")))
