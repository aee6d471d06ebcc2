"""Department-name normalisation profiles, as column expressions.

* ``dashboard`` – key used to attach official map names to fact tables;
* ``map``       – key used when joining fact tables to map features for the yearly map;
* ``simple``    – light folding used to suggest spelling matches between sources.

Accent removal needs Unicode compatibility decomposition, which Spark SQL lacks; it runs as a
small Arrow-batched pandas UDF on the (few) distinct names.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql.types import StringType
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from agroclimate.functions.numbers import strip_space

PROFILES = ("dashboard", "map", "simple")

# Whole-name aliases applied after the dashboard folding (old department names).
DASHBOARD_ALIASES = {
    "seine seineoise": "yvelines",
    "seine et oise": "yvelines",
}
# Whole-name aliases applied after the map folding (official spellings keep these marks).
MAP_ALIASES = {
    "cotes d armor": "cotes d'armor",
    "cote d or": "cote d'or",
    "corse du sud": "corse-du-sud",
    "haute corse": "haute-corse",
}


def _fold_accents(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@pandas_udf(StringType())
def strip_accents(names: pd.Series) -> pd.Series:
    """Compatibility decomposition (NFKD) with combining marks dropped."""
    return names.map(_fold_accents, na_action="ignore")


def _alias(col: Column, aliases: dict[str, str]) -> Column:
    out = col
    for source, target in aliases.items():
        out = F.when(col == source, F.lit(target)).otherwise(out)
    return out


def _squeeze(col: Column) -> Column:
    return strip_space(F.regexp_replace(col, r"\s+", " "))


def dashboard_name(col: Column) -> Column:
    """Dashboard profile: '' for null; fold case and accents, separators to spaces, 'saint' → 'st'."""
    text = strip_accents(F.lower(strip_space(F.coalesce(col, F.lit("")))))
    text = F.regexp_replace(text, "[_\\-'‘’]", " ")
    text = _squeeze(text)
    text = F.replace(text, F.lit("sainte "), F.lit("ste "))
    text = F.replace(text, F.lit("saint "), F.lit("st "))
    return _alias(text, DASHBOARD_ALIASES)


def map_name(col: Column) -> Column:
    """Map profile: null stays null; fold case and accents, keep apostrophes, hyphen and '_' to spaces."""
    text = strip_accents(F.lower(strip_space(col)))
    text = F.regexp_replace(text, "’", "'")
    text = F.regexp_replace(text, "[_\\-]", " ")
    text = _squeeze(text)
    return _alias(text, MAP_ALIASES)


def simple_name(col: Column) -> Column:
    """Simple profile: lower case, '_', '-' and straight apostrophe to spaces, trimmed."""
    return strip_space(F.regexp_replace(F.lower(col), "[_\\-']", " "))


def normalize(col: Column, profile: str) -> Column:
    if profile == "dashboard":
        return dashboard_name(col)
    if profile == "map":
        return map_name(col)
    if profile == "simple":
        return simple_name(col)
    raise ValueError(f"unknown name profile {profile!r}; expected one of {PROFILES}")


def with_normalized(df: DataFrame, name_col: str, profile: str, out_col: str) -> DataFrame:
    """Add ``out_col`` = normalised ``name_col``, computed once per distinct name and joined back.

    The Python step then runs on the distinct names only, however many rows carry them.
    """
    names = (
        df.select(F.col(name_col).alias("_name")).distinct()
        .withColumn(out_col, normalize(F.col("_name"), profile))
    )
    return df.join(names, F.col(name_col).eqNullSafe(F.col("_name")), "left").drop("_name")
