"""Parsing of numbers kept as text, NaN handling and pandas-compatible rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal literal: optional sign, digits with an optional point (or a leading point),
# optional exponent. Anything else (NA, nan, a decimal comma, words) is not a number.
DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space of any kind; null stays null."""
    return F.regexp_replace(col, EDGE_SPACE, "")


def parse_number(col: Column) -> Column:
    """Text to double under the number rule; unparseable or missing text gives null."""
    text = strip_space(col.cast("string"))
    return F.when(text.rlike(DECIMAL_LITERAL), text.try_cast("double"))


def parse_integral(col: Column) -> Column:
    """Text to int when it is an integral number ('1994.0' gives 1994), else null."""
    number = parse_number(col)
    return F.when(number == F.floor(number), number.try_cast("int"))


def nan_to_null(col: Column) -> Column:
    """NaN becomes null so that it never compares, counts or sums."""
    return F.nanvl(col, F.lit(None).cast("double"))


def round_half_even(col: Column, digits: int = 1) -> Column:
    """Round the way NumPy does: scale, round half to even, scale back."""
    scale = float(10**digits)
    return F.rint(col * scale) / scale


def is_present(col: Column) -> Column:
    """True for a non-null, non-NaN double."""
    return col.isNotNull() & ~F.isnan(col)
