"""Numeric column helpers: rounding, number parsing and the logistic function."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, and an
# optional exponent. Words, comparators ('>60') and special values such as
# 'NaN' or 'Infinity' do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def round_half_up(col: Column, places: int) -> Column:
    """Round half away from zero on the shortest decimal form of the double.

    Spark's ``round`` rounds the decimal text of a double, so 0.0625 becomes
    0.063 at three places, as the feature files require.
    """
    return F.round(col, places)


def parse_decimal_text(text: Column, strip_commas: bool = True) -> Column:
    """Read free text as a double: commas removed, outer white space ignored.

    Text that is not a plain decimal number gives NULL instead of failing.
    """
    cleaned = F.regexp_replace(text, ",", "") if strip_commas else text
    cleaned = F.regexp_replace(cleaned, r"^\s+|\s+$", "")
    return F.when(cleaned.rlike(DECIMAL_PATTERN), cleaned.try_cast("double"))


def stable_sigmoid(z: Column) -> Column:
    """1 / (1 + exp(-z)) without overflow for large |z|."""
    return F.when(z >= 0, 1.0 / (1.0 + F.exp(-z))).otherwise(F.exp(z) / (1.0 + F.exp(z)))
