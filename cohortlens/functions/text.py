"""Text column helpers: fixed-decimal formatting, SVMlight pairs, ICD-9 categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_fixed(col: Column, places: int) -> Column:
    """Round half-up, then print with exactly ``places`` decimals and no grouping."""
    return F.format_string(f"%.{places}f", F.round(col, places))


def svmlight_pairs(features: Column, places: int) -> Column:
    """'index:value' for each (index, value) struct, in list order, joined by spaces."""
    return F.array_join(
        F.transform(features, lambda f: F.concat(
            f["index"].cast("string"), F.lit(":"), format_fixed(f["value"], places))),
        " ",
    )


def icd9_category(code: Column) -> Column:
    """Category of an ICD-9 code: 4 characters for external-cause 'E' codes, else 3.

    Codes shorter than that are kept whole; ``substring`` counts code points.
    """
    return F.when(code.isNull(), F.lit(None).cast("string")).when(
        code.startswith("E"), F.substring(code, 1, 4)).otherwise(F.substring(code, 1, 3))
