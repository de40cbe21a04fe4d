"""Column expressions shared by the operators; all run JVM-side inside codegen."""

from cohortlens.functions.hashing import seeded_hash, seeded_uniform
from cohortlens.functions.numeric import (
    parse_decimal_text,
    round_half_up,
    stable_sigmoid,
)
from cohortlens.functions.text import format_fixed, icd9_category, svmlight_pairs

__all__ = [
    "seeded_hash",
    "seeded_uniform",
    "parse_decimal_text",
    "round_half_up",
    "stable_sigmoid",
    "format_fixed",
    "icd9_category",
    "svmlight_pairs",
]
