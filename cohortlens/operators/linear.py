"""Scoring sparse rows with a linear weight table.

The weights are joined to the exploded pairs, whatever their number; Spark
broadcasts the table when it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.numeric import stable_sigmoid


def dot_products(rows: DataFrame, weights: DataFrame, key: str = "patient_id",
                 features: str = "features", index_col: str = "feature_index",
                 weight_col: str = "weight") -> DataFrame:
    """(key, z) with z = sum of weight(index) * value over each row's pairs; 0 without pairs."""
    pairs = rows.select(key, F.explode_outer(features).alias("_f"))
    joined = pairs.join(weights.select(F.col(index_col).alias("_i"), F.col(weight_col).alias("_w")),
                        F.col("_f.index") == F.col("_i"), "left")
    return joined.groupBy(key).agg(
        F.coalesce(F.sum(F.col("_w") * F.col("_f.value")), F.lit(0.0)).alias("z"))


def score_linear(rows: DataFrame, weights: DataFrame, key: str = "patient_id",
                 features: str = "features") -> DataFrame:
    """Logistic probability of each row's dot product and a 0.5 cut."""
    z = dot_products(rows, weights, key, features)
    p = stable_sigmoid(F.col("z"))
    return z.select(key, p.alias("probability"), (p > 0.5).cast("int").alias("prediction"))
