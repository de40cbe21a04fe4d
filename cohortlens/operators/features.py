"""Feature construction for mortality models.

The central intermediate is a long table of ``(patient_id, feature, value)``
tuples, a sparse matrix in coordinate form. Learned state (vocabulary, per-
feature maxima) is a small table that is fitted once and joined onto any split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.text import svmlight_pairs
from cohortlens.operators.cohort import event_domain
from cohortlens.operators.ordinal import add_ordinal


def count_features(windowed: DataFrame, key: str = "patient_id") -> DataFrame:
    """Rows per (patient, event id), NULL values and repeats included."""
    return windowed.groupBy(key, "event_id").agg(F.count(F.lit(1)).alias("feature_value"))


def domain_features(windowed: DataFrame, key: str = "patient_id") -> DataFrame:
    """Sum DIAG and DRUG values, count LAB rows; NULL values and other prefixes drop out."""
    domain = event_domain("event_id")
    return (windowed.where(F.col("value").isNotNull())
            .withColumn("_domain", domain)
            .where(F.col("_domain").isNotNull())
            .groupBy(key, "event_id")
            .agg(F.sum(F.when(F.col("_domain") == "LAB", F.lit(1.0)).otherwise(F.col("value")))
                 .alias("feature_value")))


def sorted_vocabulary(features: DataFrame, name_col: str = "event_id",
                      index_col: str = "idx") -> DataFrame:
    """Number distinct names 0..n-1 in binary string order ('DIAG10' before 'DIAG2').

    Uses the distributed ordinal, so no single task sees every name.
    """
    names = features.select(name_col).where(F.col(name_col).isNotNull()).distinct()
    return (add_ordinal(names, [name_col], name=index_col)
            .select(name_col, F.col(index_col).cast("int").alias(index_col)))


def apply_vocabulary(features: DataFrame, vocabulary: DataFrame, name_col: str = "event_id",
                     index_col: str = "idx", unknown: str = "drop") -> DataFrame:
    """Replace names by vocabulary indices.

    ``unknown``: 'drop' removes unmapped rows, 'keep' keeps them with a NULL index,
    'error' fails the job when any row is unmapped.
    """
    if unknown not in ("drop", "keep", "error"):
        raise ValueError(f"unknown must be 'drop', 'keep' or 'error', not {unknown!r}")
    vocab = vocabulary.select(name_col, index_col)
    if unknown == "drop":
        return features.join(vocab, name_col, "inner")
    joined = features.join(vocab, name_col, "left")
    if unknown == "error":
        joined = joined.withColumn(
            index_col,
            F.when(F.col(index_col).isNull(),
                   F.raise_error(F.concat(F.lit("unmapped id: "), F.col(name_col).cast("string"))))
            .otherwise(F.col(index_col)))
    return joined


def feature_maxima(features: DataFrame, feature_col: str = "event_id",
                   value_col: str = "feature_value") -> DataFrame:
    """Fit step of max normalisation: largest value per feature over patients."""
    return features.groupBy(feature_col).agg(F.max(value_col).alias("_max"))


def max_normalize(features: DataFrame, places: int = 3, drop_zeros: bool = False,
                  feature_col: str = "event_id", value_col: str = "feature_value",
                  maxima: DataFrame | None = None, out_col: str = "normalized") -> DataFrame:
    """Divide by the feature's maximum (unless it is 0) and round half-up.

    The maxima table has one row per feature, so it is vocabulary-sized; further
    columns of it, such as the feature's index, come along. A window partitioned
    by feature would instead put a frequent feature's rows into a single task.
    """
    fitted = maxima if maxima is not None else feature_maxima(features, feature_col, value_col)
    kept = [c for c in features.columns if c != value_col]
    kept += [c for c in fitted.columns if c not in (feature_col, "_max")]
    scaled = features.join(fitted, feature_col, "inner").select(
        *kept,
        F.when(F.col("_max") == 0, F.col(value_col).cast("double"))
        .otherwise(F.round(F.col(value_col) / F.col("_max"), places)).alias(out_col))
    if drop_zeros:
        scaled = scaled.where(F.col(out_col) != 0)
    return scaled


PAIR_TYPE = "array<struct<index:int,value:double>>"


def sparse_features(indexed: DataFrame, key: str = "patient_id", index_col: str = "idx",
                    value_col: str = "normalized") -> DataFrame:
    """Per patient, (index, value) pairs sorted by numeric index.

    A patient's list has at most one entry per vocabulary id, so its size is
    bounded by the vocabulary, not by the patient's event count.
    """
    return indexed.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(
            F.col(index_col).cast("int").alias("index"),
            F.col(value_col).cast("double").alias("value")))).alias("features"))


def attach_labels(rows: DataFrame, mortality: DataFrame, key: str = "patient_id",
                  require_label_one: bool = True) -> DataFrame:
    """Label 1 when the patient has an outcome row (with label 1, by default), else 0."""
    outcomes = mortality
    if require_label_one:
        outcomes = outcomes.where(F.col("label") == 1)
    positives = outcomes.select(key).distinct().withColumn("_pos", F.lit(1))
    return (rows.join(positives, key, "left")
            .select(key, F.coalesce("_pos", F.lit(0)).cast("int").alias("label"), "features"))


def svmlight_lines(labelled: DataFrame, key: str = "patient_id", places: int = 6) -> DataFrame:
    """The three SVMlight layouts: 'label pairs', 'id label pairs' and 'id pairs'."""
    pairs = svmlight_pairs(F.col("features"), places)
    pid = F.col(key).cast("string")
    label = F.col("label").cast("string")
    return labelled.select(
        key,
        F.concat_ws(" ", label, pairs).alias("label_line"),
        F.concat_ws(" ", pid, label, pairs).alias("id_label_line"),
        F.concat_ws(" ", pid, pairs).alias("id_line"),
    )
