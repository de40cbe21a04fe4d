"""Sampling and splitting by seeded key hashes.

Library random streams depend on partitioning, so membership is computed from
a seeded hash of the key: the same seed and rows give the same split on any
cluster. Exact-size splits (folds, fixed test counts, batches) number rows in
hash order with the distributed ordinal.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.hashing import seeded_hash, seeded_uniform
from cohortlens.operators.ordinal import add_ordinal


def train_test_split(rows: DataFrame, key: str = "patient_id", test_share: float = 0.2,
                     seed: int = 48) -> DataFrame:
    """'test' when the seeded key hash falls below ``test_share``, else 'train'.

    Membership depends only on (seed, key): adding rows never moves a patient.
    """
    return rows.withColumn(
        "split", F.when(seeded_uniform(seed, key) < test_share, F.lit("test")).otherwise(F.lit("train")))


def kfold_assign(rows: DataFrame, key: str = "patient_id", k: int = 5, seed: int = 0,
                 group_by: tuple[str, ...] = ()) -> DataFrame:
    """Fold = position in seeded-hash order modulo k; sizes differ by at most 1."""
    ordered = add_ordinal(rows.withColumn("_h", seeded_hash(seed, key)), ["_h", key],
                          group_by=group_by, name="_pos")
    return ordered.withColumn("fold", (F.col("_pos") % k).cast("int")).drop("_h", "_pos")


def stratified_kfold_assign(rows: DataFrame, key: str = "patient_id", label: str = "label",
                            k: int = 5, seed: int = 0) -> DataFrame:
    """Folds of near-equal size within each label, so class shares are kept."""
    return kfold_assign(rows, key, k, seed, group_by=(label,))


def shuffle_split_assign(rows: DataFrame, key: str = "patient_id", repeats: int = 5,
                         test_share: float = 0.2, seed: int = 0) -> DataFrame:
    """Independent repeats, each with exactly ceil(test_share * n) test rows."""
    n = rows.select(key).count()
    n_test = math.ceil(test_share * n)
    expanded = rows.select(key).withColumn(
        "repeat", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    expanded = expanded.withColumn("_h", seeded_hash(seed, "repeat", key))
    ordered = add_ordinal(expanded, ["_h", key], group_by=("repeat",), name="_pos")
    return ordered.select(key, F.col("repeat").cast("int"), (F.col("_pos") < n_test).alias("is_test"))


def sample_by_key(rows: DataFrame, key: str = "patient_id", modulus: int = 17) -> DataFrame:
    """Keep whole patients whose numeric id is divisible by ``modulus``."""
    return rows.where(F.pmod(F.col(key), F.lit(modulus)) == 0)


def assign_batches(rows: DataFrame, key: str, batch_size: int = 45, epoch: int = 0,
                   seed: int = 0, group_by: tuple[str, ...] = ("split",)) -> DataFrame:
    """0-based batch number per group for one epoch; reshuffled by (seed, epoch)."""
    hashed = rows.withColumn("_h", seeded_hash(f"{seed}:{epoch}", key))
    ordered = add_ordinal(hashed, ["_h", key], group_by=group_by, name="_pos")
    return ordered.withColumn("batch", F.floor(F.col("_pos") / batch_size).cast("int")).drop("_h", "_pos")
