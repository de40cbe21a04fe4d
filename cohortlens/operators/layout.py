"""Rows and vectors in the form that model fits read."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VECTOR = T.StructType([T.StructField("v", VectorUDT())])


def sparse_vector(size: Column, indices: Column, values: Column) -> Column:
    """An MLlib sparse vector from its parts, without a Python UDF."""
    parts = F.struct(F.lit(0).cast("tinyint").alias("type"), size.alias("size"), indices.alias("indices"),
                     values.alias("values"))
    return F.from_json(F.to_json(F.struct(parts.alias("v"))), _VECTOR)["v"]


LEAST_PARTITIONS = 16
PARTITION_ROWS = 20_000


def fit_partitions(stored: DataFrame) -> int:
    """Partitions for fits over a stored table, at most those of a shuffle.

    A fit runs a job or more per step, and trees exchange their statistics once per partition, so small tables
    are not cut into many parts.
    """
    most = int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(most, max(LEAST_PARTITIONS, -(-stored.count() // PARTITION_ROWS)))


def canonical(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Hash-partition on the key with a fixed partition count and sort each partition.

    MLlib's seeded initialisations and sampling, and the floating-point order of
    its tree aggregations, follow row order and partitioning; fixing both makes a
    fit repeatable for the same seed and data, whatever order the rows were read in.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, key).sortWithinPartitions(key)
