"""Distributed ordinals and running sums.

A global ``row_number()`` over an unpartitioned window moves every row into one
task. Here the rows are range-partitioned on the ordering keys instead and
written once with their partition id, so each row's partition is fixed; every partition is numbered
locally, and a small table of per-partition counts gives each partition its
offset. The result equals a global ordering for any partition count.

The offsets table has one row per (range partition, group); callers use few
groups (labels, splits, repeats), so it stays small and is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import materialize


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _ordered(cols: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _range_fixed(df: DataFrame, keys: list[Column], partitions: int | None) -> DataFrame:
    # The range partition id is stored as a column of a written stage table, so it
    # cannot change when the rows are read again (range bounds come from a sample).
    ranged = df.repartitionByRange(_partitions(df, partitions), *keys)
    return materialize(ranged.withColumn("_range_part", F.spark_partition_id()), "ranged")


def add_ordinal(df: DataFrame, order_by: Sequence, group_by: Sequence[str] = (),
                name: str = "ordinal", partitions: int | None = None) -> DataFrame:
    """Add a 0-based position of each row in ascending ``order_by`` order within ``group_by``.

    ``order_by`` must order the rows of a group totally (add a unique key as the
    last column), otherwise tied rows get an arbitrary order.
    """
    groups = list(group_by)
    order = _ordered(order_by)
    ranged = _range_fixed(df, [F.col(g) for g in groups] + order, partitions)
    counts = ranged.groupBy("_range_part", *groups).agg(F.count(F.lit(1)).alias("_rows"))
    before = (Window.partitionBy(*groups).orderBy("_range_part")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(
        "_range_part", *groups,
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_range_part", *groups).orderBy(*order)
    return (ranged.join(F.broadcast(offsets), ["_range_part", *groups])
            .withColumn(name, (F.col("_offset") + F.row_number().over(local) - 1).cast("long"))
            .drop("_range_part", "_offset"))


def add_running_sums(df: DataFrame, order_by: Sequence, sums: dict[str, str],
                     partitions: int | None = None, inclusive: bool = True) -> DataFrame:
    """Add cumulative sums of columns over the global ``order_by`` order.

    ``sums`` maps an output name to the column summed; ``inclusive`` includes the
    row itself. ``order_by`` must be a total order over rows.
    """
    order = _ordered(order_by)
    ranged = _range_fixed(df, order, partitions)
    totals = ranged.groupBy("_range_part").agg(
        *[F.sum(src).alias(f"_total_{out}") for out, src in sums.items()])
    before = Window.orderBy("_range_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range_part",
        *[F.coalesce(F.sum(f"_total_{out}").over(before), F.lit(0)).alias(f"_offset_{out}")
          for out in sums])
    end = Window.currentRow if inclusive else -1
    local = (Window.partitionBy("_range_part").orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, end))
    out = ranged.join(F.broadcast(offsets), ["_range_part"])
    for name, src in sums.items():
        out = out.withColumn(
            name, F.col(f"_offset_{name}") + F.coalesce(F.sum(src).over(local), F.lit(0)))
    return out.drop("_range_part", *[f"_offset_{n}" for n in sums])
