"""A table with one row per key that small batches keep changing.

Every batch adds a file set of its own, a run, so a batch writes as much as it has to say. Reading merges
the rows that runs have for a key. Once there are `fan_in` runs of one size class, they are merged into one run of
the next class, so that each row is rewritten a few times only and few runs are left to read.

What belongs to the table stands in its log: a row per batch, written as a single file after everything else.
A job that stops earlier leaves files that no one reads, and its batch is done again. Runs that were merged
stay in place for readers that still have them open; the storage's own clean-up rules may remove old ones.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "epoch long, batch_id long, runs array<struct<path: string, size_class: int>>"
EPOCH_BATCHES = 1000  # log rows that are read together


class KeyedTable:
    """`merged` says for each column how the values that runs have for a key become one.

    Batches have rising ids; one that is already in the log changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], merged: dict[str, Column], fan_in: int = 8):
        self.spark, self.path, self.keys, self.merged, self.fan_in = spark, path, keys, merged, fan_in

    def last_entry(self) -> tuple[int, list[tuple[str, int]]]:
        """The last batch and the runs that the table has since."""
        try:
            log = self.spark.read.schema(LOG).parquet(f"{self.path}/log")
            epoch = log.agg(F.max("epoch")).first()[0]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            epoch = None
        if epoch is None:
            return -1, []
        last = log.where(F.col("epoch") == epoch).orderBy(F.desc("batch_id")).first()
        return last.batch_id, [(run.path, run.size_class) for run in last.runs]

    def merge_rows(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[how.alias(name) for name, how in self.merged.items()])

    def read_runs(self, paths: list[str]) -> DataFrame:
        return reduce(DataFrame.unionByName, [self.spark.read.parquet(f"{self.path}/{p}") for p in paths])

    def write_run(self, rows: DataFrame) -> str:
        name = f"runs/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{name}")
        return name

    def merge(self, change: DataFrame, batch_id: int) -> None:
        """Take in a batch, whose rows may repeat keys."""
        last, runs = self.last_entry()
        if batch_id <= last:
            return
        runs = [*runs, (self.write_run(self.merge_rows(change)), 0)]
        size_class = 0
        while len(full := [path for path, own in runs if own == size_class]) >= self.fan_in:
            joined = self.write_run(self.merge_rows(self.read_runs(full)))
            runs = [run for run in runs if run[1] != size_class] + [(joined, size_class + 1)]
            size_class += 1
        self.commit(batch_id, runs)

    def commit(self, batch_id: int, runs: list[tuple[str, int]]) -> None:
        entry = self.spark.createDataFrame([(batch_id // EPOCH_BATCHES, batch_id, runs)], LOG)
        entry.coalesce(1).write.mode("append").partitionBy("epoch").parquet(f"{self.path}/log")

    def read(self) -> DataFrame:
        """One row per key."""
        _, runs = self.last_entry()
        if not runs:
            raise FileNotFoundError(f"{self.path} has no finished batch")
        return self.merge_rows(self.read_runs([path for path, _ in runs]))
