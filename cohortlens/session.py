"""Spark session settings and the shared work folder.

Every stage table, checkpoint and written output of this library lives under the
folder that the cluster names in ``spark.checkpoint.dir``. On a cluster that
folder must be shared storage (HDFS, object store); the library only creates its
own local folder when the session runs in local mode and no folder is set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit this library's plans: adaptive execution re-plans joins and
# coalesces partitions at runtime, splits skewed join partitions, and ANSI mode
# stays on so bad casts fail loudly unless a try_* function is used on purpose.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "cohortlens",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="cohortlens-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path for stage tables and outputs under the checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return "/".join([root, "cohortlens", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A path that no earlier run has used, for scratch tables of one run."""
    return work_path(spark, *parts, uuid.uuid4().hex)


# Parquet looks at the size of a row group after 100 rows only, and readers take a group's rows at once.
# Rows of several megabytes need a look at every row.
LARGE_ROWS = {"parquet.block.size": 8 << 20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}


def materialize(df, name: str, large_rows: bool = False):
    """Write a frame once under the checkpoint folder and read it back.

    Cuts the lineage before iterative work (model fits, repeated scans): a lost
    executor re-reads the written table instead of recomputing the whole plan.
    With `large_rows`, tasks hold few rows of the table at a time.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "stage", name)
    df.write.mode("overwrite").options(**(LARGE_ROWS if large_rows else {})).parquet(path)
    return spark.read.parquet(path)
