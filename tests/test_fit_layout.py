"""How tables are cut for model fits, and how much of them a tree sums up."""

from __future__ import annotations

import numpy as np

from cohortlens.operators import layout


def test_small_tables_have_few_partitions(spark, monkeypatch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        assert layout.fit_partitions(spark.range(500)) == layout.LEAST_PARTITIONS
        monkeypatch.setattr(layout, "PARTITION_ROWS", 10)
        assert layout.fit_partitions(spark.range(500)) == 50
        assert layout.fit_partitions(spark.range(5000)) == 200
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
