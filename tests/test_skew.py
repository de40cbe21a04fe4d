"""One patient with most of the events; all events here are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import cohort, features

SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2"}


@pytest.fixture
def no_broadcast(spark):
    before = {key: spark.conf.get(key, None) for key in SETTINGS}
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_hot_patient_is_split(spark, no_broadcast):
    ids = spark.range(0, 60_000, 1, 8)
    events = ids.select(
        F.when(F.col("id") % 3 > 0, 1).otherwise(F.col("id")).cast("long").alias("patient_id"),
        F.concat(F.lit("DIAG"), F.col("id") % 50).alias("event_id"),
        F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") % 700).cast("int")).alias("event_date"),
        F.lit(1.0).alias("value"))
    deaths = spark.createDataFrame([], "patient_id long, death_date date, label int")
    windowed = cohort.observation_window(events, cohort.index_dates(events, deaths))
    tasks = windowed.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert tasks < 20_000
    counts = features.count_features(windowed)
    assert sum(r.feature_value for r in counts.collect()) == 60_000
    assert "SortMergeJoin(skew=true)" in counts._jdf.queryExecution().executedPlan().toString()
