"""Physical plans stay JVM-side and free of cartesian products; ordinals ignore partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.ordinal import add_ordinal, add_running_sums
from cohortlens.plans import cohort_report, mortality, phenotype, sequences

JOBS = [mortality.count_features_job, mortality.domain_features_job, mortality.sparse_features_job,
        cohort_report.cohort_statistics_report_job, cohort_report.top_events_job,
        phenotype.phenotype_labels_job, phenotype.filtered_feature_vectors_job,
        sequences.visit_sequences_job]

BANNED = ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_rows_or_cartesian_products(spark, small_dir, job):
    df = job(spark, small_dir)
    df.collect()
    plan = _plan(df)
    for word in BANNED:
        assert word not in plan, (job.__name__, word)


def test_event_scan_is_pruned(spark, small_dir):
    plan = mortality.count_features_job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "event_description" not in plan and "recorded_at" not in plan


def test_ordinal_independent_of_partitioning(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5003).alias("v"), (F.col("id") % 3).alias("g"))
    a = {(r.v, r.g): r.ordinal for r in add_ordinal(rows.repartition(3), ["v"], ["g"], partitions=2).collect()}
    b = {(r.v, r.g): r.ordinal for r in add_ordinal(rows.repartition(9), ["v"], ["g"], partitions=13).collect()}
    assert a == b
    for g in range(3):
        got = sorted(o for (v, gg), o in a.items() if gg == g)
        assert got == list(range(len(got)))


def test_running_sums_independent_of_partitioning(spark):
    rows = spark.range(2000).select(F.col("id").alias("k"), (F.col("id") % 7).alias("x"))
    a = {r.k: r.s for r in add_running_sums(rows, ["k"], {"s": "x"}, partitions=3).collect()}
    b = {r.k: r.s for r in add_running_sums(rows.repartition(11), ["k"], {"s": "x"}, partitions=17).collect()}
    assert a == b
    assert a[1999] == sum(i % 7 for i in range(2000))


INVARIANT_JOBS = [mortality.sorted_vocabulary_job, sequences.first_seen_vocabulary_job,
                  sequences.assign_batches_job, phenotype.feature_vectors_job]


@pytest.mark.parametrize("job", INVARIANT_JOBS, ids=[j.__name__ for j in INVARIANT_JOBS])
def test_results_do_not_depend_on_shuffle_partitions(spark, medium_dir, job):
    from rows import rows_of
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows_of(job(spark, medium_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        b = rows_of(job(spark, medium_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
