"""Jobs that fit several models: their laws, and single results against direct fits."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cohortlens.operators import linear, models
from cohortlens.plans import classifiers as c


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    return c.LabelledRows(spark, small_dir)


def test_benchmark_agrees_with_a_single_fit(spark, small_dir):
    rows = {(r.model, r.split): r for r in c.classifier_benchmark_job(spark, small_dir).collect()}
    assert len(rows) == 6
    tree = c.decision_tree_job(spark, small_dir).collect()
    hits = sum(r.label == r.prediction for r in tree)
    assert math.isclose(rows["decision_tree", "test"].accuracy, hits / len(tree))


def test_cross_validation_report(spark, small_dir):
    rows = c.cross_validation_report_job(spark, small_dir, k=2, repeats=2).collect()
    assert {r.method for r in rows} == {"kfold", "shuffle_split"}
    assert all(0 <= r.mean_accuracy <= 1 and 0 <= r.mean_auc <= 1 for r in rows)


def test_sgd_model_rescores_the_same(spark, small_dir, tmp_path):
    out = str(tmp_path / "model")
    scored = {r.patient_id: r for r in c.sgd_mortality_model_job(spark, small_dir, out).collect()}
    test = c._count_rows(spark, small_dir).where("split = 'test'")
    again = linear.score_linear(test, spark.read.parquet(f"{out}/weights")).collect()
    assert len(again) == len(scored) > 0
    for r in again:
        assert math.isclose(r.probability, scored[r.patient_id].probability, rel_tol=1e-9)
        assert scored[r.patient_id].prediction == int(scored[r.patient_id].probability > 0.5)
