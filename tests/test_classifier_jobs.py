"""Laws of the classifier jobs on the feature rows of the test tables."""

from __future__ import annotations

import json

import pytest

from cohortlens.plans import classifiers as c


@pytest.fixture(scope="module")
def test_patients(spark, medium_dir):
    rows = c.LabelledRows(spark, medium_dir)
    return {r.patient_id for r in rows.test.select("patient_id").collect()}


def _check_rows(rows, test_patients):
    ids = [r.patient_id for r in rows]
    assert len(ids) == len(set(ids)) and set(ids) == test_patients
    assert all(r.prediction in (0, 1) for r in rows)


def test_logistic_regression(spark, medium_dir, test_patients):
    rows = c.logistic_regression_job(spark, medium_dir).collect()
    _check_rows(rows, test_patients)
    assert all(0.0 <= r.score <= 1.0 and r.prediction == int(r.score > 0.5) for r in rows)


def test_linear_svm(spark, medium_dir, test_patients):
    rows = c.linear_svm_job(spark, medium_dir).collect()
    _check_rows(rows, test_patients)
    assert all(r.prediction == int(r.score > 0) for r in rows)


def test_decision_tree(spark, medium_dir, test_patients):
    rows = c.decision_tree_job(spark, medium_dir).collect()
    _check_rows(rows, test_patients)
    assert len({r.score for r in rows}) <= 32


def test_gradient_boosting_repeatable(spark, medium_dir, test_patients):
    a = {r.patient_id: r.score for r in c.gradient_boosting_job(spark, medium_dir, trees=10, seed=3).collect()}
    b = {r.patient_id: r.score for r in c.gradient_boosting_job(spark, medium_dir, trees=10, seed=3).collect()}
    assert a == b and set(a) == test_patients


def test_kernel_svm_reports_its_approximation(spark, medium_dir, test_patients, tmp_path):
    rows = c.kernel_svm_job(spark, medium_dir, landmarks=50, report_dir=str(tmp_path / "k")).collect()
    _check_rows(rows, test_patients)
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    text = "".join(p.read_text() for p in (tmp_path / "k" / "approximation").iterdir() if p.name.startswith("part-"))
    report = json.loads(text)
    assert report["method"] == "nystroem" and report["landmarks"] == 50 and 0 < report["rank"] <= 50


def test_save_load_scores_equal(spark, medium_dir):
    rows = c.save_load_model_job(spark, medium_dir).collect()
    assert rows and all(r.score_fitted == r.score_loaded for r in rows)
