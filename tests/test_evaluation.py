"""Evaluation operators on small hand-built tables.

Patients, members, codes and records built inside these tests are made up for the test.
"""

from __future__ import annotations

import math

from cohortlens.operators import evaluation as ev


def _preds(spark, rows):
    return spark.createDataFrame(rows, "id long, label int, prediction int, score double")


def test_hard_metrics_example(spark):
    rows = ([(i, 1, 1, 0.9) for i in range(2)] + [(10, 0, 1, 0.9)] + [(20 + i, 1, 0, 0.1) for i in range(2)]
            + [(30 + i, 0, 0, 0.1) for i in range(5)])
    r = ev.hard_metrics(_preds(spark, rows)).first()
    assert (r.tp, r.fp, r.fn, r.tn) == (2, 1, 2, 5)
    assert math.isclose(r.accuracy, 0.7) and math.isclose(r.precision, 2 / 3)
    assert math.isclose(r.recall, 0.5) and math.isclose(r.f1, 4 / 7)
    assert math.isclose(r.auc_hard, (0.5 + 5 / 6) / 2)


def test_auc_with_ties(spark):
    rows = [(1, 1, 1, 0.8), (2, 1, 1, 0.5), (3, 0, 0, 0.5), (4, 0, 0, 0.1)]
    assert math.isclose(ev.roc_auc(_preds(spark, rows)).first().auc, 0.875)
    curve = ev.roc_curve(_preds(spark, rows)).orderBy("point").collect()
    assert [(c.fpr, c.tpr) for c in curve] == [(0.0, 0.0), (0.0, 0.5), (0.5, 1.0), (1.0, 1.0)]


def test_auc_brute_force_many_scores(spark):
    import random
    rnd = random.Random(7)
    rows = [(i, rnd.randint(0, 1), 0, round(rnd.random(), 2)) for i in range(400)]
    pos = [r[3] for r in rows if r[1] == 1]
    neg = [r[3] for r in rows if r[1] == 0]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    assert math.isclose(ev.roc_auc(_preds(spark, rows)).first().auc, brute, rel_tol=1e-12)


def test_one_class_auc_is_null(spark):
    rows = [(1, 1, 1, 0.8), (2, 1, 1, 0.5)]
    r = ev.classification_metrics(_preds(spark, rows)).first()
    assert r.auc is None and r.auc_hard is None
    assert ev.roc_curve(_preds(spark, rows)).count() == 0


def test_purity_example_and_precounted(spark):
    rows = [(0, "a")] * 5 + [(0, "b")] + [(1, "a")] + [(1, "b")] * 3
    df = spark.createDataFrame(rows, "cluster int, label string")
    assert math.isclose(ev.purity(df).first().purity, 0.8)
    counted = spark.createDataFrame([(0, "a", 5), (0, "b", 1), (1, "a", 1), (1, "b", 3)],
                                    "cluster int, label string, n long")
    assert math.isclose(ev.purity(counted, count_col="n").first().purity, 0.8)


def test_confusion_matrix_zero_cells(spark):
    df = spark.createDataFrame([(0, 1), (0, 1), (1, 1)], "t int, p int")
    cells = {(r.true_class, r.predicted_class): (r["count"], r.share)
             for r in ev.confusion_matrix(df, "t", "p", 3).collect()}
    assert len(cells) == 9
    assert cells[(0, 1)] == (2, 1.0) and cells[(2, 2)] == (0, 0.0)


def test_loss_is_stable_for_large_logits(spark):
    df = spark.createDataFrame([([1000.0, 0.0], 0), ([0.0, 1000.0], 0)], "logits array<double>, class int")
    r = ev.loss_and_accuracy(df).first()
    assert math.isclose(r.loss, 500.0) and r.accuracy == 0.5
