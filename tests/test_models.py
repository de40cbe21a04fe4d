"""Model invariants: sequential SGD, the literal update, planted signal, vectors.

Patients, members, codes and records built inside these tests are made up for the test.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import linear, models


def _rows(spark, data):
    return spark.createDataFrame(
        [(pid, y, [{"index": i, "value": v} for i, v in feats]) for pid, y, feats in data],
        "patient_id long, label int, features array<struct<index:int,value:double>>")


def test_sgd_single_step_example(spark):
    rows = _rows(spark, [(1, 1, [(0, 0.5)])])
    got = models.sgd_logistic_regression(rows, eta=0.1, mu=0.0).first()
    assert math.isclose(got.weight, 0.025)
    lit = models.sgd_logistic_regression(rows, eta=0.1, mu=0.0, update="literal").first()
    assert math.isclose(lit.weight, 0.075)


def _sequential(data, eta, mu):
    w = {}
    for _, y, feats in sorted(data):
        z = sum(w.get(i, 0.0) * v for i, v in feats)
        p = 1 / (1 + math.exp(-z))
        for i, v in feats:
            w[i] = w.get(i, 0.0) + eta * (y - p) * v
        w = {k: x * (1 - 2 * eta * mu) for k, x in w.items()}
    return w


def test_one_shard_equals_sequential_pass(spark):
    rnd = random.Random(3)
    data = [(pid, rnd.randint(0, 1), [(i, round(rnd.random(), 3)) for i in rnd.sample(range(20), 4)])
            for pid in rnd.sample(range(1000), 150)]
    got = {r.feature_index: r.weight for r in
           models.sgd_logistic_regression(_rows(spark, data).repartition(5), eta=0.05, mu=0.01).collect()}
    want = {k: v for k, v in _sequential(data, 0.05, 0.01).items() if v != 0}
    assert set(got) == set(want)
    for k in want:
        assert math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-15)


def test_sharded_sgd_is_partition_independent(spark):
    rnd = random.Random(5)
    data = [(pid, rnd.randint(0, 1), [(rnd.randrange(10), 1.0)]) for pid in range(300)]
    a = {r.feature_index: r.weight for r in models.sgd_logistic_regression(
        _rows(spark, data).repartition(3), shards=4).collect()}
    b = {r.feature_index: r.weight for r in models.sgd_logistic_regression(
        _rows(spark, data).repartition(7), shards=4).collect()}
    assert a.keys() == b.keys() and all(math.isclose(a[k], b[k], rel_tol=1e-12) for k in a)


def test_planted_signal_is_learned(spark):
    rnd = random.Random(11)
    data = []
    for pid in range(400):
        y = rnd.randint(0, 1)
        feats = [(0, 1.0 if y else 0.0)] + [(i, round(rnd.random(), 2)) for i in (1, 2, 3)]
        data.append((pid, y, feats))
    rows = models.to_vectors(_rows(spark, data), 4)
    model = models.logistic_regression(1.0, 400).fit(rows)
    preds = models.predictions(model, rows)
    acc = preds.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    assert acc > 0.95
    tree = models.decision_tree(5).fit(rows)
    assert models.predictions(tree, rows).where(F.col("label") != F.col("prediction")).count() == 0


def test_score_linear_without_pairs(spark):
    rows = _rows(spark, [(1, 0, []), (2, 0, [(0, 1.0)])])
    weights = spark.createDataFrame([(0, 1000.0)], "feature_index int, weight double")
    got = {r.patient_id: (r.probability, r.prediction) for r in linear.score_linear(rows, weights).collect()}
    assert got[1] == (0.5, 0) and got[2] == (1.0, 1)


def test_literal_update_matches_sequential_loop(spark):
    rnd = random.Random(9)
    data = [(pid, rnd.randint(0, 1), [(i, round(rnd.random(), 3)) for i in rnd.sample(range(8), 3)])
            for pid in range(60)]
    w = {}
    for _, y, feats in sorted(data):
        z = sum(w.get(i, 0.0) * v for i, v in feats)
        p = 1 / (1 + math.exp(-z))
        for i, v in feats:
            w[i] = w.get(i, 0.0) + 0.01 * (y - p * v)
        w = {k: x * (1 - 2 * 0.01 * 0.001) for k, x in w.items()}
    got = {r.feature_index: r.weight for r in models.sgd_logistic_regression(
        _rows(spark, data), eta=0.01, mu=0.001, update="literal").collect()}
    assert set(got) == {k for k, v in w.items() if v != 0}
    assert all(math.isclose(got[k], w[k], rel_tol=1e-9) for k in got)


@pytest.mark.parametrize("kernel", ["linear", "rbf", "poly"])
def test_kernel_features_equal_dense_products(spark, kernel):
    rnd = random.Random(2)
    data = [(pid, 0, [(i, rnd.random()) for i in sorted(rnd.sample(range(6), rnd.randrange(4)))]) for pid in range(30)]
    land, projection = np.random.default_rng(0).random((5, 6)), np.eye(5)
    rows = models.kernel_features(_rows(spark, data), land, projection, kernel, 0.5, 6, chunk_rows=7).collect()
    assert len(rows) == len(data)
    for row in rows:
        x = np.zeros(6)
        for i, v in data[row.patient_id][2]:
            x[i] = v
        want = {"linear": land @ x, "poly": (0.5 * (land @ x)) ** 3, "rbf": np.exp(-0.5 * ((land - x) ** 2).sum(axis=1))}
        assert np.allclose(row.phi, want[kernel])
