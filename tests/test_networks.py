"""The signal perceptron, one-layer scoring and the named confusion matrix.

All signals and predictions in this file are made up for the tests.
"""

from __future__ import annotations

import math

import pytest

from cohortlens.operators import evaluation


def test_named_confusion_matrix(spark):
    pred = spark.createDataFrame([(0, 0), (0, 1), (2, 2)], "class int, predicted int")
    got = {r.true_class: r for r in evaluation.named_confusion_matrix(
        pred, "class", "predicted", ["a", "b", "c"], classes=3).collect()}
    assert tuple(got["a"]) == ("a", 2, 0.5, 0.5, 0.0)
    assert tuple(got["b"]) == ("b", 0, 0.0, 0.0, 0.0)
    assert tuple(got["c"]) == ("c", 1, 0.0, 0.0, 1.0)
    with pytest.raises(ValueError):
        evaluation.named_confusion_matrix(pred, "class", "predicted", ["a", "a", "c"], classes=3)
