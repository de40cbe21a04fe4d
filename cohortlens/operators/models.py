"""Classifiers over sparse feature rows: MLlib estimators plus two custom learners.

Rows carry ``features`` as (index, value) pairs; ``to_vectors`` turns them into
MLlib sparse vectors without a Python UDF. scikit-learn style parameters are
translated: an L2 penalty of strength C over summed losses is
``regParam = 1 / (C * n)`` over MLlib's mean loss, with standardisation off.

Custom learners:

* ``sgd_logistic_regression`` - one stochastic pass, run per hash shard in
  ``mapInPandas`` with the rows streamed in patient order; per-shard weights
  are averaged. Weight decay is a lazily applied scale factor.
* ``kernel_svm`` - a Nystroem approximation (landmark rows, kernel features
  computed per Arrow batch), a linear SVM on them, and a logistic calibration
  of the margin.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.hashing import seeded_hash
from cohortlens.operators.layout import sparse_vector

def to_vectors(rows: DataFrame, width: int, features: str = "features", out: str = "vec") -> DataFrame:
    """Add an MLlib sparse vector of ``width`` built from (index, value) pairs."""
    return rows.withColumn(out, sparse_vector(F.lit(width), F.col(f"{features}.index"), F.col(f"{features}.value")))


def l2_reg_param(c: float, n: int) -> float:
    """MLlib regParam equal to an L2 penalty 1/(2C)||w||^2 against summed losses."""
    return 1.0 / (c * max(n, 1))


def logistic_regression(c: float = 1.0, n: int = 1, features: str = "vec", label: str = "label", l1: bool = False):
    return LogisticRegression(featuresCol=features, labelCol=label, regParam=l2_reg_param(c, n),
                              elasticNetParam=float(l1), standardization=False, maxIter=100, tol=1e-6)


def linear_svm(c: float = 1.0, n: int = 1, features: str = "vec", label: str = "label"):
    return LinearSVC(featuresCol=features, labelCol=label, regParam=l2_reg_param(c, n),
                     standardization=False, maxIter=100, tol=1e-6)


def decision_tree(max_depth: int = 5, min_rows: int = 1, features: str = "vec", label: str = "label",
                  seed: int = 0):
    return DecisionTreeClassifier(featuresCol=features, labelCol=label, maxDepth=max_depth,
                                  impurity="gini", minInstancesPerNode=min_rows, seed=seed)


def gradient_boosting(trees: int = 100, learning_rate: float = 0.1, max_depth: int = 3,
                      subsample: float = 1.0, seed: int = 0, features: str = "vec", label: str = "label"):
    return GBTClassifier(featuresCol=features, labelCol=label, maxIter=trees, stepSize=learning_rate,
                         maxDepth=max_depth, subsamplingRate=subsample, seed=seed)


def predictions(model, rows: DataFrame, key: str = "patient_id", label: str = "label",
                kind: str = "probability", keep: tuple[str, ...] = ()) -> DataFrame:
    """(key, label, score, prediction, *keep): class-1 probability, or the signed margin for SVMs."""
    scored = model.transform(rows)
    if kind == "margin":
        score = vector_to_array("rawPrediction")[1]
        pred = (score > 0).cast("int")
    else:
        score = vector_to_array("probability")[1]
        pred = (score > 0.5).cast("int")
    return scored.select(key, F.col(label).cast("int").alias("label"), score.alias("score"),
                         pred.alias("prediction"), *keep)


# ---------------------------------------------------------------- one-pass SGD

SGD_OUT = T.StructType([T.StructField("shard", T.IntegerType()),
                        T.StructField("feature_index", T.IntegerType()),
                        T.StructField("weight", T.DoubleType())])


def _sigmoid(z: float) -> float:
    if z >= 0:
        return 1.0 / (1.0 + math.exp(-z))
    e = math.exp(z)
    return e / (1.0 + e)


class SgdState:
    """Weights of a sequential logistic-regression pass.

    Weights are a dense NumPy vector u (grown as indices appear) with
    w = scale * u, so the per-sample decay of every weight by (1 - 2 eta mu)
    is one multiplication of the scale and each update touches only the row's
    own indices.
    """

    def __init__(self, eta: float, mu: float, update: str):
        self.eta, self.update = eta, update
        self.decay = 1.0 - 2.0 * eta * mu
        self.u = np.zeros(0)
        self.seen = np.zeros(0, dtype=bool)
        self.scale = 1.0

    def _grow(self, top: int) -> None:
        if top >= len(self.u):
            size = max(top + 1, 2 * len(self.u))
            self.u = np.concatenate([self.u, np.zeros(size - len(self.u))])
            self.seen = np.concatenate([self.seen, np.zeros(size - len(self.seen), dtype=bool)])

    def step(self, y: float, indices, values) -> None:
        idx = np.asarray(indices, dtype=np.int64)
        val = np.asarray(values, dtype=np.float64)
        if len(idx):
            self._grow(int(idx.max()))
            p = _sigmoid(self.scale * float(self.u[idx] @ val))
            delta = self.eta * (y - p) * val if self.update == "gradient" else self.eta * (y - p * val)
            np.add.at(self.u, idx, delta / self.scale)
            self.seen[idx] = True
        self.scale *= self.decay
        if self.scale < 1e-150:
            self.u *= self.scale
            self.scale = 1.0

    def weights(self) -> dict[int, float]:
        keys = np.nonzero(self.seen)[0]
        return {int(k): float(self.u[k] * self.scale) for k in keys}


def sgd_pass(rows, eta: float, mu: float, update: str) -> dict[int, float]:
    """Sequential pass over (label, indices, values) rows; returns {index: weight}."""
    state = SgdState(eta, mu, update)
    for y, idx, vals in rows:
        state.step(y, idx, vals)
    return state.weights()


def sgd_logistic_regression(rows: DataFrame, key: str = "patient_id", eta: float = 0.001,
                            mu: float = 1e-7, update: str = "gradient", shards: int = 1,
                            seed: int = 0) -> DataFrame:
    """One SGD pass of logistic regression without intercept, from zero weights.

    Rows are split into ``shards`` by a seeded key hash; each shard's rows are
    streamed in key order through one task that holds only the weight map (never
    the rows), and the shards' weights are averaged. With one shard the result
    equals a single sequential pass in key order. Returns non-zero
    (feature_index, weight) rows.
    """
    if update not in ("gradient", "literal"):
        raise ValueError("update must be 'gradient' or 'literal'")
    shard = F.pmod(seeded_hash(seed, key), F.lit(shards)) if shards > 1 else F.lit(0)
    # Indices and values travel as primitive arrays, which Arrow hands over as NumPy arrays.
    with_shard = rows.select(key, "label", F.col("features.index").alias("_idx"),
                             F.col("features.value").alias("_val"), shard.cast("int").alias("_shard"))
    ordered = with_shard.repartitionById(shards, "_shard").sortWithinPartitions("_shard", key)

    def run(batches):
        states: dict[int, SgdState] = {}
        for pdf in batches:
            for sh, y, idx, val in zip(pdf["_shard"], pdf["label"], pdf["_idx"], pdf["_val"]):
                state = states.setdefault(int(sh), SgdState(eta, mu, update))
                state.step(float(y), idx, val)
        for sh, state in states.items():
            w = state.weights()
            yield pd.DataFrame({"shard": np.full(len(w), sh, dtype="int32"),
                                "feature_index": np.fromiter(w.keys(), dtype="int32", count=len(w)),
                                "weight": np.fromiter(w.values(), dtype="float64", count=len(w))})

    per_shard = ordered.mapInPandas(run, SGD_OUT)
    used = 1 if shards == 1 else with_shard.select("_shard").distinct().count()
    return (per_shard.groupBy("feature_index").agg((F.sum("weight") / F.lit(max(used, 1))).alias("weight"))
            .where(F.col("weight") != 0))


# ---------------------------------------------------------------- kernel SVM

def kernel_features(rows: DataFrame, landmarks: np.ndarray, projection: np.ndarray, kernel: str,
                    gamma: float, width: int, features: str = "features", keep=("patient_id", "label"),
                    chunk_rows: int = 256) -> DataFrame:
    """Nystroem features K(x, landmarks) @ projection per row, computed per Arrow batch."""
    schema = T.StructType([rows.schema[k] for k in keep] + [T.StructField("phi", T.ArrayType(T.DoubleType()))])
    land_sq = (landmarks ** 2).sum(axis=1)

    def run(batches):
        for pdf in batches:
            # Rows are densified a chunk at a time, so memory stays chunk x width.
            for start in range(0, len(pdf), chunk_rows):
                part = pdf.iloc[start:start + chunk_rows]
                x = np.zeros((len(part), width))
                row = np.repeat(np.arange(len(part)), part["_index"].map(len))
                x[row, np.concatenate(part["_index"].tolist())] = np.concatenate(part["_value"].tolist())
                phi = kernel_matrix(x, landmarks, kernel, gamma, land_sq) @ projection
                out = part[list(keep)].copy()
                out["phi"] = list(phi)
                yield out

    arrays = [F.col(f"{features}.{name}").alias(f"_{name}") for name in ("index", "value")]
    return rows.select(*keep, *arrays).mapInPandas(run, schema).withColumn("phi_vec", array_to_vector("phi"))


def kernel_matrix(x, land, kernel, gamma, land_sq=None):
    dots = x @ land.T
    if kernel == "linear":
        return dots
    if kernel == "poly":
        return (gamma * dots) ** 3
    if kernel == "rbf":
        sq = (x ** 2).sum(axis=1)[:, None] + (land_sq if land_sq is not None else (land ** 2).sum(axis=1))[None, :]
        return np.exp(-gamma * np.maximum(sq - 2 * dots, 0.0))
    raise ValueError(f"kernel must be 'linear', 'rbf' or 'poly', not {kernel!r}")


def nystroem(landmarks: np.ndarray, kernel: str, gamma: float, eps: float = 1e-10) -> np.ndarray:
    """Projection K_mm^{-1/2} over the landmarks (eigenvalues below eps dropped)."""
    k_mm = kernel_matrix(landmarks, landmarks, kernel, gamma)
    vals, vecs = np.linalg.eigh((k_mm + k_mm.T) / 2)
    keep = vals > eps * max(vals.max(), eps)
    return vecs[:, keep] / np.sqrt(vals[keep])
