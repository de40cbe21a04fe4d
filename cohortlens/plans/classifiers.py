"""Mortality classifiers on the domain features: fit, validate, persist, score.

The labelled feature rows are computed once per job and written to the
checkpoint folder (``materialize``); every fit reads that table, so iterative
model fitting never recomputes the feature plan and survives executor loss.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.hashing import seeded_hash
from cohortlens.operators import evaluation, linear, models
from cohortlens.operators import splits as sp
from cohortlens.operators.joins import broadcast_if_bounded
from cohortlens.operators.layout import canonical, fit_partitions
from cohortlens.plans import mortality
from cohortlens.session import fresh_path, materialize
from cohortlens.sources import readers, sinks
from cohortlens.sources.tables import load_table

CV_SEED = 545510477


class LabelledRows:
    """Domain-feature rows with labels, split and sparse vectors, materialised once.

    `stored` has them without vectors. Its readers don't wait for `rows` to be dealt out, turned into vectors and cached.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        events, deaths = readers.read_event_tables(spark, data_dir)
        fmap = load_table(spark, data_dir, "event_feature_map")
        self.width = int(fmap.agg(F.max("idx")).first()[0]) + 1
        _, _, _, labelled = mortality.domain_feature_rows(events, deaths, fmap)
        rows = sp.train_test_split(labelled)
        self.stored = materialize(rows, "domain_rows")
        self.rows = models.to_vectors(canonical(self.stored, "patient_id", fit_partitions(self.stored)), self.width).cache()

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test")

    def n_train(self) -> int:
        return self.train.count()


def _fit_predict(inputs: LabelledRows, estimator, kind="probability", rows: DataFrame | None = None):
    model = estimator.fit(inputs.train)
    return models.predictions(model, inputs.test if rows is None else rows, kind=kind)


def logistic_regression_job(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """L2 logistic regression (C = 1) fitted on training rows; test-patient predictions."""
    inputs = LabelledRows(spark, data_dir)
    return _fit_predict(inputs, models.logistic_regression(c, inputs.n_train()))


def risk_explanations_job(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """What each recorded event adds to the log odds of a held-out patient in the logistic regression.

    The rows stay where they are: weights are broadcast, and a patient's features are ranked in place.
    """
    inputs = LabelledRows(spark, data_dir)
    model = models.logistic_regression(c, inputs.n_train()).fit(inputs.train)
    weights = spark.createDataFrame(enumerate(model.coefficients.toArray().tolist()), "idx int, weight double")
    named = weights.join(load_table(spark, data_dir, "event_feature_map"), "idx")
    scored = models.predictions(model, inputs.test, keep=("features",))
    parts = (scored.select("patient_id", "score", F.explode("features").alias("f"))
             .select("patient_id", "score", F.col("f.index").alias("idx"), F.col("f.value").alias("value"))
             .join(broadcast_if_bounded(named), "idx")
             .withColumn("contribution", F.col("weight") * F.col("value")))
    own = Window.partitionBy("patient_id").orderBy(F.abs("contribution").desc(), "idx")
    return parts.select("patient_id", "idx", "event_id", "value", "weight", "contribution",
                        F.row_number().over(own).alias("rank"), "score")


def linear_svm_job(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """Linear SVM (C = 1); score is the signed margin."""
    inputs = LabelledRows(spark, data_dir)
    return _fit_predict(inputs, models.linear_svm(c, inputs.n_train()), kind="margin")


def decision_tree_job(spark: SparkSession, data_dir: str, max_depth: int = 5) -> DataFrame:
    """Depth-5 Gini tree; score is the leaf's class-1 share."""
    return _fit_predict(LabelledRows(spark, data_dir), models.decision_tree(max_depth))


def gradient_boosting_job(spark: SparkSession, data_dir: str, trees: int = 100,
                          learning_rate: float = 0.1, max_depth: int = 3, subsample: float = 1.0,
                          seed: int = 0) -> DataFrame:
    """Gradient-boosted trees; score is the class-1 probability."""
    return _fit_predict(LabelledRows(spark, data_dir),
                        models.gradient_boosting(trees, learning_rate, max_depth, subsample, seed))


def kernel_svm_job(spark: SparkSession, data_dir: str, kernel: str = "rbf", gamma: str = "scale",
                   c: float = 1.0, landmarks: int = 200, seed: int = 0,
                   report_dir: str | None = None) -> DataFrame:
    """Kernel SVM by a Nystroem approximation with calibrated probabilities.

    ``landmarks`` training rows (lowest seeded hash) span the kernel features;
    the approximation (kernel, gamma, landmarks, rank) is written as a report.
    """
    inputs = LabelledRows(spark, data_dir)
    d = inputs.width
    train = inputs.train
    if gamma == "auto":
        g = 1.0 / d
    elif gamma == "scale":
        s = train.select(F.explode("features.value").alias("v")).agg(
            F.sum("v").alias("s"), F.sum(F.col("v") * F.col("v")).alias("ss")).first()
        cells = train.count() * d
        mean = (s["s"] or 0.0) / cells
        var = (s["ss"] or 0.0) / cells - mean * mean
        g = 1.0 / (d * var) if var > 0 else 1.0
    else:
        g = float(gamma)
    picked = (train.withColumn("_h", seeded_hash(seed, "patient_id")).orderBy("_h", "patient_id")
              .limit(landmarks).select("features").collect())
    land = np.zeros((len(picked), d))
    for r, row in enumerate(picked):
        for f in row["features"]:
            land[r, f["index"]] = f["value"]
    proj = models.nystroem(land, kernel, g)
    phi = materialize(models.kernel_features(inputs.rows.select("patient_id", "label", "features", "split"),
                                             land, proj, kernel, g, d, keep=("patient_id", "label", "split"))
                      .drop("phi_vec"), "kernel_features").withColumn("phi_vec", array_to_vector("phi")).cache()
    n = phi.where(F.col("split") == "train").count()
    svm = models.linear_svm(c, n, features="phi_vec").fit(phi.where(F.col("split") == "train"))
    margins = svm.transform(phi).select("patient_id", "label", "split",
                                        array_to_vector(F.array(vector_to_array("rawPrediction")[1]))
                                        .alias("margin"))
    calib = LogisticRegression(featuresCol="margin", labelCol="label", regParam=0.0).fit(
        margins.where(F.col("split") == "train"))
    out = report_dir or fresh_path(spark, "kernel_svm")
    report = spark.createDataFrame([(json.dumps({"kernel": kernel, "gamma": g, "landmarks": len(picked),
                                                 "rank": int(proj.shape[1]), "method": "nystroem"}),)],
                                   "value string")
    report.coalesce(1).write.mode("overwrite").text(f"{out}/approximation")
    return models.predictions(calib, margins.where(F.col("split") == "test"))


# ---------------------------------------------------------------- evaluation jobs

def classifier_benchmark_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and held-out hard metrics of logistic regression, linear SVM and a depth-5 tree."""
    inputs = LabelledRows(spark, data_dir)
    n = inputs.n_train()
    fitted = {
        "logistic_regression": (models.logistic_regression(1.0, n), "probability"),
        "linear_svm": (models.linear_svm(1.0, n), "margin"),
        "decision_tree": (models.decision_tree(5), "probability"),
    }
    frames = []
    for name, (est, kind) in fitted.items():
        model = est.fit(inputs.train)
        frames.append(models.predictions(model, inputs.rows, kind=kind, keep=("split",))
                      .withColumn("model", F.lit(name)))
    allp = frames[0].unionByName(frames[1]).unionByName(frames[2])
    m = evaluation.hard_metrics(allp, group_by=("model", "split"))
    return m.select("model", "split", "accuracy", F.coalesce("auc_hard", F.lit(0.0)).alias("auc_hard"),
                    "precision", "recall", "f1")


def cross_validation_report_job(spark: SparkSession, data_dir: str, k: int = 5, repeats: int = 5,
                                seed: int = CV_SEED) -> DataFrame:
    """Mean accuracy and hard-label AUC of logistic regression by k-fold and shuffle-split."""
    inputs = LabelledRows(spark, data_dir)
    rows = inputs.rows
    n_all = rows.count()
    folds = materialize(sp.kfold_assign(rows.select("patient_id"), k=k, seed=seed), "folds")
    reps = materialize(sp.shuffle_split_assign(rows.select("patient_id"), repeats=repeats, seed=seed), "repeats")
    results = []
    for method, table, parts, held in (("kfold", folds, k, lambda i: F.col("fold") == i),
                                       ("shuffle_split", reps, repeats,
                                        lambda i: (F.col("repeat") == i) & F.col("is_test"))):
        for i in range(parts):
            marked = table.where(held(i)).select("patient_id").withColumn("_held", F.lit(True))
            tagged = rows.join(marked, "patient_id", "left")
            fit_rows = tagged.where(F.col("_held").isNull())
            n_fit = fit_rows.count() if method == "kfold" else n_all - math.ceil(0.2 * n_all)
            model = models.logistic_regression(1.0, n_fit).fit(fit_rows)
            m = evaluation.hard_metrics(models.predictions(model, tagged.where(F.col("_held")))).first()
            results.append((method, float(m["accuracy"]), float(m["auc_hard"] or 0.0)))
    table = spark.createDataFrame(results, "method string, accuracy double, auc double")
    return table.groupBy("method").agg(F.avg("accuracy").alias("mean_accuracy"),
                                       F.avg("auc").alias("mean_auc"))


def save_load_model_job(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit, save, reload and score: both scores of every test patient."""
    inputs = LabelledRows(spark, data_dir)
    model = models.logistic_regression(1.0, inputs.n_train()).fit(inputs.train)
    path = model_dir or fresh_path(spark, "models", "logistic_regression")
    model.write().overwrite().save(path)
    loaded = LogisticRegressionModel.load(path)
    a = models.predictions(model, inputs.test).select("patient_id", F.col("score").alias("score_fitted"))
    b = models.predictions(loaded, inputs.test).select("patient_id", F.col("score").alias("score_loaded"))
    return a.join(b, "patient_id")


# ---------------------------------------------------------------- one-pass SGD model

SGD_SHARDS = 8  # passes that run side by side; their weights are averaged


def _count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    events, deaths = readers.read_event_tables(spark, data_dir)
    return materialize(mortality.count_feature_rows(events, deaths), "count_rows")


def sgd_logistic_regression_job(spark: SparkSession, data_dir: str, eta: float = 0.001, mu: float = 1e-7,
                                update: str = "gradient", shards: int = SGD_SHARDS) -> DataFrame:
    """Weights of one SGD pass over the training count-feature rows in patient order."""
    rows = _count_rows(spark, data_dir).where(F.col("split") == "train")
    return models.sgd_logistic_regression(rows, eta=eta, mu=mu, update=update, shards=shards)


def sgd_update_literal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass SGD weights with the literal update w += eta (y - p v), for comparison."""
    return sgd_logistic_regression_job(spark, data_dir, update="literal")


def sgd_mortality_model_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            shards: int = SGD_SHARDS) -> DataFrame:
    """Train the one-pass model, save its weights, score test rows and report their ROC AUC."""
    out = out_dir or fresh_path(spark, "sgd_mortality_model")
    rows = _count_rows(spark, data_dir)
    weights = models.sgd_logistic_regression(rows.where(F.col("split") == "train"), shards=shards)
    weights.write.mode("overwrite").parquet(f"{out}/weights")
    stored = spark.read.parquet(f"{out}/weights")
    test = rows.where(F.col("split") == "test")
    scored = linear.score_linear(test, stored).join(test.select("patient_id", "label"), "patient_id")
    scored = materialize(scored.select("patient_id", "label", "probability", "prediction"), "sgd_scores")
    auc = evaluation.roc_auc(scored, score="probability").withColumn("name", F.lit("test_auc"))
    sinks.write_metrics_report(auc.select("name", F.col("auc").alias("value")).where(F.col("value").isNotNull()),
                               f"{out}/report")
    return scored


# ---------------------------------------------------------------- splits of the feature rows

def _domain_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    events, deaths = readers.read_event_tables(spark, data_dir)
    fmap = load_table(spark, data_dir, "event_feature_map")
    return mortality.domain_feature_rows(events, deaths, fmap)[3]


def kfold_assign_job(spark: SparkSession, data_dir: str, k: int = 5, seed: int = CV_SEED) -> DataFrame:
    """Five shuffled folds of near-equal size over the feature rows."""
    return sp.kfold_assign(_domain_rows(spark, data_dir).select("patient_id"), k=k, seed=seed)


def stratified_kfold_assign_job(spark: SparkSession, data_dir: str, k: int = 5,
                                seed: int = CV_SEED) -> DataFrame:
    """Five folds that keep the label proportions."""
    rows = _domain_rows(spark, data_dir).select("patient_id", "label")
    return sp.stratified_kfold_assign(rows, k=k, seed=seed).select("patient_id", "label", "fold")


def shuffle_split_assign_job(spark: SparkSession, data_dir: str, repeats: int = 5,
                             seed: int = CV_SEED) -> DataFrame:
    """Five independent 80/20 splits, each with exactly ceil(0.2 n) test rows."""
    return sp.shuffle_split_assign(_domain_rows(spark, data_dir).select("patient_id"),
                                   repeats=repeats, seed=seed)


# ---------------------------------------------------------------- reference SQL

DOMAIN_PATIENTS_CTE = mortality.INDEX_DATES_CTE + mortality.DOMAIN_CTE + """,
domain_patients AS (
  SELECT DISTINCT d.patient_id,
         CASE WHEN d.patient_id IN (SELECT patient_id FROM mortality) THEN 1 ELSE 0 END AS label
  FROM domain d JOIN event_feature_map m ON d.event_id = m.event_id)
"""

_FOLD_HASH = "CAST('0x' || substr(md5('545510477:' || CAST(patient_id AS VARCHAR)), 1, 8) AS BIGINT)"

KFOLDS_SQL = "WITH " + DOMAIN_PATIENTS_CTE + f"""
SELECT patient_id, CAST((row_number() OVER (ORDER BY {_FOLD_HASH}, patient_id) - 1) % 5 AS INTEGER) AS fold
FROM domain_patients"""

STRATIFIED_KFOLDS_SQL = "WITH " + DOMAIN_PATIENTS_CTE + f"""
SELECT patient_id, label,
       CAST((row_number() OVER (PARTITION BY label ORDER BY {_FOLD_HASH}, patient_id) - 1) % 5 AS INTEGER) AS fold
FROM domain_patients"""

SHUFFLE_SPLITS_SQL = "WITH " + DOMAIN_PATIENTS_CTE + """,
repeats AS (SELECT CAST(r AS INTEGER) AS r FROM range(5) t(r)),
ranked AS (
  SELECT p.patient_id, q.r,
         row_number() OVER (PARTITION BY q.r ORDER BY
           CAST('0x' || substr(md5('545510477:' || CAST(q.r AS VARCHAR) || ':' || CAST(p.patient_id AS VARCHAR)),
                               1, 8) AS BIGINT), p.patient_id) - 1 AS pos
  FROM domain_patients p JOIN repeats q ON TRUE)
SELECT patient_id, r AS repeat, pos < ceil(0.2 * (SELECT count(*) FROM domain_patients)) AS is_test FROM ranked"""
