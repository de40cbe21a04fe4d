"""Model evaluation over predictions tables.

Metrics take any DataFrame with label, prediction and score columns, so they
work for every model and can be checked against plain SQL. ROC points and the
exact AUC use the distributed running sum over distinct scores; nothing is
collected but the two class totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.ordinal import add_ordinal, add_running_sums


def _ratio(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def hard_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction",
                 group_by: Sequence[str] = ()) -> DataFrame:
    """Counts, accuracy, precision, recall, F1 and hard-label AUC of class 1, per group.

    Undefined precision, recall or F1 is 0; ``auc_hard`` = (TPR + TNR) / 2 and is
    NULL when only one label occurs.
    """
    y, p = F.col(label), F.col(prediction)
    counts = pred.groupBy(*group_by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y != 1) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p != 1)).alias("fn"),
        F.count_if((y != 1) & (p != 1)).alias("tn"))
    tp, fp, fn, tn, n = (F.col(c) for c in ("tp", "fp", "fn", "tn", "n"))
    both = ((tp + fn) > 0) & ((tn + fp) > 0)
    return counts.select(
        *group_by, "n", "tp", "fp", "fn", "tn",
        ((tp + tn) / n).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        F.when(both, (tp / (tp + fn) + tn / (tn + fp)) / 2).alias("auc_hard"),
    )


def score_counts(pred: DataFrame, label: str = "label", score: str = "score", group_by: Sequence[str] = ()) -> DataFrame:
    """Positives and negatives per distinct score."""
    return pred.groupBy(*group_by, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) != 1).alias("neg"))


def roc_auc(pred: DataFrame, label: str = "label", score: str = "score", group_by: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC per group, ties counting one half; NULL when a class is absent.

    Sum over distinct scores s of neg(s) * (positives scored above s + pos(s) / 2),
    divided by P * N. One running sum serves all groups: what came before a group is taken off.
    """
    counts = score_counts(pred, label, score, group_by)
    ranked = add_running_sums(counts, [*group_by, F.col(score).desc()], {"_pos_above": "pos"}, inclusive=False)
    above = F.sum(F.col("neg") * (F.col("_pos_above") + F.col("pos") / 2)) - F.min("_pos_above") * F.sum("neg")
    return ranked.groupBy(*group_by).agg(F.try_divide(above, F.sum("pos") * F.sum("neg")).alias("auc"))


def roc_curve(pred: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """ROC points from the origin, one per distinct score in descending order.

    No rows when either class is absent.
    """
    spark = pred.sparkSession
    totals = pred.agg(F.count_if(F.col(label) == 1).alias("P"),
                      F.count_if(F.col(label) != 1).alias("N")).first()
    P, N = totals["P"], totals["N"]
    schema = "point int, threshold double, fpr double, tpr double"
    if not P or not N:
        return spark.createDataFrame([], schema)
    counts = score_counts(pred, label, score)
    ranked = add_running_sums(counts, [F.col(score).desc()], {"_tp": "pos", "_fp": "neg"})
    with_point = ranked.select(F.col(score).alias("_s"), (F.col("_fp") / F.lit(N)).alias("fpr"),
                               (F.col("_tp") / F.lit(P)).alias("tpr"))
    points = add_ordinal(with_point, [F.col("_s").desc()], name="_ord").select(
        (F.col("_ord") + 1).cast("int").alias("point"), F.col("_s").cast("double").alias("threshold"),
        "fpr", "tpr")
    origin = spark.createDataFrame([(0, None, 0.0, 0.0)], schema)
    return origin.unionByName(points)


def classification_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction",
                           score: str = "score") -> DataFrame:
    """Hard metrics plus the score-based ROC AUC in one row."""
    hard = hard_metrics(pred, label, prediction).withColumn("_one", F.lit(1))
    auc = roc_auc(pred, label, score).withColumn("_one", F.lit(1))
    both_cols = ["n", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1", "auc_hard"]
    return hard.join(auc, "_one", "left").select(
        *both_cols, F.when(F.col("auc_hard").isNotNull(), F.col("auc")).alias("auc"))


def confusion_matrix(pred: DataFrame, true_col: str, pred_col: str, classes: int) -> DataFrame:
    """Counts and row shares for every (true, predicted) class pair, zero cells included.

    The class grid is ``classes``² rows built from a range; counts are joined
    onto it, and shares divide by the true class's total.
    """
    spark = pred.sparkSession
    grid = spark.range(classes * classes).select(
        (F.col("id") / classes).cast("int").alias("true_class"),
        (F.col("id") % classes).cast("int").alias("predicted_class"))
    counts = pred.groupBy(F.col(true_col).cast("int").alias("true_class"),
                          F.col(pred_col).cast("int").alias("predicted_class")).agg(
        F.count(F.lit(1)).alias("count"))
    cells = grid.join(counts, ["true_class", "predicted_class"], "left").fillna(0, subset=["count"])
    row_total = F.sum("count").over(Window.partitionBy("true_class"))
    return cells.select("true_class", "predicted_class", F.col("count").cast("long"),
                        F.when(row_total > 0, F.col("count") / row_total).otherwise(F.lit(0.0)).alias("share"))


def log_sum_exp(logits: str):
    """Stable log(sum(exp(x))) over an array column."""
    m = F.array_max(logits)
    return m + F.log(F.aggregate(F.transform(logits, lambda x: F.exp(x - m)), F.lit(0.0), lambda a, b: a + b))


def arg_max(values: str):
    """0-based index of the largest element, lowest index on ties."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def loss_and_accuracy(scored: DataFrame, logits: str = "logits", target: str = "class",
                      group_by: Sequence[str] = ()) -> DataFrame:
    """Row-weighted mean cross-entropy and arg-max accuracy (as a fraction)."""
    per_row = scored.select(
        *group_by,
        (log_sum_exp(logits) - F.element_at(logits, F.col(target) + 1)).alias("_loss"),
        (arg_max(logits) == F.col(target)).cast("double").alias("_hit"))
    return per_row.groupBy(*group_by).agg(F.count(F.lit(1)).alias("rows"), F.avg("_loss").alias("loss"),
                                          F.avg("_hit").alias("accuracy"))


def softmax(logits: str):
    """Softmax of an array column, computed with the maximum subtracted."""
    m = F.array_max(logits)
    exps = F.transform(logits, lambda x: F.exp(x - m))
    total = F.aggregate(exps, F.lit(0.0), lambda a, b: a + b)
    return F.transform(exps, lambda e: e / total)


def cluster_contingency(assigned: DataFrame, cluster: str = "cluster", label: str = "label") -> DataFrame:
    """Members per (cluster, label) and the cluster's size; empty cells are absent."""
    cells = assigned.groupBy(F.col(cluster).alias("cluster"), F.col(label).alias("label")).agg(
        F.count(F.lit(1)).alias("members"))
    return cells.withColumn("cluster_size", F.sum("members").over(Window.partitionBy("cluster")))


def purity(assigned: DataFrame, cluster: str = "cluster", label: str = "label",
           count_col: str | None = None, group_by: Sequence[str] = ()) -> DataFrame:
    """Share of members in their cluster's most common label; accepts pre-counted rows."""
    weight = F.col(count_col) if count_col else F.lit(1)
    cells = assigned.groupBy(*group_by, cluster, label).agg(F.sum(weight).alias("_n"))
    best = cells.groupBy(*group_by, cluster).agg(F.max("_n").alias("_best"), F.sum("_n").alias("_size"))
    return best.groupBy(*group_by).agg(
        F.sum("_size").cast("long").alias("members"),
        F.when(F.sum("_size") > 0, F.sum("_best") / F.sum("_size")).alias("purity"))


def label_distribution(assigned: DataFrame, cluster: str = "cluster", label: str = "label",
                       group_by: Sequence[str] = (), places: int = 2) -> DataFrame:
    """For each label, members and (rounded) share falling in each cluster."""
    cells = assigned.groupBy(*group_by, F.col(label).alias("label"), F.col(cluster).alias("cluster")).agg(
        F.count(F.lit(1)).alias("members"))
    total = F.sum("members").over(Window.partitionBy(*group_by, "label"))
    return cells.withColumn("share", F.round(F.col("members") / total, places))


SIGNAL_CLASSES = ("Seizure", "TumorArea", "HealthyArea", "EyesClosed", "EyesOpen")


def named_confusion_matrix(pred: DataFrame, true_col: str, pred_col: str,
                           class_names: Sequence[str] = SIGNAL_CLASSES, classes: int = 5) -> DataFrame:
    """One row per true class: its name, its rows, and the share predicted as each named class.

    Classes without rows have shares of 0. The names stand in class order and must be distinct.
    """
    if len(class_names) != classes or len(set(class_names)) != classes:
        raise ValueError(f"{classes} distinct class names are needed, not {list(class_names)}")
    hits = [F.count_if(F.col(pred_col) == i).alias(f"_{i}") for i in range(classes)]
    counts = pred.groupBy(F.col(true_col).cast("long").alias("id")).agg(F.count("*").alias("_rows"), *hits)
    rows = pred.sparkSession.range(classes).join(counts, "id", "left").fillna(0)
    names = F.array(*[F.lit(n) for n in class_names])
    return rows.select(F.get(names, F.col("id").cast("int")).alias("true_class"), F.col("_rows").alias("signals"),
                       *[F.when(F.col("_rows") > 0, F.col(f"_{i}") / F.col("_rows")).otherwise(0.0).alias(n)
                         for i, n in enumerate(class_names)])
