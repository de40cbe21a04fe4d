"""Visit sequences from admissions and coded diagnoses, and EEG signal layouts.

A subject's sequence is their admissions in time order, each a list of
diagnosis-category ids in charting order. Ordering inside a list comes from
``sort_array`` over structs whose leading fields are the order keys, so the
result never depends on input row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.text import icd9_category
from cohortlens.operators.ordinal import add_ordinal
from cohortlens.session import materialize


def categorised_codes(admission_dx: DataFrame) -> DataFrame:
    """Non-NULL diagnosis rows with their ICD-9 category."""
    return (admission_dx.where(F.col("icd9_code").isNotNull())
            .withColumn("category", icd9_category(F.col("icd9_code"))))


def first_seen_vocabulary(categorised: DataFrame, order_col: str = "row_id") -> DataFrame:
    """Categories numbered 0, 1, ... by their first appearance (smallest ``order_col``)."""
    firsts = categorised.groupBy("category").agg(F.min(order_col).alias("_first"))
    return (add_ordinal(firsts, ["_first", "category"], name="idx")
            .select("category", F.col("idx").cast("int").alias("idx")))


def disease_trajectories(categorised: DataFrame, admissions: DataFrame) -> DataFrame:
    """How often the onset of one category precedes that of another, per ordered pair.

    A subject's distinct categories stand in one row; pairs are counted once, in string order, and
    then read in both directions.
    """
    onsets = (categorised.where(F.col("category").isNotNull()).join(admissions, "hadm_id")
              .groupBy("subject_id", "category").agg(F.min("admit_time").alias("onset")))
    subjects = materialize(onsets.groupBy("subject_id").agg(
        F.sort_array(F.collect_list(F.struct("category", "onset"))).alias("held")), "onsets")
    population = subjects.count()
    carriers = subjects.select(F.explode("held.category").alias("category")).groupBy("category").count()
    pairs = (subjects.select("held", F.posexplode("held").alias("at", "a"))
             .select("a", F.explode(F.slice("held", F.col("at") + 2, F.size("held"))).alias("b"))
             .groupBy(F.col("a.category").alias("a"), F.col("b.category").alias("b"))
             .agg(F.count("*").alias("with_both"), F.count_if(F.col("a.onset") < F.col("b.onset")).alias("ab"),
                  F.count_if(F.col("b.onset") < F.col("a.onset")).alias("ba")))
    forward = pairs.select("with_both", F.col("a").alias("earlier"), F.col("b").alias("later"),
                           F.explode(F.array(F.struct(F.lit(False).alias("swap"), F.col("ab").alias("in_order")),
                                             F.struct(F.lit(True).alias("swap"), F.col("ba").alias("in_order"))))
                           .alias("way")).where("way.in_order > 0")
    ordered = forward.select("with_both", F.when(F.col("way.swap"), F.col("later")).otherwise(F.col("earlier")).alias("earlier"),
                             F.when(F.col("way.swap"), F.col("earlier")).otherwise(F.col("later")).alias("later"),
                             "way.in_order")
    return (ordered.join(carriers.select(F.col("category").alias("earlier"), F.col("count").alias("n_earlier")), "earlier")
            .join(carriers.select(F.col("category").alias("later"), F.col("count").alias("n_later")), "later")
            .select("earlier", "later", "in_order", "with_both", (F.col("in_order") / F.col("with_both")).alias("share"),
                    (F.col("with_both") * F.lit(float(population)) / (F.col("n_earlier") * F.col("n_later"))).alias("lift")))


def readmissions(categorised: DataFrame, admissions: DataFrame, days: int = 30) -> DataFrame:
    """How often subjects come back within `days` times 24 hours, per main category of the earlier admission.

    The next admission lies in the same stretch of `days` days or starts the following one, so a subject with
    very many admissions is looked at in stretches.
    """
    admissions = admissions.distinct()
    stretch = F.floor(F.datediff("admit_time", F.lit("1970-01-01")) / days)
    times = admissions.select("subject_id", "admit_time", stretch.alias("stretch")).distinct()
    following = times.groupBy("subject_id", (F.col("stretch") - 1).alias("stretch")).agg(
        F.min("admit_time").alias("following"))
    later = F.lead("admit_time").over(Window.partitionBy("subject_id", "stretch").orderBy("admit_time"))
    limit = F.col("admit_time") + F.make_dt_interval(F.lit(days))
    returned = (times.withColumn("later", later).join(following, ["subject_id", "stretch"], "left")
                .select("subject_id", "admit_time",
                        F.coalesce(F.coalesce("later", "following") <= limit, F.lit(False)).alias("returned")))
    main = categorised.groupBy("hadm_id").agg(F.min(F.struct("seq_num", "row_id", "category")).alias("main"))
    counts = (admissions.join(main, "hadm_id").join(returned, ["subject_id", "admit_time"])
              .groupBy("main.category").agg(F.count("*").alias("admissions"), F.count_if("returned").alias("readmitted")))
    # One row per category.
    every = Window.partitionBy(F.lit(0))
    rate = F.col("readmitted") / F.col("admissions")
    overall = F.sum("readmitted").over(every) / F.sum("admissions").over(every)
    return counts.select("category", "admissions", "readmitted", rate.alias("rate"),
                         (rate / F.nullif(overall, F.lit(0.0))).alias("relative_rate"))


def visit_codes(categorised: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per admission, the vocabulary ids of its codes by (seq_num, row_id), repeats kept.

    Categories outside the vocabulary are dropped, so a visit may become empty.
    """
    mapped = categorised.join(vocabulary, "category", "left")
    grouped = mapped.groupBy("hadm_id").agg(
        F.sort_array(F.collect_list(F.struct("seq_num", "row_id", "idx"))).alias("_codes"))
    return grouped.select(
        "hadm_id",
        F.transform(F.filter("_codes", lambda c: c["idx"].isNotNull()), lambda c: c["idx"]).alias("codes"))


def visit_sequences(codes: DataFrame, admissions: DataFrame, labels: DataFrame) -> DataFrame:
    """Each subject's coded visits by (admit_time, hadm_id), with the mortality label.

    Label -1 (unlabelled) and missing label rows become NULL.
    """
    visits = codes.join(admissions.select("hadm_id", "subject_id", "admit_time"), "hadm_id", "inner")
    grouped = visits.groupBy("subject_id").agg(
        F.sort_array(F.collect_list(F.struct("admit_time", "hadm_id", "codes"))).alias("_v"))
    seqs = grouped.select(
        "subject_id",
        F.transform("_v", lambda v: v["hadm_id"]).alias("visit_ids"),
        F.transform("_v", lambda v: v["codes"]).alias("visits"))
    lab = labels.select("subject_id", "mortality", "split")
    return (seqs.join(lab, "subject_id", "left")
            .withColumn("label", F.when(F.col("mortality") != -1, F.col("mortality")).cast("int"))
            .drop("mortality"))


def decode_sequences(sequences: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """One row per id occurrence with its 1-based visit and position, and its category."""
    visits = sequences.select("subject_id", F.posexplode("visits").alias("_v", "_codes"))
    ids = visits.select("subject_id", (F.col("_v") + 1).cast("int").alias("visit_no"),
                        F.posexplode("_codes").alias("_p", "idx"))
    return (ids.join(vocabulary, "idx", "left")
            .select("subject_id", "visit_no", (F.col("_p") + 1).cast("int").alias("position"),
                    "idx", "category"))


def count_sequence_features(sequences: DataFrame) -> DataFrame:
    """Distinct ids occurring in each split's visits (not the largest id plus one)."""
    ids = sequences.select("split", F.explode_outer(F.flatten("visits")).alias("idx"))
    return ids.groupBy("split").agg(F.countDistinct("idx").alias("num_features"))


def multi_hot_visits(sequences: DataFrame, width: int) -> DataFrame:
    """Per (subject, visit) the distinct in-range ids, ascending, with the width."""
    visits = sequences.select("subject_id", F.posexplode("visits").alias("_v", "_codes"))
    in_range = F.filter("_codes", lambda x: (x >= 0) & (x < width))
    return visits.select("subject_id", (F.col("_v") + 1).cast("int").alias("visit_no"),
                         F.array_sort(F.array_distinct(in_range)).alias("ids"),
                         F.lit(width).cast("int").alias("width"))


def pad_sequences(batched: DataFrame, group_cols=("split", "batch")) -> DataFrame:
    """Order each batch by visit count (descending, then subject) and right-pad with empty visits.

    Batches have a fixed size, so each window partition is batch-sized.
    """
    batch = Window.partitionBy(*group_cols)
    ranked = Window.partitionBy(*group_cols).orderBy(F.col("length").desc(), F.col("subject_id"))
    with_len = batched.withColumn("length", F.size("visits"))
    empty = F.array().cast("array<int>")
    return (with_len
            .withColumn("position", F.row_number().over(ranked).cast("int"))
            .withColumn("_longest", F.max("length").over(batch))
            .withColumn("padded", F.concat(F.col("visits"),
                                           F.array_repeat(empty, F.col("_longest") - F.col("length"))))
            .select("subject_id", "batch", "position", F.col("length").cast("int"), "padded"))


LAYOUTS = ("mlp", "cnn", "rnn")


def shape_signal(signal_col: str, layout: str):
    """Signal layout for a network type: flat [L], one channel [1][L], or steps [L][1]."""
    if layout == "mlp":
        return F.col(signal_col)
    if layout == "cnn":
        return F.array(F.col(signal_col))
    if layout == "rnn":
        return F.transform(signal_col, lambda x: F.array(x))
    raise ValueError(f"unknown network type {layout!r}; expected one of {LAYOUTS}")


def shape_signals(signals: DataFrame) -> DataFrame:
    """All three layouts of each signal, class unchanged."""
    return signals.select("signal_id", shape_signal("signal", "mlp").alias("flat"),
                          shape_signal("signal", "cnn").alias("channels"),
                          shape_signal("signal", "rnn").alias("steps"), "class")
