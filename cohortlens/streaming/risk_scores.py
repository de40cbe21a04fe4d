"""Death risks of all patients, kept current while event rows stream in.

A saved model never changes with the stream. Two keyed tables do: rows per patient, event id and day, and the latest
score per patient. A batch adds its rows to the first, then scores only its own patients again, so late rows, which
may move a patient's observation window, count like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.numeric import stable_sigmoid
from cohortlens.operators import features, models, splits
from cohortlens.operators.joins import broadcast_if_bounded
from cohortlens.plans import mortality
from cohortlens.session import materialize
from cohortlens.streaming.jobs import run_stream
from cohortlens.streaming.keyed_table import KeyedTable


def save_risk_model(events: DataFrame, deaths: DataFrame, path: str, shards: int) -> None:
    """Train the one-pass logistic regression on count features; one row per known event id is kept.

    Columns: event_id, _max (the largest count of a patient, for scaling) and weight.
    """
    pairs, scales = mortality.scaled_counts(events, deaths)
    rows = materialize(splits.train_test_split(features.attach_labels(pairs, deaths)), "count_rows")
    weights = models.sgd_logistic_regression(rows.where(F.col("split") == "train"), shards=shards)
    (scales.join(weights.withColumnRenamed("feature_index", "idx"), "idx", "left").fillna(0.0, ["weight"])
     .select("event_id", "_max", "weight").write.mode("overwrite").parquet(path))


def daily_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("patient_id", "event_id", "event_date").agg(F.count("*").alias("events"))


def score_patients(days: DataFrame, model: DataFrame, history_days: int = 2000) -> DataFrame:
    """Latest event date, events up to `history_days` before it, and the model's probability, per patient.

    `days` has the number of rows per patient, event id and event_date. Unknown event ids add nothing.
    """
    latest = days.groupBy("patient_id").agg(F.max("event_date").alias("last_event_date"))
    counts = (days.join(latest, "patient_id")
              .where(F.col("event_date") >= F.date_sub("last_event_date", history_days))
              .groupBy("patient_id", "last_event_date", "event_id").agg(F.sum("events").alias("events")))
    scaled = F.round(F.col("events") / F.col("_max"), 3)
    return (counts.join(broadcast_if_bounded(model), "event_id", "left").groupBy("patient_id", "last_event_date")
            .agg(F.sum("events").alias("events"), F.coalesce(F.sum(scaled * F.col("weight")), F.lit(0.0)).alias("z"))
            .select("patient_id", "last_event_date", "events", stable_sigmoid(F.col("z")).alias("probability")))


def day_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, f"{path}/days", ["patient_id", "event_id", "event_date"], {"events": F.sum("events")})


def score_table(spark: SparkSession, path: str) -> KeyedTable:
    """The score of the last batch that had rows of the patient."""
    return KeyedTable(spark, f"{path}/scores", ["patient_id"], {"newest": F.max("newest")})


def keep_scores(events: DataFrame, model_path: str, table_path: str, checkpoint: str, available_now: bool = True):
    """Update the stored scores as event rows arrive.

    A batch that is done again after a stop finds its rows counted, and only repeats the scoring.
    """
    spark = events.sparkSession
    days, scores = day_table(spark, table_path), score_table(spark, table_path)
    model = spark.read.parquet(model_path)

    def update(batch: DataFrame, number: int) -> None:
        change = materialize(daily_counts(batch), "batch_days")
        days.merge(change, number)
        touched = days.read().join(change.select("patient_id").distinct(), "patient_id", "left_semi")
        score = F.struct(F.lit(number).cast("long").alias("batch"), "last_event_date", "events", "probability")
        scores.merge(score_patients(touched, model).select("patient_id", score.alias("newest")), number)

    return run_stream(events.writeStream.foreachBatch(update), checkpoint, available_now)


def read_scores(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per patient that has appeared."""
    return score_table(spark, table_path).read().select(
        "patient_id", *[F.col(f"newest.{c}").alias(c) for c in ("last_event_date", "events", "probability")])
