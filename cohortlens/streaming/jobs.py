"""Structured Streaming jobs over arriving event and death records.

All jobs read a file stream with an explicit schema, keep their progress
in a checkpoint folder (so a stopped job resumes without loss or duplicates),
and write through ``foreachBatch`` in a way that is idempotent per micro-batch:
a batch that is replayed after a failure changes nothing.

* ``ingest_events`` appends each distinct valid row once. Repeats are removed
  inside the batch and then by a left-anti join on a 128-bit digest of the row
  against the stored table, of which only the batch's months, and only the
  digests, are read. Invalid rows go to a quarantine table with a reason.
* ``upsert_outcomes``, ``incremental_counts`` and ``watch_abnormal_labs`` merge
  every batch into a keyed table (see ``keyed_table``), which takes each batch
  once and costs as much per batch as the batch has rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.operators.phenotype import abnormal_labs
from cohortlens.sources.readers import clean_lab_results
from cohortlens.streaming.keyed_table import KeyedTable

EVENT_ID_PATTERN = r"^(DIAG|DRUG|LAB|PROC)[0-9]+\z"


def read_stream(spark: SparkSession, path: str, schema: T.StructType, base_path: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream with an explicit schema (``path`` may be a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_stream(stream_writer, checkpoint: str, available_now: bool = True):
    query = stream_writer.option("checkpointLocation", checkpoint)
    query = query.trigger(availableNow=True) if available_now else query
    handle = query.start()
    if available_now:
        handle.awaitTermination()
    return handle


def invalid_reason():
    """Why an event row is invalid, or NULL for a valid row."""
    return (F.when(F.col("patient_id").isNull(), F.lit("missing patient_id"))
            .when(F.col("event_id").isNull(), F.lit("missing event_id"))
            .when(F.col("event_date").isNull(), F.lit("missing event_date"))
            .when(~F.col("event_id").rlike(EVENT_ID_PATTERN), F.lit("malformed event_id")))


EVENT_COLUMNS = ["patient_id", "event_id", "event_description", "event_date", "value", "recorded_at"]


DIGEST = ["digest_1", "digest_2"]
MONTH_PARTS = 8  # tasks that a month of a batch is dealt over


def with_digest(events: DataFrame) -> DataFrame:
    """Events with a 128-bit digest over all columns; a NULL differs from every value."""
    cells = [F.col(c) for c in EVENT_COLUMNS]
    missing = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in EVENT_COLUMNS])
    return (events.withColumn("digest_1", F.xxhash64(missing, *cells))
            .withColumn("digest_2", F.xxhash64(F.lit("second"), *cells, missing)))


def ingest_events(events: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
                  available_now: bool = True):
    """Stream valid distinct event rows into a month-partitioned table; quarantine the rest."""
    spark = events.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Both writes read the batch's files: that is cheaper than keeping a large batch.
        tagged = batch.withColumn("reason", invalid_reason())
        (tagged.where(F.col("reason").isNotNull()).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(quarantine_path))
        usable = (tagged.where(F.col("reason").isNull())
                  .select(*EVENT_COLUMNS, F.date_trunc("month", "event_date").cast("date").alias("event_month")))
        # One exchange brings repeats together and leaves each month to few tasks, also one that has most rows.
        part = F.pmod(F.xxhash64("patient_id", "event_id", "event_date", "recorded_at"), F.lit(MONTH_PARTS))
        valid = with_digest(usable.withColumn("part", part).repartition("event_month", "part").dropDuplicates().drop("part"))
        earlier = stored(spark, table_path)
        if earlier is not None:
            # Only the months present in the batch are scanned (partition pruning on event_month).
            months = [r[0] for r in usable.select("event_month").distinct().collect()]
            seen = earlier.where(F.col("event_month").isin(months)).select("event_month", *DIGEST)
            valid = valid.join(seen, ["event_month", *DIGEST], "left_anti")
        valid.write.mode("append").partitionBy("event_month").parquet(table_path)

    return run_stream(events.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at a path, or None before its first batch."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*EVENT_COLUMNS)


def _keep(stream: DataFrame, table: KeyedTable, reduced: Callable[[DataFrame], DataFrame], checkpoint: str,
          available_now: bool):
    """Merge the reduced form of every batch into a keyed table."""
    return run_stream(stream.writeStream.foreachBatch(lambda batch, number: table.merge(reduced(batch), number)),
                      checkpoint, available_now)


def outcome_table(spark: SparkSession, path: str) -> KeyedTable:
    """The earliest death date per patient."""
    return KeyedTable(spark, path, ["patient_id"], {"death_date": F.min("death_date")})


def upsert_outcomes(deaths: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """Keep the earliest death date per patient as records stream in."""

    def usable(batch: DataFrame) -> DataFrame:
        return (batch.where(F.col("death_date").isNotNull() & F.col("patient_id").isNotNull())
                .select("patient_id", "death_date"))

    return _keep(deaths, outcome_table(deaths.sparkSession, table_path), usable, checkpoint, available_now)


def read_outcomes(spark: SparkSession, table_path: str) -> DataFrame:
    return outcome_table(spark, table_path).read().withColumn("label", F.lit(1))


def count_table(spark: SparkSession, path: str) -> KeyedTable:
    """Rows, rows with a value and the latest event date per (patient, event id)."""
    return KeyedTable(spark, path, ["patient_id", "event_id"], {
        "event_count": F.sum("event_count"), "value_count": F.sum("value_count"),
        "last_event_date": F.max("last_event_date")})


def counted(batch: DataFrame) -> DataFrame:
    """Events as rows of the count table."""
    return batch.select("patient_id", "event_id", F.lit(1).cast("long").alias("event_count"),
                        F.col("value").isNotNull().cast("long").alias("value_count"),
                        F.col("event_date").alias("last_event_date"))


def incremental_counts(events: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """Per (patient, event id): rows, rows with a value, and the latest event date."""
    return _keep(events, count_table(events.sparkSession, table_path), counted, checkpoint, available_now)


def read_counts(spark: SparkSession, table_path: str) -> DataFrame:
    return count_table(spark, table_path).read()


def abnormal_day_table(spark: SparkSession, path: str) -> KeyedTable:
    """The earliest time and the highest value per member, test and day with an abnormal result.

    A result that arrives late may become the first one or confirm it, so every such day is kept.
    """
    return KeyedTable(spark, path, ["member_id", "result_name", "day"],
                      {"earliest": F.min("earliest"), "highest": F.max("highest")})


def watch_abnormal_labs(labs: DataFrame, code_sets: DataFrame, table_path: str, checkpoint: str,
                        available_now: bool = True):
    """Keep the days with abnormal glucose or A1c results as lab results stream in."""

    def abnormal_days(batch: DataFrame) -> DataFrame:
        return abnormal_labs(clean_lab_results(batch), code_sets).select(
            "member_id", "result_name", F.to_date("date_resulted").alias("day"),
            F.col("date_resulted").alias("earliest"), F.col("value").alias("highest"))

    return _keep(labs, abnormal_day_table(labs.sparkSession, table_path), abnormal_days, checkpoint, available_now)


def read_watch_list(spark: SparkSession, table_path: str) -> DataFrame:
    """First abnormal result, the first one of a later day, and the highest value, per member and test."""
    own = Window.partitionBy("member_id", "result_name")  # one row per day
    later = F.when(F.col("day") > F.to_date("first_abnormal"), F.col("earliest"))
    return (abnormal_day_table(spark, table_path).read().withColumn("first_abnormal", F.min("earliest").over(own))
            .groupBy("member_id", "result_name", "first_abnormal")
            .agg(F.min(later).alias("confirmed_at"), F.max("highest").alias("highest_value")))
