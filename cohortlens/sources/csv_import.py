"""Typed import of the CSV layouts clinical extracts arrive in.

Each reader takes explicit column names and types (no schema inference, so a
code such as ``250.30`` stays text and a date stays a date), parses dates with
``try_to_date`` / ``try_to_timestamp`` so malformed values become NULL instead
of failing the job, and returns the canonical table the jobs read
(``cohortlens.sources.tables.SCHEMAS``). ``write_tables`` stores a set of such
tables as ``<data_dir>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.sources.tables import SCHEMAS


def _csv(spark: SparkSession, path: str, columns: list[str], header: bool, sep: str = ",") -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (spark.read.schema(schema).option("header", header).option("sep", sep)
            .option("mode", "PERMISSIVE").csv(path))


def _date(col: str, fmt: str):
    return F.try_to_date(F.col(col), fmt) if fmt else F.col(col).try_cast("date")


def _timestamp(col: str, fmt: str | None):
    parsed = F.try_to_timestamp(F.col(col), F.lit(fmt)) if fmt else F.try_to_timestamp(F.col(col))
    return parsed.cast("timestamp_ntz")


def read_event_csv(spark: SparkSession, path: str, header: bool = True,
                   date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Event log: patient id, event id, description, date, value (header optional)."""
    raw = _csv(spark, path, ["patient_id", "event_id", "event_description", "event_date", "value"], header)
    return raw.select(F.col("patient_id").try_cast("long").alias("patient_id"), "event_id",
                      "event_description", _date("event_date", date_format).alias("event_date"),
                      F.col("value").try_cast("double").alias("value"),
                      F.lit(None).cast("timestamp_ntz").alias("recorded_at"))


def read_death_csv(spark: SparkSession, path: str, header: bool = True,
                   date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Death records: patient id, date, label."""
    raw = _csv(spark, path, ["patient_id", "death_date", "label"], header)
    return raw.select(F.col("patient_id").try_cast("long").alias("patient_id"),
                      _date("death_date", date_format).alias("death_date"),
                      F.col("label").try_cast("int").alias("label"))


def read_feature_map_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Supplied vocabulary: idx, event_id."""
    raw = _csv(spark, path, ["idx", "event_id"], header)
    return raw.select(F.col("idx").try_cast("int").alias("idx"), "event_id")


def read_encounter_csvs(spark: SparkSession, encounters: str, diagnoses: str, labs: str,
                        medications: str, timestamp_format: str | None = None) -> dict[str, DataFrame]:
    """The four headed encounter-record files, columns taken by position, codes kept as text."""
    enc = _csv(spark, encounters, ["encounter_id", "member_id", "encounter_datetime"], True)
    dx = _csv(spark, diagnoses, ["encounter_id", "code_id"], True)
    lab = _csv(spark, labs, ["member_id", "date_resulted", "result_name", "numeric_result"], True)
    med = _csv(spark, medications, ["member_id", "order_date", "drug_name"], True)
    return {
        "encounters": enc.select("encounter_id", "member_id",
                                 _timestamp("encounter_datetime", timestamp_format).alias("encounter_datetime")),
        "encounter_dx": dx,
        "lab_results": lab.select("member_id", _timestamp("date_resulted", timestamp_format).alias("date_resulted"),
                                  "result_name", "numeric_result"),
        "medication_orders": med.select("member_id", _timestamp("order_date", timestamp_format).alias("order_date"),
                                        "drug_name"),
    }


def read_code_set_lists(spark: SparkSession, lists: dict[str, str]) -> DataFrame:
    """One-code-per-line text files as (set_name, code, threshold) rows, text kept as written."""
    frames = [spark.read.text(path).select(F.lit(name).alias("set_name"), F.col("value").alias("code"),
                                           F.lit(None).cast("double").alias("threshold"))
              for name, path in lists.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.where(F.col("code") != "")


def read_admission_csvs(spark: SparkSession, admissions: str, diagnoses: str, labels: str, split: str,
                        timestamp_format: str | None = None) -> dict[str, DataFrame]:
    """Admissions (HADM_ID, SUBJECT_ID, ADMITTIME), their diagnoses and one split's labels.

    Diagnoses keep their file order as ``row_id`` and their position within the
    admission as ``seq_num``; codes stay text so leading zeros survive.
    """
    adm = _csv(spark, admissions, ["hadm_id", "subject_id", "admit_time"], True)
    dx = _csv(spark, diagnoses, ["hadm_id", "icd9_code"], True)
    lab = _csv(spark, labels, ["subject_id", "mortality"], True)
    dx = dx.withColumn("row_id", F.monotonically_increasing_id())
    seq = F.row_number().over(Window.partitionBy("hadm_id").orderBy("row_id"))
    return {
        "admissions": adm.select(F.col("hadm_id").try_cast("long").alias("hadm_id"),
                                 F.col("subject_id").try_cast("long").alias("subject_id"),
                                 _timestamp("admit_time", timestamp_format).alias("admit_time")),
        "admission_dx": dx.select("row_id", F.col("hadm_id").try_cast("long").alias("hadm_id"),
                                  seq.cast("int").alias("seq_num"), "icd9_code"),
        "subject_labels": lab.select(F.col("subject_id").try_cast("long").alias("subject_id"),
                                     F.col("mortality").try_cast("int").alias("mortality"),
                                     F.lit(split).alias("split")),
    }


def read_signal_csv(spark: SparkSession, path: str, samples: int = 178, header: bool = True) -> DataFrame:
    """EEG rows of ``samples`` numeric columns then a class label 1..5; ids from file order."""
    names = [f"x{i}" for i in range(samples)] + ["label"]
    raw = _csv(spark, path, names, header)
    return raw.select(F.monotonically_increasing_id().alias("signal_id"),
                      F.array(*[F.col(n).try_cast("float") for n in names[:-1]]).alias("signal"),
                      F.col("label").try_cast("double").cast("int").alias("label"))


def write_tables(tables: dict[str, DataFrame], data_dir: str) -> None:
    """Store canonical tables as ``<data_dir>/<name>.parquet`` with their declared schemas."""
    for name, df in tables.items():
        if name in SCHEMAS:
            df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
        df.write.mode("overwrite").parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
