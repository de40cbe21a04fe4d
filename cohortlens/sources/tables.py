"""Explicit schemas of the source tables and a typed loader.

Every table is read with its declared schema, so a file with a drifted type fails
at the scan instead of producing silently re-typed columns. Timestamps carry no
time zone (``timestamp_ntz``); codes are always strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "clinical_events": T.StructType([
        T.StructField("patient_id", T.LongType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("event_description", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]),
    "mortality": T.StructType([
        T.StructField("patient_id", T.LongType()),
        T.StructField("death_date", T.DateType()),
        T.StructField("label", T.IntegerType()),
    ]),
    "event_feature_map": T.StructType([
        T.StructField("idx", T.IntegerType()),
        T.StructField("event_id", T.StringType()),
    ]),
    "encounters": T.StructType([
        T.StructField("encounter_id", T.StringType()),
        T.StructField("member_id", T.StringType()),
        T.StructField("encounter_datetime", T.TimestampNTZType()),
    ]),
    "encounter_dx": T.StructType([
        T.StructField("encounter_id", T.StringType()),
        T.StructField("code_id", T.StringType()),
    ]),
    "lab_results": T.StructType([
        T.StructField("member_id", T.StringType()),
        T.StructField("date_resulted", T.TimestampNTZType()),
        T.StructField("result_name", T.StringType()),
        T.StructField("numeric_result", T.StringType()),
    ]),
    "medication_orders": T.StructType([
        T.StructField("member_id", T.StringType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("drug_name", T.StringType()),
    ]),
    "code_sets": T.StructType([
        T.StructField("set_name", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
    ]),
    "admissions": T.StructType([
        T.StructField("hadm_id", T.LongType()),
        T.StructField("subject_id", T.LongType()),
        T.StructField("admit_time", T.TimestampNTZType()),
    ]),
    "admission_dx": T.StructType([
        T.StructField("row_id", T.LongType()),
        T.StructField("hadm_id", T.LongType()),
        T.StructField("seq_num", T.IntegerType()),
        T.StructField("icd9_code", T.StringType()),
    ]),
    "subject_labels": T.StructType([
        T.StructField("subject_id", T.LongType()),
        T.StructField("mortality", T.IntegerType()),
        T.StructField("split", T.StringType()),
    ]),
    "eeg_signals": T.StructType([
        T.StructField("signal_id", T.LongType()),
        T.StructField("signal", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table from ``<data_dir>/<name>.parquet`` with its schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the source tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return load_table(self.spark, self.data_dir, name)
