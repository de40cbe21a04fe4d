"""Typed readers for the event log, clinical records, code lists, admissions,
signals, SVMlight text and feature tuples.

Rows that lack a key field are not silently dropped: the readers that take a
quarantine location write them there, so returned plus quarantined rows always
equal the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.numeric import parse_decimal_text
from cohortlens.sources.tables import load_table

EVENT_COLUMNS = ["patient_id", "event_id", "event_date", "value"]


def _split_valid(df: DataFrame, required: list[str]) -> tuple[DataFrame, DataFrame]:
    ok = None
    for col in required:
        cond = F.col(col).isNotNull()
        ok = cond if ok is None else ok & cond
    return df.where(ok), df.where(~ok)


def read_event_tables(spark: SparkSession, data_dir: str, quarantine_path: str | None = None,
                      deaths_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Events without descriptions and death records, with rows missing keys set aside.

    Returns ``(events, deaths)``. When paths are given, quarantined rows (tagged
    with their source) and the death table are written there.
    """
    events = load_table(spark, data_dir, "clinical_events")
    deaths = load_table(spark, data_dir, "mortality")
    good_events, bad_events = _split_valid(events, ["patient_id", "event_id", "event_date"])
    good_deaths, bad_deaths = _split_valid(deaths, ["patient_id", "death_date"])
    if quarantine_path is not None:
        quarantined = bad_events.select(
            F.lit("clinical_events").alias("source"),
            F.to_json(F.struct(*events.columns)).alias("row")).unionByName(
            bad_deaths.select(F.lit("mortality").alias("source"),
                              F.to_json(F.struct(*deaths.columns)).alias("row")))
        quarantined.write.mode("overwrite").parquet(quarantine_path)
    if deaths_path is not None:
        good_deaths.select("patient_id", "death_date", "label").write.mode("overwrite").parquet(deaths_path)
    return good_events.select(*EVENT_COLUMNS), good_deaths.select("patient_id", "death_date", "label")


def clean_lab_results(labs: DataFrame) -> DataFrame:
    """Drop NULL and empty results; parse the rest, unparseable text giving NULL."""
    return (labs.where(F.col("numeric_result").isNotNull() & (F.col("numeric_result") != ""))
            .select("member_id", "date_resulted", "result_name",
                    parse_decimal_text(F.col("numeric_result")).alias("value")))


def encounter_diagnoses(encounters: DataFrame, encounter_dx: DataFrame) -> DataFrame:
    """Each diagnosis with its encounter's member and time; orphans drop out."""
    return (encounter_dx.join(encounters, "encounter_id", "inner")
            .select("member_id", "encounter_datetime", F.col("code_id").alias("code")))


def medication_records(orders: DataFrame) -> DataFrame:
    """Medication orders as (member_id, order_date, medicine), text unchanged."""
    return orders.select("member_id", "order_date", F.col("drug_name").alias("medicine"))


def clinical_records(spark: SparkSession, data_dir: str, register_views: bool = True) -> DataFrame:
    """One typed record view of diagnoses, lab results and medication orders.

    Columns: record_type ('diagnostic', 'lab', 'medication'), member_id,
    record_time, code, value (lab rows only). When ``register_views`` is true the
    three per-type views are registered as temporary views for later SQL.
    """
    dx = encounter_diagnoses(load_table(spark, data_dir, "encounters"),
                             load_table(spark, data_dir, "encounter_dx"))
    labs = clean_lab_results(load_table(spark, data_dir, "lab_results"))
    meds = medication_records(load_table(spark, data_dir, "medication_orders"))
    if register_views:
        dx.createOrReplaceTempView("diagnostic_records")
        labs.createOrReplaceTempView("lab_records")
        meds.createOrReplaceTempView("medication_records")
    return records_view(dx, labs, meds)


def records_view(dx: DataFrame, labs: DataFrame, meds: DataFrame) -> DataFrame:
    """Stack the three record types into one (record_type, member, time, code, value) table."""
    null_value = F.lit(None).cast("double")
    return (dx.select(F.lit("diagnostic").alias("record_type"), "member_id",
                      F.col("encounter_datetime").alias("record_time"), "code",
                      null_value.alias("value"))
            .unionByName(labs.select(F.lit("lab").alias("record_type"), "member_id",
                                     F.col("date_resulted").alias("record_time"),
                                     F.col("result_name").alias("code"), "value"))
            .unionByName(meds.select(F.lit("medication").alias("record_type"), "member_id",
                                     F.col("order_date").alias("record_time"),
                                     F.col("medicine").alias("code"), null_value.alias("value"))))


FILTER_SETS = ("dx_filter", "lab_filter", "med_filter")


def read_code_lists(code_sets: DataFrame, set_names=FILTER_SETS) -> DataFrame:
    """Filter lists lower-cased and de-duplicated; nothing trimmed, NULLs dropped."""
    return (code_sets.where(F.col("set_name").isin(*set_names) & F.col("code").isNotNull())
            .select("set_name", F.lower("code").alias("code")).distinct())


def read_code_list_text(spark: SparkSession, path: str) -> DataFrame:
    """A one-code-per-line text list, lower-cased and de-duplicated."""
    return spark.read.text(path).select(F.lower("value").alias("code")).where(
        F.col("code") != "").distinct()


def read_admission_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission diagnoses with subject, admit time, split and mortality."""
    dx = load_table(spark, data_dir, "admission_dx")
    adm = load_table(spark, data_dir, "admissions")
    labels = load_table(spark, data_dir, "subject_labels")
    return (dx.join(adm, "hadm_id", "inner").join(labels, "subject_id", "left")
            .select("row_id", "hadm_id", "seq_num", "icd9_code", "subject_id", "admit_time",
                    "split", "mortality"))


def _well_formed(length: int) -> Column:
    """Whether a signal has `length` samples, none of them missing; false for a NULL signal."""
    return F.coalesce((F.size("signal") == length) & F.forall("signal", lambda x: x.isNotNull()), F.lit(False))


def malformed_signals(signals: DataFrame, length: int = 178) -> DataFrame:
    """Signals of another length or with missing samples, as they are."""
    return signals.where(~_well_formed(length))


def read_signals(signals: DataFrame, length: int = 178,
                 quarantine_path: str | None = None) -> DataFrame:
    """Signals of the right length without missing samples, classes made 0-based."""
    if quarantine_path is not None:
        malformed_signals(signals, length).write.mode("overwrite").parquet(quarantine_path)
    return signals.where(_well_formed(length)).select("signal_id", "signal", (F.col("label") - 1).alias("class"))


PAIRS = T.ArrayType(T.StructType([T.StructField("index", T.IntegerType()),
                                  T.StructField("value", T.DoubleType())]))


def parse_svmlight(lines: DataFrame, has_id: bool = False, index_base: int = 0,
                   line_col: str = "value") -> DataFrame:
    """Parse 'label i:v ...' or 'id label i:v ...' lines into labelled sparse rows."""
    tokens = F.filter(F.split(F.trim(F.regexp_replace(F.col(line_col), r"[\r\n]+", "")), " +"),
                      lambda t: t != "")
    first_pair = 2 if has_id else 1
    pairs = F.filter(F.col("_tok"), lambda t, i: i >= first_pair)
    staged = lines.select(tokens.alias("_tok"))
    out = staged.select(
        (F.col("_tok")[0].cast("long") if has_id else F.lit(None).cast("long")).alias("patient_id"),
        F.col("_tok")[first_pair - 1].cast("double").cast("int").alias("label"),
        F.transform(pairs, lambda t: F.struct(
            (F.split(t, ":")[0].cast("int") - F.lit(index_base)).alias("index"),
            F.split(t, ":")[1].cast("double").alias("value"))).alias("features"))
    return out


def read_svmlight(spark: SparkSession, path: str, has_id: bool = False,
                  index_base: int = 0) -> DataFrame:
    """Read an SVMlight text folder; see ``parse_svmlight``."""
    return parse_svmlight(spark.read.text(path), has_id=has_id, index_base=index_base)


TUPLE_SCHEMA = T.StructType([T.StructField("member_id", T.StringType()),
                             T.StructField("feature", T.StringType()),
                             T.StructField("value", T.DoubleType())])


def read_feature_tuples(spark: SparkSession, path: str) -> DataFrame:
    """Read tab-separated (member, feature, value) tuples back with explicit types."""
    return (spark.read.schema(TUPLE_SCHEMA).option("sep", "\t").option("quote", "\u0000")
            .option("escape", "\u0000").option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(path))
