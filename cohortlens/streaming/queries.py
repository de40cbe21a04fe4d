"""Streaming jobs over a data folder's tables, run to completion on what has arrived.

Progress, state and output live under the checkpoint folder at a path derived
from the source location and its oldest file, so running a job again resumes from
its checkpoint: files already processed are skipped and nothing is counted twice.
A table whose oldest file was replaced is a new source and starts afresh.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.plans import mortality
from cohortlens.plans.classifiers import SGD_SHARDS
from cohortlens.plans.phenotype import RECORDS_CTE
from cohortlens.session import work_path
from cohortlens.sources.tables import SCHEMAS, load_table, table_path
from cohortlens.streaming import jobs, risk_scores


def _source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    base = data_dir.rstrip("/")
    # A one-file table is streamed through a glob so its folder can serve as the base path.
    return jobs.read_stream(spark, f"{base}/{table}.parque[t]", SCHEMAS[table], base_path=base)


def _home(spark: SparkSession, name: str, data_dir: str, table: str) -> str:
    # Lists the files without opening them.
    files = spark.read.format("binaryFile").load(table_path(data_dir, table))
    oldest = files.agg(F.min(F.struct("modificationTime", "path", "length"))).first()[0]
    identity = hashlib.md5(f"{data_dir} {oldest}".encode()).hexdigest()
    return work_path(spark, "streams", name, identity)


def event_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, de-duplicated event table from the event stream; invalid rows quarantined."""
    home = _home(spark, "event_ingest", data_dir, "clinical_events")
    jobs.ingest_events(_source(spark, data_dir, "clinical_events"), f"{home}/events",
                       f"{home}/quarantine", f"{home}/checkpoint")
    return jobs.read_ingested(spark, f"{home}/events")


def mortality_outcome_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest death date per patient, maintained from the death-record stream."""
    home = _home(spark, "outcomes", data_dir, "mortality")
    jobs.upsert_outcomes(_source(spark, data_dir, "mortality"), f"{home}/table", f"{home}/checkpoint")
    return jobs.read_outcomes(spark, f"{home}/table")


def incremental_count_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (patient, event id) counts and latest date, kept current from the event stream."""
    home = _home(spark, "incremental_counts", data_dir, "clinical_events")
    jobs.incremental_counts(_source(spark, data_dir, "clinical_events"), f"{home}/table",
                            f"{home}/checkpoint")
    return jobs.read_counts(spark, f"{home}/table")


def abnormal_lab_watch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members with abnormal glucose or A1c results, and when a later day confirmed them."""
    home = _home(spark, "abnormal_labs", data_dir, "lab_results")
    jobs.watch_abnormal_labs(_source(spark, data_dir, "lab_results"), load_table(spark, data_dir, "code_sets"),
                             f"{home}/table", f"{home}/checkpoint")
    return jobs.read_watch_list(spark, f"{home}/table")


def live_risk_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every patient's death risk, kept current from the event stream with a model saved beforehand.

    The first run trains the model; later ones go on with the saved one.
    """
    home = _home(spark, "risk_scores", data_dir, "clinical_events")
    if jobs.stored(spark, f"{home}/model") is None:
        risk_scores.save_risk_model(mortality.event_log(spark, data_dir), mortality.death_records(spark, data_dir),
                                    f"{home}/model", SGD_SHARDS)
    risk_scores.keep_scores(_source(spark, data_dir, "clinical_events"), f"{home}/model", home, f"{home}/checkpoint")
    return risk_scores.read_scores(spark, home)


INGESTED_EVENTS_SQL = r"""
SELECT DISTINCT * FROM clinical_events
WHERE patient_id IS NOT NULL AND event_id IS NOT NULL AND event_date IS NOT NULL
  AND regexp_matches(event_id, '^(DIAG|DRUG|LAB|PROC)[0-9]+$')"""

OUTCOMES_SQL = """
SELECT patient_id, min(death_date) AS death_date, 1 AS label FROM mortality
WHERE death_date IS NOT NULL AND patient_id IS NOT NULL GROUP BY patient_id"""

INCREMENTAL_COUNTS_SQL = """
SELECT patient_id, event_id, count(*) AS event_count, count(value) AS value_count,
       max(event_date) AS last_event_date
FROM clinical_events GROUP BY patient_id, event_id"""

ABNORMAL_LAB_WATCH_SQL = "WITH " + RECORDS_CTE + """,
found AS (SELECT l.member_id, l.result_name, l.date_resulted, l.value,
                 min(l.date_resulted) OVER (PARTITION BY l.member_id, l.result_name) AS first_abnormal
          FROM labs l JOIN (SELECT code, min(threshold) AS threshold FROM code_sets
                            WHERE set_name = 'abnormal_lab' GROUP BY code) s ON l.result_name = s.code
          WHERE l.value >= s.threshold)
SELECT member_id, result_name, first_abnormal,
       min(date_resulted) FILTER (WHERE CAST(date_resulted AS DATE) > CAST(first_abnormal AS DATE)) AS confirmed_at,
       max(value) AS highest_value
FROM found GROUP BY member_id, result_name, first_abnormal"""
