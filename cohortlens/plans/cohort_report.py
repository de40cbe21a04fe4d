"""Cohort comparison jobs: deceased versus surviving patients.

Every statistic is grouped by a ``cohort`` column, so one pass over the event
log serves both cohorts and all metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import cohort
from cohortlens.session import fresh_path
from cohortlens.sources import sinks
from cohortlens.sources.tables import load_table

EVENT_COLS = ["patient_id", "event_id", "event_date", "value"]


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (load_table(spark, data_dir, "clinical_events").select(*EVENT_COLS),
            load_table(spark, data_dir, "mortality"))


def split_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event tagged 'dead' or 'alive' by its patient's presence in the death records."""
    return cohort.split_cohorts(*_inputs(spark, data_dir)).select(*EVENT_COLS, "cohort")


def event_count_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average, minimum and maximum events per patient per cohort."""
    return cohort.event_count_stats(*_inputs(spark, data_dir))


def encounter_count_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct event dates per patient: average, lower median, minimum, maximum per cohort."""
    return cohort.encounter_count_stats(*_inputs(spark, data_dir))


def record_length_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from first to last event: average, lower median, minimum, maximum per cohort."""
    return cohort.record_length_stats(*_inputs(spark, data_dir))


def top_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most frequent DIAG, DRUG and LAB ids per cohort."""
    return cohort.top_events(*_inputs(spark, data_dir))


def cohort_statistics_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three per-patient metrics per cohort; no median for event counts."""
    return cohort.cohort_statistics(*_inputs(spark, data_dir)).select(
        "cohort", "metric", "avg", "median", "min", "max")


def approx_cohort_medians_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based medians of distinct dates and record length per cohort, exact n."""
    return cohort.approx_cohort_medians(*_inputs(spark, data_dir))


def approx_event_patient_counts(events: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Exact rows and an estimate of distinct patients per event id.

    One HyperLogLog sketch per id, merged map-side, so no patient ids are
    shuffled and a frequent id costs no task more than others. With 2**14
    registers the relative standard error is below 1 %.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", F.lit(sketch_bits)))
    return events.groupBy("event_id").agg(F.count(F.lit(1)).alias("rows"), estimate.alias("_estimate")).select(
        "event_id", "rows", F.least("_estimate", "rows").cast("long").alias("patients_approx"))


def approx_event_patient_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct patients per event id over the whole event log."""
    return approx_event_patient_counts(load_table(spark, data_dir, "clinical_events"))


def flatten_report(stats: DataFrame) -> DataFrame:
    """One (name, value) row per non-NULL statistic, named '<cohort> <metric> <statistic>'."""
    stacked = stats.select(
        "cohort", "metric",
        F.explode(F.array(*[F.struct(F.lit(s).alias("stat"), F.col(s).cast("double").alias("value"))
                            for s in ("avg", "median", "min", "max")])).alias("s"))
    return (stacked.where(F.col("s.value").isNotNull())
            .select(F.concat_ws(" ", "cohort", "metric", "s.stat").alias("name"), "s.value"))


def write_metrics_report_job(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Write the cohort report as one 'name: value' text file and read it back."""
    out = out_dir or fresh_path(spark, "cohort_metrics_report")
    sinks.write_metrics_report(flatten_report(cohort_statistics_report_job(spark, data_dir)), out)
    return sinks.read_metrics_report(spark, out)


COHORT_CTE = """
dead AS (SELECT DISTINCT patient_id FROM mortality),
tagged AS (
  SELECT e.*, CASE WHEN d.patient_id IS NULL THEN 'alive' ELSE 'dead' END AS cohort
  FROM clinical_events e LEFT JOIN dead d ON e.patient_id = d.patient_id),
profiles AS (
  SELECT cohort, patient_id, count(*) AS event_count, count(DISTINCT event_date) AS encounter_count,
         CAST(max(event_date) - min(event_date) AS BIGINT) AS record_length
  FROM tagged GROUP BY cohort, patient_id)
"""

SPLIT_COHORTS_SQL = "WITH " + COHORT_CTE + """
SELECT patient_id, event_id, event_date, value, cohort FROM tagged"""

EVENT_COUNT_STATS_SQL = "WITH " + COHORT_CTE + """
SELECT cohort, avg(event_count) AS avg, min(event_count) AS min, max(event_count) AS max
FROM profiles GROUP BY cohort"""

ENCOUNTER_COUNT_STATS_SQL = "WITH " + COHORT_CTE + """
SELECT cohort, avg(encounter_count) AS avg, CAST(quantile_disc(encounter_count, 0.5) AS BIGINT) AS median,
       min(encounter_count) AS min, max(encounter_count) AS max
FROM profiles GROUP BY cohort"""

RECORD_LENGTH_STATS_SQL = "WITH " + COHORT_CTE + """
SELECT cohort, avg(record_length) AS avg, CAST(quantile_disc(record_length, 0.5) AS BIGINT) AS median,
       min(record_length) AS min, max(record_length) AS max
FROM profiles GROUP BY cohort"""

TOP_EVENTS_SQL = "WITH " + COHORT_CTE + """,
counted AS (
  SELECT cohort,
         CASE WHEN starts_with(event_id, 'DIAG') THEN 'DIAG' WHEN starts_with(event_id, 'DRUG') THEN 'DRUG'
              WHEN starts_with(event_id, 'LAB') THEN 'LAB' END AS domain,
         event_id, count(*) AS event_count
  FROM tagged GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY cohort, domain
                                    ORDER BY event_count DESC, event_id) AS INTEGER) AS rank
  FROM counted WHERE domain IS NOT NULL)
SELECT cohort, domain, rank, event_id, event_count FROM ranked WHERE rank <= 5"""

COHORT_STATISTICS_REPORT_SQL = "WITH " + COHORT_CTE + """,
stacked AS (
  SELECT cohort, 'event_count' AS metric, event_count AS v FROM profiles
  UNION ALL SELECT cohort, 'encounter_count', encounter_count FROM profiles
  UNION ALL SELECT cohort, 'record_length', record_length FROM profiles)
SELECT cohort, metric, avg(v) AS avg,
       CASE WHEN metric = 'event_count' THEN NULL ELSE CAST(quantile_disc(v, 0.5) AS BIGINT) END AS median,
       min(v) AS min, max(v) AS max
FROM stacked GROUP BY cohort, metric"""

WRITTEN_METRICS_SQL = "WITH " + COHORT_CTE + """,
stacked AS (
  SELECT cohort, 'event_count' AS metric, event_count AS v FROM profiles
  UNION ALL SELECT cohort, 'encounter_count', encounter_count FROM profiles
  UNION ALL SELECT cohort, 'record_length', record_length FROM profiles),
stats AS (
  SELECT cohort, metric, avg(v) AS avg,
         CASE WHEN metric = 'event_count' THEN NULL ELSE CAST(quantile_disc(v, 0.5) AS DOUBLE) END AS median,
         CAST(min(v) AS DOUBLE) AS min, CAST(max(v) AS DOUBLE) AS max
  FROM stacked GROUP BY cohort, metric)
SELECT cohort || ' ' || metric || ' ' || stat AS name, value
FROM stats UNPIVOT (value FOR stat IN (avg, median, min, max))"""
