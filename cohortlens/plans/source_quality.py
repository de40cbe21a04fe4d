"""Checks of the clinical source tables before a run; failing rows are written for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.joins import broadcast_if_bounded
from cohortlens.plans.phenotype import RECORDS_CTE
from cohortlens.session import fresh_path
from cohortlens.sources import readers
from cohortlens.sources.tables import Tables, load_table


def failing_rows(tables: Tables) -> dict[str, tuple[str, DataFrame]]:
    """Per check, the table it reads and the rows that fail it."""
    events, deaths, signals = tables.clinical_events, tables.mortality, tables.eeg_signals
    known = broadcast_if_bounded(tables.event_feature_map.select("event_id").distinct(),
                                 bounded_by=tables.event_feature_map)
    repeats = events.groupBy(*events.columns).count().where("count > 1")
    died = broadcast_if_bounded(deaths.groupBy("patient_id").agg(F.min("death_date").alias("death_date")),
                                bounded_by=deaths)
    coded = tables.admission_dx.where("icd9_code is not null").select("hadm_id")
    return {
        # All but one row of each group.
        "repeated_events": ("clinical_events", repeats.select(
            *events.columns, F.explode(F.sequence(F.lit(2).cast("long"), "count")).alias("copy")).drop("copy")),
        "unmapped_events": ("clinical_events", events.join(known, "event_id", "left_anti")),
        "events_after_death": ("clinical_events", events.join(died, "patient_id").where("event_date > death_date")),
        "deaths_without_events": ("mortality", deaths.join(events.select("patient_id").distinct(),
                                                           "patient_id", "left_anti")),
        "orphan_diagnoses": ("encounter_dx", tables.encounter_dx.join(tables.encounters, "encounter_id", "left_anti")),
        "missing_codes": ("encounter_dx", tables.encounter_dx.where("code_id is null")),
        "unreadable_results": ("lab_results", readers.clean_lab_results(tables.lab_results).where("value is null")),
        "missing_drugs": ("medication_orders", tables.medication_orders.where("drug_name is null")),
        "uncoded_admissions": ("admissions", tables.admissions.join(coded, "hadm_id", "left_anti")),
        "malformed_signals": ("eeg_signals", readers.malformed_signals(signals)),
    }


def source_quality_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows checked and failures per check; the failing rows go to <out>/failures as JSON."""
    out = out_dir or fresh_path(spark, "source_quality")
    checks = failing_rows(Tables(spark, data_dir))
    sizes = {table: load_table(spark, data_dir, table).count() for table in {t for t, _ in checks.values()}}
    for name, (_, rows) in checks.items():
        rows.select(F.to_json(F.struct(*rows.columns)).alias("row")).write.parquet(f"{out}/failures/check_name={name}")
    found = spark.read.schema("row string, check_name string").parquet(f"{out}/failures").groupBy("check_name").count()
    every = spark.createDataFrame([(name, sizes[table]) for name, (table, _) in checks.items()],
                                  "check_name string, rows_checked long")
    return every.join(found, "check_name", "left").select(
        "check_name", "rows_checked", F.coalesce("count", F.lit(0).cast("long")).alias("failures"))


SOURCE_QUALITY_SQL = "WITH " + RECORDS_CTE + """,
died AS (SELECT patient_id, min(death_date) AS death_date FROM mortality GROUP BY patient_id)
SELECT 'repeated_events', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clinical_events))
FROM clinical_events
UNION ALL SELECT 'unmapped_events', count(*),
  count(*) FILTER (WHERE event_id NOT IN (SELECT event_id FROM event_feature_map)) FROM clinical_events
UNION ALL SELECT 'events_after_death', count(*), count(*) FILTER (WHERE event_date > death_date)
  FROM clinical_events LEFT JOIN died USING (patient_id)
UNION ALL SELECT 'deaths_without_events', count(*),
  count(*) FILTER (WHERE patient_id NOT IN (SELECT patient_id FROM clinical_events)) FROM mortality
UNION ALL SELECT 'orphan_diagnoses', count(*),
  count(*) FILTER (WHERE encounter_id NOT IN (SELECT encounter_id FROM encounters)) FROM encounter_dx
UNION ALL SELECT 'missing_codes', count(*), count(*) FILTER (WHERE code_id IS NULL) FROM encounter_dx
UNION ALL SELECT 'unreadable_results', (SELECT count(*) FROM lab_results),
  count(*) FILTER (WHERE value IS NULL) FROM labs
UNION ALL SELECT 'missing_drugs', count(*), count(*) FILTER (WHERE drug_name IS NULL) FROM medication_orders
UNION ALL SELECT 'uncoded_admissions', count(*), count(*) FILTER (WHERE hadm_id NOT IN
  (SELECT hadm_id FROM admission_dx WHERE icd9_code IS NOT NULL)) FROM admissions
UNION ALL SELECT 'malformed_signals', count(*), count(*) FILTER (WHERE signal IS NULL OR len(signal) <> 178
  OR list_count(signal) <> 178) FROM eeg_signals"""
