"""Phenotyping and clinical feature jobs over the encounter-record tables.

Reads encounters, encounter_dx, lab_results, medication_orders and code_sets
from a data folder; labels members as type 2 diabetes case, control or
unknown, and builds per-member feature tuples and sparse vectors for
clustering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import clinical_features as cf
from cohortlens.operators import phenotype as ph
from cohortlens.session import fresh_path, materialize
from cohortlens.sources import readers, sinks
from cohortlens.sources.tables import load_table


class ClinicalInputs:
    """The three typed record views and the code sets of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.dx = readers.encounter_diagnoses(load_table(spark, data_dir, "encounters"),
                                              load_table(spark, data_dir, "encounter_dx"))
        self.labs = readers.clean_lab_results(load_table(spark, data_dir, "lab_results"))
        self.meds = readers.medication_records(load_table(spark, data_dir, "medication_orders"))
        self.code_sets = load_table(spark, data_dir, "code_sets")

    @property
    def code_lists(self) -> DataFrame:
        return readers.read_code_lists(self.code_sets)

    def flags(self) -> DataFrame:
        return ph.member_flags(ph.tagged_records(self.dx, self.labs, self.meds, self.code_sets))

    def tuples(self, filtered: bool) -> DataFrame:
        return cf.combine_features(self.dx, self.labs, self.meds,
                                   self.code_lists if filtered else None)


def clean_lab_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab results as numbers; missing or empty results dropped, unparseable kept as NULL."""
    return readers.clean_lab_results(load_table(spark, data_dir, "lab_results"))


def encounter_diagnoses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnoses with their encounter's member and time."""
    return ClinicalInputs(spark, data_dir).dx


def medication_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medication orders as member, order date and drug name."""
    return ClinicalInputs(spark, data_dir).meds


def read_clinical_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed record view; the per-type views are registered for later SQL."""
    return readers.clinical_records(spark, data_dir, register_views=True)


def read_code_lists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three feature filter lists, lower-cased and de-duplicated."""
    return readers.read_code_lists(load_table(spark, data_dir, "code_sets"))


def filter_by_code_list_job(spark: SparkSession, data_dir: str, ignore_case: bool = False) -> DataFrame:
    """Records whose code is on their type's filter list."""
    records = readers.clinical_records(spark, data_dir, register_views=False)
    return cf.filter_by_code_list(records, read_code_lists_job(spark, data_dir), ignore_case)


def filter_by_code_list_folded_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records on their type's filter list, with data codes lower-cased before matching."""
    return filter_by_code_list_job(spark, data_dir, ignore_case=True)


def diagnosis_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis counts per member and code."""
    return cf.diagnosis_features(ClinicalInputs(spark, data_dir).dx)


def medication_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medication order counts per member and drug name."""
    return cf.medication_features(ClinicalInputs(spark, data_dir).meds)


def lab_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean lab value per member and test name."""
    return cf.lab_features(ClinicalInputs(spark, data_dir).labs)


def combine_features_job(spark: SparkSession, data_dir: str, filtered: bool = True) -> DataFrame:
    """All feature tuples of the three domains, restricted by the filter lists."""
    return ClinicalInputs(spark, data_dir).tuples(filtered)


def feature_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse vector per member over all (domain, feature) names."""
    return cf.feature_vectors(materialize(ClinicalInputs(spark, data_dir).tuples(False), "tuples"))


def filtered_feature_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse vector per member over the filter-list features only."""
    return cf.feature_vectors(materialize(ClinicalInputs(spark, data_dir).tuples(True), "tuples"))


def first_occurrence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest record per member in each diabetes code set."""
    inputs = ClinicalInputs(spark, data_dir)
    return ph.first_occurrence(ph.tagged_records(inputs.dx, inputs.labs, inputs.meds, inputs.code_sets))


def precedes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members whose first type 2 drug strictly precedes their first type 1 drug."""
    return ph.precedes(ClinicalInputs(spark, data_dir).flags())


def case_patients_job(spark: SparkSession, data_dir: str, exclude_type1: bool = False) -> DataFrame:
    """Type 2 diabetes cases with the admitting rule path."""
    return ph.case_patients(ClinicalInputs(spark, data_dir).flags(), exclude_type1)


def case_patients_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 diabetes cases excluding members with any type 1 diagnosis, with the rule path."""
    return case_patients_job(spark, data_dir, exclude_type1=True)


def abnormal_labs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Glucose and A1c results at or above their thresholds."""
    inputs = ClinicalInputs(spark, data_dir)
    return ph.abnormal_labs(inputs.labs, inputs.code_sets)


def drug_start_lab_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Glucose and A1c results just before and after each member's first type 2 diabetes drug."""
    inputs = ClinicalInputs(spark, data_dir)
    return ph.drug_start_lab_change(inputs.labs, inputs.meds, inputs.code_sets)


def treatment_pathways_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order in which type 2 diabetes cases start their diabetes drugs."""
    inputs = ClinicalInputs(spark, data_dir)
    return ph.treatment_pathways(ph.tagged_records(inputs.dx, inputs.labs, inputs.meds, inputs.code_sets))


def control_patients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diabetes-free controls."""
    return ph.control_patients(ClinicalInputs(spark, data_dir).flags())


def patient_universe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members with any usable diagnosis, lab or medication record."""
    inputs = ClinicalInputs(spark, data_dir)
    return ph.patient_universe(inputs.dx, inputs.labs, inputs.meds)


def phenotype_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case (1), control (2) or unknown (3) for every member."""
    return ph.phenotype_labels(ClinicalInputs(spark, data_dir).flags())


def phenotype_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per phenotype label."""
    labels = phenotype_labels_job(spark, data_dir)
    return labels.groupBy("phenotype").agg(F.count(F.lit(1)).alias("members"))


def read_feature_tuples_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the filtered feature tuples as tab-separated text and read them back typed."""
    out = out_dir or fresh_path(spark, "feature_tuples")
    tuples = ClinicalInputs(spark, data_dir).tuples(True)
    sinks.write_feature_tuples(tuples, out)
    return readers.read_feature_tuples(spark, out)


# ---------------------------------------------------------------- reference SQL

RECORDS_CTE = r"""
dx AS (SELECT e.member_id, e.encounter_datetime, d.code_id AS code
       FROM encounter_dx d JOIN encounters e ON d.encounter_id = e.encounter_id),
labs AS (
  SELECT member_id, date_resulted, result_name,
         CASE WHEN regexp_matches(regexp_replace(replace(numeric_result, ',', ''), '^\s+|\s+$', '', 'g'),
                                  '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(regexp_replace(replace(numeric_result, ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)
         END AS value
  FROM lab_results WHERE numeric_result IS NOT NULL AND numeric_result <> ''),
meds AS (SELECT member_id, order_date, drug_name AS medicine FROM medication_orders),
sets AS (SELECT DISTINCT set_name, code FROM code_sets WHERE code IS NOT NULL),
lists AS (SELECT DISTINCT set_name, lower(code) AS code FROM code_sets
          WHERE set_name IN ('dx_filter', 'lab_filter', 'med_filter') AND code IS NOT NULL),
t2dx AS (SELECT DISTINCT member_id FROM dx JOIN sets s ON dx.code = s.code AND s.set_name = 't2dm_dx'),
t1med AS (SELECT member_id, min(order_date) AS t FROM meds JOIN sets s
          ON lower(meds.medicine) = s.code AND s.set_name = 't1dm_med' GROUP BY member_id),
t2med AS (SELECT member_id, min(order_date) AS t FROM meds JOIN sets s
          ON lower(meds.medicine) = s.code AND s.set_name = 't2dm_med' GROUP BY member_id),
cases AS (
  SELECT * FROM (
    SELECT c.member_id,
           CASE WHEN a.member_id IS NULL THEN 1 WHEN b.member_id IS NULL THEN 2
                WHEN b.t < a.t THEN 3 END AS path
    FROM t2dx c LEFT JOIN t1med a ON c.member_id = a.member_id
    LEFT JOIN t2med b ON c.member_id = b.member_id) WHERE path IS NOT NULL),
abnormal AS (
  SELECT l.member_id, l.date_resulted, l.result_name, l.value
  FROM labs l JOIN (SELECT code, min(threshold) AS th FROM code_sets WHERE set_name = 'abnormal_lab'
                    GROUP BY code) a ON l.result_name = a.code
  WHERE l.value >= a.th),
controls AS (
  SELECT DISTINCT member_id FROM labs WHERE contains(lower(result_name), 'glucose')
  EXCEPT SELECT member_id FROM abnormal
  EXCEPT SELECT member_id FROM dx
         WHERE starts_with(code, '250') OR code IN (SELECT code FROM sets WHERE set_name = 'dm_related_dx')),
universe AS (SELECT member_id FROM dx UNION SELECT member_id FROM labs UNION SELECT member_id FROM meds),
labels AS (
  SELECT u.member_id, CASE WHEN c.member_id IS NOT NULL THEN 1 WHEN k.member_id IS NOT NULL THEN 2
                           ELSE 3 END AS phenotype
  FROM universe u LEFT JOIN cases c ON u.member_id = c.member_id
  LEFT JOIN controls k ON u.member_id = k.member_id),
dx_feat AS (SELECT member_id, code, CAST(count(*) AS DOUBLE) AS value FROM dx WHERE code IS NOT NULL
            GROUP BY member_id, code),
med_feat AS (SELECT member_id, medicine, CAST(count(*) AS DOUBLE) AS value FROM meds
             WHERE medicine IS NOT NULL GROUP BY member_id, medicine),
lab_feat AS (SELECT member_id, result_name, avg(value) AS value FROM labs WHERE value IS NOT NULL
             GROUP BY member_id, result_name),
all_tuples AS (
  SELECT member_id, 'diagnostic' AS domain, code AS feature, value FROM dx_feat
  UNION ALL SELECT member_id, 'medication', medicine, value FROM med_feat
  UNION ALL SELECT member_id, 'lab', result_name, value FROM lab_feat),
filtered_tuples AS (
  SELECT * FROM all_tuples t WHERE EXISTS (
    SELECT 1 FROM lists l WHERE l.code = t.feature AND l.set_name =
      CASE t.domain WHEN 'diagnostic' THEN 'dx_filter' WHEN 'lab' THEN 'lab_filter' ELSE 'med_filter' END))
"""


def _vectors_sql(tuples: str) -> str:
    return "WITH " + RECORDS_CTE + f""",
vocab AS (SELECT domain, feature, CAST(row_number() OVER (ORDER BY domain, feature) - 1 AS INTEGER) AS idx
          FROM (SELECT DISTINCT domain, feature FROM {tuples}))
SELECT t.member_id, CAST((SELECT count(*) FROM vocab) AS INTEGER) AS size,
       list(v.idx ORDER BY v.idx) AS indices, list(t.value ORDER BY v.idx) AS values
FROM {tuples} t JOIN vocab v ON t.domain = v.domain AND t.feature = v.feature
GROUP BY t.member_id"""


CLEAN_LAB_RESULTS_SQL = "WITH " + RECORDS_CTE + "SELECT * FROM labs"
ENCOUNTER_DIAGNOSES_SQL = "WITH " + RECORDS_CTE + "SELECT * FROM dx"
MEDICATION_RECORDS_SQL = "WITH " + RECORDS_CTE + "SELECT * FROM meds"
CLINICAL_RECORDS_SQL = "WITH " + RECORDS_CTE + """
SELECT 'diagnostic' AS record_type, member_id, encounter_datetime AS record_time, code,
       CAST(NULL AS DOUBLE) AS value FROM dx
UNION ALL SELECT 'lab', member_id, date_resulted, result_name, value FROM labs
UNION ALL SELECT 'medication', member_id, order_date, medicine, CAST(NULL AS DOUBLE) FROM meds"""
CODE_LISTS_SQL = "WITH " + RECORDS_CTE + "SELECT set_name, code FROM lists"
FILTERED_RECORDS_SQL = "WITH " + RECORDS_CTE + """,
records AS (
  SELECT 'diagnostic' AS record_type, member_id, encounter_datetime AS record_time, code,
         CAST(NULL AS DOUBLE) AS value FROM dx
  UNION ALL SELECT 'lab', member_id, date_resulted, result_name, value FROM labs
  UNION ALL SELECT 'medication', member_id, order_date, medicine, CAST(NULL AS DOUBLE) FROM meds)
SELECT * FROM records r WHERE EXISTS (
  SELECT 1 FROM lists l WHERE l.code = r.code AND l.set_name =
    CASE r.record_type WHEN 'diagnostic' THEN 'dx_filter' WHEN 'lab' THEN 'lab_filter' ELSE 'med_filter' END)"""
FOLDED_FILTERED_RECORDS_SQL = "WITH " + RECORDS_CTE + """,
records AS (
  SELECT 'diagnostic' AS record_type, member_id, encounter_datetime AS record_time, code,
         CAST(NULL AS DOUBLE) AS value FROM dx
  UNION ALL SELECT 'lab', member_id, date_resulted, result_name, value FROM labs
  UNION ALL SELECT 'medication', member_id, order_date, medicine, CAST(NULL AS DOUBLE) FROM meds)
SELECT * FROM records r WHERE EXISTS (
  SELECT 1 FROM lists l WHERE l.code = lower(r.code) AND l.set_name =
    CASE r.record_type WHEN 'diagnostic' THEN 'dx_filter' WHEN 'lab' THEN 'lab_filter' ELSE 'med_filter' END)"""
DIAGNOSIS_FEATURES_SQL = "WITH " + RECORDS_CTE + "SELECT * FROM dx_feat"
MEDICATION_FEATURES_SQL = "WITH " + RECORDS_CTE + "SELECT * FROM med_feat"
LAB_FEATURES_SQL = "WITH " + RECORDS_CTE + "SELECT * FROM lab_feat"
FILTERED_TUPLES_SQL = "WITH " + RECORDS_CTE + "SELECT * FROM filtered_tuples"
FEATURE_TUPLES_READ_BACK_SQL = "WITH " + RECORDS_CTE + "SELECT member_id, feature, value FROM filtered_tuples"
FEATURE_VECTORS_SQL = _vectors_sql("all_tuples")
FILTERED_FEATURE_VECTORS_SQL = _vectors_sql("filtered_tuples")
FIRST_OCCURRENCE_SQL = "WITH " + RECORDS_CTE + """
SELECT member_id, set_name, min(t) AS first_time FROM (
  SELECT dx.member_id, s.set_name, dx.encounter_datetime AS t FROM dx JOIN sets s
    ON dx.code = s.code AND s.set_name IN ('t1dm_dx', 't2dm_dx')
  UNION ALL
  SELECT meds.member_id, s.set_name, meds.order_date FROM meds JOIN sets s
    ON lower(meds.medicine) = s.code AND s.set_name IN ('t1dm_med', 't2dm_med'))
GROUP BY member_id, set_name"""
PRECEDES_SQL = "WITH " + RECORDS_CTE + """
SELECT b.member_id, b.t AS first_t2_med, a.t AS first_t1_med
FROM t2med b JOIN t1med a ON a.member_id = b.member_id WHERE b.t < a.t"""
CASE_PATIENTS_SQL = "WITH " + RECORDS_CTE + "SELECT member_id, path FROM cases"
STRICT_CASE_PATIENTS_SQL = "WITH " + RECORDS_CTE + """
SELECT member_id, path FROM cases
WHERE member_id NOT IN (SELECT dx.member_id FROM dx JOIN sets s ON dx.code = s.code AND s.set_name = 't1dm_dx')"""
ABNORMAL_LABS_SQL = "WITH " + RECORDS_CTE + "SELECT * FROM abnormal"
CONTROL_PATIENTS_SQL = "WITH " + RECORDS_CTE + "SELECT member_id FROM controls"
PATIENT_UNIVERSE_SQL = "WITH " + RECORDS_CTE + "SELECT member_id FROM universe"
PHENOTYPE_LABELS_SQL = "WITH " + RECORDS_CTE + "SELECT member_id, phenotype FROM labels"
PHENOTYPE_COUNTS_SQL = "WITH " + RECORDS_CTE + """
SELECT phenotype, count(*) AS members FROM labels GROUP BY phenotype"""

DRUG_START_LAB_CHANGE_SQL = "WITH " + RECORDS_CTE + """,
results AS (SELECT member_id, result_name, date_resulted, avg(value) AS value FROM labs
            WHERE value IS NOT NULL AND result_name IN (SELECT code FROM sets WHERE set_name = 'abnormal_lab')
            GROUP BY ALL),
sides AS (SELECT r.member_id, r.result_name, s.t AS start_time,
                 max(date_resulted) FILTER (WHERE date_resulted <= s.t) AS before_time,
                 arg_max(value, date_resulted) FILTER (WHERE date_resulted <= s.t) AS before_value,
                 min(date_resulted) FILTER (WHERE date_resulted > s.t) AS after_time,
                 arg_min(value, date_resulted) FILTER (WHERE date_resulted > s.t) AS after_value
          FROM results r JOIN t2med s ON r.member_id = s.member_id GROUP BY ALL)
SELECT *, after_value - before_value AS change FROM sides"""

TREATMENT_PATHWAYS_SQL = "WITH " + RECORDS_CTE + """,
starts AS (SELECT member_id, trim(lower(medicine)) AS drug, min(order_date) AS start FROM meds
           WHERE lower(medicine) IN (SELECT code FROM sets WHERE set_name IN ('t1dm_med', 't2dm_med'))
             AND trim(medicine) <> '' AND member_id IN (SELECT member_id FROM cases) GROUP BY ALL),
steps AS (SELECT CAST(row_number() OVER own AS INTEGER) AS line, drug, coalesce(lead(drug) OVER own, '') AS next_drug,
                 CAST(lead(start) OVER own AS DATE) - CAST(start AS DATE) AS days
          FROM starts WINDOW own AS (PARTITION BY member_id ORDER BY start, drug))
SELECT line, drug, next_drug, count(*) AS members, count(*) / sum(count(*)) OVER (PARTITION BY line, drug) AS share,
       avg(days) AS mean_days
FROM steps GROUP BY line, drug, next_drug"""
