"""Phenotyping and clinical features against reference SQL and hand-worked rules.

Patients, members, codes and records built inside these tests are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from cohortlens.operators import clinical_features as cf
from cohortlens.operators import phenotype as ph
from cohortlens.plans import phenotype as p
from cohortlens.sources import readers

from rows import assert_same_rows, rows_of, sql_rows

CASES = [
    (p.clean_lab_results_job, p.CLEAN_LAB_RESULTS_SQL),
    (p.encounter_diagnoses_job, p.ENCOUNTER_DIAGNOSES_SQL),
    (p.medication_records_job, p.MEDICATION_RECORDS_SQL),
    (p.read_clinical_tables_job, p.CLINICAL_RECORDS_SQL),
    (p.read_code_lists_job, p.CODE_LISTS_SQL),
    (p.filter_by_code_list_job, p.FILTERED_RECORDS_SQL),
    (p.filter_by_code_list_folded_job, p.FOLDED_FILTERED_RECORDS_SQL),
    (p.diagnosis_features_job, p.DIAGNOSIS_FEATURES_SQL),
    (p.medication_features_job, p.MEDICATION_FEATURES_SQL),
    (p.lab_features_job, p.LAB_FEATURES_SQL),
    (p.combine_features_job, p.FILTERED_TUPLES_SQL),
    (p.feature_vectors_job, p.FEATURE_VECTORS_SQL),
    (p.filtered_feature_vectors_job, p.FILTERED_FEATURE_VECTORS_SQL),
    (p.first_occurrence_job, p.FIRST_OCCURRENCE_SQL),
    (p.precedes_job, p.PRECEDES_SQL),
    (p.case_patients_job, p.CASE_PATIENTS_SQL),
    (p.case_patients_strict_job, p.STRICT_CASE_PATIENTS_SQL),
    (p.abnormal_labs_job, p.ABNORMAL_LABS_SQL),
    (p.control_patients_job, p.CONTROL_PATIENTS_SQL),
    (p.patient_universe_job, p.PATIENT_UNIVERSE_SQL),
    (p.phenotype_labels_job, p.PHENOTYPE_LABELS_SQL),
    (p.phenotype_counts_job, p.PHENOTYPE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, medium_dir, job, sql):
    assert_same_rows(rows_of(job(spark, medium_dir)), sql_rows(medium_dir, sql))


def test_odd_rows_match_sql(spark, odd_dir):
    for job, sql in CASES:
        assert_same_rows(rows_of(job(spark, odd_dir)), sql_rows(odd_dir, sql))


def test_feature_tuples_round_trip(spark, medium_dir, tmp_path):
    got = p.read_feature_tuples_job(spark, medium_dir, out_dir=str(tmp_path / "tuples"))
    assert_same_rows(rows_of(got), sql_rows(medium_dir, p.FEATURE_TUPLES_READ_BACK_SQL), rel=0)


T = dt.datetime


def _rule_inputs(spark, dx_rows, med_rows, lab_rows, code_rows):
    dx = spark.createDataFrame(dx_rows, "member_id string, encounter_datetime timestamp_ntz, code string")
    meds = spark.createDataFrame(med_rows, "member_id string, order_date timestamp_ntz, medicine string")
    labs = spark.createDataFrame(lab_rows, "member_id string, date_resulted timestamp_ntz, "
                                           "result_name string, value double")
    sets = spark.createDataFrame(code_rows, "set_name string, code string, threshold double")
    return ph.member_flags(ph.tagged_records(dx, labs, meds, sets))


CODES = [("t2dm_dx", "250.00", None), ("t1dm_dx", "250.01", None), ("t1dm_med", "insulin", None),
         ("t2dm_med", "metformin", None), ("abnormal_lab", "Glucose", 110.0),
         ("abnormal_lab", "HbA1c", 6.0)]


def test_case_paths(spark):
    d1, d2 = T(2020, 1, 1), T(2020, 2, 1)
    dx = [(m, d1, "250.00") for m in "abcde"] + [("f", d1, "250.01"), ("f", d1, "250.00")]
    meds = [("b", d1, "Insulin"), ("c", d1, "metformin"), ("c", d2, "insulin"),
            ("d", d1, "insulin"), ("d", d2, "METFORMIN"), ("e", d1, "insulin"), ("e", d1, "metformin")]
    flags = _rule_inputs(spark, dx, meds, [], CODES)
    got = {r.member_id: r.path for r in ph.case_patients(flags).collect()}
    assert got == {"a": 1, "b": 2, "c": 3, "f": 1}
    strict = {r.member_id for r in ph.case_patients(flags, exclude_type1=True).collect()}
    assert "f" not in strict and "a" in strict


def test_controls(spark):
    d = T(2020, 1, 1)
    labs = [("a", d, "Glucose", 109.9), ("b", d, "Glucose", 110.0), ("c", d, "GLUCOSE", 200.0),
            ("e", d, "HbA1c", 5.0), ("f", d, "glucose", None)]
    flags = _rule_inputs(spark, [("f", d, "250.3")], [], labs, CODES)
    got = {r.member_id for r in ph.control_patients(flags).collect()}
    assert got == {"a", "c"}


def test_lab_text_parsing(spark):
    # made-up lab text, including unparseable values
    rows = [("m", T(2020, 1, 1), "x", t) for t in ["1,200.5", "", None, ">60", " 7 ", "pending", "NaN"]]
    labs = spark.createDataFrame(rows, "member_id string, date_resulted timestamp_ntz, "
                                       "result_name string, numeric_result string")
    got = sorted((r.value for r in readers.clean_lab_results(labs).collect()), key=lambda v: (v is None, v))
    assert got == [7.0, 1200.5, None, None, None]


def test_code_list_case(spark):
    records = spark.createDataFrame([("lab", "m", T(2020, 1, 1), "HbA1c", 1.0),
                                     ("lab", "m", T(2020, 1, 1), "hba1c", 1.0)],
                                    "record_type string, member_id string, record_time timestamp_ntz, "
                                    "code string, value double")
    lists = spark.createDataFrame([("lab_filter", "hba1c")], "set_name string, code string")
    assert [r.code for r in cf.filter_by_code_list(records, lists).collect()] == ["hba1c"]
    assert len(cf.filter_by_code_list(records, lists, ignore_case=True).collect()) == 2


def test_vector_example(spark):
    tuples = spark.createDataFrame([("p1", "d", "code0", 42.0), ("p1", "d", "code2", 24.0),
                                    ("p2", "d", "code1", 12.0)],
                                   "member_id string, domain string, feature string, value double")
    got = {r.member_id: (r.size, r.indices, r.values) for r in cf.feature_vectors(tuples).collect()}
    assert got == {"p1": (3, [0, 2], [42.0, 24.0]), "p2": (3, [1], [12.0])}
