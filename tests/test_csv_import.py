"""CSV import: typed reading of made-up extract files, then jobs over the written tables."""

from __future__ import annotations

import datetime as dt

from cohortlens.plans import mortality, phenotype, sequences
from cohortlens.sources import csv_import


def _write(path, text):
    path.write_text(text)
    return str(path)


def test_event_files_round_trip(spark, tmp_path):
    # made-up extract rows, including a malformed date and a missing value
    events = _write(tmp_path / "events.csv",
                    "1,DIAG250.30,Diabetes,2010-01-05,1.0\n"
                    "1,LAB7,Glucose,2010-02-01,\n"
                    "2,DRUG9,Drug,not-a-date,2.0\n"
                    "3,DIAG1,Other,2011-03-03,4.5\n")
    deaths = _write(tmp_path / "deaths.csv", "patient_id,timestamp,label\n1,2010-03-02,1\n")
    fmap = _write(tmp_path / "map.csv", "idx,event_id\n0,DIAG250.30\n1,LAB7\n")
    ev = csv_import.read_event_csv(spark, events, header=False)
    rows = {(r.patient_id, r.event_id): (r.event_date, r.value) for r in ev.collect()}
    assert rows[(1, "DIAG250.30")] == (dt.date(2010, 1, 5), 1.0)
    assert rows[(1, "LAB7")] == (dt.date(2010, 2, 1), None)
    assert rows[(2, "DRUG9")][0] is None
    out = str(tmp_path / "tables")
    csv_import.write_tables({"clinical_events": ev,
                             "mortality": csv_import.read_death_csv(spark, deaths),
                             "event_feature_map": csv_import.read_feature_map_csv(spark, fmap)}, out)
    anchors = {r.patient_id: r.indx_date for r in mortality.index_dates_job(spark, out).collect()}
    assert anchors == {1: dt.date(2010, 1, 31), 2: None, 3: dt.date(2011, 3, 3)}
    mapped = {(r.patient_id, r.idx) for r in mortality.apply_vocabulary_job(spark, out).collect()}
    assert mapped == {(1, 0)}  # LAB7 falls after the index date; DIAG1 is not in the map


def test_encounter_files_round_trip(spark, tmp_path):
    # made-up encounter extract; the code 250.30 must stay text, not become 250.3
    enc = _write(tmp_path / "enc.csv", "Encounter_ID,Member_ID,Encounter_DateTime\n"
                                       "E1,MB0000000001,2015-01-01 10:00:00\n")
    dx = _write(tmp_path / "dx.csv", "Encounter_ID,Code_ID\nE1,250.30\n")
    labs = _write(tmp_path / "labs.csv", "Member_ID,Date_Resulted,Result_Name,Numeric_Result\n"
                                         "MB0000000001,2015-01-02 00:00:00,Glucose,\"1,20.5\"\n")
    meds = _write(tmp_path / "meds.csv", "Member_ID,Order_Date,Drug_Name\nMB0000000001,2015-01-03,Metformin\n")
    t2 = _write(tmp_path / "t2.txt", "250.30\n")
    tables = csv_import.read_encounter_csvs(spark, enc, dx, labs, meds)
    tables["code_sets"] = csv_import.read_code_set_lists(spark, {"t2dm_dx": t2})
    out = str(tmp_path / "tables")
    csv_import.write_tables(tables, out)
    assert [r.code for r in phenotype.encounter_diagnoses_job(spark, out).collect()] == ["250.30"]
    assert [r.value for r in phenotype.clean_lab_results_job(spark, out).collect()] == [120.5]
    assert [(r.member_id, r.path) for r in phenotype.case_patients_job(spark, out).collect()] == [
        ("MB0000000001", 1)]


def test_admission_and_signal_files(spark, tmp_path):
    # made-up admissions and EEG rows
    adm = _write(tmp_path / "adm.csv", "HADM_ID,SUBJECT_ID,ADMITTIME\n10,1,2012-01-01 08:00:00\n")
    dx = _write(tmp_path / "dx.csv", "HADM_ID,ICD9_CODE\n10,0389\n10,E8502\n10,\n")
    lab = _write(tmp_path / "lab.csv", "SUBJECT_ID,MORTALITY\n1,1\n")
    tables = csv_import.read_admission_csvs(spark, adm, dx, lab, split="train")
    sig = _write(tmp_path / "sig.csv", ",".join(f"X{i}" for i in range(4)) + ",y\n1,2,3,4,2\n5,6,7,8,5\n")
    tables["eeg_signals"] = csv_import.read_signal_csv(spark, sig, samples=4)
    out = str(tmp_path / "tables")
    csv_import.write_tables(tables, out)
    cats = sorted(r.category for r in sequences.icd9_category_job(spark, out).collect())
    assert cats == ["038", "E850"]
    seqs = sequences.visit_sequences_job(spark, out).collect()
    assert [(r.subject_id, r.visits, r.label) for r in seqs] == [(1, [[0, 1]], 1)]
    signals = sorted((list(r.signal), r.label) for r in spark.read.parquet(out + "/eeg_signals.parquet").collect())
    assert signals == [([1.0, 2.0, 3.0, 4.0], 2), ([5.0, 6.0, 7.0, 8.0], 5)]
