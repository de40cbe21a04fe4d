"""Round trips of written outputs and the laws of the split operators."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from cohortlens.plans import classifiers as c
from cohortlens.plans import mortality as m
from cohortlens.sources import readers

from rows import assert_same_rows, rows_of, sql_rows


def test_read_event_tables(spark, medium_dir, tmp_path):
    got = m.read_event_tables_job(spark, medium_dir, out_dir=str(tmp_path / "ev"))
    assert_same_rows(rows_of(got), sql_rows(medium_dir, m.EVENTS_WITHOUT_DESCRIPTION_SQL))
    deaths = spark.read.parquet(str(tmp_path / "ev" / "deaths")).count()
    assert deaths == sql_rows(medium_dir, "SELECT count(*) FROM mortality WHERE death_date IS NOT NULL")[0][0]


def test_sample_by_key(spark, medium_dir):
    assert_same_rows(rows_of(m.sample_by_key_job(spark, medium_dir)), sql_rows(medium_dir, m.SAMPLED_EVENTS_SQL))


def test_written_lines_in_patient_order(spark, medium_dir, tmp_path):
    out = str(tmp_path / "lines")
    got = m.write_svmlight_job(spark, medium_dir, out_dir=out)
    assert_same_rows(rows_of(got), sql_rows(medium_dir, m.WRITTEN_LINES_SQL))
    again = rows_of(m.write_svmlight_job(spark, medium_dir, out_dir=out))
    assert again == rows_of(got)


def test_stage_tables_round_trip(spark, medium_dir, tmp_path):
    out = str(tmp_path / "stage")
    got = m.write_stage_tables_job(spark, medium_dir, out_dir=out)
    expected = sql_rows(medium_dir, m.INDEX_DATES_SQL)
    assert_same_rows(rows_of(got), expected)
    assert_same_rows(rows_of(spark.read.parquet(out + "/index_dates_parquet")), expected)
    header = next(p for p in (tmp_path / "stage" / "index_dates_csv").iterdir() if p.name.endswith(".csv"))
    assert header.read_text().splitlines()[0] == "patient_id,indx_date"


def test_svmlight_read_back_reformats(spark, medium_dir, tmp_path):
    out = str(tmp_path / "svm")
    parsed = m.read_svmlight_job(spark, medium_dir, out_dir=out)
    lines = {r.patient_id: r.id_line for r in spark.read.parquet(out + "/table").collect()}
    raw = (tmp_path / "svm" / "id_lines")
    text = b"".join(p.read_bytes() for p in sorted(raw.iterdir()) if p.name.startswith("part-"))
    assert text.endswith(b" \r\n")
    for r in parsed.collect():
        pairs = " ".join(f"{f['index']}:{f['value']:.6f}" for f in r.features)
        assert lines[r.patient_id] == f"{r.patient_id} {r.label} {pairs} "


def test_label_only_line(spark):
    lines = spark.createDataFrame([("1 ",), ("0 3:0.5 7:1.000000",)], "value string")
    got = readers.parse_svmlight(lines).collect()
    assert got[0].label == 1 and got[0].features == []
    assert [(f["index"], f["value"]) for f in got[1].features] == [(3, 0.5), (7, 1.0)]


def test_fold_laws(spark, medium_dir):
    folds = c.kfold_assign_job(spark, medium_dir).collect()
    sizes = Counter(r.fold for r in folds).values()
    assert max(sizes) - min(sizes) <= 1 and len(folds) == len({r.patient_id for r in folds})
    strat = c.stratified_kfold_assign_job(spark, medium_dir).collect()
    for label in (0, 1):
        sizes = Counter(r.fold for r in strat if r.label == label).values()
        assert max(sizes) - min(sizes) <= 1
    reps = c.shuffle_split_assign_job(spark, medium_dir).collect()
    n = len(folds)
    for rep in range(5):
        assert sum(1 for r in reps if r.repeat == rep and r.is_test) == math.ceil(0.2 * n)


def test_split_is_stable_and_row_independent(spark):
    from cohortlens.operators.splits import train_test_split
    rows = spark.range(2000).withColumnRenamed("id", "patient_id")
    a = {r.patient_id: r.split for r in train_test_split(rows).collect()}
    b = {r.patient_id: r.split for r in train_test_split(rows.where(F.col("patient_id") < 500)
                                                         .repartition(7)).collect()}
    assert all(a[k] == v for k, v in b.items())
    n_test = sum(1 for v in a.values() if v == "test")
    assert abs(n_test - 400) <= 3 * math.sqrt(2000 * 0.2 * 0.8)


def test_code_list_text(spark, tmp_path):
    # made-up filter list with mixed case, a repeat, CR separators and a trailing space
    path = tmp_path / "codes.txt"
    path.write_bytes(b"HbA1c\nhba1c\rGlucose\r\nglipizide \n\n250.00\n")
    got = sorted(r.code for r in readers.read_code_list_text(spark, str(path)).collect())
    assert got == ["250.00", "glipizide ", "glucose", "hba1c"]


def test_fold_assignments_match_sql(spark, medium_dir, odd_dir):
    for data in (medium_dir, odd_dir):
        for job, sql in ((c.kfold_assign_job, c.KFOLDS_SQL),
                         (c.stratified_kfold_assign_job, c.STRATIFIED_KFOLDS_SQL),
                         (c.shuffle_split_assign_job, c.SHUFFLE_SPLITS_SQL)):
            assert_same_rows(rows_of(job(spark, data)), sql_rows(data, sql))
