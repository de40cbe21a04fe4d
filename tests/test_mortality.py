"""Mortality feature steps against reference SQL and hand-worked cases.

Patients, members, codes and records built inside these tests are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import cohort, features
from cohortlens.plans import mortality as m

from rows import assert_same_rows, rows_of, sql_rows

CASES = [
    (m.index_dates_job, m.INDEX_DATES_SQL),
    (m.observation_window_job, m.OBSERVATION_WINDOW_SQL),
    (m.prediction_window_job, m.PREDICTION_WINDOW_SQL),
    (m.count_features_job, m.COUNT_FEATURES_SQL),
    (m.sorted_vocabulary_job, m.SORTED_VOCABULARY_SQL),
    (m.max_normalize_job, m.MAX_NORMALIZED_COUNTS_SQL),
    (m.domain_features_job, m.DOMAIN_FEATURES_SQL),
    (m.apply_vocabulary_job, m.APPLIED_VOCABULARY_SQL),
    (m.svmlight_lines_job, m.SVMLIGHT_COUNT_LINES_SQL),
    (m.train_test_split_job, m.TRAIN_TEST_SPLIT_SQL),
    (m.scoring_features_fitted_job, m.FITTED_SCORING_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_steps_match_sql(spark, medium_dir, job, sql):
    assert_same_rows(rows_of(job(spark, medium_dir)), sql_rows(medium_dir, sql))


def test_count_lines_match_sql(spark, medium_dir, tmp_path):
    got = m.mortality_count_features_job(spark, medium_dir, out_dir=str(tmp_path / "out"))
    assert_same_rows(rows_of(got), sql_rows(medium_dir, m.MORTALITY_COUNT_LINES_SQL))
    folders = {}
    for split in ("train", "test"):
        folder = tmp_path / "out" / "lines" / f"split={split}"
        text = "".join(p.read_text() for p in sorted(folder.iterdir()) if p.name.startswith("part-"))
        folders[split] = text.splitlines()
    expected = {r.split: [] for r in got.collect()}
    for r in got.orderBy("patient_id").collect():
        expected[r.split].append(r.line)
    assert folders == {k: expected.get(k, []) for k in ("train", "test")}


def test_odd_rows(spark, odd_dir):
    for job, sql in CASES:
        assert_same_rows(rows_of(job(spark, odd_dir)), sql_rows(odd_dir, sql))


def _events(spark, rows):
    return spark.createDataFrame(rows, "patient_id long, event_id string, event_date date, value double")


def test_index_date_without_events(spark):
    deaths = spark.createDataFrame([(1, dt.date(2000, 1, 30), 1)],
                                   "patient_id long, death_date date, label int")
    events = _events(spark, [(2, "DIAG1", dt.date(2001, 5, 1), 1.0)])
    got = {r.patient_id: r.indx_date for r in cohort.index_dates(events, deaths).collect()}
    assert got == {1: dt.date(1999, 12, 31), 2: dt.date(2001, 5, 1)}


def test_window_edges(spark):
    idx = dt.date(2010, 1, 1)
    rows = [(1, f"E{d}", idx + dt.timedelta(days=d), 1.0) for d in (-2001, -2000, 0, 1)]
    anchors = spark.createDataFrame([(1, idx)], "patient_id long, indx_date date")
    kept = {r.event_id for r in cohort.observation_window(_events(spark, rows), anchors).collect()}
    assert kept == {"E-2000", "E0"}


def test_count_and_domain_features(spark):
    d = dt.date(2010, 1, 1)
    rows = [(1, "DIAG1", d, 2.0), (1, "DIAG1", d, 3.0), (1, "LAB1", d, 7.0), (1, "LAB1", d, 9.0),
            (1, "LAB1", d, None), (1, "PROC1", d, 1.0)]
    ev = _events(spark, rows)
    counts = {r.event_id: r.feature_value for r in features.count_features(ev).collect()}
    assert counts == {"DIAG1": 2, "LAB1": 3, "PROC1": 1}
    dom = {r.event_id: r.feature_value for r in features.domain_features(ev).collect()}
    assert dom == {"DIAG1": 5.0, "LAB1": 2.0}


def test_sorted_vocabulary_binary_order(spark):
    df = spark.createDataFrame([("LAB1",), ("DIAG2",), ("DIAG10",), ("diag0",)], "event_id string")
    got = {r.event_id: r.idx for r in features.sorted_vocabulary(df).collect()}
    assert got == {"DIAG10": 0, "DIAG2": 1, "LAB1": 2, "diag0": 3}


def test_max_normalize_rounding(spark):
    df = spark.createDataFrame([(1, "A", 11), (2, "A", 29), (1, "B", 1), (2, "B", 16), (1, "C", 0)],
                               "patient_id long, event_id string, feature_value long")
    got = {(r.patient_id, r.event_id): r.normalized for r in features.max_normalize(df).collect()}
    assert got[(1, "A")] == 0.379 and got[(1, "B")] == 0.063 and got[(1, "C")] == 0.0


def test_sparse_order_and_line_format(spark):
    df = spark.createDataFrame([(7, 12, 0.5), (7, 2, 1.0)], "patient_id long, idx int, normalized double")
    pairs = features.sparse_features(df)
    assert [f["index"] for f in pairs.first().features] == [2, 12]
    labelled = pairs.withColumn("label", F.lit(1))
    line = features.svmlight_lines(labelled).first().id_label_line
    assert line == "7 1 2:1.000000 12:0.500000"


def test_unknown_vocabulary_policies(spark):
    import pyspark.errors
    feats = spark.createDataFrame([(1, "A", 1.0), (1, "Z", 2.0)], "patient_id long, event_id string, feature_value double")
    vocab = spark.createDataFrame([("A", 0)], "event_id string, idx int")
    assert features.apply_vocabulary(feats, vocab).count() == 1
    kept = {r.event_id: r.idx for r in features.apply_vocabulary(feats, vocab, unknown="keep").collect()}
    assert kept == {"A": 0, "Z": None}
    with pytest.raises(pyspark.errors.PySparkException):
        features.apply_vocabulary(feats, vocab, unknown="error").collect()


def test_domain_and_scoring_lines_match_sql(spark, medium_dir, odd_dir, tmp_path):
    for data in (medium_dir, odd_dir):
        got = m.mortality_domain_features_job(spark, data, out_dir=str(tmp_path / "d"))
        assert_same_rows(rows_of(got), sql_rows(data, m.DOMAIN_LINES_SQL))
        got = m.mortality_scoring_features_job(spark, data, out_dir=str(tmp_path / "s"))
        assert_same_rows(rows_of(got), sql_rows(data, m.SCORING_LINES_SQL))
