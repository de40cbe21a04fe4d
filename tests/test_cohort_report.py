"""Cohort statistics against reference SQL, plus approximate-statistic laws.

Patients, members, codes and records built inside these tests are made up for the test.
"""

from __future__ import annotations

import math

import pytest

from cohortlens.plans import cohort_report as c

from rows import assert_same_rows, duck, rows_of, sql_rows

CASES = [
    (c.split_cohorts_job, c.SPLIT_COHORTS_SQL),
    (c.event_count_stats_job, c.EVENT_COUNT_STATS_SQL),
    (c.encounter_count_stats_job, c.ENCOUNTER_COUNT_STATS_SQL),
    (c.record_length_stats_job, c.RECORD_LENGTH_STATS_SQL),
    (c.top_events_job, c.TOP_EVENTS_SQL),
    (c.cohort_statistics_report_job, c.COHORT_STATISTICS_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, medium_dir, job, sql):
    assert_same_rows(rows_of(job(spark, medium_dir)), sql_rows(medium_dir, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_odd_rows_match_sql(spark, odd_dir, job, sql):
    assert_same_rows(rows_of(job(spark, odd_dir)), sql_rows(odd_dir, sql))


def test_metrics_report_round_trip(spark, medium_dir, tmp_path):
    got = c.write_metrics_report_job(spark, medium_dir, out_dir=str(tmp_path / "report"))
    assert_same_rows(rows_of(got), sql_rows(medium_dir, c.WRITTEN_METRICS_SQL), rel=0)
    files = [p for p in (tmp_path / "report").iterdir() if p.name.startswith("part-")]
    assert len(files) == 1


def test_lower_median_of_four(spark):
    import datetime as dt
    rows = []
    for pid, dates in enumerate([1, 2, 3, 4]):
        rows += [(pid, "DIAG1", dt.date(2010, 1, 1 + d), 1.0) for d in range(dates)]
    ev = spark.createDataFrame(rows, "patient_id long, event_id string, event_date date, value double")
    deaths = spark.createDataFrame([], "patient_id long, death_date date, label int")
    from cohortlens.operators import cohort
    r = cohort.encounter_count_stats(ev, deaths).first()
    assert (r.avg, r.median, r.min, r.max) == (2.5, 2, 1, 4)


def test_approx_medians_within_rank_tolerance(spark, medium_dir):
    exact = {(r[0], r[1]): sorted(r[2]) for r in duck(medium_dir).execute(
        "WITH " + c.COHORT_CTE + """
        SELECT cohort, 'encounter_count', list(encounter_count) FROM profiles GROUP BY cohort
        UNION ALL SELECT cohort, 'record_length', list(record_length) FROM profiles GROUP BY cohort
        """).fetchall()}
    for r in c.approx_cohort_medians_job(spark, medium_dir).collect():
        values = exact[(r.cohort, r.metric)]
        n = len(values)
        assert r.n == n
        lo_rank = math.ceil(n / 2)
        tol = max(1, math.ceil(0.01 * n))
        lo, hi = values[max(0, lo_rank - 1 - tol)], values[min(n - 1, lo_rank - 1 + tol)]
        assert lo <= r.median_approx <= hi


def test_approx_patient_counts_error(spark, medium_dir):
    exact = dict(duck(medium_dir).execute(
        "SELECT event_id, count(DISTINCT patient_id) FROM clinical_events GROUP BY event_id").fetchall())
    rows = c.approx_event_patient_counts_job(spark, medium_dir).collect()
    assert len(rows) == len(exact)
    for r in rows:
        assert abs(r.patients_approx - exact[r.event_id]) <= 0.05 * exact[r.event_id]
        assert r.patients_approx <= r.rows


def test_sketch_of_a_frequent_id(spark):
    events = spark.range(200_000).selectExpr("if(id < 199990, 'LAB1', 'LAB2') AS event_id", "id % 90000 AS patient_id")
    got = {r.event_id: r for r in c.approx_event_patient_counts(events).collect()}
    assert got["LAB1"].rows == 199_990 and abs(got["LAB1"].patients_approx - 90_000) < 0.03 * 90_000
    assert got["LAB2"].patients_approx == 10
