"""Source checks, survival, association with death, rolling cohorts, risk bands, trajectories and lab changes.

Predictions and patients built inside these tests are made up for them.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest

from cohortlens.plans import outcomes, phenotype, sequences, source_quality

from rows import assert_same_rows, rows_of, sql_rows

JOBS = [
    (outcomes.survival_curves_job, outcomes.SURVIVAL_CURVES_SQL),
    (outcomes.event_mortality_odds_job, outcomes.EVENT_MORTALITY_ODDS_SQL),
    (outcomes.monthly_risk_cohort_job, outcomes.MONTHLY_RISK_COHORT_SQL),
    (sequences.disease_trajectories_job, sequences.DISEASE_TRAJECTORIES_SQL),
    (phenotype.drug_start_lab_change_job, phenotype.DRUG_START_LAB_CHANGE_SQL),
    (source_quality.source_quality_report_job, source_quality.SOURCE_QUALITY_SQL),
    (sequences.readmission_report_job, sequences.READMISSIONS_SQL),
    (phenotype.treatment_pathways_job, phenotype.TREATMENT_PATHWAYS_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(rows_of(job(spark, data_dir)), sql_rows(data_dir, sql))


def test_survival_example(spark):
    events = spark.sql("""select * from values (1L, date'2020-01-01'), (2L, date'2020-01-01'), (3L, date'2020-01-01'),
                          (2L, date'2020-01-21') as t(patient_id, event_date)""")
    deaths = spark.sql("select * from values (1L, date'2020-01-11'), (3L, date'2020-01-31') as t(patient_id, death_date)")
    got = sorted((r.day, r.at_risk, r.survival) for r in outcomes.survival_curves(events, deaths).collect())
    assert [g[:2] for g in got] == [(10, 3), (30, 1)]
    assert math.isclose(got[0][2], 2 / 3) and got[1][2] == 0


@pytest.mark.parametrize("total", [0, 7, 23])
def test_risk_bands(spark, total):
    rows = [(i, i % 2, (i * 7 % 5) / 5) for i in range(total)]
    got = sorted(outcomes.risk_bands(spark.createDataFrame(rows, "patient_id long, label int, score double")).collect())
    order = sorted(rows, key=lambda r: (-r[2], r[0]))
    sizes = [total // 10 + (i < total % 10) for i in range(10)]
    begin, seen = 0, 0
    assert len(got) == min(total, 10)
    for band, size in zip(got, sizes):
        part = order[begin:begin + size]
        begin, seen = begin + size, seen + sum(r[1] for r in part)
        assert (band.patients, band.deaths) == (size, sum(r[1] for r in part))
        assert math.isclose(band.mean_score, sum(r[2] for r in part) / size, abs_tol=1e-12)
        assert math.isclose(band.captured, seen / sum(r[1] for r in rows))


def test_risk_model_learns_from_the_past_only(spark, small_dir):
    rows = outcomes.monthly_risk_cohort_job(spark, small_dir).toPandas()
    months = sorted(rows.landmark_date.unique())[-12:]
    schema = ("patient_id long, landmark_date date, event_count long, distinct_events long, days_since_last double, "
              "label int")

    def report(table):
        found = outcomes.risk_model_over_time(spark.createDataFrame(table, schema)).collect()
        return {r.landmark_date: r for r in found}

    plain = report(rows)
    assert sorted(plain) == months
    for month, r in plain.items():
        own = rows[rows.landmark_date == month]
        assert (r.patients, r.deaths) == (len(own), own.label.sum()) and 0 <= r.mean_score <= 1
        assert (r.auc is None) == (own.label.nunique() < 2) and 0 <= (r.auc or 0) <= 1
    late = [a >= months[0] - timedelta(days=30) for a in rows.landmark_date]
    changed = report(rows.assign(label=rows.label.where([not x for x in late], 1 - rows.label)))
    assert all(changed[m].mean_score == plain[m].mean_score for m in months)


def test_risk_model_without_a_past(spark):
    schema = "patient_id long, landmark_date date, event_count long, distinct_events long, days_since_last int, label int"
    rows = [(1, date(2020, 1, 1), 0, 0, None, 1), (2, date(2020, 1, 1), 3, 2, 5, 0)]
    found = outcomes.risk_model_over_time(spark.createDataFrame(rows, schema)).collect()
    assert [tuple(r) for r in found] == [(date(2020, 1, 1), 2, 1, 0.5, 0.5)]
    assert outcomes.risk_model_over_time(spark.createDataFrame([], schema)).collect() == []
