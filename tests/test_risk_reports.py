"""Risk explanations, live risk scores and cluster profiles, against plain recomputations."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from cohortlens.plans import classifiers, mortality
from cohortlens.sources.tables import SCHEMAS
from cohortlens.streaming import jobs, risk_scores

from rows import assert_same_rows, rows_of, sql_rows

WINDOWS_SQL = """
SELECT e.patient_id, last_date, count(*) AS events
FROM clinical_events e JOIN (SELECT patient_id, max(event_date) AS last_date FROM clinical_events GROUP BY patient_id) l
  ON e.patient_id = l.patient_id AND event_date >= last_date - 2000
GROUP BY e.patient_id, last_date"""


def test_explanations_add_up_to_the_score(spark, small_dir):
    rows = classifiers.risk_explanations_job(spark, small_dir).collect()
    scores = {r.patient_id: r.score for r in classifiers.logistic_regression_job(spark, small_dir).collect()}
    patients, weights = defaultdict(list), {}
    for r in rows:
        patients[r.patient_id].append(r)
        assert weights.setdefault(r.idx, r.weight) == r.weight
        assert math.isclose(r.contribution, r.weight * r.value)
    assert set(patients) == set(scores)
    inputs = classifiers.LabelledRows(spark, small_dir)
    for r in inputs.test.select("patient_id", "features").collect():
        assert sorted((f["index"], f["value"]) for f in r.features) == sorted((x.idx, x.value) for x in patients[r.patient_id])
    constants = []
    for patient, parts in patients.items():
        assert math.isclose(parts[0].score, scores[patient], abs_tol=1e-9)
        constants.append(math.log(parts[0].score / (1 - parts[0].score)) - sum(r.contribution for r in parts))
        order = sorted(parts, key=lambda r: (-abs(r.contribution), r.idx))
        assert [r.rank for r in order] == list(range(1, len(parts) + 1))
    assert np.ptp(constants) < 1e-6


@pytest.mark.parametrize("order", ["ascending", "descending"])
def test_live_scores_follow_late_rows_and_restarts(spark, small_dir, tmp_path, order):
    events, deaths = mortality.event_log(spark, small_dir), mortality.death_records(spark, small_dir)
    home, landing = str(tmp_path / "home"), tmp_path / "landing"
    landing.mkdir()
    risk_scores.save_risk_model(events, deaths, f"{home}/model", classifiers.SGD_SHARDS)
    table = pq.read_table(os.path.join(small_dir, "clinical_events.parquet")).sort_by([("event_date", order)])
    half = table.num_rows // 2
    for number, part in enumerate((table.slice(0, half), table.slice(half))):
        pq.write_table(part, landing / f"{number}.parquet")
        for _ in range(2):  # the second start finds nothing new
            stream = jobs.read_stream(spark, str(landing), SCHEMAS["clinical_events"])
            risk_scores.keep_scores(stream, f"{home}/model", home, f"{home}/checkpoint")
    found = risk_scores.read_scores(spark, home).cache()
    assert_same_rows(rows_of(found.drop("probability")), sql_rows(small_dir, WINDOWS_SQL))
    at_once = risk_scores.score_patients(risk_scores.daily_counts(events), spark.read.parquet(f"{home}/model"))
    assert_same_rows(rows_of(found), rows_of(at_once))
    live = {r.patient_id: r.probability for r in found.collect()}
    dead = {r.patient_id for r in deaths.collect()}
    model = {r.patient_id: r.probability for r in classifiers.sgd_mortality_model_job(spark, small_dir).collect()}
    assert any(p not in dead for p in model)
    assert all(math.isclose(live[p], score, rel_tol=1e-9) for p, score in model.items() if p not in dead)
