"""Matched controls of deceased patients. Patients built inside these tests are made up for them."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

import pytest

from cohortlens.operators.matching import matched_controls
from cohortlens.plans import outcomes
from cohortlens.plans.mortality import death_records, event_log

from rows import assert_same_rows, rows_of, sql_rows

SPANS = "patient_id long, first date, last date, death_date date"


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir", "odd_dir"])
def test_controls_are_the_nearest_eligible_patients(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = outcomes.matched_death_controls_job(spark, data_dir).cache()
    assert_same_rows(rows_of(found.drop("control_id")), sql_rows(data_dir, outcomes.MATCHED_GAPS_SQL))
    spans = {r.patient_id: r for r in outcomes.patient_spans(event_log(spark, data_dir), death_records(spark, data_dir)).collect()}
    rows = found.collect()
    assert len({(r.case_id, r.control_id) for r in rows}) == len(rows)
    for r in rows:
        case, control = spans[r.case_id], spans[r.control_id]
        assert r.case_id != r.control_id and control.first < r.index_date == case.death_date - timedelta(days=30)
        assert (control.death_date or control.last) > case.death_date
        assert r.gap_days == abs((case.first - control.first).days)


def test_ties_are_drawn_evenly_and_repeatably(spark):
    start, end = date(2020, 1, 1), date(2021, 1, 1)
    cases = [(i, start, start, date(2020, 6, 1)) for i in range(300)]
    others = [(1000 + i, start + timedelta(days=i % 2 * 2 - 1), end, None) for i in range(10)]
    spans = spark.createDataFrame(cases + others, SPANS)
    first, again, other = (rows_of(matched_controls(rows, 4, seed)) for rows, seed in
                           ((spans, 1), (spans.repartition(5), 1), (spans, 2)))
    assert first == again != other
    assert len(first) == 1200 and len({r[:1] + r[2:3] for r in first}) == 1200
    uses = Counter(r[2] for r in first)
    assert len(uses) == 10 and min(uses.values()) > 80 and max(uses.values()) < 160


def test_far_and_missing_controls(spark):
    rows = [(1, date(2000, 1, 1), date(2000, 1, 1), date(2015, 1, 1)),
            (2, date(2012, 3, 4), date(2016, 1, 1), None),
            (3, date(2014, 12, 30), date(2016, 1, 1), None),  # entered after the index date
            (4, date(2016, 1, 1), date(2016, 1, 1), date(2017, 1, 1))]  # died last
    found = matched_controls(spark.createDataFrame(rows, SPANS)).collect()
    assert [tuple(r) for r in found] == [(1, 1, 2, date(2014, 12, 2), (date(2012, 3, 4) - date(2000, 1, 1)).days)]
    assert matched_controls(spark.createDataFrame([], SPANS)).collect() == []
